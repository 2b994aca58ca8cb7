"""Model the relationship between case volume and readmission ratio for each condition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, QualityLimits
from careratio.schemas import DISCHARGES, RATIO


def fit_volume_outcome(
    clean: DataFrame, limits: QualityLimits = DEFAULT_SETTINGS.limits
) -> DataFrame:
    """Fit a least-squares regression of the ratio on log discharges for each condition.

    The coefficients are null if volume is constant. `r_squared` is null if either volume or the
    ratio is constant.
    """
    log_volume = F.ln(DISCHARGES)
    volume_varies = F.min(DISCHARGES) < F.max(DISCHARGES)
    is_r2_defined = volume_varies & (F.min(RATIO) < F.max(RATIO))
    return (
        clean.filter(F.col("condition_name").isNotNull() & (F.col(DISCHARGES) > 0))
        .filter(F.col(RATIO).between(limits.min_ratio, limits.max_ratio))
        .groupBy("condition_name")
        .agg(
            F.count("*").alias("row_count"),
            F.when(volume_varies, F.regr_intercept(RATIO, log_volume)).alias(
                "intercept"
            ),
            F.when(volume_varies, F.regr_slope(RATIO, log_volume)).alias("slope"),
            F.when(is_r2_defined, F.regr_r2(RATIO, log_volume)).alias("r_squared"),
        )
    )
