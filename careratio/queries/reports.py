"""Business reports, top-N rankings and penalty exposure breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from careratio.operators import exposure, features, reports, views
from careratio.operators.sizing import checkpoint_and_measure
from careratio.queries.release import Release
from careratio.schemas import RATIO


def worst_hospitals_nationally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with the 10 highest ratios nationally, including ties."""
    clean_df = Release(spark, data_dir).clean
    ratio_counts = checkpoint_and_measure(clean_df.groupBy(RATIO).count())
    return reports.worst_nationally(
        features.with_penalty(clean_df, census=ratio_counts), census=ratio_counts
    )


def worst_condition_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition with the highest mean ratio in each state."""
    return reports.worst_condition_per_state(Release(spark, data_dir).clean)


def high_risk_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the most HIGH-tier rows."""
    return reports.high_risk_states(Release(spark, data_dir).penalties)


def national_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions ordered from worst to best, with the share of rows penalized."""
    return reports.national_by_condition(Release(spark, data_dir).priced)


def penalty_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 states with the largest total penalties."""
    return reports.penalty_by_state(Release(spark, data_dir).penalties)


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, share, mean ratio and penalty by risk tier."""
    return reports.tier_distribution(Release(spark, data_dir).penalties)


def top_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 rows with the highest risk scores."""
    return reports.top_risk_scores(Release(spark, data_dir).rated)


def priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority recommendations."""
    return reports.priority_queue(Release(spark, data_dir).advised)


def top_scorecard_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 worst-ranked states in the scorecard."""
    return reports.top_scorecard_states(
        views.state_scorecard(Release(spark, data_dir).penalties)
    )


def costliest_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 HIGH-tier rows with the largest penalties."""
    return reports.costliest_high_risk(Release(spark, data_dir).fact)


def facility_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total penalty, worst measure and national exposure rank of each facility."""
    return exposure.facility_exposure(Release(spark, data_dir).penalties)


def penalty_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total penalties for each facility decile."""
    return exposure.penalty_concentration(Release(spark, data_dir).penalties)


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities, mean ratio, HIGH rows and penalty by region and condition, with subtotals."""
    release = Release(spark, data_dir)
    return exposure.regional_rollup(release.priced, release.regions)


def excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate readmissions above the expected number, by state and condition."""
    return exposure.excess_readmissions(Release(spark, data_dir).clean)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, facility count and penalty amount covered by each action rule."""
    release = Release(spark, data_dir)
    return exposure.rule_coverage(release.priced, release.rules)
