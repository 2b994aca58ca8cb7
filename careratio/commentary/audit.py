"""Validate recorded commentary against the metrics in its prompts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.commentary import replies
from careratio.commentary.models import RecordedModel
from careratio.commentary.prompts import CANDIDATE_COLUMNS, CANDIDATE_TIE_BREAK
from careratio.operators.running import sum_before, with_running_aggregates
from careratio.operators.sizing import checkpoint_and_measure

OK = "ok"

_CITED_RATIO_PATTERN = r"(?i)ratio of ([0-9]+\.[0-9]+)"

# Ratios in prompts are rounded to four decimal places.
_DECIMALS = 4


def audit_commentary(
    candidates_df: DataFrame, recorded_model: RecordedModel
) -> DataFrame:
    """Return each candidate with the ratio cited in its reply, a `finding` and a `queue_place`.

    The finding is the first match among `absent`, `failed`, `malformed` and `misquoted`, otherwise
    `ok`. Rows that are not ok need a retry and are numbered from 1 by descending risk score.
    """
    parsed_df = replies.with_parsed_reply(
        recorded_model.with_last_reply(candidates_df)
    ).withColumn(
        "cited",
        F.nullif(F.regexp_extract("insight", _CITED_RATIO_PATTERN, 1), F.lit("")),
    )
    status = F.col("status")
    has_blank = F.lit("").isin(F.col("insight"), F.col("recommendation"))
    finding = (
        F.when(F.isnull("reply_id"), "absent")
        .when(status == replies.FAILED, "failed")
        .when((status == replies.UNLABELLED) | has_blank, "malformed")
        .when(_is_misquoted(F.col("cited"), F.col("excess_ratio")), "misquoted")
        .otherwise(OK)
    )
    tie_breakers = [
        key for name in CANDIDATE_TIE_BREAK for key in (F.isnull(name), F.col(name))
    ]
    findings_df = parsed_df.select(
        *CANDIDATE_COLUMNS,
        F.col("cited").cast("double").alias("cited_ratio"),
        finding.alias("finding"),
        F.struct(
            -F.col("risk_score"), *tie_breakers, F.monotonically_increasing_id()
        ).alias("order"),
    )
    needs_retry = F.col("finding") != OK
    running_counts_df = with_running_aggregates(
        checkpoint_and_measure(findings_df),
        F.col("order"),
        ahead=sum_before(needs_retry.cast("int")),
    )
    queue_position = F.when(needs_retry, F.col("ahead") + 1)
    return running_counts_df.withColumn("queue_place", queue_position).drop(
        "order", "ahead"
    )


def _is_misquoted(cited: Column, ratio: Column) -> Column:
    """Check if `cited` differs from `ratio` by more than half a unit in its last decimal place."""
    point_pos = F.instr(cited, ".")
    decimal_type = f"decimal(36, {_DECIMALS})"
    abs_diff = F.abs(
        F.left(cited, point_pos + _DECIMALS).try_cast(decimal_type)
        - ratio.try_cast(decimal_type)
    )
    tolerances = F.array(
        *(F.lit(value).cast(decimal_type) for value in ("0.05", "0.005", "0.0005"))
    )
    tolerance = F.zeroifnull(F.try_element_at(tolerances, F.length(cited) - point_pos))
    has_excess_precision = cited.rlike(rf"\.[0-9]{{{_DECIMALS}}}0*+[1-9]")
    return has_excess_precision | F.coalesce(
        abs_diff > tolerance, cited.cast("double") != ratio
    )
