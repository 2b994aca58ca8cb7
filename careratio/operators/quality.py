"""The seven data quality checks. They run on raw strings, before cleaning, and drop no rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_SETTINGS, Settings
from careratio.functions import cells, totals
from careratio.functions.evaluation import evaluate_once
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import checkpoint_and_measure
from careratio.operators.top import asc_nulls_last
from careratio.schemas import DISCHARGES, EXPECTED, KEY_COLUMNS, PREDICTED, RATIO, RAW
from careratio.sources.literals import create_local_dataframe
from careratio.sources.scratch import checkpoint

PROCEED = "CLEAN ENOUGH TO PROCEED"
NEEDS_CLEANING = "NEEDS CLEANING"

# Maps each check to the summary column that counts its issues.
ISSUE_COLUMNS = {
    "missing_values": "missing_cells",
    "duplicate_keys": "duplicate_rows",
    "state_codes": "invalid_state_rows",
    "ratio_range": "out_of_range_rows",
    "measure_codes": "unexpected_measures",
    "facility_ids": "bad_id_rows",
    "discharges": "negative_discharge_rows",
}

SUMMARY_COLUMNS = (
    "total_rows",
    *ISSUE_COLUMNS.values(),
    "total_issues",
    "scored_rows",
    "unscored_rows",
    "verdict",
)


def invalid_state(settings: Settings) -> Column:
    """Flag rows whose state code is missing or invalid."""
    return ~cells.is_in("state", settings.states)


def ratio_out_of_range(settings: Settings) -> Column:
    """Flag rows whose ratio is numeric and outside the limits. Suppressed ratios do not fail."""
    return _is_out_of_range(cells.number(RATIO), settings)


def unexpected_measure(settings: Settings) -> Column:
    """Flag rows whose measure code is missing or unexpected."""
    return ~cells.is_in("measure_name", settings.conditions)


def bad_facility_id() -> Column:
    """Flag rows whose facility ID is not numeric."""
    return ~cells.is_number("facility_id")


def negative_discharges() -> Column:
    """Flag rows whose discharge count is negative."""
    return cells.number(DISCHARGES) < 0


def _is_out_of_range(ratio: Column, settings: Settings) -> Column:
    return ~ratio.between(settings.limits.min_ratio, settings.limits.max_ratio)


def _status(failed: Column, failure_status: str = "FAIL") -> Column:
    return F.when(failed, failure_status).otherwise("PASS").alias("status")


def _row_key() -> Column:
    """Build a key of facility (parsed ID, else text) and measure. Struct equality is null-safe."""
    facility = F.coalesce(
        cells.parse_identifier("facility_id").cast("string"), cells.text("facility_id")
    )
    measure = cells.text("measure_name")
    return F.struct(
        facility.alias("facility_key"), measure.alias("measure_name")
    ).alias("row_key")


def _exceeds_missing_limit(
    missing_count: Column, row_count: Column, settings: Settings
) -> Column:
    return (
        totals.count_percentage(missing_count, row_count).half_even(2)
        > settings.limits.max_missing_pct
    )


def _aggregate_check_counts(raw: DataFrame, settings: Settings, *by: str) -> DataFrame:
    """Aggregate the metrics for five of the checks, grouped by `by`. Spark prunes unused ones."""
    ratio = F.col("_ratio")
    discharges = F.col("_discharges")
    limits = settings.limits
    parsed = raw.withColumns(
        {"_ratio": cells.number(RATIO), "_discharges": cells.number(DISCHARGES)}
    )
    return parsed.groupBy(*(cells.text(name).alias(name) for name in by)).agg(
        F.count("*").alias("rows"),
        *(F.count_if(cells.is_missing(name)).alias(f"missing_{name}") for name in RAW),
        F.count(ratio).alias("ratios"),
        F.count_if(ratio < limits.min_ratio).alias("below_rows"),
        F.count_if(ratio > limits.max_ratio).alias("above_rows"),
        F.min(ratio).alias("min_ratio"),
        F.max(ratio).alias("max_ratio"),
        F.count(discharges).alias("discharge_counts"),
        F.count_if(discharges < 0).alias("negative_rows"),
        F.min(discharges).alias("min_discharges"),
        F.max(discharges).alias("max_discharges"),
        F.sum(discharges).alias("discharges"),
    )


def _sum_or_zero(count: Column | str) -> Column:
    return F.zeroifnull(F.sum(count))


def check_missing_values(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count missing values per column. They are issues only if the column exceeds the threshold."""
    return _summarize_missing_values(_aggregate_check_counts(raw, settings), settings)


def _summarize_missing_values(check_counts: DataFrame, settings: Settings) -> DataFrame:
    counts = check_counts.agg(
        _sum_or_zero("rows").alias("rows"),
        *(_sum_or_zero(f"missing_{name}").alias(name) for name in RAW),
    )
    missing_count = F.col("missing_count")
    failed = _exceeds_missing_limit(missing_count, F.col("rows"), settings)
    return counts.unpivot("rows", list(RAW), "column_name", "missing_count").select(
        "column_name",
        missing_count,
        totals.count_percentage(missing_count, "rows")
        .half_even(2)
        .alias("missing_pct"),
        _status(failed),
        F.when(failed, missing_count).otherwise(0).alias("issues"),
    )


def with_duplicate_count(raw: DataFrame) -> DataFrame:
    """Add `row_key` and `key_copies`, the row count for that key (null if the key is unique)."""
    keyed = raw.select("*", _row_key())
    duplicate_keys = checkpoint_and_measure(
        keyed.groupBy("row_key").count().filter(F.col("count") > 1)
    )
    joined = join_lookup(
        keyed, duplicate_keys, ["row_key"], counts=duplicate_keys.frame
    )
    return joined.withColumnRenamed("count", "key_copies")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return all rows with a duplicate (facility, measure) key, including their `row_key`."""
    return with_duplicate_count(raw).filter(F.col("key_copies").isNotNull())


def check_duplicate_keys(duplicates: DataFrame) -> DataFrame:
    """Count the rows and distinct row versions per key in the output of `duplicate_rows`."""
    non_key_cols = [cells.text(name) for name in RAW if name not in KEY_COLUMNS]
    return (
        duplicates.groupBy("row_key", *non_key_cols)
        .count()
        .groupBy("row_key.facility_key", "row_key.measure_name")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
    )


def duplicate_examples(duplicates: DataFrame, limit: int = 5) -> DataFrame:
    """Return a few rows from `duplicate_rows` for manual review."""
    display_cols = ("facility_name", "state", "measure_name")
    return (
        duplicates.select(*display_cols)
        .orderBy(*asc_nulls_last(*display_cols))
        .limit(limit)
    )


def check_state_codes(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each state value with its row count and whether it is a valid code."""
    return _summarize_state_codes(
        _aggregate_check_counts(raw, settings, "state"), settings
    )


def _summarize_state_codes(check_counts: DataFrame, settings: Settings) -> DataFrame:
    states = check_counts.groupBy("state").agg(_sum_or_zero("rows").alias("row_count"))
    return states.withColumn("is_valid", ~invalid_state(settings)).withColumn(
        "issues", F.when(F.col("is_valid"), 0).otherwise(F.col("row_count"))
    )


def check_ratio_range(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the ratios below and above the limits, and report the minimum and maximum."""
    return _summarize_ratio_range(_aggregate_check_counts(raw, settings))


def _summarize_ratio_range(check_counts: DataFrame) -> DataFrame:
    below_count = _sum_or_zero("below_rows")
    above_count = _sum_or_zero("above_rows")
    return check_counts.agg(
        _sum_or_zero("ratios").alias("parsed_rows"),
        below_count.alias("below_rows"),
        above_count.alias("above_rows"),
        (below_count + above_count).alias("out_of_range_rows"),
        F.min("min_ratio").alias("min_ratio"),
        F.max("max_ratio").alias("max_ratio"),
        _status(below_count + above_count > 0),
    )


def out_of_range_rows(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the facility name, state and ratio of every row that fails the range check."""
    return raw.select(
        *(cells.text(name).alias(name) for name in ("facility_name", "state")),
        evaluate_once(cells.number(RATIO)).alias(RATIO),
    ).filter(_is_out_of_range(F.col(RATIO), settings))


def check_ratio_consistency(raw: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Count ratios per measure that differ from predicted / expected rate by more than `tolerance`.

    This catches a mistyped ratio that is still within range. It is separate from the seven checks
    and does not affect their verdict.
    """
    expected = cells.number(EXPECTED)
    implied_ratio = cells.number(PREDICTED) / F.when(expected > 0, expected)
    deviations = raw.select(
        cells.text("measure_name").alias("measure_name"),
        F.abs(cells.number(RATIO) - implied_ratio).alias("gap"),
    )
    inconsistent_count = F.count_if(F.col("gap") > tolerance)
    return deviations.groupBy("measure_name").agg(
        F.count("gap").alias("compared_rows"),
        inconsistent_count.alias("inconsistent_rows"),
        F.max("gap").alias("largest_gap"),
        _status(inconsistent_count > 0),
    )


def compare_codes(raw: DataFrame, column: str, expected: Iterable[str]) -> DataFrame:
    """Label each observed or expected code in a column as `expected`, `unexpected` or `absent`."""
    code_counts = raw.groupBy(cells.text(column).alias(column)).agg(
        F.count("*").alias("rows")
    )
    return _summarize_code_comparison(code_counts, column, expected)


def _summarize_code_comparison(
    code_counts: DataFrame, column: str, expected: Iterable[str]
) -> DataFrame:
    observed = code_counts.select(column, "rows")
    expected_codes = create_local_dataframe(
        observed.sparkSession, zip(expected), {column: "string"}
    )
    is_expected = F.bool_or(F.isnull("rows"))
    is_observed = F.count("rows") > 0
    finding = (
        F.when(~is_expected, "unexpected")
        .when(is_observed, "expected")
        .otherwise("absent")
    )
    return (
        observed.unionByName(expected_codes, allowMissingColumns=True)
        .groupBy(column)
        .agg(F.zeroifnull(F.sum("rows")).alias("row_count"), finding.alias("finding"))
    )


def check_measure_codes(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate measure codes. Any mismatch is a warning; only unexpected codes count as issues."""
    codes = checkpoint(compare_codes(raw, "measure_name", settings.conditions))
    has_mismatch = codes.agg(F.bool_or(F.col("finding") != "expected")).scalar()
    issues = (F.col("finding") == "unexpected").cast("bigint")
    return codes.select("*", issues.alias("issues"), _status(has_mismatch, "WARNING"))


def check_facility_ids(raw: DataFrame) -> DataFrame:
    """Count non-numeric facility IDs, and report the distinct count and range of the valid ones."""
    return _summarize_facility_ids(raw.withColumn("count", F.lit(1)))


def _summarize_facility_ids(
    id_counts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    invalid_count = _sum_or_zero(F.when(F.col("bad"), F.col("count")))
    ids = id_counts.withColumns(
        {"id": cells.parse_identifier("facility_id"), "bad": bad_facility_id()}
    )
    return ids.agg(
        *extra_aggregates,
        invalid_count.alias("bad_id_rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        _status(invalid_count > 0),
    )


def check_discharges(raw: DataFrame) -> DataFrame:
    """Count rows with negative discharges, and report the range and mean across all rows."""
    return _summarize_discharges(_aggregate_check_counts(raw, DEFAULT_SETTINGS))


def _summarize_discharges(check_counts: DataFrame) -> DataFrame:
    parsed_count = _sum_or_zero("discharge_counts")
    negative_count = _sum_or_zero("negative_rows")
    return check_counts.agg(
        parsed_count.alias("parsed_rows"),
        negative_count.alias("negative_rows"),
        F.min("min_discharges").alias("min_discharges"),
        F.max("max_discharges").alias("max_discharges"),
        F.try_divide(F.sum("discharges"), parsed_count).alias("avg_discharges"),
        _status(negative_count > 0),
    )


def compute_quality_metrics(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS, per: Sequence[str] = ()
) -> DataFrame:
    """Run all seven checks, returning one row, or one independently evaluated row per `per` group.

    The result includes `SUMMARY_COLUMNS`. Only the duplicate check needs a large shuffle, and it
    shuffles just the keys.
    """
    predicates = {
        "invalid_state_rows": invalid_state(settings),
        "out_of_range_rows": ratio_out_of_range(settings),
        "bad_id_rows": bad_facility_id(),
        "negative_discharge_rows": negative_discharges(),
        "scored_rows": cells.is_number(RATIO),
        **{f"missing_{name}": cells.is_missing(name) for name in RAW},
    }
    by_measure = (
        raw.groupBy(*per, cells.text("measure_name").alias("measure_name"))
        .agg(
            F.count("*").alias("total_rows"),
            *(
                F.count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ),
        )
        .withColumn("unexpected_measures", unexpected_measure(settings).cast("bigint"))
        .drop("measure_name")
    )
    by_key = raw.groupBy(*per, _row_key()).agg(F.count("*").alias("duplicate_rows"))
    partial_counts = by_measure.unionByName(
        by_key.filter(F.col("duplicate_rows") > 1).drop("row_key"),
        allowMissingColumns=True,
    )
    counts = partial_counts.groupBy(*per).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in partial_counts.columns
            if name not in per
        )
    )
    missing_counts = F.array(*(f"missing_{name}" for name in RAW))
    counts_over_limit = F.filter(
        missing_counts,
        lambda count: _exceeds_missing_limit(count, F.col("total_rows"), settings),
    )
    missing_cells = F.aggregate(
        counts_over_limit, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return _with_verdict(counts.withColumn("missing_cells", missing_cells), settings)


def _with_verdict(counts: DataFrame, settings: Settings) -> DataFrame:
    issues = reduce(add, map(F.col, ISSUE_COLUMNS.values()))
    verdict = F.when(issues < settings.limits.max_issues, PROCEED).otherwise(
        NEEDS_CLEANING
    )
    unscored_count = F.col("total_rows") - F.col("scored_rows")
    return counts.withColumns(
        {"total_issues": issues, "unscored_rows": unscored_count, "verdict": verdict}
    )


def compute_findings(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seven checks' results as `check_name`, `status`, `issues` and a `figures` map.

    Three checks emit one row per column, state value or measure code; the others emit one row each.
    The release is scanned twice: once for the two key checks, and once for the other five.
    """

    def build_finding(
        check: str, issues_col: str, *metric_cols: str, status: Column | None = None
    ) -> Column:
        map_entries = ", ".join(f"'{name}', string({name})" for name in metric_cols)
        return F.struct(
            F.lit(check).alias("check_name"),
            _status(F.col(issues_col) > 0) if status is None else status,
            F.col(issues_col).alias("issues"),
            F.expr(f"map({map_entries})").alias("figures"),
        )

    def to_findings(
        check: str, df: DataFrame, issues_col: str, status: Column | None = None
    ) -> DataFrame:
        metric_cols = [name for name in df.columns if name not in ("status", "issues")]
        return df.select(build_finding(check, issues_col, *metric_cols, status=status))

    key_counts = (
        raw.groupBy(_row_key())
        .count()
        .withColumn("facility_id", F.col("row_key.facility_key"))
    )
    duplicate_count = F.when(F.col("count") > 1, F.col("count"))
    key_summary = _summarize_facility_ids(
        key_counts,
        F.count(duplicate_count).alias("keys"),
        _sum_or_zero(duplicate_count).alias("rows"),
    )
    key_findings = F.array(
        build_finding("duplicate_keys", "rows", "keys", "rows"),
        build_finding(
            "facility_ids",
            "bad_id_rows",
            "bad_id_rows",
            "distinct_ids",
            "min_id",
            "max_id",
        ),
    )

    check_counts = checkpoint(
        _aggregate_check_counts(raw, settings, "state", "measure_name")
    )
    codes = _summarize_code_comparison(
        check_counts, "measure_name", settings.conditions
    )
    codes = codes.withColumn(
        "issues", (F.col("finding") == "unexpected").cast("bigint")
    )
    measure_status = _status(F.col("finding") != "expected", "WARNING")
    check_results = (
        key_summary.select(F.explode(key_findings).alias("finding")),
        to_findings(
            "missing_values",
            _summarize_missing_values(check_counts, settings),
            "issues",
        ),
        to_findings(
            "state_codes", _summarize_state_codes(check_counts, settings), "issues"
        ),
        to_findings(
            "ratio_range", _summarize_ratio_range(check_counts), "out_of_range_rows"
        ),
        to_findings("measure_codes", codes, "issues", measure_status),
        to_findings("discharges", _summarize_discharges(check_counts), "negative_rows"),
    )
    return reduce(DataFrame.union, check_results).select("finding.*")


def summarize_findings(
    findings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of `SUMMARY_COLUMNS`, with each check's name, status and issues in `checks`."""

    def sum_for_check(check: str, value: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("check_name") == check, value.cast("bigint")))
        )

    def summarize_check(check: str) -> Column:
        non_pass_status = F.when(
            (F.col("check_name") == check) & (F.col("status") != "PASS"),
            F.col("status"),
        )
        return F.struct(
            F.lit(check).alias("check_name"),
            F.coalesce(F.max(non_pass_status), F.lit("PASS")).alias("status"),
            sum_for_check(check, F.col("issues")).alias("issues"),
        )

    counts = findings.agg(
        sum_for_check("state_codes", F.col("figures.row_count")).alias("total_rows"),
        sum_for_check("ratio_range", F.col("figures.parsed_rows")).alias("scored_rows"),
        *(
            sum_for_check(check, F.col("issues")).alias(name)
            for check, name in ISSUE_COLUMNS.items()
        ),
        F.array(*map(summarize_check, ISSUE_COLUMNS)).alias("checks"),
    )
    return _with_verdict(counts, settings).select(*SUMMARY_COLUMNS, "checks")


def with_failure_reasons(
    raw: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed row-level checks, or an empty string."""
    predicates = {
        "duplicate_key": F.col("key_copies").isNotNull(),
        "invalid_state": invalid_state(settings),
        "ratio_out_of_range": ratio_out_of_range(settings),
        "unexpected_measure": unexpected_measure(settings),
        "bad_facility_id": bad_facility_id(),
        "negative_discharges": negative_discharges(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in predicates.items())
    )
    return with_duplicate_count(raw).select(
        *raw.columns, evaluate_once(reasons).alias("reasons")
    )
