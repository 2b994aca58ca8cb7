"""Dashboard datasets: filter options, filters, KPI cards, charts and tables.

A *selection* is a combination of state, condition and tier, each of which may be its "All" label.
Pass `apply_filters(rows, ...)` to a panel function to compute it for one selection. The variants
covering all selections pre-aggregate the rows before exploding them. KPIs must already be computed
on the input rows, so that filtering never changes a benchmark.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careratio.config import HIGH, TIERS
from careratio.functions import cells, display, exact, risk, totals
from careratio.operators.cleaning import select_existing_columns
from careratio.operators.facilities import aggregate_with_facility_count
from careratio.operators.joins import join_lookup, join_many_to_many
from careratio.operators.running import count_before, with_running_aggregates
from careratio.operators.sizing import checkpoint_and_measure
from careratio.operators.top import TIE_BREAK_COLUMNS, asc_nulls_last, top_n_per_group
from careratio.schemas import RATIO, STATE_RANK
from careratio.sources.scratch import checkpoint


class Filter(NamedTuple):
    """A dashboard filter: its request column, the data column it filters and its wildcard label."""

    choice: str
    column: str
    everything: str


FILTERS = (
    Filter("state_choice", "state", "All States"),
    Filter("condition_choice", "condition_name", "All Conditions"),
    Filter("tier_choice", "risk_tier", "All Tiers"),
)
_STATE, _CONDITION, _TIER = FILTERS
CHOICE_COLUMNS = [item.choice for item in FILTERS]
_FILTER_COLUMNS = [item.column for item in FILTERS]

_TABLE_COLUMNS = (
    "facility_id",
    *_FILTER_COLUMNS,
    "risk_score",
    "penalty_cost",
    "readmission_rate",
    "recommended_action",
)


def apply_filters(
    rows: DataFrame,
    state: str | None = None,
    condition: str | None = None,
    tier: str | None = None,
) -> DataFrame:
    """Return the rows matching one selection. None is equivalent to the "All" label."""
    for item, choice in zip(FILTERS, (state, condition, tier)):
        if choice not in (None, item.everything):
            rows = rows.filter(F.col(item.column) == choice)
    return rows


def get_facility_rows(rows: DataFrame, facility_id: int) -> DataFrame:
    """Return one facility's rows, ordered by measure."""
    return rows.filter(F.col("facility_id") == facility_id).orderBy(
        *asc_nulls_last("measure_name")
    )


def explode_selections(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per matching selection (at most eight).

    This turns wildcard matching into an equality check on `CHOICE_COLUMNS`.
    """
    return reduce(_explode_filter_choices, FILTERS, rows)


def _explode_filter_choices(rows: DataFrame, item: Filter) -> DataFrame:
    value = F.col(item.column)
    all_label = F.lit(item.everything)
    choices = F.when(value != all_label, F.array(all_label, value)).otherwise(
        F.array(all_label)
    )
    return rows.withColumn(item.choice, F.explode(choices))


def parse_requests(request_log: DataFrame, *columns: str) -> DataFrame:
    """Parse facility ids and return the distinct requests over `CHOICE_COLUMNS` and `columns`."""
    parsed_df = request_log.fillna(
        {item.choice: item.everything for item in FILTERS}
    ).withColumn("facility_id", cells.parse_identifier("facility_id"))
    return parsed_df.select(*CHOICE_COLUMNS, *columns).distinct()


def filter_requested_selections(panel: DataFrame, request_log: DataFrame) -> DataFrame:
    """Keep the panel rows whose selection appears in the request log."""
    return panel.join(parse_requests(request_log), CHOICE_COLUMNS, "left_semi")


def filter_options(clean: DataFrame) -> DataFrame:
    """Return the state, condition and facility id filter options with their sort positions."""

    def build_option(name: str, text: Column, number: Column) -> Column:
        return F.struct(
            F.lit(name).alias("list_name"), text.alias("text"), number.alias("number")
        )

    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("bigint")
    option_structs = F.array(
        build_option("state", F.col("state"), null_number),
        build_option("condition", F.col("condition_name"), null_number),
        build_option("facility", null_text, F.col("facility_id")),
    )
    options = (
        clean.select(F.inline(option_structs))
        .dropna("all", subset=["text", "number"])
        .distinct()
    )
    ranked_df = with_running_aggregates(
        checkpoint_and_measure(options, ["list_name"]),
        F.struct("text", "number"),
        before=count_before(),
    )
    return ranked_df.select(
        "list_name",
        F.coalesce("text", F.col("number").cast("string")).alias("option_value"),
        (F.col("before") + 1).alias("place"),
    )


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Compute row and facility counts, total penalty, mean risk score and mean readmission rate."""
    return aggregate_with_facility_count(kpis, [], **_card_aggregates()).select(
        *_card_columns()
    )


def kpi_cube(kpis: DataFrame) -> DataFrame:
    """Compute the KPI cards for every selection that matches at least one row."""
    condition = F.col(_CONDITION.column)
    all_label = F.lit(_CONDITION.everything)
    cube = _aggregate_by_selection(kpis, _card_aggregates()).filter(
        ~condition.eqNullSafe(all_label)
    )
    return cube.withColumn(_CONDITION.choice, F.nvl(condition, all_label)).select(
        *CHOICE_COLUMNS, *_card_columns()
    )


def _card_aggregates() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "rated": F.count("readmission_rate"),
        "penalties": F.sum(exact.to_cents("penalty_cost")),
        "scores": F.sum(exact.to_cents("risk_score")),
        "rates": F.sum(exact.to_cents("readmission_rate")),
    }


def _card_columns() -> list[Column]:
    return [
        F.col("row_count"),
        F.col("facility_count").alias("hospital_count"),
        (F.col("penalties") / 100).alias("total_penalty"),
        F.try_divide("scores", F.col("row_count") * 100).alias("avg_risk_score"),
        F.try_divide("rates", F.col("rated") * 100).alias("avg_readmission_rate"),
    ]


def _aggregate_by_selection(rows: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Compute `aggs` and `facility_count` by state choice, tier choice and condition (null = all)."""
    condition = F.col(_CONDITION.column)
    partial_aggs = checkpoint(
        rows.groupBy(*_FILTER_COLUMNS).agg(*(aggs[name].alias(name) for name in aggs))
    )
    # Condition names come from the settings, so there are few enough to collect.
    condition_names = [
        name for (name,) in partial_aggs.select(condition).dropna().distinct().collect()
    ]
    rollup_keys = F.array_distinct(F.array(condition, F.lit(None)))
    exploded_df = reduce(_explode_filter_choices, (_STATE, _TIER), partial_aggs)
    return (
        exploded_df.withColumn(_CONDITION.column, F.explode(rollup_keys))
        .unionByName(_facility_counts(rows, condition_names), allowMissingColumns=True)
        .groupBy(_STATE.choice, _TIER.choice, condition)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in (*aggs, "facility_count")
            )
        )
    )


def _facility_counts(rows: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Return partial distinct facility counts for `_aggregate_by_selection` to sum.

    Each facility is reduced to one row per state plus a national row, with a tier bitmask for each
    condition. Facilities with identical bitmasks are counted before the masks are exploded.
    """
    tier_bit = F.call_function(
        "shiftleft", F.lit(1), risk.priority_level(F.col("risk_tier")).cast("int")
    )
    bits = [
        tier_bit,
        *(F.when(F.col(_CONDITION.column) == name, tier_bit) for name in conditions),
    ]
    masks = [f"mask_{i}" for i in range(len(bits))]
    by_state = rows.filter(F.col("facility_id").isNotNull()).groupBy(
        "facility_id", "state"
    )
    by_state = by_state.agg(
        *(F.bit_or(bit).alias(mask) for bit, mask in zip(bits, masks))
    )
    mask_counts = (
        _explode_filter_choices(by_state, _STATE)
        .groupBy("facility_id", _STATE.choice)
        .agg(*(F.bit_or(mask).alias(mask) for mask in masks))
        .groupBy(_STATE.choice, *masks)
        .agg(F.count("*").alias("facility_count"))
    )
    tiers = (
        F.when(F.getbit("mask", F.lit(pos)) == 1, tier)
        for pos, tier in enumerate(TIERS, 1)
    )
    return (
        mask_counts.select("*", F.posexplode(F.array(*masks)).alias("at", "mask"))
        .filter(F.col("mask").isNotNull())
        .select(
            _STATE.choice,
            F.get(F.lit([None, *conditions]).cast("array<string>"), "at").alias(
                _CONDITION.column
            ),
            F.explode(F.array(F.lit(_TIER.everything), *tiers)).alias(_TIER.choice),
            "facility_count",
        )
        .dropna(subset=[_TIER.choice])
    )


def cards_per_request(cube: DataFrame, request_log: DataFrame) -> DataFrame:
    """Look up each request in the KPI cube. Unmatched requests get zero totals and null means."""
    return join_lookup(
        parse_requests(request_log, "request_id"),
        checkpoint_and_measure(cube),
        CHOICE_COLUMNS,
    ).select(
        "request_id",
        F.zeroifnull("total_penalty").alias("total_penalty"),
        "avg_risk_score",
        "avg_readmission_rate",
        F.zeroifnull("hospital_count").alias("hospital_count"),
    )


def condition_breakdown(kpis: DataFrame) -> DataFrame:
    """Compute the mean ratio, total penalty and facility count for each condition."""
    non_null_df = kpis.dropna(subset=[_CONDITION.column])
    condition_totals = aggregate_with_facility_count(
        non_null_df, [_CONDITION.column], **_breakdown_aggregates()
    )
    return condition_totals.select(*_breakdown_columns())


def condition_breakdown_per_selection(kpis: DataFrame) -> DataFrame:
    """Compute the condition breakdown for every selection."""
    condition_totals = _aggregate_by_selection(kpis, _breakdown_aggregates()).dropna(
        subset=[_CONDITION.column]
    )
    return _explode_filter_choices(condition_totals, _CONDITION).select(
        *CHOICE_COLUMNS, *_breakdown_columns()
    )


def _breakdown_aggregates() -> dict[str, Column]:
    penalties = F.sum(exact.to_cents("penalty_cost"))
    return {
        "row_count": F.count("*"),
        "penalties": penalties,
        **totals.partial_sums(RATIO),
    }


def _breakdown_columns() -> list[Column]:
    return [
        F.col(_CONDITION.column),
        totals.Mean.of_parts(F.col("row_count")).half_even(4).alias("avg_ratio"),
        (F.col("penalties") / 100).alias("total_penalty"),
        F.col("facility_count").alias("hospital_count"),
    ]


def tier_counts_per_selection(fact: DataFrame) -> DataFrame:
    """Count rows per tier for every selection, omitting empty tiers and rows with a null tier."""
    counts = (
        fact.filter(F.col("risk_tier").isNotNull()).groupBy(*_FILTER_COLUMNS).count()
    )
    by_tier = explode_selections(counts).groupBy(*CHOICE_COLUMNS, "risk_tier")
    return by_tier.agg(F.sum("count").alias("row_count"))


def _top_high_risk_rows(
    recommendations: DataFrame, group_cols: Sequence[str], limit: int
) -> DataFrame:
    order = [F.desc("risk_score"), *asc_nulls_last(*TIE_BREAK_COLUMNS)]
    return top_n_per_group(
        recommendations.filter(F.col("risk_tier") == HIGH), group_cols, order, limit
    )


def high_risk_table(
    recommendations: DataFrame, group_cols: Sequence[str] = (), limit: int = 20
) -> DataFrame:
    """Return the top HIGH-tier rows by risk score, with their rank and display columns."""
    return select_existing_columns(
        _top_high_risk_rows(recommendations, group_cols, limit),
        (*group_cols, "place", *_TABLE_COLUMNS),
    )


def high_risk_table_per_selection(
    recommendations: DataFrame, limit: int = 20
) -> DataFrame:
    """Build the high-risk table for every selection.

    A row in the top N of a broader selection is also in the top N of its own state and condition,
    so only those candidates are exploded into the broader selections.
    """
    candidates = _top_high_risk_rows(recommendations, _FILTER_COLUMNS, limit)
    return high_risk_table(explode_selections(candidates), CHOICE_COLUMNS, limit)


def join_requested_facility_rows(
    recommendations: DataFrame,
    requests: DataFrame,
    on: Sequence[str] = ("facility_id",),
) -> DataFrame:
    """Join each `parse_requests` row to the requested facility's rows that match its filters."""
    predicates = (
        F.col(item.choice).isin(item.everything, F.col(item.column)) for item in FILTERS
    )
    facility_requests = checkpoint_and_measure(requests.dropna(subset=on))
    return join_many_to_many(recommendations, facility_requests, on).filter(
        reduce(and_, predicates)
    )


def facility_cards(recommendations: DataFrame, request_log: DataFrame) -> DataFrame:
    """Build the cards for each facility request, with metrics formatted for display."""
    return join_requested_facility_rows(
        recommendations, parse_requests(request_log, "request_id", "facility_id")
    ).select(
        "request_id",
        "facility_id",
        "condition_name",
        "risk_tier",
        display.score("risk_score").alias("score_text"),
        display.dollars("penalty_cost").alias("penalty_text"),
        display.percentage("readmission_rate").alias("rate_text"),
        display.rank(STATE_RANK).alias("rank_text"),
        "recommended_action",
    )


def searched_facilities(request_log: DataFrame) -> DataFrame:
    """Return the facility ids that users looked up."""
    return request_log.select(
        cells.parse_identifier("facility_id").alias("facility_id")
    ).dropna()
