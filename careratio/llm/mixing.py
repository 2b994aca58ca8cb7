"""Sample a corpus to match target token shares using iterative proportional fitting.

See Deming and Stephan, "On a Least Squares Adjustment of a Sampled Frequency Table When the
Expected Marginal Totals are Known" (1940). Tokens are summed for each *cell*, a combination of
dimension values such as source, language and topic. Each cell's sampling probability is then scaled
to meet the targets of each dimension in turn, until convergence. Probabilities are capped at 1, so
a value with fewer tokens than its target is sampled in full.

Only DataFrame functions are used, and the cell table is never collected to the driver.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careratio.llm.frames import skew_left_join, unique_column_name
from careratio.operators.joins import join_lookup
from careratio.operators.sizing import (
    TASK_BYTES,
    get_byte_limit,
    checkpoint_and_measure,
)
from careratio.sources.scratch import checkpoint

# The fit has converged once an iteration reallocates at most this fraction of the sample's tokens.
TOLERANCE = 5e-4
MAX_ITERATIONS = 200

# A target is missed if its total absolute deviation exceeds this fraction of the sample's tokens.
MAX_TARGET_DEVIATION = 0.02

_CONVERGENCE_CHECK_INTERVAL = 4


@dataclass(frozen=True)
class Target:
    """The target token distribution over one dimension's values, proportional to `weights`.

    Values missing from `weights`, including null, get the `default` weight. Without `weights`, a
    value's weight is its token count raised to `exponent`: 1 preserves the corpus distribution and
    0 makes it uniform. Weights are normalized over the values present in the corpus.
    """

    weights: Mapping[object, float] | None = None
    default: float = 0.0
    exponent: float = 1.0

    def __post_init__(self):
        if min([self.default, *(self.weights or {}).values()]) < 0:
            raise ValueError("A target weight cannot be negative")

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the weight of a dimension value, given its token count in the corpus."""
        if not self.weights:
            return F.pow(token_count, self.exponent)
        map_entries = (
            (F.lit(key), F.lit(float(weight))) for key, weight in self.weights.items()
        )
        explicit_weight = F.try_element_at(
            F.create_map(*chain.from_iterable(map_entries)), value
        )
        return F.coalesce(explicit_weight, F.lit(float(self.default)))


def word_count(text: Column | str) -> Column:
    """Count words split on ASCII whitespace, as a proxy for tokens. Return 0 for null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def minhash_topic(text: Column | str, num_topics: int) -> Column:
    """Return the MinHash bucket of a text's long words, as a topic id for unlabelled corpora.

    The more long words two texts share, the more likely they are to get the same id. The result is
    null if the text has no word of at least eight letters.
    """
    words = F.regexp_extract_all(text, F.lit(r"(?<!\p{L})\p{L}{8,}+"), 0)
    min_hash = F.array_min(F.transform(words, lambda word: F.xxhash64(F.lower(word))))
    return F.pmod(min_hash, F.lit(num_topics)).cast("int")


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each `cell` with its row `count`, total `tokens` and fitted sampling `probability`.

    `docs` must have `n_tokens` and a column for each target. `token_share` is the fraction of all
    tokens to sample. If targets conflict, the last one takes precedence. A fit that does not
    converge within `max_sweeps` iterations, or converges but misses a target, is returned with a
    warning.
    """
    if not 0 < token_share <= 1:
        raise ValueError("The share of tokens to sample must be above 0 and at most 1")
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    cell_table = checkpoint_and_measure(
        docs.groupBy(_cell_key(targets).alias("cell")).agg(
            F.count("*").alias("count"), token_sum
        )
    )
    fits_in_one_task = cell_table.size_bytes <= get_byte_limit(
        docs.sparkSession, TASK_BYTES
    )

    def with_group_total(
        cells: DataFrame, group_key: Column, amount_sql: str
    ) -> DataFrame:
        """Set `total` to the sum of `amount_sql` over the cells with the same `group_key`."""
        keyed = cells.withColumns(
            {"key": F.struct(group_key.alias("value")), "amount": F.expr(amount_sql)}
        )
        if fits_in_one_task:
            return keyed.withColumn(
                "total", F.sum("amount").over(Window.partitionBy("key"))
            )
        keyed = checkpoint(keyed.drop("total"))
        return skew_left_join(
            keyed, keyed.groupBy("key").agg(F.sum("amount").alias("total")), "key"
        )

    def coalesce_if_small(cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if fits_in_one_task else cells

    dimensions = [F.col("cell")[name] for name in targets]
    cells = with_group_total(coalesce_if_small(cell_table.frame), F.lit(0), "tokens")
    cells = cells.withColumn("budget", F.col("total") * token_share)
    for index, (dimension, target) in enumerate(zip(dimensions, targets.values())):
        cells = with_group_total(cells, dimension, "tokens")
        cells = cells.withColumn("weight", target.weight(dimension, F.col("total")))
        cells = with_group_total(cells, F.lit(0), "weight * try_divide(tokens, total)")
        cells = cells.withColumn(
            f"goal_{index}", F.expr("budget * try_divide(weight, total)")
        )

    cells = cells.withColumn("probability", F.lit(float(token_share)))
    for _ in range(0, max_sweeps, _CONVERGENCE_CHECK_INTERVAL):
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            cells = cells.withColumn("earlier", F.col("probability"))
            for index, dimension in enumerate(dimensions):
                rescaled_sql = f"least(zeroifnull(probability * try_divide(goal_{index}, total)), 1)"
                cells = with_group_total(cells, dimension, "probability * tokens")
                cells = cells.withColumn("probability", F.expr(rescaled_sql))
        cells = coalesce_if_small(checkpoint(cells))
        relative_change = F.expr(
            "zeroifnull(sum(abs(probability - earlier) * try_divide(tokens, budget)))"
        )
        if cells.agg(relative_change).first()[0] <= tolerance:
            for name, deviation in _find_missed_targets(cells, targets):
                warnings.warn(
                    f"The mixture misses its {name} target by {deviation:.0%}",
                    stacklevel=2,
                )
            break
    else:
        warnings.warn(
            f"The mixture has not settled after {max_sweeps} sweeps", stacklevel=2
        )
    # Round away floating-point noise, which depends on the order of summation.
    return cells.select(
        "cell", "count", "tokens", F.round("probability", 9).alias("probability")
    )


def mix(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """Add `probability` and `sampled` columns. `docs` is read twice, so it should be materialized.

    Sampling uses a hash of `doc_id` and `seed`, so it is deterministic, and rows with the same id
    (including null) get the same random value. Null is a distinct dimension value, and a null or
    negative `n_tokens` is treated as 0. A dimension value with no tokens is never sampled.
    """
    return _drawn(docs, targets, token_share, seed, "probability", "sampled")


def filter_sampled(
    docs: DataFrame, targets: Mapping[str, Target], token_share: float, seed: int = 0
) -> DataFrame:
    """Return the rows that `mix` samples, with their original columns unchanged."""
    probability_col = unique_column_name(docs, "probability")
    sampled_col = unique_column_name(docs, "sampled")
    flagged = _drawn(docs, targets, token_share, seed, probability_col, sampled_col)
    return flagged.filter(sampled_col).drop(probability_col, sampled_col)


def _find_missed_targets(
    cells: DataFrame, targets: Mapping[str, Target]
) -> list[tuple[str, float]]:
    """Return (dimension, deviation) where expected tokens deviate beyond `MAX_TARGET_DEVIATION`."""

    def compute_deviations(index: int, name: str) -> DataFrame:
        deviation_sql = f"try_divide(abs(max(goal_{index}) - sum(probability * tokens)), max(budget))"
        # Skip values with no tokens, since their share was redistributed to the others.
        by_value = cells.filter("tokens > 0").groupBy(F.col("cell")[name])
        return by_value.agg(F.expr(deviation_sql).alias("gap")).select(
            F.lit(name).alias("dimension"), "gap"
        )

    deviations = reduce(
        DataFrame.union,
        (compute_deviations(*indexed_name) for indexed_name in enumerate(targets)),
    )
    total_deviations = deviations.groupBy("dimension").agg(F.sum("gap").alias("miss"))
    return sorted(
        total_deviations.filter(F.col("miss") > MAX_TARGET_DEVIATION).collect()
    )


def _cell_key(targets: Mapping[str, Target]) -> Column:
    """Build a null-safe join key from the dimensions. Nulls compare equal inside a struct."""
    return F.struct(*targets)


def _drawn(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int,
    probability_col: str,
    sampled_col: str,
) -> DataFrame:
    join_key = unique_column_name(docs, "cell")
    cells = checkpoint_and_measure(
        calibrate(docs, targets, token_share).withColumnRenamed("cell", join_key)
    )
    probabilities = cells.bounding(
        cells.frame.select(join_key, F.col("probability").alias(probability_col))
    )
    keyed = docs.drop(probability_col).withColumn(join_key, _cell_key(targets))
    random_value = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
    joined = join_lookup(keyed, probabilities, [join_key], counts=cells.frame).drop(
        join_key
    )
    return joined.withColumn(sampled_col, random_value < F.col(probability_col))
