"""Row-level programme formulas: risk tier, penalty, risk score, priority and recommended action."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import chain, product

from pyspark.sql import Column
from pyspark.sql import functions as F

from careratio.config import (
    DEFAULT_POLICY,
    HIGH,
    LOW,
    MEDIUM,
    TIERS,
    ActionRule,
    RiskPolicy,
)
from careratio.functions import exact


def translate(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a code in `mapping` by exact match. Return null if it is missing."""
    entries = [F.lit(text) for text in chain.from_iterable(mapping.items())]
    return F.try_element_at(F.create_map(*entries).cast("map<string, string>"), code)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def risk_tier(ratio: Column, policy: RiskPolicy = DEFAULT_POLICY) -> Column:
    """Classify a ratio as LOW, MEDIUM or HIGH (upper bounds inclusive); null if it is 0 or less."""
    return (
        F.when(ratio > policy.high_ratio, HIGH)
        .when(ratio > policy.benchmark, MEDIUM)
        .when(ratio > 0, LOW)
    )


def penalty(
    ratio: Column, flagged_count: Column, policy: RiskPolicy = DEFAULT_POLICY
) -> Column:
    """Return an equal share of the pool scaled by the excess over the benchmark; 0 if no excess.

    Because of this scaling, the penalties in a release do not sum to the penalty pool.
    """
    excess = exact.to_units(ratio) - exact.to_units(policy.benchmark)
    amount = exact.Quotient(
        excess, flagged_count, Fraction(policy.penalty_pool) * exact.UNIT
    )
    return F.when(ratio > policy.benchmark, amount.half_even(2)).otherwise(0.0)


def risk_score(ratio: Column, policy: RiskPolicy = DEFAULT_POLICY) -> Column:
    """Min-max scale the ratio to 0-100 using the policy's fixed floor and ceiling."""
    floor = exact.to_units(policy.score_floor)
    score = exact.percent(
        exact.to_units(ratio) - floor, exact.to_units(policy.score_ceiling) - floor
    )
    return (
        F.when(ratio < policy.score_floor, 0.0)
        .when(ratio > policy.score_ceiling, 100.0)
        .otherwise(score.half_up(1))
    )


def improvement_rate(predicted: Column, expected: Column) -> Column:
    """Return the percentage by which `predicted` exceeds `expected`. Negative is better."""
    base = exact.to_units(expected)
    return F.when(
        expected > 0, exact.percent(exact.to_units(predicted) - base, base).half_up(2)
    )


def priority_level(tier: Column) -> Column:
    """Map a tier to its priority: 1 for HIGH, 2 for MEDIUM, 3 for LOW and 4 otherwise."""
    level = (
        F.when(tier == HIGH, 1)
        .when(tier == MEDIUM, 2)
        .when(tier == LOW, 3)
        .otherwise(4)
    )
    return level.cast("bigint")


def first_matching_rule(
    tier: Column,
    condition: Column,
    rules: Sequence[ActionRule],
    field: str = "action_text",
) -> Column:
    """Return `field` of the matching rule with the lowest `rule_no`, or null if none matches.

    Results are precomputed for every tier and every condition named in the rules, so each row needs
    one lookup and the generated code does not grow with the number of rules.
    """
    sorted_rules = sorted(rules, key=lambda rule: rule.rule_no)
    conditions = sorted({rule.condition_name for rule in rules} - {None})

    def evaluate_rules(
        tier_name: str | None, condition_name: str | None
    ) -> str | int | None:
        matching_rules = (
            rule for rule in sorted_rules if rule.matches(tier_name, condition_name)
        )
        return next((getattr(rule, field) for rule in matching_rules), None)

    lookup_table = [
        evaluate_rules(*key) for key in product([None, *TIERS], [None, *conditions])
    ]
    key = _position(tier, TIERS) * (len(conditions) + 1) + _position(
        condition, conditions
    )
    return F.get(F.lit(lookup_table), key).cast(
        "bigint" if field == "rule_no" else "string"
    )


def _position(value: Column, names: Sequence[str]) -> Column:
    """Return the 1-based index of `value` in `names`, or 0 if it is null or not found."""
    names_array = F.lit(list(names)).cast("array<string>")
    return F.zeroifnull(F.array_position(names_array, value)).cast("int")
