"""Thresholds, code lists and action rules, with the programme's standard values as defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

CURRENT_FISCAL_YEAR = 2026

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"

# Risk tiers in descending order of severity.
TIERS = (HIGH, MEDIUM, LOW)

# Postal codes of the fifty states and the District of Columbia.
STATE_CODES = tuple("""
    AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
    """.split())

# Maps the programme's six measure codes to condition names.
MEASURE_CONDITIONS = {
    "READM-30-AMI-HRRP": "AMI (Heart Attack)",
    "READM-30-CABG-HRRP": "CABG",
    "READM-30-COPD-HRRP": "COPD",
    "READM-30-HF-HRRP": "Heart Failure",
    "READM-30-HIP-KNEE-HRRP": "Hip/Knee Replacement",
    "READM-30-PN-HRRP": "Pneumonia",
}


class ActionRule(NamedTuple):
    """Recommended action for a tier and condition.

    None is a wildcard. The matching rule with the lowest `rule_no` takes precedence.
    """

    rule_no: int
    risk_tier: str | None
    condition_name: str | None
    action_text: str

    def matches(self, tier: str | None, condition: str | None) -> bool:
        """Return whether the rule applies. A None tier or condition matches only a wildcard."""
        return self.risk_tier in (None, tier) and self.condition_name in (
            None,
            condition,
        )


# Placeholder advice that gives only an owner and urgency. Supply clinical advice in your own
# `action_rules` table.
_ADVICE_TEMPLATES = {
    HIGH: "Act now: have the {team} team go through its recent readmissions one by one.",
    MEDIUM: "Watch: ask the {team} team for its readmission count each month.",
    LOW: "On track: nothing is due before the next release.",
    None: "Unassigned: no rule covers this row, so an analyst should pick it up.",
}

# The (tier, condition) of each default rule, in priority order.
_RULE_CASES = (
    (HIGH, "Heart Failure"),
    (HIGH, "COPD"),
    (HIGH, "Pneumonia"),
    (HIGH, "Hip/Knee Replacement"),
    (HIGH, "CABG"),
    (HIGH, "Acute Myocardial Infarction"),
    (MEDIUM, "Heart Failure"),
    (MEDIUM, "COPD"),
    (MEDIUM, "Pneumonia"),
    (MEDIUM, None),
    (LOW, None),
    (None, None),
)

ACTION_RULES = tuple(
    ActionRule(
        rule_no,
        tier,
        condition,
        _ADVICE_TEMPLATES[tier].format(team=condition or "quality"),
    )
    for rule_no, (tier, condition) in enumerate(_RULE_CASES, 1)
)

# Rule 6 never matches because its name for heart attacks differs from MEASURE_CONDITIONS. This
# variant uses the measure's condition name; it is opt-in as it changes published recommendations.
RECONCILED_ACTION_RULES = tuple(
    (
        rule._replace(condition_name=MEASURE_CONDITIONS["READM-30-AMI-HRRP"])
        if rule.rule_no == 6
        else rule
    )
    for rule in ACTION_RULES
)


@dataclass(frozen=True)
class RiskPolicy:
    """Parameters for deriving the risk tier, penalty and score from a ratio.

    Ratios above `benchmark` are penalised, and those above `high_ratio` are HIGH. `penalty_pool`
    is the programme's annual total in dollars. Scores range from 0 at `score_floor` to 100 at
    `score_ceiling`.
    """

    benchmark: float = 1.0
    high_ratio: float = 1.2
    penalty_pool: int = 564_000_000
    score_floor: float = 0.4
    score_ceiling: float = 1.6


@dataclass(frozen=True)
class QualityLimits:
    """Data quality thresholds. A release passes with fewer than `max_issues` issues."""

    max_missing_pct: float = 5.0
    min_ratio: float = 0.0
    max_ratio: float = 5.0
    max_issues: int = 100


@dataclass(frozen=True)
class Settings:
    """Job configuration."""

    states: Sequence[str] = STATE_CODES
    conditions: Mapping[str, str] = field(default_factory=MEASURE_CONDITIONS.copy)
    rules: Sequence[ActionRule] = ACTION_RULES
    policy: RiskPolicy = RiskPolicy()
    limits: QualityLimits = QualityLimits()


DEFAULT_POLICY = RiskPolicy()
DEFAULT_SETTINGS = Settings()
