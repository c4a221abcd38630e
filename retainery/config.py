"""Frozen configuration: columns, rules and thresholds.

The defaults are the documented settings of the retention workflow.  Every
operator takes these objects as arguments, so a caller can swap rules or
thresholds without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# Canonical lifecycle stage order, used for reports and pair ordering.
STAGES = ("Dormant", "Onboarding", "Active", "At-Risk", "Variable")

# Churn-risk group labels, lowest risk first.
RISK_GROUPS = ("Low Churn Risk", "Medium Churn Risk", "High Churn Risk")

# Raw player columns, in contract order.
RAW_COLUMNS = ("userid", "sum_gamerounds", "retention_1", "retention_7", "version")

# Feature table columns, in contract order.
FEATURE_COLUMNS = RAW_COLUMNS + (
    "sessions_per_day",
    "session_frequency_bin",
    "progression_proxy",
    "engagement_score",
    "lifecycle_stage",
)

# Cox model covariates, in model order.
COX_COVARIATES = ("sessions_per_day", "session_frequency_bin", "version_gate_40")

# Decile labels, lowest first.
DECILE_LABELS = (
    "Bottom 10%", "10-20%", "20-30%", "30-40%", "40-50%",
    "50-60%", "60-70%", "70-80%", "80-90%", "Top 10%",
)

COMPARISON_OPS = ("==", "!=", ">=", "<=", ">", "<")


@dataclass(frozen=True)
class Condition:
    """One test ``column op value``; ``value_from`` names a threshold instead."""

    column: str
    op: str
    value: float | None = None
    value_from: str | None = None


@dataclass(frozen=True)
class StageRule:
    priority: int
    stage: str
    conditions: tuple[Condition, ...] = ()
    is_default: bool = False


@dataclass(frozen=True)
class ActionRule:
    priority: int
    name: str
    lifecycle_stages: tuple[str, ...]
    risk_groups: tuple[str, ...]
    intervention: str
    color_code: str = ""


# Default lifecycle rules, first match wins.
DEFAULT_STAGE_RULES = (
    StageRule(1, "Dormant", (Condition("sessions_per_day", "==", 0.0),)),
    StageRule(2, "Active", (Condition("engagement_score", ">=", 0.7),
                            Condition("retention_7", "==", 1.0))),
    StageRule(3, "Onboarding", (Condition("engagement_score", ">=", 0.4),
                                Condition("retention_1", "==", 1.0),
                                Condition("engagement_score_upper", "<", 0.7))),
    StageRule(4, "At-Risk", (Condition("engagement_score", "<", 0.5),
                             Condition("retention_7", "==", 0.0))),
    StageRule(5, "Variable", (), is_default=True),
)

_ALL_RISK = RISK_GROUPS

# Default action rules, lowest priority number wins.  The intervention texts are
# the configured LiveOps offers of the retention workflow.
DEFAULT_ACTION_RULES = (
    ActionRule(1, "High Priority Reactivation", ("Dormant", "At-Risk"), ("High Churn Risk",),
               "Emergency reactivation — push notification + exclusive limited-time offer"),
    ActionRule(2, "At-Risk Retention", ("At-Risk",), ("Medium Churn Risk", "High Churn Risk"),
               "Retention campaign — personalized reward + daily bonus streak reinstatement"),
    ActionRule(3, "Onboarding Nurture", ("Onboarding",), _ALL_RISK,
               "Onboarding nudge — tutorial completion bonus + first-week milestone reward"),
    ActionRule(4, "Active Growth", ("Active",), ("Medium Churn Risk", "High Churn Risk"),
               "Growth campaign — social challenge invitation + friend referral bonus"),
    ActionRule(5, "Loyalty Reward", ("Active",), ("Low Churn Risk",),
               "Loyalty program — VIP recognition + exclusive content unlock"),
    ActionRule(6, "Monitor and Observe", STAGES, _ALL_RISK,
               "Passive monitoring — standard communications only, no active intervention"),
)

# Owner, main measure and objective of each default action, by rule priority.
ACTION_PLAYBOOK = {
    1: ("LiveOps", "D7 Retention", "Prevent churn before player is permanently lost"),
    2: ("LiveOps", "D7 Retention", "Slow disengagement trajectory before player reaches Dormant"),
    3: ("Growth", "D1 to D7 Retention conversion", "Convert new players to habitual sessions within first 7 days"),
    4: ("LiveOps", "Sessions per week", "Strengthen engagement depth before early risk signals escalate"),
    5: ("CRM", "30-day retention", "Sustain and reward existing healthy engagement — avoid intervention fatigue"),
    6: ("Analytics", "Natural retention rate", "Conserve LiveOps budget — do not intervene without sufficient signal"),
}


@dataclass(frozen=True)
class FeatureConfig:
    observation_days: float = 14.0
    n_bins: int = 5
    session_weight: float = 0.4
    retention_weight: float = 0.3
    progression_weight: float = 0.3
    stage_rules: tuple[StageRule, ...] = DEFAULT_STAGE_RULES


@dataclass(frozen=True)
class SurvivalConfig:
    covariates: tuple[str, ...] = COX_COVARIATES
    prediction_times: tuple[int, ...] = (1, 7)
    risk_cuts: tuple[float, float] = (20.0, 80.0)
    risk_names: tuple[str, str, str] = RISK_GROUPS
    min_events_per_covariate: int = 10
    min_stratum_size: int = 10
    alpha: float = 0.05
    max_iterations: int = 50
    # Newton converges quadratically: after a full step below this size the
    # remaining error is of the order of its square.
    tolerance: float = 1e-6


@dataclass(frozen=True)
class DecisionConfig:
    engagement_weight: float = 0.40
    risk_weight: float = 0.35
    session_weight: float = 0.25
    action_rules: tuple[ActionRule, ...] = DEFAULT_ACTION_RULES
    min_players: int = 100


@dataclass(frozen=True)
class CampaignConfig:
    """What contacting players costs, and the budgets for it, in the currency of the offers."""
    contact_cost: Decimal = Decimal("4.99")
    budgets: tuple[tuple[str, int], ...] = (("conservative", 50_000), ("balanced", 150_000), ("aggressive", 300_000))
    never_contacted: tuple[str, ...] = ("Monitor and Observe",)


@dataclass(frozen=True)
class ExperimentSpec:
    arm_column: str = "version"
    control: str = "gate_30"
    treatment: str = "gate_40"
    outcomes: tuple[str, ...] = ("retention_1", "retention_7")
    primary_outcome: str = "retention_7"
    alpha: float = 0.05
    min_arm_size: int = 100
    max_arm_ratio: float = 3.0
    max_missing_share: float = 0.05
    min_segment_arm_size: int = 30
    dimensions: tuple[str, ...] = ("lifecycle_stage", "risk_group", "action_category", "priority_decile")
    correction: str = "holm"
    global_min_lift: float = 0.02
    global_min_positive_share: float = 0.6
    hold_max_lift: float = 0.01
    practical_lift: float = 0.01
    impact_weights: tuple[float, float, float] = (0.5, 0.3, 0.2)
    impact_lift_scale: float = 0.10
    impact_confidence_constant: float = 0.5
    balance_covariates: tuple[str, ...] = ("sessions_per_day", "engagement_score", "lifecycle_stage")
    balance_threshold: float = 0.25


@dataclass(frozen=True)
class UploadConfig:
    """How the raw upload log becomes one row per player.

    The observation window starts 2026-03-02 00:00 UTC and lasts 14 days; the
    excluded id is the QA test device, whose uploads are not player data.
    """
    window_start: str = "2026-03-02 00:00:00"
    window_days: int = 14
    arms: tuple[str, ...] = ("gate_30", "gate_40")
    excluded_ids: tuple[int, ...] = (777000000000001,)
    # Players first seen from this moment on (UTC) are kept for testing a retrained model.
    test_players_from: str = "2026-03-09 00:00:00"
