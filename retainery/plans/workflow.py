"""The chained workflow: raw players -> features -> survival -> decisions -> experiment.

Two observations keep the chain at one scan of the player table for statistics:

* Every derived per-player quantity (features, hazard, survival, priority,
  action, decile) is a deterministic function of the four raw values
  ``(sum_gamerounds, version, retention_1, retention_7)`` plus a few fitted
  scalars.  So the player table is first counted by those four values (the
  *profile counts*: bounded by the distinct round counts, not by players) and
  checkpointed.  Quantile edges, the Cox fit, priority bounds, decile edges and
  all experiment counts are computed from the profile counts with weights.
* Per-player outputs (features, predictions, decisions) are then a map-only
  projection of the player table with those scalars as literals, so phases add
  columns in place instead of joining.

The phase jobs in ``jobs`` instead read each other's written outputs and use the
checked joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import RAW_COLUMNS, DecisionConfig, ExperimentSpec, FeatureConfig, SurvivalConfig
from ..functions.stats import round_half_even
from ..operators import cox as CX
from ..operators import decisions as DC
from ..operators import experiment as EX
from ..operators import features as FE
from ..operators import survival as SV
from ..operators.churn_model import ChurnModel
from ..session import materialize

PREDICTION_COLUMNS = ("userid", "sessions_per_day", "session_frequency_bin", "version_gate_40", "partial_hazard",
                      "survival_prob_day1", "survival_prob_day7", "predicted_median_survival", "risk_group")
MASTER_COLUMNS = ("userid", "sum_gamerounds", "retention_1", "retention_7", "version", "sessions_per_day",
                  "session_frequency_bin", "progression_proxy", "engagement_score", "lifecycle_stage",
                  "partial_hazard", "survival_prob_day1", "survival_prob_day7", "predicted_median_survival",
                  "risk_group", "priority_score", "action_category", "intervention")
EXPERIMENT_COLUMNS = ("userid", "version", "retention_1", "retention_7", "lifecycle_stage", "sessions_per_day",
                      "engagement_score", "risk_group", "partial_hazard", "survival_prob_day7", "priority_score",
                      "action_category", "priority_decile")
WEIGHT = "cnt"


@dataclass
class SurvivalFit:
    collapsed: DataFrame
    model: CX.CoxModel
    baseline: list
    cuts: list


@dataclass
class Workflow:
    """Lazily built stages of the chain over one raw player table."""

    raw: DataFrame
    features_config: FeatureConfig = field(default_factory=FeatureConfig)
    survival_config: SurvivalConfig = field(default_factory=SurvivalConfig)
    decision_config: DecisionConfig = field(default_factory=DecisionConfig)
    spec: ExperimentSpec = field(default_factory=ExperimentSpec)
    _cache: dict = field(default_factory=dict)

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # ------------------------------------------------------------ profile counts

    @property
    def profile_counts(self) -> DataFrame:
        """Players counted by the four raw values; the only statistics scan."""
        def build():
            keys = [c for c in RAW_COLUMNS if c != "userid"]
            return materialize(self.raw.groupBy(*keys).agg(F.count(F.lit(1)).alias(WEIGHT)))
        return self._get("profile_counts", build)

    @property
    def feature_stats(self) -> dict:
        return self._get("feature_stats", lambda: FE.feature_stats(self.profile_counts, self.features_config, WEIGHT))

    def _derive(self, frame: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        return FE.derive_features(frame, self.feature_stats, self.features_config, keep)

    @property
    def feature_counts(self) -> DataFrame:
        """The feature columns per distinct raw profile, with its player count in
        ``cnt``: what count-only reports aggregate instead of player rows."""
        return self._get("feature_counts", lambda: self._derive(self.profile_counts, (WEIGHT,)))

    # ------------------------------------------------------------ phase 1

    @property
    def features(self) -> DataFrame:
        return self._get("features", lambda: self._derive(self.raw))

    @property
    def survival_data(self) -> DataFrame:
        return self._get("survival_data", lambda: SV.survival_dataset(self.features))

    @property
    def survival_counts(self) -> DataFrame:
        """Players counted by (stage, duration, event) through the profile counts:
        the input of the curves and log-rank tests, bounded by the distinct raw
        profiles rather than by players."""
        def build():
            d, e = SV.duration_event_columns(F.col("retention_1"), F.col("retention_7"))
            derived = self._derive(self.profile_counts, (WEIGHT,))
            return derived.select("lifecycle_stage", d.alias("duration"), e.alias("event"), WEIGHT)
        return self._get("survival_counts", build)

    # ------------------------------------------------------------ phase 2

    @staticmethod
    def _design(frame: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        d, e = SV.duration_event_columns(F.col("retention_1"), F.col("retention_7"))
        design = SV.cox_design_columns()
        return frame.withColumns({**design, "duration": d, "event": e}).select(*design, "duration", "event", *keep)

    @property
    def collapsed(self) -> DataFrame:
        """Players counted by (covariates, duration, event): a projection of the
        checkpointed profile counts.  Its rows are already distinct raw profiles,
        and every Cox statistic is a weighted sum, so no second grouping or
        checkpoint is needed."""
        return self._get("collapsed", lambda: self._design(self._derive(self.profile_counts, (WEIGHT,)), (WEIGHT,)))

    @property
    def model(self) -> CX.CoxModel:
        return self._get("model", lambda: CX.cox_fit(self.collapsed, self.survival_config.covariates,
                                                      self.survival_config))

    @property
    def baseline(self) -> list:
        """Breslow baseline at every observed duration; only predictions need it."""
        return self._get("baseline", lambda: CX.baseline_hazard(self.collapsed, self.model))

    @property
    def cuts(self) -> list:
        """Partial-hazard percentiles splitting the risk groups; only predictions need them."""
        return self._get("cuts", lambda: CX.risk_cuts(self.collapsed, self.model, self.survival_config.risk_cuts))

    @property
    def fit(self) -> SurvivalFit:
        return SurvivalFit(self.collapsed, self.model, self.baseline, self.cuts)

    def _predict(self, frame: DataFrame) -> DataFrame:
        design = SV.cox_design_columns()
        return CX.prediction_columns(frame.withColumn("version_gate_40", design["version_gate_40"]),
                                     self.model, self.baseline, self.cuts, self.survival_config)

    @property
    def churn_model(self) -> ChurnModel:
        return ChurnModel(self.features_config.observation_days, self.feature_stats["edges"], self.model, self.baseline, self.cuts)

    def score(self, players: DataFrame) -> DataFrame:
        """Add the predictions to players that took no part in the training.

        Bin edges, coefficients, baseline and risk cuts stay those of this workflow's own players;
        only rounds and arm are looked at."""
        return self.churn_model.score(players, self.survival_config)

    @property
    def combined(self) -> DataFrame:
        """Feature columns plus every prediction column, one row per player."""
        return self._get("combined", lambda: self._predict(self.features))

    @property
    def predictions(self) -> DataFrame:
        return self.combined.select(*PREDICTION_COLUMNS)

    @property
    def profiles(self) -> DataFrame:
        return self.combined.select(*DC.PROFILE_FEATURES, *DC.PROFILE_PREDICTIONS)

    # ------------------------------------------------------------ phase 3

    @property
    def _cube_combined(self) -> DataFrame:
        return self._get("cube_combined", lambda: self._predict(self._derive(self.profile_counts, (WEIGHT,))))

    @property
    def priority_bounds(self) -> dict:
        return self._get("bounds", lambda: DC.priority_bounds(self._cube_combined))

    def _decide(self, frame: DataFrame) -> DataFrame:
        score = DC.priority_column(self.priority_bounds, self.decision_config)
        return frame.withColumn("priority_score", score).withColumns(
            DC.action_columns(self.decision_config.action_rules))

    @property
    def decided(self) -> DataFrame:
        """The combined frame plus priority score, action and intervention."""
        return self._get("decided", lambda: self._decide(self.combined))

    def n_players(self) -> int:
        return self._get("n_players", lambda: int(self.profile_counts.agg(F.sum(WEIGHT)).first()[0] or 0))

    def decisions(self, check_size: bool = True) -> DataFrame:
        if check_size and self.n_players() < self.decision_config.min_players:
            raise ValueError(f"{self.n_players()} players is below the minimum of "
                             f"{self.decision_config.min_players}")
        return self._rounded(self.decided).select(*DC.DECISION_COLUMNS)

    @staticmethod
    def _rounded(decided: DataFrame) -> DataFrame:
        return decided.withColumns({c: round_half_even(F.col(c), 6)
                                    for c in ("engagement_score", "sessions_per_day", "survival_prob_day7")})

    def segment_summary(self) -> DataFrame:
        """The summary of the decisions table, from the profile counts."""
        self.decisions()  # enforces the minimum number of players
        return DC.segment_summary(self._rounded(self._cube_decided), self.decision_config.action_rules, WEIGHT)

    @property
    def master(self) -> DataFrame:
        return self.decided.select(*MASTER_COLUMNS)

    # ------------------------------------------------------------ phase 4

    @property
    def _cube_decided(self) -> DataFrame:
        return self._get("cube_decided", lambda: self._decide(self._cube_combined))

    @property
    def decision_counts(self) -> DataFrame:
        """Features, predictions and decisions per distinct raw profile, with its
        player count in ``cnt``."""
        return self._cube_decided

    @property
    def deciles(self) -> list:
        return self._get("deciles", lambda: DC.decile_edges(self._cube_decided, weight=WEIGHT))

    def _with_decile(self, frame: DataFrame) -> DataFrame:
        return frame.withColumn("priority_decile", DC.decile_columns(self.deciles)["priority_decile"])

    @property
    def experiment_data(self) -> DataFrame:
        return self._get("experiment_data",
                         lambda: self._with_decile(self.decided).select(*EXPERIMENT_COLUMNS))

    @property
    def experiment_counts(self) -> DataFrame:
        """What the experiment compares, per distinct raw profile, with its player count in ``cnt``."""
        return self._with_decile(self._cube_decided)

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: EX.segment_frame(self.experiment_counts, self.spec, WEIGHT))

    @property
    def overall(self) -> DataFrame:
        return self._get("overall", lambda: EX.overall_frame(self.experiment_counts, self.spec, WEIGHT))
