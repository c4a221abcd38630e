"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``gate_players``, ``player_uploads``, ``stage_rules``, ``action_rules``,
``artifact_manifest``) and returns a DataFrame.  Queries that write files put
them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .config import RAW_COLUMNS, STAGES, UploadConfig
from .operators import campaigns as CA
from .operators import checks as CK
from .operators import cox as CX
from .operators import decisions as DC
from .operators import experiment as EX
from .operators import features as FE
from .operators import findings as FI
from .operators import monitoring as MO
from .operators import profile as PR
from .operators import robustness as RO
from .operators import survival as SV
from .operators import uploads as UP
from .plans import jobs as JB
from .plans.retraining import model_retraining as retrained_model
from .plans.workflow import PREDICTION_COLUMNS, Workflow
from .session import scratch_path, stored
from .sources import files as IO
from .sources.tables import read_table, table_path
from .streaming.scoring import current_scores, score_uploads
from .streaming.uploads import daily_check_counts


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gate_players")


def _uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The upload log with the columns and types of its files, so that checks see what is there."""
    return spark.read.parquet(table_path(folder, "player_uploads"))


def _flow(spark: SparkSession, folder: str) -> Workflow:
    return Workflow(_players(spark, folder))


# ---------------------------------------------------------------- checks

def schema_contract(spark, folder):
    return CK.schema_contract(_uploads(spark, folder))


def normalize_types(spark, folder):
    return CK.normalize_types(_uploads(spark, folder))


def null_check(spark, folder):
    return CK.null_check(_uploads(spark, folder))


def unique_key_check(spark, folder):
    return CK.unique_key_check(_uploads(spark, folder))


def range_check(spark, folder):
    return CK.range_check(_uploads(spark, folder))


def domain_check(spark, folder):
    return CK.domain_check(_uploads(spark, folder))


def row_gate(spark, folder):
    return CK.row_gate(_uploads(spark, folder), 100)


def upload_validation(spark, folder):
    return CK.upload_validation(_uploads(spark, folder))


def data_quality(spark, folder):
    return PR.data_quality(_uploads(spark, folder))


def experiment_integrity(spark, folder):
    return EX.experiment_integrity(_uploads(spark, folder))


def upload_feature_store(spark, folder):
    """The feature table of the players in the upload log, written for the later phases."""
    players = stored(upload_snapshots(spark, folder), "upload-players")
    return stored(FE.feature_store(players), "upload-features")


def categorical_profile(spark, folder):
    return PR.categorical_profile(_uploads(spark, folder), "version")


def upload_snapshots(spark, folder, config: UploadConfig = UploadConfig()):
    """One clean row per player from the raw upload log: the latest valid
    snapshot inside the observation window, test devices left out."""
    return UP.consolidate_uploads(_uploads(spark, folder), config.window_start, config.window_days,
                                  config.arms, config.excluded_ids)


def _counted_uploads(spark, folder, config: UploadConfig = UploadConfig()):
    return UP.counted_uploads(_uploads(spark, folder), config.window_start, config.window_days, config.arms,
                              config.excluded_ids)


def upload_quarantine(spark, folder, config: UploadConfig = UploadConfig()):
    """Write accepted and rejected uploads as two tables; the rejected ones, with every reason against them."""
    judged = UP.split_uploads(_uploads(spark, folder), config.window_start, config.window_days, config.arms,
                              config.excluded_ids)
    stored(judged.where("reasons = ''").drop("reasons"), "accepted-uploads")
    return stored(judged.where("reasons <> ''"), "rejected-uploads")


def stage_transitions(spark, folder):
    """How players moved between lifecycle stages from their first upload to their latest."""
    return UP.stage_transitions(stored(UP.first_and_latest(_counted_uploads(spark, folder)), "upload-players"))


def contamination_check(spark, folder):
    """Players seen in both arms, and the effect with and without them."""
    return UP.contamination_check(UP.first_and_latest(_counted_uploads(spark, folder)))


def cohort_retention(spark, folder, config: UploadConfig = UploadConfig()):
    """Of the players who joined on a date, how many were active again on each later date."""
    return UP.cohort_retention(_counted_uploads(spark, folder, config), config.window_start, config.window_days)


def distinct_values(spark, folder):
    return FE.distinct_values(_uploads(spark, folder), "version").select("position", "value")


# ---------------------------------------------------------------- features

def sessions_per_day(spark, folder):
    return _players(spark, folder).select("userid", FE.sessions_per_day(F.col("sum_gamerounds")).alias(
        "sessions_per_day"))


def progression_proxy(spark, folder):
    p = _players(spark, folder)
    return p.select("userid", FE.progression_proxy(F.col("sum_gamerounds"), F.col("retention_1"),
                                                   F.col("retention_7")).alias("progression_proxy"))


def quantile_bin(spark, folder):
    p = _players(spark, folder).select("userid", FE.sessions_per_day(F.col("sum_gamerounds")).alias("spd"))
    return FE.quantile_bin(p, "spd", 5, "session_frequency_bin").select("userid", "session_frequency_bin")


def minmax_scale(spark, folder):
    cols = ["sum_gamerounds", "retention_1", "retention_7"]
    return FE.minmax_scale(_players(spark, folder).select("userid", *cols), cols, 0.0)


def engagement_score(spark, folder):
    return _flow(spark, folder).features.select("userid", "engagement_score")


def feature_store(spark, folder):
    return _flow(spark, folder).features


def lifecycle_stage(spark, folder):
    return _flow(spark, folder).features.select("userid", "lifecycle_stage")


def stage_by_rule_table(spark, folder):
    rules = FE.stage_rules_from_table(read_table(spark, folder, "stage_rules"))
    feats = _flow(spark, folder).features
    stage, priority = FE.stage_columns(rules, key=F.col("userid"))
    return feats.select("userid", stage.alias("lifecycle_stage"), priority.alias("rule_priority"))


def rule_filter(spark, folder, priority: int = 2):
    rules = {r.priority: r for r in FE.stage_rules_from_table(read_table(spark, folder, "stage_rules"))}
    return FE.rule_filter(_flow(spark, folder).features, rules[priority]).select("userid")


def segment_filter(spark, folder):
    master = _flow(spark, folder).master
    return FE.segment_filter(master, stages=["At-Risk", "Dormant"], risk_groups=["High Churn Risk"], actions=[],
                             arm="gate_40")


def dataset_characteristics(spark, folder):
    return PR.dataset_characteristics(_players(spark, folder))


def numeric_profile(spark, folder):
    return PR.numeric_profile(_flow(spark, folder).features)


def ordinal_profile(spark, folder):
    return PR.ordinal_profile(_flow(spark, folder).feature_counts, weight="cnt")


def lifecycle_distribution(spark, folder):
    return PR.lifecycle_distribution(_flow(spark, folder).feature_counts, weight="cnt")


def retention_by_arm(spark, folder):
    return PR.retention_by_arm(_players(spark, folder))


def clipped_histogram(spark, folder):
    return PR.clipped_histogram(_players(spark, folder))


def box_stats(spark, folder):
    return PR.box_stats(_flow(spark, folder).feature_counts, weight="cnt")


# ---------------------------------------------------------------- survival

def duration_event(spark, folder):
    return SV.duration_event(_players(spark, folder))


def survival_dataset(spark, folder):
    return _flow(spark, folder).survival_data


def survival_gate(spark, folder):
    return SV.survival_gate(_flow(spark, folder).survival_data)


def events_per_covariate(spark, folder):
    return SV.events_per_covariate(SV.duration_event(_players(spark, folder)))


def km_overall(spark, folder):
    return SV.km_overall(SV.duration_event(_players(spark, folder)))


def km_stratified(spark, folder):
    return SV.km_stratified(_flow(spark, folder).survival_counts, weight="cnt")


def km_confidence(spark, folder):
    """Overall survival curve with its 95% log-log confidence band."""
    return SV.km_confidence(SV.duration_event(_players(spark, folder)))


def survival_summary(spark, folder):
    return SV.survival_summary(SV.duration_event(_players(spark, folder)))


def logrank_pairwise(spark, folder):
    return SV.logrank_pairwise(_flow(spark, folder).survival_counts, weight="cnt")


def logrank_adjusted(spark, folder, method: str = "none"):
    return SV.logrank_adjusted(SV.logrank_pairwise(_flow(spark, folder).survival_counts, weight="cnt"), method)


def design_rank(spark, folder):
    r = CX.design_rank(_flow(spark, folder).collapsed)
    return spark.createDataFrame([(r["n_rows"], r["n_covariates"], r["rank"], r["full_rank"], r["constant_columns"])],
                                 "n_rows bigint, n_covariates bigint, rank bigint, full_rank boolean, "
                                 "constant_columns string")


def cox_design(spark, folder):
    """Per player Cox covariates: session rate, frequency bin and arm dummies."""
    design = SV.cox_design_columns()
    return _flow(spark, folder).features.select("userid", *[c.alias(n) for n, c in design.items()])


def cox_fit(spark, folder):
    return CX.model_table(spark, _flow(spark, folder).model)


def hazard_ratios(spark, folder):
    return CX.hazard_ratios(CX.model_table(spark, _flow(spark, folder).model))


def cox_fit_stats(spark, folder):
    return CX.cox_fit_stats(spark, _flow(spark, folder).model)


def concordance_index(spark, folder):
    wf = _flow(spark, folder)
    return CX.concordance_index(wf.collapsed, wf.model)


def ph_test(spark, folder):
    wf = _flow(spark, folder)
    return CX.ph_test(wf.collapsed, wf.model)


def strongest_risk_driver(spark, folder):
    return CX.strongest_risk_driver(hazard_ratios(spark, folder))


def partial_hazard(spark, folder):
    return _flow(spark, folder).combined.select("userid", "partial_hazard")


def median_survival(spark, folder):
    """Per player predicted median survival: the first observed day whose
    survival probability is at most one half, else null."""
    return _flow(spark, folder).combined.select("userid", "predicted_median_survival")


def risk_groups(spark, folder):
    return _flow(spark, folder).combined.select("userid", "risk_group")


def survival_predictions(spark, folder):
    return _flow(spark, folder).predictions


def survival_curve_check(spark, folder):
    wf = _flow(spark, folder)
    return SV.survival_curve_check(SV.km_stratified(wf.survival_counts, weight="cnt"), wf.predictions)


# ---------------------------------------------------------------- decisions

def player_profiles(spark, folder):
    wf = _flow(spark, folder)
    return DC.player_profiles(wf.features, wf.predictions)


def priority_score(spark, folder):
    return _flow(spark, folder).decided.select("userid", "priority_score")


def assign_actions(spark, folder):
    return _flow(spark, folder).decided.select("userid", "action_category", "rule_priority", "intervention")


def action_by_rule_table(spark, folder):
    rules = DC.action_rules_from_table(read_table(spark, folder, "action_rules"))
    acts = DC.action_columns(rules)
    return _flow(spark, folder).combined.select("userid", *[acts[k].alias(k) for k in
                                                            ("action_category", "rule_priority", "intervention")])


def player_decisions(spark, folder):
    return _flow(spark, folder).decisions()


def segment_summary(spark, folder):
    return _flow(spark, folder).segment_summary()


def segment_mix(spark, folder):
    wf = _flow(spark, folder)
    wf.decisions()  # enforces the minimum number of players
    return DC.segment_mix(wf.decision_counts, weight="cnt")


def rule_audit(spark, folder):
    return DC.rule_audit(_flow(spark, folder).decisions())


def priority_band(spark, folder):
    return DC.priority_band(_flow(spark, folder).decisions())


def priority_deciles(spark, folder):
    return DC.priority_deciles(_flow(spark, folder).decisions())


def decision_kpis(spark, folder):
    wf = _flow(spark, folder)
    wf.decisions()  # enforces the minimum number of players
    return DC.decision_kpis(wf.decision_counts, weight="cnt")


def top_action_segments(spark, folder):
    return DC.top_action_segments(_flow(spark, folder).segment_summary())


def score_density(spark, folder):
    wf = _flow(spark, folder)
    wf.decisions()  # enforces the minimum number of players
    return PR.score_density(wf.decision_counts, weight="cnt")


def preview(spark, folder):
    cols = ["userid", "lifecycle_stage", "risk_group", "priority_score", "action_category"]
    return PR.preview(_flow(spark, folder).decisions(), cols, 15)


def action_playbook(spark, folder):
    """Per action: its players, intervention, owner, main measure and objective."""
    return CA.action_playbook(_flow(spark, folder).segment_summary())


def outreach_plan(spark, folder):
    """Write the list of players to contact, most urgent first, as far as the budgets reach."""
    wf = _flow(spark, folder)
    return stored(CA.outreach_plan(wf.decisions(), wf.decision_counts, "cnt"), "contact-list")


def rule_change_impact(spark, folder):
    """How the proposed rules in the two rule tables would change players' stages and actions."""
    stages = FE.stage_rules_from_table(read_table(spark, folder, "stage_rules"))
    actions = DC.action_rules_from_table(read_table(spark, folder, "action_rules"))
    return CA.rule_change_impact(_flow(spark, folder).decision_counts, stages, actions, "cnt")


# ---------------------------------------------------------------- dashboard

def master_players(spark, folder):
    return _flow(spark, folder).master


def player_lookup(spark, folder, userid: int | None = None):
    wf = _flow(spark, folder)
    if userid is None:
        userid = _players(spark, folder).agg(F.min("userid")).first()[0]
    return DC.player_lookup(wf.master, userid)


def journey_flows(spark, folder):
    return PR.journey_flows(_flow(spark, folder).decision_counts, weight="cnt")


def survival_kpis(spark, folder):
    return PR.survival_kpis(_flow(spark, folder).decision_counts, weight="cnt")


def best_survival_segment(spark, folder):
    return PR.best_survival_segment(_flow(spark, folder).master)


def category_share(spark, folder):
    master = _flow(spark, folder).master
    return PR.category_share(master, ("lifecycle_stage", "risk_group", "action_category", "version"))


def correlation_matrix(spark, folder):
    return PR.correlation_matrix(_flow(spark, folder).decision_counts, weight="cnt")


def grouped_histogram(spark, folder):
    return PR.grouped_histogram(_flow(spark, folder).decision_counts, weight="cnt")


# ---------------------------------------------------------------- experiment

def experiment_dataset(spark, folder):
    return _flow(spark, folder).experiment_data


def covariate_balance(spark, folder):
    return EX.covariate_balance(_flow(spark, folder).experiment_data)


def treatment_effects(spark, folder):
    return EX.treatment_effects(_players(spark, folder))


def chi_square(spark, folder):
    return EX.chi_square(_players(spark, folder))


def fisher_exact(spark, folder):
    return EX.fisher_exact(_players(spark, folder))


def segment_effects(spark, folder):
    return EX.segment_effects(_flow(spark, folder).segments)


def significance_tests(spark, folder):
    return EX.significance_tests(_flow(spark, folder).segments)


def _test_family(spark, folder) -> DataFrame:
    tests = EX.significance_tests(_flow(spark, folder).segments)
    return tests.select(F.concat_ws("|", "dimension", "segment", "outcome").alias("test_id"),
                        F.col("raw_p").alias("p"))


def holm_adjust(spark, folder):
    return EX.holm_adjust(_test_family(spark, folder))


def bh_adjust(spark, folder):
    return EX.bh_adjust(_test_family(spark, folder))


def effects_with_tests(spark, folder):
    return EX.effects_with_tests(_flow(spark, folder).segments)


def decision_evaluation(spark, folder):
    return EX.decision_evaluation(_flow(spark, folder).segments)


def deployment_decision(spark, folder):
    wf = _flow(spark, folder)
    return EX.deployment_decision(wf.overall, wf.segments)


def recommendation_confidence(spark, folder):
    return EX.recommendation_confidence(_flow(spark, folder).overall)


def target_segments(spark, folder):
    wf = _flow(spark, folder)
    verdict = EX.deployment_decision(wf.overall, wf.segments).first()["decision"]
    return EX.target_segments(verdict, wf.segments)


def overall_impact(spark, folder):
    wf = _flow(spark, folder)
    return EX.overall_impact(wf.overall, wf.n_players())


def segment_impact(spark, folder):
    wf = _flow(spark, folder)
    return EX.segment_impact(wf.segments, wf.n_players())


def top_segments_by_priority(spark, folder):
    wf = _flow(spark, folder)
    return EX.top_segments_by_priority(EX.segment_impact(wf.segments, wf.n_players()))


def top_segments_by_impact(spark, folder):
    wf = _flow(spark, folder)
    return EX.top_segments_by_impact(EX.segment_impact(wf.segments, wf.n_players()))


def segment_effect_report(spark, folder):
    return EX.segment_effect_report(_flow(spark, folder).segments)


def lift_by_decile(spark, folder):
    return EX.lift_by_decile(_flow(spark, folder).segments)


def experiment_overview(spark, folder):
    """Overall day-1 and day-7 effects with the chosen test's p-value."""
    out = EX.overall_frame(_players(spark, folder))
    return out.select("outcome", *EX.EFFECT_COLUMNS, "chi2", "test", "p_value")


def segment_bootstrap(spark, folder):
    """Bootstrap intervals for the lift of every segment."""
    return MO.segment_bootstrap(_flow(spark, folder).segments)


def effect_sensitivity(spark, folder, config: UploadConfig = UploadConfig()):
    """The effect among uploading players under other assumptions about missing outcomes, and without extreme players."""
    cleaned = UP.cleaned_uploads(_uploads(spark, folder), config.window_start, config.window_days, config.excluded_ids)
    return RO.effect_sensitivity(UP.players_with_gaps(cleaned, config.arms))


def sample_size_check(spark, folder):
    """Whether each part of the experiment has enough players to find a lift worth having."""
    return RO.sample_size_check(_flow(spark, folder).experiment_counts, "cnt")


def verdict_reasons(spark, folder):
    """The reasons behind the deployment verdict and its confidence grade."""
    wf = _flow(spark, folder)
    return FI.verdict_reasons(wf.overall, wf.segments)


def analysis_caveats(spark, folder):
    """What the four phases left out or doubt."""
    wf = _flow(spark, folder)
    return FI.analysis_caveats(wf.experiment_data, wf.experiment_counts, CX.ph_test(wf.collapsed, wf.model), "cnt", wf.spec,
                               wf.survival_config.min_stratum_size)


# ---------------------------------------------------------------- monitoring

def live_risk_scoring(spark, folder):
    """Score players from the upload stream with the churn model of the experiment's players."""
    path = scratch_path(spark, "live-scores")
    source = f"{table_path(folder, 'player_uploads')}*"  # a pattern may name a single file, too
    score_uploads(spark, source, f"{path}/scores", f"{path}/progress", _flow(spark, folder).score)
    return current_scores(spark.read.parquet(f"{path}/scores"), PREDICTION_COLUMNS[1:])


def prediction_monitor(spark, folder):
    """Predicted against observed survival of the players in the upload log."""
    return MO.prediction_monitor(live_risk_scoring(spark, folder), upload_snapshots(spark, folder))


def model_retraining(spark, folder, config: UploadConfig = UploadConfig()):
    """Train the churn model again on newer players, compare both on later ones and write the better model."""
    early = F.col("first.uploaded_at") < F.to_timestamp(F.lit(f"{config.test_players_from}+00:00"))
    players = stored(UP.first_and_latest(_counted_uploads(spark, folder, config)).select(
        "userid", *[F.col(f"latest.{c}").alias(c) for c in RAW_COLUMNS[1:]], early.alias("early")), "upload-players")
    return retrained_model(_flow(spark, folder), Workflow(players.where("early").select(*RAW_COLUMNS)),
                           players.where("not early"), scratch_path(spark, "churn-model"))


def interim_looks(spark, folder, config: UploadConfig = UploadConfig()):
    """The running experiment at the end of each day, with its stopping boundary."""
    return MO.interim_looks(_counted_uploads(spark, folder, config), config.window_start, config.window_days)


# ---------------------------------------------------------------- sources and sinks

def parquet_scan(spark, folder):
    """The experiment export read back as a phase output would be, by path."""
    from .sources.tables import parquet_scan as scan, table_path
    return scan(spark, table_path(folder, "gate_players"))


def table_fingerprint(spark, folder):
    return IO.table_fingerprint(_players(spark, folder))


def parquet_sink_verified(spark, folder):
    return IO.parquet_sink_verified(_players(spark, folder), scratch_path(spark, "parquet_sink"))


def csv_export(spark, folder):
    dist = PR.lifecycle_distribution(_flow(spark, folder).feature_counts, weight="cnt").select(
        "lifecycle_stage", "n_players", "pct")
    path = scratch_path(spark, "lifecycle_csv")
    order = [F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("lifecycle_stage"))]
    IO.csv_export(dist, path, single_file=True, order=order)
    back = IO.read_csv_in_file_order(spark, path, "lifecycle_stage string, n_players bigint, pct double")
    return back.select("file_row", "lifecycle_stage", "n_players", "pct")


_REPORT_VALUES = T.StructType([T.StructField("lift", T.DoubleType()), T.StructField("p_value", T.DoubleType())])


def json_report_sink(spark, folder):
    effects = EX.effects_with_tests(_flow(spark, folder).segments)
    path = IO.json_report_sink(effects, scratch_path(spark, "effects_report"))
    return IO.json_report_scan(spark, path, ("dimension", "segment", "outcome"), _REPORT_VALUES)


_SCAN_VALUES = T.StructType([T.StructField(n, t) for n, t in (
    ("lift", T.DoubleType()), ("n_control", T.LongType()), ("n_treatment", T.LongType()),
    ("p_value", T.DoubleType()), ("significant", T.BooleanType()))])


def json_report_scan(spark, folder):
    effects = EX.effects_with_tests(_flow(spark, folder).segments)
    fields = [f.name for f in _SCAN_VALUES.fields]
    path = IO.json_report_sink(effects, scratch_path(spark, "effects_report"), fields=fields)
    return IO.json_report_scan(spark, path, ("dimension", "segment", "outcome"), _SCAN_VALUES)


# ---------------------------------------------------------------- jobs

def feature_job(spark, folder):
    return JB.feature_job(spark, _players(spark, folder), scratch_path(spark, "feature_job"))


def survival_job(spark, folder):
    return JB.survival_job(spark, _flow(spark, folder).features, scratch_path(spark, "survival_job"))


def decision_job(spark, folder):
    wf = _flow(spark, folder)
    return JB.decision_job(spark, wf.features, wf.predictions, scratch_path(spark, "decision_job"))


def experiment_job(spark, folder):
    wf = _flow(spark, folder)
    return JB.experiment_job(spark, wf.features, wf.predictions, wf.decisions(),
                             scratch_path(spark, "experiment_job"))


def all_phases(spark, folder):
    return JB.all_phases(spark, _players(spark, folder), scratch_path(spark, "all_phases"))


def upload_checks_daily(spark, folder):
    """Failed cell checks of the upload log per arrival day in UTC."""
    return daily_check_counts(_uploads(spark, folder))
