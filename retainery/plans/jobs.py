"""The four phase jobs, each reading the verified outputs of the one before.

Every run writes into a fresh run folder under ``out_dir`` and then records its
artifacts in the manifest, so a rerun replaces the current outputs without
deleting anything.  Each job validates its inputs before writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (FEATURE_COLUMNS, RAW_COLUMNS, STAGES, DecisionConfig, ExperimentSpec, FeatureConfig,
                      SurvivalConfig)
from ..operators import checks as CK
from ..operators import cox as CX
from ..operators import decisions as DC
from ..operators import experiment as EX
from ..operators import features as FE
from ..operators import profile as PR
from ..operators import survival as SV
from ..sources import files as IO
from ..sources import manifest as MF
from ..session import materialize, stored
from ..sources.tables import PLAYER_SCHEMA

MAIN_OUTPUT = {1: "feature_store", 2: "survival_predictions", 3: "player_decisions", 4: "deployment_decision"}


def _run_dir(out_dir: str, phase: int) -> str:
    return f"{out_dir.rstrip('/')}/phase{phase}/run-{uuid.uuid4().hex[:12]}"


def _verify_phase(spark: SparkSession, out_dir: str, phase: int) -> bool:
    current = MF.read_manifest(spark, out_dir).where(F.col("phase") == phase)
    if current.limit(1).count() == 0:
        return False
    return all(r["ok"] for r in MF.manifest_verify(spark, current).collect())


def _require_verified(spark: SparkSession, out_dir: str, phase: int) -> None:
    if not _verify_phase(spark, out_dir, phase):
        raise ValueError(f"phase {phase} outputs do not match the manifest")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw export with the explicit player schema."""
    return spark.read.schema(PLAYER_SCHEMA).parquet(path)


# ---------------------------------------------------------------- phase 1

def feature_job(spark: SparkSession, raw: DataFrame, out_dir: str,
                config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Validate the raw export, derive and profile features, write and record them."""
    CK.require_valid(CK.upload_validation(raw), "raw player validation")
    players = CK.normalize_types(raw).select(*RAW_COLUMNS)
    features = FE.feature_store(players, config)
    run = _run_dir(out_dir, 1)
    fs_path = f"{run}/feature_store"
    features.write.mode("errorifexists").parquet(fs_path)
    written = spark.read.parquet(fs_path)
    prof = f"{run}/data_profile"
    IO.write_report(PR.numeric_profile(written), f"{prof}/numeric")
    IO.write_report(PR.categorical_profile(written, "version").unionByName(
        PR.categorical_profile(written, "lifecycle_stage")), f"{prof}/categorical")
    IO.write_report(PR.ordinal_profile(written), f"{prof}/ordinal")
    IO.write_report(PR.data_quality(written), f"{prof}/quality")
    dist = PR.lifecycle_distribution(written)
    IO.write_report(dist, f"{prof}/lifecycle_distribution")
    csv_path = f"{run}/lifecycle_distribution"
    IO.csv_export(dist.select("lifecycle_stage", "n_players", "pct"), csv_path, single_file=True,
                  order=[F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("lifecycle_stage"))])
    IO.write_report(IO.table_fingerprint(raw), f"{run}/raw_players")
    n = written.count()
    MF.record(spark, out_dir, [
        MF.describe_artifact(spark, 1, "feature_store", fs_path, written, rows=n),
        MF.describe_artifact(spark, 1, "data_profile", prof),
        MF.describe_artifact(spark, 1, "raw_players", f"{run}/raw_players"),
        MF.describe_artifact(spark, 1, "lifecycle_distribution", csv_path, rows=len(STAGES)),
    ])
    _require_verified(spark, out_dir, 1)
    return written


# ---------------------------------------------------------------- phase 2

def survival_job(spark: SparkSession, features: DataFrame, out_dir: str,
                 config: SurvivalConfig = SurvivalConfig()) -> DataFrame:
    """Gates, curves, log-rank tests, Cox model and per-player predictions."""
    if set(features.columns) != set(FEATURE_COLUMNS):
        raise ValueError("feature table must have exactly the ten feature columns")
    data = SV.survival_dataset(features)
    SV.require_checks(SV.survival_gate(data, config.covariates, config), "survival gate")
    # Players counted by (stage, covariates, duration, event), checkpointed: the
    # curves, log-rank tests, summary and Cox model all read this bounded table
    # instead of rescanning player rows.
    counts = materialize(data.groupBy("lifecycle_stage", *config.covariates, "duration", "event").agg(
        F.count(F.lit(1)).alias("cnt")))
    collapsed = CX.collapse(counts, config.covariates, "cnt")
    model = CX.cox_fit(collapsed, config.covariates, config)
    baseline = CX.baseline_hazard(collapsed, model)
    cuts = CX.risk_cuts(collapsed, model, config.risk_cuts)
    run = _run_dir(out_dir, 2)
    curves_path, preds_path = f"{run}/survival_curves", f"{run}/survival_predictions"
    SV.km_stratified(counts, alpha=config.alpha, weight="cnt").write.mode("errorifexists").parquet(curves_path)
    CX.survival_predictions(data, model, baseline, cuts, config).write.mode("errorifexists").parquet(preds_path)
    predictions = spark.read.parquet(preds_path)
    summary = f"{run}/cox_model_summary"
    IO.write_report(CX.hazard_ratios(CX.model_table(spark, model), config.alpha), f"{summary}/hazard_ratios")
    IO.write_report(CX.cox_fit_stats(spark, model), f"{summary}/fit_stats")
    IO.write_report(CX.concordance_index(collapsed, model), f"{summary}/concordance")
    diag = f"{run}/survival_diagnostics"
    IO.write_report(SV.survival_summary(counts, "cnt"), f"{diag}/summary")
    IO.write_report(SV.logrank_pairwise(counts, weight="cnt"), f"{diag}/logrank")
    IO.write_report(CX.ph_test(collapsed, model, config.alpha), f"{diag}/ph_test")
    IO.write_report(SV.survival_curve_check(spark.read.parquet(curves_path), predictions), f"{diag}/curve_check")
    MF.record(spark, out_dir, [
        MF.describe_artifact(spark, 2, "survival_curves", curves_path, spark.read.parquet(curves_path)),
        MF.describe_artifact(spark, 2, "survival_predictions", preds_path, predictions, rows=model.n_observations),
        MF.describe_artifact(spark, 2, "cox_model_summary", summary),
        MF.describe_artifact(spark, 2, "survival_diagnostics", diag),
    ])
    return predictions


# ---------------------------------------------------------------- phase 3

def decision_job(spark: SparkSession, features: DataFrame, predictions: DataFrame, out_dir: str,
                 config: DecisionConfig = DecisionConfig()) -> DataFrame:
    """Checked join, priority score, one action per player, summary and audit."""
    profiles = stored(DC.player_profiles(features, predictions), "profiles")
    surplus = predictions.count() - profiles.count()
    if surplus:
        raise ValueError(f"{surplus} predictions have no feature row")
    decisions = DC.player_decisions(profiles, config)
    run = _run_dir(out_dir, 3)
    path = f"{run}/player_decisions"
    decisions.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    IO.write_report(DC.segment_summary(written, config.action_rules), f"{run}/segment_summary")
    IO.write_report(DC.segment_mix(written), f"{run}/segment_mix")
    IO.write_report(DC.rule_audit(written, config.action_rules), f"{run}/decision_rules")
    MF.record(spark, out_dir, [
        MF.describe_artifact(spark, 3, "player_decisions", path, written),
        MF.describe_artifact(spark, 3, "segment_summary", f"{run}/segment_summary"),
        MF.describe_artifact(spark, 3, "segment_mix", f"{run}/segment_mix"),
        MF.describe_artifact(spark, 3, "decision_rules", f"{run}/decision_rules"),
    ])
    return written


# ---------------------------------------------------------------- phase 4

def experiment_dataset(features: DataFrame, predictions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left joins on userid keeping the feature table's value of shared columns,
    plus the priority decile."""
    f = features.select("userid", "version", "retention_1", "retention_7", "lifecycle_stage", "sessions_per_day",
                        "engagement_score")
    p = predictions.select("userid", "risk_group", "partial_hazard", "survival_prob_day7")
    d = decisions.select("userid", "priority_score", "action_category")
    joined = stored(f.join(p, "userid", "left").join(d, "userid", "left"), "experiment")
    edges = DC.decile_edges(joined)
    return joined.withColumn("priority_decile", DC.decile_columns(edges)["priority_decile"])


def experiment_job(spark: SparkSession, features: DataFrame, predictions: DataFrame, decisions: DataFrame,
                   out_dir: str, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Validate the split, estimate and test lifts, and issue the verdict."""
    data = experiment_dataset(features, predictions, decisions)
    validation = EX.experiment_integrity(data, spec)
    EX.require_integrity(validation)
    overall = EX.overall_frame(data, spec)
    segments = EX.segment_frame(data, spec)
    decision = EX.deployment_decision(overall, segments, spec)
    confidence = EX.recommendation_confidence(overall, spec)
    n_players = data.where(F.col(spec.arm_column).isin(spec.control, spec.treatment)).count()
    verdict_row = decision.first()
    conf_row = confidence.first()
    run = _run_dir(out_dir, 4)
    IO.write_report(validation, f"{run}/experiment_validation")
    IO.write_report(EX.covariate_balance(data, spec), f"{run}/covariate_balance")
    IO.write_report(overall.select("outcome", *EX.EFFECT_COLUMNS, "chi2", "p_value", "test"),
                    f"{run}/overall_treatment_effects")
    IO.write_report(EX.segment_effects(segments), f"{run}/segment_level_effects")
    IO.write_report(EX.significance_tests(segments, spec.alpha), f"{run}/statistical_tests")
    IO.write_report(EX.decision_evaluation(segments), f"{run}/decision_evaluation")
    IO.write_report(decision, f"{run}/rollout_recommendations/verdict")
    IO.write_report(confidence, f"{run}/rollout_recommendations/confidence")
    IO.write_report(EX.target_segments(verdict_row["decision"], segments, spec),
                    f"{run}/rollout_recommendations/targets")
    impact = EX.overall_impact(overall, n_players)
    IO.write_report(impact, f"{run}/business_impact_summary/overall")
    IO.write_report(EX.segment_impact(segments, n_players, spec), f"{run}/business_impact_summary/segments")
    expected = impact.where(F.col("outcome") == spec.primary_outcome).first()["expected_retained"]
    result = spark.createDataFrame(
        [(verdict_row["decision"], conf_row["confidence"], verdict_row["lift"], verdict_row["p_value"],
          verdict_row["significant"], verdict_row["share_positive"], expected)],
        "decision string, confidence string, lift double, p_value double, significant boolean, "
        "share_positive_segments double, expected_retained_players double")
    verdict_path = f"{run}/deployment_decision"
    IO.write_report(result, verdict_path)
    MF.record(spark, out_dir, [MF.describe_artifact(spark, 4, name, f"{run}/{name}") for name in (
        "experiment_validation", "covariate_balance", "overall_treatment_effects", "segment_level_effects",
        "statistical_tests", "decision_evaluation", "rollout_recommendations", "business_impact_summary")]
        + [MF.describe_artifact(spark, 4, "deployment_decision", verdict_path, rows=1)])
    return result


# ---------------------------------------------------------------- all phases

def _artifact(spark: SparkSession, out_dir: str, phase: int, name: str) -> str:
    row = MF.read_manifest(spark, out_dir).where((F.col("phase") == phase) & (F.col("name") == name)).first()
    if row is None:
        raise ValueError(f"no recorded {name} for phase {phase}")
    return row["path"]


def _is_current(spark: SparkSession, out_dir: str, phase: int, raw: DataFrame) -> bool:
    """The phase's outputs verify, and what they were made from has not changed since:
    the raw rows for phase 1, the outputs of every earlier phase for the others."""
    if not _verify_phase(spark, out_dir, phase):
        return False
    entries = MF.read_manifest(spark, out_dir)
    if phase == 1:
        before = entries.where("phase = 1 AND name = 'raw_players'").first()
        return before is not None and (spark.read.json(before["path"]).first()["content_hash"]
                                       == IO.table_fingerprint(raw).first()["content_hash"])
    made, inputs = entries.agg(F.min(F.when(F.col("phase") == phase, F.col("created_at"))),
                               F.max(F.when(F.col("phase") < phase, F.col("created_at")))).first()
    return inputs <= made


def all_phases(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Run the phases in order, each from the verified outputs of the one before.

    A phase whose outputs verify against the manifest and whose input is unchanged is
    skipped, so a rerun after a stop resumes where it stopped and gives the same rows,
    and new raw players or a phase that was run again bring the later phases up to date.
    """
    results = []
    for phase in (1, 2, 3, 4):
        if not _is_current(spark, out_dir, phase, raw):
            if phase == 1:
                feature_job(spark, raw, out_dir)
            elif phase == 2:
                survival_job(spark, spark.read.parquet(_artifact(spark, out_dir, 1, "feature_store")), out_dir)
            elif phase == 3:
                decision_job(spark, spark.read.parquet(_artifact(spark, out_dir, 1, "feature_store")),
                             spark.read.parquet(_artifact(spark, out_dir, 2, "survival_predictions")), out_dir)
            else:
                experiment_job(spark, spark.read.parquet(_artifact(spark, out_dir, 1, "feature_store")),
                               spark.read.parquet(_artifact(spark, out_dir, 2, "survival_predictions")),
                               spark.read.parquet(_artifact(spark, out_dir, 3, "player_decisions")), out_dir)
        verified = _verify_phase(spark, out_dir, phase)
        main = MAIN_OUTPUT[phase]
        path = _artifact(spark, out_dir, phase, main)
        rows = spark.read.json(path).count() if phase == 4 else spark.read.parquet(path).count()
        results.append((phase, main, rows, verified))
        if not verified:
            break
    return spark.createDataFrame(results, "phase bigint, main_output string, rows bigint, verified boolean")
