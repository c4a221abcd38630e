from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.operators.findings import analysis_caveats


def test_reasons_agree_with_the_verdict(spark, sf0001):
    rows = Q.verdict_reasons(spark, sf0001).collect()
    verdict, grade = Q.deployment_decision(spark, sf0001).first(), Q.recommendation_confidence(spark, sf0001).first()
    effect = Q.treatment_effects(spark, sf0001).where("outcome = 'retention_7'").first()
    assert [(r.position, r.part, r.reason) for r in rows] == [
        (1, "summary", "summary"), (2, "decision", "significance"), (3, "decision", "lift"), (4, "decision", "positive_segments"),
        (5, "confidence", "p_value"), (6, "confidence", "interval_width"), (7, "confidence", "effect_size")]
    assert [r.verdict for r in rows] == [verdict.decision] * 4 + [grade.confidence] * 3
    assert [r.value for r in rows] == [None, verdict.p_value, effect.lift, verdict.share_positive, verdict.p_value,
                                       effect.ci_upper - effect.ci_lower, abs(effect.cohens_h)]
    assert [r.supports for r in rows] == [None, verdict.p_value < 0.05, effect.lift >= 0.02, verdict.share_positive >= 0.6,
                                          grade.p_points > 0, grade.width_points > 0, grade.effect_points > 0]
    assert verdict.decision in rows[0].sentence and ("not negative" in rows[0].sentence) == (effect.lift >= 0)


def test_every_kind_of_caveat(spark):
    rows = [(arm, day, day, stage, "r", action, "d", 1.0, n) for arm, day, stage, action, n in (
        ("gate_30", 0, "Active", "a", 40), ("gate_40", 1, "Active", "a", 40), ("gate_30", 0, "Dormant", "b", 9))]
    profiles = spark.createDataFrame(rows, "version string, retention_1 long, retention_7 long, lifecycle_stage string, risk_group string, "
                                           "action_category string, priority_decile string, engagement_score double, cnt long")
    players = profiles.withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("cnt").cast("int")))).drop("_", "cnt")
    hazards = spark.createDataFrame([("x", 0.01, True), ("y", 0.6, False)], "covariate string, p_value double, violated boolean")
    assert sorted(map(tuple, analysis_caveats(players, profiles, hazards, "cnt").collect()), key=str) == sorted([
        ("small_stratum", "Dormant", None, 9.0), ("skipped_covariate", "sessions_per_day", "absent", None),
        ("skipped_covariate", "engagement_score", "constant", None), ("skipped_covariate", "lifecycle_stage", "not_numeric", None),
        ("dropped_segment", "Dormant", "lifecycle_stage", 0.0), ("dropped_segment", "b", "action_category", 0.0),
        ("hazards_not_proportional", "x", None, 0.01)], key=str)


def test_segment_filter_keeps_all_columns(spark, sf0001):
    master, found = Q.master_players(spark, sf0001), Q.segment_filter(spark, sf0001)
    wanted = [r for r in master.collect() if r.lifecycle_stage in ("At-Risk", "Dormant") and r.risk_group == "High Churn Risk"
              and r.version == "gate_40"]
    assert found.columns == master.columns and len(found.columns) == 18
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted))
