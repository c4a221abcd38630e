import pytest
from pyspark.sql import functions as F

from retainery.config import ExperimentSpec
from retainery.operators import experiment as EX
from tests.conftest import expand_counts


@pytest.fixture(scope="module")
def arm_counts(spark):
    # Published arm counts of the day-7 outcome.
    return expand_counts(spark, [("gate_30", 8502, 44700), ("gate_40", 8279, 45489)])


def test_published_effects(arm_counts):
    r = EX.treatment_effects(arm_counts).where(F.col("outcome") == "retention_7").first()
    assert (r.n_control, r.n_treatment) == (44700, 45489)
    assert r.lift == pytest.approx(-0.008201, abs=1e-6)
    assert r.relative_lift == pytest.approx(-0.043119, abs=1e-6)
    assert r.se == pytest.approx(0.002592, abs=1e-6)
    assert r.ci_lower == pytest.approx(-0.013282, abs=1e-6)
    assert r.ci_upper == pytest.approx(-0.003121, abs=1e-6)
    assert r.cohens_h == pytest.approx(-0.0211, abs=1e-4)


def test_published_tests(arm_counts):
    c = EX.chi_square(arm_counts).where(F.col("outcome") == "retention_7").first()
    assert c.chi2 == pytest.approx(10.013167, abs=1e-6)
    assert c.p_value == pytest.approx(0.001554, abs=1e-6)
    assert c.valid
    f = EX.fisher_exact(arm_counts).where(F.col("outcome") == "retention_7").first()
    assert f.p_value == pytest.approx(0.001591, abs=1e-6)


def test_fisher_used_for_small_expected_counts(spark):
    df = expand_counts(spark, [("gate_30", 1, 30), ("gate_40", 6, 30)])
    over = EX.overall_frame(df).where(F.col("outcome") == "retention_7").first()
    assert over.test == "fisher"
    assert over.p_value == pytest.approx(0.102790, abs=1e-6)
    assert EX.chi_square(df).first().p_value == pytest.approx(0.044352, abs=1e-6)


def test_fisher_matches_brute_force(spark):
    import math
    cases = [(3, 12, 9, 14), (0, 5, 4, 7), (10, 10, 1, 25), (7, 40, 33, 41)]
    for a, nc, c, nt in cases:
        df = expand_counts(spark, [("gate_30", a, nc), ("gate_40", c, nt)])
        got = EX.fisher_exact(df).first().p_value
        k, n = a + c, nc + nt

        def pmf(x):
            return math.comb(nc, x) * math.comb(nt, k - x) / math.comb(n, k)
        obs = pmf(a)
        want = sum(pmf(x) for x in range(max(0, k - nt), min(nc, k) + 1) if pmf(x) <= obs * (1 + 1e-7))
        assert got == pytest.approx(min(1.0, want), rel=1e-9, abs=1e-12)


def test_degenerate_segment_gives_p_one(spark):
    df = expand_counts(spark, [("gate_30", 0, 40), ("gate_40", 0, 40)])
    over = EX.overall_frame(df).first()
    assert over.test == "none" and over.raw_p == 1.0
    assert over.relative_lift is None


def test_swapping_arms_negates_lift(spark):
    df = expand_counts(spark, [("gate_30", 120, 400), ("gate_40", 150, 420)])
    swapped = df.withColumn("version", F.when(F.col("version") == "gate_30", "gate_40").otherwise("gate_30"))
    a = EX.treatment_effects(df).where(F.col("outcome") == "retention_7").first().lift
    b = EX.treatment_effects(swapped).where(F.col("outcome") == "retention_7").first().lift
    assert a == pytest.approx(-b, abs=1e-6)


def test_holm_and_bh(spark):
    tests = spark.createDataFrame([(f"t{i}", p) for i, p in enumerate([0.01, 0.03, 0.05, 0.08, 0.12])],
                                  "test_id string, p double")
    holm = [r.p_adjusted for r in EX.holm_adjust(tests).orderBy("test_id").collect()]
    bh = [r.p_adjusted for r in EX.bh_adjust(tests).orderBy("test_id").collect()]
    assert holm == pytest.approx([0.05, 0.12, 0.15, 0.16, 0.16])
    assert bh == pytest.approx([0.05, 0.075, 0.083333, 0.10, 0.12], abs=1e-6)
    with pytest.raises(ValueError):
        EX.adjust_p(tests, "bonferroni-ish")


def test_holm_ties_and_monotone(spark):
    ps = [0.2, 0.01, 0.01, 0.04, 0.5, 0.04]
    tests = spark.createDataFrame([(f"t{i}", p) for i, p in enumerate(ps)], "test_id string, p double")
    rows = EX.holm_adjust(tests).collect()
    by_p = {}
    for r in rows:
        assert r.p_adjusted >= r.p
        by_p.setdefault(r.p, set()).add(r.p_adjusted)
    assert all(len(v) == 1 for v in by_p.values())
    ordered = [next(iter(by_p[p])) for p in sorted(by_p)]
    assert ordered == sorted(ordered)


def _verdict(spark, p, lift, share):
    overall = spark.createDataFrame([("retention_7", lift, p)], "outcome string, lift double, p_value double")
    n_pos = round(share * 10)
    segs = spark.createDataFrame([("retention_7", 0.01 if i < n_pos else -0.01) for i in range(10)],
                                 "outcome string, lift double")
    return EX.deployment_decision(overall, segs).first().decision


def test_verdict_branches(spark):
    assert _verdict(spark, 0.001, 0.03, 0.7) == "DEPLOY GLOBALLY"
    assert _verdict(spark, 0.001, 0.015, 0.7) == "TARGETED DEPLOYMENT"
    assert _verdict(spark, 0.001, 0.03, 0.5) == "TARGETED DEPLOYMENT"
    assert _verdict(spark, 0.2, 0.03, 0.7) == "DO NOT DEPLOY"
    assert _verdict(spark, 0.001, 0.005, 0.7) == "DO NOT DEPLOY"


def test_published_verdict_and_confidence(arm_counts):
    overall = EX.overall_frame(arm_counts)
    segs = arm_counts.sparkSession.createDataFrame([("retention_7", -0.01)], "outcome string, lift double")
    d = EX.deployment_decision(overall, segs).first()
    assert d.decision == "DO NOT DEPLOY"
    c = EX.recommendation_confidence(overall).first()
    assert (c.p_points, c.width_points, c.effect_points, c.confidence) == (1, 1, 0, "Low")
    impact = EX.overall_impact(overall, 90189).where(F.col("outcome") == "retention_7").first()
    assert impact.expected_retained == pytest.approx(-739.64, abs=0.01)


def test_integrity_failures(spark):
    small = expand_counts(spark, [("gate_30", 5, 50), ("gate_40", 5, 60)]).withColumn("userid", F.monotonically_increasing_id())
    checks = {r.check: r.passed for r in EX.experiment_integrity(small).collect()}
    assert checks["min_size"] is False and checks["arms"] is True
    uneven = expand_counts(spark, [("gate_30", 5, 110), ("gate_40", 5, 400)]).withColumn(
        "userid", F.monotonically_increasing_id())
    checks = {r.check: r.passed for r in EX.experiment_integrity(uneven).collect()}
    assert checks["ratio"] is False
    with pytest.raises(ValueError):
        EX.require_integrity(EX.experiment_integrity(uneven))


def test_segments_drop_small_arms(spark):
    big = expand_counts(spark, [("gate_30", 20, 100), ("gate_40", 30, 100)]).withColumn("lifecycle_stage", F.lit("A"))
    small = expand_counts(spark, [("gate_30", 2, 10), ("gate_40", 3, 40)]).withColumn("lifecycle_stage", F.lit("B"))
    spec = ExperimentSpec(dimensions=("lifecycle_stage", "absent_dimension"))
    frame = EX.segment_frame(big.unionByName(small), spec)
    segs = {r.segment for r in frame.collect()}
    assert segs == {"A"}
