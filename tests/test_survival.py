import pytest
from pyspark.sql import functions as F

from retainery.operators import survival as SV

# Life table per stage: (events at t=1, events at t=3, censored at t=7).
LIFE = {"Dormant": (3907, 82, 5), "Onboarding": (0, 0, 12933), "Active": (1, 0, 0),
        "At-Risk": (42554, 26889, 0), "Variable": (3574, 0, 244)}


@pytest.fixture(scope="module")
def life(spark):
    parts = []
    for stage, (e1, e3, c7) in LIFE.items():
        for t, e, n in ((1, 1, e1), (3, 1, e3), (7, 0, c7)):
            if n:
                parts.append(spark.range(n).select(F.lit(stage).alias("lifecycle_stage"),
                                                   F.lit(t).cast("long").alias("duration"),
                                                   F.lit(e).cast("long").alias("event")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_duration_event(spark):
    df = spark.createDataFrame([(1, 0, 0), (2, 0, 1), (3, 1, 0), (4, 1, 1)], "userid long, retention_1 long, retention_7 long")
    got = {r.userid: (r.duration, r.event) for r in SV.duration_event(df).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (3, 1), 4: (7, 0)}


def test_km_curves(life):
    curves = SV.km_stratified(life).collect()
    assert len(curves) == 14
    by = {(r.lifecycle_stage, r.time_days): r for r in curves}
    assert by[("Dormant", 1)].survival_prob == pytest.approx(0.021783, abs=1e-6)
    assert by[("Dormant", 7)].survival_prob == pytest.approx(0.001252, abs=1e-6)
    assert by[("At-Risk", 1)].survival_prob == pytest.approx(0.387210, abs=1e-6)
    assert by[("At-Risk", 3)].survival_prob == 0.0
    assert (by[("At-Risk", 3)].ci_lower, by[("At-Risk", 3)].ci_upper) == (0.0, 0.0)
    assert (by[("Onboarding", 7)].ci_lower, by[("Onboarding", 7)].ci_upper) == (1.0, 1.0)
    r = by[("Dormant", 1)]
    assert r.ci_lower < r.survival_prob < r.ci_upper


def test_km_overall_and_summary(life):
    km = {r.time_days: r.survival_prob for r in SV.km_overall(life).collect()}
    assert km[0] == 1.0 and km[7] == pytest.approx(0.146160, abs=1e-6)
    s = SV.survival_summary(life).first()
    assert s.n_events == 77007 and s.median_survival_time == 1
    assert s.final_survival == pytest.approx(0.146160, abs=1e-6)


def test_logrank_pairs(life):
    expected = {"dormant_vs_onboarding": 17339.132515, "dormant_vs_active": 0.022262,
                "dormant_vs_at_risk": 2154.420290, "dormant_vs_variable": 223.201174,
                "onboarding_vs_active": 12933.0, "onboarding_vs_at_risk": 51227.858811,
                "onboarding_vs_variable": 15389.204369, "active_vs_at_risk": 0.631865,
                "active_vs_variable": 0.068252, "at_risk_vs_variable": 1018.335596}
    got = {r.pair_key: r for r in SV.logrank_pairwise(life).collect()}
    assert set(got) == set(expected)
    for k, chi2 in expected.items():
        assert got[k].chi2 == pytest.approx(chi2, abs=1e-6, rel=1e-9)
    assert got["dormant_vs_active"].p_value == pytest.approx(0.881392, abs=1e-6)
    assert got["dormant_vs_variable"].p_value == pytest.approx(1.811959e-50, rel=1e-5)
    assert got["at_risk_vs_variable"].p_value == pytest.approx(1.856966e-223, rel=1e-5)
    adj = SV.logrank_adjusted(SV.logrank_pairwise(life), "holm").collect()
    assert all(r.corrected_p >= r.raw_p for r in adj)
    with pytest.raises(ValueError):
        SV.logrank_adjusted(SV.logrank_pairwise(life), "other")


def test_gate_fails_without_censored(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0, 0), (3, 1, 2.0, 1, 1)],
                               "duration long, event long, sessions_per_day double, session_frequency_bin long, "
                               "version_gate_40 long")
    checks = {r.check: r.passed for r in SV.survival_gate(df).collect()}
    assert checks["has_censored"] is False and checks["durations"] is False
    with pytest.raises(ValueError):
        SV.require_checks(SV.survival_gate(df), "gate")


def test_weighted_summary_and_curve_equal_rows(spark):
    from pyspark.sql import functions as F
    # Made-up durations with ties and censoring, once as rows and once counted.
    rows = [(1, 1)] * 5 + [(1, 0)] * 2 + [(3, 1)] * 4 + [(7, 0)] * 6 + [(7, 1)] * 3 + [(3, 0)]
    data = spark.createDataFrame(rows, "duration long, event long")
    counts = data.groupBy("duration", "event").agg(F.count(F.lit(1)).alias("cnt"))
    assert SV.survival_summary(counts, "cnt").collect() == SV.survival_summary(data).collect()
    key = lambda r: r.time_days
    assert sorted(SV.km_overall(counts, "cnt").collect(), key=key) == sorted(SV.km_overall(data).collect(), key=key)
