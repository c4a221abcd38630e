"""Confidence band, design columns, median survival and the Parquet scan,
each against a direct computation."""

import math

import pytest
from pyspark.sql import functions as F

from retainery import queries
from retainery.functions.stats import z_critical
from retainery.operators import survival as SV


def _brute_band(rows, alpha=0.05):
    """Kaplan-Meier with the log-log Greenwood band from (duration, event) pairs."""
    z = z_critical(alpha)
    times = sorted({d for d, _ in rows})
    s, v, out = 1.0, 0.0, {0: (1.0, 1.0, 1.0)}
    for t in times:
        n = sum(1 for d, _ in rows if d >= t)
        d = sum(1 for dd, e in rows if dd == t and e == 1)
        s *= 1.0 - d / n
        if n > d:
            v += d / (n * (n - d))
        if s >= 1.0:
            lo = hi = 1.0
        elif s <= 0.0:
            lo = hi = 0.0
        else:
            spread = z * math.sqrt(v) / math.log(s)
            a, b = s ** math.exp(spread), s ** math.exp(-spread)
            lo, hi = min(a, b), max(a, b)
        out[t] = (s, lo, hi)
    return out


def test_km_confidence_matches_brute_force(spark):
    # Small made-up durations with ties, censoring and an all-censored time.
    rows = [(1, 1), (1, 1), (1, 0), (7, 1), (7, 0), (7, 0), (14, 0), (14, 0), (3, 1), (3, 1), (3, 1), (5, 0)]
    df = spark.createDataFrame(rows, "duration long, event long")
    got = {r.time_days: r for r in SV.km_confidence(df).collect()}
    want = _brute_band(rows)
    assert set(got) == set(want)
    for t, (s, lo, hi) in want.items():
        assert got[t].survival_prob == pytest.approx(s, abs=1e-12)
        assert got[t].ci_lower == pytest.approx(lo, abs=1e-12)
        assert got[t].ci_upper == pytest.approx(hi, abs=1e-12)
        assert got[t].ci_lower <= got[t].survival_prob <= got[t].ci_upper


def test_km_confidence_on_table(spark, sf0001):
    got = queries.km_confidence(spark, sf0001).orderBy("time_days").collect()
    assert got[0].time_days == 0 and got[0].survival_prob == 1.0
    probs = [r.survival_prob for r in got]
    assert probs == sorted(probs, reverse=True)
    assert all(0.0 <= r.ci_lower <= r.survival_prob <= r.ci_upper <= 1.0 for r in got)


def test_cox_design_dummies(spark, sf0001):
    design = queries.cox_design(spark, sf0001)
    assert design.columns == ["userid", "sessions_per_day", "session_frequency_bin", "version_gate_40"]
    players = spark.read.parquet(f"{sf0001}/gate_players.parquet")
    joined = design.join(players, "userid")
    bad = joined.where((F.col("version_gate_40") != (F.col("version") == "gate_40").cast("long"))
                       | (F.abs(F.col("sessions_per_day") - F.col("sum_gamerounds") / 14.0) > 1e-12))
    assert bad.count() == 0
    assert design.count() == players.count()


def test_median_survival_is_first_day_at_or_below_half(spark, sf0001):
    preds = queries.survival_predictions(spark, sf0001)
    med = queries.median_survival(spark, sf0001)
    rows = preds.join(med, "userid").select("survival_prob_day1", "survival_prob_day7",
                                           med["predicted_median_survival"].alias("m")).collect()
    for r in rows:
        if r.survival_prob_day1 <= 0.5:
            assert r.m == 1.0
        elif r.m is not None:
            assert r.m > 1.0


def test_parquet_scan_round_trip(spark, sf0001):
    got = queries.parquet_scan(spark, sf0001)
    want = spark.read.parquet(f"{sf0001}/gate_players.parquet")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
