import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainery.operators import cox as CX
from retainery.operators import features as FE
from retainery.operators import survival as SV

PLAYERS_VIEW = """
WITH o AS (
  SELECT o_custkey,
         CASE WHEN o_orderstatus = 'F' THEN floor(o_totalprice / 10000) ELSE 0 END AS rounds,
         year(o_orderdate) * 12 + month(o_orderdate)
           - min(year(o_orderdate) * 12 + month(o_orderdate)) OVER (PARTITION BY o_custkey) AS age
  FROM orders)
SELECT c_custkey AS userid,
       CAST(coalesce(sum(rounds), 0) AS BIGINT) AS sum_gamerounds,
       CAST(max(CASE WHEN age BETWEEN 1 AND 5 THEN 1 ELSE 0 END) AS BIGINT) AS retention_1,
       CAST(max(CASE WHEN age BETWEEN 30 AND 31 THEN 1 ELSE 0 END) AS BIGINT) AS retention_7,
       CASE WHEN c_custkey % 2 = 0 THEN 'gate_30' ELSE 'gate_40' END AS version
FROM customer LEFT JOIN o ON o_custkey = c_custkey
GROUP BY c_custkey
"""


def _players_view(spark, folder):
    spark.read.parquet(f"{folder}/customer.parquet").createOrReplaceTempView("customer")
    spark.read.parquet(f"{folder}/orders.parquet").createOrReplaceTempView("orders")
    return spark.sql(PLAYERS_VIEW)


def test_fit_on_players_view(spark, sf001):
    data = SV.survival_dataset(FE.feature_store(_players_view(spark, sf001)))
    collapsed = CX.collapse(data)
    model = CX.cox_fit(collapsed)
    assert model.coef == pytest.approx((-0.040701, 0.027682, 0.048471), abs=1e-6)
    assert model.log_likelihood == pytest.approx(-8890.0720, abs=1e-4)
    stats = CX.cox_fit_stats(spark, model).first()
    assert stats.aic == pytest.approx(2 * 8890.0720 + 6, abs=1e-3)


def _naive_efron_ll(x, dur, ev, beta):
    eta = x @ beta
    w = np.exp(eta)
    ll = 0.0
    for t in np.unique(dur[ev == 1]):
        dead = (dur == t) & (ev == 1)
        risk = dur >= t
        d = dead.sum()
        ll += eta[dead].sum()
        s0, e0 = w[risk].sum(), w[dead].sum()
        for l in range(d):
            ll -= math.log(s0 - l / d * e0)
    return ll


def _random_data(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 30, n) / 14.0
    x2 = rng.integers(0, 5, n)
    x3 = rng.integers(0, 2, n)
    risk = 0.08 * x1 - 0.2 * x2 + 0.3 * x3
    dur = np.where(rng.random(n) < 0.5 + 0.1 * np.tanh(risk), 1, np.where(rng.random(n) < 0.5, 3, 7))
    ev = np.where(dur == 7, 0, 1)
    ev[(dur == 3) & (rng.random(n) < 0.2)] = 0
    rows = [(int(i), float(a), int(b), int(c), int(d), int(e)) for i, (a, b, c, d, e)
            in enumerate(zip(x1, x2, x3, dur, ev))]
    df = spark.createDataFrame(rows, "userid long, sessions_per_day double, session_frequency_bin long, "
                                     "version_gate_40 long, duration long, event long")
    return df, np.column_stack([x1, x2, x3]).astype(float), dur, ev


def test_fit_against_naive_efron(spark):
    df, x, dur, ev = _random_data(spark)
    model = CX.cox_fit(CX.collapse(df))
    beta = np.array(model.coef)
    assert model.log_likelihood == pytest.approx(_naive_efron_ll(x, dur, ev, beta), rel=1e-10)
    for j in range(3):
        h = 1e-5
        up, down = beta.copy(), beta.copy()
        up[j] += h
        down[j] -= h
        grad = (_naive_efron_ll(x, dur, ev, up) - _naive_efron_ll(x, dur, ev, down)) / (2 * h)
        assert abs(grad) < 1e-4


def test_concordance_brute_force(spark):
    df, x, dur, ev = _random_data(spark, n=150, seed=3)
    collapsed = CX.collapse(df)
    model = CX.cox_fit(collapsed)
    got = CX.concordance_index(collapsed, model).first()
    h = np.exp((x - np.array(model.means)) @ np.array(model.coef))
    adm = conc = tied = 0
    for i in range(len(h)):
        if ev[i] != 1:
            continue
        for j in range(len(h)):
            if dur[j] > dur[i] or (dur[j] == dur[i] and ev[j] == 0):
                adm += 1
                if h[i] > h[j]:
                    conc += 1
                elif h[i] == h[j]:
                    tied += 1
    assert (got.n_admissible, got.n_concordant, got.n_tied_risk) == (adm, conc, tied)
    assert got.concordance == pytest.approx((conc + tied / 2) / adm)


def test_predictions_and_risk_groups(spark):
    df, x, dur, ev = _random_data(spark, n=300, seed=11)
    collapsed = CX.collapse(df)
    model = CX.cox_fit(collapsed)
    base = CX.baseline_hazard(collapsed, model)
    cuts = CX.risk_cuts(collapsed, model)
    preds = CX.survival_predictions(df, model, base, cuts).collect()
    hs = np.array([r.partial_hazard for r in preds])
    assert np.all(hs > 0)
    p20, p80 = np.percentile(hs, [20, 80])
    assert cuts == pytest.approx([p20, p80], rel=1e-12)
    for r in preds:
        assert r.survival_prob_day7 <= r.survival_prob_day1 + 1e-12
        want = "Low Churn Risk" if r.partial_hazard <= cuts[0] else (
            "Medium Churn Risk" if r.partial_hazard <= cuts[1] else "High Churn Risk")
        assert r.risk_group == want
    with pytest.raises(ValueError):
        CX.survival_predictions(df, model, [(1, 0.1)], cuts)


def test_rank_deficient_design_fails(spark):
    df = spark.createDataFrame([(i, float(i % 3), i % 3, 1, 1 + 2 * (i % 2), i % 2) for i in range(40)],
                               "userid long, sessions_per_day double, session_frequency_bin long, "
                               "version_gate_40 long, duration long, event long")
    collapsed = CX.collapse(df)
    info = CX.design_rank(collapsed)
    assert info["rank"] < 3 and not info["full_rank"] and info["constant_columns"] == "version_gate_40"
    with pytest.raises(ValueError):
        CX.cox_fit(collapsed)


@pytest.mark.parametrize("scale", [1.0, 1e6])
@pytest.mark.parametrize("apart", [0.0, 1e-12, 1e-8, 1e-7, 1e-3])
def test_rank_of_nearly_dependent_covariates(spark, apart, scale):
    rng = np.random.default_rng(2)
    a, b, noise = rng.normal(3, 1, (3, 200))
    design = np.column_stack([a * scale, b * scale, (a + b + apart * noise) * scale])
    values = np.linalg.svd(design, compute_uv=False)
    rows = [(*map(float, x), 1, 1, 1) for x in design]
    names = ("a", "b", "c")
    found = CX.design_rank(spark.createDataFrame(rows, "a double, b double, c double, duration long, event long, cnt long"), names)
    assert found["rank"] == (values > 1e-10 * values[0]).sum() == (2 if apart < 1e-10 else 3)
    assert found["separable"] == (apart > 1e-6)


def test_ph_test_shape(spark):
    df, *_ = _random_data(spark)
    collapsed = CX.collapse(df)
    out = CX.ph_test(collapsed, CX.cox_fit(collapsed)).collect()
    assert len(out) == 3 and all(0 <= r.p_value <= 1 for r in out)


def test_hazard_ratios(spark):
    model = CX.CoxModel(("a",), (0.5,), (0.1,), (0.0,), ((0.01,),), -1.0, 10, 5, 1)
    r = CX.hazard_ratios(CX.model_table(spark, model)).first()
    assert r.hazard_ratio == pytest.approx(math.exp(0.5))
    assert r.hr_lower == pytest.approx(math.exp(0.5 - 1.959964 * 0.1), rel=1e-6)
    assert r.p_value == pytest.approx(math.erfc(5 / math.sqrt(2)), rel=1e-9)
    top = CX.strongest_risk_driver(CX.hazard_ratios(CX.model_table(spark, model)), ("a",)).first()
    assert top.direction == "higher churn"
