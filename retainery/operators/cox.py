"""Phase 2 (model part): Cox proportional-hazards regression and what follows it.

The fit never holds player rows on one machine.  Players with equal covariates,
duration and event are collapsed into counts (a bounded table: covariates here
derive from integer counts), which is checkpointed.  Each Newton step is then one
Spark job that aggregates the risk-set sums per distinct time and the Efron tie
corrections, and returns p + p^2 numbers to the driver, where the p x p solve
happens.
"""

from __future__ import annotations


from collections.abc import Sequence
from dataclasses import dataclass

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COX_COVARIATES, RISK_GROUPS, SurvivalConfig
from ..functions.stats import chi2_sf_1df, normal_two_sided_p, z_critical
from ..session import materialize

_LOG = logging.getLogger(__name__)
#: Tied events that are added one by one; the sum over further ones is an integral.
_LAST_TIES = 4096


@dataclass(frozen=True)
class CoxModel:
    covariates: tuple[str, ...]
    coef: tuple[float, ...]
    se: tuple[float, ...]
    means: tuple[float, ...]
    covariance: tuple[tuple[float, ...], ...]
    log_likelihood: float
    n_observations: int
    n_events: int
    iterations: int


def collapse(data: DataFrame, covariates: Sequence[str] = COX_COVARIATES, weight: str | None = None) -> DataFrame:
    """Equal (covariates, duration, event) rows as one row with a count, checkpointed."""
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    grouped = data.groupBy(*covariates, "duration", "event").agg(n.alias("cnt"))
    # Partitioned by duration, so each Newton step's per-time aggregate needs no shuffle.
    return materialize(grouped.repartition("duration"))


def _moments(collapsed: DataFrame, covariates: Sequence[str]) -> dict:
    c = F.col("cnt")
    aggs = [F.sum(c).alias("n"), F.sum(c * F.col("event")).alias("events")]
    for j, x in enumerate(covariates):
        v = F.col(x).cast("double")
        aggs += [F.sum(c * v).alias(f"s{j}"), F.sum(c * v * v).alias(f"q{j}"),
                 F.min(v).alias(f"lo{j}"), F.max(v).alias(f"hi{j}")]
    for j in range(len(covariates)):
        for k in range(j, len(covariates)):
            aggs.append(F.sum(c * F.col(covariates[j]).cast("double") * F.col(covariates[k]).cast("double"))
                        .alias(f"g{j}_{k}"))
    return collapsed.agg(*aggs).first().asDict()


def _singular_values(collapsed: DataFrame, covariates: Sequence[str]) -> np.ndarray:
    """Singular values of the design, each right to about 1e-15 of the largest.

    The columns are made orthogonal one at a time, an aggregate over the counts for each.  The sums of
    products alone would lose everything below 1e-8 of the largest value.
    """
    p, c = len(covariates), F.col("cnt").cast("double")
    rows = collapsed.select(c.alias("_c"), *[F.col(x).cast("double").alias(f"_v{j}") for j, x in enumerate(covariates)])
    triangle = np.zeros((p, p))
    for k in range(p):
        pivot = F.col(f"_v{k}")
        dots = np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("_c") * pivot * F.col(f"_v{j}")) for j in range(k, p)]).first()])
        if dots[0] > 0:
            triangle[k, k:] = dots / np.sqrt(dots[0])
            shares = {f"_v{j}": F.col(f"_v{j}") - F.lit(float(dots[j - k] / dots[0])) * pivot for j in range(k + 1, p)}
            rows = rows.withColumns(shares) if shares else rows
    return np.linalg.svd(triangle, compute_uv=False)


def design_rank(collapsed: DataFrame, covariates: Sequence[str] = COX_COVARIATES) -> dict:
    """Numerical rank of the uncentred n x p design: singular values above 1e-10 of the largest.

    Sums of products settle the usual case, in which no singular value is anywhere near zero; the columns
    are made orthogonal only if one is.  ``separable`` says whether a model can tell the covariates apart.
    """
    m = _moments(collapsed, covariates)
    p = len(covariates)
    gram = np.zeros((p, p))
    for j in range(p):
        for k in range(j, p):
            gram[j, k] = gram[k, j] = m[f"g{j}_{k}"] or 0.0
    values = np.sqrt(np.clip(np.linalg.eigvalsh(gram), 0.0, None))
    if values.min() <= 1e-6 * values.max():
        values = _singular_values(collapsed, covariates)
    rank = int(np.sum(values > 1e-10 * values.max()))
    norms = np.sqrt(np.diag(gram))
    safe = np.where(norms > 0, norms, 1.0)
    separable = bool(np.linalg.eigvalsh(gram / np.outer(safe, safe)).min() > 1e-14)
    constant = [x for j, x in enumerate(covariates) if m[f"lo{j}"] == m[f"hi{j}"]]
    return {"n_rows": int(m["n"] or 0), "n_covariates": p, "rank": rank, "full_rank": rank == p, "separable": separable,
            "constant_columns": ",".join(constant), "moments": m}


def _sym_pairs(p: int):
    return [(j, k) for j in range(p) for k in range(j, p)]


def _tie_sums(s0: float, e0: float, d: int) -> np.ndarray:
    """Efron sums over l = 0..d-1 with f = l / d and phi = S0 - f E0:
    (sum ln phi, sum 1/phi, sum f/phi, sum 1/phi^2, sum f/phi^2, sum f^2/phi^2).

    The last terms, where phi may come close to zero, are added one by one.  Before
    them the terms change slowly, and their sum is an integral (midpoint rule with
    its first correction), taken over panels that double their distance from the
    zero of phi.  The cost does not depend on the number of tied events.
    """
    gap, unit = max(s0 - e0, 0.0), e0 / d

    def terms(k: np.ndarray) -> np.ndarray:  # k = d - l
        phi, f = gap + k * unit, (d - k) / d
        return np.array([np.log(phi), 1 / phi, f / phi, phi**-2, f / phi**2, (f / phi) ** 2])

    last = min(d, _LAST_TIES)
    total = terms(np.arange(1.0, last + 1)).sum(axis=1)
    if last == d:
        return total
    low, high = last + 0.5, d + 0.5
    distance = gap / unit + low
    doublings = np.log1p((high - low) / distance)
    edges = low + distance * np.expm1(np.linspace(0, doublings, int(doublings / np.log(2)) + 2))
    nodes, weights = np.polynomial.legendre.leggauss(20)
    half = np.diff(edges)[:, None] / 2
    total += (terms(edges[:-1, None] + half * (nodes + 1)) * half * weights).sum(axis=(1, 2))
    ends = terms(np.array([last, last + 1.0, d, d + 1.0]))
    return total + (ends[:, 1] - ends[:, 0] - ends[:, 3] + ends[:, 2]) / 24


def _per_time_sums(collapsed: DataFrame, p: int, beta: np.ndarray, shift: float):
    """One Spark aggregate: per distinct duration, weighted sums of the risk
    weights r = exp(x.beta - shift) and their products with x, over all rows and
    over events.  The result has one row per distinct duration in whole days, so its
    size depends on how long players are observed and not on how many there are.

    The expressions are written as SQL text so the plan is built in one call.
    """
    eta = " + ".join(f"({float(beta[j])!r}D * _x{j})" for j in range(p))
    pre = collapsed.selectExpr("duration", "CAST(cnt AS DOUBLE) AS c", "CAST(event AS DOUBLE) AS e",
                               *[f"_x{j}" for j in range(p)], f"({eta}) AS eta")
    pre = pre.selectExpr("*", f"exp(eta - {float(shift)!r}D) AS r")
    pairs = _sym_pairs(p)
    aggs = ["sum(c * r) AS s0", "sum(c * e) AS d", "sum(c * e * r) AS e0", "sum(c * e * eta) AS eeta"]
    aggs += [f"sum(c * r * _x{j}) AS s1_{j}" for j in range(p)]
    aggs += [f"sum(c * e * r * _x{j}) AS e1_{j}" for j in range(p)]
    aggs += [f"sum(c * e * _x{j}) AS ex_{j}" for j in range(p)]
    aggs += [f"sum(c * r * _x{j} * _x{k}) AS s2_{j}_{k}" for j, k in pairs]
    aggs += [f"sum(c * e * r * _x{j} * _x{k}) AS e2_{j}_{k}" for j, k in pairs]
    rows = pre.groupBy("duration").agg(*[F.expr(a) for a in aggs]).collect()
    return sorted(rows, key=lambda r: r["duration"])


def _evaluate(collapsed: DataFrame, p: int, beta: np.ndarray, shift: float):
    """Efron log-likelihood, gradient and information at ``beta`` (scaled design)."""
    rows = _per_time_sums(collapsed, p, beta, shift)
    pairs = _sym_pairs(p)
    # Risk set at t: all rows with duration >= t, a suffix sum over the timeline.
    s0 = np.array([r["s0"] for r in rows])
    s1 = np.array([[r[f"s1_{j}"] for j in range(p)] for r in rows])
    s2 = np.zeros((len(rows), p, p))
    e2 = np.zeros((len(rows), p, p))
    for i, r in enumerate(rows):
        for j, k in pairs:
            s2[i, j, k] = s2[i, k, j] = r[f"s2_{j}_{k}"]
            e2[i, j, k] = e2[i, k, j] = r[f"e2_{j}_{k}"]
    S0 = np.cumsum(s0[::-1])[::-1]
    S1 = np.cumsum(s1[::-1], axis=0)[::-1]
    S2 = np.cumsum(s2[::-1], axis=0)[::-1]
    ll, events = 0.0, 0
    grad = np.zeros(p)
    info = np.zeros((p, p))
    for i, r in enumerate(rows):
        d = int(round(r["d"]))
        if d <= 0:
            continue
        events += d
        E0 = r["e0"]
        E1 = np.array([r[f"e1_{j}"] for j in range(p)])
        L, a0, a1, b0, b1, b2 = _tie_sums(S0[i], E0, d)
        ll += r["eeta"] - L
        grad += np.array([r[f"ex_{j}"] for j in range(p)]) - (a0 * S1[i] - a1 * E1)
        info += (a0 * S2[i] - a1 * e2[i] - b0 * np.outer(S1[i], S1[i])
                 + b1 * (np.outer(S1[i], E1) + np.outer(E1, S1[i])) - b2 * np.outer(E1, E1))
    return ll - events * shift, grad, info


def _scaled(collapsed: DataFrame, covariates: Sequence[str], means, scales) -> DataFrame:
    cols = [((F.col(x).cast("double") - F.lit(float(means[j]))) / F.lit(float(scales[j]))).alias(f"_x{j}")
            for j, x in enumerate(covariates)]
    return collapsed.select(*cols, "duration", "event", "cnt")


def cox_fit(collapsed: DataFrame, covariates: Sequence[str] = COX_COVARIATES,
            config: SurvivalConfig = SurvivalConfig()) -> CoxModel:
    """Unpenalised Cox regression with Efron ties, by Newton steps with halving."""
    info_rank = design_rank(collapsed, covariates)
    m = info_rank["moments"]
    if not (info_rank["full_rank"] and info_rank["separable"]) or info_rank["constant_columns"]:
        raise ValueError(f"Cox design is rank deficient, or nearly so, or has constant columns: {info_rank}")
    p, n = len(covariates), float(m["n"])
    means = np.array([m[f"s{j}"] / n for j in range(p)])
    var = np.array([max(m[f"q{j}"] / n - means[j] ** 2, 0.0) for j in range(p)])
    scales = np.sqrt(var)
    if np.any(scales <= 0):
        raise ValueError("Cox covariates must vary")
    bound = np.array([max(abs(m[f"lo{j}"] - means[j]), abs(m[f"hi{j}"] - means[j])) / scales[j]
                      for j in range(p)])
    scaled = _scaled(collapsed, covariates, means, scales)

    def shift_for(b):
        return float(np.sum(np.abs(b) * bound))

    beta = np.zeros(p)
    ll, grad, info = _evaluate(scaled, p, beta, shift_for(beta))
    iterations = 0
    for iterations in range(1, config.max_iterations + 1):
        step = np.linalg.solve(info, grad)
        if np.max(np.abs(step)) < config.tolerance:
            # Newton converges quadratically: a step this small lands on the
            # maximiser to far below the tolerance, and the likelihood and
            # information there differ from the current ones by O(|step|^2)
            # and O(|step|), so the step is taken without another evaluation.
            beta = beta + step
            break
        t = 1.0
        while True:
            cand = beta + t * step
            ll_c, grad_c, info_c = _evaluate(scaled, p, cand, shift_for(cand))
            if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * abs(ll):
                break
            t /= 2.0
            if t < 1e-10:
                raise ValueError("Cox fit did not improve the likelihood")
        beta, ll, grad, info = cand, ll_c, grad_c, info_c
        _LOG.debug("Cox step %d: |step| %.3g, halving %.3g, LL %.12g", iterations, np.max(np.abs(step)), t, ll)
    else:
        raise ValueError("Cox fit did not converge")
    if not (np.isfinite(ll) and np.all(np.isfinite(beta))):
        raise ValueError("Cox fit is not finite")
    cov_scaled = np.linalg.inv(info)
    coef = beta / scales
    cov = cov_scaled / np.outer(scales, scales)
    se = np.sqrt(np.diag(cov))
    return CoxModel(tuple(covariates), tuple(map(float, coef)), tuple(map(float, se)), tuple(map(float, means)),
                    tuple(tuple(map(float, r)) for r in cov), float(ll), int(m["n"]), int(m["events"]),
                    iterations)


def model_table(spark, model: CoxModel) -> DataFrame:
    rows = [(c, model.coef[j], model.se[j], model.coef[j] / model.se[j], model.means[j])
            for j, c in enumerate(model.covariates)]
    return spark.createDataFrame(rows, "covariate string, coef double, se double, z double, mean double")


def hazard_ratios(coefs: DataFrame, alpha: float = 0.05) -> DataFrame:
    z = z_critical(alpha)
    c, se = F.col("coef"), F.col("se")
    return coefs.select("covariate", "coef", F.exp(c).alias("hazard_ratio"),
                        F.exp(c - F.lit(z) * se).alias("hr_lower"), F.exp(c + F.lit(z) * se).alias("hr_upper"),
                        normal_two_sided_p("coef / se").alias("p_value"))


def cox_fit_stats(spark, model: CoxModel) -> DataFrame:
    p = len(model.covariates)
    return spark.createDataFrame(
        [(model.log_likelihood, -2.0 * model.log_likelihood + 2.0 * p, p, model.n_observations, model.n_events)],
        "log_likelihood double, aic double, df bigint, n_observations bigint, n_events bigint")


def strongest_risk_driver(ratios: DataFrame, covariates: Sequence[str] = COX_COVARIATES) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(c) for c in covariates]), F.col("covariate"))
    top = ratios.orderBy(F.abs(F.col("hazard_ratio") - 1).desc(), order.asc()).limit(1)
    return top.select("covariate", "hazard_ratio",
                      F.when(F.col("hazard_ratio") < 1, "lower churn").otherwise("higher churn").alias("direction"))


# ---------------------------------------------------------------- scoring

def partial_hazard_column(model: CoxModel) -> Column:
    """exp((x - mean) . beta), centred on the training means."""
    eta = F.lit(0.0)
    for j, x in enumerate(model.covariates):
        eta = eta + (F.col(x).cast("double") - F.lit(model.means[j])) * F.lit(model.coef[j])
    return F.exp(eta)


def baseline_hazard(collapsed: DataFrame, model: CoxModel) -> list[tuple[int, float]]:
    """Breslow cumulative baseline hazard at every observed duration, ascending."""
    h = partial_hazard_column(model)
    per_t = collapsed.groupBy("duration").agg(
        F.sum(F.col("cnt") * F.col("event")).alias("d"), F.sum(F.col("cnt") * h).alias("hsum"))
    suffix = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy(F.col("duration").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = per_t.withColumn("risk", F.sum("hsum").over(suffix)).withColumn(
        "H0", F.sum(F.col("d") / F.col("risk")).over(asc)).orderBy("duration")
    rows = table.select("duration", "H0").collect()
    return [(int(r["duration"]), float(r["H0"])) for r in rows]


def risk_cuts(collapsed: DataFrame, model: CoxModel, cuts: Sequence[float] = (20.0, 80.0)) -> list[float]:
    """Hazard percentiles over all players, from the collapsed counts (exact, interpolated)."""
    h = partial_hazard_column(model)
    pts = F.array(*[F.lit(c / 100.0) for c in cuts])
    return list(collapsed.agg(F.percentile(h, pts, F.col("cnt")).alias("q")).first()["q"])


def risk_group_column(hazard: Column, cuts: Sequence[float], names: Sequence[str] = RISK_GROUPS) -> Column:
    return F.when(hazard <= F.lit(cuts[0]), names[0]).when(hazard <= F.lit(cuts[1]), names[1]).otherwise(names[2])


def prediction_columns(data: DataFrame, model: CoxModel, baseline: list[tuple[int, float]],
                       cuts: Sequence[float], config: SurvivalConfig = SurvivalConfig()) -> DataFrame:
    """Adds partial hazard, survival at the configured days, median survival and
    risk group to every row (map-only)."""
    table = dict(baseline)
    for t in config.prediction_times:
        if t not in table:
            raise ValueError(f"prediction time {t} is outside the observed timeline")
    h = F.col("partial_hazard")
    surv = {f"survival_prob_day{t}": F.exp(-F.lit(table[t]) * h) for t in config.prediction_times}
    median = None
    for t, H in baseline:
        cond = F.exp(-F.lit(H) * h) <= 0.5
        median = F.when(cond, F.lit(float(t))) if median is None else median.when(cond, F.lit(float(t)))
    median = median if median is not None else F.lit(None)
    out = data.withColumn("partial_hazard", partial_hazard_column(model)).withColumns(surv)
    return out.withColumns({"predicted_median_survival": median.cast("double"),
                            "risk_group": risk_group_column(h, cuts, config.risk_names)})


def survival_predictions(data: DataFrame, model: CoxModel, baseline: list[tuple[int, float]],
                         cuts: Sequence[float], config: SurvivalConfig = SurvivalConfig()) -> DataFrame:
    """Per-player survival at the configured days, median survival and risk group (map-only)."""
    out = prediction_columns(data, model, baseline, cuts, config)
    return out.select("userid", *model.covariates, "partial_hazard",
                      *[f"survival_prob_day{t}" for t in config.prediction_times],
                      "predicted_median_survival", "risk_group")


# ---------------------------------------------------------------- diagnostics

def concordance_index(collapsed: DataFrame, model: CoxModel) -> DataFrame:
    """Harrell's C from counts by (hazard, duration, event) and prefix sums.

    An event i is compared with every row j that has a later duration, or the
    same duration and no event.  Each comparable row group is sent to the event
    times it is comparable for; per time, a prefix sum over hazard order counts
    comparable rows with lower hazard.  Cost is event times x distinct hazards.
    Pair counts beyond 64 bits are null; the index itself is still right.
    """
    h = partial_hazard_column(model)
    g = collapsed.groupBy(h.alias("risk"), "duration", "event").agg(F.sum("cnt").alias("n"))
    times = [r[0] for r in g.where(F.col("event") == 1).select("duration").distinct().collect()]
    arr = F.array(*[F.lit(int(t)).cast("long") for t in sorted(times)]) if times else \
        F.array().cast("array<bigint>")
    d, e = F.col("duration"), F.col("event")
    comp = g.select("risk", "n", F.explode(F.filter(arr, lambda t: (d > t) | ((d == t) & (e == 0)))).alias("t"))
    comp = comp.select("t", "risk", F.col("n").alias("comp_n"), F.lit(0).cast("long").alias("ev_n"))
    ev = g.where(e == 1).select(F.col("duration").alias("t"), "risk", F.lit(0).cast("long").alias("comp_n"),
                                F.col("n").alias("ev_n"))
    cells = comp.unionByName(ev).groupBy("t", "risk").agg(F.sum("comp_n").alias("comp_n"),
                                                         F.sum("ev_n").alias("ev_n"))
    w = Window.partitionBy("t").orderBy("risk")
    below = F.coalesce(F.sum("comp_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("comp_n").over(Window.partitionBy("t"))
    cells = cells.withColumns({"below": below, "total": total})
    counts = {"n_admissible": "total", "n_concordant": "below", "n_tied_risk": "comp_n"}
    wide = "decimal(19,0)"  # the product of two counts can exceed 64 bits
    s = cells.agg(*[F.sum(F.col("ev_n").cast(wide) * F.col(c).cast(wide)).alias(name) for name, c in counts.items()])
    admissible, concordant, tied = (F.col(name).cast("double") for name in counts)
    return s.select(F.try_divide(concordant + tied / 2.0, admissible).alias("concordance"),
                    *[F.col(name).try_cast("bigint").alias(name) for name in counts])


def ph_test(collapsed: DataFrame, model: CoxModel, alpha: float = 0.05) -> DataFrame:
    """Proportional-hazards check per covariate (Grambsch-Therneau with ranked time).

    Scaled Schoenfeld residuals r* = D V r are correlated with the mid-rank of the
    event time.  All events at one time share the rank, and their expected
    covariates follow from the same Efron tie sums as in the fit, so that the
    residuals sum to zero and the statistic needs only per-time sums.
    """
    p = len(model.covariates)
    h = partial_hazard_column(model)
    c, e = F.col("cnt").cast("double"), F.col("event").cast("double")
    xs = [F.col(x).cast("double") for x in model.covariates]
    per_t = collapsed.groupBy("duration").agg(
        F.sum(c * h).alias("s0"), F.sum(c * e).alias("d"), F.sum(c * e * h).alias("e0"),
        *[F.sum(c * e * h * xs[j]).alias(f"e1_{j}") for j in range(p)],
        *[F.sum(c * h * xs[j]).alias(f"s1_{j}") for j in range(p)],
        *[F.sum(c * e * xs[j]).alias(f"ex_{j}") for j in range(p)])
    suffix = Window.orderBy(F.col("duration").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(F.col("duration").asc()).rowsBetween(Window.unboundedPreceding, -1)
    per_t = per_t.withColumns({k.upper(): F.sum(k).over(suffix) for k in ["s0"] + [f"s1_{j}" for j in range(p)]})
    per_t = per_t.where(F.col("d") > 0).withColumn(
        "g", F.coalesce(F.sum("d").over(before), F.lit(0.0)) + (F.col("d") + 1) / 2.0)
    total_d = float(model.n_events)
    gbar = (total_d + 1.0) / 2.0
    u, den = np.zeros(p), 0.0
    for row in per_t.collect():
        _, a0, a1, *_ = _tie_sums(row["S0"], row["e0"], int(round(row["d"])))
        residual = [row[f"ex_{j}"] - (a0 * row[f"S1_{j}"] - a1 * row[f"e1_{j}"]) for j in range(p)]
        u += (row["g"] - gbar) * np.array(residual)
        den += row["d"] * (row["g"] - gbar) ** 2
    cov = np.array(model.covariance)
    num = (total_d * cov @ u) ** 2
    stats = num / (total_d * np.diag(cov) * den)
    spark = collapsed.sparkSession
    df = spark.createDataFrame([(x, float(stats[j])) for j, x in enumerate(model.covariates)],
                               "covariate string, test_statistic double")
    return df.withColumn("p_value", chi2_sf_1df("test_statistic")).withColumn(
        "violated", F.col("p_value") < alpha)


