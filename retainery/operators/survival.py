"""Phase 2 (non-parametric part): time-to-event data, gates, Kaplan-Meier curves
and log-rank tests.

Every curve and test is computed from a life table, the per-(stratum, time)
counts of players and events.  The life table is an aggregate whose size is
strata x distinct durations, so the windows below never touch player rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import COX_COVARIATES, STAGES, SurvivalConfig
from ..functions.stats import chi2_sf_1df, z_critical
from ..session import materialize


def duration_event_columns(r1: Column, r7: Column) -> tuple[Column, Column]:
    """(duration, event): r1 = 0 -> (1, 1); r1 = 1, r7 = 0 -> (3, 1); both -> (7, 0).

    A player absent on day 1 counts as churned on day 1 even if back on day 7.
    """
    duration = F.when(r1 == 0, F.lit(1)).when(r7 == 0, F.lit(3)).otherwise(F.lit(7)).cast("long")
    event = F.when(r1 == 0, F.lit(1)).when(r7 == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return (F.when(r1.isNotNull() & r7.isNotNull(), duration),
            F.when(r1.isNotNull() & r7.isNotNull(), event))


def duration_event(df: DataFrame) -> DataFrame:
    d, e = duration_event_columns(F.col("retention_1"), F.col("retention_7"))
    return df.select("userid", d.alias("duration"), e.alias("event"))


def cox_design_columns(arm_levels: Sequence[str] = ("gate_30", "gate_40"),
                       arm_column: str = "version") -> dict[str, Column]:
    """The three covariates: session rate, frequency bin as a number, and arm
    dummies for every sorted level after the first (the baseline)."""
    levels = sorted(arm_levels)
    cols = {"sessions_per_day": F.col("sessions_per_day").cast("double"),
            "session_frequency_bin": F.col("session_frequency_bin").cast("long")}
    for level in levels[1:]:
        cols[f"version_{level}"] = (F.col(arm_column) == F.lit(level)).cast("long")
    return cols


def survival_dataset(features: DataFrame, arm_levels: Sequence[str] = ("gate_30", "gate_40")) -> DataFrame:
    d, e = duration_event_columns(F.col("retention_1"), F.col("retention_7"))
    design = cox_design_columns(arm_levels)
    return features.select("userid", "retention_1", "retention_7", "lifecycle_stage",
                           *[c.alias(n) for n, c in design.items()],
                           d.alias("duration"), e.alias("event"))


# ---------------------------------------------------------------- gates

def survival_gate(data: DataFrame, covariates: Sequence[str] = COX_COVARIATES,
                  config: SurvivalConfig = SurvivalConfig(),
                  allowed_durations: Sequence[int] = (1, 3, 7)) -> DataFrame:
    """All pre-model checks from one aggregate."""
    dur, ev = F.col("duration"), F.col("event")
    null_any = dur.isNull() | ev.isNull()
    for c in covariates:
        null_any = null_any | F.col(c).isNull()
    s = data.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(dur.isNotNull() & ~dur.isin(list(allowed_durations))).alias("bad_dur"),
        F.array_sort(F.collect_set(dur)).alias("durs"),
        F.count_if(ev.isNotNull() & ~ev.isin(0, 1)).alias("bad_ev"),
        F.count_if(null_any).alias("nulls"),
        F.count_if(ev == 1).alias("events"),
        F.count_if(ev == 0).alias("censored"),
    )
    allowed = F.array(*[F.lit(int(x)).cast("long") for x in sorted(allowed_durations)])
    rate = F.try_divide(F.col("events").cast("double"), F.col("n"))
    need = config.min_events_per_covariate * len(covariates)
    rows = F.array(
        _check("durations", F.col("bad_dur"), (F.col("bad_dur") == 0) & (F.col("durs") == allowed)),
        _check("event_binary", F.col("bad_ev"), F.col("bad_ev") == 0),
        _check("no_nulls", F.col("nulls"), F.col("nulls") == 0),
        _check("has_event", F.col("events"), F.col("events") > 0),
        _check("has_censored", F.col("censored"), F.col("censored") > 0),
        _check("event_rate", rate, F.coalesce((rate > 0.01) & (rate < 0.99), F.lit(False))),
        _check("events_per_covariate", F.col("events"), F.col("events") >= need),
    )
    return s.select(F.inline(rows))


def _check(name: str, value: Column, passed: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), value.cast("double").alias("value"),
                    F.coalesce(passed, F.lit(False)).alias("passed"))


def events_per_covariate(data: DataFrame, n_covariates: int = 3, minimum: int = 10) -> DataFrame:
    need = minimum * n_covariates
    return data.agg(F.count_if(F.col("event") == 1).alias("n_events")).select(
        "n_events", F.lit(n_covariates).cast("long").alias("n_covariates"),
        F.lit(need).cast("long").alias("required"),
        (F.col("n_events") / F.lit(float(n_covariates))).alias("ratio"),
        (F.col("n_events") >= need).alias("passed"))


def require_checks(checks: DataFrame, label: str) -> None:
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise ValueError(f"{label} failed: {', '.join(failed)}")


# ---------------------------------------------------------------- Kaplan-Meier

def life_table(data: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per stratum and observed duration: players, events and censored rows.

    ``weight`` names a count column when each row stands for several players."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return data.groupBy(*by, F.col("duration").alias("time_days")).agg(
        F.sum(w).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("event") == 1, w)), F.lit(0).cast("long")).alias("n_events"),
        F.coalesce(F.sum(F.when(F.col("event") == 0, w)), F.lit(0).cast("long")).alias("n_censored"))


def _km_from_life(life: DataFrame, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    part = [F.col(b) for b in by]
    desc = Window.partitionBy(*part).orderBy(F.col("time_days").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    asc = Window.partitionBy(*part).orderBy(F.col("time_days").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*part)
    withn = life.withColumn("n_at_risk", F.sum("n_rows").over(desc))
    factor = F.lit(1.0) - F.col("n_events") / F.col("n_at_risk").cast("double")
    green = F.try_divide(F.col("n_events").cast("double"),
                         F.col("n_at_risk").cast("double") * (F.col("n_at_risk") - F.col("n_events")))
    observed = withn.withColumns({
        "survival_prob": F.product(factor).over(asc),
        "greenwood": F.sum(green).over(asc),
        "n_players": F.sum("n_rows").over(total),
        "stratum_events": F.sum("n_events").over(total),
    })
    origin = observed.groupBy(*by).agg(F.first("n_players").alias("n_players"),
                                       F.first("stratum_events").alias("stratum_events")).select(
        *by, F.lit(0).cast("long").alias("time_days"), F.col("n_players").alias("n_at_risk"),
        F.lit(0).cast("long").alias("n_events"), F.lit(0).cast("long").alias("n_censored"),
        F.lit(1.0).alias("survival_prob"), F.lit(0.0).alias("greenwood"),
        "n_players", "stratum_events")
    cols = [*by, "time_days", "n_at_risk", "n_events", "n_censored", "survival_prob", "greenwood",
            "n_players", "stratum_events"]
    curve = observed.select(*cols).unionByName(origin.select(*cols))
    z = z_critical(alpha)
    s = F.col("survival_prob")
    spread = F.lit(z) * F.sqrt(F.col("greenwood")) / F.log(s)
    a, b = F.pow(s, F.exp(spread)), F.pow(s, F.exp(-spread))
    lower = F.when(s >= 1.0, 1.0).when(s <= 0.0, 0.0).otherwise(F.least(a, b))
    upper = F.when(s >= 1.0, 1.0).when(s <= 0.0, 0.0).otherwise(F.greatest(a, b))
    return curve.withColumns({"ci_lower": lower, "ci_upper": upper})


def km_overall(data: DataFrame, weight: str | None = None) -> DataFrame:
    km = _km_from_life(life_table(data, (), weight), ())
    return km.select("time_days", "n_at_risk", "n_events", "n_censored", "survival_prob")


def km_confidence(data: DataFrame, alpha: float = 0.05) -> DataFrame:
    """The overall Kaplan-Meier curve with its log-log Greenwood band.

    ``V = sum d / (n (n - d))`` runs over event times up to t and the band is
    ``S ^ exp(+- z sqrt(V) / ln S)``; it is [1, 1] where S = 1 and [0, 0] where
    S = 0.  One aggregate by duration, then running sums over the (tiny) timeline.
    """
    km = _km_from_life(life_table(data), (), alpha)
    return km.select("time_days", "n_at_risk", "n_events", "survival_prob", "greenwood", "ci_lower", "ci_upper")


def km_stratified(data: DataFrame, by: str = "lifecycle_stage", alpha: float = 0.05,
                  strata: Sequence[str] = STAGES, weight: str | None = None) -> DataFrame:
    """One Kaplan-Meier curve per configured stratum that is present."""
    rows = data.where(F.col(by).isin(list(strata)))
    km = _km_from_life(life_table(rows, [by], weight), [by], alpha)
    return km.select("time_days", "survival_prob", F.col(by).alias("lifecycle_stage"), "ci_lower", "ci_upper",
                     F.col("n_players").cast("long"), F.col("stratum_events").cast("long").alias("n_events"))


def survival_summary(data: DataFrame, weight: str | None = None) -> DataFrame:
    """Events, censored rows, event rate, median censored duration, median
    survival time and final survival.  ``weight`` names a count column when each
    row stands for several players (the median then weights by it, exactly)."""
    ev = F.col("event")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    censored_duration = F.when(ev == 0, F.col("duration").cast("double"))
    median = (F.percentile(censored_duration, F.lit(0.5), w) if weight else F.median(censored_duration))
    head = data.agg(
        F.coalesce(F.sum(F.when(ev == 1, w)), F.lit(0)).cast("long").alias("n_events"),
        F.coalesce(F.sum(F.when(ev == 0, w)), F.lit(0)).cast("long").alias("n_censored"),
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n"),
        median.alias("median_censored_duration"))
    km = km_overall(data, weight)
    curve = km.agg(
        F.min(F.when(F.col("survival_prob") <= 0.5, F.col("time_days"))).alias("median_survival_time"),
        F.max_by("survival_prob", "time_days").alias("final_survival"))
    h, c = head.first(), curve.first()
    spark = data.sparkSession
    schema = ("n_events bigint, n_censored bigint, event_rate double, median_censored_duration double, "
              "median_survival_time bigint, final_survival double")
    rate = h["n_events"] / h["n"] if h["n"] else None
    return spark.createDataFrame([(h["n_events"], h["n_censored"], rate, h["median_censored_duration"],
                                   c["median_survival_time"], c["final_survival"])], schema)


# ---------------------------------------------------------------- log-rank

def logrank_pairwise(data: DataFrame, by: str = "lifecycle_stage",
                     strata: Sequence[str] = STAGES, weight: str | None = None) -> DataFrame:
    """Two-group log-rank test for every pair of non-empty strata.

    One pass builds the life table (strata x distinct durations), which is
    checkpointed; the at-risk and event counts of every stratum at every time,
    and the pairs (an equi-join on time), are derived from that small table.
    """
    rows = data.where(F.col(by).isin(list(strata)))
    life = materialize(life_table(rows, [by], weight))
    grid = life.select("time_days").distinct().withColumn(by, F.explode(F.array(*[F.lit(s) for s in strata])))
    cells = grid.join(life, [by, "time_days"], "left").fillna(0, ["n_rows", "n_events"])
    later = Window.partitionBy(by).orderBy(F.col("time_days").desc())
    long = cells.select(F.col(by).alias("stage"), F.col("time_days").alias("t"), F.sum("n_rows").over(later).alias("n"),
                        F.col("n_events").alias("d"), F.sum("n_rows").over(Window.partitionBy(by)).alias("size"))
    long = long.where("size > 0").drop("size")
    long = long.withColumn("ord", F.array_position(F.array(*[F.lit(s) for s in strata]), F.col("stage")))
    a = long.select(*[F.col(c).alias(f"{c}_a") for c in ("stage", "ord", "n", "d")], "t")
    b = long.select(*[F.col(c).alias(f"{c}_b") for c in ("stage", "ord", "n", "d")], "t")
    pairs = a.join(b, "t").where(F.col("ord_a") < F.col("ord_b"))
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    d = (F.col("d_a") + F.col("d_b")).cast("double")
    expected = F.try_divide(d * F.col("n_a"), n)
    var = F.when(n > 1, d * (n - d) * F.col("n_a") * F.col("n_b") / (n * n * (n - 1))).otherwise(0.0)
    terms = pairs.groupBy("stage_a", "stage_b").agg(
        F.sum(F.col("d_a") - expected).alias("o_minus_e"), F.sum(var).alias("var"))
    chi2 = F.try_divide(F.pow(F.col("o_minus_e"), 2), F.col("var"))
    key = F.concat(_key_part(F.col("stage_a")), F.lit("_vs_"), _key_part(F.col("stage_b")))
    return terms.select("stage_a", "stage_b", key.alias("pair_key"), chi2.alias("chi2"),
                        chi2_sf_1df("try_divide(power(o_minus_e, 2), var)").alias("p_value"))


def _key_part(c: Column) -> Column:
    return F.translate(F.lower(c), "- ", "__")


def logrank_adjusted(tests: DataFrame, method: str = "none") -> DataFrame:
    from .experiment import holm_adjust
    if method == "none":
        out = tests.withColumn("corrected_p", F.lit(None).cast("double"))
    elif method == "holm":
        out = holm_adjust(tests, "p_value", ("pair_key",), "corrected_p")
    else:
        raise ValueError(f"unknown correction method {method!r}")
    return out.select("pair_key", F.col("p_value").alias("raw_p"), "corrected_p", F.lit(method).alias("method"))


def survival_curve_check(curves: DataFrame, predictions: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    w = Window.partitionBy("lifecycle_stage").orderBy("time_days")
    prev = F.lag("survival_prob").over(w)
    c = curves.withColumn("_prev", prev).agg(
        F.count_if((F.col("survival_prob") < 0) | (F.col("survival_prob") > 1)).alias("range"),
        F.count_if(F.col("survival_prob") > F.col("_prev") + tolerance).alias("mono")).first()
    p = predictions.agg(F.count_if(F.col("survival_prob_day7") > F.col("survival_prob_day1") + tolerance)
                        .alias("pred")).first()
    rows = [("curve_range", c["range"], c["range"] == 0), ("curve_monotone", c["mono"], c["mono"] == 0),
            ("prediction_monotone", p["pred"], p["pred"] == 0)]
    return curves.sparkSession.createDataFrame(rows, "check string, n_bad bigint, passed boolean")

