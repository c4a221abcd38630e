"""Phase 4: experiment evaluation, overall and by segment.

One aggregate of ``(dimension, segment, outcome, n_control, successes_control,
n_treatment, successes_treatment)`` feeds every estimate and test.  The empty
dimension list gives the overall rows.  Everything after that aggregate works on
its (small) result, so the same code serves four segments or four million.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DECILE_LABELS, ExperimentSpec
from ..functions.stats import chi2_sf_1df, log_factorial_sql, round_half_even, z_critical
from ..session import materialize

KEYS_OVERALL = ("outcome",)
KEYS_SEGMENT = ("dimension", "segment", "outcome")

_FISHER_CHUNK = 50_000
_FISHER_WIDTH_SD, _FISHER_WIDTH_TERMS = 40.0, 500
_FISHER_REL_TOL = 1e-7


# ---------------------------------------------------------------- counts

def outcome_counts(df: DataFrame, spec: ExperimentSpec = ExperimentSpec(),
                   dimensions: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per (dimension, segment) and outcome: arm sizes and successes.

    ``n_*`` count non-null outcomes; ``rows_*`` count players in the arm.  Player
    rows are aggregated once by all dimension values and the arm (partial
    aggregation in every task keeps a hot value from landing in one task); the
    small result is then unpivoted per dimension and summed, so neither the
    scans nor the shuffled rows grow with the number of segments.
    """
    arm = F.col(spec.arm_column)
    is_c, is_t = arm == F.lit(spec.control), arm == F.lit(spec.treatment)
    present = [d for d in dimensions if d in df.columns]
    # First aggregate by every dimension value and arm together (a small table:
    # the product of the dimension domains); each player row is read once.
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pre = [F.sum(w).alias("_rows")]
    for o in spec.outcomes:
        y = F.col(o)
        pre += [F.sum(F.when(y.isNotNull(), w).otherwise(0)).alias(f"{o}__n"),
                F.coalesce(F.sum(y * w), F.lit(0)).cast("long").alias(f"{o}__s")]
    cells = df.where(is_c | is_t).groupBy(*[F.col(d).cast("string").alias(d) for d in present],
                                          arm.alias("_arm")).agg(*pre)
    if present:
        pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in present])
        base = cells.select(F.inline(pairs), "_arm", "_rows", *[c for c in cells.columns if "__" in c])
        base = base.where(F.col("segment").isNotNull())
        group = ["dimension", "segment"]
    else:
        base = cells
        group = []
    a = F.col("_arm")
    is_c, is_t = a == F.lit(spec.control), a == F.lit(spec.treatment)
    aggs = [F.coalesce(F.sum(F.when(is_c, F.col("_rows"))), F.lit(0)).cast("long").alias("rows_control"),
            F.coalesce(F.sum(F.when(is_t, F.col("_rows"))), F.lit(0)).cast("long").alias("rows_treatment")]
    for o in spec.outcomes:
        n, s_ = F.col(f"{o}__n"), F.col(f"{o}__s")
        aggs += [
            F.coalesce(F.sum(F.when(is_c, n)), F.lit(0)).cast("long").alias(f"{o}__nc"),
            F.coalesce(F.sum(F.when(is_c, s_)), F.lit(0)).cast("long").alias(f"{o}__sc"),
            F.coalesce(F.sum(F.when(is_t, n)), F.lit(0)).cast("long").alias(f"{o}__nt"),
            F.coalesce(F.sum(F.when(is_t, s_)), F.lit(0)).cast("long").alias(f"{o}__st"),
        ]
    wide = base.groupBy(*group).agg(*aggs)
    per_outcome = F.array(*[
        F.struct(F.lit(o).alias("outcome"),
                 F.col(f"{o}__nc").alias("n_control"), F.col(f"{o}__sc").alias("successes_control"),
                 F.col(f"{o}__nt").alias("n_treatment"), F.col(f"{o}__st").alias("successes_treatment"))
        for o in spec.outcomes])
    return wide.select(*group, "rows_control", "rows_treatment", F.inline(per_outcome))


# ---------------------------------------------------------------- effects

def effect_columns(alpha: float) -> dict[str, Column]:
    """Rates, lift, relative lift, unpooled SE, Wald interval and Cohen's h, not rounded."""
    z = z_critical(alpha)
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    pc = F.try_divide(F.col("successes_control").cast("double"), nc)
    pt = F.try_divide(F.col("successes_treatment").cast("double"), nt)
    lift = pt - pc
    se = F.sqrt(F.try_divide(pc * (1 - pc), nc) + F.try_divide(pt * (1 - pt), nt))
    h = 2 * (F.asin(F.sqrt(pt)) - F.asin(F.sqrt(pc)))
    return {"rate_control": pc, "rate_treatment": pt, "lift": lift,
            "relative_lift": F.when(pc != 0, F.try_divide(lift, pc)), "se": se,
            "ci_lower": lift - F.lit(z) * se, "ci_upper": lift + F.lit(z) * se, "cohens_h": h}


def with_effects(counts: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The effect columns, rounded half-to-even: h to 4 places, all others to 6."""
    return counts.withColumns({name: round_half_even(column, 4 if name == "cohens_h" else 6)
                               for name, column in effect_columns(spec.alpha).items()})


EFFECT_COLUMNS = ("n_control", "n_treatment", "rate_control", "rate_treatment", "lift",
                  "relative_lift", "se", "ci_lower", "ci_upper", "cohens_h")


def treatment_effects(df: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Overall effect per outcome."""
    return with_effects(outcome_counts(df, spec), spec).select("outcome", *EFFECT_COLUMNS)


# ---------------------------------------------------------------- tests

def _cells():
    a = F.col("successes_control").cast("double")
    b = (F.col("n_control") - F.col("successes_control")).cast("double")
    c = F.col("successes_treatment").cast("double")
    d = (F.col("n_treatment") - F.col("successes_treatment")).cast("double")
    return a, b, c, d


def degenerate_table() -> Column:
    """True when a margin of the 2 x 2 table is empty."""
    a, b, c, d = _cells()
    return ((a + b) == 0) | ((c + d) == 0) | ((a + c) == 0) | ((b + d) == 0)


def with_chi_square(counts: DataFrame) -> DataFrame:
    """Pearson chi-square without continuity correction, all in doubles."""
    a, b, c, d = _cells()
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    chi2 = F.try_divide(n * F.pow(a * d - b * c, 2), margins)
    expected = [F.try_divide(r * k, n) for r in (a + b, c + d) for k in (a + c, b + d)]
    return counts.withColumns({"chi2": chi2, "min_expected": F.least(*expected)}).withColumns({
        "chi2_p": chi2_sf_1df("chi2"),
        "valid": F.coalesce(F.col("min_expected") >= 5.0, F.lit(False)),
    })


def fisher_p_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two-sided Fisher exact p per table: ``keys`` plus ``fisher_p``.

    The hypergeometric support is limited to 500 terms plus 40 standard deviations
    on each side of the mode. By Bernstein's inequality the rest is zero in double
    precision, for sparse tables too. It is generated in chunks, so a huge
    table spreads over many tasks.  Each term's log-probability comes from
    log-factorials, normalised by the mode's term.
    """
    nc, nt = F.col("n_control"), F.col("n_treatment")
    k = F.col("successes_control") + F.col("successes_treatment")
    n = nc + nt
    t = counts.select(*keys, nc.alias("nc"), nt.alias("nt"), k.alias("k"), n.alias("n"),
                      F.col("successes_control").alias("x_obs"))
    t = t.where(~((F.col("nc") == 0) | (F.col("nt") == 0) | (F.col("k") == 0) | (F.col("k") == F.col("n"))))

    def lp(x: str) -> str:
        """SQL text of the log hypergeometric term at ``x`` up to a constant."""
        return (f"(-{log_factorial_sql(x)} - {log_factorial_sql(f'nc - ({x})')} "
                f"- {log_factorial_sql(f'k - ({x})')} - {log_factorial_sql(f'nt - k + ({x})')})")

    dn = F.col("n").cast("double")
    sd = F.sqrt(F.col("nc") * F.col("k").cast("double") * (dn - F.col("k")) * (dn - F.col("nc"))
                / (dn * dn * F.greatest(dn - 1, F.lit(1.0))))
    mode = F.floor((F.col("nc") + 1).cast("double") * (F.col("k") + 1) / (dn + 2)).cast("long")
    lo = F.greatest(F.lit(0).cast("long"), F.col("k") - F.col("nt"))
    hi = F.least(F.col("nc"), F.col("k"))
    t = t.withColumns({"mode": F.least(F.greatest(mode, lo), hi), "sd": sd, "lo": lo, "hi": hi})
    t = t.withColumns({
        "from": F.greatest(F.col("lo"), F.floor(F.col("mode") - _FISHER_WIDTH_SD * F.col("sd") - _FISHER_WIDTH_TERMS).cast("long")),
        "to": F.least(F.col("hi"), F.ceil(F.col("mode") + _FISHER_WIDTH_SD * F.col("sd") + _FISHER_WIDTH_TERMS).cast("long")),
        "lp_mode": F.expr(lp("mode")),
        "lp_obs": F.expr(lp("x_obs")),
    })
    n_chunks = F.floor((F.col("to") - F.col("from")) / _FISHER_CHUNK).cast("long")
    chunks = t.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)))
    start = F.col("from") + F.col("chunk") * _FISHER_CHUNK
    stop = F.least(F.col("to"), start + (_FISHER_CHUNK - 1))
    pts = chunks.withColumn("x", F.explode(F.sequence(start, stop)))
    pts = pts.withColumn("rel", F.expr(lp("x")) - F.col("lp_mode"))
    rel = F.col("rel")
    obs = F.col("lp_obs") - F.col("lp_mode")
    w = F.exp(rel)
    agg = pts.groupBy(*keys).agg(
        F.sum(w).alias("total"),
        F.sum(F.when(rel <= obs + math.log1p(_FISHER_REL_TOL), w).otherwise(0.0)).alias("tail"))
    return agg.select(*keys, F.least(F.lit(1.0), F.col("tail") / F.col("total")).alias("fisher_p"))


def with_tests(counts: DataFrame, keys: Sequence[str], need_fisher_for_all: bool = False) -> DataFrame:
    """Adds chi-square, Fisher (where it is needed) and the chosen test and raw p.

    The test is chi-square when every expected count is at least 5, else Fisher;
    a table with an empty margin gets p = 1 and test ``none``.
    """
    withc = with_chi_square(counts)
    needs = withc if need_fisher_for_all else withc.where(~F.col("valid"))
    fisher = fisher_p_values(needs, keys)
    out = withc.join(fisher, list(keys), "left")
    degenerate = degenerate_table()
    return out.withColumns({
        "fisher_p": F.when(degenerate, F.lit(1.0)).otherwise(F.col("fisher_p")),
        "test": F.when(degenerate, F.lit("none")).when(F.col("valid"), F.lit("chi_square"))
                 .otherwise(F.lit("fisher")),
    }).withColumn("raw_p", F.when(degenerate, F.lit(1.0)).when(F.col("valid"), F.col("chi2_p"))
                  .otherwise(F.col("fisher_p")))


def chi_square(df: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    out = with_chi_square(outcome_counts(df, spec))
    return out.select("outcome", "chi2", F.col("chi2_p").alias("p_value"), "min_expected", "valid")


def fisher_exact(df: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    counts = outcome_counts(df, spec)
    f = fisher_p_values(counts, KEYS_OVERALL)
    return counts.select("outcome", degenerate_table().alias("_deg")).join(f, "outcome", "left").select(
        "outcome", F.when(F.col("_deg"), F.lit(1.0)).otherwise(F.col("fisher_p")).alias("p_value"))


# ---------------------------------------------------------------- multiple testing

def holm_adjust(tests: DataFrame, p: str = "p", order_keys: Sequence[str] = ("test_id",),
                out: str = "p_adjusted") -> DataFrame:
    """Holm step-down: min(1, max over j <= i of (m - j + 1) p_j), p ascending.

    The window runs over the family of tests (a report-sized table).
    """
    w = Window.orderBy(F.col(p).asc(), *[F.col(k).asc() for k in order_keys])
    m = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = tests.withColumns({"_i": F.row_number().over(w), "_m": m})
    step = (F.col("_m") - F.col("_i") + 1).cast("double") * F.col(p)
    running = F.max(step).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.withColumn(out, F.least(F.lit(1.0), running)).drop("_i", "_m")


def bh_adjust(tests: DataFrame, p: str = "p", order_keys: Sequence[str] = ("test_id",),
              out: str = "p_adjusted") -> DataFrame:
    """Benjamini-Hochberg: min(1, min over j >= i of m p_j / j), p ascending."""
    w = Window.orderBy(F.col(p).asc(), *[F.col(k).asc() for k in order_keys])
    m = F.count(F.lit(1)).over(Window.partitionBy())
    ranked = tests.withColumns({"_i": F.row_number().over(w), "_m": m})
    step = F.col("_m").cast("double") * F.col(p) / F.col("_i")
    running = F.min(step).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return ranked.withColumn(out, F.least(F.lit(1.0), running)).drop("_i", "_m")


def adjust_p(tests: DataFrame, method: str, p: str = "p", order_keys: Sequence[str] = ("test_id",),
             out: str = "p_adjusted") -> DataFrame:
    if method == "holm":
        return holm_adjust(tests, p, order_keys, out)
    if method in ("fdr_bh", "bh", "benjamini-hochberg"):
        return bh_adjust(tests, p, order_keys, out)
    if method == "none":
        return tests.withColumn(out, F.lit(None).cast("double"))
    raise ValueError(f"unknown correction method {method!r}")


# ---------------------------------------------------------------- segments

def segment_frame(df: DataFrame, spec: ExperimentSpec = ExperimentSpec(), weight: str | None = None) -> DataFrame:
    """Segment effects with their tests and corrected p-values, one row per
    (dimension, segment, outcome) whose arms both hold at least the minimum.

    The counts are report-sized (one row per segment and outcome), so they are
    gathered into one partition: a single partition satisfies every later
    grouping, join and window, and the tests and corrections add no shuffles.
    Fisher runs only where chi-square is invalid (an expected count below 5),
    where the hypergeometric support is at most a few hundred points.  The
    counts feed both the chi-square rows and the Fisher support; within one plan
    their shuffle is reused, so the player rows are read once.  The tested result
    is checkpointed, so later reports reuse it."""
    counts = outcome_counts(df, spec, spec.dimensions, weight)
    counts = counts.where((F.col("rows_control") >= spec.min_segment_arm_size)
                          & (F.col("rows_treatment") >= spec.min_segment_arm_size)).coalesce(1)
    eff = with_effects(counts, spec)
    tested = with_tests(eff, KEYS_SEGMENT)
    corrected = adjust_p(tested, spec.correction, "raw_p", KEYS_SEGMENT, "corrected_p")
    p_value = F.coalesce(F.col("corrected_p"), F.col("raw_p"), F.lit(1.0))
    return materialize(corrected.withColumns({"p_value": p_value, "significant": p_value < spec.alpha}))


def segment_effects(frame: DataFrame) -> DataFrame:
    return frame.select(*KEYS_SEGMENT, "n_control", "n_treatment", "rate_control", "rate_treatment",
                        "lift", "relative_lift", "ci_lower", "ci_upper")


def significance_tests(frame: DataFrame, alpha: float = 0.05) -> DataFrame:
    return frame.select(*KEYS_SEGMENT, "test", "raw_p", "corrected_p",
                        (F.coalesce(F.col("corrected_p"), F.col("raw_p")) < alpha).alias("significant"))


def effects_with_tests(frame: DataFrame) -> DataFrame:
    return frame.select(*KEYS_SEGMENT, "lift", "n_control", "n_treatment", "p_value", "significant")


def overall_frame(df: DataFrame, spec: ExperimentSpec = ExperimentSpec(), weight: str | None = None) -> DataFrame:
    """Overall effects per outcome with chi-square, Fisher and the chosen p."""
    eff = with_effects(outcome_counts(df, spec, weight=weight).coalesce(1), spec)
    return materialize(with_tests(eff, KEYS_OVERALL).withColumn("p_value", F.col("raw_p")))


# ---------------------------------------------------------------- validation

def experiment_integrity(df: DataFrame, spec: ExperimentSpec = ExperimentSpec(),
                         id_column: str = "userid") -> DataFrame:
    """The split's checks in order, with the measured value and a pass flag."""
    arm = F.col(spec.arm_column)
    n = F.count(F.lit(1))
    stats = df.agg(
        n.alias("n"),
        F.count_if(arm == spec.control).alias("nc"),
        F.count_if(arm == spec.treatment).alias("nt"),
        F.count_if(arm.isNull()).alias("miss_arm"),
        *[F.count_if(F.col(o).isNull()).alias(f"miss_{o}") for o in spec.outcomes],
        F.count_if(F.col(id_column).isNull()).alias("miss_id"),
    )
    labels = df.where(arm.isNotNull()).groupBy(arm.alias("label")).agg(F.lit(1).alias("one")).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_if(F.col("label").isin(spec.control, spec.treatment)).alias("n_known"))
    dups = df.where(F.col(id_column).isNotNull()).groupBy(id_column).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("surplus"))
    s = stats.first()
    lab = labels.first()
    surplus = dups.first()["surplus"]
    total = s["n"] or 0
    smaller, larger = min(s["nc"], s["nt"]), max(s["nc"], s["nt"])

    def share(v):
        return (v / total) if total else 0.0

    ratio = (larger / smaller) if smaller else float("inf")
    rows = [
        ("arms", float(lab["n_labels"]), lab["n_labels"] == 2 and lab["n_known"] == 2),
        ("min_size", float(smaller), smaller >= spec.min_arm_size),
        ("ratio", ratio, ratio <= spec.max_arm_ratio),
        ("missing_version", share(s["miss_arm"]), share(s["miss_arm"]) <= spec.max_missing_share),
    ]
    for o in spec.outcomes:
        v = share(s[f"miss_{o}"])
        rows.append((f"missing_{o}", v, v <= spec.max_missing_share))
    rows.append((f"missing_{id_column}", share(s["miss_id"]), share(s["miss_id"]) <= spec.max_missing_share))
    rows.append(("duplicates", float(surplus), surplus == 0))
    schema = "check string, check_order bigint, value double, passed boolean"
    data = [(c, i + 1, v, bool(p)) for i, (c, v, p) in enumerate(rows)]
    return df.sparkSession.createDataFrame(data, schema)


def require_integrity(checks: DataFrame) -> None:
    for r in checks.orderBy("check_order").collect():
        if not r["passed"]:
            raise ValueError(f"experiment integrity check {r['check']} failed (value {r['value']})")


def covariate_balance(df: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Standardised mean difference per numeric, non-constant covariate."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in spec.balance_covariates if c in types and isinstance(types[c], numeric)]
    spark = df.sparkSession
    schema = "covariate string, mean_control double, mean_treatment double, smd double, balanced boolean"
    if not present:
        return spark.createDataFrame([], schema)
    arm = F.col(spec.arm_column)
    is_c, is_t = arm == spec.control, arm == spec.treatment
    aggs = []
    for c in present:
        x = F.col(c).cast("double")
        aggs += [F.avg(F.when(is_c, x)).alias(f"{c}__mc"), F.avg(F.when(is_t, x)).alias(f"{c}__mt"),
                 F.var_samp(F.when(is_c, x)).alias(f"{c}__vc"), F.var_samp(F.when(is_t, x)).alias(f"{c}__vt"),
                 F.min(x).alias(f"{c}__lo"), F.max(x).alias(f"{c}__hi")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(f"{c}__mc").alias("mean_control"),
                              F.col(f"{c}__mt").alias("mean_treatment"), F.col(f"{c}__vc").alias("vc"),
                              F.col(f"{c}__vt").alias("vt"), F.col(f"{c}__lo").alias("lo"),
                              F.col(f"{c}__hi").alias("hi")) for c in present])
    long = wide.select(F.inline(rows)).where(F.col("lo") < F.col("hi"))
    smd = F.try_divide(F.abs(F.col("mean_treatment") - F.col("mean_control")),
                       F.sqrt((F.col("vc") + F.col("vt")) / 2.0))
    return long.select("covariate", "mean_control", "mean_treatment", smd.alias("smd"),
                       F.coalesce(smd < spec.balance_threshold, F.lit(False)).alias("balanced"))


# ---------------------------------------------------------------- verdict

def share_positive(frame: DataFrame, outcome: str) -> float | None:
    row = frame.where(F.col("outcome") == outcome).agg(
        F.avg((F.col("lift") > 0).cast("double")).alias("share")).first()
    return row["share"]


def deployment_decision(overall: DataFrame, segments: DataFrame,
                        spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Ship, target or hold, from the overall primary-outcome test and segment lifts."""
    share = share_positive(segments, spec.primary_outcome)
    s = F.lit(share).cast("double")
    o = overall.where(F.col("outcome") == spec.primary_outcome)
    sig = F.col("p_value") < spec.alpha
    lift = F.col("lift")
    decision = (F.when(sig & (lift >= spec.global_min_lift) & (F.coalesce(s, F.lit(0.0)) >= spec.global_min_positive_share),
                       F.lit("DEPLOY GLOBALLY"))
                .when(~sig | (lift < spec.hold_max_lift), F.lit("DO NOT DEPLOY"))
                .otherwise(F.lit("TARGETED DEPLOYMENT")))
    return o.select(decision.alias("decision"), lift.alias("lift"), F.col("p_value"), sig.alias("significant"),
                    s.alias("share_positive"), (F.abs(lift) >= spec.practical_lift).alias("practical"))


def recommendation_confidence(overall: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    o = overall.where(F.col("outcome") == spec.primary_outcome)
    p = F.col("p_value")
    width = F.col("ci_upper") - F.col("ci_lower")
    h = F.abs(F.col("cohens_h"))
    pp = F.when(p < 0.001, 2).when(p < spec.alpha, 1).otherwise(0).cast("long")
    wp = F.when(width < 0.01, 2).when(width < 0.03, 1).otherwise(0).cast("long")
    ep = F.when(h >= 0.10, 2).when(h >= 0.05, 1).otherwise(0).cast("long")
    out = o.select(pp.alias("p_points"), wp.alias("width_points"), ep.alias("effect_points"))
    pts = F.col("p_points") + F.col("width_points") + F.col("effect_points")
    return out.withColumn("points", pts).withColumn(
        "confidence", F.when(F.col("points") >= 5, "High").when(F.col("points") >= 3, "Medium").otherwise("Low"))


def target_segments(decision: str, frame: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    rows = frame.where((F.col("outcome") == spec.primary_outcome) & F.col("significant") & (F.col("lift") > 0))
    if decision != "TARGETED DEPLOYMENT":
        rows = rows.where(F.lit(False))
    return rows.select("dimension", "segment", "lift", "p_value")


def decision_evaluation(frame: DataFrame) -> DataFrame:
    rows = frame.where(F.col("dimension") == "action_category")
    direction = F.when(F.col("lift") > 0, "positive").when(F.col("lift") < 0, "negative").otherwise("neutral")
    return rows.select(F.col("segment").alias("action_category"), "outcome", "lift", "p_value",
                       direction.alias("direction"), (F.col("significant") & (F.col("lift") > 0)).alias("validated"))


# ---------------------------------------------------------------- impact and reports

def overall_impact(overall: DataFrame, n_players: Column | int) -> DataFrame:
    n = n_players if isinstance(n_players, Column) else F.lit(n_players)
    return overall.select("outcome", n.cast("long").alias("n_players"), "lift",
                          (F.col("lift") * n).alias("expected_retained"),
                          (F.col("lift") * 1000.0).alias("per_thousand"))


def segment_impact(frame: DataFrame, n_players: int, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    w_lift, w_size, w_conf = spec.impact_weights
    rows = frame.where(F.col("outcome") == spec.primary_outcome)
    size = (F.col("n_control") + F.col("n_treatment")).cast("long")
    score = (F.lit(w_lift) * F.greatest(F.col("lift"), F.lit(0.0)) / spec.impact_lift_scale
             + F.lit(w_size) * size / F.lit(float(n_players)) + F.lit(w_conf * spec.impact_confidence_constant))
    out = rows.select("dimension", "segment", size.alias("size"), "lift",
                      (F.col("lift") * size).alias("retained"), score.alias("ranking_score"))
    w = Window.orderBy(F.col("ranking_score").desc(), "dimension", "segment")
    return out.withColumn("rank", F.row_number().over(w).cast("long"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (a distributed top-k), numbered 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_segments_by_priority(impact: DataFrame, k: int = 15) -> DataFrame:
    out = top_k(impact, [F.abs(F.col("ranking_score")).desc(), F.col("dimension"), F.col("segment")], k)
    return out.select("position", "dimension", "segment", "ranking_score", "retained")


def top_segments_by_impact(impact: DataFrame, k: int = 15) -> DataFrame:
    out = top_k(impact, [F.abs(F.col("retained")).desc(), F.col("dimension"), F.col("segment")], k)
    r = F.col("retained")
    return out.select("position", "dimension", "segment", "retained",
                      F.when(r < -5, "Negative").when(r < 0, "Minor").otherwise("Positive").alias("status"),
                      F.when(r < -10, "High Concern").when(r < 0, "Monitor").otherwise("Low Priority").alias("advice"))


def segment_effect_report(frame: DataFrame, outcome: str = "retention_7", alpha: float = 0.05) -> DataFrame:
    rows = frame.where(F.col("outcome") == outcome)
    lift, p = F.col("lift"), F.col("p_value")
    effect = F.when(F.abs(lift) < 0.005, "Neutral").when(lift > 0, "Positive").otherwise("Negative")
    concern = F.when(F.abs(lift) < 0.005, "Monitor").when(lift < -0.01, "High concern").otherwise("Note")
    stars = F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < alpha, "*").otherwise("")
    return rows.select("dimension", "segment",
                       (F.col("rate_control") * 100).alias("rate_control_pts"),
                       (F.col("rate_treatment") * 100).alias("rate_treatment_pts"),
                       (lift * 100).alias("lift_pts"),
                       (F.col("ci_lower") * 100).alias("ci_lower_pts"),
                       (F.col("ci_upper") * 100).alias("ci_upper_pts"),
                       (F.col("n_control") + F.col("n_treatment")).cast("long").alias("n"),
                       effect.alias("effect"), concern.alias("concern"), stars.alias("stars"))


def lift_by_decile(frame: DataFrame, outcome: str = "retention_7") -> DataFrame:
    rows = frame.where((F.col("dimension") == "priority_decile") & (F.col("outcome") == outcome))
    labels = F.array(*[F.lit(x) for x in DECILE_LABELS])
    order = (F.array_position(labels, F.col("segment")) - 1).cast("long")
    return rows.select(F.col("segment").alias("priority_decile"), order.alias("decile_order"),
                       (F.col("lift") * 100).alias("lift_pts"),
                       (F.col("n_control") + F.col("n_treatment")).cast("long").alias("n"))
