"""Profiles and the tables behind dashboard views.

Scalars that a whole table shares (totals, grid bounds, per-stage fences) come
from an aggregate read back as literals, so no window spans player rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import STAGES
from ..session import materialize
from .checks import key_counts
from .features import number_sorted, sessions_per_day


def dataset_characteristics(raw: DataFrame, control: str = "gate_30", treatment: str = "gate_40") -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("n_players"),
        F.coalesce(F.sum("sum_gamerounds"), F.lit(0)).cast("long").alias("total_rounds"),
        F.count_if(F.col("version") == control).alias(f"n_{control}"),
        F.count_if(F.col("version") == treatment).alias(f"n_{treatment}"),
        F.avg(F.col("retention_1").cast("double")).alias("retention_1_rate"),
        F.avg(F.col("retention_7").cast("double")).alias("retention_7_rate"))


NUMERIC_PROFILE_COLUMNS = ("userid", "sum_gamerounds", "retention_1", "retention_7", "sessions_per_day",
                           "progression_proxy", "engagement_score")


def numeric_profile(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Counts, range, mean, sample std, population skewness and excess kurtosis.

    Skewness and kurtosis are 0 when the standard deviation is 0 or undefined.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(x.isNull()).alias(f"m{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.avg(x).alias(f"mu{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.skewness(x).alias(f"sk{i}"), F.kurtosis(x).alias(f"ku{i}")]
    wide = df.agg(*aggs)

    def moment(i, name):
        ok = F.col(f"sd{i}").isNotNull() & (F.col(f"sd{i}") > 0)
        return F.when(ok, F.coalesce(F.col(f"{name}{i}"), F.lit(0.0))).otherwise(F.lit(0.0))

    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                              F.col(f"m{i}").alias("n_missing"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max"), F.col(f"mu{i}").alias("mean"),
                              F.col(f"sd{i}").alias("std"), moment(i, "sk").alias("skewness"),
                              moment(i, "ku").alias("kurtosis")) for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def categorical_profile(df: DataFrame, column: str = "version") -> DataFrame:
    """Per distinct non-null value: rows, the column's cardinality and the mode
    (most rows; ties to the value first in code-point order)."""
    # The counts feed both the head figures and the returned rows; checkpointed,
    # the table is scanned once.
    counts = materialize(df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")))
    head = counts.agg(F.count(F.lit(1)).alias("card"),
                      F.min_by("value", F.struct((-F.col("n_rows")).alias("k"), F.col("value").alias("v")))
                      .alias("mode")).first()
    return counts.select(F.lit(column).alias("column_name"), "value", "n_rows",
                         F.lit(head["card"]).cast("long").alias("cardinality"),
                         (F.col("value") == F.lit(head["mode"])).alias("is_mode"))


def _players(weight: str | None) -> Column:
    """Players a row stands for: one, or the count in ``weight``."""
    return F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))


def ordinal_profile(df: DataFrame, column: str = "session_frequency_bin", weight: str | None = None) -> DataFrame:
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("bin")).agg(
        _players(weight).alias("n_rows"))
    s = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"), F.count(F.lit(1)).alias("card")).first()
    return counts.select("bin", "n_rows", F.lit(s["lo"]).cast("long").alias("min_code"),
                         F.lit(s["hi"]).cast("long").alias("max_code"),
                         F.lit(s["card"]).cast("long").alias("cardinality"))


def data_quality(df: DataFrame) -> DataFrame:
    """Duplicate rows, rows with a null, null cells, completeness and status.

    Equal rows are first grouped, then one small aggregate derives every figure from the group counts.
    """
    cols = df.columns
    nulls = F.lit(0).cast("long")
    for c in cols:
        nulls = nulls + F.col(c).isNull().cast("long")
    groups = key_counts(df, cols).withColumn("_nulls", nulls)
    s = groups.agg(F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                   F.sum(F.when(F.col("_nulls") > 0, F.col("n_rows")).otherwise(0)).alias("rows_with_null"),
                   F.sum(F.col("n_rows") * F.col("_nulls")).alias("null_cells"))
    n_cols = len(cols)
    score = F.lit(1.0) - F.try_divide(F.col("null_cells").cast("double"), F.col("n_rows") * F.lit(float(n_cols)))
    out = s.select(F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                   (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
                   F.coalesce(F.col("rows_with_null"), F.lit(0)).cast("long").alias("rows_with_null"),
                   F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
                   score.alias("quality_score"))
    return out.withColumn("status", F.when((F.col("null_cells") > 0) | (F.col("duplicate_rows") > 0), "WARNING")
                          .otherwise("PASS"))


def lifecycle_distribution(df: DataFrame, stages: Sequence[str] = STAGES, weight: str | None = None) -> DataFrame:
    """All five stages in canonical order, with counts (0 when empty) and percent."""
    counts = df.groupBy("lifecycle_stage").agg(_players(weight).alias("n"))
    domain = df.sparkSession.createDataFrame([(s, i + 1) for i, s in enumerate(stages)],
                                             "lifecycle_stage string, stage_order bigint")
    joined = domain.join(F.broadcast(counts.where(F.col("lifecycle_stage").isin(list(stages)))),
                         "lifecycle_stage", "left")
    total = F.sum("n_players").over(Window.partitionBy())
    out = joined.select("lifecycle_stage", "stage_order", F.coalesce(F.col("n"), F.lit(0)).cast("long")
                        .alias("n_players"))
    return out.withColumn("pct", F.coalesce(F.try_divide(100.0 * F.col("n_players"), total.cast("double")),
                                            F.lit(0.0)))


def category_share(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Per category column and observed non-null value: players, share of the
    column's non-null rows, and rank by players (ties by value), from 1.

    All columns are counted in one pass (each row unpivoted to one
    (column, value) pair per column).  Values may be many (free text), so the
    ranking is a distributed numbering; each column's total and first position
    come from one small aggregate by column."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    counts = df.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_players"))
    ranked = number_sorted(counts, [F.col("column_name").asc(), F.col("n_players").desc(), F.col("value").asc()],
                           "_pos")
    per_column = ranked.groupBy("column_name").agg(F.sum("n_players").alias("_total"), F.min("_pos").alias("_first"))
    out = ranked.join(F.broadcast(per_column), "column_name")
    return out.select("column_name", "value", "n_players",
                      (F.col("n_players") / F.col("_total").cast("double")).alias("share"),
                      (F.col("_pos") - F.col("_first") + 1).cast("long").alias("rank"))


CORRELATION_COLUMNS = ("sum_gamerounds", "sessions_per_day", "engagement_score", "progression_proxy",
                       "partial_hazard", "survival_prob_day7", "priority_score")


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS,
                       weight: str | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present;
    null for a constant column.  One aggregate over the upper triangle.

    ``weight`` names a count column when each row stands for several players;
    the centred sums then take a second aggregate around each pair's weighted
    means (read back: three numbers per pair)."""
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    xs = [F.col(c).cast("double") for c in cols]
    if weight:
        w = F.col(weight).cast("double")

        def both(i, j):
            return xs[i].isNotNull() & xs[j].isNotNull()
        first = df.agg(*[e for i, j in pairs for e in (
            F.sum(F.when(both(i, j), w)).alias(f"w{i}_{j}"),
            F.sum(F.when(both(i, j), w * xs[i])).alias(f"sx{i}_{j}"),
            F.sum(F.when(both(i, j), w * xs[j])).alias(f"sy{i}_{j}"))]).first()
        aggs = []
        for i, j in pairs:
            total = first[f"w{i}_{j}"]
            mx = (first[f"sx{i}_{j}"] / total) if total else 0.0
            my = (first[f"sy{i}_{j}"] / total) if total else 0.0
            dx, dy = xs[i] - F.lit(mx), xs[j] - F.lit(my)
            aggs += [F.sum(F.when(both(i, j), w * dx * dy)).alias(f"xy{i}_{j}"),
                     F.sum(F.when(both(i, j), w * dx * dx)).alias(f"xx{i}_{j}"),
                     F.sum(F.when(both(i, j), w * dy * dy)).alias(f"yy{i}_{j}")]
    else:
        aggs = []
        for i, j in pairs:
            x, y = xs[i], xs[j]
            aggs += [F.regr_sxy(y, x).alias(f"xy{i}_{j}"), F.regr_sxx(y, x).alias(f"xx{i}_{j}"),
                     F.regr_syy(y, x).alias(f"yy{i}_{j}")]
    for i, j in pairs:  # rounding can leave a constant column with a small sum of squares
        there = xs[i].isNotNull() & xs[j].isNotNull()
        varies = [F.min(F.when(there, x)) < F.max(F.when(there, x)) for x in (xs[i], xs[j])]
        aggs.append((varies[0] & varies[1]).alias(f"varies{i}_{j}"))
    wide = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            xx, yy = F.col(f"xx{lo}_{hi}"), F.col(f"yy{lo}_{hi}")
            r = F.try_divide(F.col(f"xy{lo}_{hi}"), F.sqrt(xx * yy))
            if i == j:
                r = F.lit(1.0)
            r = F.when(F.col(f"varies{lo}_{hi}"), r)
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("corr")))
    return wide.select(F.inline(F.array(*entries)))


def _equal_width_bins(x: Column, lo: float, hi: float, bins: int) -> Column:
    width = (hi - lo) / bins
    if width <= 0:
        return F.lit(0).cast("long")
    return F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("long")


def clipped_histogram(df: DataFrame, cap: float = 20.0, bins: int = 50, days: float = 14.0) -> DataFrame:
    """Session rate capped at ``cap`` in equal-width bins (all bins listed),
    with the uncapped median repeated on each row."""
    spd = sessions_per_day(F.col("sum_gamerounds"), days)
    capped = F.least(spd, F.lit(float(cap)))
    s = df.agg(F.min(capped).alias("lo"), F.max(capped).alias("hi"), F.median(spd).alias("med")).first()
    lo, hi = s["lo"], s["hi"]
    width = (hi - lo) / bins
    counts = df.select(_equal_width_bins(capped, lo, hi, bins).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(bins).select(F.col("id").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_players"),
                      F.lit(s["med"]).cast("double").alias("median_uncapped"))


def grouped_histogram(df: DataFrame, value: str = "survival_prob_day7", by: str = "risk_group",
                      bins: int = 40, weight: str | None = None) -> DataFrame:
    """Equal-width bins over the value's whole range, players per group and bin."""
    s = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = s["lo"], s["hi"]
    width = (hi - lo) / bins
    b = _equal_width_bins(F.col(value), lo, hi, bins)
    g = df.where(F.col(value).isNotNull()).groupBy(F.col(by).alias(by), b.alias("bin")).agg(
        _players(weight).alias("n_players"))
    return g.select(by, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"), "n_players")


def box_stats(df: DataFrame, value: str = "engagement_score", by: str = "lifecycle_stage",
              weight: str | None = None) -> DataFrame:
    """Per group: mean, sample std, quartiles and 1.5 IQR whiskers.

    Quartiles and means come from one grouped aggregate; the fences and means are
    joined back to the rows for a second aggregate, which also sums squared deviations from the mean for the sample std.
    ``weight`` names a count column when each row stands for several players;
    the quartiles are then exact weighted percentiles.
    """
    x = F.col(value).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pts = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    pct = F.percentile(x, pts, w) if weight else F.percentile(x, pts)
    rows = df.where(x.isNotNull())
    q = rows.groupBy(by).agg(F.sum(w).alias("n"), (F.sum(x * w) / F.sum(w)).alias("mean"), pct.alias("_q"))
    q = q.select(by, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    q = materialize(q)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fences = q.select(by, F.col("mean").alias("_mean"), (F.col("q1") - reach).alias("_low"), (F.col("q3") + reach).alias("_high"))
    spread = rows.join(fences, by).groupBy(by).agg(
        F.min(F.when(x >= F.col("_low"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_high"), x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when((x < F.col("_low")) | (x > F.col("_high")), w)), F.lit(0)).cast("long").alias("n_outliers"),
        F.sum(w * (x - F.col("_mean")) * (x - F.col("_mean"))).alias("_ss"))
    std = F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1)))
    return q.join(spread, by).select(by, F.col("n").cast("long"), "mean", std.alias("std"), "q1", "median", "q3",
                                     "whisker_low", "whisker_high", "n_outliers")


def score_density(df: DataFrame, value: str = "priority_score", by: str = "action_category",
                  grid: int = 100, weight: str | None = None) -> DataFrame:
    """Gaussian kernel density per group on a shared grid (Silverman bandwidth).

    Players are first counted by (group, value) and checkpointed, a table bounded
    by the distinct values; the bandwidth statistics (sample std around the group
    mean, exact weighted IQR), the grid range and the density all read it, so the
    input is scanned once.  Each (group, value, count) row is spread over the grid
    points by a generator, and the contributions are summed.  ``weight`` names a
    count column when each input row stands for several players.
    """
    x = F.col(value).cast("double")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = materialize(df.where(x.isNotNull()).groupBy(F.col(by).alias(by), x.alias("v")).agg(
        F.sum(w).alias("c")))
    v, c = F.col("v"), F.col("c")
    stats = materialize(counts.groupBy(by).agg(
        F.sum(c).alias("n"), (F.sum(c * v) / F.sum(c)).alias("mean"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)), c).alias("_q")))
    squares = counts.join(stats.select(by, "mean"), by).groupBy(by).agg(
        F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("ss"))
    std, iqr = F.sqrt(F.col("ss") / (F.col("n") - 1)), F.col("_q")[1] - F.col("_q")[0]
    spread = F.least(std, F.when(iqr > 0, iqr / 1.349))  # least() skips the null of a zero range
    bands = stats.join(squares, by).where("n > 1 AND ss > 0").select(
        by, "n", (1.059 * spread * F.pow("n", F.lit(-0.2))).alias("h"))
    lo, hi = counts.agg(F.min(v), F.max(v)).first()
    lo, hi = lo or 0.0, hi or 0.0
    step = (hi - lo) / (grid - 1) if grid > 1 else 0.0
    pts = counts.join(bands, by).withColumn(
        "grid_index", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(grid - 1).cast("long"))))
    score = F.lit(lo) + F.col("grid_index") * F.lit(step)
    u = (score - v) / F.col("h")
    kernel = c * F.exp(-0.5 * u * u) / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return pts.groupBy(by, "grid_index").agg(F.sum(kernel).alias("density")).select(
        by, "grid_index", score.alias("score"), "density")


def retention_by_arm(df: DataFrame, arm: str = "version",
                     outcomes: Sequence[str] = ("retention_1", "retention_7")) -> DataFrame:
    return df.groupBy(F.col(arm).alias(arm)).agg(
        F.count(F.lit(1)).alias("n_players"),
        *[F.avg(F.col(o).cast("double")).alias(f"{o}_rate") for o in outcomes])


def journey_flows(master: DataFrame, weight: str | None = None) -> DataFrame:
    links = F.array(
        F.struct(F.lit("stage_to_risk").alias("step"), F.col("lifecycle_stage").alias("source"),
                 F.col("risk_group").alias("target")),
        F.struct(F.lit("risk_to_action").alias("step"), F.col("risk_group").alias("source"),
                 F.col("action_category").alias("target")))
    extra = [weight] if weight else []
    return master.select(F.inline(links), *extra).groupBy("step", "source", "target").agg(
        _players(weight).alias("n_players"))


def survival_kpis(master: DataFrame, high_risk: str = "High Churn Risk", weight: str | None = None) -> DataFrame:
    """Mean and median day-7 survival and the share of high-risk players.
    ``weight`` names a count column when each row stands for several players."""
    s = F.col("survival_prob_day7")
    high = (F.col("risk_group") == high_risk).cast("double")
    if not weight:
        return master.agg(F.avg(s).alias("mean_survival7"), F.median(s).alias("median_survival7"),
                          F.avg(high).alias("high_risk_share"))
    w = F.col(weight).cast("long")

    def mean(x: Column) -> Column:
        return F.sum(x * w) / F.sum(F.when(x.isNotNull(), w))
    return master.agg(mean(s).alias("mean_survival7"), F.percentile(s, F.lit(0.5), w).alias("median_survival7"),
                      mean(high).alias("high_risk_share"))


def best_survival_segment(master: DataFrame) -> DataFrame:
    g = master.groupBy("lifecycle_stage").agg(F.avg("survival_prob_day7").alias("mean_survival7"),
                                              F.count(F.lit(1)).alias("n_players"))
    return g.orderBy(F.col("mean_survival7").desc(), F.col("lifecycle_stage").asc()).limit(1)


def preview(df: DataFrame, columns: Sequence[str], n: int = 15, key: str = "userid") -> DataFrame:
    """The n rows with the smallest key (a distributed top-k), numbered 1..n."""
    head = df.orderBy(F.col(key).asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col(key).asc())).cast("long")
    return head.select(pos.alias("position"), *columns)
