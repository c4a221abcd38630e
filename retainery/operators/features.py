"""Phase 1 features: session rate, frequency bins, progression, engagement, stages.

Global statistics (quantile edges, minima and maxima) come from one aggregate
whose single row is read back as literals; the per-player columns are then a
map-only projection, so the player table is scanned once for statistics and
once for output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import (COMPARISON_OPS, FEATURE_COLUMNS, FeatureConfig, StageRule, Condition,
                      DEFAULT_STAGE_RULES)

# Rule columns that alias another column (an upper bound on the same score).
COLUMN_ALIASES = {"engagement_score_upper": "engagement_score"}


def sessions_per_day(rounds: Column, days: float = 14.0) -> Column:
    """Rounds per day of the observation window."""
    return rounds.cast("double") / F.lit(float(days))


def progression_proxy(rounds: Column, r1: Column, r7: Column) -> Column:
    """ln(1 + rounds), weighted up by each retention day the player returned.

    Negative rounds give null rather than an error.
    """
    r = rounds.cast("double")
    return F.when(r >= 0, F.log1p(r) * (F.lit(1.0) + r1 + r7))


def quantile_points(q: int) -> list[float]:
    return [k / q for k in range(q + 1)]


def quantile_edges(df: DataFrame, value: Column, q: int, weight: Column | None = None) -> list[float]:
    """Distinct quantile edges at k/q, linearly interpolated at (n - 1) k / q.

    Spark's exact ``percentile`` keeps a count per distinct value, so memory is
    bounded by the number of distinct values, not by the number of rows.
    """
    points = F.array(*[F.lit(p) for p in quantile_points(q)])
    agg = F.percentile(value, points, weight) if weight is not None else F.percentile(value, points)
    row = df.agg(agg.alias("edges")).first()
    return distinct_edges(row["edges"])


def distinct_edges(edges) -> list[float]:
    if edges is None:
        raise ValueError("no values to bin")
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(float(e))
    if len(out) < 2:
        raise ValueError("cannot bin a constant column")
    return out


def bin_by_edges(x: Column, edges: Sequence[float]) -> Column:
    """Bin index: number of interior edges strictly below x (right-closed bins)."""
    interior = list(edges)[1:-1]
    expr = F.lit(0).cast("long")
    for e in interior:
        expr = expr + (x > F.lit(e)).cast("long")
    return F.when(x.isNotNull(), expr)


def quantile_bin(df: DataFrame, column: str, q: int = 5, out: str | None = None) -> DataFrame:
    """Add ``out`` holding the quantile bin of ``column`` with duplicate edges merged."""
    edges = quantile_edges(df, F.col(column), q)
    return df.withColumn(out or f"{column}_bin", bin_by_edges(F.col(column), edges))


def minmax_bounds(df: DataFrame, exprs: dict[str, Column]) -> dict[str, tuple[float, float]]:
    aggs = []
    for name, e in exprs.items():
        aggs += [F.min(e).alias(f"{name}__min"), F.max(e).alias(f"{name}__max")]
    row = df.agg(*aggs).first()
    return {n: (row[f"{n}__min"], row[f"{n}__max"]) for n in exprs}


def minmax_column(x: Column, lo: float | None, hi: float | None, constant: float = 0.0) -> Column:
    """(x - min) / (max - min); every value becomes ``constant`` when the range < 1e-12."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi - lo < 1e-12:
        return F.when(x.isNotNull(), F.lit(float(constant)))
    return (x.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))


def minmax_scale(df: DataFrame, columns: Sequence[str], constant: float = 0.0) -> DataFrame:
    bounds = minmax_bounds(df, {c: F.col(c).cast("double") for c in columns})
    return df.withColumns({c: minmax_column(F.col(c), *bounds[c], constant) for c in columns})


def check_weights(weights: Sequence[float], label: str = "weights") -> None:
    if abs(sum(weights) - 1.0) > 1e-6:
        raise ValueError(f"{label} must sum to 1, got {sum(weights)}")


def engagement_column(scaled_sessions: Column, r7: Column, scaled_progression: Column,
                      config: FeatureConfig = FeatureConfig()) -> Column:
    w = (config.session_weight, config.retention_weight, config.progression_weight)
    check_weights(w, "engagement weights")
    raw = (F.lit(w[0]) * scaled_sessions + F.lit(w[1]) * r7.cast("double")
           + F.lit(w[2]) * scaled_progression)
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))


# ---------------------------------------------------------------- rules

def condition_column(cond: Condition, thresholds: dict[str, float] | None = None) -> Column:
    """``column op value`` as a boolean column; a null operand fails the test."""
    if cond.op not in COMPARISON_OPS:
        raise ValueError(f"unknown comparison operator {cond.op!r}")
    name = COLUMN_ALIASES.get(cond.column, cond.column)
    if cond.value_from is not None:
        if not thresholds or cond.value_from not in thresholds:
            raise ValueError(f"unknown threshold {cond.value_from!r}")
        value = thresholds[cond.value_from]
    else:
        value = cond.value
    if value is None:
        raise ValueError(f"condition on {cond.column} has no value")
    x, v = F.col(name), F.lit(float(value))
    test = {"==": x == v, "!=": x != v, ">=": x >= v, "<=": x <= v, ">": x > v, "<": x < v}[cond.op]
    return F.coalesce(test, F.lit(False))


def rule_mask(rule: StageRule, thresholds: dict[str, float] | None = None) -> Column:
    if rule.is_default:
        return F.lit(True)
    if not rule.conditions:
        raise ValueError(f"rule {rule.stage!r} has no conditions and is not the default")
    mask = F.lit(True)
    for cond in rule.conditions:
        mask = mask & condition_column(cond, thresholds)
    return mask


def rule_filter(df: DataFrame, rule: StageRule, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Rows satisfying all of one rule's ANDed conditions."""
    return df.filter(rule_mask(rule, thresholds))


def validate_stage_rules(rules: Sequence[StageRule]) -> tuple[StageRule, ...]:
    ordered = tuple(sorted(rules, key=lambda r: r.priority))
    if [r.priority for r in ordered] != list(range(1, len(ordered) + 1)):
        raise ValueError("stage rule priorities must be 1..n")
    names = [r.stage for r in ordered]
    if len(set(names)) != len(names):
        raise ValueError("stage names must be unique")
    return ordered


def stage_columns(rules: Sequence[StageRule], thresholds: dict[str, float] | None = None,
                  key: Column | None = None) -> tuple[Column, Column]:
    """(stage, priority) of the first matching rule; an unmatched row raises."""
    ordered = validate_stage_rules(rules)
    fail = F.raise_error(F.concat(F.lit("no lifecycle rule matched player "),
                                  (key if key is not None else F.lit("?")).cast("string")))
    stage = priority = None
    for r in ordered:
        m = rule_mask(r, thresholds)
        stage = F.when(m, F.lit(r.stage)) if stage is None else stage.when(m, F.lit(r.stage))
        priority = F.when(m, F.lit(r.priority).cast("long")) if priority is None else \
            priority.when(m, F.lit(r.priority).cast("long"))
    return stage.otherwise(fail.cast("string")), priority.otherwise(fail.cast("long"))


def lifecycle_stage(df: DataFrame, rules: Sequence[StageRule] = DEFAULT_STAGE_RULES,
                    with_priority: bool = False) -> DataFrame:
    stage, priority = stage_columns(rules, key=F.col("userid"))
    out = df.withColumn("lifecycle_stage", stage)
    return out.withColumn("rule_priority", priority) if with_priority else out


def stage_rules_from_table(rules_df: DataFrame) -> tuple[StageRule, ...]:
    """Read an ordered rule set from its (fixed, small) table."""
    rules = []
    for r in rules_df.orderBy("priority").collect():
        conds = tuple(Condition(c["column"], c["op"], c["value"], c["value_from"])
                      for c in (r["conditions"] or []))
        rules.append(StageRule(int(r["priority"]), r["stage"], conds, bool(r["is_default"])))
    return validate_stage_rules(rules)


# ---------------------------------------------------------------- feature table

def feature_stats(raw: DataFrame, config: FeatureConfig = FeatureConfig(), weight: str | None = None) -> dict:
    """One aggregate: session-rate quantile edges and the ranges of session rate and
    progression.  ``weight`` names a count column when rows stand for several players."""
    rounds, r1, r7 = F.col("sum_gamerounds"), F.col("retention_1"), F.col("retention_7")
    spd = sessions_per_day(rounds, config.observation_days)
    prog = progression_proxy(rounds, r1, r7)
    points = F.array(*[F.lit(p) for p in quantile_points(config.n_bins)])
    pct = F.percentile(spd, points, F.col(weight)) if weight else F.percentile(spd, points)
    row = raw.agg(F.min(spd).alias("s_min"), F.max(spd).alias("s_max"), F.min(prog).alias("p_min"),
                  F.max(prog).alias("p_max"), pct.alias("edges")).first()
    return {"s_min": row["s_min"], "s_max": row["s_max"], "p_min": row["p_min"], "p_max": row["p_max"],
            "edges": distinct_edges(row["edges"])}


def derive_features(raw: DataFrame, stats: dict, config: FeatureConfig = FeatureConfig(),
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The five derived columns from fitted statistics (map-only)."""
    rounds, r1, r7 = F.col("sum_gamerounds"), F.col("retention_1"), F.col("retention_7")
    key = F.col("userid") if "userid" in raw.columns else None
    ids = [F.col("userid").cast("long")] if key is not None else []
    base = raw.select(*ids, rounds.cast("long"), r1.cast("long"), r7.cast("long"),
                      F.col("version").cast("string"), *[F.col(k) for k in keep]).withColumns({
        "sessions_per_day": sessions_per_day(rounds, config.observation_days),
        "progression_proxy": progression_proxy(rounds, r1, r7)})
    s, p = F.col("sessions_per_day"), F.col("progression_proxy")
    withf = base.withColumns({
        "session_frequency_bin": bin_by_edges(s, stats["edges"]),
        "engagement_score": engagement_column(minmax_column(s, stats["s_min"], stats["s_max"]), r7,
                                              minmax_column(p, stats["p_min"], stats["p_max"]), config),
    })
    stage, _ = stage_columns(config.stage_rules, key=key)
    cols = [c for c in FEATURE_COLUMNS if c != "userid" or key is not None]
    return withf.withColumn("lifecycle_stage", stage).select(*cols, *keep)


def feature_store(raw: DataFrame, config: FeatureConfig = FeatureConfig(), stats: dict | None = None) -> DataFrame:
    """The feature table: five raw columns plus five derived ones, in contract order."""
    return derive_features(raw, stats or feature_stats(raw, config), config)


# ---------------------------------------------------------------- filters

def segment_filter(df: DataFrame, stages: Sequence[str] | None = None,
                   risk_groups: Sequence[str] | None = None,
                   actions: Sequence[str] | None = None, arm: str | None = None,
                   arm_column: str = "version") -> DataFrame:
    """IN-list filters on stage, risk and action, equality on arm.

    An empty or missing selection, or one on a column the table lacks, does not filter.
    """
    cols = set(df.columns)
    for name, values in (("lifecycle_stage", stages), ("risk_group", risk_groups),
                         ("action_category", actions)):
        if values and name in cols:
            df = df.filter(F.col(name).isin(list(values)))
    if arm is not None and arm_column in cols:
        df = df.filter(F.col(arm_column) == F.lit(arm))
    return df


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-null values, numbered 1..n in ascending order.

    The number of distinct values grows with the data (free text such as junk
    labels), so the numbering is distributed rather than a single-task window."""
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return number_sorted(values, [F.col("value").asc()])


_ROW_BITS = 33


def number_sorted(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1..n in ``order`` without gathering them into one task.

    A global sort range-partitions the rows; ``monotonically_increasing_id``
    then holds each row's partition (upper bits) and index within it (lower 33
    bits).  The sorted rows are checkpointed so that every pass sees the same
    partitions, the rows per partition are counted (one small row per
    partition), and each row's number is the rows of earlier partitions plus
    its index plus one.
    """
    from ..session import materialize
    spark = df.sparkSession
    ids = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    table = spark.createDataFrame(offsets or [(0, 0)], "_part long, _offset long")
    index = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = ids.withColumn("_part", part).join(F.broadcast(table), "_part")
    return out.select(*df.columns, (F.col("_offset") + index + 1).cast("long").alias(name))
