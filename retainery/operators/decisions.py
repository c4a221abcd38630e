"""Phase 3: join features with churn predictions, score priority, assign one
action per player, summarise and audit the rules.

Scores need the minimum and maximum of two columns over all players; those come
from one aggregate read back as literals, after which scoring and rule
assignment are a map-only projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DECILE_LABELS, ActionRule, DecisionConfig, DEFAULT_ACTION_RULES
from ..functions.stats import round_half_even
from .features import check_weights, distinct_edges, bin_by_edges, minmax_column

PROFILE_FEATURES = ("userid", "lifecycle_stage", "engagement_score", "sessions_per_day", "sum_gamerounds", "version")
PROFILE_PREDICTIONS = ("risk_group", "partial_hazard", "survival_prob_day1", "survival_prob_day7")
DECISION_COLUMNS = ("userid", "lifecycle_stage", "risk_group", "engagement_score", "sessions_per_day",
                    "survival_prob_day7", "priority_score", "action_category", "intervention")


def require_columns(df: DataFrame, columns: Sequence[str], label: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{label} lacks required columns: {', '.join(missing)}")


def surplus_keys(df: DataFrame, key: str = "userid") -> int:
    row = df.groupBy(key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("s")).first()
    return int(row["s"])


def player_profiles(features: DataFrame, predictions: DataFrame, key: str = "userid") -> DataFrame:
    """Checked one-to-one left join of features with predictions.

    A repeated key on either side, a feature row without a prediction, or a null
    in the result raises.  The key checks are two aggregates; the null check is
    lazy (``raise_error`` inside the projection).
    """
    require_columns(features, PROFILE_FEATURES, "feature table")
    require_columns(predictions, (key,) + PROFILE_PREDICTIONS, "prediction table")
    for side, label in ((features, "feature table"), (predictions, "prediction table")):
        if surplus_keys(side.select(key), key):
            raise ValueError(f"{label} repeats {key}")
    left = features.select(*PROFILE_FEATURES)
    right = predictions.select(key, *PROFILE_PREDICTIONS).withColumn("_matched", F.lit(True))
    joined = left.join(right, key, "left")
    cols = list(PROFILE_FEATURES) + list(PROFILE_PREDICTIONS)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    guard = F.when(F.col("_matched").isNull(),
                   F.raise_error(F.concat(F.lit("no prediction for player "), F.col(key).cast("string"))))
    guard = guard.when(any_null, F.raise_error(F.concat(F.lit("null in profile of player "),
                                                        F.col(key).cast("string"))))
    return joined.where(guard.isNull()).select(*cols)


def priority_bounds(profiles: DataFrame) -> dict[str, tuple[float, float]]:
    row = profiles.agg(F.min("engagement_score").alias("e0"), F.max("engagement_score").alias("e1"),
                       F.min("sessions_per_day").alias("s0"), F.max("sessions_per_day").alias("s1")).first()
    return {"engagement": (row["e0"], row["e1"]), "sessions": (row["s0"], row["s1"])}


def priority_column(bounds: dict, config: DecisionConfig = DecisionConfig()) -> Column:
    """100 x (w_e scale(engagement) + w_r (1 - S7) + w_s scale(sessions)), rounded to 4."""
    w = (config.engagement_weight, config.risk_weight, config.session_weight)
    check_weights(w, "priority weights")
    eng = minmax_column(F.col("engagement_score"), *bounds["engagement"], constant=0.5)
    ses = minmax_column(F.col("sessions_per_day"), *bounds["sessions"], constant=0.5)
    raw = F.lit(100.0) * (F.lit(w[0]) * eng + F.lit(w[1]) * (F.lit(1.0) - F.col("survival_prob_day7"))
                          + F.lit(w[2]) * ses)
    return round_half_even(raw, 4)


def priority_score(profiles: DataFrame, config: DecisionConfig = DecisionConfig()) -> DataFrame:
    return profiles.withColumn("priority_score", priority_column(priority_bounds(profiles), config))


def validate_action_rules(rules: Sequence[ActionRule]) -> tuple[ActionRule, ...]:
    ordered = tuple(sorted(rules, key=lambda r: r.priority))
    prios = [r.priority for r in ordered]
    names = [r.name for r in ordered]
    if len(set(prios)) != len(prios):
        raise ValueError("action rule priorities repeat")
    if len(set(names)) != len(names):
        raise ValueError("action rule names repeat")
    return ordered


def rule_match(rule: ActionRule) -> Column:
    return (F.col("lifecycle_stage").isin(list(rule.lifecycle_stages))
            & F.col("risk_group").isin(list(rule.risk_groups)))


def action_columns(rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES) -> dict[str, Column]:
    """(action_category, rule_priority, intervention) of the first matching rule;
    an unassigned (stage, risk group) pair raises.  Only those two columns are
    read, so the same columns serve player rows and per-profile count rows."""
    ordered = validate_action_rules(rules)
    fail = F.raise_error(F.concat(F.lit("no action rule matched stage "), F.coalesce(F.col("lifecycle_stage"), F.lit("null")),
                                  F.lit(" and risk group "), F.coalesce(F.col("risk_group"), F.lit("null"))))
    name = prio = text = None
    for r in ordered:
        m = F.coalesce(rule_match(r), F.lit(False))
        name = F.when(m, F.lit(r.name)) if name is None else name.when(m, F.lit(r.name))
        prio = F.when(m, F.lit(r.priority).cast("long")) if prio is None else prio.when(m, F.lit(r.priority).cast("long"))
        text = F.when(m, F.lit(r.intervention)) if text is None else text.when(m, F.lit(r.intervention))
    return {"action_category": name.otherwise(fail.cast("string")),
            "rule_priority": prio.otherwise(fail.cast("long")),
            "intervention": text.otherwise(fail.cast("string"))}


def assign_actions(profiles: DataFrame, rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES) -> DataFrame:
    return profiles.withColumns(action_columns(rules))


def action_rules_from_table(rules_df: DataFrame) -> tuple[ActionRule, ...]:
    rules = [ActionRule(int(r["priority"]), r["name"], tuple(r["lifecycle_stages"] or ()),
                        tuple(r["risk_groups"] or ()), r["intervention"], r["color_code"] or "")
             for r in rules_df.collect()]
    return validate_action_rules(rules)


def player_decisions(profiles: DataFrame, config: DecisionConfig = DecisionConfig(),
                     check_size: bool = True) -> DataFrame:
    """The nine-column decisions table.  Inputs rounded to 6 places; the score
    (from unrounded inputs) to 4.  Fewer than ``min_players`` rows raise."""
    bounds = priority_bounds(profiles)
    if check_size:
        n = profiles.count()
        if n < config.min_players:
            raise ValueError(f"{n} players is below the minimum of {config.min_players}")
    scored = profiles.withColumn("priority_score", priority_column(bounds, config))
    acts = action_columns(config.action_rules)
    out = scored.withColumns({"action_category": acts["action_category"], "intervention": acts["intervention"]})
    return out.select("userid", "lifecycle_stage", "risk_group",
                      round_half_even(F.col("engagement_score"), 6).alias("engagement_score"),
                      round_half_even(F.col("sessions_per_day"), 6).alias("sessions_per_day"),
                      round_half_even(F.col("survival_prob_day7"), 6).alias("survival_prob_day7"),
                      "priority_score", "action_category", "intervention")


def rule_priority_column(rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES,
                         column: str = "action_category") -> Column:
    expr = None
    for r in validate_action_rules(rules):
        cond = F.col(column) == F.lit(r.name)
        expr = F.when(cond, F.lit(r.priority).cast("long")) if expr is None else \
            expr.when(cond, F.lit(r.priority).cast("long"))
    return expr


SUMMARY_POINTS = (0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def segment_summary(decisions: DataFrame, rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES,
                    weight: str | None = None) -> DataFrame:
    """Per assigned action, by rule priority: size, share, score distribution and feature spreads.

    ``weight`` names a count column when each row stands for several players.  Spreads come from sums of
    squares: the columns are far from constant compared with their size, and four places are kept.
    """
    s = F.col("priority_score")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pts = F.array(*[F.lit(p) for p in SUMMARY_POINTS])

    def spread(column: str, name: str) -> list[Column]:
        x = F.col(column)
        n, total, squares = F.sum(w), F.sum(x * w), F.sum(x * x * w)
        variance = F.greatest(F.try_divide(squares - total * total / n, n - 1), F.lit(0.0))
        return [(total / n).alias(f"{name}_mean"), F.sqrt(variance).alias(f"{name}_std")]

    g = decisions.groupBy("action_category").agg(
        F.sum(w).alias("n_players"), F.min(s).alias("score_min"), F.percentile(s, pts, w).alias("_q"), F.max(s).alias("score_max"),
        *spread("priority_score", "score"), *spread("engagement_score", "engagement"),
        *spread("survival_prob_day7", "survival7"), *spread("sessions_per_day", "sessions"))
    total = F.sum("n_players").over(Window.partitionBy())
    names = ("score_p25", "score_p50", "score_p75", "score_p90", "score_p95", "score_p99")
    g = g.withColumns({n: F.col("_q")[i] for i, n in enumerate(names)})
    g = g.withColumn("pct", F.round(100.0 * F.col("n_players") / total, 2))
    stat_cols = ["score_mean", "score_std", "score_min", *names, "score_max", "engagement_mean", "engagement_std",
                 "survival7_mean", "survival7_std", "sessions_mean", "sessions_std"]
    return g.select("action_category", rule_priority_column(rules).alias("rule_priority"),
                    F.col("n_players").cast("long"), "pct", *[F.round(F.col(c), 4).alias(c) for c in stat_cols]
                    ).orderBy("rule_priority")


def segment_mix(decisions: DataFrame, weight: str | None = None) -> DataFrame:
    """Within each action, players by risk group and by stage, with shares.
    ``weight`` names a count column when each row stands for several players."""
    pairs = F.array(F.struct(F.lit("risk_group").alias("dimension"), F.col("risk_group").alias("value")),
                    F.struct(F.lit("lifecycle_stage").alias("dimension"), F.col("lifecycle_stage").alias("value")))
    n = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    extra = [weight] if weight else []
    g = decisions.select("action_category", F.inline(pairs), *extra).groupBy(
        "action_category", "dimension", "value").agg(n.alias("n_players"))
    share = F.col("n_players") / F.sum("n_players").over(Window.partitionBy("action_category", "dimension"))
    return g.withColumn("share", share)


def rule_audit(decisions: DataFrame, rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES) -> DataFrame:
    """Per rule, even unused: players matching it regardless of precedence, and
    score statistics of the players assigned to it.  One aggregate."""
    ordered = validate_action_rules(rules)
    s = F.col("priority_score")
    aggs = [F.count(F.lit(1)).alias("n")]
    for r in ordered:
        assigned = F.col("action_category") == F.lit(r.name)
        aggs += [F.count_if(F.coalesce(rule_match(r), F.lit(False))).alias(f"m{r.priority}"),
                 F.count_if(assigned).alias(f"a{r.priority}"),
                 F.avg(F.when(assigned, s)).alias(f"mean{r.priority}"),
                 F.stddev_samp(F.when(assigned, s)).alias(f"std{r.priority}"),
                 F.min(F.when(assigned, s)).alias(f"min{r.priority}"),
                 F.max(F.when(assigned, s)).alias(f"max{r.priority}")]
    wide = decisions.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(r.priority).cast("long").alias("rule_priority"), F.lit(r.name).alias("action_category"),
        F.col(f"m{r.priority}").alias("n_matching"),
        F.try_divide(100.0 * F.col(f"m{r.priority}"), F.col("n").cast("double")).alias("pct_matching"),
        F.col(f"a{r.priority}").alias("n_assigned"),
        F.coalesce(F.col(f"mean{r.priority}"), F.lit(0.0)).alias("score_mean"),
        F.coalesce(F.col(f"std{r.priority}"), F.lit(0.0)).alias("score_std"),
        F.coalesce(F.col(f"min{r.priority}"), F.lit(0.0)).alias("score_min"),
        F.coalesce(F.col(f"max{r.priority}"), F.lit(0.0)).alias("score_max")) for r in ordered])
    return wide.select(F.inline(rows))


def priority_band_column(score: Column) -> Column:
    """Critical >= 0.8, High >= 0.6, Medium >= 0.4, else Low, on the score as stored."""
    return (F.when(score >= 0.8, "Critical").when(score >= 0.6, "High").when(score >= 0.4, "Medium")
            .otherwise("Low"))


def priority_band(decisions: DataFrame) -> DataFrame:
    return decisions.select("userid", "priority_score", priority_band_column(F.col("priority_score"))
                            .alias("priority_band"))


def decile_edges(decisions: DataFrame, column: str = "priority_score", weight: str | None = None) -> list[float]:
    pts = F.array(*[F.lit(k / 10) for k in range(11)])
    pct = F.percentile(F.col(column), pts, F.col(weight)) if weight else F.percentile(F.col(column), pts)
    edges = distinct_edges(decisions.agg(pct.alias("e")).first()["e"])
    if len(edges) != 11:
        raise ValueError("priority deciles have coinciding edges; ten labels do not fit")
    return edges


def decile_columns(edges: Sequence[float], column: str = "priority_score") -> dict[str, Column]:
    order = bin_by_edges(F.col(column), edges)
    labels = F.array(*[F.lit(x) for x in DECILE_LABELS])
    return {"decile_order": order, "priority_decile": F.element_at(labels, (order + 1).cast("int"))}


def priority_deciles(decisions: DataFrame) -> DataFrame:
    cols = decile_columns(decile_edges(decisions))
    return decisions.select("userid", cols["decile_order"].alias("decile_order"),
                            cols["priority_decile"].alias("priority_decile"))


def decision_kpis(decisions: DataFrame, rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES,
                  weight: str | None = None) -> DataFrame:
    """Players, distinct actions, mean score, top-priority players and score quartiles.

    ``weight`` names a count column when each row stands for several players;
    the quartiles are then exact weighted percentiles, equal to those of the
    player rows, from buffers bounded by the rows given rather than by tasks
    over player rows."""
    top = validate_action_rules(rules)[0].name
    s = F.col("priority_score")
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    pts = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile(s, pts, w) if weight else F.percentile(s, pts)
    mean = (F.sum(s * w) / F.sum(F.when(s.isNotNull(), w))) if weight else F.avg(s)
    out = decisions.agg(F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_players"),
                        F.count_distinct(F.when(w > 0, F.col("action_category"))).alias("n_actions"),
                        mean.alias("mean_score"),
                        F.coalesce(F.sum(F.when(F.col("action_category") == top, w)), F.lit(0)).cast("long")
                        .alias("n_top_priority"), q.alias("_q"))
    return out.select("n_players", "n_actions", "mean_score", "n_top_priority",
                      F.col("_q")[0].alias("score_q1"), F.col("_q")[1].alias("score_median"),
                      F.col("_q")[2].alias("score_q3"))


def top_action_segments(summary: DataFrame, k: int = 5) -> DataFrame:
    parts = []
    for ranking, col in (("by_size", "n_players"), ("by_score", "score_mean")):
        w = Window.orderBy(F.col(col).desc(), F.col("action_category").asc())
        head = summary.orderBy(F.col(col).desc(), F.col("action_category").asc()).limit(k)
        parts.append(head.select(F.lit(ranking).alias("ranking"), F.row_number().over(w).cast("long")
                                 .alias("position"), "action_category", "n_players", "score_mean"))
    return parts[0].unionByName(parts[1])


def player_lookup(master: DataFrame, userid: int) -> DataFrame:
    """One player's row, by id; the filter reaches the scan."""
    rows = master.where(F.col("userid") == F.lit(int(userid)))
    return rows.select("userid", "lifecycle_stage", "risk_group", "action_category", "priority_score",
                       priority_band_column(F.col("priority_score")).alias("priority_band"), "intervention",
                       "sessions_per_day")
