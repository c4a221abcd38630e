"""What the teams do with the decisions: whom to contact, who owns which action, and what new rules would change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ACTION_PLAYBOOK, DEFAULT_ACTION_RULES, ActionRule, CampaignConfig, StageRule
from .decisions import action_columns
from .features import number_sorted, stage_columns


def action_playbook(summary: DataFrame, rules: Sequence[ActionRule] = DEFAULT_ACTION_RULES,
                    playbook: dict[int, tuple[str, str, str]] = ACTION_PLAYBOOK) -> DataFrame:
    """Per action with players: its size, intervention, owner, main measure and objective.

    ``summary`` is the segment summary.  Rules that the playbook does not name have no owner.
    """
    rows = [(r.priority, r.intervention, *playbook.get(r.priority, (None, None, None))) for r in rules]
    duties = summary.sparkSession.createDataFrame(
        rows, "rule_priority bigint, intervention string, owner string, primary_kpi string, objective string")
    return summary.select("action_category", "rule_priority", "n_players", "pct").join(
        F.broadcast(duties), "rule_priority").select("action_category", "rule_priority", "n_players", "pct", "intervention",
                                                     "owner", "primary_kpi", "objective")


def outreach_plan(decisions: DataFrame, profiles: DataFrame, weight: str,
                  config: CampaignConfig = CampaignConfig()) -> DataFrame:
    """The players to contact, most urgent first, as far as the largest budget reaches.

    ``scenario`` names the smallest budget that pays for a player and all before them.  ``profiles`` holds
    the same decisions with equal players counted in ``weight``: from these counts follows the lowest score
    that any budget reaches, so only players at or above it are sorted.  The sort is spread over all tasks,
    because any number of players may share a score.
    """
    reach = sorted((int(budget // config.contact_cost), name) for name, budget in config.budgets)
    most = reach[-1][0]
    contacted = ~F.col("action_category").isin(list(config.never_contacted))
    higher = Window.orderBy(F.desc("priority_score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = profiles.where(contacted).groupBy("priority_score").agg(F.sum(weight).alias("n")).select(
        "priority_score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    lowest = scores.where(F.col("before") < most).agg(F.min("priority_score")).first()[0]
    listed = decisions.where(contacted & (F.col("priority_score") >= F.lit(lowest).cast("double"))).select(
        "userid", "action_category", "intervention", "priority_score")
    numbered = number_sorted(listed, [F.desc("priority_score"), F.asc("userid")]).where(F.col("position") <= most)
    scenario = F.coalesce(*[F.when(F.col("position") <= n, F.lit(name)) for n, name in reach])
    return numbered.select("position", "userid", "action_category", "intervention", "priority_score", scenario.alias("scenario"))


def rule_change_impact(profiles: DataFrame, stage_rules: Sequence[StageRule], action_rules: Sequence[ActionRule],
                       weight: str) -> DataFrame:
    """How many players would move from which stage and action to which, if these rules replaced the current ones.

    ``profiles`` holds features, risk groups and current decisions, with equal players counted in
    ``weight``.  Risk groups stay as they are.  A player whom no new rule matches is an error.
    """
    who = F.format_string("with %s rounds", F.col("sum_gamerounds"))
    stage, _ = stage_columns(stage_rules, key=who)
    current = profiles.withColumnsRenamed({"lifecycle_stage": "old_stage", "action_category": "old_action"})
    proposed = current.withColumn("lifecycle_stage", stage)
    proposed = proposed.select("old_stage", F.col("lifecycle_stage").alias("new_stage"), "old_action",
                               action_columns(action_rules)["action_category"].alias("new_action"), weight)
    moves = proposed.groupBy("old_stage", "new_stage", "old_action", "new_action").agg(
        F.sum(weight).cast("long").alias("n_players"))
    return moves.withColumn("share", F.col("n_players") / F.sum("n_players").over(Window.partitionBy()))
