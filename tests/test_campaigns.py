from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.config import ACTION_PLAYBOOK, DEFAULT_ACTION_RULES, DEFAULT_STAGE_RULES, ActionRule, CampaignConfig, Condition, StageRule
from retainery.operators import campaigns as CA
from retainery.operators import decisions as DC
from retainery.plans.workflow import Workflow
from retainery.sources.tables import read_table


@pytest.fixture(scope="module")
def flow(spark, sf0001):
    return Workflow(read_table(spark, sf0001, "gate_players"))


@pytest.fixture(scope="module")
def decisions(flow):
    return flow.decisions().collect()


def test_summary_of_counts_equals_that_of_players(spark, sf0001, flow, decisions):
    rows = Q.segment_summary(spark, sf0001).collect()
    assert sum(r.n_players for r in rows) == len(decisions)
    for row in rows:
        members = [d for d in decisions if d.action_category == row.action_category]
        scores = [d.priority_score for d in members]
        assert (row.n_players, row.pct) == (len(members), round(100 * len(members) / len(decisions), 2))
        assert [row.score_min, row.score_p25, row.score_p50, row.score_p99, row.score_max] == pytest.approx(
            np.quantile(scores, [0, 0.25, 0.5, 0.99, 1]), abs=1e-4)
        for name, column in (("score", "priority_score"), ("engagement", "engagement_score"), ("survival7", "survival_prob_day7"),
                             ("sessions", "sessions_per_day")):
            values = [d[column] for d in members]
            spread = np.std(values, ddof=1) if len(values) > 1 else 0.0
            assert [row[f"{name}_mean"], row[f"{name}_std"]] == pytest.approx([np.mean(values), spread], abs=1e-4)
    assert [tuple(r) for r in DC.segment_summary(flow.decisions()).collect()] == [pytest.approx(tuple(r), abs=1.1e-4) for r in rows]


def test_playbook(spark, sf0001, decisions):
    rules = {r.name: r for r in DEFAULT_ACTION_RULES}
    rows = Q.action_playbook(spark, sf0001).collect()
    assert {r.action_category: r.n_players for r in rows} == Counter(d.action_category for d in decisions)
    for row in rows:
        rule = rules[row.action_category]
        assert tuple(row)[4:] == (rule.intervention, *ACTION_PLAYBOOK[rule.priority])


@pytest.mark.parametrize("budgets", [(50_000, 150_000, 300_000), (50, 2_000, 3_333), (1, 2, 3)])
def test_contacts_fit_the_budgets(flow, decisions, budgets):
    names = ("conservative", "balanced", "aggressive")
    config = CampaignConfig(budgets=tuple(zip(names, budgets, strict=True)))
    wanted = sorted((d for d in decisions if d.action_category != "Monitor and Observe"), key=lambda d: (-d.priority_score, d.userid))
    expected = []
    for position, d in enumerate(wanted, 1):
        paid = [name for name, budget in zip(names, budgets, strict=True) if Decimal("4.99") * position <= budget]
        if paid:
            expected.append((position, d.userid, d.action_category, d.intervention, d.priority_score, paid[0]))
    found = CA.outreach_plan(flow.decisions(), flow.decision_counts, "cnt", config).collect()
    assert sorted(map(tuple, found)) == expected


def test_same_rules_change_nothing(flow):
    rows = CA.rule_change_impact(flow.decision_counts, DEFAULT_STAGE_RULES, DEFAULT_ACTION_RULES, "cnt").collect()
    assert all(r.old_stage == r.new_stage and r.old_action == r.new_action for r in rows)
    assert sum(r.n_players for r in rows) == flow.n_players() and sum(r.share for r in rows) == pytest.approx(1)


def test_new_rules(spark, sf0001, flow):
    # invented rules: everyone with a round is busy
    stages = (StageRule(1, "Busy", (Condition("sum_gamerounds", ">", 0.0),)), StageRule(2, "Idle", is_default=True))
    risks = ("Low Churn Risk", "Medium Churn Risk", "High Churn Risk")
    actions = (ActionRule(2, "Rest", ("Busy", "Idle"), risks, ""), ActionRule(1, "Rescue", ("Busy",), risks[2:], ""))
    players = flow.decided.collect()
    expected = Counter()
    for p in players:
        stage = "Busy" if p.sum_gamerounds else "Idle"
        expected[p.lifecycle_stage, stage, p.action_category, "Rescue" if stage == "Busy" and p.risk_group == risks[2] else "Rest"] += 1
    found = CA.rule_change_impact(flow.decision_counts, stages, actions, "cnt").collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == {k: (n, pytest.approx(n / len(players))) for k, n in expected.items()}
    with pytest.raises(Exception, match="no action rule matched stage"):
        CA.rule_change_impact(flow.decision_counts, stages, actions[1:], "cnt").collect()
    old = Q.rule_change_impact(spark, sf0001).groupBy("old_stage").agg(F.sum("n_players")).collect()
    assert dict(map(tuple, old)) == Counter(p.lifecycle_stage for p in players)
