import itertools

import pytest
from pyspark.sql import functions as F

from retainery.config import RISK_GROUPS, STAGES
from retainery.operators import decisions as DC


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [(i, s, r, 0.1 * (i % 7), 1.0 + i, 0.5) for i, (s, r) in enumerate(itertools.product(STAGES, RISK_GROUPS))]
    return spark.createDataFrame(rows, "userid long, lifecycle_stage string, risk_group string, "
                                       "engagement_score double, sessions_per_day double, survival_prob_day7 double")


def test_rule_assignment_counts(pairs):
    got = DC.assign_actions(pairs).groupBy("rule_priority").count().collect()
    assert {r.rule_priority: r["count"] for r in got} == {1: 2, 2: 1, 3: 3, 4: 2, 5: 1, 6: 6}


def test_rule_audit_counts_overlaps(pairs):
    dec = DC.player_decisions(pairs, check_size=False)
    audit = {r.rule_priority: r for r in DC.rule_audit(dec).collect()}
    assert audit[6].n_matching == 15 and audit[6].n_assigned == 6
    assert audit[1].n_matching == 2 and audit[2].n_matching == 2
    assert sum(r.n_assigned for r in audit.values()) == 15
    assert audit[5].score_std == 0.0


def test_priority_score_range_and_rounding(pairs):
    rows = DC.priority_score(pairs).collect()
    assert all(0 <= r.priority_score <= 100 for r in rows)
    assert all(round(r.priority_score, 4) == r.priority_score for r in rows)


def test_decisions_minimum_size(pairs):
    with pytest.raises(ValueError):
        DC.player_decisions(pairs)


def test_profiles_join_checks(spark):
    feats = spark.createDataFrame([(1, "Active", 0.5, 1.0, 14, "gate_30"), (2, "Dormant", 0.0, 0.0, 0, "gate_40")],
                                  "userid long, lifecycle_stage string, engagement_score double, "
                                  "sessions_per_day double, sum_gamerounds long, version string")
    preds = spark.createDataFrame([(1, "Low Churn Risk", 1.0, 0.9, 0.8)],
                                  "userid long, risk_group string, partial_hazard double, survival_prob_day1 double, "
                                  "survival_prob_day7 double")
    with pytest.raises(Exception):
        DC.player_profiles(feats, preds).collect()
    repeated = preds.unionByName(preds)
    with pytest.raises(ValueError):
        DC.player_profiles(feats, repeated)
    with pytest.raises(ValueError):
        DC.player_profiles(feats.drop("lifecycle_stage"), preds)


def test_no_catch_all_rule_fails(pairs):
    from retainery.config import DEFAULT_ACTION_RULES
    acts = DC.action_columns(DEFAULT_ACTION_RULES[:-1])
    with pytest.raises(Exception):
        pairs.select(acts["action_category"]).collect()


def test_bands_and_deciles(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 101)], "userid long, priority_score double")
    bands = {r.priority_band for r in DC.priority_band(df).collect()}
    assert bands == {"Critical"}
    dec = DC.priority_deciles(df).collect()
    assert {r.decile_order for r in dec} == set(range(10))
    assert {r.priority_decile for r in dec if r.userid == 100} == {"Top 10%"}
    tied = spark.createDataFrame([(i, float(i % 3)) for i in range(100)], "userid long, priority_score double")
    with pytest.raises(ValueError):
        DC.priority_deciles(tied)
