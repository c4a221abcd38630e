"""The chained workflow against direct player-level computations.

The workflow computes its statistics from players counted by their raw values;
these tests recompute the same figures from the per-player rows it emits.
"""

import pytest
from pyspark.sql import functions as F

from retainery import queries
from retainery.config import ExperimentSpec
from retainery.plans.workflow import Workflow
from retainery.sources.tables import read_table


@pytest.fixture(scope="module")
def flow(spark, sf0001):
    return Workflow(read_table(spark, sf0001, "gate_players"))


def test_segment_counts_match_player_rows(flow):
    spec = ExperimentSpec()
    rows = flow.experiment_data
    seg = {(r.dimension, r.segment, r.outcome): r for r in flow.segments.collect()}
    assert seg, "no segment passed the minimum arm size"
    for dim in spec.dimensions:
        direct = rows.groupBy(F.col(dim).alias("segment")).agg(
            *[F.count_if(F.col("version") == arm).alias(f"n_{arm}") for arm in (spec.control, spec.treatment)],
            *[F.sum(F.when(F.col("version") == arm, F.col(o))).alias(f"s_{arm}_{o}")
              for arm in (spec.control, spec.treatment) for o in spec.outcomes])
        for r in direct.collect():
            big_enough = (r[f"n_{spec.control}"] >= spec.min_segment_arm_size
                          and r[f"n_{spec.treatment}"] >= spec.min_segment_arm_size)
            for o in spec.outcomes:
                key = (dim, r.segment, o)
                assert (key in seg) == big_enough
                if big_enough:
                    got = seg[key]
                    assert (got.n_control, got.n_treatment) == (r[f"n_{spec.control}"], r[f"n_{spec.treatment}"])
                    assert got.successes_control == r[f"s_{spec.control}_{o}"]
                    assert got.successes_treatment == r[f"s_{spec.treatment}_{o}"]


def test_overall_counts_match_player_rows(flow, spark, sf0001):
    players = read_table(spark, sf0001, "gate_players")
    over = {r.outcome: r for r in flow.overall.collect()}
    for o in ("retention_1", "retention_7"):
        want = players.where(F.col("version") == "gate_40").agg(F.count(F.lit(1)), F.sum(o)).first()
        assert (over[o].n_treatment, over[o].successes_treatment) == (want[0], want[1])


def test_decided_frame_equals_profile_path(flow):
    """Priority bounds fitted on the profile counts equal the player-level ones."""
    d = flow.decided.agg(F.min("engagement_score"), F.max("engagement_score"),
                         F.min("sessions_per_day"), F.max("sessions_per_day")).first()
    b = flow.priority_bounds
    assert (d[0], d[1]) == pytest.approx(b["engagement"])
    assert (d[2], d[3]) == pytest.approx(b["sessions"])


@pytest.mark.parametrize("name", ["deployment_decision", "recommendation_confidence", "overall_impact",
                                  "segment_effect_report", "lift_by_decile", "target_segments",
                                  "top_segments_by_impact", "decision_evaluation", "holm_adjust", "bh_adjust"])
def test_experiment_reports_run(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    df.collect()


def test_verdict_is_one_of_three(spark, sf0001):
    row = queries.deployment_decision(spark, sf0001).first()
    assert row.decision in {"DEPLOY GLOBALLY", "TARGETED DEPLOYMENT", "DO NOT DEPLOY"}
    if not row.significant:
        assert row.decision == "DO NOT DEPLOY"


def test_weighted_curves_and_logrank_equal_player_rows(flow):
    from retainery.operators import survival as SV

    def rows(df, key):
        return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}

    weighted = rows(SV.km_stratified(flow.survival_counts, weight="cnt"), ("lifecycle_stage", "time_days"))
    direct = rows(SV.km_stratified(flow.survival_data), ("lifecycle_stage", "time_days"))
    assert weighted.keys() == direct.keys()
    for k, r in direct.items():
        for c, v in r.items():
            if isinstance(v, float):
                assert weighted[k][c] == pytest.approx(v, rel=1e-12, abs=1e-15)
            else:
                assert weighted[k][c] == v
    lw = rows(SV.logrank_pairwise(flow.survival_counts, weight="cnt"), ("pair_key",))
    ld = rows(SV.logrank_pairwise(flow.survival_data), ("pair_key",))
    assert lw.keys() == ld.keys()
    for k, r in ld.items():
        assert lw[k]["chi2"] == pytest.approx(r["chi2"], rel=1e-9)
        assert lw[k]["p_value"] == pytest.approx(r["p_value"], rel=1e-9, abs=1e-300)


def test_count_reports_from_profiles_equal_player_rows(flow):
    from retainery.operators import decisions as DC
    from retainery.operators import profile as PR

    def same(a, b):
        assert a.columns == b.columns
        key = lambda r: tuple(str(v) for v in r)
        assert sorted(a.collect(), key=key) == sorted(b.collect(), key=key)

    same(PR.lifecycle_distribution(flow.feature_counts, weight="cnt"), PR.lifecycle_distribution(flow.features))
    same(PR.ordinal_profile(flow.feature_counts, weight="cnt"), PR.ordinal_profile(flow.features))
    same(PR.journey_flows(flow.decision_counts, weight="cnt"), PR.journey_flows(flow.master))
    same(DC.segment_mix(flow.decision_counts, weight="cnt"), DC.segment_mix(flow.decisions()))
    same(PR.grouped_histogram(flow.decision_counts, weight="cnt"), PR.grouped_histogram(flow.predictions))


def test_kpis_from_profiles_equal_player_rows(flow):
    from retainery.operators import decisions as DC
    from retainery.operators import profile as PR
    for weighted, direct in ((DC.decision_kpis(flow.decision_counts, weight="cnt"), DC.decision_kpis(flow.decisions())),
                             (PR.survival_kpis(flow.decision_counts, weight="cnt"), PR.survival_kpis(flow.master))):
        a, b = weighted.first().asDict(), direct.first().asDict()
        assert a.keys() == b.keys()
        for k, v in b.items():
            if isinstance(v, float):
                assert a[k] == pytest.approx(v, rel=1e-12, abs=1e-15), k
            else:
                assert a[k] == v, k


def test_box_stats_from_profiles_equal_player_rows(flow):
    from retainery.operators import profile as PR
    a = {r.lifecycle_stage: r.asDict() for r in PR.box_stats(flow.feature_counts, weight="cnt").collect()}
    b = {r.lifecycle_stage: r.asDict() for r in PR.box_stats(flow.features).collect()}
    assert a.keys() == b.keys()
    for stage, row in b.items():
        for k, v in row.items():
            if isinstance(v, float):
                assert a[stage][k] == pytest.approx(v, rel=1e-12, abs=1e-15), (stage, k)
            else:
                assert a[stage][k] == v, (stage, k)


def test_correlations_from_profiles_equal_player_rows(flow):
    from retainery.operators import profile as PR
    a = {(r.column_a, r.column_b): r.corr for r in PR.correlation_matrix(flow.decision_counts, weight="cnt").collect()}
    b = {(r.column_a, r.column_b): r.corr for r in PR.correlation_matrix(flow.master).collect()}
    assert a.keys() == b.keys() and len(a) == 49
    for k, v in b.items():
        assert (a[k] is None) == (v is None), k
        if v is not None:
            assert a[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_density_from_profiles_equals_player_rows(flow):
    from retainery.operators import profile as PR
    a = {(r.action_category, r.grid_index): (r.score, r.density)
         for r in PR.score_density(flow.decision_counts, weight="cnt").collect()}
    b = {(r.action_category, r.grid_index): (r.score, r.density) for r in PR.score_density(flow.decisions()).collect()}
    assert a.keys() == b.keys() and a
    for k, (score, dens) in b.items():
        assert a[k][0] == pytest.approx(score, rel=1e-12, abs=1e-12)
        assert a[k][1] == pytest.approx(dens, rel=1e-9, abs=1e-15)
