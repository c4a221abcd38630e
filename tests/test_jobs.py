"""The phase jobs against the standalone queries, and what a second run does."""

import glob

import pytest
from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.plans import jobs as JB
from retainery.session import scratch_path


def _rows(df, cols):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()),
                  key=str)


def test_survival_job_reports_match_queries(spark, sf0001):
    out = scratch_path(spark, "survival-job-test")
    predictions = JB.survival_job(spark, Q._flow(spark, sf0001).features, out)
    run = glob.glob(f"{out}/phase2/run-*")[0]
    curves = spark.read.parquet(f"{run}/survival_curves")
    want = Q.km_stratified(spark, sf0001)
    assert _rows(curves, want.columns) == _rows(want, want.columns)
    for report, query in (("survival_diagnostics/logrank", Q.logrank_pairwise),
                          ("survival_diagnostics/summary", Q.survival_summary),
                          ("cox_model_summary/hazard_ratios", Q.hazard_ratios)):
        want = query(spark, sf0001)
        got = spark.read.schema(want.schema).json(f"{run}/{report}")
        assert _rows(got, want.columns) == _rows(want, want.columns), report
    want = Q.survival_predictions(spark, sf0001)
    assert _rows(predictions, want.columns) == _rows(want, want.columns)


def test_decision_job_matches_the_query_and_rejects_surplus_predictions(spark, sf0001):
    flow = Q._flow(spark, sf0001)
    features, predictions = flow.features, Q.survival_predictions(spark, sf0001)
    got = JB.decision_job(spark, features, predictions, scratch_path(spark, "decision-job-test"))
    want = Q.player_decisions(spark, sf0001)
    assert _rows(got, want.columns) == _rows(want, want.columns)
    one = features.agg(F.min("userid")).first()[0]
    out = scratch_path(spark, "decision-job-test")
    with pytest.raises(ValueError, match="1 predictions have no feature row"):
        JB.decision_job(spark, features.where(F.col("userid") != one), predictions, out)
    assert not glob.glob(f"{out}/*")


def test_phases_are_skipped_until_their_input_changes(spark, sf0001):
    players = JB.read_raw(spark, f"{sf0001}/gate_players.parquet")
    out, n = scratch_path(spark, "phases-test"), players.count()

    def runs():
        return [len(glob.glob(f"{out}/phase{phase}/run-*")) for phase in (1, 2, 3, 4)]

    def rows(players):
        return [tuple(r)[2:] for r in JB.all_phases(spark, players, out).orderBy("phase").collect()]

    assert rows(players) == [(n, True)] * 3 + [(1, True)] and runs() == [1, 1, 1, 1]
    assert rows(players.repartition(3)) == [(n, True)] * 3 + [(1, True)] and runs() == [1, 1, 1, 1]
    fewer = players.where("userid % 7 > 0")
    assert rows(fewer) == [(fewer.count(), True)] * 3 + [(1, True)] and runs() == [2, 2, 2, 2]
