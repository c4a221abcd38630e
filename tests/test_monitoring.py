import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.config import UploadConfig
from retainery.operators import monitoring as MO
from retainery.operators import uploads as UP
from retainery.plans.workflow import PREDICTION_COLUMNS, Workflow
from retainery.sources.tables import UPLOAD_SCHEMA, read_table
from retainery.streaming.scoring import current_scores, score_uploads

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
QA = UploadConfig().excluded_ids[0]


def clean(version):
    return "".join(chr(ord(c) - 0xFEE0) if "０" <= c <= "９" else c for c in version or "").strip().lower()


def counts(row, end=14):
    return (row.userid != QA and None not in tuple(row) and START <= at(row) < START + timedelta(days=end)
            and row.sum_gamerounds >= 0 and {row.retention_1, row.retention_7} <= {0, 1} and clean(row.version) in ("gate_30", "gate_40"))


def at(row):
    return row.uploaded_at.replace(tzinfo=timezone.utc)


def order(row):
    return row.uploaded_at, row.sum_gamerounds, row.retention_7, row.retention_1, clean(row.version)


def latest(rows, end=14, pick=max):
    players = defaultdict(list)
    for row in rows:
        if counts(row, end):
            players[row.userid].append(row)
    return {userid: pick(found, key=order) for userid, found in players.items()}


@pytest.fixture(scope="module")
def uploads(spark, sf0001):
    return read_table(spark, sf0001, "player_uploads").collect()


def test_quarantine_loses_and_doubles_nothing(spark, sf0001, uploads):
    rejected = Counter(tuple(r) for r in Q.upload_quarantine(spark, sf0001).collect())
    expected, seen = Counter(), set()
    for row in uploads:
        tests = [("qa_device", row.userid == QA), ("outside_window", not START <= at(row) < START + timedelta(days=14)),
                 ("missing_value", None in tuple(row)), ("negative_rounds", (row.sum_gamerounds or 0) < 0),
                 ("bad_flag", not {row.retention_1, row.retention_7} <= {0, 1, None}),
                 ("unknown_arm", row.version is not None and clean(row.version) not in ("gate_30", "gate_40")), ("resent", row in seen)]
        seen.add(row)
        reasons = ",".join(name for name, test in tests if test)
        if reasons:
            expected[*row, reasons] += 1
    assert rejected == expected


def test_quarantine_of_one_upload_sent_many_times(spark):
    many = 3 * UP._COPIES + 5
    row = spark.range(many).select(
        F.lit(7).cast("long").alias("userid"), F.lit(None).cast("string").alias("version"), F.lit(1).cast("long").alias("sum_gamerounds"),
        F.lit(0).cast("long").alias("retention_1"), F.lit(0).cast("long").alias("retention_7"),
        F.to_timestamp(F.lit("2026-03-03 00:00:00+00:00")).alias("uploaded_at"))
    found = {r.reasons: r["count"] for r in UP.split_uploads(row, "2026-03-02 00:00:00").groupBy("reasons").count().collect()}
    assert found == {"missing_value": 1, "missing_value,resent": many - 1}
    assert UP.split_uploads(row.limit(0), "2026-03-02 00:00:00").count() == 0


def test_contamination(spark, sf0001, uploads):
    arms = defaultdict(set)
    for row in filter(counts, uploads):
        arms[row.userid].add(clean(row.version))
    players = latest(uploads)
    for row in Q.contamination_check(spark, sf0001).collect():
        lifts = []
        for kept in (players, [k for k in players if len(arms[k]) == 1]):
            values = defaultdict(list)
            for k in kept:
                values[clean(players[k].version)].append(players[k][row.outcome])
            lifts.append(np.mean(values["gate_40"]) - np.mean(values["gate_30"]))
        assert (row.n_players, row.n_mixed) == (len(players), sum(len(arms[k]) > 1 for k in players))
        assert (row.lift, row.lift_unmixed) == pytest.approx(lifts)


def test_stage_transitions(spark, sf0001, uploads):
    first, last = latest(uploads, pick=min), latest(uploads)

    def progression(row):
        return math.log1p(row.sum_gamerounds) * (1 + row.retention_1 + row.retention_7)

    rounds, progress = [r.sum_gamerounds for r in last.values()], [progression(r) for r in last.values()]

    def stage(row):
        score = (0.4 * (row.sum_gamerounds - min(rounds)) / (max(rounds) - min(rounds)) + 0.3 * row.retention_7
                 + 0.3 * (progression(row) - min(progress)) / (max(progress) - min(progress)))
        score = min(max(score, 0), 1)
        return ("Dormant" if not row.sum_gamerounds else "Active" if score >= 0.7 and row.retention_7
                else "Onboarding" if 0.4 <= score < 0.7 and row.retention_1 else "At-Risk" if score < 0.5 and not row.retention_7 else "Variable")

    pairs = Counter((stage(first[k]), stage(last[k])) for k in last if first[k].uploaded_at < last[k].uploaded_at)
    total = Counter()
    for (old, _), n in pairs.items():
        total[old] += n
    found = {(r.from_stage, r.to_stage): (r.n_players, r.share) for r in Q.stage_transitions(spark, sf0001).collect()}
    assert found == {pair: (n, pytest.approx(n / total[pair[0]])) for pair, n in pairs.items()}


def test_looks_equal_views_built_one_by_one(spark, sf0001, uploads):
    rows = Q.interim_looks(spark, sf0001).collect()
    assert [r.look for r in rows] == list(range(1, 15))
    for row in rows:
        arms = defaultdict(list)
        for player in latest(uploads, row.look).values():
            arms[clean(player.version)].append(player.retention_7)
        c, t = arms["gate_30"], arms["gate_40"]
        p = np.mean(c + t)
        lift = np.mean(t) - np.mean(c)
        assert (row.n_control, row.n_treatment, row.lift) == (len(c), len(t), pytest.approx(lift))
        assert row.z == pytest.approx(lift / math.sqrt(p * (1 - p) * (1 / len(c) + 1 / len(t))))
        assert row.crossed == (abs(row.z) >= row.boundary)


def test_looks_without_players(spark):
    rows = MO.interim_looks(spark.createDataFrame([], UPLOAD_SCHEMA), "2026-03-02 00:00:00").collect()
    assert [(r.n_control, r.z, r.boundary, r.crossed) for r in rows] == [(0, None, None, False)] * 14


def test_stopping_level():
    # published O'Brien-Fleming constants for equally spaced looks at a two-sided level of 5%
    for looks, level in ((1, 1.960), (2, 1.977), (5, 2.040), (10, 2.087)):
        assert MO.stopping_level(np.arange(1, looks + 1) / looks) == pytest.approx(level, abs=0.003)
    times = np.array([0.05, 0.2, 0.21, 0.6, 0.9999, 1.0])
    steps = np.random.default_rng(1).normal(size=(400_000, 6)) * np.sqrt(np.diff([0, *times]))
    crossed = (np.abs(steps.cumsum(axis=1)) >= MO.stopping_level(times)).any(axis=1).mean()
    assert crossed == pytest.approx(0.05, abs=0.0015)


def test_bootstrap_against_redrawn_players(spark):
    arms = [("d", "small", "o", 0.1, 12, 3, 15, 6), ("d", "sure", "o", 1.0, 40, 0, 50, 50)]
    table = spark.createDataFrame(arms, "dimension string, segment string, outcome string, lift double, n_control long, "
                                        "successes_control long, n_treatment long, successes_treatment long")
    rows = {r.segment: r for r in MO.segment_bootstrap(table).collect()}
    rng = np.random.default_rng(5)
    control, treatment = np.repeat([1, 0], [3, 9]), np.repeat([1, 0], [6, 9])
    lifts = rng.choice(treatment, (20_000, 15)).mean(axis=1) - rng.choice(control, (20_000, 12)).mean(axis=1)
    small = rows["small"]
    assert [small.boot_lower, small.boot_upper] == pytest.approx(np.quantile(lifts, [0.025, 0.975]), abs=0.03)
    assert small.share_positive == pytest.approx((lifts > 0).mean(), abs=0.02)
    assert rows["sure"][4:] == (1.0, 1.0, 1.0)
    assert {r.segment: r for r in MO.segment_bootstrap(table.repartition(2)).collect()} == rows


def test_scores_do_not_depend_on_order_or_batches(spark, sf0001, tmp_path):
    model = Workflow(read_table(spark, sf0001, "gate_players"))
    uploads = read_table(spark, sf0001, "player_uploads")
    uploads.orderBy(F.desc("uploaded_at")).repartitionByRange(3, F.desc("uploaded_at")).write.parquet(f"{tmp_path}/in")
    score_uploads(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress", model.score, files_per_batch=1)
    found = sorted(map(tuple, current_scores(spark.read.parquet(f"{tmp_path}/out"), PREDICTION_COLUMNS[1:]).collect()))
    assert found == sorted(map(tuple, Q.live_risk_scoring(spark, sf0001).collect()))
    assert found == sorted(map(tuple, model.score(Q.upload_snapshots(spark, sf0001)).select(*PREDICTION_COLUMNS).collect()))
    # players of the training get the predictions they got there
    again = model.score(model.raw).select(*PREDICTION_COLUMNS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, model.predictions.collect()))


def test_monitor(spark, sf0001):
    scores = {r.userid: r for r in Q.live_risk_scoring(spark, sf0001).collect()}
    players = Q.upload_snapshots(spark, sf0001).collect()
    groups = defaultdict(list)
    for p in players:
        s = scores[p.userid]
        for key in (("all", "all"), ("risk_group", s.risk_group), ("version", p.version), ("session_frequency_bin", str(s.session_frequency_bin))):
            groups[key].append((s.survival_prob_day1, p.retention_1, s.survival_prob_day7, p.retention_1 * p.retention_7))
    rows = Q.prediction_monitor(spark, sf0001).collect()
    assert {(r.dimension, r.segment): r.n_players for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        p1, o1, p7, o7 = np.mean(groups[r.dimension, r.segment], axis=0)
        assert tuple(r)[3:] == pytest.approx((p1, o1, p1 - o1, p7, o7, p7 - o7))
