import math
from collections import defaultdict
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.config import RAW_COLUMNS
from retainery.operators import robustness as RO
from retainery.operators import uploads as UP
from retainery.operators.churn_model import ChurnModel
from retainery.plans.retraining import model_retraining
from retainery.plans.workflow import PREDICTION_COLUMNS, Workflow
from retainery.sources.tables import UPLOAD_SCHEMA, read_table

START = "2026-03-02 00:00:00"


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def uploads(spark, rows):
    """Invented uploads from (userid, version, rounds, retention_1, retention_7, uploaded_at)."""
    values = [dict(zip(("userid", "version", "sum_gamerounds", "retention_1", "retention_7", "uploaded_at"), r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(v[f] for f in UPLOAD_SCHEMA.fieldNames()) for v in values], UPLOAD_SCHEMA)


def test_cohorts(spark):
    rows = [(1, "gate_30", 5, 1, 0, at(2)), (1, "gate_30", 6, 1, 0, at(2, 23)), (1, "gate_30", 6, 1, 0, at(4, 1)), (2, "gate_40", 0, 0, 0, at(2, 5)),
            (3, "gate_40", 0, 0, 0, at(15, 23)), (3, "gate_40", 0, 0, 0, at(16)), (4, "gate_40", None, 0, 0, at(2))]
    found = {}
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found[zone] = [tuple(r) for r in UP.cohort_retention(UP.counted_uploads(uploads(spark, rows + rows), START), START).orderBy(
                "cohort_date", "day_offset").collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    first, last = at(2).date(), at(15).date()
    active = {0: 2, 2: 1}
    assert found["UTC"] == [(first, k, 2, active.get(k, 0), active.get(k, 0) / 2) for k in range(14)] + [(last, 0, 1, 1, 1.0)]
    assert found["Asia/Tokyo"] == found["UTC"]
    assert UP.cohort_retention(UP.counted_uploads(uploads(spark, []), START), START).count() == 0
    with pytest.raises(ValueError, match="63 dates"):
        UP.cohort_retention(UP.counted_uploads(uploads(spark, rows), START), START, 64)


def test_missing_values_lose_ties(spark):
    rows = [(1, " GATE_30", 5, 2, 1, at(3)), (1, "gate_30", 5, 0, 1, at(3)), (2, "gate_40", -1, 1, None, at(3)), (2, "gate_40", 9, 1, 1, at(2)),
            (3, "gate_50", 1, 1, 1, at(3))]
    players = UP.players_with_gaps(UP.cleaned_uploads(uploads(spark, rows), START)).select("userid", "version", "sum_gamerounds", "retention_1", "retention_7")
    assert sorted(map(tuple, players.collect())) == [(1, "gate_30", 5, 0, 1), (2, "gate_40", None, 1, None)]


def test_sensitivity(spark):
    # invented players: (version, rounds, retention_1, retention_7)
    rows = [("gate_30", 10, 1, 0), ("gate_30", 20, None, 0), ("gate_30", 30, 0, 0), ("gate_40", None, 1, 1), ("gate_40", 9_000, 0, None),
            ("gate_40", 5, 1, 0), ("gate_40", 6, None, 0)]
    schema = "version string, sum_gamerounds long, retention_1 long, retention_7 long"
    found = {(r.outcome, r.scenario): (r.n_players, r.lift) for r in RO.effect_sensitivity(spark.createDataFrame(rows, schema)).collect()}
    lifts = {"observed": (5, 2 / 3 - 1 / 2), "missing_lost": (7, 2 / 4 - 1 / 3), "missing_kept": (7, 3 / 4 - 2 / 3),
             "against_treatment": (7, 2 / 4 - 2 / 3), "for_treatment": (7, 3 / 4 - 1 / 3), "no_outliers": (3, 1 - 1 / 2)}
    assert {k[1]: v for k, v in found.items() if k[0] == "retention_1"} == {k: (n, pytest.approx(x)) for k, (n, x) in lifts.items()}
    one_arm = RO.effect_sensitivity(spark.createDataFrame(rows[:3], schema)).collect()
    assert len(one_arm) == 12 and all(r.lift is None and r.ci_lower is None for r in one_arm)
    assert [r.n_players for r in RO.effect_sensitivity(spark.createDataFrame([], schema)).collect()] == [0] * 12


def test_sample_sizes(spark, sf0001):
    groups = defaultdict(lambda: defaultdict(list))
    for p in Q.experiment_dataset(spark, sf0001).collect():
        for dimension in ("all", "lifecycle_stage", "risk_group", "action_category", "priority_decile"):
            for outcome in ("retention_1", "retention_7"):
                groups[dimension, "all" if dimension == "all" else p[dimension], outcome][p.version].append(p[outcome])
    rows = Q.sample_size_check(spark, sf0001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        arms = groups[r.dimension, r.segment, r.outcome]
        control, treatment = arms["gate_30"], arms["gate_40"]
        assert (r.n_control, r.n_treatment) == (len(control), len(treatment))
        p = np.mean(control) if control else None
        assert r.rate_control == (p if p is None else pytest.approx(p))
        if p is None or p + 0.01 > 1:
            assert r.required_per_arm is None and r.enough is None
        else:
            needed = math.ceil(7.848880 * (p * (1 - p) + (p + 0.01) * (0.99 - p)) / 0.0001)
            assert (r.required_per_arm, r.enough) == (needed, min(len(control), len(treatment)) >= needed)


def test_retraining(spark, sf0001, tmp_path):
    players = read_table(spark, sf0001, "gate_players").select(*RAW_COLUMNS)
    current, newer = Workflow(players.where("userid % 2 = 0")), Workflow(players.where("userid % 3 = 0"))
    test = players.where("userid % 2 = 1 and userid % 3 > 0")
    rows = {r.model: r for r in model_retraining(current, newer, test, f"{tmp_path}/model").collect()}
    for name, flow in (("current", current), ("retrained", newer)):
        scored = flow.score(test).collect()
        pairs = concordant = 0
        for a in (p for p in scored if not p.retention_1 or not p.retention_7):
            for b in scored:
                days = [7 if p.retention_1 else 1 for p in (a, b)]
                if days[1] > days[0] or days[1] == days[0] and b.retention_1 and b.retention_7:
                    pairs += 1
                    concordant += 1 if a.partial_hazard > b.partial_hazard else 0.5 * (a.partial_hazard == b.partial_hazard)
        day1 = np.mean([(p.survival_prob_day1 - p.retention_1) ** 2 for p in scored])
        day7 = np.mean([(p.survival_prob_day7 - p.retention_1 * p.retention_7) ** 2 for p in scored])
        assert tuple(rows[name])[1:6] == (flow.n_players(), len(scored), pytest.approx(concordant / pairs), pytest.approx(day1), pytest.approx(day7))
    better = "retrained" if rows["retrained"].error_day7 < rows["current"].error_day7 else "current"
    assert [r.model for r in rows.values() if r.chosen] == [better]
    saved = ChurnModel.read(spark, f"{tmp_path}/model")
    chosen = {"current": current, "retrained": newer}[better]
    assert saved == chosen.churn_model
    flipped = test.withColumns({c: 1 - F.col(c) for c in ("retention_1", "retention_7")})
    columns = [c for c in PREDICTION_COLUMNS]
    assert sorted(map(tuple, saved.score(flipped).select(*columns).collect())) == sorted(map(tuple, chosen.score(test).select(*columns).collect()))
    tie = model_retraining(current, current, test.limit(0), f"{tmp_path}/tie").collect()
    assert [(r.n_test, r.error_day7, r.chosen) for r in tie] == [(0, None, True), (0, None, False)]
