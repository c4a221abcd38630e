"""Consolidating the upload log, against a row-by-row computation in pandas."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retainery.config import UploadConfig
from retainery.operators import uploads as UP
from retainery.sources.tables import read_table

FOLD = str.maketrans(UP.FULLWIDTH_DIGITS, UP.ASCII_DIGITS)


def _brute(pdf: pd.DataFrame, cfg: UploadConfig) -> dict:
    start = pd.Timestamp(cfg.window_start, tz="UTC")
    end = start + pd.Timedelta(days=cfg.window_days)
    best = {}
    for r in pdf.itertuples(index=False):
        if r.userid is None or pd.isna(r.userid) or int(r.userid) in cfg.excluded_ids:
            continue
        at = pd.Timestamp(r.uploaded_at)
        at = at.tz_localize("UTC") if at.tzinfo is None else at.tz_convert("UTC")
        if not (start <= at < end):
            continue
        arm = None if r.version is None else r.version.translate(FOLD).strip().lower()
        values = (r.sum_gamerounds, r.retention_1, r.retention_7)
        if arm not in cfg.arms or any(pd.isna(v) for v in values):
            continue
        rounds, r1, r7 = (int(v) for v in values)
        if rounds < 0 or r1 not in (0, 1) or r7 not in (0, 1):
            continue
        key = (at, rounds, r1, r7, arm)
        uid = int(r.userid)
        if uid not in best or key > best[uid]:
            best[uid] = key
    return {u: (k[4], k[1], k[2], k[3]) for u, k in best.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_consolidation_matches_brute_force(spark, data_dir, folder):
    cfg = UploadConfig()
    uploads = read_table(spark, os.path.join(data_dir, folder), "player_uploads")
    got = UP.consolidate_uploads(uploads, cfg.window_start, cfg.window_days, cfg.arms, cfg.excluded_ids)
    rows = {r.userid: (r.version, r.sum_gamerounds, r.retention_1, r.retention_7) for r in got.collect()}
    want = _brute(uploads.toPandas(), cfg)
    assert rows == want
    assert got.columns == ["userid", "version", "sum_gamerounds", "retention_1", "retention_7"]


def test_messy_labels_and_ties(spark):
    # Made-up uploads: a re-sent row, a full-width digit, blanks, upper case,
    # an unknown arm, a late arrival and a test device.
    rows = [
        (1, " GATE_30 ", 5, 0, 0, "2026-03-03 10:00:00"),
        (1, "gate_30", 9, 1, 0, "2026-03-05 10:00:00"),
        (1, "gate_30", 9, 1, 0, "2026-03-05 10:00:00"),
        (2, "gate_４０", 3, 1, 1, "2026-03-04 00:00:00"),
        (2, "gate_50", 30, 1, 1, "2026-03-06 00:00:00"),
        (3, "gate_40", 7, 0, 1, "2026-03-20 00:00:00"),
        (4, "gate_30", 2, 0, 0, "2026-03-04 00:00:00"),
        (4, "gate_40", 2, 0, 0, "2026-03-04 00:00:00"),
        (99, "gate_30", 1, 0, 0, "2026-03-04 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "userid long, version string, sum_gamerounds long, retention_1 long, "
                                     "retention_7 long, ts string").withColumn(
        "uploaded_at", F.to_timestamp("ts")).drop("ts")
    got = {r.userid: tuple(r)[1:] for r in
           UP.consolidate_uploads(df, "2026-03-02 00:00:00", 14, excluded_ids=(99,)).collect()}
    assert got == {1: ("gate_30", 9, 1, 0), 2: ("gate_40", 3, 1, 1), 4: ("gate_40", 2, 0, 0)}
