"""Consolidate the raw upload log into one clean row per player.

Game clients upload snapshots of a player's five columns.  A player may upload
several snapshots, some are exact re-sends, some carry bad values or messy arm
labels, a test device floods the log, and some uploads arrive after the
observation window.  The feature job expects one clean row per player.

The consolidation is one filter and one aggregate by player: the latest valid
snapshot wins (``max`` over a struct led by the arrival time).  ``max`` combines
partially in every task before the shuffle, so a player id holding a large
share of the rows never lands whole in one task, and exact re-sends need no
separate ``distinct``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ExperimentSpec, FeatureConfig
from ..session import stored
from .features import derive_features, feature_stats

# Full-width digits (U+FF10 to U+FF19) and the ASCII digits they stand for.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

SNAPSHOT_COLUMNS = ("userid", "version", "sum_gamerounds", "retention_1", "retention_7")


def clean_arm_label(label: Column) -> Column:
    """Arm label with surrounding blanks removed, lower case and ASCII digits."""
    folded = F.translate(label, FULLWIDTH_DIGITS, ASCII_DIGITS)
    return F.lower(F.regexp_replace(folded, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def valid_snapshot(arms: Sequence[str]) -> Column:
    """A snapshot usable as a player row: known arm, rounds >= 0, flags 0 or 1."""
    return (F.col("version").isin(list(arms))
            & F.col("sum_gamerounds").isNotNull() & (F.col("sum_gamerounds") >= 0)
            & F.col("retention_1").isin(0, 1) & F.col("retention_7").isin(0, 1))


def observation_window(window_start: str, window_days: int) -> tuple[Column, Column]:
    """The window's first moment and the first one after it; ``window_start`` is a UTC time."""
    start = F.to_timestamp(F.lit(f"{window_start}+00:00"))
    return start, F.timestamp_seconds(F.unix_seconds(start) + int(window_days) * 86_400)


def cleaned_uploads(uploads: DataFrame, window_start: str, window_days: int = 14,
                    excluded_ids: Sequence[int] = ()) -> DataFrame:
    """Uploads of real players that arrived in ``[window_start, window_start + window_days)``, with clean arm
    labels and whatever other values they have.
    """
    start, end = observation_window(window_start, window_days)
    rows = uploads.where(F.col("userid").isNotNull()
                         & (F.col("uploaded_at") >= start) & (F.col("uploaded_at") < end))
    if excluded_ids:
        rows = rows.where(~F.col("userid").isin([int(i) for i in excluded_ids]))
    return rows.select(F.col("userid").cast("long").alias("userid"),
                       clean_arm_label(F.col("version")).alias("version"),
                       F.col("sum_gamerounds").cast("long").alias("sum_gamerounds"),
                       F.col("retention_1").cast("long").alias("retention_1"),
                       F.col("retention_7").cast("long").alias("retention_7"),
                       "uploaded_at")


def counted_uploads(uploads: DataFrame, window_start: str, window_days: int = 14,
                    arms: Sequence[str] = ("gate_30", "gate_40"), excluded_ids: Sequence[int] = ()) -> DataFrame:
    """The uploads that count: the cleaned ones with valid values.  Works on streams too."""
    return cleaned_uploads(uploads, window_start, window_days, excluded_ids).where(valid_snapshot(arms))


def snapshot_order() -> Column:
    """Ranks the uploads of one player: by arrival, then by rounds, flags and arm."""
    return F.struct("uploaded_at", "sum_gamerounds", "retention_7", "retention_1", "version")


def consolidate_uploads(uploads: DataFrame, window_start: str, window_days: int = 14,
                        arms: Sequence[str] = ("gate_30", "gate_40"),
                        excluded_ids: Sequence[int] = ()) -> DataFrame:
    """One row per player from the upload log, in the experiment export's columns.

    Of the uploads that count, the latest arrival wins, ties broken by more rounds, then by
    the flags and the arm, so the result does not depend on row order.
    """
    return latest_upload(counted_uploads(uploads, window_start, window_days, arms, excluded_ids))


def latest_upload(uploads: DataFrame) -> DataFrame:
    latest = uploads.groupBy("userid").agg(F.max(snapshot_order()).alias("s"))
    return latest.select("userid", *[F.col(f"s.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])


def players_with_gaps(cleaned: DataFrame, arms: Sequence[str] = ("gate_30", "gate_40")) -> DataFrame:
    """One row per player with a known arm, invalid rounds and flags taken as missing.

    ``cleaned`` comes from ``cleaned_uploads``.  The latest upload counts even if values are missing; of uploads
    that arrived together, a missing value loses to any other.
    """
    valid = {c: F.when(F.col(c).isin(0, 1), F.col(c)) for c in ("retention_1", "retention_7")}
    valid["sum_gamerounds"] = F.when(F.col("sum_gamerounds") >= 0, F.col("sum_gamerounds"))
    return latest_upload(cleaned.where(F.col("version").isin(list(arms))).withColumns(valid))


# ---------------------------------------------------------------- quarantine

#: Copies of one upload that a task writes out at a time.
_COPIES = 1 << 16


def rejection_reasons(window_start: str, window_days: int, arms: Sequence[str], excluded_ids: Sequence[int],
                      resent: Column) -> Column:
    """The names of all reasons against an upload, joined by commas; empty if there is none."""
    start, end = observation_window(window_start, window_days)
    values = [F.col(c) for c in (*SNAPSHOT_COLUMNS, "uploaded_at")]
    bad_flag = F.lit(False)
    for flag in ("retention_1", "retention_7"):
        bad_flag = bad_flag | F.coalesce(~F.col(flag).isin(0, 1), F.lit(False))
    tests = {
        "qa_device": F.col("userid").isin([int(i) for i in excluded_ids]),
        "outside_window": (F.col("uploaded_at") < start) | (F.col("uploaded_at") >= end),
        "missing_value": F.greatest(*(v.isNull() for v in values)),
        "negative_rounds": F.col("sum_gamerounds") < 0,
        "bad_flag": bad_flag,
        "unknown_arm": ~clean_arm_label(F.col("version")).isin(list(arms)),
        "resent": resent,
    }
    return F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in tests.items()])


def split_uploads(uploads: DataFrame, window_start: str, window_days: int = 14,
                  arms: Sequence[str] = ("gate_30", "gate_40"),
                  excluded_ids: Sequence[int] = ()) -> DataFrame:
    """Every upload exactly as sent, with the ``reasons`` to reject it (empty: accepted).

    Of several equal uploads one is judged on its own and the others are also ``resent``.  Equal
    rows are counted, not compared: the counts combine in every task before the shuffle, which is by
    all values, so neither a busy device nor an upload sent a million times lands in one task.  The
    copies are then written out again in blocks.
    """
    columns = (*SNAPSHOT_COLUMNS, "uploaded_at")
    sent = stored(uploads.groupBy(*columns).agg(F.count(F.lit(1)).alias("_sent")), "distinct-uploads")

    def judged(rows: DataFrame, resent: bool) -> DataFrame:
        reasons = rejection_reasons(window_start, window_days, arms, excluded_ids, F.lit(resent))
        return rows.select(*columns, reasons.alias("reasons"))

    more = F.col("_sent") - 1
    first = F.explode(F.sequence(F.lit(0).cast("long"), more - 1, F.lit(_COPIES).cast("long")))
    blocks = sent.where("_sent > 1").withColumn("_first", first)
    size = F.least(F.lit(_COPIES).cast("long"), more - F.col("_first")).cast("int")
    copies = blocks.withColumn("_size", size).repartition(*columns, "_first").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.col("_size"))))
    return judged(sent, False).unionByName(judged(copies, True))


# ---------------------------------------------------------------- players over time

def first_and_latest(counted: DataFrame) -> DataFrame:
    """Each player's ``first`` and ``latest`` upload that counts, and whether they named both arms."""
    return counted.groupBy("userid").agg(
        F.min(snapshot_order()).alias("first"), F.max(snapshot_order()).alias("latest"),
        (F.min("version") != F.max("version")).alias("mixed"))


def stage_transitions(players: DataFrame, config: FeatureConfig = FeatureConfig()) -> DataFrame:
    """How players moved between lifecycle stages from their first upload to their latest.

    ``players`` comes from ``first_and_latest``.  Both stages use the scales of the latest uploads of
    all players; only players with uploads at different times are counted.  ``share`` is of all
    these players with the same ``from_stage``.
    """
    stats = feature_stats(players.select("latest.*"), config)
    moved = players.where("first.uploaded_at < latest.uploaded_at")
    # both uploads as rows, so that one pass of the rules serves both
    uploads = moved.select("userid", F.inline(F.array(
        F.struct(F.lit(0).alias("place"), "first.*"), F.struct(F.lit(1).alias("place"), "latest.*"))))
    staged = derive_features(uploads, stats, config, ("place",))
    stage = [F.max(F.when(F.col("place") == k, F.col("lifecycle_stage"))).alias(name)
             for k, name in enumerate(("from_stage", "to_stage"))]
    moved = staged.groupBy("userid").agg(*stage)
    pairs = moved.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("n_players"))
    return pairs.withColumn("share", F.col("n_players") / F.sum("n_players").over(Window.partitionBy("from_stage")))


def contamination_check(players: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """Players whose uploads name both arms, and the lift per outcome with and without them.

    ``players`` comes from ``first_and_latest``; arm and outcomes are those of the latest upload.  A
    lift is null if an arm is empty.
    """
    def lift(outcome: str, keep: Column) -> Column:
        arm, value = F.col("latest")[spec.arm_column], F.col("latest")[outcome]
        return F.avg(F.when(keep & (arm == spec.treatment), value)) - F.avg(F.when(keep & (arm == spec.control), value))

    everyone, unmixed = F.lit(True), ~F.col("mixed")
    lifts = [f(o) for o in spec.outcomes for f in (lambda o: lift(o, everyone).alias(f"{o}_all"),
                                                   lambda o: lift(o, unmixed).alias(f"{o}_unmixed"))]
    one = players.agg(F.count(F.lit(1)).alias("n_players"), F.count_if("mixed").alias("n_mixed"), *lifts)
    rows = F.array(*[F.struct(F.lit(o).alias("outcome"), "n_players", "n_mixed", F.col(f"{o}_all").alias("lift"),
                              F.col(f"{o}_unmixed").alias("lift_unmixed")) for o in spec.outcomes])
    return one.select(F.inline(rows))


_DAY = 86_400


def cohort_retention(counted: DataFrame, window_start: str, window_days: int = 14) -> DataFrame:
    """Of the players who joined on a date, how many were active again on each later date of the window.

    Dates are in UTC.  A player's active dates are the bits of one number, so each player is
    one small row after the first step, and players with the same dates are counted together.
    """
    start = int(datetime.fromisoformat(f"{window_start}+00:00").timestamp())
    first, last = start // _DAY, (start + window_days * _DAY - 1) // _DAY
    if last - first > 62:
        raise ValueError("a cohort table covers 63 dates at most")
    day = F.floor(F.unix_seconds("uploaded_at") / _DAY) - first
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), day.cast("int"))
    patterns = counted.groupBy("userid").agg(F.bit_or(bit).alias("dates")).groupBy("dates").agg(F.count(F.lit(1)).alias("n"))
    dates = F.col("dates")
    joined = F.bit_count(dates.bitwiseAND(-dates) - 1)  # the place of the lowest bit
    offsets = patterns.select("dates", "n", joined.alias("joined")).withColumn(
        "day_offset", F.explode(F.sequence(F.lit(0), F.lit(last - first) - F.col("joined"))))
    active = F.getbit("dates", F.col("joined") + F.col("day_offset"))
    table = offsets.groupBy("joined", "day_offset").agg(F.sum("n").alias("n_players"), F.sum(F.col("n") * active).alias("n_active"))
    return table.select(F.date_from_unix_date(F.col("joined") + first).alias("cohort_date"), F.col("day_offset").cast("long").alias("day_offset"),
                        "n_players", "n_active", (F.col("n_active") / F.col("n_players")).alias("share"))
