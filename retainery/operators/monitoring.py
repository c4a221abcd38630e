"""Watching a running experiment and a model in use.

* Interim looks: the experiment as it stood at the end of each day, with a boundary for stopping early.
* Prediction monitor: predicted against observed survival of players the model has not seen.
* Bootstrap intervals for segments too small for the normal approximation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ExperimentSpec
from .uploads import observation_window, snapshot_order

# ---------------------------------------------------------------- interim looks

#: Looks that add less than this share of all players are taken together with the one before.
_LEAST_STEP = 1e-4


def crossing_probability(level: float, times: Sequence[float]) -> float:
    """Probability that standard Brownian motion is ``level`` or more away from 0 at one of ``times``.

    The density of the paths that are still inside is carried from look to look by convolution with
    the normal density of the step, on a grid four times as fine as the smallest step's deviation.
    """
    steps = np.diff([0.0, *times])
    half = max(200, int(4 * level / np.sqrt(steps.min())))
    width = level / (half + 0.5)
    inside = np.zeros(2 * half + 1)
    inside[half] = 1.0
    for step in steps:
        reach = min(2 * half, int(9 * np.sqrt(step) / width) + 1)
        kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) * width) ** 2 / step)
        inside = np.convolve(inside, kernel * width / np.sqrt(2 * np.pi * step))[reach:reach + len(inside)]
    return 1.0 - inside.sum()


def stopping_level(times: Sequence[float], alpha: float = 0.05) -> float:
    """The level that Brownian motion reaches at some of ``times`` with probability ``alpha``.

    ``times`` rise to 1, the planned end.  Divided by the root of a look's time, the level is its
    O'Brien-Fleming boundary for z.
    """
    apart = []
    for time in times:
        if time - (apart[-1] if apart else 0.0) >= _LEAST_STEP:
            apart.append(time)
    low, high = 0.5, 8.0
    while high - low > 1e-5:
        level = (low + high) / 2
        low, high = (level, high) if crossing_probability(level, apart) > alpha else (low, level)
    return high


def counts_by_look(counted: DataFrame, window_start: str, window_days: int, spec: ExperimentSpec) -> DataFrame:
    """How the arms' players and successes change from one look to the next, a row per day with uploads.

    A player's latest upload of a day replaces what earlier days said, so each view is the sum of
    the changes up to it and all views come from one pass over the uploads.
    """
    start, _ = observation_window(window_start, window_days)
    look = F.floor((F.unix_seconds("uploaded_at") - F.unix_seconds(start)) / 86_400) + 1
    daily = counted.groupBy("userid", look.alias("look")).agg(F.max(snapshot_order()).alias("now"))
    before = F.lag("now").over(Window.partitionBy("userid").orderBy("look"))
    changes = daily.withColumn("before", before)

    def change(arm: str, value: str | None) -> Column:
        now, was = (F.when(F.col(f"{x}.{spec.arm_column}") == arm, F.col(f"{x}.{value}") if value else F.lit(1)).otherwise(0)
                    for x in ("now", "before"))
        return F.sum(now - was)

    return changes.groupBy("look").agg(*[
        change(arm, value).alias(name) for name, arm, value in (
            ("n_control", spec.control, None), ("n_treatment", spec.treatment, None),
            ("s_control", spec.control, spec.primary_outcome), ("s_treatment", spec.treatment, spec.primary_outcome))])


def interim_looks(counted: DataFrame, window_start: str, window_days: int = 14,
                  spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The experiment at the end of each day of the window: arm sizes, lift, z and stopping boundary.

    ``counted`` holds the uploads that count.  With the boundary, the probability to stop by chance at
    any look is ``spec.alpha``.  Figures of looks without players in both arms are null.
    """
    names = ("n_control", "n_treatment", "s_control", "s_treatment")
    changes = np.zeros((window_days, len(names)), np.int64)
    for row in counts_by_look(counted, window_start, window_days, spec).collect():  # one row a day at most
        changes[row["look"] - 1] = [row[name] for name in names]
    views = changes.cumsum(axis=0)
    players = views[:, :2].sum(axis=1)
    level = stopping_level(players / players[-1], spec.alpha) if players[-1] else None
    rows = []
    for look, ((nc, nt, sc, st), n) in enumerate(zip(views.tolist(), players.tolist(), strict=True), 1):
        lift = st / nt - sc / nc if nc and nt else None
        pooled = (sc + st) / n if n else 0.0
        spread = (pooled * (1 - pooled) * (1 / nc + 1 / nt)) ** 0.5 if lift is not None else 0.0
        z = lift / spread if spread else None
        boundary = level / (n / players[-1]) ** 0.5 if n else None
        rows.append((look, nc, nt, lift, z, None if boundary is None else float(boundary),
                     z is not None and bool(abs(z) >= boundary)))
    return counted.sparkSession.createDataFrame(
        rows, "look bigint, n_control bigint, n_treatment bigint, lift double, z double, boundary double, crossed boolean")


# ---------------------------------------------------------------- model in use

MONITOR_DIMENSIONS = ("risk_group", "version", "session_frequency_bin")


def prediction_monitor(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Mean predicted and observed survival of the players who were scored, overall and by segment.

    ``scores`` has a row per player with the predictions, ``players`` the outcomes and the arm.  A player
    survives day 7 only if they also returned on day 1, as in the model.  Players are counted
    once by all dimensions together; the segments are sums of these counts.
    """
    seen = scores.select("userid", "risk_group", F.col("session_frequency_bin").cast("string").alias("session_frequency_bin"),
                         "survival_prob_day1", "survival_prob_day7").join(
        players.select("userid", "version", "retention_1", "retention_7"), "userid")
    sums = {"predicted_day1": F.col("survival_prob_day1"), "observed_day1": F.col("retention_1").cast("double"),
            "predicted_day7": F.col("survival_prob_day7"),
            "observed_day7": (F.col("retention_1") * F.col("retention_7")).cast("double")}
    cells = seen.groupBy(*MONITOR_DIMENSIONS).agg(F.count(F.lit(1)).alias("n_players"), *[F.sum(x).alias(k) for k, x in sums.items()])
    segments = F.array(F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
                       *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in MONITOR_DIMENSIONS])
    total = cells.select(F.inline(segments), "n_players", *sums).groupBy("dimension", "segment").agg(
        *[F.sum(x).alias(x) for x in ("n_players", *sums)])
    means = total.select("dimension", "segment", "n_players", *[(F.col(x) / F.col("n_players")).alias(x) for x in sums])
    columns = [F.col("dimension"), F.col("segment"), F.col("n_players")]
    for day in ("day1", "day7"):
        predicted, observed = F.col(f"predicted_{day}"), F.col(f"observed_{day}")
        columns += [predicted, observed, (predicted - observed).alias(f"error_{day}")]
    return means.select(*columns)


# ---------------------------------------------------------------- bootstrap

#: Times that every arm of a segment is drawn again.
REDRAWS = 10_000


def segment_bootstrap(segments: DataFrame, redraws: int = REDRAWS, alpha: float = 0.05, seed: int = 0) -> DataFrame:
    """Percentile intervals of each segment's lift from redrawn arms.

    ``segments`` has the arm sizes and successes per dimension, segment and outcome.  Drawing n players
    with replacement from an arm with a share p of successes gives a binomial number of successes, so
    a redraw takes one random number per arm however many players it has.  Each row's random numbers
    depend on its keys and ``seed`` alone, so a rerun gives the same intervals.
    """
    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                key = zlib.crc32("|".join((row.dimension, row.segment, row.outcome)).encode())
                rng = np.random.default_rng([seed, key])
                rates = [rng.binomial(n, s / n, redraws) / n for n, s in (
                    (row.n_treatment, row.successes_treatment), (row.n_control, row.successes_control))]
                lifts = rates[0] - rates[1]
                lower, upper = np.quantile(lifts, [alpha / 2, 1 - alpha / 2])
                rows.append((row.dimension, row.segment, row.outcome, row.lift, lower, upper, float((lifts > 0).mean())))
            yield pd.DataFrame(rows, columns=names)

    names = ["dimension", "segment", "outcome", "lift", "boot_lower", "boot_upper", "share_positive"]
    return segments.select(*names[:4], "n_control", "successes_control", "n_treatment", "successes_treatment").mapInPandas(
        draw, "dimension string, segment string, outcome string, lift double, boot_lower double, boot_upper double, "
              "share_positive double")
