"""How far the experiment's result can be trusted: missing outcomes, extreme players and too few players."""

from __future__ import annotations

from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ExperimentSpec
from ..session import materialize
from .experiment import effect_columns, outcome_counts


def effect_sensitivity(players: DataFrame, spec: ExperimentSpec = ExperimentSpec(), extreme: float = 0.99) -> DataFrame:
    """The lift per outcome under six assumptions, with its interval.

    ``observed`` leaves out players whose outcome is missing; ``missing_lost`` and ``missing_kept`` count them
    as 0 or as 1; ``against_treatment`` and ``for_treatment`` take what is worst and best for the
    treatment; ``no_outliers`` is ``observed`` without players whose rounds are missing or above the
    ``extreme`` quantile.  A lift is null if an arm is empty.  Equal players are counted once for all scenarios.
    """
    rounds = F.col("sum_gamerounds")
    counts = materialize(players.groupBy(spec.arm_column, *spec.outcomes, rounds).agg(F.count(F.lit(1)).alias("cnt")))
    highest = counts.agg(F.percentile(rounds, F.lit(extreme), F.col("cnt"))).first()[0]
    treated = (F.col(spec.arm_column) == spec.treatment).cast("long")
    columns = {}
    for outcome in spec.outcomes:
        value = F.col(outcome)
        columns |= {f"{name} {outcome}": column for name, column in {
            "observed": value,
            "missing_lost": F.coalesce(value, F.lit(0)),
            "missing_kept": F.coalesce(value, F.lit(1)),
            "against_treatment": F.coalesce(value, 1 - treated),
            "for_treatment": F.coalesce(value, treated),
            "no_outliers": F.when(rounds <= F.lit(highest).cast("double"), value),
        }.items()}
    scenarios = counts.select(spec.arm_column, "cnt", *[column.alias(name) for name, column in columns.items()])
    totals = outcome_counts(scenarios, replace(spec, outcomes=tuple(columns)), weight="cnt")
    effects = effect_columns(spec.alpha)
    name = F.split("outcome", " ", 2)
    return totals.select(name[1].alias("outcome"), name[0].alias("scenario"),
                         (F.col("n_control") + F.col("n_treatment")).alias("n_players"),
                         *[effects[x].alias(x) for x in ("lift", "ci_lower", "ci_upper")])


def sample_size_check(profiles: DataFrame, weight: str, spec: ExperimentSpec = ExperimentSpec(),
                      power: float = 0.8) -> DataFrame:
    """Could the experiment have found a lift of ``spec.practical_lift``, overall and in each segment?

    ``required_per_arm`` is the number of players with which a two-sided test finds that lift with probability
    ``power``.  It is null if nobody is in the control arm or its rate leaves no room for the lift.
    Small segments are listed too.
    """
    everyone = outcome_counts(profiles, spec, weight=weight).withColumns({"dimension": F.lit("all"), "segment": F.lit("all")})
    counts = outcome_counts(profiles, spec, spec.dimensions, weight).unionByName(everyone)
    lift, normal = spec.practical_lift, NormalDist()
    factor = round((normal.inv_cdf(1 - spec.alpha / 2) + normal.inv_cdf(power)) ** 2, 6)
    p = F.try_divide(F.col("successes_control").cast("double"), F.col("n_control"))
    q = F.col("rate_control") + lift
    spread = F.col("rate_control") * (1 - F.col("rate_control")) + q * (1 - q)
    required = F.when(q <= 1, F.ceil(F.lit(factor) * spread / (lift * lift)))
    return counts.withColumn("rate_control", p).withColumn("required_per_arm", required).select(
        "dimension", "segment", "outcome", "n_control", "n_treatment", "rate_control", "required_per_arm",
        (F.least("n_control", "n_treatment") >= F.col("required_per_arm")).alias("enough"))
