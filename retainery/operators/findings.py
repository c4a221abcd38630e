"""What readers should know about an analysis: the reasons behind its verdict, and its caveats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ExperimentSpec
from .experiment import covariate_balance, deployment_decision, outcome_counts, recommendation_confidence


def verdict_reasons(overall: DataFrame, segments: DataFrame, spec: ExperimentSpec = ExperimentSpec()) -> DataFrame:
    """The deployment verdict and its confidence grade, each with the figures it rests on.

    A summary, three reasons for the decision and three for the confidence, in this order.
    ``supports`` says whether the figure speaks for shipping the treatment, or earned the grade a point.
    """
    verdict = deployment_decision(overall, segments, spec).first()
    grade = recommendation_confidence(overall, spec).first()
    effect = overall.where(F.col("outcome") == spec.primary_outcome).first()
    decision, lift, share = verdict["decision"], verdict["lift"], verdict["share_positive"]
    p, width, size = effect["p_value"], effect["ci_upper"] - effect["ci_lower"], abs(effect["cohens_h"])
    significant, enough = p < spec.alpha, lift >= spec.global_min_lift
    widespread = share is not None and share >= spec.global_min_positive_share
    points = [grade[f"{name}_points"] for name in ("p", "width", "effect")]
    change = "negative" if lift < 0 else "not negative"
    shown = "unknown" if share is None else f"{share:.1%}"
    rows = [
        ("summary", "summary", None, None, decision, f"{decision}: the treatment's lift in {spec.primary_outcome} is {change}."),
        ("decision", "significance", p, significant, decision,
         f"The overall difference is {'' if significant else 'not '}significant (p = {p:.4g}, limit {spec.alpha:g})."),
        ("decision", "lift", lift, enough, decision,
         f"The lift of {lift:.6f} {'reaches' if enough else 'is below'} the {spec.global_min_lift:g} that a release to everyone needs."),
        ("decision", "positive_segments", share, widespread, decision,
         f"The share of segments that gain is {shown}, {'enough' if widespread else 'not enough'} "
         f"(at least {spec.global_min_positive_share:.0%})."),
    ]
    for (reason, value, what), earned in zip((("p_value", p, "p-value"), ("interval_width", width, "interval's width"),
                                              ("effect_size", size, "effect size")), points, strict=True):
        rows.append(("confidence", reason, value, earned > 0, grade["confidence"],
                     f"The {what} of {value:.4g} {'adds to' if earned else 'adds nothing to'} the confidence."))
    return overall.sparkSession.createDataFrame(
        [(k, *row) for k, row in enumerate(rows, 1)],
        "position bigint, part string, reason string, value double, supports boolean, verdict string, sentence string")


def analysis_caveats(players: DataFrame, profiles: DataFrame, hazards: DataFrame, weight: str,
                     spec: ExperimentSpec = ExperimentSpec(), min_stratum_size: int = 10) -> DataFrame:
    """What an analysis left out or doubts, one row each; none if there is nothing to say.

    ``players`` is the experiment's table, ``profiles`` the same with equal players counted in ``weight``,
    and ``hazards`` the check for proportional hazards.  Kinds: ``small_stratum`` (a lifecycle stage
    with too few players for its curve to mean much), ``skipped_covariate`` (not in the balance
    report), ``dropped_segment`` (an arm below the minimum) and ``hazards_not_proportional``.
    """
    nothing = F.lit(None).cast("string")
    strata = profiles.groupBy(F.col("lifecycle_stage").alias("subject")).agg(F.sum(weight).cast("double").alias("value"))
    small = strata.where(F.col("value") < min_stratum_size).select(F.lit("small_stratum").alias("kind"), "subject",
                                                                  nothing.alias("detail"), "value")
    reported = {row["covariate"] for row in covariate_balance(players, spec).collect()}
    types = dict(players.dtypes)
    skipped = [("skipped_covariate", c, "absent" if c not in types else "not_numeric" if types[c] in ("string", "boolean") else "constant", None)
               for c in spec.balance_covariates if c not in reported]
    covariates = players.sparkSession.createDataFrame(skipped, "kind string, subject string, detail string, value double")
    smaller = F.least("rows_control", "rows_treatment")
    segments = outcome_counts(profiles, spec, spec.dimensions, weight).where(F.col("outcome") == spec.primary_outcome)
    dropped = segments.where(smaller < spec.min_segment_arm_size).select(
        F.lit("dropped_segment").alias("kind"), F.col("segment").alias("subject"), F.col("dimension").alias("detail"),
        smaller.cast("double").alias("value"))
    violated = hazards.where("violated").select(F.lit("hazards_not_proportional").alias("kind"), F.col("covariate").alias("subject"),
                                                nothing.alias("detail"), F.col("p_value").alias("value"))
    return small.unionByName(covariates).unionByName(dropped).unionByName(violated)
