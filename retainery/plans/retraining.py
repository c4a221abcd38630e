"""Replace the churn model only if a newer one predicts better for players that neither has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import cox as CX
from ..operators import survival as SV
from ..session import materialize
from .workflow import WEIGHT, Workflow


def model_retraining(current: Workflow, retrained: Workflow, test: DataFrame, path: str) -> DataFrame:
    """Compare two churn models on the players in ``test`` and write the better one to ``path``.

    ``test`` has the experiment export's columns.  A model's errors are mean squared differences between predicted
    survival and outcome; a player survives day 7 only if they also returned on day 1.  The retrained
    model is chosen if its day-7 error is smaller.  Equal test players are scored once.
    """
    spark = test.sparkSession
    counts = materialize(test.groupBy("version", "sum_gamerounds", "retention_1", "retention_7").agg(
        F.count(F.lit(1)).alias(WEIGHT)))
    duration, event = SV.duration_event_columns(F.col("retention_1"), F.col("retention_7"))
    n, day1, day7 = F.col(WEIGHT), F.col("retention_1"), F.col("retention_1") * F.col("retention_7")
    models, rows = {}, []
    for name, workflow in (("current", current), ("retrained", retrained)):
        models[name] = workflow.churn_model
        scored = models[name].score(counts).withColumns({"duration": duration, "event": event})
        errors = [F.sum(n * (F.col(f"survival_prob_{day}") - outcome) ** 2) / F.sum(n) for day, outcome in (("day1", day1), ("day7", day7))]
        size, *found = scored.agg(F.coalesce(F.sum(n), F.lit(0)), *errors).first()
        rows.append((name, workflow.n_players(), size, CX.concordance_index(scored, models[name].cox).first()["concordance"], *found))
    better = rows[1][-1] is not None and rows[1][-1] < rows[0][-1]
    chosen = "retrained" if better else "current"
    models[chosen].write(spark, path)
    return spark.createDataFrame([(*row, row[0] == chosen) for row in rows],
                                 "model string, n_train bigint, n_test bigint, concordance double, error_day1 double, "
                                 "error_day7 double, chosen boolean")
