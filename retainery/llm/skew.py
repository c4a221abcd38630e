"""Joins whose large side may have a very frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most frequent keys that are spread, and over how many tasks each. Any other key has less than
#: a 200th of the rows.
FREQUENT, TASKS = 200, 64


def spread_join(rows: DataFrame, others: DataFrame, on: list[str], counts: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``others``, dealing the rows of the most frequent keys out over several tasks.

    ``others`` has few rows for each value of the first column in ``on``, as these are copied to
    each of the tasks. ``counts`` has that column and ``n``, the number of its rows.
    """
    key = on[0]
    frequent = counts.orderBy(F.desc("n"), key).limit(FREQUENT).select(key).distinct()
    frequent = frequent.withColumn("_frequent", F.lit(True))
    turn = F.pmod(F.monotonically_increasing_id(), F.lit(TASKS)).cast("int")
    dealt = rows.withColumn("_turn", turn).join(F.broadcast(frequent), key, "left")
    dealt = dealt.withColumn("_task", F.when(F.col("_frequent"), F.col("_turn")).otherwise(0))
    copies = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(TASKS - 1))).otherwise(F.array(F.lit(0)))
    copied = others.join(F.broadcast(frequent), key, "left").withColumn("_task", F.explode(copies)).drop("_frequent")
    return dealt.drop("_turn", "_frequent").join(copied, [*on, "_task"], how).drop("_task")
