"""Mixing sources to target weights by weighted fair queueing.

Documents are shuffled within their source and lined up. A document's virtual finish time is
the number of words its source has served once it is through, divided by the source's target.
Sorting all documents by that time serves every source at its own rate, and cutting the order
where the budget is spent leaves each source near its target. A source whose target exceeds
its size is served again from the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.features import number_sorted
from ..session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words in the mix, as a share of all words, and how often a document may be used.
BUDGET, MOST_REPEATS = 1.5, 2
#: Words of a source that are lined up in one group, on average.
GROUP_WORDS = 200_000


def count_words(text: Column) -> Column:
    """The number of words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Each source's target: its weight's share of the budget, within ``MOST_REPEATS`` sizes.

    ``sizes`` has ``source`` and ``source_size``. The weights repeat over the sources in order of
    their names, null last. What a source cannot use goes to the others by weight, until none is
    above its limit.
    """
    ordered = number_sorted(sizes, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * MOST_REPEATS
    ordered = ordered.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    level, total = 0.0, ordered.agg(F.sum("source_size")).first()[0] or 0
    while total:  # ``level`` is the target for a weight of one; it rises as sources reach their limit
        full = F.col("limit") <= F.col("weight") * level
        used, sharing = ordered.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not sharing or (budget * total - (used or 0)) / sharing <= level:
            break
        level = (budget * total - (used or 0)) / sharing
    return ordered.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))


def mix(docs: DataFrame, seed: int = 0, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Say how often the mix takes each document.

    ``docs`` has ``source`` and ``size`` (words, 0 or more). Adds ``source_size``, ``target`` (that
    of the source, in words), ``finish`` (the virtual time at which the document is first
    through) and ``uses`` (0, 1 or 2). Null is a source of its own. Documents without words are
    never used. The same rows and seed give the same mix; equal rows are interchangeable.
    """
    docs = docs.drop("source_size", "target", "finish", "uses")
    columns = docs.columns
    docs = docs.withColumn("_turn", F.xxhash64(F.lit(seed), *columns))
    sources = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget)
    sources = materialize(sources.withColumn("groups", F.ceil(F.col("source_size") / GROUP_WORDS) + 1))
    same = docs["source"].eqNullSafe(sources["source"])
    lined = docs.join(sources, same).drop(sources["source"])
    # the turn's upper bits name the group, so that groups follow each other in order of turn
    group = F.floor((F.shiftright("_turn", 32) + 2**31) * F.col("groups") / 2**32)
    lined = lined.withColumn("_group", group)
    of_source = Window.partitionBy("source").orderBy("_group")
    groups = lined.groupBy("source", "_group").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("_source"), F.col("_group").alias("_g"), (F.sum("n").over(of_source) - F.col("n")).alias("_before"))
    groups = materialize(groups)
    in_group = Window.partitionBy("source", "_group").orderBy("_turn").rowsBetween(Window.unboundedPreceding, 0)
    served = F.col("_before") + F.sum("size").over(in_group)
    lined = lined.join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_g")))
    lined = lined.withColumn("finish", F.when(F.col("size") > 0, served / F.col("target")))
    rounds = F.array(*(F.struct((F.col("finish") + k * F.col("source_size") / F.col("target")).alias("finish"), "_turn")
                       for k in range(MOST_REPEATS)))
    lined = lined.withColumn("_rounds", rounds)
    out = _first_out(lined.where("size > 0").select("size", F.explode("_rounds").alias("at")), budget / MOST_REPEATS)
    used = F.size("_rounds") if out is None else F.size(F.filter("_rounds", lambda at: at < out))
    return lined.select(*columns, "source_size", "target", "finish", F.when(F.col("size") > 0, used).otherwise(0).alias("uses"))


def _first_out(turns: DataFrame, share: float) -> Column | None:
    """The first place ``at`` in the whole order by which more than ``share`` of all words is used."""
    ordered = materialize(turns.repartitionByRange("at").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.sum("size")).orderBy("part").collect()
    left = share * sum(words for _, words in parts)
    for part, words in parts:
        if words > left:
            spent = F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
            inside = ordered.where(F.col("part") == part).withColumn("spent", spent).where(F.col("spent") > left)
            finish, turn = inside.agg(F.min("at")).first()[0]
            return F.struct(F.lit(finish).alias("finish"), F.lit(turn).alias("_turn"))
        left -= words
    return None
