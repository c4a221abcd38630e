"""How quality filters interact: what each one removes, repeats or loses, in every order.

A document that fails some of the five filters survives exactly those subsets of filters that
hold none of them. All 32 answers form its survival word, one bit a subset, so the number of
survivors of every subset is the number of documents with that bit set. Carry-save adders count
all bits at once: three words become a word of sums and a word of carries, and the carries are
added up again at double weight. What a filter removes at any place in any order is then a
difference of two counts, and no order is ever run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: The survival word of a document that fails the filters in the bits of the index.
SURVIVAL = np.array([sum(1 << kept for kept in range(SUBSETS) if not kept & failed) for failed in range(SUBSETS)], np.uint32)
WHITE_SPACE = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: short, repetitive, shouting, or with markup."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words = F.size(words)
    return [n_words < 50,
            F.size(F.array_distinct(words)) * 100 < n_words * 65,
            F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 100 > F.length(text).cast("long") * 5,
            text.rlike("[#$%&*|]")]


def filter_failures(docs: DataFrame) -> DataFrame:
    """The filters that each document fails, as (doc_id, part, fails); ``fails`` has a bit a filter.

    ``docs`` has ``doc_id`` (a whole number), ``source`` and ``text``. Null counts as an empty
    text and as the source ''. Filter E fails a document whose text one with a smaller id has,
    whatever its source; documents without an id count as last. Equal rows all get the same answer.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(text_failures(F.col("text")))), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rows = stored(rows.select("doc_id", "part", bits.alias("fails"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"),
                              F.xxhash64("text").alias("hash"), F.xxhash64(F.lit("again"), "text").alias("check")), "failures")
    # joined by place, not by text: the copies of one text are spread over all tasks
    first = rows.groupBy("hash", "check").agg(F.min("place").alias("place")).withColumn("first", F.lit(0))
    copy = F.coalesce("first", F.lit(1 << FILTERS.index("E")))
    return rows.join(first, ["place", "hash", "check"], "left").select("doc_id", "part", (F.col("fails") + copy).alias("fails"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set, lowest bit first."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = np.split(words, [third, 2 * third, 3 * third])
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, rest])
        counts += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate([words[:0], *carries]), 2 * weight
    return counts


def subset_survivors(failures: DataFrame) -> DataFrame:
    """Documents that survive each subset of the filters: (part, subset, kept, good, toxic).

    ``failures`` has ``part``, ``fails``, and the flags ``good`` and ``toxic``; the last two columns
    count the survivors with that flag. A subset has a bit a filter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in batch.to_pandas().groupby("part"):
                words = SURVIVAL[rows["fails"]]
                counts = [positional_counts(chosen) for chosen in (words, words[rows["good"]], words[rows["toxic"]])]
                yield pa.RecordBatch.from_arrays([pa.array([part] * SUBSETS), pa.array(range(SUBSETS), pa.int32()),
                                                  *map(pa.array, counts)], ["part", "subset", "kept", "good", "toxic"])

    counts = failures.select("part", "fails", "good", "toxic").mapInArrow(
        count, "part string, subset int, kept long, good long, toxic long")
    return counts.groupBy("part", "subset").agg(*(F.sum(x).alias(x) for x in ("kept", "good", "toxic")))


def order_steps() -> list[dict]:
    """Every step of every order of the filters, with the subsets whose survivors explain it."""
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, name in enumerate(order, 1):
            alone = 1 << FILTERS.index(name)
            steps.append({"filter_order": order, "step": step, "filter": name, "before": before, "after": before | alone,
                          "alone": alone, "others": SUBSETS - 1 - alone})
            before |= alone
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for each source of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document is good or toxic if any of its
    labels is 1. Columns: ``part`` (the source, '' for null), ``filter_order``, ``step`` (from 1),
    ``kept``, ``removed``, ``redundant`` (fail this filter, but were removed before), ``unique_fails``
    (fail no other filter), ``good_lost``, ``toxic_lost`` and ``shapley`` (what the filter removes,
    summed over all orders). An empty table gives an empty result; other columns are ignored.
    """
    flags = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    failures = filter_failures(docs).join(flags, "doc_id", "left").select(
        "part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    survivors = subset_survivors(failures).groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("of"))
    steps = F.from_json(F.lit(json.dumps(order_steps())), "array<struct<filter_order:string,step:int,filter:string,"
                        "before:int,after:int,alone:int,others:int>>")

    def lost(count: str, before: str | Column = "before", after: str | Column = "after") -> Column:
        of = F.col("of")
        before, after = (F.col(x) if isinstance(x, str) else x for x in (before, after))
        return of[before][count] - of[after][count]

    nothing, everything = F.lit(0), F.lit(SUBSETS - 1)
    rows = survivors.select("part", "of", F.inline(steps)).select(
        "part", "filter_order", "step", "filter", F.col("of")[F.col("after")]["kept"].alias("kept"), lost("kept").alias("removed"),
        (lost("kept", nothing, "alone") - lost("kept")).alias("redundant"), lost("kept", "others", everything).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    in_all_orders = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return rows.withColumn("shapley", in_all_orders).drop("filter")
