import re

import pytest
from pyspark.sql import functions as F

from retainery.llm.mixing import mix
from retainery.llm.queries import source_mix


def brute_targets(sizes):
    """Share out 150% of all words by weight, again and again, until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weight[s] * share
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_whole_table(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = source_mix(spark, sf001).collect()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for k, r in docs.items()}
    sizes, taken, largest = {}, {}, {}
    for row in rows:
        source = docs[row.doc_id].source
        assert row.size == size[row.doc_id]
        assert 0 <= row.taken <= 2 * row.size
        sizes[source] = sizes.get(source, 0) + row.size
        taken[source] = taken.get(source, 0) + row.taken
        largest[source] = max(largest.get(source, 0), row.size)
    target = brute_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[docs[row.doc_id].source]
        assert row.target == pytest.approx(target[docs[row.doc_id].source])
    assert all(abs(taken[s] - target[s]) <= largest[s] + 0.05 * target[s] for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    assert sorted(rows) == sorted(source_mix(spark, sf001).collect())


def test_odd_rows(spark):
    rows = [(k % 3 or None, ("a", None, "b", "ü")[k % 4], k % 5) for k in range(50)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("x"))
    found = mix(docs).collect()
    assert len(found) == 100
    assert all(r.uses == 0 for r in found if not r["size"])
    assert mix(docs.where("false")).count() == 0
    assert [r.uses for r in mix(docs.where("size = 0")).collect()] == [0] * 20
