import random

import numpy as np
import pytest

from retainery.llm import near_duplicates as N
from retainery.llm.near_duplicates import dart_signature, near_duplicates, one_per_group


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    """Connected groups of equal texts and of texts with a shingle similarity of 0.8 or more."""
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, left in enumerate(sets):
        for b in range(a):
            both = len(left & sets[b])
            if (texts[a] or "") == (texts[b] or "") or both and both >= 0.8 * (len(left) + len(sets[b]) - both):
                group[root(a)] = root(b)
    return [root(k) for k in range(len(texts))]


def same_partition(left, right):
    return len(set(zip(left, right, strict=True))) == len(set(left)) == len(set(right))


def edited(text, edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def copies(count=60):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(4000)}" for _ in range(200)) for _ in range(6)]
    return [edited(base[k % 6], k % 7, k) for k in range(count)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    left, right = rng.uniform(0.1, 3, 300), rng.uniform(0.1, 3, 300)
    right[:200] = left[:200]
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    agree = dart_signature(elements, left, 2000) == dart_signature(elements, right, 2000)
    assert abs(agree.mean() - true) < 0.04
    assert len(dart_signature(elements[:1], left[:1], 50)) == 50
    assert len(dart_signature(elements[:0], left[:0])) == 0


def test_classes_equal_a_comparison_of_all_pairs(table, odd_texts):
    texts = copies() + odd_texts
    rows = near_duplicates(table(texts)).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert same_partition([r.class_id for r in rows], brute_classes(texts))


@pytest.mark.parametrize("few", [0, 1000])
def test_comparing_without_leaders_finds_the_same(table, monkeypatch, few):
    leader_pairs = N._leader_pairs
    monkeypatch.setattr(N, "_leader_pairs", lambda members: leader_pairs(members.limit(0)))
    monkeypatch.setattr(N, "BLOCK", 3)
    monkeypatch.setattr(N, "FEW", few)
    texts = copies(60)
    rows = near_duplicates(table(texts)).orderBy("doc_id").collect()
    assert same_partition([r.class_id for r in rows], brute_classes(texts))


def test_rounds_go_on_with_fewer_links(spark, monkeypatch):
    rng = random.Random(2)
    pairs = [(0, k) for k in range(1, 300)] + [(k, k + 1) for k in range(400, 460)] + [(7000, 7000)]
    pairs += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(3000)]
    left, stored = [], N.stored

    def counted(rows, label):
        out = stored(rows, label)
        if {"a", "b"} <= set(out.columns):
            left.append(out.count())
        return out

    monkeypatch.setattr(N, "stored", counted)
    ends = sorted({x for pair in pairs for x in pair} | {8000})
    found = dict(N.components(spark.createDataFrame([(x, x) for x in ends], "node long, class long"),
                              spark.createDataFrame(pairs, "a long, b long")).collect())
    smallest = {x: x for x in ends}
    while any(smallest[a] != smallest[b] for a, b in pairs):
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    assert found == smallest
    assert left and left[-1] == 0 and sum(left) < 2 * len(pairs)


def test_the_smallest_id_of_equal_texts_stays(spark):
    rows = [(5, "b", "one text"), (3, "a", "one text"), (None, "c", "one text"), (3, "a", "one text"), (9, "d", None), (8, "e", "")]
    docs = spark.createDataFrame(rows, "doc_id long, node string, text string").repartition(4)
    assert sorted(map(tuple, one_per_group(docs).collect())) == [(3, "a", "one text"), (8, "e", "")]


def test_one_document_of_each_group_stays(table, odd_texts):
    texts = copies() + odd_texts
    kept = one_per_group(table(texts)).collect()
    classes = brute_classes(texts)
    assert sorted(classes[r.doc_id] for r in kept) == sorted(set(classes))
    assert all((texts[r.doc_id] or "") == (r.text or "") for r in kept)
    assert one_per_group(table([])).count() == 0


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    found = dict(N.near_duplicates(spark.read.parquet(f"{sf001}/documents.parquet")).collect())
    ids = sorted(texts)
    assert same_partition([found[k] for k in ids], brute_classes([texts[k] for k in ids]))


def test_pairs_at_the_limit_of_similarity(spark):
    sets = spark.createDataFrame([(1, [-1, 2, 3, 4]), (2, [-1, 2, 3, 4, 5]), (3, [-1, 2, 3]), (4, [])], "node long, words array<bigint>")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (1, 4)], "a long, b long")
    assert [(r.a, r.b) for r in N._similar(pairs, sets).collect()] == [(1, 2)]
