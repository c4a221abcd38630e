import math

import numpy as np
import pytest

from retainery.llm import nearest as K
from retainery.llm.queries import nearest_vectors

SCHEMA = "vec_id long, vector array<float>"


def brute(vectors, asked, k=5):
    good = {i: [math.floor(256 * x) for x in v] for i, v in vectors
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in sorted(set(asked) & set(good)):
        scores = [(-sum(a * b for a, b in zip(good[query], v, strict=False)), i) for i, v in good.items() if i != query]
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def search(spark, vectors, asked):
    table = spark.createDataFrame(vectors, SCHEMA)
    return sorted(map(tuple, K.nearest(table, table.where(table.vec_id.isin(asked))).collect()))


@pytest.mark.parametrize("cell", [8192, 40])
def test_equals_all_inner_products(spark, monkeypatch, cell):
    monkeypatch.setattr(K, "CANDIDATES", cell)
    monkeypatch.setattr(K, "QUERIES", cell // 8)
    monkeypatch.setattr(K, "BLOCK", 16)
    rng = np.random.default_rng(1)
    strength = 2.0 ** -np.arange(12)
    vectors = [(k, np.float32(rng.normal(size=12) * strength * rng.uniform(0.1, 2)).tolist()) for k in range(300)]
    vectors += [(300 + k, vectors[k][1]) for k in range(50)]  # ties
    asked = list(range(0, 350, 7))
    assert search(spark, vectors, asked) == brute(vectors, asked)


def test_odd_vectors(spark):
    vectors = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []),
               (7, [0.0, 0.0]), (8, [-1.0]), (9, [0.5, 0.25]), (None, [1.0, 1.0]), (10, [30000.0, 30001.0])]
    asked = list(range(1, 11))
    assert search(spark, vectors, asked) == brute(vectors, asked)
    assert search(spark, vectors[:1], asked) == []
    assert search(spark, [], asked) == []
    huge = search(spark, [(1, [3e38]), (2, [3e38])], [1])
    assert huge == [(1, 1, 2, 2**63 - 1)]


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    asked = [i for i, _ in vectors if i % 50 == 0]
    assert sorted(map(tuple, nearest_vectors(spark, sf001).collect())) == brute(vectors, asked)
