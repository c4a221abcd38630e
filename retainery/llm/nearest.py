"""Exact search for the vectors with the largest inner products.

Vectors are sorted by length and taken in blocks, longest first. The product of two lengths
bounds their inner product, so a query is done once the next block cannot reach its current
best. Inside a block, vectors are rotated onto the main axes of the whole set: the first few
coordinates then hold most of the product, and the Cauchy-Schwarz inequality bounds the rest.
Only vectors that pass both bounds are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: Rows of one cell of the grid of candidates and queries, and candidates handled at a time.
CANDIDATES, QUERIES, BLOCK = 8192, 2048, 1024
#: Share of the squared lengths that the leading coordinates hold.
LEADING_SHARE = 0.7


def _prepared(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """Integer vectors as bytes of ``width`` doubles, with their length; unusable ones are left out."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
                if vec_id is not None and vector is not None and None not in vector and np.isfinite(vector).all():
                    ids.append(vec_id)
                    rows.append(np.pad(np.floor(scale * np.array(vector, np.float64)), (0, width - len(vector))))
            lengths = [float(np.linalg.norm(row)) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.float64()),
                                              pa.array([row.tobytes() for row in rows], pa.binary())], ["vec_id", "norm", "data"])

    return vectors.mapInArrow(prepare, "vec_id long, norm double, data binary")


def _rotation(prepared: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """The main axes of all vectors, strongest first, and how many of them lead."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = np.frombuffer(b"".join(batch["data"].to_pylist())).reshape(-1, width)
            rows = rows / np.maximum(np.abs(rows).max(initial=1), 1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    total = np.zeros((width, width))
    for row in prepared.select("data").mapInArrow(products, "total binary").toLocalIterator():
        total += np.frombuffer(row.total).reshape(width, width)
    strength, axes = np.linalg.eigh(total)
    share = np.cumsum(strength[::-1]) / max(strength.sum(), 1e-300)
    return axes[:, ::-1], int(np.searchsorted(share, LEADING_SHARE)) + 1


def best_of_cell(candidates: pd.DataFrame, queries: pd.DataFrame, k: int, axes: np.ndarray, leading: int) -> pd.DataFrame:
    """Each query's ``k`` best candidates of one cell: score first, then the smaller id."""
    width = len(axes)
    candidates = candidates.sort_values("norm", ascending=False)
    query_ids, query_norms = queries["vec_id"].to_numpy(), queries["norm"].to_numpy()
    query = np.frombuffer(b"".join(queries["data"])).reshape(-1, width)
    query_axes = query @ axes
    query_rest = np.linalg.norm(query_axes[:, leading:], axis=1)
    scores = np.full((len(query), k), -np.inf, np.longdouble)
    ids = np.full((len(query), k), np.iinfo(np.int64).max)
    for start in range(0, len(candidates), BLOCK):
        block = candidates.iloc[start:start + BLOCK]
        worst = scores[:, -1].astype(float)
        room = 1e-9 * query_norms * block["norm"].iloc[0] + 1  # for rounding
        active = np.flatnonzero(query_norms * block["norm"].iloc[0] + room >= worst)
        if not len(active):
            break
        data = np.frombuffer(b"".join(block["data"])).reshape(-1, width)
        turned = data @ axes
        bound = query_axes[active, :leading] @ turned[:, :leading].T
        bound += np.outer(query_rest[active], np.linalg.norm(turned[:, leading:], axis=1))
        possible = bound + room[active, None] >= worst[active, None]
        rows, columns = possible.any(axis=1), possible.any(axis=0)
        active, data, block_ids = active[rows], data[columns], block["vec_id"].to_numpy()[columns]
        # whole numbers are exact in doubles up to 2^53, and in wider floats up to 2^64
        exact = float if query_norms.max() * block["norm"].iloc[0] * width < 2**52 else np.longdouble
        found = (query[active].astype(exact) @ data.T.astype(exact)).astype(np.longdouble)
        found[query_ids[active, None] == block_ids] = -np.inf
        found = np.concatenate([scores[active], found], axis=1)
        found_ids = np.concatenate([ids[active], np.broadcast_to(block_ids, (len(active), len(block_ids)))], axis=1)
        order = np.lexsort((found_ids, -found), axis=1)[:, :k]
        scores[active], ids[active] = np.take_along_axis(found, order, 1), np.take_along_axis(found_ids, order, 1)
    real = np.isfinite(scores)
    limits = np.iinfo(np.int64)
    whole = [max(limits.min, min(limits.max, int(score))) for score in scores[real]]
    return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": ids[real],
                         "score": np.array(whole, np.int64)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    Both tables have ``vec_id`` and ``vector``. Each component x counts as floor(scale * x), so
    scores are whole numbers; they are kept within the range of a long. A vector is not compared
    with those of its own id. Null vectors and those with a null, infinite or undefined component
    take no part, nor do null ids; missing trailing components count as zero. Equal scores go to
    the smaller id. Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    vectors, queries = (x.select("vec_id", "vector") for x in (vectors, queries))
    width = max(1, vectors.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    candidates = stored(_prepared(vectors, scale, width), "candidates")
    axes, leading = _rotation(candidates, width)
    asked = stored(_prepared(queries, scale, width), "queries")
    stripes = -(-candidates.count() // CANDIDATES) or 1
    groups = -(-asked.count() // QUERIES) or 1
    left = candidates.repartitionByRange(stripes, F.desc("norm"), "vec_id").withColumn("stripe", F.spark_partition_id())
    left = left.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    right = right.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))))
    schema = "query_id long, vec_id long, score long"

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("query_id", "vec_id", "score")})
        return best_of_cell(candidates, queries, k, axes, leading)

    found = left.groupBy("stripe", "group").cogroup(right.groupBy("stripe", "group")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
