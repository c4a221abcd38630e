"""Near-duplicate documents: weighted MinHash signatures, banding and exact checks.

The signatures come from throwing darts. Every element of a weighted set owns a strip of the
plane, as wide as its weight, and the same random darts land in it whatever document it is
in. A document keeps the darts below a height at which about enough of them remain, deals
them over the coordinates of its signature, and each coordinate keeps its lowest dart. Two
documents agree in a coordinate with a probability equal to their weighted Jaccard
similarity, and the cost grows with elements plus darts rather than with their product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .batches import parts
from .hashing import mixed, shingles

#: Documents at the similarity of 0.8 share no band with a probability of 2 in 100,000.
BANDS, BAND_WIDTH = 36, 6
SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Members compared with each other at a time, and the coordinates of their signatures that must agree.
#: At a similarity of exactly 0.8 fewer do with a probability of 0.4%, at 0.83 of 1 in 30,000; pairs with
#: the leader of a group are compared in any case, so this concerns groups of three and more.
BLOCK, AGREEING = 256, 158
#: Bytes of word runs in a block, on average, where texts are long.
BLOCK_BYTES = 1 << 23
#: Groups of more members are compared by family and in blocks, smaller ones each as a whole.
FEW = 16
#: Probability that a unit square holds at most 0, 1, 2, ... darts: a Poisson law of mean 1.
AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 13)]))
UNIT = 2.0**-64


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = BANDS * BAND_WIDTH) -> np.ndarray:
    """A MinHash signature of a weighted set: one 64-bit number per coordinate.

    ``elements`` are distinct 64-bit hashes and ``weights`` are positive. An empty set has an
    empty signature.
    """
    if not len(elements):
        return np.zeros(0, np.uint64)
    height = size * (np.log(size) + 2) / weights.sum()
    while True:
        wide, high = np.ceil(weights).astype(np.int64), int(np.ceil(height))
        owner = np.repeat(np.arange(len(elements)), wide * high)
        cell = np.arange(len(owner)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        column, row = cell // high, cell % high
        square = mixed(elements[owner] + mixed((column << 32 | row).astype(np.uint64)))
        darts = np.searchsorted(AT_MOST, square * UNIT)
        at = np.repeat(np.arange(len(owner)), darts)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mixed(square[at] + (nth + 1).astype(np.uint64))
        across = column[at] + mixed(dart + np.uint64(1)) * UNIT
        up = row[at] + mixed(dart + np.uint64(2)) * UNIT
        kept = np.flatnonzero((across < weights[owner[at]]) & (up < height))
        coordinate = (dart[kept] % np.uint64(size)).astype(np.int64)
        lowest_first = np.lexsort((dart[kept], up[kept], coordinate))
        filled, first = np.unique(coordinate[lowest_first], return_index=True)
        if len(filled) == size:
            return dart[kept][lowest_first][first]
        height *= 2


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of a signature."""
    key = np.arange(BANDS if len(signature) else 0, dtype=np.uint64)
    for column in signature.reshape(-1, BAND_WIDTH).T:
        key = mixed(key * np.uint64(3) + column)
    return key.view(np.int64)


def signed(text: str) -> tuple[np.ndarray, bytes]:
    """A text's band keys, and the last byte of every coordinate of its signature.

    Each word run has weight one.
    """
    elements = shingles(text, SHINGLE_WORDS)
    signature = dart_signature(elements, np.ones(len(elements)))
    return band_keys(signature), signature.astype(np.uint8).tobytes()


def _map_text(texts: DataFrame, columns: dict[str, pa.DataType], schema: str, function: Callable) -> DataFrame:
    """Replace ``text`` by ``columns``, made by ``function`` from each text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            made = zip(*map(function, batch["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([batch["node"], *map(pa.array, made, columns.values())], ["node", *columns])

    return texts.select("node", "text").mapInArrow(each, f"node bigint, {schema}")


def _close(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of word runs have a Jaccard similarity of ``SIMILARITY`` or more."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both >= SIMILARITY * (len(a) + len(b) - both)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets of word runs have a Jaccard similarity of 0.8 or more."""
    left, right = (sets.select(F.col("node").alias(k), F.col("words").alias(f"{k}_words")) for k in "ab")
    both = F.size(F.array_intersect("a_words", "b_words"))
    return pairs.join(left, "a").join(right, "b").where(both >= SIMILARITY * (F.size("a_words") + F.size("b_words") - both))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The ``class`` of each ``node``: the smallest node that ``links`` (a, b) lead to.

    Each round moves every end of a link to the first of its neighbours, in a random order, and on to
    the first of that one's. Only links between different places are left for the next round, so
    their number falls quickly.
    """
    labels = nodes.select("node", F.col("node").alias("class"))
    own, other = (F.struct(F.xxhash64(k).alias("turn"), F.col(k).alias("to")) for k in "ab")
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = ends.groupBy("a").agg(F.min(other).alias("first")).select("a", F.least(own, "first")["to"].alias("via"))
        moves = stored(moves.join(moves.select(F.col("a").alias("via"), F.col("via").alias("to")), "via").select("a", "to"), "moves")
        labels = labels.join(moves.withColumnRenamed("a", "class"), "class", "left").select("node", F.coalesce("to", "class").alias("class"))
        links = links.join(moves, "a").select(F.col("to").alias("one"), F.col("b").alias("a")).join(moves, "a")
        links = links.where("one <> to").select(F.least("one", "to").alias("a"), F.greatest("one", "to").alias("b"))
        links = stored(links.distinct(), "links")
    labels = stored(labels, "labels")
    smallest = labels.groupBy("class").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "class").select("node", F.col("smallest").alias("class"))


def _open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of band groups that hold several classes, with the group's ``size``."""
    members = groups.select("key", "node").join(labels, "node")
    sizes = members.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
    return stored(members.join(sizes.where("low < high").select("key", "size"), "key"), "open-groups")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """One pair for each member: itself and the first leader of its groups that is in another class."""
    order = F.struct(F.xxhash64("node").alias("turn"), F.col("node").alias("b"), F.col("class").alias("b_class"))
    leaders = members.groupBy("key").agg(F.min(order).alias("leader"))
    found = members.join(leaders, "key").where(F.col("class") != F.col("leader.b_class"))
    found = found.groupBy(F.col("node").alias("a"), F.col("class").alias("a_class")).agg(F.min("leader").alias("leader"))
    return found.select("a", "a_class", "leader.b", "leader.b_class")


def _agreement(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """In how many coordinates each pair of signatures agrees; 0 for pairs within one class."""
    a, b = (np.frombuffer(b"".join(side["marks"]), np.uint8).reshape(len(side), BANDS * BAND_WIDTH) for side in (left, right))
    agree = np.array([(row == b).sum(axis=1) for row in a], np.int64).reshape(len(a), len(b))
    return agree * np.not_equal.outer(left["class"].to_numpy(), right["class"].to_numpy())


def _agreeing_pairs(members: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs of members of one small group that are in different classes and whose signatures mostly agree."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        node, label = rows["node"].to_numpy(), rows["class"].to_numpy()
        i, j = np.nonzero(np.triu(_agreement(rows, rows)) >= AGREEING)
        first, second = np.where(node[i] < node[j], (i, j), (j, i))
        return pd.DataFrame({"a": node[first], "a_class": label[first], "b": node[second], "b_class": label[second]})

    pairs = members.join(marks, "node").groupBy("key").applyInPandas(compare, "a long, a_class long, b long, b_class long")
    return pairs.distinct()


def _families(members: DataFrame) -> DataFrame:
    """The ``family`` of each ``node``: all members that groups with common members connect.

    Near copies share most of their groups, so comparing them by family does it once, not once a group.
    """
    first = members.groupBy("key").agg(F.min("node").alias("first"))
    nodes = members.join(first, "key").groupBy("node").agg(F.collect_set("first").alias("firsts"))  # one a band at most
    nodes = stored(nodes.withColumn("b", F.array_min("firsts")), "firsts")
    links = nodes.select(F.col("node").alias("a"), "b").union(nodes.select("b", F.explode("firsts"))).distinct()
    return components(nodes, stored(links, "links")).withColumnRenamed("class", "family")


def _family_links(members: DataFrame, marks: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of classes that near copies in large groups connect, as (a_class, b_class).

    A family is cut into blocks, and each task compares two of them, sets of word runs included. So no
    task holds more than two blocks, and only links that join two classes leave it, not pairs.
    """
    rows = _families(members).join(members.select("node", "class").distinct(), "node").join(marks, "node").join(sets, "node")
    sizes = rows.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(8 * F.size("words")) / BLOCK_BYTES)).cast("int").alias("blocks"))
    rows = rows.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        within = (rows["block"] == rows["other"]).all()
        left, right = (rows, rows) if within else (rows[rows["block"] < rows["other"]], rows[rows["block"] > rows["other"]])
        agree = np.triu(_agreement(left, right)) if within else _agreement(left, right)
        i, j = np.nonzero(agree >= AGREEING)
        likeliest = np.argsort(-agree[i, j], kind="stable")
        a, b = left["words"].to_list(), right["words"].to_list()
        joined = {label: label for label in rows["class"]}
        links = []
        for x, y in zip(i[likeliest], j[likeliest], strict=True):
            one, two = joined[left["class"].iat[x]], joined[right["class"].iat[y]]
            if one != two and _close(a[x], b[y]):
                links.append((one, two))
                joined = {label: one if now == two else now for label, now in joined.items()}
        return pd.DataFrame(links, columns=["a_class", "b_class"], dtype="int64")

    cells = rows.groupBy("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return cells.applyInPandas(compare, "a_class long, b_class long")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after joining the classes that ``links`` connect."""
    links = stored(links.select(F.col("a_class").alias("a"), F.col("b_class").alias("b")).distinct(), "links")
    classes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = components(classes, links).select(F.col("node").alias("class"), F.col("class").alias("joined"))
    return stored(labels.join(joined, "class", "left").select("node", F.coalesce("joined", "class").alias("class")), "labels")


def text_classes(texts: DataFrame) -> DataFrame:
    """The class of each text that has near copies, as (node, class).

    ``texts`` has a ``text`` and its hash, ``node``. Texts are compared within groups that share
    a band of their signatures. Each member is first compared with one leader of its groups, which links
    most copies at little cost. Members still in different classes are then compared with each other,
    so that no pair that shares a band is lost.
    """
    bands = _map_text(texts, {"keys": pa.list_(pa.int64()), "marks": pa.binary()}, "keys array<bigint>, marks binary", signed)
    bands = stored(bands.groupBy("node").agg(F.first(F.struct("keys", "marks")).alias("of")).select("node", "of.*"), "bands")
    keys = bands.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    groups = stored(keys.join(shared, "key"), "band-groups")
    labels = stored(groups.select("node").distinct().withColumn("class", F.col("node")), "labels")
    distinct = texts.groupBy("node").agg(F.first("text").alias("text")).join(labels.select("node"), "node")
    sets = stored(_map_text(distinct, {"words": pa.list_(pa.int64())}, "words array<bigint>",
                            lambda text: (shingles(text, SHINGLE_WORDS).view(np.int64),)), "shingles")
    marks = bands.select("node", "marks")
    labels = _merged(labels, _similar(_leader_pairs(_open_groups(groups, labels)), sets))
    labels = _merged(labels, _family_links(_open_groups(groups, labels).where(F.col("size") > FEW), marks, sets))
    small = _open_groups(groups, labels).where(F.col("size") <= FEW)
    return _merged(labels, _similar(_agreeing_pairs(small, marks), sets))


def _with_node(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.withColumn("node", F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the same number for all near copies.

    Texts are near copies when their sets of five-word runs have a Jaccard similarity of 0.8
    or more; a class is all that such links connect. Equal texts always share a class, null
    and empty ones included; a text of fewer than five words is one run. Ids may be null or
    repeat. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = _with_node(rows, "text")
    return rows.select("doc_id", "node").join(text_classes(rows), "node", "left").select(
        "doc_id", F.coalesce("class", "node").alias("class_id"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each group of near copies, with all its columns.

    Of equal texts, the one with the smallest id stays, so that a rerun keeps the same documents.
    """
    rows = _with_node(docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text")
    classes = text_classes(rows.select("node", F.coalesce("text", F.lit("")).alias("text")))
    firsts = rows.groupBy("node").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"))
    return firsts.join(classes.where("class <> node"), "node", "left_anti").select("row.*")
