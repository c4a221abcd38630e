"""Long passages that occur more than once, byte for byte, anywhere in a corpus.

Every window of ``WIDTH`` bytes has an anchor: the short string inside it with the smallest hash.
Equal windows have equal anchors in the same place, so only windows around an anchor that occurs
twice can repeat. Neighbouring windows are judged together, as a piece: if all bytes that a piece
covers (its hull) occur twice, so do all its windows; if the bytes that they have in common (its
core) occur once, none does. Only pieces in between, where copied passages begin or end, are split
further. The work is in proportion to the text, and no step gathers the copies of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .hashing import Stretches, mixed
from .skew import spread_join

#: Length in bytes of the shortest passage that counts, and of an anchor.
WIDTH, ANCHOR = 400, 48
#: Windows in a piece, after those with one anchor have been judged together.
PIECES = (16, 1)
#: Windows handled at a time; long texts are taken in overlapping parts.
PART = 1 << 19
PLACE = np.uint64((1 << 20) - 1)


def window_runs(data: bytes) -> Iterator[np.ndarray]:
    """Pieces of all neighbouring windows with one anchor, as columns (start, last, anchor, core, hull).

    ``start`` and ``last`` are the first and last window's start and ``anchor`` is the anchor's;
    ``core`` and ``hull`` are hashes, the core here being the anchor itself.
    """
    for offset in range(0, len(data) - WIDTH + 1, PART):
        part = Stretches(data[offset:offset + PART + WIDTH - 1])
        count = len(part.data) - WIDTH + 1
        hashes = part.every(ANCHOR)
        # the smallest hash and, in the lower bits, its first place
        least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
        span, inside = 1, WIDTH - ANCHOR + 1
        while 2 * span <= inside:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:count], least[inside - span:inside - span + count])
        at = (least & PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(start[1:], count) - 1
        yield np.stack([start + offset, last + offset, at[start] + offset, hashes[at[start]].view(np.int64),
                        part.hash(start, last + WIDTH).view(np.int64)])


def split(data: bytes, pieces: list[dict], size: int) -> np.ndarray:
    """Split pieces into such of ``size`` windows; columns (start, last, anchor, alone, core, hull).

    The cuts are counted from the anchor, so that they fall alike in all copies. A piece at the end
    of a run may be smaller, but its core is that of a full one.
    """
    start, last, anchor, alone = (np.array([p[x] for p in pieces], np.int64) for x in ("start", "last", "anchor", "alone"))
    first = (start - anchor) // size
    count = (last - anchor) // size - first + 1
    of = np.repeat(np.arange(len(pieces)), count)
    ahead = (first[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * size
    low, hashes = anchor[of] + ahead, Stretches(data)
    start, last = np.maximum(low, start[of]), np.minimum(low + size - 1, last[of])
    core = mixed(hashes.hash(low + size - 1, low + WIDTH) + ahead.view(np.uint64))
    hull = mixed(hashes.hash(start, last + WIDTH) + ahead.view(np.uint64))
    return np.stack([start, last, anchor[of], alone[of], core.view(np.int64), hull.view(np.int64)])


NAMES = ["node", "start", "last", "anchor", "alone", "core", "hull"]
SCHEMA = ", ".join(f"{name} long" for name in NAMES)


def _batch(found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, np.hstack([np.zeros((7, 0), np.int64), *found]))), NAMES)


def _first_pieces(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([np.insert(np.vstack([np.full(runs.shape[1], node), runs]), 4, 1, axis=0)
                          for node, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist(), strict=True)
                          for runs in window_runs(text.encode())])

    return texts.mapInArrow(find, SCHEMA)


def _smaller_pieces(texts: DataFrame, size: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for node, text, pieces in zip(*(batch[x].to_pylist() for x in ("node", "text", "pieces")), strict=True):
                made = split(text.encode(), pieces, size)
                found.append(np.vstack([np.full(made.shape[1], node), made]))
            yield _batch(found)

    return texts.mapInArrow(find, SCHEMA)


def _judge(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces of repeated windows, and one piece of each kind that has to be split.

    ``alone`` is 1 for pieces whose windows are still in question; others only help to judge them.
    """
    twice = stored(pieces.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "cores")
    pieces = stored(spread_join(pieces, twice.select("core"), ["core"], twice), "pieces")
    kinds = stored(pieces.groupBy("core", "hull").agg(
        F.count("*").alias("n"), *(F.first(x).alias(x) for x in NAMES[:5])), "kinds")
    kinds = kinds.withColumn("alone", F.when(F.col("n") == 1, F.col("alone")).otherwise(0))
    again = kinds.where("n > 1")
    whole = spread_join(pieces.where("alone = 1"), again.select("hull", "core"), ["hull", "core"], again)
    mixed_cores = kinds.groupBy("core").agg(F.count("*").alias("n"), F.max("alone").alias("alone"))
    mixed_cores = mixed_cores.where("n > 1 AND alone = 1")
    unclear = spread_join(kinds.drop("n"), mixed_cores.select("core"), ["core"], mixed_cores)
    return whole.select("node", "start", "last"), unclear.select("node", "start", "last", "anchor", "alone")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of window starts whose windows occur elsewhere too, as (node, start, last).

    ``texts`` has one row per document, with its ``text`` and the text's hash, ``node``.
    """
    found, unclear = _judge(stored(_first_pieces(texts), "pieces"))
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    for size in PIECES:
        pieces = unclear.groupBy("node").agg(F.collect_list(F.struct("start", "last", "anchor", "alone")).alias("pieces"))
        texts = stored(texts.join(pieces, "node"), "texts")
        more, unclear = _judge(stored(_smaller_pieces(texts, size), "pieces"))
        found, texts = found.unionByName(more), texts.drop("pieces")
    return found


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut from every text the passages of ``WIDTH`` bytes or more that occur elsewhere too.

    A byte goes if it lies in a string of ``WIDTH`` bytes that also starts at another place, in the
    same or another document; all copies go, the first one included. Texts count as UTF-8 bytes,
    null as empty. Columns: the id (which may be null or repeat), ``n_bytes``, ``removed`` (the
    maximal runs of removed bytes, as structs of ``start`` and ``end``) and ``kept`` (the remaining
    bytes; a cut may fall inside a character).
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))
    found = repeated_windows(texts.where(F.octet_length("text") >= WIDTH).select("node", "text"))
    found = found.distinct().groupBy("node").agg(F.collect_list(F.struct("start", "last")).alias("found"))
    copies = texts.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, windows in zip(batch["text"].to_pylist(), batch["found"].to_pylist(), strict=True):
                data = text.encode()
                change = np.zeros(len(data) + 1, np.int64)
                for window in windows or []:
                    change[window["start"]] += 1
                    change[window["last"] + WIDTH] -= 1
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()
                sizes.append(len(data))
                removed.append([{"start": start, "end": end} for start, end in edges])
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes())
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, spans),
                                              pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return spread_join(texts, found, ["node"], copies, "left").select("doc_id", "text", "found").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")
