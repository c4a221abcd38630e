"""Packing tokenized documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from longest to shortest, each into the open
sequence with the least room that still holds it. Pieces of equal length are
interchangeable, so the plan is made once from the number of pieces per length (at most
``capacity`` numbers, whatever the size of the corpus) and every piece then looks up its
own place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored
from .batches import parts

CAPACITY = 2048
#: Ids are kept as little-endian unsigned 32-bit numbers, four bytes each.
ID_BYTES = 4
#: How the byte-level vocabularies split a text into words before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer for a file of tokens (base64) and their ranks; ``END_OF_TEXT`` has the id after the last."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def token_pieces(docs: DataFrame, rank_file: str | None = None, capacity: int = CAPACITY, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity`` ids.

    ``rank_file`` is the vocabulary of a byte-level BPE tokenizer; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.

    A document is its text's ids followed by ``end_id``; the string ``END_OF_TEXT`` in a text is one token. Null text counts as empty, so every
    row gives at least one piece. In a document that is cut, only the first piece may be
    shorter than ``capacity``. Ids in the id column may be null or repeat. Columns: the id,
    ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``token_ids``.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in parts(batches):
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // ID_BYTES
                for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    start = max(0, stop - capacity)
                    rows.append((row, piece, start, stop - start, ids[start * ID_BYTES:stop * ID_BYTES]))
            row, *columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int32())),
                                              *map(pa.array, columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "token_ids"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, token_ids binary")


class OpenSequences:
    """Runs of equally full sequences, in a segment tree over the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take_tightest(self, need: int) -> tuple[int, int, int] | None:
        """The run with the least room of at least ``need``: its room, first sequence and size."""
        node = need + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child, or the root: nothing larger below its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, rank, sequence, each, offset).

    The pieces of ``length`` from ``rank`` on fill sequences from ``sequence`` on, ``each`` of
    them side by side, from ``offset``. The number of rows depends on ``capacity`` alone: a
    sequence holds few different lengths, and a length splits at most one run.
    """
    bins, plan, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = bins.take_tightest(length)
            if found is None:
                found = (capacity, opened, -(-left // (capacity // length)))
                opened += found[2]
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            if full:
                plan.append((length, rank, first, each, capacity - room))
                bins.put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < count and left:
                plan.append((length, rank, first + full, left, capacity - room))
                bins.put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            bins.put(room, first + full, count - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    Places in a sequence are gapless from 0. Other columns pass through (an
    earlier ``sequence_id`` or ``offset`` is replaced); rows may repeat. An
    empty table gives an empty result; a length outside the range fails the job.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = pd.Series(batch["length"].to_numpy(zero_copy_only=False))
            if not lengths.between(1, capacity).all():
                raise ValueError(f"piece lengths must be 1 to {capacity}")
            ranks = seen[lengths] + lengths.groupby(lengths).cumcount().to_numpy()
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(lengths), part, np.int32)),
                                              pa.array(ranks)], [*batch.schema.names, "_part", "_rank"])

    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema]).add("_part", "integer").add("_rank", "long")
    numbered = stored(pieces.mapInArrow(number, schema), "pieces")
    cells = numbered.groupBy("_part", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first_rank, sequence, each, offset = plan[np.searchsorted(starts, length << 48 | rank, "right") - 1].T
        ahead, beside = np.divmod(rank - first_rank, each)
        return pd.DataFrame({"sequence_id": sequence + ahead, "offset": offset + beside * length})

    placed = numbered.join(cells.select("_part", "length", before.alias("_before")), ["_part", "length"])
    return placed.withColumn("_place", place("length", F.col("_before") + F.col("_rank"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")
