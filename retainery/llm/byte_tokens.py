"""Byte-level BPE encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks, which are split into words side by side. A chunk may
start inside a word, so its first words can differ from those of the whole text; but once it has
a word start in common with the chunk before it, both go on alike. The text is parted at the
first such place in every overlap, and the pieces are encoded independently. Byte pairs are only
merged within a word, so the ids of the pieces, joined, are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored
from .batches import parts
from .packing import load_encoding

if TYPE_CHECKING:
    import tiktoken

#: Characters from one chunk's start to the next, and those that neighbours share.
CHUNK, OVERLAP = 16384, 1024
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _ranks(docs: DataFrame, rank_file: str | None) -> Broadcast:
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def _encoded(encoding: tiktoken.Encoding, texts: list[str]) -> pa.ListArray:
    ids = [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32))


def word_starts(text: str) -> list[int]:
    """Where words begin with a space or line feed, right after a character that is not white space.

    The words before such a place are the same whether or not the text goes on behind it.
    """
    starts = (word.start() for word in WORDS.finditer(text))
    return [at for at in starts if text[at] in " \n" and at and not text[at - 1].isspace()]


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Overlapping chunks of texts (row, text), as (row, chunk, text); the last takes what is left."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                count = max(1, len(text) // chunk)
                for k in range(count):
                    part = text[k * chunk:(k + 1) * chunk + overlap if k + 1 < count else None]
                    yield pa.RecordBatch.from_pylist([{"row": row, "chunk": k, "text": part}])

    return texts.select("row", "text").mapInArrow(cut, "row long, chunk long, text string")


def _seams(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Where each text is parted, as (row, seams): an offset into every chunk but the first.

    Texts with an overlap in which the word starts of both chunks never meet are left out.
    """
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = []
            for row, k, text in zip(*(batch[x].to_pylist() for x in ("row", "chunk", "text")), strict=True):
                places = word_starts(text)
                found.append({"row": row, "seam": k, "starts": [at for at in places if at < overlap]})
                found.append({"row": row, "seam": k + 1, "starts": [at - chunk for at in places if chunk <= at < chunk + overlap]})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"row": pa.int64(), "seam": pa.int64(), "starts": pa.list_(pa.int32())}))

    both = chunks.mapInArrow(starts, "row long, seam long, starts array<int>").groupBy("row", "seam").agg(
        F.collect_list("starts").alias("sides")).where("size(sides) = 2")  # a text's two ends have one side
    met = both.select("row", "seam", F.array_min(F.array_intersect(F.col("sides")[0], F.col("sides")[1])).alias("at"))
    seams = met.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("seam", "at"))).alias("seams"))
    return seams.select("row", F.col("seams.at").alias("seams")).where(~F.exists("seams", F.isnull))


def encode(docs: DataFrame, rank_file: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of every text's tokens, as (doc_id, token_ids); no string in a text is special.

    ``rank_file`` is the vocabulary of a byte-level BPE tokenizer; by default the one for many
    languages in the folder that the environment variable TOKENIZER_DIR names. Null and empty
    texts have no tokens. Ids may be null or repeat; every row of ``docs`` gives one row. Texts
    shorter than two chunks have no seam; neither has a long text in which the chunks' words do not
    meet in some overlap (a thousand letters without a space), which is encoded in one go.
    """
    ranks = _ranks(docs, rank_file)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    is_long = F.length("text") >= 2 * chunk
    long = stored(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    chunks = stored(_chunks(long, chunk, overlap).repartition("row", "chunk"), "chunks")
    seams = stored(_seams(chunks, chunk, overlap), "seams")

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in parts(batches):
            pieces = []
            for k, text, seams in zip(*(batch[x].to_pylist() for x in ("chunk", "text", "seams")), strict=True):
                pieces.append(text[seams[k - 1] if k else 0:chunk + seams[k] if k < len(seams) else None])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], _encoded(encoding, pieces)], ["row", "chunk", "ids"])

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in parts(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _encoded(encoding, batch["text"].to_pylist())], ["doc_id", "token_ids"])

    pieces = chunks.join(seams, "row").mapInArrow(encode_pieces, "row long, chunk long, ids array<int>")
    joined = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("pieces"))
    stitched = long.select("row", "doc_id").join(joined, "row").select("doc_id", F.flatten("pieces.ids").alias("token_ids"))
    whole = rows.where(~is_long).unionByName(long.join(seams, "row", "left_anti").select("doc_id", "text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(encode_whole, f"doc_id {id_type}, token_ids array<int>").unionByName(stitched)


def decode(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``data``, the bytes that ``token_ids`` stand for, one token after the other.

    Null ids give null. The bytes need not be valid UTF-8 if the ids were cut inside a character.
    An id that the vocabulary lacks fails the job.
    """
    ranks = _ranks(tokens, rank_file)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in parts(batches):
            data = [None if ids is None else encoding.decode_bytes(ids) for ids in batch["token_ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], [*batch.schema.names, "data"])

    tokens = tokens.drop("data")
    return tokens.mapInArrow(join, StructType([*tokens.schema]).add("data", "binary"))
