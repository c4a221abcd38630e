"""Which tokens of one tokenizer correspond to which of another.

Both tokenizers cut the same bytes. Where both have a token's end at the same byte, a group of
corresponding tokens is complete; tokens that share a byte are linked. All ends of a text are
compared at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .packing import load_encoding

#: Texts aligned at a time.
ROWS = 256
#: Pairs with at least this share of all links are looked up in memory: there are at most 2^18.
COMMON = 2.0**-18
SPACE = "▁"


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a sentence-piece model stands for."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(k) else name.replace(SPACE, " ").encode() for k, name in enumerate(names)]


class Aligner:
    """Aligns the ids of two tokenizers, given the bytes of each one's tokens."""

    def __init__(self, a_tokens: list[bytes], b_tokens: list[bytes]):
        self.sizes = [np.array(list(map(len, tokens))) for tokens in (a_tokens, b_tokens)]
        self.names = [f"{k}{mark}" for k in range(max(map(len, self.sizes))) for mark in ",|;"]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray]:
        """The groups and links of a text, from its ids by both tokenizers.

        Links are pairs of ids as 64-bit numbers: the first tokenizer's id, then the other's in the lower 32 bits.
        """
        if not len(a):
            return "", np.zeros(0, np.int64)
        a_end, b_end = (np.cumsum(sizes[ids]) for ids, sizes in zip((a, b), self.sizes, strict=True))
        ends = np.zeros(a_end[-1] + 1, np.int8)
        ends[a_end] = 1
        ends[b_end] += 2
        ends = ends[ends > 0]
        in_a, in_b, both = ends != 2, ends != 1, ends == 3
        a_done, b_done, groups = np.cumsum(in_a), np.cumsum(in_b), np.cumsum(both)
        # between two ends lies one token of each tokenizer, the first that has not ended before
        links = a[a_done - in_a].astype(np.int64) << 32 | b[b_done - in_b]
        # a group lists its tokens of the first tokenizer, then those of the other
        a_group, b_group = (groups - both)[in_a], (groups - both)[in_b]
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.append(0, b_done[both])[a_group]] = 3 * a.astype(np.int64) + both[in_a]
        listed[np.arange(len(b)) + a_done[both][b_group]] = 3 * b.astype(np.int64) + 2 * both[in_b]
        return "".join(map(self.names.__getitem__, listed.tolist()))[:-1], links


def align_tokens(docs: DataFrame, rank_file: str | None = None, piece_file: str | None = None,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (A) with those of a sentence-piece model (B).

    Both encode the text behind a space, without special tokens. The files are by default
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that the environment variable
    TOKENIZER_DIR names. Columns: the id (which may be null or repeat), ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` (the smallest groups of tokens that cover the same bytes, written as
    ``a1,a2|b1;a3|b2,b3``), ``n_links`` and ``links`` (pairs of tokens that share a byte, as structs
    of ``a``, ``b`` and ``times``). A text that is null, empty, or changed by one of the tokenizers has
    no tokens: zeros and an empty string.
    """
    folder, context = os.environ.get("TOKENIZER_DIR", ""), docs.sparkSession.sparkContext
    files = []
    for path in rank_file or os.path.join(folder, "byte_bpe_50k.tiktoken"), piece_file or os.path.join(folder, "piece_bpe_32k.model"):
        with open(path, "rb") as file:
            files.append(context.broadcast(file.read()))
    ranks, model = files

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        a_tokens, b_tokens = encoding.token_byte_values(), piece_bytes(pieces)
        a_tokens.sort(key=encoding.encode_single_token)
        aligner = Aligner(a_tokens, b_tokens)
        for batch in (whole.slice(start, ROWS) for whole in batches for start in range(0, whole.num_rows, ROWS)):
            rows, links = [], []
            for text in batch["text"].to_pylist():
                data, a, b = f" {text}".encode(), np.zeros(0, np.int32), pieces.encode(text)
                if text and b"".join(map(b_tokens.__getitem__, b)) == data:
                    a = encoding.encode_to_numpy(f" {text}", disallowed_special=())
                b = np.array(b if len(a) else [], np.int32)
                groups, pairs = aligner.align(a, b)
                codes, times = np.unique(pairs, return_counts=True)
                rows.append((len(a), len(b), groups.count("|"), groups, len(pairs)))
                links.append((codes, times))
            columns = [pa.array(column, kind) for column, kind in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()), strict=True)]
            codes, times = (np.concatenate(x) for x in zip(*links, strict=True))
            flat = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)),
                                               pa.array(times.astype(np.int64))], ["a", "b", "times"])
            ends = np.cumsum([0, *(len(x[0]) for x in links)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.ListArray.from_arrays(ends, flat)], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "links"]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(align, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "groups string, n_links long, links array<struct<a:int,b:int,times:bigint>>")


def count_links(aligned: DataFrame, common: float = COMMON) -> DataFrame:
    """Rate each document's links by how often the whole corpus links the same two ids.

    ``aligned`` has ``links`` as made by ``align_tokens``; its other columns pass through. Adds
    ``n_best`` (links whose pair is the most frequent of its B id, ties included) and ``count_sum``
    (the frequencies of all links, added up). Pairs with a share of ``common`` or more of all links
    are few, at most 1 / ``common``, and are sent to all tasks; the rare rest is joined by pair.
    """
    aligned = stored(aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("_row", F.inline("links"))
    pairs = links.groupBy("a", "b").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    pairs = stored(pairs.withColumn("best", (F.col("count") == most).cast("long")), "pairs")
    total = pairs.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= common * total
    known = links.join(F.broadcast(pairs.where(is_common)), ["a", "b"], "left")
    rare = known.where("count IS NULL").select("_row", "a", "b", "times").join(pairs.where(~is_common), ["a", "b"])
    sums = [F.sum(F.col("times") * F.col(x)).alias(name) for x, name in (("best", "n_best"), ("count", "count_sum"))]
    rated = known.where("count IS NOT NULL").groupBy("_row").agg(*sums).unionByName(rare.groupBy("_row").agg(*sums))
    rated = rated.groupBy("_row").agg(*(F.sum(x).alias(x) for x in ("n_best", "count_sum")))
    return aligned.drop("links").join(rated, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
