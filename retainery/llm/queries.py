"""The operators of this package over the tables of one folder.

Each function takes the session and a folder of Parquet tables, applies one operator with its
production settings to the whole table, and returns its full result in a compact form: ids,
counts and checksums instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_tokens import decode, encode
from .filter_audit import audit_filters
from .licences import find_licences
from .line_quality import fit_line_model, score_quality
from .mixing import count_words, mix
from .near_duplicates import near_duplicates
from .nearest import nearest
from .packing import pack, token_pieces
from .personal_data import find_personal_data
from .repeats import remove_repeats
from .token_alignment import align_tokens, count_links
from .warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = token_pieces(_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(pieces)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts, a checksum of the four basic kinds, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = (F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in basic)
    return found.select("doc_id", *counts,
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mix, and its source's size and target."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_line_model(docs, _table(spark, folder, "labels"))
    return score_quality(docs, model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages that repeat in the corpus are cut out."""
    found = remove_repeats(_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, with the places of the plain names."""
    found = find_licences(_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.filter("licences", lambda x: x["name"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    starts = F.transform(names, lambda x: x["start"])
    score = F.coalesce(F.array_max(F.transform("licences", lambda x: x["score"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("licences")).alias("labels"), score.alias("score"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and list their records."""
    return read_archives(write_archives(_table(spark, folder, "pages"))).drop("payload", "url")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes from each source, at every place in every order."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in each document, and how usual its links are."""
    found = align_tokens(_table(spark, folder, "documents"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return count_links(found.withColumn("groups_sha256", groups).drop("groups"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of each document's token ids, and a checksum of their decoded bytes."""
    tokens = decode(encode(_table(spark, folder, "documents")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("data", 256).alias("decoded_sha256"))
