"""From raw documents to packed training sequences, stage by stage.

Quality rules, near-duplicate removal, redaction of personal data, mixing of sources and packing
follow each other; each stage works on all that the one before has kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainery.llm.line_quality import fit_line_model, score_quality
from retainery.llm.mixing import count_words, mix
from retainery.llm.near_duplicates import one_per_group
from retainery.llm.packing import pack, token_pieces
from retainery.llm.personal_data import redact
from retainery.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules or the line labeller reject."""
    model = fit_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its target weight."""
    mixed = mix(docs.withColumn("size", count_words(F.col("text"))))
    return mixed.withColumn("_use", F.explode(F.array_repeat("doc_id", F.col("uses")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place the pieces in sequences of equal length."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each result written before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
