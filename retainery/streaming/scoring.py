"""Score players while their uploads arrive.

The stream keeps one upload per player, the latest that counts, as its state.  Whenever a later one
arrives, the player is scored again with a model that was trained before, and the new score is
written.  Scores carry the upload that they were made from, so the current score is the one with the
latest upload: neither the order nor the batches in which uploads arrive matter, and a batch that
is written twice after a failure does no harm.

The state grows with the number of players.  On a cluster with many, let Spark keep it on disk
(``spark.sql.streaming.stateStore.providerClass`` names the RocksDB store).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import UploadConfig
from ..operators.uploads import SNAPSHOT_COLUMNS, counted_uploads, snapshot_order
from ..sources.tables import UPLOAD_SCHEMA


def score_uploads(spark: SparkSession, source: str, sink: str, checkpoint: str, score: Callable[[DataFrame], DataFrame],
                  config: UploadConfig = UploadConfig(), files_per_batch: int | None = None) -> None:
    """Score the uploads that are now in ``source`` and add the scores to ``sink``.

    ``score`` adds its columns to players in the experiment export's columns.  A rerun with the same
    ``checkpoint`` goes on with the files that have arrived since.
    """
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counted = counted_uploads(reader.parquet(source), config.window_start, config.window_days, config.arms, config.excluded_ids)
    latest = counted.groupBy("userid").agg(F.max(snapshot_order()).alias("upload"))

    def write(batch: DataFrame, _: int) -> None:
        players = batch.select("userid", *[F.col(f"upload.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]], "upload")
        score(players).write.mode("append").parquet(sink)

    query = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).foreachBatch(write).start()
    query.awaitTermination()


def current_scores(scores: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each player's newest score, from all that were ever written."""
    newest = scores.groupBy("userid").agg(F.max_by(F.struct(*columns), "upload").alias("score"))
    return newest.select("userid", "score.*")
