"""The raw-player gate as a stream: failed checks per arrival day.

Uploads arrive continuously and some arrive late (up to about 20 days after the
observation window).  The stream counts, per arrival day, the rows that fail each
cell-level check of the player contract.  A watermark on ``uploaded_at`` bounds
the state: a day's counts are emitted once uploads more than ``lateness`` past it
can no longer change them.  The repeated-id check needs every row of a player and
stays in the batch gate (``operators.checks.upload_validation``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import UPLOAD_SCHEMA

DAILY_COLUMNS = ("day", "n_rows", "null_userid", "null_cells", "negative_rounds", "bad_retention_1",
                 "bad_retention_7", "unknown_version")


def daily_check_counts(uploads: DataFrame, arms: Sequence[str] = ("gate_30", "gate_40"),
                       lateness: str = "21 days") -> DataFrame:
    """Per arrival day in UTC: rows and failures of each cell check (batch or stream)."""
    nulls = sum(F.col(c).isNull().cast("long") for c in ("userid", "version", "sum_gamerounds", "retention_1",
                                                          "retention_7"))
    flagged = uploads.withWatermark("uploaded_at", lateness).select(
        "uploaded_at", nulls.alias("_nulls"),
        F.col("userid").isNull().alias("_null_id"),
        (F.col("sum_gamerounds") < 0).alias("_neg"),
        (F.col("retention_1").isNotNull() & ~F.col("retention_1").isin(0, 1)).alias("_bad1"),
        (F.col("retention_7").isNotNull() & ~F.col("retention_7").isin(0, 1)).alias("_bad7"),
        (F.col("version").isNotNull() & ~F.col("version").isin(list(arms))).alias("_arm"))
    daily = flagged.groupBy(F.window("uploaded_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("_null_id").alias("null_userid"),
        F.sum("_nulls").alias("null_cells"), F.count_if("_neg").alias("negative_rounds"),
        F.count_if("_bad1").alias("bad_retention_1"), F.count_if("_bad7").alias("bad_retention_7"),
        F.count_if("_arm").alias("unknown_version"))
    return daily.select(F.date_from_unix_date((F.unix_seconds("w.start") / 86_400).cast("int")).alias("day"), *DAILY_COLUMNS[1:])


def run_daily_checks(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     file_pattern: str = "*.parquet", lateness: str = "21 days") -> DataFrame:
    """Process every upload file now in ``source_dir`` and append closed days to
    ``sink_dir``; returns the sink.  Rerunning continues from the checkpoint."""
    stream = (spark.readStream.schema(UPLOAD_SCHEMA).option("pathGlobFilter", file_pattern)
              .option("maxFilesPerTrigger", 100).parquet(source_dir))
    query = (daily_check_counts(stream, lateness=lateness).writeStream.outputMode("append").format("parquet")
             .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(sink_dir)
