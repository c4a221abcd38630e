"""Reading the input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAYER_SCHEMA = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("sum_gamerounds", T.LongType()),
    T.StructField("retention_1", T.LongType()),
    T.StructField("retention_7", T.LongType()),
])

UPLOAD_SCHEMA = T.StructType(PLAYER_SCHEMA.fields + [T.StructField("uploaded_at", T.TimestampType())])

CONDITION_TYPE = T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("value_from", T.StringType()),
])

STAGE_RULE_SCHEMA = T.StructType([
    T.StructField("priority", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("conditions", T.ArrayType(CONDITION_TYPE)),
    T.StructField("is_default", T.BooleanType()),
])

ACTION_RULE_SCHEMA = T.StructType([
    T.StructField("priority", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lifecycle_stages", T.ArrayType(T.StringType())),
    T.StructField("risk_groups", T.ArrayType(T.StringType())),
    T.StructField("color_code", T.StringType()),
    T.StructField("intervention", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("phase", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("n_columns", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    "gate_players": PLAYER_SCHEMA,
    "player_uploads": UPLOAD_SCHEMA,
    "stage_rules": STAGE_RULE_SCHEMA,
    "action_rules": ACTION_RULE_SCHEMA,
    "artifact_manifest": MANIFEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``name`` from ``folder`` with its declared schema, columns in file order."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Load an earlier phase's Parquet output; a missing path is fatal."""
    return spark.read.parquet(path)
