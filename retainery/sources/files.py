"""CSV, JSON and Parquet scans and sinks, and content fingerprints.

Outputs always go to a folder the caller names; the library never deletes a
path.  Byte sizes and SHA-256 digests of written files are computed by Spark's
``binaryFile`` source, so they work on any file system Spark can read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.features import number_sorted

# Raw player contract: column name and target type.
PLAYER_CONTRACT = (("userid", "bigint"), ("sum_gamerounds", "bigint"), ("retention_1", "bigint"),
                   ("retention_7", "bigint"), ("version", "string"))


# ---------------------------------------------------------------- CSV

def _parse(c: str, kind: str) -> Column:
    raw = F.col(c)
    text = F.trim(raw)
    blank = F.raise_error(F.lit(f"blank cell in column {c}"))
    if kind == "string":
        return F.when(F.coalesce(text, F.lit("")) == "", blank.cast(kind)).otherwise(raw)
    if c.startswith("retention_"):
        lowered = F.lower(text)
        parsed = (F.when(lowered == "true", F.lit(1)).when(lowered == "false", F.lit(0))
                  .otherwise(text.try_cast("bigint"))).cast("bigint")
    else:
        parsed = text.try_cast(kind)
    bad = F.raise_error(F.concat(F.lit(f"unparsable {c}: "), raw))
    return F.when(F.coalesce(text, F.lit("")) == "", blank.cast(kind)).when(parsed.isNull(), bad.cast(kind)).otherwise(parsed)


def csv_scan(spark: SparkSession, path: str, contract: Sequence[tuple[str, str]] = PLAYER_CONTRACT) -> DataFrame:
    """Read a headered CSV, binding columns by header name, casting to the
    contract types.  Flags written as true/false become 1/0.  A missing file, a
    missing column, a line with too few or too many fields and a blank or unparsable
    cell raise; extra columns are dropped."""
    # Without pruning, the parser sees every field of a line and can count them.
    df = spark.read.option("header", "true").option("mode", "FAILFAST").option("columnPruning", "false").csv(path)
    missing = [c for c, _ in contract if c not in df.columns]
    if missing:
        raise ValueError(f"CSV lacks required columns: {', '.join(missing)}")
    return df.select(*[_parse(c, kind).alias(c) for c, kind in contract])


def csv_export(df: DataFrame, path: str, single_file: bool = False, order: Sequence[Column] | None = None) -> str:
    """Write a headered CSV.  ``single_file`` writes one file (for small tables,
    optionally in ``order``); otherwise every task writes its own part."""
    out = df
    if single_file:
        out = out.coalesce(1)
        if order:
            out = out.sortWithinPartitions(*order)
    out.write.mode("errorifexists").option("header", "true").csv(path)
    return path


def read_csv_in_file_order(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a single-file CSV back with ``file_row`` numbering rows in file order."""
    df = spark.read.option("header", "true").schema(schema).csv(path)
    return df.withColumn("file_row", F.monotonically_increasing_id() + 1)


# ---------------------------------------------------------------- fingerprints and file digests

def table_fingerprint(df: DataFrame) -> DataFrame:
    """A content hash independent of row order and partitioning.

    Sums of two 64-bit row hashes (as exact decimals), with the row count, are
    combined by SHA-256.  It detects accidental change, not tampering.  Spark's
    hashes skip nulls, so each column's null flag is hashed as well.
    """
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    s = df.agg(F.count(F.lit(1)).alias("rows"),
               F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h1"),
               F.coalesce(F.sum(F.hash(*cols).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("h2"))
    schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    digest = F.sha2(F.concat_ws("|", F.lit(schema_text), F.col("rows").cast("string"),
                                F.col("h1").cast("string"), F.col("h2").cast("string")), 256)
    return s.select("rows", digest.alias("content_hash"))


def file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per data file under ``path``: relative name, size and SHA-256 of its bytes."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path))
    return files.select(F.col("path").alias("file"), F.col("length").alias("bytes"),
                        F.sha2(F.col("content"), 256).alias("sha256"))


def path_digest(spark: SparkSession, path: str) -> tuple[int, str]:
    """Total bytes and one SHA-256 for a file or a folder of data files.

    A single file's digest is the SHA-256 of its bytes; a folder's is the SHA-256
    of its files' digests in name order.  A path without data files raises.
    """
    d = file_digests(spark, path)
    rows = d.select(F.regexp_extract("file", r"([^/]+)$", 1).alias("name"), "bytes", "sha256").collect()
    if not rows:
        raise FileNotFoundError(f"no data files under {path}")
    rows = sorted(rows, key=lambda r: r["name"])
    total = sum(r["bytes"] for r in rows)
    if len(rows) == 1:
        return total, rows[0]["sha256"]
    h = hashlib.sha256()
    for r in rows:
        h.update(f"{r['name']}:{r['sha256']}\n".encode())
    return total, h.hexdigest()


def data_bytes(spark: SparkSession, path: str) -> int:
    return int(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
               .agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def parquet_sink_verified(df: DataFrame, path: str, rel_tol: float = 1e-5) -> DataFrame:
    """Write Parquet, read it back and confirm names, order, types and the row
    multiset (via order-independent fingerprints, so no shuffle of the rows)."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    same_schema = [(f.name, f.dataType) for f in back.schema.fields] == [(f.name, f.dataType) for f in df.schema.fields]
    original = table_fingerprint(df).first()
    reloaded = table_fingerprint(back).first()
    verified = same_schema and original["rows"] == reloaded["rows"] and \
        original["content_hash"] == reloaded["content_hash"]
    if same_schema and not verified:
        verified = _approx_equal(df, back, rel_tol)
    size = data_bytes(spark, path)
    return spark.createDataFrame([(original["rows"], len(df.columns), size, original["content_hash"], bool(verified))],
                                 "rows bigint, n_columns bigint, bytes bigint, content_hash string, verified boolean")


def _approx_equal(a: DataFrame, b: DataFrame, rel_tol: float) -> bool:
    """Rows equal one by one once both tables are sorted, doubles within a relative tolerance."""
    floating = {f.name for f in a.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    order = [F.col(c) for c in sorted(a.columns, key=lambda c: (c in floating, a.columns.index(c)))]
    left, right = (number_sorted(x, order, "_at").select("_at", F.struct(*a.columns).alias(side))
                   for x, side in ((a, "l"), (b, "r")))
    same = F.col("l").isNotNull() & F.col("r").isNotNull()
    for c in a.columns:
        x, y = F.col("l")[c], F.col("r")[c]
        close = x.eqNullSafe(y)
        if c in floating:
            close = close | F.coalesce(F.abs(x - y) <= rel_tol * F.greatest(F.abs(x), F.abs(y)), F.lit(False))
        same = same & close
    return left.join(right, "_at", "full").where(~same).isEmpty()


def json_report_sink(effects: DataFrame, path: str, levels: Sequence[str] = ("dimension", "segment", "outcome"),
                     fields: Sequence[str] = ("lift", "p_value")) -> str:
    """Write one nested JSON document: level 1 -> level 2 -> ... -> fields.

    Each level is a grouped ``map_from_entries(collect_list(...))``; only the
    report (one entry per segment and outcome) is gathered, never player rows.
    """
    levels = list(levels)
    inner = effects.select(*levels, F.struct(*[F.col(f) for f in fields]).alias("_v"))
    for depth in range(len(levels) - 1, 0, -1):
        keys = levels[:depth]
        inner = inner.groupBy(*keys).agg(
            F.map_from_entries(F.collect_list(F.struct(F.col(levels[depth]).cast("string"), F.col("_v")))).alias("_v"))
    doc = inner.agg(F.map_from_entries(F.collect_list(F.struct(F.col(levels[0]).cast("string"), F.col("_v"))))
                    .alias("report"))
    doc.coalesce(1).write.mode("errorifexists").json(path)
    return path


def json_report_scan(spark: SparkSession, path: str, levels: Sequence[str], value_schema: T.StructType) -> DataFrame:
    """Load a nested report written by ``json_report_sink`` and flatten it to one
    row per leaf, with one column per level and one per field."""
    t: T.DataType = value_schema
    for _ in levels:
        t = T.MapType(T.StringType(), t)
    doc = spark.read.schema(T.StructType([T.StructField("report", t)])).json(path)
    cur = doc.select(F.col("report").alias("_m"))
    keys: list[str] = []
    for name in levels:
        cur = cur.select(*keys, F.explode("_m").alias(name, "_m"))
        keys.append(name)
    return cur.select(*keys, *[F.col(f"_m.{f.name}").alias(f.name) for f in value_schema.fields])


def write_report(df: DataFrame, path: str) -> str:
    """Write a report-sized table as one JSON-lines file."""
    df.coalesce(1).write.mode("errorifexists").json(path)
    return path

