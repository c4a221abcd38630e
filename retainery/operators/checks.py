"""Validation predicates.

Each check returns rows of findings instead of stopping at the first failure;
the phase jobs raise on a failed row.  Checks that share a scan share one
aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import RAW_COLUMNS, STAGES
from .features import progression_proxy, sessions_per_day

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)
SCHEMA_MODES = ("subset", "exact_set", "exact_order")


def schema_contract(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                    modes: Sequence[str] = SCHEMA_MODES) -> DataFrame:
    """Missing, unexpected and misordered columns per mode (schema only, no scan)."""
    present = list(df.columns)
    required = list(columns)
    rows = []
    for mode in modes:
        if mode not in SCHEMA_MODES:
            raise ValueError(f"unknown schema mode {mode!r}")
        rows += [(mode, c, "missing") for c in required if c not in present]
        if mode in ("exact_set", "exact_order"):
            rows += [(mode, c, "unexpected") for c in present if c not in required]
        if mode == "exact_order":
            seen = [c for c in present if c in required]
            expected = [c for c in required if c in present]
            rows += [(mode, c, "misordered") for c, e in zip(seen, expected) if c != e]
    return df.sparkSession.createDataFrame(rows, "mode string, column_name string, kind string")


def normalize_types(df: DataFrame) -> DataFrame:
    """Integer id and rounds, boolean-or-integer flags as 64-bit integers, text arm.

    Coercion is decided by the column type; a type that cannot be coerced raises.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in RAW_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    out = []
    for c in ("userid", "sum_gamerounds"):
        if not isinstance(types[c], INTEGRAL):
            raise ValueError(f"{c} must be an integer column, not {types[c].simpleString()}")
        out.append(F.col(c).cast("long").alias(c))
    for c in ("retention_1", "retention_7"):
        if isinstance(types[c], T.BooleanType):
            out.append(F.when(F.col(c), F.lit(1)).when(~F.col(c), F.lit(0)).cast("long").alias(c))
        elif isinstance(types[c], INTEGRAL):
            out.append(F.col(c).cast("long").alias(c))
        else:
            raise ValueError(f"{c} must be boolean or integer, not {types[c].simpleString()}")
    if not isinstance(types["version"], T.StringType):
        raise ValueError("version must be a text column")
    out.append(F.col("version"))
    return df.select(*out)


def _is_null(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    x = F.col(c)
    return (x.isNull() | F.isnan(x)) if isinstance(dt, FLOATING) else x.isNull()


def null_check(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null cells per column (NaN counts as null); one aggregate."""
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(_is_null(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows)).withColumn("passed", F.col("n_null") == 0)


#: Rows that one task counts by key, and the tasks that share the rows of a frequent key.
TASK_ROWS, TURNS = 1 << 20, 64


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each combination of ``keys``, as ``keys`` and ``n_rows``.

    Made for keys that hardly repeat, of which a task holds nearly all that it reads. The rows are
    therefore dealt out to as many tasks as their number asks for, so that the memory of a task does not
    grow with the table. A frequent key is first counted in several tasks.
    """
    tasks = math.ceil(df.count() / TASK_ROWS)
    if tasks <= 1:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    dealt = df.select(*keys, F.pmod(F.monotonically_increasing_id(), F.lit(TURNS)).alias("_turn"))
    parts = dealt.repartition(tasks, *keys, "_turn").groupBy(*keys, "_turn").agg(F.count(F.lit(1)).alias("_part"))
    return parts.repartition(tasks, *keys).groupBy(*keys).agg(F.sum("_part").alias("n_rows"))


def unique_key_check(df: DataFrame, key: str = "userid") -> DataFrame:
    """Keys carried by more than one row, with the surplus rows."""
    g = key_counts(df, [key]).where(F.col("n_rows") > 1)
    return g.select(key, "n_rows", (F.col("n_rows") - 1).alias("n_extra"))


def derived_bounded_columns(df: DataFrame) -> DataFrame:
    """Add session rate and progression where the raw columns allow it."""
    cols = set(df.columns)
    if "sum_gamerounds" in cols and "sessions_per_day" not in cols:
        df = df.withColumn("sessions_per_day", sessions_per_day(F.col("sum_gamerounds")))
    if {"sum_gamerounds", "retention_1", "retention_7"} <= cols and "progression_proxy" not in cols:
        df = df.withColumn("progression_proxy", progression_proxy(
            F.col("sum_gamerounds"), F.col("retention_1"), F.col("retention_7")))
    return df


BOUNDS = (("sum_gamerounds", 0.0, None), ("sessions_per_day", 0.0, None),
          ("progression_proxy", 0.0, None), ("engagement_score", 0.0, 1.0))


def range_check(df: DataFrame) -> DataFrame:
    """Bounds of rounds, session rate, progression (>= 0) and engagement ([0, 1])."""
    df = derived_bounded_columns(df)
    present = [(c, lo, hi) for c, lo, hi in BOUNDS if c in df.columns]
    aggs = []
    for i, (c, lo, hi) in enumerate(present):
        x = F.col(c).cast("double")
        bad = x < lo if hi is None else ((x < lo) | (x > hi))
        aggs += [F.count_if(x.isNotNull() & bad).alias(f"b{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("n_bad"),
                              F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
                     for i, (c, _, _) in enumerate(present)])
    return wide.select(F.inline(rows)).withColumn("passed", F.col("n_bad") == 0)


def domain_rules(df: DataFrame, arms: Sequence[str] = ("gate_30", "gate_40")) -> list[tuple[str, Column]]:
    cols = set(df.columns)
    rules = []
    for c in ("retention_1", "retention_7"):
        if c in cols:
            rules.append((c, ~F.col(c).isin(0, 1)))
    if "version" in cols:
        rules.append(("version", ~F.col("version").isin(list(arms))))
    if "session_frequency_bin" in cols:
        rules.append(("session_frequency_bin", ~F.col("session_frequency_bin").between(0, 4)))
    if "lifecycle_stage" in cols:
        rules.append(("lifecycle_stage", ~F.col("lifecycle_stage").isin(list(STAGES))))
    return rules


def domain_check(df: DataFrame, arms: Sequence[str] = ("gate_30", "gate_40")) -> DataFrame:
    """Each offending non-null value per closed-domain column, with its row count."""
    rules = domain_rules(df, arms)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"),
                                 F.coalesce(bad, F.lit(False)).alias("bad")) for c, bad in rules])
    long = df.select(F.inline(entries)).where(F.col("bad") & F.col("bad_value").isNotNull())
    return long.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("n_rows"))


def row_gate(df: DataFrame, min_rows: int = 100) -> DataFrame:
    all_null = F.lit(True)
    for c in df.columns:
        all_null = all_null & _is_null(df, c)
    s = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(all_null).alias("n_all_null"))
    return s.select("n_rows", "n_all_null", F.lit(min_rows).cast("long").alias("min_rows"),
                    ((F.col("n_rows") > 0) & (F.col("n_all_null") == 0) & (F.col("n_rows") >= min_rows))
                    .alias("passed"))


def upload_validation(df: DataFrame, arms: Sequence[str] = ("gate_30", "gate_40")) -> DataFrame:
    """All eight checks of the raw player contract, reported together.

    One global aggregate covers the cell checks (one partial row per task is
    shuffled); the repeated-id check is a second group-by that
    reads only the id column.  Folding the cell checks into the per-id grouping
    would save re-reading one column but shuffle several counts per row, since
    players have only a few uploads each and partial aggregation combines little.
    """
    cols = set(df.columns)
    missing = [c for c in RAW_COLUMNS if c not in cols]
    spark = df.sparkSession
    lit0 = F.lit(0).cast("long")

    def have(c):
        return c in cols

    null_cells = lit0
    for c in RAW_COLUMNS:
        if have(c):
            null_cells = null_cells + _is_null(df, c).cast("long")
    aggs = [
        F.count_if(F.col("userid").isNull()).alias("null_userid") if have("userid") else lit0.alias("null_userid"),
        F.sum(null_cells).alias("null_cells"),
        F.count_if(F.col("sum_gamerounds") < 0).alias("negative_rounds") if have("sum_gamerounds")
        else lit0.alias("negative_rounds"),
        *[(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)) if have(c) else lit0).alias(f"bad_{c}")
          for c in ("retention_1", "retention_7")],
        (F.count_if(F.col("version").isNotNull() & ~F.col("version").isin(list(arms))) if have("version")
         else lit0).alias("unknown_version"),
    ]
    cells = df.agg(*aggs)
    names = ["null_userid", "null_cells", "negative_rounds", "bad_retention_1", "bad_retention_7",
             "unknown_version"]
    rows = F.array(F.struct(F.lit("missing_columns").alias("check"), F.lit(len(missing)).cast("long").alias("n_bad")),
                   *[F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), lit0).cast("long").alias("n_bad"))
                     for n in names])
    out = cells.select(F.inline(rows))
    if have("userid"):
        dups = unique_key_check(df.where(F.col("userid").isNotNull()).select("userid")).agg(
            F.coalesce(F.sum("n_extra"), lit0).cast("long").alias("n_bad")).select(
            F.lit("duplicate_userid").alias("check"), "n_bad")
    else:
        dups = spark.createDataFrame([("duplicate_userid", 0)], "check string, n_bad bigint")
    return out.unionByName(dups).withColumn("passed", F.col("n_bad") == 0)


def require_valid(checks: DataFrame, label: str) -> None:
    failed = [(r["check"], r["n_bad"]) for r in checks.collect() if not r["passed"]]
    if failed:
        raise ValueError(f"{label} failed: " + ", ".join(f"{c} ({n})" for c, n in failed))
