"""Each query against its reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from retainery import queries
from retainery.sql import statements

TABLES = ("gate_players", "player_uploads", "stage_rules", "action_rules", "artifact_manifest")
SPARK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string", "BOOLEAN": "boolean", "DATE": "date"}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    rel = duck.sql(statements()[name])
    want_cols = rel.columns
    want_types = [SPARK_TYPES.get(str(t), str(t)) for t in rel.types]
    want = rel.fetchall()
    df = getattr(queries, name)(spark, sf001)
    assert df.columns == want_cols
    assert [f.dataType.simpleString() for f in df.schema.fields] == want_types
    got = df.collect()
    assert len(got) == len(want)
    assert _rows(got) == _rows(want)
