import os
import tempfile

import pytest

from retainery.session import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="retainery-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def expand_counts(spark, rows, outcome="retention_7"):
    """Players from (arm, successes, n) counts; every other outcome copies it."""
    from pyspark.sql import functions as F
    parts = []
    for arm, successes, n in rows:
        flag = (F.col("id") < successes).cast("long")
        parts.append(spark.range(n).select(F.lit(arm).alias("version"), flag.alias("retention_1"),
                                           flag.alias("retention_7")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
