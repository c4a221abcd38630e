"""Counting rows by key in tasks of bounded size."""

from pyspark.sql import functions as F

from retainery.operators import checks as CK
from retainery.operators import profile as PR


def _rows(spark):
    """900 different keys, one that holds 100 rows, and two rows without a key."""
    key = F.when(F.col("id") < 900, F.col("id")).when(F.col("id") < 1000, 5000)
    return spark.range(1002).select(key.alias("userid"), F.lit("x").alias("version"))


def test_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(CK, "TASK_ROWS", 100)
    counts = CK.key_counts(_rows(spark), ["userid"])
    assert counts.rdd.getNumPartitions() == 11
    found = {r.userid: r.n_rows for r in counts.collect()}
    assert found == {**dict.fromkeys(range(900), 1), 5000: 100, None: 2}


def test_repeated_ids_and_equal_rows_of_larger_tables(spark, monkeypatch):
    small = [x.collect() for x in (CK.unique_key_check(_rows(spark)).orderBy("userid"), PR.data_quality(_rows(spark)))]
    monkeypatch.setattr(CK, "TASK_ROWS", 100)
    large = [x.collect() for x in (CK.unique_key_check(_rows(spark)).orderBy("userid"), PR.data_quality(_rows(spark)))]
    assert large == small
    assert [tuple(r) for r in large[0]] == [(None, 2, 1), (5000, 100, 99)]
    assert (large[1][0].duplicate_rows, large[1][0].null_cells) == (100, 2)
