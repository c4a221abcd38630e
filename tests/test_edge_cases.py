"""Results at the edges: sparse tables, ties, moved nulls, odd files and other time zones."""

import pytest
from pyspark.sql import functions as F

from retainery import queries as Q
from retainery.operators import checks as CK
from retainery.operators import experiment as EX
from retainery.operators import profile as PR
from retainery.sources import files as IO

from .conftest import expand_counts


def test_fisher_on_a_sparse_table(spark):
    players = expand_counts(spark, [("gate_30", 10, 30), ("gate_40", 990, 1_000_000)])
    row = EX.fisher_exact(players).where("outcome = 'retention_7'").first()
    assert row.p_value == pytest.approx(2.8e-23, rel=0.02)


def test_hazard_check_uses_the_fitted_tie_weights(spark, sf001):
    found = sorted(round(r.test_statistic, 2) for r in Q.ph_test(spark, sf001).collect())
    assert found == pytest.approx([2.23, 22.40, 147.79], abs=0.02)


def test_fingerprint_sees_a_value_that_moves_to_a_null(spark):
    one, other = (spark.createDataFrame([row], "a long, b long") for row in ((None, 1), (1, None)))
    assert IO.table_fingerprint(one).first() != IO.table_fingerprint(other).first()


@pytest.mark.parametrize(("x", "y", "same"), [(1e-7, 4e-6, False), (123456.789, 123456.799, True), (1.0, 1.1, False), (None, 0.0, False)])
def test_tables_are_compared_with_a_relative_tolerance(spark, x, y, same):
    one, other = (spark.createDataFrame([(1, v), (2, None)], "k long, v double") for v in (x, y))
    assert IO._approx_equal(one, other, 1e-5) is same


def test_constant_columns_have_no_correlation(spark):
    table = spark.range(1000).select(F.lit(0.1).alias("a"), F.col("id").alias("b"), F.lit(3).alias("n"))
    for weight in (None, "n"):
        found = {(r.column_a, r.column_b): r["corr"] for r in PR.correlation_matrix(table, ["a", "b"], weight).collect()}
        assert found == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_checks_see_the_columns_of_the_file(spark, sf0001, tmp_path):
    uploads = spark.read.parquet(f"{sf0001}/player_uploads.parquet")
    changed = uploads.drop("version").withColumn("extra", F.lit(1))
    changed.write.parquet(f"{tmp_path}/a/player_uploads.parquet")
    kinds = {(r.column_name, r.kind) for r in Q.schema_contract(spark, f"{tmp_path}/a").where("mode = 'exact_set'").collect()}
    assert {("version", "missing"), ("extra", "unexpected")} <= kinds
    assert Q.upload_validation(spark, f"{tmp_path}/a").where("check = 'missing_columns'").first().n_bad == 1
    flags = uploads.where("retention_1 IN (0, 1)").withColumn("retention_1", F.col("retention_1") == 1)
    flags.write.parquet(f"{tmp_path}/b/player_uploads.parquet")
    assert {r[0] for r in Q.normalize_types(spark, f"{tmp_path}/b").select("retention_1").distinct().collect()} == {0, 1}
    assert CK.normalize_types(flags).schema["retention_1"].dataType.simpleString() == "bigint"


def test_uploads_do_not_depend_on_the_time_zone(spark, sf0001):
    found = []
    for zone in ("America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append((Q.upload_snapshots(spark, sf0001).count(),
                      sorted(Q.upload_checks_daily(spark, sf0001).selectExpr("string(day)", "n_rows").collect())))
    assert found[0] == found[1]


def test_segment_summary_follows_the_rules(spark, sf0001):
    order = [r.rule_priority for r in Q.segment_summary(spark, sf0001).collect()]
    assert order == sorted(order)


def test_upload_features_follow_from_the_snapshots(spark, sf0001):
    features = Q.upload_feature_store(spark, sf0001)
    snapshots = Q.upload_snapshots(spark, sf0001)
    assert features.columns == [*Q.feature_store(spark, sf0001).columns]
    assert features.select(*snapshots.columns).exceptAll(snapshots).isEmpty()
    assert features.count() == snapshots.count()
