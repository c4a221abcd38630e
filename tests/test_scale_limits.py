"""Results that must not depend on how many events, durations or groups there are."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainery.operators import profile as PR
from retainery.operators import survival as SV
from retainery.operators.cox import _tie_sums
from retainery.session import scratch_path
from retainery.sources import files as IO


@pytest.mark.parametrize("ties", [1, 7, 4096, 4097, 20_000, 1_000_000])
@pytest.mark.parametrize("others", [0.0, 1e-3, 5.0, 1e9])
def test_tie_sums_equal_the_plain_sum(ties, others):
    events = 3.0 * ties
    f = np.arange(ties, dtype=np.longdouble) / ties
    phi = np.longdouble(others) + (1 - f) * np.longdouble(events)
    want = [np.log(phi).sum(), (1 / phi).sum(), (f / phi).sum(), (phi**-2).sum(), (f / phi**2).sum(), (f**2 / phi**2).sum()]
    assert _tie_sums(others + events, events, ties) == pytest.approx(np.array(want, float), rel=1e-9 if others else 1e-11)


def test_logrank_over_many_durations(spark):
    """12,000 distinct days; the statistic is worked out player by player."""
    days = 12_000
    rows = spark.range(2 * days).select(
        F.when(F.col("id") < days, "Loyal").otherwise("At-Risk").alias("lifecycle_stage"),
        (F.col("id") % days + 1).alias("duration"), (F.col("id") % 3 != 0).cast("long").alias("event"))
    got = SV.logrank_pairwise(rows, strata=("Loyal", "At-Risk", "Dormant")).collect()
    observed = expected = variance = 0.0
    for t in range(days):
        at_risk, d_a, d_b = days - t, int(t % 3 != 0), int((t + days) % 3 != 0)
        n, d = 2 * at_risk, d_a + d_b
        observed, expected = observed + d_a, expected + d / 2
        variance += d * (n - d) / (4 * (n - 1))
    assert [(r.stage_a, r.stage_b) for r in got] == [("Loyal", "At-Risk")]
    assert got[0].chi2 == pytest.approx((observed - expected) ** 2 / variance, abs=1e-9)


def test_box_statistics_and_density_of_many_groups(spark):
    groups = 10_500
    rows = spark.range(5 * groups).select((F.col("id") % groups).cast("string").alias("g"),
                                          F.floor(F.col("id") / groups).cast("double").alias("v"))
    rows = rows.withColumn("v", F.when(F.col("v") == 4, 100.0).otherwise(F.col("v")))
    boxes = PR.box_stats(rows, "v", "g")
    values = [0.0, 1.0, 2.0, 3.0, 100.0]
    assert boxes.count() == groups
    one = boxes.where("g = '17'").first()
    assert (one.q1, one.median, one.q3, one.whisker_low, one.whisker_high, one.n_outliers) == (1, 2, 3, 0, 3, 1)
    assert one["std"] == pytest.approx(statistics.stdev(values))
    density = PR.score_density(rows, "v", "g", grid=3)
    assert density.count() == 3 * groups
    h = 1.059 * 2 / 1.349 * 5**-0.2
    want = sum(np.exp(-0.5 * ((50 - v) / h) ** 2) for v in values) / (5 * h * np.sqrt(2 * np.pi))
    assert density.where("g = '17' AND grid_index = 1").first().density == pytest.approx(want)


@pytest.mark.parametrize("line", ["3,12,1", "3,12,1,0,gate_30,x,y", "3,,1,0,gate_30,x", "3,12,1,0, ,x", "3,12,maybe,0,gate_30,x"])
def test_csv_with_a_faulty_line_is_an_error(spark, line):
    """The lines are made up for this test."""
    path = scratch_path(spark, "csv-test")
    head = "userid,sum_gamerounds,retention_1,retention_7,version,note"
    spark.createDataFrame([(f"{head}\n1,5,true,0,gate_30,x\n{line}",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match="blank cell|unparsable|MALFORMED|Malformed"):
        IO.csv_scan(spark, path).collect()
