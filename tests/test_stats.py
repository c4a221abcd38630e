import math

from retainery.functions import stats


def test_erfc_matches_math(spark):
    xs = [i * 0.037 for i in range(0, 800)]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", stats.erfc("x").alias("e"))
    for r in df.collect():
        expect = math.erfc(r.x)
        if expect > 1e-300:
            assert abs(r.e - expect) <= 1e-12 * expect + 1e-300


def test_log_factorial(spark):
    df = spark.range(0, 2000, 7).select("id", stats.log_factorial("id").alias("lf"))
    for r in df.collect():
        assert abs(r.lf - math.lgamma(r.id + 1)) <= 1e-12 * max(1.0, math.lgamma(r.id + 1))


def test_chi2_and_normal_tails(spark):
    row = spark.range(1).select(stats.chi2_sf_1df("10.013167D").alias("p"),
                                stats.normal_two_sided_p("1.959963984540054D").alias("q"),
                                stats.chi2_sf_1df("CAST(NULL AS DOUBLE)").alias("n")).first()
    assert abs(row.p - 0.001554) < 5e-7
    assert abs(row.q - 0.05) < 1e-12
    assert row.n is None
