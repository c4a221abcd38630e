import pytest
from pyspark.sql import functions as F

from retainery.config import Condition, StageRule
from retainery.operators import features as FE

# (userid, rounds, r1, r7, bin, progression, engagement, stage)
TEN_PLAYERS = [
    (1, 0, 0, 0, 0, 0.0, 0.0, "Dormant"),
    (2, 0, 1, 1, 0, 0.0, 0.3, "Dormant"),
    (3, 3, 0, 0, 1, 1.386294, 0.036584, "At-Risk"),
    (4, 3, 1, 0, 1, 2.772589, 0.064597, "At-Risk"),
    (5, 3, 1, 0, 1, 2.772589, 0.064597, "At-Risk"),
    (6, 14, 0, 1, 2, 5.416100, 0.449444, "Variable"),
    (7, 28, 1, 1, 3, 10.101887, 0.584130, "Onboarding"),
    (8, 56, 1, 0, 3, 8.086103, 0.323397, "At-Risk"),
    (9, 126, 1, 0, 4, 9.688374, 0.555774, "Onboarding"),
    (10, 140, 1, 1, 4, 14.846280, 1.0, "Active"),
]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(u, "gate_30" if u % 2 == 0 else "gate_40", r, a, b) for u, r, a, b, *_ in TEN_PLAYERS]
    return spark.createDataFrame(rows, "userid bigint, version string, sum_gamerounds bigint, "
                                       "retention_1 bigint, retention_7 bigint")


def test_ten_player_features(ten):
    got = {r.userid: r for r in FE.feature_store(ten).collect()}
    for u, rounds, r1, r7, b, prog, eng, stage in TEN_PLAYERS:
        r = got[u]
        assert r.sessions_per_day == pytest.approx(rounds / 14)
        assert r.session_frequency_bin == b
        assert r.progression_proxy == pytest.approx(prog, abs=1e-6)
        assert r.engagement_score == pytest.approx(eng, abs=1e-6)
        assert r.lifecycle_stage == stage
    assert FE.feature_store(ten).columns[:5] == ["userid", "sum_gamerounds", "retention_1", "retention_7", "version"]


def test_quantile_bin_ties(spark):
    values = [0, 0, 0, 0, 0, 1, 2, 3, 4, 10]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    assert FE.quantile_edges(df, F.col("x"), 5) == pytest.approx([0, 1.4, 3.2, 10])
    bins = [r.b for r in FE.quantile_bin(df, "x", 5, "b").orderBy("id").collect()]
    assert bins == [0, 0, 0, 0, 0, 0, 1, 1, 2, 2]


def test_quantile_bin_constant_column_fails(spark):
    df = spark.createDataFrame([(i, 3.0) for i in range(5)], "id long, x double")
    with pytest.raises(ValueError):
        FE.quantile_bin(df, "x", 5)


def test_minmax_constant(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, x double")
    assert {r.x for r in FE.minmax_scale(df, ["x"], 0.0).collect()} == {0.0}
    assert {r.x for r in FE.minmax_scale(df, ["x"], 0.5).collect()} == {0.5}


def test_engagement_weights_must_sum_to_one():
    from retainery.config import FeatureConfig
    with pytest.raises(ValueError):
        FE.engagement_column(F.lit(0.0), F.lit(0), F.lit(0.0), FeatureConfig(session_weight=0.5))


def test_rule_table_and_errors(spark, ten):
    feats = FE.feature_store(ten)
    rules = (StageRule(1, "Low", (Condition("engagement_score", "<", 0.3),)),
             StageRule(2, "High", (Condition("engagement_score_upper", ">=", None, "cut"),)),
             StageRule(3, "Rest", (), True))
    stage, prio = FE.stage_columns(rules, {"cut": 0.5}, F.col("userid"))
    got = {r.userid: (r.s, r.p) for r in feats.select("userid", stage.alias("s"), prio.alias("p")).collect()}
    assert got[1] == ("Low", 1) and got[10] == ("High", 2) and got[2] == ("Rest", 3)
    with pytest.raises(ValueError):
        FE.validate_stage_rules((StageRule(1, "A"), StageRule(3, "B", (), True)))
    with pytest.raises(ValueError):
        FE.rule_mask(StageRule(1, "Empty"))
    no_default = (StageRule(1, "Low", (Condition("engagement_score", "<", 0.3),)),)
    s, _ = FE.stage_columns(no_default, key=F.col("userid"))
    with pytest.raises(Exception):
        feats.select(s).collect()


def test_null_operand_fails_condition(spark):
    df = spark.createDataFrame([(1, None), (2, 1.0)], "userid long, engagement_score double")
    kept = FE.rule_filter(df, StageRule(1, "X", (Condition("engagement_score", ">=", 0.0),)))
    assert [r.userid for r in kept.collect()] == [2]


def test_stage_rules_from_table(spark, sf0001):
    from retainery.sources.tables import read_table
    rules = FE.stage_rules_from_table(read_table(spark, sf0001, "stage_rules"))
    assert [r.priority for r in rules] == [1, 2, 3, 4, 5]
    assert rules[-1].is_default


def test_segment_filter(spark):
    df = spark.createDataFrame([(1, "Active", "gate_30"), (2, "Dormant", "gate_40")],
                               "userid long, lifecycle_stage string, version string")
    assert FE.segment_filter(df, stages=[]).count() == 2
    assert FE.segment_filter(df, stages=["Active"], risk_groups=["x"]).count() == 1
    assert FE.segment_filter(df, arm="gate_40").count() == 1


def test_partitioning_does_not_change_features(ten):
    a = sorted(FE.feature_store(ten).collect())
    b = sorted(FE.feature_store(ten.repartition(7)).collect())
    assert a == b


def test_number_sorted_matches_python_order(spark):
    from pyspark.sql import functions as F
    from retainery.operators.features import number_sorted
    # Made-up values over many partitions, with repeats in the sort key.
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 311).alias("k"), F.col("id").cast("string").alias("v"))
    got = number_sorted(df, [F.col("k").desc(), F.col("v").asc()]).collect()
    want = sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(r.position for r in got) == list(range(1, 5001))
    by_pos = {r.position: (r.k, r.v) for r in got}
    assert [by_pos[i + 1] for i in range(5000)] == want


def test_category_share_against_python(spark):
    from collections import Counter
    from retainery.operators.profile import category_share
    # Made-up rows with nulls and tied counts.
    rows = [("a", "x"), ("b", "x"), ("a", None), ("c", "y"), ("b", "y"), (None, "y"), ("a", "z"), ("d", "z")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = {(r.column_name, r.value): (r.n_players, r.share, r.rank) for r in category_share(df, ["p", "q"]).collect()}
    want = {}
    for i, col in enumerate(["p", "q"]):
        counts = Counter(r[i] for r in rows if r[i] is not None)
        total = sum(counts.values())
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        for rank, (v, n) in enumerate(order, start=1):
            want[(col, v)] = (n, n / total, rank)
    assert got == want


def test_box_stats_against_python(spark):
    import statistics
    from retainery.operators.profile import box_stats
    # Made-up values with an outlier, ties and a one-value group.
    data = {"a": [0.1, 0.2, 0.2, 0.3, 0.35, 0.4, 0.9], "b": [0.5, 0.5, 0.6], "c": [0.7]}
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    counted = df.groupBy("g", "v").count()
    for got_df in (box_stats(df, "v", "g"), box_stats(counted, "v", "g", weight="count")):
        got = {r.g: r for r in got_df.collect()}
        for g, vs in data.items():
            r = got[g]
            vs = sorted(vs)

            def q(p):
                pos = (len(vs) - 1) * p
                lo = int(pos)
                hi = min(lo + 1, len(vs) - 1)
                return vs[lo] + (vs[hi] - vs[lo]) * (pos - lo)
            q1, q3 = q(0.25), q(0.75)
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            assert r.n == len(vs)
            assert r.mean == pytest.approx(statistics.fmean(vs), rel=1e-12)
            if len(vs) > 1:
                assert r.std == pytest.approx(statistics.stdev(vs), rel=1e-9)
            else:
                assert r.std is None
            assert (r.q1, r.median, r.q3) == pytest.approx((q1, q(0.5), q3), rel=1e-12)
            assert r.whisker_low == min(v for v in vs if v >= low)
            assert r.whisker_high == max(v for v in vs if v <= high)
            assert r.n_outliers == sum(1 for v in vs if v < low or v > high)


def test_score_density_against_formula(spark):
    import math
    import statistics
    from retainery.operators.profile import score_density
    # Made-up scores: two groups with spread, one single-value group (no density).
    data = {"a": [10.0, 12.5, 12.5, 20.0, 31.0, 33.0], "b": [50.0, 55.0, 61.0, 61.0], "c": [40.0]}
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.grid_index): r for r in score_density(df, "v", "g", grid=11).collect()}
    allv = [v for vs in data.values() for v in vs]
    lo, hi = min(allv), max(allv)
    step = (hi - lo) / 10

    def q(vs, p):
        vs = sorted(vs)
        pos = (len(vs) - 1) * p
        i = int(pos)
        return vs[i] + (vs[min(i + 1, len(vs) - 1)] - vs[i]) * (pos - i)
    assert {g for g, _ in got} == {"a", "b"}
    for g in ("a", "b"):
        vs = data[g]
        std, iqr = statistics.stdev(vs), q(vs, 0.75) - q(vs, 0.25)
        h = 1.059 * (min(std, iqr / 1.349) if iqr > 0 else std) * len(vs) ** -0.2
        for k in range(11):
            x = lo + k * step
            want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) / math.sqrt(2 * math.pi) for v in vs) / (len(vs) * h)
            assert got[(g, k)].score == pytest.approx(x, rel=1e-12)
            assert got[(g, k)].density == pytest.approx(want, rel=1e-9, abs=1e-300)
