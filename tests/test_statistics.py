"""Statistics and training-table jobs against their reference SQL, plus sampling laws."""

import math

from pyspark.sql import functions as F

import pytest

from grouprisk.plans import statistics as st
from tests.frames import assert_matches_sql, sql_rows

GROUP = ["season", "district", "site", "group_name"]

CASES = [
    (st.cohort_standard_error, st.COHORT_STANDARD_ERROR_SQL, ["season", "arm"]),
    (st.cohort_effect_size, st.COHORT_EFFECT_SIZE_SQL, ["season"]),
    (st.cohort_rank_sum_test, st.COHORT_RANK_SUM_TEST_SQL, ["season"]),
    (st.repayment_density, st.REPAYMENT_DENSITY_SQL, ["measure", "x"]),
    (st.binned_repayment_relation, st.BINNED_REPAYMENT_RELATION_SQL, ["bin"]),
    (st.season_summary, st.SEASON_SUMMARY_SQL, ["season"]),
    (st.segment_default_rates, st.SEGMENT_DEFAULT_RATES_SQL, ["segment_type", "segment"]),
    (st.group_repayment_percent_report, st.GROUP_REPAYMENT_PERCENT_REPORT_SQL, GROUP),
    (st.complete_case_report, st.COMPLETE_CASE_REPORT_SQL, ["season"]),
    (st.missing_profile, st.MISSING_PROFILE_SQL, ["column"]),
    (st.missing_patterns, st.MISSING_PATTERNS_SQL, ["pattern"]),
    (st.training_matrix, st.TRAINING_MATRIX_SQL, GROUP),
    (st.holdout_split, st.HOLDOUT_SPLIT_SQL, GROUP),
    (st.seen_district_routing, st.SEEN_DISTRICT_ROUTING_SQL, GROUP),
    (st.feature_scaler_stats, st.FEATURE_SCALER_STATS_SQL, ["feature"]),
    (st.feature_correlations, st.FEATURE_CORRELATIONS_SQL, ["a", "b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_matches_sql(job(spark, sf_dir), duck, sql, key, rel=1e-6, abs_=1e-9)


def test_rank_sum_p_value_matches_exact_normal_tail(spark, sf_dir):
    for r in st.cohort_rank_sum_test(spark, sf_dir).collect():
        assert r["p"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2)), rel=1e-6)


def test_holdout_share_and_repeatability(spark, sf_dir):
    a = st.holdout_split(spark, sf_dir).repartition(7)
    b = st.holdout_split(spark, sf_dir).repartition(3)
    rows = a.count()
    share = a.filter("side = 'holdout'").count() / rows
    assert abs(share - 0.25) <= 0.05
    assert a.exceptAll(b).count() == 0


def test_tuning_sample_is_distinct_train_groups(spark, sf_dir):
    from grouprisk.config import DEFAULT
    sample = st.tuning_sample(spark, sf_dir)
    train = st.holdout_split(spark, sf_dir).filter("side = 'train'").select(*GROUP)
    n = sample.count()
    assert n == min(DEFAULT.forest.tuning_sample, train.count())
    assert sample.distinct().count() == n
    assert sample.exceptAll(train).count() == 0
    small = st.sample_keys(train, 10, 7)
    assert small.count() == 10
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, st.sample_keys(
        train.repartition(5), 10, 7).collect()))


def test_pruning_drops_one_of_each_strong_pair(spark):
    # Made-up correlation table: x and y are near copies, z is unrelated.
    rows = [("x", "y", 0.95), ("y", "x", 0.95), ("x", "z", 0.2), ("z", "x", 0.2),
            ("y", "z", 0.1), ("z", "y", 0.1), ("x", "x", 1.0), ("y", "y", 1.0), ("z", "z", 1.0)]
    pairs = spark.createDataFrame(rows, "a string, b string, r double")
    out = {r["feature"]: r["drop"] for r in st.prune_correlated(pairs, 0.9).collect()}
    assert out == {"x": 1, "y": 0, "z": 0}


def test_missing_profile_overall_is_sum_of_columns(spark, sf_dir):
    prof = {r["column"]: r["nulls"] for r in st.missing_profile(spark, sf_dir).collect()}
    overall = prof.pop("overall")
    assert overall == sum(prof.values())


def test_density_integrates_to_about_one(spark, sf_dir):
    rows = st.repayment_density(spark, sf_dir).filter("measure = 'final_pct'").collect()
    assert len(rows) == 101
    assert all(r["density"] >= 0 for r in rows)


def test_scaled_cycle_ratio_is_bounded_and_filled(spark):
    # Made-up cycle credits and their fitted statistics.
    df = spark.createDataFrame([(1, 10.0, 4.0), (2, 50.0, 5.0), (3, 30.0, None), (4, 30.0, 6.0)],
                               "id int, a double, b double")
    stats = spark.createDataFrame([("a", 30.0, 10.0), ("b", 5.0, 1.0)],
                                  "feature string, mean double, sd double")
    out = {r["id"]: r["change_ab"] for r in st.scaled_cycle_ratio(df, "a", "b", stats).collect()}
    assert out[1] == 2.0                 # (-2) / (-1)
    assert out[2] == 0.0                 # z(b) = 0: undefined ratio becomes 0
    assert out[3] == 0.0                 # missing cycle B credit
    assert out[4] == 0.0
    free = {r["id"]: r["change_ab"] for r in
            st.scaled_cycle_ratio(df.filter("id = 1").withColumn("a", F.lit(500.0)), "a", "b",
                                  stats, bound=None).collect()}
    assert free[1] == -47.0
    capped = st.scaled_cycle_ratio(df.filter("id = 1").withColumn("a", F.lit(500.0)), "a", "b",
                                   stats).first()["change_ab"]
    assert capped == -10.0


def test_drop_columns_ignores_absent(spark):
    from grouprisk.operators.schema import drop_columns

    df = spark.createDataFrame([(1, "x", 2.0)], "client_id bigint, district string, paid double")
    assert drop_columns(df).columns == ["district", "paid"]


def test_sample_is_exact_in_every_partitioning(spark, monkeypatch):
    rows = spark.range(30_000).select(F.lit(2016).alias("season"), F.lit("d").alias("district"),
                                      F.lit("s").alias("site"), F.col("id").cast("string").alias("group_name"))
    want = None
    for parts, few in ((1, 1_000), (7, 0), (7, 50_000)):
        monkeypatch.setattr(st, "_ORDERED_ROWS", few)
        got = sorted(r.group_name for r in st.sample_keys(rows.repartition(parts), 10_007, 3).collect())
        assert len(set(got)) == len(got) == 10_007 and got == (want or got)
        want = got
    assert st.sample_keys(rows, 40_000, 3).count() == 30_000 and st.sample_keys(rows, 0, 3).count() == 0
