"""Saved features after a refresh equal those built anew."""

import datetime as dt

from pyspark.sql import functions as F

from grouprisk.plans import features, refresh
from grouprisk.plans.common import load, write_by_season
from tests.frames import assert_rows_match, to_pandas_rows

GROUP = ["season", "district", "site", "group_name"]


def test_refreshed_tables_equal_new_ones(spark, small_dir, scratch):
    since = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
    roster, ledger = load(spark, small_dir)
    refresh.save_features(spark, roster, ledger.filter(F.col("recorded_at") < F.lit(since)), scratch)
    changes = refresh.refresh_features(spark, small_dir, scratch, since)
    assert {r.change for r in changes.collect()} >= {"added", "changed"}
    for name, job, key in (("clients", features.client_features, [*GROUP, "client_id"]),
                           ("groups", features.group_features, GROUP)):
        assert_rows_match(to_pandas_rows(spark.read.parquet(f"{scratch}/{name}")),
                          to_pandas_rows(job(spark, small_dir)), key)


def test_a_season_without_rows_is_emptied(spark, scratch):
    table = spark.createDataFrame([(2015, 1), (2016, 2), (2017, 3)], "season int, x int")
    write_by_season(table, scratch)
    refresh._replace(table.filter("season = 2015").withColumn("x", F.lit(9)), [2015, 2016], scratch)
    assert {tuple(r) for r in spark.read.parquet(scratch).select("season", "x").collect()} == {(2015, 9), (2017, 3)}
