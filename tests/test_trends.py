"""Repayment pace and season-to-season transitions against their reference SQL."""

import pytest

from grouprisk.plans import trends
from tests.frames import assert_matches_sql

CASES = [
    (trends.district_weekly_repayment, trends.DISTRICT_WEEKLY_REPAYMENT_SQL,
     ["season", "district", "week"]),
    (trends.client_season_transitions, trends.CLIENT_SEASON_TRANSITIONS_SQL,
     ["season", "defaulted"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_matches_sql(job(spark, sf_dir), duck, sql, key, rel=1e-6, abs_=1e-6)


def test_weekly_running_total_ends_at_district_total(spark, sf_dir):
    from pyspark.sql import functions as F

    df = trends.district_weekly_repayment(spark, sf_dir)
    last = df.groupBy("season", "district").agg(F.max_by("cum_paid", "week").alias("end"),
                                                F.sum("paid").alias("total"))
    for r in last.collect():
        assert r["end"] == pytest.approx(r["total"], rel=1e-9, abs=1e-6)
