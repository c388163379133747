"""Comparisons of sites against their reference SQL and exact counting."""

from math import comb, factorial, log

import pytest
from pyspark.sql import functions as F

from grouprisk.functions.numeric import log_choose, log_factorial
from grouprisk.plans import sites
from tests.frames import assert_matches_sql

CASES = [(sites.default_hotspots, sites.DEFAULT_HOTSPOTS_SQL),
         (sites.site_ledger_audit, sites.SITE_LEDGER_AUDIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql, list(sites.SITE_KEY), rel=1e-6, abs_=1e-6)


def test_log_factorials(spark):
    numbers = spark.createDataFrame([(n, k) for n in (0, 1, 2, 9, 150) for k in (0, 1, 2, 7) if k <= n],
                                    "n long, k long")
    for r in numbers.select("n", "k", log_factorial(F.col("n")).alias("f"),
                            log_choose(F.col("n"), F.col("k")).alias("c")).collect():
        assert abs(r.f - log(factorial(r.n))) < 1e-10 and abs(r.c - log(comb(r.n, r.k))) < 1e-10
