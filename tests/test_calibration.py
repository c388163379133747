"""Calibrated scores, their worth against repayment alone, and dependence among features."""

import random

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from grouprisk.operators.stats import variance_inflation
from grouprisk.plans import calibration, statistics
from grouprisk.plans.evaluation import scored_set
from tests.frames import assert_matches_sql


def never_falling(scores: list[tuple[float, int]]) -> dict[float, float]:
    """The best fit by pooling neighbours until none falls."""
    pools = []
    for score in sorted({s for s, _ in scores}):
        own = [y for s, y in scores if s == score]
        pools.append([[score], sum(own), len(own)])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            members, total, n = pools.pop()
            pools[-1] = [pools[-1][0] + members, pools[-1][1] + total, pools[-1][2] + n]
    return {s: total / n for members, total, n in pools for s in members}


def test_calibrated_risk(spark, sf_dir, scratch):
    got = calibration.calibrated_risk(spark, sf_dir, f"{scratch}/curve")
    past = [(r.score, r.label) for r in scored_set(spark, sf_dir).filter("season < 2017 and label is not null").collect()]
    curve = never_falling(past)
    at = sorted(curve)
    rows = got.collect()
    assert len(rows) > 100 and {r.season for r in rows} == {2017}
    for r in rows:
        assert r.p_calibrated == pytest.approx(np.interp(r.p_default, at, [curve[s] for s in at]), abs=1e-9)
    saved = IsotonicRegressionModel.load(f"{scratch}/curve")
    seen = saved.transform(spark.createDataFrame([(s,) for s, _ in past], "score double"))
    assert seen.agg(F.avg("p_calibrated")).first()[0] == pytest.approx(sum(y for _, y in past) / len(past))
    assert calibration.fit_risk_curve(spark.createDataFrame([], "score double, label int")) is None


def test_score_against_repayment(spark, sf_dir, duck):
    assert_matches_sql(calibration.score_against_repayment(spark, sf_dir), duck,
                       calibration.SCORE_AGAINST_REPAYMENT_SQL, ["season"])


def explained(values: np.ndarray, i: int) -> float:
    y, x = values[:, i], np.column_stack([np.delete(values, i, 1), np.ones(len(values))])
    x = x / np.abs(x).max(axis=0)
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - left.var() / y.var()


def test_collinear_features(spark, sf_dir):
    got = {r.feature: r for r in statistics.collinear_features(spark, sf_dir).collect()}
    rows = statistics.training_matrix(spark, sf_dir).withColumns(
        {c: F.unix_date(c) for c in ("best_date", "worst_date")}).select(*got).toPandas().to_numpy(float)
    rows = rows[np.isfinite(rows).all(axis=1)]
    assert len(got) == 14 and "member_default_share" not in got
    for i, r in enumerate(got.values()):
        assert r.r2 == pytest.approx(explained(rows - rows.mean(axis=0), i), abs=2e-9)
        assert r.vif == pytest.approx(1 / (1 - r.r2), rel=1e-4)


def test_a_sum_of_two_features_is_found(spark):
    rng = random.Random(4)
    rows = [(a := rng.gauss(5, 1), b := rng.gauss(0, 100), a * 100 + b, rng.random(), 3.0) for _ in range(500)]
    got = {r.feature: r for r in variance_inflation(
        spark.createDataFrame(rows, "a double, b double, both double, alone double, same double"),
        ["a", "b", "both", "alone", "same"]).collect()}
    assert all(got[c].r2 == 1 and got[c].vif == float("inf") for c in ("a", "b", "both"))
    assert got["alone"].r2 < 0.05 and got["same"].r2 is None and got["same"].vif is None
