"""Risk-list evaluation jobs against reference SQL, and the curve operators on golden scores."""

import math

import pytest

from grouprisk.operators import curves
from grouprisk.plans import evaluation as ev
from tests.frames import assert_matches_sql

CASES = [
    (ev.roc_curve, ev.ROC_CURVE_SQL, ["cutoff"]),
    (ev.partial_roc, ev.PARTIAL_ROC_SQL, ["cutoff"]),
    (ev.auc_gate, ev.AUC_GATE_SQL, []),
    (ev.partial_auc, ev.PARTIAL_AUC_SQL, []),
    (ev.precision_recall_curve, ev.PRECISION_RECALL_CURVE_SQL, ["cutoff"]),
    (ev.accuracy_cutoff, ev.ACCURACY_CUTOFF_SQL, ["cutoff"]),
    (ev.corner_cutoff, ev.CORNER_CUTOFF_SQL, []),
    (ev.cost_cutoff, ev.COST_CUTOFF_SQL, []),
    (ev.policy_cutoffs, ev.POLICY_CUTOFFS_SQL, ["season"]),
    (ev.cutoff_sweep, ev.CUTOFF_SWEEP_SQL, ["cutoff"]),
    (ev.confusion_metrics, ev.CONFUSION_METRICS_SQL, []),
    (ev.observed_vs_predicted, ev.OBSERVED_VS_PREDICTED_SQL, ["season", "measure"]),
    (ev.backtest_risk_lists, ev.BACKTEST_RISK_LISTS_SQL, ["season"]),
    (ev.flag_rate_by_route, ev.FLAG_RATE_BY_ROUTE_SQL, ["season", "route"]),
    (ev.site_followup_ranking, ev.SITE_FOLLOWUP_RANKING_SQL,
     ["season", "district", "site", "group_name"]),
    (ev.repaid_override, ev.REPAID_OVERRIDE_SQL, ["run_date", "district", "site", "group_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_matches_sql(job(spark, sf_dir), duck, sql, key)


GOLDEN = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 0), (0.4, 0), (0.3, 1), (0.2, 0),
          (0.1, 0), (0.05, 0)]


@pytest.fixture(scope="module")
def golden_points(spark):
    df = spark.createDataFrame(GOLDEN, "score double, label int")
    return curves.roc_points(df, n_buckets=3).cache()


def test_golden_curve(golden_points):
    rows = {r.cutoff: r for r in curves.roc_curve(golden_points).collect()}
    assert len(rows) == 10
    assert rows[math.inf].tp == 0 and rows[math.inf].fn == 4
    assert (rows[0.6].tp, rows[0.6].fp) == (3, 2)
    assert (rows[0.05].tp, rows[0.05].fp) == (4, 6)


def test_golden_areas(golden_points):
    assert curves.auc(golden_points).first().auc == pytest.approx(0.8125)
    assert curves.partial_auc(golden_points, 0.5).first().pauc == pytest.approx(0.625)


def test_golden_cutoffs(golden_points):
    c = curves.corner_cutoff(golden_points).first()
    assert c.cutoff == 0.6
    best = [r for r in curves.accuracy_curve(golden_points).collect() if r.best]
    assert len(best) == 1 and best[0].cutoff == 0.8 and best[0].accuracy == pytest.approx(0.8)
    assert curves.cost_cutoff(golden_points, 1, 3).first().cutoff == 0.3
    assert curves.cost_cutoff(golden_points, 1, 1.5).first().cutoff == 0.8
    assert curves.cost_cutoff(golden_points, 1, 1).first().cutoff == 0.8
    assert curves.cost_cutoff(golden_points, 3, 1).first().cutoff == 0.8


def test_curve_does_not_depend_on_buckets(spark, golden_points):
    df = spark.createDataFrame(GOLDEN, "score double, label int").repartition(4)
    other = curves.roc_points(df, n_buckets=64)
    a = sorted(tuple(r) for r in curves.roc_curve(golden_points).collect())
    b = sorted(tuple(r) for r in curves.roc_curve(other).collect())
    assert a == b


def test_single_class_has_no_area(spark):
    df = spark.createDataFrame([(0.3, 0), (0.2, 0)], "score double, label int")
    assert curves.auc(curves.roc_points(df)).first().auc is None
