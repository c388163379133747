"""Default risk of single clients: accuracy on a season the model never saw, order within groups,
point-in-time inputs, saved models."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from grouprisk.operators import curves
from grouprisk.operators.running import null_safe_join
from grouprisk.plans import clients as c
from grouprisk.plans.common import GROUP_KEY, load
from grouprisk.sources.roster import ROSTER_KEY


@pytest.fixture(scope="module")
def predicted(spark, sf_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("client-risk"))
    return out, c.client_default_predictions(spark, sf_dir, output_dir=out)


def test_every_client_is_scored_and_ranked(spark, sf_dir, predicted):
    rows = predicted[1].collect()
    keys = c.typed_roster(load(spark, sf_dir)[0]).filter("season = 2017").select(*ROSTER_KEY).distinct()
    assert {tuple(r[k] for k in ROSTER_KEY) for r in rows} == {tuple(r) for r in keys.collect()}
    assert len(rows) == keys.count()
    groups = {}
    for r in rows:
        assert 0 <= r["p_default"] <= 1 and r["paid"] is not None
        groups.setdefault(tuple(r[k] for k in GROUP_KEY), []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (-r["p_default"], r["client_id"]))
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))


def test_defaulting_clients_of_an_unseen_season_score_higher(spark, sf_dir, predicted):
    truth = c.client_inputs(*load(spark, sf_dir)).select(*ROSTER_KEY, c.LABEL)
    known = null_safe_join(predicted[1], truth, ROSTER_KEY).filter(f"{c.LABEL} IS NOT NULL")
    assert curves.auc(curves.roc_points(known, "p_default", c.LABEL)).first()["auc"] > 0.7


def test_saved_model_ignores_what_happened_after_the_cutoff(spark, sf_dir, predicted, tmp_path, monkeypatch):
    models, before = predicted
    roster, ledger = load(spark, sf_dir)
    roster.filter("season_name LIKE '%2017%'").write.parquet(f"{tmp_path}/roster.parquet")
    # Made up for the test: everyone's later payments are taken back.
    known = (F.col("season") == 2017) & (F.col("repayment_date") <= dt.date(2017, 5, 1))
    later = ledger.filter((F.col("season") == 2017) & ~known).withColumn("amount", -F.col("amount"))
    ledger.filter(known).unionByName(later).write.parquet(f"{tmp_path}/ledger.parquet")
    monkeypatch.setattr(c, "fit_client_model", None)
    after = c.client_default_predictions(spark, str(tmp_path), models)
    score = lambda df: {tuple(r[k] for k in ROSTER_KEY): r["p_default"] for r in df.collect()}
    assert score(after) == pytest.approx(score(before))


def test_peers_leave_out_the_client(spark):
    roster = spark.createDataFrame(
        [(i, "2016", "D", "S", "G", credit, None, None, None, "True", "False", None, None, None, None)
         for i, credit in ((1, 100.0), (2, 200.0), (3, 0.0), (3, 0.0))],
        "client_id long, season_name string, district string, site string, group_name string, total_credit double, "
        "total_repaid double, pct_repaid double, phone string, facilitator string, new_member string, "
        "first_name string, last_name string, total_enrolled_seasons int, insurance_enrolled string")
    ledger = spark.createDataFrame(
        [(1, 1, 2016, dt.date(2016, 1, 5), 50.0, "Receipt", None)],
        "txn_id long, client_id long, season int, repayment_date date, amount double, txn_type string, "
        "recorded_at timestamp")
    rows = {r["client_id"]: r for r in c.client_inputs(roster, ledger).collect()}
    assert len(rows) == 3
    assert [rows[i]["paid_pct"] for i in (1, 2, 3)] == [50.0, 0.0, None]
    assert [rows[i]["peers_paid_pct"] for i in (1, 2, 3)] == [0.0, 50.0, 25.0]
    assert [rows[i][c.LABEL] for i in (1, 2, 3)] == [1, None, None]
    assert rows[1]["days_since_last"] == 117 and rows[2]["days_since_last"] is None


def test_no_past_clients_and_foreign_models_are_refused(spark, sf_dir, predicted, tmp_path):
    with pytest.raises(c.NoPastClients):
        c.fit_client_model(c.client_inputs(*load(spark, sf_dir)).limit(0))
    spark.createDataFrame([(json.dumps(["paid"]),)], "inputs string").write.json(f"{tmp_path}/inputs")
    with pytest.raises(ValueError, match="other inputs"):
        c.load_client_model(spark, str(tmp_path))
