"""The progress stream survives a restart: rows already processed are not counted again and
repeated transaction ids count once."""

import datetime as dt
import os
import tempfile

from grouprisk.streaming.progress import group_progress, start_progress_stream
from grouprisk.sources.tables import LEDGER_SCHEMA

# Made-up roster and ledger rows for the test; group and client names are invented.
ROSTER = [
    (1, "2017 Main", " North ", "Hill", "Alpha", 1000.0),
    (1, "2017 Main", "North", "Hill", "Alpha", 1000.0),   # exported twice
    (2, "2017 Main", "North", "Hill", "Alpha", 500.0),
    (3, "2017 Main", "North", "Hill", "Beta", 0.0),        # no credit
    (4, "2017 Main", "South", "Vale", "Gamma", 800.0),      # never pays
    (5, "2016", "North", "Hill", "Alpha", 700.0),           # earlier season
]


def _roster(spark):
    return spark.createDataFrame(
        ROSTER, "client_id bigint, season_name string, district string, site string, "
                "group_name string, total_credit double")


def _ledger_rows(first_day: int, n: int):
    rows = []
    for i in range(n):
        t = dt.datetime(2017, 3, 1) + dt.timedelta(days=first_day + i)
        rows.append((100 + first_day + i, 1 + (i % 3), 2017, t.date(), 10.0, "Receipt", t))
    return rows


def _write(spark, rows, folder):
    spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_counts_each_transaction_once(spark):
    base = tempfile.mkdtemp(prefix="progress-test-")
    landing, state, ckpt = (os.path.join(base, p) for p in ("landing", "state", "ckpt"))
    first = _ledger_rows(0, 6)
    first.append(first[0])                                   # a repeated transaction id
    first.append((999, 1, 2017, None, 50.0, "Receipt", dt.datetime(2017, 3, 2)))  # no date
    first.append((998, 2, 2017, dt.date(2017, 3, 3), 70.0, "Adjustment ",
                  dt.datetime(2017, 3, 3)))                   # not a payment
    first.append((997, 2, 2017, dt.date(2017, 6, 3), 70.0, "Receipt",
                  dt.datetime(2017, 6, 3)))                   # after the cutoff
    _write(spark, first, landing)
    start_progress_stream(spark, landing, state, ckpt).awaitTermination()
    after_first = {r["group_name"]: r for r in
                   group_progress(spark, _roster(spark), state).collect()}
    assert after_first["Alpha"]["paid"] == 40.0               # clients 1 and 2, four rows
    assert after_first["Beta"]["paid"] == 20.0
    assert after_first["Beta"]["cutoff_pct"] is None
    assert after_first["Gamma"]["paid"] == 0.0 and after_first["Gamma"]["payers"] == 0

    # Restart on the same checkpoint with more files, one of them repeating a processed row.
    second = _ledger_rows(6, 3)
    _write(spark, second, landing)
    _write(spark, [second[0]], landing)
    start_progress_stream(spark, landing, state, ckpt).awaitTermination()
    rows = {r["group_name"]: r for r in group_progress(spark, _roster(spark), state).collect()}
    assert rows["Alpha"]["paid"] == 60.0
    assert rows["Alpha"]["members"] == 2 and rows["Alpha"]["payers"] == 2
    assert rows["Alpha"]["credit"] == 1500.0
    assert rows["Alpha"]["cutoff_pct"] == 4.0
    assert rows["Beta"]["paid"] == 30.0
    assert set(rows) == {"Alpha", "Beta", "Gamma"}


def test_late_payments_count_once(spark):
    base = tempfile.mkdtemp(prefix="progress-late-")
    landing, state, ckpt = (os.path.join(base, p) for p in ("landing", "state", "ckpt"))
    # Made-up payments: one recorded 60 days before those that arrived first, then its copy.
    late = (500, 1, 2017, dt.date(2017, 1, 1), 25.0, "Receipt\t", dt.datetime(2017, 1, 1))
    for rows in (_ledger_rows(0, 3), [late], _ledger_rows(3, 1), [late]):
        _write(spark, rows, landing)
        start_progress_stream(spark, landing, state, ckpt).awaitTermination()
    alpha = {r["group_name"]: r for r in group_progress(spark, _roster(spark), state).collect()}["Alpha"]
    assert alpha["paid"] == 55.0
