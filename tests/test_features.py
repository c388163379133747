"""Feature jobs against their reference SQL on the sample tables."""

import pytest

from grouprisk.plans import features as f
from tests.frames import assert_matches_sql

GROUP = ["season", "district", "site", "group_name"]
ROSTER_KEY = ["season", "client_id", "district", "site", "group_name"]

CASES = [
    (f.client_features, f.CLIENT_FEATURES_SQL, ROSTER_KEY),
    (f.group_features, f.GROUP_FEATURES_SQL, GROUP),
    (f.ledger_horizon_cap, f.LEDGER_HORIZON_CAP_SQL, ["txn_id"]),
    (f.ledger_as_of_view, f.LEDGER_AS_OF_VIEW_SQL, ["txn_id"]),
    (f.client_cutoff_payments, f.CLIENT_CUTOFF_PAYMENTS_SQL, ["season", "client_id"]),
    (f.client_final_repaid, f.CLIENT_FINAL_REPAID_SQL, ROSTER_KEY),
    (f.group_leaders, f.GROUP_LEADERS_SQL, GROUP),
    (f.group_default_labels, f.GROUP_DEFAULT_LABELS_SQL, GROUP),
    (f.group_date_cohesion, f.GROUP_DATE_COHESION_SQL, GROUP),
    (f.late_payment_impact, f.LATE_PAYMENT_IMPACT_SQL, ["season", "client_id"]),
    (f.orphan_ledger_summary, f.ORPHAN_LEDGER_SUMMARY_SQL, ["season", "client_id"]),
    (f.roster_ledger_reconciliation, f.ROSTER_LEDGER_RECONCILIATION_SQL, ["season"]),
    (f.ingest_ledger_job, f.INGEST_LEDGER_SQL, ["txn_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, key):
    assert_matches_sql(job(spark, sf_dir), duck, sql, key)
