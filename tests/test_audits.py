"""Checks, freshness, build and audits against reference SQL."""

import pytest

from farebox.plans import audit_sql as ref
from farebox.plans import audits, build, checks
from tests.oracle import assert_same, duck

CASES = {
    "check_suite": (checks.run_check_suite, ref.CHECK_SUITE_SQL),
    "source_freshness": (checks.run_source_freshness, ref.SOURCE_FRESHNESS_SQL),
    "build_marts": (build.run_build_marts, ref.BUILD_MARTS_SQL),
    "raw_duplicate_keys": (audits.run_raw_duplicate_keys, ref.RAW_DUPLICATE_KEYS_SQL),
    "quarantine_null_keys": (audits.run_quarantine_null_keys, ref.QUARANTINE_NULL_KEYS_SQL),
    "unexpected_domain_values": (audits.run_unexpected_domain_values, ref.UNEXPECTED_DOMAIN_VALUES_SQL),
    "orphan_foreign_keys": (audits.run_orphan_foreign_keys, ref.ORPHAN_FOREIGN_KEYS_SQL),
    "raw_column_profile": (audits.run_raw_column_profile, ref.RAW_COLUMN_PROFILE_SQL),
    "staging_row_accounting": (audits.run_staging_row_accounting, ref.STAGING_ROW_ACCOUNTING_SQL),
    "extraction_lag": (audits.run_extraction_lag, ref.EXTRACTION_LAG_SQL),
    "mart_reconciliation": (audits.run_mart_reconciliation, ref.MART_RECONCILIATION_SQL),
    "payment_trip_reconciliation": (audits.run_payment_trip_reconciliation, ref.PAYMENT_TRIP_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_audit_matches_reference_sql(spark, name, which, request):
    raw_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    assert_same(run(spark, raw_dir), duck(raw_dir), sql)


def test_check_suite_has_85_checks(spark, sf001):
    rows = checks.run_check_suite(spark, sf001).collect()
    assert len(rows) == 85
    kinds = {}
    for r in rows:
        kinds[r.check_name] = kinds.get(r.check_name, 0) + 1
    assert kinds == {"not_null": 47, "unique": 17, "accepted_values": 5, "relationships": 16}
