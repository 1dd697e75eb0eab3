"""Jobs agree with their SQL statement of the same result, on the scaled
tables and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import duckdb_rows, normalise
from vigilo.plans import credit, exposures, instruments, ledger, payments, reconciliation, securities

CASES = {
    "connected_client_groups": (exposures.connected_client_groups, exposures.CONNECTED_CLIENT_GROUPS_SQL),
    "reportable_borrower_changes": (exposures.reportable_borrower_changes, exposures.REPORTABLE_BORROWER_CHANGES_SQL),
    "rejected_isin_followup": (securities.rejected_isin_followup, securities.REJECTED_ISIN_FOLLOWUP_SQL),
    "payment_identity_breaks": (payments.payment_identity_breaks, payments.PAYMENT_IDENTITY_BREAKS_SQL),
    "securities_variance": (securities.securities_variance_job, securities.SECURITIES_VARIANCE_SQL),
    "rejected_isin_detail": (securities.rejected_isin_detail, securities.REJECTED_ISIN_DETAIL_SQL),
    "below_threshold_impact": (securities.below_threshold_impact, securities.BELOW_THRESHOLD_IMPACT_SQL),
    "payment_accounts_suite": (payments.payment_accounts_suite, payments.PAYMENT_ACCOUNTS_SUITE_SQL),
    "payment_cards_suite": (payments.payment_cards_suite, payments.PAYMENT_CARDS_SUITE_SQL),
    "payment_merchant_suite": (payments.payment_merchant_suite, payments.PAYMENT_MERCHANT_SUITE_SQL),
    "code_identity_check": (payments.code_identity_check, payments.CODE_IDENTITY_CHECK_SQL),
    "ledger_check_summary": (ledger.ledger_check_summary, ledger.LEDGER_CHECK_SUMMARY_SQL),
    "instrument_footing": (instruments.instrument_footing, instruments.INSTRUMENT_FOOTING_SQL),
    "instrument_activity_suite": (instruments.instrument_activity_suite, instruments.INSTRUMENT_ACTIVITY_SUITE_SQL),
    "instrument_other_data_count": (instruments.instrument_other_data_count,
                                    instruments.INSTRUMENT_OTHER_DATA_COUNT_SQL),
    "watch_list_consistency": (instruments.watch_list_consistency, instruments.WATCH_LIST_CONSISTENCY_SQL),
    "instrument_domain_checks": (instruments.instrument_domain_checks, instruments.INSTRUMENT_DOMAIN_CHECKS_SQL),
    "slot_domain_check": (securities.slot_domain_check, securities.SLOT_DOMAIN_CHECK_SQL),
    "any_row_checks": (securities.any_row_checks, securities.ANY_ROW_CHECKS_SQL),
    "payment_snapshot_diff": (payments.payment_snapshot_diff, payments.PAYMENT_SNAPSHOT_DIFF_SQL),
    "figures_by_code": (payments.figures_by_code, payments.FIGURES_BY_CODE_SQL),
    "payment_general_checks": (payments.payment_general_checks, payments.PAYMENT_GENERAL_CHECKS_SQL),
    "geo_domain_check": (payments.geo_domain_check, payments.GEO_DOMAIN_CHECK_SQL),
    "merchant_code_domain": (payments.merchant_code_domain, payments.MERCHANT_CODE_DOMAIN_SQL),
    "counts_match_check": (payments.counts_match_check, payments.COUNTS_MATCH_CHECK_SQL),
    "scheme_consistency_check": (payments.scheme_consistency_check, payments.SCHEME_CONSISTENCY_CHECK_SQL),
    "codes_agree_check": (payments.codes_agree_check, payments.CODES_AGREE_CHECK_SQL),
    "securities_line_items": (securities.securities_line_items, securities.SECURITIES_LINE_ITEMS_SQL),
    "record_counts_by_type": (securities.record_counts_by_type, securities.RECORD_COUNTS_BY_TYPE_SQL),
    "key_length_check": (securities.key_length_check, securities.KEY_LENGTH_CHECK_SQL),
    "duplicate_load_rows": (securities.duplicate_load_rows, securities.DUPLICATE_LOAD_ROWS_SQL),
    "rejection_keys_clean": (securities.rejection_keys_clean, securities.REJECTION_KEYS_CLEAN_SQL),
    "breakdown_by_currency": (securities.breakdown_by_currency, securities.BREAKDOWN_BY_CURRENCY_SQL),
    "securities_breakdowns": (securities.securities_breakdowns, securities.SECURITIES_BREAKDOWNS_SQL),
    "operation_code_counts": (securities.operation_code_counts, securities.OPERATION_CODE_COUNTS_SQL),
    "slot_totals": (securities.slot_totals, securities.SLOT_TOTALS_SQL),
    "securities_key_reconciliation": (reconciliation.securities_key_reconciliation,
                                      reconciliation.SECURITIES_KEY_RECONCILIATION_SQL),
    "credit_message_controls": (credit.credit_message_controls, credit.CREDIT_MESSAGE_CONTROLS_SQL),
    "credit_quarterly_count": (credit.credit_quarterly_count, credit.CREDIT_QUARTERLY_COUNT_SQL),
    "credit_amount_rejects": (credit.credit_amount_rejects, credit.CREDIT_AMOUNT_REJECTS_SQL),
    "ledger_period_split": (ledger.ledger_period_split, ledger.LEDGER_PERIOD_SPLIT_SQL),
    "ledger_missing_accounts": (ledger.ledger_missing_accounts, ledger.LEDGER_MISSING_ACCOUNTS_SQL),
    "ledger_missing_parties": (ledger.ledger_missing_parties, ledger.LEDGER_MISSING_PARTIES_SQL),
    "ledger_row_checks": (ledger.ledger_row_checks, ledger.LEDGER_ROW_CHECKS_SQL),
    "ledger_implied_fx": (ledger.ledger_implied_fx, ledger.LEDGER_IMPLIED_FX_SQL),
    "ledger_violation_detail": (ledger.ledger_violation_detail, ledger.LEDGER_VIOLATION_DETAIL_SQL),
    "canonical_counterparty_names": (exposures.canonical_counterparty_names,
                                     exposures.CANONICAL_COUNTERPARTY_NAMES_SQL),
    "trading_pivot": (exposures.trading_pivot, exposures.TRADING_PIVOT_SQL),
    "reportable_borrowers": (exposures.reportable_borrowers, exposures.REPORTABLE_BORROWERS_SQL),
    "active_group_members": (exposures.active_group_members, exposures.ACTIVE_GROUP_MEMBERS_SQL),
    "exposure_in_thousands": (exposures.exposure_in_thousands, exposures.EXPOSURE_IN_THOUSANDS_SQL),
    "large_exposure_analysis": (exposures.large_exposure_analysis, exposures.LARGE_EXPOSURE_ANALYSIS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = normalise(tuple(r) for r in job(spark, data_dir).collect())
    want = normalise(duckdb_rows(data_dir, sql))
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_month_end_summary_from_its_parts_matches_the_ledger(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    written = ledger.month_end_validation(spark, data_dir, out_dir=f"{scratch}/month_end")
    direct = ledger.ledger_check_summary(spark, data_dir)
    got = sorted(tuple(r) for r in written.collect())
    assert got == sorted(tuple(r) for r in direct.collect())
    assert len(got) == 1 + len(ledger.REFERENTIAL_CHECKS) + len(ledger.ROW_CHECKS)
    assert written.where(F.col("passed").isNull()).count() == 0
