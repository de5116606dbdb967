"""Test that every report expressible in SQL matches its reference query."""

from dataclasses import replace
from decimal import Decimal

import pytest

from cuadre.plans import (
    accounts,
    accounts_sql,
    atm,
    atm_sql,
    audit,
    audit_sql,
    calls,
    calls_sql,
    channels,
    channels_sql,
    ingest,
    ingest_sql,
    ledger,
    ledger_sql,
    messaging,
    messaging_sql,
    quality,
    quality_sql,
    transfers,
    transfers_sql,
)
from cuadre.policy import DEFAULT_POLICY
from tests.comparing import assert_matches_sql

REPORTS = {
    accounts.account_movement_history: accounts_sql.MOVEMENT_HISTORY,
    accounts.annual_totals: accounts_sql.ANNUAL_TOTALS,
    accounts.interest_projection: accounts_sql.PROJECTED_INTEREST,
    accounts.portfolio_by_segment: accounts_sql.SEGMENT_TOTALS,
    accounts.top_balance_account: accounts_sql.TOP_BALANCE,
    accounts.unknown_account_references: accounts_sql.UNKNOWN_ACCOUNTS,
    atm.atm_rule_breakdown: atm_sql.RULE_BREAKDOWN,
    atm.atm_session_audit: atm_sql.SESSION_AUDIT,
    audit.cause_effect_chain: audit_sql.CAUSE_LINKS,
    audit.compensation_audit: audit_sql.COMPENSATION_FINDINGS,
    audit.event_type_summary: audit_sql.EVENT_TYPE_TOTALS,
    audit.instance_stats: audit_sql.INSTANCE_TOTALS,
    audit.result_message_triage: audit_sql.RESPONSE_TRIAGE,
    audit.saga_arrival_inversions: audit_sql.OUT_OF_ORDER_EVENTS,
    audit.saga_history: audit_sql.TIMELINES,
    audit.saga_latency: audit_sql.STEP_LATENCIES,
    audit.saga_state_rebuild: audit_sql.REBUILT_STATES,
    audit.saga_state_reconcile: audit_sql.RECONCILED_STATES,
    calls.access_decisions: calls_sql.ACCESS_DECISIONS,
    calls.request_latency_summary: calls_sql.LATENCIES,
    calls.rolling_failure_rate: calls_sql.BREAKER_WINDOWS,
    calls.peak_concurrent_calls: calls_sql.CONCURRENCY_PEAKS,
    channels.mobile_summary: channels_sql.MOBILE_SUMMARIES,
    channels.web_account_detail: channels_sql.ACCOUNT_DETAILS,
    channels.web_annual_statement: channels_sql.ITEMISED_STATEMENTS,
    channels.web_portfolio: channels_sql.PORTFOLIO,
    channels.web_statement_requests: channels_sql.REQUESTED_STATEMENTS,
    ingest.account_review_notes: ingest_sql.REVIEW_NOTES,
    ingest.flag_transaction_anomalies: ingest_sql.FLAGGED_TRANSACTIONS,
    ingest.lenient_accounts: ingest_sql.LENIENT_ACCOUNTS,
    ingest.lenient_movements: ingest_sql.LENIENT_MOVEMENTS,
    ingest.lenient_transactions: ingest_sql.LENIENT_TRANSACTIONS,
    ingest.validate_accounts: ingest_sql.VALIDATED_ACCOUNTS,
    ingest.validate_movements: ingest_sql.VALIDATED_MOVEMENTS,
    ingest.validate_transactions: ingest_sql.VALIDATED_TRANSACTIONS,
    ledger.daily_summary: ledger_sql.DAILY_SUMMARY,
    ledger.latest_transactions: ledger_sql.LATEST_TRANSACTIONS,
    ledger.ledger_page: ledger_sql.FIRST_PAGE,
    ledger.web_ledger_export: ledger_sql.PAGED_LEDGER,
    ledger.web_ledger_page_requests: ledger_sql.PAGE_RESPONSES,
    messaging.dead_queue_browse: messaging_sql.DEAD_DELIVERIES,
    messaging.outbox_delivery_reconcile: messaging_sql.OUTBOX_DELIVERIES,
    messaging.outbox_next_batch: messaging_sql.NEXT_BATCH,
    messaging.outbox_payload_audit: messaging_sql.PAYLOAD_FINDINGS,
    messaging.subscription_counters: messaging_sql.SUBSCRIPTION_COUNTERS,
    quality.date_format_report: quality_sql.DATE_FORMATS,
    quality.error_reason_breakdown: quality_sql.ERROR_REASONS,
    quality.loader_divergence: quality_sql.PARSE_MODE_DIFFERENCES,
    quality.quality_gate_by_file: quality_sql.FILE_VERDICTS,
    quality.step_metrics: quality_sql.SOURCE_VERDICTS,
    transfers.quota_usage: transfers_sql.QUOTA_USAGE,
    transfers.transfer_account_check: transfers_sql.ACCOUNT_CHECKS,
    transfers.transfer_status_summary: transfers_sql.STATUS_BOARD,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(on_all_tables, report):
    on_all_tables(
        lambda session, folder: assert_matches_sql(
            report(session, folder), REPORTS[report], folder
        )
    )


@pytest.mark.parametrize("page", [-1, 9, 10, 10**6])
def test_ledger_page_matches_export_page(spark, sample_dir, page):
    sql = f"SELECT * FROM ({ledger_sql.PAGED_LEDGER}) WHERE pagina = {page}"
    assert_matches_sql(
        ledger.ledger_page(spark, sample_dir, page=page), sql, sample_dir
    )


@pytest.mark.parametrize(
    ("report", "setting", "value"),
    [
        (ingest.flag_transaction_anomalies, "anomaly_threshold", Decimal("800.5")),
        (accounts.interest_projection, "loan_rate", Decimal("0.012345")),
        (atm.atm_rule_breakdown, "withdrawal_cap", Decimal(60_000)),
        (atm.atm_session_audit, "session_seconds", 30),
    ],
)
def test_reports_apply_policy_overrides(spark, odd_dir, report, setting, value):
    sql = REPORTS[report].replace(str(getattr(DEFAULT_POLICY, setting)), str(value))
    assert sql != REPORTS[report]
    assert_matches_sql(
        report(spark, odd_dir, policy=replace(DEFAULT_POLICY, **{setting: value})),
        sql,
        odd_dir,
    )
