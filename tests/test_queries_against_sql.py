"""Check that each query expressible in SQL returns the same schema and rows as its reference SQL."""

import pytest

from tests.support.compare import assert_same_table
from wharfinger.queries import (
    ad_steps,
    ads,
    ads_sql,
    file_steps,
    files,
    files_sql,
    model_steps,
    readership,
    readership_sql,
    receivables,
    receivables_sql,
    steps_sql,
)

REFERENCE_SQL = {
    ad_steps.final_day_requests: steps_sql.FINAL_DAY_REQUESTS_SQL,
    ad_steps.all_requests: steps_sql.ALL_REQUESTS_SQL,
    ad_steps.unlogged_requests: steps_sql.UNLOGGED_REQUESTS_SQL,
    ad_steps.reported_campaigns: steps_sql.REPORTED_CAMPAIGNS_SQL,
    ad_steps.reported_ad_groups: steps_sql.REPORTED_AD_GROUPS_SQL,
    ad_steps.reported_entries: steps_sql.REPORTED_ENTRIES_SQL,
    ad_steps.flat_reports: ads_sql.FLAT_REPORTS,
    ad_steps.reports_as_text: ads_sql.REPORTS_AS_TEXT,
    ad_steps.date_ledger_after_load: steps_sql.DATE_LEDGER_AFTER_LOAD_SQL,
    ads.job_ads_daily: ads_sql.JOB_ADS_DAILY,
    ads.job_ads_backfill: ads_sql.JOB_ADS_BACKFILL,
    ads.ad_metrics: ads_sql.AD_METRICS,
    ads.ad_performance: ads_sql.AD_PERFORMANCE,
    ads.ads_report_source: ads_sql.ADS_REPORT_SOURCE,
    ads.ads_missing_days: ads_sql.ADS_MISSING_DAYS,
    ads.campaign_rollup: ads_sql.CAMPAIGN_ROLLUP,
    ads.campaign_daily_spend: ads_sql.CAMPAIGN_DAILY_SPEND,
    ads.campaign_history: ads_sql.CAMPAIGN_HISTORY,
    ads.ads_restatements: ads_sql.ADS_RESTATEMENTS,
    ads.model_ad_spend: ads_sql.MODEL_AD_SPEND,
    file_steps.list_files: steps_sql.LIST_FILES_SQL,
    file_steps.recent_files: steps_sql.RECENT_FILES_SQL,
    file_steps.files_of_missed_days: steps_sql.BACKFILL_FILES_SQL,
    file_steps.unblocked_files: steps_sql.UNBLOCKED_FILES_SQL,
    file_steps.route_files: steps_sql.ROUTED_FILES_SQL,
    file_steps.unlogged_files: steps_sql.UNLOGGED_FILES_SQL,
    file_steps.listed_times: steps_sql.LISTED_TIMES_SQL,
    files.file_load_plan: files_sql.FILE_LOAD_PLAN,
    files.ledger_reconciliation: files_sql.LEDGER_RECONCILIATION_SQL,
    files.raw_remove_unlogged: files_sql.RAW_REMOVE_UNLOGGED_SQL,
    model_steps.reads_of_reported_documents: steps_sql.REPORTED_DOCUMENT_READS_SQL,
    model_steps.buy_side_reads: steps_sql.BUY_SIDE_READS_SQL,
    model_steps.newest_copies: readership_sql.NEWEST_COPIES_A,
    model_steps.newest_ratings: receivables_sql.KPI_CURRENT_SQL,
    model_steps.loose_times: steps_sql.LENIENT_TIMESTAMPS_SQL,
    model_steps.month_name_times: steps_sql.MONTH_NAME_TIMESTAMPS_SQL,
    model_steps.extraction_times: steps_sql.EXTRACTION_TIMESTAMPS_SQL,
    model_steps.report_numbers: steps_sql.REPORT_NUMBERS_SQL,
    model_steps.item_hashes: steps_sql.ITEM_HASHES_SQL,
    model_steps.published_actions: receivables_sql.MODEL_ACTIONS_CURRENT_SQL,
    readership.readership_marts: readership_sql.READERSHIP_MARTS,
    readership.model_readership_a: readership_sql.MODEL_READERSHIP_A,
    readership.model_readership_b: readership_sql.MODEL_READERSHIP_B,
    readership.model_readership_c: readership_sql.MODEL_READERSHIP_C,
    readership.model_readership_d: readership_sql.MODEL_READERSHIP_D,
    readership.model_readership_e: readership_sql.MODEL_READERSHIP_E,
    readership.time_parse_audit: readership_sql.TIME_PARSE_AUDIT,
    readership.redelivery_changes: readership_sql.REDELIVERY_CHANGES,
    readership.late_reads: readership_sql.LATE_READS,
    readership.readership_unified: readership_sql.READERSHIP_UNIFIED,
    readership.document_daily_reads: readership_sql.DOCUMENT_DAILY_READS,
    readership.analyst_top_reports: readership_sql.ANALYST_TOP_REPORTS,
    readership.reader_sessions: readership_sql.READER_SESSIONS,
    readership.feed_overlap: readership_sql.FEED_OVERLAP,
    readership.reader_identities: readership_sql.READER_IDENTITIES,
    readership.firm_ultimate_parent: readership_sql.FIRM_ULTIMATE_PARENT,
    readership.firm_name_matches: readership_sql.FIRM_NAME_MATCHES,
    receivables.model_actions: receivables_sql.MODEL_ACTIONS_SQL,
    receivables.model_transactions: receivables_sql.MODEL_TRANSACTIONS_SQL,
    receivables.model_actions_current: receivables_sql.MODEL_ACTIONS_CURRENT_SQL,
    receivables.model_transactions_current: receivables_sql.MODEL_TRANSACTIONS_CURRENT_SQL,
    receivables.actions_history: receivables_sql.ACTIONS_HISTORY_SQL,
    receivables.transactions_history: receivables_sql.TRANSACTIONS_HISTORY_SQL,
    receivables.actions_snapshot_replay: receivables_sql.ACTIONS_SNAPSHOT_REPLAY_SQL,
    receivables.detect_changes: receivables_sql.DETECT_CHANGES_SQL,
    receivables.column_profile: receivables_sql.COLUMN_PROFILE_SQL,
    receivables.transactions_as_of: receivables_sql.TRANSACTIONS_AS_OF_SQL,
    receivables.transaction_field_changes: receivables_sql.TRANSACTION_FIELD_CHANGES_SQL,
    receivables.action_state_transitions: receivables_sql.ACTION_STATE_TRANSITIONS_SQL,
    receivables.vanished_items: receivables_sql.MISSING_ITEMS_SQL,
    receivables.receivables_aging: receivables_sql.RECEIVABLES_AGING_SQL,
    receivables.open_balance_daily: receivables_sql.OPEN_BALANCE_DAILY_SQL,
    receivables.balance_movements: receivables_sql.BALANCE_MOVEMENTS_SQL,
    receivables.payment_promises: receivables_sql.PAYMENT_PROMISES_SQL,
    receivables.action_follow_up: receivables_sql.ACTION_FOLLOW_UP_SQL,
    receivables.transactions_with_kpi: receivables_sql.TRANSACTIONS_WITH_KPI_SQL,
    receivables.actions_lost_versions: receivables_sql.ACTIONS_LOST_VERSIONS_SQL,
    receivables.extract_gaps: receivables_sql.EXTRACT_GAPS_SQL,
    receivables.extract_volumes: receivables_sql.EXTRACT_VOLUMES_SQL,
    receivables.aging_roll_rates: receivables_sql.AGING_ROLL_RATES_SQL,
    receivables.model_kpi: receivables_sql.MODEL_KPI_SQL,
    receivables.model_actions_history: receivables_sql.MODEL_ACTIONS_HISTORY_SQL,
    receivables.model_transactions_history: receivables_sql.MODEL_TRANSACTIONS_HISTORY_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(query, result, duck):
    assert_same_table(result, duck.sql(REFERENCE_SQL[query]).to_arrow_table())
