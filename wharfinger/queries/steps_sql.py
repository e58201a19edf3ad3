"""Reference SQL for the queries in ``file_steps``, ``ad_steps`` and ``model_steps`` that do not read file contents."""

from wharfinger.queries import ads_sql, common_sql
from wharfinger.queries.files_sql import LISTING
from wharfinger.queries.receivables_sql import HASHED_ITEMS_SQL

_LINEAGE_COLUMNS = "last_updated_datetime, source_file, row_idx"

LIST_FILES_SQL = f"SELECT file_id, feed, folder_name, file_name, modified_at, size_bytes FROM ({LISTING})"

LISTED_TIMES_SQL = f"SELECT file_id, feed, listed_time, modified_at FROM ({LISTING})"

ROUTED_FILES_SQL = f"SELECT file_id, feed, file_name, modified_at, target FROM ({LISTING}) WHERE target IS NOT NULL"

RECENT_FILES_SQL = f"{ROUTED_FILES_SQL} AND is_recent"

BACKFILL_FILES_SQL = (
    f"{ROUTED_FILES_SQL} AND regexp_matches(file_name, '2025(1031|110[1-9]|1110)')"
)

UNBLOCKED_FILES_SQL = f"{ROUTED_FILES_SQL} AND feed = 'd'"

UNLOGGED_FILES_SQL = f"{ROUTED_FILES_SQL} AND logged_at IS NULL"

ALL_REQUESTS_SQL = f"SELECT *, snapshot_date + 1 AS end_date FROM ({ads_sql.account_days('ad_responses', '2025-03-10')})"

FINAL_DAY_REQUESTS_SQL = f"{ALL_REQUESTS_SQL} WHERE snapshot_date = '2025-03-10'"

UNLOGGED_REQUESTS_SQL = f"{ALL_REQUESTS_SQL} ANTI JOIN ({ads_sql.LOADED_DAYS}) USING (account_id, snapshot_date)"

REPORTED_CAMPAIGNS_SQL = f"SELECT account_id, snapshot_date, {ads_sql.CAMPAIGN_COLUMNS} FROM ({ads_sql.CAMPAIGNS})"

REPORTED_AD_GROUPS_SQL = f"""
SELECT account_id, snapshot_date, {ads_sql.CAMPAIGN_COLUMNS}, ifnull(json_array_length(adgroup, '$.ads'), 0)::INT AS ads
FROM ({ads_sql.AD_GROUPS})
"""

REPORTED_ENTRIES_SQL = f"""
SELECT account_id, snapshot_date, campaign ->> 'eid' AS campaign_id, ad ->> 'eid' AS ad_id,
    ifnull(json_type(entry) = 'OBJECT', false) AS has_entry
FROM ({ads_sql.METRIC_ENTRIES})
"""

DATE_LEDGER_AFTER_LOAD_SQL = f"""
SELECT * EXCLUDE (batch_id) FROM date_ledger WHERE env = 'prod'
UNION ALL
SELECT account_id, snapshot_date, 'prod', TIMESTAMPTZ '2025-03-12 10:00:00Z'
FROM ({ads_sql.LATEST_RESPONSES}) ANTI JOIN ({ads_sql.LOADED_DAYS}) USING (account_id, snapshot_date)
WHERE campaigns IS NOT NULL AND snapshot_date BETWEEN '2025-02-01' AND '2025-03-10'
"""

REPORTED_DOCUMENT_READS_SQL = "FROM raw_reads_b WHERE NOT starts_with(raw_doc_id, 'RT')"

BUY_SIDE_READS_SQL = "FROM raw_reads_d WHERE account_type = 'PM | Buy Side'"

LENIENT_TIMESTAMPS_SQL = f"SELECT {_LINEAGE_COLUMNS}, event_date, {common_sql.loose_time('event_date')} AS parsed FROM raw_reads_d"

MONTH_NAME_TIMESTAMPS_SQL = f"""
SELECT {_LINEAGE_COLUMNS}, datetime_read, {common_sql.month_name_time("datetime_read")} AS parsed FROM raw_reads_c
"""

EXTRACTION_TIMESTAMPS_SQL = f"""
SELECT {_LINEAGE_COLUMNS}, extraction_date, {common_sql.day_first_time("extraction_date")} AS parsed FROM raw_actions
"""

REPORT_NUMBERS_SQL = f"""
SELECT {_LINEAGE_COLUMNS}, doc_id_contributor AS raw_doc_id, split_part(raw_doc_id, '_', -2) AS doc_id FROM raw_reads_c
UNION ALL
SELECT {_LINEAGE_COLUMNS}, local_doc_id, split_part(local_doc_id, '_', 4) FROM raw_reads_e
"""

ITEM_HASHES_SQL = f"SELECT {_LINEAGE_COLUMNS}, item_technical_number, row_hash FROM ({HASHED_ITEMS_SQL})"
