"""Reference SQL for the queries in ``files`` that do not parse file contents."""

from wharfinger.feeds import ALL_FEEDS
from wharfinger.functions.times import MONTH_NAMES
from wharfinger.queries.common_sql import if_matches

_EPOCH_TIMESTAMP = if_matches(
    "listed_time", r"\d{1,10}", "make_timestamp(listed_time::BIGINT * 1000000)"
)
_FTP_TIMESTAMP = if_matches(
    "listed_time", r"213 \d{14}", "try_strptime(listed_time, '213 %Y%m%d%H%M%S')"
)
_ISO_TIMESTAMP = if_matches(
    "listed_time",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ",
    "try_strptime(listed_time, '%Y-%m-%dT%H:%M:%SZ')",
)

LISTING = f"""
SELECT * EXCLUDE (content), octet_length(content) AS size_bytes,
    CASE WHEN feed IN ('a', 'b') THEN {_EPOCH_TIMESTAMP} WHEN feed = 'd' THEN {_FTP_TIMESTAMP} ELSE {_ISO_TIMESTAMP} END
        AT TIME ZONE 'UTC' AS modified_at,
    CASE
        WHEN feed IN ('b', 'c', 'e') OR feed = 'a' AND contains(file_name, 'readership') THEN feed
        WHEN feed = 'd'
            AND file_name NOT IN ('.', '..', 'HistoricalEquityResearch_stats.csv')
            AND NOT ends_with(file_name, '.dat')
            AND NOT regexp_matches(lower(file_name), '{"|".join(MONTH_NAMES)}') THEN feed
        WHEN feed = 'receivables'
            THEN [word FOR word IN ['Transaction', 'Actions', 'KPI'] IF contains(file_name, word)][1]
    END AS target,
    TIMESTAMPTZ '2025-11-10 16:00:00Z' - to_hours(24 * if(feed = 'receivables', 20, 7)) AS cut_off,
    ifnull(modified_at > cut_off OR modified_at = cut_off AND feed IN ('a', 'b', 'd'), false) AS is_recent,
    (
        SELECT max(file_last_modified_timestamp) FROM file_ledger
        WHERE env = 'prod' AND feed = landed.feed AND file_name = landed.file_name
    ) AS logged_at
FROM landed_files landed
"""

FILE_LOAD_PLAN = f"""
SELECT file_id, feed, file_name, modified_at, size_bytes, target,
    CASE
        WHEN target IS NULL THEN 'ignored' WHEN NOT is_recent THEN 'stale' WHEN logged_at IS NOT NULL THEN 'loaded'
        ELSE 'pending'
    END AS decision,
    ifnull(modified_at > logged_at, false) AS replaced
FROM ({LISTING})
"""

_RAW_LOADS = " UNION ALL ".join(
    f"SELECT '{feed.area}' AS feed, source_file AS file_name, batch_id FROM {feed.raw_table}"
    for feed in ALL_FEEDS
)

LEDGER_RECONCILIATION_SQL = f"""
SELECT feed, file_name, batch_id, ifnull(stored.found, 0) AS raw_rows, ifnull(logged.found, 0) AS ledger_entries,
    CASE
        WHEN ledger_entries = 0 THEN 'unlogged' WHEN raw_rows = 0 THEN 'no_rows'
        WHEN ledger_entries > 1 THEN 'logged_twice' ELSE 'ok'
    END AS status
FROM (SELECT *, count(*) AS found FROM ({_RAW_LOADS}) GROUP BY ALL) stored
FULL JOIN (SELECT feed, file_name, batch_id, count(*) AS found FROM file_ledger WHERE env = 'prod' GROUP BY ALL) logged
    USING (feed, file_name, batch_id)
"""

RAW_REMOVE_UNLOGGED_SQL = """
SELECT source_file, count(*) FILTER (is_logged) AS kept_rows, count(*) FILTER (NOT is_logged) AS removed_rows
FROM (
    SELECT source_file, EXISTS (
        FROM file_ledger
        WHERE feed = 'receivables' AND env = 'prod' AND file_name = source_file AND batch_id = item.batch_id
    ) AS is_logged
    FROM raw_transactions item
)
GROUP BY source_file
"""
