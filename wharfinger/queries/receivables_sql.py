"""Reference SQL for the queries in ``receivables``."""

from wharfinger.feeds import ACTION_FEED, KPI_FEED, TRANSACTION_FEED, Feed
from wharfinger.queries.common_sql import (
    LOAD_DAY,
    LOAD_ORDER,
    amount,
    day_first_date,
    day_first_time,
)

_ITEM_KEY = "item_technical_number"
_ACTION_KEY = "unique_action_code"
_IN_SCOPE_FILTER = "ends_with(technical_payment_center_code, '-PB')"
_BALANCE_EXPR = amount("remaining_amount_in_accounting_currency_")

_ACTION_COLUMNS = ", ".join([*ACTION_FEED.columns, "last_updated_datetime"])
_ITEM_COLUMNS = f"""
    {", ".join(TRANSACTION_FEED.columns[:14])}, [{", ".join(TRANSACTION_FEED.columns[14:])}] AS other_values,
    last_updated_datetime
"""


def _get_tracked_columns(feed: Feed) -> list[str]:
    return [name for name in feed.columns if name not in feed.record_key]


def _hashed_rows_sql(feed: Feed) -> str:
    hash_input = " || '|' || ".join(
        f"ifnull({name}, '')" for name in _get_tracked_columns(feed)
    )
    timestamp_expr = day_first_time("extraction_date")
    return f"SELECT md5({hash_input}) AS row_hash, * REPLACE ({timestamp_expr} AS extraction_date) FROM {feed.raw_table}"


def _latest_records_sql(source_sql: str, key: str) -> str:
    return f"SELECT DISTINCT ON ({key}) * FROM ({source_sql}) ORDER BY extraction_date DESC NULLS LAST, {LOAD_ORDER}"


def _scd2_history_sql(source_sql: str, key: str, condition: str, order_by: str) -> str:
    window_spec = f"(PARTITION BY {key} ORDER BY {order_by})"
    return f"""
    SELECT *, md5({key} || '|' || strftime(extraction_date, '%Y-%m-%d %H:%M:%S')) AS scd_id,
        extraction_date AS updated_at, extraction_date AS valid_from, lead(extraction_date) OVER {window_spec} AS valid_to
    FROM (FROM ({source_sql}) WHERE {condition} QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER {window_spec})
    """


def _full_history_sql(source_sql: str, key: str, condition: str = "true") -> str:
    return _scd2_history_sql(
        _latest_records_sql(source_sql, f"{key}, extraction_date"),
        key,
        condition,
        "extraction_date",
    )


def _two_snapshot_history_sql(
    source_sql: str, key: str, condition: str = "true"
) -> str:
    first_snapshot = _latest_records_sql(
        f"{source_sql} AND {LOAD_DAY} < '2025-10-26'", key
    )
    second_snapshot = _latest_records_sql(source_sql, key)
    return _scd2_history_sql(
        f"SELECT *, 1 AS step FROM ({first_snapshot}) UNION ALL SELECT *, 2 FROM ({second_snapshot})",
        key,
        condition,
        "step",
    )


def _aging_bucket_sql(days_overdue: str) -> str:
    return f"""CASE
        WHEN {days_overdue} > 90 THEN 'over_90' WHEN {days_overdue} > 60 THEN '61_90' WHEN {days_overdue} > 30 THEN '31_60'
        WHEN {days_overdue} > 0 THEN '1_30' WHEN {days_overdue} <= 0 THEN 'not_due' ELSE 'unknown'
    END"""


def _balances_as_of_sql(as_of_date: str) -> str:
    return f"""
    SELECT DISTINCT ON ({_ITEM_KEY}) {_ITEM_KEY}, {_BALANCE_EXPR} AS balance, DATE '{as_of_date}' - {day_first_date("due_date")} AS overdue
    FROM ({_ITEM_VERSIONS_SQL}) WHERE valid_from::DATE <= '{as_of_date}' AND balance IS NOT NULL ORDER BY valid_from DESC
    """


HASHED_ACTIONS_SQL = _hashed_rows_sql(ACTION_FEED)
HASHED_ITEMS_SQL = _hashed_rows_sql(TRANSACTION_FEED)

_ACTION_ROWS_SQL = f"FROM ({HASHED_ACTIONS_SQL}) WHERE {_ACTION_KEY} IS NOT NULL AND extraction_date IS NOT NULL"
_ITEM_ROWS_SQL = f"FROM ({HASHED_ITEMS_SQL}) WHERE {_ITEM_KEY} IS NOT NULL AND extraction_date IS NOT NULL"
_ITEM_VERSIONS_SQL = _full_history_sql(_ITEM_ROWS_SQL, _ITEM_KEY, _IN_SCOPE_FILTER)

INVOICE_ITEMS_SQL = f"""
SELECT *, {_BALANCE_EXPR} AS balance,
    {amount("initial_amount_including_taxes_in_accounting_currency_usd")} AS initial_amount,
    {day_first_date("due_date")} AS due_on, {day_first_date("item_clearing_date")} AS cleared_on
FROM ({_latest_records_sql(_ITEM_ROWS_SQL, _ITEM_KEY)}) WHERE {_IN_SCOPE_FILTER}
"""

MODEL_ACTIONS_SQL = f"SELECT {_ACTION_COLUMNS} FROM ({HASHED_ACTIONS_SQL})"

MODEL_TRANSACTIONS_SQL = f"SELECT {_ITEM_COLUMNS} FROM ({HASHED_ITEMS_SQL})"

MODEL_KPI_SQL = "SELECT * EXCLUDE (batch_id) FROM raw_kpi"

MODEL_ACTIONS_CURRENT_SQL = f"SELECT {_ACTION_COLUMNS} FROM ({_latest_records_sql(HASHED_ACTIONS_SQL, _ACTION_KEY)})"

MODEL_TRANSACTIONS_CURRENT_SQL = f"SELECT {_ITEM_COLUMNS} FROM ({_latest_records_sql(HASHED_ITEMS_SQL, _ITEM_KEY)}) WHERE {_IN_SCOPE_FILTER}"

TRACKED_TRANSACTIONS_CURRENT_SQL = f"SELECT {_ITEM_COLUMNS} FROM ({INVOICE_ITEMS_SQL})"

KPI_CURRENT_SQL = f"SELECT * EXCLUDE (row_hash) FROM ({_latest_records_sql(_hashed_rows_sql(KPI_FEED), 'technical_company_number')})"

_SCD_COLUMNS = "scd_id, updated_at, valid_from, valid_to"

ACTIONS_HISTORY_SQL = f"SELECT row_hash, {_ACTION_COLUMNS}, {_SCD_COLUMNS} FROM ({_full_history_sql(_ACTION_ROWS_SQL, _ACTION_KEY)})"

TRANSACTIONS_HISTORY_SQL = (
    f"SELECT row_hash, {_ITEM_COLUMNS}, {_SCD_COLUMNS} FROM ({_ITEM_VERSIONS_SQL})"
)

MODEL_ACTIONS_HISTORY_SQL = f"""
SELECT row_hash, {_ACTION_COLUMNS}, {_SCD_COLUMNS} FROM ({_two_snapshot_history_sql(_ACTION_ROWS_SQL, _ACTION_KEY)})
"""

MODEL_TRANSACTIONS_HISTORY_SQL = f"""
SELECT row_hash, {_ITEM_COLUMNS}, {_SCD_COLUMNS} FROM ({_two_snapshot_history_sql(_ITEM_ROWS_SQL, _ITEM_KEY, _IN_SCOPE_FILTER)})
"""

ACTIONS_SNAPSHOT_REPLAY_SQL = f"""
WITH known AS (
    FROM ({_ACTION_ROWS_SQL})
    JOIN (SELECT DISTINCT {LOAD_DAY} AS snapshot_day FROM raw_actions) ON {LOAD_DAY} <= snapshot_day
), changed AS (
    FROM ({_latest_records_sql("FROM known", f"{_ACTION_KEY}, snapshot_day")})
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY {_ACTION_KEY} ORDER BY snapshot_day)
)
SELECT {_ACTION_KEY}, snapshot_day, row_hash, extraction_date AS valid_from,
    lead(extraction_date) OVER (PARTITION BY {_ACTION_KEY} ORDER BY snapshot_day) AS valid_to
FROM changed
"""

ACTIONS_LOST_VERSIONS_SQL = f"""
SELECT {_ACTION_KEY}, valid_from, row_hash, valid_to, last_updated_datetime
FROM ({ACTIONS_HISTORY_SQL}) ANTI JOIN ({ACTIONS_SNAPSHOT_REPLAY_SQL}) USING ({_ACTION_KEY}, valid_from, row_hash)
"""

EXTRACT_GAPS_SQL = f"""
WITH sent AS (
    SELECT DISTINCT payment_center_entity_code AS unit, extraction_date::DATE AS day FROM ({HASHED_ITEMS_SQL})
), due AS (
    SELECT unit, unnest(generate_series(min(day), DATE '2025-11-10', INTERVAL 1 DAY))::DATE AS day
    FROM sent WHERE unit IS NOT NULL GROUP BY unit
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY unit ORDER BY day)::INT AS run
    FROM due ANTI JOIN sent USING (unit, day)
)
SELECT unit AS payment_center_entity_code, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
FROM missing GROUP BY unit, run
"""

EXTRACT_VOLUMES_SQL = f"""
WITH sent AS (
    SELECT payment_center_entity_code, extraction_date::DATE AS extracted_on, count(DISTINCT {_ITEM_KEY}) AS entities
    FROM ({_ITEM_ROWS_SQL}) WHERE payment_center_entity_code IS NOT NULL GROUP BY ALL
)
SELECT sent.*, avg(earlier.entities) AS usual_entities, sent.entities / avg(earlier.entities) AS share_of_usual
FROM sent LEFT JOIN sent earlier
    ON earlier.payment_center_entity_code = sent.payment_center_entity_code
    AND sent.extracted_on - earlier.extracted_on BETWEEN 1 AND 7
GROUP BY 1, 2, 3
"""

ACTION_STATE_TRANSITIONS_SQL = f"""
WITH starts AS (
    FROM ({_latest_records_sql(_ACTION_ROWS_SQL, f"{_ACTION_KEY}, extraction_date")}) WHERE state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {_ACTION_KEY} ORDER BY extraction_date)
), spells AS (
    SELECT *, lead(state) OVER timeline AS next_state,
        epoch(lead(extraction_date) OVER timeline - extraction_date) / 3600 AS hours
    FROM starts WINDOW timeline AS (PARTITION BY {_ACTION_KEY} ORDER BY extraction_date)
)
SELECT state, next_state, count(*) AS spells, count(DISTINCT {_ACTION_KEY}) AS actions, avg(hours) AS mean_hours
FROM spells GROUP BY ALL
"""

DETECT_CHANGES_SQL = f"""
WITH earlier AS (FROM ({_latest_records_sql(f"{_ITEM_ROWS_SQL} AND {LOAD_DAY} < '2025-10-26'", _ITEM_KEY)}) WHERE {_IN_SCOPE_FILTER})
SELECT {_ITEM_KEY},
    CASE
        WHEN earlier.row_hash IS NULL THEN 'new'
        WHEN later.row_hash IS NULL THEN 'left'
        WHEN earlier.row_hash = later.row_hash THEN 'unchanged'
        ELSE 'changed'
    END AS change_type,
    earlier.row_hash AS old_hash, later.row_hash AS new_hash
FROM earlier FULL JOIN ({INVOICE_ITEMS_SQL}) later USING ({_ITEM_KEY})
"""

TRANSACTIONS_AS_OF_SQL = f"""
WITH past AS (SELECT *, {_BALANCE_EXPR} AS balance FROM ({_ITEM_ROWS_SQL}) WHERE extraction_date < '2025-10-17'),
truth AS (FROM ({_latest_records_sql("FROM past", _ITEM_KEY)}) WHERE {_IN_SCOPE_FILTER}),
known AS ({_latest_records_sql(f"FROM past WHERE {LOAD_DAY} < '2025-10-17'", _ITEM_KEY)})
SELECT {_ITEM_KEY}, truth.extraction_date AS extracted_at, truth.status_code, truth.balance,
    known.extraction_date AS known_extracted_at, known.status_code AS known_status_code, known.balance AS known_balance,
    known.extraction_date IS NULL
        OR truth.status_code IS DISTINCT FROM known.status_code
        OR truth.balance IS DISTINCT FROM known.balance AS restated
FROM truth LEFT JOIN known USING ({_ITEM_KEY})
"""

TRANSACTION_FIELD_CHANGES_SQL = f"""
SELECT {_ITEM_KEY}, changed_at, column_name, lag(new_value) OVER timeline AS old_value, new_value
FROM (
    SELECT {_ITEM_KEY}, valid_from AS changed_at, unnest({_get_tracked_columns(TRANSACTION_FEED)}) AS column_name,
        unnest([{", ".join(_get_tracked_columns(TRANSACTION_FEED))}]) AS new_value
    FROM ({_ITEM_VERSIONS_SQL})
)
WINDOW timeline AS (PARTITION BY {_ITEM_KEY}, column_name ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND ifnull(old_value, '') != ifnull(new_value, '')
"""

COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT unnest({list(TRANSACTION_FEED.columns)}) AS column_name,
        unnest([{", ".join(TRANSACTION_FEED.columns)}]) AS value
    FROM raw_transactions
), tops AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS found
    FROM cells WHERE value IS NOT NULL GROUP BY column_name, value ORDER BY found DESC, value
)
SELECT column_name, count(cells.column_name) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length, count({amount("value")}) AS amount_rows,
    count({day_first_date("value")}) AS date_rows, top_value, ifnull(found, 0) AS top_rows
FROM (SELECT unnest({list(TRANSACTION_FEED.columns)}) AS column_name)
LEFT JOIN cells USING (column_name) LEFT JOIN tops USING (column_name)
GROUP BY ALL
"""

RECEIVABLES_AGING_SQL = f"""
SELECT *, sum(open_balance) OVER (PARTITION BY technical_buyer_code)::DECIMAL(28,2) AS buyer_balance
FROM (
    SELECT technical_buyer_code, {_aging_bucket_sql("overdue")} AS bucket,
        count(*) AS open_items, sum(balance)::DECIMAL(28,2) AS open_balance
    FROM (SELECT *, DATE '2025-10-30' - due_on AS overdue FROM ({INVOICE_ITEMS_SQL}) WHERE balance != 0)
    GROUP BY ALL
)
"""

AGING_ROLL_RATES_SQL = f"""
SELECT *, items / sum(items) OVER (PARTITION BY from_bucket) AS roll_rate
FROM (
    SELECT {_aging_bucket_sql("opening.overdue")} AS from_bucket,
        if(closing.balance = 0, 'settled', {_aging_bucket_sql("closing.overdue")}) AS to_bucket, count(*) AS items,
        sum(opening.balance)::DECIMAL(28,2) AS opening_balance, sum(closing.balance)::DECIMAL(28,2) AS closing_balance
    FROM ({_balances_as_of_sql("2025-10-01")}) opening JOIN ({_balances_as_of_sql("2025-10-30")}) closing USING ({_ITEM_KEY})
    WHERE opening.balance != 0
    GROUP BY ALL
)
"""

OPEN_BALANCE_DAILY_SQL = f"""
SELECT balance_day, technical_buyer_code, count(*) AS open_items, sum(balance)::DECIMAL(28,2) AS open_balance,
    sum(if({day_first_date("due_date")} < balance_day, balance, 0))::DECIMAL(28,2) AS overdue_balance
FROM (SELECT *, {_BALANCE_EXPR} AS balance FROM ({_ITEM_VERSIONS_SQL}))
JOIN (SELECT DATE '2025-10-01' + range::INT AS balance_day FROM range(30))
    ON valid_from::DATE <= balance_day AND (valid_to IS NULL OR valid_to::DATE > balance_day)
WHERE balance != 0
GROUP BY ALL
"""

BALANCE_MOVEMENTS_SQL = f"""
SELECT *, (new_balance - old_balance)::DECIMAL(18,2) AS movement,
    CASE
        WHEN new_balance = 0 THEN 'settled' WHEN abs(new_balance) < abs(old_balance) THEN 'reduced' ELSE 'increased'
    END AS kind
FROM (
    SELECT {_ITEM_KEY}, valid_from AS moved_at, technical_buyer_code,
        lag({_BALANCE_EXPR}) OVER (PARTITION BY {_ITEM_KEY} ORDER BY valid_from) AS old_balance, {_BALANCE_EXPR} AS new_balance
    FROM ({_ITEM_VERSIONS_SQL}) WHERE new_balance IS NOT NULL
)
WHERE old_balance != new_balance
"""

PAYMENT_PROMISES_SQL = f"""
WITH used AS ({_ITEM_ROWS_SQL} AND {_IN_SCOPE_FILTER}), promises AS (
    SELECT {_ITEM_KEY}, {day_first_date("promise_of_payment_date")} AS promised_for, min(extraction_date) AS first_seen
    FROM used WHERE promised_for IS NOT NULL GROUP BY ALL
)
SELECT promises.*, technical_buyer_code, {day_first_date("item_clearing_date")} AS cleared_on,
    CASE
        WHEN cleared_on IS NOT NULL THEN if(cleared_on <= promised_for, 'kept', 'paid_late')
        ELSE if(promised_for < '2025-10-30', 'broken', 'pending')
    END AS outcome
FROM promises JOIN ({_latest_records_sql("FROM used", _ITEM_KEY)}) USING ({_ITEM_KEY})
"""

ACTION_FOLLOW_UP_SQL = f"""
WITH done AS (
    SELECT {_ACTION_KEY}, technical_company_code, action_type, {day_first_date("effective_date")} AS done_on
    FROM ({_latest_records_sql(_ACTION_ROWS_SQL, _ACTION_KEY)}) WHERE state = 'DONE' AND done_on IS NOT NULL
)
SELECT done.*, count({_ITEM_KEY}) AS cleared_items, ifnull(sum(initial_amount), 0)::DECIMAL(28,2) AS cleared_amount
FROM done LEFT JOIN ({INVOICE_ITEMS_SQL})
    ON technical_buyer_code = technical_company_code AND cleared_on - done_on BETWEEN 1 AND 7
GROUP BY ALL
"""

TRANSACTIONS_WITH_KPI_SQL = f"""
SELECT {_ITEM_KEY}, valid_from, technical_buyer_code, rating.extraction_date AS rated_at, risk_class,
    {amount("credit_limit")} AS credit_limit
FROM ({_ITEM_VERSIONS_SQL})
LEFT JOIN ({_latest_records_sql(_hashed_rows_sql(KPI_FEED), "technical_company_number, extraction_date")}) rating
    ON technical_buyer_code = technical_company_number AND valid_from >= rating.extraction_date
QUALIFY row_number() OVER (PARTITION BY {_ITEM_KEY}, valid_from ORDER BY rated_at DESC) = 1
"""

MISSING_ITEMS_SQL = f"""
SELECT {_ITEM_KEY}, payment_center_entity_code, technical_buyer_code, balance, extraction_date::DATE AS last_seen,
    (newest_day - last_seen)::INT AS days_missing
FROM ({INVOICE_ITEMS_SQL})
JOIN (
    SELECT payment_center_entity_code, max(extraction_date)::DATE AS newest_day FROM ({HASHED_ITEMS_SQL}) GROUP BY ALL
) USING (payment_center_entity_code)
WHERE balance != 0 AND item_clearing_date IS NULL AND days_missing > 0
"""
