"""Reference SQL for the queries in ``readership``."""

from wharfinger.feeds import FEED_A
from wharfinger.queries.common_sql import (
    LOAD_DAY,
    LOAD_ORDER,
    TIME_FORMATS,
    if_matches,
    loose_time,
    month_name_time,
)

_LINEAGE = "source_file, row_idx, batch_id"
_READ_KEY_A = "transaction_id, uuid, contributor_provided_id, transaction_date"
_READ_KEY_C = (
    "readership_event_id_vendor, reader_id_vendor, doc_id_contributor, datetime_read"
)
_READ_KEY_E = "transaction_id, local_analyst_id, unique_id, local_doc_id, viewed_date"

# Timestamp columns for each feed. The read timestamp must come first.
_TIME_COLUMNS = {
    "a": ("transaction_date", "post_date"),
    "b": ("viewed_datetime",),
    "c": ("datetime_read", "datetime_published", "datetime_received"),
    "d": ("event_date", "document_posted_date"),
    "e": ("viewed_date", "published_date"),
}


def _parse_time_columns_sql(feed: str) -> str:
    return ", ".join(f"{loose_time(name)} AS {name}" for name in _TIME_COLUMNS[feed])


def _deduplicate_sql(table: str, key: str) -> str:
    return f"SELECT DISTINCT ON ({key}) * FROM {table} ORDER BY {LOAD_ORDER}"


NEWEST_COPIES_A = _deduplicate_sql("raw_reads_a", _READ_KEY_A)

MODEL_READERSHIP_A = f"SELECT * EXCLUDE ({_LINEAGE}) REPLACE ({_parse_time_columns_sql('a')}) FROM ({NEWEST_COPIES_A})"

MODEL_READERSHIP_B = f"""
SELECT * EXCLUDE ({_LINEAGE}) REPLACE ({_parse_time_columns_sql("b")}) FROM raw_reads_b WHERE NOT starts_with(raw_doc_id, 'RT')
"""

MODEL_READERSHIP_C = f"""
WITH parsed AS (
    SELECT * REPLACE ({", ".join(f"{month_name_time(name)} AS {name}" for name in _TIME_COLUMNS["c"])})
    FROM ({_deduplicate_sql("raw_reads_c", _READ_KEY_C)})
)
SELECT split_part(doc_id_contributor, '_', -2) AS doc_id, e_mail AS email, * EXCLUDE (e_mail, {_LINEAGE}) RENAME (
    datetime_read AS date_time_read, reader_id_vendor AS reader_id, parent_firm_id_vendor AS parent_firm_id,
    firm_id_vendor AS firm_id, doc_id_contributor AS raw_doc_id, readership_event_id_vendor AS readership_event_id,
    datetime_published AS date_time_published, datetime_received AS date_time_received,
    last_updated_datetime AS last_updated
)
FROM parsed
"""

MODEL_READERSHIP_D = f"""
SELECT * EXCLUDE ({_LINEAGE}) REPLACE ({_parse_time_columns_sql("d")}) FROM raw_reads_d WHERE account_type = 'PM | Buy Side'
"""

MODEL_READERSHIP_E = f"""
SELECT * EXCLUDE (last_updated_datetime, {_LINEAGE}) REPLACE ({_parse_time_columns_sql("e")}) RENAME (local_doc_id AS raw_doc_id),
    split_part(local_doc_id, '_', 4) AS doc_id, last_updated_datetime
FROM ({_deduplicate_sql("raw_reads_e", _READ_KEY_E)})
WHERE NOT starts_with(local_doc_id, 'RT')
"""

READERSHIP_UNIFIED = f"""
SELECT feed, nullif(doc_id, '') AS doc_id, reader_id, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS email,
    firm_name, analyst, read_at
FROM (
    SELECT 'a', contributor_provided_id, uuid, business_email, customer_name, authors, transaction_date
    FROM ({MODEL_READERSHIP_A})
    UNION ALL
    SELECT 'b', raw_doc_id, id3, useremail, divisionname, NULL, viewed_datetime FROM ({MODEL_READERSHIP_B})
    UNION ALL
    SELECT 'c', doc_id, reader_id, email, firm_name, primary_analyst_name, date_time_read FROM ({MODEL_READERSHIP_C})
    UNION ALL
    SELECT 'd', doc_id, NULL, email, account_name, analyst, event_date FROM ({MODEL_READERSHIP_D})
    UNION ALL
    SELECT 'e', doc_id, unique_id, user_email, client_name, analyst, viewed_date FROM ({MODEL_READERSHIP_E})
) clean(feed, doc_id, reader_id, email, firm_name, analyst, read_at)
"""

_READS = f"""reads AS MATERIALIZED (
    SELECT *, date_trunc('week', read_at)::DATE AS week_start FROM ({READERSHIP_UNIFIED})
)"""

_AUTHORS = """authors AS (
    SELECT DISTINCT ON (doc_id) doc_id, analyst AS author FROM reads WHERE analyst IS NOT NULL
    GROUP BY doc_id, analyst ORDER BY count(*) DESC, analyst
)"""

READERSHIP_MARTS = f"""
WITH {_READS}, {_AUTHORS}
SELECT mart, subject, week_start, count(*) AS read_count, count(*) - count(email) AS hidden_reads,
    count(DISTINCT email) AS readers, count(DISTINCT doc_id) AS reports,
    min(read_at) AS first_read_at, max(read_at) AS last_read_at
FROM (
    SELECT 'report_weekly' AS mart, doc_id AS subject, * FROM reads
    UNION ALL SELECT 'analyst_weekly', author, reads.* FROM reads JOIN authors USING (doc_id)
    UNION ALL SELECT 'firm_weekly', firm_name, * FROM reads
)
WHERE subject IS NOT NULL AND read_at IS NOT NULL
GROUP BY ALL
"""

DOCUMENT_DAILY_READS = f"""
WITH {_READS}, dated AS (
    SELECT doc_id, email, read_at::DATE AS read_day, min(read_day) OVER (PARTITION BY doc_id, email) AS first_day
    FROM reads WHERE doc_id IS NOT NULL AND read_at IS NOT NULL
)
SELECT *, sum(new_readers) OVER (PARTITION BY doc_id ORDER BY read_day)::BIGINT AS readers_to_date
FROM (
    SELECT doc_id, read_day, count(*) AS read_count, count(DISTINCT email) AS readers,
        count(DISTINCT email) FILTER (read_day = first_day) AS new_readers
    FROM dated GROUP BY ALL
)
"""

ANALYST_TOP_REPORTS = f"""
WITH {_READS}, {_AUTHORS}, weekly AS (
    SELECT doc_id, week_start, count(DISTINCT email) AS readers FROM reads WHERE read_at IS NOT NULL GROUP BY ALL
)
SELECT author AS analyst, week_start,
    row_number() OVER (PARTITION BY author, week_start ORDER BY readers DESC, doc_id)::INT AS place, doc_id, readers
FROM weekly JOIN authors USING (doc_id)
WHERE readers > 0
QUALIFY place <= 3
"""

READER_SESSIONS = f"""
WITH {_READS}, paused AS (
    SELECT *, read_at > lag(read_at) OVER (PARTITION BY email ORDER BY read_at) + INTERVAL 30 MINUTE AS after_pause
    FROM reads WHERE email IS NOT NULL AND read_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY email ORDER BY read_at) AS pauses FROM paused
)
SELECT email, min(read_at) AS started_at, max(read_at) AS ended_at, count(*) AS read_count,
    count(DISTINCT doc_id) AS documents, count(DISTINCT feed) AS feeds
FROM numbered GROUP BY email, pauses
"""

FEED_OVERLAP = f"""
WITH {_READS},
audience AS (SELECT DISTINCT feed, email FROM reads WHERE email IS NOT NULL),
feeds AS (SELECT unnest(['a', 'b', 'c', 'd', 'e']) AS name),
sizes AS (SELECT name, (SELECT count(*) FROM audience WHERE feed = name) AS size FROM feeds),
common AS (
    SELECT one.feed AS feed_1, two.feed AS feed_2, count(*) AS size
    FROM audience one JOIN audience two USING (email) GROUP BY ALL
)
SELECT one.name AS feed_1, two.name AS feed_2, coalesce(common.size, 0) AS shared,
    one.size - shared AS only_1, two.size - shared AS only_2, shared / nullif(shared + only_1 + only_2, 0) AS jaccard
FROM sizes one JOIN sizes two ON one.name < two.name
LEFT JOIN common ON common.feed_1 = one.name AND common.feed_2 = two.name
"""

EXACT_DOCUMENT_REACH = f"""
WITH {_READS}
SELECT doc_id, week_start, count(*) AS read_count, count(DISTINCT email) AS readers
FROM reads WHERE doc_id IS NOT NULL AND email IS NOT NULL AND read_at IS NOT NULL
GROUP BY GROUPING SETS ((doc_id, week_start), (doc_id))
"""

READER_IDENTITIES = f"""
WITH RECURSIVE {_READS},
ids AS (SELECT feed, reader_id, email, count(*) AS read_count FROM reads WHERE email IS NOT NULL GROUP BY ALL),
links AS (SELECT DISTINCT one.email, two.email AS other FROM ids one JOIN ids two USING (feed, reader_id)),
reached(email, other) AS (
    SELECT email, email FROM ids
    UNION SELECT reached.email, links.other FROM reached JOIN links ON reached.other = links.email
)
SELECT reached.email, min(other) AS identity, count(DISTINCT other) AS addresses, sum(read_count)::BIGINT AS read_count
FROM reached JOIN ids ON other = ids.email
GROUP BY reached.email
"""

FIRM_ULTIMATE_PARENT = f"""
WITH RECURSIVE parents AS (
    SELECT DISTINCT ON (firm_id_vendor) firm_id_vendor AS firm_id, parent_firm_id_vendor AS parent
    FROM raw_reads_c WHERE parent IS NOT NULL ORDER BY {LOAD_ORDER}
), firms AS (
    SELECT firm_id, nullif(parent, firm_id) AS parent
    FROM (SELECT DISTINCT unnest([firm_id_vendor, parent_firm_id_vendor]) AS firm_id FROM raw_reads_c)
    LEFT JOIN parents USING (firm_id)
    WHERE firm_id IS NOT NULL
), below(firm_id, top_firm_id, depth) AS (
    SELECT firm_id, firm_id, 0 FROM firms WHERE parent IS NULL
    UNION ALL SELECT firms.firm_id, top_firm_id, depth + 1 FROM firms JOIN below ON parent = below.firm_id
)
SELECT firm_id, top_firm_id, depth FROM firms LEFT JOIN below USING (firm_id)
"""

FIRM_NAME_MATCHES = f"""
WITH {_READS},
names AS (SELECT DISTINCT lower(regexp_replace(firm_name, '[^A-Za-z0-9]', '', 'g')) AS name FROM reads),
lists AS (SELECT name, list_distinct([name[start:start + 2] FOR start IN range(1, len(name) - 1)]) AS grams FROM names),
grams AS (SELECT name, len(grams) AS size, unnest(grams) AS gram FROM lists)
SELECT one.name AS name_1, two.name AS name_2, count(*) / (one.size + two.size - count(*)) AS similarity
FROM grams one JOIN grams two USING (gram)
WHERE one.name < two.name
GROUP BY one.name, two.name, one.size, two.size
HAVING similarity >= 0.7
"""

_DISAGREEING = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted(FEED_A.columns)
)

REDELIVERY_CHANGES = f"""
SELECT {_READ_KEY_A}, count(*) AS copies, count(DISTINCT source_file) AS files,
    min(last_updated_datetime) AS first_loaded, max(last_updated_datetime) AS last_loaded,
    [name FOR name IN [{_DISAGREEING}] IF name IS NOT NULL] AS changed_columns
FROM raw_reads_a GROUP BY {_READ_KEY_A} HAVING copies > 1
"""

_READ_TIMES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {columns[0]} AS text, {LOAD_DAY} AS load_day FROM raw_reads_{feed}"
    for feed, columns in _TIME_COLUMNS.items()
)

LATE_READS = f"""
SELECT *,
    sum(row_count) OVER (PARTITION BY feed ORDER BY lag_days) / sum(row_count) OVER (PARTITION BY feed) AS share_loaded
FROM (
    SELECT feed, (load_day - {loose_time("text")}::DATE)::INT AS lag_days, count(*) AS row_count
    FROM ({_READ_TIMES}) WHERE lag_days IS NOT NULL GROUP BY ALL
)
"""

PARSED_TIMES = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, '{name}' AS column_name, {name} AS text,
        {(month_name_time if feed == "c" else loose_time)(name)} AS time
    FROM raw_reads_{feed}
    """ for feed, columns in _TIME_COLUMNS.items() for name in columns)

_FORM = f"coalesce({', '.join(if_matches('text', pattern, repr(fmt)) for fmt, pattern in TIME_FORMATS.items())})"

TIME_PARSE_AUDIT = f"""
SELECT feed, column_name,
    CASE WHEN text IS NULL THEN 'missing' WHEN time IS NULL THEN 'unreadable' ELSE {_FORM} END AS form,
    count(*) AS value_count, min(time) AS earliest, max(time) AS latest
FROM ({PARSED_TIMES}) GROUP BY ALL
"""
