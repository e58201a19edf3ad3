"""Reference SQL for the queries in ``ads``."""

_CAMPAIGNS_JSON_PATH = "'$.data.advertisable.byEID.campaigns'"
_LOAD_TIMESTAMP = "'2025-03-12 10:00:00.000000+00:00' AS last_updated_datetime"
_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC"


def _unnest_outer(json_expr: str, path: str) -> str:
    """Return SQL that unnests a JSON array, yielding a single null if it is empty or missing."""
    elements = f"json_extract({json_expr}, '$.{path}[*]')"
    return f"unnest(if(len({elements}) > 0, {elements}, [NULL::JSON]))"


RESPONSES = f"""
SELECT * EXCLUDE (body),
    epoch(fetched_at) >= epoch(snapshot_date + 2) AS is_final,
    CASE WHEN status_code = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, {_CAMPAIGNS_JSON_PATH}) = 'ARRAY' THEN json_extract(body -> {_CAMPAIGNS_JSON_PATH}, '$[*]') END
    END AS campaigns
FROM ad_responses
"""

LATEST_RESPONSES = f"FROM ({RESPONSES}) QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date {_ORDER_BY_LATEST}) = 1"

CAMPAIGNS = f"""
SELECT account_id, snapshot_date, unnest(campaigns) AS campaign, generate_subscripts(campaigns, 1) AS place
FROM ({LATEST_RESPONSES})
"""

AD_GROUPS = f"SELECT *, unnest(json_extract(campaign, '$.adgroups[*]')) AS adgroup FROM ({CAMPAIGNS})"

METRIC_ENTRIES = f"""
SELECT *, {_unnest_outer("ad", "metrics.byDate")} AS entry
FROM (SELECT *, {_unnest_outer("adgroup", "ads")} AS ad FROM ({AD_GROUPS}))
"""

CAMPAIGN_COLUMNS = """
    campaign ->> 'eid' AS campaign_id, campaign ->> 'name' AS campaign_name,
    campaign ->> 'createdDate' AS campaign_created_date, campaign ->> 'startDate' AS campaign_start_date,
    campaign ->> 'endDate' AS campaign_end_date, campaign ->> 'status' AS campaign_status,
    campaign ->> 'updatedDate' AS campaign_updated_date, campaign ->> 'channel' AS campaign_channel,
    campaign ->> 'currency' AS campaign_currency
"""

_METRICS = """
    (entry ->> 'impressions')::BIGINT AS impressions, (entry ->> 'clicks')::BIGINT AS clicks,
    (entry ->> 'cost')::DECIMAL(18,6) AS cost, (entry ->> 'conversions')::BIGINT AS conversions
"""

_TOTALS = """
    coalesce(sum(impressions), 0)::BIGINT AS impressions, coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(cost), 0)::DECIMAL(28,6) AS cost, coalesce(sum(conversions), 0)::BIGINT AS conversions
"""

FLAT_REPORTS = f"""
SELECT account_id, snapshot_date, {CAMPAIGN_COLUMNS},
    ad ->> 'eid' AS ad_id, ad ->> 'name' AS ad_name, ad ->> 'destinationURL' AS ad_destination_url,
    ad ->> 'createdDate' AS ad_created_date, ad ->> 'updatedDate' AS ad_updated_date,
    ad ->> 'status' AS ad_status, ad ->> 'campaignType' AS campaign_type, {_METRICS}
FROM ({METRIC_ENTRIES})
"""

AD_PERFORMANCE = f"""
WITH taken AS (FROM ({LATEST_RESPONSES}) WHERE campaigns IS NOT NULL AND snapshot_date <= DATE '2025-03-10'),
lists AS (
    SELECT *, json_extract(campaign, '$.adgroups[*].ads[*]') AS ads
    FROM ({CAMPAIGNS}) WHERE snapshot_date <= DATE '2025-03-10'
),
firsts AS (
    SELECT *, ad ->> 'eid' AS ad_id FROM (SELECT *, unnest(ads) AS ad, generate_subscripts(ads, 1) AS rank FROM lists)
    QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date, ad_id ORDER BY place, rank) = 1
),
totals AS (
    SELECT account_id, ad_id, min(snapshot_date) AS first_day, max(snapshot_date) AS snapshot_date, {_TOTALS}
    FROM (SELECT *, {_METRICS} FROM (SELECT *, {_unnest_outer("ad", "metrics.byDate")} AS entry FROM firsts))
    GROUP BY account_id, ad_id
)
SELECT account_id, ad_id, campaign ->> 'eid' AS campaign_id, campaign ->> 'currency' AS campaign_currency,
    ad ->> 'name' AS ad_name, ad ->> 'createdDate' AS ad_created_date, ad ->> 'updatedDate' AS ad_updated_date,
    ad ->> 'status' AS ad_status, first_day, snapshot_date AS last_day,
    last_day = (SELECT max(taken.snapshot_date) FROM taken WHERE taken.account_id = totals.account_id) AS is_active,
    impressions, clicks, cost, conversions, clicks / nullif(impressions, 0) AS click_rate
FROM totals JOIN firsts USING (account_id, ad_id, snapshot_date)
"""

REPORTS_AS_TEXT = (
    f"SELECT account_id, COLUMNS(* EXCLUDE (account_id))::VARCHAR FROM ({FLAT_REPORTS})"
)

LOADED_DAYS = "SELECT account_id, snapshot_date FROM date_ledger WHERE env = 'prod'"


def account_days(accounts: str, last_day: str) -> str:
    return f"""
    SELECT account_id,
        unnest(generate_series(DATE '2025-02-01', DATE '{last_day}', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT DISTINCT account_id FROM {accounts})
    """


def _loaded_between(first_day: str, last_day: str) -> str:
    return f"""
    SELECT flat.*, {_LOAD_TIMESTAMP}
    FROM ({REPORTS_AS_TEXT}) flat
    ANTI JOIN ({LOADED_DAYS}) loaded
        ON flat.account_id = loaded.account_id AND flat.snapshot_date::DATE = loaded.snapshot_date
    WHERE flat.snapshot_date BETWEEN '{first_day}' AND '{last_day}'
    """


def _campaign_totals(dedup_keys: str) -> str:
    return f"""
    WITH newest AS (
        FROM ({RESPONSES}) WHERE campaigns IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {dedup_keys} {_ORDER_BY_LATEST}) = 1
    ), listed AS (
        SELECT account_id, snapshot_date, is_final, unnest(list_append(campaigns, NULL)) AS campaign FROM newest
    ), ads AS (
        SELECT *, {_unnest_outer("campaign", "adgroups[*].ads")} AS ad FROM listed
    ), entries AS (
        SELECT *, {_unnest_outer("ad", "metrics.byDate")} AS entry FROM ads
    )
    SELECT account_id, snapshot_date, campaign ->> 'eid' AS campaign_id, {_TOTALS}, is_final
    FROM (SELECT *, {_METRICS} FROM entries)
    GROUP BY ALL
    """


MODEL_AD_SPEND = f"""
SELECT *, {_LOAD_TIMESTAMP} FROM ({REPORTS_AS_TEXT}) WHERE snapshot_date BETWEEN '2025-02-01' AND '2025-03-10'
"""

JOB_ADS_DAILY = _loaded_between("2025-03-10", "2025-03-10")

JOB_ADS_BACKFILL = _loaded_between("2025-03-06", "2025-03-08")

ADS_REPORT_SOURCE = f"""
SELECT account_id, snapshot_date, snapshot_date + 1 AS end_date, response_id,
    CASE
        WHEN response_id IS NULL THEN 'no_response'
        WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN reply.campaigns IS NOT NULL THEN 'good'
        ELSE 'bad_body'
    END AS outcome,
    len(reply.campaigns) AS campaigns,
    len(flatten([json_extract(campaign, '$.adgroups[*].ads[*]') FOR campaign IN reply.campaigns])) AS ads
FROM ({account_days("ad_responses", "2025-03-12")})
LEFT JOIN ({LATEST_RESPONSES}) reply USING (account_id, snapshot_date)
"""

AD_METRICS = f"""
SELECT account_id, snapshot_date, campaign_id, campaign_status, campaign_channel, campaign_currency,
    ad_id, campaign_type, impressions, clicks, cost, conversions
FROM ({FLAT_REPORTS})
WHERE snapshot_date <= '2025-03-10'
"""

ADS_MISSING_DAYS = f"""
WITH accounts AS (SELECT account_id FROM ad_responses UNION SELECT account_id FROM date_ledger),
missing AS (
    SELECT *, snapshot_date - row_number() OVER (PARTITION BY account_id ORDER BY snapshot_date)::INT AS run
    FROM ({account_days("accounts", "2025-03-10")}) ANTI JOIN ({LOADED_DAYS}) USING (account_id, snapshot_date)
)
SELECT account_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS day_count,
    count(campaigns) AS loadable_days, count(response_id) - count(campaigns) AS failed_days
FROM missing LEFT JOIN ({LATEST_RESPONSES}) USING (account_id, snapshot_date)
GROUP BY account_id, run
"""

ADS_RESTATEMENTS = f"""
WITH totals AS (
    SELECT account_id, snapshot_date, is_final, {_TOTALS}
    FROM ({_campaign_totals("account_id, snapshot_date, is_final")})
    GROUP BY ALL
)
SELECT account_id, snapshot_date, early.clicks AS provisional_clicks, late.clicks AS final_clicks,
    early.cost AS provisional_cost, late.cost AS final_cost, (late.cost - early.cost)::DECIMAL(28,6) AS cost_change
FROM totals early JOIN totals late USING (account_id, snapshot_date)
WHERE late.is_final AND NOT early.is_final
"""

CAMPAIGN_ROLLUP = f"""
WITH metrics AS ({AD_METRICS})
SELECT *, clicks / nullif(impressions, 0) AS click_rate, cost::DOUBLE / nullif(conversions, 0) AS cost_per_conversion
FROM (
    SELECT 'campaign' AS level, account_id, campaign_currency, campaign_channel, campaign_id, {_TOTALS}
    FROM metrics GROUP BY ALL
    UNION ALL
    SELECT 'channel', account_id, campaign_currency, campaign_channel, NULL, {_TOTALS} FROM metrics GROUP BY ALL
    UNION ALL
    SELECT 'account', account_id, campaign_currency, NULL, NULL, {_TOTALS} FROM metrics GROUP BY ALL
)
"""

CAMPAIGN_DAILY_SPEND = f"""
WITH days AS (
    SELECT account_id, campaign_id, snapshot_date, coalesce(sum(cost), 0) AS spent,
        coalesce(sum(cost) FILTER (campaign_status = 'paused'), 0) AS paused
    FROM ({AD_METRICS}) WHERE campaign_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, campaign_id, today.snapshot_date, today.spent::DECIMAL(28,6) AS cost,
    sum(past.spent) FILTER (past.snapshot_date > today.snapshot_date - 7)::DECIMAL(28,6) AS cost_7d,
    count(*) FILTER (past.snapshot_date > today.snapshot_date - 7) AS days_7d,
    sum(past.spent)::DECIMAL(28,6) AS cost_to_date,
    sum(past.paused)::DECIMAL(28,6) AS paused_cost_to_date
FROM days today JOIN days past USING (account_id, campaign_id)
WHERE past.snapshot_date <= today.snapshot_date
GROUP BY ALL
"""

CAMPAIGN_HISTORY = f"""
WITH daily AS (
    SELECT account_id, snapshot_date AS valid_from, {CAMPAIGN_COLUMNS},
        [campaign_name, campaign_status, campaign_channel, campaign_currency, campaign_end_date] AS settings
    FROM ({CAMPAIGNS}) WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date, campaign_id ORDER BY place) = 1
), changed AS (
    FROM daily
    QUALIFY settings IS DISTINCT FROM lag(settings) OVER (PARTITION BY account_id, campaign_id ORDER BY valid_from)
)
SELECT account_id, campaign_id, valid_from,
    lead(valid_from) OVER (PARTITION BY account_id, campaign_id ORDER BY valid_from) AS valid_to,
    campaign_name, campaign_status, campaign_channel, campaign_currency, campaign_end_date
FROM changed
"""

LATEST_CAMPAIGN_SPEND = f"FROM ({_campaign_totals('account_id, snapshot_date')}) WHERE campaign_id IS NOT NULL"
