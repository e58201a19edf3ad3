"""Accounts receivable collections reports: outstanding balances, aging and payment behavior.

In this module, ``items_df`` holds the latest in-scope row per invoice item, and ``history_df`` holds the item
versions. Both can be heavily skewed by buyer, so the buyer key is only used in aggregations and ``lookup_join``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.feeds.receivables import (
    ACTION_KEY_COL,
    BALANCE_COL,
    BUYER_KEY_COL,
    COMPANY_KEY_COL,
    EXTRACTION_DATE_COL,
    INITIAL_AMOUNT_COL,
    ITEM_KEY_COL,
    UNIT_COL,
)
from wharfinger.functions.text import amount
from wharfinger.functions.times import day_first_date, explode_date_range
from wharfinger.operators.dedup import deduplicate_by_load_order, recency
from wharfinger.operators.joins import as_of_join, lookup_join
from wharfinger.operators.timelines import Timelines
from wharfinger.plans.receivables import (
    TRANSACTIONS,
    filter_valid_times,
    latest_in_scope,
    filter_trackable,
)

_TOTAL_TYPE = "decimal(28,2)"

# Inclusive upper bound on days overdue for each aging bucket.
_AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def invoice_items(raw_transactions_df: DataFrame) -> DataFrame:
    """Return the latest in-scope row per item, parsing the dates and amounts used in reports."""
    return latest_in_scope(raw_transactions_df, TRANSACTIONS).select(
        ITEM_KEY_COL,
        BUYER_KEY_COL,
        UNIT_COL,
        EXTRACTION_DATE_COL,
        "item_currency",
        "method_of_payment_code",
        "item_clearing_date",
        amount(INITIAL_AMOUNT_COL).alias("initial_amount"),
        amount(BALANCE_COL).alias("balance"),
        day_first_date("item_date").alias("issued_on"),
        day_first_date("due_date").alias("due_on"),
        day_first_date("item_clearing_date").alias("cleared_on"),
    )


def _aging_bucket(due_date: Column, as_of_date: date) -> Column:
    days_overdue = F.datediff(F.lit(as_of_date), due_date)
    bucket = F.when(days_overdue.isNull(), "unknown")
    for name, max_days in _AGING_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, name)
    return bucket.otherwise("over_90")


def aging(items_df: DataFrame, as_of_date: date) -> DataFrame:
    """Sum each buyer's open balance by aging bucket. Credits keep their sign."""
    return (
        items_df.filter("balance != 0")
        .groupBy(
            BUYER_KEY_COL, _aging_bucket(F.col("due_on"), as_of_date).alias("bucket")
        )
        .agg(F.count("*").alias("open_items"), F.sum("balance").alias("open_balance"))
        .withColumn(
            "buyer_balance",
            F.sum("open_balance")
            .over(Window.partitionBy(BUYER_KEY_COL))
            .cast(_TOTAL_TYPE),
        )
    )


def roll_rates(history_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute aging bucket transitions of open items from the end of ``start_date`` to the end of ``end_date``.

    ``roll_rate`` is the share of a bucket's items that ended in each bucket or ``settled``, the usual basis
    for a bad-debt allowance. Versions without a parseable balance are skipped, so the previous one applies.
    """
    valid_from_date = F.col("valid_from").cast("date")
    state = F.struct(
        "valid_from",
        amount(BALANCE_COL).alias("balance"),
        day_first_date("due_date").alias("due_on"),
    )
    from_bucket = _aging_bucket(F.col("opening.due_on"), start_date)
    to_bucket = F.when(
        F.col("closing.balance") != 0, _aging_bucket(F.col("closing.due_on"), end_date)
    )
    return (
        history_df.filter(
            (valid_from_date <= end_date) & amount(BALANCE_COL).isNotNull()
        )
        .groupBy(ITEM_KEY_COL)
        .agg(
            F.max(F.when(valid_from_date <= start_date, state)).alias("opening"),
            F.max(state).alias("closing"),
        )
        .filter("opening.balance != 0")
        .groupBy(
            from_bucket.alias("from_bucket"),
            to_bucket.otherwise("settled").alias("to_bucket"),
        )
        .agg(
            F.count("*").alias("items"),
            F.sum("opening.balance").alias("opening_balance"),
            F.sum("closing.balance").alias("closing_balance"),
        )
        .withColumn(
            "roll_rate",
            F.col("items") / F.sum("items").over(Window.partitionBy("from_bucket")),
        )
    )


def daily_open_balances(
    history_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each buyer's end-of-day open and overdue balances over a date range.

    To avoid exploding each version into daily rows, emit three deltas per version (when it starts,
    becomes overdue and ends) and take a running sum per buyer, ordered by day.
    """
    exclusive_end_date = F.date_add(F.lit(end_date), 1)
    versions_df = history_df.select(
        BUYER_KEY_COL,
        amount(BALANCE_COL).alias("balance"),
        F.greatest(F.col("valid_from").cast("date"), F.lit(start_date)).alias("starts"),
        F.least(F.col("valid_to").cast("date"), exclusive_end_date).alias("ends"),
        F.date_add(day_first_date("due_date"), 1).alias("overdue_from"),
    ).filter("balance != 0 AND starts < ends")
    deltas_sql = """inline(array(
        named_struct('day', starts, 'items', 1, 'open', balance, 'overdue', 0),
        named_struct('day', least(greatest(coalesce(overdue_from, ends), starts), ends),
                     'items', 0, 'open', 0, 'overdue', balance),
        named_struct('day', ends, 'items', -1, 'open', -balance, 'overdue', -balance)))"""
    buyer_window = Window.partitionBy(BUYER_KEY_COL).orderBy("day")
    running_totals_df = (
        versions_df.selectExpr(BUYER_KEY_COL, deltas_sql)
        .groupBy(BUYER_KEY_COL, "day")
        .agg(*(F.sum(name).alias(name) for name in ("items", "open", "overdue")))
        .select(
            BUYER_KEY_COL,
            "day",
            F.date_sub(F.lead("day").over(buyer_window), 1).alias("until"),
            F.sum("items").over(buyer_window).alias("open_items"),
            F.sum("open").over(buyer_window).cast(_TOTAL_TYPE).alias("open_balance"),
            F.sum("overdue")
            .over(buyer_window)
            .cast(_TOTAL_TYPE)
            .alias("overdue_balance"),
        )
    )
    balance_day = explode_date_range(F.col("day"), F.col("until")).alias("balance_day")
    return running_totals_df.filter("open_items > 0").select(
        balance_day, BUYER_KEY_COL, "open_items", "open_balance", "overdue_balance"
    )


def balance_movements(history_df: DataFrame, busy: Sequence[str] = ()) -> DataFrame:
    """Return balance changes (payments and reversals) between item versions, skipping unparseable balances."""
    old_balance = F.col("old_balance")
    new_balance = F.col("new_balance")
    movement_type = (
        F.when(new_balance == 0, "settled")
        .when(F.abs(new_balance) < F.abs(old_balance), "reduced")
        .otherwise("increased")
    )
    versions_df = history_df.select(
        ITEM_KEY_COL,
        F.col("valid_from").alias("moved_at"),
        BUYER_KEY_COL,
        amount(BALANCE_COL).alias("new_balance"),
    )
    return (
        Timelines([ITEM_KEY_COL], ["moved_at"], busy)
        .with_previous(
            versions_df.filter(new_balance.isNotNull()), "old_balance", new_balance
        )
        .filter(old_balance != new_balance)
        .select(
            ITEM_KEY_COL,
            "moved_at",
            BUYER_KEY_COL,
            old_balance,
            new_balance,
            (new_balance - old_balance).cast("decimal(18,2)").alias("movement"),
        )
        .withColumn("kind", movement_type)
    )


def payment_promises(raw_transactions_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return every promise-to-pay date recorded for each item, with its outcome."""
    promised_date = F.col("promised_for")
    cleared_date = F.col("cleared_on")
    outcome = (
        F.when(cleared_date <= promised_date, "kept")
        .when(cleared_date > promised_date, "paid_late")
        .when(promised_date < as_of_date, "broken")
        .otherwise("pending")
    )
    latest_record = F.max(
        F.struct(recency(EXTRACTION_DATE_COL), BUYER_KEY_COL, "item_clearing_date")
    )
    return (
        filter_trackable(raw_transactions_df, TRANSACTIONS)
        .filter(TRANSACTIONS.in_scope)
        .groupBy(
            ITEM_KEY_COL,
            day_first_date("promise_of_payment_date").alias("promised_for"),
        )
        .agg(
            F.min(EXTRACTION_DATE_COL).alias("first_seen"),
            latest_record.alias("newest"),
        )
        .withColumn("newest", F.max("newest").over(Window.partitionBy(ITEM_KEY_COL)))
        .filter(promised_date.isNotNull())
        .withColumn("cleared_on", day_first_date("newest.item_clearing_date"))
        .select(
            ITEM_KEY_COL,
            promised_date,
            "first_seen",
            f"newest.{BUYER_KEY_COL}",
            cleared_date,
            outcome.alias("outcome"),
        )
    )


def action_follow_up(
    actions_df: DataFrame, items_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """For each completed action, count and sum the items its buyer cleared in the next ``window_days`` days.

    Clearings are pre-aggregated by buyer and day, then attributed to the preceding days, which avoids
    a many-to-many join between actions and items.
    """
    completed_actions_df = (
        actions_df.filter("state = 'DONE'")
        .select(
            ACTION_KEY_COL,
            "technical_company_code",
            "action_type",
            day_first_date("effective_date").alias("done_on"),
        )
        .filter("done_on IS NOT NULL")
    )
    cleared_totals_df = (
        items_df.groupBy(
            F.col(BUYER_KEY_COL).alias("technical_company_code"), "cleared_on"
        )
        .agg(F.count("*").alias("items"), F.sum("initial_amount").alias("amount"))
        .filter("technical_company_code IS NOT NULL")
        .withColumn(
            "done_on",
            explode_date_range(
                F.date_sub("cleared_on", window_days), F.date_sub("cleared_on", 1)
            ),
        )
        .groupBy("technical_company_code", "done_on")
        .agg(
            F.sum("items").alias("cleared_items"),
            F.sum("amount").cast(_TOTAL_TYPE).alias("cleared_amount"),
        )
    )
    zero_filled_totals = {
        name: F.coalesce(name, F.lit(0)) for name in ("cleared_items", "cleared_amount")
    }
    return lookup_join(
        completed_actions_df, cleared_totals_df, ["technical_company_code", "done_on"]
    ).withColumns(zero_filled_totals)


def versions_with_ratings(history_df: DataFrame, raw_kpi_df: DataFrame) -> DataFrame:
    """Join each item version to the buyer's risk class and credit limit as of ``valid_from``."""
    ratings_df = deduplicate_by_load_order(
        filter_valid_times(raw_kpi_df), [COMPANY_KEY_COL, EXTRACTION_DATE_COL]
    ).select(
        F.col(COMPANY_KEY_COL).alias(BUYER_KEY_COL),
        F.col(EXTRACTION_DATE_COL).alias("rated_at"),
        "risk_class",
        amount("credit_limit").alias("credit_limit"),
    )
    return as_of_join(
        history_df.select(ITEM_KEY_COL, "valid_from", BUYER_KEY_COL),
        ratings_df,
        BUYER_KEY_COL,
        "valid_from",
        "rated_at",
    )


def find_stale_open_items(raw_transactions_df: DataFrame) -> DataFrame:
    """Find unpaid items that no longer appear in their unit's extracts and therefore never close."""
    extraction_date = F.col(EXTRACTION_DATE_COL).cast("date")
    latest_extracts_df = (
        filter_valid_times(raw_transactions_df)
        .dropna(subset=[UNIT_COL])
        .groupBy(UNIT_COL)
        .agg(F.max(extraction_date).alias("newest_day"))
    )
    unpaid_df = invoice_items(raw_transactions_df).filter(
        "balance != 0 AND item_clearing_date IS NULL"
    )
    return (
        lookup_join(
            unpaid_df.withColumn("last_seen", extraction_date),
            latest_extracts_df,
            [UNIT_COL],
            "inner",
        )
        .select(
            ITEM_KEY_COL,
            UNIT_COL,
            BUYER_KEY_COL,
            "balance",
            "last_seen",
            F.datediff("newest_day", "last_seen").alias("days_missing"),
        )
        .filter("days_missing > 0")
    )


def delay_quantiles(items_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate quantiles of days paid past due by currency and payment method, within a rank error of 1/accuracy."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_columns = ["item_currency", "method_of_payment_code"]
    return (
        items_df.withColumn("delay", F.datediff("cleared_on", "due_on"))
        .filter("delay IS NOT NULL")
        .groupBy(group_columns)
        .agg(
            F.count("*").alias("cleared_items"),
            F.percentile_approx("delay", list(quantiles.values()), accuracy).alias(
                "delays"
            ),
        )
        .select(
            *group_columns,
            "cleared_items",
            *(
                F.col("delays")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
