"""Change history and point-in-time reports for extracted entities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.feeds.receivables import (
    ACTION_KEY_COL,
    BALANCE_COL,
    EXTRACTION_DATE_COL,
    ITEM_KEY_COL,
)
from wharfinger.functions.hashing import row_hash
from wharfinger.functions.sql import column_array, string_array
from wharfinger.functions.text import amount
from wharfinger.functions.times import parse_load_date
from wharfinger.operators.dedup import (
    first_per_key,
    deduplicate_by_load_order,
    load_order,
    recency,
)
from wharfinger.operators.history import change_type, spells
from wharfinger.operators.timelines import Timelines
from wharfinger.plans.receivables import (
    ACTIONS,
    TRANSACTIONS,
    Extract,
    find_hot_entities,
    full_history,
    filter_trackable,
)
from wharfinger.schemas import LOAD_TIMESTAMP_COLUMN


def _previous_and_current_state(
    df: DataFrame, key: str, state: Column, cutoff_date: date
) -> DataFrame:
    """Return each entity's latest ``state`` loaded before ``cutoff_date`` (``earlier``) and overall (``now``)."""
    loaded_before_cutoff = parse_load_date(LOAD_TIMESTAMP_COLUMN) < cutoff_date
    return (
        df.select(
            key,
            state.alias("state"),
            recency(EXTRACTION_DATE_COL).alias("recency"),
            loaded_before_cutoff.alias("was_known"),
        )
        .groupBy(key)
        .agg(
            F.max_by("state", F.when(F.col("was_known"), F.col("recency"))).alias(
                "earlier"
            ),
            F.max_by("state", "recency").alias("now"),
        )
    )


def changes_since(raw: DataFrame, extract: Extract, cutoff_date: date) -> DataFrame:
    """Compare each entity's current state with its state from the loads before ``cutoff_date``."""
    state = F.when(extract.in_scope, row_hash(extract.tracked))
    old_hash = F.col("earlier")
    new_hash = F.col("now")
    return (
        _previous_and_current_state(
            filter_trackable(raw, extract), extract.key, state, cutoff_date
        )
        .filter(old_hash.isNotNull() | new_hash.isNotNull())
        .select(
            extract.key,
            change_type(old_hash, new_hash).alias("change_type"),
            old_hash.alias("old_hash"),
            new_hash.alias("new_hash"),
        )
    )


def items_as_of(raw_transactions: DataFrame, as_of_date: date) -> DataFrame:
    """Return each in-scope item at the start of ``as_of_date``, both as restated by later loads and as known then."""
    state = F.struct(
        EXTRACTION_DATE_COL,
        "status_code",
        F.col(BALANCE_COL).alias("balance"),
        TRANSACTIONS.in_scope.alias("in_scope"),
    )
    transactions = filter_trackable(raw_transactions, TRANSACTIONS).filter(
        F.col(EXTRACTION_DATE_COL).cast("date") < as_of_date
    )

    def unpack_state(state_col: str, prefix: str) -> list[Column]:
        return [
            F.col(state_col)[EXTRACTION_DATE_COL].alias(f"{prefix}extracted_at"),
            F.col(state_col)["status_code"].alias(f"{prefix}status_code"),
            amount(f"{state_col}.balance").alias(f"{prefix}balance"),
        ]

    unchanged_sql = "known_extracted_at IS NOT NULL AND status_code <=> known_status_code AND balance <=> known_balance"
    return (
        _previous_and_current_state(transactions, ITEM_KEY_COL, state, as_of_date)
        .filter("now.in_scope")
        .select(
            ITEM_KEY_COL, *unpack_state("now", ""), *unpack_state("earlier", "known_")
        )
        .withColumn("restated", ~F.expr(unchanged_sql))
    )


def replay_snapshots(raw: DataFrame, extract: Extract) -> DataFrame:
    """Rebuild, in a single pass, the history that a snapshot after each load day would have produced.

    Each snapshot uses an entity's latest row loaded that day, unless a newer one was loaded earlier.
    """
    hashed_rows = filter_trackable(raw, extract).withColumns(
        {
            "snapshot_day": parse_load_date(LOAD_TIMESTAMP_COLUMN),
            "row_hash": row_hash(extract.tracked),
        }
    )
    high_watermark = F.max(EXTRACTION_DATE_COL).over(
        Window.partitionBy(extract.key).orderBy("snapshot_day")
    )
    snapshot_rows = (
        first_per_key(
            hashed_rows,
            [extract.key, "snapshot_day"],
            [F.desc(EXTRACTION_DATE_COL), *load_order()],
        )
        .withColumn("is_newest", F.col(EXTRACTION_DATE_COL) == high_watermark)
        .filter("is_newest")
    )
    versions = spells(
        snapshot_rows,
        [extract.key],
        EXTRACTION_DATE_COL,
        F.col("row_hash"),
        order=["snapshot_day"],
    )
    return versions.select(
        extract.key, "snapshot_day", "row_hash", "valid_from", "valid_to"
    )


def find_missed_versions(raw: DataFrame, extract: Extract) -> DataFrame:
    """Find versions in the full history that daily snapshots did not capture with the same ``valid_from``.

    A snapshot skips an extract that is loaded together with or after a newer one.
    """
    join_keys = [extract.key, "valid_from", "row_hash"]
    all_versions = full_history(raw, extract).select(
        *join_keys, "valid_to", LOAD_TIMESTAMP_COLUMN
    )
    return all_versions.join(replay_snapshots(raw, extract), join_keys, "left_anti")


def field_changes(
    history: DataFrame, extract: Extract, busy: Sequence[str] = ()
) -> DataFrame:
    """Return one row per version and tracked column that differs from the previous version.

    Nulls and empty strings are treated as equal.
    """
    changed_indexes_sql = f"filter(sequence(0, {len(extract.tracked) - 1}), i -> ifnull(old[i], '') != ifnull(new[i], ''))"
    change_struct_sql = f"struct({string_array(extract.tracked)}[i] AS column_name, old[i] AS old_value, new[i] AS new_value)"
    versions = history.selectExpr(
        extract.key,
        "valid_from AS changed_at",
        f"{column_array(extract.tracked)} AS new",
    )
    return (
        Timelines([extract.key], ["changed_at"], busy)
        .with_previous(versions, "old", F.col("new"))
        .filter("old IS NOT NULL")
        .selectExpr(
            extract.key,
            "changed_at",
            f"inline(transform({changed_indexes_sql}, i -> {change_struct_sql}))",
        )
    )


def state_transitions(raw_actions: DataFrame) -> DataFrame:
    """Count action state transitions and compute the mean hours spent in the preceding state."""
    actions = deduplicate_by_load_order(
        filter_trackable(raw_actions, ACTIONS), [ACTION_KEY_COL, EXTRACTION_DATE_COL]
    ).filter("state IS NOT NULL")
    duration_seconds = (F.col("valid_to") - F.col("valid_from")).cast("long")
    hot_keys = find_hot_entities(raw_actions, ACTIONS)
    return (
        Timelines([ACTION_KEY_COL], [EXTRACTION_DATE_COL], hot_keys)
        .with_next(
            spells(
                actions,
                [ACTION_KEY_COL],
                EXTRACTION_DATE_COL,
                F.col("state"),
                busy=hot_keys,
            ),
            "next_state",
            F.col("state"),
        )
        .groupBy("state", "next_state")
        .agg(
            F.count("*").alias("spells"),
            F.count_distinct(ACTION_KEY_COL).alias("actions"),
            (F.avg(duration_seconds) / 3600).alias("mean_hours"),
        )
    )
