"""The receivables models: extract log, current state and SCD Type 2 history of each tracked extract."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from wharfinger.feeds.receivables import (
    ACTION_KEY_COL,
    ACTION_FEED,
    EXTRACTION_DATE_COL,
    ITEM_KEY_COL,
    TRANSACTION_FEED,
)
from wharfinger.feeds.spec import Feed
from wharfinger.functions.hashing import row_hash
from wharfinger.functions.sql import literal
from wharfinger.functions.times import day_first_time, strict_day_first_time
from wharfinger.operators.dedup import (
    current_state,
    first_per_key,
    deduplicate_by_load_order,
    load_order,
    fetch_prefiltered_rows,
    fetch_rows_by_key,
    wide_current_state,
)
from wharfinger.operators.history import (
    VERSION_COLUMNS,
    build_history,
    spells,
    version_metadata,
)
from wharfinger.operators.joins import lookup_join, bloom_filter_rows
from wharfinger.operators.timelines import find_hot_keys, inspect_keys
from wharfinger.schemas import LINEAGE_COLUMNS, LOAD_TIMESTAMP_COLUMN
from wharfinger.session import checkpoint, repartition_by_key

# Sorting this many invoice rows takes well under 1 GB, even if every row starts a new version.
_RAW_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Extract:
    """A daily extract whose entities are tracked over time.

    If ``scope_column`` is set, reports include only rows whose value in it ends with ``scope_suffix``.
    The rest belong to other businesses that share the source system.
    """

    name: str
    feed: Feed
    key: str
    scope_column: str | None = None
    scope_suffix: str = ""

    @property
    def columns(self) -> list[str]:
        """The columns of the extract log and of the current state."""
        return [*self.feed.columns, LOAD_TIMESTAMP_COLUMN]

    @property
    def tracked(self) -> list[str]:
        """The columns used for change detection; a change in any of them starts a new version."""
        return [
            name
            for name in self.feed.columns
            if name not in (EXTRACTION_DATE_COL, self.key)
        ]

    @property
    def place(self) -> list[str]:
        """The key, extraction time and lineage columns, used to rank and identify raw rows."""
        return [self.key, EXTRACTION_DATE_COL, *LINEAGE_COLUMNS]

    @property
    def scope_condition(self) -> str:
        return (
            f"endswith({self.scope_column}, {literal(self.scope_suffix)})"
            if self.scope_column
            else "true"
        )

    @property
    def in_scope(self) -> Column:
        return F.expr(self.scope_condition)

    @property
    def current_table(self) -> str:
        return f"{self.name}_current"

    @property
    def history_table(self) -> str:
        return f"{self.name}_history"

    @property
    def dated_schema(self) -> StructType:
        """The raw table schema, with the extraction time as a timestamp."""
        time_field = StructField(EXTRACTION_DATE_COL, TimestampNTZType())
        return StructType(
            [
                time_field if field.name == EXTRACTION_DATE_COL else field
                for field in self.feed.raw_schema
            ]
        )

    @property
    def history_schema(self) -> StructType:
        time_cols = (EXTRACTION_DATE_COL, "updated_at", "valid_from", "valid_to")
        names = ["row_hash", *self.columns, *VERSION_COLUMNS]
        return StructType(
            [
                StructField(
                    name, TimestampNTZType() if name in time_cols else StringType()
                )
                for name in names
            ]
        )


TRANSACTIONS = Extract(
    "transactions",
    TRANSACTION_FEED,
    ITEM_KEY_COL,
    "technical_payment_center_code",
    "-PB",
)
ACTIONS = Extract("actions", ACTION_FEED, ACTION_KEY_COL)


def _parse_extract_time_strict(raw: DataFrame) -> DataFrame:
    return raw.withColumn(
        EXTRACTION_DATE_COL, strict_day_first_time(EXTRACTION_DATE_COL)
    )


def extract_log(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return all raw rows with the extraction time parsed. A malformed time fails the query."""
    return _parse_extract_time_strict(raw).selectExpr(*extract.columns)


def latest_records_strict(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the latest row for each entity, regardless of scope.

    Null keys count as one entity. A malformed extraction time fails the query.
    """
    return wide_current_state(
        _parse_extract_time_strict(raw), extract.key, EXTRACTION_DATE_COL
    )


def latest_row_refs(
    raw: DataFrame, extract: Extract, previous_refs: DataFrame | None = None
) -> DataFrame:
    """Return the key, time and lineage of each entity's latest row across ``raw`` and ``previous_refs``.

    ``is_new`` flags the rows that come from ``raw``.
    """
    ref_cols = [extract.key, EXTRACTION_DATE_COL, *LINEAGE_COLUMNS]
    row_refs = _parse_extract_time_strict(raw).select(
        *ref_cols, F.lit(True).alias("is_new")
    )
    if previous_refs is not None:
        row_refs = row_refs.union(previous_refs.select(*ref_cols, F.lit(False)))
    return current_state(row_refs, extract.key, EXTRACTION_DATE_COL)


def upsert_current_state(
    current: DataFrame, raw: DataFrame, row_refs: DataFrame, extract: Extract
) -> DataFrame:
    """Upsert new ``raw`` rows into the ``current`` state, given their ``latest_row_refs``."""
    updated_keys = row_refs.filter("is_new").select(extract.key)
    updates = lookup_join(
        current_rows(raw, extract), updated_keys, [extract.key], "left_semi"
    )
    return lookup_join(current, updated_keys, [extract.key], "left_anti").union(updates)


def to_current_state(latest: DataFrame, extract: Extract) -> DataFrame:
    """Build the current state from ``latest_records_strict`` output: keep in-scope rows and drop file lineage."""
    return latest.filter(extract.in_scope).selectExpr(*extract.columns)


def current_rows(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return each entity's latest row if it is in scope, never falling back to an older row."""
    return to_current_state(latest_records_strict(raw, extract), extract)


def kpi_rows(raw: DataFrame) -> DataFrame:
    """Return the KPI table: the unparsed raw rows with all columns received so far."""
    return raw.drop("batch_id")


def filter_valid_times(raw: DataFrame) -> DataFrame:
    """Parse the extraction time and keep the rows where it is valid."""
    return raw.withColumn(
        EXTRACTION_DATE_COL, day_first_time(EXTRACTION_DATE_COL)
    ).filter(F.col(EXTRACTION_DATE_COL).isNotNull())


def filter_malformed_times(raw: DataFrame) -> DataFrame:
    """Return rows with a malformed extraction time, which would fail the extract log and current-state queries."""
    return raw.filter(
        F.isnotnull(EXTRACTION_DATE_COL) & F.isnull(day_first_time(EXTRACTION_DATE_COL))
    )


def filter_trackable(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return rows with a non-null key and a valid, parsed extraction time. Only these can enter a history."""
    return filter_valid_times(raw.filter(F.col(extract.key).isNotNull()))


def filter_untrackable(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return the raw rows that ``filter_trackable`` excludes, unchanged."""
    return raw.filter(
        F.col(extract.key).isNull() | day_first_time(EXTRACTION_DATE_COL).isNull()
    )


def drop_superseded(raw: DataFrame, extract: Extract) -> DataFrame:
    """Keep each entity's latest trackable row and all untrackable rows, unchanged."""
    untrackable_id = F.expr(
        f"if({extract.key} IS NULL OR _time IS NULL, struct({', '.join(LINEAGE_COLUMNS)}), NULL)"
    )
    keyed_rows = raw.withColumn(
        "_time", day_first_time(EXTRACTION_DATE_COL)
    ).withColumn("_alone", untrackable_id)
    deduplicated = first_per_key(
        keyed_rows, [extract.key, "_alone"], [F.desc("_time"), *load_order()]
    )
    return fetch_rows_by_key(raw, deduplicated.select(extract.place), extract.place)


def latest_records_lenient(raw: DataFrame, key: str) -> DataFrame:
    """Return the latest raw row for each entity, parsing malformed extraction times as null."""
    return current_state(
        raw.withColumn(EXTRACTION_DATE_COL, day_first_time(EXTRACTION_DATE_COL)),
        key,
        EXTRACTION_DATE_COL,
    )


def latest_in_scope(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return each entity's latest trackable row if it is in scope. Reports use this as the current state."""
    latest = latest_records_lenient(
        raw.filter(f"{extract.key} IS NOT NULL"), extract.key
    )
    return latest.filter(f"{EXTRACTION_DATE_COL} IS NOT NULL").filter(extract.in_scope)


def _with_row_hash(df: DataFrame, extract: Extract) -> DataFrame:
    return df.withColumn("row_hash", row_hash(extract.tracked))


def to_snapshot(current: DataFrame, extract: Extract) -> DataFrame:
    """Convert a current-state table to observations for the history."""
    valid_rows = current.dropna(subset=[extract.key, EXTRACTION_DATE_COL])
    return _with_row_hash(valid_rows, extract).selectExpr("row_hash", *extract.columns)


def to_observations(df: DataFrame, extract: Extract) -> DataFrame:
    """Convert trackable rows to observations: the last row loaded per entity and extraction time, if in scope.

    Rows are hashed before the shuffle, so a report that selects a few columns shuffles only those.
    """
    return _deduplicate_observations(
        _with_row_hash(df, extract), extract, extract.columns
    )


def observation_row_refs(df: DataFrame, extract: Extract) -> DataFrame:
    """Return only the hash, key, time and lineage of the trackable rows that ``to_observations`` keeps."""
    row_refs = _with_row_hash(df, extract).select(
        "row_hash", *extract.place, extract.in_scope.alias("_in_scope")
    )
    return (
        deduplicate_by_load_order(row_refs, [extract.key, EXTRACTION_DATE_COL])
        .filter("_in_scope")
        .drop("_in_scope")
    )


def find_hot_entities(raw: DataFrame, extract: Extract) -> list[str]:
    """Find hot entity keys, such as a placeholder key, whose history must be split across partitions."""
    return find_hot_keys(raw, extract.key)


def full_history(
    raw: DataFrame, extract: Extract, busy: Sequence[str] | None = None
) -> DataFrame:
    """Build the full SCD Type 2 history from the stored extracts, in whatever order they were loaded.

    Rows are shuffled once, by entity. Only rows with a hot key are first deduplicated per timestamp and
    then partitioned by hour. ``busy`` lists the hot keys and defaults to the result of ``find_hot_entities``.
    """
    busy = find_hot_entities(raw, extract) if busy is None else busy
    return _apply_with_skew_handling(
        raw,
        extract,
        busy,
        partial(build_history, key=extract.key, time=EXTRACTION_DATE_COL),
    )


def wide_history(
    raw: DataFrame, extract: Extract, busy: Sequence[str] | None = None
) -> DataFrame:
    """Build the same result as ``full_history``, optimized for callers that read every column.

    Versions are computed from keys, times and hashes; only rows that start a version are fetched in full.
    The task count of both steps scales with the table, even if the session has few shuffle partitions.
    """
    busy = find_hot_entities(raw, extract) if busy is None else busy
    key = extract.key
    ref_cols = extract.place
    min_partitions = ceil(raw.count() / _RAW_ROWS_PER_TASK)
    build_versions = partial(
        spells, keys=[key], time=EXTRACTION_DATE_COL, state=F.col("row_hash")
    )
    versions = checkpoint(
        _apply_with_skew_handling(
            raw, extract, busy, build_versions, ref_cols, min_partitions
        )
    )

    # Prefilter on stored columns to avoid parsing and hashing most rows a second time.
    candidates = bloom_filter_rows(
        raw.filter(extract.in_scope), versions, [key, *LINEAGE_COLUMNS]
    )
    candidates = _with_row_hash(
        candidates.withColumn(EXTRACTION_DATE_COL, day_first_time(EXTRACTION_DATE_COL)),
        extract,
    )
    # Co-locate each entity's versions: they are similar, so they compress much better together.
    cluster_key = F.xxhash64(
        key, F.when(F.col(key).isin(*busy), F.col(EXTRACTION_DATE_COL))
    )
    # A load may contain two files with the same name, whose rows can only be distinguished by hash.
    version_rows = fetch_prefiltered_rows(
        candidates, versions, [*ref_cols, "row_hash"], cluster_key, min_partitions
    )
    return version_rows.withColumns(version_metadata(key)).selectExpr(
        *extract.history_schema.names
    )


def history_for_columns(
    raw: DataFrame,
    extract: Extract,
    columns: Sequence[str],
    busy: Sequence[str] | None = None,
) -> DataFrame:
    """Build the history of ``columns`` only; consecutive versions with equal values in them may be merged.

    This lets a report on a few columns skip reading and hashing the rest. The row hash can miss a
    change between null and an empty string, or one that moves a ``|`` into the next column. If the data
    allows such collisions, fall back to ``full_history`` so that the versions stay consistent with it.
    """
    leading_cols = extract.tracked[: max(map(extract.tracked.index, columns)) + 1]
    collision_checks = [
        *(f"{name} = ''" for name in columns),
        *(f"contains({name}, '|')" for name in leading_cols),
    ]
    hot_keys, has_collision_risk = inspect_keys(
        raw, extract.key, F.expr(" OR ".join(collision_checks))
    )
    busy = hot_keys if busy is None else busy
    state = F.struct(*columns)
    if has_collision_risk:
        versions = full_history(raw, extract, busy)
    else:
        versions = _apply_with_skew_handling(
            raw,
            extract,
            busy,
            partial(spells, keys=[extract.key], time=EXTRACTION_DATE_COL, state=state),
        )
    return versions.select(extract.key, *columns, "valid_from", "valid_to")


def missed_observations(
    new_raw: DataFrame, processed_raw: DataFrame, extract: Extract
) -> DataFrame:
    """Return the observations in ``new_raw`` after their entity's high-water mark, if any, in ``processed_raw``."""
    watermarks = (
        filter_trackable(processed_raw, extract)
        .groupBy(extract.key)
        .agg(F.max(EXTRACTION_DATE_COL).alias("seen_until"))
    )
    incoming = to_observations(filter_trackable(new_raw, extract), extract)
    return (
        lookup_join(incoming, watermarks, [extract.key])
        .filter(f"seen_until IS NULL OR {EXTRACTION_DATE_COL} > seen_until")
        .drop("seen_until")
    )


def _apply_with_skew_handling(
    raw: DataFrame,
    extract: Extract,
    busy: Sequence[str],
    transform: Callable[..., DataFrame],
    columns: Sequence[str] | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Apply ``transform`` to observations, using separate plans for regular keys and the hot keys in ``busy``."""
    hashed = _with_row_hash(filter_trackable(raw, extract), extract)
    is_hot_key = F.col(extract.key).isin(*busy)
    deduplicate = partial(
        _deduplicate_observations, extract=extract, columns=columns or extract.columns
    )
    non_skewed = transform(
        deduplicate(
            repartition_by_key(hashed.filter(~is_hot_key), extract.key, min_partitions)
        ),
        busy=(),
    )
    return (
        non_skewed.unionByName(
            transform(deduplicate(hashed.filter(is_hot_key)), busy=busy)
        )
        if busy
        else non_skewed
    )


def _deduplicate_observations(
    hashed: DataFrame, extract: Extract, columns: Sequence[str]
) -> DataFrame:
    last_loaded = deduplicate_by_load_order(hashed, [extract.key, EXTRACTION_DATE_COL])
    return last_loaded.filter(extract.in_scope).selectExpr("row_hash", *columns)
