"""SCD Type 2 history: one row per version of an entity, valid over ``[valid_from, valid_to)``.

An *observation* is a row with an entity key, a time and a ``row_hash`` of the tracked columns.
Callers first deduplicate to one observation per key and time, a step that pre-aggregates.
The windows here therefore hold at most one row per extract, however many duplicates a key had.
``busy`` lists the hot keys for which even that is too many rows; see ``timelines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.functions.hashing import version_id
from wharfinger.operators.joins import lookup_join
from wharfinger.operators.timelines import Timelines

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


def spells(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    state: Column,
    order: Sequence[str] = (),
    busy: Sequence[str] = (),
) -> DataFrame:
    """Return the first row of each consecutive run of the same ``state``, with ``valid_from`` and ``valid_to``.

    The sequence A, B, A produces three intervals. A key's absence does not close an interval, so its
    last one stays open. Rows are ordered by ``time`` unless ``order`` is given.
    """
    timelines = Timelines(keys, order or [time], busy)
    state_struct = F.struct(state.alias("state"))
    changes = timelines.with_previous(rows, "_before", state_struct).filter(
        ~state_struct.eqNullSafe(F.col("_before"))
    )
    return timelines.with_next(
        changes.drop("_before").withColumn("valid_from", F.col(time)),
        "valid_to",
        F.col(time),
    )


def version_metadata(key: str) -> dict[str, Column]:
    """Return the ``VERSION_COLUMNS`` that are derived from a version's key and ``valid_from``."""
    return {"scd_id": version_id(key, "valid_from"), "updated_at": F.col("valid_from")}


def _as_versions(changes: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    return changes.withColumns(version_metadata(key)).selectExpr(
        *columns, *VERSION_COLUMNS
    )


def initialize_history(snapshot: DataFrame, key: str, time: str) -> DataFrame:
    """Create an open version for each key from a snapshot with one observation per key."""
    validity_columns = {
        "valid_from": F.col(time),
        "valid_to": F.lit(None).cast(snapshot.schema[time].dataType),
    }
    return _as_versions(snapshot.withColumns(validity_columns), snapshot.columns, key)


def build_history(
    observations: DataFrame, key: str, time: str, busy: Sequence[str] = ()
) -> DataFrame:
    """Build the full history in one pass, with the observation columns followed by ``VERSION_COLUMNS``."""
    return _as_versions(
        spells(observations, [key], time, F.col("row_hash"), busy=busy),
        observations.columns,
        key,
    )


def extend_history(
    history: DataFrame,
    observations: DataFrame,
    key: str,
    time: str,
    busy: Sequence[str] = (),
) -> DataFrame:
    """Merge a snapshot, or any number of observations in time order, into ``history``.

    A new key opens a version. An unchanged hash is a no-op. A changed hash closes the open version
    and opens a new one. Closed versions are immutable, so they pass through without a shuffle.
    """
    open_versions = history.filter("valid_to IS NULL").selectExpr(
        *observations.columns, "0 AS _step"
    )
    timeline = open_versions.union(observations.withColumn("_step", F.lit(1)))
    changes = spells(
        timeline, [key], time, F.col("row_hash"), order=["_step", time], busy=busy
    )
    return _as_versions(changes, observations.columns, key).unionByName(
        history.filter("valid_to IS NOT NULL")
    )


def detect_changed_entities(
    history: DataFrame, snapshot: DataFrame, key: str, time: str
) -> DataFrame:
    """Return a snapshot's new or changed keys, with their time as ``changed_at``. Joins only keys and hashes."""
    current_hashes = history.filter("valid_to IS NULL").select(key, "row_hash")
    snapshot_hashes = snapshot.select(key, "row_hash", F.col(time).alias("changed_at"))
    return snapshot_hashes.join(
        current_hashes, current_hashes.columns, "left_anti"
    ).drop("row_hash")


def apply_changes(
    history: DataFrame, snapshot: DataFrame, changes: DataFrame, key: str
) -> DataFrame:
    """Merge a snapshot into ``history`` using the ``changes`` from ``detect_changed_entities``.

    Gives the same result as ``extend_history``, but without sorting or shuffling wide rows unless
    ``changes`` is too large to broadcast.
    """
    joined = lookup_join(history, changes, [key], nulls_match=False)
    updated = joined.withColumn("valid_to", F.coalesce("valid_to", "changed_at")).drop(
        "changed_at"
    )
    return (
        initialize_history(snapshot.join(changes, key), key, "changed_at")
        .select(updated.columns)
        .union(updated)
    )


def rewind_history(history: DataFrame, cutoffs: DataFrame, key: str) -> DataFrame:
    """Roll ``history`` back to its state before each key's ``since`` in ``cutoffs``. Other keys are unchanged."""
    return (
        history.join(cutoffs, key, "left")
        .filter("since IS NULL OR valid_from < since")
        .withColumn(
            "valid_to",
            F.expr("CASE WHEN since IS NULL OR valid_to < since THEN valid_to END"),
        )
        .selectExpr(*history.columns)
    )


def change_type(old_hash: Column, new_hash: Column) -> Column:
    """Classify an entity's change between two states. A null hash means it is absent from that state."""
    return (
        F.when(old_hash.isNull(), "new")
        .when(new_hash.isNull(), "left")
        .when(old_hash == new_hash, "unchanged")
        .otherwise("changed")
    )
