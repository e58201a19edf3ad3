"""Receivables jobs: load the extracts, then rebuild the log, current-state and history tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.receivables import (
    EXTRACTION_DATE_COL,
    KPI_FEED,
    RECEIVABLES_FEEDS,
)
from wharfinger.jobs.file_load import (
    LoadSummary,
    load_chunks,
    load_files,
    read_file_chunks,
    read_pending_chunks,
    read_raw,
)
from wharfinger.operators.history import (
    apply_changes,
    detect_changed_entities,
    extend_history,
    initialize_history,
)
from wharfinger.plans import receivables
from wharfinger.plans.pending import replaced_files
from wharfinger.plans.receivables import ACTIONS, TRANSACTIONS, Extract
from wharfinger.run import Run
from wharfinger.session import cached, checkpoint, run_concurrently
from wharfinger.sinks.ledger import RawTableSnapshot, file_ledger
from wharfinger.sinks.tables import TableWrite
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.landing import LandingZone
from wharfinger.sources.records import extract_record_keys, reject_files

logger = logging.getLogger(__name__)

KPI = "kpi"
TRACKED_EXTRACTS = {extract.name: extract for extract in (TRANSACTIONS, ACTIONS)}
ALL_EXTRACTS = (*TRACKED_EXTRACTS, KPI)


def run_daily(
    warehouse: Warehouse,
    landing: LandingZone,
    run: Run,
    extracts: Sequence[str] = ALL_EXTRACTS,
    token: str | None = None,
) -> dict[str, LoadSummary]:
    """Run the daily job for the given extracts, optionally limited to files whose names contain ``token``.

    Files are read in a single scan, then the extracts are processed concurrently. A failed extract does
    not stop the others; its error is raised after they finish.
    """
    if unknown := set(extracts) - set(ALL_EXTRACTS):
        raise ValueError(
            f"unknown extracts {sorted(unknown)}; choose from {ALL_EXTRACTS}"
        )
    names = list(dict.fromkeys(extracts))
    feeds = [KPI_FEED if name == KPI else TRACKED_EXTRACTS[name].feed for name in names]
    chunks = read_pending_chunks(
        warehouse, landing, feeds, run.at, None if token is None else [token]
    )

    def ingest(name: str) -> LoadSummary:
        if name == KPI:
            return _ingest_kpi(warehouse, chunks, run)
        return _ingest_extract(warehouse, chunks, TRACKED_EXTRACTS[name], run)

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, (partial(ingest, name) for name in names)
            ),
        )
    )


def run_extract(
    warehouse: Warehouse,
    landing: LandingZone,
    extract: Extract,
    run: Run,
    tokens: Sequence[str] | None = None,
) -> LoadSummary:
    """Load one extract, refresh its log and current state, and merge a snapshot into its history.

    A malformed extraction time fails the run and leaves all published tables unchanged. If it is
    in a new file, no files are committed to the ledger either: fix or remove that file and rerun.
    """
    return _ingest_extract(
        warehouse,
        read_pending_chunks(warehouse, landing, [extract.feed], run.at, tokens),
        extract,
        run,
    )


def run_kpi(
    warehouse: Warehouse,
    landing: LandingZone,
    run: Run,
    tokens: Sequence[str] | None = None,
) -> LoadSummary:
    """Load the KPI extracts and rebuild the KPI table. No view is published because its schema varies."""
    return _ingest_kpi(
        warehouse,
        read_pending_chunks(warehouse, landing, [KPI_FEED], run.at, tokens),
        run,
    )


def run_corrections(
    warehouse: Warehouse, landing: LandingZone, run: Run
) -> LoadSummary:
    """Replace the rows of extract files that were modified after loading, then rebuild all tables.

    A correction that is unreadable or has a malformed extraction time is reported and deletes no rows.
    Tables are rebuilt even if there are no corrections, to recover from a run interrupted after loading.
    """
    corrected_files = replaced_files(
        landing.listing(), file_ledger(warehouse).entries()
    )
    chunks = mark_malformed_files(
        read_file_chunks(landing, RECEIVABLES_FEEDS, corrected_files)
    )
    summary = load_chunks(warehouse, chunks, RECEIVABLES_FEEDS, run, replacing=True)
    rebuild_all(warehouse)
    return summary


def rebuild_all(warehouse: Warehouse) -> None:
    """Rebuild the log, current-state, history and KPI tables from the raw tables, and publish all but the KPI table."""
    builders = (build_log, build_current, rebuild_history)
    steps = [
        partial(builder, warehouse, extract)
        for extract in TRACKED_EXTRACTS.values()
        for builder in builders
    ]
    run_concurrently(warehouse.spark, [*steps, partial(build_kpi, warehouse)])
    for extract in TRACKED_EXTRACTS.values():
        warehouse.publish(extract.history_table)


def mark_malformed_files(chunks: DataFrame | None) -> DataFrame | None:
    """Mark files with a malformed extraction time as unreadable, since they would fail downstream builds."""
    if chunks is None:
        return None
    malformed = receivables.filter_malformed_times(
        extract_record_keys(chunks, [TRANSACTIONS.feed, ACTIONS.feed])
    )
    reason = F.format_string(
        "record %d has the malformed time '%s'",
        F.min("row_idx"),
        F.min_by(EXTRACTION_DATE_COL, "row_idx"),
    )
    with cached(malformed.groupBy("file_id").agg(reason.alias("fault"))) as file_errors:
        return (
            checkpoint(reject_files(chunks, file_errors))
            if file_errors.count()
            else chunks
        )


def day_tokens(start_date: date, end_date: date) -> list[str]:
    """Return the ``YYYYMMDD`` file name token for each date in an inclusive range."""
    return [
        f"{start_date + timedelta(days=offset):%Y%m%d}"
        for offset in range((end_date - start_date).days + 1)
    ]


def run_backfill(
    warehouse: Warehouse,
    landing: LandingZone,
    extract: Extract,
    run: Run,
    date_tokens: Sequence[str],
) -> LoadSummary:
    """Load the files matching ``date_tokens`` and backfill the history with every version they contain.

    A snapshot would capture only the last date. The history's lineage tag determines which loads are
    still unprocessed, so the next run completes one interrupted after loading. The history is rebuilt
    if processed rows have been deleted or can no longer be distinguished from new ones.
    """
    summary = load_files(
        warehouse,
        landing,
        [extract.feed],
        run,
        tokens=date_tokens,
        check=_validate_extraction_times,
    )
    run_concurrently(
        warehouse.spark,
        (
            partial(builder, warehouse, extract)
            for builder in (build_log, advance_current)
        ),
    )

    raw = _get_raw_table(warehouse, extract)
    base_write = _get_latest_history(warehouse, extract)
    schema = extract.feed.raw_schema
    if base_write and (processed_raw := _raw_as_of_tag(raw, base_write.tag)):
        new_rows = raw.added_by(raw.loads[len(processed_raw.loads) :], schema)
        missed = receivables.missed_observations(
            new_rows, processed_raw.read(schema), extract
        )
        existing = warehouse.table(extract.history_table).unsettled(
            base_write, extract.history_schema
        )
        history = extend_history(
            existing,
            missed,
            extract.key,
            EXTRACTION_DATE_COL,
            receivables.find_hot_entities(new_rows, extract),
        )
        _update_history(warehouse, extract, base_write, history)
    else:
        rebuild_history(warehouse, extract)
    warehouse.publish(extract.history_table)
    return summary


def build_log(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Rebuild and publish the extract log: every loaded row, with its extraction time parsed."""
    log = warehouse.table(extract.name).replace(
        receivables.extract_log(read_raw(warehouse, extract.feed), extract)
    )
    warehouse.publish(extract.name)
    return log


def build_current(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Rebuild and publish the current state (the latest row per entity) from the full raw table."""
    current = _rebuild_current(warehouse, extract, _get_raw_table(warehouse, extract))
    warehouse.publish(extract.current_table)
    return current


def advance_current(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Upsert new loads into the current state and publish it. This is the incremental form of ``build_current``."""
    current = _refresh_current(warehouse, extract)
    warehouse.publish(extract.current_table)
    return current


def build_kpi(warehouse: Warehouse) -> DataFrame:
    """Rebuild the KPI table."""
    return warehouse.table(KPI).replace(
        receivables.kpi_rows(read_raw(warehouse, KPI_FEED))
    )


def take_snapshot(
    warehouse: Warehouse, extract: Extract, current: DataFrame | None = None
) -> DataFrame:
    """Merge the current state, derived from the raw table by default, into the SCD Type 2 history.

    Previously closed versions are neither read nor rewritten.
    """
    if current is None:
        current = _refresh_current(warehouse, extract)
    snapshot = receivables.to_snapshot(current, extract)
    if not (base_write := _get_latest_history(warehouse, extract)):
        return _overwrite_history(
            warehouse,
            extract,
            initialize_history(snapshot, extract.key, EXTRACTION_DATE_COL),
        )
    existing = warehouse.table(extract.history_table).unsettled(
        base_write, extract.history_schema
    )
    with cached(
        detect_changed_entities(existing, snapshot, extract.key, EXTRACTION_DATE_COL)
    ) as changed:
        logger.info("%d %s are new or changed", changed.count(), extract.name)
        return _update_history(
            warehouse,
            extract,
            base_write,
            apply_changes(existing, snapshot, changed, extract.key),
        )


def rebuild_history(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Rebuild the history from all stored extracts.

    Rows missing a key or an extraction time are written to ``<extract>_untracked``.
    """
    raw = read_raw(warehouse, extract.feed)
    untracked_table = warehouse.table(f"{extract.name}_untracked")
    steps = [
        lambda: _overwrite_history(
            warehouse, extract, receivables.wide_history(raw, extract)
        ),
        partial(
            untracked_table.replace,
            receivables.filter_untrackable(raw, extract).hint("rebalance"),
        ),
    ]
    return run_concurrently(warehouse.spark, steps)[0]


def _ingest_extract(
    warehouse: Warehouse, chunks: DataFrame | None, extract: Extract, run: Run
) -> LoadSummary:
    summary = load_chunks(
        warehouse, chunks, [extract.feed], run, check=_validate_extraction_times
    )
    steps = [
        partial(build_log, warehouse, extract),
        lambda: take_snapshot(warehouse, extract, advance_current(warehouse, extract)),
    ]
    run_concurrently(warehouse.spark, steps)
    warehouse.publish(extract.history_table)
    return summary


def _ingest_kpi(
    warehouse: Warehouse, chunks: DataFrame | None, run: Run
) -> LoadSummary:
    summary = load_chunks(warehouse, chunks, [KPI_FEED], run)
    build_kpi(warehouse)
    return summary


def _validate_extraction_times(raw: DataFrame) -> None:
    # Once committed to the raw table, a malformed extraction time would fail every later rebuild.
    malformed = (
        receivables.filter_malformed_times(raw)
        .selectExpr(f"min(struct(source_file, row_idx, {EXTRACTION_DATE_COL}))")
        .first()[0]
    )
    if malformed:
        raise ValueError(
            f"record {malformed.row_idx} of {malformed.source_file} has the malformed time {malformed[EXTRACTION_DATE_COL]!r}"
        )


def _rebuild_current(
    warehouse: Warehouse, extract: Extract, raw: RawTableSnapshot
) -> DataFrame:
    raw_rows = raw.read(extract.feed.raw_schema)
    # Parse the timestamps first so a malformed value raises one clear error instead of failing several stages.
    receivables.extract_log(raw_rows, extract).agg(F.max(EXTRACTION_DATE_COL)).collect()
    current = receivables.current_rows(raw_rows, extract)
    return warehouse.table(extract.current_table).replace(
        current, tag=_lineage_tag(raw)
    )


def _refresh_current(warehouse: Warehouse, extract: Extract) -> DataFrame:
    """Incrementally refresh the current state using ``<extract>_newest``, a narrow index of each entity's latest row.

    If processed rows have since been rolled back or deleted, both tables are rebuilt from the full raw table.
    """
    raw = _get_raw_table(warehouse, extract)
    schema = extract.feed.raw_schema
    state_table = warehouse.table(extract.current_table)
    index_table = warehouse.table(f"{extract.name}_newest")
    state_source = state_table.exists() and _raw_as_of_tag(
        raw, state_table.latest().tag
    )
    # The index may lag behind the current state, because applying a load is idempotent.
    index_writes = (
        (write, _raw_as_of_tag(raw, write.tag)) for write in index_table.writes()[-2:]
    )
    usable = [
        (write, source)
        for write, source in index_writes
        if state_source and source and len(source.loads) <= len(state_source.loads)
    ]
    if not usable:
        rebuild_index = partial(
            index_table.replace,
            receivables.latest_row_refs(raw.read(schema), extract),
            tag=_lineage_tag(raw),
        )
        return run_concurrently(
            warehouse.spark,
            [partial(_rebuild_current, warehouse, extract, raw), rebuild_index],
        )[0]

    index_write, index_source = usable[-1]
    current = state_table.read(extract.dated_schema).select(extract.columns)
    if index_source.loads == raw.loads:
        return current
    new_rows = raw.added_by(raw.loads[len(index_source.loads) :], schema)
    previous_refs = warehouse.spark.read.schema(extract.dated_schema).parquet(
        index_write.path
    )
    latest_refs = index_table.replace(
        receivables.latest_row_refs(new_rows, extract, previous_refs),
        tag=_lineage_tag(raw),
    )
    return state_table.replace(
        receivables.upsert_current_state(current, new_rows, latest_refs, extract),
        tag=_lineage_tag(raw),
    )


def _get_raw_table(warehouse: Warehouse, extract: Extract) -> RawTableSnapshot:
    return file_ledger(warehouse).raw(extract.feed.raw_table)


def _lineage_tag(raw: RawTableSnapshot) -> str:
    """Return the tag for a table built from ``raw``: the load count and a hash of its sources."""
    sources = " ".join([raw.warehouse.inherited.get(raw.name, ""), *raw.loads])
    return f"{len(raw.loads)}-loads-{sha256(sources.encode()).hexdigest()[:32]}"


def _raw_as_of_tag(raw: RawTableSnapshot, tag: str) -> RawTableSnapshot | None:
    """Return the raw table snapshot as of ``tag`` if it has only been appended to since, otherwise None."""
    load_count = tag.partition("-")[0]
    snapshot = raw.before(int(load_count)) if load_count.isdigit() else None
    return snapshot if snapshot and _lineage_tag(snapshot) == tag else None


def _get_latest_history(warehouse: Warehouse, extract: Extract) -> TableWrite | None:
    """Return the latest history write, if any. An inherited history covers only the inherited raw rows."""
    if writes := warehouse.table(extract.history_table).writes():
        return writes[-1]
    inherited_path = warehouse.inherited.get(extract.history_table)
    return (
        TableWrite(
            0,
            _lineage_tag(replace(_get_raw_table(warehouse, extract), loads=())),
            inherited_path,
        )
        if inherited_path
        else None
    )


def _update_history(
    warehouse: Warehouse, extract: Extract, base_write: TableWrite, versions: DataFrame
) -> DataFrame:
    table = warehouse.table(extract.history_table)
    return table.revise(
        versions,
        F.isnotnull("valid_to"),
        base_write,
        _lineage_tag(_get_raw_table(warehouse, extract)),
    )


def _overwrite_history(
    warehouse: Warehouse, extract: Extract, history: DataFrame
) -> DataFrame:
    return warehouse.table(extract.history_table).replace(
        history, tag=_lineage_tag(_get_raw_table(warehouse, extract))
    )
