"""Readership jobs: load the five feeds, then rebuild their clean tables and the marts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from wharfinger.feeds.readership import READERSHIP_FEEDS
from wharfinger.jobs.file_load import LoadSummary, load_files, read_raw
from wharfinger.plans import audience
from wharfinger.plans.readership import MODELS, ReadershipModel, unified_reads
from wharfinger.run import Run
from wharfinger.session import run_concurrently
from wharfinger.sinks.warehouse import Warehouse
from wharfinger.sources.landing import LandingZone

UNIFIED_TABLE = "readership_unified"

# Maps each mart to the column it groups the unified reads by.
MARTS = {
    "report_weekly": "doc_id",
    "analyst_weekly": "analyst",
    "firm_weekly": "firm_name",
}


def run_daily(
    warehouse: Warehouse, landing: LandingZone, run: Run, time_forms: Sequence[str] = ()
) -> LoadSummary:
    """Load the pending files of all five feeds, then overwrite their clean tables.

    ``time_forms`` are fallback Spark datetime patterns for timestamps that match no known format.
    """
    summary = load_files(warehouse, landing, READERSHIP_FEEDS, run)
    run_concurrently(
        warehouse.spark,
        (partial(build_clean_table, warehouse, model, time_forms) for model in MODELS),
    )
    return summary


def build_clean_table(
    warehouse: Warehouse, model: ReadershipModel, time_forms: Sequence[str] = ()
) -> DataFrame:
    """Rebuild a feed's clean table from its full raw table."""
    return warehouse.table(model.table).replace(
        model.clean(read_raw(warehouse, model.feed), time_forms)
    )


def read_clean_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the clean tables, keyed by feed target."""
    return {model.feed.target: warehouse.table(model.table).read() for model in MODELS}


def build_unified(warehouse: Warehouse, reads: DataFrame | None = None) -> DataFrame:
    """Overwrite the unified reads table, building it from the stored clean tables by default."""
    return warehouse.table(UNIFIED_TABLE).replace(
        unified_reads(read_clean_tables(warehouse)) if reads is None else reads
    )


def build_marts(
    warehouse: Warehouse, reads: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Rebuild the unified reads table and the weekly report, analyst and firm marts."""
    reads = build_unified(warehouse, reads)

    def build_mart(name: str, group_col: str) -> DataFrame:
        source = (
            audience.attribute_reads_to_analysts(reads)
            if group_col == "analyst"
            else reads
        )
        return warehouse.table(name).replace(
            audience.weekly_activity(source, group_col)
        )

    return dict(
        zip(
            MARTS,
            run_concurrently(
                warehouse.spark, (partial(build_mart, *mart) for mart in MARTS.items())
            ),
        )
    )


def build_reach_sketches(warehouse: Warehouse, reads: DataFrame) -> DataFrame:
    """Rebuild the table of mergeable distinct-reader sketches per report and week."""
    return warehouse.table("reach_sketches").replace(audience.reach_sketches(reads))
