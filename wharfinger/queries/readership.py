"""Cleaning and reporting queries for the five readership feeds."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.feeds.readership import FEED_A, FEED_C, READERSHIP_FEEDS
from wharfinger.jobs import readership as jobs
from wharfinger.jobs.file_load import load_files, read_raw
from wharfinger.plans import audience, load_audits, readership
from wharfinger.plans.readership import MODELS, ReadershipModel
from wharfinger.queries.common import (
    FILES_RUN_TIME,
    input_tables,
    create_scratch_warehouse,
)
from wharfinger.run import Run
from wharfinger.sinks.ledger import file_ledger
from wharfinger.sources.tables import TableFolder

_FEED_NAMES = [feed.target for feed in READERSHIP_FEEDS]


def build_combined_reads(tables: TableFolder) -> DataFrame:
    """Build the combined reads directly from the raw tables so each query benefits from column pruning."""
    return readership.unified_reads(
        {model.feed.target: model.clean(tables.raw(model.feed)) for model in MODELS}
    )


def _build_clean_table(
    spark: SparkSession, data_dir: str, model: ReadershipModel
) -> DataFrame:
    return jobs.build_clean_table(
        create_scratch_warehouse(input_tables(spark, data_dir), model.feed.raw_table),
        model,
    )


def _simulate_interruption(appended: DataFrame) -> None:
    raise InterruptedError("stopped between appending rows and logging files")


def model_readership_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed A's clean table, keeping the latest record per read and parsing timestamps."""
    return _build_clean_table(spark, data_dir, readership.MODEL_A)


def model_readership_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed B's clean table, dropping excluded documents and parsing the view timestamp."""
    return _build_clean_table(spark, data_dir, readership.MODEL_B)


def model_readership_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed C's clean table, keeping the latest record per read and parsing report numbers and timestamps."""
    return _build_clean_table(spark, data_dir, readership.MODEL_C)


def model_readership_d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed D's clean table, filtering to buy-side reads and parsing timestamps."""
    return _build_clean_table(spark, data_dir, readership.MODEL_D)


def model_readership_e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild feed E's clean table, dropping excluded documents and keeping the latest record per read."""
    return _build_clean_table(spark, data_dir, readership.MODEL_E)


def job_readership_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily readership job on the stored raw tables and count clean rows by feed and day."""
    tables = input_tables(spark, data_dir)
    run = Run(FILES_RUN_TIME)
    warehouse = create_scratch_warehouse(
        tables, "file_ledger", *(feed.raw_table for feed in READERSHIP_FEEDS)
    )
    jobs.run_daily(warehouse, tables.landing(), run)
    return readership.reads_per_day(jobs.read_clean_tables(warehouse), run.load_stamp)


def job_readership_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail a load before its ledger write, rerun it twice, and count rows and entries per file."""
    tables = input_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(tables, "file_ledger")
    landing = tables.landing()
    interrupted_run, *reruns = runs = [Run(FILES_RUN_TIME) for _ in range(3)]
    with suppress(InterruptedError):
        load_files(
            warehouse,
            landing,
            READERSHIP_FEEDS,
            interrupted_run,
            check=_simulate_interruption,
        )
    for run in reruns:
        load_files(warehouse, landing, READERSHIP_FEEDS, run)

    new_files_df = (
        file_ledger(warehouse)
        .entries()
        .groupBy("feed", "file_name")
        .agg(
            F.count("*").alias("ledger_entries"),
            F.bool_or(F.col("batch_id").isin([run.batch_id for run in runs])).alias(
                "is_new"
            ),
        )
        .filter("is_new")
    )
    file_counts_df = load_audits.with_row_counts(
        new_files_df, lambda feed: read_raw(warehouse, feed), READERSHIP_FEEDS
    )
    return file_counts_df.select("feed", "file_name", "row_count", "ledger_entries")


def readership_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the union of the five clean tables as a single table of read events."""
    tables = input_tables(spark, data_dir)
    return jobs.build_unified(
        create_scratch_warehouse(tables), build_combined_reads(tables)
    )


def readership_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly report, analyst and firm marts and return their union."""
    tables = input_tables(spark, data_dir)
    marts = jobs.build_marts(
        create_scratch_warehouse(tables), build_combined_reads(tables)
    )
    return reduce(
        DataFrame.union,
        (
            mart_df.select(F.lit(name).alias("mart"), "*")
            for name, mart_df in marts.items()
        ),
    )


def document_daily_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reads, distinct readers and cumulative reach for each report."""
    return audience.daily_reads(build_combined_reads(input_tables(spark, data_dir)))


def analyst_top_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each analyst's top three reports per week by distinct reader count."""
    return audience.top_reports(build_combined_reads(input_tables(spark, data_dir)))


def reader_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reader's reads across all feeds. More than 30 minutes of inactivity ends a session."""
    return audience.sessionize(
        build_combined_reads(input_tables(spark, data_dir)), _FEED_NAMES
    )


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap for each pair of feeds."""
    return audience.audience_overlap(
        build_combined_reads(input_tables(spark, data_dir)), _FEED_NAMES
    )


def approx_document_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a reader sketch per report and week, and estimate weekly and overall reach from them."""
    tables = input_tables(spark, data_dir)
    return audience.estimate_reach(
        jobs.build_reach_sketches(
            create_scratch_warehouse(tables), build_combined_reads(tables)
        )
    )


def reader_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve email addresses linked by shared vendor reader IDs to a single identity."""
    return audience.resolve_identities(
        build_combined_reads(input_tables(spark, data_dir))
    )


def firm_ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each firm in feed C to its ultimate parent for reporting readership by corporate group."""
    return audience.resolve_ultimate_parents(input_tables(spark, data_dir).raw(FEED_C))


def firm_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match firm names across feeds, since the feeds have no common firm ID."""
    return audience.fuzzy_match_firm_names(
        build_combined_reads(input_tables(spark, data_dir))
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reads that feed A delivered more than once and list the columns that changed."""
    return load_audits.find_redeliveries(
        input_tables(spark, data_dir).raw(FEED_A), FEED_A, readership.READ_KEY_A
    )


def late_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's distribution of read-to-load lag in days, to show when a day's data is complete."""
    return load_audits.load_lags(input_tables(spark, data_dir).raw, MODELS)


def time_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's timestamp formats and count the values that become null in the clean tables."""
    return load_audits.profile_time_formats(input_tables(spark, data_dir).raw, MODELS)
