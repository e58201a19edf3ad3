"""Reports on the combined reads: reach, rankings, sessions and identity resolution.

Reads can be heavily skewed towards a single report or bot. Every plan therefore aggregates
first, and window functions only run over days, weeks or time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.functions.sql import string_array
from wharfinger.functions.times import week_start
from wharfinger.operators.dedup import first_per_key, deduplicate_by_load_order
from wharfinger.operators.graph import connected_components, tree_roots
from wharfinger.operators.joins import lookup_join
from wharfinger.operators.projection import select_once
from wharfinger.operators.sessions import with_session_start
from wharfinger.operators.similarity import find_similar_texts
from wharfinger.session import checkpoint

# A sketch has at most 2^13 registers: about 4 KiB, for a standard error near 1%.
_SKETCH_BITS = 13


def report_analysts(reads: DataFrame) -> DataFrame:
    """Return the most frequent ``analyst`` in each report's reads, breaking ties by the smallest value."""
    analyst_counts = (
        reads.filter("doc_id IS NOT NULL AND analyst IS NOT NULL")
        .groupBy("doc_id", "analyst")
        .count()
    )
    return first_per_key(analyst_counts, ["doc_id"], [F.desc("count"), "analyst"]).drop(
        "count"
    )


def attribute_reads_to_analysts(reads: DataFrame) -> DataFrame:
    """Assign each read to its report's analyst, so that feeds without an analyst are also counted."""
    return lookup_join(reads.drop("analyst"), report_analysts(reads), ["doc_id"])


def weekly_activity(reads: DataFrame, subject_col: str) -> DataFrame:
    """Count reads, distinct identified readers and distinct reports per ``subject_col`` value and week."""
    return (
        reads.filter(F.col(subject_col).isNotNull() & F.col("read_at").isNotNull())
        .groupBy(
            F.col(subject_col).alias("subject"),
            week_start(F.col("read_at")).alias("week_start"),
        )
        .agg(
            F.count("*").alias("read_count"),
            F.count_if(F.col("email").isNull()).alias("hidden_reads"),
            F.count_distinct("email").alias("readers"),
            F.count_distinct("doc_id").alias("reports"),
            F.min("read_at").alias("first_read_at"),
            F.max("read_at").alias("last_read_at"),
        )
    )


def daily_reads(reads: DataFrame) -> DataFrame:
    """Count reads, readers, first-time readers and cumulative readers per report and day."""
    first_day = F.min("read_day").over(Window.partitionBy("doc_id", "email"))
    return (
        _timestamped_report_reads(reads)
        .groupBy("doc_id", "email", F.col("read_at").cast("date").alias("read_day"))
        .count()
        .withColumn(
            "is_new", F.col("email").isNotNull() & (F.col("read_day") == first_day)
        )
        .groupBy("doc_id", "read_day")
        .agg(
            F.sum("count").alias("read_count"),
            F.count("email").alias("readers"),
            F.count_if("is_new").alias("new_readers"),
        )
        .withColumn(
            "readers_to_date",
            F.sum("new_readers").over(Window.partitionBy("doc_id").orderBy("read_day")),
        )
    )


def top_reports(reads: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` reports by distinct readers per analyst and week, breaking ties by the smaller id."""
    reads = checkpoint(reads.select("doc_id", "email", "analyst", "read_at"))
    weekly_readers = (
        _timestamped_report_reads(reads)
        .filter("email IS NOT NULL")
        .groupBy("doc_id", week_start(F.col("read_at")).alias("week_start"))
        .agg(F.count_distinct("email").alias("readers"))
    )
    rank_window = Window.partitionBy("analyst", "week_start").orderBy(
        F.desc("readers"), "doc_id"
    )
    return (
        weekly_readers.join(report_analysts(reads), "doc_id")
        .select(
            "analyst",
            "week_start",
            F.row_number().over(rank_window).alias("place"),
            "doc_id",
            "readers",
        )
        .filter(F.col("place") <= top_n)
    )


def sessionize(
    reads: DataFrame, feeds: Sequence[str], gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return one row per reader and session. Inactivity longer than ``gap`` starts a new session."""
    valid_reads = checkpoint(reads.select("email", "read_at", "doc_id", "feed")).dropna(
        subset=["email", "read_at"]
    )
    # Count feeds with a bitmask, since a second distinct count would triple the rows shuffled.
    feed_bit = F.expr(
        f"shiftleft(1L, int(array_position({string_array(feeds)}, feed)))"
    )
    return (
        with_session_start(valid_reads, "email", "read_at", gap)
        .groupBy("email", "started_at")
        .agg(
            F.max("read_at").alias("ended_at"),
            F.count("*").alias("read_count"),
            F.count_distinct("doc_id").alias("documents"),
            F.bit_count(F.bit_or(feed_bit)).cast("long").alias("feeds"),
        )
    )


def audience_overlap(reads: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Count the shared and exclusive readers for every pair of ``feeds``."""
    in_feed = {feed: F.col(f"_in_{index}") for index, feed in enumerate(feeds)}
    memberships = (
        reads.filter("email IS NOT NULL")
        .groupBy("email")
        .agg(
            *(
                F.bool_or(F.col("feed") == feed).alias(f"_in_{index}")
                for index, feed in enumerate(feeds)
            )
        )
    )

    def count_overlap(feed_1: str, feed_2: str) -> Column:
        return F.struct(
            F.lit(feed_1).alias("feed_1"),
            F.lit(feed_2).alias("feed_2"),
            F.count_if(in_feed[feed_1] & in_feed[feed_2]).alias("shared"),
            F.count_if(in_feed[feed_1] & ~in_feed[feed_2]).alias("only_1"),
            F.count_if(~in_feed[feed_1] & in_feed[feed_2]).alias("only_2"),
        )

    pairs = F.array(
        *(count_overlap(feed_1, feed_2) for feed_1, feed_2 in combinations(feeds, 2))
    )
    return (
        memberships.agg(pairs.alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn("jaccard", F.expr("try_divide(shared, shared + only_1 + only_2)"))
    )


def reach_sketches(reads: DataFrame) -> DataFrame:
    """Return the read count and a HyperLogLog ``sketch`` of the readers per report and week."""
    return (
        _timestamped_report_reads(reads)
        .filter("email IS NOT NULL")
        .groupBy("doc_id", week_start(F.col("read_at")).alias("week_start"))
        .agg(
            F.count("*").alias("read_count"),
            F.hll_sketch_agg("email", _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readers per report and week. Rows with a null ``week_start`` cover all weeks.

    ``sketches`` may be a union of the sketches from any number of loads.
    """
    return sketches.groupingSets(
        [["doc_id", "week_start"], ["doc_id"]], "doc_id", "week_start"
    ).agg(
        F.sum("read_count").alias("read_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("readers"),
    )


def resolve_identities(reads: DataFrame) -> DataFrame:
    """Map each email address to a person, identified by that person's smallest address.

    Addresses are linked when they share a reader id within a feed. Linking each one to that id's
    smallest address produces the same connected components as linking every pair.
    """
    read_counts = checkpoint(
        reads.filter("email IS NOT NULL").groupBy("email", "feed", "reader_id").count()
    )
    with_reader_id = read_counts.filter("reader_id IS NOT NULL")
    min_emails = with_reader_id.groupBy("feed", "reader_id").agg(
        F.min("email").alias("anchor")
    )
    edges = lookup_join(
        with_reader_id, min_emails, ["feed", "reader_id"], "inner"
    ).select("email", "anchor")
    identities = (
        read_counts.groupBy("email")
        .agg(F.sum("count").alias("own_reads"))
        .join(
            connected_components(edges).withColumnRenamed("node", "email"),
            "email",
            "left",
        )
        .select("email", "own_reads", F.coalesce("component", "email").alias("person"))
    )
    totals = identities.groupBy("person").agg(
        F.min("email").alias("identity"),
        F.count("*").alias("addresses"),
        F.sum("own_reads").alias("read_count"),
    )
    return lookup_join(identities, totals, ["person"], "inner").select(
        "email", "identity", "addresses", "read_count"
    )


def resolve_ultimate_parents(raw_c: DataFrame) -> DataFrame:
    """Map each firm in feed c to its ultimate parent, or to null if its parent chain contains a cycle."""
    firm_col = "firm_id_vendor"
    parent_col = "parent_firm_id_vendor"
    firms = (
        raw_c.select(F.explode(F.array(firm_col, parent_col)).alias(firm_col))
        .dropna()
        .distinct()
    )
    edges = deduplicate_by_load_order(
        raw_c.dropna(subset=[firm_col, parent_col]), [firm_col]
    ).select(firm_col, parent_col)
    return tree_roots(firms.join(edges, firm_col, "left")).toDF(
        "firm_id", "top_firm_id", "depth"
    )


def fuzzy_match_firm_names(reads: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of near-duplicate firm names, comparing only ASCII letters and digits and ignoring case."""
    normalized_name = F.lower(F.regexp_replace("firm_name", "[^A-Za-z0-9]", ""))
    names = reads.select("firm_name").distinct().select(normalized_name)
    return find_similar_texts(names, threshold).toDF("name_1", "name_2", "similarity")


def _timestamped_report_reads(reads: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``email`` and ``read_at`` from the reads that have a report id and a timestamp."""
    return select_once(reads, [], "doc_id", "email", "read_at").dropna(
        subset=["doc_id", "read_at"]
    )
