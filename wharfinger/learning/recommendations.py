"""Recommend unread reports to each reader.

Research is read within days of publication, and readers tend to follow a few analysts. A report's
score for a reader is therefore its time-decayed reader count times that reader's affinity for its
analyst, with a prior for trending reports as a baseline for all readers.

The model consists of two tables. *Candidate groups* (the ``shelf`` column) rank reports: one group per
analyst, plus two global groups. *Interests* hold each reader's weight for each group. If a reader has read
``n`` reports in a group, its top ten unread reports are among the first ``n + 10``. The top ten are
therefore exact without a cross join of readers and reports, and cost scales only with the number of reads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.operators.joins import lookup_join
from wharfinger.operators.ranking import explode_range, with_global_position
from wharfinger.plans.audience import report_analysts

MOST_READ_GROUP = "most read"
_TRENDING_GROUP = "trending"

_HALF_LIFE_DAYS = 1.0

# Weight of the popularity prior, expressed as an equivalent number of the reader's own reads.
_PRIOR_READS = 20.0


def build_interactions(reads: DataFrame, cutoff_date: date) -> DataFrame:
    """Return one row per reader and report read before ``cutoff_date``, with ``analyst`` and ``freshness``."""
    train_reads = _filter_identified_reads(reads).filter(
        F.col("read_day") < cutoff_date
    )
    age_days = F.datediff(F.lit(cutoff_date), F.max("read_day"))
    # Decimal sums are order-independent, which keeps rankings deterministic across runs.
    freshness = (
        F.pow(0.5, age_days / _HALF_LIFE_DAYS).cast("decimal(18,15)").alias("freshness")
    )
    return lookup_join(
        train_reads.groupBy("email", "doc_id").agg(freshness),
        report_analysts(train_reads),
        ["doc_id"],
    )


def fit_candidate_groups(interactions: DataFrame) -> DataFrame:
    """Rank the reports in each candidate group (``shelf``) by descending ``appeal``, at consecutive positions."""
    reports = interactions.groupBy("doc_id", "analyst").agg(
        F.sum("freshness").alias("recent"), F.count("*").alias("readers")
    )
    popularity = F.when(F.col("shelf") == MOST_READ_GROUP, F.col("readers")).otherwise(
        F.col("recent").cast("double")
    )
    candidates = reports.withColumn("shelf", _explode_candidate_groups()).select(
        "shelf", "doc_id", "readers", popularity.alias("appeal")
    )
    return with_global_position(candidates, ["shelf", F.desc("appeal"), "doc_id"])


def fit_interests(interactions: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    """Compute the read count (``taken``), ``weight`` and position range of each group a reader has read from."""
    group_stats = candidate_groups.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("readers").alias("readers"),
    )
    # Reading a rarely read analyst is a stronger preference signal than reading a popular one.
    inverse_frequency = interactions.count() / F.col("readers")
    weight = F.when(
        F.col("shelf").isin(_TRENDING_GROUP, MOST_READ_GROUP), _PRIOR_READS
    ).otherwise(F.col("taken") * inverse_frequency)
    read_counts = (
        interactions.withColumn("shelf", _explode_candidate_groups())
        .groupBy("email", "shelf")
        .agg(F.count("*").alias("taken"))
    )
    return (
        lookup_join(read_counts, group_stats, ["shelf"], "inner")
        .withColumn("weight", weight)
        .drop("readers")
    )


def recommend(
    interactions: DataFrame,
    candidate_groups: DataFrame,
    interests: DataFrame,
    top_k: int = 10,
) -> DataFrame:
    """Return each reader's highest-scoring unread reports, with the 1-based rank in ``place``."""
    return _top_unread_reports(
        interactions,
        candidate_groups,
        interests.filter(F.col("shelf") != MOST_READ_GROUP),
        top_k,
    )


def recommend_most_read(
    interactions: DataFrame,
    candidate_groups: DataFrame,
    interests: DataFrame,
    top_k: int = 10,
) -> DataFrame:
    """Return the popularity baseline: each reader's top unread reports by reader count, then by lowest id."""
    return _top_unread_reports(
        interactions,
        candidate_groups,
        interests.filter(F.col("shelf") == MOST_READ_GROUP),
        top_k,
    )


def compute_hit_rates(
    reads: DataFrame,
    cutoff_date: date,
    interactions: DataFrame,
    model_recs: DataFrame,
    baseline_recs: DataFrame,
) -> DataFrame:
    """Return one row of model and baseline hit rates over readers who later read a recommendable report."""
    join_keys = ["email", "doc_id"]
    holdout = (
        _filter_identified_reads(reads)
        .filter(F.col("read_day") >= cutoff_date)
        .select(join_keys)
        .distinct()
        .join(interactions, join_keys, "left_anti")
    )
    for name, recs in {"model": model_recs, "most_read": baseline_recs}.items():
        holdout = holdout.join(
            recs.select(*join_keys, F.lit(True).alias(name)), join_keys, "left"
        )
    for key in join_keys:
        holdout = lookup_join(
            holdout, interactions.select(key).distinct(), [key], "left_semi"
        )
    return (
        holdout.groupBy("email")
        .agg(F.max("model").alias("model"), F.max("most_read").alias("most_read"))
        .selectExpr(
            "count(*) AS tested_readers",
            "try_divide(count(model), count(*)) AS hit_rate",
            "try_divide(count(most_read), count(*)) AS most_read_hit_rate",
        )
    )


def _filter_identified_reads(reads: DataFrame) -> DataFrame:
    return reads.dropna(subset=["email", "doc_id"]).withColumn(
        "read_day", F.col("read_at").cast("date")
    )


def _explode_candidate_groups() -> Column:
    """Explode a report into one row per candidate group it belongs to."""
    return F.explode(
        F.array_compact(
            F.array(
                F.lit(MOST_READ_GROUP),
                F.lit(_TRENDING_GROUP),
                F.concat(F.lit("by "), "analyst"),
            )
        )
    )


def _top_unread_reports(
    interactions: DataFrame,
    candidate_groups: DataFrame,
    interests: DataFrame,
    top_k: int,
) -> DataFrame:
    last_position = F.least(
        "last", F.col("first") + F.col("taken") + (top_k - 1)
    ).alias("last")
    candidate_positions = explode_range(
        interests.select("email", "weight", "first", last_position), "first", "last"
    )
    rank_window = Window.partitionBy("email").orderBy(F.desc("score"), "doc_id")
    return (
        lookup_join(
            candidate_positions,
            candidate_groups,
            ["position"],
            "inner",
            nulls_match=False,
        )
        .groupBy("email", "doc_id")
        .agg(F.max(F.col("weight") * F.col("appeal")).alias("score"))
        .join(interactions, ["email", "doc_id"], "left_anti")
        .select("email", F.row_number().over(rank_window).alias("place"), "doc_id")
        .filter(F.col("place") <= top_k)
    )
