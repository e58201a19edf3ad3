"""Detect benchmark contamination in training documents."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.llm.inverted_index import PositionalIndex, extract_terms
from wharfinger.llm.scratch import materialize_lookup_table, stored


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_overlap_ratio: float = 0.05,
) -> DataFrame:
    """Return one row per indexed document: doc_id, n_words, n_hit, item_ids, contaminated, text_digest.

    Each n-gram of a benchmark item (item_id, text) is run as a phrase query. Items shorter than
    ``ngram_size`` form a single phrase, and items without terms are skipped. ``n_hit`` counts the
    document's terms covered by any match, and ``item_ids`` is the sorted list of matched items. A document
    is ``contaminated`` if it has matches and they cover at least ``min_overlap_ratio`` of its terms.

    Null text has no terms. Duplicate item ids are listed once; items with a null id count towards
    ``n_hit`` but are not listed. Documents with a null id are evaluated like any other.
    """
    items = benchmark.select("item_id", extract_terms("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    ngrams_sql = f"transform(sequence(1, greatest(size(terms) - {ngram_size} + 1, 1)), at -> slice(terms, at, {ngram_size}))"
    item_ngrams = items.selectExpr("item_id", f"explode({ngrams_sql}) AS terms")
    phrases = stored(
        item_ngrams.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
    matches = stored(index.search(phrases))

    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.col("start") + F.col("length")
    new_term_count = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_window)), F.lit(0)
    )
    hit_counts = (
        matches.withColumn("fresh", new_term_count)
        .groupBy("document")
        .agg(F.sum("fresh").alias("n_hit"))
    )

    phrase_items = materialize_lookup_table(
        item_ngrams.join(phrases, "terms").select("phrase", "item_id").distinct()
    )
    matched_items = (
        matches.select("document", "phrase").distinct().join(phrase_items, "phrase")
    )
    item_ids = matched_items.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    threshold = Fraction(min_overlap_ratio).limit_denominator()
    return (
        index.documents()
        .join(hit_counts.join(item_ids, "document"), "document", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(n_hit * {threshold.denominator} >= n_words * {threshold.numerator}, false) AS contaminated",
            "text_digest",
        )
    )
