"""Exact similarity self-join on character trigrams that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.operators.joins import lookup_join
from wharfinger.operators.projection import select_once
from wharfinger.session import checkpoint

# Keeps floating-point error from making a bound stricter than the threshold itself.
_EPSILON = 1e-9

# The number of trigram pairs is quadratic in text length, so longer texts use single-trigram signatures.
_MAX_PAIRED_GRAMS = 64


def find_similar_texts(
    texts: DataFrame, threshold: float, block_size: int = 1000
) -> DataFrame:
    """Return all pairs ``text_1`` < ``text_2`` whose trigram Jaccard ``similarity`` is at least ``threshold``.

    ``texts`` must have a single column. With trigrams sorted by ascending frequency, the two rarest
    trigrams shared by a similar pair fall within a prefix of both lists (prefix filtering; Wang, Li
    and Feng, 2012). Only texts that share such a *signature* are compared, so common suffixes like
    "capital ltd" generate no candidates. A signature shared by more than ``block_size`` texts is
    split across several tasks to limit skew.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    distinct_texts = texts.toDF("text").filter("length(text) >= 3").distinct()
    indexed_texts = checkpoint(
        distinct_texts.select(F.monotonically_increasing_id().alias("id"), "text")
    )
    pairs = _find_candidate_pairs(
        checkpoint(
            _build_signatures(_order_trigrams_by_frequency(indexed_texts), threshold)
        ),
        threshold,
        block_size,
    )
    for side in ("one", "two"):
        pairs = lookup_join(
            pairs, indexed_texts.toDF(f"id_{side}", side), [f"id_{side}"], "inner"
        )

    left_grams = _trigrams("one")
    right_grams = _trigrams("two")
    similarity = F.array_size(
        F.array_intersect(left_grams, right_grams)
    ) / F.array_size(F.array_union(left_grams, right_grams))
    return (
        select_once(pairs, ["one", "two"], similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .selectExpr(
            "least(one, two) AS text_1", "greatest(one, two) AS text_2", "similarity"
        )
    )


def _trigrams(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."), 1))


def _order_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Return each text's ``id``, its ``grams`` sorted by ascending frequency, and a 64-bit ``bitmap`` of them."""
    grams = texts.select("id", F.explode(_trigrams("text")).alias("gram"))
    return (
        lookup_join(grams, grams.groupBy("gram").count(), ["gram"], "inner")
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(gram), 64))) AS bitmap"),
        )
    )


def _build_signatures(sorted_grams: DataFrame, threshold: float) -> DataFrame:
    """Return one row per text and signature, a hash of the prefix trigrams at ``first`` and ``second``.

    The two positions may be equal. These single-trigram signatures cover texts short enough to match
    on one shared trigram, and texts that could match a long text.
    """
    size = F.array_size("grams")
    first_pos = F.col("first")
    min_overlap = F.ceil(size * threshold - _EPSILON).cast("int")
    last_pos = F.when(size > _MAX_PAIRED_GRAMS, first_pos).otherwise(
        F.least(size - min_overlap + 1, size - 1)
    )
    needs_single_grams = (min_overlap == 1) | (size >= _MAX_PAIRED_GRAMS * threshold)
    return (
        sorted_grams.withColumn(
            "first", F.explode(F.sequence(F.lit(0), size - min_overlap))
        )
        .withColumn("second", F.explode(F.sequence(first_pos, last_pos)))
        .filter((first_pos < F.col("second")) | needs_single_grams)
        .selectExpr(
            "id",
            "bitmap",
            "array_size(grams) AS size",
            "array_size(grams) - second + if(first < second, 1, 0) AS remaining",
            "xxhash64(grams[first], grams[second]) AS signature",
        )
    )


def _find_candidate_pairs(
    signatures: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return the distinct (``id_one``, ``id_two``) pairs that share a signature and pass cheap overlap bounds."""
    signature_counts = signatures.groupBy("signature").count().filter("count > 1")
    block_counts = signature_counts.select(
        "signature", F.ceil(F.col("count") / block_size).alias("blocks")
    )
    shared_signatures = lookup_join(signatures, block_counts, ["signature"], "inner")
    left = shared_signatures.withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    ).alias("one")
    right = shared_signatures.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).alias("two")

    # A pair's overlap is bounded above using the trigrams remaining after the signature and
    # the Hamming distance between the two bitmaps.
    total_size = F.col("one.size") + F.col("two.size")
    max_overlap = F.least(
        "one.remaining",
        "two.remaining",
        (total_size - F.expr("bit_count(one.bitmap ^ two.bitmap)")) / 2,
    )
    return (
        left.join(right, ["signature", "block"])
        .filter("one.id < two.id")
        .filter(max_overlap >= total_size * (threshold / (1 + threshold)) - _EPSILON)
        .selectExpr("one.id AS id_one", "two.id AS id_two")
        .distinct()
    )
