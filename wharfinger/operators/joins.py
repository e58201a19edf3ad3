"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.session import checkpoint

# Bloom filter size in 64-bit words: 4 MB gives a false positive rate of about 2% at three million keys.
_SIEVE_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup ``table`` with few rows per key and the same key types.

    Adaptive query execution broadcasts a side that turns out to be small and otherwise splits skewed
    partitions, but only if no upstream or downstream step shares the join's partitioning. A hash of
    the keys and the join type is added as an extra join key to give the join its own partitioning.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        f"xxhash64('{how}', {', '.join(aliases)}) = xxhash64('{how}', {', '.join(aliases.values())})"
    ]
    conditions += [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in aliases.items()
    ]
    return df.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose ``keys`` occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    Key types must match. The keys are added to a bounded-size Bloom filter, which is broadcast. The
    false positive rate grows with the number of keys, so an exact match must follow.
    """
    return split_by_bloom_filter(df, keys_df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``bloom_filter_rows`` keeps and the rest, whose ``keys`` are definitely not in ``keys_df``."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    might_match = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return df.join(F.broadcast(bloom), might_match, "left_semi"), df.join(
        F.broadcast(bloom), might_match, "left_anti"
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    fact_time: str,
    period: Column | None = None,
) -> DataFrame:
    """Join each row to the latest fact for its key at or before its time, or to nulls if there is none.

    ``facts`` must have one row per key and time. Only the distinct times in ``df`` are sorted with the
    facts, partitioned by ``period`` so that a hot key is spread across the cluster. Each period is seeded
    with the last fact before it. ``period`` must be non-decreasing in ``time`` and defaults to the date.
    """
    value_columns = [name for name in facts.columns if name != key]
    probes = df.select(key, time).distinct()
    fact_structs = facts.filter(F.col(key).isNotNull()).select(
        key, F.col(fact_time).alias(time), F.struct(*value_columns).alias("_fact")
    )
    timeline = fact_structs.unionByName(probes, allowMissingColumns=True)
    timeline = checkpoint(
        timeline.withColumn(
            "_period", F.col(time).cast("date") if period is None else period
        )
    )

    is_probe = F.col("_fact").isNull()
    last_facts = timeline.groupBy(key, "_period").agg(
        F.max_by("_fact", F.when(~is_probe, F.col(time))).alias("_fact")
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_facts = last_facts.select(
        key,
        "_period",
        F.last("_fact", ignorenulls=True).over(prior_window).alias("_fact"),
    )
    fill_window = (
        Window.partitionBy(key, "_period")
        .orderBy(time, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        timeline.unionByName(seed_facts.filter(~is_probe), allowMissingColumns=True)
        .withColumn("_answer", F.last("_fact", ignorenulls=True).over(fill_window))
        .filter(is_probe)
        .select(key, time, "_answer.*")
    )
    return lookup_join(df, matches, [key, time])
