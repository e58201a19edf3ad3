"""Mix sources by target weight and distribute the result into shuffled shards, using only DataFrame operations.

Each source's documents are ordered pseudo-randomly, repeated as often as its target requires, and
split into blocks of roughly equal size. The exact per-source block quotas are then divided down a
binary tree over the shards: at each node, the left child samples its share from the multivariate
hypergeometric distribution. This gives the same distribution as a global shuffle of all blocks
without a sort. Finally, each shard takes its own range from a permutation of every source's blocks
and shuffles the documents in them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.functions.sql import quoted
from wharfinger.llm.documents import join_by_key, deduplicate_by_key
from wharfinger.llm.scratch import materialize_lookup_table, stored
from wharfinger.llm.words import WORD
from wharfinger.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

_KEY = ["doc_id", "row_key"]

# Strides for permuting blocks. They are primes, and no quota is large enough to be a multiple of both.
_STRIDES = (2_654_447, 1_640_531)


def mix_corpus(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, with all input columns plus epoch, shard and position.

    Each shard is contained in a single partition and sorted by ``position``.
    """
    documents = documents.drop("epoch", "shard", "position")
    key = _row_key(documents)
    plan = stored(plan_mix(documents, weights, **options).select(*_KEY, "places"))
    assignments = plan.select(*_KEY, F.inline("places"))
    copies = join_by_key(
        deduplicate_by_key(documents, key, plan.select(_KEY)), key, assignments, "inner"
    )
    return copies.repartition("shard").sortWithinPartitions("shard", "position")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    most_epochs: float = 1.0,
    block_words: int = 2048,
    shard_words: int = 1 << 20,
    least_shards: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan, one row per document: doc_id, size, source_size, target, taken, source, row_key, places.

    ``size`` is the document's word count. The mix targets ``share`` times the total word count, split
    across sources by ``weights``: either a mapping by name, defaulting to 0, or a sequence cycled over
    the sources in name order. Each ``target`` is capped at ``most_epochs`` times the source size, and
    the excess is redistributed by weight. Documents are never split; the best-fitting one fills the
    remaining gap to the target. ``places`` lists the (epoch, shard, position) of each copy, and
    ``taken`` is their total word count.

    A null source is treated as its own source and sorts last. Documents without words are never sampled.
    Duplicate rows count as separate documents. The result depends on ``seed`` but not on input partitioning.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    with_sizes = documents.select(
        "doc_id",
        "source",
        size.alias("size"),
        shuffle_key.alias("draw"),
        _row_key(documents),
    )
    # Number duplicate rows so that each gets its own shuffle key and they do not cluster together.
    numbered = (
        with_sizes.groupBy(with_sizes.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    df = stored(numbered.withColumn("draw", F.xxhash64("draw", "copy")).drop("count"))
    sources = materialize_lookup_table(
        _compute_source_targets(df, weights, share, most_epochs)
    )

    with_epochs = stored(
        _with_epochs(_with_start_offsets(lookup_join(df, sources, ["source"], "inner")))
    )
    copies = with_epochs.filter("epochs > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1))
    )
    copies = copies.withColumn(
        "block",
        F.expr(f"least(epoch * source_size + start, goal - 1) div {block_words}"),
    )

    quotas = sources.filter("goal > 0").selectExpr(
        "source_no", f"(goal - 1) div {block_words} + 1 AS quota"
    )
    n_shards = max(
        least_shards,
        (quotas.agg(F.sum("quota")).first()[0] or 0) * block_words // shard_words,
    )
    blocks = _permuted_blocks(split_quotas(quotas, n_shards, seed), seed)
    position = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(F.xxhash64("draw", "epoch"), "row")
        )
        - 1
    )
    sharded = copies.join(stored(blocks), ["source_no", "block"]).withColumn(
        "position", position
    )
    assignment = F.struct("epoch", "shard", "position")
    assignments = sharded.groupBy("row").agg(
        F.sort_array(F.collect_list(assignment)).alias("places")
    )
    plan = with_epochs.join(assignments, "row", "left").withColumn(
        "places", F.coalesce("places", F.array())
    )
    sampled_words = (F.col("size") * F.size("places")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "row_key",
        "places",
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Split (source_no, quota) rows across equal-sized shards, returning (shard, source_no, quota, first, blocks).

    Each output row is a range of ``blocks`` indices starting at ``first``. A source's ranges are disjoint
    and cover its quota. A tree node holds one range for each source that it has blocks from.
    """
    block_range = F.struct(
        "source_no",
        "quota",
        F.lit(0).cast("long").alias("first"),
        F.col("quota").alias("blocks"),
    )
    root = quotas.agg(
        F.sum("quota").alias("total"),
        F.sort_array(F.collect_list(block_range)).alias("stretches"),
    )
    nodes = root.filter("total > 0").selectExpr(
        "0 AS shard", f"{n_shards} AS shards", "total", "stretches"
    )

    # Sample the left child's share one source at a time from the blocks that are still unassigned.
    sample_sql = _hypergeometric(
        "state.undecided",
        "s.blocks",
        "state.wanted",
        f"{seed}, shard, shards, s.source_no",
    )
    draws_sql = f"""aggregate(
        stretches,
        struct(total AS undecided, left_total AS wanted, CAST(array() AS array<long>) AS draws),
        (state, s) -> transform(array({sample_sql}), n -> struct(
            state.undecided - s.blocks AS undecided, state.wanted - n AS wanted, array_append(state.draws, n) AS draws
        ))[0]
    ).draws"""

    def build_child_sql(
        shard: str, shards: str, total: str, first: str, blocks: str
    ) -> str:
        range_sql = (
            f"struct(s.source_no, s.quota, {first} AS first, {blocks} AS blocks)"
        )
        ranges_sql = f"filter(zip_with(stretches, draws, (s, n) -> {range_sql}), s -> s.blocks > 0)"
        return f"struct({shard} AS shard, {shards} AS shards, {total} AS total, {ranges_sql} AS stretches)"

    left = build_child_sql("shard", "left_shards", "left_total", "s.first", "n")
    right = build_child_sql(
        "shard + left_shards",
        "shards - left_shards",
        "total - left_total",
        "s.first + n",
        "s.blocks - n",
    )
    for level in range((n_shards - 1).bit_length()):
        if level % 10 == 9:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = (
            nodes.selectExpr(
                "*",
                "int(shards div 2) AS left_shards",
                "total * (shards div 2) div shards AS left_total",
            )
            .selectExpr("*", f"{draws_sql} AS draws")
            .selectExpr(f"inline(array({left}, {right}))")
            .filter("total > 0")
        )
    return nodes.select("shard", F.inline("stretches"))


def _hypergeometric(population: str, successes: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    The expression scans the values within nine standard deviations of the mean, derives each weight from
    the previous one, and keeps a weighted reservoir sample of size one. The omitted tail mass is below 2^-53.
    """
    mean = f"(double({draws}) * {successes} / {population})"
    margin = f"(9 * sqrt({mean} * (1 - {successes} / {population}) * (1 - {draws} / {population})) + 12)"
    low = (
        f"greatest(0, {draws} - ({population} - {successes}), floor({mean} - {margin}))"
    )
    high = f"least({draws}, {successes}, ceil({mean} + {margin}))"
    uniform = f"shiftrightunsigned(xxhash64({key}, x), 11) / {2**53}D"
    ratio = f"({successes} - x) / (x + 1) * ({draws} - x) / ({population} - {successes} - {draws} + x + 1)"
    return f"""aggregate(
        sequence({low}, {high}),
        struct(1D AS weight, 0D AS passed, 0L AS pick),
        (walk, x) -> struct(
            walk.weight * {ratio} AS weight,
            walk.passed + walk.weight AS passed,
            if({uniform} * (walk.passed + walk.weight) < walk.weight, x, walk.pick) AS pick
        )
    ).pick"""


def _row_key(documents: DataFrame) -> Column:
    return F.xxhash64(
        *(F.col(quoted(name)).cast("string") for name in documents.columns)
    ).alias("row_key")


def _compute_source_targets(
    df: DataFrame, weights: Weights, share: float, most_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling: proportional to its weight, up to its cap."""
    sources = df.groupBy("source").agg(
        F.expr("sum(size) AS source_size"), F.expr("ceil(sqrt(count(*))) AS strata")
    )
    sources = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        weight = F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    cap = F.when(
        weight > 0, most_epochs * F.col("source_size").cast("double")
    ).otherwise(0.0)
    sources = sources.withColumns({"weight": weight, "cap": cap})

    # Compute a candidate level per source, assuming all preceding sources are capped. The maximum is the true level.
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "source_no")
    global_window = Window.partitionBy()
    capped_words = F.coalesce(
        F.sum("cap").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    levels = sources.withColumn(
        "level",
        F.try_divide(
            share * F.sum("source_size").over(global_window) - capped_words,
            remaining_weight,
        ),
    )
    target = F.least("cap", F.col("weight") * F.max("level").over(global_window))
    targets = levels.select(
        "source", "source_no", "source_size", "strata", target.alias("target")
    )
    return targets.withColumn("goal", F.round("target").cast("long"))


def _with_start_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, each document's word offset within the shuffled order of its source.

    The prefix sum over n documents uses sqrt(n) strata of about sqrt(n) each, so no task holds an entire source.
    """
    df = df.withColumn("stratum", F.pmod("draw", "strata"))
    strata = df.groupBy("source_no", "stratum").agg(F.sum("size").alias("words"))
    stratum_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("stratum")
    ) - F.col("words")
    offsets = materialize_lookup_table(
        strata.select("source_no", "stratum", stratum_offset.alias("before"))
    )
    stratum_window = Window.partitionBy("source_no", "stratum").orderBy(
        "draw", "row_key", "copy"
    )
    start = (
        F.col("before")
        + F.sum("size").over(stratum_window.rowsBetween(Window.unboundedPreceding, 0))
        - F.col("size")
    )
    row_id = F.struct(
        "source_no", "stratum", F.row_number().over(stratum_window).alias("number")
    )
    return stored(
        df.join(offsets, ["source_no", "stratum"]).withColumns(
            {"start": start, "row": row_id}
        )
    )


def _with_epochs(df: DataFrame) -> DataFrame:
    """Add ``epochs``, the number of times each document is sampled."""
    df = df.withColumn(
        "room", F.expr("coalesce(try_mod(goal, source_size), 0) - start")
    )
    over_budget = df.filter("size > 0 AND size > room")
    gaps = materialize_lookup_table(
        over_budget.filter("room > 0").selectExpr("source_no", "room AS gap")
    )
    candidates = over_budget.join(gaps, "source_no").filter("size < 2 * gap")
    best_fit = F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "row"))["row"]
    gap_fillers = materialize_lookup_table(
        candidates.groupBy("source_no").agg(best_fit.alias("closer"))
    )
    epochs_sql = "if(size = 0, 0, int(goal div source_size) + int(size <= room OR row <=> closer))"
    return df.join(gap_fillers, "source_no", "left").withColumn(
        "epochs", F.expr(epochs_sql)
    )


def _permuted_blocks(block_ranges: DataFrame, seed: int) -> DataFrame:
    """Expand ranges into (shard, source_no, block) rows. A stride coprime to the quota visits every block once."""
    stride = f"if(quota % {_STRIDES[0]} = 0, {_STRIDES[1]}, {_STRIDES[0]})"
    indices = block_ranges.selectExpr(
        "*", "explode(sequence(first, first + blocks - 1)) AS number"
    )
    block = f"(number * {stride} + pmod(xxhash64({seed}, source_no), quota)) % quota"
    return indices.selectExpr("shard", "source_no", f"{block} AS block")
