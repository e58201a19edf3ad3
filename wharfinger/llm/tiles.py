"""Tiled pairwise comparison within groups of any size, without materializing the pairs.

A member is a row (group, node, load), where ``load`` is the fraction of a block it occupies. A block is
the amount of data one task should hold at a time, and larger groups are split into multiple blocks.
A tile is either one block compared with itself or two blocks compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.arrays import batch_slices, row_sums, run_offsets
from wharfinger.llm.scratch import materialize_lookup_table

_TILE_KEY = ("group", "low", "high")


class TileBatch(NamedTuple):
    """A batch of complete tiles. Each tile compares rows ``start:left_end`` with rows ``right_start:end``."""

    rows: pa.RecordBatch
    start: np.ndarray
    left_end: np.ndarray
    right_start: np.ndarray
    end: np.ndarray


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles so that each pair in a group is compared at most once.

    Adds the tile's ``low`` and ``high`` blocks and the member's own ``block``.

    Pairs with the same non-null ``family`` are known matches and may be skipped; all other pairs are
    compared. The cost of a large group dominated by one family is therefore proportional to its size
    times the number of members outside that family, rather than quadratic in its size.
    """
    family_loads = members.groupBy("group", "family").agg(F.sum("load").alias("load"))
    known_family = F.when(F.col("family").isNotNull(), F.struct("load", "family"))
    block_counts = (
        family_loads.groupBy("group")
        .agg(F.sum("load").alias("load"), F.max(known_family).alias("main"))
        .filter("load > 1")
        .selectExpr(
            "group",
            "main.family AS main_family",
            "coalesce(ceil(main.load), 0) AS main_blocks",
            "ceil(load - coalesce(main.load, 0)) AS other_blocks",
        )
    )
    in_main_family = F.col("family") == F.col("main_family")
    n_other = F.coalesce("other_blocks", F.lit(1))
    n_main = F.coalesce("main_blocks", F.lit(0))
    block = F.when(
        in_main_family, n_other + F.pmod(F.xxhash64("node"), n_main)
    ).otherwise(F.pmod(F.xxhash64("node"), n_other))
    n_partners = F.when(in_main_family, n_other).otherwise(n_other + n_main)
    partner_block = F.explode(
        F.when(n_partners > 0, F.sequence(F.lit(0), n_partners - 1))
    )
    return (
        members.join(materialize_lookup_table(block_counts), "group", "left")
        .select(*members.columns, block.alias("block"), partner_block.alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
    )


def map_tiles(
    tiled: DataFrame, compare: Callable[[TileBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition by tile and call ``compare`` on batches of tiles roughly one block in size."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            bounds = _tile_bounds(rows)
            scaled_loads = np.ceil(
                1000 * np.add.reduceat(rows["load"].to_numpy(), bounds[:-1])
            ).astype(np.int64)
            for tile_slice in batch_slices(scaled_loads, 1000):
                yield compare(
                    _build_tile_batch(
                        rows[bounds[tile_slice.start] : bounds[tile_slice.stop]]
                    )
                )

    return (
        tiled.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "node")
        .mapInArrow(compare_tiles, schema)
    )


def _tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(rows[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_bounds(rows)[-2]
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _build_tile_batch(rows: pa.RecordBatch) -> TileBatch:
    bounds = _tile_bounds(rows)
    n_low, n_high = (
        row_sums(rows["block"].to_numpy() == rows[side].to_numpy(), bounds)
        for side in ("low", "high")
    )
    return TileBatch(
        rows, bounds[:-1], bounds[:-1] + n_low, bounds[1:] - n_high, bounds[1:]
    )
