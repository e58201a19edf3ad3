"""Connected components of similarity graphs with too many edges to materialize."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.arrays import (
    lengths_to_offsets,
    merge_labels,
    concat_ranges,
    run_offsets,
)
from wharfinger.llm.scratch import materialize_lookup_table, stored
from wharfinger.llm.tiles import TileBatch, assign_tiles, map_tiles
from wharfinger.operators.graph import contract_graph, resolve_components

# Takes the rows of a tile batch and returns a predicate for whether rows ``left[i]`` and ``right[i]`` share an edge.
EdgePredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

LINKS_PER_TASK = 200_000
_PAIRS_PER_STEP = 1 << 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in an edge list (two long columns) to a representative of its ``component``.

    The graph is contracted with joins until at most ``LINKS_PER_TASK`` edges remain. A single task then
    resolves those, avoiding the many iterations that even a small graph would need.
    """
    merges, remaining_edges = contract_graph(edges, LINKS_PER_TASK)
    local_components = (
        remaining_edges.filter("node < other")
        .coalesce(1)
        .mapInArrow(_local_components, "node long, component long")
    )
    return resolve_components([*merges, local_components])


def components_by_predicate(
    members: DataFrame, node_attributes: DataFrame, test: EdgePredicate
) -> DataFrame:
    """Find the components formed by connecting same-group pairs of members (group, node, load) that pass ``test``.

    ``node_attributes`` has one row per node with the predicate's inputs. The result is exact, although
    tasks skip already connected pairs and return only spanning trees. A multi-block group is first
    hash-partitioned with two seeds and compared within each block, which connects a dense cluster of
    near-duplicates in linear time. Only members outside that cluster are then compared with all others.
    """

    def find_edges(tiled: DataFrame) -> DataFrame:
        return map_tiles(
            tiled.join(node_attributes, "node"),
            partial(_spanning_edges, test),
            "node long, component long",
        )

    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    candidates = stored(
        members.join(stored(group_sizes.filter("size > 1").drop("size")), "group")
    )
    block_ids_sql = "array(pmod(xxhash64(node, 1), blocks), blocks + pmod(xxhash64(node, 2), blocks))"
    blocks = candidates.selectExpr(
        "group",
        "node",
        "load",
        f"explode(if(blocks > 1, {block_ids_sql}, array(0L))) AS block",
    )
    components = materialize_lookup_table(
        connected_components(
            find_edges(blocks.selectExpr("*", "block AS low", "block AS high"))
        )
    )

    large_group_members = candidates.filter("blocks > 1").drop("blocks")
    if large_group_members.isEmpty():
        return components
    tiled = assign_tiles(
        large_group_members.join(components.toDF("node", "family"), "node", "left")
    )
    return materialize_lookup_table(
        connected_components(find_edges(tiled).union(components))
    )


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the component of each row's ``node``."""
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    min_ids = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    joined = labelled_nodes.join(
        materialize_lookup_table(min_ids), "component", "left"
    ).drop("component")
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))


def _local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in pa.concat_batches(batches)],
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[merge_labels(np.arange(len(nodes)), *endpoints)],
            }
        )


def _spanning_edges(test: EdgePredicate, tiles: TileBatch) -> pa.RecordBatch:
    """Return edges from each node to the lowest node in its component within these tiles.

    Each tile's rows are processed in rounds of doubling size (1, 2, 4, ...), so near-duplicates
    are connected early and most of their pairwise comparisons can be skipped.
    """
    has_edge = test(tiles.rows)
    nodes, node_index = np.unique(tiles.rows["node"].to_numpy(), return_inverse=True)
    labels = np.arange(len(nodes))

    tile_index = np.repeat(np.arange(len(tiles.start)), tiles.left_end - tiles.start)
    rows = concat_ranges(tiles.start, tiles.left_end - tiles.start)
    rounds = np.log2(rows - tiles.start[tile_index] + 1).astype(np.int64)
    order = np.argsort(rounds, kind="stable")
    tile_index = tile_index[order]
    rows = rows[order]
    rounds = rounds[order]
    right_starts = np.maximum(rows + 1, tiles.right_start[tile_index])
    pair_counts = tiles.end[tile_index] - right_starts

    for start, end in pairwise(
        run_offsets(rounds, lengths_to_offsets(pair_counts)[:-1] // _PAIRS_PER_STEP)
    ):
        left = np.repeat(rows[start:end], pair_counts[start:end])
        right = concat_ranges(right_starts[start:end], pair_counts[start:end])
        is_disconnected = labels[node_index[left]] != labels[node_index[right]]
        left = left[is_disconnected]
        right = right[is_disconnected]
        edge_mask = has_edge(left, right)
        labels = merge_labels(
            labels, node_index[left[edge_mask]], node_index[right[edge_mask]]
        )

    is_non_root = labels != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[labels[is_non_root]]}
    )
