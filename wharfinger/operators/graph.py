"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage, so query plans stay small and a lost executor costs one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.operators.joins import lookup_join
from wharfinger.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its connected ``component``.

    The label is an arbitrary node of the component. Nodes with no edge to another node are omitted.
    """
    merges, empty_edges = contract_graph(edges)
    return (
        resolve_components(merges) if merges else empty_edges.toDF("node", "component")
    )


def contract_graph(
    edges: DataFrame, max_edges: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract a graph to at most ``max_edges`` edges.

    Returns each iteration's (node, component) merges and the remaining edges, listed in both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash. The graph shrinks by a constant factor per iteration regardless of
    its shape, and fully contracted components drop out.
    """
    edges = checkpoint(_symmetrize_edges(edges))
    merges = []
    while edges.count() > 2 * max_edges:
        salt = F.lit(len(merges))
        ranked = [
            F.struct(F.xxhash64(salt, name).alias("rank"), F.col(name).alias("id"))
            for name in edges.columns
        ]
        merge = checkpoint(
            edges.groupBy("node").agg(F.min(F.least(*ranked))["id"].alias("component"))
        )
        merges.append(merge)
        merged = lookup_join(
            lookup_join(edges, merge, ["node"]),
            merge.toDF("other", "other_component"),
            ["other"],
        )
        edges = checkpoint(
            _symmetrize_edges(merged.select("component", "other_component"))
        )
    return merges, edges


def resolve_components(merges: Sequence[DataFrame]) -> DataFrame:
    """Map each ``node`` of the first iteration to its ``component`` after the last iteration."""
    return reduce(_compose_merges, reversed(merges))


def tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a (node, parent) table.

    Every parent must also be listed as a node. A node whose parent is null or itself is a root. Nodes
    whose ancestor chain leads into a cycle get nulls.

    Uses pointer jumping: each iteration doubles the distance to an unresolved node's known ancestor.
    If an iteration resolves no nodes, none of the remaining nodes has a root.
    """
    is_root = F.col("parent").isNull() | (F.col("parent") == F.col("node"))
    state = checkpoint(
        parents.toDF("node", "parent").select(
            "node",
            F.coalesce("parent", "node").alias("ancestor"),
            (~is_root).cast("long").alias("depth"),
            is_root.alias("rooted"),
        )
    )
    resolved = state.filter("rooted")
    unresolved = state.filter("NOT rooted")
    while True:
        ancestors = resolved.union(unresolved).toDF(
            "ancestor", "next", "further", "reached"
        )
        joined = lookup_join(
            unresolved, ancestors, ["ancestor"], "inner", nulls_match=False
        )
        state = checkpoint(
            joined.selectExpr("node", "next", "depth + further", "reached").toDF(
                *state.columns
            )
        )
        resolved = resolved.union(state.filter("rooted"))
        unresolved = state.filter("NOT rooted")
        resolved_count, total_count = state.agg(
            F.count_if("rooted"), F.count("*")
        ).first()
        if resolved_count in (0, total_count):
            break
    return resolved.union(unresolved).selectExpr(
        "node",
        "if(rooted, ancestor, NULL) AS root",
        "CAST(if(rooted, depth, NULL) AS int) AS depth",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "inline(array(named_struct('node', a, 'other', b), named_struct('node', b, 'other', a)))"
    return edges.toDF("a", "b").filter("a != b").selectExpr(both_directions).distinct()


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Update an earlier iteration's component labels with the merges from later iterations."""
    joined = lookup_join(earlier, later.toDF("component", "final"), ["component"])
    return joined.select("node", F.coalesce("final", "component").alias("component"))
