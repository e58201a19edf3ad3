"""Find near-duplicate vectors with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

Unit vectors with high cosine similarity are close in Euclidean distance, so their Gaussian projections
tend to fall into the same grid cells. Each hash table buckets the vectors by several such cells, and
vectors in the same bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.arrays import merge_labels, mix64
from wharfinger.llm.components import connected_components, with_component_id
from wharfinger.llm.documents import hash_sample
from wharfinger.llm.scratch import materialize_lookup_table, stored
from wharfinger.llm.tiles import TileBatch, assign_tiles, map_tiles
from wharfinger.llm.words import matrix_to_list_array

BLOCK_VECTORS = 1024

_INFINITY = "double('inf')"
_USABLE = f"exists(embedding, x -> x != 0) AND forall(embedding, x -> coalesce(abs(x) < {_INFINITY}, false))"
_LEAST_CROWD = 16

# Estimated cost, in comparisons, of shuffling a vector to one table: per vector and per bucket id it carries.
_VECTOR_COST, _BUCKET_COST = 512, 2


@dataclass(frozen=True)
class LshParams:
    """LSH parameters: ``tables`` hash tables, each keyed by ``projections`` projections quantized to ``width``."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def sized(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        distances: Sequence[float] = (),
    ) -> LshParams:
        """Choose the cheapest parameters that reach ``recall``. More projections shrink buckets but need more tables.

        ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for closer pairs.
        ``distances`` are typical distances between non-duplicate unit vectors, which are assumed orthogonal by default.
        """
        threshold_distance = max(math.sqrt(2 - 2 * threshold), 0.01)
        width = 4 * threshold_distance
        p_near = _collision_probability(threshold_distance, width)
        p_far = np.array(
            [
                _collision_probability(distance, width)
                for distance in distances or [math.sqrt(2)]
            ]
        )

        def estimate_cost(params: LshParams) -> float:
            false_positives = num_vectors * np.mean(p_far**params.projections)
            return params.tables * (
                _VECTOR_COST + _BUCKET_COST * params.tables + false_positives
            )

        candidates = (
            cls(math.ceil(math.log(1 - recall, 1 - p_near**n)), n, width)
            for n in range(4, 65)
        )
        return min(candidates, key=estimate_cost)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute each unit vector's bucket id in each table."""
        rng = np.random.RandomState([self.seed, unit_vectors.shape[1]])
        keys = np.zeros((len(unit_vectors), self.tables), np.uint64)
        for _ in range(self.projections):
            directions = rng.normal(size=(unit_vectors.shape[1], self.tables))
            shifts = rng.uniform(size=self.tables)
            keys = mix64(
                keys
                + np.floor(
                    unit_vectors @ directions / self.width + shifts + (1 << 20)
                ).astype(np.uint64)
            )
        return (keys >> np.uint64(33)).astype(np.int32)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    sample_size: int = 2048,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each input row (vec_id, embedding).

    Vectors of the same dimension that share a bucket are linked if their double-precision cosine similarity
    is at least ``threshold``. ``n_links`` counts a row's direct neighbours, ``component_id`` is the minimum id in
    its connected component, and that vector is ``kept``. Edges are counted within tasks and never materialized.

    A sample of ``sample_size`` vectors is used to find the centroids of very large, dense clusters. By the
    triangle inequality, vectors within half the threshold angle of a centroid are all linked and need no
    pairwise comparison. The sample also tunes the LSH parameters, since many encoders concentrate
    their vectors in a narrow cone. Sampling is only an optimization: every vector is indexed.

    Null, empty and zero vectors, and those with a null or non-finite element, have no neighbours.
    Duplicate rows are linked to each other. Rows with a null id are kept only if their component has no id.
    """
    rows = vectors.selectExpr("vec_id", f"if({_USABLE}, embedding, NULL) AS embedding")
    rows_by_embedding = rows.filter("embedding IS NOT NULL").groupBy("embedding")
    distinct_embeddings = rows_by_embedding.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = stored(
        distinct_embeddings.withColumn("node", F.monotonically_increasing_id())
    )

    sample = (
        hash_sample(nodes.select("embedding"), "embedding", sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    lsh_params = LshParams.sized(
        nodes.count(),
        threshold,
        recall,
        non_duplicate_distance_quantiles(sample, threshold),
    )
    assign_buckets = partial(
        _assign_buckets, lsh_params, _find_dense_centroids(sample, threshold), threshold
    )
    schema = f"node long, copies long, embedding {dict(nodes.dtypes)['embedding']}, buckets array<int>, family long"
    indexed = stored(
        nodes.select("node", "copies", "embedding").mapInArrow(assign_buckets, schema)
    )

    members = indexed.select(
        "*", F.posexplode("buckets").alias("number", "bucket")
    ).selectExpr(
        "shiftleft(bigint(number), 51) + shiftleft(bigint(size(embedding)), 31) + bucket AS group",
        f"{1 / BLOCK_VECTORS}D AS load",
        "slice(buckets, 1, number) AS earlier_buckets",
        *("node", "family", "copies", "embedding"),
    )
    tile_edges = map_tiles(
        assign_tiles(members),
        partial(_compare_tiles, threshold),
        "node long, other long, n_links long",
    )
    cluster_sizes = (
        indexed.filter("family IS NOT NULL")
        .groupBy("family")
        .agg(F.sum("copies").alias("crowd"))
    )
    cluster_edges = indexed.join(
        materialize_lookup_table(cluster_sizes), "family"
    ).selectExpr("node", "-1 - family", "crowd - copies")
    edges = stored(tile_edges.union(cluster_edges))

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled_nodes = with_component_id(
        nodes,
        materialize_lookup_table(connected_components(edges.select("node", "other"))),
    ).join(degrees, "node", "left")
    results = labelled_nodes.selectExpr(
        "embedding", "component_id", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    return rows.join(stored(results), "embedding", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def non_duplicate_distance_quantiles(
    sample: pa.Array, threshold: float, num_quantiles: int = 256
) -> list[float]:
    """Return evenly spaced distance quantiles for sampled unit vector pairs below the cosine ``threshold``."""
    cosines_by_dimension = [
        (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        for _, unit_vectors in _unit_vectors_by_dimension(sample)
    ]
    cosines = np.concatenate([[], *cosines_by_dimension])
    cosines = cosines[cosines < threshold]
    if not cosines.size:
        return []
    return np.sqrt(
        2 - 2 * np.quantile(cosines, (np.arange(num_quantiles) + 0.5) / num_quantiles)
    ).tolist()


def _collision_probability(distance: float, width: float) -> float:
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return same-dimension vectors as a matrix and its row norms, scaling rows by powers of two to avoid overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix, norms = _to_scaled_matrix(embeddings.take(rows))
        yield rows, matrix / norms[:, None]


def _find_dense_centroids(sample: pa.Array, threshold: float) -> list[np.ndarray]:
    centroids = []
    for _, unit_vectors in _unit_vectors_by_dimension(sample):
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            cluster_rows := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        ).size >= _LEAST_CROWD:
            centroid = unit_vectors[cluster_rows].sum(axis=0)
            centroids.append(centroid / np.linalg.norm(centroid))
            adjacency[:, cluster_rows] = False
    return centroids


def _assign_buckets(
    tables: LshParams,
    centres: list[np.ndarray],
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    for batch in batches:
        for rows, unit_vectors in _unit_vectors_by_dimension(batch["embedding"]):
            cluster_ids = np.full(len(rows), -1)
            for cluster_id, centroid in enumerate(centres):
                if len(centroid) == unit_vectors.shape[1]:
                    cluster_ids[
                        (cluster_ids < 0)
                        & (unit_vectors @ centroid >= half_angle_cosine)
                    ] = cluster_id
            bucketed = batch.take(rows).append_column(
                "buckets", matrix_to_list_array(tables.buckets(unit_vectors))
            )
            yield bucketed.append_column(
                "family", pa.array(cluster_ids, mask=cluster_ids < 0)
            )


def _compare_tiles(threshold: float, tiles: TileBatch) -> pa.RecordBatch:
    """Return the edge count and lowest connected node for each node with edges in these tiles."""
    nodes, node_index = np.unique(tiles.rows["node"].to_numpy(), return_inverse=True)
    copy_counts = tiles.rows["copies"].to_numpy()
    cluster_ids = tiles.rows["family"].fill_null(-1).to_numpy()
    embeddings = tiles.rows["embedding"]
    earlier_buckets = tiles.rows["earlier_buckets"]
    labels = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), np.int64)
    for start, left_end, right_start, end in np.transpose(tiles[1:])[
        tiles.end - tiles.start > 1
    ].tolist():
        matrix, norms = _to_scaled_matrix(embeddings[start:end])
        left_slice = slice(0, left_end - start)
        right_slice = slice(right_start - start, end - start)
        left, right = np.nonzero(
            matrix[left_slice]
            @ matrix[right_slice].T
            / np.outer(norms[left_slice], norms[right_slice])
            >= threshold
        )
        left, right = left + start, right + right_start
        is_new_pair = (left < right) & (
            (cluster_ids[left] != cluster_ids[right]) | (cluster_ids[left] < 0)
        )
        if not is_new_pair.any():
            continue
        # Count each pair only in the first table where it shares a bucket.
        for buckets in (
            earlier_buckets[start:end].flatten().to_numpy().reshape(end - start, -1).T
        ):
            left = left[is_new_pair]
            right = right[is_new_pair]
            is_new_pair = buckets[left - start] != buckets[right - start]
        left = left[is_new_pair]
        right = right[is_new_pair]
        np.add.at(degrees, node_index[left], copy_counts[right])
        np.add.at(degrees, node_index[right], copy_counts[left])
        labels = merge_labels(labels, node_index[left], node_index[right])
    has_edges = degrees > 0
    return pa.record_batch(
        {
            "node": nodes[has_edges],
            "other": nodes[labels[has_edges]],
            "n_links": degrees[has_edges],
        }
    )
