"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import min_component_ids, table
from tests.support.compare import assert_same_rows
from wharfinger.llm.embedding_dedup import (
    LshParams,
    find_near_duplicate_vectors,
    non_duplicate_distance_quantiles,
)

SCHEMA = "vec_id long, embedding array<double>"


def vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_edge_counts_and_clusters_match_brute_force(spark, any_size):
    rng = np.random.default_rng(1)
    center, *background = rng.normal(size=(150, 16))
    cluster = [
        vector_at_cosine(rng, center, cosine) * rng.uniform(0.1, 9)
        for cosine in rng.uniform(0.93, 1, 200)
    ]
    vectors = rng.permutation(
        [
            *background,
            *cluster,
            *cluster[:5] * 8,
            *(vector_at_cosine(rng, vector, 0.91) for vector in background[:40]),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    min_ids = min_component_ids(range(len(vectors)), lambda i, j: adjacency[i, j])

    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())), SCHEMA), recall=1 - 1e-7
    )
    assert_same_rows(
        result_df,
        [
            (i, adjacency[i].sum() - 1, min_id, i == min_id)
            for i, min_id in enumerate(min_ids)
        ],
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(3000, 64))
    neighbors = [
        vector_at_cosine(rng, vector, 0.9001 if i % 2 else 0.8999)
        for i, vector in enumerate(originals)
    ]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(
            enumerate(np.vstack([originals, neighbors]).tolist()), SCHEMA
        )
    )
    recall = dict(result_df.groupBy(result_df.vec_id % 2).avg("n_links").collect())
    assert recall[0] == 0 and recall[1] >= 0.98


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(invalid_vectors), *rows, (None, [-1.0, 0.0])], SCHEMA)
    )
    expected_cluster = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert_same_rows(
        result_df,
        expected_cluster
        + [
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 22, None]
        ],
    )


def test_empty_table(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_lsh_projections_and_hash_tables_grow_with_input_size():
    small, large = (
        LshParams.sized(num_vectors, 0.9, 0.995) for num_vectors in (10**5, 10**8)
    )
    assert small.projections < large.projections and small.tables < large.tables < 200


def test_tuned_lsh_reduces_comparisons_and_preserves_recall_for_anisotropic_vectors():
    rng = np.random.default_rng(5)

    def normalize(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    vectors = normalize(rng.normal(size=(20_000, 64)) + 1.2)
    noise = rng.normal(size=vectors.shape)
    neighbors = 0.9 * vectors + 0.19**0.5 * normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )

    def count_comparisons(params):
        return sum(
            (np.unique(buckets, return_counts=True)[1] ** 2).sum()
            for buckets in params.buckets(vectors).T
        )

    tuned_params = LshParams.sized(
        len(vectors),
        0.9,
        0.995,
        non_duplicate_distance_quantiles(pa.array(vectors[:500].tolist()), 0.9),
    )
    assert (
        count_comparisons(tuned_params)
        < count_comparisons(LshParams.sized(len(vectors), 0.9, 0.995)) / 1.5
    )
    assert (tuned_params.buckets(vectors) == tuned_params.buckets(neighbors)).any(
        axis=1
    ).mean() > 0.99
