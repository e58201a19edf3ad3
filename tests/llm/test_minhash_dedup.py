"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    min_component_ids,
    lower_ascii,
    random_words,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows
from wharfinger.llm.minhash_dedup import (
    SignatureParams,
    _build_shingle_sets,
    hamming_components,
    near_duplicates,
)


def brute_force_dedup(rows, width):
    texts = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in texts
    ]
    ids = [doc_id for doc_id, _ in rows]
    min_ids = min_component_ids(
        ids,
        lambda a, b: 0
        < 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b]),
    )
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def shingling_bytes_per_word():
    rng = Random(3)
    vocabulary = random_words(rng, 5000)
    texts = pa.array([" ".join(rng.choices(vocabulary, k=500)) for _ in range(600)])
    tracemalloc.start()
    _build_shingle_sets(texts, 5)
    return (
        tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    ) / (500 * 600)


def test_clusters_match_brute_force(spark, any_size):
    rng = Random(1)
    original = random_words(rng, 90)
    long_text = random_words(rng, 30_000)
    chain = random_words(rng, 200)
    variants = [
        [word if rng.random() > 0.025 else f"edit{n}" for word in original]
        for n in range(120)
    ]
    windows = [chain[i : i + 100] for i in range(0, 100, 7)]
    at_threshold = random_words(rng, 53)
    below_threshold = random_words(rng, 53)
    boundary_cases = [
        at_threshold,
        at_threshold[:43],
        below_threshold,
        below_threshold[:42],
    ]
    texts = [
        " ".join(words)
        for words in [*variants, *windows, *boundary_cases, long_text, long_text[1000:]]
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two one",
        "É",
        "é",
        "a " * 50,
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "same id"),
        (None, "one two"),
        (None, "no id"),
        (-1, "É"),
    ]

    result_df = near_duplicates(table(spark, rows), shingle_words=4).drop("text_digest")
    assert_same_rows(result_df, brute_force_dedup(rows, 4))


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).collect() == []


def test_shingling_peak_memory_per_word_is_bounded():
    # Arrow reports peak memory for the whole process, so measure in a new one.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(shingling_bytes_per_word).result() < 200


@pytest.mark.parametrize(
    "shape", [SignatureParams(6), SignatureParams(4, symbols=7, bits=8, chunk_errors=2)]
)
def test_hamming_join_finds_pairs_at_radius_with_worst_case_mismatches(spark, shape):
    rng = np.random.default_rng(2)
    signatures = []
    for pair_index in range(60):
        symbols = rng.integers(1 << shape.bits, size=(shape.chunks, shape.symbols))
        # Worst case: all chunks but one exceed the mismatch limit by one. In odd-numbered pairs, every chunk does.
        mismatch_mask = np.tile(
            np.arange(shape.symbols) <= shape.chunk_errors, (shape.chunks, 1)
        )
        mismatch_mask[rng.integers(shape.chunks), 0] = pair_index % 2
        perturbed = symbols ^ rng.permuted(mismatch_mask, axis=1) << rng.integers(
            shape.bits
        )
        signatures += (
            (np.array([symbols, perturbed]) << shape.bits * np.arange(shape.symbols))
            .sum(axis=2)
            .tolist()
        )

    result_df = hamming_components(
        spark.createDataFrame(
            enumerate(signatures), "node long, signature array<long>"
        ),
        shape,
    )
    assert_same_rows(
        result_df, [(node, node - node % 2) for node in range(120) if node % 4 < 2]
    )


def test_signature_params_bound_false_negative_rate():
    params = SignatureParams.for_similarity(0.8)
    assert (
        params.symbols == 5 and SignatureParams(params.chunks - 1).miss_rate(0.8) > 1e-5
    )
    assert all(
        SignatureParams.for_similarity(threshold).miss_rate(threshold) <= 1e-5
        for threshold in (0.5, 0.7, 0.8, 0.9, 1)
    )
    with pytest.raises(ValueError, match="too low"):
        SignatureParams.for_similarity(0.05)
