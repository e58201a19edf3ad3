"""Tests for the shared array, tiling, connected-component and materialization helpers."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import min_component_ids, list_checkpoint_tables, split_words
from wharfinger.llm import scratch
from wharfinger.llm.arrays import merge_labels, window_hashes, window_minima, window_ids
from wharfinger.llm.components import connected_components
from wharfinger.llm.tiles import assign_tiles
from wharfinger.llm.words import TokenizedTexts

hypothesis_settings = settings(database=None, deadline=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("ab É\t\n\v\f\r\x1c\x85\xa0\0"), min_size=1))
def test_tokenizer_splits_on_ascii_whitespace_only(texts):
    tokens = TokenizedTexts.of(pa.array(texts))
    assert tokens.vocabulary.take(tokens.codes).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert tokens.counts().tolist() == [len(split_words(text)) for text in texts]


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = window_hashes(np.array(values, np.uint64), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.integers(1, 13),
    st.sampled_from([2, 2**16 - 1, 2**32 - 1]),
)
def test_window_ids_do_not_collide_for_large_codes(code_indices, width, max_code):
    codes = np.array([0, 1, max_code])[code_indices]
    starts = np.arange(0, len(codes) - width + 1, 2)
    windows = [tuple(codes[i : i + width]) for i in starts]
    assert window_ids(codes, starts, width).tolist() == [
        sorted(set(windows)).index(window) for window in windows
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_merge_labels_assigns_component_minimum(edges):
    expected = min_component_ids(
        range(20), lambda i, j: (i, j) in edges or (j, i) in edges
    )
    assert merge_labels(np.arange(20), *np.array(edges).T).tolist() == expected


def test_connected_components_of_chain_and_star_graphs(spark, any_size):
    chain = [(37 * n % 301, 37 * (n + 1) % 301) for n in range(300)]
    star = [(1000, 1001 + n) for n in range(200)]
    members = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(chain + star + star, "a long, b long")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1201)),
    ]


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    families = {
        node: 7 if node < 300 else 8 if node < 305 else None for node in range(330)
    }
    rows = [(1, node, 0.1, family) for node, family in families.items()] + [
        (2, node, 0.1, None) for node in (1, 2)
    ]
    tiles = defaultdict(list)
    for row in assign_tiles(
        spark.createDataFrame(rows, "group long, node long, load double, family long")
    ).collect():
        tiles[row.group, row.low, row.high].append((row.node, row.block))

    pair_counts = Counter(
        (group, left, right)
        for (group, low, high), members in tiles.items()
        for (left, left_block), (right, right_block) in combinations(sorted(members), 2)
        if low == high or left_block != right_block
    )
    assert pair_counts == Counter(
        [(2, 1, 2)]
        + [
            (1, left, right)
            for left, right in combinations(families, 2)
            if right >= 300
        ]
    )
    assert max(map(len, tiles.values())) < 40
    assert sum(map(len, tiles.values())) < 8 * len(rows)


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 100_000)

    def has_broadcast_hint(num_rows: int) -> bool:
        compressible_df = spark.range(num_rows, numPartitions=1).selectExpr(
            "repeat('x', 100) AS value"
        )
        return (
            "broadcast"
            in scratch.materialize_lookup_table(compressible_df)
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(100) and not has_broadcast_hint(2000)


def test_materialize_result_retains_only_input_and_output_tables(spark):
    input_df = scratch.stored(spark.range(5))
    before = list_checkpoint_tables(spark)

    def duplicate_rows(df):
        return scratch.stored(df).union(scratch.materialize_lookup_table(df))

    result_df = scratch.materialize_result(
        lambda: duplicate_rows(scratch.materialize_result(duplicate_rows, input_df))
    )
    assert (result_df.count(), input_df.count()) == (20, 5)
    assert (
        before < list_checkpoint_tables(spark)
        and len(list_checkpoint_tables(spark) - before) == 1
    )


def test_materialize_result_cleans_up_on_failure(spark):
    before = list_checkpoint_tables(spark)
    with pytest.raises(AnalysisException):
        scratch.materialize_result(
            lambda: scratch.stored(spark.range(1)).select("missing")
        )
    assert list_checkpoint_tables(spark) == before
