"""Tests for mixing targets against a water-filling reference and shard quotas against a hypergeometric distribution."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import random_words, table, split_words
from tests.support.compare import assert_same_rows
from wharfinger.llm.mixing import mix_corpus, plan_mix, split_quotas

SCHEMA = "doc_id long, text string, source string"
SETTINGS = {
    "weights": (3, 1, 2),
    "share": 1.5,
    "most_epochs": 2,
    "block_words": 50,
    "least_shards": 7,
}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", None], [10, 1, 3, 6, 3, 2], k=900
    )
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(40))), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "void"),
        (1001, " ", "a"),
        (None, "no id", "a"),
        (1002, "long " * 900, "hot"),
    ]
    return rows + rows[:1] * 50


def expected_source_targets(sizes):
    weights = {
        name: (3, 1, 2)[n % 3]
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        level = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in sizes.keys() - capped
            if level * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: level * weight for name, weight in weights.items()} | capped
        capped |= newly_capped


def test_sources_meet_their_targets_with_whole_documents(spark, rows, any_size):
    plan = plan_mix(table(spark, rows, SCHEMA), **SETTINGS).collect()
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(n, len(split_words(text))) for n, text, _ in rows],
    )
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_source_targets(sizes)
    assert any(0 < targets[name] == 2 * sizes[name] for name in sizes)
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert row.taken in (0, row.size, 2 * row.size)
    for name, target in targets.items():
        assert (
            abs(sampled_words[name] - target)
            <= max(row.size for row in plan if row.source == name) / 2
        )


def test_mix_is_contiguously_numbered_shuffled_and_independent_of_partitioning(
    spark, rows
):
    mixed_rows = mix_corpus(table(spark, rows, SCHEMA), **SETTINGS).collect()
    assert_same_rows(
        mixed_rows,
        mix_corpus(table(spark, rows[::-1], SCHEMA).repartition(5), **SETTINGS),
    )
    assert {(row.doc_id, row.text, row.source) for row in mixed_rows} <= set(
        rows
    ) and mixed_rows[0].node == "extra"
    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * total_words, rel=0.02
    )

    shards = defaultdict(list)
    for row in mixed_rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(7))
    for shard_rows in shards.values():
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row.source for row in shard_rows[:30]}) > 2


def test_weights_by_source_name(spark):
    documents = table(
        spark,
        [(n, "one two", ["a", None, "unnamed"][n % 3]) for n in range(90)],
        SCHEMA,
    )
    plan = plan_mix(documents, {"a": 2, None: 1}, share=0.5, least_shards=2)
    assert_same_rows(
        plan.groupBy("source").sum("taken"), [("a", 60), (None, 30), ("unnamed", 0)]
    )


@pytest.mark.parametrize("per_shard", [6, 40_000])
def test_quotas_are_exact_and_match_global_shuffle_variance(spark, per_shard):
    num_shards, total_blocks = 1500, 1500 * per_shard
    quotas = [total_blocks // 2, total_blocks // 3, total_blocks // 6]
    shard_quotas_df = split_quotas(
        spark.createDataFrame(enumerate(quotas), "source_no int, quota long"),
        num_shards,
    )
    counts = np.zeros((num_shards, len(quotas)), int)
    for row in sorted(shard_quotas_df.collect()):
        assert row.first == counts[:, row.source_no].sum()
        counts[row.shard, row.source_no] = row.blocks
    assert counts.sum(axis=0).tolist() == quotas and set(counts.sum(axis=1)) == {
        per_shard
    }

    shares = np.array(quotas) / total_blocks
    assert counts.var(axis=0) == pytest.approx(
        per_shard * shares * (1 - shares), rel=0.15
    )
    if per_shard == 6:
        assert np.bincount(counts[:, 0]) / num_shards == pytest.approx(
            [math.comb(6, n) / 64 for n in range(7)], abs=0.04
        )


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, "", "a")]])
def test_plan_mix_handles_empty_tables_and_texts(spark, wordless):
    plan = plan_mix(table(spark, wordless, SCHEMA), **SETTINGS)
    assert_same_rows(
        plan.select("doc_id", "target", "taken"),
        [(doc_id, 0.0, 0) for doc_id, *_ in wordless],
    )
