"""Tests for substring deduplication, checked against a brute-force index of all word n-grams."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import random_words, table, split_words
from tests.support.compare import assert_same_rows
from wharfinger.llm.substring_dedup import compact_paths, remove_duplicate_spans


def brute_force_dedup(rows, window):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(split_words(text)), len(removed), [
            word for i, word in enumerate(split_words(text)) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, window):
    deduped_rows = remove_duplicate_spans(table(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))
    return deduped_rows


@pytest.mark.parametrize("window", [1, 9])
def test_handles_graph_with_branches_and_cycles(spark, window):
    rng = Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)] + [
        "a " * 30,
        "a " * 12,
    ]
    assert_matches_brute_force(
        spark, [(rng.randrange(-20, 60), text) for text in texts], window
    )


def test_handles_shared_passages_duplicates_and_edge_case_rows(spark, any_size):
    rng = Random(3)
    passage, other_passage, long_text = (
        random_words(rng, count) for count in (70, 60, 40_000)
    )
    overlapping_docs = [
        random_words(rng, n % 7) + passage[n % 23 :] + random_words(rng, n % 5)
        for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in [
            *overlapping_docs,
            long_text,
            long_text[-50:],
            long_text[-49:],
            other_passage + other_passage,
        ]
    ]
    texts += [
        "\n\t".join(passage),
        " ".join(passage).upper(),
        None,
        "",
        " ",
        "short",
        "short",
        texts[0],
        texts[0],
    ]
    duplicate_text = " ".join(random_words(rng, 55))
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[0]),
        (90, duplicate_text),
        (90, duplicate_text),
        (90, f"{duplicate_text} more"),
    ]

    for row in assert_matches_brute_force(spark, rows, 50):
        for start, length, source_id, source_start in row.spans:
            words, source_words = split_words(texts[row.doc_id]), split_words(
                texts[source_id]
            )
            assert (
                words[start : start + length]
                == source_words[source_start : source_start + length]
            )


def test_preserves_whitespace_in_remaining_text(spark):
    deduped_df = remove_duplicate_spans(
        table(spark, [(1, "x y z"), (2, "Title\n\nx  y\tz\nrest  here"), (3, None)]), 3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "x y z"), (2, "Title\nrest  here"), (3, None)],
    )


def test_compacted_paths_end_at_branches(spark):
    walks = {1: "abcdefg", 2: "abcdefx", 3: "ycdez"}
    occurrences = [
        (ord(edge), doc_id, position, ord(walk[position - 1]) if position else -1)
        for doc_id, walk in walks.items()
        for position, edge in enumerate(walk)
    ]
    paths_df = compact_paths(
        spark.createDataFrame(
            occurrences, "edge long, document long, position int, before int"
        )
    )
    assert_same_rows(
        paths_df, [(ord("a"), 2, 1, 0), (ord("c"), 3, 1, 2), (ord("f"), 1, 1, 5)]
    )


def test_empty_table(spark):
    assert remove_duplicate_spans(table(spark, [])).collect() == []
