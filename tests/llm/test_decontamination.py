"""Tests for phrase search and benchmark contamination detection against a brute-force scan."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.corpus import lower_ascii, random_words, table
from tests.support.compare import assert_same_rows
from wharfinger.llm.decontamination import detect_contamination
from wharfinger.llm.inverted_index import PositionalIndex

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(documents, items):
    for doc_id, text in documents:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, item in (
            (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
        ):
            width = min(len(item), 13)
            ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
            for i in (
                i for i in range(len(words)) if tuple(words[i : i + width]) in ngrams
            ):
                matched_positions.update(range(i, i + width))
                matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), 0 < 20 * len(matched_positions) >= len(words)


def test_contamination_matches_brute_force(spark, any_size):
    rng = Random(1)
    question = random_words(rng, 30)
    answer = random_words(rng, 13)
    items = [
        (10, " ".join(question)),
        (9, " ".join(answer)),
        (9, " ".join(answer)),
        (2, " ".join(question[5:25])),
    ]
    items += [
        (3, "Ünï, short_one"),
        (4, "la " * 14),
        (5, ""),
        (6, None),
        (7, "?!"),
        (None, "nameless item"),
    ]
    passages = [
        question,
        question[:12],
        question[3:16],
        question[:14] + ["gap"] + question[14:],
    ]
    passages += [
        answer * 2,
        answer[::-1],
        *(random_words(rng, count) + answer for count in (247, 248, 30_000)),
    ]
    texts = [" ".join(words) for words in passages] + [
        ", ".join(answer).upper(),
        "la " * 20,
        "la " * 12,
    ]
    texts += ["Ünï short ONE", "ünï short one", "a nameless item", None, "", "..."]
    documents = [*enumerate(texts), (0, texts[0]), (0, "same id"), (None, texts[2])]

    result_df = detect_contamination(
        PositionalIndex.build(table(spark, documents)),
        table(spark, items, BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        result_df.drop("text_digest"), brute_force_contamination(documents, items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search(spark, slop):
    rng = Random(2)
    texts = [rng.choices("abcdef", k=rng.randrange(25)) for _ in range(40)]
    phrases = [rng.choices("abcdefg", k=rng.randint(1, 4)) for _ in range(20)]

    def matches(text, phrase, start):
        term_positions = [
            [i for i, word in enumerate(text) if word == term] for term in phrase
        ]
        term_shifts = [
            {i - start - offset for i in positions} & set(range(slop + 1))
            for offset, positions in enumerate(term_positions)
        ]
        return all(term_shifts) and any(0 in shifts for shifts in term_shifts)

    index = PositionalIndex.build(
        table(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    )
    result_df = index.search(
        spark.createDataFrame(enumerate(phrases), "phrase long, terms array<string>"),
        slop,
    )
    assert_same_rows(
        result_df.join(index.documents(), "document").select(
            "doc_id", "phrase", "start"
        ),
        [
            (doc_id, phrase_id, start)
            for doc_id, text in enumerate(texts)
            for phrase_id, phrase in enumerate(phrases)
            for start in range(-4, len(text))
            if matches(text, phrase, start)
        ],
    )


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, documents, items):
    result_df = detect_contamination(
        PositionalIndex.build(table(spark, documents)),
        table(spark, items, BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        result_df.drop("text_digest"), brute_force_contamination(documents, items)
    )
