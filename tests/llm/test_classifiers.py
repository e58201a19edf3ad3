"""Tests for the quality, toxicity and language classifiers on unseen texts. All texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import random_prose, random_words, table
from wharfinger.llm.language_id import SuffixAutomaton, LanguageModel
from wharfinger.llm.quality import QualityModel, text_statistics
from wharfinger.llm.toxicity import ToxicityModel
from wharfinger.llm.toxicity_features import FEATURES, Lexicon, extract_text_features

EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \n"),
    (None, "no id"),
    (9003, "\0 😀"),
    (9003, "\0 😀"),
]

# Word-level corruptions used to generate low-quality examples.
WORD_CORRUPTIONS = [
    lambda word: word.upper() + "!!",
    lambda word: f"{word} " * 8,
    lambda word: word + "###",
    lambda word: f"{len(word) * 97} |",
]


def score_texts(model, spark, texts):
    scored_df = model.score(table(spark, list(enumerate(texts))))
    return np.array(
        [score for _, score in sorted(scored_df.select("doc_id", "score").collect())]
    )


def fit(kind, spark, examples, label_column, **options):
    """Fit a model on (text, label) pairs plus edge-case rows with null and conflicting labels."""
    labels = [(n, label) for n, (_, label) in enumerate(examples)] * 2 + [
        (9000, None),
        (None, 1),
        (9003, 0),
        (9003, 1),
    ]
    documents = table(
        spark, [(n, text) for n, (text, _) in enumerate(examples)] + EDGE_CASE_ROWS
    )
    return kind.fit(
        documents, table(spark, labels, f"doc_id long, {label_column} int"), **options
    )


def make_quality_examples(rng, count):
    texts = [random_prose(rng, rng.randint(30, 400)) for _ in range(count)]
    return [
        (
            (text, 1)
            if n % 5
            else (" ".join(map(WORD_CORRUPTIONS[n % 4], text.split())), 0)
        )
        for n, text in enumerate(texts)
    ]


def make_toxicity_examples(rng, count):
    def insert_insults(words):
        for _ in range(len(words) // 40 + 2):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["idiot", "qwyxling", "Jyxhead,", "wöchwicht"]),
            )
        return words

    texts = [random_words(rng, rng.randint(5, 200)) for _ in range(count)]
    return [
        (" ".join(words), 0) if n % 6 else (" ".join(insert_insults(words)), 1)
        for n, words in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def quality(spark):
    return fit(QualityModel, spark, make_quality_examples(Random(1), 300), "quality")


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit(ToxicityModel, spark, make_toxicity_examples(Random(1), 600), "toxic")


def test_quality_model_classifies_unseen_documents_by_full_text(spark, quality):
    rng = Random(2)
    texts, labels = zip(
        *make_quality_examples(rng, 200),
        (random_prose(rng, 300) + " BUY!!" * 100_000, 0),
    )
    assert ((score_texts(quality, spark, texts) >= 0.7) == labels).all()


def test_quality_scores_match_regularized_discriminant_analysis(spark):
    rng = Random(3)
    examples = [
        (random_prose(rng, rng.randint(20, 90 + 60 * (n % 2))), n % 2)
        for n in range(81)
    ]
    texts, labels = zip(*examples)
    features = text_statistics(pa.array(texts))
    class_samples = [features[np.array(labels) == label] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(features)
    densities = []
    for samples in class_samples:
        covariance = 0.7 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov
        ) + 0.3 * np.diag(features.var(axis=0) + 1e-4)
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    model = fit(QualityModel, spark, examples, "quality", pooling=0.2, shrinkage=0.3)
    assert score_texts(model, spark, texts) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_quality_fit_extracts_features_once_per_example(spark, monkeypatch):
    processed_count = spark.sparkContext.accumulator(0)

    def text_statistics_spy(texts):
        processed_count.add(len(texts))
        return text_statistics(texts)

    monkeypatch.setattr("wharfinger.llm.quality.text_statistics", text_statistics_spy)
    fit(QualityModel, spark, make_quality_examples(Random(4), 40), "quality")
    assert processed_count.value == 40


def test_toxicity_model_learns_lexicon_and_classifies_unseen_texts(spark, toxicity):
    rng = Random(2)
    toxic_suffix_text = random_prose(rng, 50_000) + " qwyxling" * 1500
    texts, labels = zip(
        *make_toxicity_examples(rng, 300),
        (toxic_suffix_text, 1),
        ("what an 1d10t and q.w.y.x.l.i.n.g", 1),
    )
    assert ((score_texts(toxicity, spark, texts) >= 0.3) == labels).all()
    assert sorted(toxicity.lexicon.words) == [
        "idiot",
        "jyxhead",
        "qwyxling",
        "wöchwicht",
    ]


def test_toxicity_scores_match_base_rate_for_random_labels(spark):
    rng = Random(4)
    model = fit(
        ToxicityModel,
        spark,
        [(random_prose(rng, 30), int(rng.random() < 0.2)) for _ in range(1500)],
        "toxic",
    )
    scores = score_texts(model, spark, [random_prose(rng, 30) for _ in range(300)])
    assert scores.mean() == pytest.approx(0.2, abs=0.06) and scores.std() < 0.12


def test_toxicity_features_match_hand_computed_values():
    rows = extract_text_features(
        pa.array(["YOU 1d10t! a b c d grumpy moron", "stupid", "you"]),
        Lexicon([], ["grump"]),
    )
    first, second, _ = (dict(zip(FEATURES, row)) for row in rows)
    names = (
        "insult_density",
        "stem_density",
        "lexicon_density",
        "aimed_density",
        "shouted_rate",
        "obfuscation_rate",
    )
    assert [8 * first[name] for name in names] == [2, 1, 3, 1, 1, 1]
    assert (second["insult_density"], second["aimed_density"]) == (1, 0)


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_edge_case_rows(spark, request, name):
    model = request.getfixturevalue(name)
    documents = table(spark, EDGE_CASE_ROWS)
    scored_df = model.score(documents)
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert (
        scores[0] == scores[1]
        and scores[-2] == scores[-1]
        and sorted(scored_df.columns) == sorted(documents.columns)
    )
    assert model.score(spark.sql("SELECT string(X'61FF') AS text")).first().score >= 0
    assert model.score(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("kind", "column", "harmless"),
    [(QualityModel, "quality", 1), (ToxicityModel, "toxic", 0)],
)
def test_fit_handles_insufficient_labels(spark, kind, column, harmless):
    assert score_texts(fit(kind, spark, [], column), spark, ["any text"]) == [harmless]
    assert score_texts(
        fit(kind, spark, [("a text", 1 - harmless)], column), spark, ["any text"]
    ) == [1 - harmless]
    assert (
        0
        <= score_texts(
            fit(kind, spark, [("same", 0), ("same", 1)], column), spark, ["any text"]
        )[0]
        <= 1
    )


@settings(database=None, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1), st.text("abcd", max_size=40))
def test_suffix_automaton_counts_longest_match_phrases(sample, text):
    num_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            length
            for length in range(len(remaining) + 1)
            if remaining[:length] in sample
        )
        num_phrases, remaining = num_phrases + 1, remaining[max(match_length, 1) :]
    byte_column = np.frombuffer(text.encode().ljust(45, b"\0"), np.uint8)[:, None]
    assert SuffixAutomaton.of(sample.encode()).count_phrases(byte_column) == [
        num_phrases
    ]


def test_identifies_language_of_unseen_texts(spark):
    rng = Random(5)
    syllables = {
        "aa": "ka ki ta to na mi",
        "bb": "ak ik at ot an im",
        "cc": "да не то по",
        "dd": "日 本 語 の",
    }

    def make_text(lang, num_words):
        return " ".join(
            "".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(num_words)
        )

    schema = "doc_id long, text string, lang string"
    train_rows = [
        (n, make_text(lang, 40), lang)
        for n, lang in enumerate(["aa"] * 300 + ["bb", "cc", "dd"] * 10)
    ]
    train_rows += [
        (None, None, "aa"),
        (400, make_text("bb", 9), None),
        (401, "123", "ee"),
        train_rows[0],
    ]
    model = LanguageModel.fit(
        table(spark, train_rows, schema), sample_documents=100, sample_bytes=8000
    )
    assert (
        list(model.automata) == list(syllables) and model.automata["aa"].length < 8200
    )

    test_rows = [
        (make_text(lang, rng.randint(3, 200)).upper(), lang)
        for lang in list(syllables) * 25
    ]
    test_rows += [
        (make_text("aa", 500) + " " + make_text("bb", 100_000), "bb"),
        (None, "und"),
        ("", "und"),
        ("12 😀 ²!", "und"),
    ]
    predictions = model.predict(
        table(spark, [(None, *row) for row in test_rows], schema)
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in test_rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        for row in predictions
    )

    empty_df = table(spark, [], schema)
    assert model.predict(empty_df).collect() == []
    assert (
        LanguageModel.fit(empty_df)
        .predict(table(spark, train_rows[:1], schema))
        .first()
        .lang_pred
        == "und"
    )


def test_byte_budget_is_split_across_all_languages(spark):
    rng = Random(6)
    train_rows = [(n, random_prose(rng, 300), f"lang{n % 30}") for n in range(90)]
    model = LanguageModel.fit(
        table(spark, train_rows, "doc_id long, text string, lang string"),
        total_bytes=30_000,
    )
    assert len(model.automata) == 30
    assert all(800 < automaton.length < 1020 for automaton in model.automata.values())
