"""End-to-end tests for the corpus queries against brute-force SQL, Python references and held-out labels."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import split_words
from tests.llm.test_mixing import expected_source_targets
from tests.llm.test_secret_scan import find_plaintext_spans
from tests.support.compare import assert_same_table
from tests.support.losses import losing_executors
from wharfinger.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.embedding_near_duplicates: queries_sql.EMBEDDING_NEAR_DUPLICATES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.text_near_duplicates: queries_sql.TEXT_NEAR_DUPLICATES,
}


def read_rows_by_id(folder, table_name):
    return {
        row["doc_id"]: row
        for row in pq.read_table(folder / f"{table_name}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def folder(table_root):
    return table_root / "sf0.1"


@pytest.mark.parametrize("corpus_query", REFERENCE_SQL)
def test_matches_reference_sql_under_executor_loss(spark, table_root, corpus_query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "benchmark"):
            connection.register(
                name, pq.read_table(table_root / "sf0.01" / f"{name}.parquet")
            )
        expected = connection.sql(REFERENCE_SQL[corpus_query]).to_arrow_table()
    with losing_executors(spark, stages_between=12) as executor_losses:
        actual = corpus_query(spark, str(table_root / "sf0.01")).toArrow()
    assert len(executor_losses) > 1
    assert_same_table(actual, expected)


@pytest.mark.parametrize(
    ("scores", "column", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0.7, 0.99),
        (queries.toxicity_scores, "toxic", 0.3, 0.85),
    ],
)
def test_classifiers_meet_minimum_f1_on_held_out_data(
    spark, folder, scores, column, threshold, least_f1
):
    rows = scores(spark, str(folder)).collect()
    labels = read_rows_by_id(folder, "labels")
    assert sorted(row.doc_id for row in rows) == sorted(
        read_rows_by_id(folder, "documents")
    )
    for row in rows:
        assert row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion = Counter(
        (labels[row.doc_id][column], row.predicted) for row in test_rows
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


def test_language_id_meets_minimum_accuracy_on_held_out_data(spark, folder):
    rows = queries.document_languages(spark, str(folder)).collect()
    documents = read_rows_by_id(folder, "documents")
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(documents) and sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_secret_findings(spark, folder):
    rows = queries.secret_findings(spark, str(folder)).collect()
    documents = read_rows_by_id(folder, "documents")
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = [
            ":".join(map(str, span))
            for span in find_plaintext_spans(
                documents[row.doc_id]["text"] or "", group=0
            )
        ]
        type_counts = Counter(span.partition(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            type_counts["assign"],
            type_counts["access"],
            type_counts["hex"],
        )
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_source_mix(spark, folder):
    sizes, sampled_words = Counter(), Counter()
    for document in read_rows_by_id(folder, "documents").values():
        sizes[document["source"]] += len(split_words(document["text"]))
    for row in queries.source_mix(spark, str(folder)).collect():
        assert row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(
        expected_source_targets(sizes), rel=0.005
    )
