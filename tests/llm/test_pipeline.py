"""Tests for the corpus pipeline using injected defects and edge-case rows."""

from __future__ import annotations

from random import Random

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import list_checkpoint_tables, table, split_words
from wharfinger.llm.queries import read_table
from wharfinger.llm.scratch import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(table_root):
    return str(table_root / "sf0.01")


def test_each_stage_affects_only_its_target_rows(spark, folder):
    rng = Random(1)
    labeled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    high_quality_df = labeled_df.filter(
        "quality = 1 AND n_chars > 3000 AND text NOT RLIKE '[0-9]'"
    )
    words = high_quality_df.orderBy("doc_id").first().text.split(" ")
    clean_texts = [" ".join(rng.choices(words, k=200)) for _ in range(40)]
    benchmark_text = (
        read_table(spark, folder, "benchmark").orderBy("item_id").first().text
    )
    # The spam text and the password are synthetic.
    injected_texts = {
        100: "BUY!! NOW!! " * 90,
        101: clean_texts[0],
        102: clean_texts[1] + " more",
        103: f"{clean_texts.pop()} {benchmark_text}",
    }
    injected_texts[104] = f"{clean_texts.pop()} password=made-up-value"
    rows = [
        (n, text, "en", f"source{n % 3}", len(text))
        for n, text in [*enumerate(clean_texts[:-1]), *injected_texts.items()]
    ]
    rows += [rows[5], rows[5], (None, clean_texts[-1], None, None, None)]
    docs, outputs = table(spark, rows, SCHEMA), {}

    input_dtypes = docs.dtypes
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder))
        outputs[name] = docs.collect()

    def get_doc_ids(name):
        return sorted(-1 if row.doc_id is None else row.doc_id for row in outputs[name])

    clean_ids = list(range(-1, len(clean_texts) - 1))
    assert get_doc_ids("quality") == sorted(clean_ids + [5, 5, 101, 102, 103, 104])
    assert get_doc_ids("near_duplicates") == clean_ids + [103, 104]
    assert get_doc_ids("decontamination") == get_doc_ids("secrets") == clean_ids + [104]
    (redacted_row,) = set(outputs["secrets"]) - set(outputs["decontamination"])
    assert redacted_row.text.endswith(
        " password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in outputs[name])
        for name in ("secrets", "mixing")
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_empty_tables_and_null_rows(spark, folder, name, stage):
    assert stage(spark, table(spark, [], SCHEMA), folder).collect() == []
    row_count = stage(
        spark, table(spark, [(None,) * 5, (1, "", None, None, 0)], SCHEMA), folder
    ).count()
    assert row_count in {"quality": (0, 2), "mixing": (0,)}.get(name, (2,))


def test_pipeline_outputs_distinct_texts_per_epoch_and_retains_one_checkpoint(
    spark, table_root
):
    before = list_checkpoint_tables(spark)
    mixed_df = run(spark, str(table_root / "sf0.001"))
    assert 0 < mixed_df.count() == mixed_df.select("text", "epoch").distinct().count()
    assert len(list_checkpoint_tables(spark) - before) == 1
