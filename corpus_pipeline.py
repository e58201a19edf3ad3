"""Pipeline that turns a raw corpus into shuffled training shards.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema,
including extra columns. ``sf_dir`` is the directory containing the documents, labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharfinger.llm.decontamination import detect_contamination
from wharfinger.llm.documents import ROW_KEY, deduplicate_by_key, text_digest, without
from wharfinger.llm.inverted_index import PositionalIndex
from wharfinger.llm.minhash_dedup import near_duplicates
from wharfinger.llm.mixing import mix_corpus
from wharfinger.llm.queries import (
    QUALITY_THRESHOLD,
    MIX_SETTINGS,
    quality_model,
    read_table,
)
from wharfinger.llm.scratch import materialize_result
from wharfinger.llm.secret_scan import redact_secrets


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold. Null text is treated as empty."""
    return docs.filter(quality_model(spark, sf_dir).chance() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster and deduplicate its rows.

    Texts with no words are not considered duplicates of each other, so they are retained.
    """
    dedup_df = materialize_result(
        lambda: near_duplicates(docs, shingle_words=5, similarity=0.8)
    )
    return deduplicate_by_key(
        without(docs, dedup_df.filter("NOT kept")),
        text_digest(),
        dedup_df.filter("kept").select(ROW_KEY),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark items. Texts with no words are retained."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    contaminated_df = materialize_result(
        lambda: detect_contamination(PositionalIndex.build(docs), benchmark).filter(
            "contaminated"
        )
    )
    return without(docs, contaminated_df)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for the affected rows. No rows are dropped."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy in the weighted mix, with its epoch, shard and position. Drop texts with no words."""
    return mix_corpus(docs, **MIX_SETTINGS)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the checkpoint directory.

    A stage's output is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    """
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents after applying the first ``num_stages`` stages."""
    if num_stages == 0:
        return read_table(spark, sf_dir, "documents")
    _, stage = STAGES[num_stages - 1]
    return materialize_result(
        lambda: stage(spark, _run_stages(num_stages - 1, spark, sf_dir), sf_dir)
    )
