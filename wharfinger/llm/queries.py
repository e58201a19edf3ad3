"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharfinger.llm import warc
from wharfinger.llm.decontamination import detect_contamination
from wharfinger.llm.embedding_dedup import find_near_duplicate_vectors
from wharfinger.llm.inverted_index import PositionalIndex
from wharfinger.llm.language_id import LanguageModel
from wharfinger.llm.minhash_dedup import near_duplicates
from wharfinger.llm.mixing import plan_mix
from wharfinger.llm.quality import QualityModel
from wharfinger.llm.secret_scan import PATTERNS, find_secrets
from wharfinger.llm.substring_dedup import remove_duplicate_spans
from wharfinger.llm.toxicity import ToxicityModel
from wharfinger.llm.words import WHITESPACE
from wharfinger.paths import get_size_bytes
from wharfinger.session import make_temp_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
MIX_SETTINGS = {"weights": (3, 1, 2), "share": 1.5, "most_epochs": 2}

_SINGLE_FILE_REPARTITION_BYTES = range(4 << 20, 128 << 20)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a single mid-sized file across all cores so it does not run as one task."""
    df = spark.read.parquet(path := f"{data_dir}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and get_size_bytes(spark, path) in _SINGLE_FILE_REPARTITION_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def held_out() -> Column:
    """Flag rows in the deterministic 25% holdout set that is excluded from training. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark, plus a count and digest of the matched items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return detect_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good-quality prose."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _apply_threshold(scored, QUALITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents, returning word counts and a digest of the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), rf"{WHITESPACE}{{2,}}|[\x09-\x0D]", " "
        )
    )
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives with payload deduplication."""
    files = warc.write_archives(
        read_table(spark, data_dir, "pages"), make_temp_path(spark, "archives")
    )
    return warc.resolve_revisits(warc.read_archives(files))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    ).drop("text_digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    documents = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return _apply_threshold(model.score(documents), TOXICITY_THRESHOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus all secret spans, including encoded ones."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    findings = find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )
    return findings.selectExpr(
        "doc_id", "secrets", "filter(secrets, span -> span.depth = 0) AS visible"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(visible, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans_sql('visible')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments for a mix 1.5 times the corpus size."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), **MIX_SETTINGS
    ).selectExpr(
        *("doc_id", "size", "source_size", "target", "taken", "source"),
        "array_join(CAST(places.shard AS array<string>), ',') AS shards",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(documents.filter(~held_out())).predict(documents)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
