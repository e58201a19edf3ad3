"""Helpers for document keys, deduplication, sampling and label lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.scratch import materialize_lookup_table

ROW_KEY = ["doc_id", "text_digest"]


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, used as a join key in place of the text."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)
    ).alias("text_digest")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    documents: DataFrame, key: Column, lookup: DataFrame, how: str
) -> DataFrame:
    """Join documents on ``doc_id`` (null-safe) and ``key`` to the first two columns of ``lookup``."""
    key_cols = [unique_column_name(documents, name) for name in ("_id", "_key")]
    join_condition = F.col("doc_id").eqNullSafe(F.col(key_cols[0])) & (
        key == F.col(key_cols[1])
    )
    return documents.join(
        lookup.toDF(*key_cols, *lookup.columns[2:]), join_condition, how
    ).drop(*key_cols)


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join documents with ``rejected`` on ``ROW_KEY``, preserving all document columns."""
    return join_by_key(
        documents,
        text_digest(),
        materialize_lookup_table(rejected.select(ROW_KEY).distinct()),
        "left_anti",
    )


def deduplicate_by_key(documents: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep one row per id and ``key``. ``keys`` holds that pair for every row, so only duplicates are shuffled."""
    duplicate_keys = materialize_lookup_table(
        keys.groupBy(keys.columns).count().filter("count > 1").drop("count")
    )
    if duplicate_keys.isEmpty():
        return documents
    duplicate_rows, unique_rows = (
        join_by_key(documents, key, duplicate_keys, how)
        for how in ("left_semi", "left_anti")
    )
    first_row = F.min_by(F.struct("*"), F.struct("*").cast("string")).alias("first")
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id", key).agg(first_row).select("first.*")
    )


def hash_sample(df: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows with the lowest hashes of ``column``, whose values should be distinct.

    A hash prefilter limits the total task output to about twice that many rows, regardless of the task count.
    """
    fraction = min(1, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(F.xxhash64(column) <= (fraction - 0.5) * 2.0**64)
        .orderBy(F.xxhash64(column))
        .limit(max_rows)
    )


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return (text, label) for a hash sample of up to ``max_ids`` ids whose ``label_col`` is 0 or 1, but never both."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labels_by_id = int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = (
        labels_by_id.agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
        .drop("most")
    )
    sampled_labels = materialize_lookup_table(
        hash_sample(consistent_labels, "doc_id", max_ids)
    )
    return (
        documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
    )
