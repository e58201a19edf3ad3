"""Deduplicate substrings across documents by compacting a De Bruijn graph of word k-mers.

Each sequence of k words is an edge from its first k - 1 words to its last k - 1. A passage shared by
several documents is a path of repeated edges. As long as that path does not branch, all its edges occur
in the same locations, so it is compacted to one row and looked up by its first edge only.

As in genome assembly (Chikhi, Limasset and Medvedev, 2016), minimizers keep the graph small. Equal
k-mers have the same minimizer (the half-length window with the smallest hash), so a k-mer whose minimizer
occurs in no other document cannot be a duplicate and is never emitted. This pruning is lossless.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    window_hashes,
    window_minima,
)
from wharfinger.llm.documents import ROW_KEY, text_digest
from wharfinger.llm.scratch import (
    materialize_large_table,
    materialize_lookup_table,
    prefilter_by_key,
    sparse_left_join,
    stored,
    materialize_result,
)
from wharfinger.llm.words import TokenizedTexts, list_array, chunk_slices, make_text_udf

_SPAN_COLUMNS = ["start", "length", "source_id", "source_start"]


def remove_duplicate_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return one row per document: doc_id, n_words, n_removed, the remaining ``text`` and the removed ``spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a
    smaller id, even if they are removed there too. The remaining text keeps its layout. Spans are
    defined as in ``find_duplicate_spans`` and may overlap.

    Null texts stay null. Duplicates within a document, or between rows with the same id, are kept.
    Rows with a null id cannot be ordered, so they are left unchanged and never act as a source.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct(_SPAN_COLUMNS))).alias("spans")
    spans = materialize_result(
        lambda: find_duplicate_spans(documents, window)
        .groupBy(ROW_KEY)
        .agg(sorted_spans)
    ).hint("merge")
    joined = sparse_left_join(
        documents.select("doc_id", text_digest(), "text"), spans, ROW_KEY
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "n_words long, n_removed long, rest binary"
    )
    return joined.withColumn("cut", remove_spans_udf("text", "spans")).selectExpr(
        *("doc_id", "cut.n_words", "cut.n_removed"),
        "coalesce(string(cut.rest), text) AS text",
        "coalesce(spans, array()) AS spans",
    )


def find_duplicate_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return duplicate spans as (doc_id, text_digest, start, length, source_id, source_start).

    Offsets are zero-based and, like lengths, measured in words. Each span has at least ``window`` words
    and is verified against the earlier document it references.
    """
    sketch_udf = make_text_udf(
        partial(_minimizer_lists, window), "n_words int, minimizers array<long>"
    )
    texts = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", text_digest(), "text"
    )
    sketches = stored(
        texts.select(*ROW_KEY, sketch_udf("text").alias("sketch")).select(
            *ROW_KEY, "sketch.*"
        )
    )
    sketches = sketches.filter(F.col("n_words") >= window)

    # Exact duplicates of a text all follow the same path, so only the first is added to the graph.
    groups = sketches.groupBy("text_digest").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("rows")
    )
    with_source = sketches.join(
        materialize_lookup_table(groups.filter("rows > 1").drop("rows")),
        "text_digest",
        "left",
    )
    exact_duplicates = (
        with_source.filter("doc_id > source_id")
        .selectExpr(*ROW_KEY, "0", "n_words", "source_id", "0")
        .distinct()
    )
    candidates = _find_candidate_texts(
        texts, with_source.filter("source_id IS NULL OR doc_id = source_id")
    )

    schema = "edge long, document long, position int, before int"
    occurrences = stored(
        candidates.drop(*ROW_KEY).mapInArrow(
            partial(_extract_kmer_occurrences, window), schema
        )
    )
    return _verify_spans(
        _find_candidate_spans(occurrences, compact_paths(occurrences), window),
        candidates,
    ).union(exact_duplicates)


def compact_paths(occurrences: DataFrame) -> DataFrame:
    """Return the nonbranching paths of repeated edges: first ``edge``, number of ``edges`` and first occurrence.

    An edge extends its predecessor if it always follows the same word and both occur equally often.
    Their first occurrences are then adjacent, so those positions order the edges of a path. A single
    self-join on adjacent positions therefore replaces one join per round of pointer doubling.
    """
    edges = stored(
        occurrences.groupBy("edge")
        .agg(
            F.min("document").alias("source"),
            F.min_by("position", "document").alias("source_start"),
            F.max("document").alias("last"),
            F.count("*").alias("times"),
            ((F.min("before") == F.max("before")) & (F.min("before") >= 0)).alias(
                "one_way_in"
            ),
        )
        .filter("source < last")
        .drop("last")
    )
    join_keys = ["source", "source_start", "times", "one_way_in"]
    successors = edges.selectExpr(
        "source", "source_start + 1", "times", "true", "true"
    ).toDF(*join_keys, "continues")
    # An unmatched row is either the first edge of a path or the position after its last edge.
    endpoints = edges.join(successors, join_keys, "full").filter(
        "edge IS NULL OR continues IS NULL"
    )
    end = F.lead("source_start").over(
        Window.partitionBy("source").orderBy("source_start", F.asc_nulls_first("edge"))
    )
    paths = endpoints.select(
        "edge", (end - F.col("source_start")).alias("edges"), "source", "source_start"
    )
    return paths.filter("edge IS NOT NULL")


def _find_candidate_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the texts that have ``shared`` minimizers, with a ``document`` surrogate key assigned in id order."""
    minimizers = sketches.select("doc_id", F.explode("minimizers").alias("minimizer"))
    by_minimizer = minimizers.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    shared = minimizers.join(
        materialize_large_table(by_minimizer.filter("several").select("minimizer")),
        "minimizer",
    )
    shared_by_doc = shared.groupBy("doc_id").agg(
        F.collect_set("minimizer").alias("shared")
    )
    ordered = (
        sketches.select(ROW_KEY)
        .distinct()
        .join(shared_by_doc, "doc_id")
        .orderBy(ROW_KEY)
    )
    numbered = materialize_large_table(
        ordered.withColumn("document", F.monotonically_increasing_id())
    )
    # Deduplicating on the join key reuses the shuffle that the join already needs.
    candidates = prefilter_by_key(texts, numbered, "doc_id").dropDuplicates(ROW_KEY)
    return stored(candidates.join(numbered, ROW_KEY))


def _find_candidate_spans(
    occurrences: DataFrame, paths: DataFrame, window: int
) -> DataFrame:
    """Find path occurrences in later documents, merging paths adjacent in both the document and its source."""
    repeats = occurrences.join(materialize_large_table(paths), "edge").filter(
        "document > source"
    )
    alignment_keys = ["document", "source", "lead"]
    running_window = Window.partitionBy(alignment_keys).orderBy("position")
    gap = F.col("position") + F.col("edges") - F.sum("edges").over(running_window)
    return (
        repeats.withColumn("lead", F.col("source_start") - F.col("position"))
        .withColumn("gap", gap)
        .groupBy(*alignment_keys, "gap")
        .agg(
            F.min("position").alias("start"),
            (F.sum("edges") + window - 1).cast("int").alias("length"),
        )
        .selectExpr(
            "document", "start", "length", "source", "start + lead AS source_start"
        )
    )


def _verify_spans(spans: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the spans whose words match those at the source offset and whose source has a smaller id."""
    sides_expr = "inline(array(struct(document AS holder, start AS at), struct(source AS holder, source_start AS at)))"
    span_sides = stored(spans.selectExpr("*", sides_expr))
    # A heavily duplicated text has many ranges to hash, so they are joined to it in batches.
    ranges = span_sides.select("holder", "at", "length").distinct()
    batch_id = F.floor(
        F.row_number().over(Window.partitionBy("holder").orderBy("at", "length"))
        / 10_000
    )
    grouped = ranges.withColumn("bundle", batch_id).groupBy("holder", "bundle")
    range_batches = materialize_large_table(
        grouped.agg(F.collect_list(F.struct("at", "length")).alias("stretches"))
    )
    hash_spans_udf = make_text_udf(
        _hash_spans, "array<struct<at: int, length: int, digest: binary>>"
    )
    texts_with_ranges = candidates.withColumnRenamed("document", "holder").join(
        range_batches, "holder"
    )
    digests = texts_with_ranges.select(
        "holder", *ROW_KEY, F.inline_outer(hash_spans_udf("text", "stretches"))
    )

    def get_side_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("holder") == F.col(side), F.col(name)))

    return (
        span_sides.join(digests, ["holder", "at", "length"])
        .groupBy(spans.columns)
        .agg(
            *(get_side_value("document", name).alias(name) for name in ROW_KEY),
            get_side_value("source", "doc_id").alias("source_id"),
            (
                get_side_value("document", "digest")
                == get_side_value("source", "digest")
            ).alias("same_words"),
        )
        .filter("same_words AND source_id < doc_id")
        .select(*ROW_KEY, *_SPAN_COLUMNS)
    )


def _kmers(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each k-mer's text index, start offset in the flattened word array, and minimizer."""
    counts = np.maximum(words.counts() - window + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    half_window = (window + 1) // 2
    minimizers = window_minima(
        window_hashes(hashes, half_window), window - half_window + 1
    )[starts]
    return np.repeat(np.arange(len(counts)), counts), starts, minimizers.view(np.int64)


def _minimizer_lists(window: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    text_ids, _, minimizers = _kmers(words, words.hashes(), window)
    run_starts = run_offsets(text_ids, minimizers)[:-1]
    lists = list_array(
        minimizers[run_starts],
        lengths_to_offsets(np.bincount(text_ids[run_starts], minlength=len(texts))),
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts(), pa.int32()), lists], ["n_words", "minimizers"]
    )


def _extract_kmer_occurrences(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield k-mers with a shared minimizer. ``before`` is the preceding word's hash, or -1 at the start of a text."""
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])
        ):
            words = TokenizedTexts.of(chunk["text"])
            hashes = words.hashes()
            text_ids, starts, minimizers = _kmers(words, hashes, window)
            is_shared = pc.is_in(minimizers, chunk["shared"].flatten()).to_numpy(
                zero_copy_only=False
            )
            text_ids = text_ids[is_shared]
            starts = starts[is_shared]
            positions = (starts - words.bounds[text_ids]).astype(np.int32)
            yield pa.record_batch(
                {
                    "edge": window_hashes(hashes, window)[starts].view(np.int64),
                    "document": chunk["document"].to_numpy()[text_ids],
                    "position": positions,
                    "before": np.where(
                        positions > 0,
                        (hashes[starts - 1] >> np.uint64(33)).astype(np.int32),
                        -1,
                    ),
                }
            )


def _hash_spans(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    hashed_spans = []
    for text, spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), stretches.to_pylist()
    ):
        words = text.split()
        for span in spans:
            span["digest"] = sha256(
                b" ".join(words[span["at"] : span["at"] + span["length"]])
            ).digest()
        hashed_spans.append(spans)
    return pa.array(
        hashed_spans,
        pa.list_(
            pa.struct({"at": pa.int32(), "length": pa.int32(), "digest": pa.binary()})
        ),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return word counts and, for texts with spans, the remaining words with their preceding whitespace."""
    n_removed = np.zeros(len(texts), np.int64)
    remaining = [None] * len(texts)
    text_bytes = texts.cast(pa.large_binary())
    for row in np.flatnonzero(spans.is_valid()):
        words = re.findall(rb"\s*\S+", text_bytes[row].as_py().rstrip())
        keep_mask = np.ones(len(words), bool)
        for span in spans[row].as_py():
            keep_mask[span["start"] : span["start"] + span["length"]] = False
        n_removed[row], remaining[row] = (
            len(words) - keep_mask.sum(),
            b"".join(compress(words, keep_mask.tolist())).strip(),
        )
    columns = (
        pa.array(TokenizedTexts.of(texts).counts()),
        pa.array(n_removed),
        pa.array(remaining, pa.binary()),
    )
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "rest"])
