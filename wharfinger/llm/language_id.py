"""Language identification by cross parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language sample.
The phrase count times the log of the sample length estimates the text's encoding cost in bits for
that language. A suffix automaton of the sample finds the phrases with one transition per byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.llm.arrays import lengths_to_offsets, batch_slices, row_sums
from wharfinger.llm.scratch import materialize_lookup_table

UNDETERMINED = "und"

# Segment size in bytes. Parsing is vectorized across thousands of segments; each one starts a new phrase.
STRETCH = 256

_LETTER_PATTERN = r"\p{L}"
_PASSAGE_PATTERN = r"[^\n]{1,120}[^\s]{0,40}"
_PASSAGE_BYTES = 4 * (120 + 40)
_PARSE_BYTES = 4 << 20


class SuffixAutomaton(NamedTuple):
    """Suffix automaton of a ``length``-byte sample, as an edge list. Paths from state 0 match all its substrings."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        edges = [{}]
        suffix_links = [-1]
        depths = [0]
        last = 0
        for symbol in sample:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and edges[state].setdefault(symbol, last) == last:
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if depths[target] > depths[state] + 1:
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                depths.append(depths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone = len(edges) - 1
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_list = [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(len(sample), *np.array(edge_list, np.int32).reshape(-1, 3).T)

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column of a byte matrix. Columns are zero-padded at the end."""
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        columns = np.ones(256, np.uint8)
        columns[0], columns[alphabet] = 0, 2 + np.arange(len(alphabet))

        # Each transition stores twice the next state's row offset, plus one if it starts a phrase. An extra sentinel
        # state matches nothing: every segment starts in it, and bytes missing from the sample transition to it.
        width = len(alphabet) + 2
        sentinel = self.targets.max() + 1
        restarts = np.full(width, 2 * width * sentinel + 1, np.int32)
        restarts[columns[self.symbols[self.sources == 0]]] = (
            2 * width * self.targets[self.sources == 0] + 1
        )
        restarts[0] -= 1
        transitions = np.tile(restarts, sentinel + 1)
        transitions[width * self.sources + columns[self.symbols]] = (
            2 * width * self.targets
        )

        entries = np.full(segments.shape[1], restarts[0])
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for row in segments:
            entries = transitions.take((entries >> 1) + columns.take(row))
            phrase_counts += entries & 1
        return phrase_counts


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_documents: int = 1000,
        sample_bytes: int = 1 << 16,
        total_bytes: int = 4 << 20,
    ) -> LanguageModel:
        """Fit the model on rows with a non-null ``lang`` and at least one letter in ``text``.

        For each language, about ``sample_documents`` distinct texts are sampled by hash, and at most
        ``sample_bytes`` of deduplicated passages are taken from them. Boilerplate therefore counts once,
        and neither model size nor training cost grows with the corpus. The model is sent to every task, so
        with many languages ``total_bytes`` is split evenly, leaving each room for at least one passage.
        """
        labelled = documents.select("lang", F.make_valid_utf8("text").alias("text"))
        labelled = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        counts = materialize_lookup_table(
            labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
        )
        sample_bytes = min(
            sample_bytes, max(total_bytes // max(counts.count(), 1), _PASSAGE_BYTES)
        )
        with_counts = labelled.join(counts, "lang")
        sampled = with_counts.filter(
            F.pmod(F.xxhash64("text"), F.col("texts")) < sample_documents
        )
        passages = sampled.select(
            "lang",
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        lang_window = Window.partitionBy("lang").orderBy(
            F.xxhash64("passage"), "passage"
        )
        distinct_passages = passages.filter(
            F.col("passage").rlike(_LETTER_PATTERN)
        ).distinct()
        with_offsets = distinct_passages.withColumn(
            "end", F.sum(F.octet_length("passage")).over(lang_window)
        )
        sample = F.array_join(F.sort_array(F.collect_list("passage")), " ").alias(
            "sample"
        )
        samples = (
            with_offsets.filter(F.col("end") <= sample_bytes)
            .groupBy("lang")
            .agg(sample)
        )
        rows = sorted(
            samples.mapInArrow(
                _build_automata, "lang string, length int, edges binary"
            ).collect()
        )
        return cls(
            {
                lang: SuffixAutomaton(n, *np.frombuffer(edges, np.int32).reshape(3, -1))
                for lang, n, edges in rows
            }
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the language with the lowest cross-entropy over the full text, and its ``score``.

        The score is that language's normalized likelihood, from 0 to 1. Ties go to the first language by name.
        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
        """
        automata = self.automata
        predict_udf = F.arrow_udf(
            lambda texts: _predict_languages(automata, texts),
            "language string, score double",
        )
        prediction = predict_udf(F.make_valid_utf8("text"))
        return documents.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )


def cross_entropies(automata: Iterable[SuffixAutomaton], texts: pa.Array) -> np.ndarray:
    """Return the estimated encoding cost in bits, with one row per text and one column per language."""
    normalized = normalize_texts(texts)
    offsets = lengths_to_offsets([-(-len(text) // STRETCH) for text in normalized])
    padded = b"".join(text + bytes(-len(text) % STRETCH) for text in normalized)
    segments = np.frombuffer(padded, np.uint8).reshape(-1, STRETCH).T.copy()
    return np.column_stack(
        [
            row_sums(automaton.count_phrases(segments), offsets)
            * np.log2(automaton.length)
            for automaton in automata
        ]
    )


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text, collapse runs of non-letter ASCII to one space, and pad both ends with a space."""
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
    )
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" " + b" ".join(text.translate(translation_table).split()) + b" "
        for text in lowercased
    ]


def _predict_languages(
    automata: dict[str, SuffixAutomaton], texts: pa.Array
) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        if automata
        else []
    )
    for batch in batch_slices(
        pc.binary_length(texts).take(valid_indices).to_numpy(), _PARSE_BYTES
    ):
        bits = cross_entropies(automata.values(), texts.take(valid_indices[batch]))
        languages[valid_indices[batch]] = np.array(list(automata), object)[
            bits.argmin(axis=1)
        ]
        scores[valid_indices[batch]] = 1 / np.exp2(
            bits.min(axis=1, keepdims=True) - bits
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), pa.array(scores)], ["language", "score"]
    )


def _build_automata(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, sample in zip(
            batch["lang"].to_pylist(), normalize_texts(batch["sample"])
        ):
            length, *edges = SuffixAutomaton.of(sample)
            yield pa.record_batch(
                {
                    "lang": [lang],
                    "length": np.int32([length]),
                    "edges": [np.array(edges).tobytes()],
                }
            )
