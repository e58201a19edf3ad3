"""Vectorized word tokenization for code that runs on executors.

A word is a run of characters other than ASCII whitespace: space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wharfinger.llm.arrays import lengths_to_offsets, batch_slices, row_sums

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

CHARACTER_CLASSES = ("capital", "small", "digit", "punctuation", "emphasis", "symbol")

# Memory usage is tens of times the size of the input text, so batches are processed in chunks.
_CHUNK_BYTES = 2 << 20


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return row slices that divide a batch into chunks of a few megabytes without splitting any text."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a chunked Arrow UDF. Its first argument holds texts, with nulls replaced by empty strings."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].fill_null(""), *columns[1:])
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class TokenizedTexts(NamedTuple):
    """A batch's words in order, encoded as ``codes`` into a ``vocabulary`` so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            lengths_to_offsets(lengths),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum a count or flag, given per vocabulary entry, over the words of each text."""
        return row_sums(vocab_values[self.codes], self.bounds)

    def characters(self) -> dict[str, np.ndarray]:
        """Return the character counts per vocabulary entry for each of ``CHARACTER_CLASSES``."""
        code_points = np.frombuffer(
            "".join(self.vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            "<u4",
        )
        class_ids = np.bincount(code_points)
        unique_points = np.flatnonzero(class_ids)
        class_ids[unique_points] = [
            CHARACTER_CLASSES.index(_character_class(chr(point)))
            for point in unique_points
        ]
        size = len(self.vocabulary)
        vocab_indices = np.repeat(
            np.arange(size), pc.utf8_length(self.vocabulary).to_numpy()
        )
        counts = np.bincount(
            class_ids[code_points] * size + vocab_indices,
            minlength=len(CHARACTER_CLASSES) * size,
        )
        return dict(
            zip(CHARACTER_CLASSES, counts.reshape(len(CHARACTER_CLASSES), size))
        )


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capital" if category == "Lu" else "small"
    if category[0] == "N":
        return "digit"
    if character in "!?¡¿！？":
        return "emphasis"
    return (
        "punctuation"
        if category[0] == "P" and character not in "#%&*@/\\_"
        else "symbol"
    )
