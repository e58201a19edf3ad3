"""Near-duplicate text detection using a multi-index Hamming join on b-bit MinHash signatures.

Two texts with Jaccard similarity J differ in about 1 - J of their signature symbols (Li and König,
2010). If signatures of m chunks differ in fewer than m * (e + 1) symbols, some chunk has at most e
mismatches (Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per combination of
e masked symbols, which guarantees that any two signatures within that distance share an index key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    window_hashes,
    window_ids,
)
from wharfinger.llm.components import (
    EdgePredicate,
    components_by_predicate,
    with_component_id,
)
from wharfinger.llm.documents import join_by_key, text_digest
from wharfinger.llm.scratch import materialize_lookup_table, stored, materialize_result
from wharfinger.llm.words import TokenizedTexts, matrix_to_list_array, make_text_udf

BLOCK_TEXTS = 2048
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class SignatureParams:
    """Signature layout: ``chunks`` longs, each packing ``symbols`` MinHash values of ``bits`` bits."""

    chunks: int
    symbols: int = 5
    bits: int = 12
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols * self.bits > 63 or not 0 <= self.chunk_errors < self.symbols:
            raise ValueError(
                "a chunk must fit into 63 bits and have more symbols than errors"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 1e-5
    ) -> SignatureParams:
        """Return the most selective parameters whose miss rate at this similarity is at most ``max_miss_rate``."""
        for symbols in range(5, 1, -1):
            for shape in (cls(chunks, symbols) for chunks in range(8, 41)):
                if shape.miss_rate(similarity) <= max_miss_rate:
                    return shape
        raise ValueError(f"a similarity of {similarity} is too low to index")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share an index key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate: the probability that a pair with this similarity exceeds the radius."""
        size = self.chunks * self.symbols
        missed_distances = range(self.radius + 1, size + 1)
        return sum(
            math.comb(size, n) * (1 - similarity) ** n * similarity ** (size - n)
            for n in missed_distances
        )

    def masks(self) -> list[int]:
        """Return a mask of the bits that must match for each allowed combination of error positions in a chunk."""
        symbol_masks = [
            (1 << self.bits) - 1 << self.bits * position
            for position in range(self.symbols)
        ]
        return [
            sum(matching)
            for matching in combinations(symbol_masks, self.symbols - self.chunk_errors)
        ]

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise Hamming distance, in symbols, between two signature matrices."""
        lsb = sum(1 << self.bits * position for position in range(self.symbols))
        msb = lsb << self.bits - 1
        differences = left ^ right
        # Adding all ones to a symbol's lower bits carries into its top bit unless they are all zero.
        return np.bitwise_count(
            ((differences & msb - lsb) + (msb - lsb) | differences) & msb
        ).sum(axis=1)


class _ShingleSets(NamedTuple):
    """The distinct shingles of each text as collision-free IDs, plus a hash for each ID."""

    members: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    shape: SignatureParams | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, kept, text_digest) for each document.

    Each text is ASCII-lowercased and split into distinct shingles of ``shingle_words`` words; a shorter
    text is a single shingle. Texts match if their exact Jaccard similarity is at least ``similarity``.
    ``component_id`` is the smallest ID in the connected component, and that document is marked ``kept``.

    Texts without words never match, even their exact duplicates. Rows with a null ID are matched as
    usual, but are kept only if every ID in their component is null. Long texts are not truncated.
    """
    shape = shape or SignatureParams.for_similarity(similarity)
    minhash_udf = make_text_udf(
        partial(_compute_signatures, shingle_words, shape),
        "n_shingles long, signature array<long>",
    )
    hashed = documents.select(
        "doc_id",
        text_digest(),
        F.octet_length("text").alias("bytes"),
        minhash_udf("text").alias("set"),
    )
    signatures = stored(hashed.select("doc_id", "text_digest", "bytes", "set.*"))

    # Collapse exact duplicates into one node so that they add no cost to the similarity search.
    duplicate_groups = signatures.filter("n_shingles > 0").groupBy(
        "text_digest", "bytes", "signature"
    )
    nodes = stored(
        duplicate_groups.agg(F.min("doc_id").alias("first_id")).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    candidates = materialize_result(
        lambda: nodes.join(hamming_components(nodes, shape), "node")
    )
    predicate = partial(
        _similarity_predicate,
        shingle_words,
        Fraction(similarity).limit_denominator(),
        shape,
    )

    def assign_component_ids() -> DataFrame:
        components = _verify_components(documents, candidates, predicate)
        return with_component_id(nodes, components).select(
            "text_digest", "component_id"
        )

    component_id = F.coalesce("component_id", "doc_id")
    return signatures.join(
        materialize_result(assign_component_ids), "text_digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_digest",
    )


def hamming_components(nodes: DataFrame, shape: SignatureParams) -> DataFrame:
    """Return (node, component) for (node, signature) rows, connecting exactly the pairs within ``shape.radius``."""
    chunks = nodes.select("node", F.posexplode("signature").alias("place", "chunk"))
    variants = chunks.withColumn("mask", F.explode(F.lit(shape.masks())))
    index_key = F.xxhash64("place", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
    members = variants.select(
        index_key.alias("group"), "node", F.lit(1 / BLOCK_TEXTS).alias("load")
    )
    return components_by_predicate(
        members, nodes.select("node", "signature"), partial(_hamming_predicate, shape)
    )


def _verify_components(
    documents: DataFrame, candidates: DataFrame, predicate: EdgePredicate
) -> DataFrame:
    """Recompute each Hamming component from the edges that pass ``predicate``, fetching texts once, not per pair."""
    load = F.greatest(
        F.lit(1 / BLOCK_TEXTS), F.least(F.col("bytes") / BLOCK_BYTES, F.lit(0.5))
    )
    members = candidates.select(
        F.col("component").alias("group"), "node", load.alias("load")
    )
    # Include the ID in the join key so that duplicate texts do not cause skew when this join has to shuffle.
    candidate_keys = materialize_lookup_table(
        candidates.select("first_id", "text_digest", "node")
    )
    texts = join_by_key(
        documents.select("doc_id", "text"), text_digest(), candidate_keys, "inner"
    ).select("node", "text")
    node_attributes = stored(
        texts.dropDuplicates(["node"]).join(
            candidates.select("node", "signature"), "node"
        )
    )
    return components_by_predicate(members, node_attributes, predicate)


def _build_shingle_sets(texts: pa.Array, width: int) -> _ShingleSets:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Pad short texts to one full shingle with a sentinel token that occurs in no text.
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    codes = np.zeros(padded_offsets[-1], np.int64)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    positions = concat_ranges(padded_offsets[:-1], word_counts)
    codes[positions], hashes[positions] = words.codes + 1, words.hashes()

    shingle_counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    shingle_ids = window_ids(codes, starts, width)
    shingle_hashes = np.zeros(len(starts), np.uint64)
    shingle_hashes[shingle_ids] = window_hashes(hashes, width)[starts]

    keys = np.sort(np.repeat(np.arange(len(texts)), shingle_counts) << 32 | shingle_ids)
    keys = keys[run_offsets(keys)[:-1]]
    return _ShingleSets(
        keys & 0xFFFFFFFF,
        np.searchsorted(keys, np.arange(len(texts) + 1) << 32),
        shingle_hashes,
    )


def _compute_signatures(
    width: int, shape: SignatureParams, texts: pa.Array
) -> pa.Array:
    sets = _build_shingle_sets(texts, width)
    sizes = np.diff(sets.bounds)
    hashes = sets.hashes[sets.members].astype(np.uint32)
    starts = sets.bounds[:-1][sizes > 0]
    permutations = (
        np.random.RandomState(0).randint(
            1 << 32, size=(shape.chunks, shape.symbols, 2), dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(texts), shape.chunks), np.int64)
    for chunk, position in np.ndindex(shape.chunks, shape.symbols):
        multiplier, increment = permutations[chunk, position]
        min_hashes = np.minimum.reduceat(
            hashes * multiplier + increment, starts
        ).astype(np.int64)
        signatures[sizes > 0, chunk] |= (
            min_hashes & (1 << shape.bits) - 1
        ) << shape.bits * position
    return pa.StructArray.from_arrays(
        [pa.array(sizes), matrix_to_list_array(signatures)], ["n_shingles", "signature"]
    )


def _hamming_predicate(shape: SignatureParams, rows: pa.RecordBatch):
    signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), shape.chunks)
    return (
        lambda left, right: shape.distances(signatures[left], signatures[right])
        <= shape.radius
    )


def _similarity_predicate(
    width: int, similarity: Fraction, shape: SignatureParams, rows: pa.RecordBatch
):
    is_within_radius = _hamming_predicate(shape, rows)
    members, offsets, hashes = _build_shingle_sets(rows["text"], width)
    sizes = np.diff(offsets)
    in_left = np.zeros(len(hashes), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = is_within_radius(left, right)
        candidates = np.flatnonzero(is_match)
        for start, end in pairwise(run_offsets(left[candidates])):
            pairs = candidates[start:end]
            left_row = left[pairs[0]]
            right_rows = right[pairs]
            left_shingles = members[offsets[left_row] : offsets[left_row + 1]]
            in_left[left_shingles] = True
            intersection = row_sums(
                in_left[members[concat_ranges(offsets[right_rows], sizes[right_rows])]],
                lengths_to_offsets(sizes[right_rows]),
            )
            in_left[left_shingles] = False
            union = sizes[left_row] + sizes[right_rows] - intersection
            is_match[pairs] = (
                intersection * similarity.denominator >= union * similarity.numerator
            )
        return is_match

    return is_similar
