"""Detect and redact credentials, including those under nested layers of encoding."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from wharfinger.llm.arrays import lengths_to_offsets
from wharfinger.llm.decoding import (
    BASE64_HINT_PATTERN,
    ESCAPE_PATTERN,
    Layer,
    inner_layers,
)
from wharfinger.llm.words import make_text_udf

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
OPAQUE = "opaque"
KINDS = (*PATTERNS, OPAQUE)

_SCANNERS = {
    kind: (re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}
_WORTH_A_LOOK = "|".join(
    [
        *(pattern for pattern, _ in PATTERNS.values()),
        ESCAPE_PATTERN,
        BASE64_HINT_PATTERN,
    ]
)
_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "depth": pa.int32(),
        }
    )
)

# Estimated cost of mapping a span back through one layer, charged to the decode budget.
_LAYER_BYTES = 64

Span = tuple[str, int, int, int]


def find_secrets(
    documents: DataFrame, expansion: int = 64, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``: the spans (kind, start, end, depth) in the full text, sorted by start and then ``KINDS``.

    Offsets are code points in the original text, with an exclusive end. ``depth`` is the number of URL,
    Unicode, base64 or compression layers wrapping the secret. Layers are decoded until no new content
    appears. If an encoded segment expands to more than ``expansion`` times its size plus 16 MB (e.g. a
    decompression bomb), the entire segment is reported as kind ``opaque``.

    An assignment's span covers its value, or runs from its name through its value with ``whole_matches``.
    Null and empty texts have no spans. Invalid UTF-8 bytes are treated as replacement characters.
    """
    scan_udf = make_text_udf(
        partial(_scan_texts, expansion, whole_matches), from_arrow_type(_SPANS)
    )
    return documents.withColumn("secrets", scan_udf(F.make_valid_utf8("text")))


def redact_secrets(
    documents: DataFrame, marker: str = "[REDACTED]", expansion: int = 64
) -> DataFrame:
    """Replace the spans of ``text`` reported by ``find_secrets`` with ``marker``.

    Other texts, including nulls, are unchanged. If present, ``n_chars`` is updated for redacted rows.
    """
    redacted = make_text_udf(partial(_redact_texts, marker, expansion), "string")(
        F.make_valid_utf8("text")
    )
    updates = {
        "text": F.coalesce(redacted, "text"),
        "n_chars": F.coalesce(F.length(redacted), "n_chars"),
    }
    return documents.withColumns(
        {name: value for name, value in updates.items() if name in documents.columns}
    )


def secret_spans(
    text: str, expansion: int = 64, whole_matches: bool = False
) -> list[Span]:
    """Return the spans that ``find_secrets`` reports for a single text."""
    data = text.encode()
    depths = {span: 0 for span in _find_matches(data, whole_matches)}
    for layer in inner_layers(data, _decode_budget(data, expansion)):
        for kind, start, end, depth in _scan_encoded_layers(
            layer, _decode_budget(layer.data, expansion), whole_matches
        ):
            depths[kind, start, end] = min(depth, depths.get((kind, start, end), depth))
    if not depths:
        return []
    char_index = lengths_to_offsets(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    spans = [
        (kind, int(char_index[start]), int(char_index[end]), depth)
        for (kind, start, end), depth in depths.items()
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _decode_budget(data: bytes, expansion: int) -> int:
    return expansion * len(data) + (16 << 20)


def _find_matches(data: bytes, whole_matches: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _SCANNERS.items():
        for match in pattern.finditer(data):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span(0 if whole_matches else pattern.groups)


def _scan_encoded_layers(
    root_layer: Layer, budget: int, whole_matches: bool
) -> Iterator[Span]:
    """Scan a layer and its nested layers. To break cycles, skip content already seen at the same source span."""

    def to_source_span(path: tuple | None, start: int, end: int) -> tuple[int, int]:
        while path:
            locate, path = path
            start, end = locate(start, end)
        return start, end

    queue = deque([(root_layer.data, (root_layer.locate, None), 1)])
    seen = set()
    while queue:
        data, path, depth = queue.popleft()
        for kind, start, end in _find_matches(data, whole_matches):
            yield kind, *to_source_span(path, start, end), depth
        for inner, locate in inner_layers(data, budget):
            if (
                inner
                and (
                    state := (
                        xxh3_128_digest(inner),
                        to_source_span((locate, path), 0, len(inner)),
                    )
                )
                not in seen
            ):
                seen.add(state)
                queue.append((inner, (locate, path), depth + 1))
                if (budget := budget - len(inner) - _LAYER_BYTES * depth) < 0:
                    yield OPAQUE, *root_layer.locate(0, len(root_layer.data)), 1
                    return


def _find_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts that match any secret or encoding pattern."""
    for row in np.flatnonzero(
        pc.match_substring_regex(texts.cast(pa.large_binary()), _WORTH_A_LOOK)
    ):
        yield row, texts[row].as_py()


def _scan_texts(expansion: int, whole_matches: bool, texts: pa.Array) -> pa.Array:
    spans_by_row = {
        row: secret_spans(text, expansion, whole_matches)
        for row, text in _find_candidate_texts(texts)
    }
    return pa.array([spans_by_row.get(row, []) for row in range(len(texts))], _SPANS)


def _redact_texts(marker: str, expansion: int, texts: pa.Array) -> pa.Array:
    redacted = [None] * len(texts)
    for row, text in _find_candidate_texts(texts):
        segments, cursor = [], 0
        for _, start, end, _ in secret_spans(text, expansion):
            if start > cursor or not segments:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        if segments:
            redacted[row] = marker.join([*segments, text[cursor:]])
    return pa.array(redacted, pa.string())
