"""Feature extraction for the toxicity model: counts and rates computed over all words in a text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wharfinger.llm.arrays import lengths_to_offsets, run_offsets
from wharfinger.llm.words import TokenizedTexts, list_array

FEATURES = (
    "words",
    "insult_density",
    "learnt_density",
    "stem_density",
    "lexicon_density",
    "whole_word_hits",
    "distinct_hits",
    "second_person_density",
    "aimed_density",
    "capital_rate",
    "shouted_rate",
    "emphasis_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Seed lexicon of common English insults and profanity, for when labels are scarce.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucker fucking idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag shit stupid worthless
""".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your youre yours yourself u ur  du dich dir dein deine euch  tu toi vous votre  tú usted ustedes vosotros
""".split()

# Characters substituted for letters to evade filters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^(?:\pL[.*_-]){3}"
_STEM_LENGTHS = (5, 7)
_TARGET_WINDOW_WORDS = 4


class Lexicon(NamedTuple):
    """Learned terms: whole ``words``, and ``stems`` that match any longer word by prefix."""

    words: list[str]
    stems: list[str]

    @classmethod
    def of(cls, terms: list[str]) -> Lexicon:
        """Build a lexicon from terms in the format returned by ``distinct_terms``."""
        return cls(
            [term for term in terms if term[-1] != "-"],
            [term[:-1] for term in terms if term[-1] == "-"],
        )


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct normalized words and stems. Stems are marked with a trailing hyphen."""
    words = TokenizedTexts.of(texts)
    normalized, _ = _normalize_spellings(words.vocabulary)
    stem_terms = [
        pc.binary_join_element_wise(stems, *pa.array(["-", ""], normalized.type))
        for stems in _extract_stems(normalized)
    ]
    terms = pa.concat_arrays([normalized, *stem_terms]).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(1 + len(stem_terms), len(normalized))
    text_term_keys = np.sort(words.owners() << 32 | term_ids[:, words.codes], axis=None)
    text_term_keys = text_term_keys[run_offsets(text_term_keys)[:-1]]
    bounds = np.searchsorted(text_term_keys, np.arange(len(texts) + 1) << 32)
    return list_array(terms.dictionary.take(text_term_keys & 0xFFFFFFFF), bounds)


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts without words get all zeros."""
    words = TokenizedTexts.of(texts)
    normalized, is_obfuscated = _normalize_spellings(words.vocabulary)
    is_insult = _is_in(normalized, INSULTS)
    is_learned = _is_in(normalized, lexicon.words)
    matches_stem = np.any(
        [_is_in(stems, lexicon.stems) for stems in _extract_stems(normalized)], axis=0
    )
    is_second_person = _is_in(normalized, SECOND_PERSON)
    in_lexicon = is_insult | is_learned | matches_stem

    hits = np.flatnonzero(in_lexicon[words.codes])
    text_ids = np.searchsorted(words.bounds, hits, side="right") - 1
    pronoun_cumsum = lengths_to_offsets(is_second_person[words.codes])
    window_start = np.maximum(hits - _TARGET_WINDOW_WORDS, words.bounds[text_ids])
    window_end = np.minimum(hits + _TARGET_WINDOW_WORDS + 1, words.bounds[text_ids + 1])
    n_targeted = np.bincount(
        text_ids[pronoun_cumsum[window_end] > pronoun_cumsum[window_start]],
        minlength=len(texts),
    )
    n_distinct = np.bincount(
        np.unique(text_ids << 32 | words.codes[hits]) >> 32, minlength=len(texts)
    )

    char_counts = words.characters()
    n_words = np.maximum(words.counts(), 1)
    n_characters = np.maximum(words.total(sum(char_counts.values())), 1)
    return np.column_stack(
        [
            np.log1p(words.counts()),
            *(
                words.total(flags) / n_words
                for flags in (is_insult, is_learned, matches_stem, in_lexicon)
            ),
            words.total(is_insult | is_learned),
            n_distinct,
            words.total(is_second_person) / n_words,
            n_targeted / n_words,
            words.total(char_counts["capital"]) / n_characters,
            words.total((char_counts["capital"] > 2) & (char_counts["small"] == 0))
            / n_words,
            words.total(char_counts["emphasis"]) / n_characters,
            words.total(char_counts["punctuation"] + char_counts["symbol"])
            / n_characters,
            words.total(is_obfuscated) / n_words,
        ]
    )


def _normalize_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, decode leetspeak and strip non-letters. Also return a mask of the obfuscated words."""
    lowercased = pc.utf8_rtrim(pc.utf8_lower(vocabulary), "!$")
    is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
    decoded = lowercased.filter(is_obfuscated)
    for symbol, letter in _LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    normalized = pc.replace_substring_regex(
        pc.replace_with_mask(lowercased, is_obfuscated, decoded), r"[^\pL\pM]+", ""
    )
    return normalized, is_obfuscated.to_numpy(zero_copy_only=False)


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return word prefixes for each stem length, with an empty string for words no longer than that length."""
    lengths = pc.utf8_length(words)
    return [
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), "")
        for n in _STEM_LENGTHS
    ]


def _is_in(values: pa.Array, terms: list[str]) -> np.ndarray:
    return pc.is_in(values, pa.array(terms, values.type)).to_numpy(zero_copy_only=False)
