"""Synthetic test data and pure-Python reference implementations for the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.made_up import make_df
from wharfinger.paths import glob_paths
from wharfinger.session import make_temp_path

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "node group load score label features prediction probability document text_digest size count start position term "
    "kept spans secrets payload digest epoch shard row_key n_words held_out"
).split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def random_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = random_words(rng, num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return (
        make_df(spark, rows, schema)
        .coalesce(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def list_checkpoint_tables(spark: SparkSession) -> set[str]:
    """Return the paths of the intermediate tables in the checkpoint directory."""
    return set(
        glob_paths(spark, make_temp_path(spark, "any").rpartition("/")[0] + "/table-*")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def min_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component, by brute force over all pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if components[i] is not components[j] and has_edge(i, j):
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in members if ids[row] is not None), default=None)
        for members in components
    ]
