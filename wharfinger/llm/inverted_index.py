"""A positional inverted index with phrase and proximity search, built on native DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.llm.documents import text_digest
from wharfinger.llm.scratch import materialize_lookup_table, prefilter_by_key, stored

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LEADING_TERMS = 2
_MATCH_KEY = ["document", "phrase", "start"]


def extract_terms(text_col: str) -> Column:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting (term, document, position) per term occurrence in a corpus.

    The index is partitioned by document like the corpus, so building it needs no shuffle and frequent
    terms are spread across all files. ``postings`` can be saved and reused for later searches.
    """

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> PositionalIndex:
        """Index the full text of each row under a unique ``document`` id, independent of its ``doc_id``."""
        tokenized = documents.select(
            "doc_id", text_digest(), extract_terms("text").alias("terms")
        )
        metadata = F.struct(
            "doc_id", F.size("terms").cast("long").alias("n_words"), "text_digest"
        )
        with_ids = tokenized.select(
            F.monotonically_increasing_id().alias("document"),
            metadata.alias("about"),
            "terms",
        )
        postings = with_ids.select(
            "document", "about", F.posexplode_outer("terms").alias("position", "term")
        )
        # Store document metadata on the first posting so that each text is tokenized only once.
        return cls(
            stored(
                postings.withColumn("about", F.expr("if(position > 0, NULL, about)"))
            )
        )

    def documents(self) -> DataFrame:
        """Return (document, doc_id, n_words, text_digest) for every indexed row, including rows without terms."""
        return self.postings.filter("about.n_words IS NOT NULL").select(
            "document", "about.*"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches (document, phrase, start, length) for queries (phrase, terms) with unique ``phrase`` ids.

        A phrase matches at ``start`` if each term i occurs between positions start + i and
        start + i + ``slop``, and at least one term is exactly at start + i. A slop of 0 matches exact
        phrases; higher values allow inserted or reordered terms.

        The posting lists of each phrase's rarest terms are shifted by their offsets and intersected. The
        longer posting lists of its common terms are then checked only for the remaining candidate documents.
        """
        terms = F.posexplode("terms").alias("offset", "term")
        query_terms = phrases.select("phrase", F.size("terms").alias("length"), terms)
        postings = self.postings.select("term", "document", "position")
        vocabulary = materialize_lookup_table(query_terms.select("term").distinct())
        frequencies = postings.join(vocabulary, "term").groupBy("term").count()
        frequency_rank = F.row_number().over(
            Window.partitionBy("phrase").orderBy(F.asc_nulls_first("count"), "offset")
        )
        ranked_terms = query_terms.join(
            materialize_lookup_table(frequencies), "term", "left"
        ).withColumn("rank", frequency_rank)
        probes = stored(
            ranked_terms.drop("count").withColumn(
                "shift", F.explode(F.sequence(F.lit(0), F.lit(slop)))
            )
        )

        rarest_terms = probes.filter(F.col("rank") <= _LEADING_TERMS)
        rare_postings = prefilter_by_key(postings, rarest_terms, "term").join(
            materialize_lookup_table(rarest_terms), "term"
        )
        candidates = stored(
            rare_postings.withColumn("start", F.expr("position - offset - shift"))
            .groupBy(*_MATCH_KEY, "length")
            .agg(F.expr("bit_count(bit_or(shiftleft(1, rank))) AS found"))
            .filter(f"found = least(length, {_LEADING_TERMS})")
            .drop("found")
        )

        expected_terms = candidates.join(probes, ["phrase", "length"])
        span_aggs = F.min("start").alias("first"), F.max(
            F.col("start") + F.col("length") + slop
        ).alias("last")
        candidate_spans = materialize_lookup_table(
            candidates.groupBy("document").agg(*span_aggs)
        )
        candidate_postings = postings.join(candidate_spans, "document").filter(
            "position BETWEEN first AND last"
        )
        return (
            expected_terms.withColumn("position", F.expr("start + offset + shift"))
            .join(candidate_postings, ["document", "position", "term"])
            .groupBy(*_MATCH_KEY, "length")
            .agg(
                F.count_distinct("offset").alias("found"),
                F.min("shift").alias("least_shift"),
            )
            .filter("found = length AND least_shift = 0")
            .select(*_MATCH_KEY, "length")
        )
