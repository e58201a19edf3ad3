"""Text quality classification using regularized quadratic discriminant analysis (Friedman, 1989).

Each class is a Gaussian over a few language-independent features of the full text. Good prose forms a
tight cluster with the many kinds of junk scattered around it, so the classes are not linearly separable.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.arrays import row_sums
from wharfinger.llm.documents import labelled_texts
from wharfinger.llm.words import TokenizedTexts, matrix_to_list_array, make_text_udf

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "emphasis",
    "symbols",
    "line_breaks",
    "long_words",
    "letterless_words",
    "stutters",
)

# Additive smoothing: features are computed as if each text had this many extra plain five-letter words.
# Very short texts carry little signal and would otherwise produce extreme ratios.
_PLAIN_WORDS = 30


class _Gaussian(NamedTuple):
    """A class-conditional Gaussian. ``whitening`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = (
            np.einsum("ij,nj->ni", self.whitening, features - self.mean) ** 2
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Classifier with one Gaussian each for junk and good text. If a class has no examples, all texts score ``prior``."""

    classes: tuple[_Gaussian, ...]
    prior: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 200_000,
        pooling: float = 0.1,
        shrinkage: float = 0.1,
    ) -> QualityModel:
        """Fit the model on up to ``max_examples`` IDs from ``labels`` (doc_id, quality), where 1 is good and 0 is junk.

        Only per-class sums and cross products are collected to the driver. Each class covariance is shrunk
        towards the pooled covariance by ``pooling``, then towards the overall variances by ``shrinkage``,
        so it is invertible even with a single example. Null and conflicting labels are ignored.
        If there are no junk examples, all texts score 1.
        """
        moments = _class_moments(
            labelled_texts(documents, labels, "quality", max_examples)
        )
        counts = moments[:, 0, 0]
        if not counts.all():
            return cls((), float(counts[0] == 0))

        means = moments[:, 0, 1:] / counts[:, None]
        covariances = [_covariance(class_moments) for class_moments in moments]
        pooled = np.average(covariances, axis=0, weights=counts)
        variances = np.diag(np.diag(_covariance(moments.sum(axis=0))) + 1e-4)
        classes = []
        for count, mean, covariance in zip(counts, means, covariances):
            blended = (1 - pooling) * covariance + pooling * pooled
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended + shrinkage * variances
            )
            classes.append(
                _Gaussian(
                    mean,
                    np.linalg.inv(factor),
                    np.log(count) - np.log(np.diag(factor)).sum(),
                )
            )
        return cls(tuple(classes), counts[1] / counts.sum())

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability returned by ``chance``."""
        return documents.withColumn("score", self.chance())

    def chance(self) -> Column:
        """Return the probability that the full ``text`` is good quality. Null and empty texts get the same score."""
        if not self.classes:
            return F.lit(self.prior)
        return make_text_udf(partial(_predict_probabilities, *self.classes), "double")(
            F.make_valid_utf8("text")
        )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``STATISTICS`` per text, stabilizing variance with log for sizes and arcsine-sqrt for ratios."""
    words = TokenizedTexts.of(texts)
    char_counts = words.characters()
    lengths = sum(char_counts.values())
    letters = char_counts["capital"] + char_counts["small"]
    n_words = words.counts() + _PLAIN_WORDS
    n_characters = words.total(lengths) + 5 * _PLAIN_WORDS
    repeats_previous = np.diff(words.owners() << 32 | words.codes, prepend=-1) == 0
    ratios = [
        *(
            words.total(char_counts[char_class]) / n_characters
            for char_class in char_counts
            if char_class != "small"
        ),
        np.minimum(pc.count_substring(texts, "\n").to_numpy() / n_words, 1),
        words.total(letters > 5) / (words.total(letters > 0) + _PLAIN_WORDS),
        words.total(letters == 0) / n_words,
        row_sums(repeats_previous, words.bounds) / n_words,
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_characters / n_words), *np.arcsin(np.sqrt(ratios))]
    )


def _predict_probabilities(
    junk: _Gaussian, good: _Gaussian, texts: pa.Array
) -> pa.Array:
    features = text_statistics(texts)
    return pa.array(
        np.exp(
            -np.logaddexp(0, junk.log_density(features) - good.log_density(features))
        )
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) per label, giving the count, the sums and the cross products."""
    size = len(STATISTICS) + 1
    features_udf = make_text_udf(
        lambda texts: matrix_to_list_array(text_statistics(texts)), "array<double>"
    )
    features = examples.select(
        "label", F.array_prepend(features_udf("text"), 1.0).alias("point")
    )
    # Spark filters out empty arrays before an inner explode, which would need a second Python worker in every task.
    grouped = features.select(
        "*", F.posexplode_outer("point").alias("row", "value")
    ).groupBy("label", "row")
    moments = np.zeros((2, size, size))
    for label, row, *sums in grouped.agg(
        *(F.sum(F.col("value") * F.col("point")[i]) for i in range(size))
    ).collect():
        moments[label, row] = sums
    return moments


def _covariance(moments: np.ndarray) -> np.ndarray:
    means = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
