"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfinger.llm.documents import labelled_texts, unique_column_name
from wharfinger.llm.scratch import materialize_lookup_table, stored, working_tables
from wharfinger.llm.toxicity_features import (
    Lexicon,
    distinct_terms,
    extract_text_features,
)
from wharfinger.llm.words import matrix_to_list_array, make_text_udf

_NUM_FOLDS = 5
_EXAMPLES_PER_TASK = 10_000

# Thresholds for adding a term to the lexicon: its document frequency in toxic texts (the minimum is
# raised for large samples), and the ratio of its frequency in toxic texts to that in non-toxic texts.
_MIN_DOC_FREQUENCY = 3
_MIN_LIFT = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and calibrated trees. If the training data lacks a class, all texts score ``prior``."""

    lexicon: Lexicon
    trees: PipelineModel | None
    prior: float

    @classmethod
    @working_tables()
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        max_terms: int = 20_000,
        n_trees: int = 20,
        depth: int = 3,
    ) -> ToxicityModel:
        """Train on up to ``max_examples`` ids, sampled by hash, that are labelled 0 or 1 in ``labels`` (doc_id, toxic).

        The lexicon gains up to ``max_terms`` words and stems associated with the toxic examples, in any
        language. Each example's features use an out-of-fold lexicon, so label leakage does not make the
        trees over-rely on it. One fold is held out for calibration. Null and conflicting labels are
        ignored, and near-duplicates share a fold and a total weight of one in the term counts.
        """
        texts = labelled_texts(documents, labels, "toxic", max_examples).distinct()
        examples = _assign_folds(texts)
        class_counts = np.zeros((_NUM_FOLDS, 2), np.int64)
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        prior = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
        if not class_counts.sum(axis=0).all():
            return cls(Lexicon([], []), None, prior)

        *fold_lexicons, lexicon = _learn_lexicons(examples, class_counts, max_terms)
        features_udf = make_text_udf(
            partial(_out_of_fold_features, fold_lexicons), "array<double>"
        )
        featurized = examples.select(
            "fold", "label", features_udf("text", "fold").alias("features")
        )
        repartitioned = featurized.repartition(
            int(class_counts.sum() // _EXAMPLES_PER_TASK + 1)
        )
        dataset = stored(repartitioned.sortWithinPartitions("features")).withColumn(
            "features", array_to_vector("features")
        )

        # If either split would be missing a class, use all examples for both training and calibration.
        can_hold_out = class_counts[0].all() and class_counts[1:].sum(axis=0).all()
        train, calibration = (
            (dataset.filter("fold > 0"), dataset.filter("fold = 0"))
            if can_hold_out
            else (dataset, dataset)
        )
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            maxBins=64,
            minInstancesPerNode=10,
            seed=0,
        )
        gbt_model = gbt.fit(train)
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return cls(
            lexicon,
            PipelineModel([gbt_model, isotonic.fit(gbt_model.transform(calibration))]),
            prior,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text as a whole is toxic. Null and empty texts score the same."""
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.prior))
        lexicon = self.lexicon
        features_udf = make_text_udf(
            lambda texts: matrix_to_list_array(extract_text_features(texts, lexicon)),
            "array<double>",
        )
        features_col, prob_col = (
            unique_column_name(documents, name) for name in ("features", "probability")
        )
        gbt_model, isotonic = (stage.copy() for stage in self.trees.stages)
        gbt_model.setFeaturesCol(features_col).setProbabilityCol(
            prob_col
        ).setRawPredictionCol("").setPredictionCol("")
        dataset = documents.drop("score").withColumn(
            features_col, array_to_vector(features_udf(F.make_valid_utf8("text")))
        )
        return (
            isotonic.setFeaturesCol(prob_col)
            .transform(gbt_model.transform(dataset))
            .drop(features_col, prob_col)
        )


def _assign_folds(texts: DataFrame) -> DataFrame:
    """Add a ``fold`` and a ``vote`` weight based on a word-trigram MinHash, which near-duplicates almost always share.

    Without this grouping, every rare word in a heavily duplicated toxic text would look toxic in all folds.
    """
    trigrams = F.regexp_extract_all("text", F.lit(r"(?<!\S)(?=(\S++\s++\S++\s++\S++))"))
    min_hash = F.array_min(F.transform(trigrams, lambda trigram: F.xxhash64(trigram)))
    keyed = stored(texts.withColumn("kin", F.coalesce(min_hash, F.xxhash64("text"))))
    weights = keyed.groupBy("kin", "label").agg(
        (1 / F.count("*")).cast("decimal(7,6)").alias("vote")
    )
    return keyed.join(materialize_lookup_table(weights), ["kin", "label"]).withColumn(
        "fold", F.pmod("kin", F.lit(_NUM_FOLDS))
    )


def _learn_lexicons(
    examples: DataFrame, class_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by the lexicon learned from all folds."""
    terms_udf = make_text_udf(distinct_terms, "array<string>")
    terms = examples.select(
        "fold", "label", "vote", F.explode_outer(terms_udf("text")).alias("term")
    )
    weight_sums = [
        F.expr(f"sum(if(fold = {n} AND label = {label}, vote, 0.0))")
        for n, label in np.ndindex(class_counts.shape)
    ]
    doc_frequencies = F.array(weight_sums).cast("array<double>").alias("texts")
    term_counts = (
        terms.filter("length(term) BETWEEN 2 AND 40")
        .groupBy("term")
        .agg(doc_frequencies)
    )

    selection_flags = []
    for held_out in range(_NUM_FOLDS + 1):
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out]
        clean_freq, toxic_freq = (
            sum(F.col("texts")[2 * fold + label] for fold in folds) for label in (0, 1)
        )
        n_clean, n_toxic = class_counts[folds].sum(axis=0).tolist()
        min_freq = max(_MIN_DOC_FREQUENCY, n_toxic**0.5 / 4)
        selection_flags.append(
            (toxic_freq >= min_freq)
            & (toxic_freq * n_clean >= _MIN_LIFT * (clean_freq + 1) * n_toxic)
        )
    candidates = term_counts.select(
        "term", F.array(selection_flags).alias("typical"), toxic_freq.alias("toxic")
    )
    ranked = candidates.filter(F.array_contains("typical", True)).orderBy(
        F.desc("toxic"), "term"
    )
    top_terms = ranked.limit(max_terms).collect()
    return [
        Lexicon.of([row.term for row in top_terms if row.typical[held_out]])
        for held_out in range(_NUM_FOLDS + 1)
    ]


def _out_of_fold_features(
    lexicons: list[Lexicon], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    fold_rows = [
        np.flatnonzero(folds.to_numpy() == fold) for fold in range(len(lexicons))
    ]
    features = np.concatenate(
        [
            extract_text_features(texts.take(rows), lexicon)
            for rows, lexicon in zip(fold_rows, lexicons)
        ]
    )
    return matrix_to_list_array(features[np.argsort(np.concatenate(fold_rows))])
