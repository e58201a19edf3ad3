"""Predict the probability that an invoice is paid after its due date.

Uses logistic regression on the buyer's past delays, payment method, currency, amount and payment
terms. Buyer cardinality is too high for one-hot encoding, so per-buyer stats are kept in a lookup table.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.receivables import BUYER_KEY_COL, ITEM_KEY_COL
from wharfinger.operators.joins import lookup_join

# Clip delays and terms to these limits so one mistyped date cannot outweigh a buyer's other invoices.
_MAX_DELAY_DAYS = 14
_MAX_TERM_DAYS = 120

# Pseudo-count of on-time payments that smooths a buyer's mean delay, so a single invoice does not determine it.
_PRIOR_ITEMS = 1


def split_items(items: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    """Split items with a due date into those cleared before ``cutoff_date`` and the rest, adding ``delay`` and ``was_late``."""
    delay = F.datediff("cleared_on", "due_on")
    label_cols = {"delay": _clip(delay, _MAX_DELAY_DAYS), "was_late": delay > 0}
    labelled = items.filter("due_on IS NOT NULL").withColumns(label_cols)
    is_training = F.coalesce(F.col("cleared_on") < cutoff_date, F.lit(False))
    return labelled.filter(is_training), labelled.filter(~is_training)


def compute_buyer_stats(training: DataFrame) -> DataFrame:
    """Compute each buyer's item count (``past_items``) and total delay (``past_delay``)."""
    totals = [F.count("*").alias("past_items"), F.sum("delay").alias("past_delay")]
    return training.dropna(subset=[BUYER_KEY_COL]).groupBy(BUYER_KEY_COL).agg(*totals)


def fit(training: DataFrame, buyer_stats: DataFrame) -> LogisticRegressionModel:
    """Fit the model on cleared items, using leave-one-out buyer stats to avoid target leakage."""
    leave_one_out = {
        "past_items": F.col("past_items") - 1,
        "past_delay": F.col("past_delay") - F.col("delay"),
    }
    examples = lookup_join(training, buyer_stats, [BUYER_KEY_COL]).withColumns(
        leave_one_out
    )
    # One synthetic example per class acts as a uniform prior and allows fitting any training set, even an empty one.
    prior = training.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS was_late"
    )
    examples = _with_features(examples.unionByName(prior, allowMissingColumns=True))
    return LogisticRegression(regParam=0.01, tol=1e-5).fit(
        examples.selectExpr("features", "double(was_late) AS label")
    )


def score(
    model: LogisticRegressionModel, buyer_stats: DataFrame, items: DataFrame
) -> DataFrame:
    """Predict each item's late payment probability, ``p_late``."""
    scored = model.transform(
        _with_features(lookup_join(items, buyer_stats, [BUYER_KEY_COL]))
    )
    return scored.select(
        ITEM_KEY_COL,
        "was_late",
        vector_to_array(F.col("probability"))[1].alias("p_late"),
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics for the labelled items. ROC AUC is null unless both classes are present."""
    labelled = scores.filter("was_late IS NOT NULL").withColumn(
        "label", F.col("was_late").cast("double")
    )
    has_both_classes = labelled.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_late").evaluate(labelled)
        if has_both_classes
        else None
    )
    return labelled.agg(
        F.count("*").alias("held_out_items"),
        F.count_if("was_late").alias("late_items"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg(F.pow(F.col("p_late") - F.col("label"), 2)).alias("brier_score"),
    )


def _clip(days: Column, limit: int) -> Column:
    return F.when(days > limit, limit).when(days < -limit, -limit).otherwise(days)


def _with_features(items: DataFrame) -> DataFrame:
    numeric_features = {
        "habit": F.col("past_delay") / (F.col("past_items") + _PRIOR_ITEMS),
        "log_amount": F.log1p(F.abs("initial_amount")),
        "terms": _clip(F.datediff("due_on", "issued_on"), _MAX_TERM_DAYS),
    }
    imputed = items.withColumns(
        {name: F.zeroifnull(value) for name, value in numeric_features.items()}
    )
    hasher = FeatureHasher(
        inputCols=["method_of_payment_code", "item_currency"],
        outputCol="kinds",
        numFeatures=1024,
    )
    return VectorAssembler(
        inputCols=[*numeric_features, "kinds"], outputCol="features"
    ).transform(hasher.transform(imputed))
