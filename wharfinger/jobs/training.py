"""Jobs that train the models, save them with their predictions, and report evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from wharfinger.learning import forecast, late_payment, recommendations, segments
from wharfinger.plans.ad_reports import daily_costs
from wharfinger.run import new_id
from wharfinger.session import checkpoint, run_concurrently
from wharfinger.sinks.warehouse import Warehouse

logger = logging.getLogger(__name__)

_BUYER_STATS_TABLE = "late_payment_habits"


def train_late_payment(
    warehouse: Warehouse, items: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on the items cleared before ``cutoff_date``, save the model, and score all other items.

    Writes ``late_payment_habits``, ``late_payment_scores`` and ``late_payment_quality``.
    """
    training, holdout = late_payment.split_items(checkpoint(items), cutoff_date)
    buyer_stats = checkpoint(late_payment.compute_buyer_stats(training))
    model_id = new_id()
    model = late_payment.fit(training, buyer_stats)
    model.save(_regression_path(warehouse, model_id))
    # Write the buyer stats last, tagged with the model ID, so readers switch to both artifacts atomically.
    buyer_stats = warehouse.table(_BUYER_STATS_TABLE).replace(buyer_stats, tag=model_id)
    scores = warehouse.table("late_payment_scores").replace(
        late_payment.score(model, buyer_stats, holdout)
    )
    _write_and_log_metrics(
        warehouse, "late_payment_quality", late_payment.quality(scores)
    )
    return scores


def load_late_payment_model(
    warehouse: Warehouse,
) -> tuple[LogisticRegressionModel, DataFrame]:
    """Load the latest model and buyer stats for scoring new items with ``late_payment.score``."""
    stats_write = warehouse.table(_BUYER_STATS_TABLE).latest()
    model = LogisticRegressionModel.load(_regression_path(warehouse, stats_write.tag))
    return model, warehouse.spark.read.parquet(stats_write.path)


def segment_buyers(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Cluster buyers with cleared invoices into four segments, where segment 0 pays most promptly.

    Writes ``buyer_segments``, ``buyer_segment_scaling`` and ``buyer_segment_means``.
    """
    profiles = checkpoint(segments.build_buyer_profiles(items))
    scaling = warehouse.table("buyer_segment_scaling").replace(
        segments.fit_scaling(profiles)
    )
    scaled_profiles = segments.with_scaled_features(profiles, scaling)
    segmented = segments.with_segments(
        scaled_profiles, segments.fit_centroids(scaled_profiles)
    )
    steps = [
        partial(warehouse.table("buyer_segments").replace, segmented.drop("point")),
        partial(
            warehouse.table("buyer_segment_means").replace,
            segments.compute_segment_means(segmented),
        ),
    ]
    return run_concurrently(warehouse.spark, steps)[0]


def forecast_campaigns(
    warehouse: Warehouse, metrics: DataFrame, as_of_date: date
) -> DataFrame:
    """Forecast each campaign's cost for the week after ``as_of_date``.

    Writes ``campaign_forecast`` and ``campaign_forecast_quality``.
    """
    forecasts = forecast.forecast_costs(checkpoint(daily_costs(metrics)), as_of_date)
    forecasts = warehouse.table("campaign_forecast").replace(forecasts)
    _write_and_log_metrics(
        warehouse, "campaign_forecast_quality", forecast.quality(forecasts)
    )
    return forecasts


def recommend_reports(
    warehouse: Warehouse, reads: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on the reads before ``cutoff_date`` and recommend ten unread reports to each reader.

    Writes the model to ``recommendation_shelves`` and ``recommendation_interests``, and the results to
    ``recommendations`` and ``recommendation_quality``.
    """
    reads = checkpoint(reads.select("email", "doc_id", "analyst", "read_at"))
    interactions = checkpoint(recommendations.build_interactions(reads, cutoff_date))
    candidate_groups = warehouse.table("recommendation_shelves").replace(
        recommendations.fit_candidate_groups(interactions)
    )
    interests = warehouse.table("recommendation_interests").replace(
        recommendations.fit_interests(interactions, candidate_groups)
    )
    recommended = warehouse.table("recommendations").replace(
        recommendations.recommend(interactions, candidate_groups, interests)
    )
    baseline = recommendations.recommend_most_read(
        interactions, candidate_groups, interests
    )
    _write_and_log_metrics(
        warehouse,
        "recommendation_quality",
        recommendations.compute_hit_rates(
            reads, cutoff_date, interactions, recommended, baseline
        ),
    )
    return recommended


def _regression_path(warehouse: Warehouse, model_id: str) -> str:
    return warehouse.path(f"models/late_payment/{model_id}")


def _write_and_log_metrics(
    warehouse: Warehouse, table: str, metrics: DataFrame
) -> None:
    logger.info(
        "%s: %s", table, warehouse.table(table).replace(metrics).first().asDict()
    )
