"""Forecast each campaign's daily cost.

A forecast is the campaign's level times a weekday seasonality factor shared by all campaigns. Spend
jumps when a campaign is paused or resumed, so the level is an exponentially weighted mean that heavily
downweights days whose status differs from the latest. All windows are partitioned by campaign.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharfinger.functions.times import explode_date_range
from wharfinger.plans.ad_reports import CAMPAIGN_KEY

_HALF_LIFE_DAYS = 3.0
_OTHER_STATUS_WEIGHT = 0.01


def compute_weekday_factors(training: DataFrame) -> list[float]:
    """Return the smoothed ratio of daily cost to campaign mean for Monday to Sunday, or 1 where there is no data."""
    cost = F.greatest(F.col("cost").cast("double"), F.lit(0))
    factors = dict(
        training.withColumn(
            "ratio",
            F.try_divide(cost, F.avg(cost).over(Window.partitionBy(CAMPAIGN_KEY))),
        )
        .groupBy(F.weekday("snapshot_date"))
        .agg((F.zeroifnull(F.sum("ratio")) + 1) / (F.count("ratio") + 1))
        .collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]


def forecast_costs(
    daily_costs: DataFrame, as_of_date: date, horizon_days: int = 7
) -> DataFrame:
    """Compute each campaign's daily ``forecast_cost`` for the ``horizon_days`` after ``as_of_date``.

    The result also includes ``actual_cost``, where available, and the campaign's unweighted ``mean_cost`` as a baseline.
    """
    training = daily_costs.filter(F.col("snapshot_date") <= as_of_date)
    factors = F.lit(compute_weekday_factors(training))

    def get_weekday_factor(date_col: str) -> Column:
        return factors[F.weekday(date_col)]

    latest = F.max(F.struct("snapshot_date", "status")).over(
        Window.partitionBy(CAMPAIGN_KEY)
    )
    decay = F.pow(
        0.5, F.datediff("latest.snapshot_date", "snapshot_date") / _HALF_LIFE_DAYS
    )
    weight = decay * F.when(F.expr("status <=> latest.status"), 1.0).otherwise(
        _OTHER_STATUS_WEIGHT
    )
    level = F.sum(weight * F.col("cost")) / F.sum(
        weight * get_weekday_factor("snapshot_date")
    )
    forecast_dates = explode_date_range(
        F.lit(as_of_date + timedelta(days=1)),
        F.lit(as_of_date + timedelta(days=horizon_days)),
    )
    actuals = daily_costs.selectExpr(
        *CAMPAIGN_KEY, "snapshot_date AS forecast_day", "cost AS actual_cost"
    )
    return (
        training.withColumn("latest", latest)
        .groupBy(CAMPAIGN_KEY)
        .agg(
            F.greatest(level, F.lit(0)).alias("level"),
            F.avg("cost").cast("double").alias("mean_cost"),
        )
        .withColumn("forecast_day", forecast_dates)
        .withColumn(
            "forecast_cost", F.col("level") * get_weekday_factor("forecast_day")
        )
        .join(actuals, [*CAMPAIGN_KEY, "forecast_day"], "left")
        .drop("level")
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the total absolute error of the forecast and of the mean baseline, over days with actuals."""
    return forecasts.selectExpr(
        "count(actual_cost) AS known_days",
        "sum(abs(actual_cost - forecast_cost)) AS absolute_error",
        "sum(abs(actual_cost - mean_cost)) AS plain_mean_absolute_error",
    )
