"""Impute fares for the dates on which a run has none.

Each estimate is the series' price level multiplied by its route's weekday factor. The level
captures how expensive the route was at the time of the run. The factor is learned across all runs,
because a single short series has too little data. Both are robust to outliers such as mistake fares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import date_spine
from fareloom.operators.grouping import join_group_aggregates
from fareloom.operators.legs import filter_priced_legs
from fareloom.schemas import ROUTE_KEY, SEARCH_KEY

FARE_SERIES_KEY = ("run_id", "direction", "destination")

# Clip log residuals to this magnitude to limit one fare's influence on a weekday factor.
_MAX_PULL = 0.5
# Shrink each factor towards 1 with a prior equivalent to this many average days.
_PRIOR_DAYS = 1.0


def get_daily_min_fares(legs: DataFrame) -> DataFrame:
    """Return the lowest positive ``fare`` for each search."""
    searches = filter_priced_legs(legs).groupBy(*SEARCH_KEY)
    return searches.agg(F.min("price").alias("fare"), F.min("origin").alias("origin"))


def estimate_missing_fares(fares: DataFrame, is_holdout: Column) -> DataFrame:
    """Estimate the fare for every missing date between a series' first and last fare.

    Fares matching ``is_holdout`` are treated as missing and returned as ``actual_fare``, alongside
    ``estimated_fare`` and ``baseline_fare`` (the series mean).
    """
    route_weekday_key = [*ROUTE_KEY, "weekday"]
    weekday = F.weekday("flight_date")
    known_fares = fares.where(~is_holdout).withColumns(
        {"level": F.log("fare"), "weekday": weekday}
    )
    # A series has one row per day, so its date range bounds this window and the median below.
    residual = F.col("level") - F.avg("level").over(
        Window.partitionBy(*FARE_SERIES_KEY)
    )
    weekday_factors = (
        known_fares.withColumn(
            "pull", F.greatest(F.lit(-_MAX_PULL), F.least(residual, F.lit(_MAX_PULL)))
        )
        .groupBy(*route_weekday_key)
        .agg((F.sum("pull") / (F.count("*") + _PRIOR_DAYS)).alias("factor"))
    )
    series_levels = (
        join_group_aggregates(known_fares, weekday_factors, route_weekday_key)
        .groupBy(*FARE_SERIES_KEY)
        .agg(
            F.min("origin").alias("origin"),
            F.median(F.col("level") - F.col("factor")).alias("level"),
            F.avg("fare").alias("baseline_fare"),
        )
    )
    date_ranges = fares.groupBy(*FARE_SERIES_KEY).agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )
    missing_dates = (
        series_levels.join(date_ranges, list(FARE_SERIES_KEY))
        .withColumn(
            "flight_date",
            F.explode(date_spine(F.col("first_date"), F.col("last_date"))),
        )
        .join(
            fares.select(*SEARCH_KEY, "fare", is_holdout.alias("hidden")),
            list(SEARCH_KEY),
            "left",
        )
        .where(F.coalesce("hidden", F.lit(True)))
        .withColumn("weekday", weekday)
    )
    return join_group_aggregates(
        missing_dates, weekday_factors, route_weekday_key, "left"
    ).select(
        *SEARCH_KEY,
        F.col("fare").alias("actual_fare"),
        F.exp(F.col("level") + F.coalesce("factor", F.lit(0.0))).alias(
            "estimated_fare"
        ),
        "baseline_fare",
    )


def evaluate_estimate_mae(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the estimates and of the baseline on the holdout fares."""
    return estimates.agg(
        F.count("actual_fare").alias("test_count"),
        F.avg(F.abs(F.col("estimated_fare") - F.col("actual_fare"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("baseline_fare") - F.col("actual_fare"))).alias(
            "baseline_error"
        ),
    )
