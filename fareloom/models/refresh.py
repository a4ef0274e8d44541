"""Prioritize completed searches for refresh.

A refresh that finds a lower fare reduces the price of every trip that includes the search, so its
expected value is the probability of a lower fare multiplied by the number of those trips. The
probability comes from where the run's fare falls in the market's fare distribution across all runs.
For a search that returned no fare, it is based on the success rate of searches for the same
destination, and the trip count is the number of trips that a fare would make possible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import utc_date
from fareloom.operators.grouping import join_group_aggregates
from fareloom.operators.ledger import flag_failed_searches
from fareloom.operators.legs import (
    filter_valid_directions,
    get_lowest_prices,
    filter_priced_legs,
)
from fareloom.operators.markets import OBSERVATION_KEY, build_observations
from fareloom.operators.planning import CASH, get_accepted_runs
from fareloom.operators.sequences import sort_within_groups
from fareloom.schemas import MARKET, OUTBOUND, RETURN, ROUTE_KEY, SEARCH_KEY, SERIES_KEY
from fareloom.session import checkpoint
from fareloom.settings import DEFAULTS, Settings

# Prior standard deviation of log fares, assumed until a route has repeated observations.
_PRIOR_STDDEV = 0.15
# Scales the logistic function to approximate the standard normal CDF.
_LOGISTIC_SLOPE = 1.702
# A response with no usable flights tends to recur, whereas an error says nothing about availability.
_EMPTY_RESPONSE_DISCOUNT = 0.25


def get_last_active_date(legs: DataFrame, runs: DataFrame) -> dt.date:
    """Return the latest date with at least two saved legs, up to the start of the latest run.

    These conditions guard against a single misdated leg and against future-dated fetches. If no
    date qualifies, return ``date.min``, which precedes every flight.
    """
    latest_start_date = runs.agg(utc_date(F.max("started_at"))).scalar()
    daily_counts = legs.groupBy(utc_date(F.col("saved_at")).alias("day")).count()
    active_days = daily_counts.where(
        (F.col("count") > 1) & (F.col("day") <= latest_start_date)
    )
    return active_days.agg(F.max("day")).first()[0] or dt.date.min


def estimate_fare_distributions(legs: DataFrame) -> DataFrame:
    """Estimate each market's log fare mean (``centre``) and standard deviation (``spread``).

    These describe the fare a new fetch would return. Markets with few observations are shrunk
    towards other dates with the same route and weekday.
    """
    route_weekday_key = [*ROUTE_KEY, "weekday"]
    market_stats = (
        build_observations(legs)
        .groupBy(*MARKET)
        .agg(
            F.count("*").alias("seen"),
            F.avg(F.log("fare")).alias("mean"),
            F.var_pop(F.log("fare")).alias("variance"),
        )
        .withColumn("weekday", F.weekday("flight_date"))
    )
    # Each window partition is bounded to one row per calendar week.
    weekday_window = Window.partitionBy(*route_weekday_key)
    obs_count = F.col("seen")
    sum_of_squares = (
        F.sum(obs_count * F.col("variance")).over(weekday_window) + _PRIOR_STDDEV**2
    )
    return market_stats.select(
        *MARKET,
        (
            (obs_count * F.col("mean") + F.avg("mean").over(weekday_window))
            / (obs_count + 1)
        ).alias("centre"),
        F.sqrt(sum_of_squares / (F.sum(obs_count - 1).over(weekday_window) + 1)).alias(
            "spread"
        ),
    )


def _with_trip_count(searches: DataFrame, settings: Settings) -> DataFrame:
    """Add ``trip_count``, the number of priced opposite-direction searches one trip length away."""
    # Each window partition is bounded to two rows per calendar day.
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day")

    def count_matches(direction: str, sign: int):
        fare = F.when(F.col("direction") == direction, F.col("known_price"))
        offsets = [sign * days for days in settings.trip_lengths]
        return sum(
            F.count(fare).over(day_window.rangeBetween(days, days)) for days in offsets
        )

    trip_count = F.when(
        F.col("direction") == OUTBOUND, count_matches(RETURN, 1)
    ).otherwise(count_matches(OUTBOUND, -1))
    success_rate = F.avg(F.col("known_price").isNotNull().cast("int"))
    return searches.withColumn("day", F.unix_date("flight_date")).withColumns(
        {
            "trip_count": trip_count,
            "success_rate": success_rate.over(Window.partitionBy(*SERIES_KEY)),
        }
    )


def score_refresh_candidates(
    legs: DataFrame,
    ledger: DataFrame,
    runs: DataFrame,
    today: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score completed cash searches for flights after ``today`` by the expected value of a refresh."""
    is_upcoming = F.col("flight_date") > F.lit(today)
    fetches = filter_valid_directions(filter_priced_legs(legs)).groupBy(
        "run_id", *OBSERVATION_KEY
    )
    cheapest_legs = checkpoint(fetches.agg(F.min("price").alias("price")))
    fares = get_lowest_prices(cheapest_legs.where(is_upcoming)).withColumnRenamed(
        "price", "known_price"
    )
    searches = (
        flag_failed_searches(filter_valid_directions(ledger).where(is_upcoming))
        .join(fares, list(SEARCH_KEY), "full")
        .transform(_with_trip_count, settings)
        .where(F.col("failed").isNotNull() & (F.col("trip_count") > 0))
        .join(
            get_accepted_runs(runs, CASH, settings).select("run_id", "origin"), "run_id"
        )
    )
    z_score = (F.log("known_price") - F.col("centre")) / F.col("spread")
    is_unpriced = F.col("known_price").isNull()
    probability = (
        F.when(is_unpriced & F.col("failed"), F.col("success_rate"))
        .when(is_unpriced, F.col("success_rate") * _EMPTY_RESPONSE_DISCOUNT)
        .otherwise(1 / (1 + F.exp(-_LOGISTIC_SLOPE * z_score)))
    )
    reason = (
        F.when(~is_unpriced, "high_fare")
        .when(F.col("failed"), "failed")
        .otherwise("no_flights")
    )
    return join_group_aggregates(
        searches, estimate_fare_distributions(cheapest_legs), MARKET, "left"
    ).select(
        *SEARCH_KEY,
        "origin",
        reason.alias("reason"),
        "known_price",
        F.exp("centre").alias("expected_price"),
        "trip_count",
        probability.alias("chance"),
        (probability * F.col("trip_count")).alias("expected_cheaper_trips"),
    )


def select_top_refreshes(candidates: DataFrame, budget: int) -> DataFrame:
    """Return the top ``budget`` rows of :func:`score_refresh_candidates` with their ``priority``."""
    sort_order = [F.desc(F.round("expected_cheaper_trips", 9)), *SEARCH_KEY]
    ranked = sort_within_groups(checkpoint(candidates), [], sort_order).numbered(
        "priority"
    )
    selected = ranked.where(F.col("priority") <= budget)
    return selected.select(F.col("priority").cast("int"), *candidates.columns)
