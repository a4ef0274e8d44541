"""Fare analytics jobs that span all runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import fare_statistics, markets, trips
from fareloom.operators.grouping import split_by_range
from fareloom.plans.coverage import get_pending_searches
from fareloom.schemas import (
    TIMESTAMP,
    LONG,
    MARKET,
    MARKET_KEY_SCHEMA,
    STRING,
    TRIP_KEY,
    build_schema,
)
from fareloom.session import checkpoint
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs, Versions

CURRENT_FARES_SCHEMA = build_schema(
    MARKET_KEY_SCHEMA,
    saved_at=TIMESTAMP,
    fare=LONG,
    leg_id=LONG,
    run_id=LONG,
    airline=STRING,
    first_seen_at=TIMESTAMP,
)


def current_fares_table(outputs: Outputs) -> Versions:
    """Return the versioned table holding the latest fare per market."""
    return outputs.versions("current_fares", CURRENT_FARES_SCHEMA)


def merge_fares(table: Versions, legs: DataFrame) -> None:
    """Upsert a batch of legs into :func:`current_fares_table`. A replayed batch writes nothing."""
    table.merge(markets.get_current_fares(legs), MARKET, markets.merge_current_fares)


def current_fares_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_order: Sequence[int] = (0, 2, 1, 0),
) -> DataFrame:
    """Upsert legs into the current fares table in batches of consecutive IDs.

    ``batch_order`` sets the merge order. It does not affect the result, even with late or replayed
    batches; the default order includes both.
    """
    table = current_fares_table(Outputs(spark, output_dir))
    batches = split_by_range(
        Inputs(spark, data_dir).legs, "leg_id", len(set(batch_order))
    )
    for batch_index in batch_order:
        merge_fares(table, batches[batch_index])
    return table.read()


def fare_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each market's fare history as validity intervals (SCD Type 2)."""
    history = markets.build_fare_history(
        markets.build_observations(Inputs(spark, data_dir).legs)
    )
    return Outputs(spark, output_dir).publish("fare_history", history).read()


def freshest_round_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build round trips from the latest fares across all runs."""
    return markets.build_latest_round_trips(Inputs(spark, data_dir).legs, settings)


def reusable_fares(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_age_hours: float = 72.0,
) -> DataFrame:
    """Find pending searches that can reuse a recent fare instead of fetching a new one."""
    inputs = Inputs(spark, data_dir)
    return markets.find_reusable_fares(
        get_pending_searches(inputs, settings), inputs.legs, max_age_hours
    )


def deal_ratings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rate each run's cheapest trips against all trips ever found on the same route."""
    inputs = Inputs(spark, data_dir)
    trip_prices = checkpoint(
        trips.compute_trip_prices(inputs.legs, settings).select(
            *TRIP_KEY, "total_price"
        )
    )
    return markets.rate_deals(trip_prices, inputs.runs, settings)


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that were added, removed or repriced since the previous run on each route."""
    return markets.find_run_to_run_changes(Inputs(spark, data_dir).legs)


def booking_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each destination's lowest fares by booking lead time in weeks."""
    return fare_statistics.compute_booking_lead_curve(Inputs(spark, data_dir).legs)


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fares by destination, origin and month, with subtotals and a grand total."""
    return fare_statistics.build_fare_rollup(Inputs(spark, data_dir).legs)


def carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each carrier is offered and has the lowest fare, per destination."""
    return fare_statistics.compute_carrier_share(Inputs(spark, data_dir).legs)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs priced far above or below their route's median fare."""
    return fare_statistics.find_fare_outliers(Inputs(spark, data_dir).legs)


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, typical and high price quantiles for each route."""
    return fare_statistics.approx_fare_quantiles(Inputs(spark, data_dir).legs)


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write flight sketches per destination and month, and estimate distinct counts from them."""
    sketches = fare_statistics.build_flight_sketches(Inputs(spark, data_dir).legs)
    sketch_table = Outputs(spark, output_dir).publish("flight_sketches", sketches)
    return fare_statistics.estimate_distinct_flights(sketch_table.read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent route and airline combinations, with approximate leg counts."""
    return fare_statistics.approx_frequent_routes(Inputs(spark, data_dir).legs)
