"""Jobs that pair stored legs into trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators import (
    ledger,
    legs,
    network,
    offers,
    responses,
    trip_options,
    trips,
)
from fareloom.operators.trips import UNCHANGED
from fareloom.schemas import (
    LEG_EXPORT_SCHEMA,
    SEARCH_KEY,
    STRING,
    TRIP_KEY,
    TRIPS_SCHEMA,
    build_schema,
)
from fareloom.session import scratch_scope, materialize_to_parquet
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs, Versions


def cheapest_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest leg per search. ``own_airline`` is ``airline`` before null filling."""
    stored_legs = Inputs(spark, data_dir).legs.withColumn(
        "own_airline", F.col("airline")
    )
    columns = [*LEG_EXPORT_SCHEMA.names, "leg_id", "own_airline"]
    return legs.get_cheapest_legs(stored_legs.select(*columns)).select(*columns)


def round_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the cheapest round trip per run, destination, departure date and trip length."""
    cheapest_trips = trips.build_round_trips(Inputs(spark, data_dir).legs, settings)
    return Outputs(spark, output_dir).publish("trips", cheapest_trips).read()


def round_trips_excluding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cheapest round trips, excluding legs that involve a budget carrier."""
    return trips.build_round_trips(
        exclude_carriers(spark, data_dir, settings), settings
    )


def custom_length_trips(
    spark: SparkSession, data_dir: str, trip_lengths: Sequence[int] = (2, 7, 14)
) -> DataFrame:
    """Return round trips of the given lengths, without filling null airlines from other legs."""
    settings = Settings(trip_lengths=tuple(trip_lengths))
    return trips.build_round_trips(Inputs(spark, data_dir).legs, settings, borrow=False)


def top_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's cheapest round trips, ranked by price."""
    return trips.top_trips(project_trips(spark, data_dir, settings), settings)


def merged_trips(outputs: Outputs) -> Versions:
    """Return the versioned table of :func:`merge_new_trips`, with each trip's last change type."""
    return outputs.versions(
        "merged_trips", build_schema(TRIPS_SCHEMA, change_kind=STRING)
    )


@scratch_scope()
def merge_new_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge legs from pending searches into the trips table, recomputing only affected routes.

    Rerunning with the same output directory also picks up legs added or deleted since the last
    merge, and changes to the configured trip lengths.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    selected_responses = responses.select_first_successful_responses(
        inputs.responses, settings
    )
    landed_legs = offers.build_legs(selected_responses, inputs.destinations, settings)
    new_legs = materialize_to_parquet(
        ledger.filter_pending_searches(landed_legs, inputs.ledger)
    )
    all_legs = legs.union_stored_and_new(inputs.legs, new_legs, "response_id")
    fingerprints = materialize_to_parquet(
        trips.compute_series_fingerprints(all_legs, settings)
    )
    trips_table = merged_trips(outputs)
    fingerprints_table = outputs.versions("paired_series", fingerprints.schema)

    def write_version(trip_rows: DataFrame, series_fingerprints: DataFrame) -> None:
        # Fingerprints are read by trips table version, so they only apply once the trips commit.
        fingerprints_table.write(series_fingerprints, trips_table.last() + 1)
        trips_table.write(trip_rows)

    if not trips_table.exists():
        existing_legs = all_legs.where("NOT leg_id.is_new")
        initial_trips = trips.build_round_trips(existing_legs, settings).withColumn(
            "change_kind", F.lit(UNCHANGED)
        )
        write_version(
            initial_trips, trips.compute_series_fingerprints(existing_legs, settings)
        )
    stored_trips = trips_table.read()
    stored_fingerprints = fingerprints_table.at(trips_table.last()).read()
    changed_series = materialize_to_parquet(
        fingerprints.subtract(stored_fingerprints)
        .union(stored_fingerprints.subtract(fingerprints))
        .drop("basis")
    )
    if not (
        changed_series.isEmpty()
        and stored_trips.where(F.col("change_kind") != UNCHANGED).isEmpty()
    ):
        write_version(
            trips.recompute_series_trips(
                stored_trips, all_legs, changed_series, settings
            ),
            fingerprints,
        )
    return trips_table.read()


def fare_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each run's trip prices by departure date and length, null where no trip exists."""
    return trip_options.build_fare_calendar(Inputs(spark, data_dir).legs, settings)


def unpaired_departures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find departures with no matching return leg, along with the reason it is missing."""
    inputs = Inputs(spark, data_dir)
    return trip_options.find_unpaired_departures(inputs.legs, inputs.ledger, settings)


def flexible_date_savings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each trip's savings from departing up to three days earlier or later."""
    return trip_options.compute_flexible_date_savings(
        match_returns(spark, data_dir, settings)
    )


def budget_carrier_premium(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the extra cost of excluding budget carriers, per run and destination."""
    return trip_options.compute_budget_carrier_premium(
        Inputs(spark, data_dir).legs, settings
    )


def nonstop_daytime_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find trips that use only nonstop daytime flights, along with their extra cost."""
    return trip_options.find_nonstop_daytime_trips(
        Inputs(spark, data_dir).legs, settings
    )


def open_jaw_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the cheapest trips that arrive at and return from different airports in one city."""
    return trip_options.find_open_jaw_trips(Inputs(spark, data_dir).legs, settings)


def same_carrier_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each carrier's cheapest round trip in which it operates both legs."""
    return trip_options.find_same_carrier_trips(Inputs(spark, data_dir).legs, settings)


def alternative_leg_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the five cheapest leg pairs per departure date, in case the cheapest sells out."""
    return trip_options.find_alternative_leg_pairs(
        Inputs(spark, data_dir).legs, settings
    )


def price_duration_frontier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trips on the Pareto frontier of price and travel time."""
    return trip_options.compute_price_duration_frontier(
        Inputs(spark, data_dir).legs, settings
    )


def cheapest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest historical fare for each airport pair, allowing multi-ticket connections."""
    return network.find_cheapest_connections(Inputs(spark, data_dir).legs)


def multi_stop_itineraries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the cheapest itinerary per origin, airport and arrival date, staying at each stop."""
    return network.find_multi_stop_itineraries(Inputs(spark, data_dir).legs, settings)


def split_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs eligible for pairing: those with an outbound or return direction."""
    return legs.filter_valid_directions(Inputs(spark, data_dir).legs).select(
        "leg_id", *SEARCH_KEY, "price"
    )


def exclude_carriers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored legs that do not involve a budget carrier."""
    return legs.exclude_carriers(Inputs(spark, data_dir).legs, settings.budget_carriers)


def expand_trip_lengths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each candidate departure and trip length, flagging whether a return leg matches."""
    lowest_prices = legs.get_lowest_prices(Inputs(spark, data_dir).legs)
    return trips.expand_trip_lengths(lowest_prices, settings.trip_lengths).select(
        *TRIP_KEY,
        "return_date",
        "outbound_price",
        (F.size("returns") > 0).alias("has_return"),
    )


def match_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates and prices of departures with a matching return leg."""
    return trips.compute_trip_prices(Inputs(spark, data_dir).legs, settings).select(
        *TRIP_KEY, "return_date", "outbound_price", "return_price", "total_price"
    )


def project_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the round trips with the full trips schema, without writing output."""
    return trips.build_round_trips(Inputs(spark, data_dir).legs, settings)


def sort_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all round trips sorted by run, then by ascending price."""
    return trips.sort_trips(project_trips(spark, data_dir, settings))
