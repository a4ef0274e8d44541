"""Shortest-path searches over the graph of observed one-way fares, using iterative joins.

Both algorithms are exact and have no limit on the number of tickets. The legs are read once and
reduced to the lowest fare per connection; all later steps use only that graph. Costs are summed
as decimals, and a lowest total that overflows 64 bits is returned as null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fareloom.operators.legs import filter_valid_directions, filter_priced_legs
from fareloom.operators.planning import with_airports
from fareloom.schemas import DATE, INT, LONG, STRING, build_schema
from fareloom.session import checkpoint, create_empty_df, materialize_to_parquet
from fareloom.settings import DEFAULTS, Settings

CONNECTION_KEY = ("from_airport", "to_airport")

_COST_TYPE = DecimalType(38, 0)
_ITINERARY_SCHEMA = build_schema(
    home=STRING, airport=STRING, arrive_date=DATE, cost=_COST_TYPE
)
# Cost is price * multiplier + leg count. The range of dates keeps the count below the multiplier.
_PRICE_MULTIPLIER = 10**7


def get_lowest_fares(legs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the lowest ``price`` per directed airport pair and any ``extra_keys``."""
    flights = with_airports(filter_valid_directions(filter_priced_legs(legs)))
    return flights.groupBy(*CONNECTION_KEY, *extra_keys).agg(
        F.min("price").alias("price")
    )


def find_cheapest_connections(legs: DataFrame) -> DataFrame:
    """Find the cheapest path between every pair of connected airports, ignoring dates.

    Runs Bellman-Ford from all airports at once. Iteration ``n`` extends only the best paths with
    ``n`` tickets, and a longer path must be strictly cheaper to replace a shorter one.
    """
    airports_differ = F.col("from_airport") != F.col("to_airport")
    fares = materialize_to_parquet(get_lowest_fares(legs).where(airports_differ))
    onward_fares = fares.withColumnRenamed("from_airport", "via")
    total_price = F.col("price").cast(_COST_TYPE).alias("total_price")
    best_paths = fares.select(
        *CONNECTION_KEY, total_price, F.lit(1).alias("ticket_count")
    )
    for path_length in count(1):
        frontier = best_paths.where(F.col("ticket_count") == path_length)
        if frontier.isEmpty():
            break
        extended_paths = (
            frontier.withColumnRenamed("to_airport", "via")
            .join(onward_fares, "via")
            .where(airports_differ)
            .select(
                *CONNECTION_KEY,
                (F.col("total_price") + F.col("price")).alias("extended_price"),
            )
        )
        current_price = F.min("total_price")
        lowest_price = F.least(current_price, F.min("extended_price"))
        ticket_count = F.when(
            lowest_price == current_price, F.min("ticket_count")
        ).otherwise(path_length + 1)
        best_paths = checkpoint(
            best_paths.unionByName(extended_paths, allowMissingColumns=True)
            .groupBy(*CONNECTION_KEY)
            .agg(lowest_price.alias("total_price"), ticket_count.alias("ticket_count"))
        )
    direct_fares = fares.withColumnRenamed("price", "direct_price")
    return _cast_total_to_long(best_paths).join(
        direct_fares, list(CONNECTION_KEY), "left"
    )


def _cast_total_to_long(paths: DataFrame) -> DataFrame:
    return paths.withColumn("total_price", F.col("total_price").try_cast(LONG))


def _extend_itineraries(
    flights: DataFrame, itineraries: DataFrame, stay_lengths: Sequence[int]
) -> DataFrame:
    """Return the cheapest itineraries where ``flights`` start a trip or extend ``itineraries``."""
    first_legs = flights.where("from_home").select(
        *CONNECTION_KEY, "flight_date", "leg_cost"
    )
    connections = flights.withColumn(
        "stay", F.explode(F.lit(list(stay_lengths)))
    ).withColumns(
        {
            "airport": F.col("from_airport"),
            "arrive_date": F.date_sub("flight_date", "stay"),
        }
    )
    extended = itineraries.join(connections, ["airport", "arrive_date"]).select(
        "home", "to_airport", "flight_date", F.col("cost") + F.col("leg_cost")
    )
    candidates = extended.union(first_legs).toDF(*_ITINERARY_SCHEMA.names)
    return candidates.groupBy("home", "airport", "arrive_date").agg(
        F.min("cost").alias("cost")
    )


def _leg_cost() -> Column:
    return F.col("price").cast(_COST_TYPE) * _PRICE_MULTIPLIER + 1


def _date_bucket(day: Column, stay_lengths: Sequence[int]) -> Column:
    return F.floor(F.unix_date(day) / stay_lengths[0])


def find_multi_stop_itineraries(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the cheapest itinerary from each home airport to each airport and arrival date.

    Every stop includes a stay of one of the trip lengths. Flights closer together than the shortest
    stay cannot connect, so dates are bucketed into periods of that length and processed in order.
    A period is final once computed: each flight is evaluated in one iteration only, and an
    iteration reads only the preceding periods within the longest stay.
    """
    stay_lengths = settings.trip_lengths
    home_airports = legs.select(
        F.col("origin").alias("from_airport"), F.lit(True).alias("from_home")
    )
    flights = materialize_to_parquet(
        get_lowest_fares(legs, "flight_date")
        .join(home_airports.distinct(), "from_airport", "left")
        .withColumns(
            {
                "leg_cost": _leg_cost(),
                "period": _date_bucket(F.col("flight_date"), stay_lengths),
            }
        )
        .hint("rebalance", "period"),
        "period",
    )
    # Safe to collect: one entry per period with flights, so the date range bounds its size.
    periods = flights.agg(F.sort_array(F.collect_set("period"))).first()[0]
    empty_df = create_empty_df(legs.sparkSession, _ITINERARY_SCHEMA)
    lookback = math.ceil(stay_lengths[-1] / stay_lengths[0])
    by_period: dict[int, DataFrame] = {}
    for period in periods:
        lookback_dfs = [
            by_period[prior]
            for prior in range(period - lookback, period)
            if prior in by_period
        ]
        departures = flights.where(F.col("period") == period)
        prior_itineraries = reduce(DataFrame.union, lookback_dfs, empty_df)
        by_period[period] = checkpoint(
            _extend_itineraries(departures, prior_itineraries, stay_lengths)
        )
    itineraries = reduce(DataFrame.union, by_period.values(), empty_df)
    leg_count = F.col("cost") % _PRICE_MULTIPLIER
    decoded_columns = {
        "total_price": (F.col("cost") - leg_count) / _PRICE_MULTIPLIER,
        "leg_count": leg_count.cast(INT),
    }
    return _cast_total_to_long(itineraries.withColumns(decoded_columns)).drop("cost")
