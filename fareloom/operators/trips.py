"""Pair one-way legs into round trips.

The cheapest pair consists of the cheapest legs, so legs are first reduced to one per search. This
leaves at most two rows per series and calendar day, regardless of the number of legs. Each
departure then looks up its returns with a date-range window over the series, which needs one scan
and one additional shuffle, whereas a self-join would need two of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.operators.grouping import top_n
from fareloom.operators.legs import get_cheapest_legs, legs_checksum, get_lowest_prices
from fareloom.operators.sequences import sort_within_groups
from fareloom.schemas import (
    OUTBOUND,
    RETURN,
    SEARCH_KEY,
    SERIES_KEY,
    TRIP_KEY,
    TRIPS_SCHEMA,
)
from fareloom.settings import DEFAULTS, Settings

# Leg columns required to build a trip. ``leg_id`` may be of any orderable type.
PAIRING_COLUMNS = (
    *SEARCH_KEY,
    "price",
    "leg_id",
    "city_name",
    "airline",
    "duration_hrs",
    "stops",
)

UNCHANGED = "unchanged"

TOP_TRIP_COLUMNS = (
    "run_id",
    "rank",
    "destination",
    "city_name",
    "depart_date",
    "return_date",
    "trip_days",
    "total_price",
    "outbound_airline",
    "return_airline",
)


def trip_order() -> list[Column | str]:
    """Return the trip sort order: cheapest first, with overflowed (null) totals last."""
    return [F.asc_nulls_last("total_price"), "destination", "depart_date", "trip_days"]


def total_price_sort_key(*tiebreakers: str) -> Column:
    """Build a struct of ``total_price`` and ``tiebreakers`` whose minimum is the cheapest trip."""
    return F.struct(
        F.isnull("total_price").alias("too_large"), "total_price", *tiebreakers
    )


def expand_trip_lengths(
    legs: DataFrame, trip_lengths: Sequence[int], series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per outbound leg and trip length, with an array of matching ``returns``.

    ``legs`` must already be reduced to a bounded number per series, direction and day. Non-key
    columns are prefixed with ``outbound_``, or ``return_`` inside the array, which may be empty.
    """
    value_cols = [
        name
        for name in legs.columns
        if name not in (*series_key, "direction", "flight_date")
    ]
    return_leg = F.struct(*[F.col(name).alias(f"return_{name}") for name in value_cols])
    date_window = Window.partitionBy(*series_key).orderBy("day")
    candidates = [
        F.struct(
            F.date_add("flight_date", days).alias("return_date"),
            F.lit(days).alias("trip_days"),
            F.collect_list("way_home")
            .over(date_window.rangeBetween(days, days))
            .alias("returns"),
        )
        for days in sorted(set(trip_lengths))
    ]
    return (
        legs.withColumn("day", F.unix_date("flight_date"))
        .withColumn("way_home", F.when(F.col("direction") == RETURN, return_leg))
        .withColumn("tries", F.array(*candidates))
        .where(F.col("direction") == OUTBOUND)
        .select(
            *series_key,
            F.col("flight_date").alias("depart_date"),
            *[F.col(name).alias(f"outbound_{name}") for name in value_cols],
            F.inline_outer("tries"),
        )
    )


def match_returns(candidates: DataFrame) -> DataFrame:
    """Explode ``returns`` and add ``total_price``, dropping candidates with no return leg.

    If misparsed prices overflow a 64-bit sum, the trip is kept with a null total.
    """
    pairs = candidates.select("*", F.inline("returns")).drop("returns")
    return pairs.withColumn("total_price", F.try_add("outbound_price", "return_price"))


def pair_legs(
    legs: DataFrame, trip_lengths: Sequence[int], series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Pair pre-reduced outbound and return legs within each series, for each trip length."""
    return match_returns(expand_trip_lengths(legs, trip_lengths, series_key))


def project_trips(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``TRIPS_SCHEMA`` columns, followed by ``extra_cols``."""
    return pairs.withColumnRenamed("outbound_city_name", "city_name").select(
        *TRIPS_SCHEMA.names, *extra_cols
    )


def build_round_trips(
    legs: DataFrame, settings: Settings = DEFAULTS, borrow: bool = True
) -> DataFrame:
    """Build the cheapest round trip per run, destination, departure date and trip length."""
    cheapest_legs = get_cheapest_legs(legs.select(*PAIRING_COLUMNS), borrow).drop(
        "leg_id"
    )
    return project_trips(pair_legs(cheapest_legs, settings.trip_lengths))


def compute_trip_prices(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute only the keys and prices of :func:`build_round_trips`, at a much lower cost."""
    return pair_legs(get_lowest_prices(legs), settings.trip_lengths)


def sort_trips(trips: DataFrame) -> DataFrame:
    """Sort trips by run, then by ascending price. A large run spans several partitions."""
    return trips.orderBy("run_id", *trip_order())


def assign_trip_positions(trips: DataFrame) -> DataFrame:
    """Sort trips by price across all runs and add a global row number, ``position``."""
    numbered = sort_within_groups(trips, [], [*trip_order(), "run_id"]).numbered(
        "position"
    )
    return numbered.select("position", *trips.columns)


def top_trips(trips: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cheapest trips of each run with their rank."""
    return top_n(trips, ["run_id"], trip_order(), settings.trips_per_run).select(
        *TOP_TRIP_COLUMNS
    )


def compute_series_fingerprints(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each series' ``basis``, a hash of all the inputs its trips depend on."""
    checksum = legs_checksum(legs, settings.notice_edited_legs)
    fingerprint = F.xxhash64(F.lit(list(settings.trip_lengths)), checksum)
    return legs.groupBy(*SERIES_KEY).agg(fingerprint.alias("basis"))


def recompute_series_trips(
    trips: DataFrame, legs: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``trips`` with the given ``series`` rebuilt from ``legs``, adding ``change_kind``."""
    cheapest_legs = get_cheapest_legs(legs.select(*PAIRING_COLUMNS)).join(
        series, list(SERIES_KEY), "left_semi"
    )
    rebuilt_trips = project_trips(
        pair_legs(cheapest_legs.drop("leg_id"), settings.trip_lengths)
    )
    previous_trips, unaffected_trips = (
        trips.join(series, list(SERIES_KEY), how) for how in ("left_semi", "left_anti")
    )
    trip_struct = F.struct(*TRIPS_SCHEMA.names)
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(trip_struct.eqNullSafe(F.col("before")), UNCHANGED)
        .otherwise("updated")
    )
    return (
        rebuilt_trips.join(
            previous_trips.select(*TRIP_KEY, trip_struct.alias("before")),
            list(TRIP_KEY),
            "left",
        )
        .select(*TRIPS_SCHEMA.names, change_kind.alias("change_kind"))
        .unionByName(unaffected_trips.withColumn("change_kind", F.lit(UNCHANGED)))
    )
