"""Alternatives to selecting the cheapest trip on fixed dates.

These operators avoid a cross join of all legs by first pruning each day's legs to the few that can
appear in the result. The docstrings explain why the pruning is lossless.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.carriers import normalize_carrier_name, matches_any_carrier
from fareloom.functions.offer_text import hour_of_day
from fareloom.operators.grouping import repartition_for_explode, top_n
from fareloom.operators.ledger import flag_failed_searches
from fareloom.operators.legs import filter_valid_directions, get_lowest_prices
from fareloom.operators.offers import LEG_DEDUP_KEY, filter_max_duration
from fareloom.operators.trips import (
    total_price_sort_key,
    expand_trip_lengths,
    pair_legs,
)
from fareloom.schemas import RETURN, SEARCH_KEY, SERIES_KEY, TRIP_KEY
from fareloom.settings import DEFAULTS, Settings

DEPARTURE_KEY = (*SERIES_KEY, "depart_date")


def build_fare_calendar(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot to one row per departure date with a nullable ``total_<days>`` per trip length."""
    total_price = F.try_add("outbound_price", F.get("returns", 0)["return_price"])
    candidates = expand_trip_lengths(get_lowest_prices(legs), settings.trip_lengths)
    cheapest = F.min(F.when(F.col("total").isNotNull(), F.struct("total", "trip_days")))
    return (
        candidates.withColumn("total", total_price)
        .groupBy(*DEPARTURE_KEY, "outbound_price")
        .agg(
            *[
                F.min(F.when(F.col("trip_days") == days, F.col("total"))).alias(
                    f"total_{days}"
                )
                for days in settings.trip_lengths
            ],
            cheapest["total"].alias("best_total"),
            cheapest["trip_days"].alias("best_days"),
        )
    )


def find_unpaired_departures(
    legs: DataFrame, ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find departures and trip lengths with no return leg, with a ``reason`` from the ledger."""
    candidates = expand_trip_lengths(get_lowest_prices(legs), settings.trip_lengths)
    return_searches = flag_failed_searches(ledger.where(F.col("direction") == RETURN))
    reason = (
        F.when(F.col("failed").isNull(), "not_searched")
        .when(F.col("failed"), "failed")
        .otherwise("no_flights")
    )
    return (
        candidates.where(F.size("returns") == 0)
        .join(
            return_searches.withColumnRenamed("flight_date", "return_date"),
            [*SERIES_KEY, "return_date"],
            "left",
        )
        .select(*TRIP_KEY, "return_date", "outbound_price", reason.alias("reason"))
    )


def compute_flexible_date_savings(trips: DataFrame, slack_days: int = 3) -> DataFrame:
    """Compare each trip with the cheapest of the same length departing within ``slack_days`` of it.

    Ties are broken by the nearest date, then the earlier date.
    """
    date_window = (
        Window.partitionBy(*SERIES_KEY, "trip_days")
        .orderBy(F.unix_date("depart_date"))
        .rangeBetween(-slack_days, slack_days)
    )

    def sort_key(alternative: Column) -> Column:
        return F.struct(
            alternative["total_price"].isNull().alias("too_large"),
            alternative["total_price"].alias("price"),
            F.abs(F.datediff(alternative["depart_date"], "depart_date")).alias("shift"),
            alternative["depart_date"].alias("day"),
        )

    alternatives = F.collect_list(F.struct("total_price", "depart_date")).over(
        date_window
    )
    return (
        trips.withColumn("alternatives", alternatives)
        .withColumn("best", F.array_min(F.transform("alternatives", sort_key)))
        .select(
            *TRIP_KEY,
            "total_price",
            F.col("best.day").alias("best_depart_date"),
            F.col("best.price").alias("best_price"),
            (F.col("total_price") - F.col("best.price")).alias("saving"),
        )
    )


def compute_budget_carrier_premium(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the premium and trips lost by excluding budget carriers, per run and destination."""
    is_full_service = ~matches_any_carrier(F.col("airline"), settings.budget_carriers)
    daily_prices = get_lowest_prices(
        legs, no_budget=F.min(F.when(is_full_service, F.col("price")))
    )
    full_service_total = F.try_add("outbound_no_budget", "return_no_budget")
    premium = full_service_total - F.col("total_price")
    return (
        pair_legs(daily_prices, settings.trip_lengths)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(premium.isNull()).alias("lost_count"),
            F.count_if(premium > 0).alias("dearer_count"),
            F.min("total_price").alias("best_price"),
            F.min(full_service_total).alias("best_price_no_budget"),
            F.avg(premium).alias("mean_premium"),
        )
    )


def find_nonstop_daytime_trips(
    legs: DataFrame,
    settings: Settings = DEFAULTS,
    first_hour: int = 8,
    last_hour: int = 17,
) -> DataFrame:
    """Find trips whose legs are nonstop and depart in the given hours, with ``extra_cost``."""
    is_daytime = hour_of_day(F.col("departure_time")).between(first_hour, last_hour)
    preferred_leg = F.min(
        F.when((F.col("stops") == 0) & is_daytime, F.struct("price", "leg_id"))
    )
    daily_prices = get_lowest_prices(legs, preferred=preferred_leg).dropna(
        subset="preferred"
    )
    preferred_total = F.try_add("outbound_preferred.price", "return_preferred.price")
    return pair_legs(daily_prices, settings.trip_lengths).select(
        *TRIP_KEY,
        F.col("outbound_preferred.leg_id").alias("outbound_leg_id"),
        F.col("return_preferred.leg_id").alias("return_leg_id"),
        preferred_total.alias("total_price"),
        (preferred_total - F.col("total_price")).alias("extra_cost"),
    )


def find_open_jaw_trips(legs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the cheapest trips that arrive at one airport of a city and return from another.

    Only the two cheapest airports per day are needed, since the other leg excludes at most one.
    """
    city_key = ["run_id", "city_name"]
    city_trip_key = [*city_key, "depart_date", "trip_days"]
    airport_prices = get_lowest_prices(legs, [*city_key, "destination"])
    cheapest_airports = top_n(
        airport_prices,
        [*city_key, "direction", "flight_date"],
        ["price", "destination"],
        2,
    )
    city_pairs = pair_legs(
        cheapest_airports.drop("rank"), settings.trip_lengths, city_key
    )
    same_airport_pairs = pair_legs(
        airport_prices, settings.trip_lengths, [*city_key, "destination"]
    )
    sort_key = total_price_sort_key("outbound_destination", "return_destination")
    return (
        city_pairs.where(F.col("outbound_destination") != F.col("return_destination"))
        .select(*city_trip_key, sort_key.alias("open_jaw"))
        .unionByName(
            same_airport_pairs.select(*city_trip_key, "total_price"),
            allowMissingColumns=True,
        )
        .groupBy(*city_trip_key)
        .agg(
            F.min("open_jaw").alias("best"),
            F.min("total_price").alias("same_airport_price"),
        )
        .dropna(subset="best")
        .select(
            *city_trip_key,
            "best.outbound_destination",
            "best.return_destination",
            "best.total_price",
            "same_airport_price",
        )
    )


def find_same_carrier_trips(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each carrier's cheapest single-carrier trip and count the date pairs it serves."""
    carrier_key = [*SERIES_KEY, "carrier"]
    single_carrier_legs = legs.where(
        (F.trim("airline") != "") & ~F.col("airline").contains(",")
    )
    daily_prices = get_lowest_prices(
        single_carrier_legs.withColumn(
            "carrier", normalize_carrier_name(F.col("airline"))
        ),
        carrier_key,
    )
    cheapest = F.min(total_price_sort_key("depart_date", "trip_days"))
    return (
        pair_legs(daily_prices, settings.trip_lengths, carrier_key)
        .groupBy(*carrier_key)
        .agg(
            cheapest["depart_date"].alias("depart_date"),
            cheapest["trip_days"].alias("trip_days"),
            cheapest["total_price"].alias("total_price"),
            F.count("*").alias("date_pair_count"),
        )
    )


def find_alternative_leg_pairs(
    legs: DataFrame, settings: Settings = DEFAULTS, n: int = 5
) -> DataFrame:
    """Find the ``n`` cheapest pairs of distinct flights per departure date.

    Only the ``n`` cheapest flights per search are needed: a pair using any other flight is
    outranked by the ``n`` pairs formed by replacing it. Likewise, the pair of the i-th cheapest
    outbound and j-th cheapest return is outranked by i * j - 1 others, so most pairs are pruned
    before sorting.
    """
    flights = (
        filter_valid_directions(legs)
        .groupBy(*LEG_DEDUP_KEY)
        .agg(F.min("leg_id").alias("leg_id"))
    )
    cheapest_flights = top_n(
        flights.select(*SEARCH_KEY, "price", "leg_id"),
        SEARCH_KEY,
        ["price", "leg_id"],
        n,
    )
    pairs = pair_legs(
        repartition_for_explode(cheapest_flights, *SERIES_KEY), settings.trip_lengths
    )
    # Overflowed totals are null and all tie, so those pairs cannot be pruned by leg rank.
    is_candidate = (F.col("outbound_rank") <= n / F.col("return_rank")) | F.isnull(
        "total_price"
    )
    candidate_pairs = pairs.where(is_candidate)
    pair_key = ["trip_days", "outbound_leg_id", "return_leg_id"]
    ranked = top_n(
        candidate_pairs, DEPARTURE_KEY, [F.asc_nulls_last("total_price"), *pair_key], n
    )
    return ranked.select(*DEPARTURE_KEY, "rank", *pair_key, "total_price")


def _filter_pareto_optimal(
    points: DataFrame, group: tuple[str, ...], minutes: str, price: str
) -> DataFrame:
    # Each group has at most one row per minute, so the duration limit bounds the window size.
    faster_window = (
        Window.partitionBy(*group)
        .orderBy(minutes)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    comparable_price = F.coalesce(
        F.col(price).cast("decimal(20, 0)"), F.lit(Decimal(2**64))
    )
    is_pareto_optimal = F.coalesce(
        comparable_price < F.min(comparable_price).over(faster_window), F.lit(True)
    )
    return (
        points.withColumn("unbeaten", is_pareto_optimal)
        .where("unbeaten")
        .drop("unbeaten")
    )


def compute_price_duration_frontier(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Pareto frontier of trip price and travel time per run and destination.

    A trip is dominated if either leg is dominated within its own search, so only the legs on each
    search's frontier are paired.
    """
    valid_legs = filter_max_duration(legs, settings).where(F.col("duration_hrs") > 0)
    valid_legs = valid_legs.withColumn(
        "minutes", F.round(F.col("duration_hrs") * 60).cast("int")
    )
    leg_points = get_lowest_prices(valid_legs, [*SERIES_KEY, "minutes"])
    leg_frontiers = _filter_pareto_optimal(leg_points, SEARCH_KEY, "minutes", "price")
    total_minutes = F.col("outbound_minutes") + F.col("return_minutes")
    trip_points = (
        pair_legs(leg_frontiers, settings.trip_lengths)
        .groupBy(*SERIES_KEY, total_minutes.alias("total_minutes"))
        .agg(F.min(total_price_sort_key("depart_date", "trip_days")).alias("best"))
        .select(
            *SERIES_KEY,
            "best.total_price",
            "total_minutes",
            "best.depart_date",
            "best.trip_days",
        )
    )
    return _filter_pareto_optimal(
        trip_points, SERIES_KEY, "total_minutes", "total_price"
    )
