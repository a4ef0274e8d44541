"""Time-series analysis of fares.

Travellers repeat their requests, so a market (route, direction and flight date) is observed by
many runs. The legs saved for a market at one timestamp form an observation, and their lowest
price is its fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.dates import hours_between
from fareloom.operators.grouping import join_group_aggregates, top_n
from fareloom.operators.legs import filter_valid_directions, filter_priced_legs
from fareloom.operators.sequences import (
    OrderedGroups,
    agg_preceding,
    agg_following,
    sort_within_groups,
)
from fareloom.operators.trips import pair_legs, trip_order
from fareloom.schemas import MARKET, SERIES_KEY
from fareloom.session import checkpoint
from fareloom.settings import DEFAULTS, Settings

AIRPORT_PAIR = ("origin", "destination")
OBSERVATION_KEY = (*MARKET, "saved_at")

_MAX_PRICE = 2**63 - 1


def build_observations(legs: DataFrame) -> DataFrame:
    """Return the ``fare`` per market and observation time. Also supports streaming input."""
    return (
        filter_priced_legs(legs)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min("price").alias("fare"))
    )


def build_fare_timelines(observations: DataFrame) -> OrderedGroups:
    """Sort each market's observations by time and add the ``previous`` one's time and fare."""
    previous = agg_preceding(F.max, F.struct("saved_at", "fare"))
    return sort_within_groups(observations, MARKET, ["saved_at"]).with_totals(
        previous=previous
    )


def with_fare_as_of(
    df: DataFrame, observations: DataFrame, time_column: str
) -> DataFrame:
    """Add ``known``: the time and fare of the market's latest observation as of ``time_column``.

    This is an as-of join. Rows and observations are unioned and sorted per market, and each row
    takes the preceding observation, which avoids joining it to every observation of its market.
    """
    observation = F.struct("saved_at", "fare").alias("sighting")
    observation_events = observations.select(
        *MARKET, F.col("saved_at").alias(time_column), observation
    )
    events = df.unionByName(observation_events, allowMissingColumns=True)
    order = [time_column, F.asc_nulls_last("sighting.fare"), "run_id"]
    return (
        sort_within_groups(events, MARKET, order)
        .with_totals(known=agg_preceding(F.max, F.col("sighting")))
        .rows()
        .where(F.isnull("sighting"))
        .drop("sighting")
    )


def find_reusable_fares(
    pending: DataFrame, legs: DataFrame, max_age_hours: float
) -> DataFrame:
    """Return the ``pending`` searches with a fare at most ``max_age_hours`` old at run start."""
    searches = pending.select("run_id", *MARKET, "started_at")
    age = hours_between(F.col("known.saved_at"), F.col("started_at"))
    return (
        with_fare_as_of(
            searches, build_observations(filter_valid_directions(legs)), "started_at"
        )
        .select(
            "run_id", *MARKET, "known.fare", "known.saved_at", age.alias("age_hours")
        )
        .where(F.col("age_hours") <= max_age_hours)
    )


def rate_deals(
    trips: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each run's cheapest trips with all historical trips for the same airport pair.

    Ranking within a run favours short routes. ``dearer_share``, the fraction of trips that cost
    more, shows whether a price is also good for its route.
    """
    origins = runs.select("run_id", "origin")
    trips_with_level = trips.withColumn(
        "level", F.coalesce("total_price", F.lit(_MAX_PRICE))
    )
    level_key = [*AIRPORT_PAIR, "level"]
    count = F.col("count")
    counts_by_run = (
        trips_with_level.groupBy(*SERIES_KEY, "level").count().join(origins, "run_id")
    )
    counts_by_level = counts_by_run.groupBy(*level_key).agg(F.sum(count).alias("count"))
    price_distribution = (
        sort_within_groups(counts_by_level, AIRPORT_PAIR, ["level"])
        .with_totals(
            cheaper_count=agg_preceding(F.sum, count),
            dearer_count=agg_following(F.sum, count),
        )
        .rows()
        .fillna(0, ["cheaper_count", "dearer_count"])
        .withColumn(
            "compared_count", F.col("cheaper_count") + count + F.col("dearer_count")
        )
    )
    top_trips = top_n(
        trips_with_level, ["run_id"], trip_order(), settings.trips_per_run
    ).join(origins, "run_id")
    return join_group_aggregates(top_trips, price_distribution, level_key).select(
        "run_id",
        "rank",
        *AIRPORT_PAIR,
        "depart_date",
        "trip_days",
        "total_price",
        "compared_count",
        (F.col("dearer_count") / F.col("compared_count")).alias("dearer_share"),
        (F.col("cheaper_count") == 0).alias("is_lowest_ever"),
    )


def merge_current_fares(fares: DataFrame) -> DataFrame:
    """Merge :func:`get_current_fares` rows per market, regardless of order or duplicates."""
    age = (-F.unix_micros("saved_at")).alias("age")
    detail_columns = ["fare", "leg_id", "run_id", "airline"]
    latest = F.min(F.struct(age, *detail_columns))
    return fares.groupBy(*MARKET).agg(
        F.max("saved_at").alias("saved_at"),
        *[latest[name].alias(name) for name in detail_columns],
        F.min("first_seen_at").alias("first_seen_at"),
    )


def get_current_fares(legs: DataFrame) -> DataFrame:
    """Return the cheapest leg of each market's latest observation and its ``first_seen_at``."""
    fare_columns = {"fare": F.col("price"), "first_seen_at": F.col("saved_at")}
    return merge_current_fares(filter_priced_legs(legs).withColumns(fare_columns))


def get_latest_observations(legs: DataFrame) -> DataFrame:
    """Return only the time and fare of :func:`get_current_fares`, reading fewer columns."""
    latest = F.max(F.struct("saved_at", (-F.col("price")).alias("discount")))
    return (
        filter_priced_legs(legs)
        .groupBy(*MARKET)
        .agg(latest["saved_at"].alias("saved_at"), (-latest["discount"]).alias("fare"))
    )


def build_latest_round_trips(
    legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair the latest fares into round trips per origin; ``as_of`` is the older fare's time."""
    latest_fares = get_latest_observations(
        filter_valid_directions(legs)
    ).withColumnRenamed("fare", "price")
    return pair_legs(latest_fares, settings.trip_lengths, AIRPORT_PAIR).select(
        *AIRPORT_PAIR,
        "depart_date",
        "trip_days",
        "outbound_price",
        "return_price",
        "total_price",
        F.least("outbound_saved_at", "return_saved_at").alias("as_of"),
    )


def build_fare_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per market and period of unchanged fare.

    The latest period is open-ended. Only the first pass processes all observations. It keeps those
    where the fare changed, and the second pass looks up the next change for each.
    """
    timelines = sort_within_groups(observations, MARKET, ["saved_at"]).with_totals(
        previous=agg_preceding(F.max, F.struct("saved_at", "fare")),
        later_count=agg_following(F.sum, F.lit(1)),
    )
    changes = timelines.narrowed(~F.col("fare").eqNullSafe(F.col("previous.fare")))
    remaining_count = (F.coalesce("later_count", F.lit(0)) + 1).alias("remaining")
    periods = changes.with_totals(
        following=agg_following(F.min, F.struct("saved_at", remaining_count))
    ).rows()
    return periods.select(
        *MARKET,
        F.col("saved_at").alias("valid_from"),
        F.col("following.saved_at").alias("valid_to"),
        "fare",
        F.col("previous.fare").alias("previous_fare"),
        (remaining_count - F.coalesce("following.remaining", F.lit(0))).alias(
            "observation_count"
        ),
    )


def is_price_drop(min_percent: int) -> Column:
    """Check whether ``fare`` is at least ``min_percent`` below ``previous_fare``, unrounded."""
    decimal_type = "decimal(19, 0)"
    threshold = F.col("previous_fare").cast(decimal_type) * (100 - min_percent)
    return F.col("fare").cast(decimal_type) * 100 <= threshold


def find_run_to_run_changes(legs: DataFrame) -> DataFrame:
    """Return the fares that differ between consecutive runs for the same airport pair."""
    route_run_key = [*AIRPORT_PAIR, "run_id"]
    day_key = ["direction", "flight_date"]
    first_saved_at = F.min("saved_at").alias("saved_at")
    fares = checkpoint(
        legs.groupBy(*route_run_key, *day_key).agg(
            F.min("price").alias("fare"), first_saved_at
        )
    )
    run_pairs = (
        sort_within_groups(
            fares.groupBy(*route_run_key).agg(first_saved_at),
            AIRPORT_PAIR,
            ["saved_at", "run_id"],
        )
        .with_totals(previous=agg_preceding(F.max, F.struct("saved_at", "run_id")))
        .rows()
        .select(*route_run_key, F.col("previous.run_id").alias("previous_run_id"))
        .dropna(subset="previous_run_id")
    )
    # Explode each pair so that a single join fetches the fares of both runs.
    exploded_pairs = run_pairs.withColumn(
        "side", F.explode(F.array("run_id", "previous_run_id"))
    )
    is_current = F.col("side") == F.col("run_id")
    change_kind = (
        F.when(F.col("previous_fare").isNull(), "new")
        .when(F.col("fare").isNull(), "gone")
        .when(F.col("fare") < F.col("previous_fare"), "cheaper")
        .when(F.col("fare") > F.col("previous_fare"), "dearer")
    )
    return (
        fares.withColumnRenamed("run_id", "side")
        .join(exploded_pairs, [*AIRPORT_PAIR, "side"])
        .groupBy("run_id", *AIRPORT_PAIR, *day_key, "previous_run_id")
        .agg(
            F.min(F.when(is_current, F.col("fare"))).alias("fare"),
            F.min(F.when(~is_current, F.col("fare"))).alias("previous_fare"),
        )
        .withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
    )
