"""Normalization of the provider's raw offers into clean, typed legs.

The steps after :func:`select_first_successful_responses` process one response per search. Their
windows therefore span at most one offer list and reuse the partitioning by search, avoiding
another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.offer_text import parse_duration_hours, price_amount, stop_count
from fareloom.functions.text import empty_to_null
from fareloom.operators.grouping import first_per_group
from fareloom.operators.planning import attach_city
from fareloom.operators.responses import (
    select_first_successful_responses,
    classify_responses,
    deduplicate_responses,
    build_outcomes_with_offers,
)
from fareloom.operators.sequences import sort_within_groups
from fareloom.schemas import NEW_LEGS_SCHEMA, SEARCH_KEY
from fareloom.settings import DEFAULTS, Settings

# Maps provider field names to our column names. The values remain raw text.
PROVIDER_FIELD_MAPPING = {
    "name": "airline",
    "departure": "departure_time",
    "arrival": "arrival_time",
    "duration": "duration_text",
    "stops": "stops_text",
    "price": "price_text",
}
FREE_TEXT_COLUMNS = ("airline", "departure_time", "arrival_time")

OFFER_DEDUP_KEY = (
    *SEARCH_KEY,
    "airline",
    "departure_time",
    "arrival_time",
    "price_text",
)
LEG_DEDUP_KEY = (*SEARCH_KEY, "airline", "departure_time", "price")

KEPT = "kept"


def project_offers(responses: DataFrame) -> DataFrame:
    """Explode to one row per offer with renamed fields; ``offer_seq`` is its zero-based index."""
    response_columns = [name for name in responses.columns if name != "offers"]
    fields = [
        F.col("offer")[source].alias(target)
        for source, target in PROVIDER_FIELD_MAPPING.items()
    ]
    exploded = responses.select(
        *response_columns, F.posexplode("offers").alias("offer_seq", "offer")
    )
    return exploded.select(*response_columns, F.col("offer_seq").cast("long"), *fields)


def parse_offers(offers: DataFrame) -> DataFrame:
    """Parse the raw text columns into unrounded ``duration_hrs``, ``price`` and ``stops``."""
    parsed = F.struct(
        parse_duration_hours(F.col("duration_text")).alias("duration_hrs"),
        price_amount(F.col("price_text")).alias("price"),
        stop_count(F.col("stops_text")).alias("stops"),
    )
    # With plain columns, predicate pushdown would re-evaluate the regexes in every later filter.
    return offers.select("*", F.inline(F.array(parsed)))


def round_durations(offers: DataFrame) -> DataFrame:
    """Round ``duration_hrs`` to the stored precision of two decimal places."""
    return offers.withColumn("duration_hrs", F.round("duration_hrs", 2))


def is_parsed() -> Column:
    """Check whether an offer has both a duration and a price. Zero counts as present."""
    return F.col("duration_hrs").isNotNull() & F.col("price").isNotNull()


def is_under_max_duration(settings: Settings) -> Column:
    """Check whether a flight's duration is known and strictly below the maximum."""
    return F.col("duration_hrs") < settings.max_duration_hrs


def is_within_max_stops(settings: Settings) -> Column:
    """Check whether a flight is within the stop limit. Unknown stop counts pass."""
    return (
        F.lit(True)
        if settings.max_stops is None
        else F.col("stops") <= settings.max_stops
    )


def drop_unparsed(offers: DataFrame) -> DataFrame:
    """Drop offers without a duration or a price."""
    return offers.where(is_parsed())


def filter_max_duration(flights: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop cash or award flights whose duration is null or at or above the maximum."""
    return flights.where(is_under_max_duration(settings))


def filter_max_stops(offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop offers that exceed the stop limit."""
    return offers.where(is_within_max_stops(settings))


def dedup_raw_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate raw offers within each search, keeping the first occurrence."""
    return first_per_group(offers, OFFER_DEDUP_KEY, ["offer_seq"])


def dedup_legs(offers: DataFrame) -> DataFrame:
    """Keep the first offer per search, airline, departure time and parsed price."""
    return first_per_group(offers, LEG_DEDUP_KEY, ["offer_seq"])


def project_legs(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Project parsed offers to the leg schema plus ``extra_columns``, with empty text as null."""
    text_columns = {name: empty_to_null(F.col(name)) for name in FREE_TEXT_COLUMNS}
    return (
        round_durations(offers)
        .withColumns(text_columns)
        .select(*NEW_LEGS_SCHEMA.names, *extra_columns)
    )


def filter_usable_offers(
    selected_responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deduplicated offers of the selected responses that pass every filter.

    Order matters: the first deduplication may drop a valid offer in favour of a duplicate that is
    later filtered out, while the second only compares offers that passed the filters.
    """
    return (
        project_offers(selected_responses)
        .transform(dedup_raw_offers)
        .transform(parse_offers)
        .transform(drop_unparsed)
        .transform(filter_max_duration, settings)
        .transform(filter_max_stops, settings)
        .transform(dedup_legs)
    )


def build_legs(
    selected_responses: DataFrame,
    destinations: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build legs to known destinations from the selected responses, keeping ``response_id``."""
    return project_legs(
        attach_city(filter_usable_offers(selected_responses, settings), destinations),
        "response_id",
    )


def normalize_offers(
    responses: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert raw responses, which may include retries and duplicates, into legs."""
    selected_responses = select_first_successful_responses(responses, settings)
    return build_legs(selected_responses, destinations, settings).drop("response_id")


def rank_by_price(offers: DataFrame) -> DataFrame:
    """Add each offer's ``position`` in its run by price, nulls last, ties in ingestion order."""
    order = [F.asc_nulls_last("price"), "response_id", "offer_seq"]
    return sort_within_groups(offers, ["run_id"], order).numbered("position")


def summarize_searches(
    responses: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the leg count and the first cheapest leg's price and airline per answered search.

    Unusable offers get a null price instead of being dropped, and a search without offers gets a
    null placeholder. This keeps every search in the output with one scan and one shuffle.
    """
    offers_or_placeholder = F.coalesce(
        F.when(F.isnotnull("city_name"), F.col("offers")), F.array(F.lit(None))
    )
    is_usable = (
        is_parsed() & is_under_max_duration(settings) & is_within_max_stops(settings)
    )
    return (
        attach_city(
            build_outcomes_with_offers(responses, settings), destinations, "left"
        )
        .select(*SEARCH_KEY, offers_or_placeholder.alias("offers"))
        .transform(project_offers)
        .transform(dedup_raw_offers)
        .transform(parse_offers)
        .withColumn("price", F.when(is_usable, F.col("price")))
        .transform(dedup_legs)
        .withColumn("airline", empty_to_null(F.col("airline")))
        .groupBy(*SEARCH_KEY)
        .agg(*leg_summary_aggregates("offer_seq"))
    )


def leg_summary_aggregates(tiebreaker: str) -> list[Column]:
    """Return the ``leg_count``, ``best_price`` and ``best_airline`` aggregates over priced legs."""
    cheapest = F.min(
        F.when(F.isnotnull("price"), F.struct("price", tiebreaker, "airline"))
    )
    return [
        F.count("price").alias("leg_count"),
        cheapest["price"].alias("best_price"),
        cheapest["airline"].alias("best_airline"),
    ]


def find_dropped_offers(
    responses: DataFrame, destinations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw offers that do not become legs, with the first failed rule in ``fate``."""

    def is_duplicate(*key: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("response_id", *key).orderBy("offer_seq")
            )
            > 1
        )

    selected_ids = select_first_successful_responses(responses, settings).select(
        "response_id", F.lit(True).alias("used")
    )
    flagged_responses = deduplicate_responses(responses).join(
        selected_ids, "response_id", "left"
    )
    drop_reason = (
        F.when(F.isnull("used"), "unused_response")
        .when(F.isnull("city_name"), "unknown_destination")
        .when(is_duplicate(*OFFER_DEDUP_KEY), "raw_duplicate")
        .when(~is_parsed(), "unparsed")
        .when(~is_under_max_duration(settings), "too_long")
        .when(~is_within_max_stops(settings), "too_many_stops")
    )
    return (
        parse_offers(
            project_offers(attach_city(flagged_responses, destinations, "left"))
        )
        .withColumn("fate", drop_reason)
        .withColumn(
            "fate",
            F.coalesce(
                "fate", F.when(is_duplicate(*LEG_DEDUP_KEY, "fate"), "leg_duplicate")
            ),
        )
        .dropna(subset="fate")
        .select(
            *SEARCH_KEY,
            "response_id",
            "offer_seq",
            *PROVIDER_FIELD_MAPPING.values(),
            "fate",
        )
    )


def count_offers_by_outcome(responses: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count each run's raw offers by ``fate``; offers not in ``dropped`` count as ``kept``."""
    raw_counts = (
        classify_responses(responses)
        .select("response_id", "run_id", "offer_count")
        .distinct()
    )
    dropped_counts = dropped.groupBy("run_id", "fate").agg(
        F.count("*").alias("offer_count")
    )
    return (
        dropped_counts.union(raw_counts.select("run_id", F.lit(KEPT), "offer_count"))
        .union(dropped_counts.select("run_id", F.lit(KEPT), -F.col("offer_count")))
        .groupBy("run_id", "fate")
        .agg(F.sum("offer_count").alias("offer_count"))
        .where(F.col("offer_count") > 0)
    )
