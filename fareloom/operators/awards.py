"""Parse extractor replies into award offers (one-way flights paid in miles) and rank them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions import strict_json
from fareloom.functions.text import WHITESPACE_PATTERN, ascii_upper
from fareloom.operators.award_pages import PAGE_LOAD_FAILED, deduplicate_fetches
from fareloom.operators.grouping import top_n
from fareloom.operators.ledger import EMPTY, ERROR, OK, with_sort_merge_hint
from fareloom.operators.markets import build_observations, with_fare_as_of
from fareloom.operators.offers import filter_max_duration, is_under_max_duration
from fareloom.operators.planning import attach_city
from fareloom.operators.sequences import sort_within_groups
from fareloom.schemas import (
    AWARD_FLIGHT_SCHEMA,
    AWARD_SEARCH_KEY,
    NEW_AWARD_OFFERS_SCHEMA,
    OUTBOUND,
)
from fareloom.settings import DEFAULTS, Settings

STORED_ORDER = ("award_id",)
EXTRACTED_ORDER = ("fetch_id", "offer_seq")

_TRIMMED_TEXT_PATTERN = f"(?s)[^{WHITESPACE_PATTERN}](?:.*[^{WHITESPACE_PATTERN}])?"
_MARKDOWN_FENCE_PATTERN = r"(?s)\A```(?:json)?(.*?)(?:```)?\z"


def _parse_reply_array() -> Column:
    trimmed = F.regexp_extract("reply_text", _TRIMMED_TEXT_PATTERN, 0)
    return strict_json.parse_json_array(
        F.regexp_replace(trimmed, _MARKDOWN_FENCE_PATTERN, "$1")
    )


def explode_offer_json(replies: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Explode each reply's JSON array, with or without a Markdown fence, into one row per object.

    Fields that are missing or have the wrong JSON type become null, and the offer is kept. If
    deduplicated ``pages`` are given, only their replies are parsed and each offer gets its page's columns.
    """
    members = strict_json.as_struct(F.col("element"), AWARD_FLIGHT_SCHEMA.names)
    fields = [
        strict_json.as_scalar(F.col("members")[field.name], field.dataType).alias(
            field.name
        )
        for field in AWARD_FLIGHT_SCHEMA
    ]
    replies = deduplicate_fetches(replies)
    passthrough_cols = ["fetch_id"]
    if pages is not None:
        replies = replies.join(with_sort_merge_hint(pages), "fetch_id")
        passthrough_cols = pages.columns
    return (
        replies.select(
            *passthrough_cols,
            F.posexplode(_parse_reply_array()).alias("offer_seq", "element"),
        )
        .where(strict_json.is_object(F.col("element")))
        .withColumn("members", members)
        .select(*passthrough_cols, F.col("offer_seq").cast("long"), *fields)
    )


def find_malformed_replies(replies: DataFrame) -> DataFrame:
    """Return the replies that yield no offers because they are not a valid JSON array."""
    return deduplicate_fetches(replies.where(_parse_reply_array().isNull()))


def enrich_offers(
    offers: DataFrame, pages: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Add the search key and city from each offer's page. Unmatched offers get a null ``run_id``."""
    searches = pages.select("fetch_id", *AWARD_SEARCH_KEY).distinct()
    enriched = offers.join(
        attach_city(searches, destinations, "left"), "fetch_id", "left"
    )
    return enriched.select(*NEW_AWARD_OFFERS_SCHEMA.names)


def build_award_outcomes(
    selected_pages: DataFrame, offers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one ledger entry per award search, with offer statistics for its selected page."""
    is_under_cap = is_under_max_duration(settings)
    offer_stats = offers.groupBy(*AWARD_SEARCH_KEY, "fetch_id").agg(
        F.count("*").alias("offer_count"),
        F.count_if(is_under_cap).alias("kept_count"),
        F.min(F.when(is_under_cap, F.col("miles_cost"))).alias("best_miles"),
    )
    is_failed = F.col("fetch_id").isNull()
    is_empty = F.col("offer_count") == 0
    outcome = (
        F.when(is_failed, PAGE_LOAD_FAILED)
        .when(is_empty, "no_flights")
        .when(F.col("kept_count") == 0, "none_under_cap")
        .otherwise("found")
    )
    status = F.when(is_failed, ERROR).when(is_empty, EMPTY).otherwise(OK)
    return (
        selected_pages.join(
            with_sort_merge_hint(offer_stats), [*AWARD_SEARCH_KEY, "fetch_id"], "left"
        )
        .fillna(0, ["offer_count", "kept_count"])
        .withColumns(
            {"direction": F.lit(OUTBOUND), "status": status, "outcome": outcome}
        )
    )


def as_stored(
    new_offers: DataFrame, replies: DataFrame, runs: DataFrame, stored: DataFrame
) -> DataFrame:
    """Add ``origin``, ``saved_at`` and a sequential ``award_id`` starting after the ``stored`` maximum."""
    reply_times = replies.select(
        "fetch_id", F.col("replied_at").alias("saved_at")
    ).distinct()
    enriched = new_offers.join(reply_times, "fetch_id").join(
        runs.select("run_id", "origin"), "run_id"
    )
    max_id = stored.agg(F.max("award_id")).first()[0] or 0
    numbered = sort_within_groups(enriched, [], EXTRACTED_ORDER).numbered("award_id")
    return numbered.withColumn("award_id", F.col("award_id") + max_id)


def _miles_order(tiebreakers: Sequence[str]) -> list[Column | str]:
    return [F.asc_nulls_last("miles_cost"), *tiebreakers]


def rank_by_miles(
    offers: DataFrame,
    settings: Settings = DEFAULTS,
    tiebreakers: Sequence[str] = STORED_ORDER,
) -> DataFrame:
    """Return each run's offers under the duration cap, sorted by miles ascending with nulls last."""
    return filter_max_duration(offers, settings).orderBy(
        "run_id", *_miles_order(tiebreakers)
    )


def with_deal_rank(offers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``deal_rank`` to stored offers in :func:`rank_by_miles` order; null unless under the cap."""
    is_under_cap = F.coalesce(is_under_max_duration(settings), F.lit(False))
    ordered = sort_within_groups(
        offers.where(is_under_cap), ["run_id"], _miles_order(STORED_ORDER)
    )
    return offers.where(~is_under_cap).unionByName(
        ordered.numbered("deal_rank"), allowMissingColumns=True
    )


def award_deals(
    offers: DataFrame,
    settings: Settings = DEFAULTS,
    tiebreakers: Sequence[str] = STORED_ORDER,
) -> DataFrame:
    """Return each run's top offers in :func:`rank_by_miles` order, with their ``rank``."""
    eligible_offers = filter_max_duration(offers, settings)
    top_offers = top_n(
        eligible_offers,
        ["run_id"],
        _miles_order(tiebreakers),
        settings.award_deals_per_run,
    )
    return top_offers.select(
        "run_id",
        "rank",
        *tiebreakers,
        "destination",
        "city_name",
        "flight_date",
        *AWARD_FLIGHT_SCHEMA.names,
    )


def compare_cash_and_miles(
    offers: DataFrame, legs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value each search's best award offer against the latest cash fare as of its ``saved_at``."""
    search_key = ["run_id", "origin", "destination", "flight_date"]
    best_offers = (
        filter_max_duration(offers, settings)
        .where(F.col("miles_cost") > 0)
        .groupBy(*search_key)
        .agg(F.min(F.struct("miles_cost", "award_id", "saved_at")).alias("best"))
        .select(*search_key, "best.*", F.lit(OUTBOUND).alias("direction"))
    )
    fares = build_observations(legs.where(F.col("direction") == OUTBOUND))
    return with_fare_as_of(best_offers, fares, "saved_at").select(
        *search_key,
        "award_id",
        "miles_cost",
        F.col("known.saved_at").alias("cash_saved_at"),
        F.col("known.fare").alias("cash_price"),
        (F.col("known.fare") * 100.0 / F.col("miles_cost")).alias("cents_per_mile"),
    )


def summarize_flight_availability(offers: DataFrame) -> DataFrame:
    """Aggregate offer counts, distinct dates and minimum miles by flight number."""
    normalized = ascii_upper(F.replace("flight_numbers", F.lit(" ")))
    flight_numbers = F.array_remove(F.array_distinct(F.split(normalized, "/")), "")
    return (
        offers.withColumn("numbers", flight_numbers)
        .withColumn("connecting", F.size("numbers") > 1)
        .withColumn("flight_number", F.explode_outer("numbers"))
        .dropna(subset="flight_number")
        .groupBy("flight_number")
        .agg(
            F.count("*").alias("offer_count"),
            F.count_if("connecting").alias("connecting_count"),
            F.count_distinct("flight_date").alias("date_count"),
            F.min("miles_cost").alias("min_miles"),
        )
    )
