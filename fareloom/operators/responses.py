"""Derive the outcome of each search from the responses to its fetch attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.ledger import EMPTY, ERROR, OK, preferred_status
from fareloom.operators.sequences import agg_preceding, sort_within_groups
from fareloom.schemas import SEARCH_KEY
from fareloom.settings import DEFAULTS, Settings

# Within a search, an error takes precedence over an empty response because flights may still exist.
STATUS_PRECEDENCE = (OK, ERROR, EMPTY)


def _offer_count() -> Column:
    # Count a single nested field so that schema pruning skips the other five.
    return F.coalesce(F.array_size("offers.stops"), F.lit(0))


def is_within_attempt_limit(settings: Settings) -> Column:
    """Return whether the attempt number is between 1 and ``settings.max_attempts``."""
    return F.col("attempt").between(1, settings.max_attempts)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``offer_count`` and ``status`` to each response and drop ``offers``."""
    status = (
        F.when(F.col("offer_count") > 0, OK)
        .when(F.col("error_text").isNotNull(), ERROR)
        .otherwise(EMPTY)
    )
    with_offer_count = responses.withColumn("offer_count", _offer_count()).drop(
        "offers"
    )
    return with_offer_count.withColumn("status", status)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def select_first_successful_responses(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each search's earliest attempt with offers, even if those offers are invalid.

    This is the only shuffle of the offers. Partial aggregation collapses retries and duplicates
    before it.
    """
    sort_key = F.struct("attempt", "response_id")
    return (
        responses.where(is_within_attempt_limit(settings) & (_offer_count() > 0))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min(sort_key).alias("chosen"),
            F.min_by("offers", sort_key).alias("offers"),
        )
        .select(*SEARCH_KEY, "chosen.*", "offers")
    )


def get_first_successful_attempts(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first successful response, if any, and the response count for each search."""
    is_eligible = is_within_attempt_limit(settings) & (F.col("status") == OK)
    first_success = F.min(
        F.when(is_eligible, F.struct("attempt", "response_id", "offer_count"))
    )
    return (
        classify_responses(responses)
        .groupBy(*SEARCH_KEY)
        .agg(
            first_success["response_id"].alias("response_id"),
            first_success["attempt"].alias("attempt"),
            F.coalesce(first_success["offer_count"], F.lit(0)).alias("offer_count"),
            F.count_distinct("response_id").alias("response_count"),
        )
    )


def merge_outcomes(outcomes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge outcomes per search, regardless of order or duplicates, and compute ``extra_aggs``."""
    first_success = F.min(
        F.when(F.col("status") == OK, F.struct("attempt", "response_id"))
    )
    failure = F.struct("failed_at", "response_id", "attempt", "error_text")
    last_failure = F.when(
        first_success.isNull(), F.max(F.when(F.col("status") == ERROR, failure))
    )
    return outcomes.groupBy(*SEARCH_KEY).agg(
        preferred_status(STATUS_PRECEDENCE).alias("status"),
        F.coalesce(first_success["attempt"], last_failure["attempt"]).alias("attempt"),
        F.coalesce(first_success["response_id"], last_failure["response_id"]).alias(
            "response_id"
        ),
        last_failure["error_text"].alias("error_text"),
        last_failure["failed_at"].alias("failed_at"),
        *extra_aggs,
    )


def _to_outcomes(responses: DataFrame, settings: Settings) -> DataFrame:
    return (
        classify_responses(responses)
        .withColumn(
            "status", F.when(is_within_attempt_limit(settings), F.col("status"))
        )
        .withColumnRenamed("fetched_at", "failed_at")
    )


def build_search_outcomes(
    responses: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Return the ``status``, deciding response and ``extra_aggs`` for each search with responses.

    The deciding response is the first success of an ``ok`` search or the last failure of an
    ``error`` search. The status is null if all responses exceeded the attempt limit.
    """
    return merge_outcomes(_to_outcomes(responses, settings), *extra_aggs)


def build_outcomes_with_offers(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute :func:`build_search_outcomes` plus the first success's ``offers`` in one pass."""
    sort_key = F.when(F.col("status") == OK, F.struct("attempt", "response_id"))
    outcomes = _to_outcomes(responses.withColumn("listed", F.col("offers")), settings)
    return merge_outcomes(outcomes, F.min_by("listed", sort_key).alias("offers"))


def find_failed_searches(
    responses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return searches with errors and no success, with their error count and last error message."""
    last_failure = F.max(
        F.when(is_failure(), F.struct("fetched_at", "response_id", "error_text"))
    )
    return (
        classify_responses(responses)
        .where(is_within_attempt_limit(settings))
        .groupBy(*SEARCH_KEY)
        .agg(
            F.count_distinct(F.when(is_failure(), F.col("response_id"))).alias(
                "error_count"
            ),
            last_failure["error_text"].alias("error_text"),
            last_failure["fetched_at"].alias("failed_at"),
            preferred_status(STATUS_PRECEDENCE).alias("outcome"),
        )
        .where(F.col("outcome") == ERROR)
        .drop("outcome")
    )


def is_failure() -> Column:
    """Return whether a classified response or search outcome has an error status."""
    return F.col("status") == ERROR


def compute_retry_yield(responses: DataFrame) -> DataFrame:
    """Count responses by status, and first successes of searches, per destination and attempt."""
    fetches = classify_responses(responses).select(
        "response_id", *SEARCH_KEY, "attempt", "status"
    )
    group_cols = ["destination", "attempt"]
    status_counts = (
        fetches.select("response_id", *group_cols, "status")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("response_count"),
            F.count_if(F.col("status") == OK).alias("success_count"),
            F.count_if(F.col("status") == ERROR).alias("error_count"),
            F.count_if(F.col("status") == EMPTY).alias("empty_count"),
        )
    )
    first_successes = (
        fetches.where(F.col("status") == OK)
        .groupBy(*SEARCH_KEY)
        .agg(F.min("attempt").alias("attempt"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("first_success_count"))
    )
    return (
        status_counts.join(first_successes, group_cols, "left")
        .fillna(0, ["first_success_count"])
        .withColumn("success_rate", F.col("success_count") / F.col("response_count"))
    )


def find_failure_streaks(responses: DataFrame, min_length: int = 5) -> DataFrame:
    """Find streaks of consecutive failed fetches within a run, which suggest it was blocked."""
    fetches = classify_responses(responses).select(
        "response_id", *SEARCH_KEY, "fetched_at", is_failure().alias("failed")
    )
    # Gaps and islands: failures in a streak share the same count of preceding non-failed fetches.
    streak_id = agg_preceding(F.sum, (~F.col("failed")).cast("long"))
    first_failure = F.min(F.struct("fetched_at", "response_id"))
    return (
        sort_within_groups(
            fetches.distinct(), ["run_id"], ["fetched_at", "response_id"]
        )
        .with_totals(streak=streak_id)
        .rows()
        .where("failed")
        .fillna(0, ["streak"])
        .groupBy("run_id", "streak")
        .agg(
            first_failure["response_id"].alias("first_response_id"),
            first_failure["fetched_at"].alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("response_count"),
            F.count_distinct("direction", "destination", "flight_date").alias(
                "search_count"
            ),
        )
        .where(F.col("response_count") >= min_length)
        .drop("streak")
    )
