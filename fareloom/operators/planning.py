"""Search planning: expand requested date ranges into searches and find those still pending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.dates import date_spine, iso_date
from fareloom.functions.links import award_link
from fareloom.operators.grouping import repartition_for_explode
from fareloom.operators.ledger import flag_failed_searches, filter_pending_searches
from fareloom.schemas import AWARD_SEARCH_KEY, OUTBOUND, RETURN, SEARCH_KEY, SERIES_KEY
from fareloom.settings import DEFAULTS, Settings

CASH = "cash"
AWARD = "award"

REQUEST_KEY = ("from_airport", "to_airport", "flight_date", "adults")


def validate_runs(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Validate each run's date range, adding ``verdict`` and, if it is ``ok``, the date bounds."""
    start = iso_date(F.col("start_date"))
    end = iso_date(F.col("end_date"))
    validation_status = (
        F.when(start <= end, "ok")
        .when(start > end, "reversed_range")
        .otherwise("bad_date")
    )
    is_valid = F.col("verdict") == "ok"
    last_return_date = F.date_add("last_date", settings.longest_trip)
    return (
        runs.withColumn("verdict", validation_status)
        .withColumns(
            {"first_date": F.when(is_valid, start), "last_date": F.when(is_valid, end)}
        )
        .withColumn("day_count", F.datediff("last_date", "first_date") + 1)
        .withColumn(
            "last_return_date", F.when(F.col("fare_type") == CASH, last_return_date)
        )
    )


def get_accepted_runs(
    runs: DataFrame, fare_type: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the runs of ``fare_type`` that have a valid date range, with their date bounds."""
    validated = validate_runs(runs.where(F.col("fare_type") == fare_type), settings)
    return validated.where(F.col("verdict") == "ok")


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs with an invalid date range, with the raw dates and the rejection reason."""
    rejected = validate_runs(runs).where(F.col("verdict") != "ok")
    return rejected.select("run_id", "fare_type", "start_date", "end_date", "verdict")


def build_return_windows(
    accepted_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the date range of the return flight for each accepted run and trip length."""
    trip_days = F.explode(F.lit(list(settings.trip_lengths)))
    return accepted_runs.withColumn("trip_days", trip_days).select(
        "run_id",
        "trip_days",
        F.date_add("first_date", "trip_days").alias("first_return_date"),
        F.date_add("last_date", "trip_days").alias("last_return_date"),
    )


def attach_city(
    rows: DataFrame, destinations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``city_name``. Spark broadcasts the airport lookup table if it is small enough."""
    return rows.join(
        destinations.select("destination", "city_name"), "destination", how
    )


def get_requested_routes(
    runs: DataFrame,
    destinations: DataFrame,
    fare_type: str = CASH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per accepted run and distinct requested destination in ``destinations``."""
    destination = F.explode(F.array_distinct("destination_codes"))
    routes = get_accepted_runs(runs, fare_type, settings).withColumn(
        "destination", destination
    )
    return attach_city(routes.drop("destination_codes"), destinations)


def _span(direction: str, first_date: Column, last_date: Column) -> Column:
    return F.struct(
        F.lit(direction).alias("direction"),
        date_spine(first_date, last_date).alias("days"),
    )


def _range_span(direction: str) -> Column:
    return _span(direction, F.col("first_date"), F.col("last_date"))


def _horizon_span() -> Column:
    return _span(RETURN, F.date_add("last_date", 1), F.col("last_return_date"))


def _expand_searches(routes: DataFrame, *spans: Column) -> DataFrame:
    return (
        repartition_for_explode(routes, *SERIES_KEY)
        .select("*", F.inline(F.array(*spans)))
        .withColumn("flight_date", F.explode("days"))
        .drop("days")
        .transform(with_airports)
    )


def with_airports(rows: DataFrame) -> DataFrame:
    """Add ``from_airport`` and ``to_airport``. Return flights depart from the destination."""
    is_outbound = F.col("direction") == OUTBOUND
    return rows.withColumns(
        {
            "from_airport": F.when(is_outbound, F.col("origin")).otherwise(
                F.col("destination")
            ),
            "to_airport": F.when(is_outbound, F.col("destination")).otherwise(
                F.col("origin")
            ),
        }
    )


def build_search_grid(routes: DataFrame) -> DataFrame:
    """Generate an outbound and a return search for every day of each route's date range."""
    return _expand_searches(routes, _range_span(OUTBOUND), _range_span(RETURN))


def build_return_horizon(routes: DataFrame) -> DataFrame:
    """Generate the return searches past the date range, needed by trips departing near its end."""
    return _expand_searches(routes, _horizon_span())


def build_all_searches(routes: DataFrame) -> DataFrame:
    """Generate the search grid and the return horizon in a single pass over the routes."""
    return _expand_searches(
        routes, _range_span(OUTBOUND), _range_span(RETURN), _horizon_span()
    )


def coverage_gaps(
    runs: DataFrame,
    destinations: DataFrame,
    ledger: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the planned cash searches missing from the ledger, each with its run's columns."""
    routes = get_requested_routes(runs, destinations, CASH, settings)
    return filter_pending_searches(build_all_searches(routes), ledger)


def find_award_gaps(
    runs: DataFrame,
    destinations: DataFrame,
    ledger: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like :func:`coverage_gaps`, but for award runs, whose searches are one-way."""
    routes = get_requested_routes(runs, destinations, AWARD, settings)
    outbound_ledger = ledger.where(F.col("direction") == OUTBOUND)
    return filter_pending_searches(
        _expand_searches(routes, _range_span(OUTBOUND)), outbound_ledger
    )


def build_award_links(
    runs: DataFrame,
    destinations: DataFrame,
    ledger: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the planned award searches missing from the ledger, each with its search link."""
    pending = find_award_gaps(runs, destinations, ledger, settings)
    link = award_link(settings.award_search_url)
    return pending.select(*AWARD_SEARCH_KEY, "city_name", link.alias("link"))


def build_retry_queue(searches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the searches that were never attempted or always failed, with the ``reason``."""
    reason = F.when(F.col("failed").isNull(), "not_searched").when(
        F.col("failed"), "failed"
    )
    return (
        searches.join(flag_failed_searches(ledger), list(SEARCH_KEY), "left")
        .select(*SEARCH_KEY, "from_airport", "to_airport", reason.alias("reason"))
        .dropna(subset="reason")
    )


def build_shared_fetch_queue(pending: DataFrame) -> DataFrame:
    """Return one row per provider request, with the number of waiting runs and the oldest one."""
    # A run needs the same request twice (outbound and return) only if its origin is a destination.
    is_same_airport = F.col("from_airport") == F.col("to_airport")
    run_count = F.count_if(~is_same_airport) + F.count_distinct(
        F.when(is_same_airport, F.col("run_id"))
    )
    oldest_run = F.min(F.struct("started_at", "run_id"))
    return pending.groupBy(*REQUEST_KEY).agg(
        run_count.alias("run_count"),
        oldest_run["run_id"].alias("first_run_id"),
        oldest_run["started_at"].alias("waiting_since"),
    )


def collapse_date_ranges(searches: DataFrame) -> DataFrame:
    """Collapse distinct searches into ranges of consecutive days (gaps and islands)."""
    partition_key = ("run_id", "direction", "destination")
    # Each window partition has one row per day, so the date range bounds its size.
    row_number = F.row_number().over(
        Window.partitionBy(*partition_key).orderBy("flight_date")
    )
    return (
        searches.withColumn("stretch", F.unix_date("flight_date") - row_number)
        .groupBy(*partition_key, "stretch")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
        )
        .drop("stretch")
    )


def compute_run_progress(
    runs: DataFrame,
    destinations: DataFrame,
    ledger: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return accepted cash runs with ``destination_count``, ``pending_count`` and ``done_count``.

    Planned searches are counted arithmetically, without generating a row for each.
    """
    accepted_runs = get_accepted_runs(runs, CASH, settings)
    routes = get_requested_routes(runs, destinations, CASH, settings)
    last_planned_date = F.when(F.col("direction") == OUTBOUND, F.col("last_date")).when(
        F.col("direction") == RETURN, F.col("last_return_date")
    )
    was_planned = F.col("flight_date").between(F.col("first_date"), last_planned_date)
    completed = (
        ledger.select(*SEARCH_KEY).distinct().join(routes, list(SERIES_KEY), "left")
    )
    aggregates = {
        "destination_count": F.count("destination").cast("int"),
        "done_count": F.count("flight_date"),
        "planned_done": F.count_if("was_planned"),
    }
    counts_by_run = (
        completed.select("run_id", "flight_date", was_planned.alias("was_planned"))
        .unionByName(routes.select(*SERIES_KEY), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    searches_per_route = 2 * F.col("day_count").cast("long") + settings.longest_trip
    return (
        accepted_runs.join(counts_by_run, "run_id", "left")
        .fillna(0, list(aggregates))
        .withColumn(
            "pending_count",
            F.col("destination_count") * searches_per_route - F.col("planned_done"),
        )
        .drop("planned_done")
    )


def summarize_runs(progress: DataFrame, trips: DataFrame) -> DataFrame:
    """Return summary metrics and the trip count for each run in :func:`compute_run_progress`."""
    with_trip_counts = progress.join(trips.groupBy("run_id").count(), "run_id", "left")
    return with_trip_counts.select(
        "run_id",
        "destination_count",
        "first_date",
        "last_date",
        "day_count",
        "pending_count",
        "done_count",
        F.coalesce("count", F.lit(0)).alias("trip_count"),
    )
