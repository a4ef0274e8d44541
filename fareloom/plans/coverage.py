"""Jobs that plan searches and list the pending ones for fetchers.

Jobs that write a list or queue also exclude searches completed in their output directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions import dates
from fareloom.operators import destinations, planning
from fareloom.plans.search_run import SearchStore
from fareloom.schemas import DESTINATIONS_SCHEMA, SEARCH_KEY, SERIES_KEY
from fareloom.session import checkpoint
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs
from fareloom.sources.requests import parse_destinations

TASK_COLUMNS = (*SEARCH_KEY, "from_airport", "to_airport", "city_name")


def _get_cash_routes(inputs: Inputs, settings: Settings) -> DataFrame:
    return planning.get_requested_routes(
        inputs.runs, inputs.destinations, planning.CASH, settings
    )


def get_pending_searches(
    inputs: Inputs, settings: Settings = DEFAULTS, outputs: Outputs | None = None
) -> DataFrame:
    """Return the cash searches not yet completed in the input ledger or, if given, in ``outputs``."""
    ledger_df = SearchStore(inputs, outputs).ledger() if outputs else inputs.ledger
    return planning.coverage_gaps(inputs.runs, inputs.destinations, ledger_df, settings)


def validate_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate each run's date range, derive its date bounds and quarantine invalid runs."""
    runs_df = Inputs(spark, data_dir).runs
    Outputs(spark, output_dir).publish("rejected_runs", planning.rejected_runs(runs_df))
    return planning.validate_runs(runs_df, settings).select(
        "run_id", "verdict", "first_date", "last_date", "day_count", "last_return_date"
    )


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the pending searches for cash runs and report rejected runs."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    outputs.publish("rejected_runs", planning.rejected_runs(inputs.runs))
    pending_df = get_pending_searches(inputs, settings, outputs).select(*TASK_COLUMNS)
    return outputs.publish("coverage_gaps", pending_df).read()


def coverage_gap_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collapse pending searches into ranges of consecutive dates."""
    return planning.collapse_date_ranges(
        get_pending_searches(Inputs(spark, data_dir), settings)
    )


def retry_failed_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a fetch queue containing both failed and unattempted searches."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    planned_df = planning.build_all_searches(_get_cash_routes(inputs, settings))
    queue_df = planning.build_retry_queue(
        planned_df, SearchStore(inputs, outputs).ledger()
    )
    return outputs.publish("retry_queue", queue_df).read()


def shared_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a single fetch queue with provider requests deduplicated across all runs."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    queue_df = planning.build_shared_fetch_queue(
        get_pending_searches(inputs, settings, outputs)
    )
    return outputs.publish("shared_fetch_queue", queue_df).read()


def add_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    new_destinations: Sequence[str] = (),
) -> DataFrame:
    """Add requested codes to the airport list and return each code's status and pending search counts.

    The city for a missing code comes from ``new_destinations`` (e.g. ``LIS=Lisbon``), falling back
    to the latest stored flight to that airport. Writes the list to ``destinations.parquet``, the
    resulting new searches to ``added_searches``, and unresolved codes to ``unknown_destinations``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    airports_table = outputs.dataset("destinations.parquet", DESTINATIONS_SCHEMA)
    requests_df = destinations.explode_requested_codes(inputs.runs)
    inferred_df = destinations.infer_destination_cities(
        requests_df, inputs.legs, inputs.award_offers
    )
    provided_df = parse_destinations(spark, new_destinations)
    airports_table.replace(
        destinations.merge_airport_lists(
            inputs.destinations, provided_df, airports_table.read(), inferred_df
        )
    )

    airports_df = airports_table.read()
    cash_gaps_df = planning.coverage_gaps(
        inputs.runs, airports_df, inputs.ledger, settings
    )
    award_gaps_df = planning.find_award_gaps(
        inputs.runs, airports_df, inputs.ledger, settings
    )
    pending_df = checkpoint(
        cash_gaps_df.union(award_gaps_df).select("fare_type", *TASK_COLUMNS)
    )
    outputs.publish(
        "added_searches",
        pending_df.join(inputs.destinations, "destination", "left_anti"),
    )
    outputs.publish(
        "unknown_destinations",
        requests_df.join(airports_df, "destination", "left_anti"),
    )
    return destinations.build_destination_status(
        inputs.destinations, airports_df, requests_df, pending_df
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run and date in its range. Unparseable or reversed ranges yield no rows."""
    flight_dates = dates.date_spine(
        dates.iso_date(F.col("start_date")), dates.iso_date(F.col("end_date"))
    )
    return Inputs(spark, data_dir).runs.select(
        "run_id", F.explode(flight_dates).alias("flight_date")
    )


def shift_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the first and last return date for each cash run and trip length."""
    runs_df = planning.get_accepted_runs(
        Inputs(spark, data_dir).runs, planning.CASH, settings
    )
    return planning.build_return_windows(runs_df, settings)


def attach_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cash run's destinations that are in the airport list, with their city names."""
    return _get_cash_routes(Inputs(spark, data_dir), DEFAULTS).select(
        *SERIES_KEY, "city_name"
    )


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outbound and return searches within each cash run's date range."""
    return planning.build_search_grid(
        _get_cash_routes(Inputs(spark, data_dir), DEFAULTS)
    ).select(*TASK_COLUMNS)


def return_horizon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the return searches that fall after the end of each cash run's date range."""
    return planning.build_return_horizon(
        _get_cash_routes(Inputs(spark, data_dir), settings)
    ).select(*TASK_COLUMNS)


def all_searches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all planned searches for each cash run, including completed ones."""
    return planning.build_all_searches(
        _get_cash_routes(Inputs(spark, data_dir), settings)
    ).select(*TASK_COLUMNS)


def pending_searches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the planned searches that are not in the ledger, without writing any output."""
    return get_pending_searches(Inputs(spark, data_dir), settings).select(*TASK_COLUMNS)
