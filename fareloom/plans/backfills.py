"""Backfill jobs that replay stored tables through the streaming jobs and return the final tables.

Each job processes its input in roughly ``batches`` micro-batches. Rerunning with the same output
directory processes only the rows added since the last run, and fails if the settings have changed.
With ``in_place``, tables stored as append-only directories are streamed directly instead of being
copied first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans.coverage import get_pending_searches
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs
from fareloom.sources.folders import exists
from fareloom.streaming.awards import AwardMatchingJob
from fareloom.streaming.backfill import backfill
from fareloom.streaming.legs import CityDealsJob, PriceDropAlertsJob, SearchSummariesJob
from fareloom.streaming.responses import (
    FailureWindowsJob,
    FetchSessionsJob,
    FirstResponsesJob,
    LegIngestJob,
    RunProgressJob,
)

DEFAULT_NUM_BATCHES = 3


def stream_ingest_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Stream responses into a legs table, recording ledger entries and failure messages."""
    inputs = Inputs(spark, data_dir)
    job = LegIngestJob(Outputs(spark, output_dir), inputs.destinations, settings)
    return backfill(job, inputs, batches, in_place)


def merge_streamed_into_inputs(inputs: Inputs, outputs: Outputs) -> None:
    """Append any :func:`stream_ingest_legs` results in ``outputs`` to the input tables."""
    if exists(inputs.spark, outputs.path(f"streams/{LegIngestJob.name}")):
        saved_settings = LegIngestJob(outputs, inputs.destinations).first_rules() or {}
        LegIngestJob(
            outputs, inputs.destinations, Settings(**saved_settings)
        ).hand_over(inputs)


def stream_skip_completed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Emit exactly one successful response for each pending search."""
    inputs = Inputs(spark, data_dir)
    job = FirstResponsesJob(Outputs(spark, output_dir), inputs.ledger, settings)
    return backfill(job, inputs, batches, in_place)


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Track how many of each run's pending searches have received a response."""
    inputs = Inputs(spark, data_dir)
    job = RunProgressJob(
        Outputs(spark, output_dir), get_pending_searches(inputs, settings)
    )
    return backfill(job, inputs, batches, in_place)


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Count the provider's total, error and empty responses over ten-minute sliding windows."""
    job = FailureWindowsJob(Outputs(spark, output_dir))
    return backfill(job, Inputs(spark, data_dir), batches, in_place)


def stream_fetch_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Sessionize each run's responses to detect when fetching stopped and resumed."""
    job = FetchSessionsJob(Outputs(spark, output_dir))
    return backfill(job, Inputs(spark, data_dir), batches, in_place)


def stream_search_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Incrementally update the leg count and lowest fare for each search."""
    job = SearchSummariesJob(Outputs(spark, output_dir))
    return backfill(job, Inputs(spark, data_dir), batches, in_place)


def stream_city_deals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Incrementally update each run's cheapest trips per city."""
    job = CityDealsJob(Outputs(spark, output_dir), settings)
    return backfill(job, Inputs(spark, data_dir), batches, in_place)


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Emit an alert when a market's fare drops by 10% or more."""
    job = PriceDropAlertsJob(Outputs(spark, output_dir))
    return backfill(job, Inputs(spark, data_dir), batches, in_place)


def stream_award_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    batches: int = DEFAULT_NUM_BATCHES,
    in_place: bool = False,
) -> DataFrame:
    """Flag award pages that received no extractor reply within one hour."""
    job = AwardMatchingJob(Outputs(spark, output_dir), settings)
    return backfill(job, Inputs(spark, data_dir), batches, in_place)
