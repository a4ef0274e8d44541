"""Jobs that export, partition and compact legs and trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.dates import utc_midnight
from fareloom.operators import legs, trips
from fareloom.schemas import (
    DATE,
    LEG_EXPORT_SCHEMA,
    STORED_LEGS_SCHEMA,
    TRIPS_SCHEMA,
    build_schema,
)
from fareloom.session import checkpoint, with_min_shuffle_partitions
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import CSV, Dataset, Inputs, Outputs

RUN_PARTITION_COLUMNS = ("run_date", "run_id")


def _append_in_two_batches(
    table: Dataset, df: DataFrame, is_first_batch: Column
) -> DataFrame:
    table.append(df.where(is_first_batch))
    table.append(df.where(~is_first_batch))
    return table.read()


def append_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_at: dt.date = dt.date(2026, 3, 1),
) -> DataFrame:
    """Append the legs to a CSV export, first those saved before ``split_at``, then the rest."""
    table = Outputs(spark, output_dir).dataset(
        "legs_csv", LEG_EXPORT_SCHEMA, file_format=CSV
    )
    is_first_batch = F.col("saved_at") < utc_midnight(split_at)
    return _append_in_two_batches(table, Inputs(spark, data_dir).legs, is_first_batch)


def append_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    split_at: dt.date = dt.date(2026, 5, 1),
) -> DataFrame:
    """Append the trips to a CSV export, first those departing before ``split_at``, then the rest."""
    table = Outputs(spark, output_dir).dataset(
        "appended_trips_csv", TRIPS_SCHEMA, file_format=CSV
    )
    trips_df = checkpoint(
        trips.build_round_trips(Inputs(spark, data_dir).legs, settings)
    )
    return _append_in_two_batches(
        table, trips_df, F.col("depart_date") < F.lit(split_at)
    )


def write_trips_sorted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the CSV export of all trips, sorted by ascending price across files in name order.

    Nothing is written if there are no trips.
    """
    ranked_trips_df = trips.assign_trip_positions(
        trips.build_round_trips(Inputs(spark, data_dir).legs, settings)
    )
    if ranked_trips_df.isEmpty():
        return ranked_trips_df
    return (
        Outputs(spark, output_dir)
        .publish("sorted_trips_csv", ranked_trips_df, file_format=CSV)
        .read()
    )


def legs_by_run(outputs: Outputs) -> Dataset:
    """Return the legs dataset partitioned by run date and run ID."""
    return outputs.dataset(
        "legs_by_run",
        build_schema(STORED_LEGS_SCHEMA, run_date=DATE),
        partition_by=RUN_PARTITION_COLUMNS,
    )


def run_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_runs: Sequence[int] = (),
) -> DataFrame:
    """Write the legs partitioned by run date and run ID, and return a per-run inventory.

    Each day's last run is the most likely to have still been in progress, so its partition is
    overwritten before the table is published. If ``only_runs`` is set, only those runs are
    replaced in the existing table.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    dated_legs_df = legs.with_run_date(inputs.legs, inputs.runs)
    table = legs_by_run(outputs)
    if only_runs:
        is_selected_run = F.col("run_id").isin([int(run_id) for run_id in only_runs])
        table.set_aside(
            table.read().where(is_selected_run).select(*RUN_PARTITION_COLUMNS)
        )
        table.append(table.gathered(dated_legs_df.where(is_selected_run)))
        return legs.build_run_inventory(table.read())
    outputs.publish(
        "legs_of_unlisted_runs", inputs.legs.join(inputs.runs, "run_id", "left_anti")
    )
    stored_runs_df = legs.with_run_date(
        inputs.legs.select("run_id").distinct(), inputs.runs
    )
    last_runs_df = stored_runs_df.groupBy("run_date").agg(
        F.max("run_id").alias("run_id")
    )
    # Small enough to broadcast: one row per calendar day.
    last_run_legs_df = dated_legs_df.join(
        F.broadcast(last_runs_df), list(RUN_PARTITION_COLUMNS), "left_semi"
    )
    with table.replacement() as staging_table:
        staging_table.append(staging_table.gathered(dated_legs_df))
        staging_table.overwrite_partitions(staging_table.gathered(last_run_legs_df))
    return legs.build_run_inventory(table.read())


def compact_legs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the legs, dropping the duplicate and superseded search results left by restarts."""
    # Nearly every leg is re-sorted after each shuffle, so shuffles need as many tasks as the scan.
    sort_session = with_min_shuffle_partitions(
        spark, Inputs(spark, data_dir).leg_splits
    )
    compacted_df = legs.compact_legs(Inputs(sort_session, data_dir).legs)
    return Outputs(spark, output_dir).publish("compacted_legs", compacted_df).read()
