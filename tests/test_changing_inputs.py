"""Tests for rerunning jobs against existing output after their inputs or settings change."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fareloom import Settings, cli, schemas
from fareloom.plans import backfills, coverage, pairing
from fareloom.sources import Inputs
from fareloom.streaming.legs import CityDealsJob, PriceDropAlertsJob
from fareloom.streaming.responses import LegIngestJob
from tests.feeding import process_batches
from tests.rows import (
    DESTINATIONS,
    get_file_mtimes,
    make_df,
    make_leg,
    make_offer,
    make_response,
    run,
    values,
    write_parquet_file,
    write_inputs,
)
from tests.stopping import crash_before_write

DESTINATIONS_WITH_LISBON = [
    *DESTINATIONS,
    {"destination": "LIS", "city_name": "Lisbon"},
]


def test_stream_processes_new_file_with_old_mtime(spark, tmp_path, outputs):
    for file_number, days_old in enumerate([0, 400], 1):
        path = tmp_path / f"in/stored_legs.parquet/{file_number}.parquet"
        write_parquet_file(
            path, [make_leg(file_number, "return", 1, 9)], schemas.STORED_LEGS_SCHEMA
        )
        mtime = (dt.datetime.now() - dt.timedelta(days=days_old)).timestamp()
        os.utime(path, (mtime, mtime))
        args = (spark, str(tmp_path / "in"), outputs.folder)
        summary_df = backfills.stream_search_summary(*args, in_place=True)
        assert values(summary_df, "leg_count") == [file_number]


@pytest.mark.parametrize(
    "job, harmless, other, rule",
    [
        (
            CityDealsJob,
            Settings(max_stops=None),
            Settings(trip_lengths=(7,)),
            "trip_lengths",
        ),
        (PriceDropAlertsJob, 10, 50, "min_percent"),
    ],
)
def test_stream_rejects_resume_with_incompatible_settings(
    outputs, job, harmless, other, rule
):
    legs = [make_leg(1, "outbound", 1, 100), make_leg(2, "return", 4, 50)]
    initial_result = values(process_batches(job(outputs), legs))
    with pytest.raises(ValueError, match=rule):
        process_batches(job(outputs, other), [])
    assert values(process_batches(job(outputs, harmless), [])) == initial_result


def test_offers_are_deferred_until_destination_is_added(spark, outputs):
    def make_lisbon_response(response_id: int, day: int, attempt: int) -> dict:
        offers = [make_offer(f"${response_id}")]
        return make_response(
            response_id, offers, destination="LIS", day=day, attempt=attempt
        )

    job = LegIngestJob(outputs, make_df(DESTINATIONS, schemas.DESTINATIONS_SCHEMA))
    process_batches(
        job,
        [
            make_response(1, [make_offer("$1")]),
            make_lisbon_response(2, 1, 2),
            make_lisbon_response(3, 2, 2),
        ],
    )
    assert values(
        process_batches(
            job, [make_lisbon_response(4, 1, 3), make_lisbon_response(5, 2, 1)]
        ),
        "price",
    ) == [1]

    job = LegIngestJob(
        outputs, make_df(DESTINATIONS_WITH_LISBON, schemas.DESTINATIONS_SCHEMA)
    )
    for output_name in ("live_legs", "live_ledger"):
        crash_before_write(output_name, job.result)
    expected = [("Cancun", 1), ("Lisbon", 2), ("Lisbon", 5)]
    assert values(job.result(), "city_name", "price") == expected
    assert values(spark.read.parquet(outputs.path("live_legs/version=1")), "price") == [
        1,
        2,
        5,
    ]
    mtimes_before = get_file_mtimes(outputs.path("live_legs"))
    job.result()
    assert get_file_mtimes(outputs.path("live_legs")) == mtimes_before
    assert values(process_batches(job, [make_lisbon_response(6, 1, 1)]), "price") == [
        1,
        5,
        6,
    ]


def test_load_includes_streamed_legs_for_added_destination(spark, tmp_path, outputs):
    offers = [make_offer("$5", duration="11 hr"), make_offer("$6", duration="13 hr")]
    data_dir = write_inputs(
        tmp_path / "in",
        as_folders=True,
        destinations=DESTINATIONS,
        search_runs=[run(destination_codes=["LIS"])],
        search_responses=[make_response(1, offers, destination="LIS")],
    )
    backfills.stream_ingest_legs(
        spark, data_dir, outputs.folder, Settings(max_duration_hrs=12)
    )
    coverage.add_destinations(
        spark, data_dir, outputs.folder, new_destinations=["LIS=Lisbon"]
    )
    for _ in range(2):
        cli.main(["load", "--input", data_dir, "--session", outputs.folder])
    inputs = Inputs(spark, data_dir)
    assert values(inputs.ledger, "status") == ["ok"]
    assert values(inputs.legs, "city_name", "price") == [("Lisbon", 5)]


@pytest.fixture
def merge_trips(spark, tmp_path, outputs):
    """Provide a function that merges trips and returns their run ID, price and change kind."""

    def merge(
        legs: list[dict], responses: tuple = (), settings: Settings = Settings()
    ) -> list[tuple]:
        tables = {
            "stored_legs": legs,
            "search_responses": responses,
            "destinations": DESTINATIONS,
        }
        data_dir = write_inputs(tmp_path / "in", **tables)
        merged_df = pairing.merge_new_trips(spark, data_dir, outputs.folder, settings)
        return values(merged_df, "run_id", "total_price", "change_kind")

    return merge


def make_trip_legs(run_id: int) -> list[dict]:
    outbound = make_leg(10 * run_id, "outbound", 1, 100, run_id=run_id)
    return [outbound, make_leg(10 * run_id + 1, "return", 4, 50, run_id=run_id)]


def test_merge_reflects_changed_legs_and_trip_lengths(merge_trips):
    merge_trips(make_trip_legs(1) + make_trip_legs(2) + make_trip_legs(3))
    updated_legs = [
        *make_trip_legs(1),
        *make_trip_legs(2),
        make_leg(99, "return", 4, 5, run_id=2),
        *make_trip_legs(4),
    ]
    assert merge_trips(updated_legs) == [
        (1, 150, "unchanged"),
        (2, 105, "updated"),
        (4, 150, "inserted"),
    ]
    assert merge_trips(updated_legs, settings=Settings(trip_lengths=(7,))) == []


def test_merge_recovers_from_crash_after_inputs_change(merge_trips):
    responses = [make_response(1, [make_offer("$7")])]
    assert merge_trips(make_trip_legs(1), responses) == [(1, 57, "updated")]
    crash_before_write(
        "merged_trips", merge_trips, make_trip_legs(1) + make_trip_legs(2), responses
    )
    assert merge_trips(make_trip_legs(1) + make_trip_legs(3)) == [
        (1, 150, "updated"),
        (3, 150, "inserted"),
    ]
