"""Test that a job restarted after a crash at any write matches an uninterrupted run."""

from __future__ import annotations

import json

import pytest

from fareloom.plans import award_search, pairing
from fareloom.sources.folders import HadoopPath
from tests.rows import (
    DESTINATIONS,
    at,
    make_leg,
    may_date,
    make_offer,
    make_response,
    run,
    make_search,
    values,
    write_inputs,
)
from tests.stopping import crash_before_write


@pytest.fixture
def data_dir(tmp_path):
    base_page = {"run_id": 2, "destination": "CUN", "attempt": 1, "fetched_at": at()}
    flights = [{"duration_hrs": 12 - miles, "miles_cost": miles} for miles in (9, 1, 7)]
    return write_inputs(
        tmp_path / "in",
        destinations=DESTINATIONS,
        search_runs=[run(1), run(2, fare_type="award")],
        stored_legs=[make_leg(1, "outbound", 1, 100), make_leg(2, "return", 5, 90)],
        progress_keys=[make_search("outbound", 1)],
        search_responses=[
            make_response(1, [make_offer("$1")]),
            make_response(
                2, [make_offer("$50"), make_offer("$60")], direction="return", day=4
            ),
            make_response(3, [make_offer("$70")], direction="return", day=5),
            make_response(4, None, direction="return", day=6, error_text="blocked"),
            make_response(5, [], direction="return", day=7),
        ],
        award_pages=[
            base_page
            | {"fetch_id": 1, "flight_date": may_date(1), "html": "x" * 6_000},
            base_page
            | {"fetch_id": 2, "flight_date": may_date(2), "html": "x" * 5_000},
        ],
        award_replies=[
            {"fetch_id": 1, "replied_at": at(), "reply_text": json.dumps(flights)}
        ],
    )


def test_merge_award_offers_recovers_from_crashes(spark, data_dir, outputs):
    job_args = (spark, data_dir, outputs.folder)
    for table_name in ("award_ledger", "award_offers.parquet"):
        crash_before_write(table_name, award_search.merge_award_offers, *job_args)
    merged_df = award_search.merge_award_offers(*job_args)
    assert values(merged_df, "award_id", "miles_cost") == [(1, 9), (2, 1), (3, 7)]


def test_award_search_recovers_from_crash_and_is_idempotent(spark, data_dir, outputs):
    job_args = (spark, data_dir, outputs.folder)
    crash_before_write("award_ledger", award_search.award_search_run, *job_args)
    for _ in range(2):
        outcomes_df = award_search.award_search_run(*job_args)
        assert values(outcomes_df, "outcome", "offer_count") == [
            ("found", 3),
            ("page_load_failed", 0),
        ]
        assert values(outputs.read("award_offers"), "miles_cost") == [1, 7, 9]
        assert values(outputs.read("failed_award_searches"), "flight_date") == [
            may_date(2)
        ]
        assert values(outputs.read("award_deals"), "rank", "miles_cost") == [
            (1, 7),
            (2, 9),
        ]


def test_merge_new_trips_is_idempotent(spark, data_dir, outputs):
    def run_merge():
        merged_df = pairing.merge_new_trips(spark, data_dir, outputs.folder)
        return values(merged_df, "total_price", "change_kind")

    assert run_merge() == [(150, "inserted"), (170, "updated")]
    assert run_merge() == [(150, "unchanged"), (170, "unchanged")]
