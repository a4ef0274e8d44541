from __future__ import annotations

from collections import Counter

import pytest

from fareloom import DEFAULTS, Settings, schemas
from fareloom.operators import planning
from fareloom.plans import coverage
from tests.rows import (
    DESTINATIONS,
    at,
    make_df,
    may_date,
    run,
    make_search,
    values,
    write_parquet_file,
)


def compute_coverage_gaps(
    runs, ledger=(), destinations=DESTINATIONS, settings=DEFAULTS
):
    return planning.coverage_gaps(
        make_df(runs, schemas.SEARCH_RUNS_SCHEMA),
        make_df(destinations, schemas.DESTINATIONS_SCHEMA),
        make_df(list(ledger), schemas.LEDGER_SCHEMA),
        settings,
    )


def test_trip_lengths_are_deduplicated_sorted_and_validated():
    assert Settings(trip_lengths=(7, 2, 7)).trip_lengths == (2, 7)
    for invalid_lengths in [(), (0, 3)]:
        with pytest.raises(ValueError):
            Settings(trip_lengths=invalid_lengths)


def test_ten_destinations_for_one_month_require_680_searches():
    codes = [f"D{i}" for i in range(10)]
    destinations = [{"destination": code, "city_name": code} for code in codes]
    gaps_df = compute_coverage_gaps(
        [run(end_date="2026-05-31", destination_codes=codes)], destinations=destinations
    )
    search_counts = Counter(values(gaps_df, "direction", "flight_date"))
    expected = [("outbound", may_date(day)) for day in range(1, 32)]
    expected += [("return", may_date(day)) for day in range(1, 38)]
    assert search_counts == dict.fromkeys(expected, 10) and search_counts.total() == 680


def test_return_dates_extend_by_max_trip_length():
    gaps_df = compute_coverage_gaps(
        [run(end_date="2026-05-01")], settings=Settings(trip_lengths=(1, 2))
    )
    assert values(
        gaps_df, "direction", "flight_date", "from_airport", "to_airport"
    ) == [
        ("outbound", may_date(1), "BOS", "CUN"),
        *[("return", may_date(day), "CUN", "BOS") for day in (1, 2, 3)],
    ]


def test_complete_ledger_has_no_coverage_gaps():
    completed = [make_search("outbound", day) for day in (1, 2)] + [
        make_search("return", d) for d in range(1, 9)
    ]
    assert compute_coverage_gaps([run()], completed).isEmpty()


def test_date_ranges_split_only_at_completed_dates():
    ranges_df = planning.collapse_date_ranges(
        compute_coverage_gaps(
            [run()], [make_search("return", 2), make_search("return", 8)]
        )
    )
    assert values(ranges_df, "direction", "first_date", "last_date", "day_count") == [
        ("outbound", may_date(1), may_date(2), 2),
        ("return", may_date(1), may_date(1), 1),
        ("return", may_date(3), may_date(7), 5),
    ]


def test_fetch_queue_deduplicates_requests_across_runs_and_directions():
    reverse_route_run = run(
        2, origin="CUN", destination_codes=["SJU"], started_at=at(days=-1)
    )
    queue_df = planning.build_shared_fetch_queue(
        compute_coverage_gaps([run(1, origin="SJU"), reverse_route_run])
    )
    first_day_df = queue_df.where(queue_df.flight_date == may_date(1))
    assert values(first_day_df, "from_airport", "run_count", "first_run_id") == [
        ("CUN", 2, 2),
        ("SJU", 2, 2),
    ]


def test_treats_missing_ledger_as_empty_and_reports_invalid_runs(
    spark, tmp_path, outputs
):
    runs = [run(1), run(2, start_date="2026-05-03"), run(3, end_date="soon")]
    write_parquet_file(
        tmp_path / "search_runs.parquet", runs, schemas.SEARCH_RUNS_SCHEMA
    )
    write_parquet_file(
        tmp_path / "destinations.parquet", DESTINATIONS, schemas.DESTINATIONS_SCHEMA
    )
    gaps_df = coverage.coverage_gaps(spark, str(tmp_path), outputs.folder)
    assert values(gaps_df, "run_id") == [1] * 10
    rejected_df = outputs.read("rejected_runs")
    assert values(rejected_df, "run_id", "verdict") == [
        (2, "reversed_range"),
        (3, "bad_date"),
    ]
