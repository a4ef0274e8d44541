"""Check jobs against hand-computed results for ties, nulls and boundary values."""

from __future__ import annotations

import datetime as dt

import pytest

from fareloom.plans import analytics, award_search, ingest, pairing, storage
from tests.rows import (
    DESTINATIONS,
    at,
    make_award,
    make_leg,
    may_date,
    make_offer,
    make_response,
    run,
    make_search,
    values,
    write_inputs,
)

MAX_LONG = 2**63 - 1
COZUMEL = {"destination": "CZM", "city_name": "Cancun"}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given legs and other input tables."""
    return lambda job, legs=(), **tables: job(
        spark, write_inputs(tmp_path, stored_legs=legs, **tables)
    )


def out(leg_id: int, day: int, price: int, **overrides) -> dict:
    return make_leg(leg_id, "outbound", day, price, **overrides)


def make_return_leg(leg_id: int, day: int, price: int, **overrides) -> dict:
    return make_leg(leg_id, "return", day, price, **overrides)


def test_fare_calendar(result):
    legs = [
        out(1, 1, 0),
        out(2, 20, 5),
        make_return_leg(3, 3, 1),
        make_return_leg(4, 4, 30),
        make_return_leg(5, 7, 30),
        make_return_leg(6, 8, 1),
    ]
    assert values(result(pairing.fare_calendar, legs)) == [
        (1, "CUN", may_date(1), 0, 30, None, None, 30, 30, 3),
        (1, "CUN", may_date(20), 5, None, None, None, None, None, None),
    ]


def test_trips_and_unpaired_departures_cover_all_trip_lengths_on_price_overflow(result):
    legs = [out(1, 1, 9), make_return_leg(2, 4, MAX_LONG)]
    statuses = [(5, "error"), (5, "error"), (6, "error"), (6, None)]
    ledger = [make_search("return", day, status=status) for day, status in statuses]
    unpaired_df = result(pairing.unpaired_departures, legs, progress_keys=ledger)
    assert values(unpaired_df, "trip_days", "reason") == [
        (4, "failed"),
        (5, "no_flights"),
        (6, "not_searched"),
    ]
    assert values(result(pairing.match_returns, legs), "trip_days", "total_price") == [
        (3, None)
    ]


def test_overflowed_total_price_never_ranks_as_cheapest(result):
    legs = [
        out(1, 1, 9),
        out(2, 2, 9),
        make_return_leg(3, 4, MAX_LONG),
        make_return_leg(4, 5, 1),
        make_return_leg(5, 5, MAX_LONG, **COZUMEL),
    ]
    assert values(result(pairing.top_trips, legs), "rank", "total_price") == [
        (1, 10),
        (2, 10),
        (3, None),
    ]
    assert values(result(pairing.same_carrier_trips, legs), "total_price") == [10]
    assert values(result(pairing.price_duration_frontier, legs), "total_price") == [10]
    assert values(result(pairing.flexible_date_savings, legs), "best_price") == [
        10,
        10,
        10,
    ]
    ranked_pairs = values(
        result(pairing.alternative_leg_pairs, legs), "rank", "total_price"
    )
    assert ranked_pairs == [(1, 10), (1, 10), (2, None)]


def test_flexible_date_savings(result):
    price_by_day = {1: 50, 2: 90, 3: 50, 6: 70, 7: 60}
    legs = [
        row
        for day, price in price_by_day.items()
        for row in (out(day, day, price), make_return_leg(-day, day + 3, 0))
    ]
    result_df = result(pairing.flexible_date_savings, legs).where("trip_days = 3")
    assert values(result_df, "depart_date", "best_depart_date", "saving") == [
        (may_date(1), may_date(1), 0),
        (may_date(2), may_date(1), 40),
        (may_date(3), may_date(3), 0),
        (may_date(6), may_date(3), 20),
        (may_date(7), may_date(7), 0),
    ]


def test_budget_carrier_premium(result):
    legs = [
        out(1, 1, 100, airline=None),
        *[make_return_leg(2, 4, 10, airline="Spirit"), make_return_leg(3, 4, 10)],
        *[
            make_return_leg(4, 5, 5, airline="Aero, FRONTIER"),
            make_return_leg(5, 5, 30),
        ],
        make_return_leg(6, 6, 1, airline="spirit"),
    ]
    assert values(result(pairing.budget_carrier_premium, legs)) == [
        (1, "CUN", 3, 1, 1, 101, 110, 12.5)
    ]


def test_nonstop_daytime_trips(result):
    legs = [
        out(1, 1, 10, departure_time="7:59 AM"),
        out(2, 1, 20, departure_time=None),
        out(3, 1, 30, departure_time="9:00 AM", stops=-1),
        out(5, 1, 40, departure_time="12:00 PM"),
        out(4, 1, 40, departure_time="08:00 AM on Fri"),
        make_return_leg(6, 4, 1, departure_time="6:00 PM"),
        make_return_leg(7, 4, 2, departure_time="5:59 PM"),
    ]
    assert values(result(pairing.nonstop_daytime_trips, legs)) == [
        (1, "CUN", may_date(1), 3, 4, 7, 42, 31)
    ]


def test_open_jaw_trips(result):
    legs = [
        out(1, 1, 10),
        out(2, 1, 5, **COZUMEL),
        make_return_leg(3, 7, 20),
        make_return_leg(4, 7, 15, **COZUMEL),
    ]
    legs += [
        out(5, 20, 0),
        make_return_leg(6, 23, 7, **COZUMEL),
        make_return_leg(7, 22, 1, **COZUMEL),
    ]
    assert values(result(pairing.open_jaw_trips, legs)) == [
        (1, "Cancun", may_date(1), 6, "CUN", "CZM", 25, 20),
        (1, "Cancun", may_date(20), 3, "CUN", "CZM", 7, None),
    ]


def test_same_carrier_trips(result):
    legs = [
        out(1, 2, 10, airline=" AÉRO "),
        out(2, 1, 10, airline="Aéro"),
        out(3, 1, 1, airline=None),
    ]
    legs += [
        make_return_leg(4, 7, 5, airline="aéro"),
        make_return_leg(5, 7, 1, airline="Aéro, Jet"),
        make_return_leg(6, 7, 1, airline=None),
    ]
    assert values(result(pairing.same_carrier_trips, legs)) == [
        (1, "CUN", "aéro", may_date(1), 6, 15, 2)
    ]


def test_alternative_leg_pairs(result):
    legs = [
        out(1, 1, 10, airline=None),
        out(2, 1, 10, airline=None),
        out(3, 1, 10),
        out(4, 1, 11),
    ]
    result_df = result(
        pairing.alternative_leg_pairs,
        [*legs, make_return_leg(5, 7, 1), make_return_leg(6, 4, 1)],
    )
    assert values(
        result_df, "rank", "outbound_leg_id", "return_leg_id", "total_price"
    ) == [
        (1, 1, 6, 11),
        (2, 3, 6, 11),
        (3, 1, 5, 11),
        (4, 3, 5, 11),
        (5, 4, 6, 12),
    ]


def test_price_duration_frontier(result):
    flights = [(1, 10.0), (2, 0.0), (50, 9.99), (80, 2.0), (80, 3.0), (90, 2.0)]
    legs = [
        out(n, 1, price, duration_hrs=hours) for n, (price, hours) in enumerate(flights)
    ]
    legs += [
        make_return_leg(8, 5, 10, duration_hrs=1.0),
        make_return_leg(9, 4, 10, duration_hrs=1.0, airline=None),
    ]
    assert values(result(pairing.price_duration_frontier, legs)) == [
        (1, "CUN", 60, 659, may_date(1), 3),
        (1, "CUN", 90, 180, may_date(1), 3),
    ]


def make_fare_observation(leg_id: int, day: int, price: int, **overrides) -> dict:
    return out(leg_id, 1, price, saved_at=at(days=day), **overrides)


def test_fare_history(result):
    fares = [
        (5, 100),
        (1, 100),
        (1, 100),
        (2, 100),
        (3, 0),
        (4, 80),
        (4, 90),
        (6, 100),
        (7, 100),
    ]
    result_df = result(
        analytics.fare_history,
        [make_fare_observation(n, *fare) for n, fare in enumerate(fares)],
    )
    assert values(result_df, *result_df.columns[4:]) == [
        (at(days=1), at(days=4), 100, None, 2),
        (at(days=4), at(days=5), 80, 100, 1),
        (at(days=5), None, 100, 80, 3),
    ]


def test_current_fares_upsert(result):
    legs = [
        make_fare_observation(1, 5, 90, airline=None),
        make_fare_observation(5, 5, 90),
        make_fare_observation(9, 1, 10, run_id=2),
        make_fare_observation(8, 9, 0),
    ]
    result_df = result(analytics.current_fares_upsert, legs)
    assert values(result_df, *result_df.columns[4:]) == [
        (at(days=5), 90, 1, 1, None, at(days=1))
    ]


def test_latest_round_trips(result):
    legs = [
        make_fare_observation(1, 1, 10),
        make_fare_observation(2, 3, 60),
        make_fare_observation(3, 3, 60, airline=None),
        make_fare_observation(4, 4, 0),
    ]
    legs += [
        make_return_leg(5, 7, 5, run_id=2, saved_at=at(days=2)),
        make_return_leg(6, 8, 1),
        make_return_leg(7, 4, 1, origin="JFK"),
    ]
    result_df = result(analytics.freshest_round_trips, legs)
    assert values(result_df) == [("BOS", "CUN", may_date(1), 6, 60, 5, 65, at(days=2))]


def test_run_to_run_changes(result):
    legs = [out(day, day, 50) for day in (1, 2, 3, 4)]
    legs += [
        out(-day, day, price, run_id=2)
        for day, price in [(2, 50), (3, 0), (4, 51), (5, 7)]
    ]
    result_df = result(analytics.run_to_run_changes, legs)
    assert values(result_df, *result_df.columns[4:]) == [
        (may_date(1), 1, None, 50, "gone"),
        (may_date(3), 1, 0, 50, "cheaper"),
        (may_date(4), 1, 51, 50, "dearer"),
        (may_date(5), 1, 7, None, "new"),
    ]


def test_compact_legs(result):
    legs = [
        make_fare_observation(9, 1, 1),
        make_fare_observation(3, 2, 50, airline=None),
        make_fare_observation(2, 2, 50, airline=None),
    ]
    legs += [
        make_fare_observation(4, 2, 50, airline=""),
        make_fare_observation(5, 1, 1, run_id=2),
    ]
    assert values(result(storage.compact_legs, legs), "leg_id") == [2, 4, 5]


def test_cash_versus_miles(result):
    offers = [
        make_award(1, 0),
        make_award(2, None),
        make_award(3, 100, duration_hrs=10.0),
        make_award(5, 8000),
    ]
    offers += [make_award(4, 8000, saved_at=at(days=2)), make_award(6, 9000, day=2)]
    legs = [
        make_fare_observation(1, 1, 10),
        make_fare_observation(2, 2, 200),
        make_fare_observation(3, 2, 300),
        make_fare_observation(4, 3, 1),
    ]
    result_df = result(award_search.cash_versus_miles, legs, award_offers=offers)
    assert values(result_df, *result_df.columns[4:]) == [
        (4, 8000, at(days=2), 200, 2.5),
        (6, 9000, None, None, None),
    ]


def test_carrier_share(result):
    legs = [
        out(1, 1, 10, airline="Aero, JET,"),
        out(2, 1, 10, airline=" jet"),
        out(3, 1, 11, airline="Sky"),
    ]
    legs += [out(4, 2, 0, airline=None), out(5, 2, 10)]
    assert values(result(analytics.carrier_share, legs)) == [
        ("CUN", "aero", 2, 1, 0.5),
        ("CUN", "jet", 1, 1, 0.5),
        ("CUN", "sky", 1, 0, 0.0),
    ]


def test_fare_rollup(result):
    legs = [out(1, 31, 0), out(2, 31, 30, stops=1), out(3, 32, 30, stops=-1, run_id=2)]
    assert values(result(analytics.fare_rollup, legs)) == [
        ("destination", "CUN", None, None, 3, 2, 0, 20.0, 0.5),
        ("month", "CUN", "BOS", may_date(1), 2, 1, 0, 15.0, 0.5),
        ("month", "CUN", "BOS", may_date(32), 1, 1, 30, 30.0, None),
        ("route", "CUN", "BOS", None, 3, 2, 0, 20.0, 0.5),
        ("total", None, None, None, 3, 2, 0, 20.0, 0.5),
    ]


def test_fare_outliers(result):
    prices = [0, 24, 25, *[99] * 8, *[101] * 8, 400, 401]
    legs = [out(n, 1, price, airline=None) for n, price in enumerate(prices)]
    legs += [make_return_leg(100 + n, 1, price) for n, price in enumerate(prices[:-1])]
    outliers = values(
        result(analytics.fare_outliers, legs), "price", "median_price", "side"
    )
    assert outliers == [(0, 100.0, "low"), (24, 100.0, "low"), (401, 100.0, "high")]


def test_failure_streaks(result):
    responses = [
        make_response(n, None, error_text="", day=n % 2)
        for n in (1, 2, 3, 4, 6, 7, 8, 9, 99, 99)
    ]
    responses.append(make_response(5, [], fetched_at=at(minutes=6)))
    result_df = result(ingest.failure_streaks, search_responses=responses)
    assert values(result_df) == [(1, 6, at(minutes=6), at(minutes=99), 5, 2)]


def test_retry_yield(result):
    responses = [
        make_response(1, None, error_text=""),
        make_response(2, [], day=2),
        make_response(3, [make_offer()], day=3),
    ]
    responses += [
        make_response(n, [make_offer()], attempt=4, error_text="slow")
        for n in (4, 5, 5)
    ]
    responses.append(make_response(6, [make_offer()], attempt=4, day=3))
    assert values(result(ingest.retry_yield, search_responses=responses)) == [
        ("CUN", 1, 3, 1, 1, 1, 1, 1 / 3),
        ("CUN", 4, 3, 3, 0, 0, 1, 1.0),
    ]


def test_reusable_fares(result):
    one_microsecond = dt.timedelta(microseconds=1)
    legs = [
        make_fare_observation(1, -3, 70),
        make_fare_observation(2, -3, 70),
        out(3, 1, 1, saved_at=at() + one_microsecond),
    ]
    legs += [
        out(4, 2, 5, saved_at=at(days=-3) - one_microsecond),
        make_return_leg(5, 8, 40),
        make_return_leg(6, 7, 0),
    ]
    result_df = result(
        analytics.reusable_fares, legs, search_runs=[run(7)], destinations=DESTINATIONS
    )
    assert values(result_df, "flight_date", "fare", "age_hours") == [
        (may_date(1), 70, 72.0),
        (may_date(8), 40, 0.0),
    ]


def test_deal_ratings(result):
    legs = [out(1, 1, 10), make_return_leg(2, 4, 0), make_return_leg(3, 5, 20)]
    legs += [
        out(4, 1, 30, run_id=2),
        make_return_leg(5, 4, 0, run_id=2),
        make_return_leg(6, 5, MAX_LONG, run_id=2),
    ]
    legs += [out(7, 1, 1, run_id=3), make_return_leg(8, 4, 1, run_id=3)]
    result_df = result(analytics.deal_ratings, legs, search_runs=[run(1), run(2)])
    assert values(result_df, "run_id", "rank", *result_df.columns[-4:]) == [
        (1, 1, 10, 4, 0.75, True),
        (1, 2, 30, 4, 0.25, False),
        (2, 1, 30, 4, 0.25, False),
        (2, 2, None, 4, 0.0, False),
    ]
