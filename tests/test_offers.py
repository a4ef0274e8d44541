from __future__ import annotations

import json

from fareloom import DEFAULTS, Settings, schemas
from fareloom.operators import offers, responses
from fareloom.sources.landing import read_landed_responses
from tests.rows import DESTINATIONS, at, make_df, make_offer, make_response, values

# Each case is a list of offers and the expected outcome for each offer.
CASES = [
    ([make_offer(), make_offer(arrival="9:30 AM")], ["kept", "leg_duplicate"]),
    ([make_offer("$1,234"), make_offer("$1234")], ["kept", "leg_duplicate"]),
    ([make_offer(duration="11 hr"), make_offer()], ["too_long", "raw_duplicate"]),
    (
        [make_offer(duration="11 hr"), make_offer(arrival="9:30 AM")],
        ["too_long", "kept"],
    ),
    (
        [make_offer(duration="10 hr"), make_offer("$0", duration="varies")],
        ["too_long", "kept"],
    ),
    ([make_offer("Sorry, none"), None, make_offer(duration="")], ["unparsed"] * 3),
    (
        [make_offer(stops="2 stops"), make_offer("$5", stops="Unknown")],
        ["too_many_stops", "kept"],
    ),
    (
        [make_offer(name=None), make_offer(name=""), make_offer(name=None)],
        ["kept", "kept", "raw_duplicate"],
    ),
]


def landed(*rows):
    return make_df(list(rows), schemas.SEARCH_RESPONSES_SCHEMA)


def make_destinations_df():
    return make_df(DESTINATIONS, schemas.DESTINATIONS_SCHEMA)


def normalize_responses(*rows, settings=DEFAULTS):
    return offers.normalize_offers(landed(*rows), make_destinations_df(), settings)


def test_each_offer_is_kept_or_dropped_by_first_failing_rule():
    rows = [
        make_response(case_id, offer_list, run_id=case_id)
        for case_id, (offer_list, _) in enumerate(CASES)
    ]
    kept_rows = [
        (*key, "kept")
        for key in values(normalize_responses(*rows), "run_id", "offer_seq")
    ]
    dropped_df = offers.find_dropped_offers(landed(*rows), make_destinations_df())
    assert sorted(kept_rows + values(dropped_df, "run_id", "offer_seq", "fate")) == [
        (case_id, offer_seq, outcome)
        for case_id, (_, outcomes) in enumerate(CASES)
        for offer_seq, outcome in enumerate(outcomes)
    ]


def test_uses_first_attempt_with_offers_even_if_all_are_filtered_out():
    legs_df = normalize_responses(
        make_response(1, []),
        make_response(2, [make_offer("$3")], attempt=3),
        make_response(3, [make_offer("$2")], attempt=2),
        make_response(3, [make_offer("$2")], attempt=2),
        make_response(4, [make_offer(duration="12 hr")], day=2),
        make_response(5, [make_offer()], day=2, attempt=2),
        make_response(6, [make_offer()], day=3, attempt=4),
    )
    assert values(legs_df, "price") == [2]


def test_stop_duration_and_attempt_limits_are_configurable():
    lenient_settings = Settings(max_stops=None, max_duration_hrs=13, max_attempts=4)
    response = make_response(1, [make_offer(duration="12 hr", stops="3")], attempt=4)
    assert values(
        normalize_responses(response, settings=lenient_settings),
        "duration_hrs",
        "stops",
    ) == [(12.0, 3)]


def test_ranking_is_stable_and_sorts_null_prices_last():
    offer_list = [
        make_offer("$500"),
        make_offer(None),
        make_offer("$200"),
        make_offer("$350"),
        make_offer("$200"),
    ]
    parsed_df = offers.parse_offers(
        offers.project_offers(landed(make_response(1, offer_list)))
    )
    ranked = values(offers.rank_by_price(parsed_df), "position", "offer_seq")
    assert ranked == [(1, 2), (2, 4), (3, 3), (4, 0), (5, 1)]


def test_search_fails_only_if_no_attempt_succeeds():
    failed_df = responses.find_failed_searches(
        landed(
            make_response(1, None, error_text="first"),
            make_response(2, None, error_text="", attempt=2),
            make_response(2, None, error_text="", attempt=2),
            make_response(3, [], attempt=3),
            make_response(4, None, error_text="passing", day=2),
            make_response(5, [make_offer()], attempt=2, day=2),
            make_response(6, [], day=3),
        )
    )
    assert values(failed_df, "error_count", "error_text", "failed_at") == [
        (2, "", at(minutes=2))
    ]


def test_quarantines_malformed_landing_records(spark, tmp_path):
    valid_response = make_response(1, [make_offer(" $1 ", name=""), None])
    line = json.dumps(valid_response, default=lambda value: value.isoformat())
    # Synthetic corrupt records: a truncated line, a type mismatch and missing key fields.
    malformed_lines = [
        line[:-20],
        line.replace('"attempt": 1', '"attempt": "one"'),
        '{"response_id": 2}',
    ]
    (tmp_path / "landed.json").write_text("\n".join([line, "", *malformed_lines]))
    result = read_landed_responses(spark, str(tmp_path))
    assert values(result.responses, "fetched_at", "offers") == [
        (at(minutes=1), valid_response["offers"])
    ]
    assert values(result.unreadable, "text") == sorted(malformed_lines)
