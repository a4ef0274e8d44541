from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from fareloom.functions import carriers, dates, html, offer_text, strict_json, text
from fareloom.schemas import (
    TIMESTAMP,
    LONG,
    SEARCH_KEY_SCHEMA,
    SEARCH_RUNS_SCHEMA,
    STRING,
    build_schema,
)
from tests.rows import at, make_df, run, make_search, values


def apply_column_function(function, inputs, data_type=STRING) -> dict:
    df = make_df([{"value": value} for value in inputs], build_schema(value=data_type))
    return dict(values(df.withColumn("result", function(F.col("value")))))


def test_parses_duration_hours():
    expected = {
        "6 hr 25 min": 6.42,
        "6 hr": 6.0,
        "55 min": 0.92,
        "9 hr 59 min": 9.98,
        "6hr5min": 6.08,
        "6\N{NO-BREAK SPACE}hr": 6.0,
        "n/a": 0.0,
        "6 hours": 0.0,
        "6 HR": 0.0,
        "1 day 2 hr": 2.0,
        "1.5 hr": 5.0,
        "9" * 20 + " hr 30 min": 0.5,
        "": None,
        None: None,
    }
    assert (
        apply_column_function(
            lambda col: F.round(offer_text.parse_duration_hours(col), 2), expected
        )
        == expected
    )


def test_parses_price_amount():
    expected = {
        "$507": 507,
        "$1,234": 1234,
        "$199.99": 199,
        "€89": 89,
        "0": 0,
        "2 for $300": 2,
        "Price unavailable": None,
        "Sorry, only $215": None,
        "9" * 20: None,
        "": None,
        None: None,
    }
    assert apply_column_function(offer_text.price_amount, expected) == expected


def test_parses_stop_count():
    expected = {
        "0": 0,
        "+2": 2,
        "-1": -1,
        " -1": 1,
        "NONSTOP": 0,
        "2 stops": 2,
        "1 nonstop": 0,
    }
    expected |= dict.fromkeys(["Unknown", "non-stop", "9" * 11, "", None], -1)
    assert apply_column_function(offer_text.stop_count, expected) == expected


def test_parses_hour_of_day():
    expected = {
        "12:00 AM": 0,
        "08:05 AM on Fri": 8,
        "12:00 PM": 12,
        "5:59\N{THIN SPACE}PM": 17,
    }
    expected |= dict.fromkeys(
        ["13:00 PM", "0:10 AM", "9:60 AM", "9:00 am", "9:00AM", "", None]
    )
    assert apply_column_function(offer_text.hour_of_day, expected) == expected


def test_iso_date_requires_valid_date_in_strict_format():
    expected = {"2024-02-29": dt.date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2026-02-29", "2026-5-1", " 2026-05-01", "2026-05-01\n", "2026", ""]
    )
    assert apply_column_function(dates.iso_date, expected) == expected


def test_utc_date_ignores_session_time_zone():
    timestamps = [at(), at(microseconds=-1), at(days=-30_000, microseconds=-1)]
    assert apply_column_function(dates.utc_date, timestamps, TIMESTAMP) == {
        ts: ts.date() for ts in timestamps
    }


def test_formats_price_labels():
    expected = {0: "$0", 999: "$999", 1234: "$1,234", 2**63 - 1: f"${2**63 - 1:,}"}
    assert apply_column_function(text.price_label, expected, LONG) == expected


def test_carrier_matching_is_literal_and_ascii_case_insensitive():
    expected = {
        "Jet, SPIRITED": True,
        "a.b (x)": True,
        "aXb (x)": False,
        "Espírito": False,
    }
    expected[None] = False
    carrier_names = ["Spirit", "A.B (x)"]
    assert (
        apply_column_function(
            lambda col: carriers.matches_any_carrier(col, carrier_names), expected
        )
        == expected
    )
    assert apply_column_function(
        lambda col: carriers.matches_any_carrier(col, []), ["Spirit"]
    ) == {"Spirit": False}


def test_parse_json_array_matches_stdlib_strictness():
    # Concatenate synthetic fragments at random to produce mostly malformed JSON.
    fragments = [
        "[",
        "[",
        "]",
        "]",
        ",",
        '"',
        '"end"',
        '["end"]',
        "1",
        "01",
        "1.",
        "-",
        "NaN",
        "null",
    ]
    fragments += [
        '{"a":1,"a":2}',
        "{",
        "}",
        "'x'",
        "\\",
        '"\\""',
        '"\\x"',
        '"\t"',
        " ",
        "\n",
        "/**/",
    ]
    rng = random.Random(0)
    inputs = {
        "[" + "".join(rng.choices(fragments, k=rng.randrange(5))) + "]"
        for _ in range(8_000)
    }
    inputs |= {"", "null", '"[]"', "{}", '[1],["end"]]', '[1]], "x": [[2]'}

    def get_expected_size(document: str) -> int | None:
        try:
            parsed = json.loads(document, parse_constant=int)
        except ValueError:
            return None
        return len(parsed) if isinstance(parsed, list) else None

    actual = apply_column_function(
        lambda col: F.array_size(strict_json.parse_json_array(col)), inputs
    )
    assert actual == {document: get_expected_size(document) for document in inputs}


def test_shrink_page_matches_reference_regex():
    fragments = [
        "<script",
        "<style",
        ">",
        "</script>",
        "</style>",
        "<SCRIPT>",
        "x",
        "$1",
        " ",
        "\n",
    ]
    fragments.append("\N{NO-BREAK SPACE}")
    rng = random.Random(0)
    pages = {"".join(rng.choices(fragments, k=12)) for _ in range(3_000)}

    def shrink_with_regex(page: str) -> str:
        for tag in ("script", "style"):
            page = re.sub(rf"(?s)<{tag}[^>]*>.*?</{tag}>", "", page)
        return re.sub(r"\s+", " ", page)

    assert apply_column_function(html.shrink_page, pages) == {
        page: shrink_with_regex(page) for page in pages
    }
