"""Test that skipping long prose during flight extraction does not lose any fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from fareloom.functions import html
from tests.rows import values

# Synthetic test data.
PROSE = "lorem ipsum dolor sit amet " * 20
FIELD_SAMPLES = [
    "n/a as it is not yet in 6:05 PM",
    "7:15am+1",
    "2 hours 5 minutes",
    "1 connection",
    "nonstop",
    "12.5 k points",
    f"9{',' * 90} miles",
    "ab 12 / cde 345",
    "XY 77",
]


def test_digit_context_yields_same_fields_as_full_text(spark):
    texts = [
        (f"{PROSE[:gap]} {first_field} {PROSE[:gap]} {second_field} {PROSE[:gap]}",)
        for first_field in FIELD_SAMPLES
        for second_field in FIELD_SAMPLES
        for gap in (0, 30, 45, 60, 64, 500)
    ]
    text, digit_context = F.col("text"), F.col("gist")
    df = spark.createDataFrame(texts, "text string").withColumn(
        "gist", html.extract_digit_context(text)
    )
    fields_match = html.extract_flight_details(text, text).eqNullSafe(
        html.extract_flight_details(text, text, digit_context)
    )
    assert values(df.select(fields_match)) == [True] * len(texts)
    assert max(map(len, values(df, "gist"))) < 400
