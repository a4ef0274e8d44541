"""Ingest raw provider responses from the JSON Lines files that fetchers land."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.schemas import SEARCH_KEY, SEARCH_RESPONSES_SCHEMA, STRING, build_schema
from fareloom.sources.formats import JSON
from fareloom.sources.inputs import Inputs

_REQUIRED_COLUMNS = ("response_id", *SEARCH_KEY, "attempt", "fetched_at")


class LandedResponses(NamedTuple):
    """Valid parsed ``responses``, plus malformed lines with their source file and raw text."""

    responses: DataFrame
    unreadable: DataFrame


def read_landed_responses(
    spark: SparkSession, paths: str | list[str]
) -> LandedResponses:
    """Parse landed responses and split them into valid and malformed records.

    A line is malformed if it is invalid JSON, has a type mismatch or lacks a required field.
    """
    options = {**JSON.options, "columnNameOfCorruptRecord": "corrupt"}
    response = F.from_json(
        "value", build_schema(SEARCH_RESPONSES_SCHEMA, corrupt=STRING), options
    )
    # Wrap from_json in a generator so each line is parsed once, not once per validated field.
    parsed_df = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("text"),
        F.inline_outer(F.array(response)),
    )
    is_valid = reduce(
        and_,
        [F.col(name).isNotNull() for name in _REQUIRED_COLUMNS],
        F.isnull("corrupt"),
    )
    return LandedResponses(
        responses=parsed_df.where(is_valid).select(*SEARCH_RESPONSES_SCHEMA.names),
        unreadable=parsed_df.where(~is_valid & (F.trim("text") != "")).select(
            "file", "text"
        ),
    )


def load_landed_responses(inputs: Inputs, path: str) -> None:
    """Append the responses at ``path`` to the input directory and quarantine malformed lines.

    Reloading the same files only adds duplicates, which every job ignores.
    """
    landed = read_landed_responses(inputs.spark, path)
    inputs.append("search_responses", landed.responses)
    inputs.append("unreadable_responses", landed.unreadable)
