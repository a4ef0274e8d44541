"""Submit search requests as new runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.schemas import DESTINATIONS_SCHEMA, SEARCH_RUNS_SCHEMA
from fareloom.sources.folders import exists
from fareloom.sources.inputs import Inputs

# Airport codes and city names to search when a request does not specify destinations.
DEFAULT_DESTINATIONS = {
    "CUN": "Cancun",
    "PUJ": "Punta Cana",
    "SJU": "San Juan",
    "NAS": "Nassau",
    "MBJ": "Montego Bay",
    "AUA": "Aruba",
    "STT": "St. Thomas",
    "GCM": "Grand Cayman",
    "SXM": "St. Maarten",
    "SDQ": "Santo Domingo",
}


@dataclass(frozen=True)
class SearchRequest:
    """Parameters of a flight search. The departure date range is inclusive.

    ``new_destinations`` lists airports not yet in the destinations table, e.g. ``LIS=Lisbon``.
    """

    start_date: dt.date = dt.date(2026, 5, 1)
    end_date: dt.date = dt.date(2026, 5, 31)
    origin: str = "BOS"
    destination_codes: tuple[str, ...] = tuple(DEFAULT_DESTINATIONS)
    new_destinations: tuple[str, ...] = ()
    adults: int = 2
    children: int = 0
    fare_type: str = "cash"

    def __post_init__(self) -> None:
        if self.start_date > self.end_date:
            raise ValueError(
                f"The range {self.start_date} to {self.end_date} is reversed"
            )


def parse_destinations(spark: SparkSession, entries: Sequence[str]) -> DataFrame:
    """Parse entries like ``LIS=Lisbon`` into a DataFrame, keeping the last entry for each code."""
    city_by_code = dict(entry.partition("=")[::2] for entry in entries)
    if not all([*city_by_code, *city_by_code.values()]):
        raise ValueError(
            f"Write each new destination as CODE=City, not as in {list(entries)}"
        )
    codes, cities = (
        F.lit(list(values)).cast("array<string>")
        for values in (city_by_code, city_by_code.values())
    )
    return (
        spark.range(1)
        .select(F.inline(F.arrays_zip(codes, cities)))
        .toDF(*DESTINATIONS_SCHEMA.names)
    )


def add_missing_destinations(inputs: Inputs, destinations_df: DataFrame) -> None:
    """Append the airports in ``destinations_df`` that are not yet in the destinations table."""
    if exists(inputs.spark, inputs.path("destinations")):
        destinations_df = destinations_df.join(
            inputs.destinations, "destination", "left_anti"
        )
    if not destinations_df.isEmpty():
        inputs.append("destinations", destinations_df.coalesce(1))


def submit(inputs: Inputs, request: SearchRequest) -> int:
    """Append ``request`` to the runs table under the next run ID and return that ID.

    A missing destinations table is seeded with the defaults. Raises ``ValueError`` if a requested
    destination is in neither that table nor ``new_destinations``, since it would never be
    searched. Concurrent submissions are not supported.
    """
    spark = inputs.spark
    entries = list(request.new_destinations)
    if not exists(spark, inputs.path("destinations")):
        entries = [
            f"{code}={city}" for code, city in DEFAULT_DESTINATIONS.items()
        ] + entries
    add_missing_destinations(inputs, parse_destinations(spark, entries))
    requested_df = inputs.destinations.where(
        F.col("destination").isin(*request.destination_codes)
    )
    unknown_codes = set(request.destination_codes) - {
        row.destination for row in requested_df.collect()
    }
    if unknown_codes:
        raise ValueError(
            f"Unknown airports {sorted(unknown_codes)}: add them as new destinations"
        )
    run_id = 1
    if exists(spark, inputs.path("search_runs")):
        run_id += inputs.runs.agg(F.max("run_id")).first()[0] or 0
    run_record = vars(request) | {
        "run_id": run_id,
        "started_at": dt.datetime.now(dt.timezone.utc),
        "start_date": request.start_date.isoformat(),
        "end_date": request.end_date.isoformat(),
    }
    new_run_df = spark.createDataFrame([run_record], SEARCH_RUNS_SCHEMA).coalesce(1)
    inputs.append("search_runs", new_run_df)
    return run_id
