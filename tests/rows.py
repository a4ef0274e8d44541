"""Helpers for building synthetic input rows and inspecting results."""

from __future__ import annotations

import csv
import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom import schemas

INPUT_SCHEMAS = {
    "destinations": schemas.DESTINATIONS_SCHEMA,
    "search_runs": schemas.SEARCH_RUNS_SCHEMA,
    "search_responses": schemas.SEARCH_RESPONSES_SCHEMA,
    "stored_legs": schemas.STORED_LEGS_SCHEMA,
    "progress_keys": schemas.LEDGER_SCHEMA,
    "run_files": schemas.RUN_FILES_SCHEMA,
    "award_pages": schemas.AWARD_PAGES_SCHEMA,
    "award_replies": schemas.AWARD_REPLIES_SCHEMA,
    "award_offers": schemas.AWARD_OFFERS_SCHEMA,
}

CITIES = {"CUN": "Cancun", "SJU": "San Juan", "AUA": "Aruba"}
DESTINATIONS = [
    {"destination": code, "city_name": city} for code, city in CITIES.items()
]


def may_date(day: int) -> dt.date:
    """Return the given day of May 2026, rolling over so that 32 is June 1."""
    return dt.date(2026, 4, 30) + dt.timedelta(days=day)


def at(**offset: float) -> dt.datetime:
    """Return the UTC timestamp at the given ``timedelta`` offset from 2026-03-01."""
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(**offset)


def make_search(direction: str = "outbound", day: int = 1, **overrides) -> dict:
    """Build a search row, defaulting to run 1 and destination Cancun."""
    search_key = {
        "run_id": 1,
        "direction": direction,
        "destination": "CUN",
        "flight_date": may_date(day),
    }
    return search_key | overrides


def run(run_id: int = 1, **overrides) -> dict:
    """Build a search run row, defaulting to cash fares to Cancun for May 1-2."""
    return {
        "run_id": run_id,
        "fare_type": "cash",
        "started_at": at(),
        "origin": "BOS",
        "start_date": "2026-05-01",
        "end_date": "2026-05-02",
        "destination_codes": ["CUN"],
        "adults": 2,
        "children": 0,
    } | overrides


def make_offer(price: str | None = "$100", **overrides) -> dict:
    """Build a raw offer that passes every filter by default."""
    fields = {
        "name": "Aero",
        "departure": "6:00 AM",
        "arrival": "9:00 AM",
        "duration": "3 hr",
    }
    return fields | {"stops": "0", "price": price} | overrides


def make_response(response_id: int, offers: list | None, **overrides) -> dict:
    """Build a first-attempt response row for :func:`make_search`."""
    metadata = {
        "response_id": response_id,
        "attempt": 1,
        "fetched_at": at(minutes=response_id),
    }
    return metadata | {"offers": offers} | make_search(**overrides)


def make_leg(leg_id: int, direction: str, day: int, price: int, **overrides) -> dict:
    """Build a stored leg row for :func:`make_search`."""
    search = make_search(direction, day, **overrides)
    flight = {
        "price": price,
        "airline": "Aero",
        "duration_hrs": 4.0,
        "stops": 0,
        "saved_at": at(),
    }
    route = {
        "origin": "BOS",
        "city_name": CITIES.get(search["destination"], "Elsewhere"),
    }
    return {"leg_id": leg_id} | flight | route | search


def make_award(award_id: int, miles: int | None, **overrides) -> dict:
    """Build a stored award offer row for :func:`make_search`, within the duration limit."""
    flight = {"miles_cost": miles, "duration_hrs": 4.0, "saved_at": at()}
    route = {"origin": "BOS", "city_name": "Cancun"}
    return {"award_id": award_id} | route | flight | make_search(**overrides)


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_inputs(data_dir: Path, as_folders: bool = False, **tables: list[dict]) -> str:
    """Write input tables as single files or appendable directories; omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        path = data_dir / f"{name}.parquet"
        write_parquet_file(
            path / "0.parquet" if as_folders else path,
            list(tables.get(name, [])),
            schema,
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as sorted tuples, nulls first, or as scalars for a single column."""
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def read_csv_rows(directory: str | Path) -> list[dict]:
    """Read all CSV files under ``directory`` in path order, using a standard CSV reader."""
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_file_mtimes(directory: str | Path) -> dict:
    """Map each data file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("[!._]*.*")}
