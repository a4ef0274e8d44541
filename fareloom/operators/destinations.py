"""Keep the airport list in sync with the destinations requested by runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.planning import AWARD, CASH


def explode_requested_codes(runs: DataFrame) -> DataFrame:
    """Return one row per run and distinct requested ``destination``, without normalizing the codes."""
    codes = F.explode(F.array_distinct(F.array_compact("destination_codes")))
    return runs.select(codes.alias("destination"), "run_id")


def infer_destination_cities(requests: DataFrame, *flight_dfs: DataFrame) -> DataFrame:
    """Return the requested codes found in ``flight_dfs``, with the city from the latest record."""
    city_dfs = [df.select("destination", "city_name", "saved_at") for df in flight_dfs]
    latest_record = F.min(
        F.struct((-F.unix_micros("saved_at")).alias("age"), "city_name")
    )
    by_destination = reduce(DataFrame.union, city_dfs).groupBy("destination")
    latest_cities = by_destination.agg(latest_record["city_name"].alias("city_name"))
    return latest_cities.join(
        requests.select("destination").distinct(), "destination", "left_semi"
    )


def merge_airport_lists(*airport_dfs: DataFrame) -> DataFrame:
    """Union airport lists and deduplicate by code, taking the city from the first list with that code."""
    ranked_dfs = [
        df.withColumn("rank", F.lit(rank)) for rank, df in enumerate(airport_dfs)
    ]
    by_destination = reduce(DataFrame.unionByName, ranked_dfs).groupBy("destination")
    return by_destination.agg(F.min_by("city_name", "rank").alias("city_name"))


def build_destination_status(
    listed_airports: DataFrame,
    merged_airports: DataFrame,
    requests: DataFrame,
    pending_searches: DataFrame,
) -> DataFrame:
    """Return the status, run count and pending search counts for each known or requested code."""
    counts = {
        "run_count": F.count("run_id"),
        "cash_pending": F.count_if(F.col("fare_type") == CASH),
        "award_pending": F.count_if(F.col("fare_type") == AWARD),
    }
    source_dfs = [
        merged_airports,
        listed_airports.select("destination", F.lit(True).alias("was_listed")),
        requests,
        pending_searches.select("destination", "fare_type"),
    ]
    city = F.min("city_name")
    status = (
        F.when(F.max("was_listed"), "listed")
        .when(city.isNull(), "unknown")
        .otherwise("added")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            source_dfs,
        )
        .groupBy("destination")
        .agg(
            city.alias("city_name"),
            status.alias("status"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
