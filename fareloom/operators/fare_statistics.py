"""Exact and approximate statistics over stored legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.carriers import normalize_carrier_name
from fareloom.functions.dates import lead_days, utc_date
from fareloom.operators.legs import filter_valid_directions, filter_priced_legs
from fareloom.operators.markets import build_observations
from fareloom.operators.sequences import compute_exact_group_stats
from fareloom.schemas import ROUTE_KEY, SEARCH_KEY
from fareloom.session import materialize_to_parquet

ALL_MONTHS = "all"

# 2**14 registers give a standard error of 0.8% with a sketch of at most 16 KB.
_HLL_LG_CONFIG_K = 14
# Limits the relative rank error to 1/1000.
_QUANTILE_ACCURACY = 1_000


def compute_booking_lead_curve(legs: DataFrame) -> DataFrame:
    """Compute the mean and median fare by destination, direction and lead time in full weeks."""
    days_ahead = lead_days(F.col("flight_date"), F.col("saved_at"))
    observations = build_observations(filter_valid_directions(legs)).where(
        days_ahead >= 0
    )
    group_cols = ["destination", "direction", "weeks_ahead"]
    weekly_observations = observations.withColumn(
        "weeks_ahead", F.floor(days_ahead / 7).cast("int")
    )
    return compute_exact_group_stats(
        weekly_observations, group_cols, "fare"
    ).withColumnsRenamed(
        {"count": "observation_count", "mean": "mean_fare", "median": "median_fare"}
    )


def find_fare_outliers(
    legs: DataFrame, factor: float = 4.0, min_prices: int = 20
) -> DataFrame:
    """Return legs priced more than ``factor`` times above or below their route's median.

    Routes with fewer than ``min_prices`` priced legs are skipped.
    """
    medians = materialize_to_parquet(
        compute_exact_group_stats(filter_priced_legs(legs), ROUTE_KEY, "price")
        .where(F.col("count") >= min_prices)
        .select(*ROUTE_KEY, F.col("median").alias("median_price"))
    )
    price = F.col("price").cast("double")
    median = F.col("median_price")
    outlier_side = F.when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    return (
        legs.join(medians, list(ROUTE_KEY))
        .select(
            "leg_id",
            *ROUTE_KEY,
            "flight_date",
            "price",
            "median_price",
            outlier_side.alias("side"),
        )
        .dropna(subset="side")
    )


def build_fare_rollup(legs: DataFrame) -> DataFrame:
    """Roll up fare metrics by destination, origin and flight month, labelling each level in ``grain``."""
    dimensions = ["destination", "origin", "flight_month"]
    # The rollup expands its input fourfold, so pre-aggregate to one row per run and group.
    pre_aggregated = (
        legs.withColumn("flight_month", F.trunc("flight_date", "month"))
        .groupBy(*dimensions, "run_id")
        .agg(
            F.count("*").alias("legs"),
            F.min("price").alias("lowest"),
            F.sum(F.col("price").cast("double")).alias("spent"),
            F.count_if(F.col("stops") == 0).alias("nonstop"),
            F.count_if(F.col("stops") >= 0).alias("known_stops"),
        )
    )
    grain = (
        F.when(F.grouping("destination") == 1, "total")
        .when(F.grouping("origin") == 1, "destination")
        .when(F.grouping("flight_month") == 1, "route")
        .otherwise("month")
    )
    metrics = {
        "leg_count": F.sum("legs"),
        "run_count": F.count_distinct("run_id"),
        "min_price": F.min("lowest"),
        "mean_price": F.sum("spent") / F.sum("legs"),
        "nonstop_share": F.try_divide(F.sum("nonstop"), F.sum("known_stops")),
    }
    return (
        pre_aggregated.rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("grain", *dimensions, *metrics)
    )


def compute_carrier_share(legs: DataFrame) -> DataFrame:
    """Count, per destination, the searches in which each carrier appears and has the lowest fare."""
    # Add a blank sentinel carrier to every leg, so it tracks every search and its lowest price.
    carrier_names = F.split(F.concat_ws(",", F.lit(""), "airline"), ",")
    carrier_fares = (
        legs.select(*SEARCH_KEY, "price", F.explode(carrier_names).alias("name"))
        .groupBy(*SEARCH_KEY, normalize_carrier_name(F.col("name")).alias("carrier"))
        .agg(F.min("price").alias("price"))
    )
    price_rank = F.rank().over(Window.partitionBy(*SEARCH_KEY).orderBy("price"))
    cheapest_fares = carrier_fares.withColumn("place", price_rank).where(
        F.col("place") == 1
    )
    # This window runs after aggregation, so each partition has only one row per carrier.
    search_count = F.max("offered_count").over(Window.partitionBy("destination"))
    return (
        carrier_fares.unionByName(
            cheapest_fares.drop("price"), allowMissingColumns=True
        )
        .groupBy("destination", "carrier")
        .agg(
            F.count("price").alias("offered_count"),
            F.count("place").alias("cheapest_count"),
        )
        .withColumn("cheapest_share", F.col("cheapest_count") / search_count)
        .where(F.col("carrier") != "")
    )


def approx_fare_quantiles(legs: DataFrame) -> DataFrame:
    """Approximate each route's p10, p50 and p90 price using a mergeable quantile sketch."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "price", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_priced_legs(legs)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("leg_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def build_flight_sketches(legs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct flights for each destination and search month."""
    # xxhash64 skips nulls, so also hash a null indicator for each string column.
    null_safe_cols = [
        col for name in ("airline", "departure_time") for col in (F.isnull(name), name)
    ]
    flight_hash = F.xxhash64("origin", "direction", "flight_date", *null_safe_cols)
    month = F.trunc(utc_date(F.col("saved_at")), "month")
    return legs.groupBy("destination", month.alias("month")).agg(
        F.count("*").alias("leg_count"),
        F.hll_sketch_agg(flight_hash, _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights per destination, by month and overall, using only the sketches."""
    month = F.format_string("%04d-%02d", F.year("month"), F.month("month"))
    return (
        sketches.withColumn("seen_month", F.explode(F.array(month, F.lit(ALL_MONTHS))))
        .groupBy("destination", "seen_month")
        .agg(
            F.sum("leg_count").alias("leg_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flight_estimate"),
        )
    )


def approx_frequent_routes(legs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find route and airline pairs with at least ``min_share`` of the legs that have an airline.

    Runs in a single pass, with a fixed-size frequent-items sketch per task. The count error is below
    a quarter of ``min_share``, so a threshold of three quarters of ``min_share`` returns every
    frequent item and none below half of ``min_share``.
    """
    item_cols = ["origin", "destination", "airline"]
    k = int(2 / min_share)
    max_items_tracked = 10 * k
    top_items = F.call_function(
        "approx_top_k",
        F.to_json(F.array(*item_cols)),
        F.lit(k),
        F.lit(max_items_tracked),
    )
    return (
        legs.where(F.col("airline").isNotNull())
        .agg(top_items.alias("leaders"), F.count("*").alias("total_legs"))
        .select(F.inline("leaders"), "total_legs")
        .where(F.col("count") >= F.col("total_legs") * (0.75 * min_share))
        .withColumn("item", F.from_json("item", "array<string>"))
        .select(
            *[F.col("item")[index].alias(name) for index, name in enumerate(item_cols)],
            F.col("count").alias("leg_estimate"),
            "total_legs",
        )
    )
