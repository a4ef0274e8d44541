"""Jobs that train, save, apply and evaluate the fare models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.dates import utc_midnight
from fareloom.models import (
    buy_or_wait,
    fare_price,
    missing_fares,
    refresh,
    weekday_groups,
)
from fareloom.operators.legs import filter_priced_legs
from fareloom.operators.markets import OBSERVATION_KEY, build_observations
from fareloom.session import checkpoint
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs


def _new_model_path(outputs: Outputs, name: str) -> str:
    return outputs.path(
        f"models/{name}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    )


def fare_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = dt.date(2026, 4, 1),
) -> DataFrame:
    """Train a price model on the legs saved before ``cutoff`` and score the later ones.

    Saves the model under ``models/fare_price`` and writes the model and baseline MAE to
    ``fare_price_errors``.
    """
    outputs = Outputs(spark, output_dir)
    legs_df = filter_priced_legs(Inputs(spark, data_dir).legs)
    is_train = F.col("saved_at") < utc_midnight(cutoff)
    model = fare_price.FarePriceModel.train(legs_df.where(is_train))
    if model is None:
        return legs_df.limit(0).select(
            "leg_id", "price", F.lit(0.0).alias("predicted_price")
        )
    model.save(_new_model_path(outputs, "fare_price"))
    scored_df = outputs.publish(
        "scored_legs", model.score(legs_df.where(~is_train))
    ).read()
    outputs.publish(
        "fare_price_errors",
        fare_price.evaluate_price_mae(scored_df, legs_df.where(is_train)),
    )
    return scored_df.select("leg_id", "price", "predicted_price")


def buy_or_wait_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = dt.date(2026, 3, 15),
) -> DataFrame:
    """Train on fare changes before ``cutoff`` and predict the drop probability of each later fare.

    Saves the model under ``models/buy_or_wait`` and writes its AUC to ``buy_or_wait_quality``.
    """
    outputs = Outputs(spark, output_dir)
    cutoff_ts = utc_midnight(cutoff)
    examples_df = buy_or_wait.build_labeled_examples(
        build_observations(Inputs(spark, data_dir).legs), cutoff_ts
    )
    labeled_df = checkpoint(examples_df.dropna(subset="dropped"))
    test_df = labeled_df.where(F.col("saved_at") >= cutoff_ts)
    model = buy_or_wait.BuyOrWaitModel.train(
        labeled_df.where(F.col("decided_at") < cutoff_ts)
    )
    if model is None:
        scored_df = test_df.withColumn(
            "drop_probability", F.lit(buy_or_wait.UNINFORMATIVE_PRIOR)
        )
    else:
        model.save(_new_model_path(outputs, "buy_or_wait"))
        scored_df = model.score(test_df)
    outputs.publish("buy_or_wait_quality", buy_or_wait.evaluate_auc(scored_df))
    return scored_df.select(*OBSERVATION_KEY, "fare", "dropped", "drop_probability")


def route_weekday_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster routes by their weekday fare profile and write the cluster centroids."""
    profiles_df = weekday_groups.build_weekday_profiles(Inputs(spark, data_dir).legs)
    clustered_df = weekday_groups.cluster_profiles(profiles_df)
    Outputs(spark, output_dir).publish(
        "weekday_centres", weekday_groups.compute_cluster_centroids(clustered_df)
    )
    return clustered_df


def missing_fare_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each run's missing fares, holding out every fifth day of the month for evaluation.

    Writes the model and baseline MAE on the holdout days to ``fare_estimate_errors``.
    """
    fares_df = checkpoint(
        missing_fares.get_daily_min_fares(Inputs(spark, data_dir).legs)
    )
    is_holdout = F.dayofmonth("flight_date").isin(*range(5, 31, 5))
    estimates_df = checkpoint(
        missing_fares.estimate_missing_fares(fares_df, is_holdout)
    )
    mae_df = missing_fares.evaluate_estimate_mae(estimates_df)
    Outputs(spark, output_dir).publish("fare_estimate_errors", mae_df)
    return estimates_df.drop("baseline_fare")


def refresh_priorities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    budget: int = 1_000,
    today: dt.date | None = None,
) -> DataFrame:
    """Return the top ``budget`` completed searches to refresh, ranked by expected cheaper trips found.

    Only flights after ``today`` are considered, since only those can still be booked. ``today``
    defaults to the last date on which several legs were saved, capped at the latest run's start.
    """
    inputs = Inputs(spark, data_dir)
    today = today or refresh.get_last_active_date(inputs.legs, inputs.runs)
    scored_df = refresh.score_refresh_candidates(
        inputs.legs, inputs.ledger, inputs.runs, today, settings
    )
    return refresh.select_top_refreshes(scored_df, budget)
