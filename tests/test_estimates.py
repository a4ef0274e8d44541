"""Tests that sketches stay within error bounds and models beat their baselines on held-out data."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fareloom import schemas
from fareloom.functions.dates import utc_midnight
from fareloom.models import buy_or_wait, missing_fares, refresh
from fareloom.models.fare_price import FarePriceModel
from fareloom.models.weekday_groups import WEEKDAYS
from fareloom.operators import fare_statistics, markets
from fareloom.plans import analytics_sql, forecasts
from fareloom.sources import Inputs, folders
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    at,
    make_df,
    make_leg,
    may_date,
    run,
    make_search,
    values,
    write_inputs,
)


def query_single_row(query: str, data_dir: str, result_df) -> dict:
    [row] = run_sql(query, data_dir, result=result_df.toArrow()).to_pylist()
    return row


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    counts = {"hot": 70_000, "just in": 400, "just out": 199}
    airline = F.col("id").cast("string")
    start = 60_000
    for name, count in counts.items():
        airline = F.when(F.col("id").between(start, start + count - 1), name).otherwise(
            airline
        )
        start += count
    legs_df = spark.range(total, numPartitions=3).select(
        F.lit('B"').alias("origin"),
        F.lit("").alias("destination"),
        airline.alias("airline"),
    )
    actual = values(fare_statistics.approx_frequent_routes(legs_df))
    assert [row[:3] for row in actual] == [('B"', "", "hot"), ('B"', "", "just in")]
    for *_, name, estimate, total_legs in actual:
        assert total_legs == total and abs(estimate - counts[name]) <= 0.001 * total


def test_price_model_beats_route_median_baseline_and_can_be_reloaded(
    spark, sample_dir, outputs
):
    query = """
        WITH early AS (FROM stored_legs WHERE price > 0 AND saved_at < '2026-04-01 00:00:00+00')
        SELECT count(*) = count(predicted_price) AND count(*) = (SELECT count(*) FROM result) whole,
               avg(abs(predicted_price - price)) AS model,
               avg(abs(coalesce(usual, (SELECT median(price) FROM early)) - price)) AS baseline
        FROM stored_legs ANTI JOIN early USING (leg_id) LEFT JOIN result USING (leg_id, price)
        LEFT JOIN (SELECT origin, destination, direction, median(price) AS usual
                   FROM early GROUP BY ALL) USING (origin, destination, direction)
        WHERE price > 0
    """
    scored_df = forecasts.fare_price_model(spark, sample_dir, outputs.folder)
    metrics = query_single_row(query, sample_dir, scored_df)
    assert metrics["whole"] and metrics["model"] < 0.75 * metrics["baseline"]
    [reported_errors] = values(
        outputs.read("fare_price_errors"), "model_error", "baseline_error"
    )
    assert reported_errors == pytest.approx(
        (metrics["model"], metrics["baseline"]), rel=0.01
    )

    [version] = folders.HadoopPath.at(spark, outputs.path("models/fare_price")).names()
    model = FarePriceModel.load(outputs.path(f"models/fare_price/{version}"))
    unseen_leg = make_leg(
        1, "sideways", 900, 1, origin="?", airline=None, duration_hrs=math.nan
    )
    [price] = values(
        model.score(make_df([unseen_leg], schemas.STORED_LEGS_SCHEMA)),
        "predicted_price",
    )
    assert 50 < price < 1_000


def test_buy_or_wait_ranks_price_drops_above_non_drops(spark, sample_dir, outputs):
    scored_df = forecasts.buy_or_wait_model(spark, sample_dir, outputs.folder)
    examples = f"""
        SELECT {analytics_sql.MARKET_KEY}, previous_saved_at AS saved_at, previous_fare AS fare,
               o.fare < previous_fare AS dropped
        FROM ({analytics_sql.OBSERVATIONS}) o WHERE previous_saved_at >= '2026-03-15 00:00:00+00'
    """
    assert_same_rows(
        scored_df.drop("drop_probability").toArrow(), run_sql(examples, sample_dir)
    )
    outcomes = values(scored_df, "dropped", "drop_probability")
    positives, negatives = (
        [score for label, score in outcomes if label == target]
        for target in (True, False)
    )
    auc = sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    auc /= len(positives) * len(negatives)
    assert auc > 0.7
    reported_auc = values(outputs.read("buy_or_wait_quality"), "area_under_roc")
    assert reported_auc == pytest.approx([auc], abs=0.005)

    [path] = Path(outputs.path("models/buy_or_wait")).iterdir()
    cutoff = utc_midnight(dt.date(2026, 3, 15))
    examples = buy_or_wait.build_labeled_examples(
        markets.build_observations(Inputs(spark, sample_dir).legs), cutoff
    )
    holdout_df = examples.where(F.col("saved_at") >= cutoff).dropna(subset="dropped")
    rescored_df = buy_or_wait.BuyOrWaitModel.load(str(path)).score(holdout_df)
    assert values(rescored_df, "drop_probability") == pytest.approx(
        values(scored_df, "drop_probability")
    )


def test_features_do_not_leak_future_data():
    def build_features(last_price: int) -> list:
        prices = enumerate([100, 120, 90, last_price])
        rows = [
            make_leg(day, "outbound", 1, price, saved_at=at(days=day))
            for day, price in prices
        ]
        observations_df = markets.build_observations(
            make_df(rows, schemas.STORED_LEGS_SCHEMA)
        )
        examples_df = buy_or_wait.build_labeled_examples(
            observations_df, F.lit(at(days=1))
        )
        return values(examples_df, "saved_at", "signs")[:3]

    assert build_features(1) == build_features(9_999)


@pytest.mark.parametrize("first_day, probability", [(20, 0.5), (12, 1.0)])
def test_buy_or_wait_handles_empty_or_single_class_training_set(
    spark, tmp_path, first_day, probability
):
    days = range(first_day, first_day + 4)
    rows = [
        make_leg(day, "outbound", 1, 100 - day, saved_at=at(days=day)) for day in days
    ]
    scored_df = forecasts.buy_or_wait_model(
        spark, write_inputs(tmp_path, stored_legs=rows)
    )
    assert set(values(scored_df, "drop_probability")) == {probability}


def test_routes_are_assigned_to_nearest_centroid(spark, sample_dir, outputs):
    routes_pdf = forecasts.route_weekday_clusters(
        spark, sample_dir, outputs.folder
    ).toPandas()
    profiles = routes_pdf[list(WEEKDAYS)]
    centroids = profiles.groupby(routes_pdf.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert profiles.mean(axis=1).to_numpy() == pytest.approx(1)
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        routes_pdf.cluster_id
    )
    assert (
        distances.min(axis=1).sum()
        < 0.4 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )
    saved_centroids = (
        outputs.read("weekday_centres").sort("cluster_id").select(*WEEKDAYS).toPandas()
    )
    assert saved_centroids.to_numpy() == pytest.approx(centroids.to_numpy())


def test_single_complete_route_forms_one_cluster(spark, tmp_path):
    rows = [
        make_leg(day, "return", day, 170 if day == 4 else 100) for day in range(1, 8)
    ]
    rows += [
        make_leg(10 + day, "return", day, day - 1, destination="SJU")
        for day in range(1, 8)
    ]
    routes_df = forecasts.route_weekday_clusters(
        spark, write_inputs(tmp_path, stored_legs=rows)
    )
    assert values(routes_df, "destination", "mon", "cluster_id") == [
        ("CUN", 170 / 110, 0)
    ]


def test_fare_estimates_beat_series_mean_without_holdout_leakage(spark, sample_dir):
    fares_df = missing_fares.get_daily_min_fares(Inputs(spark, sample_dir).legs)
    is_holdout = F.dayofmonth("flight_date") % 5 == 0
    estimates_df = missing_fares.estimate_missing_fares(fares_df, is_holdout)
    [(_, model_mae, baseline_mae)] = values(
        missing_fares.evaluate_estimate_mae(estimates_df)
    )
    assert model_mae < 0.9 * baseline_mae
    masked_fares_df = fares_df.withColumn(
        "fare", F.when(is_holdout, 1).otherwise(F.col("fare"))
    )
    masked_estimates_df = missing_fares.estimate_missing_fares(
        masked_fares_df, is_holdout
    )
    assert values(masked_estimates_df, "estimated_fare") == pytest.approx(
        values(estimates_df, "estimated_fare")
    )


@pytest.mark.parametrize("misdated", [0, 1, 5])
def test_refresh_prioritises_overpriced_and_failed_searches_that_form_trips(
    spark, tmp_path, misdated
):
    legs = [
        make_leg(1, "outbound", 1, 400),
        make_leg(2, "return", 4, 60),
        make_leg(3, "outbound", 20, 900),
    ]
    legs += [
        make_leg(4, "outbound", 1, 100, run_id=2, saved_at=at(days=1)),
        make_leg(5, "return", 4, 200, run_id=2, saved_at=at(days=1)),
    ]
    legs += [
        make_leg(-n, "return", 30, 9, run_id=3, saved_at=at(days=900))
        for n in range(misdated)
    ]
    ledger = [
        make_search("outbound", 1),
        make_search("return", 4),
        make_search("outbound", 20),
    ]
    ledger.append(make_search("return", 5, status="error"))
    data_dir = write_inputs(
        tmp_path, stored_legs=legs, progress_keys=ledger, search_runs=[run()]
    )
    priorities_df = forecasts.refresh_priorities(spark, data_dir, budget=2)
    assert values(priorities_df, "flight_date", "reason") == [
        (may_date(1), "high_fare"),
        (may_date(5), "failed"),
    ]


def test_refresh_ranking_beats_random_selection_in_backtest(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    as_of_date = dt.date(2026, 3, 1)
    is_past = F.col("saved_at") < utc_midnight(as_of_date)
    candidates_df = refresh.score_refresh_candidates(
        inputs.legs.where(is_past), inputs.ledger, inputs.runs, as_of_date
    )
    next_fares_df = (
        markets.build_observations(inputs.legs.where(~is_past))
        .groupBy(*schemas.MARKET)
        .agg(F.min_by("fare", "saved_at").alias("next_fare"))
    )
    payoff = F.when(
        F.col("next_fare") < F.col("known_price"), F.col("trip_count")
    ).otherwise(0)
    backtest_df = candidates_df.dropna(subset="known_price").join(
        next_fares_df, list(schemas.MARKET)
    )
    outcomes = values(backtest_df.select("expected_cheaper_trips", payoff))
    random.Random(0).shuffle(outcomes)
    payoffs = [
        actual_payoff
        for _, actual_payoff in sorted(outcomes, key=lambda outcome: -outcome[0])
    ]
    budget = len(payoffs) // 10
    assert budget > 30 and sum(payoffs[:budget]) > 2 * sum(payoffs) / 10
