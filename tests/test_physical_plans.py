"""Test the physical plan properties that the library relies on to scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from fareloom.operators import markets
from fareloom.operators.award_pages import parse_page_blocks
from fareloom.operators.grouping import join_group_aggregates
from fareloom.plans import coverage, ingest, pairing, reports, run_folders
from fareloom.session import materialize_to_parquet
from fareloom.sources import Inputs
from fareloom.sources.tables import upsert


def get_explain_output(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (ingest.project_legs, 2, 1),
        (ingest.search_summary, 2, 1),
        (pairing.cheapest_leg, 1, 1),
        (pairing.project_trips, 1, 2),
        (pairing.fare_calendar, 1, 2),
        (pairing.flexible_date_savings, 1, 2),
        (pairing.budget_carrier_premium, 1, 2),
        (pairing.nonstop_daytime_trips, 1, 2),
        (pairing.same_carrier_trips, 1, 2),
        (pairing.alternative_leg_pairs, 1, 3),
        (pairing.price_duration_frontier, 1, 3),
        (reports.report_variants, 1, 2),
        (reports.project_report, 2, 3),
        (coverage.all_searches, 2, 1),
        (run_folders.run_folder_audit, 3, 4),
        (
            lambda spark, data_dir: parse_page_blocks(
                Inputs(spark, data_dir).award_pages
            ),
            1,
            1,
        ),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_dir, job, scans, shuffles):
    plan = get_explain_output(job(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (scans, shuffles)
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_fare_history_derives_period_ends_from_change_points_only(spark, sample_dir):
    plan = get_explain_output(
        markets.build_fare_history(
            markets.build_observations(Inputs(spark, sample_dir).legs)
        )
    )
    assert (plan.count("Scan ExistingRDD"), plan.count("- Exchange ")) == (2, 3)


def test_ranking_sorted_offers_adds_no_shuffle(spark, sample_dir):
    plan = get_explain_output(ingest.rank_by_price(spark, sample_dir))
    assert (plan.count("Scan ExistingRDD"), plan.count("- Exchange ")) == (1, 0)


def test_price_only_jobs_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_explain_output(pairing.fare_calendar(spark, sample_dir))
    read_schema = "run_id:bigint,direction:string,destination:string,flight_date:date,price:bigint"
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert "PushedFilters: [In(direction, [outbound,return])]" in plan


def test_counting_offers_prunes_nested_schema_to_one_field(spark, sample_dir):
    plan = get_explain_output(ingest.first_successful_attempt(spark, sample_dir))
    assert "offers:array<struct<stops:string>>" in plan


def test_top_trips_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "20, Partial" in get_explain_output(pairing.top_trips(spark, sample_dir))


def test_small_upsert_uses_broadcast_join_without_shuffle(spark, outputs):
    df = spark.range(1_000)
    table = outputs.versions("ids", df.schema)
    table.write(df)
    plan = get_explain_output(
        upsert(table.read(), materialize_to_parquet(df.limit(3)), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "- Exchange " not in plan


def test_join_group_aggregates_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(1_000))
    )
    joined_df = join_group_aggregates(df, df.groupBy("key").count(), ["key"])
    regrouped_df = joined_df.groupBy("key").agg(F.max(F.col("id") + F.col("count")))
    assert len(regrouped_df.collect()) == 1_001
    assert "skew=true" in get_explain_output(regrouped_df)
