"""Jobs that build and publish the fare report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators import report, trips
from fareloom.schemas import TRIP_KEY
from fareloom.session import checkpoint, run_concurrently
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import CSV, Dataset, Inputs, Outputs


def publish_report(
    outputs: Outputs, report_rows: DataFrame, name: str = "report"
) -> Dataset:
    """Publish the sorted report, partitioned by variant, as a typed dataset and a CSV export."""
    # Checkpointing drops sort order metadata, so the writer would otherwise sort by variant only.
    sorted_report = checkpoint(report.order_report(report_rows)).sortWithinPartitions(
        *report.READING_ORDER
    )
    report_dataset, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.publish(name, sorted_report, partition_by=["variant"]),
        lambda: _export_report(outputs, sorted_report, name),
    )
    return report_dataset


def _export_report(
    outputs: Outputs, sorted_report: DataFrame, name: str = "report"
) -> Dataset:
    labelled_report = report.project_report(sorted_report)
    return outputs.publish(
        f"{name}_csv", labelled_report, file_format=CSV, partition_by=["variant"]
    )


def _build_report(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    variants = report_variants(spark, data_dir, settings)
    return report.fare_report(variants, Inputs(spark, data_dir).runs, settings)


def fare_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish each run's cheapest trips per city, with and without budget carriers."""
    report_rows = _build_report(spark, data_dir, settings)
    return publish_report(Outputs(spark, output_dir), report_rows).read()


def write_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write only the CSV export of the report, with display column names, and read it back."""
    sorted_report = order_report(spark, data_dir, settings)
    return _export_report(Outputs(spark, output_dir), sorted_report).read()


def report_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all round trips for both report variants."""
    return report.report_variants(Inputs(spark, data_dir).legs, settings)


def top_n_per_city(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top N trips per city included in the report, with their rank."""
    return report.top_n_per_city(report_variants(spark, data_dir, settings), settings)


def city_heading(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the heading for each city section of the report."""
    trips_with_headings = report.city_heading(top_n_per_city(spark, data_dir, settings))
    return trips_with_headings.select(*report.SHEET, "city_name", "heading").distinct()


def format_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each round trip's total price and formatted price label."""
    trips_with_labels = report.format_prices(
        trips.compute_trip_prices(Inputs(spark, data_dir).legs, settings)
    )
    return trips_with_labels.select(*TRIP_KEY, "total_price", "price_label")


def trip_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the search URL for each round trip."""
    inputs = Inputs(spark, data_dir)
    trips_with_links = report.trip_links(
        trips.compute_trip_prices(inputs.legs, settings), inputs.runs, settings
    )
    return trips_with_links.select(*TRIP_KEY, "link")


def order_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report sorted in display order, without writing output."""
    return report.order_report(_build_report(spark, data_dir, settings))


def project_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report with display column names, without writing output."""
    return report.project_report(_build_report(spark, data_dir, settings))
