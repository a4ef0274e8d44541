"""Jobs that process the text files of archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators import archives, ledger, legs, report, trips
from fareloom.operators.grouping import repartition_for_explode
from fareloom.plans.reports import publish_report
from fareloom.plans.run_mirror import RunMirror
from fareloom.schemas import (
    LEDGER_SCHEMA,
    LONG,
    SEARCH_RUNS_SCHEMA,
    STORED_LEGS_SCHEMA,
    STRING,
    TRIPS_SCHEMA,
    build_schema,
)
from fareloom.session import (
    checkpoint,
    create_empty_df,
    scratch_scope,
    materialize_to_parquet,
    run_concurrently,
)
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import CSV, Dataset, Inputs, Outputs
from fareloom.sources.archive_folders import read_run_folders
from fareloom.sources.merged import sync_stored_rows

# Provenance columns that identify the source of each leg in the merged table.
PROVENANCE_SCHEMA = build_schema(source=STRING, source_id=LONG, line_no=LONG)
MERGED_LEGS_SCHEMA = build_schema(PROVENANCE_SCHEMA, STORED_LEGS_SCHEMA)


def scan_legs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived legs files into a typed table, quarantining truncated and malformed lines.

    In ``archived_leg_lines``, the ``verdict=accepted`` partition holds the valid legs and
    ``verdict=rejected`` holds all other lines with their file, run, line number, text and problem.
    """
    verdict = F.when(F.isnull("problem"), "accepted").otherwise("rejected")
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    lines_df = archives.parse_leg_lines(inputs.run_files).withColumn("verdict", verdict)
    lines_table = outputs.publish(
        "archived_leg_lines", lines_df, partition_by=["verdict"]
    )
    return archives.archived_legs(lines_table.read().where("verdict = 'accepted'"))


def scan_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived progress files into a ledger, reporting invalid files and entries."""
    outputs = Outputs(spark, output_dir)
    entries_df = checkpoint(
        archives.parse_progress_entries(Inputs(spark, data_dir).run_files)
    )
    outputs.publish(
        "rejected_progress", archives.rejected(entries_df, "run_id", "entry_no")
    )
    return outputs.publish(
        "archived_ledger", archives.archived_ledger(entries_df)
    ).read()


def scan_error_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived error logs into a table of failed searches."""
    errors_df = archives.archived_errors(Inputs(spark, data_dir).run_files)
    return Outputs(spark, output_dir).publish("archived_errors", errors_df).read()


def run_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each archived run's progress file, legs file and error log by search key."""
    files_df = Inputs(spark, data_dir).run_files
    return archives.reconcile(
        archives.archived_ledger(archives.parse_progress_entries(files_df)),
        archives.archived_legs(archives.parse_leg_lines(files_df)),
        archives.archived_errors(files_df),
    )


def _add_runs_with_origin(
    files_df: DataFrame, runs: DataFrame, origin: str, adults: int
) -> DataFrame:
    """Add runs found only in ``files_df`` to ``runs``, using ``origin`` and ``adults`` as defaults.

    Returns ``runs`` unchanged if ``origin`` is empty.
    """
    if not origin:
        return runs
    unlisted_runs_df = (
        files_df.select("run_id").distinct().join(runs, "run_id", "left_anti")
    )
    default_cols = {"origin": F.lit(origin), "adults": F.lit(adults)}
    return runs.unionByName(
        unlisted_runs_df.withColumns(default_cols), allowMissingColumns=True
    )


def rebuild_run_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    origin: str = "",
    adults: int = 2,
) -> DataFrame:
    """Rebuild each archived run's trips and report from its legs file; return its cheapest trips.

    Run folders do not record the origin airport, so reports include links only if ``origin`` is set.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    archived_legs_df = archives.in_line_order(
        scan_legs_csv(spark, data_dir, outputs.folder)
    )
    variants_df = checkpoint(report.report_variants(archived_legs_df, settings))
    trips_df = report.all_airline_trips(variants_df)
    # A run's trip count is bounded by its destinations and days, regardless of its leg count.
    trips_by_run_df = repartition_for_explode(trips_df, "run_id").sortWithinPartitions(
        "run_id", *trips.trip_order()
    )
    export_table = outputs.dataset(
        "archived_trips_csv", TRIPS_SCHEMA, file_format=CSV, partition_by=["run_id"]
    )
    runs_df = _add_runs_with_origin(
        inputs.run_files, create_empty_df(spark, SEARCH_RUNS_SCHEMA), origin, adults
    )
    report_df = report.fare_report(variants_df, runs_df, settings)
    run_concurrently(
        spark,
        lambda: publish_report(outputs, report_df, "archived_report"),
        lambda: export_table.replace(trips_by_run_df),
    )
    return trips.top_trips(trips_df, settings)


def sync_run_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    run_folders: str = "",
    origin: str = "",
    adults: int = 2,
) -> DataFrame:
    """Incrementally sync tables and reports with run folders that may still be receiving writes.

    Reads the ``<day>/run_<number>`` folders under ``run_folders`` if set, otherwise the
    ``run_files`` table, and maintains the ``synced_*`` outputs. The job is idempotent: each
    appended line is ingested exactly once. Links use the run's origin airport and passenger count,
    falling back to ``origin`` and ``adults`` for unlisted runs.
    Returns each run's current metrics and the number of legs added.
    """
    inputs = Inputs(spark, data_dir)
    files_df = read_run_folders(spark, run_folders) if run_folders else inputs.run_files
    runs_df = _add_runs_with_origin(
        files_df,
        inputs.read_if_there("search_runs", SEARCH_RUNS_SCHEMA),
        origin,
        adults,
    )
    return RunMirror(Outputs(spark, output_dir), settings).load(files_df, runs_df)


@scratch_scope()
def import_archived_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge archived runs' legs and completed searches with the stored ones; return all legs.

    Writes ``stored_legs.parquet`` and ``progress_keys.parquet``, which any fare job can use as
    input. Files of unlisted runs go to ``files_of_unlisted_runs``, and unparseable records to
    ``rejected_leg_lines`` and ``rejected_progress``. Each leg records its source file and line, so
    a rerun adds only missing rows, even when the merged tables are used as the input.
    Files rewritten since the last import are reimported; legs from deleted files are retained.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    merged_legs = outputs.dataset("stored_legs.parquet", MERGED_LEGS_SCHEMA)
    merged_ledger = outputs.dataset("progress_keys.parquet", LEDGER_SCHEMA)
    # Unlisted runs are few enough to broadcast, so filtering on them avoids shuffling file bodies.
    run_ids_df = inputs.run_files.select("run_id").distinct()
    unlisted_runs_df = materialize_to_parquet(
        run_ids_df.join(inputs.runs, "run_id", "left_anti")
    )
    files_df, unlisted_files_df = (
        inputs.run_files.join(unlisted_runs_df, "run_id", how)
        for how in ("anti", "semi")
    )
    lines_df, entries_df = run_concurrently(
        spark,
        lambda: materialize_to_parquet(archives.parse_leg_lines(files_df)),
        lambda: materialize_to_parquet(archives.parse_progress_entries(files_df)),
    )
    rejected_lines_df = archives.rejected(lines_df, *archives.FILE, "line_no")
    rejected_entries_df = archives.rejected(entries_df, "run_id", "entry_no")
    run_concurrently(
        spark,
        lambda: _import_legs(merged_legs, inputs, archives.archived_legs(lines_df)),
        lambda: outputs.publish("files_of_unlisted_runs", unlisted_files_df),
        lambda: outputs.publish("rejected_leg_lines", rejected_lines_df),
        lambda: outputs.publish("rejected_progress", rejected_entries_df),
    )
    # Write the ledger last so that no search is marked complete before its legs are stored.
    existing_ledger_df = merged_ledger.read()
    archived_ledger_df = archives.archived_ledger(entries_df)
    new_searches_df = ledger.filter_pending_searches(
        archived_ledger_df, existing_ledger_df.union(inputs.ledger)
    )
    missing_entries_df = materialize_to_parquet(
        inputs.ledger.exceptAll(existing_ledger_df).unionByName(
            new_searches_df, allowMissingColumns=True
        )
    )
    if not missing_entries_df.isEmpty() or not merged_ledger.exists():
        merged_ledger.append(missing_entries_df)
    flagged_legs_df = ledger.flag_new_searches(
        merged_legs.read(), merged_ledger.read(), "unfinished"
    )
    return flagged_legs_df.select(
        *MERGED_LEGS_SCHEMA.names, (~F.col("unfinished")).alias("in_ledger")
    )


def _import_legs(
    merged_legs: Dataset, inputs: Inputs, archived_legs_df: DataFrame
) -> None:
    sync_stored_rows(
        merged_legs,
        inputs.read_if_there("stored_legs", MERGED_LEGS_SCHEMA),
        "leg_id",
        "line_no",
    )
    runs_df = inputs.runs.select(
        "run_id", "origin", F.col("started_at").alias("saved_at")
    )
    provenance_cols = {"source": F.lit("archived"), "source_id": F.col("file_id")}
    source_legs_df = archived_legs_df.withColumns(provenance_cols).join(
        runs_df, "run_id"
    )
    _delete_legs_of_rewritten_files(
        merged_legs, inputs.run_files.withColumns(provenance_cols), source_legs_df
    )
    imported_df = merged_legs.read().where("source = 'archived'")
    new_legs_df = materialize_to_parquet(
        source_legs_df.join(imported_df, PROVENANCE_SCHEMA.names, "anti")
    )
    if not new_legs_df.isEmpty():
        merged_legs.append(
            legs.assign_leg_ids(
                new_legs_df, ["run_id", "line_no", "file_id"], merged_legs.read()
            )
        )


def _delete_legs_of_rewritten_files(
    merged_legs: Dataset, files_df: DataFrame, found: DataFrame
) -> None:
    """Delete all legs of each file in ``files_df`` that has an imported leg missing from ``found``."""
    file_key = PROVENANCE_SCHEMA.names[:2]
    compare_cols = [name for name in MERGED_LEGS_SCHEMA.names if name != "leg_id"]
    imported_df = (
        merged_legs.read()
        .where("source = 'archived'")
        .join(files_df.select(*file_key), file_key, "semi")
    )
    stale_legs_df = imported_df.select(*compare_cols).subtract(
        found.select(*compare_cols)
    )
    rewritten_files_df = materialize_to_parquet(
        stale_legs_df.select(*file_key).distinct()
    )
    if not rewritten_files_df.isEmpty():
        merged_legs.replace(
            merged_legs.read().join(rewritten_files_df, file_key, "anti")
        )
