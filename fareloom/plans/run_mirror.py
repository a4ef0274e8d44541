"""Tables loaded incrementally from run folders whose files may still be receiving writes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators import archives, report, trips
from fareloom.operators.grouping import first_per_group
from fareloom.schemas import (
    INT,
    LEG_FIELDS_SCHEMA,
    LONG,
    RUN_FILES_SCHEMA,
    SEARCH_KEY_SCHEMA,
    STRING,
    TRIPS_SCHEMA,
    build_schema,
)
from fareloom.session import (
    checkpoint,
    scratch_scope,
    materialize_to_parquet,
    run_concurrently,
)
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import CSV, Outputs
from fareloom.sources.run_tables import FOLDER, RunTable, in_doubt, run_folder

FILE_LINE_SCHEMA = build_schema(file_id=LONG, run_id=LONG, line_no=LONG)
COUNT_COLUMNS = ("leg_count", "done_count", "error_count", "trip_count")
RUN_METRICS_SCHEMA = build_schema(
    run_id=LONG, **dict.fromkeys(COUNT_COLUMNS, LONG), best_price=LONG, best_link=STRING
)

# ``basis`` is a hash of every input that a file's results depend on. ``lines_read`` is a hash of
# the file's first ``line_count`` lines, i.e. the newline-terminated ones.
_FILE_STATE_SCHEMA = build_schema(
    RUN_FILES_SCHEMA[:-1],
    **{FOLDER: LONG},
    basis=STRING,
    line_count=INT,
    lines_read=STRING,
)
_FILE_KEY = _FILE_STATE_SCHEMA.names[:4]


class RunMirror:
    """Incrementally loaded legs, ledger, errors, trips and report for a set of run folders.

    Each load hashes every file but parses only those that changed since the previous load. A legs
    file that was only appended to is resumed after its last complete line, so a truncated line is
    ingested once it is complete and earlier legs are left untouched. If a legs file was rewritten
    or deleted, its stored legs are removed. Progress files are always rewritten and error messages
    may gain lines, so a changed run's ledger and errors are reloaded in full, and its trips and
    report are recomputed from its stored legs.
    """

    def __init__(self, outputs: Outputs, settings: Settings = DEFAULTS) -> None:
        def build_table(name: str, schema, *layout_args) -> RunTable:
            return RunTable(outputs, f"synced_{name}", schema, settings, *layout_args)

        self.spark = outputs.spark
        self.settings = settings
        self.legs = build_table(
            "legs", build_schema(FILE_LINE_SCHEMA, LEG_FIELDS_SCHEMA)
        )
        self.rejected_lines = build_table(
            "rejected_lines",
            build_schema(FILE_LINE_SCHEMA, text=STRING, problem=STRING),
        )
        self.ledger = build_table("ledger", SEARCH_KEY_SCHEMA)
        self.errors = build_table(
            "errors",
            build_schema(FILE_LINE_SCHEMA, SEARCH_KEY_SCHEMA[1:], error_text=STRING),
        )
        self.trips = build_table("trips_csv", TRIPS_SCHEMA, CSV)
        self.report = RunTable(
            outputs, "synced_report", report.REPORT, settings, under=["variant"]
        )
        self._figures = outputs.versions("synced_runs", RUN_METRICS_SCHEMA)
        self._seen = outputs.versions("synced_files", _FILE_STATE_SCHEMA)

    def load(self, files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        """Sync the tables with ``files_df``; return each run's metrics and ``new_leg_count``.

        ``runs_df`` provides ``origin`` and ``adults`` for the links. File state is committed last,
        so the next load recovers from an interrupted one even if the files have changed since.
        """
        with scratch_scope() as persist_result:
            previous_state_df = self._seen.read()
            join_keys = [*_FILE_KEY, "basis"]
            current_state_df = materialize_to_parquet(self._digests(files_df, runs_df))
            unchanged_files_df = previous_state_df.join(
                current_state_df, join_keys, "left_semi"
            )
            changed_files_df = materialize_to_parquet(
                previous_state_df.union(current_state_df).join(
                    unchanged_files_df, join_keys, "left_anti"
                )
            )
            new_legs_df = self.legs.read().limit(0)
            if not changed_files_df.isEmpty():
                changed_runs_df = changed_files_df.select("run_id").distinct()
                # Snapshot the files, since they may change again during the load.
                snapshot_df = materialize_to_parquet(
                    files_df.join(changed_runs_df, "run_id", "left_semi")
                )
                new_legs_df = self._renew(
                    previous_state_df, changed_files_df, snapshot_df, runs_df
                )
            new_leg_counts_df = new_legs_df.groupBy("run_id").agg(
                F.count("*").alias("new_leg_count")
            )
            metrics_df = self._figures.read().join(new_leg_counts_df, "run_id", "left")
            return persist_result(metrics_df.fillna(0, ["new_leg_count"]))

    def _digests(self, files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
        line_count = F.octet_length("body") - F.octet_length(
            F.replace("body", F.lit("\n"))
        )
        hashed_df = files_df.withColumn("line_count", line_count).select(
            *RUN_FILES_SCHEMA.names[:-1],
            run_folder(self.settings),
            F.md5("body").alias("basis"),
            "line_count",
            _line_prefix_digest().alias("lines_read"),
        )
        settings_col = F.lit(repr(self.settings)).alias("settings")
        return (
            hashed_df.join(
                runs_df.select("run_id", "origin", "adults"), "run_id", "left"
            )
            .withColumn(
                "basis",
                F.md5(F.to_json(F.struct("basis", "origin", "adults", settings_col))),
            )
            .select(*_FILE_STATE_SCHEMA.names)
        )

    def _renew(
        self,
        previous_state_df: DataFrame,
        changed_files_df: DataFrame,
        snapshot_df: DataFrame,
        runs_df: DataFrame,
    ) -> DataFrame:
        """Refresh the runs in ``changed_files_df`` from ``snapshot_df``; return the new legs."""
        self._seen.write(
            in_doubt(previous_state_df, changed_files_df, "basis", "lines_read")
        )
        unaffected_state_df = previous_state_df.join(
            changed_files_df, "run_id", "left_anti"
        )
        resume_offsets_df = materialize_to_parquet(
            snapshot_df.withColumn(FOLDER, run_folder(self.settings))
            .join(previous_state_df, _FILE_KEY)
            .where(F.col("lines_read") == _line_prefix_digest())
            .select(*archives.FILE, F.col("line_count").alias("skipped"))
        )
        intact_files_df = unaffected_state_df.select(*archives.FILE).union(
            resume_offsets_df.select(*archives.FILE)
        )
        legs_files_df = previous_state_df.where(
            F.col("file_name") == archives.LEGS_FILE
        )
        stale_files_df = materialize_to_parquet(
            legs_files_df.join(intact_files_df, list(archives.FILE), "left_anti")
        )
        files_to_parse_df = snapshot_df.join(
            resume_offsets_df, list(archives.FILE), "left"
        ).fillna(0, ["skipped"])
        lines_df = materialize_to_parquet(
            archives.parse_leg_lines(files_to_parse_df, F.col("skipped"))
        )
        new_legs_df = archives.archived_legs(lines_df)
        malformed_lines_df = lines_df.where(F.col("problem") != archives.TORN)

        def merge_lines(table: RunTable, df: DataFrame) -> None:
            table.add(table.take_out(stale_files_df, intact_files_df).unionByName(df))

        def overwrite_changed_runs(table: RunTable, df: DataFrame, *sort_cols) -> None:
            merged_df = table.take_out(
                changed_files_df, unaffected_state_df.select("run_id")
            ).unionByName(df)
            table.add(table.in_order(merged_df, sort_cols) if sort_cols else merged_df)

        entries_df = archives.parse_progress_entries(snapshot_df)
        run_concurrently(
            self.spark,
            lambda: merge_lines(self.legs, new_legs_df),
            lambda: merge_lines(
                self.rejected_lines,
                archives.rejected(malformed_lines_df, *FILE_LINE_SCHEMA.names),
            ),
            lambda: overwrite_changed_runs(
                self.ledger, archives.archived_ledger(entries_df)
            ),
            lambda: overwrite_changed_runs(
                self.errors, archives.archived_errors(snapshot_df)
            ),
        )
        changed_runs_df = materialize_to_parquet(
            snapshot_df.select("run_id").distinct()
        )
        legs_df = self.legs.read(changed_runs_df)
        variants_df = checkpoint(
            report.report_variants(archives.in_line_order(legs_df), self.settings)
        )
        report_df = report.fare_report(variants_df, runs_df, self.settings)
        run_concurrently(
            self.spark,
            lambda: overwrite_changed_runs(
                self.trips, report.all_airline_trips(variants_df), *trips.trip_order()
            ),
            lambda: overwrite_changed_runs(
                self.report, report_df, *report.READING_ORDER
            ),
        )
        unaffected_metrics_df = self._figures.read().join(
            unaffected_state_df, "run_id", "left_semi"
        )
        self._figures.write(
            unaffected_metrics_df.unionByName(
                self._stored_figures(changed_runs_df, legs_df)
            )
        )
        self._seen.write(
            unaffected_state_df.unionByName(self._digests(snapshot_df, runs_df))
        )
        return new_legs_df

    def _stored_figures(self, runs_df: DataFrame, legs_df: DataFrame) -> DataFrame:
        source_dfs = [
            legs_df,
            *[table.read(runs_df) for table in (self.ledger, self.errors, self.trips)],
        ]
        tagged_dfs = [
            df.select("run_id", F.lit(name))
            for name, df in zip(COUNT_COLUMNS, source_dfs)
        ]
        counts_df = (
            reduce(
                DataFrame.union, tagged_dfs, runs_df.withColumn("counted", F.lit(""))
            )
            .groupBy("run_id")
            .agg(
                *[
                    F.count_if(F.col("counted") == name).alias(name)
                    for name in COUNT_COLUMNS
                ]
            )
        )
        report_df = self.report.read(runs_df).where(
            F.col("variant") == report.ALL_AIRLINES
        )
        best_trips_df = first_per_group(
            report_df, ["run_id"], trips.trip_order()
        ).select(
            "run_id",
            F.col("total_price").alias("best_price"),
            F.col("link").alias("best_link"),
        )
        return counts_df.join(best_trips_df, "run_id", "left")


def _line_prefix_digest() -> Column:
    """Hash the first ``line_count`` lines of ``body``, including the trailing newline."""
    prefix = F.call_function(
        "substring_index", F.col("body"), F.lit("\n"), F.col("line_count")
    )
    return F.md5(F.left("body", F.length(prefix) + F.least("line_count", F.lit(1))))
