"""Streaming jobs that consume search responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from fareloom.operators.ledger import (
    EMPTY,
    ERROR,
    OK,
    with_sort_merge_hint,
    filter_pending_searches,
)
from fareloom.operators.legs import as_stored
from fareloom.operators.offers import build_legs
from fareloom.operators.planning import attach_city
from fareloom.operators.responses import (
    classify_responses,
    is_failure,
    build_search_outcomes,
    is_within_attempt_limit,
)
from fareloom.schemas import (
    DOUBLE,
    FAILURES_SCHEMA,
    TIMESTAMP,
    INT,
    LEDGER_SCHEMA,
    LONG,
    NEW_LEGS_SCHEMA,
    RAW_OFFER_SCHEMA,
    SEARCH_KEY,
    SEARCH_KEY_SCHEMA,
    SEARCH_RESPONSES_SCHEMA,
    STRING,
    select_fields,
    build_schema,
)
from fareloom.session import scratch_scope, materialize_to_parquet, run_concurrently
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs
from fareloom.streaming.job import StreamJob, UpsertStreamJob, computed_once
from fareloom.streaming.live_table import LiveTable

# Pruned read schema for jobs that only need the number of offers.
_RESPONSE_COUNTING_SCHEMA = build_schema(
    SEARCH_RESPONSES_SCHEMA[:-1], offers=ArrayType(build_schema(stops=STRING))
)


def _classify_and_deduplicate(responses: DataFrame, *columns: str) -> DataFrame:
    # Duplicates share a timestamp. Including it in the key lets a watermark evict the state.
    dedup_key = ["response_id", "fetched_at"]
    return (
        classify_responses(responses)
        .select(*dedup_key, *columns)
        .dropDuplicates(dedup_key)
    )


class LegIngestJob(UpsertStreamJob):
    """Converts responses to legs and maintains a ledger with each failed search's error message.

    A streaming aggregation selects one response per search. Its state is only a few values per
    search: offers bypass the aggregation and are converted to legs in the micro-batch that selects
    their response. If a higher-ranked response arrives late, it replaces the earlier legs, even if
    it produces no legs itself.

    Responses are not redelivered, so selected offers for an unlisted destination are stored in the
    ledger as ``held_offers``. They are converted to legs once the job is created with a
    ``destinations`` table that includes that destination.
    """

    name = "leg_ingest"
    reads = {"search_responses": SEARCH_RESPONSES_SCHEMA}
    depends_on = ("max_attempts", "max_duration_hrs", "max_stops")

    def __init__(
        self, outputs: Outputs, destinations: DataFrame, settings: Settings = DEFAULTS
    ):
        super().__init__(outputs, settings)
        self.destinations = destinations
        response_schema = build_schema(
            attempt=INT, response_id=LONG, fetched_at=TIMESTAMP
        )
        failure_schema = build_schema(error_text=STRING, failed_at=TIMESTAMP)
        outcome_schema = build_schema(
            LEDGER_SCHEMA,
            response_schema,
            failure_schema,
            held_offers=ArrayType(RAW_OFFER_SCHEMA),
        )
        self.ledger = LiveTable(outputs, "live_ledger", outcome_schema, SEARCH_KEY)
        self.table = LiveTable(
            outputs,
            "live_legs",
            build_schema(NEW_LEGS_SCHEMA, response_id=LONG),
            SEARCH_KEY,
        )

    def changes(self, responses: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp and is stable on replay.
        batch_time = F.current_timestamp()
        is_ok = F.col("status") == OK
        sort_key = F.when(
            is_ok, F.struct("attempt", "response_id", "arrived_at", "answered_at")
        )
        best, worst = F.min(sort_key), F.max(sort_key)
        outcomes = build_search_outcomes(
            responses.withColumns(
                {"arrived_at": batch_time, "answered_at": F.col("fetched_at")}
            ),
            self.settings,
            best["answered_at"].alias("fetched_at"),
            (best["arrived_at"] == batch_time).alias("just_chosen"),
            (best["response_id"] != worst["response_id"]).alias("has_rival"),
        )
        responses_with_offers = responses.where(
            is_within_attempt_limit(self.settings) & (F.size("offers") > 0)
        )
        return outcomes.unionByName(
            responses_with_offers.select(
                *SEARCH_KEY, "attempt", "response_id", "offers"
            ),
            allowMissingColumns=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A newly selected response also ranks first within its own micro-batch.
        sort_key = F.when(F.isnotnull("offers"), F.struct("attempt", "response_id"))
        outcome_struct = F.struct(*batch_df.drop(*SEARCH_KEY, "offers").columns)
        outcome = F.first(F.when(F.isnull("offers"), outcome_struct), ignorenulls=True)
        offers = F.when(outcome["just_chosen"], F.min_by("offers", sort_key))
        searches = batch_df.groupBy(*SEARCH_KEY).agg(
            outcome.alias("outcome"), offers.alias("offers")
        )
        with computed_once(
            searches.select(*SEARCH_KEY, "outcome.*", "offers")
        ) as outcomes:
            run_concurrently(
                self.outputs.spark,
                lambda: self.ledger.publish(self._new_entries(outcomes), batch_id),
                lambda: self.table.publish(
                    self._new_legs(outcomes.where("just_chosen")), batch_id
                ),
            )

    def _new_entries(self, outcomes: DataFrame) -> DataFrame:
        # Skip searches whose selected response is unchanged, so their held offers are preserved.
        changed = outcomes.where(F.coalesce("just_chosen", F.lit(True)))
        held_offers = F.when(F.isnull("city_name"), F.col("offers"))
        return attach_city(changed, self.destinations, "left").withColumn(
            "held_offers", held_offers
        )

    def _new_legs(self, selected: DataFrame) -> DataFrame:
        tombstones = selected.where("has_rival").select(*SEARCH_KEY)
        legs = build_legs(selected, self.destinations, self.settings)
        return legs.unionByName(tombstones, allowMissingColumns=True)

    def result(self) -> DataFrame:
        self._catch_up()
        return self.table.current().select(*NEW_LEGS_SCHEMA.names)

    def _catch_up(self) -> None:
        """Update both tables to the latest batch and release offers for newly listed destinations."""
        _, released = run_concurrently(
            self.outputs.spark, self.table.current, self._released
        )
        if released is not None and not self._is_half_published():
            self.table.amend(build_legs(released, self.destinations, self.settings))
            self.ledger.amend(released)

    def _released(self) -> DataFrame | None:
        held_entries = self.ledger.current().where(F.isnotnull("held_offers"))
        releasable = held_entries.join(self.destinations, "destination", "left_semi")
        return (
            releasable.withColumnRenamed("held_offers", "offers")
            if releasable.count()
            else None
        )

    def _is_half_published(self) -> bool:
        return self.ledger.versions.last() != self.table.versions.last()

    def failures(self) -> DataFrame:
        """Return the searches that have only failed so far, with their latest error message."""
        return self.ledger.current().where(is_failure()).select(*FAILURES_SCHEMA.names)

    @scratch_scope()
    def hand_over(self, inputs: Inputs) -> None:
        """Append the legs and completed searches to the input tables shared by all jobs.

        As in the fare search, a search already completed in those tables keeps its existing legs,
        unless all of its results were empty or failed. Searches for unlisted runs or destinations
        are not exported. The ledger is written last, so this is safe to interrupt and rerun.
        """
        self._catch_up()
        outcomes = self.ledger.current().dropna(subset="status")
        legs = self.table.current()
        if self._is_half_published():
            raise RuntimeError(
                "A batch is half published: let the stream finish it first"
            )
        completed = inputs.ledger.where(
            F.isnull("status") | ~F.col("status").isin(EMPTY, ERROR)
        )
        to_append = materialize_to_parquet(
            filter_pending_searches(outcomes.where(F.isnull("held_offers")), completed)
            .join(inputs.ledger.distinct(), LEDGER_SCHEMA.names, "left_anti")
            .join(inputs.runs, "run_id", "left_semi")
            .join(self.destinations, "destination", "left_semi")
        )
        if not to_append.isEmpty():
            inputs.append(
                "stored_legs", as_stored(legs, to_append, inputs.runs, inputs.legs)
            )
            inputs.append("progress_keys", to_append.select(*LEDGER_SCHEMA.names))


class FirstResponsesJob(StreamJob):
    """Emits a single successful response for each search that is not in ``ledger``.

    Rows are never retracted, so Spark's built-in file sink appends them exactly once. Spark lists
    the files of ``ledger`` only once, so entries added later take effect on the next restart.
    """

    name = "first_responses"
    reads = {"search_responses": _RESPONSE_COUNTING_SCHEMA}
    depends_on = ("max_attempts",)

    def __init__(
        self, outputs: Outputs, ledger: DataFrame, settings: Settings = DEFAULTS
    ):
        super().__init__(outputs, settings)
        self.ledger = ledger
        schema = build_schema(SEARCH_KEY_SCHEMA, response_id=LONG, offer_count=INT)
        self.passed = outputs.dataset(self.name, schema)

    def changes(self, responses: DataFrame) -> DataFrame:
        is_valid = is_within_attempt_limit(self.settings) & (F.col("status") == OK)
        valid_responses = (
            classify_responses(responses)
            .where(is_valid)
            .select(*self.passed.schema.names)
        )
        return filter_pending_searches(valid_responses, self.ledger).dropDuplicates(
            list(SEARCH_KEY)
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.passed.path)

    def result(self) -> DataFrame:
        return self.passed.read()


class RunProgressJob(UpsertStreamJob):
    """Counts how many of each run's ``required_searches`` have received a response.

    Each new instance adds any untracked searches; previously tracked searches still count.
    """

    name = "run_progress"
    reads = {
        "search_responses": select_fields(
            SEARCH_RESPONSES_SCHEMA, "response_id", *SEARCH_KEY, "fetched_at"
        )
    }

    def __init__(self, outputs: Outputs, required_searches: DataFrame):
        super().__init__(outputs)
        tracked_searches = outputs.dataset("tracked_searches", SEARCH_KEY_SCHEMA)
        tracked_searches.append_missing(required_searches, SEARCH_KEY)
        self.needed = tracked_searches.read()
        totals = self.needed.groupBy("run_id").agg(F.count("*").alias("pending_count"))
        self.totals = outputs.publish("pending_counts", totals)
        schema = build_schema(
            run_id=LONG, answered_count=LONG, last_fetched_at=TIMESTAMP
        )
        self.table = LiveTable(outputs, self.name, schema, ["run_id"])

    def changes(self, responses: DataFrame) -> DataFrame:
        tracked_responses = responses.join(
            with_sort_merge_hint(self.needed), list(SEARCH_KEY), "left_semi"
        )
        # Count each search only on its first response, but let any response advance last_fetched_at.
        first_responses = tracked_responses.dropDuplicates(list(SEARCH_KEY)).withColumn(
            "is_first", F.lit(True)
        )
        return (
            tracked_responses.unionByName(first_responses, allowMissingColumns=True)
            .groupBy("run_id")
            .agg(
                F.count("is_first").alias("answered_count"),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )

    def result(self) -> DataFrame:
        answered_count = F.coalesce("answered_count", F.lit(0))
        runs = self.totals.read().join(self.table.current(), "run_id", "left")
        return runs.select(
            "run_id",
            "pending_count",
            answered_count.alias("answered_count"),
            (F.col("pending_count") - answered_count).alias("remaining_count"),
            "last_fetched_at",
        )


class FailureWindowsJob(UpsertStreamJob):
    """Counts total, error and empty responses over sliding windows to monitor the provider."""

    name = "failure_windows"
    reads = {"search_responses": _RESPONSE_COUNTING_SCHEMA}

    def __init__(
        self, outputs: Outputs, length: str = "10 minutes", step: str = "5 minutes"
    ):
        super().__init__(outputs, length=length, step=step)
        self.length, self.step = length, step
        count_fields = dict.fromkeys(
            ("response_count", "error_count", "empty_count"), LONG
        )
        schema = build_schema(
            window_start=TIMESTAMP, **count_fields, error_share=DOUBLE
        )
        self.table = LiveTable(outputs, self.name, schema, ["window_start"])

    def changes(self, responses: DataFrame) -> DataFrame:
        return (
            _classify_and_deduplicate(responses, "status")
            .groupBy(F.window("fetched_at", self.length, self.step))
            .agg(
                F.count("*").alias("response_count"),
                F.count_if(F.col("status") == ERROR).alias("error_count"),
                F.count_if(F.col("status") == EMPTY).alias("empty_count"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("error_share", F.col("error_count") / F.col("response_count"))
        )


def _merge_spans(spans: DataFrame, group_col: str | Column) -> DataFrame:
    return spans.groupBy("run_id", group_col).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("response_count").alias("response_count"),
        F.sum("offer_count").alias("offer_count"),
    )


class FetchSessionsJob(UpsertStreamJob):
    """Sessionizes each run's responses: inactivity longer than ``gap`` starts a new session.

    Spark's session windows require a watermark and process an entire run in one task. Instead,
    responses are pre-aggregated by run and by time slot of length ``gap``. A session boundary
    cannot fall within a slot, so sessions are built by merging the slot aggregates, and a late
    response updates only one slot.
    """

    name = "fetch_sessions"
    reads = {"search_responses": _RESPONSE_COUNTING_SCHEMA}

    def __init__(self, outputs: Outputs, gap: dt.timedelta = dt.timedelta(minutes=10)):
        super().__init__(outputs, gap=gap)
        self.gap_micros = gap // dt.timedelta(microseconds=1)
        span_schema = build_schema(
            run_id=LONG,
            started_at=TIMESTAMP,
            ended_at=TIMESTAMP,
            response_count=LONG,
            offer_count=LONG,
        )
        self.table = LiveTable(
            outputs,
            "fetch_slots",
            build_schema(span_schema, slot=LONG),
            ["run_id", "slot"],
        )
        self.sessions = outputs.versions(self.name, span_schema)

    def changes(self, responses: DataFrame) -> DataFrame:
        event_time = F.col("fetched_at")
        span_cols = {
            "started_at": event_time,
            "ended_at": event_time,
            "response_count": F.lit(1),
        }
        slot = F.floor(F.unix_micros(event_time) / self.gap_micros).alias("slot")
        spans = _classify_and_deduplicate(
            responses, "run_id", "offer_count"
        ).withColumns(span_cols)
        return _merge_spans(spans, slot)

    def result(self) -> DataFrame:
        slots = self.table.current()
        batch_id = self.table.versions.last()
        if batch_id > self.sessions.last():
            # A run has a fixed number of slots per day, so its duration bounds the partition size.
            run_window = Window.partitionBy("run_id").orderBy("slot")
            idle_micros = F.unix_micros("started_at") - F.unix_micros(
                F.lag("ended_at").over(run_window)
            )
            flagged = slots.withColumn("resumed", idle_micros > self.gap_micros)
            sessionized = flagged.withColumn(
                "session", F.count_if("resumed").over(run_window)
            )
            self.sessions.write(_merge_spans(sessionized, "session"), batch_id)
        return self.sessions.read()
