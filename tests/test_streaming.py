"""Test streaming jobs on late, duplicate and out-of-order input, restarting before each batch."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from fareloom import cli, schemas
from fareloom.plans import backfills, coverage, pairing
from fareloom.sources import Inputs, Outputs
from fareloom.streaming.awards import AwardMatchingJob
from fareloom.streaming.backfill import read_file_stream
from fareloom.streaming.legs import CityDealsJob, PriceDropAlertsJob, SearchSummariesJob
from fareloom.streaming.responses import (
    FailureWindowsJob,
    FetchSessionsJob,
    FirstResponsesJob,
    LegIngestJob,
    RunProgressJob,
)
from tests.feeding import process_batches, crash_before_commit
from tests.rows import (
    DESTINATIONS,
    at,
    get_file_mtimes,
    make_df,
    make_leg,
    make_offer,
    make_response,
    run,
    make_search,
    values,
    write_parquet_file,
    write_inputs,
)
from tests.stopping import fail_writes, crash_before_write

RUN_IDS = range(30)


def test_higher_priority_response_replaces_existing_legs(outputs):
    job = LegIngestJob(outputs, make_df(DESTINATIONS, schemas.DESTINATIONS_SCHEMA))
    retries = [
        make_response(10 + day, [make_offer(f"${day}")], attempt=2, day=day)
        for day in (1, 2, 3)
    ]
    failures = [
        make_response(20 + day, None, day=day, error_text=f"day {day}")
        for day in (4, 5)
    ]
    crash_before_commit(job, retries + failures)
    late_responses = [
        make_response(1, [make_offer("$10"), make_offer("$11")], day=1),
        make_response(2, [make_offer(duration="12 hr")], day=2),
        make_response(30, [make_offer("$40")], day=4, attempt=2),
        make_response(31, [], day=5, attempt=2),
    ]
    assert values(process_batches(job, late_responses + retries), "price") == [
        3,
        10,
        11,
        40,
    ]
    assert values(job.failures(), "error_text") == ["day 5"]
    assert values(job.ledger.current(), "status") == ["error", "ok", "ok", "ok", "ok"]


@pytest.mark.parametrize(
    "failing, price, response_id",
    [("live_ledger_changes", 1, 9), ("live_legs_changes", 9, 1)],
)
def test_crash_between_legs_and_ledger_writes_creates_no_duplicates(
    outputs, failing, price, response_id
):
    job = LegIngestJob(outputs, make_df(DESTINATIONS, schemas.DESTINATIONS_SCHEMA))
    process_batches(job, [make_response(9, [make_offer("$9")], attempt=2)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_writes(patch, failing)
        process_batches(job, [make_response(1, [make_offer("$1")])])
    assert values(job.result(), "price") == [price]
    assert values(job.ledger.current(), "response_id") == [response_id]
    assert values(
        process_batches(job, [make_response(1, [make_offer("$1")])]), "price"
    ) == [1]
    assert values(job.ledger.current(), "response_id") == [1]
    # The redelivered response is not published again.
    published_df = outputs.spark.read.parquet(outputs.path("live_legs_changes")).dropna(
        subset="price"
    )
    assert values(published_df, "batch_id", "price") == [(0, 9), (1, 1)]


def test_streamed_legs_are_paired_and_their_searches_not_replanned(
    spark, tmp_path, outputs
):
    responses = [
        make_response(1, [make_offer("$327")]),
        make_response(2, [make_offer("$350")], direction="return", day=5),
    ]
    tables = {
        "destinations": DESTINATIONS,
        "search_runs": [run()],
        "search_responses": responses,
    }
    data_dir = write_inputs(tmp_path / "in", as_folders=True, **tables)
    backfills.stream_ingest_legs(spark, data_dir, outputs.folder, in_place=True)
    command = ["load", "--input", data_dir, "--session", outputs.folder]
    cli.main(command)
    assert values(pairing.top_trips(spark, data_dir), "total_price") == [677]
    assert coverage.pending_searches(spark, data_dir).count() == 10 - 2
    mtimes_before = get_file_mtimes(data_dir)
    cli.main(command)
    assert get_file_mtimes(data_dir) == mtimes_before


def test_hand_over_loads_only_pending_searches_and_recovers_from_crashes(
    spark, tmp_path, outputs
):
    completed = [make_search(day=2, status="ok"), make_search(day=3)]
    tables = {
        "destinations": DESTINATIONS,
        "search_runs": [run()],
        "progress_keys": completed,
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "in", as_folders=True, **tables))
    job = LegIngestJob(outputs, inputs.destinations)
    initial_responses = [
        make_response(day, [make_offer(f"${day}")], day=day, attempt=2)
        for day in (1, 2, 3)
    ]
    unmatched_responses = [
        make_response(5, [make_offer()], run_id=2),
        make_response(6, [make_offer()], destination="LIS"),
    ]
    process_batches(
        job,
        [
            *initial_responses,
            *unmatched_responses,
            make_response(4, None, day=4, error_text=""),
        ],
    )
    for table_name in ("stored_legs.parquet", "progress_keys.parquet"):
        crash_before_write(table_name, job.hand_over, inputs)
    job.hand_over(inputs)
    assert values(inputs.legs, "price") == [1]

    late_responses = [
        make_response(7, [make_offer("$7")]),
        make_response(8, [make_offer("$8")], day=4, attempt=2),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_writes(patch, "live_legs_changes")
        process_batches(job, late_responses)
    with pytest.raises(RuntimeError, match="half published"):
        job.hand_over(inputs)
    process_batches(job, late_responses)
    job.hand_over(inputs)
    stored_legs = values(inputs.legs, "leg_id", "price", "origin", "saved_at")
    assert stored_legs == [(1, 1, "BOS", at(minutes=1)), (2, 8, "BOS", at(minutes=8))]
    assert values(inputs.ledger, "status") == [None, "error", "ok", "ok", "ok"]


def test_each_pending_search_is_emitted_exactly_once(outputs):
    job = FirstResponsesJob(
        outputs, make_df([make_search(day=3)], schemas.LEDGER_SCHEMA)
    )
    first_batch = [
        make_response(5, [make_offer()] * 2),
        make_response(6, [], day=2),
        make_response(7, [make_offer()], day=3),
    ]
    process_batches(job, first_batch + first_batch)
    # Simulate a crash between the sink commit and the checkpoint commit to force a batch replay.
    Path(job.work_path("checkpoint/commits")).rename(job.work_path("lost_commits"))
    second_batch = [make_response(1, [make_offer()]), make_response(8, [None], day=2)]
    second_batch.append(make_response(9, [make_offer()], attempt=4, day=4))
    assert values(
        process_batches(job, first_batch + second_batch), "response_id", "offer_count"
    ) == [(5, 2), (8, 1)]

    restarted_job = FirstResponsesJob(
        outputs, make_df([make_search(day=5)], schemas.LEDGER_SCHEMA)
    )
    assert values(
        process_batches(restarted_job, [make_response(10, [make_offer()], day=5)]),
        "response_id",
    ) == [5, 8]


def test_replayed_batch_is_not_double_counted(outputs):
    job = SearchSummariesJob(outputs)
    crash_before_commit(
        job, [make_leg(5, "return", 1, 80), make_leg(6, "return", 1, 90)]
    )
    summaries_df = process_batches(job, [make_leg(1, "return", 1, 80, airline=None)])
    assert values(summaries_df, "leg_count", "best_price", "best_airline") == [
        (3, 80, None)
    ]


def test_progress_counts_each_search_on_first_response(outputs):
    planned_searches = [make_search(day=1), make_search(day=2), make_search(run_id=2)]
    job = RunProgressJob(outputs, make_df(planned_searches, schemas.SEARCH_KEY_SCHEMA))
    process_batches(job, [make_response(1, None), make_response(9, [], day=7)])
    progress_df = process_batches(
        job, [make_response(1, None), make_response(2, [], attempt=2)]
    )
    assert values(progress_df) == [(1, 2, 1, 1, at(minutes=2)), (2, 1, 0, 1, None)]

    restarted_job = RunProgressJob(
        outputs,
        make_df([make_search(day=2), make_search(day=3)], schemas.SEARCH_KEY_SCHEMA),
    )
    progress_df = process_batches(restarted_job, [make_response(3, [], day=3)])
    assert values(progress_df) == [(1, 3, 2, 1, at(minutes=3)), (2, 1, 0, 1, None)]


def test_deals_pair_legs_across_batches_and_drop_stale_rows(outputs):
    job = CityDealsJob(outputs)
    assert values(process_batches(job, [make_leg(1, "return", 4, 50)])) == []
    deals_df = process_batches(job, [make_leg(2, "outbound", 1, 100)])
    assert values(deals_df, "city_name", "total_price") == [("Cancun", 150)]
    deals_df = process_batches(
        job, [make_leg(3, "outbound", 1, 10, city_name="Cancún")]
    )
    assert values(deals_df, "city_name", "total_price") == [("Cancún", 60)]


def test_late_leg_retracts_alert(outputs):
    def make_observation(day: int, price: int) -> dict:
        return make_leg(day, "outbound", 1, price, saved_at=at(days=day))

    job = PriceDropAlertsJob(outputs)
    assert values(
        process_batches(job, [make_observation(1, 100), make_observation(3, 90)]),
        "previous_fare",
        "fare",
    ) == [(100, 90)]
    assert values(process_batches(job, [make_observation(2, 95)])) == []
    assert values(process_batches(job, [make_observation(4, 0)])) == []


def test_detects_price_drops_within_and_across_days(outputs):
    def make_observation(hours: int, price: int) -> dict:
        return make_leg(hours, "outbound", 1, price, saved_at=at(hours=hours))

    job = PriceDropAlertsJob(outputs)
    crash_before_commit(
        job,
        [
            make_observation(1, 100),
            make_observation(2, 80),
            make_observation(2, 95),
            make_observation(3, 79),
            make_observation(50, 70),
        ],
    )
    assert values(job.result(), "previous_fare", "fare") == [(79, 70), (100, 80)]
    alerts_df = process_batches(
        job,
        [make_observation(1, 85), make_observation(23, 71), make_observation(49, 200)],
    )
    assert values(alerts_df, "previous_saved_at", "saved_at", "fare") == [
        (at(hours=3), at(hours=23), 71),
        (at(hours=49), at(hours=50), 70),
    ]


def test_markets_share_state_rows_but_update_independently(spark, outputs, tmp_path):
    def run_batch(batch_id: int, *fares: tuple):
        rows = [
            make_leg(
                0, "outbound", 1, price, origin=f"A{market}", saved_at=at(days=day)
            )
            for market, day, price in fares
        ]
        write_parquet_file(tmp_path / "in" / f"{batch_id}.parquet", rows, schema)
        query = job.start(read_file_stream(spark, str(tmp_path / "in"), schema))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    job = PriceDropAlertsJob(outputs)
    [schema] = job.reads.values()
    state_metrics = run_batch(
        0, *[(n, day, 100 - 20 * day) for n in range(300) for day in (0, 1)]
    )
    assert state_metrics.numRowsTotal <= 3 * 16
    assert values(job.result(), "fare") == [80] * 300
    assert run_batch(1, (7, 1, 50), (8, 1, 80), (9, 1, 85)).numRowsUpdated == 2
    assert set(values(job.table.changes.read(), "origin")) == {"A7"}
    assert values(job.result(), "fare") == [50] + [80] * 299


def test_response_is_counted_once_per_sliding_window(outputs):
    job = FailureWindowsJob(outputs)
    crash_before_commit(job, [make_response(5, None, error_text="")] * 2)
    windows_df = process_batches(
        job, [make_response(5, None, error_text=""), make_response(4, [])]
    )
    assert values(windows_df) == [
        (at(minutes=-5), 1, 0, 1, 0.0),
        (at(minutes=0), 2, 1, 1, 0.5),
        (at(minutes=5), 1, 1, 0, 1.0),
    ]


def test_caller_supplied_watermark_evicts_state(spark, outputs, tmp_path):
    rows = [make_response(minute, []) for minute in (1, 2, 3, 500)]
    write_parquet_file(
        tmp_path / "in" / "0.parquet", rows, schemas.SEARCH_RESPONSES_SCHEMA
    )
    stream_df = read_file_stream(
        spark, str(tmp_path / "in"), schemas.SEARCH_RESPONSES_SCHEMA
    )
    job = FailureWindowsJob(outputs)
    query = job.start(stream_df.withWatermark("fetched_at", "1 hour"))
    query.awaitTermination()
    # Only the latest response and its two windows remain in state.
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [2, 1]
    assert values(job.result(), "response_count") == [1, 1, 3, 3]


def test_late_response_merges_two_sessions(outputs):
    job = FetchSessionsJob(outputs)
    initial_responses = [make_response(3, [make_offer()]), make_response(23, None)]
    crash_before_commit(job, initial_responses)
    assert values(job.result(), "response_count") == [1, 1]
    merged_df = process_batches(
        job, [make_response(13, [make_offer()] * 2), *initial_responses]
    )
    assert values(merged_df) == [(1, at(minutes=3), at(minutes=23), 3, 3)]


def test_replies_match_pages_regardless_of_arrival_order(outputs):
    def make_page(fetch_id: int) -> dict:
        return make_search(fetch_id=fetch_id, fetched_at=at(), html="x" * 5_000)

    def make_reply(fetch_id: int, **delay) -> dict:
        return {"fetch_id": fetch_id, "replied_at": at(**delay)}

    job = AwardMatchingJob(outputs)
    assert values(
        process_batches(job, [make_page(1), make_page(2)], [make_reply(3)]), "answered"
    ) == [False, False]
    matches_df = process_batches(
        job,
        [make_page(3), make_page(1)],
        [make_reply(1, hours=1), make_reply(2, hours=1, microseconds=1)],
    )
    assert values(matches_df, "fetch_id", "answered") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_append_only_directory_is_streamed_in_place(spark, tmp_path, outputs):
    job_args = (spark, str(tmp_path / "in"), outputs.folder)
    for file_number in (1, 2):
        path = tmp_path / f"in/stored_legs.parquet/{file_number}.parquet"
        write_parquet_file(
            path, [make_leg(file_number, "return", 1, 9)], schemas.STORED_LEGS_SCHEMA
        )
        summaries_df = backfills.stream_search_summary(*job_args, in_place=True)
        assert values(summaries_df, "leg_count") == [file_number]
    assert not list(Path(outputs.folder).rglob("inbox"))
    with pytest.raises(ValueError, match="in_place=True"):
        backfills.stream_search_summary(*job_args)


def test_uses_rocksdb_state_store_in_unconfigured_session(spark, tmp_path):
    default_session = spark.newSession()
    write_parquet_file(
        tmp_path / "in" / "0.parquet",
        [make_leg(1, "return", 1, 9)],
        schemas.STORED_LEGS_SCHEMA,
    )
    job = SearchSummariesJob(Outputs(default_session, str(tmp_path / "out")))
    query = job.start(
        read_file_stream(
            default_session, str(tmp_path / "in"), schemas.STORED_LEGS_SCHEMA
        )
    )
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert (
        default_session.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


@pytest.mark.parametrize(
    "make_job, batches",
    [
        (CityDealsJob, 20),
        (PriceDropAlertsJob, 20),
        (
            lambda outputs: LegIngestJob(
                outputs, make_df(DESTINATIONS, schemas.DESTINATIONS_SCHEMA)
            ),
            8,
        ),
        (lambda outputs: FirstResponsesJob(outputs, make_all_run_searches_df()), 8),
        (lambda outputs: RunProgressJob(outputs, make_all_run_searches_df()), 8),
        (FetchSessionsJob, 8),
    ],
)
def test_micro_batch_reads_no_output_and_writes_only_affected_rows(
    spark, tmp_path, outputs, monkeypatch, make_job, batches
):
    job = make_job(outputs)
    [schema] = job.reads.values()
    for batch_id in range(batches):
        # Each batch contains a new run on a new route and a late row for an earlier run.
        rows = [
            make_response(row_id, [make_offer()])
            | make_leg(row_id, "return", 1, 9, run_id=run_id, origin=f"A{run_id}")
            for row_id, run_id in enumerate(
                [RUN_IDS[batch_id], RUN_IDS[batch_id // 3]], 2 * batch_id
            )
        ]
        write_parquet_file(tmp_path / "in" / f"{batch_id}.parquet", rows, schema)

    mtimes_before = get_file_mtimes(outputs.folder)
    for method_name in ("load", "parquet"):
        monkeypatch.delattr(DataFrameReader, method_name)
    query = job.start(
        read_file_stream(spark, str(tmp_path / "in"), schema, files_per_batch=1)
    )
    query.awaitTermination()
    new_files = [
        path for path in get_file_mtimes(outputs.folder) if path not in mtimes_before
    ]
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in new_files
        if path.suffix == ".parquet"
    )
    assert (
        query.lastProgress.batchId + 1 == batches and query.lastProgress.stateOperators
    )
    assert rows_written <= 3 * batches


def make_all_run_searches_df():
    return make_df(
        [make_search(run_id=run_id) for run_id in RUN_IDS], schemas.LEDGER_SCHEMA
    )
