"""Per-task memory must stay bounded as tables grow, regardless of file compression ratio."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from fareloom.operators import award_pages, planning, trip_options
from fareloom.plans import (
    analytics,
    award_search,
    backfills,
    coverage,
    pairing,
    storage,
)
from fareloom.schemas import LEDGER_SCHEMA, STORED_LEGS_SCHEMA
from fareloom.sources import Inputs
from fareloom.sources.tables import conform_to_schema
from fareloom.streaming.job import StreamJob
from tests.rows import (
    DESTINATIONS,
    at,
    make_df,
    make_leg,
    may_date,
    make_offer,
    make_response,
    run,
    make_search,
    values,
    write_parquet_file,
    write_inputs,
)


@pytest.fixture
def data_dir(tmp_path):
    page = {"fetch_id": 1, "attempt": 1, "fetched_at": at(), "html": ""}
    return write_inputs(
        tmp_path / "in",
        destinations=DESTINATIONS,
        search_runs=[run(1), run(2, fare_type="award")],
        stored_legs=[make_leg(1, "outbound", 1, 100)],
        progress_keys=[make_search(), make_search(run_id=2)],
        search_responses=[make_response(1, [make_offer()], day=2)],
        award_pages=[page | make_search(run_id=2, day=2)],
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_search_key_join_types(plan: str) -> set[str]:
    """Return the join strategies that ``plan`` uses for joins on the search key."""
    return set(re.findall(r"(\w+Join) \[run_id#\w+, direction#\w+, destination#", plan))


@pytest.mark.parametrize(
    "job",
    [
        coverage.add_destinations,
        award_search.award_links,
        award_search.award_search_run,
        coverage.coverage_gaps,
        award_search.merge_award_offers,
        coverage.pending_searches,
        analytics.reusable_fares,
        coverage.retry_failed_searches,
        coverage.shared_fetch_queue,
        coverage.coverage_gap_ranges,
    ],
)
def test_ledger_joins_use_sort_merge(spark, data_dir, monkeypatch, job):
    plans, dataframe_cls = [], type(spark.range(0))
    original_init = DataFrameWriter.__init__
    original_checkpoint = dataframe_cls.checkpoint

    def spy_writer_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    plans.append(get_executed_plan(job(spark, data_dir)))
    assert get_search_key_join_types("".join(plans)) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "job", [backfills.stream_skip_completed, backfills.stream_run_progress]
)
def test_streaming_search_key_joins_use_sort_merge(spark, data_dir, monkeypatch, job):
    queries, original_start = [], StreamJob.start

    def spy_start(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", spy_start)
    assert job(spark, data_dir, batches=1).count() == 1
    assert get_search_key_join_types(queries[0]._jsq.explainInternal(False)) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    "job",
    [
        pairing.cheapest_leg,
        storage.compact_legs,
        pairing.alternative_leg_pairs,
    ],
)
def test_legs_scan_has_bounded_partition_size(spark, tmp_path, job):
    legs_df = spark.range(0, 14, 1, 7).selectExpr(
        "id AS leg_id", "'outbound' AS direction"
    )
    conform_to_schema(legs_df, STORED_LEGS_SCHEMA).write.parquet(
        str(tmp_path / "stored_legs.parquet")
    )
    session = spark.newSession()
    sc = spark.sparkContext
    # Each of the seven files counts as 16 MB; by default Spark would pack them into one partition.
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        result_df = job(session, str(tmp_path))
        result_df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(tmp_path))))
    assert tracker.getStageInfo(min(first_job.stageIds)).numTasks == 7
    assert result_df.sparkSession is session and session.conf.getAll == original_conf


def test_leg_pairs_are_pruned_before_ranking(monkeypatch):
    top_n_inputs = []
    original_top_n = trip_options.top_n

    def spy_top_n(df, *args):
        top_n_inputs.append(df)
        return original_top_n(df, *args)

    monkeypatch.setattr(trip_options, "top_n", spy_top_n)
    outbound_legs = [
        make_leg(n, "outbound", 1, 100 + 10 * (n // 2), airline=f"A{n}")
        for n in range(6)
    ]
    return_legs = [make_leg(10 + n, "return", 4, 100 + 7 * n) for n in range(6)]
    all_pairs = sorted(
        (a["price"] + b["price"], a["leg_id"], b["leg_id"])
        for a in outbound_legs
        for b in return_legs
    )
    pairs_df = trip_options.find_alternative_leg_pairs(
        make_df(outbound_legs + return_legs, STORED_LEGS_SCHEMA)
    )
    assert (
        values(pairs_df, "total_price", "outbound_leg_id", "return_leg_id")
        == all_pairs[:5]
    )
    assert top_n_inputs[-1].count() == 10


def get_stage_task_counts(spark, group_id: str) -> list[int]:
    """Return the task count of each executed stage in a job group, ordered by stage ID."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    stages = map(
        tracker.getStageInfo,
        sorted(stage_id for job in jobs for stage_id in job.stageIds),
    )
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


@pytest.fixture
def job_group(spark, tmp_path):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    yield str(tmp_path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def seven_ledger_files(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        as_folders=True,
        destinations=DESTINATIONS,
        search_runs=[run(1), run(2, fare_type="award")],
        search_responses=[make_response(1, [make_offer()], day=9)],
    )
    for day in range(7):
        write_parquet_file(
            tmp_path / f"in/progress_keys.parquet/{day}.parquet",
            [make_search(day=day)],
            LEDGER_SCHEMA,
        )
    session = spark.newSession()
    # Each file counts as 1 MB; by default Spark would pack them into one partition.
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session, input_dir


@pytest.mark.parametrize(
    "job",
    [
        award_search.award_links,
        coverage.coverage_gaps,
        coverage.pending_searches,
        analytics.reusable_fares,
        coverage.shared_fetch_queue,
        coverage.coverage_gap_ranges,
    ],
)
def test_ledger_scan_has_bounded_partition_size(
    spark, seven_ledger_files, job_group, job
):
    job(*seven_ledger_files).collect()
    assert 7 in get_stage_task_counts(spark, job_group)


def test_streaming_ledger_scan_has_bounded_partition_size(
    seven_ledger_files, monkeypatch
):
    queries, original_start = [], StreamJob.start

    def spy_start(*args):
        queries.append(original_start(*args))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", spy_start)
    session, input_dir = seven_ledger_files
    assert backfills.stream_skip_completed(session, input_dir, batches=1).count() == 1
    assert 7 in get_stage_task_counts(session, queries[0].runId)


def test_award_links_push_down_outbound_filter(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    inputs = Inputs(spark, data_dir)
    links_df = planning.build_award_links(
        inputs.runs, inputs.destinations, inputs.ledger
    )
    assert "EqualTo(direction,outbound)" in get_executed_plan(links_df)
    assert values(links_df, "run_id", "flight_date") == [(2, may_date(2))]


def test_page_sort_excludes_html_column(spark, data_dir, capsys):
    award_pages.select_earliest_usable_pages(
        Inputs(spark, data_dir).award_pages
    ).explain("formatted")
    sort_inputs = re.findall(r"\) Sort\nInput .*", capsys.readouterr().out)
    assert sort_inputs and "html" not in "".join(sort_inputs)


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_writer_init(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    return plans


def test_award_search_joins_use_sort_merge(spark, data_dir, written_plans):
    assert values(award_search.award_search_run(spark, data_dir), "outcome") == [
        "page_load_failed"
    ]
    plans = "".join(written_plans)
    search_key_joins = re.findall(
        r"(\w+Join) \[run_id#\w+, destination#\w+, flight_date#", plans
    )
    fetch_id_joins = re.findall(
        r"(\w+Join) \[fetch_id#\w+\], \[fetch_id#\w+\], Inner", plans
    )
    assert set(search_key_joins) == set(fetch_id_joins) == {"SortMergeJoin"}


def test_award_offer_joins_use_sort_merge(spark, data_dir, written_plans):
    award_search.merge_award_offers(spark, data_dir)
    offer_key_joins = re.findall(
        r"(\w+Join) \[fetch_id#\w+, offer_seq#", "".join(written_plans)
    )
    assert set(offer_key_joins) == {"SortMergeJoin"}


def test_compaction_task_count_scales_with_table_size(
    spark, tmp_path, monkeypatch, job_group
):
    duplicated_legs = [make_leg(n, "outbound", n // 2, 100) for n in range(40)]
    input_dir = write_inputs(tmp_path / "in", stored_legs=duplicated_legs)
    split_bytes = (tmp_path / "in/stored_legs.parquet").stat().st_size // 9 + 1
    monkeypatch.setattr("fareloom.sources.inputs.LEG_SPLIT_BYTES", split_bytes)
    original_conf = spark.conf.getAll
    compacted_df = storage.compact_legs(spark, input_dir)
    assert set(get_stage_task_counts(spark, job_group)) == {9}
    assert values(compacted_df, "leg_id") == list(range(0, 40, 2))
    assert compacted_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_compacting_missing_table_returns_no_rows(spark, tmp_path):
    assert storage.compact_legs(spark, str(tmp_path)).count() == 0


def test_tables_load_when_cluster_config_is_set_after_session_start(spark, data_dir):
    session = spark.newSession()
    # Mimic how getOrCreate applies its options to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "7g"
    )
    inputs = Inputs(session, data_dir)
    assert (inputs.ledger.count(), inputs.legs.count()) == (2, 1)
