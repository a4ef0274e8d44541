from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fareloom import session
from fareloom.plans import run_folders, storage
from fareloom.schemas import LONG, STRING, build_schema
from fareloom.sources import CSV
from tests.rows import (
    read_csv_rows,
    get_file_mtimes,
    make_df,
    make_leg,
    run,
    values,
    write_parquet_file,
    write_inputs,
)

NOTES_SCHEMA = build_schema(key=LONG, note=STRING)


def notes(*pairs):
    return make_df([{"key": key, "note": note} for key, note in pairs], NOTES_SCHEMA)


def with_task_failure(rows):
    """Return a DataFrame that raises in a task when written, simulating an interrupted job."""
    return rows.withColumn(
        "note", F.raise_error(F.concat(F.lit("stopped for the test"), "note"))
    )


def longest_notes(rows):
    return rows.groupBy("key").agg(F.max_by("note", F.length("note")).alias("note"))


def test_append_adds_rows_and_replace_overwrites_them(spark, outputs):
    table = outputs.dataset("notes", NOTES_SCHEMA)
    assert values(table.read()) == []
    table.append(notes((1, "a")))
    table.append(notes((1, "a")))
    assert values(spark.read.parquet(table.path)) == [(1, "a"), (1, "a")]
    table.replace(table.read().withColumn("note", F.lit("b")).distinct())
    assert values(spark.read.parquet(table.path)) == [(1, "b")]


@pytest.mark.parametrize("kind, write", [("dataset", "replace"), ("versions", "write")])
def test_failed_write_is_not_visible_to_readers(outputs, kind, write):
    table = getattr(outputs, kind)("notes", NOTES_SCHEMA)
    getattr(table, write)(notes((1, "kept")))
    with pytest.raises(PySparkException, match="stopped for the test"):
        getattr(table, write)(with_task_failure(table.read()))
    assert values(table.read()) == values(outputs.read("notes")) == [(1, "kept")]
    getattr(table, write)(notes((3, "next")))
    assert values(table.read()) == [(3, "next")]
    assert not list(Path(outputs.folder).glob("_draft*"))


def test_task_output_from_killed_append_is_never_committed(outputs):
    table = outputs.dataset("notes", NOTES_SCHEMA)
    orphaned_file = Path(
        table.path, "_temporary/0/task_202603010000_0001_m_000000/part-0.parquet"
    )
    write_parquet_file(orphaned_file, [{"key": 1, "note": "a"}], NOTES_SCHEMA)
    table.append_missing(notes((1, "a")), ["key"])
    assert values(table.read()) == [(1, "a")]


def test_new_versions_do_not_affect_existing_readers(outputs):
    table = outputs.versions("notes", NOTES_SCHEMA)
    table.write(notes((1, "a")))
    snapshot_df = table.read()
    for i in range(11):
        table.write(notes((1, str(i))))
    assert (values(snapshot_df), values(table.read())) == ([(1, "a")], [(1, "10")])


def test_appended_batches_are_conformed_to_table_schema(outputs):
    table = outputs.dataset("notes", NOTES_SCHEMA, file_format=CSV)
    table.append(
        make_df([{"extra": "x", "key": 1}], build_schema(extra=STRING, key=LONG))
    )
    table.append(notes())
    table.append(notes((2, "b")).select("note", "key"))
    assert values(table.read()) == [(1, None), (2, "b")]


def test_csv_round_trips_arbitrary_text_for_spark_and_other_readers(outputs):
    rng = random.Random(0)
    fragments = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "é",
        "🛫",
        "key,note",
    ]
    pairs = [
        (key, "".join(rng.choices(fragments, k=rng.randint(1, 5))))
        for key in range(3_000)
    ]
    table = outputs.publish("notes", notes(*pairs), file_format=CSV)
    assert values(table.read()) == pairs
    assert (
        sorted((int(row["key"]), row["note"]) for row in read_csv_rows(table.path))
        == pairs
    )


def test_merge_upserts_rows_and_skips_write_when_unchanged(spark, outputs):
    table = outputs.versions("notes", NOTES_SCHEMA)
    for batch in (
        [(1, "a"), (2, "bb")],
        [(1, "aa"), (2, "b"), (3, None)],
        [(1, "a"), (3, None)],
    ):
        table.merge(notes(*batch), ["key"], longest_notes)
    assert table.last() == 1
    assert values(spark.read.parquet(table.at(1).path)) == [
        (1, "aa"),
        (2, "bb"),
        (3, None),
    ]


def test_replaced_files_are_archived_to_history(spark, outputs):
    for note in ("first", "second"):
        outputs.publish("notes", notes((1, note)))
    [history_path] = Path(outputs.folder).glob("_history/notes/*")
    assert values(spark.read.parquet(outputs.path("notes"))) == [(1, "second")]
    assert values(spark.read.parquet(str(history_path))) == [(1, "first")]


def test_staged_partition_overwrite_preserves_published_files(spark, outputs):
    table = outputs.publish("notes", notes((1, "earlier")), partition_by=["key"])
    with table.replacement() as staging_table:
        staging_table.append(notes((1, "old"), (2, "old")))
        staging_table.overwrite_partitions(notes((1, "new")))
        assert values(table.read()) == [(1, "earlier")]
    assert values(table.read()) == [(1, "new"), (2, "old")]
    [history_path] = Path(outputs.folder).glob("_history/notes/*")
    assert values(spark.read.parquet(str(history_path)), "note") == ["earlier"]


def test_overwriting_one_run_leaves_other_partitions_unchanged(
    spark, tmp_path, outputs
):
    def write_partitions(*rows, **options) -> list:
        data_dir = write_inputs(
            tmp_path / "in", stored_legs=rows, search_runs=[run(1), run(2)]
        )
        inventory_df = storage.run_partitions(
            spark, data_dir, outputs.folder, **options
        )
        return values(inventory_df, "price_sum")

    max_price_legs = [make_leg(leg_id, "return", 1, 2**63 - 1) for leg_id in (1, 2)]
    assert write_partitions(*max_price_legs, make_leg(3, "return", 1, 7, run_id=2)) == [
        None,
        7,
    ]
    other_partition = outputs.path("legs_by_run/run_date=2026-03-01/run_id=2")
    mtimes_before = get_file_mtimes(other_partition)
    assert write_partitions(make_leg(4, "return", 1, 1), only_runs=[1]) == [1, 7]
    assert get_file_mtimes(other_partition) == mtimes_before != {}
    legs_df = spark.read.parquet(outputs.path("legs_by_run"))
    assert values(legs_df, "run_id", "leg_id") == [(1, 4), (2, 3)]


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_path(spark)
