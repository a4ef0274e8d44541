from __future__ import annotations

import datetime as dt
import json

import pytest

from fareloom import cli
from tests.rows import at, make_leg, values, write_inputs


def test_passes_settings_to_job_and_writes_result(spark, tmp_path, outputs):
    legs = [
        make_leg(1, "outbound", 1, 10),
        make_leg(2, "return", 3, 20),
        make_leg(3, "return", 4, 30),
    ]
    io_args = [
        "--input",
        write_inputs(tmp_path, stored_legs=legs),
        "--output",
        outputs.folder,
    ]
    cli.run(
        spark,
        cli.build_parser().parse_args(["top_trips", *io_args, "--trip-lengths", "2"]),
    )
    assert values(outputs.read("results/top_trips"), "trip_days", "total_price") == [
        (2, 30)
    ]


def test_validates_date_arguments():
    command = ["fare_price_model", "--input", "in", "--output", "out", "--cutoff"]
    assert cli.build_parser().parse_args([*command, "2026-02-01"]).cutoff == dt.date(
        2026, 2, 1
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*command, "2026-02-30"])


def test_archived_run_folders_are_loaded_idempotently_and_rebuilt(tmp_path, outputs):
    lines = "outbound,CUN,Cancun,2026-05-10,327,,6.5,1,,\nreturn,CUN,Cancun,2026-05-14,350,,5,0,,\n"
    for folder in ("2026-02-22/run_3", "2026-02-23/run_3", "notes"):
        (tmp_path / "runs" / folder).mkdir(parents=True)
        (tmp_path / "runs" / folder / "legs.csv").write_text(lines)
        (tmp_path / "runs" / folder / "other.csv").write_text(lines)
    input_args = ["--input", str(tmp_path / "in")]
    for _ in range(2):
        cli.main(["load", *input_args, "--run-folders", str(tmp_path / "runs")])
    cli.main(["rebuild_run_folders", *input_args, "--output", outputs.folder])
    assert outputs.read("archived_leg_lines").where("verdict = 'accepted'").count() == 4
    best_trips = values(
        outputs.read("results/rebuild_run_folders"), "run_id", "total_price"
    )
    assert best_trips == [(20260222000000003, 677), (20260223000000003, 677)]

    cheaper_line = "return,CUN,Cancun,2026-05-14,50,,5,0,,\n"
    (tmp_path / "runs/2026-02-23/run_3/legs.csv").write_text(lines + cheaper_line)
    cli.main(["load", *input_args, "--run-folders", str(tmp_path / "runs")])
    cli.main(
        [
            "rebuild_run_folders",
            *input_args,
            "--output",
            outputs.folder,
            "--origin",
            "JFK",
        ]
    )
    assert outputs.read("archived_leg_lines").count() == 5
    report_df = outputs.read("archived_report").where(
        "link LIKE '%from=JFK&to=CUN%&adults=2%'"
    )
    assert values(report_df, "total_price") == [377, 377, 677, 677]


def test_rejects_end_date_before_start_date():
    with pytest.raises(SystemExit):
        cli.main(["request", "--input", "in", "--end-date", "2026-04-30"])


def test_rejects_unknown_airport_unless_city_is_provided(tmp_path, outputs, capsys):
    input_args = ["--input", str(tmp_path / "in")]
    request_args = [
        "request",
        *input_args,
        "--end-date",
        "2026-05-01",
        "--destination-codes",
        "LIS",
    ]
    with pytest.raises(SystemExit):
        cli.main(request_args)
    assert "Unknown airports ['LIS']" in capsys.readouterr().err
    cli.main([*request_args, "--new-destinations", "LIS=Lisbon"])
    cli.main(["coverage_gaps", *input_args, "--output", outputs.folder])
    assert (
        values(outputs.read("coverage_gaps"), "run_id", "city_name")
        == [(1, "Lisbon")] * 8
    )
