"""Run any job from the command line: ``python -m fareloom JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans import (
    analytics,
    award_search,
    backfills,
    coverage,
    forecasts,
    ingest,
    pairing,
    reports,
    run_folders,
    search_run,
    storage,
)
from fareloom.schemas import DESTINATIONS_SCHEMA
from fareloom.session import build_session
from fareloom.settings import DEFAULTS, Settings
from fareloom.sources import Inputs, Outputs
from fareloom.sources.archive_folders import load_run_folders
from fareloom.sources.landing import load_landed_responses
from fareloom.sources.requests import SearchRequest, add_missing_destinations, submit

JOB_MODULES = (
    search_run,
    coverage,
    ingest,
    pairing,
    reports,
    storage,
    run_folders,
    award_search,
    analytics,
    backfills,
    forecasts,
)

_MAX_DISPLAY_ROWS = 20


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_job_options(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    common_params = ("spark", "data_dir", "output_dir", "settings")
    return {
        name: param.default
        for name, param in parameters.items()
        if name not in common_params
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, tuple):
        kwargs = {"nargs": "*", "type": type(default[0]) if default else str}
    elif isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif default is None or isinstance(default, dt.date):
        kwargs = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    else:
        kwargs = {"type": type(default)}
    flag = "--" + name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and options for its parameters and settings."""
    parser = argparse.ArgumentParser(
        prog="fareloom", description="Airfare analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, description: str, options: dict
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        for option, default in options.items():
            _add_option(command, option, default)
        return command

    add_command("request", "Add a new run to the input tables.", vars(SearchRequest()))
    load_parser = add_command(
        "load", "Add responses, archived runs or findings to the input tables.", {}
    )
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landed", help="a folder of JSON files with one response per line"
    )
    source_group.add_argument(
        "--run-folders", help="a folder of <day>/run_<number> folders"
    )
    source_group.add_argument(
        "--session", help="an output folder with new legs, offers or airports"
    )
    for name, job in discover_jobs().items():
        default_settings = (
            vars(DEFAULTS) if "settings" in inspect.signature(job).parameters else {}
        )
        options = _get_job_options(job) | default_settings | {"keep_result": True}
        command = add_command(name, job.__doc__, options)
        command.add_argument(
            "--output", required=True, help="the folder to write tables to"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result, also written to ``results/<job>`` by default."""
    job, arg_values = discover_jobs()[args.job], vars(args)
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: arg_values[name] for name in _get_job_options(job)}
    if "output_dir" in parameters:
        job_kwargs["output_dir"] = args.output
    if "settings" in parameters:
        job_kwargs["settings"] = Settings(
            **{name: arg_values[name] for name in vars(DEFAULTS)}
        )
    result_df = job(spark, args.input, **job_kwargs)
    if not args.keep_result:
        return result_df
    return Outputs(spark, args.output).publish(f"results/{args.job}", result_df).read()


def _load_inputs(inputs: Inputs, args: argparse.Namespace) -> None:
    if args.landed:
        load_landed_responses(inputs, args.landed)
    elif args.run_folders:
        load_run_folders(inputs, args.run_folders)
    else:
        outputs = Outputs(inputs.spark, args.session)
        add_missing_destinations(
            inputs, outputs.dataset("destinations.parquet", DESTINATIONS_SCHEMA).read()
        )
        backfills.merge_streamed_into_inputs(inputs, outputs)
        search_run.SearchStore(inputs, outputs).hand_over()
        award_search.AwardStore(inputs, outputs).hand_over()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job == "request":
        fields = {name: getattr(args, name) for name in vars(SearchRequest())}
        try:
            request = SearchRequest(**fields)
            print(f"Added run {submit(Inputs(build_session(), args.input), request)}")
        except ValueError as exc:
            parser.error(str(exc))
    elif args.job == "load":
        _load_inputs(Inputs(build_session(), args.input), args)
    else:
        run(build_session(), args).show(_MAX_DISPLAY_ROWS, truncate=60)
