"""Run a corpus job: ``python -m fareloom.llm JOB --input DIR --output DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from fareloom.llm import queries
from fareloom.session import build_session
from fareloom.sources import Outputs

JOBS = (
    queries.document_fingerprints,
    queries.duplicate_groups,
    queries.source_mix,
    queries.language_predictions,
    queries.token_file_index,
    queries.quality_verdicts,
    queries.dropout_encodings,
    queries.document_token_counts,
    queries.quality_scores,
    queries.license_findings,
    queries.repeated_stretches,
    queries.embedding_groups,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to the output directory under the job's name."""
    parser = argparse.ArgumentParser(
        prog="fareloom.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(job.__name__, help=summary)
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    outputs = Outputs(build_session(), args.output)
    extra_args = (
        [outputs.path("token_files")] if args.job is queries.token_file_index else []
    )
    outputs.publish(args.job.__name__, args.job(outputs.spark, args.input, *extra_args))


if __name__ == "__main__":
    main()
