"""Run one corpus job over a folder of tables, and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rxcadence.llm import jobs
from rxcadence.session import build_session
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.workspace import scratch_scope

JOBS = (
    jobs.url_verdicts,
    jobs.nearest_vectors,
    jobs.token_counts,
    jobs.bpe_round_trip,
    jobs.license_scan,
    jobs.repeated_passages,
    jobs.embedding_duplicates,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.source_mixture,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rxcadence.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument("--output", required=True, help="folder for the result")
        command.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = options.job(spark, options.data)
        print(
            OutputFolder(spark, options.output).write(
                options.job.__name__, result.write.parquet
            )
        )


if __name__ == "__main__":
    main()
