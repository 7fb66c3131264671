"""Command-line entry point for running a job: ``python -m tallywick [JOB] --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tallywick.jobs import discover_jobs
from tallywick.session import build_session
from tallywick.sources.outputs import RESULT, JobOutput


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] | None = None,
    default_job: str = "campaign_scorecard",
) -> None:
    """Run the selected job from ``jobs``, which defaults to the library's batch and streaming jobs."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Run an analytics job on Spark."
    )
    parser.add_argument(
        "job", nargs="?", default=default_job, choices=jobs, metavar="JOB"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    parser.add_argument("--input", help="the folder that holds the input tables")
    parser.add_argument(
        "--output", help="the folder for the result, exports, models and report"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter, as JSON or text",
    )
    args = parser.parse_args(argv)
    if args.list:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if not (args.input and args.output):
        parser.error("--input and --output are required")

    job, job_params = jobs[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := sorted(job_params.keys() - accepted_params):
        parser.error(f"{args.job} has no parameter {', '.join(unknown_params)}")
    if "output_dir" in accepted_params:
        job_params["output_dir"] = args.output
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallywick").setLevel(logging.INFO)
    spark = build_session(args.job, args.master)
    JobOutput(spark, args.job, args.output).table(
        RESULT, job(spark, args.input, **job_params)
    )


if __name__ == "__main__":
    main()
