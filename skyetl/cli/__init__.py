"""CLI with one subcommand per job. Every run is recorded, and failed runs exit with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from skyetl.cli import batch, live
from skyetl.cli.arguments import METRICS_ARG, SPARK_CONF_ARG
from skyetl.quality.run_metrics import RunMetrics
from skyetl.runtime import build_session, own_scratch, get_shared_folder
from skyetl.sources.csv_files import (
    MissingColumnsError,
    MissingInputError,
    require_input,
)

log = logging.getLogger("skyetl")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="skyetl", description="Flight-delay and weather jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job, arguments in (*batch.commands, *live.commands):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, lake=None, needs_lake=False)
        for add_argument in (*arguments, METRICS_ARG, SPARK_CONF_ARG):
            add_argument(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(args.command, dict(args.conf))
        if args.needs_lake and args.lake:
            require_input(spark, args.lake, "lake")
        args.metrics = RunMetrics(
            spark, args.metrics or args.lake or get_shared_folder(spark)
        )
        with args.metrics.run(args.command), own_scratch(spark):
            args.job(spark, args)
    except (MissingInputError, MissingColumnsError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
