"""Shared CLI arguments and helpers that resolve them to stores and outputs."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyetl.sinks.csv_export import CSV_WRITE_OPTIONS
from skyetl.sinks.stores import ConnectorStore, Lake, Store

Argument = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], None]


class CommandRegistry(list[tuple[str, Job, tuple[Argument, ...]]]):
    """Registry of the subcommands defined in one module."""

    def add(self, *arguments: Argument) -> Callable[[Job], Job]:
        """Return a decorator that registers a job under its function name, replacing underscores with dashes."""

        def register(job: Job) -> Job:
            self.append((job.__name__.replace("_", "-"), job, arguments))
            return job

        return register


def argument(name: str, help_text: str, **kwargs: object) -> Argument:
    """Define a reusable argument that can be added to any parser."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def path(name: str, help_text: str) -> Argument:
    """Define a required path or URI argument."""
    return argument(name, help_text, required=True, metavar="PATH")


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def key_value_argument(name: str, help_text: str) -> Argument:
    """Define a repeatable ``KEY=VALUE`` argument."""
    return argument(
        name,
        help_text,
        action="append",
        default=[],
        type=_key_and_value,
        metavar="KEY=VALUE",
    )


def lake_must_exist(parser: ArgumentParser) -> None:
    """Require the lake to exist, so a read-only job does not treat a mistyped path as empty tables."""
    parser.set_defaults(needs_lake=True)


SPARK_CONF_ARG = key_value_argument("--conf", "a Spark setting")
METRICS_ARG = argument(
    "--metrics",
    "folder of the run metrics; the lake by default, else the shared folder",
    metavar="PATH",
)
RAW_ARG = path("--raw", "folder of the raw zone")
LAKE_ARG = path("--lake", "folder of the tables and checkpoints")
OUTPUT_ARG = path("--output", "folder to write")
_CONNECTOR_ARGS = (
    argument(
        "--store-format",
        "keep keyed tables in a database through this Spark connector",
        metavar="FORMAT",
    ),
    key_value_argument("--store-option", "an option of that connector"),
)
STORE_ARGS = (LAKE_ARG, *_CONNECTOR_ARGS)
SERVING_ARGS = (
    argument(
        "--serve", "also publish to the serving store in this folder", metavar="PATH"
    ),
    *_CONNECTOR_ARGS,
)
RESULT_ARGS = (
    argument("--output", "folder to replace with the result", metavar="PATH"),
    argument(
        "--format",
        "Spark data source to write with, such as csv or jdbc; parquet by default",
    ),
    key_value_argument("--option", "an option of that data source"),
)


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as configured by ``RESULT_ARGS``, or show its first rows if no output or format is set."""
    if args.output or args.format:
        options = (CSV_WRITE_OPTIONS if args.format == "csv" else {}) | dict(
            args.option
        )
        df.write.options(**options).save(
            args.output, args.format or "parquet", "overwrite"
        )
    else:
        df.show(truncate=False)


def store_from_args(spark: SparkSession, args: Namespace) -> Store:
    """Return the store for keyed tables configured by ``STORE_ARGS``."""
    if args.store_format:
        return ConnectorStore(spark, args.store_format, dict(args.store_option))
    return Lake(spark, args.lake)


def serving_store_from_args(spark: SparkSession, args: Namespace) -> Store | None:
    """Return the serving store configured by ``SERVING_ARGS``, if any."""
    if args.store_format:
        return ConnectorStore(spark, args.store_format, dict(args.store_option))
    return Lake(spark, args.serve) if args.serve else None
