"""Read incoming CSV files into the schema of a raw dataset, matching columns by header name.

Fields are read as strings and cast explicitly, so there is no schema inference pass and
unparseable values become null. Header matching ignores case and punctuation:
``HourlyWindSpeed`` matches ``hourly_wind_speed``.

The ``seq_no`` and ``delivered_on`` columns are optional. Every record also gets ``file_time``, its file's
modification time in microseconds. This is the fallback for ``delivered_on``, and in a keyed table it
orders two records when either has no sequence number. Within a file, the last line for a key wins.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    unix_micros,
    when,
)

from skyetl import files
from skyetl.functions import is_true, alias_columns
from skyetl.functions.clock import utc_date
from skyetl.functions.parsing import whole_number
from skyetl.runtime import materialize_with_metrics, new_scratch_path, session_settings
from skyetl.sources.raw import RawDataset
from skyetl.task_files import with_first_lines

# Quotes inside a quoted field are escaped by doubling, per RFC 4180.
CSV_DIALECT = {"header": "true", "escape": '"'}

_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"
_DELIVERY_COLUMNS = ("seq_no", "delivered_on")
_ABSENT = "absent"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class MissingInputError(FileNotFoundError):
    """Raised when an input file or directory does not exist."""


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required columns."""


def require_input(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise ``MissingInputError`` if nothing matches the path or glob pattern."""
    if not files.matches_any(spark, pattern):
        raise MissingInputError(f"No {description} found at {pattern}")


def _normalise_name(name: str) -> str:
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())


def _normalise_header(header_name: Column) -> Column:
    return regexp_replace(lower(header_name), _NON_ALPHANUMERIC_PATTERN, "")


def _matches_header(value: Column, name: str) -> Column:
    """Match ``value`` to ``name`` as if using ``_normalise_header``, but reject most values at the first character."""
    return value.rlike(
        f"{_NON_ALPHANUMERIC_PATTERN}*".join([r"(?i)\A", *_normalise_name(name), r"\z"])
    )


def _read_files(
    spark: SparkSession,
    path: str,
    file_glob: str | None,
    file_format: str,
    **options: str | bool,
) -> DataFrame:
    """Load files into a DataFrame.

    Unless the session overrides it, recursive listing uses one task per core instead of one per directory.
    """
    reader = spark.read.options(**CSV_DIALECT)
    if not file_glob:
        return reader.load(path, file_format, **options)
    parallelism = spark.conf.get(
        _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        return reader.load(
            path,
            file_format,
            pathGlobFilter=file_glob,
            recursiveFileLookup=True,
            **options,
        )


def _typed_columns(
    dataset: RawDataset, fields: Mapping[str, Column], modified_at: Column
) -> list[Column]:
    """Cast the file's string ``fields`` to the dataset's schema and add ``file_time``."""
    columns = []
    for name, data_type in dataset.types.items():
        raw_value = fields.get(name, lit(None).cast("string"))
        value = (
            whole_number(raw_value)
            if data_type == "int"
            else raw_value.try_cast(data_type)
        )
        value = (
            coalesce(value, utc_date(modified_at)) if name == "delivered_on" else value
        )
        columns.append(
            value.alias(name, metadata={} if name in fields else {_ABSENT: True})
        )
    return [*columns, unix_micros(modified_at).alias("file_time")]


def lacks_sequence_numbers(records: DataFrame) -> bool:
    """Return whether the source files had no ``seq_no`` column."""
    return "seq_no" in records.columns and _ABSENT in records.schema["seq_no"].metadata


def order_columns(records: DataFrame) -> list[str]:
    """Return the ordering columns: ``seq_no`` and, for records read from files, ``file_time``."""
    return [name for name in ("seq_no", "file_time") if name in records.columns]


def read_csv(
    spark: SparkSession,
    path: str,
    dataset: RawDataset,
    required: Sequence[str] | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a file, directory or glob of CSV files that share the same header, in a single scan.

    ``required`` columns (default: all but the delivery columns) must be in the header; other missing
    columns are null. A file with a mismatched header fails the job instead of misaligning columns.
    If ``file_glob`` is given, ``path`` is searched recursively and only matching files are read.
    """
    require_input(spark, path, dataset.source)
    try:
        raw_rows = _read_files(spark, path, file_glob, "csv", enforceSchema=False)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise MissingInputError(
            f"No {file_glob or dataset.source} found at {path}"
        ) from error
    header = {
        _normalise_name(name): col(f"`{name.replace('`', '``')}`")
        for name in raw_rows.columns
    }
    fields = {
        name: header[_normalise_name(name)]
        for name in dataset.types
        if _normalise_name(name) in header
    }
    if required is None:
        required = [name for name in dataset.types if name not in _DELIVERY_COLUMNS]
    if missing := [name for name in required if name not in fields]:
        raise MissingColumnsError(f"The header of {path} lacks {', '.join(missing)}")
    return raw_rows.select(
        *_typed_columns(dataset, fields, col("_metadata.file_modification_time"))
    )


def _header_positions_by_file(
    file_listing: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return the 1-based header positions (``places``) of ``column_names`` per non-blank ``file``; 0 means absent."""
    headers = (
        file_listing.select("path", col("_metadata.file_path").alias("file"))
        .coalesce(file_listing.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(with_first_lines, "path string, file string, first_line string")
        .dropna()
    )
    header_names = regexp_extract_all(
        concat("first_line", lit(",")), lit('((?:"[^"]*"|[^,"]+)*+),')
    )
    normalised_names = transform(header_names, _normalise_header)
    positions = array(
        *[
            array_position("titles", _normalise_name(name)).cast("int")
            for name in column_names
        ]
    )
    return headers.withColumn("titles", normalised_names).select(
        "file", *alias_columns(width=size("titles"), places=positions)
    )


def read_csv_with_mixed_headers(
    spark: SparkSession,
    path: str,
    dataset: RawDataset,
    required: Sequence[str],
    file_glob: str | None = None,
) -> DataFrame:
    """Like ``read_csv``, but for files whose headers differ in column order and count.

    Tasks read each file's header line to find its column positions. All files are then parsed
    by position in a single scan, regardless of the number of layouts, and joined to their layout.
    Only positions that hold a dataset column in at least one file are parsed.
    """
    require_input(spark, path, dataset.source)
    column_names = list(dataset.types)
    lacks_required = array_contains(
        array(*[col("places")[column_names.index(name)] for name in required]), 0
    )
    layouts, metrics = materialize_with_metrics(
        _header_positions_by_file(
            _read_files(spark, path, file_glob, "binaryFile"), column_names
        ),
        new_scratch_path(spark, "csv-layouts"),
        width=F.max("width"),
        layouts=collect_set("places"),
        faulty_file=F.min(when(lacks_required, col("file"))),
    )
    if not metrics["layouts"]:
        raise MissingInputError(
            f"No {file_glob or dataset.source} with a header found at {path}"
        )
    if metrics["faulty_file"]:
        raise MissingColumnsError(
            f"{metrics['faulty_file']} needs a header with {', '.join(required)}"
        )

    fields = {}
    for index, name in enumerate(column_names):
        positions = {layout[index] for layout in metrics["layouts"]}
        columns = {
            position: col(f"field_{position}") for position in sorted(positions - {0})
        }
        if len(positions) > 1:
            columns = {
                position: when(col("places")[index] == position, column)
                for position, column in columns.items()
            }
        if columns:
            fields[name] = coalesce(*columns.values())

    positional_schema = ", ".join(
        f"field_{position} string" for position in range(1, metrics["width"] + 1)
    )
    raw_rows = _read_files(
        spark, path, file_glob, "csv", schema=positional_schema, header=False
    )
    raw_rows = raw_rows.select(
        "*",
        *alias_columns(
            file="_metadata.file_path", modified="_metadata.file_modification_time"
        ),
    )
    if len(metrics["layouts"]) > 1:
        raw_rows = raw_rows.join(layouts, "file", "left")
    # Filter out header rows here, because Spark would log a warning for each one it skipped itself.
    is_header = reduce(
        and_, [is_true(_matches_header(fields[name], name)) for name in required]
    )
    return raw_rows.filter(~is_header).select(
        *_typed_columns(dataset, fields, col("modified"))
    )
