"""Helpers for building small test inputs: DataFrames, raw zones and CSV files."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyetl.schema import parse_column_types
from skyetl.sources.raw import RAW_DATASETS, RawDataset

Rows = Iterable[Mapping | Sequence]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(ddl: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in parse_column_types(ddl).items()
        }
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark: SparkSession, ddl: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def with_seq_no(rows: Iterable[Mapping]) -> list[dict]:
    """Add a 1-based ``seq_no`` to each row that does not already have one."""
    return [{"seq_no": seq_no, **row} for seq_no, row in enumerate(rows, start=1)]


def records(spark: SparkSession, dataset: RawDataset, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with a raw dataset's schema, filling in missing sequence numbers."""
    return create_df(spark, dataset.columns, with_seq_no(rows))


def write_zone(tables: Mapping[str, Rows], raw_dir: Path) -> str:
    """Write a raw zone; datasets missing from ``tables`` are written as empty tables."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for dataset in RAW_DATASETS:
        pq.write_table(
            arrow_table(dataset.columns, tables.get(dataset.name, ())),
            dataset.path(str(raw_dir)),
        )
    return str(raw_dir)


def write_csv(path: Path, header: Iterable[str], rows: Iterable[Mapping]) -> str:
    """Write the ``header`` columns of each row using the standard library CSV writer."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(header), extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def export_source_csv(dataset: RawDataset, raw_dir: str, path: Path) -> str:
    """Export a raw dataset in its source CSV format."""
    return write_csv(
        path, dataset.types, pq.read_table(dataset.path(raw_dir)).to_pylist()
    )


def data_files(table_dir: str, partition: str = "*") -> set[Path]:
    """Return a stored table's Parquet files. File names change on every rewrite."""
    return set(Path(table_dir).glob(f"part_*={partition}/*.parquet"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)
