"""CSV output for tools that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyetl.sources.csv_files import CSV_DIALECT

# Spark's CSV writer trims whitespace by default, which would alter codes that differ only in padding.
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(rows: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write ``rows`` as CSV with a header, overwriting the folder ``path``, and read the result back.

    ``single_file`` is intended for aggregates. It adds a final shuffle so that only the write,
    and not the upstream aggregation, runs in a single task.
    """
    output_df = rows.repartition(1) if single_file else rows
    output_df.write.options(**CSV_WRITE_OPTIONS).mode("overwrite").csv(path)
    return rows.sparkSession.read.options(**CSV_DIALECT).schema(rows.schema).csv(path)
