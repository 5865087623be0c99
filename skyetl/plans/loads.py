"""Loads from delivered CSV files into the raw zone and the keyed history tables.

Each load parses its input once. Row counts are collected during the write.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from skyetl import files
from skyetl.cleaning.flights import (
    CURATED_FLIGHTS,
    FLIGHT_HISTORY,
    SAMPLE_HISTORY,
    parse_valid_flights,
    typed_flights,
    typed_sample,
)
from skyetl.cleaning.monthly import MONTHLY_HISTORY, typed_months
from skyetl.cleaning.stations import STATION_HISTORY, typed_reports
from skyetl.functions import is_true, alias_columns
from skyetl.runtime import materialize, run_concurrently
from skyetl.schema import literal_frame
from skyetl.sinks.keyed import UpsertReport
from skyetl.sinks.partitioned import PartitionedTable, store_whole
from skyetl.sinks.spec import TableSpec
from skyetl.sinks.stores import Lake, Store
from skyetl.sources.csv_files import (
    MissingInputError,
    lacks_sequence_numbers,
    read_csv,
    read_csv_with_mixed_headers,
    require_input,
)
from skyetl.sources.raw import (
    DELAY_MONTHLY,
    FLIGHT_RECORDS,
    FLIGHT_SAMPLE,
    STATION_HOURLY,
    RawDataset,
)

log = logging.getLogger(__name__)

_LOAD_REPORT_SCHEMA = """
    table_name string, rows_read bigint, rows_rejected bigint, rows_replaced bigint, rows_stored bigint
"""
_STATION_KEY_FIELDS = ("station", "date")
_LANDED = "_landed"

# Metrics callback that receives each load's table name, upsert report and duration in seconds.
LoadListener = Callable[[str, UpsertReport, float], None]


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading one type of source file into its keyed table."""

    file_name: str
    dataset: RawDataset
    clean: Callable[[DataFrame], DataFrame]
    table: TableSpec

    def upsert(
        self, records: DataFrame, store: Store, listener: LoadListener | None = None
    ) -> UpsertReport:
        """Clean raw records and upsert them into the table. This operation is idempotent."""
        start_time = time.monotonic()
        report = store.table(self.table).upsert(self.clean(records))
        log.info(
            "%s: %d rows read, %d valid",
            self.table.name,
            report.rows_read,
            report.rows_valid,
        )
        if listener:
            listener(self.table.name, report, time.monotonic() - start_time)
        return report

    def account(
        self, records: DataFrame, store: Store, listener: LoadListener | None = None
    ) -> tuple[str, int, int, int, int]:
        """Upsert the records and return a row of the load report."""
        report = self.upsert(records, store, listener)
        rows_stored = store.table(self.table).read().count()
        return (
            self.table.name,
            report.rows_read,
            report.rows_rejected,
            report.rows_replaced,
            rows_stored,
        )


# Load definitions, each with its source file name or glob pattern.
FLIGHT_LOAD = LoadSpec(
    "flights_delay.csv", FLIGHT_RECORDS, typed_flights, FLIGHT_HISTORY
)
MONTHLY_LOAD = LoadSpec(
    "delays_history_agg.csv", DELAY_MONTHLY, typed_months, MONTHLY_HISTORY
)
SAMPLE_LOAD = LoadSpec(
    "delays_history_sample.csv", FLIGHT_SAMPLE, typed_sample, SAMPLE_HISTORY
)
STATION_LOAD = LoadSpec("LCD_*.csv", STATION_HOURLY, typed_reports, STATION_HISTORY)
HISTORIC_LOADS = (FLIGHT_LOAD, MONTHLY_LOAD, SAMPLE_LOAD)


def load_history(
    spark: SparkSession,
    input_folder: str,
    store: Store,
    listener: LoadListener | None = None,
) -> DataFrame:
    """Load the three historical files concurrently and return row counts per table.

    All files and headers are validated before anything is written. Each row is either rejected
    for a missing key, replaced by a later row with the same key, or stored.
    """
    jobs = {}
    for load_spec in HISTORIC_LOADS:
        records = read_csv(
            spark, f"{input_folder}/{load_spec.file_name}", load_spec.dataset
        )
        jobs[load_spec.table.name] = partial(
            load_spec.account, records, store, listener
        )
    return literal_frame(
        spark, run_concurrently(spark, jobs).values(), _LOAD_REPORT_SCHEMA
    )


def load_file(
    spark: SparkSession, load_spec: LoadSpec, path: str, store: Store
) -> DataFrame:
    """Load one historical file and return the updated table."""
    load_spec.upsert(read_csv(spark, path, load_spec.dataset), store)
    return store.table(load_spec.table).read()


def load_all_flights(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Parse the flight-level file, overwrite the unkeyed flights table and return it.

    Unlike the history table, this table is not deduplicated by date, city and airline.
    """
    table = PartitionedTable(spark, folder, CURATED_FLIGHTS)
    rows_written = table.overwrite(
        parse_valid_flights(read_csv(spark, path, FLIGHT_RECORDS))
    )
    log.info("%s: %d rows kept", CURATED_FLIGHTS.name, rows_written)
    return table.read()


def load_flights_with_merge_counts(records: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the flight history and return it with ``rows_merged``, the input record count per key."""
    table = lake.table(FLIGHT_HISTORY)
    key_columns = list(FLIGHT_HISTORY.key)
    with table.receive(typed_flights(records)) as delivery:
        table.merge(delivery)
        merge_counts = materialize(
            delivery.rows.select(*key_columns, col("_rows").alias("rows_merged"))
        )
    return (
        table.read()
        .join(merge_counts, key_columns)
        .select(*FLIGHT_HISTORY.names, "rows_merged")
    )


def read_station_files(
    spark: SparkSession, folder: str, same_header: bool = False
) -> DataFrame:
    """Read raw reports from all station-year files under a folder, ignoring other files.

    Headers may differ between files. ``same_header`` skips the per-file header scan, and the
    read then fails if they do differ.
    """
    require_input(spark, folder, "folder of station files")
    reader = read_csv if same_header else read_csv_with_mixed_headers
    return reader(
        spark, folder, STATION_HOURLY, _STATION_KEY_FIELDS, STATION_LOAD.file_name
    )


def load_stations(
    spark: SparkSession,
    folder: str,
    store: Store,
    same_header: bool = False,
    listener: LoadListener | None = None,
) -> DataFrame:
    """Load a folder of station-year files and return the load report."""
    report = STATION_LOAD.account(
        read_station_files(spark, folder, same_header), store, listener
    )
    return literal_frame(spark, [report], _LOAD_REPORT_SCHEMA)


def merge_station_delivery(reports: DataFrame, lake: Lake) -> DataFrame:
    """Merge a delivery of raw station reports and return merge statistics per station.

    An existing key is ``updated`` if the delivery has a later version with different values,
    and ``unchanged`` otherwise. Only the delivery's month partitions are compared and written.
    """
    table = lake.table(STATION_HISTORY)
    key_columns = list(STATION_HISTORY.key)
    values = struct(
        *[name for name in STATION_HISTORY.names if name not in key_columns]
    )
    is_new = col("stored_seq_no").isNull()
    is_updated = is_true(
        (col("seq_no") > col("stored_seq_no"))
        & ~values.eqNullSafe(col("stored_values"))
    )
    status = when(is_new, "inserted").when(is_updated, "updated").otherwise("unchanged")

    def count_rows_by_station(measure: str) -> DataFrame:
        return table.read().groupBy("estacion_m", lit(measure).alias("measure")).count()

    with table.receive(typed_reports(reports)) as delivery:
        existing = table.read_versioned(delivery.report.partitions).select(
            *key_columns, *alias_columns(stored_values=values, stored_seq_no="seq_no")
        )
        status_counts = (
            delivery.rows.join(existing, key_columns, "left")
            .groupBy("estacion_m", status.alias("measure"))
            .count()
        )
        pre_merge_counts = materialize(
            count_rows_by_station("rows_before").unionByName(status_counts)
        )
        table.merge(delivery)
    return (
        pre_merge_counts.unionByName(count_rows_by_station("rows_after"))
        .groupBy("estacion_m")
        .pivot(
            "measure", ["rows_before", "inserted", "updated", "unchanged", "rows_after"]
        )
        .sum("count")
        .fillna(0)
    )


def land_records(
    records: DataFrame,
    dataset: RawDataset,
    raw_folder: str,
    delivery: str | None = None,
) -> DataFrame:
    """Write records to the raw zone as evenly sized Parquet files and return the landed data.

    With a ``delivery`` label, records are appended unless that delivery has already landed.
    Without one, they overwrite the dataset.

    Records from files without ``seq_no`` get sequence numbers above all existing ones, in file and
    line order. Later deliveries are offset past those numbers so that corrections still take
    precedence. In an otherwise numbered input, a record with a null ``seq_no`` is treated as older
    than all numbered records.
    """
    spark = records.sparkSession
    path = dataset.path(raw_folder, delivery)
    if delivery and files.exists(spark, f"{path}/{_LANDED}"):
        return dataset.read(spark, raw_folder, delivery)
    offset_path = f"{dataset.path(raw_folder)}/_numbers_raised_by"
    is_append = bool(delivery) and files.exists(spark, dataset.path(raw_folder))

    if lacks_sequence_numbers(records):
        start_seq_no = _next_seq_no(dataset.read(spark, raw_folder)) if is_append else 0
        sorted_records = records.withColumn(
            "_line", monotonically_increasing_id()
        ).orderBy("file_time", "_line")
        numbered = sorted_records.withColumn(
            "seq_no", start_seq_no + monotonically_increasing_id()
        )
        landed = store_whole(numbered.select(*dataset.types), path)
        files.write_text(
            spark, offset_path, str(max(start_seq_no, _next_seq_no(landed)))
        )
    else:
        if "seq_no" in dataset.types:
            seq_no_offset = (
                int(files.read_text(spark, offset_path) or 0) if is_append else 0
            )
            fallback_seq_no = -1 - monotonically_increasing_id()
            records = records.withColumn(
                "seq_no", coalesce(col("seq_no") + seq_no_offset, fallback_seq_no)
            )
        landed = store_whole(records.drop("file_time").hint("rebalance"), path)
    files.write_text(spark, f"{path}/{_LANDED}", "")
    return landed


def _next_seq_no(records: DataFrame) -> int:
    return (records.agg(F.max("seq_no")).first()[0] or 0) + 1


def load_delivery(
    spark: SparkSession,
    raw_folder: str,
    delivery: str,
    store: Store,
    listener: LoadListener | None = None,
) -> dict[str, UpsertReport]:
    """Clean and upsert a single landed delivery into the history tables; return reports by table name."""
    jobs = {
        load_spec.table.name: partial(
            load_spec.upsert,
            load_spec.dataset.read(spark, raw_folder, delivery),
            store,
            listener,
        )
        for load_spec in (*HISTORIC_LOADS, STATION_LOAD)
        if files.exists(
            spark, f"{load_spec.dataset.path(raw_folder, delivery)}/{_LANDED}"
        )
    }
    if not jobs:
        raise MissingInputError(f"No delivery {delivery} has landed in {raw_folder}")
    return run_concurrently(spark, jobs)
