"""Tests for table sinks: upserts, running totals, appends and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyetl.sinks.deltas import RunningTotals
from skyetl.sinks.partitioned import PartitionedTable
from skyetl.sinks.spec import TableSpec, by_month, derived_table_spec
from skyetl.sinks.stores import ConnectorStore
from tests.support.comparison import collect_unique_rows
from tests.support.frames import data_files, create_df, count_parquet_rows

JAN, FEB, MAR = (date(2023, month, 1) for month in (1, 2, 3))

DAILY_SPEC = TableSpec(
    "daily",
    "For tests",
    "id string, day date, value int",
    by_month("day"),
    ("id", "day"),
    ("seq_no",),
)
MOVING_KEYS_SPEC = replace(DAILY_SPEC, key=("id",), keys_move=True)
DELTAS_SPEC = replace(DAILY_SPEC, deltas=True)
DERIVED_SPEC = derived_table_spec(
    name="derived",
    description="For tests",
    columns=DAILY_SPEC.columns,
    partitioning=DAILY_SPEC.partitioning,
    key=DAILY_SPEC.key,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, DAILY_SPEC.stored_columns, values)


def read_table_rows(table):
    return collect_unique_rows(table.read(), *table.spec.names)


def test_upsert_keeps_latest_version_regardless_of_order_and_reports_row_counts(
    lake, rows
):
    table = lake.table(DAILY_SPEC)
    duplicate_row = ("b", JAN, 3, 1)
    report = table.upsert(
        rows(
            ("a", JAN, 1, 5),
            ("a", JAN, 2, 4),
            duplicate_row,
            duplicate_row,
            (None, JAN, 0, 9),
        )
    )
    assert (
        report.rows_read,
        report.rows_rejected,
        report.rows_replaced,
        report.keys,
    ) == (5, 1, 2, 2)
    table.upsert(rows(("a", JAN, 7, 2), ("b", JAN, None, 6)))
    assert read_table_rows(table) == {("a", JAN, 1), ("b", JAN, None)}


def test_upsert_rewrites_only_partitions_with_superseded_rows(lake, rows):
    table = lake.table(DAILY_SPEC)
    table.upsert(rows(("a", JAN, 1, 1), ("a", FEB, 2, 2), ("a", MAR, 3, 3)))
    files_before = {
        month: data_files(table.path, month) for month in ("202301", "202302", "202303")
    }
    report = table.upsert(rows(("b", FEB, 4, 4), ("a", MAR, 5, 5)))
    assert report.partitions == {202302, 202303}
    assert data_files(table.path, "202301") == files_before["202301"]
    assert data_files(table.path, "202302") > files_before["202302"]
    assert data_files(table.path, "202303").isdisjoint(files_before["202303"])

    table.compact()
    assert len(data_files(table.path)) == 3
    assert read_table_rows(table) == {
        ("a", JAN, 1),
        ("a", FEB, 2),
        ("b", FEB, 4),
        ("a", MAR, 5),
    }


def test_upsert_can_move_key_and_leave_old_partition_empty(lake, rows):
    table = lake.table(MOVING_KEYS_SPEC)
    table.upsert(rows(("a", JAN, 1, 1), ("b", FEB, 2, 5)))
    report = table.upsert(rows(("a", None, 3, 6), ("b", MAR, 4, 2)))
    assert read_table_rows(table) == {("a", None, 3), ("b", FEB, 2)}
    assert 202301 in report.partitions


def test_noop_upsert_leaves_files_unchanged(lake, rows):
    table = lake.table(DAILY_SPEC)
    table.upsert(rows(("a", JAN, 1, 1)))
    files_before = data_files(table.path)
    assert table.upsert(rows(("a", None, 2, 2))).rows_rejected == 1
    assert table.upsert(rows()).rows_read == 0
    assert table.upsert(rows(("a", JAN, 1, 1))).partitions == {202301}
    assert data_files(table.path) == files_before


def test_upsert_recovers_from_failed_partition_swap_without_data_loss(
    lake, rows, monkeypatch
):
    table = lake.table(DAILY_SPEC)
    table.upsert(rows(("kept", JAN, 1, 1), ("fixed", JAN, 2, 2)))

    def fail_after_deleting_partition(_balanced_df):
        shutil.rmtree(Path(table.path, "part_month=202301"))
        raise OSError("the job was killed")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="killed"):
        patch.setattr(table, "_replace_filled", fail_after_deleting_partition)
        table.upsert(rows(("fixed", JAN, 3, 3), ("new", FEB, 4, 4)))
    table.upsert(rows(("fixed", JAN, 3, 3), ("new", FEB, 4, 4)))
    assert read_table_rows(table) == {
        ("kept", JAN, 1),
        ("fixed", JAN, 3),
        ("new", FEB, 4),
    }


def test_append_does_not_commit_files_from_aborted_write(lake, rows):
    table = lake.table(DAILY_SPEC)
    table.upsert(rows(("a", JAN, 1, 1)))
    uncommitted_dir = Path(
        table.path, "_temporary/0/task_202301010000_0001_m_000000/part_month=202301"
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(data_files(table.path).pop(), uncommitted_dir / "part-killed.parquet")
    table.upsert(rows(("b", JAN, 2, 2)))
    assert read_table_rows(table) == {("a", JAN, 1), ("b", JAN, 2)}


def test_append_new_skips_existing_versions_and_preserves_files(spark, lake, rows):
    log_table = PartitionedTable(spark, lake.folder, DAILY_SPEC)
    log_table.append_new(rows(("a", JAN, 1, 1)))
    files_before = data_files(log_table.path)
    log_table.append_new(rows(("a", JAN, 1, 1), ("a", JAN, 2, 2)))
    assert read_table_rows(log_table) == {("a", JAN, 1), ("a", JAN, 2)}
    assert data_files(log_table.path) > files_before


def test_running_totals_are_idempotent_on_batch_replay(spark, lake):
    spec = replace(
        DAILY_SPEC,
        columns="id string, day date, total bigint, peak int",
        version=("batch_id",),
    )
    totals = RunningTotals(spark, lake.folder, spec)
    batches = {0: [("a", JAN, 1, 9)], 1: [("a", JAN, 10, 3), ("b", FEB, 5, 5)]}
    for batch_id in (0, 1, 1):
        totals.add(
            create_df(spark, spec.columns, batches[batch_id]),
            batch_id,
            folds={"peak": F.max},
        )
    assert read_table_rows(totals) == {("a", JAN, 11, 9), ("b", FEB, 5, 5)}


def test_connector_upsert_deduplicates_and_rejects_null_keys(spark, tmp_path, rows):
    table = ConnectorStore(spark, "parquet", {"path": str(tmp_path / "sent")}).table(
        DAILY_SPEC
    )
    report = table.upsert(rows(("a", JAN, 1, 1), ("a", JAN, 2, 2), ("b", None, 3, 3)))
    assert (report.rows_rejected, report.rows_replaced) == (1, 1)
    assert read_table_rows(table) == {("a", JAN, 2)}


def test_deltas_preserve_existing_files_until_compaction_threshold(
    lake, rows, monkeypatch
):
    monkeypatch.setattr("skyetl.sinks.deltas.SETTLE_AFTER_BATCHES", 2)
    table = lake.table(DELTAS_SPEC)
    table.upsert(rows(("a", JAN, 1, 5), ("b", JAN, 2, 5), ("a", FEB, 3, 5)))
    january_files = data_files(table.path, "202301")
    february_files = data_files(table.path, "202302")
    table.upsert(rows(("a", JAN, 4, 6), ("b", JAN, 9, 4)))
    expected = {("a", JAN, 4), ("b", JAN, 2), ("a", FEB, 3)}
    assert (
        read_table_rows(table) == expected
        and data_files(table.path, "202301") > january_files
    )

    table.upsert(rows(("a", MAR, 5, 7)))
    assert read_table_rows(table) == expected | {("a", MAR, 5)}
    assert (
        count_parquet_rows(data_files(table.path, "202301")) == 2
        and data_files(table.path, "202302") == february_files
    )


def test_read_returns_latest_version_when_delta_metadata_is_truncated(lake, rows):
    table = lake.table(DELTAS_SPEC)
    for version in (1, 2):
        table.upsert(rows(("a", JAN, version, version)))
    Path(table.path, "_deltas").write_text("")
    assert read_table_rows(table) == {("a", JAN, 2)}


def test_apply_appends_only_changes_and_propagates_them_to_connector(
    spark, lake, tmp_path
):
    table = lake.table(DERIVED_SPEC)
    serving_table = ConnectorStore(
        spark, "parquet", {"path": f"{tmp_path}/{{table}}"}
    ).table(DERIVED_SPEC)
    snapshots = [
        {("a", JAN, 1), ("b", JAN, None), ("c", JAN, 3)},
        {("b", JAN, None), ("c", JAN, 4)},
    ]
    for batch_id, (snapshot, expected_row_count) in enumerate(
        zip([*snapshots, snapshots[1], snapshots[0]], [3, 5, 5, 7], strict=True)
    ):
        table.apply(
            table.changes(
                create_df(spark, DERIVED_SPEC.columns, snapshot), table.read()
            ),
            batch_id,
            [serving_table.apply],
        )
        assert read_table_rows(table) == read_table_rows(serving_table) == snapshot
        assert count_parquet_rows(data_files(table.path)) == expected_row_count
