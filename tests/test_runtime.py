"""Tests for the shared scratch directory, scan repartitioning and concurrent jobs."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from skyetl.runtime import (
    materialize,
    own_scratch,
    run_concurrently,
    get_shared_folder,
    repartition_across_cores,
    staged,
)


def first_input_file(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert first_input_file(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    existing_file = first_input_file(materialize(spark.range(3)))
    with own_scratch(spark), staged(spark.range(3)) as staged_df:
        scratch_files = [
            first_input_file(staged_df),
            first_input_file(materialize(staged_df)),
        ]
        assert all(file.exists() for file in scratch_files)
    assert existing_file.exists() and not any(file.exists() for file in scratch_files)


def test_process_cleans_up_only_its_own_tables_on_exit(tmp_path):
    unrelated_file = tmp_path / "theirs"
    unrelated_file.touch()
    script = f"""
from skyetl.runtime import build_session, local_settings, materialize
spark = build_session("short", local_settings(1) | {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
print(materialize(spark.range(3)).inputFiles())
"""
    # The JVM inherits the captured output pipes, so this also waits for the JVM to exit.
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert str(tmp_path) in result.stdout.decode(), result.stderr.decode()
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [unrelated_file]


def test_scan_is_repartitioned_even_when_empty_partitions_outnumber_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, 2 * cores * 1000, 1, 2 * cores).filter("id < 1000")
    partition_sizes = [
        row["count"]
        for row in repartition_across_cores(skewed_df, "id")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 1000 / cores


def test_scan_with_many_partitions_is_not_shuffled(spark):
    df = spark.range(0, 1000, 1, 20 * spark.sparkContext.defaultParallelism)
    assert repartition_across_cores(df, "id") is df


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]
