"""SparkSession setup, shared scratch storage for intermediate tables, and concurrent job execution."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skyetl.files import create_temp_folder, work_folder
from skyetl.functions import alias_columns

Result = TypeVar("Result")

# None of these settings affects results, so the library also works in a session without them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch compiles more classes than the default codegen cache holds; all streams share them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Limit AQE coalescing so that even small batches write their partitions in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Unlike the default INT96, these timestamps have statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# A scan with more partitions per core than this keeps the cores busy even if many partitions are empty.
_MAX_PARTITIONS_PER_CORE = 4

_SCRATCH_DIR_CONFIG_KEY = "skyetl.scratch.dir"
# Maps each shared folder to this process's subfolder.
_process_folders: dict[str, str] = {}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS`` and ``settings``; other config comes from spark-submit."""
    builder = SparkSession.builder.appName(f"skyetl-{name}")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def local_settings(cores: int) -> dict[str, str]:
    """Return additional Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        # Local disks need no checksum files, and listing on the driver is faster than launching a Spark job.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query keeps the settings it started with."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may do without the setting; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="skyetl-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _process_folders:
        _process_folders[shared_folder] = create_temp_folder(spark, shared_folder)
    return _process_folders[shared_folder]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted after its ``own_scratch`` block or else at process exit."""
    scratch_folder = spark.conf.get(
        _SCRATCH_DIR_CONFIG_KEY, None
    ) or _get_process_folder(spark)
    return f"{scratch_folder}/{label}-{uuid.uuid4().hex}"


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Place every ``new_scratch_path`` in the block under one temporary folder, deleted on exit.

    DataFrames are lazy and may read from those paths, so they must be consumed within the block.
    """
    with work_folder(spark, get_shared_folder(spark)) as folder, session_settings(
        spark, {_SCRATCH_DIR_CONFIG_KEY: folder}
    ):
        yield


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so it broadcasts the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for reuse within a block, and delete the staged files on exit."""
    spark = rows.sparkSession
    with work_folder(spark, get_shared_folder(spark)) as folder:
        yield materialize(rows, f"{folder}/rows")


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Collect aggregate metrics on ``rows`` during the write, avoiding a second scan.

    Returns the DataFrame to write and a function that fetches the metrics afterwards. Apply this
    after the last shuffle: an upstream stage recomputed after executor loss would double-count.
    """
    observation = Observation()
    return rows.observe(observation, *alias_columns(**metrics)), lambda: observation.get


def materialize_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    rows, get_metrics = observe_metrics(rows, **metrics)
    return materialize(rows, path), get_metrics()


def repartition_across_cores(rows: DataFrame, column: str) -> DataFrame:
    """Repartition a scan across all cores by a well-distributed column before expensive per-row work.

    Otherwise, a topic with one partition or a file with one row group is parsed by a single task.
    One partition per core is not enough either: splits without a row group are empty, as are the
    partitions of a batch's other topics. Only streaming inputs and inputs with more than
    ``_MAX_PARTITIONS_PER_CORE`` partitions per core are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(1, math.ceil(rows.rdd.getNumPartitions() / cores))
    return (
        rows
        if partitions_per_core > _MAX_PARTITIONS_PER_CORE
        else rows.repartition(partitions_per_core * cores, column)
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently and return their results by name.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    if len(jobs) <= 1:
        return {name: job() for name, job in jobs.items()}
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
