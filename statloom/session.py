"""Spark session setup, tuning settings and storage for intermediate results."""

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# JSON allows duplicate keys, and the last value is used. Spark only exposes this as a session-level
# setting.
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
MAX_CONCURRENT_STEPS = 6

# A key with more rows than this is treated as a hot key and split across several tasks.
ROWS_PER_TASK = "spark.statloom.skew.rowsPerTask"
# Skew detection is skipped for input smaller than this, which would fit in one task anyway.
SKEW_MIN_BYTES = "spark.statloom.skew.minBytes"
# Stored input bytes per task for aggregations that barely reduce the row count.
BYTES_PER_TASK = "spark.statloom.group.bytesPerTask"
# If positive, documents are repartitioned into this many tasks before parsing. This shuffles the
# document bodies, so it only helps when there are too few files or row groups to use all cores.
DECODE_TASKS = "spark.statloom.decode.tasks"
# Number of hash buckets in a merged table. Existing tables keep their original bucket count.
MERGE_BUCKETS = "spark.statloom.merge.buckets"
# Maximum input bytes per streaming micro-batch.
BATCH_BYTES = "spark.statloom.stream.batchBytes"

DEFAULT_SETTINGS = {
    ROWS_PER_TASK: 1_000_000,
    SKEW_MIN_BYTES: 64 << 20,
    BYTES_PER_TASK: 4 << 20,
    DECODE_TASKS: 0,
    MERGE_BUCKETS: 8,
    BATCH_BYTES: 64 << 30,
}

# Spark's default size estimate for data that isn't backed by files.
_UNKNOWN_BYTES = 2**63 - 1

T = TypeVar("T")


def build_session(app_name: str = "statloom") -> SparkSession:
    """Get or create a session. Master, memory and parallelism are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(DUPLICATE_KEYS_SETTING, "true")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a setting from the session config, falling back to ``DEFAULT_SETTINGS``."""
    return int(spark.conf.get(name, str(DEFAULT_SETTINGS[name])))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the source files and cached tables of ``rows`` without running a job."""
    leaves = rows._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the input size of ``rows``, or return 1 if it is unknown."""
    input_bytes = estimate_input_bytes(rows)
    bytes_per_task = get_setting(rows.sparkSession, BYTES_PER_TASK)
    return (
        math.ceil(input_bytes / bytes_per_task) if input_bytes < _UNKNOWN_BYTES else 1
    )


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with the input size.

    An aggregation or window on those keys then needs no further shuffle, and per-task memory
    doesn't grow with the input. Input that fits in one task or has unknown size is left unchanged.
    """
    spark = rows.sparkSession
    task_count = estimate_task_count(rows)
    if task_count <= 1:
        return rows
    return rows.repartition(
        max(task_count, spark.sparkContext.defaultParallelism), *keys
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary
    directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statloom-"))
    return sc.getCheckpointDir()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` in local mode.

    On a cluster, install it or pass it with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _is_local_mode(spark) and root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, root])


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/statloom-{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so later joins broadcast the result only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
