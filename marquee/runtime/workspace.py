"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

What is written there outlives any executor. Lazy results keep reading it, so it stays until the application ends.
"""

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkContext, StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.runtime import filesystem

# Writer options that disable the _SUCCESS marker file, which this project never reads.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Approximate maximum number of narrow numeric rows that one task should sort or group in memory.
TASK_ROWS = 1_000_000


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="marquee-")


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if it is unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Data written there is not cleaned up on exit."""
    return f"{get_shared_root(spark)}/marquee/{label}-{uuid.uuid4().hex}"


@functools.cache
def _get_scratch_folder(context: SparkContext, root: str) -> str:
    return filesystem.create_temp_folder(context, f"{root}/marquee")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate lineage and give the optimizer its actual size."""
    spark = df.sparkSession
    path = f"{_get_scratch_folder(spark.sparkContext, get_shared_root(spark))}/{uuid.uuid4().hex}"
    df.write.options(**NO_SUCCESS_FILE).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows in the same pass."""
    materialized, metrics = materialize_measured(df, rows=F.count("*"))
    return materialized, metrics["rows"]


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that gives each task at most ``TASK_ROWS`` rows.

    The count is rounded up to a multiple of the core count, unless that would make the tasks too small.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = rows / TASK_ROWS
    return max(1, min(cores * math.ceil(min_tasks / cores), math.ceil(20 * min_tasks)))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Other threads see the change, so it must only affect performance."""
    previous_value = spark.conf.get(name, None)
    if previous_value != value:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, letting AQE size the cached partitions."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    with setting(
        df.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def finer_splits(spark: SparkSession, factor: int) -> AbstractContextManager[None]:
    """Request ``factor`` input splits per core, to keep all cores busy on a scan that skips most row groups."""
    return setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(factor * spark.sparkContext.defaultParallelism),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results or raise the first error."""

    @inheritable_thread_target(spark)
    def run_action(action: Callable[[], Any]) -> Any:
        # A new thread has no active session, so Spark would otherwise fall back to its default config.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(run_action, action) for action in actions]
    return [future.result() for future in futures]
