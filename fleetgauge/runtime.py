"""Spark session setup and shared storage for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.folders import StorageDirectory

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_RUN_FOLDER_PROPERTY = "fleetgauge.runFolder"

# Parquet is several times smaller than the same rows in a shuffle, so this yields tasks of about
# 100 MB. Adaptive query execution coalesces partitions when a job shuffles less data.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MIN_CLUSTER_PARTITIONS = 200
MAX_SHUFFLE_PARTITIONS = 200_000

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A larger codegen cache lets micro-batches and repeated reports reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Limit the page size: a report task uses several sorters, and each allocates a page up front.
    "spark.buffer.pageSize": "4m",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most tasks write only one or two day partitions, so concurrent writers avoid a sort by day.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_spark_session(
    app_name: str = "fleetgauge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for these jobs, without overriding the cluster's SQL settings.

    The jobs produce the same results on any other session.
    """
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=startup_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def estimate_shuffle_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate a shuffle partition count that uses every core and fits each partition in memory."""
    size_based_partitions = min(
        input_bytes // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    # Executors may still be starting, and a streaming query cannot change this count later.
    min_partitions = 1 if _is_local(spark) else MIN_CLUSTER_PARTITIONS
    return max(
        size_based_partitions, min_partitions, spark.sparkContext.defaultParallelism
    )


@contextmanager
def shuffles_fitted_to(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Temporarily set the shuffle partition count based on input size, unless it is configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is not None:
        yield
        return
    num_partitions = estimate_shuffle_partitions(
        spark, StorageDirectory(spark, data_dir).size()
    )
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, num_partitions)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output folder if given, otherwise a unique path in shared storage."""
    if chosen:
        return str(chosen).rstrip("/")
    parent = spark.sparkContext.getLocalProperty(
        _RUN_FOLDER_PROPERTY
    ) or get_shared_folder(spark)
    return f"{parent}/fleetgauge-{uuid.uuid4().hex}"


@contextmanager
def run_folder(spark: SparkSession, chosen: str | None = None) -> Iterator[str]:
    """Place tables without an explicit path under one folder so they can be expired together.

    Applies to the calling thread and its :func:`run_concurrently` actions, so runs that share a
    session stay isolated. Checkpoints are managed separately by Spark's own cleaner.
    """
    sc = spark.sparkContext
    folder = resolve_output_folder(spark, chosen)
    previous_folder = sc.getLocalProperty(_RUN_FOLDER_PROPERTY)
    sc.setLocalProperty(_RUN_FOLDER_PROPERTY, folder)
    try:
        yield folder
    finally:
        sc.setLocalProperty(_RUN_FOLDER_PROPERTY, previous_folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
