"""Writers for unversioned tables that are overwritten in full or by partition."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetgauge.folders import StorageDirectory

_SUCCESS_MARKER = "_SUCCESS"


def write_table(rows: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite ``<output_dir>/<table_name>.parquet`` with ``rows`` and read the table back."""
    path = f"{output_dir}/{table_name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet")


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    *partition_columns: str,
    writer: Callable[[DataFrame], DataFrameWriter] = _parquet_writer,
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    partitioned_writer = (
        writer(rows)
        .partitionBy(*partition_columns)
        .option("partitionOverwriteMode", "dynamic")
    )
    partitioned_writer.mode("overwrite").save(path)


def overwrite_day_partitions(
    rows: DataFrame,
    path: str,
    date_column: str,
    days: Collection[date],
    writer: Callable[[DataFrame], DataFrameWriter] = _parquet_writer,
) -> None:
    """Overwrite the partitions for ``days`` in one pass and write a success marker to each.

    Days with no rows are written as empty partitions so that no stale data from earlier runs remains.
    """
    partition_dirs = {
        day: StorageDirectory(rows.sparkSession, f"{path}/{date_column}={day}")
        for day in days
    }
    previous_files = {
        day: partition_dir.names() for day, partition_dir in partition_dirs.items()
    }
    overwrite_partitions(rows, path, date_column, writer=writer)
    for day, partition_dir in partition_dirs.items():
        if partition_dir.names() == previous_files[day]:
            writer(rows.drop(date_column).limit(0)).mode("overwrite").save(
                f"{path}/{date_column}={day}"
            )
        partition_dir.write(_SUCCESS_MARKER)


def find_incomplete_days(
    spark: SparkSession, path: str, date_column: str, days: Collection[date]
) -> list[date]:
    """Return the ``days`` whose partition has no success marker."""
    table_dir = StorageDirectory(spark, path)
    return [
        day
        for day in days
        if not table_dir.has(f"{date_column}={day}/{_SUCCESS_MARKER}")
    ]
