"""Append-only fetch tables. A load adds new files and never modifies existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.operators.agent import with_window_end
from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.runtime import materialize
from fleetgauge.sources.tables import Tables

# Small row groups let readers skip windows before their time range, even within a file.
_ROW_GROUP_BYTES = 16 * 2**20


def _filter_new_fetches(fetches: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop fetches whose ID is already stored, scanning only files in the incoming ID range."""
    incoming_ids = materialize(fetches.select("fetch_id").distinct())
    min_id, max_id = incoming_ids.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    existing_ids = (
        existing_df.filter(F.col("fetch_id").between(min_id, max_id))
        .select("fetch_id")
        .distinct()
    )
    duplicate_ids = materialize(incoming_ids.join(existing_ids, "fetch_id"))
    return fetches.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()),
        "fetch_id",
        "left_anti",
    )


def append_fetches(
    fetches: DataFrame, output_dir: str, table_name: str, *sort_columns: str
) -> DataFrame:
    """Append new fetches to ``table_name`` in ``output_dir`` and return the full table.

    The append is idempotent, and a retry completes an interrupted write. Each new file is sorted
    by ``sort_columns``. Streaming readers of the table see only the new files.
    """
    tables = Tables(fetches.sparkSession, output_dir)
    if StorageDirectory(tables.spark, output_dir).has(f"{table_name}.parquet"):
        fetches = _filter_new_fetches(fetches, tables.read(table_name))
        if fetches.isEmpty():
            return tables.read(table_name)
    writer = fetches.sortWithinPartitions(*sort_columns, "fetch_id").write.mode(
        "append"
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{output_dir}/{table_name}.parquet"
    )
    return tables.read(table_name)


def append_windows(windows: DataFrame, output_dir: str) -> DataFrame:
    """Append agent windows to ``monitoring_data``, adding and sorting by their end time."""
    return append_fetches(
        with_window_end(windows), output_dir, "monitoring_data", "end_micros"
    )
