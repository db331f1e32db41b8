"""Incremental upserts of fetched batches into stored tables.

The highest ``fetch_id`` takes precedence, so upserts are idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.resources import get_link_href
from fleetgauge.functions.times import utc_day
from fleetgauge.operators.grains import (
    GRAIN,
    get_current_grains,
    current_grains_by_series,
)
from fleetgauge.runtime import resolve_output_folder
from fleetgauge.sinks.buckets import HashBuckets
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

_LATEST_FETCH_COLUMNS = (
    "fetch_id",
    "cloud_href",
    "name",
    "state",
    "instance_type_href",
)


def _merge_observations(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*RESOURCE_KEY).agg(
        *(
            F.max_by(col_name, "fetch_id").alias(col_name)
            for col_name in _LATEST_FETCH_COLUMNS
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def open_inventory_table(spark: SparkSession, output_dir: str | None) -> MergedTable:
    """Open the current instance table, hash-bucketed by resource key to avoid account skew."""
    path = f"{resolve_output_folder(spark, output_dir)}/instance_inventory"
    return MergedTable(
        spark, path, HashBuckets.at(spark, path).of(*RESOURCE_KEY), _merge_observations
    )


def open_history_table(spark: SparkSession, output_dir: str | None) -> MergedTable:
    """Open the table of current grains, partitioned by day and sorted to colocate each series."""
    path = f"{resolve_output_folder(spark, output_dir)}/grain_history"
    return MergedTable(
        spark, path, utc_day("ts"), current_grains_by_series, order=GRAIN
    )


def upsert_instances(inventory_table: MergedTable, fetches_df: DataFrame) -> None:
    """Insert newly fetched instances and update existing ones."""
    observations_df = fetches_df.withColumns(
        {
            "instance_type_href": get_link_href("instance_type"),
            "first_seen": F.col("fetched_at"),
            "last_seen": F.col("fetched_at"),
        }
    )
    inventory_table.merge(_merge_observations(observations_df))


def upsert_grains(history_table: MergedTable, grains_df: DataFrame) -> None:
    """Insert new grains and replace revised ones."""
    stat_cols = ("average", "maximum", "minimum", "total", "sample_count")
    history_table.merge(
        get_current_grains(grains_df.select(*GRAIN, "fetch_id", *stat_cols))
    )


def instance_inventory_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert a landed batch of fetches into the current instance table."""
    inventory_table = open_inventory_table(spark, output_dir)
    upsert_instances(inventory_table, Tables(spark, data_dir).instances)
    return inventory_table.read()


def metric_grains_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge a landed batch of grains into the history table without double counting any minute."""
    history_table = open_history_table(spark, output_dir)
    upsert_grains(history_table, Tables(spark, data_dir).metric_grains)
    return history_table.read()
