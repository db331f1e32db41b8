"""Incrementally maintain a table of unattached volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.resources import is_true
from fleetgauge.operators.current import get_latest_fetch
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.scope import get_volume_clouds
from fleetgauge.operators.storage import is_unattached
from fleetgauge.sinks.buckets import HashBuckets
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun


def open_unattached_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the unattached volumes table, hash-bucketed by resource key to avoid account skew."""
    return KeyedTable(
        spark, path, HashBuckets.at(spark, path).of(*RESOURCE_KEY), RESOURCE_KEY
    )


def stream_unattached_volumes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of unattached volumes, upserting and deleting rows as fetches arrive.

    The state store holds the latest fetch of every volume, including attached ones, so a stale
    fetch cannot restore a deleted row. Volumes never seen as unattached cannot be in the table, so
    nothing is written for them.
    """
    run = StreamRun(
        spark, data_dir, "unattached", output_dir, files_per_batch, poll_seconds
    )
    unattached_table = open_unattached_table(spark, run.path("list"))

    def apply_changes(changes: DataFrame, batch_id: int) -> None:
        enriched = lookup(
            changes,
            get_volume_clouds(run.tables.accounts, run.tables.clouds),
            CLOUD_KEY,
        )
        is_delete = ~is_true(F.col("unattached")) | F.col("provider").isNull()
        columns = (
            *RESOURCE_KEY,
            "fetch_id",
            "cloud",
            "name",
            "size",
            is_delete.alias("withdrawn"),
        )
        unattached_table.revise(enriched.select(*columns), batch_id)

    fetches = run.source("disk_volumes").select(
        *RESOURCE_KEY,
        "fetch_id",
        "cloud_href",
        "name",
        "size",
        is_unattached().alias("unattached"),
    )
    volumes = get_latest_fetch(fetches, ever_unattached=F.bool_or("unattached"))
    run.consume_changes(volumes.filter("ever_unattached"), apply_changes)
    return unattached_table.read()
