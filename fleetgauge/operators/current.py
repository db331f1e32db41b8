"""Remove duplicate rows and superseded fetches.

Rows are deduplicated both before and after the shuffle, so even a heavily duplicated row is
emitted only once per scan task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.resources import get_link_href
from fleetgauge.operators.joins import union_with_label
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def get_latest_fetch(
    df: DataFrame, keys: Sequence[str] = RESOURCE_KEY, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``fetch_id`` for each key, preserving null values.

    Implemented as an aggregation, which suits streams and numeric rows. Each entry in
    ``extra_aggs`` adds a column aggregated over all fetches of the key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    aggregates = {name: F.max_by(name, "fetch_id") for name in value_cols} | extra_aggs
    latest = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return latest.select(*df.columns, *extra_aggs)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark runs this as a window group limit on both sides of the shuffle, which is about twice as
    fast as an aggregation for rows with strings and arrays.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def get_current_rows(df: DataFrame, keys: Sequence[str] = RESOURCE_KEY) -> DataFrame:
    """Deduplicate by key, keeping the latest fetch, or any row if there is no ``fetch_id``."""
    order = F.desc("fetch_id") if "fetch_id" in df.columns else keys[0]
    return get_first_row_per_key(df, keys, order)


def resolve_links(df: DataFrame, *rels: str) -> DataFrame:
    """Add a column ``<rel>_link`` with the href of each relation.

    Calling this before a shuffle lets Spark prune the links array from the shuffled data.
    """
    return df.withColumns({f"{rel}_link": get_link_href(rel) for rel in rels})


def get_current_instances(instances: DataFrame) -> DataFrame:
    """Return the current row of each instance, with its ``instance_type_link``."""
    return get_current_rows(resolve_links(instances, "instance_type"))


def get_current_volumes(volumes: DataFrame) -> DataFrame:
    """Return the current row of each volume, with its type, group and source snapshot links."""
    rels = ("volume_type", "placement_group", "parent_volume_snapshot")
    return get_current_rows(resolve_links(volumes, *rels))


def get_current_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its ``parent_volume_link``."""
    return get_current_rows(resolve_links(snapshots, "parent_volume"))


def get_current_resources(tables: Tables, *columns: str) -> DataFrame:
    """Union the current instances, volumes and snapshots, with ``kind`` and shared ``columns``."""
    resources_by_kind = {
        "instance": get_current_rows(tables.instances),
        "volume": get_current_rows(tables.disk_volumes),
        "snapshot": get_current_rows(tables.volume_snapshots),
    }
    return union_with_label(resources_by_kind, "kind", *RESOURCE_KEY, *columns)
