"""Storage lineage, linking snapshots to source volumes and restored volumes to source snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.current import get_current_snapshots, get_current_volumes
from fleetgauge.operators.graphs import connected_components, find_roots
from fleetgauge.operators.joins import join_link_target
from fleetgauge.operators.storage import has_status, total_size
from fleetgauge.runtime import materialize
from fleetgauge.sources.tables import Tables

VOLUME = "volume"
SNAPSHOT = "snapshot"


def _node_key(kind: str, href_col: str) -> Column:
    return F.struct(
        "account_id", F.lit(kind).alias("kind"), F.col(href_col).alias("href")
    )


def build_storage_nodes(tables: Tables) -> DataFrame:
    """Return each volume and snapshot as a ``node``, with its ``parent`` if that still exists."""
    volumes = get_current_volumes(tables.disk_volumes).withColumn(
        "in_use", has_status("in-use")
    )
    snapshots = get_current_snapshots(tables.volume_snapshots).withColumn(
        "in_use", F.lit(False)
    )

    def to_nodes(df: DataFrame, kind: str, parent_kind: str) -> DataFrame:
        parent = F.when(
            F.col("parent").isNotNull(), _node_key(parent_kind, "parent.href")
        )
        node = _node_key(kind, "href")
        return df.select(node.alias("node"), parent.alias("parent"), "size", "in_use")

    joined_volumes = join_link_target(
        volumes, "parent_volume_snapshot_link", snapshots, "parent"
    )
    joined_snapshots = join_link_target(
        snapshots, "parent_volume_link", volumes, "parent"
    )
    return materialize(
        to_nodes(joined_volumes, VOLUME, SNAPSHOT).union(
            to_nodes(joined_snapshots, SNAPSHOT, VOLUME)
        )
    )


def attach_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth``. Both are null if its ancestors form a cycle."""
    has_parent = F.col("parent").isNotNull()
    with_roots = nodes.join(find_roots(nodes.filter(has_parent)), "node", "left")
    return with_roots.withColumns(
        {
            "root": F.when(has_parent, F.col("root")).otherwise(F.col("node")),
            "depth": F.when(has_parent, F.col("depth")).otherwise(0),
        }
    )


def storage_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every volume and snapshot back to its oldest ancestor that still exists."""
    return attach_roots(build_storage_nodes(Tables(spark, data_dir))).select(
        "node.*",
        F.col("root.kind").alias("root_kind"),
        F.col("root.href").alias("root_href"),
        F.col("depth").cast("int"),
    )


def abandoned_storage_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find families (connected components) of volumes and snapshots with no volume in use."""
    nodes = attach_roots(build_storage_nodes(Tables(spark, data_dir)))
    # Families are keyed by root. A family with a cycle has no root, so use its minimum node key.
    rootless_edges = (
        nodes.filter(F.col("root").isNull()).select("node", "parent").toDF("a", "b")
    )
    members = nodes.join(connected_components(rootless_edges), "node", "left")
    is_volume = F.col("node.kind") == VOLUME
    families = members.groupBy(
        F.coalesce("root", "component", "node").alias("family")
    ).agg(
        F.min(F.when(is_volume, F.col("node.href"))).alias("family_href"),
        F.count_if(is_volume).alias("volumes"),
        F.count_if(~is_volume).alias("snapshots"),
        total_size().alias("total_gb"),
        F.bool_or("in_use").alias("in_use"),
    )
    return families.filter(
        (F.col("volumes") + F.col("snapshots") > 1) & ~F.col("in_use")
    ).select("family.account_id", "family_href", "volumes", "snapshots", "total_gb")
