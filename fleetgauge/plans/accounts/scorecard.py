"""Per-account summaries of wasted resources and owner tag coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.tags import OWNER_PREFIX, tag_owners
from fleetgauge.operators import storage
from fleetgauge.operators.agent import CPU_IDLE, cpu_from_idle
from fleetgauge.operators.current import get_current_resources
from fleetgauge.operators.instances import compute_instance_statistics
from fleetgauge.operators.scope import filter_reachable_accounts
from fleetgauge.operators.tags import attach_tags
from fleetgauge.parameters import Instant, TimeRange, parse_instant
from fleetgauge.plans.compute.cpu import is_idle
from fleetgauge.sources.tables import Tables


def account_waste_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Summarize idle instances, unattached volumes and old snapshots per reachable account."""
    tables = Tables(spark, data_dir)
    instance_stats = compute_instance_statistics(
        tables, TimeRange.between(start, end), idle=CPU_IDLE
    )
    idle = is_idle(cpu_from_idle("idle.mean"), cpu_from_idle("idle.min"))
    old_snapshots = storage.get_snapshots_in_scope(
        tables, storage.is_older_than(parse_instant(cutoff))
    )
    aggregates = [
        instance_stats.groupBy("account_id").agg(
            F.count("*").alias("instances"), F.count_if(idle).alias("idle_instances")
        ),
        _aggregate_count_and_size(
            storage.get_unattached_in_scope(tables),
            "unattached_volumes",
            "unattached_gb",
        ),
        _aggregate_count_and_size(old_snapshots, "old_snapshots", "old_snapshot_gb"),
    ]
    scorecard = filter_reachable_accounts(tables.accounts).select("account_id")
    for aggregate in aggregates:
        scorecard = scorecard.join(aggregate, "account_id", "left")
    return scorecard.fillna(0)


def _aggregate_count_and_size(
    disks: DataFrame, count_alias: str, size_alias: str
) -> DataFrame:
    return disks.groupBy("account_id").agg(
        F.count("*").alias(count_alias), storage.total_size().alias(size_alias)
    )


def tag_coverage(
    spark: SparkSession, data_dir: str, *, owner_prefix: str = OWNER_PREFIX
) -> DataFrame:
    """Count tagged resources and resources with an owner tag, per account and resource kind."""
    tables = Tables(spark, data_dir)
    resources = attach_tags(get_current_resources(tables), tables.resource_tags)
    resource_owners = resources.select(
        "account_id",
        "kind",
        (F.size("tag_names") > 0).alias("tagged"),
        F.posexplode_outer(tag_owners("tag_names", owner_prefix)).alias(
            "position", "owner"
        ),
    )
    # A resource explodes to one row per owner (one row if unowned), so count only its first row.
    is_first_row = F.zeroifnull("position") == 0
    return resource_owners.groupBy("account_id", "kind").agg(
        F.count_if(is_first_row).alias("resources"),
        F.count_if(is_first_row & F.col("tagged")).alias("tagged"),
        F.count_if(is_first_row & F.col("owner").isNotNull()).alias("owned"),
        F.count_distinct("owner").alias("owners"),
    )
