"""Snapshot counts, growth, orphan detection and retention planning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import utc_day
from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.operators.scope import filter_reachable_accounts
from fleetgauge.operators.storage import (
    attach_parent_volume,
    is_older_than,
    is_undated,
    get_snapshots_in_scope,
    total_size,
)
from fleetgauge.parameters import AccountList, Instant, parse_instant
from fleetgauge.plans.account_reports import load_requested_tables
from fleetgauge.runtime import materialize
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def snapshot_account_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: AccountList | None = None,
    organization: int | None = None,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Count total, undated and old snapshots for each reachable account."""
    tables = load_requested_tables(spark, data_dir, accounts, organization)
    return count_snapshots_by_account(tables, parse_instant(cutoff))


def count_snapshots_by_account(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return snapshot counts (``found``, ``undated``, ``old_count``) for each reachable account."""
    counts = (
        get_snapshots_in_scope(tables)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("found"),
            F.count_if(is_undated()).alias("undated"),
            F.count_if(is_older_than(cutoff)).alias("old_count"),
        )
    )
    accounts = filter_reachable_accounts(tables.accounts).select("account_id")
    return accounts.join(counts, "account_id", "left").fillna(0)


def snapshot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and cumulative growth of each account's existing snapshots."""
    monthly_totals = (
        get_snapshots_in_scope(Tables(spark, data_dir), ~is_undated())
        .groupBy("account_id", F.trunc(utc_day("created"), "month").alias("month"))
        .agg(F.count("*").alias("snapshots"), total_size().alias("added_gb"))
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month")
    return monthly_totals.withColumn(
        "cumulative_gb", F.sum("added_gb").over(cumulative_window)
    )


def snapshot_retention_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
    keep_newest: int = 3,
) -> DataFrame:
    """Mark old snapshots for deletion, retaining the latest ``keep_newest`` for each volume.

    Snapshots without a date or a volume link cannot be ranked and are kept. Nothing is deleted.
    """
    is_deletable = (F.col("recency") > keep_newest) & is_older_than(
        parse_instant(cutoff)
    )
    snapshots = materialize(
        get_snapshots_in_scope(Tables(spark, data_dir)).select(
            *CLOUD_KEY,
            "href",
            "size",
            "created",
            F.lower("parent_volume_link").alias("volume"),
        )
    )

    def rank_by_recency(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.numbered(df, [-F.unix_micros("created"), "href"], "recency")

    is_rankable = ~is_undated() & F.col("volume").isNotNull()
    ranked = apply_per_group(
        snapshots.filter(is_rankable), [*CLOUD_KEY, "volume"], rank_by_recency
    )
    return ranked.unionByName(
        snapshots.filter(~is_rankable), allowMissingColumns=True
    ).select(
        *RESOURCE_KEY,
        F.col("recency").cast("int"),
        F.when(is_deletable, "delete").otherwise("keep").alias("action"),
        "size",
    )


def orphaned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orphaned snapshots of any age by their deleted parent volume."""
    tables = Tables(spark, data_dir)
    linked_snapshots = get_snapshots_in_scope(tables).filter(
        F.col("parent_volume_link").isNotNull()
    )
    return (
        attach_parent_volume(linked_snapshots, tables.disk_volumes)
        .filter(F.col("parent").isNull())
        .groupBy(*CLOUD_KEY, F.lower("parent_volume_link").alias("parent_href"))
        .agg(
            F.count("*").alias("snapshots"),
            total_size().alias("total_gb"),
            F.min("created").alias("oldest"),
            F.max("created").alias("newest"),
        )
    )
