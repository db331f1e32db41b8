"""Identify unattached volumes that can be deleted without data loss. Nothing is deleted here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.resources import equals_ignoring_case, get_link_href
from fleetgauge.functions.times import parse_timestamp, utc_text
from fleetgauge.operators.current import get_current_rows, get_current_volumes
from fleetgauge.operators.joins import join_link_target
from fleetgauge.parameters import AccountList
from fleetgauge.plans.account_reports import load_requested_tables
from fleetgauge.plans.storage.volumes import find_idle_streaks
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables

CLEANUP_LAYOUT = (
    Field("Account_ID", "account_id"),
    Field("Href", "href"),
    Field("Size", "size"),
    Field("Idle_Since", "idle_since", utc_text),
    Field("Backup_Href", "backup_href"),
    Field("Action", "action"),
)


def summarize_volume_dependents(tables: Tables) -> DataFrame:
    """Return the latest ``backup`` and a ``claimed`` flag for each referenced volume.

    A volume is ``claimed`` if an instance lists it as attached. Links are aggregated to one row per
    target before the join, so volumes with many snapshots do not cause skew.
    """
    created = parse_timestamp("created_at")
    backups = tables.volume_snapshots.filter(
        equals_ignoring_case("state", "available") & created.isNotNull()
    ).select(
        *CLOUD_KEY,
        get_link_href("parent_volume").alias("link"),
        created.alias("created"),
        "href",
    )
    attachments = get_current_rows(tables.instances).select(
        *CLOUD_KEY, F.explode("volume_attachments.volume_href").alias("link")
    )
    recency_key = F.when(
        F.isnotnull("created"), F.struct(-F.unix_micros("created"), "href")
    )
    per_link = (
        backups.unionByName(attachments, allowMissingColumns=True)
        .groupBy(*CLOUD_KEY, F.lower("link").alias("link"))
        .agg(
            F.min_by(F.struct("href", "created"), recency_key).alias("backup"),
            F.bool_or(F.isnull("created")).alias("claimed"),
        )
    )
    joined = join_link_target(
        per_link, "link", get_current_volumes(tables.disk_volumes), "volume"
    )
    matched = joined.filter(F.isnotnull("volume"))
    return matched.select("account_id", "volume.href", "backup", "claimed")


def volume_cleanup_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a cleanup plan with a recommended action for each unattached volume.

    The ``action`` is ``hold`` if an instance still lists the volume as attached, ``delete`` if a
    completed snapshot was taken since it became idle, and otherwise ``snapshot_first``.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    tables = load_requested_tables(spark, data_dir, accounts, organization)
    is_backed_up = F.col("backup.created") >= F.col("idle_since")
    action = F.when(F.col("claimed"), "hold").when(is_backed_up, "delete")
    volumes = find_idle_streaks(tables).join(
        summarize_volume_dependents(tables), [*RESOURCE_KEY], "left"
    )
    plan = volumes.select(
        *RESOURCE_KEY,
        "size",
        "idle_since",
        F.col("backup.href").alias("backup_href"),
        action.otherwise("snapshot_first").alias("action"),
    )
    return reports.export(plan, "volume_cleanup_plan", CLEANUP_LAYOUT)
