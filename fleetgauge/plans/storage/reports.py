"""Storage reports for unattached volumes and old snapshots."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.resources import attributes_json, null_if_empty
from fleetgauge.functions.tags import format_tags
from fleetgauge.functions.times import parse_timestamp
from fleetgauge.operators import storage
from fleetgauge.operators.current import get_current_volumes
from fleetgauge.operators.joins import union_with_label
from fleetgauge.operators.tags import attach_tags
from fleetgauge.parameters import AccountList, Instant, parse_instant
from fleetgauge.plans.account_reports import (
    LEADING_COLUMNS,
    LEADING_FIELDS,
    load_requested_tables,
    load_report_tables,
)
from fleetgauge.runtime import run_concurrently
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sources.csv import scan_report_csv
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# The display headers of each report, in order.
UNATTACHED_LAYOUT = (
    *LEADING_FIELDS,
    Field("Volume_Name", "name"),
    Field("Description", "description"),
    Field("Resource_UID", "resource_uid"),
    Field("Volume_Type_Href", "volume_type_href"),
    Field("IOPS", "iops"),
    Field("Size", "size"),
    Field("Status", "status"),
    Field("Azure_Disk_Type", "disk_type"),
    Field("Azure_Storage_Type", "storage_type"),
    Field("Azure_Storage_Account", "storage_account"),
    Field("Azure_Resource_Group", "resource_group"),
    Field("Created_At", "created_at"),
    Field("Updated_At", "updated_at"),
    Field("Cloud_Specific_Attributes", "attributes"),
    Field("Href", "href"),
    Field("Tags", "tags"),
)
OLD_SNAPSHOTS_LAYOUT = (
    *LEADING_FIELDS,
    Field("Snapshot_Name", "name"),
    Field("Description", "description"),
    Field("Resource_UID", "resource_uid"),
    Field("Size", "size"),
    Field("Started_At", "started_at"),
    Field("Updated_At", "updated_at"),
    Field("Cloud_Specific_Attributes", "attributes"),
    Field("State", "state"),
    Field("Parent_Volume", "parent_volume"),
    Field("Href", "href"),
    Field("Tags", "tags"),
)
UNDATED_LAYOUT = (
    Field("Account_ID", "account_id"),
    Field("Cloud", "cloud"),
    Field("Resource_UID", "resource_uid"),
    Field("Size", "size"),
    Field("Created_At", "created_at"),
    Field("Reason", "reason"),
    Field("Href", "href"),
)


def build_unattached_volumes_report(tables: Tables) -> DataFrame:
    """Return one row per in-scope unattached volume, with its Azure storage class and all tags."""
    return storage.classify_disk_storage(
        storage.get_unattached_with_tags(tables)
    ).select(
        *LEADING_COLUMNS,
        "description",
        "resource_uid",
        "volume_type_href",
        "iops",
        "size",
        "status",
        *storage.STORAGE_CLASS_COLUMNS,
        "created_at",
        "updated_at",
        attributes_json().alias("attributes"),
        format_tags("tag_names").alias("tags"),
    )


def build_old_snapshots_report(tables: Tables, cutoff: datetime) -> DataFrame:
    """Return one row per in-scope snapshot created before ``cutoff``, including orphaned ones."""
    snapshots = storage.get_snapshots_in_scope(
        tables, storage.is_older_than(cutoff), tagged=True
    )
    parent_link = F.when(F.col("parent").isNotNull(), F.col("parent_volume_link"))
    return storage.attach_parent_volume(snapshots, tables.disk_volumes).select(
        *LEADING_COLUMNS,
        "description",
        "resource_uid",
        "size",
        F.col("created_at").alias("started_at"),
        "updated_at",
        attributes_json().alias("attributes"),
        "state",
        parent_link.otherwise("Not Available").alias("parent_volume"),
        format_tags("tag_names").alias("tags"),
    )


def build_undated_snapshots_report(tables: Tables) -> DataFrame:
    """Return one row per in-scope snapshot that has no valid creation date, with the ``reason``."""
    reason = F.when(null_if_empty("created_at").isNull(), "missing").otherwise(
        "unreadable"
    )
    return storage.get_snapshots_in_scope(tables, storage.is_undated()).select(
        *RESOURCE_KEY,
        "cloud",
        "resource_uid",
        "size",
        "created_at",
        reason.alias("reason"),
    )


def _export_volumes(reports: ReportFolder, tables: Tables) -> DataFrame:
    return reports.export(
        build_unattached_volumes_report(tables), "unattached_volumes", UNATTACHED_LAYOUT
    )


def _export_snapshots(
    reports: ReportFolder, tables: Tables, cutoff: datetime
) -> DataFrame:
    exports = [
        (
            build_old_snapshots_report(tables, cutoff),
            "old_snapshots",
            OLD_SNAPSHOTS_LAYOUT,
        ),
        (build_undated_snapshots_report(tables), "undated_snapshots", UNDATED_LAYOUT),
    ]
    old_snapshots, _ = run_concurrently(
        tables.spark, [partial(reports.export, *args) for args in exports]
    )
    return old_snapshots


def unattached_volumes_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    output_dir: str | None = None,
    export_csv: bool = True,
) -> DataFrame:
    """Report volumes that incur costs while unattached."""
    reports = ReportFolder(spark, output_dir, report_name)
    tables = load_report_tables(spark, data_dir, accounts, organization)
    return (
        _export_volumes(reports, tables)
        if export_csv
        else build_unattached_volumes_report(tables)
    )


def old_snapshots_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
    output_dir: str | None = None,
    export_csv: bool = True,
) -> DataFrame:
    """Report snapshots created before ``cutoff``. Undated snapshots are exported separately."""
    reports = ReportFolder(spark, output_dir, report_name)
    cutoff = parse_instant(cutoff)
    tables = load_report_tables(spark, data_dir, accounts, organization)
    if not export_csv:
        return build_old_snapshots_report(tables, cutoff)
    return _export_snapshots(reports, tables, cutoff)


def undated_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    accounts: AccountList | None = None,
    organization: int | None = None,
) -> DataFrame:
    """List snapshots whose age is unknown because the creation date is missing or unparseable."""
    return build_undated_snapshots_report(
        load_requested_tables(spark, data_dir, accounts, organization)
    )


def storage_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    cutoff: Instant = defaults.SNAPSHOT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both storage reports for the same accounts and return the union of their rows."""
    reports = ReportFolder(spark, output_dir, report_name)
    cutoff = parse_instant(cutoff)
    tables = load_report_tables(spark, data_dir, accounts, organization)
    exports = [
        partial(_export_volumes, reports, tables),
        partial(_export_snapshots, reports, tables, cutoff),
    ]
    volumes, snapshots = run_concurrently(spark, exports)
    dfs_by_kind = {
        "unattached_volume": volumes.withColumn(
            "created", parse_timestamp("created_at")
        ),
        "old_snapshot": snapshots.withColumn("created", parse_timestamp("started_at")),
    }
    return union_with_label(
        dfs_by_kind, "kind", *RESOURCE_KEY, "account_name", "cloud", "size", "created"
    )


def report_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all volumes to CSV, including free-text fields and tags, and read the result back."""
    tables = Tables(spark, data_dir)
    volumes = attach_tags(
        get_current_volumes(tables.disk_volumes), tables.resource_tags
    ).select(
        *RESOURCE_KEY,
        "name",
        "description",
        "size",
        "status",
        format_tags("tag_names").alias("tags"),
    )
    layout = [Field(name, name) for name in volumes.columns]
    path = ReportFolder(spark, output_dir, report_name).write(
        volumes, "volumes", layout
    )
    return scan_report_csv(spark, path, volumes.schema.toNullable().toDDL())
