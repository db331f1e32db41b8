"""What instances there are, what they are made of, and how they changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import bytes_to_gib
from fleetgauge.functions.resources import (
    NOT_APPLICABLE,
    get_provider_attribute,
    join_addresses,
    get_link_href,
)
from fleetgauge.functions.tags import format_tags
from fleetgauge.operators.current import get_current_instances, get_current_rows
from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.operators.instances import (
    attach_instance_type,
    attached_disk_count,
    has_managed_disks,
    instance_types,
    filter_instances_in_scope,
)
from fleetgauge.operators.tags import attach_tags
from fleetgauge.parameters import AccountList
from fleetgauge.plans.account_reports import (
    LEADING_COLUMNS,
    LEADING_FIELDS,
    load_report_tables,
)
from fleetgauge.sinks.reports import Field, ReportFolder, true_or_false
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables

# The report's display headers, in order.
INVENTORY_LAYOUT = (
    *LEADING_FIELDS,
    Field("Instance_Name", "name"),
    Field("Resource_UID", "resource_uid"),
    Field("Private_IPs", "private_ips"),
    Field("Public_IPs", "public_ips"),
    Field(
        "ARM_Managed_Disks", "arm_managed_disks", true_or_false, missing=NOT_APPLICABLE
    ),
    Field("Number_of_Attached_Disks", "attached_disks", missing=NOT_APPLICABLE),
    Field("State", "state"),
    Field("OS_Platform", "os_platform"),
    Field("Resource_Group", "resource_group"),
    Field("Availability_Set", "availability_set"),
    Field("Href", "href"),
    Field("Tags", "tags"),
)


def build_vm_inventory(tables: Tables, count_disks: bool = True) -> DataFrame:
    """One row per instance in scope, in any state, with its addresses, disks and tags."""
    disks = attached_disk_count() if count_disks else F.lit(None).cast("long")
    tagged = attach_tags(get_current_instances(tables.instances), tables.resource_tags)
    return filter_instances_in_scope(tagged, tables).select(
        *LEADING_COLUMNS,
        "resource_uid",
        join_addresses("private_ip_addresses").alias("private_ips"),
        join_addresses("public_ip_addresses").alias("public_ips"),
        has_managed_disks().alias("arm_managed_disks"),
        disks.alias("attached_disks"),
        "state",
        "os_platform",
        get_provider_attribute("resource_group").alias("resource_group"),
        get_provider_attribute("availability_set").alias("availability_set"),
        format_tags("tag_names").alias("tags"),
    )


def vm_inventory_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    count_disks: bool = True,
    output_dir: str | None = None,
    export_csv: bool = True,
) -> DataFrame:
    """Report every instance with its addresses, disks, state and tags."""
    reports = ReportFolder(spark, output_dir, report_name)
    rows = build_vm_inventory(
        load_report_tables(spark, data_dir, accounts, organization), count_disks
    )
    return (
        reports.export(rows, "vm_inventory", INVENTORY_LAYOUT) if export_csv else rows
    )


def instance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn repeated fetches into versions: periods in which an instance kept its state and type."""
    instances = Tables(spark, data_dir).instances
    shape = F.struct(
        F.lower("state").alias("state"),
        F.lower(get_link_href("instance_type")).alias("instance_type_href"),
    )
    fetches = instances.select(
        *RESOURCE_KEY, "fetch_id", "fetched_at", shape.alias("shape")
    ).distinct()

    def versions(rows: DataFrame, groups: OrderedGroups) -> DataFrame:
        rows = groups.numbered(rows, ["fetch_id"], "fetch")
        rows = groups.previous(rows, ["fetch_id"], F.col("shape"), "shape_before")
        changes = rows.filter(~F.col("shape").eqNullSafe(F.col("shape_before")))
        starts = groups.numbered(changes, ["fetch_id"], "version")
        spans = groups.previous(
            starts, [-F.col("fetch")], F.struct("fetch", "fetched_at"), "next"
        )
        return spans.select(
            *RESOURCE_KEY,
            F.col("version").cast("int"),
            "shape.*",
            F.col("fetched_at").alias("valid_from"),
            F.col("next.fetched_at").alias("valid_to"),
            (F.coalesce("next.fetch", F.col("fetch_total") + 1) - F.col("fetch")).alias(
                "fetches"
            ),
        )

    return apply_per_group(fetches, RESOURCE_KEY, versions, census=instances)


def instance_type_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each instance type's memory in bytes, and the cores and memory provisioned as it."""
    tables = Tables(spark, data_dir)
    per_link = (
        get_current_instances(tables.instances)
        .groupBy(*CLOUD_KEY, "instance_type_link")
        .count()
    )
    in_use = (
        attach_instance_type(per_link, tables.cloud_catalog)
        .groupBy("account_id", F.col("type.href").alias("href"))
        .agg(F.sum("count").alias("instances"))
    )
    instances = F.zeroifnull("instances")
    types = get_current_rows(instance_types(tables.cloud_catalog))
    return types.join(in_use, [*RESOURCE_KEY], "left").select(
        *RESOURCE_KEY,
        "name",
        "memory_bytes",
        instances.alias("instances"),
        (instances * F.col("cpu_count")).alias("total_cores"),
        bytes_to_gib(instances * F.col("memory_bytes")).alias("total_gib"),
    )
