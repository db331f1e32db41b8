"""Audit Azure VMs for a healthy diagnostics extension and plan its rollout.

Rollouts are only planned: no job modifies a VM.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.resources import null_if_empty
from fleetgauge.operators import azure
from fleetgauge.operators.current import get_current_rows
from fleetgauge.runtime import run_concurrently, materialize
from fleetgauge.sinks.reports import Field, Layout, ReportFolder, true_or_false
from fleetgauge.sources.csv import scan_csv_by_header, scan_subscription_csv
from fleetgauge.sources.tables import Tables

VM_COLUMNS = ("resource_id", "name", "resource_group", "subscription_id")

REBOOT = "reboot"
POWERED_OFF = "powered_off"

# Display headers for the audit and rollout reports, in order.
_VM_NAME_FIELDS = (
    Field("Name", "name"),
    Field("ResourceGroupName", "resource_group"),
    Field("SubscriptionId", "subscription_id"),
)
AUDIT_LAYOUT = (
    *_VM_NAME_FIELDS,
    Field("ExtensionInstalled", "extension_installed", true_or_false),
    Field("ResourceId", "resource_id"),
)
ROLLOUT_LAYOUT = (
    Field("VmName", "name"),
    Field("ResourceGroupName", "resource_group"),
    Field("SubscriptionId", "subscription_id"),
)


def get_vm_states(
    tables: Tables,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
) -> DataFrame:
    """Return VMs with their extension state, optionally filtered by subscription ID or CSV.

    The large extension settings are read only once, then dropped before materializing the result.
    """
    use_csv = subscription_csv and not subscription_id
    subscriptions = (
        scan_subscription_csv(tables.spark, subscription_csv) if use_csv else None
    )
    vms = azure.attach_extension_state(tables.azure_vms).withColumn(
        "running", azure.is_running()
    )
    states = vms.drop("extensions", "statuses")
    return materialize(
        azure.filter_by_subscription(states, subscription_id, subscriptions)
    )


def _write_lists(
    reports: ReportFolder, df: DataFrame, layout: Layout, **filters: Column
) -> None:
    write_tasks = [
        partial(reports.write, df.filter(condition), title, layout)
        for title, condition in filters.items()
    ]
    run_concurrently(df.sparkSession, write_tasks)


def write_audit(reports: ReportFolder, vms: DataFrame) -> str:
    """Write audit reports for all VMs and for unmonitored VMs; return the latter's path."""
    _write_lists(
        reports,
        vms,
        AUDIT_LAYOUT,
        vm_extension_state=F.lit(True),
        vms_without_extension=~F.col("extension_installed"),
    )
    return reports.path("vms_without_extension")


def filter_vms_by_audit(vms: DataFrame, audit_csv: str) -> DataFrame:
    """Filter ``vms`` to those listed in an audit CSV under the same subscription.

    Each CSV row is matched by resource ID, or by resource group and name if the ID is missing.
    """
    audit_df = scan_csv_by_header(
        vms.sparkSession,
        audit_csv,
        required={field.header: field.column for field in _VM_NAME_FIELDS},
        optional={"ResourceId": "resource_id"},
    )
    id_key = F.array(F.lower("subscription_id"), "resource_id")
    name_key = F.array(*map(F.lower, ("subscription_id", "resource_group", "name")))
    join_key = (
        F.when(null_if_empty("resource_id").isNull(), name_key)
        .otherwise(id_key)
        .alias("listed_as")
    )
    keyed_vms = vms.withColumn("listed_as", F.explode(F.array(id_key, name_key)))
    matched_vms = keyed_vms.join(
        audit_df.select(join_key), "listed_as", "left_semi"
    ).drop("listed_as")
    return materialize(get_current_rows(matched_vms, ["resource_id"]))


def filter_rollout_candidates(vms: DataFrame) -> DataFrame:
    """Return the candidates for a rollout without an audit: unmonitored or stopped VMs."""
    return vms.filter(~F.col("running") | ~F.col("extension_installed"))


def rollout_action() -> Column:
    """Return the rollout action for a candidate VM, based on its power state."""
    return F.when(F.col("running"), REBOOT).otherwise(POWERED_OFF)


def write_rollout(reports: ReportFolder, candidates: DataFrame) -> DataFrame:
    """Write separate reports for VMs that need an install and reboot and for powered-off VMs."""
    action = F.col("action")
    plan = candidates.withColumn("action", rollout_action())
    _write_lists(
        reports,
        plan,
        ROLLOUT_LAYOUT,
        vms_requiring_reboot=action == REBOOT,
        vms_powered_off=action == POWERED_OFF,
    )
    return plan


def azure_extension_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check which VMs have a healthy diagnostics extension and write both audit reports."""
    reports = ReportFolder(spark, output_dir, report_name)
    vms = get_vm_states(Tables(spark, data_dir), subscription_id, subscription_csv)
    write_audit(reports, vms)
    return vms.select(*VM_COLUMNS, "extension_installed")


def azure_rollout_from_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    audit_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan the rollout for the VMs that an audit reports as unmonitored.

    Pass ``audit_csv`` to reuse an earlier, possibly hand-edited, report. Otherwise the audit is
    run and written first.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    vms = get_vm_states(Tables(spark, data_dir), subscription_id, subscription_csv)
    candidates = filter_vms_by_audit(vms, audit_csv or write_audit(reports, vms))
    return write_rollout(reports, candidates).select(*VM_COLUMNS, "action")


def azure_rollout_direct(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Plan the rollout without an audit, covering unmonitored running VMs and all stopped VMs."""
    reports = ReportFolder(spark, output_dir, report_name)
    vms = get_vm_states(Tables(spark, data_dir), subscription_id, subscription_csv)
    plan = write_rollout(reports, filter_rollout_candidates(vms))
    return plan.select(
        *VM_COLUMNS, "action", azure.expected_extension_name().alias("extension")
    )
