"""Run the audit, rollout plan and metrics export for a list of subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.operators.azure import (
    INSTALLED_WINDOWS_CPU,
    LINUX_COUNTERS,
    WINDOWS_COUNTERS,
)
from fleetgauge.operators.counter_roles import CounterRoles, CounterPreferences
from fleetgauge.parameters import Instant, ParameterError, TimeRange
from fleetgauge.plans.azure.audit import (
    rollout_action,
    get_vm_states,
    filter_rollout_candidates,
    filter_vms_by_audit,
    write_audit,
    write_rollout,
)
from fleetgauge.plans.azure.metrics import (
    NETWORK_COUNTERS,
    CounterSelection,
    Counters,
    export_metrics,
)
from fleetgauge.sinks.reports import ReportFolder
from fleetgauge.sources.tables import Tables


def azure_subscription_run(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    audit: bool = True,
    rollout: bool = True,
    metrics: bool = True,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
    counters: Counters = (),
    windows_counters: CounterPreferences = WINDOWS_COUNTERS,
    linux_counters: CounterPreferences = LINUX_COUNTERS,
    counter_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the enabled steps (audit, rollout, metrics) and count unmonitored VMs per subscription.

    A single ``subscription_id`` overrides the CSV. If the audit is enabled, rollout candidates are
    read from its output; otherwise they are derived directly from the VM states. Counter options
    are the same as for the metrics report.
    """
    if not (audit or rollout or metrics):
        raise ParameterError("choose at least one of audit, rollout and metrics")
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.lookback(as_of, days)
    tables = Tables(spark, data_dir)
    vms = get_vm_states(tables, subscription_id, subscription_csv)

    audit_csv = write_audit(reports, vms) if audit else None
    if rollout:
        candidates = (
            filter_vms_by_audit(vms, audit_csv)
            if audit
            else filter_rollout_candidates(vms)
        )
        write_rollout(reports, candidates)
    if metrics:
        roles = CounterRoles.from_options(
            spark, windows_counters, linux_counters, counter_csv
        )
        counter_selection = CounterSelection(counters, roles)
        export_metrics(reports, vms, tables.metric_grains, period, counter_selection)

    is_unmonitored = ~F.col("extension_installed")
    is_running = F.col("running")
    return vms.groupBy("subscription_id").agg(
        F.count("*").alias("vms"),
        F.count_if(is_unmonitored).alias("without_extension"),
        F.count_if(is_unmonitored & is_running).alias("reboot"),
        F.count_if(is_unmonitored & ~is_running).alias("powered_off"),
    )


def azure_chosen_counters_run(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
    counters: Counters = NETWORK_COUNTERS,
    windows_counters: CounterPreferences = (*WINDOWS_COUNTERS, INSTALLED_WINDOWS_CPU),
    linux_counters: CounterPreferences = LINUX_COUNTERS,
    counter_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the audit, rollout plan and metrics export; return each VM's next action and metrics.

    By default, a Windows VM without the standard CPU counter falls back to the one installed by
    the extension. ``cpu_counter`` records which counter was used.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.lookback(as_of, days)
    roles = CounterRoles.from_options(
        spark, windows_counters, linux_counters, counter_csv
    )
    counter_selection = CounterSelection(counters, roles)
    tables = Tables(spark, data_dir)
    vms = get_vm_states(tables, subscription_id, subscription_csv)
    write_rollout(reports, filter_vms_by_audit(vms, write_audit(reports, vms)))
    action = F.when(F.col("extension_installed"), "monitored").otherwise(
        rollout_action()
    )
    metric_columns = (
        "cpu_counter",
        "avg_cpu",
        "max_cpu",
        "avg_mem_gb",
        *counter_selection.columns,
    )
    vm_metrics = export_metrics(
        reports, vms, tables.metric_grains, period, counter_selection
    )
    return vm_metrics.select(
        "resource_id", "subscription_id", action.alias("action"), *metric_columns
    )
