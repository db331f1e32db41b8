"""CPU, memory and custom counter metrics for Azure VMs, aggregated from one-minute grains."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import bytes_to_gib, percent
from fleetgauge.functions.resources import NOT_APPLICABLE
from fleetgauge.operators.azure import (
    INSTALLED_WINDOWS_CPU,
    LINUX_COUNTERS,
    WINDOWS_COUNTERS,
    select_by_os,
)
from fleetgauge.operators.counter_roles import (
    ROLES,
    OPERATING_SYSTEMS,
    CounterRoles,
    CounterPreferences,
    add_role_columns,
)
from fleetgauge.operators.grains import (
    classify_metric_role,
    get_current_grains,
    mean_of_averages,
)
from fleetgauge.operators.joins import prefilter
from fleetgauge.operators.samples import AZURE_GUEST, in_namespace
from fleetgauge.parameters import Instant, TimeRange
from fleetgauge.plans.azure.audit import get_vm_states
from fleetgauge.runtime import materialize
from fleetgauge.sinks.reports import Field, Layout, ReportFolder
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables

# Counter names, or a mapping from output column name to counter name.
Counters = Sequence[str] | Mapping[str, str]

VM_FIELDS = ("resource_id", "subscription_name", "subscription_id", "name", "location")

NETWORK_COUNTERS = {
    "avg_packets_sent": r"\NetworkInterface\PacketsTransmitted",
    "avg_packets_received": r"\NetworkInterface\PacketsReceived",
}
NETWORK_AND_SPOOLER_COUNTERS = NETWORK_COUNTERS | {
    "avg_backlog": r"\Spooler(_Total)\Avg. Backlog"
}


@dataclass(frozen=True)
class CounterSelection:
    """The counters a report reads: CPU and memory ``roles``, plus ``extra`` counters to average."""

    extra: Counters = ()
    roles: CounterRoles = field(default_factory=CounterRoles.of)

    @property
    def columns(self) -> dict[str, str]:
        """Map output column names to the extra counters.

        Generated column names are numbered because counter names may differ only in case.
        """
        if isinstance(self.extra, Mapping):
            return dict(self.extra)
        names = (
            [self.extra] if isinstance(self.extra, str) else dict.fromkeys(self.extra)
        )
        return {
            "_".join(["avg", str(index), *re.findall(r"[a-z0-9]+", name.lower())]): name
            for index, name in enumerate(names, start=1)
        }


def build_metrics_layout(extra_counters: Mapping[str, str]) -> Layout:
    """Build the report layout: the standard fields followed by one field per extra counter."""

    def format_metric(value: Column) -> Column:
        formatted = F.when(F.col("extension_installed"), value.cast("string"))
        return formatted.otherwise("Ext Not Installed")

    def build_metric_field(header: str, column: str) -> Field:
        return Field(header, column, format_metric, missing=NOT_APPLICABLE)

    return (
        Field("SubscriptionName", "subscription_name"),
        Field("SubscriptionId", "subscription_id"),
        Field("VMname", "name"),
        Field("ResourceId", "resource_id"),
        Field("Region", "location"),
        Field("Timespan", "timespan"),
        build_metric_field("Avg-CPU%", "avg_cpu"),
        build_metric_field("Max-CPU%", "max_cpu"),
        build_metric_field("Avg-MemUsed%(Calculated)", "avg_mem_percent"),
        build_metric_field("Avg-MemUsed(GB)", "avg_mem_gb"),
        build_metric_field("Max-MemUsed(GB)", "max_mem_gb"),
        *(
            build_metric_field(f"Avg-{counter}", column)
            for column, counter in extra_counters.items()
        ),
    )


def attach_counters(
    vms: DataFrame,
    grains: DataFrame,
    selection: CounterSelection,
    skip_null: bool = False,
) -> DataFrame:
    """Add the mean of each extra counter and a struct column per role to every VM.

    Each struct holds the ``metric`` selected for the role, its ``rank``, ``mean`` and ``peak``, and
    the maximum of its ``earliest`` grain. All are null for a VM without a healthy extension.
    """
    metric = F.col("metric")
    extra_counters = selection.columns
    selected_grains = grains.filter(
        metric.isin(*selection.roles.counters, *extra_counters.values())
    )
    filtered_grains = prefilter(
        selected_grains, vms.filter("extension_installed").select("resource_id")
    )
    aggregations = {
        "mean": mean_of_averages(skip_null),
        "peak": F.max("maximum"),
        "earliest": F.min_by("maximum", "ts"),
    }
    means = (
        F.max(F.when(metric == name, F.col("mean"))).alias(column)
        for column, name in extra_counters.items()
    )
    vm_stats = (
        get_current_grains(filtered_grains)
        .groupBy(*SERIES_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("resource_id")
        .agg(*selection.roles.best_series(*aggregations), *means)
    )
    is_installed = F.col("extension_installed")
    masked_columns = {
        name: F.when(is_installed, F.col(name)) for name in (*ROLES, *extra_counters)
    }
    return add_role_columns(vms.join(vm_stats, "resource_id", "left")).withColumns(
        masked_columns
    )


def compute_azure_vm_metrics(
    vms: DataFrame,
    grains: DataFrame,
    period: TimeRange,
    selection: CounterSelection = CounterSelection(),
    skip_null: bool = False,
) -> DataFrame:
    """Compute metrics per VM over ``period``. They are null for VMs without a healthy extension.

    No counter reports a VM's total memory, so it is inferred from the first used and available
    memory readings and rounded to 0.1 GiB.
    """
    cpu, used, available = map(F.col, ("cpu", "used_memory", "available_memory"))
    total_memory_gib = F.bround(
        bytes_to_gib(used["earliest"] + available["earliest"]), 1
    )
    return attach_counters(
        vms, grains.filter(period.holds()), selection, skip_null
    ).select(
        *VM_FIELDS,
        F.lit(period.label).alias("timespan"),
        "extension_installed",
        "running",
        cpu["metric"].alias("cpu_counter"),
        cpu["mean"].alias("avg_cpu"),
        cpu["peak"].alias("max_cpu"),
        percent(bytes_to_gib(used["mean"]), total_memory_gib).alias("avg_mem_percent"),
        bytes_to_gib(used["mean"]).alias("avg_mem_gb"),
        bytes_to_gib(used["peak"]).alias("max_mem_gb"),
        *selection.columns,
    )


def export_metrics(
    reports: ReportFolder,
    vms: DataFrame,
    grains: DataFrame,
    period: TimeRange,
    selection: CounterSelection,
    skip_null: bool = False,
) -> DataFrame:
    """Materialize the result of :func:`compute_azure_vm_metrics`, then write and return it."""
    report_df = materialize(
        compute_azure_vm_metrics(vms, grains, period, selection, skip_null)
    )
    reports.write(report_df, "vm_metrics", build_metrics_layout(selection.columns))
    return report_df


def azure_vm_metrics_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
    counters: Counters = (),
    windows_counters: CounterPreferences = WINDOWS_COUNTERS,
    linux_counters: CounterPreferences = LINUX_COUNTERS,
    counter_csv: str | None = None,
    skip_null: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each VM's CPU and memory utilization, and the mean of any extra counters.

    Minutes without data count as 0 in means unless ``skip_null`` is set to exclude them.
    ``windows_counters`` and ``linux_counters`` list the counters for the ``cpu``,
    ``available_memory`` and ``used_memory`` roles in order of preference, as a mapping or as
    ``role=counter`` strings. Preferences can also come from a ``counter_csv`` with the headers OS,
    Role, Rank and Counter. Unspecified roles keep their default counters.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.lookback(as_of, days)
    roles = CounterRoles.from_options(
        spark, windows_counters, linux_counters, counter_csv
    )
    selection = CounterSelection(counters, roles)
    tables = Tables(spark, data_dir)
    vms = get_vm_states(tables, subscription_id, subscription_csv)
    report_df = export_metrics(
        reports, vms, tables.metric_grains, period, selection, skip_null
    )
    return report_df.drop("running", "cpu_counter")


def azure_custom_metrics_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
    counters: Counters = NETWORK_AND_SPOOLER_COUNTERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the metrics report with a mean column per extra counter, and return those means."""
    report_df = azure_vm_metrics_report(
        spark,
        data_dir,
        report_name=report_name,
        subscription_id=subscription_id,
        subscription_csv=subscription_csv,
        as_of=as_of,
        days=days,
        counters=counters,
        output_dir=output_dir,
    )
    mean_columns = CounterSelection(counters).columns
    return report_df.select(
        "resource_id", "subscription_id", "name", "extension_installed", *mean_columns
    )


def azure_counter_roles(
    spark: SparkSession,
    data_dir: str,
    *,
    subscription_id: str | None = None,
    subscription_csv: str | None = None,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
    windows_counters: CounterPreferences = (*WINDOWS_COUNTERS, INSTALLED_WINDOWS_CPU),
    linux_counters: CounterPreferences = LINUX_COUNTERS,
    counter_csv: str | None = None,
) -> DataFrame:
    """Return the counter selected per monitored VM and role, to preview counter preferences.

    A ``rank`` above 1 indicates a fallback counter. A null ``counter`` means the value will be
    missing from the metrics report.
    """
    period = TimeRange.lookback(as_of, days)
    tables = Tables(spark, data_dir)
    roles = CounterRoles.from_options(
        spark, windows_counters, linux_counters, counter_csv
    )
    vms = get_vm_states(tables, subscription_id, subscription_csv).filter(
        "extension_installed"
    )
    grains = tables.metric_grains.filter(period.holds())
    role_map = F.map_from_arrays(F.lit(list(ROLES)), F.array(*ROLES))
    vm_columns = ("resource_id", "subscription_id")
    return (
        attach_counters(vms, grains, CounterSelection(roles=roles))
        .select(
            *vm_columns,
            select_by_os(*OPERATING_SYSTEMS).alias("os"),
            F.explode(role_map).alias("role", "best"),
        )
        .withColumn("counter", F.col("best.metric"))
        .select(
            *vm_columns, "os", "role", "counter", "best.rank", "best.mean", "best.peak"
        )
    )


def azure_null_grain_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: Instant = defaults.RUN_TIME,
    days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Show how much treating null grains as 0 lowers the reported mean of each counter series."""
    grains = Tables(spark, data_dir).metric_grains.filter(
        TimeRange.lookback(as_of, days).holds()
    )
    return (
        get_current_grains(grains, in_namespace(AZURE_GUEST))
        .groupBy(*SERIES_KEY)
        .agg(
            classify_metric_role("metric").alias("role"),
            F.count("*").alias("grains"),
            F.count_if(F.col("average").isNull()).alias("null_grains"),
            mean_of_averages().alias("reported_mean"),
            mean_of_averages(skip_null=True).alias("measured_mean"),
        )
    )
