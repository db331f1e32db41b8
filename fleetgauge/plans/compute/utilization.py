"""The utilization report: peak and mean CPU and memory usage per instance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import percent, two_decimals
from fleetgauge.functions.resources import UNKNOWN, null_if_empty
from fleetgauge.operators.agent import (
    CPU_IDLE,
    MEMORY_USED,
    POINTS_PER_DAY,
    cpu_from_idle,
)
from fleetgauge.operators.instances import (
    attach_instance_type,
    compute_instance_statistics,
)
from fleetgauge.parameters import AccountList, Instant, TimeRange
from fleetgauge.plans.account_reports import (
    LEADING_COLUMNS,
    LEADING_FIELDS,
    load_report_tables,
)
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sources.tables import Tables

# The report's display headers, in order.
UTILIZATION_LAYOUT = (
    *LEADING_FIELDS,
    Field("Instance_Name", "name"),
    Field("Resource_UID", "resource_uid"),
    Field("Instance_Type", "instance_type"),
    Field("CPU_Max(%)", "cpu_max", two_decimals),
    Field("CPU_Avg(%)", "cpu_avg", two_decimals),
    Field("Memory_Max(%)", "memory_max", two_decimals),
    Field("Memory_Avg(%)", "memory_avg", two_decimals),
    Field("Metric_Timespan(Days)", "coverage_days", two_decimals),
)


def compute_instance_utilization(
    tables: Tables, period: TimeRange, drop_zero: bool = True
) -> DataFrame:
    """Return one row per in-scope instance with its CPU and memory utilization in percent.

    Memory utilization is relative to the instance type's capacity and is null if that is unknown.
    ``coverage_days`` is the total time covered by the readings and indicates how reliable a row is.
    """
    instance_stats = compute_instance_statistics(
        tables, period, drop_zero, idle=CPU_IDLE, used=MEMORY_USED
    )
    with_type = attach_instance_type(
        instance_stats, tables.cloud_catalog, "name", "memory_bytes"
    )
    capacity = F.col("type.memory_bytes")
    reading_count = F.greatest(
        "idle.count", F.when(capacity.isNotNull(), F.col("used.count")), F.lit(0)
    )
    return with_type.select(
        *LEADING_COLUMNS,
        "resource_uid",
        F.coalesce(null_if_empty("type.name"), F.lit(UNKNOWN)).alias("instance_type"),
        cpu_from_idle("idle.min").alias("cpu_max"),
        cpu_from_idle("idle.mean").alias("cpu_avg"),
        percent("used.max", capacity).alias("memory_max"),
        percent("used.mean", capacity).alias("memory_avg"),
        (reading_count / POINTS_PER_DAY).alias("coverage_days"),
    )


def instance_utilization_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    accounts: AccountList | None = None,
    organization: int | None = None,
    start: Instant = defaults.START,
    end: Instant | None = defaults.END,
    drop_zero: bool = True,
    output_dir: str | None = None,
    export_csv: bool = True,
) -> DataFrame:
    """Report each instance's CPU and memory utilization between two dates.

    Readings of exactly 0 are treated as missing; disable ``drop_zero`` to count a core with no
    idle time as fully loaded. Values are rounded in the CSV but not in the returned DataFrame.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.between(start, end)
    tables = load_report_tables(spark, data_dir, accounts, organization)
    utilization = compute_instance_utilization(tables, period, drop_zero)
    return (
        reports.export(utilization, "instance_utilization", UTILIZATION_LAYOUT)
        if export_csv
        else utilization
    )


def utilization_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Roll up CPU utilization by cloud, account and organization, with a grand total.

    Instances with readings are weighted equally, regardless of their reading count.
    """
    period = TimeRange.between(start, end)
    instance_stats = compute_instance_statistics(
        Tables(spark, data_dir), period, idle=CPU_IDLE
    )
    hierarchy = ("org_id", "account_id", "cloud_href")
    levels = F.lit(["cloud", "account", "organization", "total"])
    rolled_up = instance_stats.rollup(*hierarchy).agg(
        F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
        F.count("*").alias("instances"),
        F.count("idle.mean").alias("measured"),
        F.avg(cpu_from_idle("idle.mean")).alias("cpu_avg"),
        F.max(cpu_from_idle("idle.min")).alias("cpu_max"),
    )
    return rolled_up.select(
        "level", *hierarchy, "instances", "measured", "cpu_avg", "cpu_max"
    )
