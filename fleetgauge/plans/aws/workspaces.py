"""Utilization of WorkSpaces virtual desktops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import shift_time, utc_day
from fleetgauge.operators import intervals
from fleetgauge.operators.aws import AWS_RESOURCE_KEY, get_listed_workspaces
from fleetgauge.operators.samples import (
    deduplicate_non_null_samples,
    is_user_connected,
    is_workspace_usage_metric,
    compute_period_statistics,
)
from fleetgauge.parameters import (
    Instant,
    TimeRange,
    validate_folder_name,
    parse_day,
    parse_positive_days,
)
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sources.tables import Tables

DEFAULT_REGION = "us-east-1"
USAGE_DAYS = 30

# Sampling interval of a running desktop. Each connected sample represents one interval of usage.
SAMPLE_INTERVAL = timedelta(minutes=15)

USAGE_COLUMNS = ("period_start", "average", "total", "maximum", "minimum")

# The report's headers, in order.
USAGE_LAYOUT = (
    Field("Region", "region"),
    Field("WorkspaceId", "workspace_id"),
    Field("Average", "average", missing="null"),
    Field("Sum", "total", missing="null"),
    Field("Maximum", "maximum", missing="null"),
    Field("Minimum", "minimum", missing="null"),
)


def compute_workspace_usage(
    tables: Tables, period: TimeRange, period_days: int, region: str | None = None
) -> DataFrame:
    """Compute connection statistics per listed desktop and period, optionally for one region.

    ``position`` is the zero-based period index and ``periods`` is the desktop's period count.
    A desktop without samples gets one row with null statistics.
    """
    in_region = F.lit(True) if region is None else F.col("region") == region
    samples = tables.cloud_samples.filter(
        is_workspace_usage_metric() & period.holds() & in_region
    )
    statistics = compute_period_statistics(
        samples, AWS_RESOURCE_KEY, parse_positive_days(period_days), period.start
    )
    desktops = get_listed_workspaces(tables.aws_listings.filter(in_region))
    desktop_window = Window.partitionBy(*AWS_RESOURCE_KEY)
    return desktops.join(statistics, [*AWS_RESOURCE_KEY], "left").select(
        "region",
        F.col("resource_id").alias("workspace_id"),
        (F.row_number().over(desktop_window.orderBy("period_start")) - 1).alias(
            "position"
        ),
        F.count("period_start").over(desktop_window).cast("int").alias("periods"),
        *USAGE_COLUMNS,
    )


def workspace_usage_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    region: str = DEFAULT_REGION,
    run_date: Instant = defaults.RUN_DATE,
    days: int = USAGE_DAYS,
    period_days: int = defaults.PERIOD_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily usage CSV for one region, with each desktop's earliest sampled period.

    Set ``period_days`` to ``days`` to aggregate over the whole range.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    title = f"workspace_usage_{validate_folder_name(region, 'region')}"
    period = TimeRange.days_before(run_date, days)
    usage = compute_workspace_usage(
        Tables(spark, data_dir), period, period_days, region
    )
    report_df = usage.filter(F.col("position") == 0).select(
        "region", "workspace_id", *USAGE_COLUMNS
    )
    return reports.export_day(report_df, title, USAGE_LAYOUT, parse_day(run_date))


def workspace_usage_all_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    run_date: Instant = defaults.RUN_DATE,
    days: int = USAGE_DAYS,
    period_days: int = defaults.PERIOD_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily usage CSV for desktops in all regions, with every sampled period."""
    reports = ReportFolder(spark, output_dir, report_name)
    period = TimeRange.days_before(run_date, days)
    report_df = compute_workspace_usage(Tables(spark, data_dir), period, period_days)
    layout = (
        *USAGE_LAYOUT,
        Field("PeriodStart", "period_start", utc_day, missing="null"),
    )
    return reports.export_day(
        report_df, "workspace_periods", layout, parse_day(run_date)
    )


def unused_workspaces(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: Instant = defaults.RUN_DATE,
    days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Find desktops with no connections in the lookback window, and their last connection time."""
    tables = Tables(spark, data_dir)
    period = TimeRange.days_before(run_date, days)
    connected_before = is_user_connected() & (F.col("ts") < period.start)
    samples = tables.cloud_samples.filter(
        is_workspace_usage_metric() & (period.holds() | connected_before)
    )
    usage = (
        deduplicate_non_null_samples(samples, *AWS_RESOURCE_KEY, "ts")
        .groupBy(*AWS_RESOURCE_KEY)
        .agg(
            F.count_if(period.holds()).alias("samples"),
            F.max(F.when(F.col("value") > 0, F.col("ts"))).alias("last_connected"),
        )
    )
    desktops = get_listed_workspaces(tables.aws_listings).join(
        usage, [*AWS_RESOURCE_KEY], "left"
    )
    last_connected = F.col("last_connected")
    return desktops.filter(
        last_connected.isNull() | (last_connected < period.start)
    ).select(
        "region",
        F.col("resource_id").alias("workspace_id"),
        F.zeroifnull("samples").alias("samples"),
        F.when(F.col("samples") > 0, "not_connected")
        .otherwise("no_data")
        .alias("reason"),
        last_connected,
    )


def workspace_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent desktop usage per region and day, for sizing a shared pool."""
    connections = Tables(spark, data_dir).cloud_samples.filter(is_user_connected())
    buckets = intervals.aggregate_time_buckets(
        connections, AWS_RESOURCE_KEY, SAMPLE_INTERVAL
    )
    usage_intervals = buckets.withColumn("ended", shift_time("ended", SAMPLE_INTERVAL))
    sessions = intervals.merge_intervals(
        intervals.split_at_midnight(usage_intervals),
        [*AWS_RESOURCE_KEY, "day"],
        gap=timedelta(0),
    )
    group_key = ["region", "day"]
    desktop_counts = sessions.groupBy(*group_key).agg(
        F.count_distinct("resource_id").alias("workspaces")
    )
    return desktop_counts.join(
        intervals.compute_peak_overlap(sessions, group_key), group_key
    )
