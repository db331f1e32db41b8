"""CPU utilization of EC2 instances in all regions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import round_mean
from fleetgauge.functions.times import DAY, is_weekend, utc_day, utc_hour
from fleetgauge.operators.aws import AWS_RESOURCE_KEY, distinct_listed_instances
from fleetgauge.operators.grains import get_current_grains
from fleetgauge.operators.groups import apply_per_group
from fleetgauge.operators.joins import lookup
from fleetgauge.operators.samples import (
    AWS_EC2,
    CPU_UTILIZATION,
    combine_statistics,
    deduplicate_non_null_samples,
    in_namespace,
    is_ec2_cpu,
    compute_period_statistics,
    summarize,
)
from fleetgauge.parameters import Instant, ParameterError, TimeRange, parse_day
from fleetgauge.runtime import materialize
from fleetgauge.sinks.reports import RUN_DATE, Field, ReportFolder
from fleetgauge.sinks.tables import find_incomplete_days
from fleetgauge.sources.csv import scan_report_csv
from fleetgauge.sources.tables import Tables

# The report's headers, in order.
EC2_LAYOUT = (
    Field("instance_id", "instance_id"),
    Field("cpu_avg", "cpu_avg", missing="null"),
    Field("cpu_max", "cpu_max", missing="null"),
    Field("region", "region"),
)
_STORED_SCHEMA = (
    "instance_id string, cpu_avg double, cpu_max double, region string, run_date date"
)
_TITLE = "ec2_cpu"

OFFICE_HOURS = range(8, 18)


def _filter_listed_instances(df: DataFrame, tables: Tables) -> DataFrame:
    return lookup(
        df, distinct_listed_instances(tables.aws_listings), AWS_RESOURCE_KEY, "inner"
    )


def _select_report_columns(statistics: DataFrame, *extra_columns: str) -> DataFrame:
    return statistics.select(
        "region",
        F.col("resource_id").alias("instance_id"),
        *extra_columns,
        F.col("average").alias("cpu_avg"),
        F.col("maximum").alias("cpu_max"),
    )


def ec2_cpu_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    run_date: Instant = defaults.RUN_DATE,
    days: int = defaults.LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily CSV of mean and peak CPU per sampled instance over the lookback window."""
    reports = ReportFolder(spark, output_dir, report_name)
    tables = Tables(spark, data_dir)
    period = TimeRange.days_before(run_date, days)
    samples = tables.cloud_samples.filter(is_ec2_cpu() & period.holds())
    statistics = summarize(
        deduplicate_non_null_samples(samples, *AWS_RESOURCE_KEY), AWS_RESOURCE_KEY
    )
    report_df = _select_report_columns(_filter_listed_instances(statistics, tables))
    return reports.export_day(report_df, _TITLE, EC2_LAYOUT, parse_day(run_date))


def compute_ec2_cpu_by_run_date(
    tables: Tables, run_dates: Collection[date], days: int
) -> DataFrame:
    """Compute report rows for multiple run dates in one pass by pre-aggregating samples by day."""
    period = TimeRange.between(
        TimeRange.days_before(min(run_dates), days).start, max(run_dates)
    )
    samples = tables.cloud_samples.filter(is_ec2_cpu() & period.holds())
    daily_stats = _filter_listed_instances(
        compute_period_statistics(samples, AWS_RESOURCE_KEY, DAY), tables
    )
    partial_stats = (
        daily_stats.withColumn(
            "days_later", F.explode(F.sequence(F.lit(1), F.lit(days)))
        )
        .withColumn(RUN_DATE, F.date_add(utc_day("period_start"), "days_later"))
        .filter(F.col(RUN_DATE).isin(*run_dates))
    )
    return _select_report_columns(
        combine_statistics(partial_stats, [*AWS_RESOURCE_KEY, RUN_DATE]), RUN_DATE
    )


def ec2_cpu_daily_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    first_run_date: Instant = "2024-01-15",
    last_run_date: Instant = defaults.RUN_DATE,
    days: int = defaults.LOOKBACK_DAYS,
    only_missing: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the daily CPU report for a range of run dates and return their stored rows.

    Each date's partition is overwritten. Set ``only_missing`` to skip completed dates when
    resuming an interrupted backfill.
    """
    reports = ReportFolder(spark, output_dir, report_name)
    first = parse_day(first_run_date)
    last = parse_day(last_run_date)
    if first > last:
        raise ParameterError(f"the first run date {first} is after the last, {last}")
    pending_dates = [first + offset * DAY for offset in range((last - first).days + 1)]
    if only_missing:
        pending_dates = find_incomplete_days(
            spark, reports.path(_TITLE), RUN_DATE, pending_dates
        )
    if pending_dates:
        report_df = compute_ec2_cpu_by_run_date(
            Tables(spark, data_dir), pending_dates, days
        )
        reports.write_days(report_df, _TITLE, EC2_LAYOUT, pending_dates)
    stored_df = scan_report_csv(spark, reports.path(_TITLE), _STORED_SCHEMA)
    return stored_df.filter(F.col(RUN_DATE).between(first, last)).select(
        RUN_DATE, "region", "instance_id", "cpu_avg", "cpu_max"
    )


def ec2_cpu_datapoints_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_name: str = defaults.REPORT_NAME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the CPU report from provider-aggregated datapoints, sorted by time per instance."""
    reports = ReportFolder(spark, output_dir, report_name)
    tables = Tables(spark, data_dir)
    grains = tables.metric_grains.filter(F.col("metric") == CPU_UTILIZATION)
    datapoints = _filter_listed_instances(
        get_current_grains(grains, in_namespace(AWS_EC2)), tables
    )
    numbered_df = apply_per_group(
        datapoints.select(*AWS_RESOURCE_KEY, "ts", "average", "maximum"),
        AWS_RESOURCE_KEY,
        lambda df, groups: groups.numbered(df, ["ts"], "number"),
        census=grains,
    )
    indexed_df = numbered_df.withColumn("position", (F.col("number") - 1).cast("int"))
    report_df = materialize(_select_report_columns(indexed_df, "ts", "position"))
    sorted_df = report_df.repartition("instance_id").sortWithinPartitions(
        "region", "instance_id", "ts"
    )
    reports.write(sorted_df, "ec2_cpu_datapoints", EC2_LAYOUT, quoted=False)
    return report_df


def off_hours_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
    busy_from: float = 5,
    min_samples: int = 24,
) -> DataFrame:
    """Find off-hours shutdown candidates: instances busy only on weekdays, 08:00-18:00 UTC."""
    tables = Tables(spark, data_dir)
    is_office_hours = ~is_weekend(utc_day("ts")) & utc_hour("ts").isin(*OFFICE_HOURS)
    samples = tables.cloud_samples.filter(
        is_ec2_cpu() & TimeRange.between(start, end).holds()
    )
    office_cpu = F.when(F.col("office"), F.col("value"))
    off_hours_cpu = F.when(~F.col("office"), F.col("value"))
    candidates = (
        deduplicate_non_null_samples(
            samples, *AWS_RESOURCE_KEY, is_office_hours.alias("office")
        )
        .groupBy(*AWS_RESOURCE_KEY)
        .agg(
            F.count(office_cpu).alias("office_samples"),
            F.count(off_hours_cpu).alias("off_samples"),
            F.avg(office_cpu).alias("office_avg"),
            F.avg(off_hours_cpu).alias("off_avg"),
        )
        .filter(F.least("office_samples", "off_samples") >= min_samples)
        .filter(
            (round_mean("off_avg") < busy_from)
            & (round_mean("office_avg") >= busy_from)
        )
    )
    return _filter_listed_instances(candidates, tables).withColumnRenamed(
        "resource_id", "instance_id"
    )
