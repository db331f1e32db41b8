"""CPU load analysis: saturation, percentiles, sustained high load and idle machines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import round_mean
from fleetgauge.functions.resources import is_true
from fleetgauge.operators import agent
from fleetgauge.operators.agent import CPU_IDLE, INSTANCE_KEY, POINT_STEP, cpu_from_idle
from fleetgauge.operators.grains import (
    classify_metric_role,
    get_current_grains,
    mean_of_averages,
)
from fleetgauge.operators.groups import apply_per_group
from fleetgauge.operators.intervals import merge_across_days, merge_within_days
from fleetgauge.operators.joins import union_with_label
from fleetgauge.operators.samples import (
    AZURE_GUEST,
    deduplicate_non_null_samples,
    in_namespace,
    is_ec2_cpu,
)
from fleetgauge.parameters import Instant, TimeRange
from fleetgauge.sources.tables import Tables

# A machine is idle if its mean and its peak load both stay below these percentages.
IDLE_MEAN_THRESHOLD = 5
IDLE_PEAK_THRESHOLD = 20


def is_idle(mean_load: Column, peak_load: Column) -> Column:
    """Return whether mean and peak load are below the idle thresholds; false if either is null."""
    return is_true(
        (round_mean(mean_load) < IDLE_MEAN_THRESHOLD)
        & (peak_load < IDLE_PEAK_THRESHOLD)
    )


def hidden_cpu_saturation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Compare actual and reported CPU load for instances with at least one zero-idle reading.

    The utilization report drops zero-idle readings, which hides periods of full load.
    """
    monitoring = Tables(spark, data_dir).monitoring_data
    period = TimeRange.between(start, end)
    statistics = agent.instance_statistics(
        monitoring, period, drop_zero=True, idle=CPU_IDLE
    )
    reading_count = F.col("idle.count") + F.col("idle.zeros")
    true_mean_idle = F.zeroifnull("idle.mean") * F.col("idle.count") / reading_count
    return statistics.filter(F.col("idle.zeros") > 0).select(
        "account_id",
        F.col("href").alias("instance_href"),
        reading_count.alias("readings"),
        F.col("idle.zeros").alias("zero_readings"),
        cpu_from_idle(true_mean_idle).alias("true_avg"),
        cpu_from_idle("idle.mean").alias("reported_avg"),
        cpu_from_idle("idle.min").alias("reported_max"),
    )


def cpu_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Compute the exact p50, p95 and p99 CPU load per instance for rightsizing."""
    monitoring = Tables(spark, data_dir).monitoring_data
    period = TimeRange.between(start, end)
    idle_readings = agent.readings(
        agent.points_between(period.start, period.end), drop_zero=False
    )
    cpu_loads = F.transform(idle_readings, cpu_from_idle)
    percentiles = apply_per_group(
        agent.get_latest_windows(monitoring, period, CPU_IDLE),
        INSTANCE_KEY,
        lambda windows, groups: groups.quantiles(windows, cpu_loads, [50, 95, 99]),
        census=agent.select_windows(monitoring, period, CPU_IDLE),
        weight=agent.point_count(),
    )
    return percentiles.withColumnRenamed("count", "readings")


def sustained_cpu_episodes(
    spark: SparkSession, data_dir: str, *, min_load: float = 80, min_readings: int = 15
) -> DataFrame:
    """Find contiguous intervals of high CPU load, by default five minutes at 80 percent or more."""
    windows = agent.get_latest_windows(
        Tables(spark, data_dir).monitoring_data, None, CPU_IDLE
    )
    high_load_points = (
        agent.explode_points(windows)
        .filter(F.col("value") <= 100 - min_load)
        .groupBy(*INSTANCE_KEY, F.col("ts").alias("started"))
        .agg(cpu_from_idle(F.min("value")).alias("cpu_max"))
        .withColumns({"ended": F.col("started"), "readings": F.lit(1)})
    )
    aggregations = {"readings": F.sum, "cpu_max": F.max}
    daily_episodes = merge_within_days(
        high_load_points, INSTANCE_KEY, POINT_STEP, aggregations
    )
    episodes = merge_across_days(daily_episodes, INSTANCE_KEY, POINT_STEP, aggregations)
    return episodes.filter(F.col("readings") >= min_readings)


def fleet_idle_machines(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: Instant = defaults.RUN_DATE,
    days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Union agent, Azure and EC2 CPU statistics and flag idle machines."""
    tables = Tables(spark, data_dir)
    period = TimeRange.days_before(run_date, days)
    agent_stats = agent.instance_statistics(
        tables.monitoring_data, period, drop_zero=True, idle=CPU_IDLE
    ).select(
        F.col("account_id").cast("string"),
        "href",
        "idle.count",
        cpu_from_idle("idle.mean"),
        cpu_from_idle("idle.min"),
    )
    is_cpu = classify_metric_role("metric") == "cpu"
    cpu_grains = tables.metric_grains.filter(is_cpu & period.holds())
    azure_stats = (
        get_current_grains(cpu_grains, in_namespace(AZURE_GUEST))
        .groupBy("region", "resource_id")
        .agg(F.count("*"), mean_of_averages(), F.max("maximum"))
    )
    samples = tables.cloud_samples.filter(is_ec2_cpu() & period.holds())
    ec2_stats = (
        deduplicate_non_null_samples(samples, "region", "resource_id")
        .groupBy("region", "resource_id")
        .agg(F.count("*"), F.avg("value"), F.max("value"))
    )
    columns = ("scope", "machine", "readings", "cpu_avg", "cpu_max")
    sources = {"agent": agent_stats, "azure": azure_stats, "ec2": ec2_stats}
    machines = union_with_label(
        {name: df.toDF(*columns) for name, df in sources.items()}, "source"
    )
    return machines.filter(F.col("readings") > 0).withColumn(
        "idle", is_idle(F.col("cpu_avg"), F.col("cpu_max"))
    )
