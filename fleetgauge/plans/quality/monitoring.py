"""Check monitoring coverage and find mismatches between advertised and reported metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.operators import agent
from fleetgauge.operators.aws import (
    AWS_RESOURCE_KEY,
    distinct_listed_instances,
    get_listed_workspaces,
)
from fleetgauge.operators.current import get_current_rows
from fleetgauge.operators.grains import get_current_grains
from fleetgauge.operators.joins import union_with_label, union_all
from fleetgauge.operators.samples import has_value
from fleetgauge.parameters import Instant, TimeRange
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def _compute_coverage(
    machines_df: DataFrame, measurements_df: DataFrame, scope_col: str
) -> DataFrame:
    """Count all machines and those with a match in ``measurements_df``, per source and scope."""
    measured_df = measurements_df.distinct().withColumn("measured", F.lit(True))
    return (
        machines_df.join(measured_df, measurements_df.columns, "left")
        .groupBy("source", F.col(scope_col).cast("string").alias("scope"))
        .agg(F.count("*").alias("machines"), F.count("measured").alias("measured"))
    )


def monitoring_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: Instant = defaults.RUN_DATE,
    days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the fraction of known machines with recent measurements, per source and scope."""
    tables = Tables(spark, data_dir)
    period = TimeRange.days_before(run_date, days)

    instances_df = union_with_label(
        {"agent": tables.instances.select(*RESOURCE_KEY).distinct()}, "source"
    )
    windows_df = agent.select_windows(tables.monitoring_data, period)
    non_empty_df = agent.window_statistics(windows_df, period, drop_zero=False).filter(
        F.col("count") > 0
    )
    agent_coverage_df = _compute_coverage(
        instances_df,
        non_empty_df.select(*agent.INSTANCE_KEY).toDF(*RESOURCE_KEY),
        "account_id",
    )

    vms_df = union_with_label({"azure": tables.azure_vms}, "source")
    grains_df = tables.metric_grains.filter(period.holds())
    non_null_grains_df = get_current_grains(grains_df, F.col("average").isNotNull())
    azure_coverage_df = _compute_coverage(
        vms_df, non_null_grains_df.select("resource_id"), "subscription_id"
    )

    listings_df = tables.aws_listings
    machines_by_service = {
        "ec2": distinct_listed_instances(listings_df),
        "workspaces": get_listed_workspaces(listings_df),
    }
    samples_df = tables.cloud_samples.filter(period.holds() & has_value())
    aws_coverage_df = _compute_coverage(
        union_with_label(machines_by_service, "source"),
        samples_df.select(*AWS_RESOURCE_KEY),
        "region",
    )

    coverage_df = union_all([agent_coverage_df, azure_coverage_df, aws_coverage_df])
    return coverage_df.withColumn("share", F.col("measured") / F.col("machines"))


def metric_catalog_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Find instances that advertise a CPU or memory metric but report no data, or vice versa.

    Both cases produce a blank in the utilization report.
    """
    tables = Tables(spark, data_dir)
    metrics = {"idle": agent.CPU_IDLE, "used": agent.MEMORY_USED}
    advertised_flags = {
        f"lists_{name}": agent.lists_metric(metric) for name, metric in metrics.items()
    }
    instances_df = get_current_rows(tables.instances.withColumns(advertised_flags))
    stats_df = agent.instance_statistics(
        tables.monitoring_data,
        TimeRange.between(start, end),
        drop_zero=False,
        **metrics,
    )
    checks = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(f"lists_{name}").alias("advertised"),
            F.zeroifnull(f"{name}.count").alias("points"),
        )
        for name, metric in metrics.items()
    ]
    mismatch_type = F.when(F.col("advertised"), "no_data").otherwise("not_advertised")
    return (
        instances_df.join(stats_df, [*RESOURCE_KEY], "left")
        .select(*RESOURCE_KEY, F.inline(F.array(*checks)))
        .filter(F.col("advertised") != (F.col("points") > 0))
        .select(*RESOURCE_KEY, "metric", mismatch_type.alias("problem"), "points")
    )
