"""Flatten raw tables with nested arrays into queryable tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, utc_day
from fleetgauge.operators.agent import (
    INSTANCE_KEY,
    get_latest_windows,
    explode_points,
    select_windows,
    repartition_by_day,
)
from fleetgauge.operators.aws import (
    AWS_RESOURCE_KEY,
    explode_instances,
    explode_workspaces,
)
from fleetgauge.operators.joins import union_with_label
from fleetgauge.operators.tags import flatten_tags
from fleetgauge.parameters import Instant, TimeRange, parse_day
from fleetgauge.runtime import resolve_output_folder
from fleetgauge.sinks.fetches import append_windows
from fleetgauge.sinks.tables import (
    overwrite_day_partitions,
    overwrite_partitions,
    write_table,
)
from fleetgauge.sources.tables import Tables


def monitoring_points_load(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[Instant] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Write agent points as timestamped samples partitioned by day, and summarize the table.

    If ``days`` is given, only those partitions are overwritten; otherwise every day with points is.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/monitoring_points.parquet"
    series_key, days = (*INSTANCE_KEY, "metric"), sorted(
        {parse_day(day) for day in days}
    )
    period = TimeRange.between(days[0], days[-1] + DAY) if days else None
    fetches = select_windows(Tables(spark, data_dir).monitoring_data, period)
    # Repartition the compact windows before exploding them, so each task writes only a few days.
    windows_by_day = repartition_by_day(get_latest_windows(fetches, None), fetches)
    points = explode_points(windows_by_day).select(
        *series_key, "ts", "value", utc_day("ts").alias("day")
    )
    if days:
        overwrite_day_partitions(
            points.filter(F.col("day").isin(days)), path, "day", days
        )
    else:
        overwrite_partitions(points, path, "day")
    stored_points = spark.read.schema(points.schema).parquet(path)
    return stored_points.groupBy(*series_key, "day").agg(
        F.count("*").alias("points"),
        F.count_if(F.col("value") == 0).alias("zero_points"),
        F.sum("value").alias("total"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def monitoring_windows_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append a collector's agent windows to a table that lets reports prune old windows.

    Each window is stored with its end time, and previously loaded fetches are skipped. Returns the
    fetch count, earliest start and latest end per metric and end day.
    """
    raw_windows = Tables(spark, data_dir).monitoring_data
    stored_windows = append_windows(
        raw_windows, resolve_output_folder(spark, output_dir)
    )
    window_end = F.timestamp_micros("end_micros")
    return stored_windows.groupBy("metric", utc_day(window_end).alias("day")).agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("window_start").alias("first_start"),
        F.max(window_end).alias("last_end"),
    )


def aws_resources_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated EC2 instances and WorkSpaces desktops from the paginated listings."""
    pages = Tables(spark, data_dir).aws_listings
    services = {
        "ec2": explode_instances(pages),
        "workspaces": explode_workspaces(pages),
    }
    resources = (
        union_with_label(services, "service")
        .groupBy("service", *AWS_RESOURCE_KEY)
        .agg(F.count("*").alias("mentions"), F.min("page_id").alias("first_page"))
    )
    return write_table(
        resources, resolve_output_folder(spark, output_dir), "aws_resources"
    )


def resource_tags_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one row per tag, preserving list order and splitting each tag into key and value."""
    tags = flatten_tags(Tables(spark, data_dir).resource_tags)
    return write_table(tags, resolve_output_folder(spark, output_dir), "tags")
