"""Metric feed reliability: delivery latency, duplicates and gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, elapsed, utc_day
from fleetgauge.operators.intervals import find_gaps_longer_than
from fleetgauge.operators.samples import has_value
from fleetgauge.parameters import parse_positive_days
from fleetgauge.sources.tables import Tables


def sample_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery latency and duplicates, to help determine when a day's data is complete."""
    samples_df = Tables(spark, data_dir).cloud_samples
    deliveries_df = samples_df.groupBy(
        "sample_id", "namespace", "ts", "received_at"
    ).count()
    delay_seconds = elapsed("ts", "received_at", timedelta(seconds=1))
    return deliveries_df.groupBy("namespace", utc_day("ts").alias("day")).agg(
        F.count("*").alias("samples"),
        F.sum(F.col("count") - 1).alias("copies"),
        F.count_if(delay_seconds < 0).alias("early"),
        F.count_if(delay_seconds > HOUR.total_seconds()).alias("over_hour"),
        F.count_if(utc_day("received_at") > utc_day("ts")).alias("next_day"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def monitoring_gaps(
    spark: SparkSession, data_dir: str, *, longer_than_days: float = 1
) -> DataFrame:
    """List gaps between a resource's consecutive measurements that exceed ``longer_than_days``."""
    measurements_df = Tables(spark, data_dir).cloud_samples.filter(has_value())
    gaps_df = find_gaps_longer_than(
        measurements_df, ["resource_id"], parse_positive_days(longer_than_days)
    )
    return gaps_df.withColumn("gap_hours", elapsed("gap_start", "gap_end", HOUR))
