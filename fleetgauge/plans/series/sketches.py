"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import utc_day
from fleetgauge.operators.samples import deduplicate_non_null_samples, has_value
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14

# A frequent-items sketch of this size has a count error below 0.1 percent of all rows.
TRACKED_RESOURCES = 4_096


def approx_series_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 for each series, with a rank error of at most 0.1 percent."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        deduplicate_non_null_samples(Tables(spark, data_dir).cloud_samples, *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("samples"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting resources per day and rolling 14-day window."""
    group_keys = ("namespace", "region", "day")
    measurements = Tables(spark, data_dir).cloud_samples.filter(has_value())
    # Resources report many times a day, and a plain distinct is the cheapest way to deduplicate.
    daily_sketches = (
        measurements.withColumn("day", utc_day("ts"))
        .select(*group_keys, F.xxhash64("resource_id").alias("resource"))
        .distinct()
        .groupBy(*group_keys)
        .agg(F.hll_sketch_agg("resource", HLL_LOG_REGISTERS).alias("sketch"))
    )
    window = Window.partitionBy("namespace", "region").orderBy(F.unix_date("day"))
    sketch_14d = F.hll_union_agg("sketch").over(
        window.rangeBetween(-13, Window.currentRow)
    )
    return daily_sketches.select(
        *group_keys,
        F.hll_sketch_estimate("sketch").alias("active_day"),
        F.hll_sketch_estimate(sketch_14d).alias("active_14d"),
    )


def approx_noisy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that send at least 1 percent of their namespace's rows, including duplicates.

    The threshold is lowered to 0.75 percent so that sketch error cannot cause false negatives.
    """
    min_share = 0.0075
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("resource_id"),
        F.lit(int(1 / min_share) * 2),
        F.lit(TRACKED_RESOURCES),
    )
    namespaces = (
        Tables(spark, data_dir)
        .cloud_samples.groupBy("namespace")
        .agg(F.count("*").alias("namespace_rows"), most_frequent.alias("frequent"))
    )
    resources = namespaces.select(
        "namespace",
        F.inline("frequent").alias("resource_id", "estimated_rows"),
        "namespace_rows",
    )
    return resources.filter(
        F.col("estimated_rows") >= min_share * F.col("namespace_rows")
    )
