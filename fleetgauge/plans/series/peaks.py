"""Extremes, rolling peaks and outliers in metric time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, utc_hour
from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.operators.intervals import compute_rolling_means
from fleetgauge.operators.samples import has_value, summarize_cells
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables

# Ratio of the median absolute deviation (MAD) to the standard deviation for a normal distribution.
_MAD_TO_SIGMA = 0.6745


def _select_measurements(tables: Tables) -> DataFrame:
    return tables.cloud_samples.filter(has_value()).select(
        "sample_id", *SERIES_KEY, "ts", "value"
    )


def series_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum, minimum, earliest and latest value of each series.

    Duplicates do not affect these aggregates, so no deduplication is needed.
    """

    def earliest_ts_of_min(value: Column) -> Column:
        return F.min_by("ts", F.when(has_value(), F.struct(value, "ts")))

    time_sort_key = F.struct("ts", "sample_id")
    grouped_samples = Tables(spark, data_dir).cloud_samples.groupBy(*SERIES_KEY)
    return grouped_samples.agg(
        F.max("value").alias("maximum"),
        earliest_ts_of_min(-F.col("value")).alias("max_at"),
        F.min("value").alias("minimum"),
        earliest_ts_of_min(F.col("value")).alias("min_at"),
        F.min_by("value", time_sort_key).alias("earliest_value"),
        F.max_by("value", time_sort_key).alias("latest_value"),
    )


def rolling_hour_peak(
    spark: SparkSession, data_dir: str, *, min_samples: int = 3
) -> DataFrame:
    """Find each series' highest one-hour rolling mean, which smooths out isolated spikes."""
    timestamp_stats_df = summarize_cells(
        Tables(spark, data_dir).cloud_samples, [*SERIES_KEY, "ts"]
    )
    windows_df = compute_rolling_means(timestamp_stats_df, SERIES_KEY, HOUR).filter(
        F.col("samples") >= min_samples
    )
    return windows_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("windows"),
        F.max("mean").alias("peak_mean"),
        F.max_by("ts", "mean").alias("peak_at"),
    )


def metric_outliers(
    spark: SparkSession, data_dir: str, *, min_samples: int = 10, threshold: float = 3.5
) -> DataFrame:
    """Return samples that are outliers for their series and hour of the day.

    The ``score`` is the modified z-score of Iglewicz and Hoaglin. It uses exact medians, so
    the ``typical`` value is robust to the outliers themselves.
    """
    samples_df = _select_measurements(Tables(spark, data_dir)).withColumn(
        "hour", utc_hour("ts")
    )
    deviation = F.col("value") - F.col("typical")

    def add_modified_z_score(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        deduplicated_df = groups.without_copies(df, "sample_id")
        median_df = groups.with_median(deduplicated_df, "value", "typical")
        mad_df = groups.with_median(
            median_df.withColumn("off", F.abs(deviation)), "off", "spread"
        )
        return mad_df.filter(F.col("typical_count") >= min_samples).withColumn(
            "score", F.try_divide(_MAD_TO_SIGMA * deviation, "spread")
        )

    scored_df = apply_per_group(samples_df, [*SERIES_KEY, "hour"], add_modified_z_score)
    return scored_df.filter(F.abs("score") > threshold).select(
        "sample_id", *SERIES_KEY, "ts", "value", "typical", "score"
    )
