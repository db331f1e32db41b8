"""Forecast next week's daily CPU load for EC2 instances.

Each instance has one level for weekdays and one for weekends, both exponentially weighted means of
its daily history. A single decay rate is selected for the whole fleet by backtesting several
half-lives on the most recent week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import DAY, is_weekend, utc_day
from fleetgauge.operators.samples import deduplicate_non_null_samples, is_ec2_cpu
from fleetgauge.parameters import Instant, parse_day, parse_instant
from fleetgauge.runtime import materialize
from fleetgauge.sources.tables import Tables

HORIZON_DAYS = 7
HALF_LIVES_IN_DAYS = (1, 2, 4, 8, 16, 64)


def compute_daily_loads(samples_df: DataFrame) -> DataFrame:
    """Return the mean CPU ``load`` per EC2 instance for each UTC day with samples."""
    cpu_df = deduplicate_non_null_samples(
        samples_df.filter(is_ec2_cpu()), "resource_id", utc_day("ts").alias("day")
    )
    return cpu_df.groupBy("resource_id", "day").agg(F.avg("value").alias("load"))


def _smoothed_levels(cutoff_date: date, half_life: float) -> Column:
    """Aggregate weekday and weekend levels, using the overall mean for a day type with no data."""
    weight = F.pow(0.5, F.datediff(F.lit(cutoff_date), "day") / half_life)

    def weighted_mean(condition: Column) -> Column:
        weighted_sum = F.sum(F.when(condition, weight * F.col("load")))
        return F.coalesce(
            F.try_divide(weighted_sum, F.sum(F.when(condition, weight))), F.avg("load")
        )

    is_weekend_day = is_weekend("day")
    return F.struct(
        weighted_mean(~is_weekend_day).alias("weekday"),
        weighted_mean(is_weekend_day).alias("weekend"),
    )


def _predict(levels: Column) -> Column:
    level = F.when(is_weekend("day"), levels["weekend"]).otherwise(levels["weekday"])
    return F.least(F.greatest(level, F.lit(0.0)), F.lit(100.0))


def select_best_half_life(history_df: DataFrame, cutoff_date: date) -> float:
    """Return the half-life with the lowest backtest MAE over the week before ``cutoff_date``."""
    backtest_start = cutoff_date - HORIZON_DAYS * DAY
    is_train = F.col("day") < backtest_start
    candidate_levels = F.array(
        *(
            _smoothed_levels(backtest_start, half_life)
            for half_life in HALF_LIVES_IN_DAYS
        )
    )
    levels_df = (
        history_df.filter(is_train)
        .groupBy("resource_id")
        .agg(candidate_levels.alias("levels"))
    )
    mae_exprs = [
        F.avg(F.abs(_predict(F.col("levels")[i]) - F.col("load")))
        for i in range(len(HALF_LIVES_IN_DAYS))
    ]
    mae_scores = (
        history_df.filter(~is_train)
        .join(levels_df, "resource_id")
        .agg(*mae_exprs)
        .first()
    )
    if mae_scores[0] is None:
        return HALF_LIVES_IN_DAYS[-1]
    return min(zip(mae_scores, HALF_LIVES_IN_DAYS))[1]


def cpu_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: Instant = defaults.FORECAST_FROM,
    min_history_days: int = 14,
) -> DataFrame:
    """Forecast each instance's daily mean CPU for a week, using only data before ``first_day``.

    For evaluation, the output includes the ``actual`` load where available and the instance's
    unweighted mean as a ``baseline``.
    """
    cutoff_date = parse_day(first_day)
    horizon_end = parse_instant(cutoff_date + HORIZON_DAYS * DAY)
    daily_df = materialize(
        compute_daily_loads(
            Tables(spark, data_dir).cloud_samples.filter(F.col("ts") < horizon_end)
        )
    )
    history_df = daily_df.filter(F.col("day") < cutoff_date)
    levels_df = history_df.groupBy("resource_id").agg(
        _smoothed_levels(
            cutoff_date, select_best_half_life(history_df, cutoff_date)
        ).alias("levels"),
        F.avg("load").alias("baseline"),
        F.count("*").alias("days"),
    )
    forecast_days = F.lit(
        [cutoff_date + offset * DAY for offset in range(HORIZON_DAYS)]
    )
    horizon_df = levels_df.filter(F.col("days") >= min_history_days).withColumn(
        "day", F.explode(forecast_days)
    )
    actuals_df = daily_df.filter(F.col("day") >= cutoff_date).withColumnRenamed(
        "load", "actual"
    )
    return horizon_df.join(actuals_df, ["resource_id", "day"], "left").select(
        "resource_id",
        "day",
        _predict(F.col("levels")).alias("forecast"),
        "actual",
        "baseline",
    )
