"""Predict which virtual desktops will go unused next week.

A logistic regression is trained on earlier weeks. The features are a desktop's usage recency and
frequency as of a cutoff date, and the label is whether it went unused in the week starting then.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import DAY, utc_day
from fleetgauge.operators.aws import AWS_RESOURCE_KEY, get_listed_workspaces
from fleetgauge.operators.samples import is_user_connected
from fleetgauge.parameters import Instant, TimeRange, parse_day
from fleetgauge.runtime import materialize
from fleetgauge.sources.tables import Tables

DAYS_PER_WEEK = 7
LOOKBACK_DAYS = 4 * DAYS_PER_WEEK

# Start of each training week, in days before the predicted week.
TRAINING_OFFSETS = range(DAYS_PER_WEEK, 2 * DAYS_PER_WEEK)


def collect_connection_days(tables: Tables, period: TimeRange) -> DataFrame:
    """Return every listed workspace with the ``days`` in ``period`` that had a user connection."""
    connections_df = tables.cloud_samples.filter(is_user_connected() & period.holds())
    connection_days_df = (
        connections_df.select(*AWS_RESOURCE_KEY, utc_day("ts").alias("day"))
        .distinct()
        .groupBy(*AWS_RESOURCE_KEY)
        .agg(F.collect_list("day").alias("days"))
    )
    workspaces_df = get_listed_workspaces(tables.aws_listings).join(
        connection_days_df, [*AWS_RESOURCE_KEY], "left"
    )
    return workspaces_df.withColumn("days", F.coalesce("days", F.array()))


def build_weekly_examples(
    workspaces_df: DataFrame, cutoff_dates: Sequence[date]
) -> DataFrame:
    """Build usage ``features`` and the next week's ``unused`` label per workspace and cutoff date."""
    connection_ages = F.transform("days", lambda day: F.datediff("origin", day))

    def filter_ages(min_days: int, max_days: int) -> Column:
        return F.filter("ages", lambda age: age.between(min_days, max_days))

    idle_days = F.coalesce(
        F.array_min(filter_ages(1, LOOKBACK_DAYS)), F.lit(LOOKBACK_DAYS + 1)
    )
    active_day_counts = [
        F.size(filter_ages(1, lookback))
        for lookback in (DAYS_PER_WEEK, 2 * DAYS_PER_WEEK, LOOKBACK_DAYS)
    ]
    features = F.array(F.log(idle_days), *map(F.log1p, active_day_counts))
    ages_df = workspaces_df.withColumn(
        "origin", F.explode(F.lit(list(cutoff_dates)))
    ).withColumn("ages", connection_ages)
    return ages_df.select(
        *AWS_RESOURCE_KEY,
        array_to_vector(features).alias("features"),
        (F.size(filter_ages(1 - DAYS_PER_WEEK, 0)) == 0).alias("unused"),
    )


def predict_disuse(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add the disuse ``risk``, using the smoothed base rate if the training data lacks a class."""
    example_count, unused_count = train_df.agg(
        F.count("*"), F.count_if("unused")
    ).first()
    if unused_count in (0, example_count):
        return inference_df.withColumn(
            "risk", F.lit((unused_count + 1) / (example_count + 2))
        )
    labeled_df = train_df.withColumn("label", F.col("unused").cast("double"))
    model = LogisticRegression(regParam=0.01).fit(labeled_df)
    return model.transform(inference_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )


def workspace_disuse_risk(
    spark: SparkSession, data_dir: str, *, first_day: Instant = defaults.FORECAST_FROM
) -> DataFrame:
    """Predict each workspace's probability of going unused in the week starting on ``first_day``.

    ``risk`` uses only samples before that date. ``unused`` is the outcome observed so far.
    """
    cutoff_date = parse_day(first_day)
    train_cutoffs = [cutoff_date - offset * DAY for offset in TRAINING_OFFSETS]
    period = TimeRange.between(
        min(train_cutoffs) - LOOKBACK_DAYS * DAY, cutoff_date + DAYS_PER_WEEK * DAY
    )
    workspaces_df = materialize(
        collect_connection_days(Tables(spark, data_dir), period)
    )
    predictions_df = predict_disuse(
        build_weekly_examples(workspaces_df, train_cutoffs),
        build_weekly_examples(workspaces_df, [cutoff_date]),
    )
    return predictions_df.select(
        "region", F.col("resource_id").alias("workspace_id"), "risk", "unused"
    )
