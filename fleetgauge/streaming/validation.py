"""Validate raw samples and ingest them exactly once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import utc_day
from fleetgauge.operators.samples import (
    CPU_UTILIZATION,
    USER_CONNECTED,
    deduplicate_samples,
)
from fleetgauge.sinks.tables import overwrite_partitions
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

_STORED_SCHEMA = f"{SCHEMAS['cloud_samples'].ddl}, outcome string, status string, day date, batch bigint"


def classify_sample() -> Column:
    """Return a sample's first validation failure, or ``accepted`` if it is valid."""
    metric, value = F.col("metric"), F.col("value")
    invalid_percentage = (metric == CPU_UTILIZATION) & ~value.between(0, 100)
    invalid_flag = (metric == USER_CONNECTED) & (value != 0) & (value != 1)
    return (
        F.when(value.isNull(), "null_value")
        .when(F.col("ts") > F.col("received_at"), "future_time")
        .when(invalid_percentage | invalid_flag, "out_of_range")
        .otherwise(ACCEPTED)
    )


def stream_sample_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write deduplicated samples partitioned by day, and return stored counts by outcome.

    Valid samples go to ``samples/status=accepted``; invalid ones go to
    ``samples/status=quarantined`` with the failure reason in ``outcome``.
    """
    run = StreamRun(
        spark, data_dir, "sample_ingest", output_dir, files_per_batch, poll_seconds
    )
    path = run.path("samples")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = deduplicate_samples(batch).withColumn("outcome", classify_sample())
        partition_columns = {
            "status": F.when(F.col("outcome") == ACCEPTED, ACCEPTED).otherwise(
                QUARANTINED
            ),
            "day": utc_day("ts"),
            "batch": F.lit(batch_id),
        }
        rebalanced = classified.withColumns(partition_columns).hint(
            "rebalance", "status", "day"
        )
        overwrite_partitions(rebalanced, path, *partition_columns)

    run.consume_samples(F.lit(True), write_batch)
    stored = spark.read.schema(_STORED_SCHEMA).parquet(path)
    return stored.groupBy("namespace", "day", "outcome").agg(
        F.count("*").alias("samples"),
        F.count_distinct("resource_id").alias("resources"),
    )
