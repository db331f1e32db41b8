"""Sessionize user connections to WorkSpaces virtual desktops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import utc_day
from fleetgauge.operators.aws import AWS_RESOURCE_KEY
from fleetgauge.operators.intervals import (
    merge_across_days,
    merge_within_days,
    aggregate_time_buckets,
)
from fleetgauge.operators.samples import deduplicate_non_null_samples, is_user_connected
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun

# Maximum gap between consecutive connected samples in the same session.
SESSION_GAP = timedelta(minutes=20)


def session_pieces(stretches: DataFrame) -> DataFrame:
    """Merge connection intervals into session segments that do not cross midnight."""
    return merge_within_days(
        stretches, AWS_RESOURCE_KEY, SESSION_GAP, {"samples": F.sum}
    )


def open_session_pieces_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of :func:`session_pieces` results, partitioned by day."""
    return MergedTable(spark, path, utc_day("started"), session_pieces)


def merge_session_pieces(segments: DataFrame) -> DataFrame:
    """Merge segments from :func:`session_pieces` into full sessions across day boundaries."""
    return merge_across_days(
        segments, AWS_RESOURCE_KEY, SESSION_GAP, {"samples": F.sum}
    )


def stream_workspace_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Build desktop sessions from connection samples. A late sample can merge two sessions.

    Sessions are stored as daily segments, so a sample affects only its own day's partition.
    """
    run = StreamRun(
        spark, data_dir, "sessions", output_dir, files_per_batch, poll_seconds
    )
    segments_table = open_session_pieces_table(spark, run.path("pieces"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        connections = deduplicate_non_null_samples(batch, *AWS_RESOURCE_KEY, "ts")
        buckets = aggregate_time_buckets(
            connections, AWS_RESOURCE_KEY, SESSION_GAP, F.count("*").alias("samples")
        )
        segments_table.merge(session_pieces(buckets), batch_id)

    run.consume_samples(is_user_connected(), merge_batch)
    return merge_session_pieces(segments_table.read())
