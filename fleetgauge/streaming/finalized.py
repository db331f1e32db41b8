"""Finalized metric grains, written once and never updated, for append-only consumers.

A grain is appended once the watermark passes it. Samples that arrive after the allowed lateness
are appended as additional rows for their grain, marked ``late``, so no data is dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.functions.times import EPOCH, to_micros
from fleetgauge.operators import samples
from fleetgauge.operators.joins import union_with_label
from fleetgauge.operators.samples import AZURE_GUEST, has_value, in_namespace
from fleetgauge.parameters import parse_positive_days
from fleetgauge.runtime import materialize
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun
from fleetgauge.streaming.statistics import open_statistics_table

# The watermark is the time, in epoch microseconds, before which all grains are closed.
_INITIAL_WATERMARK = to_micros(EPOCH.replace(year=1) - EPOCH)


def _filter_newly_finalized(
    grain_table: MergedTable, prev_watermark: int, watermark: int
) -> DataFrame:
    """Return the grains that start within ``[prev_watermark, watermark)``."""
    first_day, last_day = (
        str((EPOCH + timedelta(microseconds=ts)).date())
        for ts in (prev_watermark, watermark)
    )
    days = [
        day
        for day in grain_table.partitions()
        if first_day <= day <= last_day and prev_watermark < watermark
    ]
    return grain_table.read(days).filter(
        F.unix_micros("period_start").between(prev_watermark, watermark - 1)
    )


def stream_final_counter_grains(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: str = "PT1H",
    lateness_days: float = 4,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append each Azure counter grain to a Parquet table once the watermark passes it.

    A grain is ``closed`` when it starts more than ``lateness_days`` before the latest grain. The
    ``appended`` table then gets its ``first`` entry, plus a ``late`` entry per batch of late data.
    Returns one row per grain: combined entries for closed grains, running aggregates for open ones.
    """
    grain_duration = samples.grain_length(grain)
    lateness_micros = to_micros(parse_positive_days(lateness_days))
    stream_name = f"final_counters_{grain}"
    run = StreamRun(
        spark, data_dir, stream_name, output_dir, files_per_batch, poll_seconds
    )
    grain_table = open_statistics_table(spark, run.path("grains"), SERIES_KEY)
    watermark_dir = StorageDirectory(spark, run.path("horizons"))
    start_micros = F.unix_micros("period_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = materialize(
            samples.compute_period_statistics(batch_df, SERIES_KEY, grain_duration)
        )
        grain_table.merge(batch_stats, batch_id)
        prev_watermark = (
            int(watermark_dir.read(str(batch_id - 1)))
            if batch_id > 0
            else _INITIAL_WATERMARK
        )
        watermark = batch_stats.agg(
            F.greatest(F.max(start_micros) - lateness_micros, F.lit(prev_watermark))
        ).first()[0]
        entries = {
            "first": _filter_newly_finalized(grain_table, prev_watermark, watermark),
            "late": batch_stats.filter(start_micros < prev_watermark),
        }
        writer = union_with_label(entries, "entry").write.mode("overwrite")
        writer.parquet(run.path(f"appended/batch={batch_id}"))
        watermark_dir.write(str(batch_id), str(watermark))

    run.consume_samples(in_namespace(AZURE_GUEST) & has_value(), process_batch)
    latest_watermark = int(watermark_dir.read(max(watermark_dir.names(), key=int)))
    open_grains = grain_table.read().filter(start_micros >= latest_watermark)
    appended_df = spark.read.schema(open_grains.schema).parquet(run.path("appended"))
    closed_grains = samples.combine_statistics(
        appended_df, [*SERIES_KEY, "period_start"]
    )
    all_grains = closed_grains.unionByName(open_grains).withColumn(
        "closed", start_micros < latest_watermark
    )
    return all_grains.withColumnRenamed("period_start", "ts")
