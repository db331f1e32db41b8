"""Incremental per-period statistics that stay exact with late or duplicate samples.

Counts, sums, minimums and maximums are mergeable, so each micro-batch is aggregated independently
and merged into the stored statistics. Samples from earlier batches are never reread.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import percent
from fleetgauge.functions.times import MINUTE, floor_time, utc_day
from fleetgauge.operators import samples
from fleetgauge.operators.azure import DEFAULT_COUNTERS
from fleetgauge.operators.cells import aggregate_cells
from fleetgauge.operators.samples import (
    AWS_NAMESPACES,
    AZURE_GUEST,
    has_value,
    in_namespace,
)
from fleetgauge.parameters import Instant, parse_instant, parse_positive_days
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun

_MEMORY_COUNTERS = {
    role: DEFAULT_COUNTERS[role] for role in ("used_memory", "available_memory")
}
_VM_MINUTE_KEY = ("resource_id", "ts")


def open_statistics_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> MergedTable:
    """Open the table of statistics per key and ``period_start``, partitioned by start day."""
    combine = partial(samples.combine_statistics, keys=[*keys, "period_start"])
    return MergedTable(spark, path, utc_day("period_start"), combine)


def stream_counter_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: str = "PT1M",
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain one-minute (``PT1M``) or one-hour (``PT1H``) rollups of Azure counters."""
    duration = samples.grain_length(grain)
    run = StreamRun(
        spark, data_dir, f"counters_{grain}", output_dir, files_per_batch, poll_seconds
    )
    rollup_table = open_statistics_table(spark, run.path("grains"), SERIES_KEY)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rollup_table.merge(
            samples.compute_period_statistics(batch, SERIES_KEY, duration), batch_id
        )

    run.consume_samples(in_namespace(AZURE_GUEST) & has_value(), merge_batch)
    return rollup_table.read().withColumnRenamed("period_start", "ts")


def stream_period_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    period_days: int = defaults.PERIOD_DAYS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain EC2 and WorkSpaces statistics over fixed periods beginning at ``start``."""
    origin = parse_instant(start)
    duration = parse_positive_days(period_days)
    stream_name = f"aws_{period_days}d_from_{origin:%Y%m%dT%H%M%S}"
    run = StreamRun(
        spark, data_dir, stream_name, output_dir, files_per_batch, poll_seconds
    )
    keys = ["region", *SERIES_KEY]
    stats_table = open_statistics_table(spark, run.path("periods"), keys)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stats_table.merge(
            samples.compute_period_statistics(batch, keys, duration, origin), batch_id
        )

    predicate = in_namespace(*AWS_NAMESPACES) & has_value() & (F.col("ts") >= origin)
    run.consume_samples(predicate, merge_batch)
    return stats_table.read()


def _sum_memory_readings(
    readings: DataFrame, keys: Sequence[str] = _VM_MINUTE_KEY
) -> DataFrame:
    value_columns = [name for name in readings.columns if name not in keys]
    return readings.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def aggregate_memory_by_minute(counters: DataFrame) -> DataFrame:
    """Compute ``<role>_total`` and ``<role>_samples`` per VM and minute for each memory counter."""
    minute = floor_time("ts", MINUTE).alias("ts")
    columns = []
    for role, metric_names in _MEMORY_COUNTERS.items():
        has_role = F.col("metric").isin(*metric_names)
        columns.append(F.when(has_role, F.col("value")).alias(f"{role}_total"))
        columns.append(F.when(has_role, 1).alias(f"{role}_samples"))
    readings = counters.filter(has_value()).select(
        "resource_id", minute, "sample_id", *columns
    )
    return aggregate_cells(
        readings, _VM_MINUTE_KEY, _sum_memory_readings, _sum_memory_readings
    )


def open_memory_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of :func:`aggregate_memory_by_minute` results, partitioned by day."""
    return MergedTable(spark, path, utc_day("ts"), _sum_memory_readings)


def compute_memory_percent(minute_totals: DataFrame) -> DataFrame:
    """Compute memory utilization for :func:`aggregate_memory_by_minute` rows with both counters."""
    used, available = (
        F.col(f"{r}_total") / F.col(f"{r}_samples") for r in _MEMORY_COUNTERS
    )
    return minute_totals.dropna().select(
        *_VM_MINUTE_KEY,
        used.alias("used_bytes"),
        available.alias("available_bytes"),
        percent(used, used + available).alias("used_percent"),
    )


def stream_memory_percent(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Compute memory utilization per Azure VM and minute, once both counters have arrived.

    Used and available memory are summed into the same stored row, avoiding a stream-stream join.
    """
    run = StreamRun(
        spark, data_dir, "memory_percent", output_dir, files_per_batch, poll_seconds
    )
    memory_table = open_memory_table(spark, run.path("minutes"))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        memory_table.merge(aggregate_memory_by_minute(batch), batch_id)

    is_memory = F.col("metric").isin(
        [name for pair in _MEMORY_COUNTERS.values() for name in pair]
    )
    run.consume_samples(
        in_namespace(AZURE_GUEST) & has_value() & is_memory, merge_batch
    )
    return compute_memory_percent(memory_table.read())
