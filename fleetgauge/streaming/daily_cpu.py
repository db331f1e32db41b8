"""Daily CPU statistics per instance, computed from agent windows that may be refetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, utc_day
from fleetgauge.operators import agent
from fleetgauge.operators.agent import CPU_IDLE, INSTANCE_KEY, WINDOW_KEY, cpu_from_idle
from fleetgauge.operators.current import get_current_rows, get_latest_fetch
from fleetgauge.operators.joins import lookup, filter_by_keys, prefilter
from fleetgauge.runtime import materialize
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sinks.merged import MergedTable
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun


def summarize_by_day(windows: DataFrame) -> DataFrame:
    """Replace each window's points with ``days``, an array of daily summaries of its readings."""
    readings = agent.aggregate_per_step(
        DAY, lambda points: agent.readings(points, drop_zero=True)
    )
    daily_summaries = F.transform(readings, agent.summarize_readings)
    return windows.select(*WINDOW_KEY, "fetch_id", daily_summaries.alias("days"))


def compute_daily_cpu(parts: DataFrame) -> DataFrame:
    """Compute the reading count and the mean and peak CPU utilization per instance and day."""
    mean_idle = F.try_divide(F.sum("summary.total"), F.sum("summary.count"))
    return parts.groupBy(*INSTANCE_KEY, "day").agg(
        F.zeroifnull(F.sum("summary.count")).alias("readings"),
        cpu_from_idle(mean_idle).alias("cpu_avg"),
        cpu_from_idle(F.min("summary.min")).alias("cpu_max"),
    )


def open_daily_cpu_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the day-partitioned table of :func:`compute_daily_cpu` results with instance names."""
    return KeyedTable(spark, path, F.col("day"), [*INSTANCE_KEY, "day"])


def _get_fetch_coverage(fetches: DataFrame) -> DataFrame:
    """Return each window's latest ``fetch_id`` and maximum day count (``reach``) across fetches."""
    return fetches.groupBy(*WINDOW_KEY).agg(
        *(F.max(c).alias(c) for c in ("fetch_id", "reach"))
    )


def _get_latest_daily_summaries(parts: DataFrame) -> DataFrame:
    return get_latest_fetch(parts, [*WINDOW_KEY, "day"])


def _explode_daily_summaries(summaries: DataFrame) -> DataFrame:
    """Explode each window into ``reach`` daily rows; ``summary`` is null past the fetched days."""
    padded_summaries = F.transform(
        F.sequence(F.lit(0), F.col("reach") - 1), lambda i: F.get("days", i)
    )
    exploded_df = summaries.select(
        *WINDOW_KEY, "fetch_id", F.posexplode(padded_summaries).alias("day", "summary")
    )
    return exploded_df.withColumn("day", F.date_add(utc_day("window_start"), "day"))


def stream_instance_cpu(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily CPU statistics for the instances that list the CPU metric as available.

    A summary of each window's latest fetch is stored, so a refetch replaces the previous values
    and a stale fetch has no effect. Each batch upserts only the instances and days covered by
    its windows. Instances are read once, when the stream starts.
    """
    run = StreamRun(
        spark, data_dir, "instance_cpu", output_dir, files_per_batch, poll_seconds
    )
    coverage_table = MergedTable(
        spark, run.path("windows"), utc_day("window_start"), _get_fetch_coverage
    )
    summary_table = MergedTable(
        spark, run.path("parts"), F.col("day"), _get_latest_daily_summaries
    )
    daily_cpu_table = open_daily_cpu_table(spark, run.path("days"))
    instances = get_current_rows(run.tables.instances).filter(
        agent.lists_metric(CPU_IDLE)
    )
    instance_names = materialize(
        instances.select("account_id", F.col("href").alias("instance_href"), "name")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fetches = materialize(get_latest_fetch(summarize_by_day(batch_df), WINDOW_KEY))
        start_days = coverage_table.merge(
            _get_fetch_coverage(fetches.withColumn("reach", F.size("days"))), batch_id
        )
        coverage = prefilter(
            coverage_table.read(start_days), fetches.select(*WINDOW_KEY)
        )
        new_summaries = materialize(
            _explode_daily_summaries(fetches.join(coverage, [*WINDOW_KEY, "fetch_id"]))
        )
        updated_days = summary_table.merge(new_summaries, batch_id)
        affected_df = filter_by_keys(
            summary_table.read(updated_days), new_summaries.select(*INSTANCE_KEY, "day")
        )
        daily_stats = lookup(
            compute_daily_cpu(affected_df), instance_names, INSTANCE_KEY, "inner"
        ).select(*INSTANCE_KEY, "day", "name", "readings", "cpu_avg", "cpu_max")
        daily_cpu_table.revise(
            daily_stats.withColumn("withdrawn", F.col("readings") == 0), batch_id
        )

    run.consume(
        agent.select_windows(run.source("monitoring_data"), None, CPU_IDLE),
        process_batch,
    )
    return daily_cpu_table.read()
