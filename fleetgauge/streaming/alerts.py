"""Streaming alerts for resources that stay overloaded, stay idle or stop reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    DAY,
    HOUR,
    elapsed,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)
from fleetgauge.operators.aws import AWS_RESOURCE_KEY
from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.operators.samples import (
    has_value,
    is_ec2_cpu,
    compute_period_statistics,
)
from fleetgauge.runtime import materialize
from fleetgauge.sinks.buckets import HashBuckets
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sinks.merged import MergedTable, expand_day_partitions
from fleetgauge.streaming.runner import FILES_PER_BATCH, StreamRun
from fleetgauge.streaming.statistics import open_statistics_table

# An alert requires a minimum number of samples in a window, all breaching the same CPU threshold.
ALERT_WINDOW_HOURS = 6
MIN_ALERT_SAMPLES = 5
OVERLOAD_THRESHOLD = 80
IDLE_THRESHOLD = 5

_ALERT_KEY = (*AWS_RESOURCE_KEY, "window_start")
_SINGLE_PARTITION = "all"

# The number of hours in a window after its first hour.
_LOOKAHEAD_HOURS = ALERT_WINDOW_HOURS - 1
_HOURS_PER_DAY = DAY // HOUR


def _compute_window_statistics(hourly_stats: DataFrame) -> DataFrame:
    """Aggregate ``hourly_stats`` over every non-empty sliding window, using a single shuffle.

    Rows are partitioned by resource and day and sorted by hour; each partition also includes the
    next day's first hours. Each window is aggregated at its first row, using the rows that follow.
    """
    hour = F.col("hour")
    day = F.col("day")
    start = F.col("start")
    days = F.sequence(
        F.floor((hour - _LOOKAHEAD_HOURS) / _HOURS_PER_DAY),
        F.floor(hour / _HOURS_PER_DAY),
    )
    indexed_df = hourly_stats.withColumn(
        "hour", F.floor(F.unix_micros("period_start") / to_micros(HOUR))
    )
    exploded_df = indexed_df.withColumn("day", F.explode(days))

    # Sorting by a hash first avoids most string comparisons on the resource key.
    window_spec = Window.partitionBy(
        F.hash(*AWS_RESOURCE_KEY, day), *AWS_RESOURCE_KEY, day
    ).orderBy(hour)
    lead_columns = [f"ahead_{offset}" for offset in range(ALERT_WINDOW_HOURS)]
    stats_struct = F.struct(hour, "samples", "total", "minimum", "maximum")
    day_start_hour = day * _HOURS_PER_DAY
    start_ranges = exploded_df.withColumn("part", stats_struct).select(
        *AWS_RESOURCE_KEY,
        F.greatest(
            hour - _LOOKAHEAD_HOURS, F.lag(hour).over(window_spec) + 1, day_start_hour
        ).alias("first"),
        F.least(hour, day_start_hour + _HOURS_PER_DAY - 1).alias("last"),
        *(
            F.lead("part", offset).over(window_spec).alias(name)
            for offset, name in enumerate(lead_columns)
        ),
    )
    window_starts = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))

    def get_window_values(statistic: str) -> list[Column]:
        return [
            F.when(F.col(c)["hour"] <= start + _LOOKAHEAD_HOURS, F.col(c)[statistic])
            for c in lead_columns
        ]

    sample_count, total = (
        sum(map(F.zeroifnull, get_window_values(name))) for name in ("samples", "total")
    )
    return start_ranges.withColumn("start", F.explode(window_starts)).select(
        *AWS_RESOURCE_KEY,
        F.timestamp_micros(start * to_micros(HOUR)).alias("window_start"),
        sample_count.alias("samples"),
        F.try_divide(total, sample_count).alias("average"),
        F.least(*get_window_values("minimum")).alias("minimum"),
        F.greatest(*get_window_values("maximum")).alias("maximum"),
    )


def compute_cpu_alerts(hourly_stats: DataFrame) -> DataFrame:
    """Compute overloaded and idle alerts over sliding windows that start on the hour.

    ``hourly_stats`` holds CPU statistics, one row per resource and hour.
    """
    window_stats = _compute_window_statistics(hourly_stats)
    alert = F.when(F.col("minimum") >= OVERLOAD_THRESHOLD, "overloaded").when(
        F.col("maximum") < IDLE_THRESHOLD, "idle"
    )
    return window_stats.filter(
        alert.isNotNull() & (F.col("samples") >= MIN_ALERT_SAMPLES)
    ).select(
        *AWS_RESOURCE_KEY,
        "window_start",
        alert.alias("alert"),
        "samples",
        F.col("average").alias("cpu_avg"),
    )


def open_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of :func:`compute_cpu_alerts` results, partitioned by day."""
    return KeyedTable(spark, path, utc_day("window_start"), _ALERT_KEY)


def _get_sample_time_spans(samples: DataFrame) -> DataFrame:
    """Return the ``first_hour`` and ``last_hour`` with a sample for each resource and day."""
    hour = floor_time("ts", HOUR)
    grouped = samples.groupBy(*AWS_RESOURCE_KEY, utc_day("ts").alias("day"))
    return grouped.agg(
        F.min(hour).alias("first_hour"), F.max(hour).alias("last_hour")
    ).drop("day")


def _filter_to_spans(
    df: DataFrame, time_column: str, spans: DataFrame, hours_after: int = 0
) -> DataFrame:
    """Keep rows from a span's earliest window start to ``hours_after`` hours past its last hour."""
    lower_bound = shift_time("first_hour", HOUR, -_LOOKAHEAD_HOURS)
    upper_bound = shift_time("last_hour", HOUR, hours_after)
    span_days = spans.withColumn(
        "day", F.explode(F.sequence(utc_day(lower_bound), utc_day(upper_bound)))
    )
    span_days = span_days.withColumnsRenamed(
        {key: f"span_{key}" for key in AWS_RESOURCE_KEY}
    )
    join_conditions = [F.col(key) == F.col(f"span_{key}") for key in AWS_RESOURCE_KEY]
    join_conditions += [
        utc_day(time_column) == F.col("day"),
        F.col(time_column).between(lower_bound, upper_bound),
    ]
    return df.join(
        broadcast_if_small(span_days, span_days.count()), join_conditions, "left_semi"
    )


def stream_cpu_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of the six-hour windows in which an EC2 instance stayed overloaded or idle.

    For each resource and day in a batch, the windows overlapping its sample time range are
    recomputed, so a late-arriving sample can raise or retract an alert.
    """
    run = StreamRun(
        spark, data_dir, "cpu_alerts", output_dir, files_per_batch, poll_seconds
    )
    hourly_table = open_statistics_table(spark, run.path("hours"), AWS_RESOURCE_KEY)
    alert_table = open_alert_table(spark, run.path("alerts"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_days = hourly_table.merge(
            compute_period_statistics(batch_df, AWS_RESOURCE_KEY, HOUR), batch_id
        )
        if alert_table.exists():
            spans = materialize(_get_sample_time_spans(batch_df))
            hourly_stats = hourly_table.read(
                expand_day_partitions(updated_days, before=1, after=1)
            )
            new_alerts = compute_cpu_alerts(
                _filter_to_spans(hourly_stats, "period_start", spans, _LOOKAHEAD_HOURS)
            )
            existing_keys = alert_table.read(
                expand_day_partitions(updated_days, before=1)
            ).select(*_ALERT_KEY)
            current, previous = (
                _filter_to_spans(df, "window_start", spans)
                for df in (new_alerts, existing_keys)
            )
            changes = current.join(previous, [*_ALERT_KEY], "full")
        else:
            # Every window is new. Drop null resource keys, as those rows could never be updated.
            changes = compute_cpu_alerts(
                hourly_table.read().dropna(subset=AWS_RESOURCE_KEY)
            )
        alert_table.revise(changes.withColumn("withdrawn", F.isnull("alert")), batch_id)

    run.consume_samples(is_ec2_cpu() & has_value(), process_batch)
    return alert_table.read()


def last_reports(reports: DataFrame) -> DataFrame:
    """Return the latest ``last_ts`` for each resource."""
    return reports.groupBy("namespace", "resource_id").agg(
        F.max("last_ts").alias("last_ts")
    )


def open_last_seen_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of :func:`last_reports` results."""
    return MergedTable(
        spark, path, HashBuckets.at(spark, path).of("resource_id"), last_reports
    )


def find_silent_resources(last_seen: DataFrame, silent_hours: float) -> DataFrame:
    """Filter :func:`last_reports` to resources that have not reported for over ``silent_hours``.

    Inactivity is measured against the stream's latest event time rather than wall-clock time,
    so a pause in collection does not flag every resource.
    """
    max_event_time = last_seen.agg(F.max("last_ts")).scalar()
    inactivity_df = last_seen.withColumn(
        "silent_hours", elapsed("last_ts", max_event_time, HOUR)
    )
    return inactivity_df.filter(F.col("silent_hours") > silent_hours)


def open_silent_resources_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of :func:`find_silent_resources` results."""
    return MergedTable(spark, path, F.lit(_SINGLE_PARTITION))


def stream_silent_resources(
    spark: SparkSession,
    data_dir: str,
    *,
    silent_hours: float = 48,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of the resources that have stopped reporting.

    The state is one last-seen timestamp per resource. Every inactivity duration grows as event
    time advances, so each batch overwrites the whole result table.
    """
    run = StreamRun(
        spark, data_dir, "silent_resources", output_dir, files_per_batch, poll_seconds
    )
    last_seen_table = open_last_seen_table(spark, run.path("last_seen"))
    silent_table = open_silent_resources_table(spark, run.path("silent"))

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        last_seen_table.merge(changes, batch_id)
        silent_table.overwrite(
            find_silent_resources(last_seen_table.read(), silent_hours),
            [_SINGLE_PARTITION],
        )

    reports = (
        run.source("cloud_samples")
        .filter(has_value())
        .withColumnRenamed("ts", "last_ts")
    )
    run.consume_changes(last_reports(reports), process_batch)
    return silent_table.read()
