"""Time series from monitoring agents, delivered as windows of points 20 seconds apart.

These are the bulk of the data. Wherever a job allows it, each window is pre-aggregated during
the scan, so that the raw points are never shuffled.
"""

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.resources import entry_count, is_true
from fleetgauge.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    elapsed,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)
from fleetgauge.operators.current import get_current_rows, get_latest_fetch
from fleetgauge.parameters import TimeRange

# The idle percentage of the first core, and the memory in use in bytes.
CPU_IDLE = "cpu-0:cpu-idle"
MEMORY_USED = "memory:memory-used"

POINT_STEP = timedelta(seconds=20)
POINTS_PER_DAY = DAY // POINT_STEP

INSTANCE_KEY = ("account_id", "instance_href")
WINDOW_KEY = (*INSTANCE_KEY, "metric", "window_start")

# Once exploded into rows, this many points take about 250 MB in a sort.
MAX_POINTS_PER_TASK = 2_000_000

# Exceeds any array length, and can be doubled without overflowing a 32-bit array index.
_MAX_POINT_INDEX = 2**30 - 1


def lists_metric(metric: str) -> Column:
    """Return whether an instance advertises the metric as ``plugin:view``, ignoring case."""

    def matches_metric(entry: Column) -> Column:
        return (
            F.lower(F.concat(entry["plugin"], F.lit(":"), entry["view"]))
            == metric.lower()
        )

    return is_true(F.exists("monitoring_metrics", matches_metric))


def cpu_from_idle(idle: Column | str) -> Column:
    """Convert the idle percentage to CPU utilization in percent."""
    return 100 - (F.col(idle) if isinstance(idle, str) else idle)


def last_point_time() -> Column:
    """Return the timestamp of a window's last point, or its start if it is empty."""
    max_length = F.array_max(F.transform("variables_data.points", entry_count))
    return shift_time("window_start", POINT_STEP, F.greatest(max_length - 1, F.lit(0)))


def with_window_end(windows: DataFrame) -> DataFrame:
    """Set ``end_micros`` to :func:`last_point_time`, enabling data skipping on stored windows."""
    return windows.withColumn("end_micros", F.unix_micros(last_point_time()))


def select_windows(
    monitoring: DataFrame, period: TimeRange | None, *metrics: str
) -> DataFrame:
    """Select the fetches of ``metrics`` (default: all) that can affect the points in ``period``.

    A window of any age might overlap the period, so the start hours of earlier overlapping windows
    are collected eagerly. That scan uses ``end_micros`` to skip windows that end before the period;
    where it is null, the end is computed from the points. Those hours also contain any shorter
    refetches of an overlapping window, which must still supersede it. Where end times are stored,
    these refetches are returned without their points.
    """
    if metrics:
        monitoring = monitoring.filter(F.col("metric").isin(*metrics))
    if period is None:
        return monitoring
    start = F.col("window_start")
    hour = F.floor(F.unix_micros("window_start") / to_micros(HOUR))
    end = F.col("end_micros")
    period_start_micros = to_micros(period.start - EPOCH)
    may_overlap = end.isNull() | (end >= period_start_micros)
    overlaps_start = (
        may_overlap & (start < period.start) & (last_point_time() >= period.start)
    )
    end_counts_by_hour = dict(
        monitoring.filter(overlaps_start).groupBy(hour).agg(F.count(end)).collect()
    )
    if not end_counts_by_hour:
        return monitoring.filter(period.holds("window_start") & may_overlap)
    earliest = EPOCH + min(end_counts_by_hour) * HOUR
    is_candidate = (start >= earliest) & (
        (start >= period.start) | hour.isin(list(end_counts_by_hour))
    )
    selected = monitoring.filter(is_candidate & (start < period.end))
    if not any(end_counts_by_hour.values()):
        return selected
    null_points = F.lit(None).cast(monitoring.schema["variables_data"].dataType)
    ended = selected.filter(
        end.between(to_micros(earliest - EPOCH), period_start_micros - 1)
    )
    return selected.filter(may_overlap).union(
        ended.withColumn("variables_data", null_points)
    )


def get_latest_windows(
    monitoring: DataFrame, period: TimeRange | None, *metrics: str
) -> DataFrame:
    """Return the latest fetch of each window selected by :func:`select_windows`."""
    return get_current_rows(select_windows(monitoring, period, *metrics), WINDOW_KEY)


def point_count() -> Column:
    """Count a window's points across all its variables, including nulls."""
    return F.aggregate(
        "variables_data.points",
        F.lit(0).cast("long"),
        lambda acc, points: acc + entry_count(points),
    )


def repartition_by_day(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Repartition ``windows`` so each task gets few days and at most about ``MAX_POINTS_PER_TASK``.

    Spark would size partitions by the compressed arrays, which are much smaller than the exploded
    rows. Instead, points are counted eagerly per day in ``fetches``, the source of the windows,
    and the cumulative count in day order is split into equal ranges. This affects only
    partitioning, never the result.
    """
    day = F.zeroifnull(F.unix_date(utc_day("window_start")))
    daily_counts = fetches.groupBy(day).agg(F.greatest(F.sum(point_count()), F.lit(1)))
    day_sizes = dict(sorted(daily_counts.collect()))
    if not day_sizes:
        return windows

    def lookup_by_day(values: Iterable[int]) -> Column:
        entries = (
            F.lit(value).cast("long")
            for pair in zip(day_sizes, values)
            for value in pair
        )
        return F.try_element_at(F.create_map(*entries), day.cast("long"))

    total = sum(day_sizes.values())
    parallelism = windows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total / MAX_POINTS_PER_TASK), parallelism)
    day_offset = lookup_by_day(accumulate(day_sizes.values(), initial=0))
    offset = day_offset + F.pmod(
        F.xxhash64(*WINDOW_KEY), lookup_by_day(day_sizes.values())
    )
    return windows.repartitionById(
        num_partitions, F.floor(offset / math.ceil(total / num_partitions)).cast("int")
    )


def _point_index(timestamp: Column) -> Column:
    index = F.ceil(elapsed("window_start", timestamp, POINT_STEP))
    return F.least(F.greatest(index, F.lit(0)), F.lit(_MAX_POINT_INDEX)).cast("int")


def points_between(start: Column | datetime, end: Column | datetime) -> Column:
    """Return a window's points in [start, end) across all its variables, including nulls."""
    first = _point_index(F.lit(start))
    stop = _point_index(F.lit(end))
    variables = F.coalesce(F.array_compact("variables_data.points"), F.array())
    slices = F.transform(
        variables, lambda points: F.slice(points, first + 1, stop - first)
    )
    return F.flatten(slices)


def clip_windows(windows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip each window to the points in [start, end), preserving their timestamps."""
    first = _point_index(start)
    stop = _point_index(end)

    def clip(variable: Column) -> Column:
        return F.struct(
            F.slice(variable["points"], first + 1, stop - first).alias("points")
        )

    clipped = windows.withColumn("variables_data", F.transform("variables_data", clip))
    return clipped.withColumn(
        "window_start", shift_time("window_start", POINT_STEP, first)
    )


def aggregate_per_step(
    step: timedelta,
    summarize: Callable[[Column], Column],
    period: TimeRange | None = None,
) -> Column:
    """Return ``summarize(points)`` for each step (e.g. hour or day) a window overlaps, in order."""
    first_step = floor_time("window_start", step)

    def get_step_points(step_index: Column) -> Column:
        bounds = [shift_time(first_step, step, step_index + n) for n in (0, 1)]
        if period:
            bounds = [
                F.least(F.greatest(ts, F.lit(period.start)), F.lit(period.end))
                for ts in bounds
            ]
        return points_between(*bounds)

    step_indices = F.sequence(
        F.lit(0), F.floor(elapsed(first_step, last_point_time(), step))
    )
    return F.transform(
        F.transform(step_indices, get_step_points), lambda points: summarize(points)
    )


def readings(points: Column, drop_zero: bool) -> Column:
    """Return the non-null points, also excluding zeros if ``drop_zero`` is set."""
    return (
        F.filter(points, lambda point: point != 0)
        if drop_zero
        else F.array_compact(points)
    )


def reading_offsets(period: TimeRange) -> Column:
    """Return the step offsets from the window start of non-null, non-zero points in ``period``."""
    first = _point_index(F.lit(period.start))
    stop = _point_index(F.lit(period.end))

    def get_offsets(points: Column) -> Column:
        indices = F.transform(points, lambda point, index: F.when(point != 0, index))
        return F.slice(indices, first + 1, stop - first)

    variables = F.coalesce(F.array_compact("variables_data.points"), F.array())
    return F.array_compact(F.flatten(F.transform(variables, get_offsets)))


def summarize_readings(values: Column) -> Column:
    """Return a struct with the ``count``, ``total``, ``min`` and ``max`` of a readings array."""
    return F.struct(
        F.size(values).alias("count"),
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value).alias("total"),
        F.array_min(values).alias("min"),
        F.array_max(values).alias("max"),
    )


def explode_points(windows: DataFrame, period: TimeRange | None = None) -> DataFrame:
    """Return one row per non-null point with ``ts``, ``value`` and the window's other columns."""
    other_cols = [name for name in windows.columns if name != "variables_data"]
    variables = windows.select(
        *other_cols, F.explode("variables_data.points").alias("points")
    )
    points = variables.select(
        *other_cols, F.posexplode("points").alias("position", "value")
    )
    timestamped = points.filter(F.col("value").isNotNull()).select(
        *other_cols,
        shift_time("window_start", POINT_STEP, F.col("position")).alias("ts"),
        "value",
    )
    return timestamped.filter(period.holds()) if period else timestamped


def window_statistics(
    windows: DataFrame, period: TimeRange, drop_zero: bool
) -> DataFrame:
    """Summarize the readings and count the ``zeros`` in ``period`` for each current window."""
    in_period = windows.withColumn("points", points_between(period.start, period.end))
    zero_count = F.size("points") - F.size(F.array_remove("points", 0.0))
    summaries = (
        in_period.withColumn("readings", readings(F.col("points"), drop_zero))
        .withColumn("summary", summarize_readings(F.col("readings")))
        .select(*WINDOW_KEY, "fetch_id", "summary.*", zero_count.alias("zeros"))
    )
    return get_latest_fetch(summaries, WINDOW_KEY)


def instance_statistics(
    monitoring: DataFrame, period: TimeRange, drop_zero: bool, **metrics: str
) -> DataFrame:
    """Return one row per instance (``account_id``, ``href``) with a struct for each named metric.

    Each struct holds the ``count``, ``mean``, ``min`` and ``max`` of the metric's readings and its
    number of ``zeros``, as defined by :func:`window_statistics`.
    """

    def aggregate_metric(metric: str) -> Column:
        def metric_col(name: str) -> Column:
            return F.when(F.col("metric") == metric, F.col(name))

        return F.struct(
            F.zeroifnull(F.sum(metric_col("count"))).alias("count"),
            F.zeroifnull(F.sum(metric_col("zeros"))).alias("zeros"),
            F.try_divide(F.sum(metric_col("total")), F.sum(metric_col("count"))).alias(
                "mean"
            ),
            F.min(metric_col("min")).alias("min"),
            F.max(metric_col("max")).alias("max"),
        )

    windows = select_windows(monitoring, period, *metrics.values())
    return (
        window_statistics(windows, period, drop_zero)
        .groupBy("account_id", F.col("instance_href").alias("href"))
        .agg(
            *(aggregate_metric(metric).alias(name) for name, metric in metrics.items())
        )
    )
