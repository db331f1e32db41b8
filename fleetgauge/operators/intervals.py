"""Interval merging, gap detection, peak overlap and rolling windows for time series.

Rows are first aggregated into time buckets, and window functions then run over the buckets or
within a bounded time range. Task size therefore depends on the time span, not on rows per key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import (
    DAY,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)

# Aggregate function for each additional column when merging intervals, e.g. {"samples": F.sum}.
Measures = Mapping[str, Callable[[str], Column]]


def aggregate_time_buckets(
    points: DataFrame, keys: Sequence[str], bucket_width: timedelta, *aggregates: Column
) -> DataFrame:
    """Compute the first and last ``ts`` (``started``, ``ended``) per key and time bucket.

    Points in a bucket are less than ``bucket_width`` apart, so no gap of that length is lost.
    """
    buckets = points.groupBy(*keys, floor_time("ts", bucket_width).alias("cell"))
    bounds = (F.min("ts").alias("started"), F.max("ts").alias("ended"))
    return buckets.agg(*bounds, *aggregates).drop("cell")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("started")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_gap", F.col("started") > shift_time(max_previous_end, gap)
    )
    islands = flagged.withColumn("run", F.count_if("after_gap").over(window)).groupBy(
        *keys, "run"
    )
    agg_funcs = {"started": F.min, "ended": F.max, **(measures or {})}
    return islands.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    ).drop("run")


def merge_within_days(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Apply :func:`merge_intervals` to intervals that start on the same UTC day."""
    with_day = intervals.withColumn("day", utc_day("started"))
    return merge_intervals(with_day, [*keys, "day"], gap, measures).drop("day")


def merge_across_days(
    daily_intervals: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge the output of :func:`merge_within_days` across day boundaries.

    Only intervals within ``gap`` of midnight, at most two per day, are grouped across days.
    """
    padded_start_day = utc_day(shift_time("started", -gap))
    padded_end_day = utc_day(shift_time("ended", gap))
    keyed = daily_intervals.withColumn(
        "inside_day", F.when(padded_start_day == padded_end_day, padded_end_day)
    )
    return merge_intervals(keyed, [*keys, "inside_day"], gap, measures).drop(
        "inside_day"
    )


def find_gaps_longer_than(
    points: DataFrame, keys: Sequence[str], threshold: timedelta
) -> DataFrame:
    """Return each key's gaps longer than ``threshold`` as ``gap_start`` and ``gap_end``."""
    previous_end = F.lag("ended").over(Window.partitionBy(*keys).orderBy("started"))
    gaps = aggregate_time_buckets(points, keys, threshold).select(
        *keys, previous_end.alias("gap_start"), F.col("started").alias("gap_end")
    )
    return gaps.filter(F.col("gap_end") > shift_time("gap_start", threshold))


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split half-open intervals into one row per UTC ``day`` they cover."""
    inclusive_end = shift_time("ended", -timedelta.resolution)
    days = F.sequence(
        F.unix_date(utc_day("started")), F.unix_date(utc_day(inclusive_end))
    )
    midnight = F.timestamp_micros(F.col("day").cast("long") * to_micros(DAY))
    return intervals.withColumn("day", F.explode(days)).withColumns(
        {
            "started": F.greatest("started", midnight),
            "ended": F.least("ended", shift_time(midnight, DAY)),
            "day": F.date_from_unix_date("day"),
        }
    )


def compute_peak_overlap(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's peak count of concurrent half-open intervals and when it first occurs.

    Uses a two-level sweep line: find the maximum running sum within each minute, then add the
    concurrency at the start of that minute.
    """
    boundary_events = F.array(
        F.struct(F.col("started").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("ended").alias("at"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(*keys, F.inline(boundary_events))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", floor_time("at", MINUTE))
    )

    def get_first_peak_time(value_col: str) -> Column:
        return F.min_by("at", F.struct(-F.col(value_col), "at"))

    minute_window = Window.partitionBy(*keys, "minute").orderBy("at")
    minute_stats = (
        deltas.withColumn("rise", F.sum("step").over(minute_window))
        .groupBy(*keys, "minute")
        .agg(
            F.sum("step").alias("change"),
            F.max("rise").alias("highest_rise"),
            get_first_peak_time("rise").alias("at"),
        )
    )
    running_total = F.sum("change").over(Window.partitionBy(*keys).orderBy("minute"))
    minute_peaks = minute_stats.withColumn(
        "level", running_total - F.col("change") + F.col("highest_rise")
    )
    return minute_peaks.groupBy(*keys).agg(
        F.max("level").alias("peak"), get_first_peak_time("level").alias("peak_at")
    )


def compute_rolling_means(
    points: DataFrame, keys: Sequence[str], window_size: timedelta
) -> DataFrame:
    """Compute ``samples`` and ``mean`` over ``(ts - window_size, ts]`` for each key and ``ts``.

    ``points`` has one row per key and ``ts``, with a count (``samples``) and sum (``total``). Time
    is split into blocks of ``window_size``, so each window is a suffix of one block plus a prefix
    of the next. The two sums are added and nothing is subtracted, so values outside a window
    cannot affect its mean. A task needs only two blocks of a key at a time.
    """
    ts_micros = F.unix_micros("ts")
    offset = F.pmod(ts_micros, F.lit(to_micros(window_size)))
    replicated = points.withColumn("carried", F.explode(F.lit([0, 1]))).withColumns(
        {
            "block": ts_micros
            - offset
            + F.col("carried").cast("long") * to_micros(window_size),
            "offset": offset,
        }
    )
    block_window = Window.partitionBy(*keys, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # At equal offsets, the row copied from the previous block sorts last: the start is exclusive.
    prefix_window = block_window.orderBy("offset")
    suffix_window = block_window.orderBy(F.desc("offset"), "carried")
    is_original = F.col("carried") == 0

    def compute_rolling_sum(name: str) -> Column:
        prefix_sum = F.sum(F.when(is_original, F.col(name))).over(prefix_window)
        return prefix_sum + F.zeroifnull(
            F.sum(F.when(~is_original, F.col(name))).over(suffix_window)
        )

    rolling_sums = replicated.withColumns(
        {name: compute_rolling_sum(name) for name in ("samples", "total")}
    )
    mean = F.try_divide("total", "samples").alias("mean")
    return rolling_sums.filter(is_original).select(*keys, "ts", "samples", mean)
