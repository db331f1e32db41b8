"""Memory usage over time: coincident peaks, instance resizes and growth trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import bytes_to_gib, percent
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    elapsed,
    floor_time,
    shift_time,
    utc_day,
)
from fleetgauge.operators.agent import (
    INSTANCE_KEY,
    MEMORY_USED,
    POINT_STEP,
    WINDOW_KEY,
    get_latest_windows,
    explode_points,
    last_point_time,
    aggregate_per_step,
    points_between,
    reading_offsets,
    readings,
    select_windows,
    summarize_readings,
)
from fleetgauge.operators.current import (
    get_current_rows,
    get_latest_fetch,
    resolve_links,
)
from fleetgauge.operators.groups import OrderedGroups, as_of_join, apply_per_group
from fleetgauge.operators.instances import attach_instance_type
from fleetgauge.operators.joins import broadcast_if_small, lookup
from fleetgauge.parameters import Instant, TimeRange, parse_instant
from fleetgauge.runtime import materialize
from fleetgauge.sources.schemas import RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def account_coincident_peak(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Compare each account's peak-hour memory demand with the sum of its per-instance peaks.

    The difference is the potential saving from pooling the instances on shared hosts.
    """
    period = TimeRange.between(start, end)
    fetches = select_windows(
        Tables(spark, data_dir).monitoring_data, period, MEMORY_USED
    )
    peaks = fetches.select(
        *WINDOW_KEY,
        "fetch_id",
        aggregate_per_step(HOUR, F.array_max, period).alias("peaks"),
    )
    hour = shift_time(floor_time("window_start", HOUR), HOUR, F.col("number")).alias(
        "hour"
    )
    hourly_demand = (
        get_current_rows(peaks, WINDOW_KEY)
        .select(*WINDOW_KEY, F.posexplode("peaks").alias("number", "peak"))
        .filter(F.isnotnull("peak"))
        .groupBy(*INSTANCE_KEY, hour)
        .agg(F.max("peak").alias("demand"))
    )
    demand_aggregates = hourly_demand.groupingSets(
        [["account_id", "hour"], [*INSTANCE_KEY]], *INSTANCE_KEY, "hour"
    ).agg(
        F.when(F.grouping("hour") == 0, F.sum("demand")).alias("hour_demand"),
        F.when(F.grouping("hour") == 1, F.max("demand")).alias("instance_peak"),
    )
    peak_hour_sort_key = F.when(
        F.col("hour").isNotNull(), F.struct(-F.col("hour_demand"), "hour")
    )
    return demand_aggregates.groupBy("account_id").agg(
        F.count("instance_peak").alias("instances"),
        bytes_to_gib(F.max("hour_demand")).alias("coincident_gib"),
        F.min_by("hour", peak_hour_sort_key).alias("peak_hour"),
        bytes_to_gib(F.sum("instance_peak")).alias("separate_gib"),
    )


def find_type_changes(tables: Tables) -> DataFrame:
    """Return each instance's ``type`` changes, effective from ``ts``. Type fields may be null."""
    instances = resolve_links(tables.instances, "instance_type")
    fetches = attach_instance_type(
        get_latest_fetch(instances, [*RESOURCE_KEY, "fetched_at"]),
        tables.cloud_catalog,
        "memory_bytes",
    ).select(
        *RESOURCE_KEY,
        "fetched_at",
        F.struct("type.href", "type.memory_bytes").alias("type"),
    )

    def filter_changes(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_previous_type = groups.previous(
            df, ["fetched_at"], F.col("type"), "before"
        )
        return with_previous_type.filter(
            ~F.col("type").eqNullSafe(F.col("before"))
        ).drop("before")

    changes = apply_per_group(
        fetches, RESOURCE_KEY, filter_changes, census=tables.instances
    )
    return changes.withColumnsRenamed({"href": "instance_href", "fetched_at": "ts"})


def summarize_memory_segments(
    monitoring: DataFrame, changes: DataFrame, period: TimeRange
) -> DataFrame:
    """Aggregate memory readings into segments that start at ``ts`` and never span a type change.

    Only windows overlapping an hour with a change retain their raw points during deduplication to
    the latest fetch. If the period has too many changes to broadcast, the join shuffles the points
    once.
    """
    hour = floor_time("ts", HOUR)
    recent_changes = changes.filter(TimeRange(period.start - HOUR, period.end).holds())
    # The array size is bounded by the hours in the period, however often an instance changes.
    change_hours = recent_changes.groupBy(*INSTANCE_KEY).agg(
        F.collect_set(hour).alias("change_hours")
    )
    fetches = lookup(
        select_windows(monitoring, period, MEMORY_USED),
        broadcast_if_small(change_hours, recent_changes.count()),
        INSTANCE_KEY,
    )

    def overlaps_window(change_hour: Column) -> Column:
        return change_hour.between(floor_time("window_start", HOUR), last_point_time())

    def summarize_point(offset: Column, value: Column) -> Column:
        ts = shift_time("window_start", POINT_STEP, offset)
        return summarize_readings(F.array(value)).withField("ts", ts)

    values = readings(points_between(period.start, period.end), drop_zero=True)
    has_change_hours = F.size("change_hours") > 0
    clamped_start = F.greatest("window_start", F.lit(period.start))
    window_summaries = (
        fetches.withColumn("change_hours", F.filter("change_hours", overlaps_window))
        .withColumn("values", values)
        .withColumn(
            "whole", summarize_readings(F.col("values")).withField("ts", clamped_start)
        )
        .withColumn("variables_data", F.when(has_change_hours, F.col("variables_data")))
        .select(*WINDOW_KEY, "fetch_id", "change_hours", "whole", "variables_data")
    )
    point_summaries = F.zip_with(reading_offsets(period), values, summarize_point)
    summaries = F.when(has_change_hours, point_summaries).otherwise(F.array("whole"))
    # Readings in an hour without a change share a type, so they can be shuffled as one row.
    segment_start = F.when(
        F.array_contains("change_hours", hour), F.col("ts")
    ).otherwise(hour)
    return (
        get_current_rows(window_summaries, WINDOW_KEY)
        .select(*INSTANCE_KEY, "change_hours", F.inline(summaries))
        .filter(F.col("count") > 0)
        .groupBy(*INSTANCE_KEY, segment_start.alias("ts"))
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "total")),
            F.max("max").alias("max"),
        )
    )


def memory_by_type_in_force(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
) -> DataFrame:
    """Compute memory utilization against the instance type in effect at each reading."""
    tables = Tables(spark, data_dir)
    period = TimeRange.between(start, end)
    changes = materialize(find_type_changes(tables))
    segments = summarize_memory_segments(tables.monitoring_data, changes, period)
    capacity = F.max("type.memory_bytes")
    return (
        as_of_join(segments, changes, INSTANCE_KEY, "ts", "type")
        .filter(F.col("type.memory_bytes").isNotNull())
        .groupBy(*INSTANCE_KEY, F.col("type.href").alias("type_href"))
        .agg(
            F.sum("count").alias("readings"),
            percent(F.sum("total") / F.sum("count"), capacity).alias("memory_avg"),
            percent(F.max("max"), capacity).alias("memory_max"),
        )
    )


def memory_growth_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
    project_to: Instant | None = None,
    min_days: int = 3,
) -> DataFrame:
    """Fit a linear regression to each instance's memory usage to detect leaks and forecast demand.

    Usage is extrapolated to ``project_to``, which defaults to 30 days after ``end``.
    """
    period = TimeRange.between(start, end)
    target_time = (
        period.end + 30 * DAY if project_to is None else parse_instant(project_to)
    )
    windows = get_latest_windows(
        Tables(spark, data_dir).monitoring_data, period, MEMORY_USED
    )
    used_gib = bytes_to_gib(F.col("value"))
    days_from_target = elapsed(F.lit(target_time), "ts", DAY)
    is_constant = F.min("value") == F.max("value")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(used_gib, days_from_target))
    trends = (
        explode_points(windows, period)
        .filter(F.col("value") != 0)
        .groupBy(*INSTANCE_KEY)
        .agg(
            F.count("*").alias("readings"),
            slope.alias("gib_per_day"),
            (F.avg(used_gib) - slope * F.avg(days_from_target)).alias("projected_gib"),
            F.count_distinct(utc_day("ts")).alias("days"),
        )
    )
    return trends.filter(F.col("days") >= min_days).drop("days")
