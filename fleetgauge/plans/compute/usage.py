"""Instance running time per account, for chargeback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.quantities import bytes_to_gib
from fleetgauge.functions.resources import equals_ignoring_case, is_true, get_link_href
from fleetgauge.functions.times import DAY, HOUR, to_micros
from fleetgauge.operators.current import get_first_row_per_key
from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.operators.instances import attach_instance_type
from fleetgauge.operators.intervals import split_at_midnight
from fleetgauge.parameters import Instant, TimeRange, parse_day
from fleetgauge.runtime import resolve_output_folder
from fleetgauge.sinks.tables import overwrite_day_partitions
from fleetgauge.sources.schemas import CLOUD_KEY, RESOURCE_KEY
from fleetgauge.sources.tables import Tables


def get_running_intervals(
    instances: DataFrame, period: TimeRange, *extra_columns: str
) -> DataFrame:
    """Return each instance's running intervals (``started``, ``ended``) with its cloud and type.

    Intervals are clipped to ``period``. A fetch is valid until the instance's next fetch. Earlier
    fetches are clamped to the period start, so only the latest of them is shuffled. Any
    ``extra_columns`` are passed through.
    """
    output_columns = (
        *CLOUD_KEY,
        "href",
        "instance_type_link",
        *extra_columns,
        "started",
    )
    fetches = instances.filter(F.col("fetched_at") < period.end)
    snapshots = fetches.withColumns(
        {
            "started": F.greatest("fetched_at", F.lit(period.start)),
            "running": equals_ignoring_case("state", "operational"),
            "instance_type_link": get_link_href("instance_type"),
        }
    )
    states = get_first_row_per_key(
        snapshots, [*RESOURCE_KEY, "started"], F.desc("fetched_at"), F.desc("fetch_id")
    )

    def build_intervals(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        intervals = groups.previous(
            df, [-F.unix_micros("started")], F.col("started"), "ended"
        )
        ended = F.coalesce("ended", F.lit(period.end)).alias("ended")
        return intervals.filter("running").select(*output_columns, ended)

    return apply_per_group(
        states.select(*output_columns, "running"),
        RESOURCE_KEY,
        build_intervals,
        census=fetches,
    )


def compute_daily_usage(tables: Tables, period: TimeRange) -> DataFrame:
    """Aggregate running instance counts, hours, core-hours and GiB-hours per cloud and day."""
    intervals = get_running_intervals(tables.instances, period).filter(
        "started < ended"
    )
    duration_micros = F.sum(F.unix_micros("ended") - F.unix_micros("started")).alias(
        "span"
    )
    daily_groups = split_at_midnight(intervals).groupBy(
        *CLOUD_KEY, "href", "instance_type_link", "day"
    )
    with_type = attach_instance_type(
        daily_groups.agg(duration_micros),
        tables.cloud_catalog,
        "cpu_count",
        "memory_bytes",
    )
    cores = F.col("type.cpu_count")
    memory_gib = bytes_to_gib(F.col("type.memory_bytes"))
    has_known_size = is_true((cores > 0) & memory_gib.isNotNull())

    def sum_hours(condition: Column, weight: Column | int = 1) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition, F.col("span") / to_micros(HOUR) * weight))
        )

    return with_type.groupBy(*CLOUD_KEY, "day").agg(
        F.count_distinct("href").alias("instances"),
        (F.sum("span") / to_micros(HOUR)).alias("hours"),
        sum_hours(has_known_size, cores).alias("core_hours"),
        sum_hours(has_known_size, memory_gib).alias("gib_hours"),
        sum_hours(~has_known_size).alias("unsized_hours"),
    )


def instance_usage_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Instant = defaults.START,
    end: Instant = defaults.END,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the hours, core-hours and GiB-hours used per account, cloud and day.

    Day partitions from ``start`` to ``end`` (exclusive) are overwritten and returned; other
    partitions are preserved. Time on a type with unknown cores or memory counts as
    ``unsized_hours``.
    """
    period = TimeRange.between(parse_day(start), parse_day(end))
    days = [
        period.start.date() + n * DAY for n in range((period.end - period.start).days)
    ]
    path = f"{resolve_output_folder(spark, output_dir)}/instance_usage.parquet"
    usage = compute_daily_usage(Tables(spark, data_dir), period)
    overwrite_day_partitions(usage.hint("rebalance", "day"), path, "day", days)
    stored_usage = spark.read.schema(usage.schema).parquet(path)
    return stored_usage.filter(F.col("day").isin(days)).select(usage.columns)
