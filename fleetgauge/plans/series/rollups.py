"""Rollups of measurements to coarser time grains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import defaults
from fleetgauge.functions.times import HOUR, MINUTE, floor_time
from fleetgauge.operators import samples
from fleetgauge.operators.grains import get_current_grains
from fleetgauge.operators.joins import union_with_label
from fleetgauge.operators.samples import AWS_NAMESPACES, AZURE_GUEST, in_namespace
from fleetgauge.parameters import Instant, parse_instant, parse_positive_days
from fleetgauge.runtime import resolve_output_folder
from fleetgauge.sinks.tables import write_table
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables


def counter_rollups(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Roll up raw Azure VM counters and write tables at one-minute and one-hour grains.

    The hourly rollup is built from the stored minute table, so the samples are read only once.
    """
    folder = resolve_output_folder(spark, output_dir)
    counters = Tables(spark, data_dir).cloud_samples.filter(in_namespace(AZURE_GUEST))
    statistics = samples.compute_period_statistics(counters, SERIES_KEY, MINUTE)
    by_minute = statistics.withColumnRenamed("period_start", "ts")
    minute_grains = write_table(by_minute, folder, "minute_grains")
    by_hour = samples.combine_statistics(
        minute_grains, [*SERIES_KEY, floor_time("ts", HOUR).alias("ts")]
    )
    hour_grains = write_table(by_hour, folder, "hour_grains")
    return union_with_label({"PT1M": minute_grains, "PT1H": hour_grains}, "grain")


def datapoint_period_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: Instant = defaults.START,
    period_days: int = defaults.PERIOD_DAYS,
) -> DataFrame:
    """Aggregate daily AWS datapoints into longer periods, for history without raw samples.

    Averages are weighted by sample count. Periods are aligned to ``origin`` and extend both before
    and after it.
    """
    is_valid = F.col("total").isNotNull() & (F.col("sample_count") > 0)
    grains = get_current_grains(
        Tables(spark, data_dir).metric_grains, in_namespace(*AWS_NAMESPACES) & is_valid
    )
    period_start = floor_time(
        "ts", parse_positive_days(period_days), parse_instant(origin)
    )
    periods = samples.combine_statistics(
        grains.withColumnRenamed("sample_count", "samples"),
        [*SERIES_KEY, period_start.alias("period_start")],
    )
    return periods.select(
        *SERIES_KEY, "period_start", "samples", "total", "average", "maximum", "minimum"
    )
