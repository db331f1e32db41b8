"""Filter and deduplicate raw metric samples, and aggregate them as cloud providers would."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import EPOCH, HOUR, MINUTE, floor_time
from fleetgauge.operators.cells import repartition_by_sample_id, aggregate_cells
from fleetgauge.operators.current import get_current_rows
from fleetgauge.parameters import ParameterError

AZURE_GUEST = "Azure/Guest"
AWS_EC2 = "AWS/EC2"
AWS_WORKSPACES = "AWS/WorkSpaces"
AWS_NAMESPACES = (AWS_EC2, AWS_WORKSPACES)

CPU_UTILIZATION = "CPUUtilization"
USER_CONNECTED = "UserConnected"

# Time grains that VM counters are rolled up to, keyed by ISO 8601 duration.
GRAINS = {"PT1M": MINUTE, "PT1H": HOUR}

STATISTICS = ("samples", "average", "total", "maximum", "minimum")


def grain_length(grain: str) -> timedelta:
    """Return the duration of a named time grain."""
    if grain not in GRAINS:
        raise ParameterError(
            f"the grain must be one of {', '.join(GRAINS)}, not {grain!r}"
        )
    return GRAINS[grain]


def in_namespace(*namespaces: str) -> Column:
    """Check whether a sample or rollup belongs to one of the given namespaces."""
    return F.col("namespace").isin(*namespaces)


def is_ec2_cpu() -> Column:
    """Check whether a sample or rollup measures EC2 CPU utilization."""
    return in_namespace(AWS_EC2) & (F.col("metric") == CPU_UTILIZATION)


def is_workspace_usage_metric() -> Column:
    """Check whether a sample belongs to the WorkSpaces ``UserConnected`` metric."""
    return in_namespace(AWS_WORKSPACES) & (F.col("metric") == USER_CONNECTED)


def is_user_connected() -> Column:
    """Check whether a sample shows a user connected to a virtual desktop."""
    return is_workspace_usage_metric() & (F.col("value") > 0)


def has_value() -> Column:
    """Check whether a sample has a non-null value."""
    return F.col("value").isNotNull()


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by ``sample_id``.

    Repartition first so that the sort runs after the shuffle. Decoded rows are about 20 times
    their Parquet size, which is too large to sort in a task that reads a whole input split.
    """
    return get_current_rows(repartition_by_sample_id(samples), ["sample_id"])


def deduplicate_non_null_samples(
    samples: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate non-null samples, selecting only ``sample_id``, ``columns`` and ``value``."""
    return deduplicate_samples(
        samples.filter(has_value()).select("sample_id", *columns, "value")
    )


def summarize(values: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute :data:`STATISTICS` for the ``value`` column per key."""
    return values.groupBy(*keys).agg(
        F.count("value").alias("samples"),
        F.try_divide(F.sum("value"), F.count("value")).alias("average"),
        F.sum("value").alias("total"),
        F.max("value").alias("maximum"),
        F.min("value").alias("minimum"),
    )


def combine_statistics(parts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Merge the :data:`STATISTICS` of disjoint sets of samples, weighting every sample equally."""
    return parts.groupBy(*keys).agg(
        F.sum("samples").alias("samples"),
        F.try_divide(F.sum("total"), F.sum("samples")).alias("average"),
        F.sum("total").alias("total"),
        F.max("maximum").alias("maximum"),
        F.min("minimum").alias("minimum"),
    )


def summarize_cells(samples: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute :data:`STATISTICS` of distinct samples per key, optimized for mostly small groups."""
    values = samples.filter(has_value()).select(*keys, "sample_id", "value")
    key_cols = values.columns[: len(keys)]
    return aggregate_cells(values, key_cols, summarize, combine_statistics)


def compute_period_statistics(
    samples: DataFrame,
    keys: Sequence[str],
    period_length: timedelta,
    origin: datetime = EPOCH,
) -> DataFrame:
    """Compute :data:`STATISTICS` per key and ``period_start``, with periods aligned to ``origin``.

    Periods of up to an hour need one shuffle, plus a second only for oversized groups. For longer
    periods, samples are deduplicated by ID and the few totals are merged from partial aggregates.
    """
    period_start = floor_time("ts", period_length, origin).alias("period_start")
    if period_length <= HOUR:
        return summarize_cells(samples, [*keys, period_start])
    return summarize(
        deduplicate_non_null_samples(samples, *keys, period_start),
        [*keys, "period_start"],
    )
