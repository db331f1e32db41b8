"""Metric grains: statistics pre-aggregated by the provider per minute or per day."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.cells import split_by_key_skew
from fleetgauge.operators.current import get_latest_fetch
from fleetgauge.sources.schemas import SERIES_KEY

GRAIN = (*SERIES_KEY, "ts")

# Keywords used to infer a standard counter's role from its name, in matching order.
ROLE_KEYWORDS = {
    "cpu": ("processor",),
    "available_memory": ("memory", "available"),
    "used_memory": ("memory",),
}


def get_current_grains(grains: DataFrame, condition: Column | None = None) -> DataFrame:
    """Return the latest revision of each grain, if that revision satisfies ``condition``.

    Filters on a grain's resource, metric or time can be applied beforehand. Any other filter must
    go in ``condition``, or a superseded revision could be returned when the latest is filtered out.
    """
    if condition is None:
        return get_latest_fetch(grains, GRAIN)
    return (
        get_latest_fetch(grains.withColumn("wanted", condition), GRAIN)
        .filter("wanted")
        .drop("wanted")
    )


def current_grains_by_series(grains: DataFrame) -> DataFrame:
    """Apply :func:`get_current_grains` to stored ``grains`` that are clustered by series.

    The input is read twice. Each series is shuffled to one partition, so its long name compresses
    to almost nothing. Only series too large for one task are partitioned by grain instead, and
    deduplicated before the shuffle.
    """
    non_skewed, skewed = split_by_key_skew(grains, SERIES_KEY)
    return get_current_grains(non_skewed).unionByName(get_current_grains(skewed))


def mean_of_averages(skip_null: bool = False) -> Column:
    """Return the mean of the grain averages, treating nulls as 0 unless ``skip_null`` is set."""
    return F.avg("average" if skip_null else F.zeroifnull("average"))


def classify_metric_role(metric: Column | str) -> Column:
    """Infer an Azure counter's role from the keywords in its name."""
    contains = F.lower(metric).contains
    roles = (
        F.when(reduce(and_, map(contains, keywords)), role)
        for role, keywords in ROLE_KEYWORDS.items()
    )
    return F.coalesce(*roles, F.lit("other"))
