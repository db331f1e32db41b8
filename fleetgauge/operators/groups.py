"""Exact ranks, running sums, previous values and quantiles in groups of any size.

A window function sends each group to one task. That is fastest for normal groups but does not
scale to a group with a large share of the table. :func:`apply_per_group` therefore measures group
sizes first, and runs the same computation with two strategies: :class:`WholeGroups` for normal
groups and :class:`SlicedGroups`, which distributes a group across many tasks, for skewed ones.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.operators.current import get_current_rows
from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import SHUFFLE_PARTITIONS_SETTING, materialize

MAX_GROUP_ROWS_SETTING = "spark.fleetgauge.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

# Skewed groups are selected by a list of key hashes. Above this many, all groups are sliced.
MAX_LISTED_GROUPS = 10_000

Order = Sequence[Column | str]


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _nearest_rank(count: Column, percentile: int) -> Column:
    return F.call_function("div", count * percentile + 99, F.lit(100))


class OrderedGroups(ABC):
    """Order-dependent operations within groups defined by non-null ``keys``.

    An ``order`` is a list of ascending sort expressions that leaves no ties within a group.
    """

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def without_copies(self, df: DataFrame, identity: str) -> DataFrame:
        """Deduplicate rows by the ``identity`` column."""

    @abstractmethod
    def running_sum(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        """Add the running sum of non-null ``value``, and the group total as ``<name>_total``."""

    @abstractmethod
    def previous(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        """Add the last non-null ``value`` before each row."""

    @abstractmethod
    def quantiles(
        self, df: DataFrame, values: Column, percentiles: Sequence[int]
    ) -> DataFrame:
        """Return each group's ``count`` and ``p<percentile>`` over the elements of ``values``.

        A quantile is the value at rank ``ceil(percentile * count / 100)``, without interpolation.
        """

    @abstractmethod
    def with_median(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the group's lower median of ``column``, and its size as ``<name>_count``."""

    def numbered(self, df: DataFrame, order: Order, name: str) -> DataFrame:
        """Add a 1-based row number, and the group size as ``<name>_total``."""
        return self.running_sum(df, order, F.lit(1), name)


class WholeGroups(OrderedGroups):
    """Each group is handled by one task, and consecutive operations share one shuffle."""

    def without_copies(self, df: DataFrame, identity: str) -> DataFrame:
        previous_id = F.lag(identity).over(
            Window.partitionBy(*self.keys).orderBy(identity)
        )
        flagged = df.withColumn("copy", previous_id.eqNullSafe(F.col(identity)))
        return flagged.filter(~F.col("copy")).drop("copy")

    def running_sum(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        preceding = _preceding_rows_window(self.keys, order)
        group_window = preceding.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_total = F.zeroifnull(F.sum(value).over(preceding)) + value
        return df.withColumns(
            {name: running_total, f"{name}_total": F.sum(value).over(group_window)}
        )

    def previous(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        return df.withColumn(
            name, F.last(value, True).over(_preceding_rows_window(self.keys, order))
        )

    def quantiles(
        self, df: DataFrame, values: Column, percentiles: Sequence[int]
    ) -> DataFrame:
        sorted_values = F.sort_array(F.flatten(F.collect_list(values))).alias(
            "in_order"
        )
        count = F.size("in_order").cast("long")
        quantile_cols = [
            F.get("in_order", (_nearest_rank(count, percentile) - 1).cast("int")).alias(
                f"p{percentile}"
            )
            for percentile in percentiles
        ]
        grouped = df.groupBy(*self.keys).agg(sorted_values).filter(count > 0)
        return grouped.select(*self.keys, count.alias("count"), *quantile_cols)

    def with_median(self, df: DataFrame, column: str, name: str) -> DataFrame:
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
        group_window = Window.partitionBy(*self.keys)
        count = F.count(column).over(group_window)
        return df.withColumns({name: median.over(group_window), f"{name}_count": count})


class SlicedGroups(OrderedGroups):
    """Groups are range-partitioned into slices, each combined with the preceding slices' result."""

    def without_copies(self, df: DataFrame, identity: str) -> DataFrame:
        return materialize(get_current_rows(df, [identity]))

    def running_sum(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        sliced, slice_keys = self._slice(df, order)
        slice_sums = sliced.groupBy(*slice_keys).agg(F.sum(value).alias("slice_sum"))
        slice_offsets = slice_sums.select(
            *slice_keys,
            F.sum("slice_sum")
            .over(_preceding_rows_window(self.keys, ["slice"]))
            .alias("carried"),
            F.sum("slice_sum")
            .over(Window.partitionBy(*self.keys))
            .alias(f"{name}_total"),
        )
        local_sum = (
            F.zeroifnull(F.sum(value).over(_preceding_rows_window(slice_keys, order)))
            + value
        )
        joined = sliced.join(slice_offsets, slice_keys)
        return joined.withColumn(name, F.zeroifnull("carried") + local_sum).drop(
            "slice", "carried"
        )

    def previous(
        self, df: DataFrame, order: Order, value: Column, name: str
    ) -> DataFrame:
        sliced, slice_keys = self._slice(df, order)
        last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))
        last_per_slice = sliced.groupBy(*slice_keys).agg(last_value.alias("slice_last"))
        preceding_last = F.last("slice_last", True).over(
            _preceding_rows_window(self.keys, ["slice"])
        )
        joined = sliced.join(
            last_per_slice.select(*slice_keys, preceding_last.alias("carried")),
            slice_keys,
        )
        local_last = F.last(value, True).over(_preceding_rows_window(slice_keys, order))
        return joined.withColumn(name, F.coalesce(local_last, "carried")).drop(
            "slice", "carried"
        )

    def quantiles(
        self, df: DataFrame, values: Column, percentiles: Sequence[int]
    ) -> DataFrame:
        exploded = df.select(*self.keys, F.explode(values).alias("number"))
        histogram = materialize(exploded.groupBy(*self.keys, "number").count())
        ranked = self.running_sum(histogram, ["number"], F.col("count"), "rank")

        def compute_quantile(percentile: int) -> Column:
            meets_rank = F.col("rank") >= _nearest_rank(F.col("rank_total"), percentile)
            return F.min(F.when(meets_rank, F.col("number"))).alias(f"p{percentile}")

        count = F.max("rank_total").alias("count")
        return ranked.groupBy(*self.keys).agg(
            count, *map(compute_quantile, percentiles)
        )

    def with_median(self, df: DataFrame, column: str, name: str) -> DataFrame:
        medians = self.quantiles(df, F.array(column), [50])
        return lookup(df, medians.toDF(*self.keys, f"{name}_count", name), self.keys)

    def _slice(self, df: DataFrame, order: Order) -> tuple[DataFrame, list[str]]:
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
        partitioned = df.repartitionByRange(num_partitions, *self.keys, *order)
        # Range bounds are sampled, so materialize the slices to keep them stable on executor loss.
        sliced = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
        return sliced, [*self.keys, "slice"]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, OrderedGroups], DataFrame],
    census: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Run ``compute(df, groups)`` with the strategy that suits each group's size.

    Group sizes are computed eagerly, from ``census`` if given: any cheaper DataFrame with the same
    keys that does not underestimate them, such as the table before deduplication. Each of its rows
    counts as ``weight`` rows. The size estimate affects only performance, never the result.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    key_hash = F.xxhash64(*keys)
    size = F.sum(F.lit(1) if weight is None else weight).alias("size")
    group_sizes = (
        (df if census is None else census).groupBy(key_hash.alias("key_hash")).agg(size)
    )
    skewed_groups = group_sizes.filter(F.col("size") > max_rows).take(
        MAX_LISTED_GROUPS + 1
    )
    if not skewed_groups:
        return compute(df, WholeGroups(keys))
    if len(skewed_groups) > MAX_LISTED_GROUPS:
        return compute(df, SlicedGroups(keys))
    is_skewed = key_hash.isin([group.key_hash for group in skewed_groups])
    non_skewed = compute(df.filter(~is_skewed), WholeGroups(keys))
    return non_skewed.unionByName(compute(df.filter(is_skewed), SlicedGroups(keys)))


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    name: str,
    ties: Order = (),
) -> DataFrame:
    """Add the column ``name`` from the group's latest event at or before each row's ``at``.

    Both sides are unioned and forward-filled in one ordered pass, so the cost is the sum of their
    sizes rather than the product. Events must be unique per group and ``at`` and have a non-null
    ``name``. Rows that share an ``at`` need tie-breakers in ``ties``.
    """
    is_left_row = F.col(name).isNull()

    def forward_fill(merged: DataFrame, groups: OrderedGroups) -> DataFrame:
        filled = groups.previous(
            merged, [at, is_left_row, *ties], F.col(name), "in_force"
        )
        return filled.filter(is_left_row).select(
            *df.columns, F.col("in_force").alias(name)
        )

    unioned = df.unionByName(events.select(*keys, at, name), allowMissingColumns=True)
    return apply_per_group(materialize(unioned), keys, forward_fill)
