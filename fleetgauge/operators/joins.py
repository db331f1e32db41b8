"""Many-to-one joins that tolerate key skew on the many side."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.sources.schemas import CLOUD_KEY

# This many narrow rows take tens of MB on each executor.
MAX_BROADCAST_ROWS = 250_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if their known ``count`` is within the limit."""
    return F.broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows ahead of a join to ``keys``, if a broadcast can avoid the shuffle."""
    if keys.count() > MAX_BROADCAST_ROWS:
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, which should be narrow and already materialized."""
    return rows.join(broadcast_if_small(keys, keys.count()), keys.columns, "left_semi")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` so that adaptive query execution can always split a hot key.

    Spark broadcasts ``table`` if its measured size is small. Otherwise it splits skewed partitions,
    but only if both sides read directly from a shuffle that nothing downstream reuses. An adjacent
    aggregation on the same keys breaks that condition. Adding a hash to the join keys gives the
    join its own shuffles and lets a downstream aggregation benefit from partial aggregation.
    """
    key_hash = F.xxhash64(*keys)
    rows = rows.withColumn("key_hash", key_hash)
    table = table.withColumn("key_hash", key_hash)
    return rows.join(table, ["key_hash", *keys], how).drop("key_hash")


def join_link_target(
    rows: DataFrame, link_col: str, targets: DataFrame, name: str, *fields: str
) -> DataFrame:
    """Add the ``targets`` row referenced by the href in ``link_col`` as the struct ``name``.

    Links match case-insensitively within the same account and cloud, and ties go to the smallest
    href. The struct contains ``href`` and ``fields``, and is null if no target matches.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*CLOUD_KEY, "link_key").orderBy("href")
    )
    candidates = targets.withColumn("link_key", F.lower("href")).withColumn(
        "place", row_number
    )
    unique_targets = candidates.filter(F.col("place") == 1).select(
        *CLOUD_KEY, "link_key", F.struct("href", *fields).alias(name)
    )
    keyed = rows.withColumn("link_key", F.lower(link_col))
    return lookup(keyed, unique_targets, [*CLOUD_KEY, "link_key"]).drop("link_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    """Union the ``columns`` (default: all) of each DataFrame, adding its name as ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), *(columns or df.columns))
        for name, df in dfs_by_name.items()
    )
