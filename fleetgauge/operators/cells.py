"""Skew-aware aggregation of samples per cell, such as one hour of one series.

Duplicate samples match in every column, so one shuffle by cell serves both deduplication and
aggregation. That would send a skewed cell to a single task, so its samples are salted by sample ID.
Duplicates stay co-located, each salt is aggregated separately, and a second, small shuffle merges
the partial aggregates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.runtime import SHUFFLE_PARTITIONS_SETTING

# Buckets up to this size are cheap to process and never count as skewed, whatever their share.
MIN_SKEWED_SAMPLES = 5_000

# Use enough hash buckets per task that collisions between normal cells do not look like skew.
_BUCKETS_PER_TASK = 16

Aggregation = Callable[[DataFrame, Sequence[str]], DataFrame]


def _find_skewed_buckets(
    df: DataFrame, bucket: Column, num_partitions: int
) -> list[int]:
    """Return the buckets larger than both ``MIN_SKEWED_SAMPLES`` and half an average partition.

    There are always fewer than ``2 * num_partitions`` of them.
    """
    counts = df.groupBy(bucket.alias("slot")).count()
    with_total = counts.rollup("slot").agg(F.sum("count").alias("samples"))
    largest = with_total.orderBy(F.desc("samples"), "slot").take(2 * num_partitions + 1)
    return [
        row.slot
        for row in largest[1:]
        if row.samples
        > max(MIN_SKEWED_SAMPLES, largest[0].samples / (2 * num_partitions))
    ]


def repartition_by_sample_id(samples: DataFrame) -> DataFrame:
    """Repartition ``samples`` by ``sample_id`` without buffering them in the scan tasks.

    IDs are counted eagerly. Only skewed buckets are deduplicated before the shuffle, so that a
    heavily duplicated sample is still emitted only once per scan task.
    """
    num_partitions = int(samples.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    bucket = F.pmod(F.xxhash64("sample_id"), F.lit(_BUCKETS_PER_TASK * num_partitions))
    if skewed_buckets := _find_skewed_buckets(samples, bucket, num_partitions):
        deduplicated = samples.filter(bucket.isin(skewed_buckets)).distinct()
        samples = samples.filter(~bucket.isin(skewed_buckets)).unionByName(deduplicated)
    return samples.repartition("sample_id")


def split_by_key_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into non-skewed rows, repartitioned by ``keys``, and rows with skewed keys.

    Grouping the non-skewed rows by any superset of ``keys`` needs no further shuffle. Skewed rows
    are not repartitioned. Keys are counted eagerly, which affects only partitioning.
    """
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS_PER_TASK * num_partitions))
    is_skewed = bucket.isin(_find_skewed_buckets(df, bucket, num_partitions))
    # Co-located rows compress well, so partitions coalesced by shuffle size would be too large.
    return df.filter(~is_skewed).repartition(num_partitions, *keys), df.filter(
        is_skewed
    )


def aggregate_cells(
    samples: DataFrame,
    cell_keys: Sequence[str],
    summarize: Aggregation,
    combine: Aggregation,
) -> DataFrame:
    """Deduplicate ``samples``, which must have a ``sample_id``, and ``summarize`` them per cell.

    ``combine`` merges the partial aggregates of disjoint sets of samples. Cell sizes are counted
    eagerly, reading only ``cell_keys``. This affects only partitioning, never the result.
    """

    def summarize_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return summarize(df.repartition(*keys).distinct().drop("sample_id"), keys)

    num_partitions = int(samples.sparkSession.conf.get(SHUFFLE_PARTITIONS_SETTING))
    num_buckets = F.lit(_BUCKETS_PER_TASK * num_partitions)
    bucket = F.pmod(F.xxhash64(*cell_keys), num_buckets)
    skewed_buckets = _find_skewed_buckets(samples, bucket, num_partitions)
    if not skewed_buckets:
        return summarize_distinct(samples, cell_keys)
    salted = samples.filter(bucket.isin(skewed_buckets)).withColumn(
        "salt", F.pmod(F.hash("sample_id"), num_buckets)
    )
    combined = combine(
        summarize_distinct(salted, [*cell_keys, "salt"]).drop("salt"), cell_keys
    )
    return summarize_distinct(
        samples.filter(~bucket.isin(skewed_buckets)), cell_keys
    ).unionByName(combined)
