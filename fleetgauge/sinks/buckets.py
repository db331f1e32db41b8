"""Hash partitioning for tables that have no time column to partition by.

A key must always map to the same bucket, so the bucket count is set once and stored with the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.parameters import ParameterError
from fleetgauge.runtime import SHUFFLE_PARTITIONS_SETTING

BUCKETS_SETTING = "spark.fleetgauge.tableBuckets"

# The default bucket count scales with the shuffle partition count, which tracks the input size.
PARTITIONS_PER_BUCKET = 64
MIN_BUCKETS = 16
MAX_BUCKETS = 1024

# Bucket count for existing tables that were written without bucket metadata.
_FALLBACK_BUCKET_COUNT = 16
_METADATA_NAME = "_buckets"


def _choose_bucket_count(spark: SparkSession) -> int:
    configured = spark.conf.get(BUCKETS_SETTING, None)
    if configured is None:
        scaled_count = (
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)) // PARTITIONS_PER_BUCKET
        )
        return min(max(scaled_count, MIN_BUCKETS), MAX_BUCKETS)
    if not configured.isdecimal() or int(configured) < 1:
        raise ParameterError(
            f"{BUCKETS_SETTING} must be a positive whole number, not {configured!r}"
        )
    return int(configured)


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning scheme for one table, or for several that are updated together."""

    count: int

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, marker_paths: Iterable[str] = ("versions",)
    ) -> HashBuckets:
        """Load the bucketing scheme for the table at ``path``, initializing it on first use.

        The table is considered to exist if any of ``marker_paths`` is present under ``path``.
        Opening an existing table writes nothing and ignores the configured bucket count.
        """
        table_dir = StorageDirectory(spark, path)
        table_exists = any(map(table_dir.has, marker_paths))
        if not table_dir.has(_METADATA_NAME):
            if table_exists:
                return cls(_FALLBACK_BUCKET_COUNT)
            with suppress(FileExistsError):
                table_dir.publish(_METADATA_NAME, str(_choose_bucket_count(spark)))
        return cls(int(table_dir.read(_METADATA_NAME)))

    def of(self, *keys: str) -> Column:
        """Return an expression that hashes the ``keys`` columns to a bucket ID."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.count))
