"""Deduplicate samples across micro-batches with a persistent ledger of sample IDs.

Duplicates can arrive arbitrarily late, so IDs cannot be expired by a watermark and the state store
would grow without bound. IDs are appended to a plain Parquet table instead, partitioned by the
time they were first received. A duplicate has the same ``received_at`` as the original, so a batch
reads only the partitions that match its own rows, regardless of history size.

Every batch adds a file to its hourly partition. After enough writes, the partition is compacted
into a new directory, its next *generation*, which later batches use instead. Entries are treated
as a set, so compaction and appends are idempotent. A compacted generation is used only once its
completion marker has been written.
"""

import re
from collections import Counter
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.functions.times import HOUR, to_micros
from fleetgauge.operators.joins import broadcast_if_small
from fleetgauge.runtime import materialize

MAX_WRITES_PER_FOLDER = 16

# A backfill with more than this many hours in one day writes them to one partition, sorted by hour.
_MAX_HOURLY_PARTITIONS = 3
_WHOLE_DAY = -1

_SCHEMA = "sample_id bigint, received bigint, batch bigint, day bigint, hour string"
_COMPACTION_MARKER = "_PACKED"

# (epoch day, epoch hour), or (epoch day, ``_WHOLE_DAY``) for a daily partition.
_Partition = tuple[int, int]


def _hour_received() -> Column:
    return F.floor(F.unix_micros("received_at") / to_micros(HOUR))


def _collect_received_hours(batch: DataFrame) -> list[int]:
    return [hour for (hour,) in batch.select(_hour_received()).distinct().collect()]


def _format_partition_label(hour: int, generation: int) -> str:
    return f"{hour}g{generation}" if generation else str(hour)


class SampleLedger:
    """Single-writer log of each delivery's ``sample_id``, ``received`` hour and ``batch``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def entries(self, hours: Collection[int]) -> DataFrame:
        """Read the entries for the given epoch hours without listing other days' directories."""
        partitions = {
            (hour // 24, part) for hour in hours for part in (hour, _WHOLE_DAY)
        }
        return self._scan(self._current(partitions)).filter(
            F.col("received").isin(list(hours))
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Append a batch and compact any of its partitions that have reached the write limit."""
        hours = _collect_received_hours(batch)
        hours_per_day = Counter(hour // 24 for hour in hours)
        whole_days = [
            day
            for day, count in hours_per_day.items()
            if count > _MAX_HOURLY_PARTITIONS
        ]
        partitions = {
            (hour // 24, _WHOLE_DAY if hour // 24 in whole_days else hour)
            for hour in hours
        }
        current = self._current(partitions)
        to_compact = {
            part: gen for part, gen in current.items() if self._is_due(part, gen)
        }
        targets = {
            part: current.get(part, 0) + (part in to_compact) for part in partitions
        }

        received_hour = _hour_received()
        day = F.floor(received_hour / 24)
        hour = F.when(day.isin(whole_days), _WHOLE_DAY).otherwise(received_hour)
        entries = batch.select(
            "sample_id",
            received_hour.alias("received"),
            F.lit(batch_id).cast("long").alias("batch"),
            day.alias("day"),
            hour.cast("string").alias("hour"),
        )
        if to_compact:
            existing = self._scan(to_compact).withColumn(
                "hour", F.substring_index("hour", "g", 1)
            )
            entries = entries.unionByName(existing)
        self._append(entries, targets)
        for part in to_compact:
            self._folder(part, targets[part]).write(_COMPACTION_MARKER)

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction, for use by a retention policy."""
        names = StorageDirectory(self._spark, self._path).names()
        stored = self._stored(
            {int(name[4:]) for name in names if name.startswith("day=")}
        )
        current = self._current({part for part, _ in stored})
        return [self._path_of(part, gen) for part, gen in stored if gen < current[part]]

    def _append(
        self, entries: DataFrame, generations: Mapping[_Partition, int]
    ) -> None:
        labels = [
            F.when(
                (F.col("day") == day) & (F.col("hour") == str(hour)),
                _format_partition_label(hour, generation),
            )
            for (day, hour), generation in generations.items()
            if generation
        ]
        labeled = entries.withColumn("hour", F.coalesce(*labels, "hour"))
        rebalanced = labeled.hint("rebalance", "day", "hour")
        sorted_entries = rebalanced.sortWithinPartitions("day", "hour", "received")
        sorted_entries.write.partitionBy("day", "hour").mode("append").parquet(
            self._path
        )

    def _path_of(self, part: _Partition, generation: int) -> str:
        day, hour = part
        return (
            f"{self._path}/day={day}/hour={_format_partition_label(hour, generation)}"
        )

    def _folder(self, part: _Partition, generation: int) -> StorageDirectory:
        return StorageDirectory(self._spark, self._path_of(part, generation))

    def _stored(self, days: Collection[int]) -> list[tuple[_Partition, int]]:
        """List all (partition, generation) pairs for the given days, including incomplete ones."""
        return [
            ((day, int(match[1])), int(match[2] or 0))
            for day in days
            for name in StorageDirectory(self._spark, f"{self._path}/day={day}").names()
            if (match := re.fullmatch(r"hour=(-?\d+)(?:g(\d+))?", name))
        ]

    def _current(self, partitions: Collection[_Partition]) -> dict[_Partition, int]:
        """Return the latest complete generation of each requested partition that exists."""
        current = {}
        for part, generation in sorted(
            self._stored({day for day, _ in partitions}), reverse=True
        ):
            if part in partitions and part not in current:
                if not generation or self._folder(part, generation).has(
                    _COMPACTION_MARKER
                ):
                    current[part] = generation
        return current

    def _is_due(self, part: _Partition, generation: int) -> bool:
        """Return whether the partition needs compaction.

        Counts writes rather than files, since even a compacted partition may have many files.
        """
        names = " ".join(self._folder(part, generation).names())
        return (
            len(set(re.findall(r"part-\d+-([0-9a-f-]{36})", names)))
            >= MAX_WRITES_PER_FOLDER
        )

    def _scan(self, generations: Mapping[_Partition, int]) -> DataFrame:
        paths = [self._path_of(*item) for item in generations.items()]
        return (
            self._spark.read.schema(_SCHEMA)
            .option("basePath", self._path)
            .parquet(*paths)
        )


def record_samples(batch: DataFrame, batch_id: int, path: str) -> None:
    """Record a batch in the ledger at ``path``. Safe to retry."""
    SampleLedger(batch.sparkSession, path).add(batch, batch_id)


def drop_seen_samples(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Drop samples that an earlier batch recorded in the ledger at ``path``.

    The batch's own entries are ignored, so a replay returns the same result. Duplicates within the
    batch are kept. Only IDs are shuffled, unless there are too many duplicates to broadcast.
    """
    if batch_id <= 0:
        return batch
    seen = SampleLedger(batch.sparkSession, path).entries(
        _collect_received_hours(batch)
    )
    seen = seen.filter(F.col("batch") < batch_id)
    seen_ids, incoming_ids = (df.select("sample_id").distinct() for df in (seen, batch))
    duplicates = materialize(seen_ids.join(incoming_ids, "sample_id"))
    return batch.join(
        broadcast_if_small(duplicates, duplicates.count()), "sample_id", "left_anti"
    )
