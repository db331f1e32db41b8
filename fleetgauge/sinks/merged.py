"""A partitioned, merge-on-read Parquet table with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from fleetgauge.folders import StorageDirectory

# Compact a partition once its deltas reach this fraction of its base size, or this count.
MAX_PENDING_SHARE = 0.5
MAX_PENDING_UPDATES = 32

_PARTITION_COLUMN = "part"


def expand_day_partitions(
    days: Iterable[date | str], before: int = 0, after: int = 0
) -> list[date]:
    """Return the given days plus the ``before`` preceding and ``after`` following days of each."""
    ordinals = [date.fromisoformat(str(day)).toordinal() for day in days]
    expanded = {
        ordinal + offset for ordinal in ordinals for offset in range(-before, after + 1)
    }
    return [date.fromordinal(ordinal) for ordinal in sorted(expanded)]


@dataclass(frozen=True)
class _TableVersion:
    """Version manifest listing each partition's base directory, then its delta directories."""

    number: int = 0
    schema: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    changed: list[str] = field(default_factory=list)
    batch_id: int | None = None


class MergedTable:
    """A single-writer, merge-on-read table in which ``combine`` reduces rows to one per key.

    Updates are stored as per-partition deltas and merged on read until they reach a compaction
    threshold, so a few late-arriving rows do not force a rewrite of a whole day. Every write goes
    to a new directory and is committed by publishing a small version manifest, so a job that fails
    at any point leaves the previous version intact. Each file is sorted by the columns in
    ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
        order: Sequence[str] = (),
    ):
        self.partition = partition
        self._combine = combine
        self._order = order
        self._spark = spark
        self._data = f"{path}/data"
        self._versions = StorageDirectory(spark, f"{path}/versions")
        self._last_number = 0

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest().number > 0

    def version(self) -> int:
        """Return the latest version number, which equals the number of commits."""
        return self._latest().number

    def partitions(self) -> list[str]:
        """List the names of the non-empty partitions."""
        return list(self._latest().folders)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to ``partitions``."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self._data}")
        return self._rows(
            version, version.folders if partitions is None else map(str, partitions)
        )

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> list[str]:
        """Merge ``updates`` (one row per key) and return the names of the changed partitions.

        Repeating the last ``batch_id`` is a no-op, so even non-idempotent updates such as counter
        increments are safe when a stream replays a batch.
        """
        last = self._latest()
        if batch_id is not None and batch_id == last.batch_id:
            return last.changed
        delta_dirs = self._write(updates)
        updated_dirs = {
            name: last.folders.get(name, []) + dirs for name, dirs in delta_dirs.items()
        }
        version = self._next_version(
            last, updates, updated_dirs, changed=updated_dirs, batch_id=batch_id
        )
        if to_compact := [
            name for name, dirs in updated_dirs.items() if self._is_due(dirs)
        ]:
            compacted_dirs = self._write(self._rows(version, to_compact))
            retained_dirs = {
                name: dirs
                for name, dirs in version.folders.items()
                if name not in to_compact
            }
            version = replace(version, folders=retained_dirs | compacted_dirs)
        self._publish(version)
        return version.changed

    def overwrite(self, df: DataFrame, partitions: Collection[object]) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, clearing any that have none."""
        new_dirs = self._write(df.filter(self.partition.isin(list(partitions))))
        self._publish(
            self._next_version(self._latest(), df, new_dirs, set(map(str, partitions)))
        )

    def superseded_folders(self) -> list[str]:
        """List partition directories that the latest version does not reference.

        A retention policy may delete those that are older than any running reader or update.
        """
        referenced_dirs = {
            directory for dirs in self._latest().folders.values() for directory in dirs
        }
        return [
            f"{self._data}/{directory}"
            for write_id in StorageDirectory(self._spark, self._data).names()
            for (directory,) in self._partitions_of(write_id).values()
            if directory not in referenced_dirs
        ]

    def _rows(self, version: _TableVersion, partitions: Iterable[str]) -> DataFrame:
        def scan(folders: list[str]) -> DataFrame:
            paths = [f"{self._data}/{folder}" for folder in folders]
            return self._spark.read.schema(version.schema).parquet(*paths)

        partition_dirs = [
            version.folders.get(name, []) for name in sorted(set(partitions))
        ]
        compacted_df = scan([dirs[0] for dirs in partition_dirs if len(dirs) == 1])
        unmerged_dirs = [
            directory for dirs in partition_dirs if len(dirs) > 1 for directory in dirs
        ]
        return (
            compacted_df.unionByName(self._combine(scan(unmerged_dirs)))
            if unmerged_dirs
            else compacted_df
        )

    def _is_due(self, folders: list[str]) -> bool:
        if len(folders) == 1:
            return False
        base_size, *delta_sizes = (
            StorageDirectory(self._spark, f"{self._data}/{name}").size()
            for name in folders
        )
        return (
            sum(delta_sizes) >= MAX_PENDING_SHARE * base_size
            or len(delta_sizes) >= MAX_PENDING_UPDATES
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if self._order:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                _PARTITION_COLUMN, *self._order
            )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._data}/{write_id}"
        )
        return self._partitions_of(write_id)

    def _partitions_of(self, write_id: str) -> dict[str, list[str]]:
        return {
            entry.removeprefix(f"{_PARTITION_COLUMN}="): [f"{write_id}/{entry}"]
            for entry in StorageDirectory(
                self._spark, f"{self._data}/{write_id}"
            ).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        }

    @staticmethod
    def _next_version(
        last: _TableVersion,
        df: DataFrame,
        folders: dict[str, list[str]],
        changed: Collection[str],
        batch_id: int | None = None,
    ) -> _TableVersion:
        unchanged_dirs = {
            name: dirs for name, dirs in last.folders.items() if name not in changed
        }
        schema = df.schema.toNullable().toDDL()
        return _TableVersion(
            last.number + 1, schema, unchanged_dirs | folders, sorted(changed), batch_id
        )

    def _latest(self) -> _TableVersion:
        # Long-running streams create many versions, so list them only on the first lookup.
        if not self._last_number:
            version_names = [name for name in self._versions.names() if name.isdigit()]
            self._last_number = max(map(int, version_names), default=0)
        while self._versions.has(str(self._last_number + 1)):
            self._last_number += 1
        if not self._last_number:
            return _TableVersion()
        return _TableVersion(**json.loads(self._versions.read(str(self._last_number))))

    def _publish(self, version: _TableVersion) -> None:
        self._versions.publish(str(version.number), json.dumps(asdict(version)))
