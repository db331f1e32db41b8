"""A table that supports upserts and deletes by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.current import get_first_row_per_key
from fleetgauge.sinks.merged import MergedTable


class KeyedTable:
    """A :class:`MergedTable` that keeps the latest revision of each key.

    A revision writes only the supplied records. Deletes are stored as tombstones, which are removed
    along with the deleted records when their partition is next compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column, keys: Sequence[str]
    ):
        def get_latest_records(revisions: DataFrame) -> DataFrame:
            # The input has every revision of its partitions, so dropping tombstones cannot restore old rows.
            return get_first_row_per_key(revisions, keys, F.desc("revision")).filter(
                ~F.col("withdrawn")
            )

        self._revisions = MergedTable(spark, path, partition, get_latest_records)

    def exists(self) -> bool:
        """Return whether any revision has been committed."""
        return self._revisions.exists()

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current, non-deleted records, optionally limited to ``partitions``."""
        active_df = self._revisions.read(partitions).filter(~F.col("withdrawn"))
        return active_df.drop("withdrawn", "revision")

    def superseded_folders(self) -> list[str]:
        """List directories that a retention policy may delete once no reader uses them."""
        return self._revisions.superseded_folders()

    def revise(self, updates: DataFrame, revision: int | None = None) -> None:
        """Idempotently upsert ``updates`` (one row per key), deleting keys flagged ``withdrawn``.

        Streaming writers number revisions by batch. Otherwise ``revision`` defaults to the table version.
        """
        revision = self._revisions.version() if revision is None else revision
        if not self._revisions.partitions():
            updates = updates.filter(~F.col("withdrawn"))
        self._revisions.merge(updates.withColumn("revision", F.lit(revision)), revision)
