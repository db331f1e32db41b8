"""Run a streaming query and manage its checkpoint and output paths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.folders import StorageDirectory
from fleetgauge.runtime import (
    run_concurrently,
    resolve_output_folder,
    shuffles_fitted_to,
)
from fleetgauge.sources.tables import Tables
from fleetgauge.streaming.ledger import drop_seen_samples, record_samples

# Limit the files per micro-batch so that stopping during a backlog loses little work.
FILES_PER_BATCH = 10_000

BatchHandler = Callable[[DataFrame, int], object]


class StreamRun:
    """A streaming query whose checkpoint and output tables are under ``<output_dir>/<name>``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        output_dir: str | None,
        files_per_batch: int,
        poll_seconds: int | None,
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self._folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
        self._files_per_batch = files_per_batch
        self._poll_seconds = poll_seconds

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the stream's output directory."""
        return f"{self._folder}/{name}"

    def source(self, name: str) -> DataFrame:
        """Read a source table as a stream."""
        return self.tables.stream(name, self._files_per_batch)

    def run(self, writer: DataStreamWriter) -> None:
        """Run a query from its checkpoint until input is exhausted, or indefinitely if polling."""
        if self._poll_seconds:
            writer = writer.trigger(processingTime=f"{self._poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        # AQE cannot coalesce state partitions, and each one adds overhead to every batch.
        with shuffles_fitted_to(self.spark, self.tables.data_dir):
            query = writer.option("checkpointLocation", self.path("checkpoint")).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def consume(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Pass each micro-batch to ``handler``, which must tolerate a replay of the last batch."""
        self.run(stream.writeStream.outputMode(mode).foreachBatch(handler))
        if not StorageDirectory(self.spark, self.path("checkpoint/commits")).names():
            # No input yet. Process an empty batch so that the output tables exist and can be read.
            handler(self.spark.createDataFrame([], stream.schema), -1)

    def consume_samples(self, predicate: Column, handler: BatchHandler) -> None:
        """Run :meth:`consume` on samples that match ``predicate`` and were in no earlier batch."""

        def process_new_samples(batch: DataFrame, batch_id: int) -> None:
            ledger_path = self.path("ledger")
            tasks = [
                lambda: record_samples(batch, batch_id, ledger_path),
                lambda: handler(
                    drop_seen_samples(batch, batch_id, ledger_path), batch_id
                ),
            ]
            run_concurrently(batch.sparkSession, tasks)

        self.consume(
            self.source("cloud_samples").filter(predicate), process_new_samples
        )

    def consume_changes(self, aggregate: DataFrame, handler: BatchHandler) -> None:
        """Pass the rows of a stateful aggregation updated by each micro-batch to ``handler``.

        The rows are staged in a table so that state is updated only once, however often they are
        read, and so that ``handler`` can use AQE, which Spark disables in stateful streams.
        """

        def stage_and_process(changes: DataFrame, batch_id: int) -> None:
            changes.write.mode("overwrite").parquet(self.path("changes"))
            handler(
                self.spark.read.schema(changes.schema).parquet(self.path("changes")),
                batch_id,
            )

        self.consume(aggregate, stage_and_process, mode="update")
