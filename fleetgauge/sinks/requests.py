"""Request status tracking, used to determine whether a request's reports are up to date."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import materialize
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sinks.reports import Field, Layout, ReportFolder

RUNNING = "running"
WRITTEN = "written"
EMPTY = "empty"
FAILED = "failed"

# CSV layout of a request list. Failed requests use the same layout so they can be resubmitted.
REQUEST_LAYOUT = (
    Field("Request", "request_id"),
    Field("Accounts", "accounts"),
    Field("Organization_ID", "org_id"),
)

_STATUS_SCHEMA = """request_id string, status string, report_rows bigint, attempts bigint,
    run_time timestamp, served_at timestamp, lines array<struct<accounts:string,org_id:bigint>>"""


def is_completed() -> Column:
    """Return a predicate for requests whose last attempt succeeded, with or without rows."""
    return F.col("status").isin(WRITTEN, EMPTY)


class StatusTable:
    """A table with one status row per request, upserted by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = _STATUS_SCHEMA,
        keys: Sequence[str] = ("request_id",),
    ):
        self._entries = KeyedTable(spark, path, F.lit(0), keys)
        self._none = spark.read.schema(schema).parquet()

    def read(self) -> DataFrame:
        """Read the latest status of every recorded request."""
        return self._entries.read() if self._entries.exists() else self._none

    def record(self, statuses: DataFrame) -> None:
        """Upsert ``statuses`` atomically."""
        self._entries.revise(
            statuses.to(self._none.schema).withColumn("withdrawn", F.lit(False))
        )


class RequestRun:
    """One attempt to process ``requests``, each with its own reports. Other requests are unaffected.

    A request has one or more rows of ``request_id``, ``accounts`` and ``org_id``. It is marked
    ``running`` before its reports are modified, so an interrupted run's output never appears current.
    Its final status is ``written``, ``empty`` or ``failed``, stored with the number of ``attempts``,
    the latest ``run_time`` and the run time of the last successful attempt (``served_at``).
    """

    def __init__(
        self, reports: ReportFolder, name: str, requests: DataFrame, run_time: datetime
    ):
        self._reports, self._name = reports, name
        self._statuses = open_status_table(requests.sparkSession, reports, name)
        lines = F.sort_array(F.collect_set(F.struct("accounts", "org_id"))).alias(
            "lines"
        )
        previous_df = self._statuses.read().select(
            "request_id", "attempts", "served_at"
        )
        start_columns = {
            "status": F.lit(RUNNING),
            "attempts": F.zeroifnull("attempts") + 1,
            "run_time": F.lit(run_time),
        }
        attempts_df = (
            requests.groupBy("request_id")
            .agg(lines)
            .join(previous_df, "request_id", "left")
        )
        self._attempts = materialize(attempts_df.withColumns(start_columns))
        self._statuses.record(self._attempts)

    def export(self, report_df: DataFrame, title: str, layout: Layout) -> None:
        """Write one report per request, clearing the existing report of any request with no rows."""
        self._reports.write_each(
            report_df, title, layout, self._attempts.select("request_id")
        )

    def finish(self, succeeded_df: DataFrame, report_df: DataFrame) -> None:
        """Record each request's final status based on its row count in the main report.

        Requests missing from ``succeeded_df`` are marked failed. The ``failed_<name>`` report then
        lists all incomplete requests, including those from other runs.
        """
        row_counts = report_df.groupBy("request_id").count()
        succeeded_counts = succeeded_df.join(row_counts, "request_id", "left").select(
            "request_id", F.zeroifnull("count").alias("report_rows")
        )
        row_count = F.col("report_rows")
        final_columns = {
            "status": F.when(row_count > 0, WRITTEN)
            .when(row_count == 0, EMPTY)
            .otherwise(FAILED),
            "served_at": F.when(row_count.isNull(), F.col("served_at")).otherwise(
                F.col("run_time")
            ),
        }
        self._statuses.record(
            self._attempts.join(succeeded_counts, "request_id", "left").withColumns(
                final_columns
            )
        )
        pending_df = (
            self._statuses.read()
            .filter(~is_completed())
            .select("request_id", F.inline("lines"))
        )
        self._reports.write(pending_df, f"failed_{self._name}", REQUEST_LAYOUT)


def open_status_table(
    spark: SparkSession, reports: ReportFolder, name: str
) -> StatusTable:
    """Open the status table for runs named ``name``, stored alongside their reports."""
    return StatusTable(spark, reports.path(f"status_of_{name}"))


def get_pending_requests(
    requests: DataFrame, statuses: DataFrame, since: datetime
) -> DataFrame:
    """Return the rows of ``requests`` that have no current reports from ``since`` or later."""
    completed_ids = statuses.filter(
        is_completed() & (F.col("served_at") >= since)
    ).select("request_id")
    return lookup(requests, completed_ids, ["request_id"], "left_anti")
