"""CSV report writers. Values stay typed and nullable until they are formatted here."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.parameters import validate_folder_name
from fleetgauge.runtime import materialize, resolve_output_folder
from fleetgauge.sinks.parts import write_in_parts
from fleetgauge.sinks.tables import overwrite_day_partitions, overwrite_partitions

log = logging.getLogger(__name__)

RUN_DATE = "run_date"


@dataclass(frozen=True)
class Field:
    """A report column: its header, source column, optional formatter and null placeholder."""

    header: str
    column: str
    show: Callable[[Column], Column] | None = None
    missing: str = ""

    def rendered(self) -> Column:
        """Return the column formatted as a string and aliased to its header."""
        value = self.show(F.col(self.column)) if self.show else F.col(self.column)
        return F.coalesce(value.cast("string"), F.lit(self.missing)).alias(self.header)


Layout = Sequence[Field]


def true_or_false(flag: Column) -> Column:
    """Format a boolean column as ``True`` or ``False``."""
    return F.when(flag, "True").when(~flag, "False")


def format_report(rows: DataFrame, layout: Layout, *extra_columns: str) -> DataFrame:
    """Select the formatted fields of ``layout``, followed by ``extra_columns``."""
    return rows.select(*(field.rendered() for field in layout), *extra_columns)


def csv_writer(
    rows: DataFrame, quoted: bool = True, part_lines: int = 0
) -> DataFrameWriter:
    """Return an overwrite-mode CSV writer that includes a header and escapes quotes by doubling.

    If ``quoted`` is false, values are quoted only when necessary.
    """
    writer = rows.write.format("csv").mode("overwrite")
    return writer.options(
        header=True,
        maxRecordsPerFile=part_lines,
        quoteAll=quoted,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _build_header_rows(
    keys: DataFrame, layout: Layout, *extra_columns: str
) -> DataFrame:
    """Select the report headers as literals for each row of ``keys``, followed by ``extra_columns``."""
    return keys.select(
        *(F.lit(f.header).alias(f"header_{i}") for i, f in enumerate(layout)),
        *extra_columns,
    )


def _header_writer(headers: DataFrame) -> DataFrameWriter:
    return csv_writer(headers).option("header", False)


class ReportFolder:
    """Writes each of a run's reports to a ``<name>_<title>`` directory of size-limited CSV files."""

    def __init__(self, spark: SparkSession, output_dir: str | None, report_name: str):
        name = validate_folder_name(report_name, "report name")
        self._spark = spark
        self._prefix = f"{resolve_output_folder(spark, output_dir)}/{name}"

    def path(self, title: str) -> str:
        """Return the output directory of a report."""
        return f"{self._prefix}_{title}"

    def write(
        self, rows: DataFrame, title: str, layout: Layout, quoted: bool = True
    ) -> str:
        """Write a report (header-only if there are no rows) and return its path."""
        formatted_df = format_report(rows, layout)
        path = self.path(title)
        write_in_parts(
            formatted_df,
            path,
            lambda row_limit: csv_writer(formatted_df, quoted, row_limit).save(path),
        )
        log.info("wrote %s", path)
        return path

    def withdraw(self, title: str, layout: Layout) -> None:
        """Overwrite the existing report, if any, with a header-only file."""
        if StorageDirectory(self._spark, self.path(title)).names():
            header_df = _build_header_rows(
                self._spark.range(1, numPartitions=1), layout
            )
            _header_writer(header_df).save(self.path(title))

    def export(self, rows: DataFrame, title: str, layout: Layout) -> DataFrame:
        """Write a quoted report and return the materialized rows.

        An empty report is written only to overwrite an existing one, which would otherwise appear current.
        """
        rows = materialize(rows)
        if (
            rows.isEmpty()
            and not StorageDirectory(rows.sparkSession, self.path(title)).names()
        ):
            log.info("no rows for %s; nothing written", self.path(title))
        else:
            self.write(rows, title, layout)
        return rows

    def export_day(
        self, rows: DataFrame, title: str, layout: Layout, run_date: date
    ) -> DataFrame:
        """Write the unquoted report for ``run_date`` and return the materialized rows."""
        rows = materialize(rows)
        self.write(rows, f"{title}/{RUN_DATE}={run_date}", layout, quoted=False)
        return rows

    def write_days(
        self, rows: DataFrame, title: str, layout: Layout, run_dates: Collection[date]
    ) -> None:
        """Write the unquoted reports for ``run_dates`` in one pass over ``rows``."""
        formatted_df = format_report(rows, layout, RUN_DATE).hint("rebalance", RUN_DATE)

        def write_partitions(row_limit: int) -> None:
            writer = partial(csv_writer, quoted=False, part_lines=row_limit)
            overwrite_day_partitions(
                formatted_df, self.path(title), RUN_DATE, run_dates, writer
            )

        write_in_parts(formatted_df, self.path(title), write_partitions)
        log.info("wrote %d run dates to %s", len(run_dates), self.path(title))

    def write_each(
        self, rows: DataFrame, title: str, layout: Layout, keys_df: DataFrame
    ) -> None:
        """Write a quoted report for each key in the single-column ``keys_df``, in one pass.

        Empty reports are handled as in :meth:`export`. Reports for other keys are left unchanged.
        """
        (key,), path = keys_df.columns, self.path(title)
        partition_specs = (
            unquote(name).partition("=")
            for name in StorageDirectory(self._spark, path).names()
        )
        existing_keys = [value for column, _, value in partition_specs if column == key]
        formatted_df = format_report(rows, layout, key).hint("rebalance", key)

        def write_partitions(row_limit: int) -> None:
            overwrite_partitions(
                formatted_df,
                path,
                key,
                writer=partial(csv_writer, part_lines=row_limit),
            )

        write_in_parts(formatted_df, path, write_partitions)
        if existing_keys:
            existing_df = self._spark.createDataFrame(pa.table({key: existing_keys}))
            stale_df = keys_df.subtract(rows.select(key)).join(
                existing_df, key, "left_semi"
            )
            overwrite_partitions(
                _build_header_rows(stale_df, layout, key),
                path,
                key,
                writer=_header_writer,
            )
        log.info("wrote one report per %s to %s", key, path)
