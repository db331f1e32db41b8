"""Readers for CSV input: previous reports and manually maintained lists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from fleetgauge.parameters import ParameterError


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=True, escape='"')


def scan_report_csv(
    spark: SparkSession, path: str | list[str], schema: str
) -> DataFrame:
    """Read a report written by :mod:`fleetgauge.sinks.reports`, matching columns by position.

    CSV does not distinguish null from empty strings, so both are read as empty strings.
    """
    # Set the line separator explicitly to preserve carriage returns inside values.
    return (
        _csv_reader(spark).option("lineSep", "\n").schema(schema).csv(path).fillna("")
    )


def scan_csv_by_header(
    spark: SparkSession,
    path: str,
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read string columns by header name, ignoring case and column order.

    ``required`` and ``optional`` map headers to column names; missing optional columns are null.
    Lines that start with ``#`` are comments.
    """
    df = _csv_reader(spark).option("comment", "#").csv(path)
    header_indexes = {
        header.strip().lower(): index for index, header in enumerate(df.columns)
    }
    missing_headers = [
        header for header in required if header.lower() not in header_indexes
    ]
    if missing_headers:
        raise ParameterError(f"{path} has no column {', '.join(missing_headers)}")
    df = df.toDF(*(f"field_{index}" for index in range(len(df.columns)))).fillna("")
    columns = {header: df[index] for header, index in header_indexes.items()}
    null_column = F.lit(None).cast("string")
    aliases = {**required, **(optional or {})}
    return df.select(
        [
            columns.get(header.lower(), null_column).alias(name)
            for header, name in aliases.items()
        ]
    )


def scan_subscription_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``subscription_id`` column from a CSV of Azure subscriptions."""
    return scan_csv_by_header(spark, path, {"subscriptionId": "subscription_id"})
