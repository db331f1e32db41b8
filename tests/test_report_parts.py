"""Tests that reports are written as size-limited part files and read back in parallel."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.sinks import parts
from fleetgauge.sinks.reports import RUN_DATE, Field, ReportFolder
from fleetgauge.sources.csv import scan_report_csv
from tests.comparison import assert_rows, collect_sorted_rows

PART_BYTES = 40_000
LAYOUT = [Field("Id", "id"), Field('A.`long` "text"', "text")]


@pytest.fixture
def reports(spark, out, configure):
    configure({parts.PART_BYTES_SETTING: PART_BYTES})
    return ReportFolder(spark, out, "fleet")


def make_text_df(spark, num_rows, repeat_expr):
    text = F.repeat(F.lit('é"\n,'), F.expr(repeat_expr).cast("int"))
    return spark.range(num_rows, numPartitions=1).withColumn("text", text)


def get_part_sizes(out):
    return [part.stat().st_size for part in out.rglob("*.csv")]


@pytest.mark.parametrize(
    "repeats", ["100", "300 + id", "if(id between 50 and 90, 2000, 1)"]
)
def test_large_report_is_read_in_bounded_partitions(
    spark, reports, out, configure, repeats
):
    df = make_text_df(spark, 300, repeats)
    path = reports.write(df, "large", LAYOUT)
    assert max(get_part_sizes(out)) <= PART_BYTES
    configure({"spark.sql.files.maxPartitionBytes": PART_BYTES})
    result = scan_report_csv(spark, path, "id bigint, text string")
    assert_rows(result, collect_sorted_rows(df))
    partition_sizes = (
        result.groupBy(F.spark_partition_id())
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    assert (
        len(partition_sizes) > 5
        and max(size for _, size in partition_sizes) <= PART_BYTES
    )


def test_per_request_and_daily_reports_respect_part_size_limit(spark, reports, out):
    day = date(2024, 1, 1)
    df = make_text_df(spark, 100, "500").withColumns(
        {"request_id": F.lit("a"), RUN_DATE: F.lit(day)}
    )
    reports.write_each(df, "each", LAYOUT, df.select("request_id"))
    reports.write_days(df, "daily", LAYOUT, [day])
    assert max(get_part_sizes(out)) <= PART_BYTES
    for title in ("each", "daily"):
        assert (
            scan_report_csv(
                spark, reports.path(title), "id bigint, text string"
            ).count()
            == 100
        )


def test_row_exceeding_part_size_is_not_split(spark, reports):
    df = make_text_df(spark, 3, "if(id = 1, 20000, 1)")
    result = scan_report_csv(
        spark, reports.write(df, "wide", LAYOUT), "id bigint, text string"
    )
    assert_rows(result, collect_sorted_rows(df))


def test_single_large_row_does_not_cause_small_files(spark):
    rendered_df = make_text_df(spark, 5_000, "if(id = 7, 4000, 1)").select("text")
    assert (
        200 < parts.lines_that_fit(rendered_df, PART_BYTES) < (PART_BYTES - 24_000) / 9
    )


def test_skips_size_measurement_for_typical_rows(spark, reports, monkeypatch):
    monkeypatch.setattr(parts, "lines_that_fit", None)
    reports.write(make_text_df(spark, 300, "100"), "usual", LAYOUT)
