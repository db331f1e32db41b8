"""Test that stored window end times let reports skip older data without changing results."""

import re
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from fleetgauge.jobs import JOBS
from fleetgauge.operators.agent import select_windows
from fleetgauge.parameters import TimeRange
from fleetgauge.plans.ingest.flat_tables import monitoring_windows_load
from fleetgauge.sources.tables import Tables
from fleetgauge.statements import load_job_sql
from tests.builders import CPU_IDLE, make_window, write_tables
from tests.comparison import assert_matches_sql, assert_rows

TWO_WEEK_RANGE = TimeRange.between("2024-01-17", "2024-01-31")
POINTS_OVER_TWO_DAYS = [90] * 8_641


def corrupt_points(path: Path) -> None:
    """Corrupt a Parquet file's `variables_data` column chunks so that decoding them fails."""
    content = bytearray(path.read_bytes())
    metadata = pq.read_metadata(path)
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        for column in map(row_group.column, range(row_group.num_columns)):
            if column.path_in_schema.startswith("variables_data"):
                start = column.dictionary_page_offset or column.data_page_offset
                size = column.total_compressed_size
                content[start : start + size] = b"\xff" * size
    path.write_bytes(content)
    # Rewrite Hadoop's checksums (one per 512 bytes) so it does not detect the corruption.
    checksums = (
        crc32(content[offset : offset + 512]).to_bytes(4)
        for offset in range(0, len(content), 512)
    )
    path.with_name(f".{path.name}.crc").write_bytes(
        b"".join([b"crc\0", (512).to_bytes(4), *checksums])
    )


@pytest.fixture
def load(spark, tmp_path_factory, out):
    def append_windows(*windows):
        landing_dir = write_tables(
            tmp_path_factory.mktemp("landed"), monitoring_data=list(windows)
        )
        return monitoring_windows_load(spark, landing_dir, output_dir=out)

    write_tables(out)
    return append_windows


def test_predicate_pushdown_skips_windows_ending_before_range(
    spark, load, out, configure
):
    load(
        make_window("old", CPU_IDLE, [90], "01-02"),
        make_window("just short", CPU_IDLE, [90] * 180, "01-16 23:00"),
        make_window("shortened", CPU_IDLE, [90], "01-15 06:00", fetch_id=2),
    )
    for file in out.glob("monitoring_data.parquet/part-*"):
        corrupt_points(file)
    load(
        make_window(
            "shortened", CPU_IDLE, POINTS_OVER_TWO_DAYS, "01-15 06:00", fetch_id=1
        ),
        make_window("long", CPU_IDLE, POINTS_OVER_TWO_DAYS, "01-15"),
        make_window("inside", CPU_IDLE, [90, 91], "01-20"),
    )
    monitoring_df = Tables(spark, str(out)).monitoring_data
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        monitoring_df.collect()
    idle_df = JOBS["fleet_idle_machines"](spark, str(out))
    assert_rows(idle_df, [("long", 1), ("inside", 2)], "machine", "readings")

    configure({"spark.sql.maxMetadataStringLength": 10_000})
    plan = (
        select_windows(monitoring_df, TWO_WEEK_RANGE)
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
    )
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*) ReadSchema: .*variables_data", plan
    )
    assert "GreaterThanOrEqual(end_micros" in pushed_filters


def test_latest_fetch_is_used_with_or_without_stored_end_time(spark, load, out):
    def make_fetches(name):
        long_window = make_window(name, CPU_IDLE, POINTS_OVER_TWO_DAYS, "01-15")
        return long_window, make_window(name, CPU_IDLE, [90], "01-15")

    (a_long, a_short), (b_long, b_short), (c_long, _) = map(make_fetches, "abc")
    load(a_short, b_long)
    write_tables(out, monitoring_data=[a_long, b_short, c_long])
    assert_rows(
        JOBS["fleet_idle_machines"](spark, str(out)), [("c", 1)], "machine", "readings"
    )


def test_reports_on_loaded_windows_match_reference_sql(
    spark, awkward_rows, awkward_dir, load, out
):
    other_tables = dict(awkward_rows)
    windows = other_tables.pop("monitoring_data")
    write_tables(out, **other_tables)
    load(*windows[::2])
    assert_matches_sql(
        load(*windows), load_job_sql(monitoring_windows_load), awkward_dir
    )
    for name in ("fleet_idle_machines", "monitoring_coverage", "cpu_percentiles"):
        assert assert_matches_sql(
            JOBS[name](spark, str(out)), load_job_sql(JOBS[name]), awkward_dir
        )
