"""Tests that points per write task are bounded, regardless of how well windows compress."""

import pyarrow.parquet as pq

from fleetgauge.operators import agent
from fleetgauge.plans.ingest.flat_tables import monitoring_points_load
from fleetgauge.statements import load_job_sql
from tests.builders import CPU_IDLE, make_window
from tests.comparison import assert_matches_sql


def test_day_of_long_windows_is_split_into_bounded_files(spark, land, out, monkeypatch):
    monkeypatch.setattr(agent, "MAX_POINTS_PER_TASK", 5_000, raising=False)
    long_windows = [
        make_window(f"i{i}", CPU_IDLE, [1] * 100, "01-10 23:30") for i in range(1_000)
    ]
    short_windows = [make_window(f"i{i}", CPU_IDLE, [0], "01-12") for i in range(1_000)]
    data_dir = land(
        monitoring_data=[
            *long_windows,
            *short_windows,
            make_window("empty", CPU_IDLE, None, "01-13"),
        ]
    )
    result = monitoring_points_load(spark, data_dir, output_dir=out)
    assert (
        assert_matches_sql(result, load_job_sql(monitoring_points_load), data_dir)
        == 3_000
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in out.rglob("part-*.parquet"))
        < 8_000
    )


def test_day_with_only_null_variables_returns_no_rows(spark, land):
    data_dir = land(
        monitoring_data=[make_window("i", CPU_IDLE, [], variables_data=None)]
    )
    assert monitoring_points_load(spark, data_dir).isEmpty()
