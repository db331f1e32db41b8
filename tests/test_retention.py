"""Tests that agent history rollups preserve statistics across reruns, failures and late data."""

from datetime import UTC
from pathlib import Path

import pytest

from fleetgauge.folders import StorageDirectory
from fleetgauge.plans.series.retention import AgentHistory, agent_history_retention
from fleetgauge.sources.tables import Tables
from fleetgauge.statements import load_job_sql
from tests.builders import CPU_IDLE, at, make_window
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows


def parse_utc_timestamp(text):
    return at(text).replace(tzinfo=UTC)


def test_failed_and_successful_rollups_preserve_statistics(
    spark, awkward_dir, out, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    history = AgentHistory(spark, f"{out}/agent_history")
    history.load(Tables(spark, awkward_dir).monitoring_data)
    original_stats = collect_sorted_rows(history.statistics("2024-01-01", "2024-01-20"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(StorageDirectory, "publish", simulate_failure)
        history.condense(parse_utc_timestamp("01-17"))
    assert_rows(history.statistics("2024-01-01", "2024-01-20"), original_stats)

    files_per_run = []
    for _ in ("the later run alone", "once more"):
        result = agent_history_retention(
            spark, awkward_dir, run_times="2024-01-31", output_dir=out
        )
        files_per_run.append(sorted(out.rglob("*.parquet")))
    assert files_per_run[0] == files_per_run[1]
    assert_matches_sql(result, load_job_sql(agent_history_retention), awkward_dir)
    assert history.points().filter("ts < TIMESTAMP '2024-01-17 00:00:00Z'").isEmpty()

    superseded = set(map(Path, history.superseded_folders()))
    for file in files_per_run[0]:
        if (
            file.parent in superseded
            or not "2024-01-01" <= file.parent.name[-10:] < "2024-01-20"
        ):
            file.write_text(
                "Corrupted for the test, so that reading this file would fail."
            )
    assert original_stats
    assert_rows(history.statistics("2024-01-01", "2024-01-20"), original_stats)


def test_handles_mid_window_cutoff_and_late_refetches(spark, land, out):
    def load_windows(*windows):
        history.load(Tables(spark, land(monitoring_data=list(windows))).monitoring_data)

    def assert_tiers(*expected):
        assert_rows(
            history.contents(), list(expected), "tier", "points", "days", "average"
        )

    history = AgentHistory(spark, str(out))
    load_windows()
    assert_tiers()
    load_windows(make_window("i", CPU_IDLE, [1, 0, None, 5, 7, 9], "01-10 23:58:40"))
    history.condense(parse_utc_timestamp("01-10 23:58:50"))
    history.condense(parse_utc_timestamp("01-10 23:59:40"))
    assert_tiers(("daily", 2, 1, 1.0), ("raw", 3, 2, 7.0))

    late_window = make_window("i", CPU_IDLE, [8], "01-02")
    load_windows(
        make_window("i", CPU_IDLE, [50, 50, 50, 6], "01-10 23:58:40"), late_window
    )
    assert_tiers(("daily", 2, 1, 1.0), ("raw", 1, 1, 6.0))
    assert_rows(history.points(), [(at("01-10 23:59:40"), 6.0)], "ts", "value")
