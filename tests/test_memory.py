"""Tests for memory jobs with multi-day, refetched and duplicate monitoring windows."""

import pytest

from fleetgauge.operators import joins
from fleetgauge.plans.compute.memory import memory_by_type_in_force, memory_growth_trend
from tests import builders as make
from tests.builders import GIB, MEMORY_USED, at
from tests.comparison import assert_rows


def test_growth_trend_deduplicates_multi_day_windows_by_latest_fetch(spark, land):
    three_day_points = [GIB, *[None] * 4_319, 2 * GIB, *[0] * 4_319, 3 * GIB]
    latest_window = make.make_window(
        "i", MEMORY_USED, three_day_points, "01-01", fetch_id=2
    )
    windows = [
        latest_window,
        latest_window,
        make.make_window("i", MEMORY_USED, [9 * GIB] * 9, "01-01", fetch_id=1),
        make.make_window("i", MEMORY_USED, [9 * GIB], "01-05", fetch_id=3),
        make.make_window("i", MEMORY_USED, [], "01-05", fetch_id=4),
        make.make_window("two days", MEMORY_USED, [GIB, *[0] * 8_639, GIB], "01-01"),
    ]
    result = memory_growth_trend(
        spark, land(monitoring_data=windows), project_to="2024-01-10"
    )
    assert_rows(result, [(1, "i", 3, 1.0, 10.0)])


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_whole_and_split_windows_join_to_effective_instance_type(
    spark, land, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    type_history = {"01-02": "four", "01-09 20:30": "one", "01-10 12:00:20": "four"}
    data_dir = land(
        cloud_catalog=[
            make.instance_type("one", "1 GB"),
            make.instance_type("four", "4 GB"),
        ],
        instances=[
            make.instance("i", type_name, fetched_at=at(ts))
            for ts, type_name in type_history.items()
        ],
        monitoring_data=[
            make.make_window("i", MEMORY_USED, [GIB] * (4 * 180 + 2), "01-09 20:00"),
            make.make_window(
                "i", MEMORY_USED, [GIB, GIB, 2 * GIB, None], "01-10 11:59:40"
            ),
            make.make_window("i", MEMORY_USED, [4 * GIB] * 5, "01-11", fetch_id=1),
            make.make_window("i", MEMORY_USED, [GIB, 0], "01-11", fetch_id=2),
        ],
    )
    result = memory_by_type_in_force(spark, data_dir, start="2024-01-10")
    assert_rows(
        result, [(1, "i", "one", 4, 100.0, 100.0), (1, "i", "four", 2, 37.5, 50.0)]
    )
