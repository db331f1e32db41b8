"""Tests for instance reports and analyses against hand-calculated results."""

import pytest

from fleetgauge.parameters import ParameterError
from fleetgauge.plans.compute.cpu import cpu_percentiles, sustained_cpu_episodes
from fleetgauge.plans.compute.inventory import instance_history, vm_inventory_report
from fleetgauge.plans.compute.memory import memory_by_type_in_force, memory_growth_trend
from fleetgauge.plans.compute.sizing import rightsizing_candidates
from fleetgauge.plans.compute.utilization import instance_utilization_report
from tests import builders as make
from tests.builders import CPU_IDLE, GIB, MEMORY_USED, at, read_csv_lines, read_csv_rows
from tests.comparison import assert_rows

METRIC_COLUMNS = (
    "href",
    "cpu_max",
    "cpu_avg",
    "memory_max",
    "memory_avg",
    "coverage_days",
)


@pytest.fixture
def fleet(land):
    memory_by_type = {"small": "2048", "odd": "3.75 GB", "vague": "plenty"}
    readings = [GIB / 2, GIB, GIB / 2, GIB]
    return land(
        accounts=[make.make_account(account_name=None)],
        clouds=[make.make_cloud(tenant_uid="t-1")],
        cloud_catalog=[
            make.instance_type(href, text) for href, text in memory_by_type.items()
        ],
        instances=[
            *(make.instance(name, name.upper()) for name in memory_by_type),
            make.instance("quiet", "gone", metrics=()),
        ],
        monitoring_data=[
            make.make_window("small", CPU_IDLE, [1], fetch_id=1),
            make.make_window("small", CPU_IDLE, [90, 70, None, 0, 50], fetch_id=2),
            *(
                make.make_window(name, MEMORY_USED, readings)
                for name in [*memory_by_type, "quiet"]
            ),
        ],
    )


def test_utilization_uses_latest_nonzero_readings_of_listed_metrics(spark, fleet, out):
    result = instance_utilization_report(spark, fleet, export_csv=False, output_dir=out)
    expected = [
        ("small", 50.0, 30.0, 50.0, 37.5, 4 / 4320),
        ("odd", None, None, 100 / 3.75, 20.0, 4 / 4320),
        ("vague", None, None, None, None, 0.0),
        ("quiet", None, None, None, None, 0.0),
    ]
    assert_rows(result, expected, *METRIC_COLUMNS)
    assert not out.exists()


def test_utilization_can_count_zero_idle_as_full_load(spark, fleet):
    result = instance_utilization_report(
        spark, fleet, drop_zero=False, export_csv=False
    )
    assert_rows(result.filter("href = 'small'"), [(100.0, 47.5)], "cpu_max", "cpu_avg")


def test_utilization_clips_windows_to_time_range(spark, fleet):
    result = instance_utilization_report(
        spark,
        fleet,
        start="2024/01/10 00:00:01",
        end="2024/01/10 00:01:20",
        export_csv=False,
    )
    assert_rows(result.filter("href = 'small'"), [(30.0, 30.0)], "cpu_max", "cpu_avg")


def test_utilization_csv_is_quoted_and_rounded(spark, fleet, out):
    instance_utilization_report(spark, fleet, report_name="Acme Co", output_dir=out)
    header, *lines = read_csv_lines(out / "Acme Co_instance_utilization")
    assert header == (
        '"Account_ID","Account_Name","Cloud_Account_ID","Cloud","Instance_Name","Resource_UID",'
        '"Instance_Type","CPU_Max(%)","CPU_Avg(%)","Memory_Max(%)","Memory_Avg(%)",'
        '"Metric_Timespan(Days)"'
    )
    assert (
        '"1","Unknown","t-1","AWS East","odd","","odd","","","26.67","20.00","0.00"'
        in lines
    )
    assert (
        '"1","Unknown","t-1","AWS East","quiet","","Unknown","","","","","0.00"'
        in lines
    )


@pytest.mark.parametrize(
    "options",
    [
        {"report_name": ""},
        {"accounts": ""},
        {"accounts": "404"},
        {"organization": 5},
        {"start": "last week"},
        {"end": "2024/13/01"},
    ],
)
def test_utilization_rejects_invalid_parameters_before_writing(
    spark, fleet, out, options
):
    with pytest.raises(ParameterError):
        instance_utilization_report(spark, fleet, output_dir=out, **options)
    assert not out.exists()


def test_utilization_raises_when_all_account_logins_fail(spark, land):
    with pytest.raises(ParameterError, match="no account is left"):
        instance_utilization_report(
            spark, land(accounts=[make.make_account(failed_stage="session")])
        )


def test_empty_report_is_not_written(spark, land, out):
    assert vm_inventory_report(
        spark, land(accounts=[make.make_account()]), output_dir=out
    ).isEmpty()
    assert not out.exists()


@pytest.fixture
def machines(land):
    providers = ["AWS", "EC2", "AzureRM", "Azure", "Google", "Lab"]
    devices = [{"device_id": d} for d in ("/DEV/SDA1", "/dev/sda1", "osdisk", None)] + [
        None
    ]
    return land(
        accounts=[make.make_account()],
        clouds=[make.make_cloud(name, cloud_href=name) for name in providers],
        instances=[
            make.instance(name, cloud_href=name, volume_attachments=devices)
            for name in providers
        ],
        resource_tags=[make.make_tags("AWS", "b", None, "a", "b")],
    )


def test_inventory_excludes_provider_specific_boot_disks(spark, machines):
    expected = [
        ("AWS", 2, None, '"b","a","b"'),
        ("EC2", 2, None, '""'),
        ("AzureRM", 3, False, '""'),
        *((name, 4, None, '""') for name in ("Azure", "Google", "Lab")),
    ]
    result = vm_inventory_report(spark, machines, export_csv=False)
    assert_rows(result, expected, "href", "attached_disks", "arm_managed_disks", "tags")


def test_inventory_csv_writes_na_for_inapplicable_fields(spark, machines, out):
    vm_inventory_report(spark, machines, count_disks=False, output_dir=out)
    rows = {row["Href"]: row for row in read_csv_rows(out / "fleet_vm_inventory")}
    assert {row["Number_of_Attached_Disks"] for row in rows.values()} == {"N/A"}
    assert rows["AzureRM"]["ARM_Managed_Disks"] == "False"
    assert rows["AWS"]["ARM_Managed_Disks"] == "N/A"
    assert rows["AWS"]["Tags"] == '"b","a","b"'


def test_history_starts_new_version_when_state_reverts(spark, land):
    states = ["booting", "BOOTING", None, None, "booting"]
    snapshots = [
        make.instance("i", state=state, fetch_id=day, fetched_at=at(f"01-0{day}"))
        for day, state in enumerate(states, start=1)
    ]
    expected = [
        (1, "booting", at("01-01"), at("01-03"), 2),
        (2, None, at("01-03"), at("01-05"), 2),
        (3, "booting", at("01-05"), None, 1),
    ]
    result = instance_history(spark, land(instances=snapshots * 2))
    assert_rows(
        result, expected, "version", "state", "valid_from", "valid_to", "fetches"
    )


def test_percentiles_use_nearest_rank_method(spark, land):
    idle = [100 - load for load in range(1, 21)]
    result = cpu_percentiles(
        spark, land(monitoring_data=[make.make_window("i", CPU_IDLE, idle)])
    )
    assert_rows(result, [(1, "i", 20, 10.0, 19.0, 20.0)])


def test_cpu_episode_spans_windows_and_midnight_but_ends_at_gap(spark, land):
    windows = [
        make.make_window("i", CPU_IDLE, [20] * 9, start="01-10 23:57"),
        make.make_window("i", CPU_IDLE, [5] * 6 + [None] + [0] * 14, start="01-11"),
    ]
    result = sustained_cpu_episodes(spark, land(monitoring_data=windows))
    assert_rows(result, [(1, "i", at("01-10 23:57"), at("01-11 00:01:40"), 15, 95.0)])


def test_resize_takes_effect_mid_window(spark, land):
    snapshots = {
        "01-10 00:00:20": "one",
        "01-10 00:01:00": "four",
        "01-10 00:01:10": "gone",
    }
    data_dir = land(
        cloud_catalog=[
            make.instance_type("one", "1 GB"),
            make.instance_type("four", "4 GB"),
        ],
        instances=[
            make.instance("i", type_href, fetched_at=at(ts))
            for ts, type_href in snapshots.items()
        ],
        monitoring_data=[
            make.make_window("i", MEMORY_USED, [GIB, GIB, 2 * GIB, GIB, GIB])
        ],
    )
    expected = [(1, "i", "one", 2, 150.0, 200.0), (1, "i", "four", 1, 25.0, 25.0)]
    assert_rows(memory_by_type_in_force(spark, data_dir), expected)


def test_memory_growth_is_projected_by_linear_regression(spark, land):
    windows = [
        make.make_window(name, MEMORY_USED, [used_bytes], start=f"01-0{day}")
        for day in (1, 2, 3)
        for name, used_bytes in [("leaky", day * GIB), ("flat", 0.1)]
    ]
    result = memory_growth_trend(
        spark, land(monitoring_data=windows), project_to="2024-01-10"
    )
    assert_rows(result, [(1, "leaky", 3, 1.0, 10.0), (1, "flat", 3, 0.0, 0.1 / GIB)])


def test_rightsizing_prefers_less_memory_and_never_adds_cores(spark, land):
    gb_and_cores = dict(
        now=(8, 4), wide=(1, 8), tiny=(1, 1), b=(2, 4), a=(2, 4), few=(4, 2)
    )
    types = [
        make.instance_type(name, f"{gb} GB", n)
        for name, (gb, n) in gb_and_cores.items()
    ]
    data_dir = land(
        cloud_catalog=types,
        instances=[make.instance("oversized", "now"), make.instance("snug", "b")],
        monitoring_data=[
            make.make_window(name, metric, [value])
            for name in ("oversized", "snug")
            for metric, value in [(CPU_IDLE, 50), (MEMORY_USED, GIB)]
        ],
    )
    expected = [(1, "oversized", "now", "a", 2.0, GIB, 0, 6.0)]
    assert_rows(rightsizing_candidates(spark, data_dir), expected)
