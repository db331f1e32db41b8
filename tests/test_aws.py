"""Tests for the EC2 and WorkSpaces reports, including reruns of their daily partitions."""

from datetime import date

import pytest

from fleetgauge.plans.aws import ec2, workspaces
from tests import builders as make
from tests.builders import at, read_csv_lines, make_desktop_sample, sample
from tests.comparison import assert_rows

EC2_HEADER = "instance_id,cpu_avg,cpu_max,region"


@pytest.fixture
def instances(land):
    duplicate_sample = sample("i-1", "01-29 10:00", 10)
    return land(
        aws_listings=[make.make_listing(["i-1", "i-1", "i-quiet", None])],
        cloud_samples=[
            sample("i-1", "01-16 23:59:59", 60),
            duplicate_sample,
            duplicate_sample,
            sample("i-1", "01-30 10:00", 0),
            sample("i-1", "01-30 11:00", 50),
            sample("i-1", "01-30 12:00", None),
            sample("i-1", "01-31", 99),
            sample("i-1", "01-30", 99, region="elsewhere"),
            sample("i-unlisted", "01-30", 99),
        ],
    )


def test_rerun_overwrites_only_its_run_date_partition(spark, instances, land, out):
    ec2.ec2_cpu_report(spark, instances, run_date="2024-01-30", output_dir=out)
    ec2.ec2_cpu_report(spark, instances, output_dir=out)
    partition = out / "fleet_ec2_cpu/run_date=2024-01-31"
    assert read_csv_lines(partition) == [EC2_HEADER, "i-1,20.0,50.0,us-east-1"]
    land(cloud_samples=[sample("i-1", "01-29 12:00", 100)])
    ec2.ec2_cpu_report(spark, instances, output_dir=out)
    assert read_csv_lines(partition) == [EC2_HEADER, "i-1,40.0,100.0,us-east-1"]
    assert read_csv_lines(partition.with_name("run_date=2024-01-30"))[1:] == [
        "i-1,35.0,60.0,us-east-1"
    ]


def test_backfill_processes_missing_dates_or_all_dates(spark, instances, land, out):
    def backfill(**options):
        daily_df = ec2.ec2_cpu_daily_runs(
            spark,
            instances,
            first_run_date="2024-01-29",
            days=2,
            output_dir=out,
            **options,
        )
        return daily_df.select("run_date", "cpu_avg")

    assert_rows(backfill(last_run_date="2024-01-30"), [(date(2024, 1, 30), 10.0)])
    assert read_csv_lines(out / "fleet_ec2_cpu/run_date=2024-01-29") == [EC2_HEADER]

    # Simulate a run that was interrupted before marking its partition complete.
    incomplete_partition = out / "fleet_ec2_cpu/run_date=2024-01-31"
    incomplete_partition.mkdir()
    (incomplete_partition / "part-0.csv").write_text(
        f"{EC2_HEADER}\ni-1,1.0,1.0,us-east-1\n"
    )
    land(cloud_samples=[sample("i-1", "01-29 12:00", 100)])

    resumed_df = backfill(only_missing=True)
    assert_rows(resumed_df, [(date(2024, 1, 30), 10.0), (date(2024, 1, 31), 40.0)])
    assert_rows(backfill(), [(date(2024, 1, 30), 55.0), (date(2024, 1, 31), 40.0)])


def test_datapoints_are_written_in_time_order(spark, land, out):
    def make_datapoint(day, load):
        dimensions = {"namespace": "AWS/EC2", "region": "us-east-1"}
        return make.make_grain(
            "i-1", "CPUUtilization", f"01-0{day}", load, load, **dimensions
        )

    grains = [make_datapoint(3, 1), make_datapoint(1, 9), make_datapoint(2, None)]
    data_dir = land(aws_listings=[make.make_listing(["i-1"])], metric_grains=grains)
    ec2.ec2_cpu_datapoints_report(spark, data_dir, output_dir=out)
    lines = [f"i-1,{load},{load},us-east-1" for load in ("9.0", "null", "1.0")]
    assert read_csv_lines(out / "fleet_ec2_cpu_datapoints") == [EC2_HEADER, *lines]


@pytest.fixture
def desktops(land):
    return land(
        aws_listings=[
            make.make_listing(workspaces=["ws-1", "ws-new", "ws-1"]),
            make.make_listing(workspaces=["ws-far"], region="eu-west-1"),
        ],
        cloud_samples=[
            make_desktop_sample("ws-1", "01-01"),
            make_desktop_sample("ws-1", "01-02", 0),
            make_desktop_sample("ws-1", "01-21"),
            make_desktop_sample("ws-far", "01-16", region="eu-west-1"),
            make_desktop_sample("ws-far", "01-30", 0, region="eu-west-1"),
        ],
    )


def test_workspace_usage_reports_earliest_period_and_keeps_rows_without_data(
    spark, desktops, out
):
    workspaces.workspace_usage_report(spark, desktops, output_dir=out)
    header, *lines = read_csv_lines(
        out / "fleet_workspace_usage_us-east-1/run_date=2024-01-31"
    )
    assert header == "Region,WorkspaceId,Average,Sum,Maximum,Minimum"
    assert sorted(lines) == [
        "us-east-1,ws-1,0.5,1.0,1.0,0.0",
        "us-east-1,ws-new" + ",null" * 4,
    ]


def test_workspace_usage_accepts_region_and_run_date(spark, desktops):
    result = workspaces.workspace_usage_report(
        spark, desktops, region="eu-west-1", run_date="2024-02-16"
    )
    assert_rows(result, [("eu-west-1", "ws-far", at("01-17"), 0.0, 0.0, 0.0, 0.0)])


def test_unused_workspaces_distinguishes_no_data_from_not_connected(spark, desktops):
    expected = [
        ("us-east-1", "ws-new", 0, "no_data", None),
        ("eu-west-1", "ws-far", 1, "not_connected", at("01-16")),
    ]
    assert_rows(workspaces.unused_workspaces(spark, desktops), expected)


def test_peak_concurrency_counts_distinct_workspaces_across_midnight(spark, land):
    connections = [
        ("a", "23:30"),
        ("a", "23:35"),
        ("b", "23:50"),
        ("c", "23:55"),
        ("d", "23:15"),
    ]
    samples = [make_desktop_sample(name, f"01-10 {time}") for name, time in connections]
    expected = [
        ("us-east-1", date(2024, 1, 10), 4, 2, at("01-10 23:55")),
        ("us-east-1", date(2024, 1, 11), 2, 2, at("01-11")),
    ]
    assert_rows(
        workspaces.workspace_peak_concurrency(spark, land(cloud_samples=samples)),
        expected,
    )
