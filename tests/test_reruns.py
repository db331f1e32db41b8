"""Tests that rerunning a report overwrites only the output within the rerun's scope."""

from datetime import date

import pytest

from fleetgauge.jobs import JOBS
from tests import builders as make
from tests.builders import at, read_csv_column, read_csv_rows, write_tables
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    "job, report",
    [
        ("unattached_volumes_report", "fleet_unattached_volumes"),
        ("volume_cleanup_plan", "fleet_volume_cleanup_plan"),
    ],
)
def test_empty_rerun_clears_stale_rows(spark, land, out, job, report):
    def run_with_status(status):
        JOBS[job](
            spark,
            land(disk_volumes=[make.make_volume("v", status=status)]),
            output_dir=out,
        )

    land(accounts=[make.make_account()], clouds=[make.make_cloud()])
    run_with_status("in-use")
    assert not out.exists()
    run_with_status("available")
    assert read_csv_column(out / report, "Href") == ["v"]
    run_with_status("in-use")
    assert read_csv_rows(out / report) == []


@pytest.mark.parametrize(
    "job, report, failures",
    [
        ("organization_report_run", "vm_inventories", "failed_requests"),
        (
            "snapshot_requests_run",
            "old_snapshots_by_request",
            "failed_snapshot_requests",
        ),
    ],
)
def test_retry_preserves_reports_of_other_requests(
    spark, tmp_path, out, job, report, failures
):
    def run_job(run_name, owner_ids, second_account_overrides=None, **options):
        data_dir = write_tables(
            tmp_path / run_name,
            accounts=[
                make.make_account(1, org_id=5),
                make.make_account(2, org_id=9) | (second_account_overrides or {}),
            ],
            clouds=[make.make_cloud(account_id=n) for n in (1, 2)],
            instances=[make.instance("i", account_id=n) for n in owner_ids],
            volume_snapshots=[make.make_snapshot("s", account_id=n) for n in owner_ids],
        )
        JOBS[job](spark, data_dir, output_dir=out, **options)
        folders = (out / f"fleet_{report}" / f"request_id={n}" for n in (5, 9))
        return [read_csv_column(folder, "Account_ID") for folder in folders]

    failures_dir = out / f"fleet_{failures}"
    assert run_job("first", [1, 2], {"failed_stage": "session"}) == [["1"], []]
    assert run_job(
        "retry", [1, 2], {"failed_stage": "session"}, requests_csv=str(failures_dir)
    ) == [["1"], []]
    assert read_csv_column(failures_dir, "Request") == ["9"]
    assert run_job("mended", [2], requests_csv=str(failures_dir)) == [["1"], ["2"]]
    assert read_csv_rows(failures_dir) == []
    assert run_job("all again", [2]) == [[], ["2"]]


def test_usage_rerun_overwrites_only_days_in_range(spark, land, out):
    def land_instance(time, state):
        return land(instances=[make.instance("i", state=state, fetched_at=at(time))])

    job = JOBS["instance_usage_hours"]
    job(
        spark,
        land_instance("01-01", "operational"),
        start="2024-01-01",
        end="2024-01-04",
        output_dir=out,
    )
    job(
        spark,
        land_instance("01-02", "stopped"),
        start="2024-01-02",
        end="2024-01-03",
        output_dir=out,
    )
    usage_df = spark.read.parquet(f"{out}/instance_usage.parquet")
    assert_rows(
        usage_df, [(date(2024, 1, 1), 24.0), (date(2024, 1, 3), 24.0)], "day", "hours"
    )
