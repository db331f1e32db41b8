"""Tests for stored request statuses and reports across failures, interruptions and retries."""

from itertools import count

import pytest

from fleetgauge.jobs import JOBS
from fleetgauge.plans.accounts.snapshot_requests import snapshot_requests_resume
from fleetgauge.sinks.reports import Field, ReportFolder
from fleetgauge.sinks.requests import RequestRun, open_status_table
from tests import builders as make
from tests.builders import at, read_csv_column, read_csv_lines, write_tables
from tests.comparison import assert_rows

ACCOUNTS = (1, 2, 3, 4)


@pytest.fixture
def fleet(spark, tmp_path):
    """Return a factory that writes tables for four organizations, the last without resources.

    Account IDs passed to the factory are marked as having failed to log in.
    """
    dir_counter = count()
    return lambda *failed_ids: write_tables(
        tmp_path / str(next(dir_counter)),
        accounts=[
            make.make_account(
                n, org_id=n, failed_stage="session" if n in failed_ids else None
            )
            for n in ACCOUNTS
        ],
        clouds=[make.make_cloud(account_id=n) for n in ACCOUNTS],
        instances=[make.instance("i", account_id=n) for n in ACCOUNTS[:3]],
        volume_snapshots=[make.make_snapshot("s", account_id=n) for n in ACCOUNTS[:3]],
    )


def read_request_statuses(spark, output_dir, name):
    return open_status_table(
        spark, ReportFolder(spark, output_dir, "fleet"), name
    ).read()


@pytest.mark.parametrize(
    "job, report, name",
    [
        ("organization_report_run", "vm_inventories", "requests"),
        ("snapshot_requests_run", "old_snapshots_by_request", "snapshot_requests"),
    ],
)
def test_failures_clear_reports_and_persist_until_retried(
    spark, fleet, tmp_path, out, job, report, name
):
    def read_reported_accounts():
        folders = (out / f"fleet_{report}" / f"request_id={n}" for n in ACCOUNTS)
        return [
            account
            for folder in folders
            for account in read_csv_column(folder, "Account_ID")
        ]

    JOBS[job](spark, fleet(), run_time="2024-01-01", output_dir=out)
    assert read_reported_accounts() == ["1", "2", "3"]
    JOBS[job](spark, fleet(2, 3), run_time="2024-01-02", output_dir=out)
    assert read_reported_accounts() == ["1"]
    assert all(
        len(read_csv_lines(folder)) == 1 for folder in out.glob("*/request_id=2")
    )

    retry_csv = tmp_path / "retry.csv"
    retry_csv.write_text("Request,Accounts,Organization_ID\n2,2,2\n")
    JOBS[job](
        spark,
        fleet(),
        requests_csv=str(retry_csv),
        run_time="2024-01-03",
        output_dir=out,
    )
    assert read_reported_accounts() == ["1", "2"]
    assert read_csv_column(out / f"fleet_failed_{name}", "Request") == ["3"]
    expected = [
        ("1", "written", 1, 2, at("01-02"), at("01-02")),
        ("2", "written", 1, 3, at("01-03"), at("01-03")),
        ("3", "failed", None, 2, at("01-02"), at("01-01")),
        ("4", "empty", 0, 2, at("01-02"), at("01-02")),
    ]
    assert_rows(read_request_statuses(spark, out, name).drop("lines"), expected)


def test_resume_processes_only_interrupted_or_failed_requests(
    spark, fleet, out, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(RequestRun, "export", simulate_failure)
        snapshot_requests_resume(spark, fleet(), output_dir=out)
    assert_rows(
        read_request_statuses(spark, out, "snapshot_requests"),
        [("running",)] * 4,
        "status",
    )

    snapshot_requests_resume(spark, fleet(3), output_dir=out)
    first_report_files = list(
        out.glob("fleet_old_snapshots_by_request/request_id=1/*.csv")
    )
    expected = [
        ("1", "written", 2),
        ("2", "written", 2),
        ("3", "written", 3),
        ("4", "empty", 2),
    ]
    for _ in ("the failed one", "nothing left"):
        statuses = snapshot_requests_resume(spark, fleet(), output_dir=out)
        assert_rows(statuses, expected, "request_id", "status", "attempts")
    assert first_report_files and all(part.exists() for part in first_report_files)


def test_clearing_many_reports_uses_bounded_number_of_spark_jobs(spark, out):
    reports = ReportFolder(spark, out, "fleet")
    layout = [Field('An "id"', "id")]
    df = spark.range(40).selectExpr("id", "concat('a/b: ', id) AS request_id")
    reports.write_each(df, "each", layout, df.select("request_id"))
    sc = spark.sparkContext
    sc.setJobGroup("withdrawal", "")
    reports.write_each(
        df.filter("id = 0"), "each", layout, df.filter("id < 39").drop("id")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("withdrawal")) < 10
    contents = sorted(
        read_csv_lines(folder) for folder in out.glob("fleet_each/request_id=*")
    )
    header = '"An ""id"""'
    assert contents == [[header]] * 38 + [[header, '"0"'], [header, '"39"']]
