"""Tests for the waste findings register with partial, failed, repeated and late runs."""

from datetime import UTC

import pytest

from fleetgauge.plans.accounts.findings import WasteChecks, waste_findings_register
from fleetgauge.sinks.register import FindingsRegister
from fleetgauge.sinks.reports import ReportFolder
from tests import builders as make
from tests.builders import CPU_IDLE, at, read_csv_rows, write_tables
from tests.comparison import assert_rows


def test_register_handles_out_of_order_and_repeated_runs(spark, out):
    register = FindingsRegister(spark, str(out))

    def record_run(day, found, cleared=""):
        rows = [("kind", 1, href, href in found) for href in found + cleared]
        schema = "kind string, account_id bigint, href string, found boolean"
        observations_df = spark.createDataFrame(rows, schema).coalesce(1)
        register.record(at(f"01-0{day}").replace(tzinfo=UTC), observations_df, None)

    def assert_entries(*entries):
        expected = [
            (
                href,
                at(f"01-0{opened_day}"),
                closed_day and at(f"01-0{closed_day}"),
                *rest,
            )
            for href, opened_day, closed_day, *rest in entries
        ]
        assert_rows(register.read().drop("kind", "account_id"), expected)

    record_run(1, "abc")
    record_run(3, "abd", cleared="e")
    recurring_entries = [(href, 1, None, 2, False) for href in "ab"]
    assert_entries(*recurring_entries, ("c", 1, 3, 1, False), ("d", 3, None, 1, False))
    record_run(2, "ade", cleared="b")
    record_run(1, "abc")
    assert_entries(
        ("a", 1, None, 3, False),
        ("b", 1, 2, 1, True),
        ("b", 3, None, 1, False),
        ("c", 1, 2, 1, False),
        ("d", 2, None, 2, False),
        ("e", 2, 3, 1, True),
    )


def test_run_updates_only_requested_accounts_and_failure_closes_no_findings(
    spark, tmp_path, out
):
    def run_checks(time, accounts=None, folder="landed"):
        options = {"run_times": f"2024-{time}", "accounts": accounts, "output_dir": out}
        return waste_findings_register(spark, str(tmp_path / folder), **options)

    states = [{}, {"status": "in-use", "fetched_at": at("01-15")}]
    write_tables(
        tmp_path / "landed",
        accounts=[make.make_account(1), make.make_account(2, failed_stage="session")],
        disk_volumes=[
            make.make_volume("v", account_id=n, **state)
            for state in states
            for n in (1, 2)
        ],
        monitoring_data=[make.make_window("i", CPU_IDLE, [99, 0, 96], "01-02")],
    )
    run_checks("01-10")
    partition = out / "fleet_waste_findings/run=2024-01-10T000000/accounts=all"
    assert [row["Run_Time"] for row in read_csv_rows(partition)] == [
        "2024-01-10T00:00:00Z"
    ] * 3
    run_checks("01-20", "1, 1")
    register_df = run_checks("01-20", "2")
    assert (
        len(read_csv_rows(partition)) == 3
        and len(list(partition.parents[1].iterdir())) == 1
    )

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_checks("01-10", folder="absent")
    assert read_csv_rows(partition) == []
    expected = [(1, "i", "unmeasured"), (1, "v", "resolved"), (2, "v", "open")]
    assert_rows(register_df, expected, "account_id", "href", "status")
    checks = WasteChecks(spark, ReportFolder(spark, out, "fleet"))
    assert checks.register.read().filter("closed_at IS NULL").count() == 1
    statuses = [
        ("01-10", "all", "failed"),
        ("01-20", "1", "empty"),
        ("01-20", "2", "failed"),
    ]
    expected = [(at(time), *rest, None) for time, *rest in statuses]
    assert_rows(checks.statuses.read().drop("problem"), expected)
