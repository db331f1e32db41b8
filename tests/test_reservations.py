"""Tests for the reserved capacity plan against hand-calculated results."""

import pytest

from fleetgauge.parameters import ParameterError
from fleetgauge.plans.compute.reservations import reserved_capacity_plan
from tests import builders as make
from tests.builders import at, read_csv_column, read_csv_lines
from tests.comparison import assert_rows


def test_deduplicates_machines_per_organization_and_applies_exact_threshold(
    spark, land, out
):
    def make_history(href, account_id, uid, *transition_days):
        states = zip(transition_days, ["Operational", "stopped"] * 2)
        common_fields = {"account_id": account_id, "resource_uid": uid}
        return [
            make.instance(
                href, "t", state=state, fetched_at=at(f"01-{day:02}"), **common_fields
            )
            for day, state in states
        ]

    def run_plan(start="2024-01-01", end="2024-01-11", **options):
        options |= {"start": start, "end": end, "output_dir": out}
        return reserved_capacity_plan(spark, data_dir, **options)

    data_dir = land(
        accounts=[
            make.make_account(1, org_id=7, failed_stage="session"),
            *(make.make_account(n, org_id=7) for n in (2, 3)),
            make.make_account(4, org_id=0),
        ],
        clouds=[make.make_cloud(account_id=n) for n in (1, 2, 3, 4)],
        cloud_catalog=[
            make.instance_type("t", "1 GB") | {"account_id": n} for n in (1, 2, 3, 4)
        ],
        instances=[
            *make_history("unreachable", 1, None, 1),
            *make_history("seen twice", 2, "UID", 1, 7),
            *make_history("seen twice", 3, "uid", 4),
            *make_history("nameless", 2, "", 1, 4, 6, 10),
            *make_history("nameless", 3, "", 2, 3),
            *make_history("brief", 4, "uid", 5, 6),
        ],
    )
    standalone_row = (4, "/c", "t", 1, 0, 24.0, 0.0)
    report_dir = out / "fleet_reserved_capacity_plan"
    assert_rows(
        run_plan(), [(1, "/c", "t", 3, 2, 18 * 24.0, 17 * 24.0), standalone_row]
    )
    assert read_csv_column(report_dir, "Reserve") == ["0", "2"]
    assert_rows(
        run_plan(required_percent=70.001),
        [(1, "/c", "t", 3, 1, 18 * 24.0, 240.0), standalone_row],
    )
    assert (
        run_plan("2023-01-01", "2023-02-01").isEmpty()
        and len(read_csv_lines(report_dir)) == 1
    )
    with pytest.raises(ParameterError):
        run_plan(required_percent=0)
