"""Test account selection for report requests and cross-account reporting."""

import pytest

from fleetgauge.parameters import ParameterError
from fleetgauge.plans.account_reports import load_report_tables
from fleetgauge.plans.accounts.organizations import organization_report_run
from fleetgauge.plans.accounts.tenants import tenant_sharing_groups
from fleetgauge.views import register_report_views
from tests import builders as make
from tests.builders import read_csv_column, read_csv_rows
from tests.comparison import assert_rows


@pytest.fixture
def organizations(land):
    accounts = [
        make.make_account(1, org_id=5, account_url="https://main.example/api"),
        make.make_account(6, org_id=5, failed_stage="clouds"),
        make.make_account(11, org_id=5, account_url="https://far.example/api"),
        make.make_account(12, org_id=5, failed_stage="session"),
        make.make_account(20, org_id=9, failed_stage="session"),
        make.make_account(21, org_id=9),
        make.make_account(30, org_id=0),
        make.make_account(40, org_id=4, failed_stage="clouds"),
    ]
    account_ids = [account["account_id"] for account in accounts]
    return land(
        accounts=accounts,
        clouds=[make.make_cloud(account_id=account_id) for account_id in account_ids],
        instances=[
            make.instance("i", account_id=account_id) for account_id in account_ids
        ],
    )


@pytest.mark.parametrize(
    "accounts, organization, covered",
    [
        ("21, 1,21", None, [1, 21]),
        ("1", 0, [1]),
        ("1,1", 5, [1, 6, 11]),
        ([1, 30], 5, [1, 30]),
        ("12,21,404", None, [21]),
    ],
)
def test_child_accounts_are_included_only_for_single_parent_requests(
    spark, organizations, accounts, organization, covered
):
    tables = load_report_tables(spark, organizations, accounts, organization)
    assert_rows(
        tables.instances, [(account_id,) for account_id in covered], "account_id"
    )


def test_failed_parent_account_raises_parameter_error(spark, organizations):
    with pytest.raises(ParameterError, match="no account is left"):
        load_report_tables(spark, organizations, "20", 9)


def test_registered_report_views_can_be_joined(spark, organizations):
    register_report_views(spark, organizations, accounts="1", organization=5)
    sql = """SELECT account_id, coverage_days, tags
        FROM instance_utilization JOIN vm_inventory USING (account_id, href)
        ANTI JOIN unattached_volumes USING (account_id)
        ANTI JOIN old_snapshots USING (account_id)"""
    assert_rows(spark.sql(sql), [(1, 0.0, '""'), (11, 0.0, '""')])


def test_writes_one_report_per_non_empty_organization(spark, organizations, out):
    result = organization_report_run(spark, organizations, output_dir=out)
    expected = [
        (1, 5, "parent", None, 1),
        (6, 5, "child", None, 0),
        (11, 5, "child", "far.example", 1),
        (40, 4, "parent", None, 0),
    ]
    assert_rows(result, expected)
    (report_dir,) = (out / "fleet_vm_inventories").glob("request_id=*")
    assert report_dir.name == "request_id=5"
    assert read_csv_column(report_dir, "Account_ID") == ["1", "11"]
    failed_requests = read_csv_rows(out / "fleet_failed_requests")
    assert failed_requests == [
        {"Request": "9", "Accounts": "20", "Organization_ID": "9"}
    ]


def test_reads_requests_from_csv(spark, organizations, tmp_path, out):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        'Request,Accounts,Organization_ID\npair,"21, 30,21",9\nall,11,5\nnone,x,\n'
    )
    organization_report_run(
        spark, organizations, requests_csv=str(requests_path), output_dir=out
    )
    reports_dir = out / "fleet_vm_inventories"
    assert read_csv_column(reports_dir / "request_id=pair", "Account_ID") == [
        "21",
        "30",
    ]
    assert read_csv_column(reports_dir / "request_id=all", "Account_ID") == ["1", "11"]
    assert read_csv_column(out / "fleet_failed_requests", "Request") == ["none"]


def test_shared_tenants_link_accounts_only_within_same_provider(spark, land):
    tenancies = [
        (1, "AWS", "a"),
        (2, "aws", "A"),
        (2, "Google", "b"),
        (3, "Google", "b"),
    ]
    tenancies += [
        (4, "EC2", "a"),
        (4, "AWS", ""),
        (5, "AWS", ""),
        (9, "EC2", "a"),
        (9, "AWS", "a"),
    ]
    data_dir = land(
        accounts=[
            make.make_account(account_id, org_id=account_id % 3)
            for account_id in range(1, 6)
        ],
        clouds=[
            make.make_cloud(
                name, account_id=account_id, cloud_href=name, tenant_uid=tenant
            )
            for account_id, name, tenant in tenancies
        ],
    )
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1), (5, 5, 1, 1)]
    assert_rows(tenant_sharing_groups(spark, data_dir), expected)
