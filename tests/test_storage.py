"""Test volume and snapshot reports against hand-computed results."""

import pytest

from fleetgauge.parameters import ParameterError
from fleetgauge.plans.storage import lineage, reports, snapshots, volumes
from tests import builders as make
from tests.builders import at, read_csv_column, read_csv_lines, links
from tests.comparison import assert_rows


@pytest.fixture
def land_in_cloud(land):
    return lambda cloud=None, **tables: land(
        accounts=[make.make_account()], clouds=[cloud or make.make_cloud()], **tables
    )


def test_unattached_report_lists_only_currently_available_non_image_volumes(
    spark, land_in_cloud
):
    disks = [
        make.make_volume("plain", status="Available", resource_uid="vol-1"),
        make.make_volume("no uid"),
        make.make_volume("image", resource_uid="x@IMAGES/y"),
        make.make_volume(
            "system image", resource_uid="a/SYSTEM@microsoft.compute/images/b"
        ),
        make.make_volume("reattached", fetch_id=2, status="in-use"),
        make.make_volume("reattached", fetch_id=1),
    ]
    data_dir = land_in_cloud(disk_volumes=disks)
    result = reports.unattached_volumes_report(spark, data_dir, export_csv=False)
    assert_rows(result, [("plain",), ("no uid",)], "href")


def test_unattached_report_classifies_storage_and_inherits_tags(spark, land):
    def make_disk(href, cloud="AzureRM", storage_account="store", **link_targets):
        group = {"name": storage_account}
        return make.make_volume(
            href, cloud_href=cloud, placement_group=group, links=links(**link_targets)
        )

    attributes = {
        "cloud_specific_attributes": {"account_type": "LRS", "Resource Group": "rg"}
    }
    data_dir = land(
        accounts=[make.make_account()],
        clouds=[
            make.make_cloud(name, cloud_href=name)
            for name in ("AzureRM", "Azure", "AWS")
        ],
        cloud_catalog=[
            make.make_resource("Premium", kind="volume_type", cloud_href="AzureRM"),
            make.make_resource("aws group", kind="placement_group", cloud_href="AWS"),
            make.make_resource("g", kind="placement_group", cloud_href="AzureRM")
            | attributes,
        ],
        disk_volumes=[
            make_disk("grouped", placement_group="G", volume_type="Premium"),
            make_disk("group gone", placement_group="gone"),
            make_disk("managed", volume_type="premium"),
            make_disk("type gone", volume_type="gone"),
            make_disk("bare"),
            make_disk("classic", "Azure", storage_account=""),
            make_disk("other", "AWS", placement_group="aws group"),
        ],
        resource_tags=[
            make.make_tags("grouped", "b", "a"),
            make.make_tags("g", "a"),
            make.make_tags("aws group", "x"),
        ],
    )
    expected = [
        ("grouped", "Unmanaged", "LRS", "store", "rg", '"b","a","a"'),
        ("group gone", "Unmanaged", "ERROR", "store", "Unknown", '""'),
        ("managed", "Managed", "Premium", "N/A", "Unknown", '""'),
        ("type gone", "Managed", None, "N/A", "Unknown", '""'),
        ("bare", "Unknown", "Unknown", "Unknown", "Unknown", '""'),
        ("classic", "Unmanaged", "Classic", "Unknown", "N/A", '""'),
        ("other", "N/A", "N/A", "N/A", "N/A", '""'),
    ]
    result = reports.unattached_volumes_report(spark, data_dir, export_csv=False)
    columns = (
        "href",
        "disk_type",
        "storage_type",
        "storage_account",
        "resource_group",
        "tags",
    )
    assert_rows(result, expected, *columns)


@pytest.fixture
def backups(land_in_cloud):
    def make_owned_snapshot(href, parent=None, **overrides):
        return make.make_snapshot(href, parent, aws_owner_id="T-1") | overrides

    return land_in_cloud(
        make.make_cloud(tenant_uid="t-1"),
        disk_volumes=[
            make.make_volume("v", status="in-use"),
            make.make_volume("far", account_id=2),
        ],
        volume_snapshots=[
            make_owned_snapshot("just old", "V", created_at="2023/10/31 23:59:59"),
            make_owned_snapshot("at cutoff", "v", created_at="2023/11/01"),
            make_owned_snapshot(
                "new by offset", "v", created_at="2023/10/31 20:00:00 -0800"
            ),
            make_owned_snapshot("ancient", "v"),
            make_owned_snapshot("orphan", "far"),
            make_owned_snapshot("impossible", "v", created_at="2023/02/30"),
            make_owned_snapshot("public", aws_owner_id="someone else"),
            make_owned_snapshot("ownerless", aws_owner_id=None),
        ],
    )


def test_old_snapshots_report_flags_missing_parent_volumes(spark, backups, out):
    result = reports.old_snapshots_report(spark, backups, output_dir=out)
    expected = [("just old", "V"), ("ancient", "v"), ("orphan", "Not Available")]
    assert_rows(result, expected, "href", "parent_volume")
    assert read_csv_column(out / "fleet_old_snapshots", "Href") == [
        "ancient",
        "just old",
        "orphan",
    ]
    assert read_csv_column(out / "fleet_undated_snapshots", "Reason") == ["unreadable"]


def test_later_cutoff_only_increases_old_snapshot_count(spark, backups):
    assert_rows(snapshots.snapshot_account_counts(spark, backups), [(1, 6, 1, 3)])
    later_cutoff_df = snapshots.snapshot_account_counts(
        spark, backups, cutoff="2023/11/01 00:00:01"
    )
    assert_rows(later_cutoff_df, [(1, 6, 1, 4)])


def test_retention_keeps_latest_and_unranked_snapshots(spark, backups):
    expected = [
        ("new by offset", 1, "keep"),
        ("at cutoff", 2, "keep"),
        ("just old", 3, "keep"),
        ("ancient", 4, "delete"),
        ("orphan", 1, "keep"),
        ("impossible", None, "keep"),
    ]
    result = snapshots.snapshot_retention_plan(spark, backups)
    assert_rows(result, expected, "href", "recency", "action")


def test_empty_volume_report_does_not_block_snapshot_report(spark, backups, out):
    result = reports.storage_reports_run(spark, backups, accounts="1", output_dir=out)
    assert_rows(result.groupBy("kind").count(), [("old_snapshot", 3)])
    assert not (out / "fleet_unattached_volumes").exists()
    assert read_csv_lines(out / "fleet_old_snapshots")[0] == (
        '"Account_ID","Account_Name","Cloud_Account_ID","Cloud","Snapshot_Name","Description",'
        '"Resource_UID","Size","Started_At","Updated_At","Cloud_Specific_Attributes","State",'
        '"Parent_Volume","Href","Tags"'
    )


def test_storage_run_validates_cutoff_before_writing_output(spark, land_in_cloud, out):
    data_dir = land_in_cloud(disk_volumes=[make.make_volume("v")])
    with pytest.raises(ParameterError):
        reports.storage_reports_run(spark, data_dir, cutoff="autumn", output_dir=out)
    assert not out.exists()


def test_csv_round_trip_preserves_text_and_overwrites_on_rerun(spark, land, out):
    texts = [
        '"',
        '""',
        '","',
        "a,b",
        " edges\t",
        "\\",
        '\\"',
        "\n",
        "a\r\nb",
        "\r",
        "#x",
        "☁🌙",
    ]
    texts += ["null", "\x00", "\ufeffmark", "long " * 5_000]
    disks = [make.make_volume(text, description=text, size=None) for text in texts]
    data_dir = land(disk_volumes=[*disks, make.make_volume("blank", description=None)])
    reports.report_csv_round_trip(spark, data_dir, output_dir=out)
    result = reports.report_csv_round_trip(spark, data_dir, output_dir=out)
    expected = [(text, text, None, '""') for text in texts] + [("blank", "", 10, '""')]
    assert_rows(result, expected, "href", "description", "size", "tags")
    assert read_csv_column(out / "fleet_volumes", "description") == sorted([*texts, ""])


def test_non_available_status_resets_idle_streak(spark, land_in_cloud):
    statuses = ["in-use", "available", None, "AVAILABLE", "available"]
    fetches = [
        make.make_volume(
            "v", status=status, fetch_id=day, fetched_at=at(f"01-0{day}"), size=day
        )
        for day, status in enumerate(statuses, start=1)
    ]
    result = volumes.volume_idle_since(spark, land_in_cloud(disk_volumes=fetches * 2))
    assert_rows(result, [(1, "v", 5, at("01-04"), 2, True)])


@pytest.fixture
def families(land):
    def make_restored_volume(href, snapshot_href, **overrides):
        return make.make_volume(
            href, links=links(parent_volume_snapshot=snapshot_href), **overrides
        )

    return land(
        disk_volumes=[
            make_restored_volume("v1", "deleted"),
            make_restored_volume("v2", "S1", status="in-use"),
            make_restored_volume("loop", "loop copy"),
            make.make_volume("alone"),
        ],
        volume_snapshots=[
            make.make_snapshot("s1", "v1"),
            make.make_snapshot("s2", "v2"),
            make.make_snapshot("loop copy", "loop"),
            make.make_snapshot("tail", "loop"),
        ],
    )


def test_lineage_root_is_oldest_existing_ancestor_or_null_for_cycles(spark, families):
    expected = [("v1", "v1", 0), ("s1", "v1", 1), ("v2", "v1", 2), ("s2", "v1", 3)]
    expected += [
        ("alone", "alone", 0),
        *((href, None, None) for href in ("loop", "loop copy", "tail")),
    ]
    assert_rows(
        lineage.storage_lineage(spark, families), expected, "href", "root_href", "depth"
    )


def test_family_with_in_use_volume_is_not_abandoned(spark, families):
    assert_rows(
        lineage.abandoned_storage_families(spark, families), [(1, "loop", 1, 2, 12)]
    )
