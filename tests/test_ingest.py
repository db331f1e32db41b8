"""Tests for ingesting landed JSON and incrementally updating stored tables."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.parameters import ParameterError
from fleetgauge.plans.azure.audit import azure_rollout_direct
from fleetgauge.plans.compute.inventory import vm_inventory_report
from fleetgauge.plans.compute.utilization import instance_utilization_report
from fleetgauge.plans.ingest import flat_tables, responses, upserts
from fleetgauge.sinks.buckets import BUCKETS_SETTING
from fleetgauge.sources.tables import Tables
from fleetgauge.statements import load_job_sql
from tests import builders as make
from tests.builders import CPU_IDLE, at, links, write_tables
from tests.comparison import assert_matches_sql, assert_rows

FETCH = {
    "account_id": 1,
    "cloud_href": "/c",
    "fetch_id": 5,
    "fetched_at": "2024-01-02T03:04:05Z",
}


@pytest.fixture
def land_json(tmp_path_factory):
    def write_sources(**sources):
        landing_dir = tmp_path_factory.mktemp("json")
        for source, records in sources.items():
            source_dir = landing_dir / source
            source_dir.mkdir(parents=True)
            lines = [
                record if isinstance(record, str) else json.dumps(record)
                for record in records
            ]
            (source_dir / "responses.jsonl").write_text("\n".join(lines))
        return str(landing_dir)

    return write_sources


def test_invalid_records_are_quarantined_and_reload_is_idempotent(
    spark, land_json, out
):
    disk = FETCH | {"href": "v", "name": "", "created_at": "2020/01/02"}
    # Synthetic corrupt records. The first would be the latest record if it were not truncated.
    truncated = json.dumps(disk | {"fetch_id": 9})[:-1]
    malformed = [truncated, "<html>", json.dumps(disk | {"size": "x"})]
    incomplete = json.dumps({"account_id": 1, "name": "no href"})
    latest = disk | {
        "fetch_id": 6,
        "cloud_specific_attributes": {"a": None, "b": {"c": 1}},
    }
    landing_dir = land_json(
        accounts=[{"account_id": 1, "account_name": "one"}],
        disk_volumes=[latest, disk, latest, "", *malformed, incomplete],
    )
    for _ in range(2):
        result = responses.landed_inventory_load(spark, landing_dir, output_dir=out)
        created_at = at("01-02").replace(year=2020)
        assert_rows(
            result, [("disk_volumes", 1, "v", "one", None, "", created_at, 0, 2)]
        )
        expected = [(line, "malformed", "disk_volumes") for line in malformed]
        expected.append((incomplete, "incomplete", "disk_volumes"))
        assert_rows(spark.read.parquet(f"{out}/quarantine.parquet"), expected)


def test_missing_landing_dir_raises_without_writing_tables(spark, tmp_path, out):
    with pytest.raises(ParameterError, match="nothing has been landed"):
        responses.landed_inventory_load(spark, str(tmp_path / "typo"), output_dir=out)
    assert not out.exists()


def test_reports_run_on_tables_built_from_raw_responses(spark, land_json, out):
    def make_cloud_account(account_id):
        return {
            "account_id": account_id,
            "tenant_uid": "t",
            "links": {"cloud": {"href": "/c"}},
        }

    landing_dir = land_json(
        projects=[
            {"id": "1", "links": {"org": {"id": "7"}}, "legacy": {"account_url": "u"}}
        ],
        account_names=[
            {"account_id": 1, "name": "one"},
            {"account_id": 2, "name": "two"},
        ],
        fetch_errors=[
            {"account_id": 3, "stage": "session"},
            {"account_id": 2, "cloud_href": "/c", "stage": "volumes"},
        ],
        clouds=[
            {"account_id": 1, "display_name": "AWS East", "links": links(self="/c")},
            {"account_id": 2, "display_name": "EC2 West", "links": links(self="/c")},
        ],
        cloud_accounts=[make_cloud_account(1), make_cloud_account(2)],
        instance_types=[
            FETCH | {"name": "small", "memory": 1024, "links": links(self="/t")}
        ],
        instances=[FETCH | {"links": links(self="/i", instance_type="/t")}] * 2,
        volume_attachments=[
            {
                "fetch_id": 5,
                "attachments": [{"device_id": "/dev/sdf", "links": links(volume="/v")}],
            }
        ],
        metric_catalog=[
            {
                "fetch_id": 5,
                "monitoring_metrics": [{"plugin": "cpu-0", "view": "cpu-idle"}],
            }
        ],
        tags=[make.make_tags("/i", "b", "a")],
        metric_data=[
            make.make_window(
                "/i", CPU_IDLE, [60, None], window_start="2024-01-05T00:00:00Z"
            )
        ],
    )
    responses.management_responses_load(spark, landing_dir, output_dir=out)

    expected_accounts = [(1, 7, "one", "u", None), (2, None, "two", None, None)]
    expected_accounts.append((3, None, None, None, "session"))
    assert_rows(spark.read.parquet(f"{out}/accounts.parquet"), expected_accounts)
    clouds_df = spark.read.parquet(f"{out}/clouds.parquet")
    assert_rows(
        clouds_df, [("t", None), (None, ["volumes"])], "tenant_uid", "failed_stages"
    )
    utilization_df = instance_utilization_report(spark, str(out), export_csv=False)
    assert_rows(
        utilization_df, [("/i", "small", 40.0)], "href", "instance_type", "cpu_max"
    )
    inventory_df = vm_inventory_report(spark, str(out), export_csv=False)
    assert_rows(inventory_df, [(1, '"b","a"')], "attached_disks", "tags")


def test_provider_listing_fields_map_to_table_columns(spark, land_json, out):
    vm_fields = {
        "Id": "/vm",
        "Name": "vm",
        "ResourceGroupName": "g",
        "Location": "north",
    }
    vm_state = {
        "OSProfile": {"WindowsConfiguration": {"ProvisionVMAgent": True}},
        "Statuses": [{}, {"DisplayStatus": "VM running"}],
    }
    landing_dir = land_json(
        subscriptions=[{"SubscriptionId": "SUB", "SubscriptionName": "Main"}],
        vms=[vm_fields | vm_state | {"subscription_id": "sub"}],
        vm_extensions=[
            {"resource_id": "/vm", "Extensions": [{"ProvisioningState": "Failed"}]}
        ],
        ec2_instances=[
            {
                "page_id": 1,
                "region": "r",
                "Reservations": [{"Instances": [{"InstanceId": "i"}]}],
            }
        ],
        workspaces=[{"page_id": 2, "region": "r", "Workspaces": [{"WorkspaceId": "w"}]}]
        * 2,
    )
    summary_df = responses.provider_listings_load(spark, landing_dir, output_dir=out)
    assert_rows(summary_df, [("azure_vms", 1, 1), ("aws_listings", 2, 2)])
    vms_df = spark.read.parquet(f"{out}/azure_vms.parquet")
    assert_rows(
        vms_df,
        [("Main", ["Failed"])],
        "subscription_name",
        "extensions.provisioning_state",
    )
    rollout_df = azure_rollout_direct(spark, str(out))
    assert_rows(rollout_df, [("/vm", "vm", "g", "sub", "reboot", "IaaSDiagnostics")])
    resources_df = flat_tables.aws_resources_load(spark, str(out))
    assert_rows(resources_df, [("ec2", "r", "i", 1, 1), ("workspaces", "r", "w", 1, 2)])


def test_azure_and_aws_responses_load_latest_metric_grains(spark, land_json, out):
    def make_response(resource_id, fetch_id, **payload):
        series = {
            "namespace": "n",
            "region": "r",
            "resource_id": resource_id,
            "metric": "m",
        }
        return series | {"fetch_id": fetch_id} | payload

    first = {"Timestamp": "2024-01-01T00:00:00Z"}
    second = {"Timestamp": "2024-01-01T02:00:00+01:00"}
    landing_dir = land_json(
        azure_metrics=[
            make_response("vm", 2, MetricValues=[first]),
            make_response(
                "vm", 1, MetricValues=[first | {"Average": 9}, second | {"Average": 4}]
            ),
            make_response("untimed", 1, MetricValues=[{"Average": 9}]),
        ],
        aws_metrics=[
            make_response(
                "i", 1, Datapoints=[first | {"Maximum": 3, "Minimum": 1, "Sum": 8}]
            ),
            make_response("quiet", 1, Datapoints=[]),
        ],
    )
    expected = [
        ("vm", "m", 2, at("01-01"), at("01-01 01:00"), 4.0, None, None, None),
        ("i", "m", 1, at("01-01"), at("01-01"), None, 3.0, 1.0, 8.0),
    ]
    assert_rows(
        responses.metric_responses_load(spark, landing_dir, output_dir=out), expected
    )
    quarantine_df = spark.read.parquet(f"{out}/quarantine.parquet")
    assert_rows(quarantine_df, [("azure_metrics", "incomplete")], "source", "reason")


def test_each_series_is_written_to_one_file_despite_duplicates_and_nulls(
    spark, land_json, out, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    points = [
        {"Timestamp": f"2024-01-01T{hour:02}:00:00Z", "Average": 1}
        for hour in range(24)
    ]
    request = {"fetch_id": 1, "namespace": "n", "region": "r", "metric": "m"}
    first_fetch = [
        request | {"resource_id": vm, "MetricValues": points} for vm in ("a", "b", None)
    ]
    null_average = first_fetch[0] | {
        "fetch_id": 2,
        "MetricValues": [points[0] | {"Average": None}],
    }
    null_points = first_fetch[1] | {"fetch_id": 2, "MetricValues": None}
    landing_dir = land_json(
        azure_metrics=[null_average, null_points, *first_fetch, *first_fetch]
    )
    responses.metric_responses_load(spark, landing_dir, output_dir=out)
    stored_df = Tables(spark, str(out)).metric_grains.withColumn(
        "file", F.input_file_name()
    )
    counts_df = stored_df.groupBy("resource_id", "file").agg(
        F.count("*"), F.count("average")
    )
    assert_rows(counts_df.drop("file"), [("a", 24, 23), ("b", 24, 24)])


def test_reload_overwrites_day_partition_even_with_no_rows(spark, land, out):
    def make_windows(fetch_id, points):
        return [
            make.make_window(
                "i", CPU_IDLE, points, start="01-10 23:59:40", fetch_id=fetch_id
            )
        ]

    def load(data_dir, *days):
        df = flat_tables.monitoring_points_load(
            spark, data_dir, days=days, output_dir=out
        )
        return df.select("day", "total")

    jan_10 = date(2024, 1, 10)
    jan_11 = date(2024, 1, 11)
    assert_rows(
        load(land(monitoring_data=make_windows(1, [1, 2]))),
        [(jan_10, 1.0), (jan_11, 2.0)],
    )
    refetched_dir = land(monitoring_data=make_windows(2, [None, 5, 0]))
    assert_rows(load(refetched_dir, "2024-01-11"), [(jan_10, 1.0), (jan_11, 5.0)])
    assert_rows(load(refetched_dir, "2024-01-10"), [(jan_11, 5.0)])


@pytest.mark.parametrize(
    "job, table",
    [
        (upserts.instance_inventory_upsert, "instances"),
        (upserts.metric_grains_merge, "metric_grains"),
    ],
)
def test_upserts_are_idempotent_and_order_independent(
    spark, awkward_rows, awkward_dir, tmp_path, out, job, table
):
    batch_dirs = [
        write_tables(tmp_path / str(index), **{table: awkward_rows[table][index::3]})
        for index in range(3)
    ]
    for index in (2, 0, 1, 2):
        result = job(spark, batch_dirs[index], output_dir=out)
    assert_matches_sql(result, load_job_sql(job), awkward_dir)


def make_azure_vm(fetch_id, power_state):
    vm_fields = {
        "Id": "/vm",
        "Name": "vm",
        "ResourceGroupName": "g",
        "Location": "north",
    }
    statuses = [{}, {"DisplayStatus": power_state}]
    return vm_fields | {
        "subscription_id": "sub",
        "fetch_id": fetch_id,
        "Statuses": statuses,
    }


def test_partial_load_preserves_data_it_does_not_replace(spark, land_json, out):
    def make_workspaces(workspace_id):
        return [
            {"page_id": 2, "region": "r", "Workspaces": [{"WorkspaceId": workspace_id}]}
        ]

    ec2 = [
        {
            "page_id": 1,
            "region": "r",
            "Reservations": [{"Instances": [{"InstanceId": "i"}]}],
        }
    ]
    full_dir = land_json(
        vms=[make_azure_vm(1, "VM running")],
        ec2_instances=ec2,
        workspaces=make_workspaces("a"),
    )
    responses.provider_listings_load(spark, full_dir, output_dir=out)
    partial_dir = land_json(workspaces=make_workspaces("b"))
    summary_df = responses.provider_listings_load(spark, partial_dir, output_dir=out)
    assert_rows(summary_df, [("azure_vms", 1, 1), ("aws_listings", 2, 2)])
    assert_rows(
        flat_tables.aws_resources_load(spark, str(out)), [("i",), ("b",)], "resource_id"
    )


def test_partial_load_does_not_overwrite_externally_written_tables(
    spark, land_json, out
):
    write_tables(out, accounts=[make.make_account()], azure_vms=[make.vm("a")])
    landing_dir = land_json(disk_volumes=[FETCH | {"href": "v"}])
    result = responses.landed_inventory_load(spark, landing_dir, output_dir=out)
    assert_rows(result, [("v", "account 1")], "href", "account_name")
    with pytest.raises(ParameterError, match="azure_vms would lose"):
        responses.provider_listings_load(
            spark, land_json(subscriptions=[]), output_dir=out
        )
    assert spark.read.parquet(f"{out}/azure_vms.parquet").count() == 1


@pytest.mark.parametrize("order", [1, -1])
def test_load_keeps_latest_fetch_per_vm(spark, land_json, out, order):
    def make_extensions(fetch_id, name):
        return {
            "resource_id": "/vm",
            "fetch_id": fetch_id,
            "Extensions": [{"Name": name}],
        }

    landing_dir = land_json(
        vms=[make_azure_vm(1, "VM stopped"), make_azure_vm(2, "VM running")][::order],
        vm_extensions=[make_extensions(3, "removed"), make_extensions(4, "added")][
            ::order
        ],
    )
    responses.provider_listings_load(spark, landing_dir, output_dir=out)
    vms_df = spark.read.parquet(f"{out}/azure_vms.parquet")
    expected = [([None, "VM running"], ["added"])]
    assert_rows(vms_df, expected, "statuses.display_status", "extensions.name")


@pytest.mark.parametrize("order", [1, -1])
def test_successful_fetch_clears_earlier_failure(spark, land_json, out, order):
    def make_record(account_id, fetch_id, **fields):
        return {"account_id": account_id, "fetch_id": fetch_id} | fields

    errors = [make_record(1, 1, stage="session"), make_record(2, 9, stage="session")]
    errors += [
        make_record(1, 4, stage=stage, cloud_href="/c")
        for stage in ("volumes", "instances")
    ]
    clouds = [
        make_record(1, n, display_name=f"AWS {9 - n}", links=links(self="/c"))
        for n in (2, 3)
    ]
    names = [
        make_record(1, 2, name="old"),
        make_record(1, 3, name="new"),
        make_record(2, 8, name="two"),
    ]
    landing_dir = land_json(
        fetch_errors=errors[::order],
        account_names=names[::order],
        clouds=clouds[::order],
        volumes=[FETCH | {"links": links(self="/v")}],
    )
    responses.management_responses_load(spark, landing_dir, output_dir=out)
    accounts_df = spark.read.parquet(f"{out}/accounts.parquet")
    assert_rows(
        accounts_df, [("new", None), ("two", "session")], "account_name", "failed_stage"
    )
    clouds_df = spark.read.parquet(f"{out}/clouds.parquet")
    assert_rows(clouds_df, [("AWS 6", ["instances"])], "display_name", "failed_stages")


def test_failure_without_fetch_id_persists_until_later_load(spark, land_json, out):
    def load_and_get_failed_stage(**sources):
        responses.management_responses_load(spark, land_json(**sources), output_dir=out)
        return spark.read.parquet(f"{out}/accounts.parquet").first().failed_stage

    names = [{"account_id": 1, "fetch_id": 7, "name": "one"}]
    errors = [{"account_id": 1, "stage": "session"}]
    assert (
        load_and_get_failed_stage(account_names=names, fetch_errors=errors) == "session"
    )
    assert load_and_get_failed_stage(account_names=names) is None


def test_single_cloud_load_preserves_other_accounts_and_earlier_fetches(
    spark, land_json, out
):
    def make_record(account_id, href, fetch_id, cloud_href="/c"):
        fetch_keys = {
            "account_id": account_id,
            "cloud_href": cloud_href,
            "fetch_id": fetch_id,
        }
        return FETCH | fetch_keys | {"links": links(self=href)}

    def make_cpu_window(account_id, fetch_id):
        fetch_keys = {"account_id": account_id, "fetch_id": fetch_id}
        return make.make_window(
            "/i", CPU_IDLE, [1, 2], window_start="2024-01-05T00:00:00Z", **fetch_keys
        )

    def load(**sources):
        responses.management_responses_load(spark, land_json(**sources), output_dir=out)

    tables = Tables(spark, str(out))
    load(
        account_names=[{"account_id": n, "name": f"account {n}"} for n in (1, 2)],
        clouds=[{"account_id": n, "links": links(self="/c")} for n in (1, 2)],
        fetch_errors=[make_record(n, None, 20) | {"stage": "volumes"} for n in (1, 2)],
        volumes=[make_record(1, "/v", 1), make_record(2, "/v", 2)],
        instances=[make_record(1, "/i", 3), make_record(2, "/i", 4)],
        snapshots=[
            make_record(1, "/s", 5),
            make_record(2, "/deleted", 6),
            make_record(2, "/other", 7, "/d"),
        ],
        tags=[make.make_tags("/v", "old", account_id=n) for n in (1, 2)],
        metric_data=[make_cpu_window(1, 8)],
    )
    unchanged_files = [
        *tables.disk_volumes.inputFiles(),
        *tables.monitoring_data.inputFiles(),
    ]
    unchanged_files += (
        tables.volume_snapshots.filter("account_id = 1")
        .select(F.input_file_name())
        .first()
    )
    for _ in ("retry", "the same files again"):
        load(
            account_names=[{"account_id": 2, "name": "renamed"}],
            volumes=[make_record(2, "/v", 21)],
            instances=[make_record(2, "/i", 22)],
            volume_attachments=[
                {"fetch_id": 3, "attachments": [{"device_id": "late"}]}
            ],
            snapshots=[make_record(2, "/new", 23), make_record(2, "/stale", 0, "/d")],
            tags=[make.make_tags("/v", "new", account_id=2)],
            metric_data=[make_cpu_window(1, 8), make_cpu_window(2, 24)],
        )
    assert_rows(tables.accounts, [("account 1",), ("renamed",)], "account_name")
    assert_rows(
        tables.clouds, [(1, ["volumes"]), (2, None)], "account_id", "failed_stages"
    )
    assert_rows(tables.disk_volumes, [(1,), (2,), (21,)], "fetch_id")
    expected_devices = [(3, ["late"]), (4, None), (22, None)]
    assert_rows(
        tables.instances, expected_devices, "fetch_id", "volume_attachments.device_id"
    )
    assert_rows(tables.volume_snapshots, [("/s",), ("/new",), ("/other",)], "href")
    assert_rows(
        tables.resource_tags, [(1, ["old"]), (2, ["new"])], "account_id", "tags.name"
    )
    window_ends_df = tables.monitoring_data.selectExpr(
        "fetch_id", "timestamp_micros(end_micros)"
    )
    assert_rows(window_ends_df, [(8, at("01-05 00:00:20")), (24, at("01-05 00:00:20"))])
    stored_dfs = [tables.disk_volumes, tables.monitoring_data, tables.volume_snapshots]
    assert set(unchanged_files) < {
        file for df in stored_dfs for file in df.inputFiles()
    }


def test_management_load_raises_if_externally_written_table_would_lose_data(
    spark, land_json, out
):
    write_tables(out, volume_snapshots=[make.make_snapshot("s")])
    with pytest.raises(ParameterError, match="volume_snapshots would lose"):
        responses.management_responses_load(
            spark, land_json(snapshots=[]), output_dir=out
        )


def test_retry_with_different_bucket_count_replaces_only_refetched_listings(
    spark, land_json, configure, out
):
    def load(num_buckets, href, account_ids):
        configure({BUCKETS_SETTING: num_buckets})
        records = [
            FETCH | {"account_id": n, "links": links(self=href)} for n in account_ids
        ]
        responses.management_responses_load(
            spark, land_json(snapshots=records), output_dir=out
        )
        return spark.read.parquet(f"{out}/volume_snapshots.parquet")

    load(3, "/first", range(20))
    snapshots_df = load(50, "/retried", [4, 5])
    expected = [(n, "/retried" if n in (4, 5) else "/first") for n in range(20)]
    assert_rows(snapshots_df, expected, "account_id", "href")
    assert_rows(snapshots_df.select("account_bucket").distinct(), [(0,), (1,), (2,)])
