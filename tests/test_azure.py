"""Tests for the Azure audit, rollout plan, metrics and diagnostics settings."""

import base64
import json
import re
from functools import partial
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from fleetgauge.operators.azure import DEFAULT_COUNTERS, INSTALLED_WINDOWS_CPU
from fleetgauge.parameters import ParameterError
from fleetgauge.plans.azure import audit, counters, metrics
from fleetgauge.plans.azure.subscriptions import (
    azure_chosen_counters_run,
    azure_subscription_run,
)
from tests import builders as make
from tests.builders import (
    GIB,
    read_csv_column,
    read_csv_lines,
    read_csv_rows,
    make_extension,
)
from tests.comparison import assert_rows, query_duckdb

CPU, AVAILABLE, USED = (linux for _, linux in DEFAULT_COUNTERS.values())
WINDOWS_OS_PROFILE = {"windows_configuration": {}, "linux_configuration": {}}


@pytest.fixture
def vms(land):
    return land(
        azure_vms=[
            make.vm(
                "sound",
                make_extension(state="Failed"),
                make_extension("LINUXDIAGNOSTIC", "succeeded"),
            ),
            make.vm("asleep", make_extension(), power="VM deallocated"),
            make.vm("short", make_extension(settings="ü" * 300)),
            make.vm(
                "wrong", make_extension(), os_profile=WINDOWS_OS_PROFILE, power=None
            ),
            make.vm(
                "unknown", make_extension(), os_profile=None, subscription_id="sub-b"
            ),
        ],
        metric_grains=[
            make.make_grain("/vms/sound", CPU, "01-17 11:59", 99, 99),
            make.make_grain("/vms/sound", CPU, "01-17 12:00", 10, 20),
            make.make_grain("/vms/sound", CPU, "01-20", 70, 99, fetch_id=1),
            make.make_grain("/vms/sound", CPU, "01-20", None, None, fetch_id=2),
            make.make_grain("/vms/sound", CPU, "01-21", 50, 80),
            make.make_grain("/vms/sound", USED, "01-20", GIB, GIB),
            make.make_grain("/vms/sound", USED, "01-21", 2 * GIB, 3 * GIB),
            make.make_grain("/vms/sound", AVAILABLE, "01-22", 0, 2.25 * GIB),
            make.make_grain("/vms/sound", "Queue.`Depth`", "01-22", 7),
            make.make_grain("/vms/short", CPU, "01-21", 50, 80),
        ],
    )


def test_audit_writes_full_and_unmonitored_vm_reports(spark, vms, out):
    audit.azure_extension_audit(spark, vms, output_dir=out)
    rows = read_csv_rows(out / "fleet_vm_extension_state")
    monitored = {row["Name"] for row in rows if row["ExtensionInstalled"] == "True"}
    assert (len(rows), monitored) == (5, {"sound", "asleep"})
    assert read_csv_column(out / "fleet_vms_without_extension", "Name") == [
        "short",
        "unknown",
        "wrong",
    ]


def test_empty_audit_overwrites_previous_reports(spark, vms, out):
    audit.azure_extension_audit(spark, vms, output_dir=out)
    audit.azure_extension_audit(spark, vms, subscription_id="nobody", output_dir=out)
    header = (
        '"Name","ResourceGroupName","SubscriptionId","ExtensionInstalled","ResourceId"'
    )
    assert read_csv_lines(out / "fleet_vm_extension_state") == [header]
    assert read_csv_lines(out / "fleet_vms_without_extension") == [header]


def test_powered_off_monitored_vm_is_listed_only_by_direct_rollout(spark, vms, out):
    audit.azure_rollout_from_audit(spark, vms, output_dir=out)
    assert read_csv_column(out / "fleet_vms_requiring_reboot", "VmName") == [
        "short",
        "unknown",
    ]
    assert read_csv_column(out / "fleet_vms_powered_off", "VmName") == ["wrong"]
    audit.azure_rollout_direct(spark, vms, output_dir=out)
    assert read_csv_column(out / "fleet_vms_requiring_reboot", "VmName") == [
        "short",
        "unknown",
    ]
    assert read_csv_column(out / "fleet_vms_powered_off", "VmName") == [
        "asleep",
        "wrong",
    ]


def test_rollout_accepts_audit_csv_without_resource_ids(spark, vms, tmp_path, out):
    audit_path = tmp_path / "audit.csv"
    audit_path.write_bytes(
        b"#TYPE exported by hand\r\nSubscriptionId,name,ResourceGroupName\r\n"
        b"SUB-A,Short,group\r\nsub-a,short,group\r\nsub-b,unknown,group\r\nsub-a,deleted,group\r\n"
    )
    result = audit.azure_rollout_from_audit(
        spark, vms, audit_csv=str(audit_path), subscription_id="sub-a", output_dir=out
    )
    assert_rows(result, [("short", "reboot")], "name", "action")
    assert not (out / "fleet_vm_extension_state").exists()


def test_metrics_include_null_minutes_and_infer_memory_size(spark, vms):
    result = metrics.azure_vm_metrics_report(spark, vms).filter("avg_cpu IS NOT NULL")
    columns = (
        "name",
        "avg_cpu",
        "max_cpu",
        "avg_mem_percent",
        "avg_mem_gb",
        "max_mem_gb",
    )
    assert_rows(result, [("sound", 20.0, 80.0, 46.875, 1.5, 3.0)], *columns)


def test_metrics_accept_date_range_and_can_skip_null_minutes(spark, vms):
    result = metrics.azure_vm_metrics_report(
        spark, vms, as_of="2024-01-22", days=2, skip_null=True
    )
    expected = [("1/20/2024 - 1/22/2024", 50.0, None)]
    assert_rows(
        result.filter("name = 'sound'"),
        expected,
        "timespan",
        "avg_cpu",
        "avg_mem_percent",
    )


def test_metrics_csv_distinguishes_missing_extension_from_missing_data(spark, vms, out):
    requested_counters = ["queue.`depth`", "Queue.`Depth`", "Queue.`Depth`", CPU]
    metrics.azure_custom_metrics_report(
        spark, vms, counters=requested_counters, output_dir=out
    )
    rows = {row["VMname"]: row for row in read_csv_rows(out / "fleet_vm_metrics")}
    expected = [
        ("Avg-queue.`depth`", "N/A"),
        ("Avg-Queue.`Depth`", "7.0"),
        (f"Avg-{CPU}", "20.0"),
    ]
    assert list(rows["sound"].items())[-3:] == expected
    assert rows["asleep"]["Avg-CPU%"] == "N/A"
    assert (
        rows["short"]["Avg-CPU%"]
        == rows["short"]["Max-MemUsed(GB)"]
        == "Ext Not Installed"
    )


@pytest.fixture
def subscription_csv(tmp_path):
    path = tmp_path / "subscriptions.csv"
    path.write_text("location,subscriptionId\nnorth,SUB-A\nsouth,SUB-A\nnorth,sub-z\n")
    return str(path)


def test_subscription_run_writes_all_five_reports(spark, vms, subscription_csv, out):
    result = azure_subscription_run(
        spark, vms, subscription_csv=subscription_csv, output_dir=out
    )
    assert_rows(result, [("sub-a", 4, 2, 1, 1)])
    assert {folder.name: len(read_csv_rows(folder)) for folder in out.iterdir()} == {
        "fleet_vm_extension_state": 4,
        "fleet_vms_without_extension": 2,
        "fleet_vms_requiring_reboot": 1,
        "fleet_vms_powered_off": 1,
        "fleet_vm_metrics": 4,
    }


def test_subscription_id_overrides_csv_and_steps_can_be_skipped(
    spark, vms, subscription_csv, out
):
    options = {
        "subscription_csv": subscription_csv,
        "subscription_id": "SUB-B",
        "output_dir": out,
    }
    result = azure_subscription_run(spark, vms, audit=False, rollout=False, **options)
    assert_rows(result, [("sub-b", 1, 1, 1, 0)])
    assert [folder.name for folder in out.iterdir()] == ["fleet_vm_metrics"]
    with pytest.raises(ParameterError):
        azure_subscription_run(spark, vms, audit=False, rollout=False, metrics=False)


@pytest.mark.parametrize("header", ["subscriptionId", '"SubscriptionID"'])
def test_subscription_csv_accepts_spreadsheet_export_with_bom(
    spark, vms, tmp_path, header
):
    path = tmp_path / "saved.csv"
    path.write_bytes(f"{header},location\r\nsub-b,north\r\n".encode("utf-8-sig"))
    result = audit.azure_extension_audit(spark, vms, subscription_csv=str(path))
    assert_rows(result, [("unknown",)], "name")


def test_subscription_csv_requires_subscription_id_column(spark, vms, tmp_path):
    (tmp_path / "wrong.csv").write_text("id\nsub-a\n")
    with pytest.raises(ParameterError, match="subscriptionId"):
        audit.azure_extension_audit(
            spark, vms, subscription_csv=str(tmp_path / "wrong.csv")
        )


def encode_settings(document: str | bytes) -> str:
    raw = document.encode() if isinstance(document, str) else document
    return json.dumps({"xmlCfg": base64.b64encode(raw).decode(), "padding": "x" * 300})


def test_counter_catalog_finds_nested_counters_and_skips_malformed_settings(
    spark, land
):
    document = """<c:Root xmlns:c="urn:c" xmlns="urn:d">
        <!-- <PerformanceCounterConfiguration counterSpecifier="commented out"/> -->
        <c:PerformanceCounterConfiguration counterSpecifier="a &amp; ü"
            sampleRate="PT1M30S" unit="">
          <annotation displayName="first"/><annotation displayName="second"/>
          <PerformanceCounterConfiguration sampleRate="often"><x><annotation displayName="no"/></x>
          </PerformanceCounterConfiguration>
        </c:PerformanceCounterConfiguration></c:Root>"""
    # Synthetic settings, each corrupted at a different encoding layer.
    malformed = [
        None,
        "[]",
        '{"xmlCfg": 1}',
        '{"xmlCfg": "%%"}',
        encode_settings(document)[:-1],
    ]
    malformed += [
        encode_settings(b"<a b='\xff'/>"),
        encode_settings(document[:-1]),
        encode_settings(""),
    ]
    extensions = [
        None,
        *(
            make_extension(settings=text)
            for text in [*malformed, encode_settings(document)]
        ),
    ]
    data_dir = land(azure_vms=[make.vm("v", *extensions)])
    expected = [
        ("/vms/v", 9, 0, "a & ü", 90, "", "first"),
        ("/vms/v", 9, 1, *[None] * 4),
    ]
    assert_rows(counters.diagnostics_counter_catalog(spark, data_dir), expected)


def test_counter_gaps_combine_counters_from_all_healthy_extensions(spark, land):
    def make_counter_extension(counter, **overrides):
        element = f'<PerformanceCounterConfiguration counterSpecifier="{counter}"/>'
        return make_extension(settings=encode_settings(element), **overrides)

    failed = make_counter_extension(AVAILABLE, state="Failed")
    vm_rows = [
        make.vm(
            "partly",
            make_counter_extension(CPU.upper()),
            make_counter_extension(USED),
            failed,
        ),
        make.vm("garbled", make_extension()),
        make.vm("unmonitored"),
    ]
    expected = [("/vms/partly", AVAILABLE, "sub-a", "not_configured")]
    expected += [
        ("/vms/garbled", name, "sub-a", "unreadable") for name in (CPU, AVAILABLE, USED)
    ]
    assert_rows(counters.default_counter_gaps(spark, land(azure_vms=vm_rows)), expected)


def counter_elements(settings):
    """Parse counter elements with an independent XML parser; return None for invalid settings."""
    try:
        document = minidom.parseString(base64.b64decode(json.loads(settings)["xmlCfg"]))
    except (TypeError, KeyError, ValueError, ExpatError):
        return None
    return document.getElementsByTagNameNS("*", "PerformanceCounterConfiguration")


def test_counter_catalog_matches_reference_implementation(spark, sample_dir):
    expected = []
    for vm_id, extensions in query_duckdb(
        sample_dir, "SELECT resource_id, extensions FROM azure_vms"
    ):
        for extension_index, extension in enumerate(extensions or []):
            for counter_index, element in enumerate(
                counter_elements(extension["public_settings"]) or []
            ):
                attrs = dict(element.attributes.items())
                annotations = element.getElementsByTagNameNS("*", "annotation")
                label = (
                    dict(annotations[0].attributes.items()).get("displayName")
                    if annotations
                    else None
                )
                rate = re.fullmatch(
                    r"PT(?=.)(\d+H)?(\d+M)?(\d+S)?", attrs.get("sampleRate", "")
                )
                parts = zip(rate.groups(), (3600, 60, 1)) if rate else ()
                seconds = rate and sum(
                    int(part[:-1]) * unit for part, unit in parts if part
                )
                counter, unit = attrs.get("counterSpecifier"), attrs.get("unit")
                expected.append(
                    (
                        vm_id,
                        extension_index,
                        counter_index,
                        counter,
                        seconds,
                        unit,
                        label,
                    )
                )
    assert_rows(counters.diagnostics_counter_catalog(spark, sample_dir), expected)


def test_counter_gaps_match_reference_implementation(spark, sample_dir):
    healthy_settings_sql = """
        SELECT resource_id, subscription_id, windows, list(e.public_settings)
        FROM (SELECT *, os_profile.windows_configuration IS NOT NULL AS windows,
                  unnest(extensions) AS e FROM azure_vms)
        WHERE lower(e.name) = if(windows, 'iaasdiagnostics', 'linuxdiagnostic')
            AND (windows OR os_profile.linux_configuration IS NOT NULL)
            AND lower(e.provisioning_state) = 'succeeded' AND length(e.public_settings) > 300
        GROUP BY ALL"""
    expected = []
    for vm_id, subscription, is_windows, settings in query_duckdb(
        sample_dir, healthy_settings_sql
    ):
        parsed = [
            elements
            for elements in map(counter_elements, settings)
            if elements is not None
        ]
        names = {
            e.getAttribute("counterSpecifier").lower()
            for elements in parsed
            for e in elements
        }
        reason = "not_configured" if parsed else "unreadable"
        required = [pair[0 if is_windows else 1] for pair in DEFAULT_COUNTERS.values()]
        expected += [
            (vm_id, n, subscription, reason) for n in required if n.lower() not in names
        ]
    assert_rows(counters.default_counter_gaps(spark, sample_dir), expected)


def test_audit_csv_rows_are_matched_independently_by_id_or_name(spark, land, tmp_path):
    data_dir = land(
        azure_vms=[make.vm("web"), make.vm("WEB", make_extension()), make.vm("db")]
    )
    audit_path = tmp_path / "audit.csv"
    lines = ["web,group,sub-a,/vms/web", "DB,GROUP,sub-a,", "db,group,sub-a,/vms/db"]
    audit_path.write_text(
        "\n".join(["Name,ResourceGroupName,SubscriptionId,ResourceId", *lines])
    )
    rollout_df = audit.azure_rollout_from_audit(
        spark, data_dir, audit_csv=str(audit_path)
    )
    assert_rows(rollout_df, [("web",), ("db",)], "name")


def test_vm_uses_highest_priority_reported_cpu_counter(spark, land, out):
    default_cpu = DEFAULT_COUNTERS["cpu"][0]
    installed_cpu = INSTALLED_WINDOWS_CPU
    make_monitored_vm = partial(
        make.vm,
        extensions=[make_extension("IaaSDiagnostics")],
        os_profile=WINDOWS_OS_PROFILE,
    )
    data_dir = land(
        azure_vms=[
            make_monitored_vm("both"),
            make_monitored_vm("other"),
            make.vm("linux", make_extension()),
        ]
        + [make.vm("bare", os_profile=WINDOWS_OS_PROFILE), make.vm("off", power=None)],
        metric_grains=[
            make.make_grain("/vms/both", default_cpu, "01-20", None),
            make.make_grain("/vms/other", default_cpu, "01-17 11:59", 1, 1),
            make.make_grain(
                "/vms/other", r"\NetworkInterface\PacketsReceived", "01-20", 7
            ),
            *(
                make.make_grain(f"/vms/{vm}", installed_cpu, "01-20", 30, 60)
                for vm in ("both", "other")
            ),
            *(
                make.make_grain(f"/vms/{vm}", installed_cpu, "01-20", 30, 60)
                for vm in ("linux", "bare")
            ),
        ],
    )
    expected = [
        ("/vms/both", "monitored", default_cpu, 0.0, None, None),
        ("/vms/other", "monitored", installed_cpu, 30.0, 60.0, 7.0),
        ("/vms/linux", "monitored", None, None, None, None),
        ("/vms/bare", "reboot", None, None, None, None),
        ("/vms/off", "powered_off", None, None, None, None),
    ]
    result = azure_chosen_counters_run(spark, data_dir, output_dir=out)
    assert_rows(
        result.drop("subscription_id", "avg_mem_gb", "avg_packets_sent"), expected
    )
    assert len(list(out.iterdir())) == 5
    assert read_csv_lines(out / "fleet_vm_metrics")[0].endswith('\\PacketsReceived"')


def test_subscription_run_accepts_counter_overrides_and_extra_counters(
    spark, land, out
):
    grains = [
        make.make_grain("/vms/a", name, "01-20", 5)
        for name in (r"\Processor\Mine", "Queue")
    ]
    data_dir = land(azure_vms=[make.vm("a", make_extension())], metric_grains=grains)
    options = {"counters": ["Queue"], "linux_counters": [r"\Processor\Mine"]}
    azure_subscription_run(
        spark, data_dir, audit=False, rollout=False, output_dir=out, **options
    )
    (row,) = read_csv_rows(out / "fleet_vm_metrics")
    assert (row["Avg-CPU%"], row["Avg-Queue"]) == ("5.0", "5.0")
