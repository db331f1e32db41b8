"""Tests for mapping VM counters to roles and decoding settings in Spark before the Python UDF."""

import base64
import json

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.diagnostics import (
    decode_config_xml,
    parse_configured_counters,
)
from fleetgauge.operators.azure import DEFAULT_COUNTERS
from fleetgauge.operators.counter_roles import CounterRoles
from fleetgauge.parameters import ParameterError
from fleetgauge.plans.azure.metrics import azure_counter_roles, azure_vm_metrics_report
from fleetgauge.plans.azure.subscriptions import azure_chosen_counters_run
from tests import builders as make
from tests.builders import GIB, make_extension
from tests.comparison import assert_rows

LINUX_USED_MEMORY_COUNTER = DEFAULT_COUNTERS["used_memory"][1]


@pytest.fixture
def vms(land):
    windows_overrides = {"os_profile": {"windows_configuration": {}}}
    readings = {
        "linux": {
            "Percentage CPU": 40,
            "load=1m": 7,
            "free": 3 * GIB,
            LINUX_USED_MEMORY_COUNTER: GIB,
        },
        "spare": {"load=1m": 9},
        "windows": {"Percentage CPU": 60, "free": 5},
        "bare": {"Percentage CPU": 1},
    }
    return land(
        azure_vms=[
            *(make.vm(name, make_extension()) for name in ("linux", "spare")),
            make.vm("windows", make_extension("IaaSDiagnostics"), **windows_overrides),
            make.vm("bare"),
        ],
        metric_grains=[
            make.make_grain(f"/vms/{name}", counter, "01-20", value, value)
            for name, counters in readings.items()
            for counter, value in counters.items()
        ],
    )


def test_cpu_role_accepts_any_counter_name(spark, vms):
    overrides = ["cpu=Percentage CPU", "cpu=load=1m"]
    expected = [
        ("/vms/linux", "Percentage CPU", 40.0, 1.0),
        ("/vms/spare", "load=1m", 9.0, None),
        *((f"/vms/{name}", None, None, None) for name in ("windows", "bare")),
    ]
    result = azure_chosen_counters_run(spark, vms, linux_counters=overrides)
    assert_rows(result, expected, "resource_id", "cpu_counter", "avg_cpu", "avg_mem_gb")


def test_memory_roles_accept_a_mapping(spark, vms):
    overrides = {"available_memory": "free", "cpu": []}
    result = azure_vm_metrics_report(spark, vms, linux_counters=overrides).filter(
        "name = 'linux'"
    )
    assert_rows(result, [(None, 25.0)], "avg_cpu", "avg_mem_percent")


def test_counter_csv_ranks_counters_per_os(spark, vms, tmp_path):
    csv_path = tmp_path / "counters.csv"
    lines = [
        "Linux,cpu,10,Percentage CPU",
        "linux,CPU,9,absent",
        "linux,cpu,11,load=1m",
    ]
    lines += ["windows,cpu,1,free", "windows,used_memory,1,free"]
    csv_path.write_text("\n".join(["OS,Role,Rank,Counter", *lines]))
    roles_df = azure_counter_roles(spark, vms, counter_csv=str(csv_path))
    expected = [
        ("/vms/linux", "cpu", "Percentage CPU", 2),
        ("/vms/linux", "used_memory", LINUX_USED_MEMORY_COUNTER, 1),
        ("/vms/spare", "cpu", "load=1m", 3),
        ("/vms/windows", "cpu", "free", 1),
        ("/vms/windows", "used_memory", "free", 1),
    ]
    assert_rows(roles_df.dropna(), expected, "resource_id", "role", "counter", "rank")
    assert roles_df.count() == 9


@pytest.mark.parametrize("chosen", [["Percentage CPU"], {"disk": ["x"]}, "cpu="])
def test_rejects_counter_without_known_role(chosen):
    with pytest.raises(ParameterError, match="role"):
        CounterRoles.of(linux=chosen)


@pytest.mark.parametrize("line", ["bsd,cpu,1,x", "linux,cpu,first,x", "linux,cpu,1,"])
def test_rejects_invalid_counter_csv(spark, tmp_path, line):
    (tmp_path / "counters.csv").write_text(f"OS,Role,Rank,Counter\n{line}\n")
    with pytest.raises(ParameterError):
        CounterRoles.from_options(spark, (), (), str(tmp_path / "counters.csv"))


def test_spark_settings_decoding_matches_standard_library(spark):
    def decode_with_stdlib(text):
        try:
            return base64.b64decode(json.loads(text)["xmlCfg"], validate=True).decode()
        except (TypeError, KeyError, ValueError):
            return None

    b64 = base64.b64encode("<a b='???>>>ü'/>".encode()).decode()
    valid = json.dumps({"xmlCfg": b64})
    # Synthetic settings: valid edge cases first, then inputs corrupted at each encoding layer.
    settings = [
        valid,
        f" \n{valid} ",
        valid.replace("/", r"\/"),
        valid.replace("x", r"x"),
    ]
    settings += [f'{{"xmlCfg": "", "a": [{{}}, NaN], {valid[1:]}', '{"xmlCfg": ""}']
    settings += [json.dumps({"xmlCfg": "QUFB" * 500_000})]
    settings += [
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{valid}]",
        f"{valid}x",
        f"{valid},{valid}",
        f"{valid}]",
    ]
    settings += [
        valid[:-1],
        valid.replace('"', "'"),
        valid.replace("xml", "XML"),
        f'{{"a": {valid}}}',
    ]
    malformed = [
        b64.rstrip("="),
        f"{b64}\n",
        f"{b64[:4]}    {b64[4:]}",
        b64 * 2,
        "/w==",
        "QQ=a",
    ]
    settings += [
        json.dumps({"xmlCfg": value}) for value in [*malformed, None, [b64], {"a": b64}]
    ]
    df = spark.createDataFrame(list(enumerate(settings)), "number int, settings string")
    expected = list(enumerate(map(decode_with_stdlib, settings)))
    assert sum(xml is not None for _, xml in expected) == 7
    assert_rows(df.select("number", decode_config_xml(F.col("settings"))), expected)

    plan = (
        df.select(parse_configured_counters(F.col("settings")))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert "read_counters(transform(" in plan.toString()
