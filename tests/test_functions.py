"""Tests for scalar column functions against hand-computed expected values."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetgauge.functions import quantities, resources, tags, times
from fleetgauge.operators.grains import classify_metric_role
from fleetgauge.parameters import parse_instant
from tests.builders import GIB, at
from tests.comparison import assert_rows


def check(spark, expression, cases, column_ddl="x string"):
    pairs = list(cases.items()) if isinstance(cases, dict) else cases
    inputs = [(index, value) for index, (value, _) in enumerate(pairs)]
    result = spark.createDataFrame(inputs, f"number int, {column_ddl}").select(
        "number", expression
    )
    assert_rows(
        result, [(index, expected) for index, (_, expected) in enumerate(pairs)]
    )


def test_parse_timestamp_accepts_four_formats_regardless_of_session_timezone(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    valid = {
        "2024/02/29": at("02-29"),
        "2024/01/05 10:20:30": at("01-05 10:20:30"),
        "2024/01/05 20:00:00 -0800": at("01-06 04:00"),
        "2024/01/05 03:00:00 +0530": at("01-04 21:30"),
        "2024-01-05T10:20:30Z": at("01-05 10:20:30"),
    }
    invalid = [
        None,
        "",
        "pending",
        "2023/02/29",
        "0000/00/00",
        "2024/1/5",
        "2024-01-05",
    ]
    invalid += [
        " 2024/01/05",
        "2024/01/05\n",
        "2024/01/05 24:00:00",
        "2024/01/05 10:20:60",
    ]
    invalid += ["2024/01/05 +0000", "2024-01-05T10:20:30", "2024/01/05 10:20:30 +9999"]
    invalid += ["0000/01/01"]
    check(spark, times.parse_timestamp("x"), valid | dict.fromkeys(invalid))


def test_floor_time_aligns_timestamps_before_and_after_origin(spark):
    start = times.floor_time(
        F.to_timestamp("x"), timedelta(days=14), parse_instant("2024-01-01")
    )
    cases = {
        "2024-01-01 00:00:00": at("01-01"),
        "2024-01-14 23:59:59.999999": at("01-01"),
        "2024-01-15 00:00:00": at("01-15"),
        "2023-12-31 23:59:59": datetime(2023, 12, 18),
    }
    check(spark, start, cases)


def test_duration_seconds_requires_integer_hours_minutes_seconds_in_order(spark):
    valid = {"PT15S": 15, "PT1M30S": 90, "PT2H": 7200, "PT1H1S": 3601, "PT0S": 0}
    invalid = [None, "PT", "PT1.5S", "PT30S1M", "pt15s", "P1D", "15", f"PT{'9' * 30}H"]
    check(spark, times.duration_seconds(F.col("x")), valid | dict.fromkeys(invalid))


def test_parse_memory_bytes_uses_binary_units_and_defaults_to_megabytes(spark):
    valid = {
        "2048": 2 * GIB,
        "3.75 GB": 3.75 * GIB,
        "512 mb": GIB / 2,
        "0.5 Tb": 512 * GIB,
    }
    valid |= {"1 KB": 1024.0, "1 PB": 2.0**50}
    invalid = [
        None,
        "",
        "0",
        "0.0 GB",
        "7.5",
        "2GB",
        "2  GB",
        "2 GiB",
        ".5 GB",
        "-1",
        "8\n",
    ]
    check(spark, quantities.parse_memory_bytes("x"), valid | dict.fromkeys(invalid))


def test_two_decimals_rounds_ties_toward_positive_infinity(spark):
    cases = {0.125: "0.13", 1.005: "1.01", 0.285: "0.29", -0.125: "-0.12", 0.0: "0.00"}
    cases |= {
        26.666: "26.67",
        12345.6: "12345.60",
        -0.001: "0.00",
        1e30: "1.0E30",
        None: None,
    }
    check(spark, quantities.two_decimals(F.col("x")), cases, "x double")


def test_classify_provider_uses_first_matching_prefix(spark):
    cases = {
        "AzureRM East": "azurerm",
        "AZURE West": "azure",
        "aws x": "aws",
        "EC2 y": "ec2",
    }
    cases |= {"Google": "google", "Hosted AWS": "other", "": "other", None: "other"}
    check(spark, resources.classify_provider("x"), cases)


def test_get_link_href_uses_only_first_matching_rel(spark):
    cases = [
        ([None, ("cloud", "/c"), ("SELF", "/A"), ("self", "/b")], "/A"),
        ([("self", ""), ("self", "/b")], None),
        ([("self", None)], None),
        ([], None),
        (None, None),
    ]
    check(
        spark,
        resources.get_link_href("self"),
        cases,
        "links array<struct<rel:string,href:string>>",
    )


def test_attributes_json_sorts_keys(spark):
    cases = [
        ({"b": '"', "B": None, "a b": ""}, '{"B":null,"a b":"","b":"\\""}'),
        (None, "{}"),
    ]
    check(
        spark,
        resources.attributes_json(),
        cases,
        f"{resources.ATTRIBUTES} map<string,string>",
    )


def test_url_host_returns_invalid_urls_unchanged(spark):
    cases = {
        "https://a.example/api/1": "a.example",
        "unset": "unset",
        "": "",
        None: None,
    }
    check(spark, resources.url_host("x"), cases)


def test_tags_are_quoted_without_escaping(spark):
    cases = [(["b", "a", "a"], '"b","a","a"'), (['x="1"'], '"x="1""'), ([], '""')]
    check(spark, tags.format_tags("x"), cases, "x array<string>")


def test_tag_splits_on_first_equals_sign(spark):
    parts = F.array(tags.tag_key(F.col("x")), tags.tag_value(F.col("x")))
    check(
        spark,
        parts,
        {"A:B=C=D": ["a:b", "C=D"], "Keep": ["keep", None], "k=": ["k", ""]},
    )


def test_tag_owners_drops_duplicates_and_empty_values(spark):
    names = [
        "META:OWNER=Ann",
        "meta:owner=ann",
        "meta:owner=",
        "x:meta:owner=cy",
        "meta:owner=bo",
    ]
    check(spark, tags.tag_owners("x"), [(names, ["ann", "bo"])], "x array<string>")


def test_classify_metric_role_uses_counter_name(spark):
    cases = {
        "\\PROCESSOR memory": "cpu",
        "\\Memory\\Available Bytes": "available_memory",
    }
    cases |= {"\\Memory\\Committed Bytes": "used_memory", "\\Disk\\Available": "other"}
    check(spark, classify_metric_role("x"), cases)
