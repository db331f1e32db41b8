"""Tests for parsing and validating date, report name and account list parameters."""

from datetime import UTC, date, datetime

import pytest

from fleetgauge.parameters import (
    ParameterError,
    TimeRange,
    normalize_account_list,
    validate_folder_name,
    parse_instant,
)


@pytest.mark.parametrize(
    "given",
    [
        "2024/01/31",
        " 2024-01-31 ",
        "2024/01/30 16:00:00 -0800",
        "2024-01-31T00:00:00Z",
        date(2024, 1, 31),
        datetime(2024, 1, 31),
    ],
)
def test_parse_instant_normalizes_to_utc(given):
    assert parse_instant(given) == datetime(2024, 1, 31, tzinfo=UTC)


@pytest.mark.parametrize("given", ["", "yesterday", "2024/02/30", None, 20240131])
def test_parse_instant_rejects_invalid_dates(given):
    with pytest.raises(ParameterError, match="unreadable date"):
        parse_instant(given)


def test_time_range_end_defaults_to_now():
    before = datetime.now(UTC)
    assert before <= TimeRange.between("2024-01-01", None).end <= datetime.now(UTC)


def test_time_range_rejects_reversed_bounds_and_zero_lookback():
    with pytest.raises(ParameterError):
        TimeRange.between("2024-02-01", "2024-01-01")
    with pytest.raises(ParameterError):
        TimeRange.lookback("2024-02-01", 0)


def test_lookback_is_rolling_and_days_before_truncates_to_midnight():
    rolling = TimeRange.lookback("2024-01-31 12:00", 14)
    assert rolling == TimeRange.between("2024-01-17 12:00", "2024-01-31 12:00")
    assert rolling.label == "1/17/2024 - 1/31/2024"
    whole_days = TimeRange.days_before("2024-01-31 12:00", 14)
    assert whole_days == TimeRange.between("2024-01-17", "2024-01-31")


@pytest.mark.parametrize("name", [None, "", "  ", "../up", "a/b", "_hidden", "any*"])
def test_validate_folder_name_rejects_invalid_names(name):
    with pytest.raises(ParameterError):
        validate_folder_name(name, "report name")


@pytest.mark.parametrize("given", ["12, 7,", [12, "7"], ["12 ,7"]])
def test_normalize_account_list_accepts_strings_and_lists(given):
    assert normalize_account_list(given) == "12,7"


@pytest.mark.parametrize("given", ["", " , ", [], "12,seven"])
def test_normalize_account_list_rejects_empty_or_non_numeric_input(given):
    with pytest.raises(ParameterError):
        normalize_account_list(given)
