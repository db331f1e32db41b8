"""Validation and parsing of job parameters."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | date | datetime
AccountList = str | int | Iterable[str | int]


class ParameterError(ValueError):
    """Raised when a job cannot run with the given parameters."""


def parse_instant(value: Instant) -> datetime:
    """Parse a value to a UTC datetime. Dates map to midnight; strings use ISO 8601 or slashes."""
    if isinstance(value, str):
        iso = re.sub(r" (?=[+-]\d{4}$)", "", value.strip().replace("/", "-"))
        try:
            value = datetime.fromisoformat(iso)
        except ValueError:
            raise ParameterError(f"unreadable date: {value!r}") from None
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, date):
        return datetime.combine(value, time.min, UTC)
    raise ParameterError(f"unreadable date: {value!r}")


def parse_instants(values: Instant | Iterable[Instant]) -> list[datetime]:
    """Parse one or more dates or timestamps into a sorted, deduplicated list."""
    return sorted(
        set(map(parse_instant, [values] if isinstance(values, Instant) else values))
    )


def parse_day(value: Instant) -> date:
    """Parse a date or timestamp and return its UTC date."""
    return parse_instant(value).date()


def parse_positive_days(days: float) -> timedelta:
    """Convert a number of days, which must be positive, to a timedelta."""
    if days <= 0:
        raise ParameterError(f"the number of days must be positive, not {days}")
    return timedelta(days=days)


def validate_folder_name(name: str | None, param_label: str) -> str:
    """Reject a name that is blank or could redirect output outside its own folder."""
    if not name or not name.strip():
        raise ParameterError(f"a {param_label} is required")
    if re.search(r"^[._]|[/\\:=*?\[\]{}]", name):
        raise ParameterError(
            f"the {param_label} {name!r} cannot be part of a folder name"
        )
    return name


def normalize_account_list(accounts: AccountList) -> str:
    """Normalize an account ID, collection or comma-separated list to a comma-separated string."""
    text = (
        str(accounts)
        if isinstance(accounts, str | int)
        else ",".join(map(str, accounts))
    )
    ids = [part.strip() for part in text.split(",") if part.strip()]
    if not ids:
        raise ParameterError("at least one account is required")
    if not all(part.isascii() and part.isdigit() for part in ids):
        raise ParameterError(f"account ids are whole numbers, not {text!r}")
    return ",".join(ids)


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range, ``[start, end)``."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ParameterError(
                f"the range starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def between(cls, start: Instant, end: Instant | None) -> TimeRange:
        """Create the range between two dates, ending at the current time if ``end`` is None."""
        return cls(
            parse_instant(start),
            datetime.now(UTC) if end is None else parse_instant(end),
        )

    @classmethod
    def lookback(cls, as_of: Instant, days: float) -> TimeRange:
        """Create a lookback window of ``days`` days ending at ``as_of``."""
        end = parse_instant(as_of)
        return cls(end - parse_positive_days(days), end)

    @classmethod
    def days_before(cls, run_date: Instant, days: int) -> TimeRange:
        """Create a range of ``days`` full UTC days preceding the day of ``run_date``."""
        return cls.lookback(parse_day(run_date), days)

    def holds(self, column: str = "ts") -> Column:
        """Check whether a timestamp column is within the range. Supports predicate pushdown."""
        return (F.col(column) >= F.lit(self.start)) & (F.col(column) < F.lit(self.end))

    @property
    def label(self) -> str:
        """Both bounds as short dates, such as ``1/17/2024 - 1/31/2024``."""
        return " - ".join(
            f"{bound.month}/{bound.day}/{bound.year}"
            for bound in (self.start, self.end)
        )
