"""Column expressions for memory sizes, percentages and report rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes per unit for instance type memory sizes.
UNIT_BYTES = {"KB": 2**10, "MB": 2**20, "GB": 2**30, "TB": 2**40, "PB": 2**50}

_SIZE_WITH_UNIT = rf"(?i)\A(\d+(?:\.\d+)?) ({'|'.join(UNIT_BYTES)})\z"


def parse_memory_bytes(column: str) -> Column:
    """Parse a memory size into bytes. Bare integers are MB; zero and invalid values return null."""
    text = F.regexp_replace(column, r"\A(\d+)\z", "$1 MB")
    amount = F.regexp_extract(text, _SIZE_WITH_UNIT, 1).try_cast("double")
    unit_map = F.map_from_arrays(
        F.lit(list(UNIT_BYTES)), F.lit(list(UNIT_BYTES.values()))
    )
    multiplier = F.try_element_at(unit_map, F.upper(F.right(text, F.lit(2))))
    return F.nullif(amount, F.lit(0.0)) * multiplier


def bytes_to_gib(size_in_bytes: Column) -> Column:
    """Convert bytes to GiB."""
    return size_in_bytes / UNIT_BYTES["GB"]


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an uncapped percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def round_mean(mean: Column | str) -> Column:
    """Round a mean to six decimals so that summation order does not affect threshold checks."""
    return F.round(mean, 6)


def two_decimals(measure: Column) -> Column:
    """Format a measure with two decimal places, rounding ties toward positive infinity."""
    rounded = F.floor(measure.try_cast("decimal(37,17)") + F.lit(Decimal("0.005")), 2)
    return F.coalesce(rounded.cast("string"), measure.cast("string"))
