"""Map counters to a VM's CPU and memory roles using a table of OS, role, rank and counter."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.azure import DEFAULT_COUNTERS, select_by_os
from fleetgauge.operators.grains import ROLE_KEYWORDS
from fleetgauge.parameters import ParameterError
from fleetgauge.sources.csv import scan_csv_by_header

OPERATING_SYSTEMS = ("windows", "linux")
ROLES = tuple(DEFAULT_COUNTERS)

# The table is embedded in the query plan, so larger files are rejected.
MAX_COUNTER_TABLE_ROWS = 1_000

# One operating system's counters in order of preference: keyed by role, or as "role=counter".
CounterPreferences = Mapping[str, str | Sequence[str]] | Sequence[str] | str


def _parse_role_entry(entry: str) -> tuple[str, str]:
    """Parse ``role=counter`` into (role, counter), or infer the role from a bare counter name."""
    role, _, counter = entry.partition("=")
    if role in ROLES and counter:
        return role, counter
    for role, keywords in ROLE_KEYWORDS.items():
        if all(keyword in entry.lower() for keyword in keywords):
            return role, entry
    raise ParameterError(
        f"say which role the counter {entry!r} fills, as in 'cpu={entry}'"
    )


def _group_counters_by_role(preferences: CounterPreferences) -> dict[str, list[str]]:
    if isinstance(preferences, Mapping):
        return {
            role: [c] if isinstance(c, str) else list(c)
            for role, c in preferences.items()
        }
    counters = defaultdict(list)
    for entry in [preferences] if isinstance(preferences, str) else preferences:
        role, counter = _parse_role_entry(entry)
        counters[role].append(counter)
    return counters


def _read_counter_table(
    spark: SparkSession, path: str
) -> dict[tuple[str, str], list[str]]:
    headers = {"OS": "os", "Role": "role", "Rank": "rank", "Counter": "counter"}
    rows = scan_csv_by_header(spark, path, headers).take(MAX_COUNTER_TABLE_ROWS + 1)
    if len(rows) > MAX_COUNTER_TABLE_ROWS:
        raise ParameterError(
            f"{path} names more than {MAX_COUNTER_TABLE_ROWS} counters"
        )
    if not all(row.rank.strip().isdecimal() and row.counter for row in rows):
        raise ParameterError(
            f"every line of {path} needs a counter, and a whole number as rank"
        )
    counters = defaultdict(list)
    for row in sorted(rows, key=lambda row: (int(row.rank), row.counter)):
        counters[row.os.strip().lower(), row.role.strip().lower()].append(row.counter)
    return counters


@dataclass(frozen=True)
class CounterRoles:
    """Candidate counters for each operating system and role, in order of preference.

    Counter names are arbitrary and matched exactly. A counter may map to several roles, or to
    different roles on each OS. For each role, a VM uses the top-ranked counter that it reported
    and never mixes counters.
    """

    ranked: Mapping[tuple[str, str], Sequence[str]]

    @classmethod
    def of(
        cls,
        windows: CounterPreferences = (),
        linux: CounterPreferences = (),
        table: Mapping | None = None,
    ) -> CounterRoles:
        """Build from the default counters with per-role overrides. ``table`` takes precedence."""
        ranked = {
            (os_name, role): [counter]
            for role, counters in DEFAULT_COUNTERS.items()
            for os_name, counter in zip(OPERATING_SYSTEMS, counters)
        }
        for os_name, preferences in zip(OPERATING_SYSTEMS, (windows, linux)):
            ranked |= {
                (os_name, role): names
                for role, names in _group_counters_by_role(preferences).items()
            }
        ranked |= table or {}
        if unknown := sorted(set(ranked) - set(product(OPERATING_SYSTEMS, ROLES))):
            raise ParameterError(
                f"{unknown} are not among the systems {OPERATING_SYSTEMS} and roles {ROLES}"
            )
        return cls(
            {os_role: list(dict.fromkeys(names)) for os_role, names in ranked.items()}
        )

    @classmethod
    def from_options(
        cls,
        spark: SparkSession,
        windows: CounterPreferences,
        linux: CounterPreferences,
        counter_csv: str | None,
    ) -> CounterRoles:
        """Like :meth:`of`, but read the table from a CSV with headers OS, Role, Rank, Counter."""
        return cls.of(
            windows,
            linux,
            _read_counter_table(spark, counter_csv) if counter_csv else None,
        )

    @property
    def counters(self) -> list[str]:
        """The distinct candidate counters across all roles, sorted by name."""
        return sorted(set(chain.from_iterable(self.ranked.values())))

    def best_series(self, *value_cols: str) -> list[Column]:
        """Return aggregate expressions that select a VM's top-ranked series per OS and role.

        Each is a struct of the ``metric``, its 1-based ``rank`` and the ``value_cols``.
        """

        def select_top_ranked(names: Sequence[str]) -> Column:
            position = F.array_position(
                F.lit(list(names)).cast("array<string>"), F.col("metric")
            )
            rank = F.when(position > 0, position.cast("int"))
            return F.min_by(F.struct("metric", rank.alias("rank"), *value_cols), rank)

        return [
            select_top_ranked(names).alias("_".join(os_role))
            for os_role, names in self.ranked.items()
        ]


def add_role_columns(vms: DataFrame) -> DataFrame:
    """Replace the ``best_series`` columns with one column per role, selected by each VM's OS."""
    role_cols = {
        role: select_by_os(
            *(F.col(f"{os_name}_{role}") for os_name in OPERATING_SYSTEMS)
        )
        for role in ROLES
    }
    return vms.withColumns(role_cols).drop(
        *map("_".join, product(OPERATING_SYSTEMS, ROLES))
    )
