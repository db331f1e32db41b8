"""Time spent at each concurrency level, computed with a sweep line over interval endpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.groups import OrderedGroups, apply_per_group
from fleetgauge.runtime import materialize


def _compute_net_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``step`` per key and timestamp, dropping zero sums, as where adjacent intervals meet."""
    net_deltas = deltas.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
    return materialize(net_deltas.filter(F.col("step") != 0))


def compute_concurrency_durations(
    intervals: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Compute the microseconds (``span``) per key with exactly ``level`` distinct members active.

    Intervals cover ``[started, ended)`` and may overlap for the same ``member_col`` value. Levels
    start at 1. Keys and members with very many intervals are processed in slices.
    """
    level = F.col("level")
    previous_level = F.col("level") - F.col("step")

    def compute_state_transitions(
        deltas: DataFrame, groups: OrderedGroups
    ) -> DataFrame:
        with_level = groups.running_sum(deltas, ["at"], F.col("step"), "level")
        transition = (level > 0).cast("int") - (previous_level > 0).cast("int")
        return with_level.select(*keys, "at", transition.alias("step"))

    def compute_level_durations(deltas: DataFrame, groups: OrderedGroups) -> DataFrame:
        with_level = groups.running_sum(deltas, ["at"], F.col("step"), "level")
        active_intervals = groups.previous(
            with_level, ["at"], F.col("at"), "since"
        ).filter(previous_level > 0)
        duration = F.col("at") - F.col("since")
        return active_intervals.select(
            *keys, previous_level.alias("level"), duration.alias("span")
        )

    boundary_events = [
        F.struct(F.unix_micros(boundary_col).alias("at"), F.lit(delta).alias("step"))
        for boundary_col, delta in (("started", 1), ("ended", -1))
    ]
    member_keys = [*keys, member_col]
    member_deltas = _compute_net_deltas(
        intervals.select(*member_keys, F.inline(F.array(*boundary_events))), member_keys
    )
    group_deltas = _compute_net_deltas(
        apply_per_group(member_deltas, member_keys, compute_state_transitions), keys
    )
    durations_by_level = apply_per_group(
        group_deltas, keys, compute_level_durations
    ).groupBy(*keys, "level")
    return durations_by_level.agg(F.sum("span").alias("span"))
