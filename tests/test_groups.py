"""Tests for both grouping strategies against plain Python, with a third of the rows on one key."""

import math
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import groups as grouping
from fleetgauge.operators.groups import (
    SlicedGroups,
    WholeGroups,
    as_of_join,
    apply_per_group,
)
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def members():
    """Return the sorted (key, at, value, note) rows of each group. Notes are mostly null."""
    rng = Random(5)
    keys = [0] * 200 + [rng.randrange(1, 40) for _ in range(399)] + [99]
    rows = [
        (
            key,
            at,
            float(rng.randrange(-5, 30)),
            f"note {at}" if rng.random() < 0.03 else None,
        )
        for at, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return [list(group) for _, group in groupby(sorted(rows), itemgetter(0))]


@pytest.fixture(scope="module")
def rows(spark, members):
    all_rows = [row for group in members for row in group]
    return spark.createDataFrame(
        all_rows[::-1], "key int, at int, value double, note string"
    )


@pytest.fixture(params=[WholeGroups, SlicedGroups])
def groups(request):
    return request.param(["key"])


def test_running_sums(rows, members, groups):
    expected = []
    for group in members:
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (row[1], running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]
    result = groups.running_sum(rows, ["at"], F.col("value"), "sum")
    assert_rows(result, expected, "at", "sum", "sum_total")


def test_previous_returns_last_non_null_value(rows, members, groups):
    expected = []
    for group in members:
        last_note = None
        for _, at, _, note in reversed(group):
            expected.append((at, last_note))
            last_note = note or last_note
    result = groups.previous(rows, [-F.col("at")], F.col("note"), "next_note")
    assert_rows(result, expected, "at", "next_note")


def test_quantiles_use_nearest_rank(rows, members, groups):
    percentiles, expected = [1, 50, 95, 100], []
    for group in members:
        values = sorted([row[2] for row in group] + [0.5] * len(group))
        quantiles = [values[math.ceil(p * len(values) / 100) - 1] for p in percentiles]
        expected.append((group[0][0], len(values), *quantiles))
    assert_rows(
        groups.quantiles(rows, F.array("value", F.lit(0.5)), percentiles), expected
    )


def test_with_median_adds_group_median_to_every_row(rows, members, groups):
    expected = [
        (row[1], median_low(member[2] for member in group), len(group))
        for group in members
        for row in group
    ]
    result = groups.with_median(rows, "value", "median")
    assert_rows(result, expected, "at", "median", "median_count")


def summarize_strategies(df):
    def label_strategy(subset_df, strategy):
        return subset_df.select("key", F.lit(type(strategy).__name__).alias("strategy"))

    labeled_df = apply_per_group(df, ["key"], label_strategy)
    return labeled_df.groupBy("strategy").agg(F.count("*"), F.min("key"))


def test_only_skewed_groups_are_sliced(rows, configure):
    assert_rows(summarize_strategies(rows), [("WholeGroups", 600, 0)])
    configure({grouping.MAX_GROUP_ROWS_SETTING: 100})
    assert_rows(
        summarize_strategies(rows), [("WholeGroups", 400, 1), ("SlicedGroups", 200, 0)]
    )


def test_all_groups_are_sliced_when_skewed_group_count_exceeds_limit(
    rows, configure, monkeypatch
):
    configure({grouping.MAX_GROUP_ROWS_SETTING: 5})
    monkeypatch.setattr(grouping, "MAX_LISTED_GROUPS", 3)
    assert_rows(summarize_strategies(rows), [("SlicedGroups", 600, 0)])


def test_as_of_join_includes_exact_timestamp_matches(spark):
    readings = [(1, at, tie) for at in (0, 5, 7, 9) for tie in "ab"] + [(2, 9, "a")]
    result = as_of_join(
        spark.createDataFrame(readings, "key int, at int, tie string"),
        spark.createDataFrame(
            [(1, 5, "old"), (1, 9, "new")], "key int, at int, state string"
        ),
        ["key"],
        at="at",
        name="state",
        ties=["tie"],
    )
    expected_states = {(1, 5): "old", (1, 7): "old", (1, 9): "new"}
    assert_rows(result, [(*row, expected_states.get(row[:2])) for row in readings])
