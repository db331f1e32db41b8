"""Tests that grains are colocated by series in files and shuffles, unless that causes skew."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.grains import (
    GRAIN,
    get_current_grains,
    current_grains_by_series,
)
from fleetgauge.plans.ingest import upserts
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables
from tests.builders import at, make_grain, write_tables
from tests.comparison import assert_rows, collect_sorted_rows
from tests.shuffles import get_shuffle_keys, count_shuffled_rows

TASKS, ROWS = 16, 60_000


@pytest.fixture
def fixed_plans(configure):
    configure(
        {"spark.sql.shuffle.partitions": TASKS, "spark.sql.adaptive.enabled": "false"}
    )


@pytest.fixture
def merge(spark, tmp_path_factory, out):
    def merge_batch(*grains):
        batch_dir = write_tables(
            tmp_path_factory.mktemp("batch"), metric_grains=list(grains)
        )
        return upserts.metric_grains_merge(spark, batch_dir, output_dir=out)

    return merge_batch


def make_day_of_grains():
    """Build a day of grains, large enough that a few updates do not trigger compaction."""
    times = [
        f"01-10 {hour:02}:{minute:02}" for hour in range(24) for minute in range(60)
    ]
    return [
        make_grain(vm, "m", time, 1 / n)
        for n, time in enumerate(times, 1)
        for vm in "cab"
    ]


def make_skewed_grains(spark, hot_minute):
    """Build a DataFrame of grains in which one series holds 20% of the rows."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "id AS fetch_id",
        "if(id % 5 = 0, 'hot', string(id % 1000)) AS resource_id",
        "if(id % 5 = 0, 'cpu', 'memory') AS metric",
        f"timestamp_seconds(60 * if(id % 5 = 0, {hot_minute}, id div 2000)) AS ts",
        "if(id % 7 = 0, null, double(id)) AS average",
    )


def test_history_file_is_sorted_by_series(merge, out):
    merge(*make_day_of_grains())
    (file,) = out.glob("grain_history/data/*/part=*/*.parquet")
    keys = [
        tuple(row.values())
        for row in pq.read_table(file, columns=list(GRAIN)).to_pylist()
    ]
    assert keys == sorted(keys)


def test_pending_updates_are_merged_in_one_shuffle_by_series(merge, fixed_plans):
    grains = make_day_of_grains()
    merge(*grains)
    history = merge(make_grain("a", "m", "01-10 00:05", None))
    assert get_shuffle_keys(history) == [SERIES_KEY]
    assert history.count() == len(grains)
    assert_rows(
        history.filter("average IS NULL"), [("a", "m", at("01-10 00:05"))], *GRAIN
    )


def test_merge_handles_null_keys_duplicates_and_empty_batches(merge):
    assert merge().isEmpty()
    null_key_grains = [
        make_grain(None, "m", "01-10", 1),
        make_grain("a", None, "01-10", 2),
        make_grain("a", "m", "01-10", 3),
    ]
    null_key_grains[2]["ts"] = None
    grains = make_day_of_grains()
    merge(*grains, *null_key_grains, *null_key_grains)
    merge(make_grain(None, "m", "01-10", 4), *null_key_grains)
    history = merge()
    assert history.count() == len(grains) + len(null_key_grains)
    expected = [
        (None, "m", at("01-10"), 4.0),
        ("a", None, at("01-10"), 2.0),
        ("a", "m", None, 3.0),
    ]
    assert_rows(
        history.exceptAll(history.dropna(subset=GRAIN)), expected, *GRAIN, "average"
    )


def test_deduplication_by_series_matches_baseline_on_edge_cases(spark, awkward_dir):
    grains = Tables(spark, awkward_dir).metric_grains
    assert_rows(
        current_grains_by_series(grains),
        collect_sorted_rows(get_current_grains(grains)),
    )


def test_skewed_series_is_distributed_across_partitions(spark, fixed_plans):
    grains = make_skewed_grains(spark, hot_minute="id")
    current_df = current_grains_by_series(grains)
    assert_rows(current_df, collect_sorted_rows(get_current_grains(grains)))
    hot_key_df = current_df.withColumn("task", F.spark_partition_id()).filter(
        "resource_id = 'hot'"
    )
    assert hot_key_df.select("task").distinct().count() == TASKS


def test_skewed_grain_is_deduplicated_before_shuffle(spark, fixed_plans):
    grains = make_skewed_grains(spark, hot_minute=0)
    current_df = current_grains_by_series(grains)
    assert sum(count_shuffled_rows(current_df)) <= 0.8 * ROWS + 4
    assert_rows(current_df, collect_sorted_rows(get_current_grains(grains)))
