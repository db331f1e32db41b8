"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, MINUTE
from fleetgauge.operators.agent import select_windows
from fleetgauge.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup,
    prefilter,
)
from fleetgauge.operators.samples import compute_period_statistics
from fleetgauge.parameters import TimeRange
from fleetgauge.plans.aws.ec2 import off_hours_candidates
from fleetgauge.plans.compute.cpu import fleet_idle_machines
from fleetgauge.plans.compute.utilization import instance_utilization_report
from fleetgauge.plans.storage.reports import (
    old_snapshots_report,
    unattached_volumes_report,
)
from fleetgauge.plans.storage.volumes import largest_unattached_volumes
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.sources.tables import Tables
from tests.builders import CPU_IDLE, make_window
from tests.comparison import assert_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", plan)


def test_lookup_between_aggregations_uses_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.rand(1).alias("value")
    )
    means_df = skewed_df.groupBy("key").agg(F.avg("value").alias("mean"))

    def get_final_plan(joined_df):
        result = joined_df.groupBy("key").agg(
            F.max(F.col("value") - F.col("mean")).alias("gap")
        )
        hot_key_df = result.filter("gap > 0")
        assert len(hot_key_df.collect()) == 1
        return plan_of(hot_key_df)

    assert "skew=true" not in get_final_plan(skewed_df.join(means_df, "key", "left"))
    assert "skew=true" in get_final_plan(lookup(skewed_df, means_df, ["key"]))


def test_does_not_broadcast_above_row_limit(spark, plan_of):
    def get_join_plan(count):
        keys = spark.range(count)
        return plan_of(
            prefilter(spark.range(9), keys).join(broadcast_if_small(keys, count), "id")
        )

    assert get_join_plan(MAX_BROADCAST_ROWS).count("BroadcastHashJoin") == 2
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_utilization_scans_points_once_without_exploding(spark, sample_dir, plan_of):
    plan = plan_of(instance_utilization_report(spark, sample_dir, export_csv=False))
    (points_scan,) = find_table_scans(plan, "monitoring_data")
    assert re.search(
        r"PushedFilters: .*In\(metric.*LessThan\(window_start", points_scan
    )
    (instances_scan,) = find_table_scans(plan, "instances")
    assert (
        "volume_attachments" not in instances_scan
        and "ip_addresses" not in instances_scan
    )
    assert "Generate" not in plan and "Broadcast" not in plan


def test_filters_windows_irrelevant_to_time_range_before_shuffle(spark, land, plan_of):
    two_days_plus_one_point = [90] * 8_641
    data_dir = land(
        monitoring_data=[
            make_window("long", CPU_IDLE, two_days_plus_one_point, "01-15"),
            make_window(
                "shortened",
                CPU_IDLE,
                two_days_plus_one_point,
                "01-15 06:00",
                fetch_id=1,
            ),
            make_window("shortened", CPU_IDLE, [90], "01-15 06:00", fetch_id=2),
            make_window("old", CPU_IDLE, [90], "01-02"),
            make_window("just short", CPU_IDLE, [90] * 180, "01-16 23:00"),
        ]
    )
    period = TimeRange.between("2024-01-17", "2024-01-31")
    selected_df = select_windows(Tables(spark, data_dir).monitoring_data, period)
    assert_rows(
        selected_df, [("long",), ("shortened",), ("shortened",)], "instance_href"
    )
    result = fleet_idle_machines(spark, data_dir)
    (scan,) = find_table_scans(plan_of(result), "monitoring_data")
    assert "GreaterThanOrEqual(window_start" in scan
    assert_rows(result, [("long", 1)], "machine", "readings")


@pytest.mark.parametrize("length, shuffles", [(MINUTE, 1), (14 * DAY, 2)])
def test_shuffle_count_depends_on_grain_length(
    spark, sample_dir, plan_of, length, shuffles
):
    grains = compute_period_statistics(
        Tables(spark, sample_dir).cloud_samples, SERIES_KEY, length
    )
    assert plan_of(grains).count("Exchange") == shuffles


def count_description_shuffles(plan):
    """Count the shuffles that include the description column, for each scan that reads it."""
    if plan.nodeName() == "ReusedExchange":
        return count_description_shuffles(plan.child())
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if "description" not in plan.output().toString():
        return []
    child_counts = (
        [count for child in children for count in count_description_shuffles(child)]
        if children
        else [0]
    )
    return [count + (plan.nodeName() == "Exchange") for count in child_counts]


@pytest.mark.parametrize(
    "report, shuffles",
    [(unattached_volumes_report, [3, 2]), (old_snapshots_report, [3])],
)
def test_storage_reports_limit_shuffles_of_wide_rows(
    spark, sample_dir, configure, report, shuffles
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    result = report(spark, sample_dir, export_csv=False)
    assert (
        count_description_shuffles(result._jdf.queryExecution().executedPlan())
        == shuffles
    )


def test_sample_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    (scan,) = find_table_scans(
        plan_of(off_hours_candidates(spark, sample_dir)), "cloud_samples"
    )
    pushed_filters = scan.partition("PushedFilters")[2]
    for condition in ("EqualTo(namespace", "EqualTo(metric", "GreaterThanOrEqual(ts"):
        assert condition in pushed_filters
    assert "received_at" not in scan


@pytest.mark.parametrize("report", [unattached_volumes_report, old_snapshots_report])
def test_drops_duplicates_and_stale_fetches_before_shuffle(
    spark, sample_dir, plan_of, report
):
    plan = plan_of(report(spark, sample_dir, export_csv=False))
    assert (
        plan.count("Window [")
        == len(re.findall(r"WindowGroupLimit .* 1, Partial", plan))
        > 2
    )


def test_top_volumes_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(largest_unattached_volumes(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
