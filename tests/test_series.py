"""Tests for rolling peaks, outliers and sketches against brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from statistics import fmean, median_low

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.groups import MAX_GROUP_ROWS_SETTING
from fleetgauge.plans.series import feed, peaks, rollups, sketches
from tests.builders import at, sample, write_tables
from tests.comparison import assert_rows, query_duckdb, collect_sorted_rows


def read_samples_by_series(data_dir):
    """Return each series' distinct non-null samples as (ts, value, sample_id), in time order."""
    sql = """SELECT DISTINCT resource_id, metric, ts, value, sample_id FROM cloud_samples
        WHERE value IS NOT NULL ORDER BY ts"""
    series = defaultdict(list)
    for resource_id, metric, *reading in query_duckdb(data_dir, sql):
        series[resource_id, metric].append(reading)
    return series


def test_rolling_peaks_match_brute_force(spark, data_dir):
    expected = {}
    for key, readings in read_samples_by_series(data_dir).items():
        times, values, _ = zip(*readings)
        windows = {
            end: values[
                bisect_right(times, end - timedelta(hours=1)) : bisect_right(times, end)
            ]
            for end in times
        }
        if means := {
            end: fmean(window) for end, window in windows.items() if len(window) >= 3
        }:
            expected[key] = means
    result = collect_sorted_rows(peaks.rolling_hour_peak(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(expected)
    for resource_id, metric, windows, peak_mean, peak_at in result:
        means = expected[resource_id, metric]
        assert windows == len(means)
        assert peak_mean == pytest.approx(max(means.values()), rel=1e-9)
        assert peak_mean == pytest.approx(means[peak_at], rel=1e-9)


@pytest.mark.parametrize("max_group_rows", [1_000_000, 12])
def test_outliers_match_brute_force(spark, data_dir, configure, max_group_rows):
    configure({MAX_GROUP_ROWS_SETTING: max_group_rows})
    expected = []
    for key, readings in read_samples_by_series(data_dir).items():
        for hour in range(24):
            group = [reading for reading in readings if reading[0].hour == hour]
            if len(group) < 10:
                continue
            median = median_low(value for _, value, _ in group)
            mad = median_low(abs(value - median) for _, value, _ in group)
            for ts, value, sample_id in group:
                if mad and abs(z_score := 0.6745 * (value - median) / mad) > 3.5:
                    expected.append((sample_id, *key, ts, value, median, z_score))
    assert_rows(peaks.metric_outliers(spark, data_dir), expected)


def test_exactly_one_day_between_samples_is_not_a_gap(spark, land):
    readings = {"01-01 12:00": 1, "01-02 12:00": 1, "01-03": None, "01-03 12:00:36": 1}
    samples = [sample("r", time, value) for time, value in readings.items()]
    result = feed.monitoring_gaps(spark, land(cloud_samples=samples))
    assert_rows(result, [("r", at("01-02 12:00"), at("01-03 12:00:36"), 24.01)])


def test_hourly_rollups_weight_samples_equally_and_are_idempotent(spark, land, out):
    readings = [("10:00:00", 0), ("10:00:00", 3), ("10:00:59", 3), ("10:01:00", 10)]
    samples = [
        sample("vm", f"01-10 {t}", value, namespace="Azure/Guest")
        for t, value in readings
    ]
    data_dir = land(cloud_samples=samples * 2)
    rollups.counter_rollups(spark, data_dir, output_dir=out)
    expected = [
        ("PT1M", at("01-10 10:00"), 3, 2.0),
        ("PT1M", at("01-10 10:01"), 1, 10.0),
        ("PT1H", at("01-10 10:00"), 4, 4.0),
    ]
    result = rollups.counter_rollups(spark, data_dir, output_dir=out)
    assert_rows(result, expected, "grain", "ts", "samples", "average")


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a skewed dataset with too many values and resources for any sketch to be exact.

    One resource accounts for about a third of the samples.
    """
    folder = tmp_path_factory.mktemp("crowded")
    bucket = F.pmod(F.xxhash64("id"), F.lit(30_000))
    resource = (
        F.when(bucket < 10_000, -1).when(bucket < 10_320, -2).when(bucket < 10_440, -3)
    )
    ts = F.timestamp_seconds(1_704_067_200 + F.col("id") * 15)
    samples = spark.range(120_000).select(
        F.col("id").alias("sample_id"),
        *(F.lit("all").alias(name) for name in ("namespace", "region", "metric")),
        resource.otherwise(bucket).cast("string").alias("resource_id"),
        ts.alias("ts"),
        F.exp(F.randn(3)).alias("value"),
        ts.alias("received_at"),
    )
    samples.write.parquet(f"{folder}/cloud_samples.parquet")
    return write_tables(folder)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, sketched_dir):
    series = read_samples_by_series(sketched_dir)
    result = collect_sorted_rows(
        sketches.approx_series_percentiles(spark, sketched_dir)
    )
    assert len(result) == len(series)
    for resource_id, metric, count, *estimates in result:
        values = sorted(value for _, value, _ in series[resource_id, metric])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert bisect_right(values, estimate) >= math.floor(
                (quantile - 0.005) * count
            )
            assert bisect_left(values, estimate) < math.ceil((quantile + 0.005) * count)


def test_approx_active_resource_counts_are_within_five_percent(spark, sketched_dir):
    sql = "SELECT namespace, region, ts, resource_id FROM cloud_samples WHERE value IS NOT NULL"
    active_ids = defaultdict(set)
    for namespace, region, ts, resource_id in query_duckdb(sketched_dir, sql):
        active_ids[namespace, region, ts.date()].add(resource_id)
    result = collect_sorted_rows(sketches.approx_active_resources(spark, sketched_dir))
    assert sorted(row[:3] for row in result) == sorted(active_ids)
    for namespace, region, day, *estimates in result:
        daily_ids = [
            active_ids.get((namespace, region, day - timedelta(n)), set())
            for n in range(14)
        ]
        exact_counts = [len(daily_ids[0]), len(set().union(*daily_ids))]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_noisy_resources_include_heavy_hitters_and_exclude_infrequent_ones(
    spark, sketched_dir
):
    sql = """SELECT namespace, resource_id, count(*), sum(count(*)) OVER (PARTITION BY namespace)
        FROM cloud_samples GROUP BY namespace, resource_id"""
    estimates = {
        r[:2]: r[2:]
        for r in collect_sorted_rows(
            sketches.approx_noisy_resources(spark, sketched_dir)
        )
    }
    for namespace, resource_id, row_count, total in query_duckdb(sketched_dir, sql):
        if estimate := estimates.pop((namespace, resource_id), None):
            assert row_count >= 0.005 * total
            assert estimate == (pytest.approx(row_count, abs=0.005 * total), total)
        else:
            assert row_count < 0.01 * total
    assert not estimates


@pytest.mark.parametrize("outlier", [1e18, -1e18])
def test_outlier_outside_window_does_not_affect_mean(spark, land, outlier):
    readings = {"01-10 10:50": 10.1, "01-10 11:00": 20.2, "01-10 11:20": 30.3}
    outlier_times = ("01-02", "01-10 09:20", "01-10 10:20")
    samples = [
        sample(outlier_ts, time, value)
        for outlier_ts in outlier_times
        for time, value in readings.items()
    ]
    samples += [sample(outlier_ts, outlier_ts, outlier) for outlier_ts in outlier_times]
    samples += [sample(outlier_ts, "01-10 11:20", 20.2) for outlier_ts in outlier_times]
    result = peaks.rolling_hour_peak(spark, land(cloud_samples=samples), min_samples=4)
    assert_rows(
        result, [(1, 20.2, at("01-10 11:20"))] * 3, "windows", "peak_mean", "peak_at"
    )
