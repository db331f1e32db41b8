"""Tests for model accuracy on held-out data and behavior with insufficient training data."""

from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.plans.models import owners, shapes
from fleetgauge.plans.models.disuse import workspace_disuse_risk
from fleetgauge.plans.models.forecast import cpu_daily_forecast
from fleetgauge.plans.models.shapes import workload_shape_clusters
from fleetgauge.sources.tables import Tables
from tests import builders as make
from tests.comparison import assert_rows, query_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def other_future_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample tables, zeroing all metric values from the prediction week onward."""
    data_dir = tmp_path_factory.mktemp("future")
    tables = Tables(spark, sample_dir)
    value = F.when(F.col("ts") < "2024-01-24", F.col("value")).otherwise(0.0)
    tables.cloud_samples.withColumn("value", value).write.parquet(
        f"{data_dir}/cloud_samples.parquet"
    )
    tables.aws_listings.write.parquet(f"{data_dir}/aws_listings.parquet")
    return str(data_dir)


def test_clustering_converges_to_cluster_means(spark, sample_dir):
    sql = """SELECT resource_id, list(load ORDER BY hour_of_day)
        FROM (SELECT resource_id, hour(ts AT TIME ZONE 'UTC') AS hour_of_day, avg(value) AS load
              FROM (SELECT DISTINCT * FROM cloud_samples)
              WHERE metric = 'CPUUtilization' AND value IS NOT NULL GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24"""
    profiles_by_id = dict(query_duckdb(sample_dir, sql))
    ids, means, clusters, distances = zip(
        *collect_sorted_rows(workload_shape_clusters(spark, sample_dir))
    )
    assert sorted(ids) == sorted(profiles_by_id) and set(clusters) == {0, 1, 2, 3}
    profiles, clusters = np.array(
        [profiles_by_id[resource_id] for resource_id in ids]
    ), np.array(clusters)
    centroids = np.array(
        [profiles[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert means == pytest.approx(profiles.mean(axis=1))
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.98


@pytest.mark.parametrize("levels", [[], [5, 5], [5, 5, 5, 80, 40]])
def test_cluster_count_does_not_exceed_distinct_profile_count(spark, land, levels):
    samples = [
        make.sample(f"i-{index}", f"01-10 {hour:02}:00", level)
        for index, level in enumerate(levels)
        for hour in range(24)
    ]
    data_dir = land(cloud_samples=[*samples, make.sample("part-time", "01-10", 1)])
    expected = [
        (float(level), sorted(set(levels)).index(level), 0.0) for level in levels
    ]
    result = workload_shape_clusters(spark, data_dir)
    assert_rows(result, expected, "profile_mean", "cluster", "distance")


def test_forecast_outperforms_mean_baseline_on_held_out_week(spark, sample_dir):
    rows = collect_sorted_rows(
        cpu_daily_forecast(spark, sample_dir), "forecast", "actual", "baseline"
    )
    assert all(0 <= forecast <= 100 for forecast, _, _ in rows)
    labeled_rows = [row for row in rows if row[1] is not None]
    assert len(labeled_rows) >= 100
    mae = fmean(abs(forecast - actual) for forecast, actual, _ in labeled_rows)
    assert mae < 0.7 * fmean(
        abs(baseline - actual) for _, actual, baseline in labeled_rows
    )


def test_forecast_captures_weekly_seasonality_and_requires_two_weeks_of_history(
    spark, land
):
    def get_cpu_value(day):
        return -3 if make.at(f"01-{day:02}").weekday() >= 5 else 120

    samples = [
        make.sample("i", f"01-{day}", get_cpu_value(day)) for day in range(10, 25)
    ]
    samples += [make.sample("young", f"01-{day}", 5) for day in range(11, 31)]
    result = collect_sorted_rows(cpu_daily_forecast(spark, land(cloud_samples=samples)))
    assert [row[2] for row in result] == [100, 100, 100, 0, 0, 100, 100]
    assert [row[3] for row in result] == [120, *[None] * 6]
    assert result[0][4] == pytest.approx((10 * 120 - 4 * 3) / 14)


@pytest.mark.parametrize(
    "job, columns",
    [
        (cpu_daily_forecast, ("resource_id", "day", "forecast")),
        (workspace_disuse_risk, ("region", "workspace_id", "risk")),
    ],
)
def test_no_data_leakage_from_prediction_week(
    spark, sample_dir, other_future_dir, job, columns
):
    assert_rows(
        job(spark, other_future_dir),
        collect_sorted_rows(job(spark, sample_dir), *columns),
        *columns,
    )


def test_unused_workspaces_get_higher_risk_scores(spark, large_dir):
    connected_sql = """SELECT DISTINCT region, resource_id FROM cloud_samples
        WHERE metric = 'UserConnected' AND value > 0
            AND ts >= '2024-01-24 00:00:00+00' AND ts < '2024-01-31 00:00:00+00'"""
    used_workspaces = set(query_duckdb(large_dir, connected_sql))
    risks_by_label = defaultdict(list)
    for region, workspace_id, risk, is_unused in collect_sorted_rows(
        workspace_disuse_risk(spark, large_dir)
    ):
        assert 0 <= risk <= 1 and is_unused == (
            (region, workspace_id) not in used_workspaces
        )
        risks_by_label[is_unused].append(risk)
    pairwise_signs = np.sign(
        np.subtract.outer(risks_by_label[True], risks_by_label[False])
    )
    assert (pairwise_signs.mean() + 1) / 2 >= 0.85


def test_workspaces_without_history_get_equal_risk_scores(spark, land):
    data_dir = land(
        aws_listings=[make.make_listing(workspaces=["a", "b"])],
        cloud_samples=[
            make.make_desktop_sample("a", "01-24"),
            make.make_desktop_sample("b", "01-31"),
        ],
    )
    (_, _, risk_a, label_a), (_, _, risk_b, label_b) = collect_sorted_rows(
        workspace_disuse_risk(spark, data_dir)
    )
    assert 0.5 < risk_a == risk_b < 1 and (label_a, label_b) == (False, True)


def test_owner_model_is_accurate_on_holdout_overall_and_at_high_confidence(
    spark, sample_dir
):
    labeled_df = owners.extract_resource_features(Tables(spark, sample_dir)).filter(
        F.size("owners") > 0
    )
    is_holdout = F.pmod(F.xxhash64("href"), F.lit(4)) == 0
    model = owners.fit_owner_model(labeled_df.filter(~is_holdout))
    suggestions_df = owners.suggest_owners(labeled_df.filter(is_holdout), model)
    eval_rows = suggestions_df.join(
        labeled_df, ["account_id", "href", "kind"]
    ).collect()
    hits = [row.suggested_owner in row.owners for row in eval_rows]
    confident_hits = [
        hit for hit, row in zip(hits, eval_rows) if (row.confidence or 0) >= 0.8
    ]
    assert len(hits) > 200
    assert fmean(confident_hits) >= fmean(hits) >= 0.85


def test_owner_suggestions_use_names_and_links_and_cross_accounts_only_if_enabled(
    spark, land
):
    attachments = [{"volume_href": "DISK"}]
    owner_by_href = {"a1": "Ann", "a2": "ann", "a3": "", "b1": "bo", "c1": "cy"}
    data_dir = land(
        instances=[
            make.instance("a1", name="billing-1"),
            make.instance("a2", name="billing-2"),
            make.instance("a3", name="Billing-3"),
            make.instance("b1", name="search-1", volume_attachments=attachments),
            make.instance("c1", name="mail"),
            make.instance("far", name="billing-1", account_id=2),
        ],
        disk_volumes=[make.make_volume("disk", name=None)],
        resource_tags=[
            make.make_tags(href, f"meta:owner={owner}")
            for href, owner in owner_by_href.items()
        ],
    )
    columns = ("href", "suggested_owner", "evidence")
    same_account_rows = [
        ("a3", "ann", "name billing in the account"),
        ("disk", "bo", "link disk in the account"),
    ]
    per_account_df = owners.owner_tag_suggestions(
        spark, data_dir, across_accounts=False
    )
    assert_rows(per_account_df, [*same_account_rows, ("far", None, None)], *columns)
    cross_account_df = owners.owner_tag_suggestions(spark, data_dir)
    assert_rows(
        cross_account_df,
        [*same_account_rows, ("far", "ann", "name billing in the fleet")],
        *columns,
    )


def test_clustering_raises_on_non_convergence(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(shapes, "MAX_MISPLACED", -1)
    monkeypatch.setattr(shapes, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        workload_shape_clusters(spark, sample_dir)
