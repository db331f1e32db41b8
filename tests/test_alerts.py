"""Test that sliding-window alerts are exact and avoid shuffling one row per window."""

import random

from fleetgauge.statements import load_job_sql
from fleetgauge.streaming.alerts import compute_cpu_alerts, stream_cpu_alerts
from tests.builders import sample
from tests.comparison import assert_matches_sql
from tests.shuffles import count_shuffled_rows


def test_hourly_rows_are_shuffled_once_for_all_windows(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    hourly_df = spark.range(50).selectExpr(
        "'north' AS region",
        "string(id) AS resource_id",
        "timestamp '2024-01-10 12:00:00Z' AS period_start",
        *("5L AS samples", "450D AS total", "90D AS minimum", "90D AS maximum"),
    )
    assert count_shuffled_rows(compute_cpu_alerts(hourly_df)) == [50]
    assert compute_cpu_alerts(hourly_df).count() == 300


def test_alerts_match_sql_across_gaps_and_day_boundaries_after_each_batch(
    spark, land, out
):
    rng = random.Random(3)

    def generate_sample(outlier_rate):
        instance_id = rng.randrange(12)
        timestamp = (
            f"01-1{rng.randrange(3)} {rng.randrange(24):02}:{rng.choice(['00', '59'])}"
        )
        cpu_load = (
            50
            if rng.random() < outlier_rate
            else instance_id % 2 * 80 + rng.uniform(0, 5)
        )
        return sample(f"i{instance_id}", timestamp, cpu_load)

    for num_samples, outlier_rate in ((800, 0.03), (50, 0.4)):
        data_dir = land(
            cloud_samples=[generate_sample(outlier_rate) for _ in range(num_samples)]
        )
        result = stream_cpu_alerts(spark, data_dir, output_dir=out)
        assert (
            assert_matches_sql(result, load_job_sql(stream_cpu_alerts), data_dir) > 100
        )
