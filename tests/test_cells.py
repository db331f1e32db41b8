"""Tests for salted aggregation of skewed keys and compaction of the sample ledger."""

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.functions.times import HOUR, MINUTE
from fleetgauge.operators import samples
from fleetgauge.operators.azure import DEFAULT_COUNTERS
from fleetgauge.operators.cells import aggregate_cells
from fleetgauge.sources.schemas import SERIES_KEY
from fleetgauge.streaming import ledger
from fleetgauge.streaming.ledger import SampleLedger, drop_seen_samples, record_samples
from fleetgauge.streaming.statistics import aggregate_memory_by_minute
from tests.builders import at
from tests.comparison import assert_rows, collect_sorted_rows

TASKS, SAMPLES = 16, 60_000
NOON = at("01-10 12:00").replace(tzinfo=UTC)


@pytest.fixture
def feed(spark, configure):
    """Return skewed samples, each appearing twice, with a third on one series and timestamp."""
    configure(
        {
            "spark.sql.shuffle.partitions": TASKS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    unique_df = spark.range(SAMPLES).select(
        F.col("id").alias("sample_id"),
        F.expr("if(id % 3 = 0, 'hot', string(id % 1000))").alias("resource_id"),
        F.lit(DEFAULT_COUNTERS["used_memory"][1]).alias("metric"),
        F.lit(NOON).alias("ts"),
        F.expr("if(id % 50 = 0, null, double(id % 97))").alias("value"),
    )
    return unique_df.union(unique_df)


@pytest.mark.parametrize("length", [MINUTE, HOUR])
def test_salted_aggregation_deduplicates_samples(feed, length):
    expected_df = samples.summarize(feed.dropna().distinct(), [*SERIES_KEY, "ts"])
    stats_df = samples.compute_period_statistics(feed, SERIES_KEY, length)
    assert "salt" in stats_df._jdf.queryExecution().sparkPlan().toString()
    assert_rows(stats_df, collect_sorted_rows(expected_df))


def test_salting_balances_hot_key_across_partitions(feed):
    def select_partition_ids(df, keys):
        return df.select(*keys, F.spark_partition_id().alias("task"))

    partitioned_df = aggregate_cells(
        feed, [*SERIES_KEY, "ts"], select_partition_ids, lambda df, _: df
    )
    hot_key_count = F.count_if(F.col("resource_id") == "hot")
    counts = collect_sorted_rows(
        partitioned_df.groupBy("task").agg(F.count("*"), hot_key_count)
    )
    assert sum(rows for _, rows, _ in counts) == SAMPLES
    assert all(
        hot_rows and rows < 1.6 * SAMPLES / TASKS for _, rows, hot_rows in counts
    )


def test_memory_aggregation_by_minute_handles_hot_key(feed):
    values = [n % 97 for n in range(0, SAMPLES, 3) if n % 50]
    hot_df = aggregate_memory_by_minute(feed).filter("resource_id = 'hot'")
    assert_rows(
        hot_df, [(sum(values), len(values))], "used_memory_total", "used_memory_samples"
    )


def make_deliveries_df(spark, *sample_ids):
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(sample_ids))).alias("id")
    )
    return df.select(
        df.id.cast("long").alias("sample_id"), F.lit(NOON).alias("received_at")
    )


def test_ledger_compaction_bounds_files_read_per_hour(spark, out):
    hours = [int(NOON.timestamp()) // 3600]
    num_batches = 101
    for batch_id in range(num_batches):
        record_samples(make_deliveries_df(spark, batch_id), batch_id, str(out))
        files = SampleLedger(spark, str(out)).entries(hours).inputFiles()
        assert len(files) <= ledger.MAX_WRITES_PER_FOLDER
    superseded = SampleLedger(spark, str(out)).superseded_folders()
    assert superseded and not any(
        f"{folder}/" in file for folder in superseded for file in files
    )
    next_batch_df = make_deliveries_df(spark, *range(num_batches + 1))
    assert_rows(
        drop_seen_samples(next_batch_df, num_batches, str(out)),
        [(num_batches,)],
        "sample_id",
    )


def test_interrupted_compaction_preserves_ids_and_allows_replay(
    spark, out, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(ledger, "MAX_WRITES_PER_FOLDER", 2)
    for batch_id in (0, 1):
        record_samples(make_deliveries_df(spark, batch_id), batch_id, str(out))
    third_batch_df = make_deliveries_df(spark, 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(StorageDirectory, "write", fail_write)
        record_samples(third_batch_df, 2, str(out))
    assert SampleLedger(spark, str(out)).superseded_folders() == []
    for _ in ("before the replay", "after it"):
        assert_rows(drop_seen_samples(third_batch_df, 2, str(out)), [(2,)], "sample_id")
        record_samples(third_batch_df, 2, str(out))
    assert drop_seen_samples(third_batch_df, 3, str(out)).isEmpty()
