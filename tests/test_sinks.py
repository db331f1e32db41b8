"""Tests for table sinks under updates, replays, failures and concurrent writers."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.sinks.keyed import KeyedTable
from fleetgauge.sinks.merged import MAX_PENDING_UPDATES, MergedTable
from tests.comparison import assert_rows


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


def open_table(spark, path, combine=add_up):
    """Open a table of counts partitioned by the first letter of the key."""
    return MergedTable(spark, str(path), F.substring("key", 1, 1), combine)


@pytest.fixture
def counts(spark):
    return lambda **pairs: spark.createDataFrame(
        list(pairs.items()), "key string, count bigint"
    )


@pytest.fixture
def table(spark, counts, out):
    table = open_table(spark, out)
    table.merge(counts(a=1, b=1), batch_id=0)
    return table


def test_merge_rewrites_only_affected_partitions(table, counts):
    unaffected_files = table.read(["a"]).inputFiles()
    assert table.merge(counts(b=2, c=5), batch_id=1) == ["b", "c"]
    assert_rows(table.read(), [("a", 1), ("b", 3), ("c", 5)])
    assert table.read(["a"]).inputFiles() == unaffected_files


def test_small_updates_accumulate_before_compaction(spark, counts, out):
    table = open_table(spark, out)
    large_batch = {f"a{i}": i for i in range(5_000)}
    table.merge(counts(**large_batch))
    (base_file,) = table.read().inputFiles()
    for i in (1, 2, 3):
        table.merge(counts(a0=1))
        rows = table.read()
        assert_rows(rows.filter("key IN ('a0', 'a7')"), [("a0", i), ("a7", 7)])
        assert len(rows.inputFiles()) == 1 + i and base_file in rows.inputFiles()
    table.merge(counts(**large_batch))
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read().filter("key IN ('a0', 'a7')"), [("a0", 3), ("a7", 14)])


def test_update_files_are_retained_until_partition_is_compacted(spark, out):
    table = KeyedTable(spark, str(out), F.lit(0), ["id"])
    columns = {"value": F.xxhash64("id"), "withdrawn": F.lit(False)}
    table.revise(spark.range(50_000).withColumns(columns), 0)
    files, columns["withdrawn"] = set(), F.lit(True)
    for revision in range(1, MAX_PENDING_UPDATES + 1):
        previous_files = files
        files = set(table.read().inputFiles())
        assert previous_files < files and len(files) == revision
        table.revise(spark.range(revision - 1, revision).withColumns(columns), revision)
    rows = table.read()
    assert len(rows.inputFiles()) == 1
    expected = [(MAX_PENDING_UPDATES, 50_000 - MAX_PENDING_UPDATES)]
    assert_rows(rows.agg(F.min("id"), F.count("*")), expected)


def test_tombstone_is_preserved_when_later_updates_are_merged(spark, counts, out):
    table = KeyedTable(spark, str(out), F.lit(0), ["key"])
    revisions = [{f"a{i}": 1 for i in range(5_000)}, {"a0": 0, "a1": 2}, {"a1": 3}]
    for revision, entries in enumerate(revisions):
        table.revise(
            counts(**entries).withColumn("withdrawn", F.col("count") == 0), revision
        )
    assert_rows(
        table.read().filter("key IN ('a0', 'a1', 'a2')"), [("a1", 3), ("a2", 1)]
    )


def test_compaction_drops_tombstones_and_empty_partitions(spark, counts, out):
    table = KeyedTable(spark, str(out), F.substring("key", 1, 1), ["key"])

    def upsert_and_read_files(**entries):
        table.revise(counts(**entries).withColumn("withdrawn", F.col("count") == 0))
        return spark.read.parquet(*table.read().inputFiles()).select("key", "count")

    assert_rows(
        upsert_and_read_files(a0=1, a1=1, b0=1, c0=0), [("a0", 1), ("a1", 1), ("b0", 1)]
    )
    assert_rows(upsert_and_read_files(a0=0, b0=0), [("a1", 1)])
    assert_rows(upsert_and_read_files(b0=2), [("a1", 1), ("b0", 2)])


def test_batch_replay_is_idempotent(spark, table, counts, out):
    assert open_table(spark, out).merge(counts(a=1, b=1), batch_id=0) == ["a", "b"]
    assert_rows(table.read(), [("a", 1), ("b", 1)])


def test_failed_merge_leaves_previous_version_readable(spark, table, counts, out):
    def simulate_failure(rows):
        return add_up(rows).filter(F.raise_error("stopped on purpose").isNull())

    with pytest.raises(Exception, match="stopped on purpose"):
        open_table(spark, out, simulate_failure).merge(counts(b=2, c=5), batch_id=1)
    assert_rows(table.read(), [("a", 1), ("b", 1)])
    open_table(spark, out).merge(counts(b=2, c=5), batch_id=1)
    assert_rows(table.read(), [("a", 1), ("b", 3), ("c", 5)])


def test_overwrite_can_clear_partition_with_snapshot_isolation(table, counts):
    snapshot_df = table.read()
    table.overwrite(counts(b=9, elsewhere=1), ["a", "b"])
    assert_rows(table.read(), [("b", 9)])
    assert_rows(table.read(["a"]), [])
    assert_rows(snapshot_df, [("a", 1), ("b", 1)])


def test_current_version_does_not_reference_superseded_folders(table, counts):
    table.merge(counts(b=2, c=5), batch_id=1)
    superseded = table.superseded_folders()
    assert [Path(folder).name for folder in superseded] == ["part=b", "part=b"]
    assert not [
        path
        for path in table.read().inputFiles()
        for old_dir in superseded
        if old_dir in path
    ]


def test_reading_unwritten_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        open_table(spark, out).read()


def test_published_file_is_never_overwritten(spark, out):
    folder = StorageDirectory(spark, str(out))
    folder.publish("1.json", "größe")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second writer")
    assert folder.read("1.json") == "größe"
