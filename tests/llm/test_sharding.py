"""Test shard assignment using virtual slots."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.sharding import (
    SlotMapStore,
    assign_shards,
    balance_slots,
    document_shards,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    generate_text,
    uses_only_native_operators,
    write_corpus,
)


def compute_shard_sizes(sizes, shard_ids):
    totals = Counter()
    for size, shard_id in zip(sizes, shard_ids):
        totals[shard_id] += size
    return totals


def assert_contiguous_positions(shard_positions):
    counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, i) for shard in sorted(counts) for i in range(counts[shard])
    ]


def test_shard_sizes_are_balanced(spark, sample_dir):
    rows = document_shards(spark, sample_dir).collect()
    shard_sizes = compute_shard_sizes(
        [row.size for row in rows], [row.shard for row in rows]
    )
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])


def test_preserves_all_edge_case_rows(spark, tmp_path):
    result = document_shards(
        spark, write_corpus(tmp_path, make_edge_case_rows()), shards=3
    )
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert_rows(result, expected, "doc_id", "size", "text_crc32")
    assert_contiguous_positions(
        list(map(tuple, result.select("shard", "slot").collect()))
    )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    docs_df = make_text_df(
        spark,
        [(i, "hot text" if i % 3 == 0 else f"text {i % 100}") for i in range(900)],
    )
    sharded_df = assign_shards(docs_df, 5, SlotMapStore(spark, tmp_path))
    multi_shard_df = (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .filter("n > 1")
    )
    assert_rows(multi_shard_df, [("hot text", 5)])
    assert all(
        175 < count < 185 for _, count in sharded_df.groupBy("shard").count().collect()
    )
    assert uses_only_native_operators(sharded_df)


def test_small_group_stays_colocated_when_sharing_slot_with_hot_key(spark, tmp_path):
    rows = [(i, "hot text" if i < 400 else f"text {i % 150}") for i in range(1000)]
    store = SlotMapStore(spark, tmp_path)
    num_slots = 16
    hashes = {"group": F.xxhash64("text"), "own": F.xxhash64("doc_id", "text", "text")}
    sharded_rows = (
        assign_shards(make_text_df(spark, rows), 4, store, num_slots)
        .withColumns(hashes)
        .collect()
    )
    (hot_key,) = {row.group for row in sharded_rows if row.text == "hot text"}
    assert any(
        row.group != hot_key and (row.group - hot_key) % num_slots == 0
        for row in sharded_rows
    )

    expected_slots = [
        (row.own if row.group == hot_key else row.group) % num_slots
        for row in sharded_rows
    ]
    slot_sizes = compute_shard_sizes(
        [len(row.text) + 16 for row in sharded_rows], expected_slots
    )
    slot_to_shard = balance_slots([slot_sizes[slot] for slot in range(num_slots)], 4)
    assert [(row.virtual_slot, row.shard) for row in sharded_rows] == [
        (n, slot_to_shard[n]) for n in expected_slots
    ]
    assert (store.latest().scattered, store.latest().owners) == (
        [hot_key],
        slot_to_shard,
    )


def test_slot_map_version_increments_only_on_change(spark, tmp_path):
    store = SlotMapStore(spark, tmp_path)
    docs_df = make_text_df(spark, [(i, generate_text(i, 20)) for i in range(500)])
    initial, rerun, resharded = (
        {row.doc_id: row for row in assign_shards(docs_df, n, store).collect()}
        for n in (4, 4, 5)
    )
    assert initial == rerun and (initial[0].map_version, resharded[0].map_version) == (
        1,
        2,
    )
    assert sum(initial[i].shard != resharded[i].shard for i in initial) < 0.25 * len(
        initial
    )
    assert (store.read(1).shards, store.latest().shards) == (4, 5)
    with pytest.raises(ValueError, match="stored map"):
        assign_shards(docs_df, 5, store, slots=1024)


@pytest.mark.parametrize("shards", [39, 41])
def test_rebalancing_moves_about_one_shard_of_data(shards):
    rng = random.Random(shards)
    slot_sizes = [int(rng.lognormvariate(10, 0.5)) for _ in range(8192)]
    before = balance_slots(slot_sizes, 40)
    after = balance_slots(slot_sizes, shards, before)
    moved_bytes = sum(
        size for size, old, new in zip(slot_sizes, before, after) if old != new
    )
    shard_sizes = compute_shard_sizes(slot_sizes, after).values()
    assert moved_bytes < 1.1 * sum(slot_sizes) / 40
    assert len(shard_sizes) == shards and max(shard_sizes) < 1.011 * min(shard_sizes)


def test_overwrites_conflicting_columns_and_preserves_others(spark, tmp_path):
    extra_columns = {name: F.lit("mine") for name in ("Shard", "cell", "rows", "bytes")}
    sharded_df = assign_shards(
        make_text_df(spark, [(1, "a")]).withColumns(extra_columns),
        1,
        SlotMapStore(spark, tmp_path),
    )
    assert_rows(
        sharded_df,
        [(0, 0, "mine", "mine", "mine")],
        "shard",
        "position",
        "cell",
        "rows",
        "bytes",
    )


def test_empty_input(spark, tmp_path):
    assert document_shards(spark, write_corpus(tmp_path, [])).isEmpty()
