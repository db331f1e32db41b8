"""Tests for the packed-key join, using an in-memory group-by as the reference."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetgauge.llm.packed_buckets import KEY_BITS, Memberships, find_shared_buckets
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import make_text_df


@pytest.mark.parametrize("keys_at_once", [300, 10**6])
def test_shared_buckets_retain_all_members_with_skewed_keys(
    spark, configure, keys_at_once
):
    def extract_memberships(batches):
        for batch in batches:
            rows = batch.to_pylist()
            pairs = [
                (int(key), row["doc_id"]) for row in rows for key in row["text"].split()
            ]
            keys, nodes = np.array(pairs, np.int64).reshape(-1, 2).T
            yield Memberships(keys, nodes, pa.array(row["doc_id"] for row in rows))

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    rng = np.random.default_rng(1)
    key_pool = [2**KEY_BITS - 1, *rng.integers(2**KEY_BITS, size=3000).tolist()]
    nodes = rng.integers(-(2**63), 2**63, size=900).tolist()
    keys_by_node = {
        node: [*rng.choice(key_pool, 4).tolist(), *[0] * (node % 3 == 0)]
        for node in nodes
    }
    rows = [
        (node, " ".join(map(str, keys_by_node[node]))) for node in nodes + nodes[:200]
    ]
    members_df, metadata_df = find_shared_buckets(
        make_text_df(spark, rows), extract_memberships, "long", 5500, keys_at_once
    )

    buckets = defaultdict(set)
    for node, keys in keys_by_node.items():
        for key in keys:
            buckets[key].add(node)
    shared_buckets = [bucket for bucket in buckets.values() if len(bucket) > 1]
    expected = {(min(bucket), node) for bucket in shared_buckets for node in bucket}
    assert set(collect_sorted_rows(members_df, "anchor", "node")) == expected
    assert_rows(metadata_df, [(node,) for node, _ in rows])
