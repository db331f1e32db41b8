"""Tests for connected components over candidate buckets, treating texts as word sets."""

import random
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from fleetgauge.llm.linking import find_connected_components
from fleetgauge.llm.near_dedup import MinHashSimilarity
from tests.comparison import assert_rows
from tests.llm.samples import make_text_df, least_reachable


def make_number_sequence(start, size=7):
    """Return consecutive numbers as text. Size-7 sequences are similar if offset by at most 1."""
    return " ".join(f"{number:06}" for number in range(start, start + size))


def run_grouping(spark, buckets, texts, slice_bytes):
    """Return the connected components and the total number of texts sent to tiles."""
    texts_sent = spark.sparkContext.accumulator(0)

    class CountingSimilarity(MinHashSimilarity):
        def describe(self, batch):
            texts_sent.add(len(batch))
            return super().describe(batch)

    members = [
        {"bucket": b, "node": node} for b, nodes in enumerate(buckets) for node in nodes
    ]
    texts_df = make_text_df(spark, enumerate(texts), "node")
    components_df = find_connected_components(
        spark.createDataFrame(pa.Table.from_pylist(members)),
        lambda nodes: texts_df.join(nodes, "node", "left_semi"),
        CountingSimilarity(shingle_words=1),
        slice_bytes,
    )
    return components_df, texts_sent.value


def test_splitting_bucket_into_tiles_preserves_components(spark):
    rng = random.Random(1)
    texts = [
        make_number_sequence(rng.randrange(500), rng.randint(6, 9)) for _ in range(300)
    ]
    word_sets = [set(text.split()) for text in texts]
    pairs = combinations(enumerate(word_sets), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    components_df, _ = run_grouping(spark, [range(300)], texts, slice_bytes=300)
    assert_rows(components_df, list(expected.items()))


def test_long_bucket_chain_forms_single_component(spark):
    order = random.Random(2).sample(range(200), 200)
    texts = [make_number_sequence(order.index(node)) for node in range(200)]
    components_df, _ = run_grouping(
        spark, list(zip(order, order[1:])), texts, slice_bytes=10_000
    )
    assert_rows(components_df, [(node, 0) for node in range(200)])


def test_skewed_buckets_of_near_duplicates_and_shared_passages_scale_linearly(spark):
    # Each near-duplicate is similar only to the original, the only text present in every bucket.
    original = make_number_sequence(0, 12)
    near_duplicates = [
        f"{original} {make_number_sequence(100 + 4 * i, 4)}" for i in range(1500)
    ]
    partial_overlaps = [
        f"{original} {make_number_sequence(10_000 + 8 * i, 8)}" for i in range(1500)
    ]
    buckets = [[*range(offset, 3000, 3), 3000] for offset in range(3)]
    components_df, texts_sent = run_grouping(
        spark,
        buckets,
        [*near_duplicates, *partial_overlaps, original],
        slice_bytes=8000,
    )
    assert_rows(components_df.groupBy("group").agg(F.count("*")), [(0, 1501)])
    assert texts_sent < 3300
