"""Tests for graph operators on long chains, cycles and star graphs."""

from itertools import pairwise
from random import Random

from fleetgauge.operators import graphs
from tests.comparison import assert_rows


def test_find_roots_converges_quickly_and_returns_null_for_cycles(spark, monkeypatch):
    chain = [(node, node - 1) for node in range(1, 101)]
    star = [(node, 1_000) for node in range(1_001, 1_050)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4)]
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )

    edges_df = spark.createDataFrame(chain + star + cycles, "node int, parent int")
    result = graphs.find_roots(edges_df)

    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 1_000, 1) for node, _ in star
    ]
    assert_rows(result, expected + [(node, None, None) for node, _ in cycles])
    assert len(calls) <= 10


def test_connected_components_are_labeled_by_minimum_node_id(spark):
    nodes = Random(3).sample(range(1_000), 90)
    path = nodes[:40]
    ring = nodes[40:60]
    star = nodes[60:]
    edges = [
        *pairwise(path),
        *pairwise(ring + ring[:1]),
        *((max(star), leaf) for leaf in star),
    ]
    result = graphs.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = [
        (node, min(component))
        for component in (path, ring, star)
        for node in sorted(component)[1:]
    ]
    assert_rows(result, expected)


def test_empty_graph_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], "a int, b int")
    assert graphs.connected_components(empty_df).isEmpty()
    assert graphs.find_roots(empty_df.toDF("node", "parent")).isEmpty()
