"""Test the conversation prefix trie against a dict-based reference, using synthetic turns."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.parentheses import Parentheses
from fleetgauge.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.comparison import assert_rows
from tests.llm.tries import TURNS_SCHEMA, expected_trie_rows


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3)


@pytest.mark.parametrize("nodes", [1, 2, 31, 32, 33, 64, 5000])
@pytest.mark.parametrize("chance_to_open", [0.1, 0.5, 0.6, 1])
def test_parentheses_match_stack_reference(nodes, chance_to_open):
    rng = random.Random(nodes)
    bits = [True]
    stack = [0]
    closes = {}
    depths = [0]
    while stack:
        if len(depths) < nodes and (len(stack) == 1 or rng.random() < chance_to_open):
            depths.append(len(stack))
            stack.append(len(bits))
            bits.append(True)
        else:
            closes[stack.pop()] = len(bits)
            bits.append(False)
    tree = Parentheses(np.array(bits))
    opens = tree.opens()
    assert dict(zip(opens, tree.find_close(opens))) == closes
    assert tree.excess(opens).tolist() == depths
    is_leaf = [closes.get(position) == position + 1 for position in range(len(bits))]
    assert (
        tree.leaf_rank(np.arange(1, len(bits) + 1)).tolist()
        == np.cumsum(is_leaf).tolist()
    )


def test_trie_matches_hand_computed_example(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    conversations = {
        5: [hello, yes],
        3: [hello, yes],
        4: [hello],
        9: [hello, no],
        2: [no],
    }
    trie = build_prefix_trie(make_turns_df(spark, conversations))
    expected_nodes = [
        (2, 0, None, 5, 2, 3, 18),
        (2, 1, 2, 1, 0, 1, 0),
        (3, 1, 2, 4, 2, 2, 18),
        (3, 2, 3, 2, 0, 1, 3),
        (9, 2, 3, 1, 0, 1, 0),
    ]
    assert_rows(trie.nodes, expected_nodes)
    assert_rows(trie.endings, [(2, 1, [2]), (3, 1, [4]), (3, 2, [3, 5]), (9, 2, [9])])


@pytest.mark.parametrize("shard_bytes", [1, 900, 2**20])
def test_merged_trie_is_independent_of_shard_size(spark, configure, shard_bytes):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(shard_bytes)
    turns = [
        ("user", "a"),
        ("user", "bb"),
        ("bot", "a"),
        ("", ""),
        ("use", "ra"),
        ("x", "😀" * 9),
    ]
    conversations = {
        conv_id: rng.choices(turns, [9, 3, 1, 1, 1, 1], k=rng.randint(0, 6))
        for conv_id in rng.sample(range(-500, 500), 400)
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, conversations), conv_ids_df, shard_bytes=shard_bytes
    )
    assert_rows(with_end_digests(trie), expected_trie_rows(conversations))


def test_duplicate_conversations_are_spread_across_shards(spark):
    conversations = dict.fromkeys(
        range(3000), [("system", "Be brief."), ("user", "Hi")]
    )
    trie = build_prefix_trie(make_turns_df(spark, conversations), shard_bytes=4000)
    assert trie.endings.agg(F.max(F.size("ends"))).first()[0] <= 100
    assert_rows(with_end_digests(trie), expected_trie_rows(conversations))


def test_handles_nulls_ties_duplicates_and_long_conversations(spark):
    tied_texts = sorted(
        "pq", key=lambda text: hashlib.sha256(f"1:u:{text}".encode()).digest()
    )
    long_conversation = [("u", "x" * 300_000), *(("u", str(n)) for n in range(3000))]
    rows = [
        *[(1, 5, "u", "late"), (1, None, None, None), (1, -1, "u", None)],
        *[(2, 0, "", ""), (2, 1, "u", ""), (2, 1, "u", "")],
        *[
            (3, 0, "u", "p"),
            (3, 0, "u", "q"),
            (3, 0, "a", "z"),
            (None, 0, "u", "nobody's"),
        ],
        *(
            (conv_id, n, *turn)
            for conv_id in (4, 5)
            for n, turn in enumerate(long_conversation[: 2996 + conv_id])
        ),
    ]
    conversations = {
        1: [("", ""), ("u", ""), ("u", "late")],
        2: [("", ""), ("u", ""), ("u", "")],
        3: [("a", "z"), *(("u", text) for text in tied_texts)],
        4: long_conversation[:-1],
        5: long_conversation,
    }
    extra_columns = {
        name: F.lit(7) for name in ("path", "depth", "size", "placed", "step")
    }
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
    trie = build_prefix_trie(turns_df, shard_bytes=9000)
    assert_rows(with_end_digests(trie), expected_trie_rows(conversations))


def test_size_accepts_token_count_expression(spark):
    turns_df = make_turns_df(
        spark, dict.fromkeys(range(3), [("user", "one two three")])
    )
    trie = build_prefix_trie(turns_df, size=F.size(F.split("text", " ")))
    assert_rows(trie.nodes, [(0, 6), (1, 6)], "depth", "saved_tokens")


def test_empty_input(spark):
    assert with_end_digests(build_prefix_trie(make_turns_df(spark, {}))).isEmpty()
