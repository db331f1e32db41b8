"""Tests for near-duplicate grouping, using exact Jaccard similarity as the reference."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from fleetgauge.llm.near_dedup import (
    _draw_position_and_value,
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
    super_min_hash,
)
from fleetgauge.llm.words import sizes_to_bounds
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_text_df,
    least_reachable,
    generate_text,
    read_sample_rows,
    write_corpus,
)


def make_shingles(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_exact_groups(rows):
    shingle_sets = {doc_id: make_shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in least_reachable(shingle_sets, edges).items()
    ]


def test_sample_and_edge_case_groups_match_brute_force(spark, sample_dir, tmp_path):
    words = [f"w{i}" for i in range(104)]
    threshold_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[26:])]
    extra_texts = [
        "two words",
        "Ä b",
        "ä B",
        "same same same same same",
        replace_words(EDGE_CASE_TEXTS[-1], 5, 29_999),
    ]
    rows = [
        *read_sample_rows(sample_dir),
        *enumerate([*EDGE_CASE_TEXTS, *threshold_texts, *extra_texts], start=-50),
    ]
    assert_rows(
        near_duplicate_groups(spark, write_corpus(tmp_path, rows)),
        compute_exact_groups(rows),
    )


def test_skewed_groups_and_shared_passages_match_brute_force(spark):
    rng = random.Random(3)
    original = generate_text("hot", 100)
    passage = generate_text("passage", 60)
    texts = [original] * 100
    texts += [
        replace_words(original, *rng.sample(range(100), 1 + i % 4)) for i in range(150)
    ]
    texts += [f"{passage} {generate_text(i, rng.randint(5, 40))}" for i in range(100)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert_rows(
        group_near_duplicates(make_text_df(spark, rows), slice_bytes=12_000),
        compute_exact_groups(rows),
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (4, replace_words(text, 0)),
        (4, other_text),
        (None, None),
    ]
    expected = [(3, 3, True)] * 2 + [
        (None, 3, False),
        (4, 3, False),
        (4, 4, True),
        (None, None, True),
    ]
    assert_rows(
        group_near_duplicates(make_text_df(spark, rows)),
        expected,
        "doc_id",
        "component_id",
        "kept",
    )

    docs_df = make_text_df(spark, rows).withColumns(
        {name: F.lit(0) for name in ("document", "leader", "node")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(*row, 0, 0, 0) for row in [(3, text), (4, other_text), (None, None)]],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert near_duplicate_groups(spark, write_corpus(tmp_path, [])).isEmpty()


def test_early_termination_matches_full_permutation_signature():
    signature_size = 16
    set_sizes = [1, 2, 5, 0, 30, 200]
    elements = np.random.default_rng(4).integers(
        2**64, size=sum(set_sizes), dtype=np.uint64
    )
    expected = np.full((len(set_sizes), signature_size), 2**64 - 1, np.uint64)
    draws = [
        _draw_position_and_value(elements, rank, signature_size)
        for rank in range(signature_size)
    ]
    for element_idx, set_idx in enumerate(np.repeat(range(len(set_sizes)), set_sizes)):
        order = list(range(signature_size))
        for rank, (positions, values) in enumerate(draws):
            order[rank], order[positions[element_idx]] = (
                order[positions[element_idx]],
                order[rank],
            )
            expected[set_idx, order[rank]] = min(
                expected[set_idx, order[rank]], values[element_idx]
            )
    assert (
        super_min_hash(elements, sizes_to_bounds(set_sizes), signature_size) == expected
    ).all()


def test_estimates_are_unbiased_with_lower_variance_than_min_hash():
    num_pairs, signature_size = 2000, 128
    union = np.random.default_rng(5).integers(
        2**64, size=(num_pairs, 40), dtype=np.uint64
    )
    bounds = np.arange(num_pairs + 1) * 30
    left_signatures, right_signatures = (
        super_min_hash(subset.ravel(), bounds, signature_size)
        for subset in (union[:, :30], union[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.25 / signature_size
