"""Tests for fuzzy line deduplication, using all-pairs comparison as the reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import line_dedup
from fleetgauge.llm.line_dedup import (
    BLOCK_BITS,
    HashedLine,
    LineSimilarity,
    deduplicated_lines,
    drop_duplicate_lines,
    edit_distance,
    hash_normalized_words,
    remove_duplicate_lines,
)
from fleetgauge.llm.line_words import normalize_lines
from tests.comparison import assert_rows
from tests.llm.samples import (
    replace_words,
    make_text_df,
    least_reachable,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def fingerprints(lines):
    return LineSimilarity().fingerprints(*hash_normalized_words(pa.array(lines)))


@pytest.mark.parametrize("stripe_words", [7, 1000])
def test_edit_distance_matches_reference(monkeypatch, stripe_words):
    monkeypatch.setattr(line_dedup, "STRIPE_WORDS", stripe_words)
    rng = random.Random(1)
    for _ in range(300):
        left, right = (rng.choices(range(3), k=rng.randint(0, 80)) for _ in range(2))
        assert edit_distance(
            np.array(left), np.array(right)
        ) == reference_edit_distance(left, right)


def test_verification_matches_reference_near_threshold():
    rng, match_flags = random.Random(4), []
    for _ in range(2000):
        vocab = range(rng.choice([3, 50]))
        original = rng.choices(vocab, k=rng.randint(1, 25))
        edited = list(original)
        for _ in range(rng.randint(1, 7)):
            pos = rng.randint(0, len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocab, k=rng.randint(0, 1)
            )
        lines = (HashedLine(np.array(line, np.uint64)) for line in (original, edited))
        match_flags.append(LineSimilarity().confirm(*lines))
        assert match_flags[-1] == (
            5 * reference_edit_distance(original, edited)
            <= max(len(original), len(edited))
        )
    assert 0.3 < np.mean(match_flags) < 0.7


def test_verifies_very_long_lines_without_truncation():
    words = np.arange(10_000)
    rotated = [np.roll(words, shift) for shift in (0, 1, 1000, 1001)]
    original, *variants = (HashedLine(line) for line in rotated)
    assert [LineSimilarity().confirm(original, variant) for variant in variants] == [
        True,
        True,
        False,
    ]


def test_fingerprint_distance_is_small_only_for_similar_lines():
    lines = [generate_text(i, 40) for i in range(500)]
    originals = fingerprints(lines)
    edited = fingerprints([replace_words(line, i % 40) for i, line in enumerate(lines)])
    assert (originals == edited).any(axis=1).mean() > 0.97
    assert np.bitwise_count(originals ^ edited).mean() < 0.15 * BLOCK_BITS
    assert np.bitwise_count(originals[1:] ^ originals[:-1]).mean() > 0.48 * BLOCK_BITS
    assert len(np.unique(originals)) == sum(len(set(blocks)) for blocks in originals)


@pytest.mark.parametrize("words, edits", [(50, 2), (100, 4), (1000, 40)])
def test_lightly_edited_lines_share_a_block_at_any_length(words, edits):
    rng = random.Random(words)
    lines = [generate_text(i, words) for i in range(200)]
    edited = [replace_words(line, *rng.sample(range(words), edits)) for line in lines]
    assert (fingerprints(lines) == fingerprints(edited)).any(axis=1).mean() > 0.9


def make_threshold_pairs(size, kind, count):
    """Yield line pairs whose word edit distance is 20% of the longer line, rounded down."""
    rng = random.Random(f"{size} {kind}")
    vocab = generate_text("stock", 20_000).split()
    while count:
        original = rng.choices(vocab, k=size)
        edited, num_edits = list(original), size // (4 if kind == "insert" else 5)
        positions = (
            range(3, size, 5)[:num_edits]
            if kind == "spread"
            else rng.sample(range(size), num_edits)
        )
        for pos in sorted(positions, reverse=True):
            operation = (
                rng.choice(["replace", "insert", "delete"]) if kind == "mixed" else kind
            )
            edited[pos : pos + (operation != "insert")] = rng.choices(
                vocab, k=operation != "delete"
            )
        distance = edit_distance(
            *(np.array(list(map(hash, line))) for line in (original, edited))
        )
        if distance == max(len(original), len(edited)) // 5:
            count -= 1
            yield " ".join(original), " ".join(edited)


def compute_blocking_recall(size, kind, count=400):
    originals, edited = map(fingerprints, zip(*make_threshold_pairs(size, kind, count)))
    return np.mean(
        [not set(left).isdisjoint(right) for left, right in zip(originals, edited)]
    )


@pytest.mark.parametrize("kind", ["replace", "insert", "delete", "mixed", "spread"])
@pytest.mark.parametrize("size", [5, 8, 10, 15, 20, 50, 200])
def test_blocking_recall_is_at_least_90_percent_at_threshold(size, kind):
    assert compute_blocking_recall(size, kind) >= 0.9


def test_word_hashes_match_iff_normalized_words_match():
    rng = random.Random(5)
    fragments = [*"  \t\rab.A17\0éÉ—İiKkȺⱥ٣漢😀\xa0", "abcdefgh", "x" * 30]
    lines = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(4000)]
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(lines), r"[^\pL\pM\pN \t\r]", ""
    )
    expected_lines = [
        line.split()
        for line in pc.replace_substring_regex(stripped, "[1-9]", "0").to_pylist()
    ]
    actual = normalize_lines(pa.array(lines))
    words = [word for line in expected_lines for word in line]
    assert np.diff(actual.bounds).tolist() == list(map(len, expected_lines))
    assert actual.sizes.tolist() == [len(word.encode()) for word in words]
    assert (
        len(set(words))
        == len(set(actual.hashes))
        == len(set(zip(words, actual.hashes)))
    )


def test_short_and_long_line_code_paths_produce_same_fingerprints(monkeypatch):
    lines = [generate_text(size, size) for size in (1, 2, 3, 30, 199, 200, 500)]
    expected = fingerprints(lines).tolist()
    for limit in (0, 1000):
        monkeypatch.setattr(line_dedup, "_SHORT_LINE", limit)
        assert fingerprints(lines).tolist() == expected


def test_bottom_k_hashes_match_full_sort():
    rng = np.random.default_rng(3)
    lines = [rng.integers(2**32, size=size, dtype=np.uint32) for size in (5, 6, 300)]
    lines.append(np.array([2**32 - 1, 0, 1, 2**32 - 2, 7], np.uint32))
    bottom_k = line_dedup._bottom_k_hashes(
        np.concatenate(lines), np.array([0, 5, 11, 311, 316]), 5
    )
    assert bottom_k.T.tolist() == [sorted(hashes)[:5] for hashes in lines]


def test_fingerprint_is_independent_of_other_lines_in_batch():
    lines = [
        generate_text(num_words, num_words) for num_words in (1, 2, 3, 4, 5, 90, 1)
    ]
    assert fingerprints(lines).tolist() == [
        fingerprints([line])[0].tolist() for line in lines
    ]


@pytest.mark.parametrize("percent", [0, 40, 60, 75, 80, 90, 100])
def test_all_similar_lines_share_a_key_and_are_candidates(percent):
    rng = random.Random(percent)
    similarity = LineSimilarity(percent)
    num_similar = 0
    for _ in range(1500):
        vocab = generate_text(rng.random(), rng.choice([2, 60])).split()
        original = rng.choices(vocab, k=rng.randint(1, 30))
        edited = list(original)
        # Evenly spaced edits are the worst case because they break the most n-grams.
        for pos in reversed(
            range(rng.randint(0, 4), len(original) + 1, rng.randint(2, 6))
        ):
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                vocab, k=rng.randint(0, 1)
            )
        max_edits = (100 - percent) * max(len(original), len(edited)) // 100
        if edited and reference_edit_distance(original, edited) <= max_edits:
            num_similar += 1
            lines = pa.array([" ".join(original), " ".join(edited)])
            keys, bounds = similarity.run_keys(normalize_lines(lines))
            assert set(keys[: bounds[1]]) & set(keys[bounds[1] :])
            assert similarity.candidates(similarity.describe(lines)).all()
    assert num_similar > 50


def test_exhaustive_search_removes_exactly_the_lines_within_threshold(spark):
    rows = []
    expected = []
    similarity = LineSimilarity(exhaustive=True)
    for doc_id, size in enumerate([5, 9, 10, 19, 20, 49, 50, 200, 1000] * 4):
        line = generate_text(doc_id, size)
        extra_edits = doc_id % 2
        edited = replace_words(line, *range(4, size, 5), *[1] * extra_edits)
        rows.append((doc_id, f"{line}\n{edited}"))
        expected.append((*rows[-1], 0) if extra_edits else (doc_id, line, 1))
    assert_rows(remove_duplicate_lines(make_text_df(spark, rows), similarity), expected)


def test_duplicate_groups_match_all_pairs_comparison(spark):
    rng = random.Random(2)
    originals = [generate_text(i, 15) for i in range(6)]
    lines = [
        replace_words(
            rng.choices(originals, [8, 1, 1, 1, 1, 1])[0], *rng.sample(range(15), i % 4)
        )
        for i in range(240)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if reference_edit_distance(lines[a].split(), lines[b].split()) <= 3
    ]
    component_ids = least_reachable(range(len(lines)), edges)
    docs_df = make_text_df(
        spark, [(i, "\n".join(lines[i : i + 3])) for i in range(0, 240, 3)]
    )
    retained_by_doc = {
        i: [lines[n] for n in range(i, i + 3) if component_ids[n] == n]
        for i in range(0, 240, 3)
    }
    expected = [
        (i, "\n".join(doc_lines), 3 - len(doc_lines))
        for i, doc_lines in retained_by_doc.items()
    ]
    assert_rows(remove_duplicate_lines(docs_df, slice_bytes=1500), expected)


def test_deduplicates_normalized_lines_and_preserves_edge_case_rows(spark, tmp_path):
    rows = [
        (200, "Über uns — 2019\n\n}\nfirst\nÜBER  UNS, 2024!\r"),
        (201, "\n}\nüber uns 1999\nsecond\n"),
        (None, "first"),
    ]
    expected = [
        (200, "Über uns — 2019\n\n}\nfirst", 1),
        (201, "\n}\nsecond\n", 1),
        (None, "", 1),
    ]
    result_df = deduplicated_lines(
        spark, write_corpus(tmp_path, [*rows, *make_edge_case_rows()])
    )
    assert_rows(result_df, expected + [(*row, 0) for row in make_edge_case_rows()])


def test_drop_duplicate_lines_preserves_columns_and_drops_emptied_documents(spark):
    extra_cols = {name: F.lit(7) for name in ("document", "lines", "n_removed_lines")}
    docs_df = make_text_df(
        spark, [(1, "a\nb"), (2, "b\n\na"), (3, "b\nc"), (4, None)]
    ).withColumns(extra_cols)
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df, [(*row, 7, 7, 7) for row in [(1, "a\nb"), (3, "c"), (4, None)]]
    )


def test_min_words_applies_only_to_modified_documents(spark):
    docs_df = make_text_df(spark, [(1, "a"), (2, "a\nb c"), (3, "a\nd e f")])
    assert_rows(drop_duplicate_lines(docs_df, min_words=3), [(1, "a"), (3, "d e f")])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert deduplicated_lines(spark, write_corpus(tmp_path, [])).isEmpty()
