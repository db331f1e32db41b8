"""Tests for large benchmarks and leaks created by span removal, against brute-force search."""

import hashlib
import random
import re

from fleetgauge.llm.batches import with_batch_columns
from fleetgauge.llm.decontamination import (
    benchmark_overlap,
    find_contamination,
    remove_contamination,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size))
    for n, size in enumerate([3, 9, 10, 11, 40, 40, 25, 2] * 2)
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_expected_leaks(text):
    """Return the word positions covered by any benchmark n-gram and the matching item IDs."""
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (str(key), split_words(text)) for key, text in BENCHMARK_ITEMS
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_ids)


def make_documents():
    rng = random.Random(1)

    def sample_passage():
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        return ", ".join(words[rng.randint(0, 1) : rng.randint(8, 30)])

    return [
        (n, f"{sample_passage()} {generate_text(n, 20)} {sample_passage()}")
        for n in range(200, 260)
    ] + make_edge_case_rows()


def test_overlap_matches_brute_force_ngram_search(spark, tmp_path):
    expected = []
    for doc_id, text in make_documents():
        hit_positions, item_ids = find_expected_leaks(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert_rows(
        benchmark_overlap(
            spark, write_corpus(tmp_path, make_documents(), BENCHMARK_ITEMS)
        ),
        expected,
    )


def test_multi_block_benchmark_scans_corpus_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)
    rows = make_documents()

    def count_rows(texts):
        rows_read.add(len(texts))
        return {"text": texts}

    docs_df = with_batch_columns(make_text_df(spark, rows), count_rows, "text string")
    contamination_df = find_contamination(
        docs_df, make_text_df(spark, BENCHMARK_ITEMS, "item_id"), block_bytes=500
    )
    expected = [(doc_id, *find_expected_leaks(text)) for doc_id, text in rows]
    assert_rows(contamination_df, expected, "doc_id", "hit_words", "item_ids")
    assert rows_read.value == 2 * len(rows)


def test_removes_nested_benchmark_items(spark):
    def insert_text(outer, inner):
        words = outer.split()
        return " ".join([*words[:5], inner, *words[5:]])

    nested = insert_text(
        BENCHMARK_ITEMS[3][1], insert_text(BENCHMARK_ITEMS[2][1], BENCHMARK_ITEMS[1][1])
    )
    docs_df = make_text_df(
        spark,
        [
            (1, f"{generate_text(1, 30)} {nested} end"),
            (2, f"{generate_text(2, 28)} {nested} end"),
        ],
    )
    cleaned_df = remove_contamination(
        docs_df, make_text_df(spark, BENCHMARK_ITEMS, "item_id")
    )
    assert_rows(cleaned_df, [(1, f"{generate_text(1, 30)} end")])
