"""Test quality rules against brute-force counts and labelled documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.quality import (
    QualityRule,
    apply_quality_rules,
    document_quality,
    drop_low_quality,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    generate_text,
    uses_only_native_operators,
    read_sample_rows,
    write_corpus,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark, sample_dir, tmp_path):
    repetition_rows = [
        (200, "a b\n\n \na b\na b \na b\r\n \n"),
        (201, "x x x"),
        (202, "x x x x"),
    ]
    rows = [*make_edge_case_rows(), *repetition_rows, *read_sample_rows(sample_dir)]
    result = document_quality(spark, write_corpus(tmp_path, rows))
    assert_rows(result, [expected_base_counts(*row) for row in rows], *BASE_COLUMNS)
    assert result.filter("base_failed and kept").isEmpty()
    assert uses_only_native_operators(result)
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_kept_flag_matches_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    joined_df = (
        document_quality(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert_rows(joined_df.select("kept", "quality").distinct(), [(True, 1), (False, 0)])


def test_each_rule_rejects_only_its_target_case(spark):
    words = generate_text("clean", 80).split()
    lines = [generate_text(seed, 12) for seed in range(8)]
    cases = {
        "": " ".join(words[:50]),
        "n_words": " ".join(words[:49]),
        "repeat_word_share": " ".join(words[:30] * 2),
        "mean_word_length": " ".join(
            word if len(word) < 5 else word * 4 for word in words
        ),
        "symbols_per_word": " | ".join(words),
        "capital_share": " ".join(
            word if len(word) < 5 else word.upper() for word in words
        ),
        "stop_word_share": " ".join(f"{word}x" for word in words),
        "dup_line_share": "\nmenu\nmenu\n".join(["", *lines, ""]),
        "bullet_line_share": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}... \r" for line in lines),
    }
    result = apply_quality_rules(make_text_df(spark, enumerate(cases.values())))
    expected = [(i, [rule] if rule else [], not rule) for i, rule in enumerate(cases)]
    assert_rows(result, expected, "doc_id", "failed_rules", "kept")


def test_rule_threshold_is_inclusive(spark):
    docs_df = make_text_df(spark, [(1, "a b c # #"), (2, "a b # # #"), (3, None)])
    assert_rows(
        drop_low_quality(docs_df, [QualityRule("symbols_per_word", most=0.4)]),
        [(1,), (3,)],
        "doc_id",
    )
    with pytest.raises(ValueError, match="none of"):
        QualityRule("charm")


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs_df = make_text_df(spark, [(1, generate_text(1, 60))]).withColumns(
        {"KEPT": F.lit("no"), "a.b": F.lit(7)}
    )
    assert_rows(apply_quality_rules(docs_df), [(True, 7)], "kept", "`a.b`")
    assert drop_low_quality(docs_df).collect() == docs_df.collect()


def test_empty_input(spark, tmp_path):
    assert document_quality(spark, write_corpus(tmp_path, [])).isEmpty()
