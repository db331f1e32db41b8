"""Test secret scanning. All passwords and keys in this file are fake."""

import hashlib
import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.secret_scan import (
    document_secrets,
    generate_training_samples,
    scan_secrets,
    train_randomness_model,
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

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
TEXTS = [
    "😀 é \"API_KEY\" : 'made.up=' and Token=short",
    "token=" + "ab" * 12 + " " + "c" * 23 + " G" + "0" * 24,
    "secret=token: madeup1 passwd=\tmadeup2 toKen=madeup3",
    "apikey:AKIA" + "X" * 16 + " AKIA" + "Y" * 15 + " xAKIAAKIA" + "7" * 12,
    " ".join(f"password={number:06}" for number in range(1024)),
]


def expected_base_findings(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_RULES))
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_text_df(spark, [(i, generate_text(i, 300)) for i in range(60)])
    return train_randomness_model(generate_training_samples(docs_df, max_phrases=2000))


def test_pattern_spans_match_brute_force(spark, sample_dir, tmp_path):
    rows = [*make_edge_case_rows(), *enumerate(TEXTS), *read_sample_rows(sample_dir)]
    result = document_secrets(spark, write_corpus(tmp_path, rows), max_phrases=1000)
    pattern_spans = F.array_join(
        F.filter(F.split("spans", ","), lambda s: ~s.startswith("random")), ","
    )
    assert_rows(
        result.withColumn("spans", pattern_spans),
        [expected_base_findings(*row) for row in rows],
    )
    assert uses_only_native_operators(result)


def test_assignment_span_includes_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    rows = [(1, '😀 Token = "' + "ab" * 12 + '" password=short')]
    result = document_secrets(spark, write_corpus(tmp_path, rows))
    spans = "assign:2:35,hex:11:35"
    assert_rows(
        result, [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    )


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets) + string.digits, k=22))
        for _ in range(400)
    ]
    phrases = [
        re.findall("[a-z]+", generate_text(f"held out {i}", 5)) for i in range(200)
    ]
    identifiers = [
        *map("_".join, phrases),
        *("get" + "".join(map(str.title, p)) for p in phrases),
    ]
    docs_df = make_text_df(
        spark, [(1, key) for key in keys] + [(0, name) for name in identifiers]
    )
    rates_df = (
        scan_secrets(docs_df, model).groupBy("doc_id").agg(F.avg(F.size("secrets")))
    )
    detection_rates = dict(rates_df.collect())
    assert detection_rates[1] > 0.98 and detection_rates[0] < 0.02


def test_model_detects_secret_missed_by_patterns(spark, model):
    docs_df = make_text_df(
        spark, [(1, "😀 use q7Zx0LpW3vKd9RfT2bYh, not 4000000000000002")]
    )
    docs_df = docs_df.withColumns({"Secrets": F.lit(0), "kind": F.lit("mine")})
    assert_rows(
        scan_secrets(docs_df, model), [([("random", 6, 26)], "mine")], "secrets", "kind"
    )


def test_scores_match_brute_force(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/_-"
    keys = ["".join(rng.choices(alphabet, k=20)) for _ in range(50)]
    identifiers = [generate_text(seed, 3).replace(" ", "_") for seed in range(50)] + [
        "größe"
    ] * 2

    def get_bigrams(token):
        symbols = [char if char in alphabet else None for char in token]
        return list(zip([None, *symbols], symbols))

    def transition_prob(samples, prev_char, next_char):
        successors = [
            second
            for sample in samples
            for first, second in get_bigrams(sample)
            if first == prev_char
        ]
        return (successors.count(next_char) + 0.5) / (
            len(successors) + 0.5 * (len(alphabet) + 1)
        )

    def log_likelihood_ratio(bigram):
        identifier_prob = 0.95 * transition_prob(identifiers, *bigram) + 0.05 / (
            len(alphabet) + 1
        )
        return math.log2(transition_prob(keys, *bigram) / identifier_prob)

    labelled_rows = [(key, True) for key in keys] + [
        (name, False) for name in identifiers
    ]
    samples_df = spark.createDataFrame(
        labelled_rows, "sample string, is_random boolean"
    )
    score = train_randomness_model(samples_df).score(F.col("text"))
    tokens = [
        *keys[:3],
        *identifiers[:3],
        "q7Zx0LpW3vKd9RfT2bYh",
        "read_the_manual",
        "é😀a.b",
        "x",
    ]
    scores = dict(
        make_text_df(spark, list(enumerate(tokens))).select("text", score).collect()
    )
    expected = {
        token: sum(map(log_likelihood_ratio, get_bigrams(token))) / len(token)
        for token in tokens
    }
    assert scores == pytest.approx(expected, abs=0.0005)


def test_training_needs_both_classes_and_ignores_nulls(spark):
    rows = [("abc", True), (None, False), ("", False), ("abc", None)]
    samples_df = spark.createDataFrame(rows, "sample string, is_random boolean")
    assert not any(train_randomness_model(samples_df).log_ratios)


def test_empty_input(spark, tmp_path):
    assert document_secrets(spark, write_corpus(tmp_path, [])).isEmpty()
