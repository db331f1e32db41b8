"""Tests for tokenizer alignment, against a reference that encodes full texts and lists all links."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm.bitmaps import MEMBER_BITS, Bitmaps
from fleetgauge.llm.byte_bpe import read_ranks
from fleetgauge.llm.corpus import tokenizer_file
from fleetgauge.llm.pair_index import (
    MODEL_FILE,
    TOKENIZER_FILE,
    PairIndex,
    align_tokens,
    build_pair_index,
    tokenizer_agreement,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)


@cache
def libraries():
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    id_to_bytes = {rank: token for token, rank in ranks.items()}
    return (
        tokenizer,
        id_to_bytes,
        SentencePieceProcessor(model_file=tokenizer_file(MODEL_FILE)),
    )


@cache
def groups_of(text):
    tokenizer, id_to_bytes, model = libraries()
    if not text:
        return []

    def get_piece_bytes(token):
        piece = model.id_to_piece(token).replace("▁", " ")
        return bytes.fromhex(piece[3:5]) if model.is_byte(token) else piece.encode()

    ids = tokenizer.encode(f" {text}", add_special_tokens=False).ids, model.encode(text)
    token_bytes = [id_to_bytes[token] for token in ids[0]], list(
        map(get_piece_bytes, ids[1])
    )
    if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in token_bytes]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_boundaries]
    for side in (0, 1):
        group_idx = 0
        for token, end in zip(ids[side], end_offsets[side]):
            groups[group_idx][side].append(token)
            group_idx += end in shared_boundaries
    return groups


def count_links(text):
    return Counter(
        (a, b) for a_ids, b_ids in groups_of(text) for a in a_ids for b in b_ids
    )


def expected_pair_counts(rows):
    doc_counts = Counter()
    link_counts = Counter()
    max_doc_counts = Counter()
    for _, text in rows:
        doc_counts.update(count_links(text).keys())
        link_counts.update(count_links(text))
    for (a, _), count in doc_counts.items():
        max_doc_counts[a] = max(max_doc_counts[a], count)
    return {
        pair: (n, link_counts[pair], n == max_doc_counts[pair[0]])
        for pair, n in doc_counts.items()
    }


def expected_scores(rows):
    pair_counts = expected_pair_counts(rows)
    for doc_id, text in rows:
        groups, link_counts = groups_of(text), count_links(text)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            link_counts.total(),
            sum(n for pair, n in link_counts.items() if pair_counts[pair][2]),
            sum(n * pair_counts[pair][0] for pair, n in link_counts.items()),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


@pytest.fixture(scope="module")
def awkward():
    rng = random.Random(1)
    fragments = [*"    \n\t\xa0 '.-1é漢😀ab", "'s", "the", "<s>"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(2000)
    ]
    special_texts = ["a ▁ b", "▁", "<unk> <0x41> </s>", "=" * 2000, "the " * 700]
    return [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *special_texts], start=1000),
    ]


def test_bitmap_operations_match_python_sets():
    rng = np.random.default_rng(1)
    sets = defaultdict(set)
    bitmaps = []
    for upper_bound in (20, 2**MEMBER_BITS):
        keys = rng.choice([0, 1, 6, 7, 2**42 - 1], 300)
        members = rng.integers(upper_bound, size=300)
        bitmaps.append(Bitmaps.of(keys, members))
        for key, member in zip(keys.tolist(), members.tolist()):
            sets[key].add(member)
    merged = Bitmaps.from_bytes(Bitmaps.union(bitmaps).to_bytes())
    assert dict(zip(*merged.popcounts())) == {
        key: len(member_set) for key, member_set in sets.items()
    }
    folded_counts = {n // 2: len(sets.get(n & ~1, set()) | sets[n | 1]) for n in sets}
    assert dict(zip(*merged.folded(1).popcounts())) == folded_counts
    weights = [1, 10, 100, 1000, 2**60]
    expected = [
        sum(weight for weight, key in zip(weights, sorted(sets)) if member in sets[key])
        for member in range(2**MEMBER_BITS)
    ]
    assert merged.totals(np.array([weights]), 2**MEMBER_BITS).tolist() == [expected]


def test_alignment_groups_match_full_text_encoding(spark, awkward):
    aligned_rows = align_tokens(
        make_text_df(spark, awkward).withColumn("groups", F.lit(0))
    ).collect()
    assert len(aligned_rows) == len(awkward)
    assert all(
        list(map(tuple, row.groups)) == groups_of(row.text) for row in aligned_rows
    )


def test_persisted_multi_block_index_matches_reference(spark, awkward, configure, out):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    extra_cols = {name: F.lit(7) for name in ("block", "pair", "n_links")}
    build_pair_index(
        make_text_df(spark, awkward).withColumns(extra_cols),
        str(out),
        block_entries=600,
    )
    index = PairIndex.open(spark, str(out))
    pair_counts = expected_pair_counts(awkward)
    assert index.blocks.count() > 9
    assert_rows(index.document_scores(), list(expected_scores(awkward)))
    assert_rows(index.pairs(), [(*pair, *stats) for pair, stats in pair_counts.items()])
    (query_pair,) = count_links("the")
    expected_postings = [
        (doc_id, count_links(text)[query_pair])
        for doc_id, text in awkward
        if query_pair in count_links(text)
    ]
    assert_rows(index.postings(*query_pair), expected_postings)


def test_handles_document_count_above_block_capacity(spark):
    num_docs = 2**MEMBER_BITS + 5
    docs_df = spark.range(num_docs, numPartitions=1).selectExpr(
        "id AS doc_id", "'the' AS text"
    )
    scores_df = build_pair_index(docs_df).document_scores()
    assert_rows(
        scores_df.groupBy("n_links", "n_best", "count_sum").count(),
        [(1, 1, num_docs, num_docs)],
    )


def test_sample_document_scores_match_reference(spark, sample_root):
    corpus_dir = str(sample_root / "sf0.001")
    assert_rows(
        tokenizer_agreement(spark, corpus_dir),
        list(expected_scores(read_sample_rows(corpus_dir))),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_corpus_without_links_has_zero_scores(spark, tmp_path, rows):
    expected = [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
    assert_rows(tokenizer_agreement(spark, write_corpus(tmp_path, rows)), expected)
