"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from fleetgauge.llm.byte_bpe import (
    RANKS_FILE,
    WINDOW_BYTES,
    BytePairCodec,
    byte_pair_round_trip,
    decode_byte_pairs,
    encode_byte_pairs,
    read_ranks,
)
from fleetgauge.llm.corpus import tokenizer_file
from fleetgauge.llm.text_split import SPLIT_PATTERN, Splitter
from fleetgauge.parameters import ParameterError
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [*"   ''\n\t\r\x1c\x85\xa0 　stdmlrevé漢😀𠀀٣²1.-́Ᲊ", "'ll", "'re", "the"]


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def generate_random_texts(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(RANKS_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


def test_batch_split_matches_per_text_regex_split():
    texts = pa.array(generate_random_texts(1, 20_000))
    batch_split, regex_split = (
        Splitter(p).split(texts) for p in (SPLIT_PATTERN, f"(?:{SPLIT_PATTERN})")
    )
    assert batch_split.bounds.tolist() == regex_split.bounds.tolist()
    assert (
        batch_split.spellings()[batch_split.codes].tolist()
        == regex_split.spellings()[regex_split.codes].tolist()
    )


def test_random_texts_match_tiktoken_and_round_trip(codec, ranks):
    texts = generate_random_texts(2, 5000)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_words_match_tiktoken(codec, ranks):
    rng = random.Random(3)
    texts = [
        "a" * 200_001,
        " " + "-" * 5000,
        "ха" * 3000,
        "哈" * 2000,
        " " * 3000,
        "abc" * 999,
    ]
    texts += [
        "".join(rng.choices(letters, k=10_000))
        for letters in ("ACGT", "etaoinshr", "01")
    ]
    texts += ["e" * size for size in range(WINDOW_BYTES - 2, 2 * WINDOW_BYTES, 31)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(3))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 7))) for _ in range(120)}
    )
    rng.shuffle(tokens)
    custom_ranks = SINGLE_BYTES | {
        token: 256 + rank for rank, token in enumerate(tokens)
    }
    texts = ["".join(rng.choices("ab", k=size)) for size in [*range(1, 40), 97, 400]]
    texts += [token.decode() for token in tokens]
    ids = BytePairCodec(custom_ranks).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(custom_ranks), texts))


def test_invalid_utf8_round_trips(codec):
    # Synthetic, deliberately malformed UTF-8.
    invalid_utf8 = [b"a\xff \xe2\x82 b\xc2", b"\xa0x", b"\x80"]
    texts = pa.array(invalid_utf8).view(pa.string())
    assert codec.decode(codec.encode(texts)).to_pylist() == invalid_utf8


def test_sample_and_edge_case_rows_round_trip(spark, sample_dir, ranks, tmp_path):
    rows = [*read_sample_rows(sample_dir), *make_edge_case_rows()]
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode(text or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests, True))
    assert_rows(byte_pair_round_trip(spark, write_corpus(tmp_path, rows)), expected)


def test_round_trip_overwrites_conflicting_columns(spark, ranks):
    extra_cols = {
        name: F.lit("old") for name in ("token_ids", "n_tokens", "decoded", "word")
    }
    result_df = decode_byte_pairs(
        encode_byte_pairs(
            make_text_df(spark, make_edge_case_rows()).withColumns(extra_cols)
        )
    )
    encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "old")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(result_df, expected, "doc_id", "token_ids", "decoded", "word")


def test_supports_custom_ranks_file_and_pattern(spark, tmp_path):
    path = tmp_path / "ranks"
    custom_ranks = SINGLE_BYTES | {b"12": 256, b"34": 257}
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), r) for t, r in custom_ranks.items())
    )
    encoded_df = encode_byte_pairs(
        make_text_df(spark, [(1, "1234")]), str(path), r"\d{1,3}|\D+"
    )
    assert_rows(encoded_df, [([256, ord("3"), ord("4")], 3)], "token_ids", "n_tokens")


def test_decodes_null_empty_and_invalid_token_ids(spark, ranks):
    rows = [
        (1, None),
        (2, []),
        (3, [ranks[b"a"], None, -1, 10**6]),
        (4, [ranks[b"\xc3"]]),
    ]
    decoded_df = decode_byte_pairs(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    expected = [(1, b""), (2, b""), (3, "a���".encode()), (4, b"\xc3")]
    assert_rows(decoded_df, expected, "doc_id", "decoded")


def test_rejects_incomplete_vocabulary_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ParameterError, match="TOKENIZER_DIR"):
        tokenizer_file(RANKS_FILE)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert byte_pair_round_trip(spark, write_corpus(tmp_path, [])).isEmpty()
