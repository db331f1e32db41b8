"""Test Huffman-coded token files for optimal code lengths and lossless round trips."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.corpus import tokenizer_file
from fleetgauge.llm.huffman import HuffmanCode, limited_code_lengths
from fleetgauge.llm.token_files import (
    TOKENIZER_FILE,
    read_token_files,
    token_file_index,
    write_token_files,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 80], [7] * 6, [40, 1, 20, 2, 9, 4], [3, 9], [5]]
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, code)
        for code in candidates
        if sum(0.5**bits for bits in code) <= 1
    )
    lengths = limited_code_lengths(np.array(counts), max_bits)
    assert 1 <= lengths.min() and lengths.max() <= max_bits and sum(0.5**lengths) <= 1
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode([3, 1, 0, 3, 2], block_size=2).encode(
        np.array([1, 4, 0, 3, 1])
    )
    assert bits == int("0" "10" "110" "111" "0".ljust(32, "0"), 2).to_bytes(4)
    assert checkpoints.tolist() == [0, 3, 9]


def test_blocks_decode_independently():
    ids = np.random.default_rng(1).zipf(1.3, 10_007) % 3000
    code = HuffmanCode.from_counts(
        dict(zip(*np.unique(ids, return_counts=True))), 11, block_size=100
    )
    bits, checkpoints = code.encode(ids)
    assert (code.decode(bits, checkpoints, len(ids)) == ids).all()
    assert (code.decode(bits, checkpoints[42:43], 100) == ids[4200:4300]).all()


def test_rejects_infeasible_length_limit_and_ids_without_codes():
    with pytest.raises(ValueError, match="at most 2 bits"):
        limited_code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="id 1 has no code"):
        HuffmanCode([1, 0, 1], 8).encode(np.array([0, 1]))


def test_index_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_rows(token_file_index(spark, sample_dir, output_dir=tmp_path), expected)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 1.25 * offset
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order_across_partitions(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    docs_df = make_text_df(spark, make_edge_case_rows()).withColumns(
        {"ids": F.lit("x"), "part": F.lit("y")}
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file(name), end_id=70_000)
    stored_df = read_token_files(spark, str(tmp_path))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000])
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(stored_df, expected, "doc_id", "token_ids")

    doc_ids, offsets, token_counts, *_ = zip(*stored_df.orderBy("start").collect())
    assert offsets == tuple(np.cumsum([0, *token_counts[:-1]]))
    assert doc_ids == (*sorted(doc_ids[:-2]), None, None)
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 1


def test_empty_input(spark, tmp_path):
    assert token_file_index(spark, write_corpus(tmp_path, [])).isEmpty()
