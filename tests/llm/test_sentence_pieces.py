"""Test SentencePiece encoding and decoding against the reference library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetgauge.llm import piece_lattice, words
from fleetgauge.llm.corpus import tokenizer_file
from fleetgauge.llm.sentence_pieces import (
    MODEL_FILE,
    PieceCodec,
    decode_pieces,
    document_pieces,
    encode_pieces,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_text_df,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(MODEL_FILE))


def generate_random_texts(processor, count):
    """Generate texts by concatenating random pieces to exercise unusual merges."""
    rng = random.Random(1)
    pieces = [processor.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    pieces += [" ", "   ", "=", "--", "\n", "𠀀"] * 1000
    return ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(count)]


def test_token_ids_match_reference_library(spark, sample_dir, tmp_path, library):
    rows = [*make_edge_case_rows(), (200, "a ▁ b"), *read_sample_rows(sample_dir)]
    encodings = [library.encode(text or "") for _, text in rows]
    expected = [
        (doc_id, ids, len(ids), "▁" not in (text or ""))
        for (doc_id, text), ids in zip(rows, encodings)
    ]
    assert_rows(document_pieces(spark, write_corpus(tmp_path, rows)), expected)


def test_small_index_and_cache_sizes_do_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(piece_lattice, "SUFFIXES_PER_INDEX", 2000)
    monkeypatch.setattr(words, "CACHE_BYTES", 100_000)
    codec = PieceCodec(tokenizer_file(MODEL_FILE))
    texts = [*generate_random_texts(library, 3000), "a" * 9000]
    for batch in (texts[:500], texts[:900], texts, texts[:10], [""], []):
        encoded = codec.encode(pa.array(batch, pa.string()))
        assert encoded.to_pylist() == list(map(library.encode, batch))


@pytest.mark.parametrize("plain", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(library, tmp_path, plain):
    # Reuse the vocabulary with synthetic scores that sum without floating-point error.
    model = ModelProto.FromString(Path(tokenizer_file(MODEL_FILE)).read_bytes())
    rng = random.Random(2)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces[259:]:
        piece.score = -rng.randint(8, 60) / 4
    if not plain:
        del model.pieces[3:259]
        model.trainer_spec.byte_fallback = False
        model.normalizer_spec.remove_extra_whitespaces = True
        model.pieces.add(piece="e▁s", score=-1)
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    texts = [*EDGE_CASE_TEXTS[1:-1], "𠀀𠀀 𠀀", *generate_random_texts(library, 1000)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert PieceCodec(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_restores_text_and_preserves_other_columns(spark):
    docs_df = make_text_df(spark, make_edge_case_rows()).withColumns(
        {"Token_Ids": F.lit("old"), "a.b": F.lit(1)}
    )
    decoded_df = decode_pieces(
        encode_pieces(docs_df).withColumn("text", F.lit("stale"))
    )
    expected = [(doc_id, text or "", 1) for doc_id, text in make_edge_case_rows()]
    assert_rows(decoded_df, expected, "doc_id", "text", "`a.b`")


def test_decodes_null_special_and_invalid_ids(spark, library):
    token_ids = library.encode("word")
    rows = [
        (0, None),
        (1, []),
        (2, [1, *token_ids, 2]),
        (3, [*token_ids, None, 99_999, -1]),
        (4, [*token_ids, 258]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    expected = ["", "", "word", "word" + " ⁇ " * 3, "word�"]
    assert_rows(decoded_df, list(enumerate(expected)), "doc_id", "text")


def test_empty_input(spark, tmp_path):
    assert document_pieces(spark, write_corpus(tmp_path, [])).isEmpty()
