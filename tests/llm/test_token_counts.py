"""Test token counts against a reference WordPiece tokenizer that materializes the tokens."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from fleetgauge.llm.corpus import tokenizer_file
from fleetgauge.llm.sentence_pieces import MODEL_FILE
from fleetgauge.llm.token_counts import (
    LongestMatchCounter,
    count_tokens,
    document_token_counts,
    read_word_pieces,
)
from tests.comparison import assert_rows
from tests.llm.samples import (
    make_text_df,
    make_edge_case_rows,
    read_sample_rows,
    write_corpus,
)


def make_wordpiece_model(pieces):
    vocabulary = {piece: i for i, piece in enumerate(["[UNK]", *pieces])}
    return WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_match_greedy_tokenization(seed):
    rng = random.Random(seed)
    pieces = {
        rng.choice(["", "##"]) + "".join(rng.choices("ab", k=rng.randint(1, 5)))
        for _ in range(24)
    }
    counter = LongestMatchCounter(pieces)
    model = make_wordpiece_model(pieces)
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    for word in words:
        assert counter.pieces_in(word) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_counts_match_reference_tokenizer(spark, sample_dir, tmp_path):
    tokenizer = Tokenizer(
        make_wordpiece_model(read_word_pieces(tokenizer_file(MODEL_FILE)))
    )
    tokenizer.pre_tokenizer = BertPreTokenizer()
    rows = [*make_edge_case_rows(), *read_sample_rows(sample_dir)]
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0))
        for doc_id, enc in encodings
    ]
    assert_rows(document_token_counts(spark, write_corpus(tmp_path, rows)), expected)


def test_reads_vocabulary_file_and_overwrites_conflicting_columns(spark, tmp_path):
    path = tmp_path / "vocab.txt"
    path.write_text("un\n##aff\n##able\n,\n")
    docs_df = make_text_df(spark, [(1, "unaffable, unfit")]).withColumns(
        {"N_Tokens": F.lit("x"), "y": F.lit(1)}
    )
    counts_df = count_tokens(docs_df, read_word_pieces(str(path)))
    assert_rows(counts_df, [(3, 5, 1, 1)], "n_words", "n_tokens", "n_unknown", "y")


def test_empty_input(spark, tmp_path):
    assert document_token_counts(spark, write_corpus(tmp_path, [])).isEmpty()
