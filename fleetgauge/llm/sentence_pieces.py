"""Corpus-scale SentencePiece encoding and decoding for BPE and unigram models."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleetgauge.llm.batches import Columns, with_batch_columns
from fleetgauge.llm.corpus import read_texts, tokenizer_file
from fleetgauge.llm.piece_lattice import SEPARATOR, ViterbiRule, BpeMergeRule, Segmenter
from fleetgauge.llm.words import (
    WordCache,
    EncodedWords,
    to_list_array,
    sizes_to_bounds,
    from_bytes,
    to_bytes,
)

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"

_Piece = ModelProto.SentencePiece


class PieceCodec:
    """Batch encoder and decoder for one model. ``SPACE_MARK`` is stored internally as a space."""

    def __init__(self, model_path: str):
        model_bytes = Path(model_path).read_bytes()
        model = ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM)
            or trainer.treat_whitespace_as_suffix
            or any(
                piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(f"{model_path} is not a plain BPE or unigram model")
        self._prefix = " " if normalizer.add_dummy_prefix else ""
        normalizes = (
            normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
        )
        self._normalizer = (
            SentencePieceProcessor(model_proto=model_bytes) if normalizes else None
        )

        surfaces = [self._surface(piece, trainer.unk_surface) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        vocab = list(enumerate(model.pieces))
        self._unknown = trainer.unk_id
        byte_fallback_ids = [
            piece_id for piece_id, piece in vocab if piece.type == _Piece.BYTE
        ]
        self._byte_ids = np.array(sorted(byte_fallback_ids, key=surfaces.__getitem__))
        scores = {
            piece_id: piece.score
            for piece_id, piece in vocab
            if piece.type == _Piece.NORMAL
        }
        self._within_words = all(
            b" " not in surfaces[piece_id].lstrip(b" ") for piece_id in scores
        )
        is_bpe = trainer.model_type == TrainerSpec.BPE
        rule = (
            BpeMergeRule(scores, surfaces)
            if is_bpe
            else ViterbiRule(scores, len(surfaces))
        )
        self._segmenter = Segmenter(
            {surfaces[piece_id]: piece_id for piece_id in scores}, self._unknown, rule
        )
        self._cache = WordCache(self._encode_words)

    @staticmethod
    def _surface(piece: _Piece, unk_surface: str) -> bytes:
        if piece.type == _Piece.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_surfaces = {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
        return special_surfaces.get(
            piece.type, piece.piece.replace(SPACE_MARK, " ")
        ).encode()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, offsets = to_bytes(self._normalised(texts.fill_null("")))
        # When no piece crosses a word boundary, each distinct word only needs to be encoded once.
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._within_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        words = EncodedWords.of(
            from_bytes(data, starts), np.searchsorted(starts, offsets)
        )
        return to_list_array(*self._cache.expand(words))

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = to_bytes(self._surfaces.take(ids))
        offsets = piece_offsets[
            sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            text.tobytes().decode(errors="replace").removeprefix(self._prefix)
            for text in np.split(data, offsets[1:-1])
        ]

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normalizer is None:
            texts = texts.cast(pa.string())
            prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        else:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token IDs of each word, using a single lattice for all words."""
        text = SEPARATOR.join([b"", *words, b""])
        data = np.frombuffer(text, np.uint8)
        id_by_offset = np.full(len(data), -1, np.int32)
        is_unknown = np.zeros(len(data), bool)
        for starts, ends, ids in self._segmenter.paths(text):
            id_by_offset[starts] = ids
            is_unknown[starts[0] : ends[-1]] = np.repeat(
                ids == self._unknown, ends - starts
            )
        separators = np.flatnonzero(data == SEPARATOR[0])
        id_by_offset[separators], is_unknown[separators] = -1, False
        if len(self._byte_ids):
            id_by_offset[is_unknown] = self._byte_ids[data[is_unknown]]
        else:
            id_by_offset[1:][is_unknown[1:] & is_unknown[:-1]] = -1
        token_starts = np.flatnonzero(id_by_offset >= 0)
        packed = id_by_offset[token_starts].tobytes()
        offsets = np.searchsorted(token_starts, separators) * 4
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _shared_codec(df: DataFrame, model_path: str | None) -> Broadcast:
    codec = PieceCodec(model_path or tokenizer_file(MODEL_FILE))
    return df.sparkSession.sparkContext.broadcast(codec)


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each text, adding ``token_ids``, ``n_tokens`` and a ``lossless`` flag.

    The IDs match the SentencePiece library's, without BOS or EOS. ``lossless`` is true if the text
    round-trips, which fails where the model normalizes it, e.g. for a literal "▁".

    Each row is encoded independently on its full text, without a shuffle, so duplicate rows get
    identical IDs and empty input gives empty output. Null and empty texts have no IDs and are
    lossless. Merges with equal scores are applied leftmost first. Existing columns with the same
    names as the outputs are overwritten.
    """
    codec = _shared_codec(docs, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        decoded = pa.array(codec.value.decode(ids), texts.type)
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "lossless": pc.equal(decoded, texts.fill_null("")),
        }

    return with_batch_columns(
        docs, encode_batch, "token_ids array<int>, n_tokens long, lossless boolean"
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    Null arrays, empty arrays and control IDs decode to the empty string. Null and unknown IDs
    decode to the model's ``unk_surface``, and invalid UTF-8 bytes to the replacement character.
    """
    codec = _shared_codec(encoded, model_path)
    return with_batch_columns(
        encoded,
        lambda ids: {"text": codec.value.decode(ids)},
        "text string",
        source="token_ids",
    )


def document_pieces(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs, with a round-trip check."""
    return encode_pieces(read_texts(spark, data_dir), model_path).drop("text")
