"""Align tokens from a byte-level BPE (A) and a SentencePiece model (B) by byte offset."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetgauge.llm.words import (
    WordCache,
    EncodedWords,
    sizes_to_bounds,
    from_bytes,
    owners_of,
    run_bounds,
    to_bytes,
)

ID_BITS = 18

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_WHITE_SPACE = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class GroupedTokens:
    """One tokenizer's ``ids`` for a batch of texts, with the group offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray

    def tallied(self) -> tuple[GroupedTokens, np.ndarray]:
        """Return the distinct token ids in each group and their counts."""
        keys = np.sort(owners_of(self.bounds) << ID_BITS | self.ids)
        runs = run_bounds(keys)
        keys = keys[runs[:-1]]
        return GroupedTokens(
            keys & 2**ID_BITS - 1, run_bounds(keys >> ID_BITS)
        ), np.diff(runs)


@dataclass(frozen=True)
class Alignment:
    """A and B tokens grouped by matching byte span. ``bounds`` delimits each text's groups."""

    a: GroupedTokens
    b: GroupedTokens
    bounds: np.ndarray

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed id pair, text index and link count for each (A, B) pair in each group.

        Ids are deduplicated and their counts multiplied, so a long run of repeated tokens with no
        shared boundary does not cause a quadratic blowup.
        """
        (a, a_counts), (b, b_counts) = self.a.tallied(), self.b.tallied()
        group_idx = owners_of(a.bounds)
        pair_bounds = sizes_to_bounds(np.diff(b.bounds)[group_idx])
        left = owners_of(pair_bounds)
        right = (
            np.arange(pair_bounds[-1]) + (b.bounds[group_idx] - pair_bounds[:-1])[left]
        )
        text_idx = owners_of(pair_bounds[a.bounds[self.bounds]])
        return (
            a.ids[left] << ID_BITS | b.ids[right],
            text_idx,
            a_counts[left] * b_counts[right],
        )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    byte_map |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    vocabulary = tokenizer.get_vocab()
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_level = byte_map.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(byte_map.get, token)) if is_byte_level else token.encode()
        )
    return token_bytes


def _sentence_piece_token_bytes(model: SentencePieceProcessor) -> Iterator[bytes]:
    for token_id in range(len(model)):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            yield bytes([int(piece.strip("<>"), 16)])
        else:
            yield piece.replace(_SPACE_MARK, " ").encode()


class Aligner:
    """Aligns tokenizers A and B. A's input gets a leading space to match the one that B adds."""

    def __init__(self, tokenizer_path: str, model_path: str):
        self._tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        a = _byte_level_token_bytes(Tokenizer.from_str(self._tokenizer_json))
        b = list(_sentence_piece_token_bytes(self._model))
        if max(len(a), len(b)) > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
        self._spellings = pa.array(a, pa.binary()), pa.array(b, pa.binary())
        self._by_word = self._a_splits_words() and not any(
            b" " in p.lstrip(b" ") for p in b
        )
        self._cache = WordCache(self._encode_words)

    def align(self, texts: pa.Array) -> Alignment:
        """Align each text. Texts that are null, empty or fail either round trip get no groups."""
        texts = texts.fill_null("").cast(pa.string())
        padded = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        all_ids, bounds = self._cache.expand(self._words(padded))
        a_idx = np.flatnonzero(all_ids >= 0)
        b_idx = np.flatnonzero(all_ids < 0)
        ids = (all_ids[a_idx], ~all_ids[b_idx])
        offsets = []
        is_lossless = True
        for indices, token_ids, token_bytes in zip(
            (a_idx, b_idx), ids, self._spellings
        ):
            data, token_bounds = to_bytes(token_bytes.take(token_ids))
            decoded = from_bytes(data, token_bounds[np.searchsorted(indices, bounds)])
            is_lossless = pc.and_(is_lossless, pc.equal(decoded, padded))
            offsets.append(token_bounds)
        if is_lossless.false_count:
            return self.align(pc.if_else(is_lossless, texts, ""))

        boundary_counts = np.zeros(offsets[0][-1] + 1, np.uint8)
        for token_bounds in offsets:
            boundary_counts[token_bounds] += 1
        a, b = map(
            GroupedTokens,
            ids,
            (np.flatnonzero(boundary_counts[x] == 2) for x in offsets),
        )
        return Alignment(
            a, b, np.searchsorted(a.bounds, np.searchsorted(a_idx, bounds))
        )

    def describe(self, alignment: Alignment) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = alignment.a, alignment.b
        sizes = np.column_stack([np.diff(a.bounds), np.diff(b.bounds)])
        from_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        labels = np.empty(len(from_a), np.int32)
        labels[np.flatnonzero(from_a)], labels[np.flatnonzero(~from_a)] = (
            3 * a.ids,
            3 * b.ids,
        )
        group_bounds = a.bounds + b.bounds
        labels[group_bounds[:-1] + sizes[:, 0] - 1] += 1
        labels[group_bounds[1:] - 1] += 2
        data, bounds = to_bytes(self._labels.take(labels))
        return pc.ascii_rtrim(
            from_bytes(data, bounds[group_bounds[alignment.bounds]]), ";"
        )

    @cached_property
    def _labels(self) -> pa.Array:
        ids = range(max(map(len, self._spellings)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in ",|;"]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _a_splits_words(self) -> bool:
        config = json.loads(self._tokenizer_json)
        splitter = config["pre_tokenizer"] or {}
        uses_regex = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        only_special = all(token["special"] for token in config["added_tokens"])
        return uses_regex and only_special and config["normalizer"] is None

    def _words(self, padded_texts: pa.Array) -> EncodedWords:
        """Split texts at single spaces, provided that no A or B token can span them."""
        data, bounds = to_bytes(padded_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
            before_word = ~np.isin(data[spaces + 1], _MAY_START_WHITE_SPACE)
            is_boundary[spaces] = before_word & (data[spaces - 1] != ord(" "))
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            from_bytes(data, starts), np.searchsorted(starts, bounds)
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's A ids followed by the bitwise complements of its B ids, as bytes."""
        for word in words:
            text = word.decode(errors="replace")
            a_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            yield array(
                "i", a_ids + [~b_id for b_id in self._model.encode(text[1:])]
            ).tobytes()
