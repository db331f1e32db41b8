"""Canonical, length-limited Huffman coding of token ids, in blocks that decode independently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from fleetgauge.llm.words import sizes_to_bounds

# Limits the size of the decoding table, which has one entry per bit pattern of the longest code.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge."""
    if not len(counts) <= 2**max_bits <= 2**MAX_CODE_BITS:
        raise ValueError(
            f"{len(counts)} ids cannot have codes of at most {max_bits} bits"
        )
    ids_by_count = np.argsort(counts, kind="stable")
    leaves = counts[ids_by_count]
    levels, weights = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        levels.append(order < len(leaves))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(counts) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code where id i has ``lengths[i]`` bits. A length of 0 means no code.

    Codes are assigned in order of length, then id, so only the lengths need to be stored.
    Output is written most significant bit first and zero-padded to a multiple of 32 bits.
    """

    def __init__(self, lengths: Sequence[int] | np.ndarray, block_size: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_size = block_size
        self._longest = int(self.lengths.max(initial=1))
        ids_by_length = np.argsort(self.lengths, kind="stable")
        self._coded = ids_by_length[self.lengths[ids_by_length] > 0]
        self._patterns = 1 << self._longest - self.lengths[self._coded].astype(np.int64)
        self._left_aligned = np.zeros(len(self.lengths), np.uint64)
        self._left_aligned[self._coded] = sizes_to_bounds(self._patterns)[:-1]
        self._left_aligned <<= 64 - self._longest

    @classmethod
    def from_counts(
        cls, counts: Mapping[int, int], max_bits: int, block_size: int
    ) -> HuffmanCode:
        """Build the optimal length-limited code from token id frequencies."""
        ids = sorted(counts)
        lengths = np.zeros(max(ids, default=-1) + 1, np.uint8)
        lengths[ids] = limited_code_lengths(
            np.array([counts[i] for i in ids], np.int64), max_bits
        )
        return cls(lengths, block_size)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream and its checkpoints (each block's starting bit offset)."""
        ids = ids.astype(np.intp)
        lengths = self.lengths[ids]
        if not lengths.all():
            raise ValueError(f"id {ids[lengths.argmin()]} has no code")
        offsets = sizes_to_bounds(lengths)
        starts = offsets[:-1]
        # A code starts in every 32-bit word, and no code extends beyond the next word.
        shifted_codes = self._left_aligned[ids] >> (starts & 31).view(np.uint64)
        sums = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.append(sums >> 32, np.uint64(0))
        words[1:] |= sums & 0xFFFFFFFF
        return (
            words[: (offsets[-1] + 31) // 32].astype(">u4").tobytes(),
            starts[:: self.block_size],
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each bit pattern to ``32 * id + code_length`` for its leading code."""
        entries = self._coded << 5 | self.lengths[self._coded]
        return np.repeat(entries.astype(np.int32), self._patterns)

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids of the blocks at ``checkpoints``, vectorized by block."""
        # Pad the input because decoding reads past the end of a partial last block.
        words = np.frombuffer(bits + bytes(4 * self.block_size + 4), ">u4").astype(
            np.uint64
        )
        windows = words[:-1] << 32 | words[1:]
        offsets = np.array(checkpoints, np.int64)
        entries = np.empty((min(count, self.block_size), len(offsets)), np.int32)
        for step_entries in entries:
            lookahead = windows.take(offsets >> 5) << (offsets & 31).view(np.uint64)
            step_entries[:] = self._table.take(
                (lookahead >> 64 - self._longest).view(np.int64)
            )
            offsets += step_entries & 31
        return entries.T.ravel()[:count] >> 5
