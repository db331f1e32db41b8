"""Build the lattice of all vocabulary pieces in a text with a suffix array, and decode its paths.

The lattice splits into independent segments at every position that no piece spans. Edges are
relaxed in order of their offset within the segment, vectorized across all segments.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from math import inf
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetgauge.llm.words import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    owners_of,
    positions_in,
)

# Two bytes that never occur in UTF-8: a word separator and a sentinel that sorts after any suffix.
SEPARATOR, _AFTER_ALL = b"\xfe", b"\xff"

SUFFIXES_PER_INDEX = 2**17
_PAIR_CACHE_BITS = 21
_UNKNOWN_PENALTY = 10


class Edges(NamedTuple):
    """Piece occurrences with their start and end byte offsets."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray


class ViterbiRule:
    """Edge relaxation for unigram models: selects the path with the highest total score."""

    def __init__(self, scores: Mapping[int, float], vocabulary_size: int):
        self._scores = np.full(vocabulary_size, min(scores.values()) - _UNKNOWN_PENALTY)
        self._scores[list(scores)] = list(scores.values())

    def relax(
        self, edges: Edges, levels: Sequence[np.ndarray], backpointers: np.ndarray
    ) -> None:
        """Fill ``backpointers`` with the last edge of the path ending at each position."""
        best_scores = np.full(len(backpointers), -inf)
        for depth, level in enumerate(levels):
            ends = edges.ends[level]
            scores = self._scores[edges.ids[level]] + (
                best_scores[edges.starts[level]] if depth else 0
            )
            improved = scores > best_scores[ends]
            best_scores[ends[improved]], backpointers[ends[improved]] = (
                scores[improved],
                level[improved],
            )


class BpeMergeRule:
    """Edge relaxation for BPE models, whose scores are merge priorities and are not additive.

    BPE yields the unique path on which every adjacent pair is *compatible*: encoding the pair in
    isolation gives the same two pieces (Berglund and van der Merwe, 2023). Exactly one incoming
    edge at each position is therefore compatible with the path it extends.
    """

    def __init__(self, scores: Mapping[int, float], surfaces: Sequence[bytes]):
        self._surfaces = {piece: surfaces[piece].decode() for piece in scores}
        self._scores = {self._surfaces[piece]: score for piece, score in scores.items()}

    def relax(
        self, edges: Edges, levels: Sequence[np.ndarray], backpointers: np.ndarray
    ) -> None:
        """Fill ``backpointers`` with the last edge of the path ending at each position."""
        for depth, level in enumerate(levels):
            level = level[backpointers[edges.ends[level]] < 0]
            prev_ids = edges.ids[backpointers[edges.starts[level]]] if depth else -1
            level = level[self._fitting(prev_ids << 32 | edges.ids[level])]
            backpointers[edges.ends[level]] = level

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache of recent pairs, each stored as ``2 * pair + is_compatible``."""
        return np.full(2**_PAIR_CACHE_BITS, np.iinfo(np.int64).min)

    def _fitting(self, pairs: np.ndarray) -> np.ndarray:
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _PAIR_CACHE_BITS).view(
            np.int64
        )
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            is_compatible = [
                self._fit(*divmod(pair, 2**32)) for pair in distinct.tolist()
            ]
            self._verdicts[slots[misses]] = entries[misses] = (
                2 * distinct + is_compatible
            )[inverse]
        return entries & 1 == 1

    def _fit(self, left: int, right: int) -> bool:
        """Check whether BPE reproduces a pair, ignoring start markers and unknown characters."""
        pieces = [
            self._surfaces[piece] for piece in (left, right) if piece in self._surfaces
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols == pieces


class Segmenter:
    """Tokenizes text using ``rule`` and a ``pieces`` vocabulary mapping UTF-8 strings to ids."""

    def __init__(
        self,
        pieces: Mapping[bytes, int],
        unknown_id: int,
        rule: ViterbiRule | BpeMergeRule,
    ):
        sorted_pieces = sorted(pieces)
        self._width = max(8, max(map(len, sorted_pieces)) + 1)
        self._lowest = np.array(sorted_pieces, f"S{self._width}")
        self._highest = np.array(
            [piece + _AFTER_ALL for piece in sorted_pieces], f"S{self._width}"
        )
        self._sizes = np.array([len(piece) for piece in sorted_pieces])
        self._ids = np.array([pieces[piece] for piece in sorted_pieces])
        self._unknown, self._rule = unknown_id, rule

    def paths(self, text: bytes) -> Iterator[Edges]:
        """Yield batches of selected edges in order. Characters with no piece get the unknown id."""
        data = np.frombuffer(text + SEPARATOR * self._width, np.uint8)
        char_offsets = np.flatnonzero(data[: len(text) + 1] & 0xC0 != 0x80)
        window_size = SUFFIXES_PER_INDEX
        while len(char_offsets) > 1:
            base = char_offsets[0]
            window = char_offsets[: window_size + 1] - base
            path = self._path(self._occurrences(data[base:], window), window[-1])
            if len(path.ids):
                yield Edges(path.starts + base, path.ends + base, path.ids)
                char_offsets = char_offsets[np.searchsorted(window, path.ends[-1]) :]
            window_size = SUFFIXES_PER_INDEX if len(path.ids) else 2 * window_size

    def _occurrences(self, data: np.ndarray, char_offsets: np.ndarray) -> Edges:
        """Find all edges starting at any character offset except the last, sorted by start."""
        starts, ends = char_offsets[:-1], char_offsets[1:]
        # Suffixes only need sorting up to the length of the longest piece. Presorting their first
        # eight bytes as integers leaves little work for the slower string sort.
        presort_order = np.argsort(
            sliding_window_view(data, 8)[starts].view(">u8").ravel().astype("u8")
        )
        suffixes = sliding_window_view(data, self._width)[starts[presort_order]].view(
            self._lowest.dtype
        )
        final_order = np.argsort(suffixes.ravel(), kind="stable")
        suffix_array = presort_order[final_order]
        suffixes = suffixes.ravel()[final_order]

        first_matches = np.searchsorted(suffixes, self._lowest)
        match_bounds = sizes_to_bounds(
            np.searchsorted(suffixes, self._highest) - first_matches
        )
        piece_idx = owners_of(match_bounds)
        char_idx = suffix_array[first_matches[piece_idx] + positions_in(match_bounds)]
        match_ends = starts[char_idx] + self._sizes[piece_idx]

        unmatched = np.ones(len(starts), bool)
        unmatched[char_idx[match_ends == ends[char_idx]]] = False
        unknown_edges = [
            starts[unmatched],
            ends[unmatched],
            np.full(unmatched.sum(), self._unknown),
        ]
        edges = np.hstack(
            [[starts[char_idx], match_ends, self._ids[piece_idx]], unknown_edges]
        )
        by_start = np.sort(edges[0] << 32 | np.arange(edges.shape[1])) & 0xFFFFFFFF
        return Edges(*edges.take(by_start, axis=1))

    def _path(self, edges: Edges, limit: int) -> Edges:
        """Return the selected edges of all segments that end at or before ``limit``."""
        max_ends = np.maximum.accumulate(edges.ends)
        last_edges = np.flatnonzero(max_ends == np.append(edges.starts[1:], limit))
        if not len(last_edges):
            return Edges(*(column[:0] for column in edges))
        segment_bounds = np.insert(last_edges + 1, 0, 0)
        segment_starts = np.repeat(
            edges.starts[segment_bounds[:-1]], np.diff(segment_bounds)
        )
        depths = edges.starts[: len(segment_starts)] - segment_starts
        by_depth = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        levels = np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1)

        backpointers = np.full(limit + 1, -1)
        self._rule.relax(edges, levels, backpointers)
        selected = np.zeros(len(edges.ids), bool)
        positions = max_ends[last_edges]
        while len(positions):
            incoming = backpointers[positions]
            selected[incoming] = True
            positions = edges.starts[incoming[depths[incoming] > 0]]
        return Edges(*(column[selected] for column in edges))
