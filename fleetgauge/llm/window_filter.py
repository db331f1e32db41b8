"""A Bloom filter over word n-grams, used to prune most texts before they are searched."""

from collections.abc import Iterator

import numpy as np

from fleetgauge.llm.words import (
    GOLDEN_RATIO_64,
    EncodedWords,
    mix_hash,
    owners_of,
    positions_in,
)

# Gives a few false positives per million n-grams. Above the size cap, more texts are searched.
_BITS_PER_WINDOW, _PROBES = 32, 8
MAX_FILTER_BYTES = 128 * 2**20


def _hash_ngrams(
    words: EncodedWords, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the size, the n-gram hashes and their text indices."""
    hashes = words.hashes()
    text_idx = owners_of(words.bounds)
    positions = positions_in(words.bounds)
    rolling_hashes = np.zeros_like(hashes)
    for size in range(1, max(sizes, default=0) + 1):
        rolling_hashes = np.roll(rolling_hashes, 1) * GOLDEN_RATIO_64 + hashes
        if size in sizes:
            is_complete = positions >= size - 1
            yield size, rolling_hashes[is_complete], text_idx[is_complete]


class WindowFilter:
    """A size-capped Bloom filter for about ``windows`` n-grams, with no false negatives."""

    def __init__(self, windows: int):
        self._bits = np.zeros(
            min(windows * _BITS_PER_WINDOW // 8 + 1, MAX_FILTER_BYTES), np.uint8
        )
        self._sizes: set[int] = set()

    def add(self, items: EncodedWords, sizes: np.ndarray) -> None:
        """Add all n-grams of each item, where ``sizes[i]`` is the n-gram size for item ``i``."""
        self._sizes.update(sizes.tolist())
        for size, hashes, item_idx in _hash_ngrams(items, self._sizes):
            for probe in range(_PROBES):
                np.bitwise_or.at(
                    self._bits, *self._places(hashes[sizes[item_idx] == size], probe)
                )

    def may_occur_in(self, texts: EncodedWords) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an n-gram in the filter."""
        is_candidate = np.zeros(len(texts.bounds) - 1, bool)
        for _, hashes, text_idx in _hash_ngrams(texts, self._sizes):
            for probe in range(_PROBES):
                byte_idx, masks = self._places(hashes, probe)
                hits = np.flatnonzero(self._bits[byte_idx] & masks)
                hashes, text_idx = hashes[hits], text_idx[hits]
            is_candidate[text_idx] = True
        return is_candidate

    def _places(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        probe_hashes = mix_hash(hashes, probe)
        return (probe_hashes >> 3) % len(self._bits), (1 << (probe_hashes & 7)).astype(
            np.uint8
        )
