"""Small compressed bitmaps packed into a single array for vectorized operations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from fleetgauge.llm.words import (
    pack_integers,
    run_bounds,
    segment_sums,
    unpack_integers,
)

# Bit width of a bitmap member. Bitmap IDs can use up to 42 bits.
MEMBER_BITS = 16

_BYTE_INDEX_BITS = MEMBER_BITS - 3
_BITMAP_ID_SHIFT = _BYTE_INDEX_BITS + 8


@dataclass(frozen=True)
class Bitmaps:
    """Sparse bitmaps keyed by ID, storing only nonzero bytes.

    ``entries`` is sorted, and each entry packs a bitmap ID, a byte index and the byte's value.
    A sparse bitmap therefore costs one entry per member, and a dense one an entry per eight.
    """

    entries: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, members: np.ndarray) -> Bitmaps:
        """Build bitmaps from parallel arrays of bitmap IDs and members."""
        return cls._merged(
            bitmap_ids << _BITMAP_ID_SHIFT | members >> 3 << 8 | 1 << (members & 7)
        )

    @classmethod
    def union(cls, parts: Iterable[Bitmaps]) -> Bitmaps:
        """Merge ``parts``, combining bitmaps that share an ID with bitwise OR."""
        return cls._merged(
            np.concatenate([np.zeros(0, np.int64), *(p.entries for p in parts)])
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> Bitmaps:
        """Deserialize the output of ``to_bytes``."""
        deltas = unpack_integers(packed)
        low_bits = deltas & 2**_BITMAP_ID_SHIFT - 1
        return cls(np.cumsum(deltas - low_bits) | low_bits)

    @classmethod
    def _merged(cls, entries: np.ndarray) -> Bitmaps:
        entries.sort()
        return cls(np.bitwise_or.reduceat(entries, run_bounds(entries >> 8)[:-1]))

    def to_bytes(self) -> bytes:
        """Serialize and compress the entries, delta-encoding the bitmap IDs."""
        deltas = self.entries.copy()
        deltas[1:] -= self.entries[:-1] >> _BITMAP_ID_SHIFT << _BITMAP_ID_SHIFT
        return pack_integers(deltas)

    def folded(self, bits: int) -> Bitmaps:
        """Shift each bitmap ID right by ``bits`` and OR the bitmaps whose IDs then match."""
        bitmap_ids = self.entries >> _BITMAP_ID_SHIFT + bits
        return self._merged(
            bitmap_ids << _BITMAP_ID_SHIFT | self.entries & 2**_BITMAP_ID_SHIFT - 1
        )

    def popcounts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted bitmap IDs and the cardinality of each bitmap."""
        bitmap_ids = self.entries >> _BITMAP_ID_SHIFT
        bounds = run_bounds(bitmap_ids)
        set_bits = np.bitwise_count(self.entries.astype(np.uint8)).astype(np.int64)
        return bitmap_ids[bounds[:-1]], segment_sums(set_bits, bounds)

    def totals(self, weights: np.ndarray, num_members: int) -> np.ndarray:
        """Sum the weights of the bitmaps containing each member, for each row of ``weights``.

        ``weights`` has one column per bitmap, in ID order.
        """
        entry_counts = np.diff(run_bounds(self.entries >> _BITMAP_ID_SHIFT))
        bitmap_indices = np.repeat(
            np.arange(len(entry_counts), dtype=np.int32), entry_counts
        )
        masks = self.entries.astype(np.uint8)
        sums = np.zeros((len(weights), num_members), np.int64)
        for bit in range(8):
            postings = np.flatnonzero(masks & 1 << bit != 0)
            member_ids = (
                self.entries[postings] >> 8 & 2**_BYTE_INDEX_BITS - 1
            ) << 3 | bit
            for sum_row, weight_row in zip(sums, weights):
                np.add.at(sum_row, member_ids, weight_row[bitmap_indices[postings]])
        return sums
