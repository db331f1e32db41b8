"""Balanced-parentheses tree encoding with a range min-max tree (Navarro and Sadakane, 2014).

A node is encoded as an opening bit, its children's bits and a closing bit. The *excess* before a
position is the number of nodes open there. All operations are vectorized over arrays of positions.
"""

import numpy as np

BLOCK_BITS = 64


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build byte lookup tables: excess delta after each bit, and first bit to reach each delta."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, np.newaxis], axis=1, bitorder="little"
    )
    deltas = np.cumsum(2 * bits.astype(np.int64) - 1, axis=1)
    matches = deltas[:, np.newaxis, :] == np.arange(-9, 10)[:, np.newaxis]
    return deltas, np.where(matches.any(axis=2), matches.argmax(axis=2), BLOCK_BITS)


_CHANGES, _FIRST_REACHING = _byte_tables()


class _Ranks:
    """Rank index that counts the set bits before a position using per-block prefix sums."""

    def __init__(self, blocks: np.ndarray):
        self._blocks = blocks
        self._before = np.insert(
            np.cumsum(np.bitwise_count(blocks), dtype=np.int64), 0, 0
        )

    def __call__(self, positions: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(positions, BLOCK_BITS)
        low_bits = self._blocks[block] & (
            np.uint64(1) << offset.astype(np.uint64)
        ) - np.uint64(1)
        return self._before[block] + np.bitwise_count(low_bits)


class Parentheses:
    """A tree's bit vector, split into blocks indexed by their minimum and maximum excess.

    ``rank`` counts the nodes that open before a position, and ``leaf_rank`` counts the leaves.
    """

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, BLOCK_BITS - len(bits) % BLOCK_BITS))
        packed = np.packbits(padded, bitorder="little")
        self._blocks = packed.view("<u8")
        next_bits = self._blocks >> 1 | np.roll(self._blocks, -1) << BLOCK_BITS - 1
        self.rank, self.leaf_rank = _Ranks(self._blocks), _Ranks(
            self._blocks & ~next_bits
        )

        # The min-max tree uses a heap layout: node n has children 2n and 2n + 1; blocks come last.
        self._first_block = 1 << (len(self._blocks) - 1).bit_length()
        byte_excess = self.excess(8 * np.arange(len(packed)))
        self._least, self._greatest = (
            self._heap(reducer, byte_excess + reducer.reduce(_CHANGES, axis=1)[packed])
            for reducer in (np.minimum, np.maximum)
        )

    def opens(self) -> np.ndarray:
        """Return the position of each node's opening bit, in preorder."""
        return np.flatnonzero(
            np.unpackbits(self._blocks.view(np.uint8), bitorder="little")
        )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess before each position. For an opening bit, this is the node's depth."""
        return 2 * self.rank(positions) - positions

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Find each opening bit's matching close: the first bit to restore the excess before it."""
        depths = self.excess(opens)
        closes = self._scan_block(opens, depths)
        unmatched = np.flatnonzero(closes < 0)
        blocks = self._next_block_reaching(
            opens[unmatched] // BLOCK_BITS, depths[unmatched]
        )
        closes[unmatched] = self._scan_block(blocks * BLOCK_BITS, depths[unmatched])
        return closes

    def _heap(self, reducer: np.ufunc, byte_extrema: np.ndarray) -> np.ndarray:
        level = reducer.reduce(byte_extrema.reshape(-1, BLOCK_BITS // 8), axis=1)
        levels = [np.pad(level, (0, self._first_block - len(level)), mode="edge")]
        while len(levels[0]) > 1:
            levels.insert(0, reducer(levels[0][::2], levels[0][1::2]))
        return np.concatenate([[0], *levels])

    def _scan_block(self, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the first bit from each start to its block's end with the target excess, or -1."""
        block, offset = np.divmod(starts, BLOCK_BITS)
        bits = self._blocks[block] >> offset.astype(np.uint64)
        deltas = targets - self.excess(starts)
        steps = np.full(len(starts), BLOCK_BITS)
        for shift in range(0, BLOCK_BITS, 8):
            byte = (bits >> shift).astype(np.uint8)
            steps = np.minimum(
                steps, shift + _FIRST_REACHING[byte, np.clip(deltas, -9, 9) + 9]
            )
            deltas -= _CHANGES[byte, -1]
        return np.where(offset + steps < BLOCK_BITS, starts + steps, -1)

    def _next_block_reaching(
        self, blocks: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Search up, then down the heap for the next block whose excess range contains a target."""

        def is_out_of_range(
            heap_nodes: np.ndarray, target_indices: np.ndarray
        ) -> np.ndarray:
            target = targets[target_indices]
            return (target < self._least[heap_nodes]) | (
                target > self._greatest[heap_nodes]
            )

        nodes = blocks + self._first_block
        ascending = np.arange(len(blocks))
        while len(ascending):
            ascending = ascending[
                (nodes[ascending] % 2 == 1)
                | is_out_of_range(nodes[ascending] | 1, ascending)
            ]
            nodes[ascending] //= 2
        nodes += 1
        while len(descending := np.flatnonzero(nodes < self._first_block)):
            nodes[descending] = 2 * nodes[descending] + is_out_of_range(
                2 * nodes[descending], descending
            )
        return nodes - self._first_block
