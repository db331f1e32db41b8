"""Flat word arrays for batches of texts, where text i spans ``bounds[i]:bounds[i + 1]``."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

CACHE_BYTES = 80 * 2**20


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each value to 64 bits with SplitMix64. Different seeds give independent hashes."""
    mixed = values + np.uint64(GOLDEN_RATIO_64 * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners_of(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in(bounds: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[bounds])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sha256_of_runs(values: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Return the SHA-256 hex digest of each segment's bytes."""
    return [
        hashlib.sha256(values[start:end]).hexdigest() for start, end in pairwise(bounds)
    ]


def pack_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd, byte-shuffling first so unused bytes compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.ravel().view(np.int64)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_bytes(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and their offsets."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, bounds: np.ndarray) -> EncodedWords:
        """Dictionary-encode words that have already been split."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace. A null text has no words."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = cls.of(
            lists.flatten(), sizes_to_bounds(lists.value_lengths().to_numpy())
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> EncodedWords:
        """Return a copy that uses ``vocabulary``, dropping words that map to an empty string."""
        empty_idx = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        bounds = self.bounds - np.searchsorted(empty_idx, self.bounds)
        return EncodedWords(vocabulary, np.delete(self.codes, empty_idx), bounds)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return _hash_words(self.spellings())[self.codes]


def _hash_words(word_bytes: np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)


class WordCache:
    """Caches the packed 32-bit integers that ``compute`` returns for each word.

    Most words in a corpus are repeats, so few need tokenizing. The cache is cleared when full.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable[bytes]]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._words = self._values = pa.array([], pa.binary())
        # Word hashes in ascending order, each with its slot in ``_words`` and ``_values``.
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def expand(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' concatenated values and per-text offsets, computing cache misses."""
        cache_arrays = (self._words, self._values, self._hashes, self._places)
        if sum(array.nbytes for array in cache_arrays) > CACHE_BYTES:
            self._forget()
        word_bytes = words.spellings()
        hashes = _hash_words(word_bytes)
        hash_order = np.argsort(hashes)
        vocabulary = words.vocabulary.cast(pa.binary()).take(hash_order)
        insert_idx = np.searchsorted(self._hashes, hashes[hash_order])
        slots = np.empty(len(hashes), np.int32)
        misses = np.arange(len(hashes))
        if len(self._words):
            slots[hash_order] = candidate_slots = self._places.take(
                insert_idx, mode="clip"
            )
            misses = np.flatnonzero(
                pc.not_equal(self._words.take(candidate_slots), vocabulary)
            )

        miss_codes = hash_order[misses]
        slots[miss_codes] = len(self._words) + np.arange(len(miss_codes))
        new_values = pa.array(
            list(self._compute(word_bytes[miss_codes].tolist())), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, vocabulary.take(misses)])
        self._values = pa.concat_arrays([self._values, new_values])
        self._hashes = np.insert(self._hashes, insert_idx[misses], hashes[miss_codes])
        self._places = np.insert(self._places, insert_idx[misses], slots[miss_codes])

        data, word_bounds = to_bytes(self._values.take(slots).take(words.codes))
        return data.view(np.int32), word_bounds[words.bounds] // 4
