"""Vectorized line normalization and word hashing. Only unusually long words need a Python loop."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.words import mix_hash, to_bytes

_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    b"123456789\t\v\f\r", b"000000000    "
).lower()
_ASCII_PUNCTUATION = re.sub(rb"[A-Za-z0-9\s]", b"", bytes(range(128)))

# Words up to this size are hashed in vectorized passes of eight bytes each.
_USUAL_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class LineWords(NamedTuple):
    """Each word's 64-bit hash and size in bytes, with line offsets (``bounds``) into both."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def _normalize_bytes(data: np.ndarray) -> bytes:
    """Normalize the case, punctuation, digits and whitespace of UTF-8 bytes.

    Few distinct non-ASCII characters in a batch need changing, so each is replaced separately.
    """
    non_ascii = data[data >= 0x80].tobytes().decode(errors="ignore")
    code_points = np.flatnonzero(
        np.bincount(np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"))
    )
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    replacements = pc.replace_substring_regex(
        pc.utf8_lower(characters), r"[^\pL\pM\pN]", ""
    )
    text = data.tobytes()
    for character, replacement in zip(characters.to_pylist(), replacements.to_pylist()):
        if character != replacement:
            text = text.replace(character.encode(), replacement.encode())
    return text.translate(_ASCII_NORMALIZATION_TABLE, _ASCII_PUNCTUATION)


def normalize_lines(lines: pa.Array) -> LineWords:
    """Hash each line's words after lowercasing, stripping punctuation and mapping 1-9 to 0.

    The input must not contain line feeds.
    """
    data, bounds = to_bytes(lines)
    text = _normalize_bytes(np.insert(data, bounds, ord("\n"))) + b" " * 8
    data = np.frombuffer(text, np.uint8)
    separators = np.flatnonzero(data <= ord(" "))
    before_word = np.flatnonzero(np.diff(separators) > 1)
    starts = separators[before_word] + 1
    sizes = np.diff(separators)[before_word] - 1

    byte_windows = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = mix_hash(byte_windows[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _USUAL_BYTES, 8):
        chunk = (
            byte_windows[starts[pending] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(sizes[pending] - offset, 8)]
        )
        hashes[pending] = mix_hash(hashes[pending] ^ chunk)
        pending = pending[sizes[pending] > offset + 8]
    for index in pending.tolist():
        hashes[index] = xxh3_64_intdigest(
            text[starts[index] : starts[index] + sizes[index]]
        )
    return LineWords(
        hashes,
        sizes,
        np.searchsorted(starts, separators[data[separators] == ord("\n")]),
    )
