"""Pre-tokenization: split texts into the matches of a byte-level tokenizer's regex."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fleetgauge.llm.words import EncodedWords, sizes_to_bounds, from_bytes, to_bytes

# The pre-tokenization regex of GPT-2-style vocabularies, and the contractions it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_SURROGATES = range(0xD800, 0xE000)
_UNICODE_PLANE_SIZE = 2**16
# Higher planes contain only tags, private-use characters and unassigned code points.
_WRITING_PLANES = 4


def _matcher(pattern: str) -> Split:
    return Split(Regex(pattern), "removed", invert=True)


@cache
def _character_kinds() -> np.ndarray:
    """Classify each code point using ``tokenizers``, whose Unicode version differs from Python's."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane_start in range(
        0, _WRITING_PLANES * _UNICODE_PLANE_SIZE, _UNICODE_PLANE_SIZE
    ):
        code_points = range(plane_start, plane_start + _UNICODE_PLANE_SIZE)
        plane = "".join("\0" if cp in _SURROGATES else chr(cp) for cp in code_points)
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_WHITE, r"\s+"),
        ):
            for _, (start, end) in _matcher(pattern).pre_tokenize_str(plane):
                char_classes[plane_start + start : plane_start + end] = char_class
    return char_classes


class Splitter:
    """Splits texts into matches of ``pattern``, with a vectorized path for the default pattern."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._kinds = _character_kinds() if pattern == SPLIT_PATTERN else None

    def split(self, texts: pa.Array) -> EncodedWords:
        """Return the matches in each text. Null text has no matches."""
        texts = texts.fill_null("")
        if self._kinds is None:
            batch_matches = list(
                map(_matcher(self._pattern).pre_tokenize_str, texts.to_pylist())
            )
            words = pa.array(
                [word for matches in batch_matches for word, _ in matches], pa.string()
            )
            return EncodedWords.of(
                words, sizes_to_bounds(np.fromiter(map(len, batch_matches), np.int64))
            )
        data, text_offsets = to_bytes(texts)
        starts = np.flatnonzero(self._cuts(data, text_offsets))
        return EncodedWords.of(
            from_bytes(data, starts), np.searchsorted(starts, text_offsets)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a match, with an extra entry for the end."""
        char_classes = self._kinds_of_bytes(data)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        is_boundary = is_text_start.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run: a space prefixes the next match, and
        # any other whitespace character becomes its own match.
        last_whitespace = np.flatnonzero(
            (char_classes == _WHITE) & is_boundary[1:] & ~is_text_start[1:]
        )
        is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(contraction[1:], start=1):
                starts = starts[~is_text_start[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_boundary[starts + 1], is_boundary[starts + len(contraction)] = (
                False,
                True,
            )
        return is_boundary

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        # A byte that is not valid UTF-8 becomes a surrogate, and counts as punctuation.
        characters = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            characters.encode("utf-32-le", "surrogatepass"), "<u4"
        )
        is_invalid = (code_points >= _SURROGATES.start) & (
            code_points < _SURROGATES.stop
        )
        byte_lengths = np.where(
            is_invalid,
            1,
            2 + (code_points >= 0x800) + (code_points >= _UNICODE_PLANE_SIZE),
        )
        char_classes[non_ascii] = np.repeat(self._kinds[code_points], byte_lengths)
        return char_classes
