"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021)."""

from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fleetgauge.llm.batches import Columns, with_batch_columns
from fleetgauge.llm.corpus import read_texts, tokenizer_file
from fleetgauge.llm.sentence_pieces import MODEL_FILE, SPACE_MARK
from fleetgauge.llm.words import WordCache, EncodedWords, segment_sums

CONTINUATION = "##"
COUNTS = ("n_words", "n_tokens", "n_unknown")

_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1


def read_word_pieces(path: str) -> list[str]:
    """Load a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece model.

    SentencePiece entries with the space marker become word-initial pieces, and the rest become
    continuation pieces. Single-character entries are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    pieces = []
    for piece in ModelProto.FromString(Path(path).read_bytes()).pieces:
        stripped = piece.piece.removeprefix(SPACE_MARK)
        if piece.type == piece.NORMAL and stripped and SPACE_MARK not in stripped:
            if stripped != piece.piece or len(stripped) == 1:
                pieces.append(stripped)
            if stripped == piece.piece:
                pieces.append(CONTINUATION + stripped)
    return list(dict.fromkeys(pieces))


class LongestMatchCounter:
    """Counts greedy longest-match tokens using a vocabulary trie, without backtracking.

    When a character has no edge, greedy matching would emit tokens and resume from the remaining
    suffix. Each node's failure link points to that suffix, and ``_popped`` counts those tokens.
    """

    def __init__(self, pieces: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                else:
                    self._failure[node], n_tokens = self._read(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + n_tokens
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
        node = _INSIDE_WORD if is_continuation else _WORD_START
        for character in piece.removeprefix(CONTINUATION) if is_continuation else piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _read(self, node: int, characters: str) -> tuple[int, int]:
        """Traverse the trie from ``node`` and return the final node and the emitted token count."""
        children, n_tokens = self._children, 0
        for character in characters:
            while node != _NOWHERE and character not in children[node]:
                node, n_tokens = self._failure[node], n_tokens + self._popped[node]
            if node == _NOWHERE:
                break
            node = children[node][character]
        return node, n_tokens

    def pieces_in(self, word: str) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching fails."""
        node, n_tokens = self._read(_WORD_START, word)
        while node not in (_INSIDE_WORD, _NOWHERE):
            node, n_tokens = self._failure[node], n_tokens + self._popped[node]
        return n_tokens if node == _INSIDE_WORD else 0

    def packed_counts(self, texts: list[bytes]) -> Iterator[bytes]:
        """Yield the ``COUNTS`` of each text, packed as 32-bit integers for ``WordCache``."""
        for text in texts:
            counts = list(
                map(self.pieces_in, _WORD.findall(text.decode(errors="replace")))
            )
            n_unknown = counts.count(0)
            yield array(
                "i", (len(counts), sum(counts) + n_unknown, n_unknown)
            ).tobytes()


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` using the cased vocabulary ``pieces``.

    Text is split on whitespace, and each punctuation mark is a separate word. Words of any length
    are tokenized by greedy longest match; a word that fails to match counts as one unknown token.

    Rows are processed independently, without truncation or a shuffle, so duplicates get the same
    counts and empty input gives empty output. Null and empty texts count as 0. Existing columns
    with the output names are overwritten.
    """
    counter = LongestMatchCounter(pieces)
    cache = docs.sparkSession.sparkContext.broadcast(WordCache(counter.packed_counts))

    def count_batch(texts: pa.Array) -> Columns:
        counts, bounds = cache.value.expand(EncodedWords.split(texts))
        per_word = counts.reshape(-1, len(COUNTS)).T
        return {
            name: segment_sums(n, bounds // len(COUNTS))
            for name, n in zip(COUNTS, per_word)
        }

    return with_batch_columns(
        docs, count_batch, ", ".join(f"{name} long" for name in COUNTS)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the WordPiece tokens in each document, for budgeting and mixing training data."""
    pieces = read_word_pieces(vocabulary_path or tokenizer_file(MODEL_FILE))
    return count_tokens(read_texts(spark, data_dir), pieces).drop("text")
