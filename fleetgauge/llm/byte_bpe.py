"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark task."""

import base64
from bisect import bisect_left
from collections.abc import Mapping
from functools import cached_property
from itertools import accumulate, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm.batches import Columns, with_batch_columns
from fleetgauge.llm.corpus import read_texts, tokenizer_file
from fleetgauge.llm.text_split import SPLIT_PATTERN, Splitter
from fleetgauge.llm.words import (
    WordCache,
    to_list_array,
    sizes_to_bounds,
    from_bytes,
    owners_of,
    positions_in,
    sha256_of_runs,
    to_bytes,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Each merge takes one pass over a word, so longer words are merged in overlapping windows.
WINDOW_BYTES, _WINDOW_STEP = 96, 64

# Batch sizes that limit DuckDB's memory usage.
_WORDS_PER_QUERY, _IDS_PER_QUERY = 2**15, 2**18

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Each row also holds the next token's id, so adjacent pairs are found without sorting. A merged
# token's id is its rank. It replaces the pair's right token, and the left token's row is dropped.
MERGED_TOKENS_SQL = """
WITH RECURSIVE tokens AS (
    SELECT word, position, id, next_id, false AS settled FROM letters
    UNION ALL
    SELECT
        word,
        CASE WHEN position > place THEN position - 1 ELSE position END,
        CASE WHEN position = place + 1 THEN merged ELSE id END,
        CASE WHEN position = place - 1 THEN merged ELSE next_id END,
        merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, min(merged) AS merged,
            arg_min(position, merged::BIGINT * 65536 + position) AS place
        FROM tokens JOIN merges USING (id, next_id)
        WHERE NOT settled
        GROUP BY word
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM place
)
SELECT word, position, id FROM tokens WHERE settled
"""

DECODED_TEXTS_SQL = """
SELECT text, list(coalesce(spelling, $replacement) ORDER BY position) AS spellings
FROM coded LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


class BytePairCodec:
    """BPE codec that merges any adjacent pair forming a vocabulary token, lowest rank first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self._splitter = Splitter(pattern)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._cache.expand(self._splitter.split(texts)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        text_indices = owners_of(
            sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        columns = [text_indices, np.arange(len(text_indices)), id_lists.flatten()]
        token_table = pa.table(columns, ["text", "position", "id"])
        chunks = []
        sizes = np.zeros(len(id_lists), np.int64)
        for batch_start in range(0, len(token_table), _IDS_PER_QUERY):
            self._database.register(
                "coded", token_table.slice(batch_start, _IDS_PER_QUERY)
            )
            query = self._database.sql(
                DECODED_TEXTS_SQL, params={"replacement": _REPLACEMENT}
            )
            texts = query.to_arrow_table().sort_by("text")
            token_bytes = texts["spellings"].combine_chunks()
            data, bounds = to_bytes(token_bytes.flatten())
            chunks.append(data.tobytes())
            text_bounds = bounds[
                sizes_to_bounds(token_bytes.value_lengths().to_numpy())
            ]
            sizes[texts["text"].to_numpy()] += np.diff(text_bounds)
        return from_bytes(b"".join(chunks), sizes_to_bounds(sizes)).cast(pa.binary())

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        """Task-local in-memory database with the ``vocabulary`` and ``merges`` tables."""
        ranks = self._ranks
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        vocabulary = {
            "id": pa.array(ranks.values(), pa.int32()),
            "spelling": list(ranks),
        }
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        database.execute("SET enable_progress_bar = false")
        database.from_arrow(pa.table(columns, ["id", "next_id", "merged"])).create(
            "merges"
        )
        database.from_arrow(pa.table(vocabulary)).create("vocabulary")
        return database

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode each word as packed token ids. Words already in the vocabulary skip merging."""
        to_merge = [
            word
            for word in words
            if len(word) <= WINDOW_BYTES and word not in self._ranks
        ]
        merged = self._merge(to_merge)

        def encode_known_or_long(word: bytes) -> bytes:
            ids = [self._ranks[word]] if word in self._ranks else self._merge_long(word)
            return np.array(ids, np.int32).tobytes()

        return [merged.get(word) or encode_known_or_long(word) for word in words]

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Apply BPE merges and return a mapping from each word to its packed token ids."""
        merged = {}
        for batch_start in range(0, len(words), _WORDS_PER_QUERY):
            batch = words[batch_start : batch_start + _WORDS_PER_QUERY]
            data, bounds = to_bytes(pa.array(batch, pa.binary()))
            ids = self._byte_ids[data]
            next_ids = np.roll(ids, -1)
            next_ids[bounds[1:] - 1] = -1
            indices = [
                index_fn(bounds).astype(np.int32)
                for index_fn in (owners_of, positions_in)
            ]
            byte_table = pa.table(
                [*indices, ids, next_ids], ["word", "position", "id", "next_id"]
            )
            tokens = (
                self._database.register("letters", byte_table)
                .sql(MERGED_TOKENS_SQL)
                .fetchnumpy()
            )
            bounds, ordered_ids = sizes_to_bounds(
                np.bincount(tokens["word"])
            ), np.empty_like(tokens["id"])
            ordered_ids[bounds[tokens["word"]] + tokens["position"]] = tokens["id"]
            packed = ordered_ids.tobytes()
            merged.update(
                zip(batch, (packed[a:b] for a, b in pairwise((4 * bounds).tolist())))
            )
        return merged

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows and splice the results at shared tokens.

        A token sequence is a valid BPE encoding if and only if every adjacent pair in it is. That
        holds on both sides of a shared token, so the splice is exact. A window that shares no token
        with the result so far is extended back to earlier token boundaries until it does.
        """
        starts = range(0, len(word) - WINDOW_BYTES + _WINDOW_STEP, _WINDOW_STEP)
        merged = self._merge(
            list({word[start : start + WINDOW_BYTES] for start in starts})
        )

        def encode_with_offsets(start: int, end: int) -> list[tuple[int, int]]:
            if word[start:end] not in merged:
                merged.update(self._merge([word[start:end]]))
            ids = np.frombuffer(merged[word[start:end]], np.int32).tolist()
            return list(zip(accumulate(map(self._sizes.get, ids), initial=start), ids))

        tokens: list[tuple[int, int]] = []
        for start in starts:
            end, lookback = start + WINDOW_BYTES, 1
            while True:
                window_tokens = encode_with_offsets(start, end)
                shared = set(window_tokens).intersection(
                    tokens[bisect_left(tokens, (start,)) :]
                )
                if shared or start == 0:
                    break
                lookback *= 2
                start = tokens[max(len(tokens) - lookback, 0)][0]
            splice_at = min(shared, default=(0,))
            tokens[bisect_left(tokens, splice_at) :] = window_tokens[
                bisect_left(window_tokens, splice_at) :
            ]
        return [token for _, token in tokens]


def _broadcast_codec(df: DataFrame, ranks_path: str | None, pattern: str) -> Broadcast:
    codec = BytePairCodec(read_ranks(ranks_path or tokenizer_file(RANKS_FILE)), pattern)
    return df.sparkSession.sparkContext.broadcast(codec)


def encode_byte_pairs(
    docs: DataFrame, ranks_path: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add tiktoken-compatible ``token_ids`` and the token count ``n_tokens`` for each text.

    Each match of ``pattern`` is encoded independently, and the leftmost pair merges first when
    ranks tie. Special tokens are not supported, so their strings are encoded as ordinary text.

    Texts and words are never truncated, and null or empty texts produce no ids. Rows are encoded
    without a shuffle. Duplicate rows get identical ids, and empty input gives empty output. Other
    columns pass through, except that those with the same name as an output column are replaced.
    """
    codec = _broadcast_codec(docs, ranks_path, pattern)

    def encode(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}

    return with_batch_columns(docs, encode, "token_ids array<int>, n_tokens long")


def decode_byte_pairs(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing it if it exists.

    The result is not cast to string because a token sequence may end mid-character. Null and empty
    arrays decode to empty bytes, and null or unknown ids decode to the replacement character.
    """
    codec = _broadcast_codec(encoded, ranks_path, SPLIT_PATTERN)
    return with_batch_columns(
        encoded,
        lambda ids: {"decoded": codec.value.decode(ids)},
        "decoded binary",
        "token_ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 hashes of its ids and decoded bytes.

    Ids are hashed as little-endian 32-bit integers. ``lossless`` marks texts that round-trip.
    """
    docs = read_texts(spark, data_dir)
    codec = _broadcast_codec(docs, ranks_path, SPLIT_PATTERN)

    def round_trip(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        decoded = codec.value.decode(ids)
        serialised = ids.values.to_numpy().astype("<u4")
        return {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": sha256_of_runs(serialised, ids.offsets.to_numpy()),
            "decoded_sha256": sha256_of_runs(*to_bytes(decoded)),
            "lossless": pc.equal(decoded, texts.fill_null("").cast(pa.binary())),
        }

    output_schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean"
    )
    return with_batch_columns(docs, round_trip, output_schema, keep_source=False)
