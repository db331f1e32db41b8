"""Store the token ids of a corpus in compact binary files, ordered by document id.

A token file directory contains:

``header.json``
    Written last. Holds the canonical Huffman ``code_lengths`` by token id, the ``block_size`` in
    tokens, and ``part_starts``, the global token offset of each partition.
``segments/``
    One file per range partition of documents. Parquet is only a container for segments of about a
    million tokens. Each has its ``part``, its token ``offset`` in that partition, the ``doc_ids``
    and ``lengths`` of its documents, the encoded ``bits``, and the ``checkpoints`` of its blocks.
"""

import json
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.folders import StorageDirectory
from fleetgauge.llm.batches import Columns, map_partitions
from fleetgauge.llm.corpus import SMALL_ROW_GROUPS, read_texts, stored, tokenizer_file
from fleetgauge.llm.huffman import HuffmanCode
from fleetgauge.llm.words import (
    WordCache,
    EncodedWords,
    to_list_array,
    sizes_to_bounds,
    to_bytes,
)
from fleetgauge.runtime import resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"

_HEADER_FILE = "header.json"
_SEGMENT_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, checkpoints array<long>,"
    " bits binary"
)
_DIVIDER, _WORDS_PER_CALL = b" ~ ", 200
_SPACING_PROBE = b" It's  12 o'clock,\tand\n\nall is\r\nwell .\x0b(so\x0cfar) "


class _TextEncoder:
    """Encodes batches of texts as token ids, appending ``end_id`` to each text."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.min_scalar_type(
            max(end_id, *self._tokenizer.get_vocab().values())
        )
        self._by_word = self._drops_white_space()
        self._cache = WordCache(
            self._encode_words if self._by_word else self._encode_each
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as ``id_type``."""
        if self._by_word:
            inputs = EncodedWords.split(texts)
        else:
            inputs = EncodedWords.of(texts.fill_null(""), np.arange(len(texts) + 1))
        ids, bounds = self._cache.expand(inputs)
        ids = np.insert(ids.astype(self.id_type), bounds[1:], self._end_id)
        return [
            ids[a:b].tobytes() for a, b in pairwise(bounds + np.arange(len(bounds)))
        ]

    def _drops_white_space(self) -> bool:
        """Check whether word-by-word tokenization gives the same ids, allowing per-word caching."""
        added = self._tokenizer.get_added_tokens_decoder().values()
        text_ids, *word_ids = self._encode_each(
            [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        return text_ids == b"".join(word_ids) and all(
            [t.content] == t.content.split() for t in added
        )

    def _encode_each(self, raw_texts: list[bytes]) -> Iterator[bytes]:
        for raw_text in raw_texts:
            text = raw_text.decode(errors="replace")
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield array("i", encoding.ids).tobytes()

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode like ``_encode_each``, joining words with a delimiter to save tokenizer calls."""
        (delimiter,) = self._encode_each([_DIVIDER])
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (encoded,) = self._encode_each([_DIVIDER.join(batch)])
            parts = encoded.split(delimiter)
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            yield from parts if is_valid_split else self._encode_each(batch)


def _count_token_ids(tokenized: DataFrame, id_type: np.dtype) -> dict[int, int]:
    """Count the occurrences of each token id, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            new_counts = np.bincount(
                to_bytes(batch["ids"])[0].view(id_type), minlength=len(counts)
            )
            new_counts[: len(counts)] += counts
            counts = new_counts
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial = map_partitions(
        tokenized.select("ids"), count_partition, "id long, count long", sized_by="ids"
    )
    return dict(partial.groupBy("id").sum("count").collect())


def _tokenize_documents(docs: DataFrame, encoder: _TextEncoder) -> DataFrame:
    """Return ``doc_id`` and packed ``ids``, persisted for the counting and compression passes."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "ids": encoder_bc.value.encode(batch["text"]),
            }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(map_partitions(texts, tokenize, "doc_id long, ids binary"))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize ``docs`` with a ``tokenizers`` file and write the ids to the new directory ``path``.

    Texts are tokenized once, in their input partitions. Corpus-wide token counts determine Huffman
    codes of at most ``max_bits`` bits. The ids are shuffled once, to range-partition by ``doc_id``.

    Each row is written in full and followed by ``end_id``, so a null or empty text has only that
    id. Duplicate rows are kept. Null document ids sort last, and ties are broken by token hash.
    Other columns are ignored. Empty input produces a directory that reads back as empty.
    """
    spark = docs.sparkSession
    encoder = _TextEncoder(tokenizer_path, end_id)
    tokenized = _tokenize_documents(docs, encoder)
    id_type = encoder.id_type
    codec = HuffmanCode.from_counts(
        _count_token_ids(tokenized, id_type), max_bits, block_size
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            packed, bounds = to_bytes(batch["ids"])
            ids = packed.view(id_type)
            bits, checkpoints = codec.encode(ids)
            yield {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [np.diff(bounds) // id_type.itemsize],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
            offset += len(ids)

    sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("ids"))
    sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    segments = map_partitions(sorted_docs, compress, _SEGMENT_SCHEMA, sized_by="ids")
    segments.write.options(**SMALL_ROW_GROUPS).parquet(
        f"{path}/segments", compression="none"
    )

    doc_lengths = _read_segments(spark, path).select(
        "part", F.explode("lengths").alias("length")
    )
    sizes = dict(doc_lengths.groupBy("part").sum("length").collect())
    starts = accumulate(
        (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
    )
    header = {
        "code_lengths": codec.lengths.tolist(),
        "block_size": block_size,
        "part_starts": list(starts),
    }
    StorageDirectory(spark, path).publish(_HEADER_FILE, json.dumps(header))


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a directory of token files into one row per document.

    Each row has ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` (CRC-32 of
    the ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``token_ids``.
    """
    header = json.loads(StorageDirectory(spark, path).read(_HEADER_FILE))
    codec = HuffmanCode(header["code_lengths"], header["block_size"])
    part_starts = np.array(header["part_starts"])

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            bounds = sizes_to_bounds(segment["lengths"].values.to_numpy())
            checkpoints = segment["checkpoints"].values.to_numpy()
            ids = codec.decode(segment["bits"].as_py(), checkpoints, bounds[-1])
            little_endian = ids.astype("<u4")
            segment_start = (
                part_starts[segment["part"].as_py()] + segment["offset"].as_py()
            )
            yield {
                "doc_id": segment["doc_ids"].values,
                "start": segment_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(little_endian[a:b]) for a, b in pairwise(bounds)
                ],
                "token_ids": to_list_array(ids, bounds),
            }

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", token_ids array<int>" if with_ids else ""
    return map_partitions(
        _read_segments(spark, path), decompress, schema, sized_by="bits"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    tokenizer = tokenizer_path or tokenizer_file(TOKENIZER_FILE)
    write_token_files(read_texts(spark, data_dir), path, tokenizer, end_id)
    return read_token_files(spark, path, with_ids=False)
