"""Inverted index of the token id pairs that cover the same bytes under two tokenizers.

Documents are indexed map-side in *blocks* of bounded size. For each pair, a block stores one
document bitmap per *bit plane*: plane k contains the documents whose link count has bit k set.
ORing a pair's planes therefore gives every document that links it. Texts and individual links are
never shuffled, and even a pair that occurs in every document produces only one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import Columns, map_partitions, with_batch_columns
from fleetgauge.llm.bitmaps import MEMBER_BITS, Bitmaps
from fleetgauge.llm.corpus import read_texts, stored, tokenizer_file
from fleetgauge.llm.token_alignment import ID_BITS, Aligner, Alignment
from fleetgauge.llm.words import (
    to_list_array,
    run_bounds,
    sha256_of_runs,
    segment_sums,
    to_bytes,
)
from fleetgauge.runtime import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
MODEL_FILE = "piece_bpe_32k.model"

# Flush a block once its bitmaps reach this many entries (roughly 8 MB of text).
BLOCK_ENTRIES = 2**21

# Aligning a text takes about a hundred times its size in memory.
_CHUNK_BYTES, _CHUNK_DOCUMENTS = 2**19, 2**12
_PLANE_BITS = 6

_DOCUMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_BLOCK_SCHEMA = f"""block long, documents array<struct<{_DOCUMENT_SCHEMA}>>,
    pairs array<struct<pair long, n_docs long, n_links long>>, planes binary"""


def _broadcast_aligner(
    df: DataFrame, tokenizer_path: str | None, model_path: str | None
) -> Broadcast:
    aligner = Aligner(
        tokenizer_path or tokenizer_file(TOKENIZER_FILE),
        model_path or tokenizer_file(MODEL_FILE),
    )
    return df.sparkSession.sparkContext.broadcast(aligner)


def align_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Add or replace ``groups``: each text's ``a_ids`` and ``b_ids`` that cover the same bytes.

    Groups end at token boundaries common to both tokenizers. Special tokens are read as plain text.
    A text has no groups if it is null or empty, or if either tokenization fails to round-trip, as
    happens with a literal "▁". Rows are aligned independently, with no truncation or shuffle.
    """
    aligner = _broadcast_aligner(docs, tokenizer_path, model_path)

    def align_batch(texts: pa.Array) -> Columns:
        alignment = aligner.value.align(texts)
        token_ids = [
            to_list_array(side.ids, side.bounds) for side in (alignment.a, alignment.b)
        ]
        groups = pa.StructArray.from_arrays(token_ids, ["a_ids", "b_ids"])
        return {"groups": to_list_array(groups, alignment.bounds)}

    return with_batch_columns(
        docs, align_batch, "groups array<struct<a_ids array<int>, b_ids array<int>>>"
    )


def _build_bit_planes(alignment: Alignment, doc_offset: int) -> Bitmaps:
    """Build each pair's bit planes for a batch of documents numbered from ``doc_offset``."""
    pairs, doc_indices, link_counts = alignment.links()
    keys = pairs << MEMBER_BITS | doc_indices + doc_offset
    postings, totals = np.unique(keys, return_counts=True)
    repeated = np.flatnonzero(link_counts > 1)
    np.add.at(
        totals, np.searchsorted(postings, keys[repeated]), link_counts[repeated] - 1
    )

    def build_plane(bit: int) -> Bitmaps:
        selected = postings[totals >> bit & 1 == 1]
        return Bitmaps.of(
            selected >> MEMBER_BITS << _PLANE_BITS | bit, selected & 2**MEMBER_BITS - 1
        )

    return Bitmaps.union(
        map(build_plane, range(int(totals.max(initial=0)).bit_length()))
    )


def _plane_weights(plane_keys: np.ndarray) -> np.ndarray:
    return 1 << (plane_keys & 2**_PLANE_BITS - 1)


def _summarize_alignments(
    doc_ids: pa.Array, alignment: Alignment, aligner: Aligner
) -> pa.StructArray:
    group_counts = np.diff(alignment.bounds)
    digests = sha256_of_runs(*to_bytes(aligner.describe(alignment)))
    columns = {
        "doc_id": doc_ids,
        "n_a": np.diff(alignment.a.bounds[alignment.bounds]),
        "n_b": np.diff(alignment.b.bounds[alignment.bounds]),
        "n_groups": group_counts,
        "groups_sha256": [
            digest if n else "" for digest, n in zip(digests, group_counts)
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _build_block_row(
    block_id: int, summaries: list[pa.StructArray], bitmaps: list[Bitmaps]
) -> Columns:
    """Build a block's row, deriving each pair's document and link counts from popcounts."""
    planes = Bitmaps.union(bitmaps)
    documents = pa.concat_arrays(summaries)
    pairs, doc_counts = planes.folded(_PLANE_BITS).popcounts()
    plane_keys, sizes = planes.popcounts()
    link_counts = segment_sums(
        sizes * _plane_weights(plane_keys), run_bounds(plane_keys >> _PLANE_BITS)
    )
    pair_stats = pa.StructArray.from_arrays(
        [pairs, doc_counts, link_counts], ["pair", "n_docs", "n_links"]
    )
    return {
        "block": [block_id],
        "documents": to_list_array(documents, [0, len(documents)]),
        "pairs": to_list_array(pair_stats, [0, len(pair_stats)]),
        "planes": [planes.to_bytes()],
    }


def _blocks(
    pieces: Iterator[pa.RecordBatch], aligner: Aligner, block_entries: int
) -> Iterator[Columns]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    summaries = []
    bitmaps = []
    num_docs = 0
    num_entries = 0
    for batch in pieces:
        for start in range(0, len(batch), _CHUNK_DOCUMENTS):
            docs = batch.slice(start, _CHUNK_DOCUMENTS)
            if num_entries >= block_entries or num_docs + len(docs) > 2**MEMBER_BITS:
                yield _build_block_row(next(block_ids), summaries, bitmaps)
                summaries = []
                bitmaps = []
                num_docs = 0
                num_entries = 0
            alignment = aligner.align(docs["text"])
            summaries.append(_summarize_alignments(docs["doc_id"], alignment, aligner))
            bitmaps.append(_build_bit_planes(alignment, num_docs))
            num_docs = num_docs + len(docs)
            num_entries = num_entries + len(bitmaps[-1].entries)
    if num_docs:
        yield _build_block_row(next(block_ids), summaries, bitmaps)


def _scores(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Score each document by summing corpus-wide pair statistics over its links."""
    for batch in pieces:
        for documents, serialized, counts in zip(
            batch["documents"], batch["planes"], batch["counts"]
        ):
            documents = documents.values
            planes = Bitmaps.from_bytes(serialized.as_py())
            plane_keys, _ = planes.popcounts()
            weights = np.tile(_plane_weights(plane_keys), (len(_SCORE_COLUMNS), 1))
            if len(plane_keys):
                counts = counts.values.sort(by="pair")
                pair_idx = np.searchsorted(
                    counts.field("pair").to_numpy(), plane_keys >> _PLANE_BITS
                )
                weights[1] *= counts.field("best").to_numpy(zero_copy_only=False)[
                    pair_idx
                ]
                weights[2] *= counts.field("n_docs").to_numpy()[pair_idx]
            totals = planes.totals(weights, len(documents))
            yield dict(
                zip(
                    [*documents.type.names, *_SCORE_COLUMNS],
                    [*documents.flatten(), *totals],
                )
            )


@dataclass(frozen=True)
class PairIndex:
    """A corpus's persisted index ``blocks`` and the per-pair ``counts`` aggregated across them."""

    blocks: DataFrame
    counts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> PairIndex:
        """Load an index written by ``build_pair_index``."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("blocks", "counts"))
        )

    def pairs(self) -> DataFrame:
        """Return each linked (``a_id``, ``b_id``) pair with its ``n_docs`` and ``n_links``.

        ``best`` flags the pairs with the highest document frequency per ``a_id``, including ties.
        """
        a_id = F.shiftright("pair", ID_BITS).cast("int").alias("a_id")
        b_id = (F.col("pair") % 2**ID_BITS).cast("int").alias("b_id")
        return self.counts.select(a_id, b_id, "n_docs", "n_links", "best")

    def postings(self, a_id: int, b_id: int) -> DataFrame:
        """Return a pair's posting list: ``doc_id`` and ``n_links`` for each document linking it."""
        pair = a_id << ID_BITS | b_id

        def decode_postings(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in pieces:
                for doc_ids, serialized in zip(batch["doc_id"], batch["planes"]):
                    planes = Bitmaps.from_bytes(serialized.as_py())
                    plane_keys, _ = planes.popcounts()
                    weights = _plane_weights(plane_keys) * (
                        plane_keys >> _PLANE_BITS == pair
                    )
                    (counts,) = planes.totals(weights[np.newaxis], len(doc_ids))
                    yield {
                        "doc_id": doc_ids.values.filter(counts > 0),
                        "n_links": counts[counts > 0],
                    }

        matching_blocks = self.blocks.filter(F.array_contains("pairs.pair", pair))
        matching_blocks = matching_blocks.select("documents.doc_id", "planes")
        return map_partitions(
            matching_blocks,
            decode_postings,
            "doc_id long, n_links long",
            sized_by="planes",
        )

    def document_scores(self) -> DataFrame:
        """Score each document's links against corpus-wide pair statistics.

        Each row has ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``.
        ``n_best`` counts links whose pair is ``best``; ``count_sum`` sums ``n_docs`` over all links.
        ``groups_sha256`` hashes the groups as ``a1,a2|b1;a3|b2,b3``, or is empty if there are none.
        """
        block_pairs = self.blocks.select("block", F.explode("pairs.pair").alias("pair"))
        pair_stats = F.collect_list(F.struct("pair", "n_docs", "best")).alias("counts")
        with_counts = block_pairs.join(self.counts.hint("shuffle_hash"), "pair")
        by_block = with_counts.repartition("block").groupBy("block").agg(pair_stats)
        joined = self.blocks.drop("pairs").join(by_block.hint("merge"), "block", "left")
        schema = f"{_DOCUMENT_SCHEMA}, {', '.join(f'{name} long' for name in _SCORE_COLUMNS)}"
        scored = map_partitions(joined, _scores, schema, sized_by="planes")
        return scored.select(
            "doc_id", "n_a", "n_b", "n_groups", *_SCORE_COLUMNS, "groups_sha256"
        )


def build_pair_index(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
    block_entries: int = BLOCK_ENTRIES,
) -> PairIndex:
    """Index every link in the ``align_tokens`` groups and write the index to a new ``folder``.

    A link is a co-occurrence of an A token and a B token in the same group. Every row counts as a
    document, including duplicates and rows with a null id. Texts are never truncated; those without
    groups have no links and score zero. Other columns are ignored, and empty input produces an
    empty index.
    """
    folder = resolve_output_folder(docs.sparkSession, folder)
    aligner = _broadcast_aligner(docs, tokenizer_path, model_path)
    indexed = map_partitions(
        docs.select(F.col("doc_id").cast("long"), "text"),
        lambda pieces: _blocks(pieces, aligner.value, block_entries),
        _BLOCK_SCHEMA,
        chunk_size=_CHUNK_BYTES,
    )
    blocks = stored(indexed, f"{folder}/blocks")
    # Blocks hold disjoint documents, so the popcount of their union is the sum of their popcounts.
    totals = (F.sum(name).alias(name) for name in ("n_docs", "n_links"))
    counts = blocks.select(F.inline("pairs")).groupBy("pair").agg(*totals)
    max_doc_count = F.max("n_docs").over(
        Window.partitionBy(F.shiftright("pair", ID_BITS))
    )
    counts = counts.withColumn("best", F.col("n_docs") == max_doc_count)
    return PairIndex(blocks, stored(counts, f"{folder}/counts"))


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""
    docs = read_texts(spark, data_dir)
    return build_pair_index(
        docs, output_dir, tokenizer_path, model_path
    ).document_scores()
