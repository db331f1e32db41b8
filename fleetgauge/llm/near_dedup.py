"""Near-duplicate document detection: SuperMinHash, LSH banding and exact Jaccard verification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetgauge.llm.batches import Columns, map_partitions
from fleetgauge.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    prefilter_by_keys,
    read_texts,
    unique_column_name,
    stored,
)
from fleetgauge.llm.linking import SLICE_BYTES, find_connected_components
from fleetgauge.llm.words import (
    GOLDEN_RATIO_64,
    EncodedWords,
    to_list_array,
    sizes_to_bounds,
    mix_hash,
    owners_of,
    positions_in,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import materialize

_UNSET = np.uint64(2**64 - 1)
_RANK_SHIFT = 52
_MATRIX_CELLS = 2**23


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose word shingle sets have a Jaccard similarity of at least ``min_percent``.

    Candidates agree in one of ``bands`` LSH bands of ``band_size`` signature values. A pair with
    similarity s is missed with a probability of about (1 - s ** band_size) ** bands: by default two
    in a million at the threshold, and five in a billion at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_size: int = 5

    def feature_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the text offsets."""
        words = EncodedWords.split(pc.ascii_lower(texts))
        counts = np.diff(words.bounds)
        padding = self.shingle_words - 1
        # Pad so that a text with too few words still produces one shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        windows = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            windows *= GOLDEN_RATIO_64
            windows += padded[offset : offset + len(windows)]
        sizes = np.where(counts > padding, counts - padding, counts > 0)
        starts = words.bounds[:-1] + padding * np.arange(len(counts))
        sorted_runs = [
            np.sort(windows[start : start + size]) for start, size in zip(starts, sizes)
        ]
        shingles = np.concatenate(sorted_runs)
        bounds = sizes_to_bounds(sizes)
        duplicates = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, bounds
        )
        return np.delete(shingles, duplicates), bounds - np.searchsorted(
            duplicates, bounds
        )

    def band_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys per set, one for each band of its signature."""
        signatures = super_min_hash(shingles, bounds, self.bands * self.band_size)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in signatures.reshape(-1, self.band_size, self.bands).swapaxes(0, 1):
            keys = mix_hash(keys) ^ row
        return keys.view(np.int64)

    def describe(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the full shingle set of each text."""
        shingles, bounds = self.feature_sets(texts)
        return np.split(shingles, bounds[1:-1])

    def candidates(self, members: Sequence[np.ndarray]) -> np.ndarray:
        """Find exactly the similar pairs by multiplying the incidence matrix by its transpose."""
        sizes = np.array([len(member) for member in members], np.int32)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(members), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freqs > 1)[shingle_ids]
        rows = owners_of(sizes_to_bounds(sizes))[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
        num_shared = np.count_nonzero(doc_freqs > 1)
        width = _MATRIX_CELLS // len(members)
        overlap = np.zeros((len(members), len(members)))
        for start in range(0, num_shared, width):
            incidence = np.zeros(
                (len(members), min(width, num_shared - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + width)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += incidence @ incidence.T
        overlap *= 100 + self.min_percent
        return overlap >= float(self.min_percent) * np.add.outer(sizes, sizes)

    def confirm(self, one: np.ndarray, other: np.ndarray) -> bool:
        """Return True, since ``candidates`` already checks the exact Jaccard similarity."""
        return True

    def min_overlap(self, size: Column, min_size: Column) -> Column:
        """Return how many shingles a set must share with any match of ``min_size`` or more."""
        overlap_at_min_size = (
            (size + min_size) * self.min_percent / (100 + self.min_percent)
        )
        return F.ceil(F.greatest(overlap_at_min_size, size * self.min_percent / 100))


def super_min_hash(elements: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set of 64-bit ``elements`` (Ertl, 2017).

    Each element permutes the signature positions and assigns its j-th position the value j plus a
    random fraction; each position keeps the minimum. One element thus rarely sets two positions,
    which lowers the variance. Each rank is processed for all elements at once, and a set stops once
    all its positions are filled, since later ranks cannot lower them. Large sets need only rank 0.
    """
    signatures = np.full((len(bounds) - 1, size), _UNSET)
    element_set_ids = owners_of(bounds)
    positions, values = _draw_position_and_value(elements, 0, size)
    np.minimum.at(signatures.ravel(), element_set_ids * size + positions, values)

    unfilled = np.flatnonzero(
        (signatures == _UNSET).any(axis=1) & (np.diff(bounds) > 0)
    )
    counts = np.diff(bounds)[unfilled]
    # Sets of similar size finish at similar ranks, and chunking limits the permutations' memory.
    by_size = np.argsort(counts, kind="stable")
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(counts[by_size]) * size // _MATRIX_CELLS)) + 1
    )
    for chunk in np.split(by_size, split_points):
        set_ids = unfilled[chunk]
        indices = np.repeat(bounds[set_ids], counts[chunk]) + positions_in(
            sizes_to_bounds(counts[chunk])
        )
        _fill_remaining_ranks(
            signatures, set_ids, counts[chunk], elements[indices], positions[indices]
        )
    return signatures


def _draw_position_and_value(
    elements: np.ndarray, rank: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's swap index in ``[rank, size)`` and its signature value for that rank."""
    hashes = mix_hash(elements, rank)
    swap_indices = rank + ((hashes & 0xFFFFFFFF) * (size - rank) >> 32).view(np.int64)
    return swap_indices, (rank << _RANK_SHIFT) | (hashes >> 64 - _RANK_SHIFT)


def _fill_remaining_ranks(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    counts: np.ndarray,
    elements: np.ndarray,
    first_positions: np.ndarray,
) -> None:
    """Continue each element's Fisher-Yates shuffle until the signature of its set is full."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * size
    signature_offsets = np.repeat(set_ids * size, counts)
    permutations[perm_offsets + first_positions] = 0
    rank = 1
    while len(set_ids):
        swap_indices, values = _draw_position_and_value(elements, rank, size)
        positions = permutations[perm_offsets + swap_indices]
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(signatures.ravel(), signature_offsets + positions, values)
        unfilled = signatures[set_ids].max(axis=1) == _UNSET
        if not unfilled.all():
            is_active = np.repeat(unfilled, counts)
            set_ids = set_ids[unfilled]
            counts = counts[unfilled]
            elements = elements[is_active]
            perm_offsets = perm_offsets[is_active]
            signature_offsets = signature_offsets[is_active]
        rank += 1


def _compute_sketches(
    keyed_docs: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return each ``document`` with the size, 128-bit digest and LSH buckets of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingles, bounds = similarity.feature_sets(batch["text"])
            keys = similarity.band_keys(shingles, bounds)
            yield {
                "document": batch["document"],
                "n_shingles": np.diff(bounds),
                "digest": [
                    xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(bounds)
                ],
                "buckets": to_list_array(
                    keys.ravel(), np.arange(len(bounds)) * similarity.bands
                ),
            }

    schema = (
        f"document {DOCUMENT_KEY}, n_shingles long, digest binary, buckets array<long>"
    )
    return map_partitions(keyed_docs, sketch_batches, schema)


def _find_canonical_documents(
    docs: DataFrame, similarity: MinHashSimilarity, slice_bytes: int
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and canonical document (``leader``)."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    sketches = stored(_compute_sketches(keyed_docs, similarity))
    # Collapse all documents with identical sets into one node. Persist to keep the node ids stable.
    nodes = stored(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("document").alias("document"), F.any_value("buckets").alias("buckets")
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def fetch_texts(requested_nodes: DataFrame) -> DataFrame:
        sources = materialize(
            nodes.select("node", "document").join(requested_nodes, "node", "left_semi")
        )
        texts = prefilter_by_keys(keyed_docs, sources, "document").join(
            sources, "document"
        )
        return texts.select("node", "text").dropDuplicates(["node"])

    memberships = nodes.select(F.explode("buckets").alias("bucket"), "node")
    components = find_connected_components(
        memberships, fetch_texts, similarity, slice_bytes
    )
    grouped = nodes.join(components, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    canonical_docs = grouped.groupBy("group").agg(F.min("document").alias("leader"))
    canonical_by_digest = lookup(
        grouped.select("digest", "group"), canonical_docs, ["group"]
    )
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "document", "n_shingles", F.coalesce("leader", "document").alias("leader")
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Near duplicates are grouped into connected components. Each is identified by its smallest
    ``doc_id``, and that document is kept. Words are split on ASCII whitespace, and only ASCII case
    is ignored. Texts are never truncated; one shorter than a shingle counts as a single shingle.

    Null texts and texts without words have no shingles and form singleton components. The threshold
    is inclusive. Duplicate rows get identical results. Null ids sort last, and if different texts
    in a component share an id, at most one is kept. Other columns are ignored, and empty input
    gives empty output.
    """
    return _find_canonical_documents(docs, similarity, slice_bytes).select(
        "document.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("document") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row, with all columns, for each document that ``group_near_duplicates`` keeps."""
    key_col = unique_column_name(docs, "document")
    canonical_keys = (
        _find_canonical_documents(docs, similarity, slice_bytes)
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return each document's near-duplicate group and whether it is kept."""
    return group_near_duplicates(read_texts(spark, data_dir))
