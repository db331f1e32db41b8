"""Fuzzy line deduplication: a join on SimHash blocks, verified by edit similarity."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    has_words,
    prefilter_by_keys,
    read_texts,
    shuffles_released,
    unique_column_name,
)
from fleetgauge.llm.expressions import bind_once, record
from fleetgauge.llm.line_words import LineWords, normalize_lines
from fleetgauge.llm.linking import SLICE_BYTES, cluster_bucket_members
from fleetgauge.llm.packed_buckets import KEY_BITS, Memberships, find_shared_buckets
from fleetgauge.llm.words import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    mix_hash,
    owners_of,
    positions_in,
    segment_sums,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import materialize

BLOCK_BITS = KEY_BITS

# With one min-hash per block, common bigrams would make unrelated lines collide. With five, the
# allowed edits would change nearly every block. The number is odd so the majority vote cannot tie.
_NUM_MIN_HASHES = 3
_SHORT_LINE = 200

# Unrelated lines rarely share a shingle of this many words. Shingles are sorted by a key whose
# high bits encode their length.
_SHINGLE_WORDS = 4
_RUN_BITS, _RANK_BITS = 48, 6

# These limit task memory when a text has very many lines, or a line has very many words.
_LINES_PER_BATCH = 2**15
STRIPE_WORDS = 2**12


@dataclass(frozen=True, eq=False)
class HashedLine:
    """The hashes of a line's normalized words."""

    words: np.ndarray

    @cached_property
    def vocabulary(self) -> frozenset[int]:
        """The distinct word hashes."""
        return frozenset(self.words.tolist())


@dataclass(frozen=True)
class LineSimilarity:
    """Match lines that share a fingerprint block and are at least ``min_percent`` similar.

    Similarity is 1 - (word-level edit distance / word count of the longer line).

    The fingerprint is a SimHash of a line's distinct word bigrams, in ``blocks`` blocks of 56 bits.
    By the pigeonhole principle, lines that differ in fewer than ``blocks`` bits share a block.
    Blocks must be this wide, or unrelated lines would collide in a large corpus. To keep edited
    lines matching, the projection is sparse: each bigram is hashed once per block, and only the
    three with the lowest hashes vote on its bits. The probability of sharing a block therefore
    depends on the fraction of the line that was edited, not its length. By default, recall is over
    95 percent for random edits at the threshold, and near 100 percent from a similarity of 0.9.

    An ``exhaustive`` search also joins on ``run_keys`` and has no false negatives. It adds four
    keys for every five words, and many more candidates to verify.
    """

    min_percent: int = 80
    blocks: int = 40
    exhaustive: bool = False

    def fingerprints(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a row of SimHash blocks per non-empty line. Each line end counts as a word."""
        padded = np.insert(words, bounds, 0)
        bigrams = mix_hash(padded[:-1] * GOLDEN_RATIO_64 + padded[1:]) >> 32
        bigrams = np.sort(
            owners_of(bounds + np.arange(len(bounds))).view(np.uint64) << 32 | bigrams
        )
        bigrams = np.delete(bigrams, np.flatnonzero(bigrams[1:] == bigrams[:-1]))
        bounds = np.searchsorted(bigrams, np.arange(len(bounds), dtype=np.uint64) << 32)
        selected = _select_min_hash_features(
            bigrams.astype(np.uint32), bounds, self.blocks
        )
        first, second, third = selected * np.uint64(GOLDEN_RATIO_64) >> 64 - BLOCK_BITS
        # With only two bigrams, derive a tiebreaker from both so neither decides the block alone.
        needs_tiebreak = np.diff(bounds) < _NUM_MIN_HASHES
        third[needs_tiebreak] = first[needs_tiebreak] + second[needs_tiebreak]
        return (first & second | third & (first | second)).view(np.int64)

    def run_keys(self, words: LineWords) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle join keys and their offsets for up to 65,536 non-empty lines.

        Each line is terminated by a sentinel and split into circular word shingles. An edit changes
        only the shingles that cover it, and they are too short for the allowed edits to change all.
        Each line emits one more shingle than edits can change, in a global order, so two similar
        lines both emit the first shingle that they have in common (prefix filtering).
        """
        max_edit_percent = 100 - self.min_percent
        width = min(_SHINGLE_WORDS, 99 // max(max_edit_percent, 1))
        shingles, bounds = _ranked_shingles(words, width)
        # A longer match allows more edits, but each inserted word changes one shingle fewer.
        max_changed = width * max_edit_percent * np.diff(words.bounds) // 100
        prefix_sizes = np.minimum(max_changed + 1, np.diff(bounds))
        keys = shingles[positions_in(bounds) < np.repeat(prefix_sizes, np.diff(bounds))]
        return (mix_hash(keys.view(np.uint64)) >> 64 - BLOCK_BITS).view(
            np.int64
        ), sizes_to_bounds(prefix_sizes)

    def describe(self, texts: pa.Array) -> list[HashedLine]:
        """Return the hashed words of each line."""
        words, bounds = hash_normalized_words(texts)
        return list(map(HashedLine, np.split(words, bounds[1:-1])))

    def candidates(self, members: Sequence[HashedLine]) -> np.ndarray:
        """Return a boolean matrix of the pairs that pass the length and word overlap filters."""
        sizes = np.array([len(member.words) for member in members])
        words = np.concatenate([member.words for member in members])
        # Slot collisions can cause false positives, but never false negatives.
        num_slots = 4 * len(words) // len(members)
        incidence = np.zeros((len(members), num_slots), np.float32)
        incidence[np.repeat(np.arange(len(members)), sizes), words % num_slots] = 1
        max_edits = ((100 - self.min_percent) * sizes // 100).astype(np.int32)
        enough_overlap = incidence @ (1 - incidence).T <= np.maximum.outer(
            max_edits, max_edits
        )
        is_candidate = enough_overlap & np.less_equal.outer(sizes - max_edits, sizes)
        return is_candidate & is_candidate.T

    def confirm(self, one: HashedLine, other: HashedLine) -> bool:
        """Return whether the edit distance between two lines is within the threshold."""
        shorter, longer = sorted((one.words, other.words), key=len)
        max_edits = (100 - self.min_percent) * len(longer) // 100
        if len(longer) - len(shorter) > max_edits:
            return False
        # Upper bound: substitute the mismatched words and append the rest.
        if (
            len(longer) - np.count_nonzero(shorter == longer[: len(shorter)])
            <= max_edits
        ):
            return True
        # Lower bound: each word missing from the other line takes at least one edit.
        max_vocab_size = max(len(one.vocabulary), len(other.vocabulary))
        if max_vocab_size - len(one.vocabulary & other.vocabulary) > max_edits:
            return False
        # For very long lines, a chunked upper bound takes linear time and confirms most matches.
        chunks = (
            np.array_split(line, len(longer) // STRIPE_WORDS + 1)
            for line in (shorter, longer)
        )
        if len(longer) > STRIPE_WORDS and sum(map(edit_distance, *chunks)) <= max_edits:
            return True
        return edit_distance(shorter, longer) <= max_edits

    def feature_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's word hashes, made unique by occurrence number, and line offsets."""
        words, bounds = hash_normalized_words(texts)
        words = words[np.lexsort((words, owners_of(bounds)))]
        run_bounds = np.union1d(np.flatnonzero(words[1:] != words[:-1]) + 1, bounds)
        return words + positions_in(run_bounds).view(np.uint64), bounds

    def min_overlap(self, size: Column, min_size: Column) -> Column:
        """Return the minimum number of words that a line shares with any similar line."""
        return F.ceil(size * self.min_percent / 100)


def hash_normalized_words(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and line offsets from ``normalize_lines``."""
    words = normalize_lines(lines)
    return words.hashes, words.bounds


def _ranked_shingles(words: LineWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and offsets of each line's distinct circular shingles, longest (rarest) first."""
    hashes, word_sizes = (
        np.insert(values, words.bounds[1:], 0) for values in (words.hashes, words.sizes)
    )
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    next_index = np.arange(1, len(hashes) + 1)
    next_index[padded_bounds[1:] - 1] = padded_bounds[:-1]
    shingles = np.zeros_like(hashes)
    lengths = np.zeros_like(word_sizes)
    for _ in range(width):
        shingles = shingles[next_index] * GOLDEN_RATIO_64 + hashes
        lengths = lengths[next_index] + word_sizes
    ranks = np.maximum(2**_RANK_BITS - 1 - lengths, 0).astype(np.uint64)
    keys = (
        ranks << 64 - _RANK_BITS | mix_hash(shingles) >> _RANK_BITS
    ) >> 64 - _RUN_BITS
    keys = np.sort(owners_of(padded_bounds).view(np.uint64) << _RUN_BITS | keys)
    keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
    bounds = np.searchsorted(
        keys >> _RUN_BITS, np.arange(len(padded_bounds), dtype=np.uint64)
    )
    return (keys & 2**_RUN_BITS - 1).view(np.int64), bounds


def _bottom_k_hashes(hashes: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` lowest hashes of each line in ascending order, one row per rank."""
    sizes = np.diff(bounds)
    gaps = [np.minimum.reduceat(hashes, bounds[:-1]) + 1]
    while len(gaps) < k:
        # Unsigned wraparound turns the lowest hash into the highest.
        hashes = hashes - np.repeat(gaps[-1], sizes)
        gaps.append(np.minimum.reduceat(hashes, bounds[:-1]) + 1)
    return np.cumsum(gaps, axis=0, dtype=np.uint32) - 1


def _select_min_hash_features(
    features: np.ndarray, bounds: np.ndarray, num_blocks: int
) -> np.ndarray:
    """Return the features with the lowest hashes, indexed by rank, line and block.

    Short lines are processed together, one feature position at a time for all blocks. That would
    take too many iterations for long lines, so they are processed one block at a time.
    """
    # An odd factor is invertible modulo 2**32, so its inverse recovers the feature from a hash.
    factors = np.concatenate(
        [mix_hash(np.zeros(1, np.uint64), block) for block in range(num_blocks)]
    )
    factors = factors.astype(np.uint32) | 1
    sizes = np.diff(bounds)
    is_long = sizes > _SHORT_LINE
    short_indices = np.argsort(-sizes)[np.count_nonzero(is_long) :]
    starts = bounds[short_indices]
    running_mins = np.full(
        (_NUM_MIN_HASHES, len(short_indices), num_blocks), 2**32 - 1, np.uint32
    )
    active_counts = len(short_indices) - np.cumsum(np.bincount(sizes[short_indices]))
    for position, count in enumerate(active_counts[:-1]):
        hashes = features[starts[:count] + position, np.newaxis] * factors
        for rank_mins in running_mins[:, :count]:
            higher = np.maximum(rank_mins, hashes)
            np.minimum(rank_mins, hashes, out=rank_mins)
            hashes = higher

    min_hashes = np.empty((_NUM_MIN_HASHES, len(sizes), num_blocks), np.uint32)
    min_hashes[:, short_indices] = running_mins
    if is_long.any():
        features = features[np.repeat(is_long, sizes)]
        bounds = sizes_to_bounds(sizes[is_long])
        for block, factor in enumerate(factors):
            min_hashes[:, is_long, block] = _bottom_k_hashes(
                features * factor, bounds, _NUM_MIN_HASHES
            )
    return min_hashes * np.array(
        [pow(factor, -1, 2**32) for factor in factors.tolist()], np.uint32
    )


def edit_distance(one: np.ndarray, other: np.ndarray) -> int:
    """Compute the Levenshtein distance of two sequences with Myers' bit-parallel algorithm."""
    for _ in ("prefix", "suffix"):
        min_length = min(len(one), len(other))
        common_length = np.append(one[:min_length] != other[:min_length], True).argmax()
        one = one[common_length:][::-1]
        other = other[common_length:][::-1]
    words, deltas = one.tolist(), [1] * len(one)
    for start in range(0, len(other), STRIPE_WORDS):
        deltas = list(
            _edit_distance_deltas(
                other[start : start + STRIPE_WORDS].tolist(), words, deltas
            )
        )
    return len(other) + sum(deltas)


def _edit_distance_deltas(
    stripe: list[int], words: list[int], prev_deltas: list[int]
) -> Iterator[int]:
    """Yield the horizontal deltas in the last row of one stripe of the edit distance matrix."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(stripe):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    # Bit vectors mark the positive and negative vertical deltas in the current column.
    row_mask = (1 << len(stripe)) - 1
    last_row = len(stripe) - 1
    v_pos, v_neg = row_mask, 0
    for word, delta in zip(words, prev_deltas):
        matches = match_masks.get(word, 0) | (delta < 0)
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        yield (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero & row_mask


def _split_lines(piece: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split texts into one row per line, with ``document``, line number (``line``) and ``text``."""
    lines = pc.split_pattern(piece["text"].fill_null(""), "\n")
    bounds = sizes_to_bounds(lines.value_lengths().to_numpy())
    columns = [
        piece["document"].take(owners_of(bounds)),
        positions_in(bounds),
        lines.flatten(),
    ]
    return pa.table(columns, ["document", "line", "text"]).to_batches(_LINES_PER_BATCH)


def _extract_blocking_keys(
    lines: pa.RecordBatch, similarity: LineSimilarity
) -> Memberships:
    """Return blocking keys and locations of the lines with words. A line's hash is its node id."""
    normalized = normalize_lines(lines["text"])
    nonempty_lines = lines.filter(np.diff(normalized.bounds) > 0)
    bounds = np.unique(normalized.bounds)
    words = normalized.hashes
    nodes = segment_sums(
        mix_hash(words + positions_in(bounds).view(np.uint64)), bounds
    ).view(np.int64)
    keys = similarity.fingerprints(words, bounds).ravel()
    key_nodes = nodes.repeat(similarity.blocks)
    if similarity.exhaustive:
        shingle_keys, shingle_bounds = similarity.run_keys(
            normalized._replace(bounds=bounds)
        )
        keys = np.append(keys, shingle_keys)
        key_nodes = np.append(key_nodes, nodes.repeat(np.diff(shingle_bounds)))
    locations = {
        "document": nonempty_lines["document"],
        "line": nonempty_lines["line"].cast(pa.int32()),
    }
    return Memberships(
        keys, key_nodes, pa.record_batch(locations | {"node": nodes}).to_struct_array()
    )


def _join_on_blocks(
    keyed_docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the shared buckets, and a ``note`` per line with its document, number and node."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Memberships]:
        return (
            _extract_blocking_keys(batch, similarity)
            for batch in chain.from_iterable(map(_split_lines, batches))
        )

    num_bytes = F.octet_length("text").cast("long")
    num_lines = num_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    num_keys = num_lines * similarity.blocks + (
        F.floor(num_bytes / 2) + 2 if similarity.exhaustive else 0
    )
    (max_keys,) = keyed_docs.agg(F.zeroifnull(F.sum(num_keys))).first()
    note_schema = f"struct<document {DOCUMENT_KEY}, line int, node long>"
    return find_shared_buckets(keyed_docs, extract_keys, note_schema, max_keys)


def _find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, slice_bytes: int
) -> DataFrame:
    """Return the line numbers to remove (``lines``) for each ``document`` with duplicates."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    shared_memberships, lines = _join_on_blocks(keyed_docs, similarity)
    occurrences = lines.select(
        "note.node", F.struct("note.document", "note.line").alias("place")
    )

    def prefilter_occurrences(nodes: DataFrame) -> DataFrame:
        return prefilter_by_keys(occurrences, nodes, "node")

    def get_first_occurrences(nodes: DataFrame) -> DataFrame:
        return (
            prefilter_occurrences(nodes)
            .groupBy("node")
            .agg(F.min("place").alias("place"))
        )

    def fetch_texts(nodes: DataFrame) -> DataFrame:
        sources = materialize(
            get_first_occurrences(nodes)
            .join(nodes, "node", "left_semi")
            .groupBy("place.document")
            .agg(F.collect_list(F.struct("node", "place.line")).alias("wanted"))
        )
        texts = prefilter_by_keys(keyed_docs, sources, "document").join(
            sources, "document"
        )
        return texts.select(
            F.inline(bind_once(F.split("text", "\n"), _select_requested_lines))
        )

    components = cluster_bucket_members(
        shared_memberships, fetch_texts, similarity, slice_bytes
    )
    exact_duplicates = occurrences.groupBy("node").count().filter(F.col("count") > 1)
    group = F.coalesce("group", "node").alias("group")
    duplicate_nodes = materialize(
        exact_duplicates.join(components, "node", "full").select("node", group)
    )
    first_occurrences = get_first_occurrences(duplicate_nodes).join(
        duplicate_nodes, "node"
    )
    canonical_lines = first_occurrences.groupBy("group").agg(
        F.min("place").alias("keeper")
    )
    return (
        prefilter_occurrences(duplicate_nodes)
        .join(lookup(duplicate_nodes, canonical_lines, ["group"]), "node")
        .filter(F.col("place") != F.col("keeper"))
        .groupBy("place.document")
        .agg(F.collect_set("place.line").alias("lines"))
    )


def _select_requested_lines(lines: Column) -> Column:
    return F.transform(
        "wanted", lambda item: record({"node": item.node, "text": lines[item.line]})
    )


def _strip_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity, slice_bytes: int, count: str
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and store the number removed in column ``count``."""
    key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "lines")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    with shuffles_released(docs.sparkSession):
        duplicates = _find_duplicate_lines(docs, similarity, slice_bytes)
    deduped_text = bind_once(F.split("text", "\n"), join_remaining_lines)
    return (
        docs.withColumn(key_col, document_key())
        .join(duplicates.toDF(key_col, removed_col), key_col, "left")
        .withColumn(
            "text",
            F.when(F.isnotnull(removed_col), deduped_text).otherwise(F.col("text")),
        )
        .withColumn(count, F.zeroifnull(F.array_size(removed_col)).cast("long"))
        .drop(key_col, removed_col)
    )


def remove_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Keep one line per group of exact or near duplicates, and add ``n_removed_lines``.

    The first occurrence by ``doc_id`` and then line number is kept, including within one text.
    Lines are split on line feeds and never truncated. They are exact duplicates if their normalized
    words have the same 64-bit hash. Lines without letters or digits are always kept.

    Every row is returned. A null text stays null, and a text with all lines removed becomes empty.
    Duplicate rows count as one document and get identical results. Null ids sort last, and
    different texts with the same id sort by hash. Empty input gives empty output. Other columns
    pass through, except that an existing ``n_removed_lines`` is overwritten.
    """
    return _strip_duplicate_lines(docs, similarity, slice_bytes, "n_removed_lines")


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    slice_bytes: int = SLICE_BYTES,
    min_words: int = 1,
) -> DataFrame:
    """Remove duplicate lines and drop the documents that this shortens below ``min_words``.

    Works like ``remove_duplicate_lines``, but adds no count column. A document with no lines
    removed is kept regardless of its length.
    """
    count_col = unique_column_name(docs, "n_removed_lines")
    deduped_docs = _strip_duplicate_lines(docs, similarity, slice_bytes, count_col)
    return deduped_docs.filter((F.col(count_col) == 0) | has_words(min_words)).drop(
        count_col
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and remove lines that are exact or near duplicates of earlier lines."""
    return remove_duplicate_lines(read_texts(spark, data_dir))
