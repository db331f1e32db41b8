"""Benchmark decontamination: find and remove passages of benchmark items in training texts."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.batches import Columns, with_batch_columns
from fleetgauge.llm.corpus import (
    has_words,
    read_table,
    read_texts,
    unique_column_name,
    stored,
)
from fleetgauge.llm.expressions import bind_once, record, with_struct_fields
from fleetgauge.llm.suffix_automaton import SuffixAutomaton
from fleetgauge.llm.window_filter import WindowFilter
from fleetgauge.llm.words import EncodedWords, from_bytes, to_bytes
from fleetgauge.operators.joins import union_all

_WORD_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_NORMALIZATION_TABLE = re.sub(
    f"[{_WORD_SEPARATORS}]".encode(), b" ", bytes(range(256))
).lower()

# The automaton for this much benchmark text takes about 300 MB in each Python worker.
BLOCK_BYTES = 2 * 2**20
_BUCKETS = 4096
_BYTES_PER_WORD = 5

_EVIDENCE_SCHEMA = (
    "struct<n_words: long, longest_match: long, item_ids: array<string>,"
    " spans: array<struct<start: int, end: int>>>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match to flag: ``words`` words, or the fraction ``item_coverage`` of the item."""

    words: int = 10
    item_coverage: float = 1.0


@dataclass
class _ScanResult:
    """Matches found in a single text by a single automaton."""

    longest_match: int = 0
    items: set[frozenset] = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, start: int, end: int, match_length: int, item_ids: frozenset) -> None:
        while self.spans and self.spans[-1][1] >= start:
            start = min(start, self.spans.pop()[0])
        self.spans.append((start, end))
        self.items.add(item_ids)
        self.longest_match = max(self.longest_match, match_length)


def _split_normalized_words(texts: pa.Array) -> EncodedWords:
    data, bounds = to_bytes(texts.fill_null(""))
    return EncodedWords.split(
        from_bytes(data.tobytes().translate(_NORMALIZATION_TABLE), bounds)
    )


class _ContaminationScanner:
    """Scans texts with a suffix automaton built from one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[str | None, str]], thresholds: MatchThresholds
    ):
        words = _split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        self._tokens = {word: token for token, word in enumerate(words.spellings())}
        sequences = np.split(words.codes, words.bounds[1:-1])
        item_tokens = [
            (item_id, tokens.tolist()) for (item_id, _), tokens in zip(items, sequences)
        ]
        self._automaton = SuffixAutomaton(
            item_tokens, thresholds.words, thresholds.item_coverage
        )

    def evidence(self, texts: pa.Array) -> list[tuple]:
        """Return one tuple per text with the fields of ``_EVIDENCE_SCHEMA``."""
        words = _split_normalized_words(texts)
        token_lookup = np.fromiter(
            map(self._tokens.get, words.spellings(), repeat(-1)), np.int32
        )
        tokens = token_lookup[words.codes]
        results = [_ScanResult() for _ in range(len(texts))]
        for text_index, offset, run in self._runs(tokens, words.bounds):
            for start, end, match_length, item_ids in self._automaton.matches(run):
                results[text_index].add(
                    offset + start, offset + end, match_length, item_ids
                )
        return [
            (
                n_words,
                result.longest_match,
                list(set().union(*result.items) - {None}),
                result.spans,
            )
            for n_words, result in zip(np.diff(words.bounds).tolist(), results)
        ]

    def _runs(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the text index, offset and tokens of each run long enough to contain a match.

        A word that appears in no item resets the automaton, so it ends the current run.
        """
        delimited = np.insert(tokens, bounds, -1)
        text_starts = bounds + np.arange(len(bounds)) + 1
        breaks = np.flatnonzero(delimited < 0)
        long_enough = np.flatnonzero(np.diff(breaks) > self._automaton.shortest_window)
        starts = breaks[long_enough] + 1
        ends = breaks[long_enough + 1]
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        runs = np.column_stack(
            [text_indices, starts - text_starts[text_indices], starts, ends]
        )
        for text_index, offset, start, end in runs.tolist():
            yield text_index, offset, delimited[start:end].tolist()


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into one or more blocks small enough to collect."""
    raw_items = benchmark.select(F.col("item_id").cast("string"), "text")
    items = raw_items.dropna(subset="text").distinct()
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_BUCKETS))
    sizes = items.groupBy(bucket).agg(
        F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
    )
    block_starts, current_bytes = [0], 0
    for bucket_id, size in sorted(sizes.collect()):
        if current_bytes and current_bytes + size > block_bytes:
            block_starts, current_bytes = [*block_starts, bucket_id], 0
        current_bytes += size
    return [
        items.filter(bucket.between(a, b - 1))
        for a, b in pairwise([*block_starts, _BUCKETS])
    ]


def _scan(
    docs: DataFrame, block: DataFrame, thresholds: MatchThresholds, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each document's matches against one block of benchmark items."""
    scanner = docs.sparkSession.sparkContext.broadcast(
        _ContaminationScanner(block.collect(), thresholds)
    )

    def scan(texts: pa.Array) -> Columns:
        return {output_col: scanner.value.evidence(texts)}

    return with_batch_columns(docs, scan, f"{output_col} {_EVIDENCE_SCHEMA}")


def _find_candidate_texts(
    docs: DataFrame,
    blocks: Sequence[DataFrame],
    thresholds: MatchThresholds,
    total_bytes: int,
) -> DataFrame:
    """Find the distinct texts that may match ``blocks`` (of size ``total_bytes``) in one pass."""
    window_filter = WindowFilter(total_bytes // _BYTES_PER_WORD)
    for block in blocks:
        items = _split_normalized_words(
            pa.array([text for _, text in block.collect()], pa.string())
        )
        coverage_words = np.ceil(
            thresholds.item_coverage * np.diff(items.bounds)
        ).astype(np.int64)
        window_filter.add(
            items, np.maximum(np.minimum(coverage_words, thresholds.words), 1)
        )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(window_filter)

    def flag_candidates(texts: pa.Array) -> Columns:
        return {
            "suspect": broadcast_filter.value.may_occur_in(
                _split_normalized_words(texts)
            )
        }

    flagged = with_batch_columns(
        docs.select("text"), flag_candidates, "suspect boolean"
    )
    return stored(flagged.filter("suspect").select("text").distinct())


def _find_block_matches(
    docs: DataFrame, block: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    """Materialize the ``evidence`` for each matching text, keyed by the text's ``digest``."""
    matched = _scan(docs.select("text"), block, thresholds, "evidence").filter(
        F.size("evidence.spans") > 0
    )
    return stored(
        matched.select(F.sha1("text").alias("digest"), "evidence").dropDuplicates(
            ["digest"]
        )
    )


def _merge_evidence(evidence: Column) -> Column:
    """Merge an array of per-block evidence into the fields that ``find_contamination`` adds."""
    span_positions = F.transform(
        F.flatten(evidence["spans"]),
        lambda span: F.sequence(span["start"], span["end"] - 1),
    )
    return record(
        {
            "n_words": evidence[0]["n_words"],
            "hit_words": F.sort_array(F.array_distinct(F.flatten(span_positions))),
            "item_ids": F.sort_array(F.array_distinct(F.flatten(evidence["item_ids"]))),
            "longest_match": F.array_max(evidence["longest_match"]),
        }
    )


def _remove_words(text: Column, positions: Column) -> Column:
    """Remove the words at ``positions`` from ``text``, along with their trailing separators."""

    def join_remaining(parts: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(-1), F.size(parts) - 2), positions)
        return F.substr(
            F.array_join(F.transform(remaining, lambda i: parts[i + 1]), ""), F.lit(2)
        )

    word_start_pattern = f"(?<=[{_WORD_SEPARATORS}])(?=[^{_WORD_SEPARATORS}])"
    cleaned = bind_once(
        F.split(F.concat(F.lit(" "), text), word_start_pattern), join_remaining
    )
    return F.when(F.size(positions) > 0, cleaned).otherwise(text)


def _with_contamination_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds,
    block_bytes: int,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with matches from all blocks, in one or two corpus passes."""
    *other_blocks, last_block = _blocks(benchmark, block_bytes)
    scanned = _scan(docs, last_block, thresholds, output_col)
    if not other_blocks:
        return scanned.withColumn(output_col, _merge_evidence(F.array(output_col)))
    digest_col = unique_column_name(docs, "digest")
    evidence_col = unique_column_name(docs, "evidence")
    candidates = _find_candidate_texts(
        docs, other_blocks, thresholds, len(other_blocks) * block_bytes
    )
    matches = union_all(
        _find_block_matches(candidates, block, thresholds) for block in other_blocks
    )
    evidence_by_digest = stored(
        matches.groupBy("digest")
        .agg(F.collect_list("evidence"))
        .toDF(digest_col, evidence_col)
    )
    joined = scanned.join(
        evidence_by_digest, F.sha1("text") == F.col(digest_col), "left"
    )
    evidence = F.array_append(F.coalesce(evidence_col, F.array()), F.col(output_col))
    return joined.withColumn(output_col, _merge_evidence(evidence)).drop(
        digest_col, evidence_col
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with words that match a passage of ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``, ``hit_words`` (zero-based positions), ``item_ids`` (sorted strings) and
    ``longest_match`` (the longest flagged match, in words). A word is a run of ASCII letters,
    digits and non-ASCII characters. Matching is case-insensitive for ASCII letters only.

    The benchmark is broadcast as an automaton, and documents are not shuffled. A benchmark larger
    than ``block_bytes`` is processed in blocks, with the same result. The corpus is then read twice
    regardless of the block count, because a prefilter selects the texts for the additional blocks.

    Null and empty texts have no words, and null or empty items match nothing. Each row is scanned
    independently and in full, so duplicate rows get identical results. A passage shared by several
    items is attributed to all of them, and duplicate items count once. Items with null ids still
    match but are omitted from ``item_ids``. An empty benchmark gives no matches, and empty input
    gives empty output. Columns with the same name as an output column are replaced.
    """
    matches_col = unique_column_name(docs, "findings")
    scanned = _with_contamination_matches(
        docs, benchmark, thresholds, block_bytes, matches_col
    )
    return with_struct_fields(scanned, F.col(matches_col)).drop(matches_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_coverage: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
    min_words: int = 0,
) -> DataFrame:
    """Remove the words that ``find_contamination`` would flag from ``docs``.

    Removing a passage joins the surrounding words, which may create a new match, so edited texts
    are rescanned until clean. A document is dropped if it loses more than the fraction
    ``max_coverage`` of its words, or if removal leaves fewer than ``min_words``. Documents without
    matches (including those with null text) are unchanged, as are all other columns.
    """
    matches_col = unique_column_name(docs, "findings")
    n_removed_col = unique_column_name(docs, "lost")
    hit_words = F.col(matches_col)["hit_words"]
    n_words = F.col(matches_col)["n_words"]
    clean_dfs = []
    pending = docs.withColumn(n_removed_col, F.lit(0))
    while True:
        scanned = stored(
            _with_contamination_matches(
                pending, benchmark, thresholds, block_bytes, matches_col
            )
        )
        clean_dfs.append(
            scanned.filter(F.size(hit_words) == 0).drop(matches_col, n_removed_col)
        )
        total_removed = F.col(n_removed_col) + F.size(hit_words)
        pending = (
            scanned.filter(
                (F.size(hit_words) > 0)
                & (total_removed <= max_coverage * (F.col(n_removed_col) + n_words))
            )
            .withColumn("text", _remove_words(F.col("text"), hit_words))
            .withColumn(n_removed_col, total_removed)
            .filter(has_words(min_words))
            .drop(matches_col)
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, clean_dfs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count and a hash of the matching item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
