"""Join on high-cardinality bucket keys, nearly all of which belong to a single node.

Shuffling one row per key would cost far more than shuffling the source texts. Instead, each task
sorts a few million keys at a time and emits one delta-encoded *packet* per key range. Only keys
shared by multiple nodes are expanded into rows.

Each batch packs only a few members per bucket. The overflow is emitted as plain rows that a join
can distribute across tasks, so a skewed bucket need not fit in one task and no member is dropped.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import Columns, map_partitions
from fleetgauge.llm.corpus import shuffles_released, stored
from fleetgauge.llm.words import (
    to_list_array,
    from_bytes,
    positions_in,
    run_bounds,
    to_bytes,
)
from fleetgauge.operators.joins import lookup
from fleetgauge.runtime import SHUFFLE_PARTITIONS_SETTING

KEY_BITS = 56

# Approximate number of keys sorted at once, on both the map and reduce sides of the shuffle.
MAX_BUFFERED_KEYS = 2**21

_SENT_PER_BUCKET = 16
_RANGES_PER_TASK = 8


class Memberships(NamedTuple):
    """Uniformly distributed ``keys``, the node for each key, and ``notes`` to persist with them."""

    keys: np.ndarray
    nodes: np.ndarray
    notes: pa.Array


def _deduplicate_pairs(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    return keys[is_first], nodes[is_first]


def _adjacent_duplicate_indices(values: np.ndarray) -> np.ndarray:
    equals_prev = np.zeros(len(values) + 1, bool)
    equals_prev[1:-1] = values[1:] == values[:-1]
    return np.flatnonzero(equals_prev[1:] | equals_prev[:-1])


def _sorted_distinct_pairs(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, node) pairs in ascending order.

    ``sort`` is many times faster than ``argsort``, so each key's low bits are replaced with its
    index. Only keys that tie on the remaining bits need a full sort.
    """
    keys, nodes = map(np.concatenate, zip(*chunks))
    index_bits = max(len(keys).bit_length(), 63 - KEY_BITS)
    packed = np.sort(
        keys >> KEY_BITS + index_bits - 63 << index_bits | np.arange(len(keys))
    )
    order = packed & 2**index_bits - 1
    keys, nodes = _deduplicate_pairs(keys[order], nodes[order])
    ties = _adjacent_duplicate_indices(keys >> KEY_BITS + index_bits - 63)
    sorted_ties = ties[np.lexsort((nodes[ties], keys[ties]))]
    keys[ties], nodes[ties] = keys[sorted_ties], nodes[sorted_ties]
    return _deduplicate_pairs(keys, nodes)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)


def _encode_packets(
    keys: np.ndarray, nodes: np.ndarray, num_ranges: int
) -> Iterator[Columns]:
    """Encode sorted memberships as one packet per key range, plus one row per overflow member."""
    overflow = (
        np.flatnonzero(keys[_SENT_PER_BUCKET:] == keys[:-_SENT_PER_BUCKET])
        + _SENT_PER_BUCKET
    )
    yield {
        "part": nodes[overflow] % num_ranges,
        "bucket": keys[overflow],
        "node": nodes[overflow],
    }
    keys = np.delete(keys, overflow)
    nodes = np.delete(nodes, overflow)
    range_ids = keys // -(-(2**KEY_BITS) // num_ranges)
    bounds = run_bounds(range_ids)
    deltas = np.diff(keys, prepend=0)
    deltas[bounds[:-1]] = 0
    width = (int(deltas.max()).bit_length() + 7) // 8
    entries = np.hstack([_to_byte_matrix(nodes), _to_byte_matrix(deltas)[:, :width]])
    yield {
        "part": range_ids[bounds[:-1]],
        "bucket": keys[bounds[:-1]],
        "width": np.full(len(bounds) - 1, width),
        "entries": from_bytes(entries.ravel(), bounds * (8 + width)).cast(pa.binary()),
    }


def _decode_packets(packets: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in pc.unique(packets["width"]).to_pylist():
        same_width = packets.filter(pc.equal(packets["width"], width))
        data, bounds = to_bytes(same_width["entries"])
        bounds //= 8 + width
        entries = np.zeros((bounds[-1], 16), np.uint8)
        entries[:, : 8 + width] = data.reshape(-1, 8 + width)
        nodes, deltas = entries.view("<i8").T
        prefix_sums = np.cumsum(deltas)
        offsets = same_width["bucket"].to_numpy() - prefix_sums[bounds[:-1]]
        yield prefix_sums + np.repeat(offsets, np.diff(bounds)), nodes


def _pack_memberships(
    batches: Iterator[Memberships], num_ranges: int, max_buffered_keys: int
) -> Iterator[Columns]:
    buffer, num_buffered = [], 0
    for keys, nodes, notes in batches:
        yield {
            "part": [int(nodes.sum()) % num_ranges],
            "notes": to_list_array(notes, [0, len(notes)]),
        }
        buffer.append((keys, nodes))
        num_buffered += len(keys)
        if num_buffered >= max_buffered_keys:
            yield from _encode_packets(*_sorted_distinct_pairs(buffer), num_ranges)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield from _encode_packets(*_sorted_distinct_pairs(buffer), num_ranges)


def _shared_bucket_members(keys: np.ndarray, nodes: np.ndarray) -> Columns:
    """Return shared bucket members, with ``bucket`` set on the anchor row if it may have overflow."""
    shared = _adjacent_duplicate_indices(keys)
    keys, nodes = keys[shared], nodes[shared]
    bounds = run_bounds(keys)
    bucket_sizes = np.repeat(np.diff(bounds), np.diff(bounds))
    rank = positions_in(bounds)
    return {
        "anchor": nodes[np.arange(len(nodes)) - rank],
        "node": nodes,
        "company": bucket_sizes,
        "bucket": pa.array(keys, mask=(rank > 0) | (bucket_sizes < _SENT_PER_BUCKET)),
    }


def _merge_packets(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge packets one key range at a time. All other rows pass through."""
    buffer, current_range = [], None
    for batch in pieces:
        passthrough = batch.filter(batch["entries"].is_null())
        yield {name: passthrough[name] for name in ("bucket", "node", "notes")}
        packets = batch.filter(batch["entries"].is_valid())
        range_ids = packets["part"].to_numpy()
        bounds = run_bounds(range_ids)
        for start, end in zip(bounds, bounds[1:]):
            if buffer and range_ids[start] != current_range:
                yield _shared_bucket_members(*_sorted_distinct_pairs(buffer))
                buffer = []
            current_range = range_ids[start]
            buffer += _decode_packets(packets.slice(start, end - start))
    if buffer:
        yield _shared_bucket_members(*_sorted_distinct_pairs(buffer))


def find_shared_buckets(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterator[Memberships]],
    note_type: str,
    max_keys: int,
    max_buffered_keys: int = MAX_BUFFERED_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Find nodes that share a bucket, among up to ``max_keys`` keys ``extract`` derives from texts.

    Returns two DataFrames. The first has at least one row per ``node`` of each multi-node bucket,
    with the smallest node as ``anchor`` and an approximate bucket size as ``company``. The second
    contains every ``note``, so the caller does not have to rescan the texts.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    num_ranges = max(
        _RANGES_PER_TASK * num_partitions, math.ceil(max_keys / max_buffered_keys)
    )
    passthrough_schema = f"bucket long, node long, notes array<{note_type}>"
    packed = map_partitions(
        df,
        lambda pieces: _pack_memberships(
            extract(pieces), num_ranges, max_buffered_keys
        ),
        f"part long, width long, entries binary, {passthrough_schema}",
    )
    by_range = packed.repartition("part").sortWithinPartitions("part")
    schema = f"anchor long, company long, {passthrough_schema}"
    unpacked = map_partitions(by_range, _merge_packets, schema, sized_by="entries")
    with shuffles_released(spark):
        merged = stored(
            unpacked.withColumn("note", F.explode_outer("notes")).drop("notes")
        )

    members = merged.filter(F.isnotnull("anchor"))
    large_buckets = members.filter(F.isnotnull("bucket")).select(
        "bucket", "anchor", "company"
    )
    overflow = merged.filter(F.isnull("anchor") & F.isnotnull("bucket")).select(
        "bucket", "node"
    )
    columns = ("anchor", "node", "company")
    joined = lookup(overflow, large_buckets, ["bucket"], "inner").select(*columns)
    return members.select(*columns).union(joined), merged.select("note").filter(
        F.isnotnull("note")
    )
