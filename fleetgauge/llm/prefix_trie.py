"""Build a trie of conversation turns and measure how much text prefix caching would save.

Each conversation is encoded as a *path* with one fixed-size step per turn. The sorted paths form a
depth-first traversal that can be split anywhere into *shards* of bounded size, so neither a common
first turn nor duplicate conversations cause skew. Each shard encodes its subtrie as balanced
parentheses. Only its *spines*, the paths to its first and last leaf, can overlap with other shards,
so only those are merged.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetgauge.llm.batches import CHUNK_SIZE, Columns, map_partitions
from fleetgauge.llm.corpus import stored, text_or_empty
from fleetgauge.llm.parentheses import Parentheses
from fleetgauge.llm.words import (
    to_list_array,
    sizes_to_bounds,
    owners_of,
    positions_in,
    to_bytes,
)
from fleetgauge.operators.joins import lookup

_DIGEST_BYTES = 16
_STEP_DTYPE = np.dtype([("digest", f"V{_DIGEST_BYTES}"), ("size", ">u4")])

_NODE_KEY = ["conv_id", "depth"]
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODE_SCHEMA = """shard long, conv_id long, depth long, parent_conv_id long, size long,
    n_convs long, n_children long, n_leaves long, saved_tokens long, ends array<long>,
    spine binary, below_spine boolean"""
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, and the ``endings`` that record where each conversation terminates.

    A node is a distinct prefix of turns, and its members are the conversations with that prefix.
    It is keyed by its smallest member ``conv_id`` and its ``depth``, and has:

    - ``parent_conv_id`` (null for the root), ``n_convs`` (member count) and ``n_children``;
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself;
    - ``saved_tokens``: the sum over its subtree of each last turn's size times ``n_convs - 1``.

    Each ``endings`` row has a node key and ``ends``, the ascending ids of members that end there.
    A node with very many such members has multiple rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def _build_conversation_paths(turns: DataFrame, size: Column) -> DataFrame:
    """Build each conversation's ``path``. Texts are hashed map-side and never shuffled."""
    role = F.coalesce("role", F.lit(""))
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text_or_empty()), 256)
    size_hex = F.lpad(F.hex(F.zeroifnull(size).cast("int")), 8, "0")
    step = F.unhex(F.concat(F.substring(digest, 1, 2 * _DIGEST_BYTES), size_hex))
    steps = turns.select(
        "conv_id", F.struct("turn", role, step.alias("step")).alias("placed")
    )
    sorted_steps = F.sort_array(F.collect_list("placed"))["step"]
    path = F.unhex(F.array_join(F.transform(sorted_steps, F.hex), ""))
    return steps.groupBy("conv_id").agg(path.alias("path"))


def _encode_trie(paths: pa.Array) -> tuple[Parentheses, np.ndarray, np.ndarray]:
    """Return the trie of sorted paths, each node's last step, and how many paths end before it."""
    data, bounds = to_bytes(paths)
    steps = data.view(_STEP_DTYPE)
    bounds = bounds // _STEP_DTYPE.itemsize
    depths = np.diff(bounds)
    path_idx = owners_of(bounds)
    level = positions_in(bounds)
    prev_depth = np.insert(depths[:-1], 0, 0)[path_idx]
    digests = steps["digest"]
    diverges = (level >= prev_depth) | (
        digests != digests[np.arange(len(steps)) - prev_depth]
    )
    common_prefix_len = depths.copy()
    np.minimum.at(common_prefix_len, path_idx[diverges], level[diverges])

    num_opens = depths - common_prefix_len
    num_closes = depths - np.append(common_prefix_len[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(depths)),
        np.column_stack([num_opens, num_closes]).ravel(),
    )
    last_steps = np.insert(
        steps[level >= common_prefix_len[path_idx]], 0, np.zeros(1, _STEP_DTYPE)
    )
    end_counts = np.bincount(np.cumsum(num_opens), minlength=len(last_steps))
    return (
        Parentheses(np.concatenate([[True], bits, [False]])),
        last_steps,
        sizes_to_bounds(end_counts),
    )


def _parent_indices(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given depths in preorder. The root is its own parent."""
    keys = depths * len(depths) + np.arange(len(depths))
    by_level = np.sort(keys)
    return by_level[
        np.maximum(np.searchsorted(by_level, keys - len(depths)) - 1, 0)
    ] % len(depths)


def _shard_nodes(conv_ids: np.ndarray, paths: pa.Array) -> Columns:
    """Return a shard's nodes in preorder, with shard-local totals."""
    tree, last_steps, end_bounds = _encode_trie(paths)
    opens = tree.opens()
    closes = tree.find_close(opens)
    depths = tree.excess(opens)
    node = tree.rank(opens)
    subtree_end = tree.rank(closes)
    parent = _parent_indices(depths)

    def sum_subtrees(prefix_sums: np.ndarray) -> np.ndarray:
        return prefix_sums[subtree_end] - prefix_sums[node]

    conv_counts = sum_subtrees(end_bounds)
    sizes = last_steps["size"].astype(np.int64)
    ranges = np.column_stack([end_bounds[node], end_bounds[subtree_end]]).ravel()
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), ranges)[::2]
    on_spine = (node == depths) | (subtree_end == len(node))
    spine_hashes: list[bytes | None] = [b"", *[None] * (len(node) - 1)]
    for i in np.flatnonzero(on_spine)[1:]:
        spine_hashes[i] = xxh3_128_digest(
            spine_hashes[parent[i]] + last_steps["digest"][i].tobytes()
        )
    return {
        "conv_id": min_conv_ids,
        "depth": depths,
        "parent_conv_id": pa.array(min_conv_ids[parent], mask=depths == 0),
        "size": sizes,
        "n_convs": conv_counts,
        "n_children": np.bincount(parent[1:], minlength=len(node)),
        "n_leaves": tree.leaf_rank(closes) - tree.leaf_rank(opens),
        "saved_tokens": sum_subtrees(sizes_to_bounds((conv_counts - 1) * sizes)),
        "ends": to_list_array(conv_ids, end_bounds),
        "spine": spine_hashes,
        "below_spine": on_spine[parent],
    }


def _encode_shards(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard_id, batch in enumerate(
        pieces, start=TaskContext.get().partitionId() << 32
    ):
        nodes = _shard_nodes(batch["conv_id"].to_numpy(), batch["path"])
        yield {"shard": np.full(len(nodes["depth"]), shard_id), **nodes}


def _merge_spines(spines: DataFrame) -> DataFrame:
    """Sum each spine node's totals across shards, correcting for over- and undercounting.

    A node opened in an earlier shard is not a new child, and its text is a cache hit for all members.
    If a node continues in a later shard, that shard determines whether it is a leaf.
    """
    inherited = F.col("shard") > F.col("first")
    continued = F.col("shard") < F.col("last")
    bottom_up = Window.partitionBy("shard").orderBy(F.desc("depth"))
    has_duplicate_child = inherited & (F.count_if(inherited).over(bottom_up) > 1)
    has_continued_leaf = continued & F.bool_or(
        continued & (F.col("n_children") == 0)
    ).over(bottom_up)
    cached_size = F.when(
        inherited, F.sum(F.when(inherited, F.col("size"))).over(bottom_up)
    ).otherwise(0)
    corrected = spines.withColumns(
        {
            "n_children": F.col("n_children") - has_duplicate_child.cast("long"),
            "n_leaves": F.col("n_leaves") - has_continued_leaf.cast("long"),
            "saved_tokens": F.col("saved_tokens") + cached_size,
        }
    )
    grouped = corrected.groupBy(
        F.col("least").alias("conv_id"), "depth", "parent_conv_id"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    shard_bytes: int = CHUNK_SIZE,
) -> PrefixTrie:
    """Build a conversation trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. A turn's
    ``size`` must depend only on its role and text; it defaults to the text length in code points.

    Turns are compared by a 128-bit hash of role and full text, with nulls treated as empty. They are
    sorted by ``turn`` (nulls first), then role, then that hash. Duplicate rows count as separate
    turns, and rows with a null ``conv_id`` are dropped. A conversation uses 20 bytes per turn in a
    single task. Other columns are ignored, and input with no conversations produces no nodes.
    """
    paths = _build_conversation_paths(turns, F.length("text") if size is None else size)
    if conv_ids is not None:
        paths = paths.join(conv_ids.select("conv_id").distinct(), "conv_id", "full")
    paths = paths.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"), F.coalesce("path", F.lit(b"")).alias("path")
    )
    sorted_paths = stored(paths).orderBy("path", "conv_id")
    nodes = stored(
        map_partitions(
            sorted_paths, _encode_shards, _SHARD_NODE_SCHEMA, "path", shard_bytes
        )
    )

    local_nodes = nodes.filter(F.isnull("spine"))
    spines = nodes.filter(F.isnotnull("spine"))
    shard_ranges = spines.groupBy("spine").agg(
        F.min("conv_id").alias("least"),
        F.min("shard").alias("first"),
        F.max("shard").alias("last"),
    )
    spines = stored(lookup(spines.drop("ends"), shard_ranges, ["spine"]))
    global_ids = spines.select(*_NODE_KEY, F.col("least").alias("name"))

    def remap_parent_ids(children: DataFrame) -> DataFrame:
        parents = global_ids.select(
            F.col("conv_id").alias("parent_conv_id"), "depth", "name"
        )
        parents = parents.withColumn("depth", F.col("depth") + 1)
        joined = lookup(children, parents, ["parent_conv_id", "depth"])
        return joined.withColumn("parent_conv_id", F.col("name"))

    columns = [*_NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS]
    all_nodes = (
        local_nodes.filter(~F.col("below_spine"))
        .select(columns)
        .union(remap_parent_ids(local_nodes.filter("below_spine")).select(columns))
        .union(_merge_spines(remap_parent_ids(spines)))
    )
    terminal_nodes = nodes.filter(F.size("ends") > 0)
    local_endings = terminal_nodes.filter(F.isnull("spine")).select(*_NODE_KEY, "ends")
    spine_endings = terminal_nodes.filter(F.isnotnull("spine")).join(
        global_ids, _NODE_KEY
    )
    return PrefixTrie(
        all_nodes, local_endings.union(spine_endings.select("name", "depth", "ends"))
    )


def _digest_endings(pieces: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in pieces)
        for node_key, endings in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(endings)[2].encode())
            for _, _, ids_csv in endings:
                digest.update(f",{ids_csv}".encode())
            yield *node_key, digest.hexdigest()

    digests = iter_digests()
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(zip([*_NODE_KEY, "ends_sha256"], map(list, zip(*rows))))


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

    SHA-256 cannot be computed in parallel, so each node's endings are hashed incrementally.
    """
    sorted_endings = trie.endings.repartition(*_NODE_KEY).sortWithinPartitions(
        *_NODE_KEY, F.col("ends")[0]
    )
    ids_csv = F.array_join(F.col("ends").cast("array<string>"), ",").alias("text")
    schema = "conv_id long, depth long, ends_sha256 string"
    digests = map_partitions(
        sorted_endings.select(*_NODE_KEY, ids_csv), _digest_endings, schema
    )
    joined = trie.nodes.join(digests, _NODE_KEY, "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
