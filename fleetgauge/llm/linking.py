"""Build verified connected components from candidate buckets, without materializing all pairs.

A bucket's *anchor* is its smallest node. Buckets with the same anchor are merged into a
*neighborhood*, so texts that share many buckets are shuffled only once. A task compares one *tile*
of bounded size at a time and emits at most one edge per member.

Most neighborhoods fit into one tile. Oversized ones are handled in two steps that miss no link:

1. Split the neighborhood into slices and compare each with its most central members. This connects
   any number of near duplicates of one text at linear cost.
2. Each node still outside the largest component probes with its rarest features, one of which any
   similar text must have (prefix filtering). It is compared with all nodes that have those
   features, slice by slice. A text that only shares a passage with the others has enough unique
   features to produce no candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import Columns, map_partitions, with_batch_columns
from fleetgauge.llm.corpus import prefilter_by_keys, stored
from fleetgauge.llm.words import to_list_array, sizes_to_bounds
from fleetgauge.operators.joins import lookup, union_with_label
from fleetgauge.runtime import materialize

SLICE_BYTES = 2 * 2**20
_SLICE_MEMBERS = 1024
_CENTRAL_MEMBERS = 3


class Similarity(Protocol):
    """Interface for comparing the texts within a tile."""

    def describe(self, texts: pa.Array) -> Sequence:
        """Return the representation of each text that is used for comparison."""

    def candidates(self, members: Sequence) -> np.ndarray:
        """Return a square boolean matrix of the pairs that may be similar."""

    def confirm(self, one: object, other: object) -> bool:
        """Return whether a candidate pair is similar."""

    def feature_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit features as one flat array, and their offsets."""

    def min_overlap(self, size: Column, min_size: Column) -> Column:
        """Return how many of ``size`` features any match with ``min_size`` or more must share."""


def find_connected_components(
    memberships: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each linked ``node`` to the smallest node (``group``) in its component of similar texts.

    ``memberships`` has the integer columns ``bucket`` and ``node``, and is read twice.
    ``fetch_texts`` takes the nodes that share a bucket and returns each ``node`` with its ``text``.
    """
    buckets = memberships.groupBy("bucket").agg(
        F.min("node").alias("anchor"),
        F.max("node").alias("last"),
        F.count("*").alias("company"),
    )
    shared_buckets = materialize(
        buckets.filter(F.col("anchor") < F.col("last")).drop("last")
    )
    shared_memberships = prefilter_by_keys(memberships, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    return cluster_bucket_members(
        shared_memberships, fetch_texts, similarity, slice_bytes
    )


def cluster_bucket_members(
    shared_memberships: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Cluster nodes like ``find_connected_components``, given the members of shared buckets.

    ``shared_memberships`` has the columns ``node``, ``anchor`` and ``company`` (the bucket size).
    """
    neighbors = materialize(
        shared_memberships.groupBy("anchor", "node").agg(_sum_column("company"))
    )

    size = F.greatest(
        F.octet_length("text"), F.lit(max(1, slice_bytes // _SLICE_MEMBERS))
    )
    texts = fetch_texts(neighbors.select("node"))
    texts = stored(
        texts.withColumn("weight", F.least(size, F.lit(slice_bytes)) / slice_bytes)
    )
    weighted = neighbors.join(texts.drop("text"), "node")
    slice_counts = weighted.groupBy("anchor").agg(
        F.ceil(F.sum("weight")).alias("slices")
    )
    oversized_anchors = materialize(slice_counts.filter(F.col("slices") > 1))

    def find_initial_links(tiles: DataFrame) -> DataFrame:
        return _link_to_roots(
            _verify_links(tiles.withColumn("group", F.col("node")), texts, similarity)
        )

    unsplit_tiles = neighbors.select("anchor", F.lit(0).alias("tile"), "node")
    if oversized_anchors.isEmpty():
        links = find_initial_links(unsplit_tiles)
    else:
        oversized = materialize(neighbors.join(oversized_anchors, "anchor"))
        links = find_initial_links(
            unsplit_tiles.join(oversized_anchors, "anchor", "left_anti").union(
                _build_central_tiles(oversized)
            )
        )
        probe_tiles = _build_probe_tiles(
            oversized,
            _extract_member_features(oversized, links, texts, similarity),
            similarity,
        )
        links = _link_to_roots(
            links.unionByName(_verify_links(probe_tiles, texts, similarity))
        )
    return links.unionByName(
        links.select(F.col("group").alias("node"), "group").distinct()
    )


def _sum_column(column: str) -> Column:
    return F.sum(column).alias(column)


def _node_slice_id(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_slices_col))


def _all_slice_ids(num_slices_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_slices_col) - 1)


def _build_central_tiles(oversized: DataFrame) -> DataFrame:
    """Assign each member to one slice, and replicate the most central members to all slices.

    Centrality is the total size of a member's buckets.
    """
    scored = oversized.drop("company").join(
        oversized.groupBy("node").agg(_sum_column("company")), "node"
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor").orderBy(F.desc("company"), "node")
    )
    central = scored.withColumn("rank", rank).filter(F.col("rank") <= _CENTRAL_MEMBERS)
    replicated = central.select(
        "anchor", F.explode(_all_slice_ids("slices")).alias("tile"), "node"
    )
    return replicated.union(
        oversized.select("anchor", _node_slice_id("slices"), "node")
    )


def _extract_member_features(
    members: DataFrame, links: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each member's ``features``, feature count (``size``) and current ``group``."""

    def extract_features(text_batch: pa.Array) -> Columns:
        features, bounds = similarity.feature_sets(text_batch)
        return {
            "features": to_list_array(features.view(np.int64), bounds),
            "size": np.diff(bounds),
        }

    grouped = texts.join(members, "node", "left_semi").join(links, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "node"))
    return stored(
        with_batch_columns(
            grouped, extract_features, "features array<long>, size long"
        ).drop("text")
    )


def _find_probe_nodes(
    oversized: DataFrame, features: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return nodes outside a neighborhood's largest group and their prefix length (``probes``)."""
    members = oversized.join(features.select("node", "group", "size"), "node")
    largest_groups = (
        members.groupBy("anchor", "group")
        .agg(F.count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("anchor")
        .agg(
            F.max(F.struct("members", "group")).alias("largest"),
            F.min("size").alias("smallest"),
        )
    )
    max_missing = F.col("size") - similarity.min_overlap(
        F.col("size"), F.col("smallest")
    )
    probe_nodes = lookup(members, largest_groups, ["anchor"]).filter(
        F.col("group") != F.col("largest.group")
    )
    return probe_nodes.groupBy("node").agg(F.max(max_missing + 1).alias("probes"))


def _build_probe_tiles(
    oversized: DataFrame, features: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build tiles pairing each slice of a feature's probe nodes with each slice of its postings.

    Features with the same smallest node share their tiles. A feature found in only one group
    produces no new candidates, so it is the cheapest probe and is ranked first.
    """
    member_cols = ("node", "group", "weight")
    feature = F.explode("features").alias("feature")
    postings = features.select(*member_cols, feature)
    spans_groups = (F.min("group") < F.max("group")).alias("leads_out")
    feature_stats = postings.groupBy("feature").agg(
        F.count("*").alias("holders"), F.min("node").alias("anchor"), spans_groups
    )
    rarest_first = Window.partitionBy("node").orderBy(
        F.asc_nulls_first("holders"), "feature"
    )
    probes = materialize(
        features.join(_find_probe_nodes(oversized, features, similarity), "node")
        .select(*member_cols, "probes", feature)
        .transform(lookup, feature_stats.filter("leads_out"), ["feature"])
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter((F.col("rank") <= F.col("probes")) & F.col("leads_out"))
    )
    matched_postings = lookup(
        postings, probes.select("feature", "anchor").distinct(), ["feature"], "inner"
    )
    roles = {"probers": probes, "holders": matched_postings}
    sides = materialize(
        union_with_label(roles, "side", "anchor", *member_cols).distinct()
    )
    slice_counts = sides.groupBy("anchor").agg(
        *(
            F.ceil(F.sum(F.when(sides.side == role, sides.weight))).alias(role)
            for role in roles
        )
    )

    def get_tile_id(probe_slice: Column, posting_slice: Column) -> Column:
        return probe_slice * F.col("holders") + posting_slice

    probe_tiles = F.transform(
        _all_slice_ids("holders"),
        lambda slice_id: get_tile_id(_node_slice_id("probers"), slice_id),
    )
    posting_tiles = F.transform(
        _all_slice_ids("probers"),
        lambda slice_id: get_tile_id(slice_id, _node_slice_id("holders")),
    )
    tiles = F.explode(
        F.when(F.col("side") == "probers", probe_tiles).otherwise(posting_tiles)
    ).alias("tile")
    return lookup(sides, slice_counts, ["anchor"]).select(
        "anchor", tiles, "node", "group"
    )


def _verify_links(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each tile's members and link each ``group`` to the smallest one connected to it."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            members = batch["members"].flatten()
            descriptors = similarity.describe(members.field("text"))
            old_groups = members.field("group").to_numpy()
            new_groups = old_groups.copy()
            for start, end in pairwise(
                sizes_to_bounds(batch["members"].value_lengths().to_numpy())
            ):
                _union_similar_members(
                    new_groups[start:end], descriptors[start:end], similarity
                )
            yield {
                "node": old_groups[new_groups != old_groups],
                "group": new_groups[new_groups != old_groups],
            }

    tile_members = (
        tiles.join(texts, "node")
        .repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            F.collect_list(F.struct("group", "text")).alias("members"),
            F.sum(F.octet_length("text")).alias("bytes"),
        )
    )
    return map_partitions(
        tile_members, link_tiles, "node long, group long", sized_by="bytes"
    )


def _union_similar_members(
    groups: np.ndarray, members: Sequence, similarity: Similarity
) -> None:
    """Run union-find within a tile, in place. Pairs that are already connected are not verified."""
    for i, candidates in enumerate(similarity.candidates(members)):
        pending = np.flatnonzero(candidates[:i] & (groups[:i] != groups[i]))
        while len(pending):
            j, pending = pending[0], pending[1:]
            if similarity.confirm(members[i], members[j]):
                min_group, max_group = sorted((groups[i], groups[j]))
                groups[groups == max_group] = min_group
                pending = pending[groups[pending] != min_group]


def _link_to_roots(links: DataFrame) -> DataFrame:
    """Run union-find across tiles, linking each ``node`` directly to its smallest connected node.

    ``links`` point from a node to a smaller one. Each iteration merges the groups that share a node
    and halves all paths. Tiles leave few such conflicts, so this usually converges in two or three
    materialized iterations.
    """
    links = materialize(links.distinct().withColumn("moved", F.lit(True)))
    while not links.filter("moved").isEmpty():
        min_groups = links.groupBy("node").agg(F.min("group").alias("least"))
        # A node keeps the link to its smallest group. Its other groups are relinked to that one.
        needs_merge = F.col("group") != F.col("least")
        merged = lookup(links, min_groups, ["node"]).select(
            F.when(needs_merge, F.col("group")).otherwise(F.col("node")).alias("node"),
            F.col("least").alias("group"),
            needs_merge.alias("moved"),
        )
        links = materialize(
            lookup(merged, min_groups.toDF("group", "above"), ["group"])
            .groupBy("node", F.coalesce("above", "group").alias("group"))
            .agg(F.bool_or(F.col("moved") | F.isnotnull("above")).alias("moved"))
        )
    return links.drop("moved")
