"""Sharding with a fixed number of virtual slots and a versioned slot-to-shard map.

Documents hash to slots independently of the shard count. Rebalancing updates the map, so only
reassigned slots have to be rewritten. Rows are processed only with built-in Spark functions.
"""

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.folders import StorageDirectory
from fleetgauge.llm.corpus import (
    SMALL_ROW_GROUPS,
    read_table,
    unique_column_name,
    text_or_empty,
)
from fleetgauge.llm.expressions import int_array_literal
from fleetgauge.runtime import materialize, resolve_output_folder

RECORD_OVERHEAD = 16
MAX_SLOTS = 2**16

# Slots are salted before row numbering, so that even a skewed slot is spread across tasks.
_SALTS_PER_SLOT = 16


@dataclass(frozen=True)
class SlotMap:
    """Maps each of ``slots`` virtual slots to one of ``shards`` shards. ``by`` is the shard key.

    ``scattered`` holds the hashes of skewed keys, whose rows have at some point exceeded the target
    shard size. Only their rows are rehashed with the document ID, not other rows in the same slots.
    """

    version: int
    shards: int
    slots: int
    by: list[str]
    scattered: list[int]
    owners: list[int]

    def slot(self) -> Column:
        """Return the expression for a row's virtual slot."""
        key_hash = F.xxhash64(*self.by)
        row_hash = F.xxhash64("doc_id", "text", *self.by)
        slot_hash = F.when(key_hash.isin(self.scattered), row_hash).otherwise(key_hash)
        return F.pmod(slot_hash, F.lit(self.slots)).cast("int")


class SlotMapStore:
    """Stores each slot map version as a small, atomically written JSON file in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = StorageDirectory(spark, path)

    def read(self, version: int) -> SlotMap:
        """Read the given version of the slot map."""
        return SlotMap(**json.loads(self._folder.read(f"{version:06}.json")))

    def latest(self) -> SlotMap | None:
        """Return the latest slot map, or None if the store is empty."""
        names = [name for name in self._folder.names() if name.endswith(".json")]
        return self.read(int(names[-1].removesuffix(".json"))) if names else None

    def add(self, slot_map: SlotMap) -> None:
        """Store a new version; this fails if another job stored that version first."""
        self._folder.publish(
            f"{slot_map.version:06}.json", json.dumps(asdict(slot_map))
        )


def record_size() -> Column:
    """Return a document's size in a shard, in bytes, including record overhead."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def balance_slots(
    sizes: Sequence[int],
    shards: int,
    owners: Sequence[int] = (),
    tolerance: float = 0.01,
) -> list[int]:
    """Assign each slot to a shard, balancing ``sizes`` with few changes to the current ``owners``.

    Slots without a valid owner go to the least loaded shard, largest first. Slots then move from
    the most to the least loaded shard while their gap exceeds ``tolerance`` times the mean load.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    unassigned = []
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes)):
        if owners and owners[slot] < shards:
            slots_by_shard[owners[slot]].append((size, slot))
        else:
            (unassigned if size else slots_by_shard[slot % shards]).append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in slots_by_shard]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for size, slot in reversed(unassigned):
        shard = load_heap[0][1]
        insort(slots_by_shard[shard], (size, slot))
        loads[shard] += size
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _best_move(slots_by_shard, loads, tolerance * sum(loads) / shards):
        source, index, target = move
        size, slot = slots_by_shard[source].pop(index)
        insort(slots_by_shard[target], (size, slot))
        loads[source] -= size
        loads[target] += size
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(sizes))]


def _best_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], max_gap: float
) -> tuple[int, int, int] | None:
    """Return the next move as (source shard, index in its slot list, target shard), or None.

    The source is the most loaded shard that benefits from a move; the target is the least loaded.
    """
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        slots = slots_by_shard[source]
        if gap <= max_gap:
            break
        first_above_half = bisect_left(slots, (gap // 2 + 1,))
        for index in (first_above_half - 1, first_above_half):
            if 0 <= index < len(slots) and 0 < slots[index][0] < gap:
                return source, index, target
    return None


def _salted_slot(slot_map: SlotMap) -> Column:
    return slot_map.slot() * _SALTS_PER_SLOT + F.pmod(
        F.hash("doc_id"), F.lit(_SALTS_PER_SLOT)
    )


def _compute_slot_stats(
    docs: DataFrame, slot_map: SlotMap
) -> tuple[DataFrame, list[int]]:
    """Return row and byte counts per ``cell`` (salted slot), and the size of each slot in bytes."""
    cell_stats = materialize(
        docs.groupBy(_salted_slot(slot_map).alias("cell"))
        .agg(F.count("*").alias("rows"), F.sum(record_size()).alias("bytes"))
        .withColumn(
            "virtual_slot", F.floor(F.col("cell") / _SALTS_PER_SLOT).cast("int")
        )
    )
    sizes = dict(cell_stats.groupBy("virtual_slot").sum("bytes").collect())
    return cell_stats, [sizes.get(slot, 0) for slot in range(slot_map.slots)]


def _find_skewed_groups(
    docs: DataFrame, slot_map: SlotMap, sizes: list[int], target_bytes: float
) -> set[int]:
    """Return the key hashes of groups larger than ``target_bytes``, the mean shard size.

    There are always fewer such groups than shards.
    """
    skewed_slots = [slot for slot, size in enumerate(sizes) if size > target_bytes]
    if not skewed_slots:
        return set()
    groups = docs.filter(slot_map.slot().isin(skewed_slots)).groupBy(
        F.xxhash64(*slot_map.by)
    )
    group_sizes = groups.agg(F.sum(record_size()).alias("bytes"))
    return {
        key_hash
        for key_hash, _ in group_sizes.filter(F.col("bytes") > target_bytes).collect()
    }


def _rebalance_slot_map(
    docs: DataFrame, old_map: SlotMap, shards: int
) -> tuple[DataFrame, SlotMap]:
    """Return per-cell stats and a balanced slot map, incrementing its version if it changed."""
    cell_stats, sizes = _compute_slot_stats(docs, old_map)
    skewed_hashes = _find_skewed_groups(docs, old_map, sizes, sum(sizes) / shards)
    new_map = replace(
        old_map, shards=shards, scattered=sorted(skewed_hashes.union(old_map.scattered))
    )
    if new_map.scattered != old_map.scattered:
        cell_stats, sizes = _compute_slot_stats(docs, new_map)
    new_map = replace(new_map, owners=balance_slots(sizes, shards, old_map.owners))
    return cell_stats, replace(new_map, version=old_map.version + (new_map != old_map))


def assign_shards(
    docs: DataFrame,
    shards: int,
    map_store: SlotMapStore,
    slots: int = 8192,
    by: Sequence[str] = ("text",),
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, the 0-based ``position`` in the shard, and ``map_version``.

    Shards are balanced by byte size. Rows with the same ``by`` key are co-located, so that a
    held-out shard has no duplicates elsewhere, unless that key alone exceeds the target shard size.
    An existing map in ``map_store`` is changed only as much as the new sizes and shard count
    require. Only one total per slot is collected to the driver, and rows are shuffled once, by
    range partitioning on their final order.

    Nulls hash like any other value, and null text counts as zero bytes. Duplicate rows are all
    kept, in adjacent positions. A text larger than the target shard size makes its shard oversized
    by the excess. Empty input gives empty output and a uniform map. Existing columns with the same
    names as the outputs are overwritten.
    """
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(f"1 <= shards <= slots <= {MAX_SLOTS} must hold")
    old_map = map_store.latest() or SlotMap(
        0, shards, slots, list(by), scattered=[], owners=[]
    )
    if (old_map.slots, old_map.by) != (slots, list(by)):
        raise ValueError(f"the stored map has {old_map.slots} slots of {old_map.by}")
    cell_stats, slot_map = _rebalance_slot_map(docs, old_map, shards)
    if slot_map != old_map:
        map_store.add(slot_map)

    cell_col = unique_column_name(docs, "cell")
    salted_docs = docs.withColumn(cell_col, _salted_slot(slot_map)).drop(
        "virtual_slot", "shard", "position"
    )
    assigned_cells = cell_stats.withColumn(
        "shard", int_array_literal(slot_map.owners)[F.col("virtual_slot")]
    )
    offset = F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col(
        "rows"
    )
    cell_offsets = assigned_cells.select(
        assigned_cells.cell.alias(cell_col),
        "virtual_slot",
        "shard",
        offset.alias("position"),
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", cell_col).orderBy("doc_id", "text")
    )
    return (
        salted_docs.join(
            F.broadcast(cell_offsets), cell_col
        )  # at most MAX_SLOTS * _SALTS_PER_SLOT narrow rows
        .repartitionByRange("shard", cell_col)
        .withColumn("position", F.col("position") + row_num - 1)
        .withColumn("map_version", F.lit(slot_map.version))
        .drop(cell_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new path, partitioned by shard, and read it back."""
    sharded_docs.write.options(**SMALL_ROW_GROUPS).parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 40,
    output_dir: str | None = None,
    map_dir: str | None = None,
) -> DataFrame:
    """Write the documents to size-balanced shards and return each document's assignment.

    ``slot`` is the document's position in its shard. With the ``map_dir`` of an earlier run, most
    documents keep their shards. Assignment depends on byte sizes (see ``law``), not just the ID, so
    the shard under a larger shard count (``grown_shard``) is not known in advance.
    """
    output_path = resolve_output_folder(spark, output_dir)
    map_store = SlotMapStore(spark, map_dir or f"{output_path}/slot_maps")
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents"), shards, map_store
    )
    return write_shards(sharded_docs, f"{output_path}/shards").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
