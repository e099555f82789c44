"""Balance shards by byte size using fixed virtual slots and a versioned slot-to-shard map.

Each record is hashed into one of a few thousand slots, and only per-slot byte totals are collected for planning.
Rebalancing updates the map, so only records in reassigned slots move. Records are hashed by text to colocate
duplicates. If the duplicates of one text exceed the mean shard size, they are hashed by id instead to avoid skew.
"""

import heapq
import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tiffinhouse.llm.columns import quoted_col, sanitized_text
from tiffinhouse.sources import files
from tiffinhouse.sources.scratch import materialized

# Bytes per record in addition to its text: a 64-bit id.
RECORD_OVERHEAD = 8
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map. ``spread_texts`` lists the hot text hashes whose records are distributed by id."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]


def balance_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = 4096,
    tolerance: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SlotMap:
    """Save and return the next slot map version in ``map_dir``, or return the latest if no change is needed.

    The first version fixes ``n_slots``, so set it to many times the maximum expected shard count. Later versions
    reassign slots from removed shards, then move slots from large shards to small ones until their sizes differ by at
    most ``tolerance`` times the mean or no move improves the balance. With no records, slots are assigned round-robin.
    """
    spark = docs.sparkSession
    current_map = (
        load_slot_map(spark, map_dir)
        if files.list_names(spark, map_dir)
        else SlotMap(0, 0, [_UNASSIGNED] * n_slots, [])
    )
    if not 1 <= n_shards <= len(current_map.shard_of_slot):
        raise ValueError(
            f"n_shards must be from 1 to the number of slots, {len(current_map.shard_of_slot)}"
        )
    sizes_df = docs.select(
        quoted_col(id_col), xxhash64(sanitized_text(text_col)), record_size(text_col)
    )
    with materialized(sizes_df.toDF("id", "text_hash", "size")) as records:
        new_map = replace(current_map, n_shards=n_shards)
        slot_bytes = _bytes_per_slot(records, new_map)
        if hot_hashes := _find_hot_text_hashes(records, new_map, slot_bytes):
            new_map = replace(
                new_map, spread_texts=sorted({*new_map.spread_texts, *hot_hashes})
            )
            slot_bytes = _bytes_per_slot(records, new_map)
    new_map = replace(
        new_map,
        shard_of_slot=_rebalance_slots(
            current_map.shard_of_slot, slot_bytes, n_shards, tolerance
        ),
    )
    return (
        current_map
        if new_map == current_map
        else _save_slot_map(
            spark, map_dir, replace(new_map, version=current_map.version + 1)
        )
    )


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap:
    """Load a saved version of the slot map, defaulting to the latest."""
    file_name = (
        max(files.list_names(spark, map_dir), default=_slot_map_file_name(1))
        if version is None
        else _slot_map_file_name(version)
    )
    if not files.exists(spark, path := files.join(map_dir, file_name)):
        raise FileNotFoundError(path)
    return SlotMap(**json.loads(files.read_text(spark, path)))


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add each record's ``virtual_slot`` and ``shard``, without a shuffle.

    Every row gets a shard regardless of nulls, and duplicate rows get the same one. Null text is treated as empty.
    Records are never split, so a record larger than the mean shard size produces an oversized shard. Existing columns
    with these two names are overwritten, and empty input produces empty output.
    """
    slot = _virtual_slot(
        quoted_col(id_col), xxhash64(sanitized_text(text_col)), slot_map
    )
    shard_lookup = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    return docs.withColumn("virtual_slot", slot).withColumn(
        "shard", shard_lookup[col("virtual_slot")]
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are written by multiple tasks."""
    assign_shards(docs, slot_map, id_col, text_col).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def record_size(text_col: str = "text") -> Column:
    """Return a record's size in bytes: its text plus ``RECORD_OVERHEAD``."""
    return octet_length(sanitized_text(text_col)).cast("long") + RECORD_OVERHEAD


def _virtual_slot(record_id: Column, text_hash: Column, slot_map: SlotMap) -> Column:
    key = when(text_hash.isin(slot_map.spread_texts), xxhash64(record_id)).otherwise(
        text_hash
    )
    return pmod(key, len(slot_map.shard_of_slot)).cast("int")


def _bytes_per_slot(records: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_bytes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    for slot, size in (
        records.groupBy(_virtual_slot(col("id"), col("text_hash"), slot_map))
        .sum("size")
        .collect()
    ):
        slot_bytes[slot] = size
    return slot_bytes


def _find_hot_text_hashes(
    records: DataFrame, slot_map: SlotMap, slot_bytes: np.ndarray
) -> list[int]:
    """Return the hashes of duplicated texts whose total size exceeds the mean shard size (fewer than ``n_shards``)."""
    mean_shard_bytes = int(slot_bytes.sum()) / slot_map.n_shards
    hot_slots = np.flatnonzero(slot_bytes > mean_shard_bytes).tolist()
    if not hot_slots:
        return []
    text_stats_df = (
        records.filter(
            _virtual_slot(col("id"), col("text_hash"), slot_map).isin(hot_slots)
        )
        .groupBy("text_hash")
        .agg(F.sum("size").alias("size"), count("*").alias("copies"))
    )
    return [
        row.text_hash
        for row in text_stats_df.filter(
            (col("size") > mean_shard_bytes) & (col("copies") > 1)
        ).collect()
    ]


def _rebalance_slots(
    shard_of_slot: Sequence[int],
    slot_bytes: np.ndarray,
    n_shards: int,
    tolerance: float,
) -> list[int]:
    assignments = np.array(shard_of_slot)
    unassigned = (assignments == _UNASSIGNED) | (assignments >= n_shards)
    shard_bytes = np.bincount(
        assignments[~unassigned], slot_bytes[~unassigned], n_shards
    )
    assignments[unassigned] = np.flatnonzero(unassigned) % n_shards
    shard_heap = sorted(zip(shard_bytes, range(n_shards)))
    for slot in sorted(
        np.flatnonzero(unassigned & (slot_bytes > 0)),
        key=slot_bytes.__getitem__,
        reverse=True,
    ):
        min_bytes, assignments[slot] = shard_heap[0]
        heapq.heapreplace(shard_heap, (min_bytes + slot_bytes[slot], assignments[slot]))

    shard_bytes = np.bincount(assignments, slot_bytes, n_shards)
    donor_shards = list(range(n_shards))
    while donor_shards:
        largest = max(donor_shards, key=shard_bytes.__getitem__)
        smallest = shard_bytes.argmin()
        gap = shard_bytes[largest] - shard_bytes[smallest]
        if gap <= tolerance * shard_bytes.mean():
            break
        candidate_slots = np.flatnonzero(
            (assignments == largest) & (slot_bytes > 0) & (slot_bytes < gap)
        )
        if len(candidate_slots):
            slot = candidate_slots[
                np.abs(slot_bytes[candidate_slots] - gap / 2).argmin()
            ]
            assignments[slot], shard_bytes[largest], shard_bytes[smallest] = (
                smallest,
                shard_bytes[largest] - slot_bytes[slot],
                shard_bytes[smallest] + slot_bytes[slot],
            )
        else:
            donor_shards.remove(largest)
    return assignments.tolist()


def _save_slot_map(spark: SparkSession, map_dir: str, slot_map: SlotMap) -> SlotMap:
    """Publish a version atomically. Raise ``FileExistsError`` if a concurrent job has already written that version."""
    temp_path = files.join(map_dir, f"_{uuid.uuid4().hex}")
    files.write_text(spark, temp_path, json.dumps(asdict(slot_map)))
    files.move(
        spark, temp_path, files.join(map_dir, _slot_map_file_name(slot_map.version))
    )
    return slot_map


def _slot_map_file_name(version: int) -> str:
    return f"slots-{version:08d}.json"
