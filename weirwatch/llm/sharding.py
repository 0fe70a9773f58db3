"""Assign documents to shards of roughly equal byte size using fixed virtual slots.

Each document is hashed to one of a few thousand slots, and a small versioned map assigns each slot
to a shard. Rebalancing updates that map, so only documents in reassigned slots move. Row-level
processing uses built-in functions; the driver collects just one byte total per slot.
"""

from __future__ import annotations

import heapq
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.llm.columns import null_to_empty, unpack_fields
from weirwatch.sources import files

RECORD_OVERHEAD_BYTES = 16
MAX_SLOTS = 2**18
_N_SORT_BUCKETS = 2**16


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Identical texts map to the same slot and shard. The exception is ``split_groups``: texts whose
    duplicates exceed the target shard size, which are distributed across all slots by document id.
    """

    version: int
    n_shards: int
    shard_of_slot: list[int]
    split_groups: list[int]


def with_sharding_columns(docs: DataFrame) -> DataFrame:
    """Add ``size`` (bytes) and ``group`` (text hash), which sharding requires along with doc_id.

    Null text is treated as empty. A row's size is its UTF-8 text length plus 16 bytes of overhead.
    """
    text = null_to_empty("text")
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "group": F.xxhash64(text)})


def plan_shards(records: DataFrame, n_shards: int, n_slots: int = 8192) -> SlotMap:
    """Build the initial map by assigning each slot, largest first, to the least-loaded shard."""
    unassigned_map = SlotMap(0, n_shards, [n_shards] * n_slots, [])
    return rebalance(records, unassigned_map, n_shards)


def rebalance(records: DataFrame, current_map: SlotMap, n_shards: int) -> SlotMap:
    """Return the next version of the slot map after the records or shard count change.

    Slots are only reassigned from removed shards and from shards above the target size, which
    release at most their excess. Ties are broken by the lowest slot and shard index.
    """
    n_slots = len(current_map.shard_of_slot)
    if not 1 <= n_shards <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"need at least one shard, as many slots, and at most {MAX_SLOTS} slots"
        )
    split_groups = current_map.split_groups
    slot_bytes = _compute_slot_bytes(records, n_slots, split_groups)
    target_bytes = sum(slot_bytes) / n_shards
    if max(slot_bytes) > target_bytes:
        split_groups = sorted(
            {*split_groups, *_find_oversized_groups(records, target_bytes)}
        )
        slot_bytes = _compute_slot_bytes(records, n_slots, split_groups)
    shards = _reassign_slots(current_map.shard_of_slot, slot_bytes, n_shards)
    return SlotMap(current_map.version + 1, n_shards, shards, split_groups)


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add the ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null ids and duplicate rows get no special handling. Documents are never split, so one that
    exceeds the target shard size makes its shard larger than the rest.
    """
    slot = _virtual_slot(len(slot_map.shard_of_slot), slot_map.split_groups)
    shards = F.split(F.lit(",".join(map(str, slot_map.shard_of_slot))), ",").cast(
        "array<int>"
    )
    return records.withColumns({"virtual_slot": slot, "shard": shards[slot]})


def with_positions(sharded_df: DataFrame) -> DataFrame:
    """Add ``position``, a zero-based row index per shard in deterministic pseudo-random order.

    Each shard is bucketed by a hash of the group and id. Rows are numbered within their bucket and
    offset by the cumulative row count of the preceding buckets (about 65,000 buckets across all
    shards). Duplicate rows get consecutive positions.
    """
    (n_shards,) = sharded_df.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()
    sort_key = F.xxhash64("group", "doc_id")
    bucketed_df = sharded_df.select(
        F.struct("*").alias("row"),
        "shard",
        sort_key.alias("ticket"),
        F.pmod(sort_key, F.lit(max(_N_SORT_BUCKETS // n_shards, 1))).alias("run"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("run"))
    bucket_offsets = (
        bucketed_df.groupBy("shard", "run")
        .count()
        .withColumn("start", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("ticket")
    )
    new_columns = {"position": F.col("start") + row_number - 1}
    joined_df = bucketed_df.join(F.broadcast(bucket_offsets), ["shard", "run"])
    return joined_df.select(
        unpack_fields(F.col("row"), sharded_df.columns, new_columns)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``; large shards span multiple files."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def save_slot_map(spark: SparkSession, directory: str, slot_map: SlotMap) -> None:
    """Save a slot map alongside earlier versions, failing if its version already exists."""
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    files.write_json(spark, temp_path, asdict(slot_map))
    files.rename(spark, temp_path, f"{directory}/{slot_map.version}.json")


def load_slot_map(
    spark: SparkSession, directory: str, version: int | None = None
) -> SlotMap:
    """Load the given slot map version, or the latest by default."""
    if version is None:
        versions = [
            int(name.removesuffix(".json"))
            for name in files.names(spark, directory, "*.json")
        ]
        if not versions:
            raise FileNotFoundError(f"no slot map in {directory}")
        version = max(versions)
    return SlotMap(**files.read_json(spark, f"{directory}/{version}.json"))


def _virtual_slot(n_slots: int, split_groups: list[int]) -> Column:
    group = F.col("group")
    slot_hash = F.when(group.isin(split_groups), F.xxhash64("doc_id")).otherwise(group)
    return F.pmod(slot_hash, F.lit(n_slots)).cast("int")


def _compute_slot_bytes(
    records: DataFrame, n_slots: int, split_groups: list[int]
) -> list[int]:
    totals = dict(
        records.groupBy(_virtual_slot(n_slots, split_groups)).sum("size").collect()
    )
    return [totals.get(slot, 0) for slot in range(n_slots)]


def _find_oversized_groups(records: DataFrame, target_bytes: float) -> list[int]:
    """Return the groups above the target shard size; there are fewer of these than shards."""
    group_sizes = records.groupBy("group").agg(F.sum("size").alias("size"))
    return [
        row.group for row in group_sizes.filter(F.col("size") > target_bytes).collect()
    ]


def _reassign_slots(
    current_shards: list[int], slot_bytes: list[int], n_shards: int
) -> list[int]:
    target_bytes = sum(slot_bytes) / n_shards
    shards = list(current_shards)
    loads = [0] * n_shards
    for shard, size in zip(shards, slot_bytes):
        if shard < n_shards:
            loads[shard] += size

    slots_to_assign = []
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        if shards[slot] >= n_shards:
            slots_to_assign.append(slot)
        elif 0 < slot_bytes[slot] <= loads[shards[slot]] - target_bytes:
            loads[shards[slot]] -= slot_bytes[slot]
            slots_to_assign.append(slot)

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_assign:
        load, shard = load_heap[0]
        # Assign empty slots round-robin so that future documents are also evenly distributed.
        shards[slot] = shard if slot_bytes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
    return shards
