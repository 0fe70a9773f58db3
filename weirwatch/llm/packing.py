"""Pack tokenized documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Documents
are hash-partitioned into pools of bounded size, and each pool is packed independently.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import offsets, iter_slices
from weirwatch.llm.columns import null_to_empty
from weirwatch.llm.tokenizing import Encoder

ID_TYPE = np.dtype("<u4")
_BYTES_PER_ROW = 64
_MAX_TASKS = 2**17
_KEY = ["doc_id", "digest"]
_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


@dataclass(frozen=True)
class PackingParams:
    """Packing settings: sequences hold ``capacity`` ids, and ``end_id`` terminates each document.

    Each pool holds about ``pool_bytes`` of text. Larger pools need slightly less padding but use
    more memory.
    """

    capacity: int = 2048
    end_id: int = 1
    pool_bytes: int = 16 * 2**20


class CapacitySegmentTree:
    """Segment tree of partially filled bins (sequences), indexed by remaining capacity.

    A node is set if any bin's remaining capacity falls in its range, so a lookup takes
    O(log capacity) time regardless of the number of open bins.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._by_room[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``; return its id and remaining capacity, or None."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._by_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        occupied = bool(self._by_room[remaining])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            occupied |= self._occupied[node ^ 1]
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset, packing longest first with ties in input order."""
    bin_ids, bin_offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins = CapacitySegmentTree(capacity)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[piece_idx], bin_offsets[piece_idx] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, bin_offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str, params: PackingParams = PackingParams()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    The columns are doc_id, start (token offset within the document), length, doc_tokens,
    sequence_id (unique, not dense), offset (contiguous from 0) and ids (little-endian 32-bit).

    Every token of every row belongs to exactly one piece, including for duplicate rows and null
    doc_ids. Null or empty text yields only the end id. Length ties are broken by doc_id and text
    hash, so the result is independent of input partitioning and row order. Texts are shuffled and
    tokenized once.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    (n_bytes,) = texts_df.agg(
        F.sum(F.octet_length("text").cast("long") + _BYTES_PER_ROW)
    ).first()
    n_pools = math.ceil((n_bytes or 1) / params.pool_bytes)

    def pack_group(
        group_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = []

        def iter_texts() -> Iterator[pa.Array]:
            for batch in batches:
                # Copy the key columns, since they share a buffer with the batch's texts.
                keys.append(batch.select(_KEY).take(np.arange(len(batch))))
                yield from (
                    batch["text"][chunk] for chunk in iter_slices(batch["text"])
                )

        encoded = list(Encoder(tokenizer_json.value).encode(iter_texts()))
        return _pack_pool(
            group_key[0].as_py(), pa.concat_batches(keys), encoded, params
        )

    hashed_df = texts_df.withColumn("digest", F.xxhash64("text"))
    pooled_df = hashed_df.withColumn("pool", F.pmod(F.hash(*_KEY), F.lit(n_pools)))
    partitioned_df = pooled_df.repartitionById(min(n_pools, _MAX_TASKS), "pool")
    return partitioned_df.groupBy("pool").applyInArrow(pack_group, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, params: PackingParams = PackingParams(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ids and its pieces' doc_ids and lengths in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, params.capacity * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_pool(
    pool_id: int,
    keys: pa.RecordBatch,
    encoded: list[pa.LargeListArray],
    params: PackingParams,
) -> Iterator[pa.RecordBatch]:
    capacity = params.capacity
    token_counts = [chunk.value_lengths().to_numpy() for chunk in encoded]
    doc_tokens = np.concatenate(token_counts) + 1
    first_piece = offsets(-(-doc_tokens // capacity))
    doc_indices = np.repeat(np.arange(len(keys)), np.diff(first_piece))
    starts = (np.arange(len(doc_indices)) - first_piece[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)

    order = pc.sort_indices(
        keys.take(doc_indices), [(name, "ascending") for name in _KEY]
    ).to_numpy()
    bin_ids, bin_offsets = np.empty((2, len(order)), np.int64)
    bin_ids[order], bin_offsets[order] = best_fit_decreasing(lengths[order], capacity)
    pieces = pa.record_batch(
        {
            "doc_id": keys["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": pool_id << 32 | bin_ids,
            "offset": bin_offsets,
        }
    )
    bounds = first_piece[offsets(list(map(len, encoded)))]
    for chunk, n_tokens, start, end in zip(encoded, token_counts, bounds, bounds[1:]):
        ids = np.insert(chunk.flatten().to_numpy(), np.cumsum(n_tokens), params.end_id)
        yield pieces[start:end].append_column(
            "ids", _as_binary(ids, lengths[start:end])
        )


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` into binary values backed by a single buffer."""
    byte_offsets = pa.array(offsets(lengths) * ID_TYPE.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
