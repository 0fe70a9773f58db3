"""Group near-duplicate documents by SimHash, using covering bit masks to find all similar pairs.

The masks follow Pagh's covering LSH (2016): two fingerprints within the Hamming radius match on
all bits of at least one mask, so they share a bucket in that mask's hash table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.llm.columns import document_key, null_to_empty, unpack_fields
from weirwatch.llm.components import connected_components
from weirwatch.llm.groups import with_group_minimum
from weirwatch.session import (
    broadcast_if_small,
    collect_bounded,
    cut_lineage,
    create_local_df,
)

HASH_SEED = 42
MAX_DISTANCE = 6
_MAX_MASKS = 100_000
_HASH_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimilarityParams:
    """SimHash settings: ``shingle_words`` per shingle and a Hamming threshold of ``max_distance``.

    The threshold is inclusive. ``max_bucket`` limits how many fingerprints a task compares
    pairwise. It affects the query plan but never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"need shingles of a word or more, and a distance of 0 to {MAX_DISTANCE}"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError("max_bucket must be at least 2 ** max_distance")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle
    is counted. Text shorter than a shingle forms a single shingle; text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` free bits are all unset in some mask.

    Free bits are those outside ``base_mask``. Each is assigned a non-zero vector of ``radius + 1``
    bits, and mask ``v`` extends ``base_mask`` with the bits whose vector has an odd dot product
    with ``v``. For any ``radius`` vectors, some ``v`` is orthogonal to all of them. Unit vectors
    are assigned first so that every mask gains a bit as long as more than ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit for bit in [*(1 << n for n in range(63)), -(1 << 63)] if not base_mask & bit
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        base_mask | sum(bit for bit, u in assignments if (u & v).bit_count() % 2)
        for v in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return edges (node, other) with the same connectivity as all similar ``fingerprint`` pairs.

    Each bucket emits at most one edge per member. Oversized buckets are not compared directly but
    re-bucketed on the bits their mask leaves free. Each level halves the free bits, and ``n`` free
    bits allow at most ``2 ** n`` distinct values, so typical settings finish within three levels.
    """
    spark = fingerprints.sparkSession
    radius = params.max_distance
    distinct_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("long").alias("mask")
    ).distinct()
    pending_df, masks, edge_dfs = cut_lineage(distinct_df), [0], []
    while masks:
        refinements = [(mask, covering_masks(radius, mask)) for mask in masks]
        refinements_df = create_local_df(
            spark, refinements, "mask long, finer array<long>"
        )
        bucketed_df = (
            pending_df.join(F.broadcast(refinements_df), "mask")
            .select("fingerprint", F.explode("finer").alias("mask"))
            .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        bucket_sizes = bucketed_df.groupBy("mask", "bucket").count()
        oversized_buckets = broadcast_if_small(
            bucket_sizes.filter(F.col("count") > params.max_bucket)
        )
        mask_rows = collect_bounded(
            oversized_buckets.select("mask").distinct(), _MAX_MASKS, "crowded tables"
        )
        masks = [row.mask for row in mask_rows]
        if masks:
            pending_df = cut_lineage(
                bucketed_df.join(oversized_buckets, ["mask", "bucket"], "left_semi")
            )
            bucketed_df = bucketed_df.join(
                oversized_buckets, ["mask", "bucket"], "left_anti"
            )
        members = F.sort_array(F.collect_set("fingerprint")).alias("members")
        buckets = (
            bucketed_df.repartition("mask", "bucket")
            .groupBy("mask", "bucket")
            .agg(members)
        )
        candidate_buckets = buckets.select("members").filter(F.size("members") > 1)
        edge_dfs.append(
            candidate_buckets.mapInArrow(
                partial(_link_buckets, radius), "node long, other long"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def group_near_duplicates(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return doc_id, fingerprint (a signed long) and component_id for each input row.

    component_id is the smallest id in the connected component, and is null only if all its ids are
    null. Texts are never truncated. Null texts and texts with no words have fingerprint zero and
    are matched like any other. Duplicate rows are preserved.
    """
    return _with_canonical_keys(docs, params).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, params: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`group_near_duplicates` group, keeping all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    canonical_keys = (
        _with_canonical_keys(docs, params).filter("key = keeper").select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    canonical_docs = keyed_docs.join(canonical_keys, "key", "left_semi").withColumn(
        "copy_no", row_number
    )
    return canonical_docs.filter("copy_no = 1").select(
        unpack_fields(F.col("row"), docs.columns, {})
    )


def _with_canonical_keys(docs: DataFrame, params: SimilarityParams) -> DataFrame:
    """Return each row's key, fingerprint and canonical key (``keeper``, its group's smallest)."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (
            compute_fingerprint(text.as_py(), params.shingle_words) for text in texts
        )
        return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))

    fingerprint_col = simhash(null_to_empty("text").cast("binary")).alias("fingerprint")
    fingerprints = cut_lineage(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    roots = connected_components(link_fingerprints(fingerprints, params)).toDF(
        "fingerprint", "root"
    )
    # Union in each linked fingerprint's root so the group minimum propagates it to the documents.
    combined_df = fingerprints.withColumn("root", F.col("fingerprint")).unionByName(
        roots, True
    )
    grouped_df = with_group_minimum(combined_df, "fingerprint", "root", "group").filter(
        "key is not null"
    )
    return with_group_minimum(grouped_df.drop("root"), "group", "key", "keeper")


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each member of a sorted bucket to the minimum of its component within that bucket."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            distances = np.bitwise_count(
                (members[left] ^ members[left + offset]).view(np.uint64)
            )
            match_indices = left[distances <= radius]
            roots = _union_sets(roots, match_indices, match_indices + offset)
        is_non_root = members[roots] != members
        yield pa.record_batch(
            {"node": members[is_non_root], "other": members[roots[is_non_root]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left`` and ``right`` sets pairwise; return each element's root (set minimum)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
