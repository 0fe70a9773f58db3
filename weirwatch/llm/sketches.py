"""Document fingerprints as threshold-scaled sketches (FracMinHash), with built-in functions only.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash range. Whether a shingle
is kept does not depend on its document, so sketches grow with their texts, merge by union, and
estimate how much of a short text lies in a long one.

A very short text may have no hash that low. It keeps its smallest one instead, so that unrelated
short texts do not all share the empty fingerprint. A longer text does not keep that hash, so it
takes a scale of 1 to be sure of finding such a text in a longer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.columns import let, null_to_empty, shingle_hashes

SHINGLE_WORDS = 5
# A coarser scale leaves short or repetitive texts too few hashes to be found in their own edits.
SCALE = 2


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """The sorted, distinct 63-bit hashes that are kept of a text's lower-cased word shingles.

    Words are split at ASCII white space, and a text shorter than a shingle is its only one. Only a
    null or wordless text has an empty sketch.
    """
    if shingle_words < 1 or scale < 1:
        raise ValueError("shingle_words and scale must be at least 1")
    words = F.array_remove(F.split(F.lower(null_to_empty(text)), r"\s+"), "")
    hashes = F.transform(
        shingle_hashes(words, shingle_words), lambda h: F.shiftrightunsigned(h, 1)
    )
    return _select_sketch_hashes(hashes, scale)


def with_sketches(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> DataFrame:
    """Add the ``sketch`` of every whole text, without a shuffle. Repeated rows stay repeated."""
    return docs.withColumn("sketch", sketch(F.col("text"), shingle_words, scale))


def merge(first: Column, second: Column, scale: int = SCALE) -> Column:
    """The sketch of the shingles of both texts, from sketches of this ``scale`` or a finer one."""
    return _select_sketch_hashes(F.concat(first, second), scale)


def merge_sketches(sketched: DataFrame, group: Column, scale: int = SCALE) -> DataFrame:
    """Each group's merged ``sketch`` as rows of (group, hash), since it grows with the group."""
    hashes = sketched.select(group.alias("group"), F.explode("sketch").alias("hash"))
    smallest = hashes.groupBy("group").agg(F.min("hash").alias("hash"))
    return (
        hashes.filter(_is_within_threshold(F.col("hash"), scale))
        .union(smallest)
        .distinct()
    )


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles behind the sketch ``part`` that ``whole`` has too.

    An empty sketch is like another empty one (1) and unlike any other (0).
    """
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(share, (F.size(whole) == 0).cast("double"))


def estimate_jaccard(first: Column, second: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles; 1 if both sketches are empty."""
    return let(
        F.size(F.array_intersect(first, second)),
        lambda n: F.coalesce(
            F.try_divide(n, F.size(first) + F.size(second) - n), F.lit(1.0)
        ),
    )


def to_hex(hashes: Column) -> Column:
    """A sketch as text: 16 lower-case hex digits for each hash."""
    return F.lower(
        F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")))
    )


def _is_within_threshold(value: Column, scale: int) -> Column:
    return value <= (2**63 - 1) // scale


def _select_sketch_hashes(hashes: Column, scale: int) -> Column:
    """The hashes below the threshold and the smallest, which is one of them if there are any."""

    def with_smallest(hashes: Column) -> Column:
        smallest = F.array_compact(F.array(F.array_min(hashes)))
        return F.array_union(
            F.filter(hashes, lambda value: _is_within_threshold(value, scale)), smallest
        )

    return F.sort_array(let(hashes, with_smallest))
