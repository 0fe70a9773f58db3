"""Test scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    get_executed_plan,
    is_native,
    prose,
    split_words,
)
from weirwatch.llm import sketches
from weirwatch.session import create_local_df

BOOK = prose(0, n_lines=800)
TEXT_WITH_EXCERPT = f"{BOOK[20_000:26_000]} {prose(1, n_lines=40)}"


def reference_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compare(spark, text_a, text_b, scale):
    a, b = (sketches.sketch(F.col(name), scale=scale) for name in "ab")
    pair_df = create_local_df(spark, [(text_a, text_b)], "a string, b string")
    metrics = (
        sketches.containment(a, b),
        sketches.containment(b, a),
        sketches.estimate_jaccard(a, b),
    )
    return pair_df.select(*metrics).first()


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.2)])
def test_containment_is_accurate_for_very_different_text_lengths(
    spark, scale, tolerance
):
    a = reference_shingles(TEXT_WITH_EXCERPT)
    b = reference_shingles(BOOK)
    expected = len(a & b) / len(a), len(a & b) / len(b), len(a & b) / len(a | b)
    assert compare(spark, TEXT_WITH_EXCERPT, BOOK, scale) == pytest.approx(
        expected, rel=tolerance
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    unscaled, scaled = (
        sketches.sketch(F.lit(TEXT_WITH_EXCERPT), scale=scale) for scale in (1, 8)
    )
    all_hashes, sampled_hashes, hex_string = (
        spark.range(1).select(unscaled, scaled, sketches.to_hex(scaled)).first()
    )
    assert sampled_hashes == [value for value in all_hashes if value < 2**60]
    assert hex_string == "".join(f"{value:016x}" for value in sampled_hashes)


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    words = split_words(BOOK)
    texts = [" ".join(part) for part in (words[:5_004], words[5_000:], words)]
    sketches_df = sketches.with_sketches(make_documents(spark, enumerate(texts)))
    left_sketch, right_sketch, full_sketch = (
        row.sketch for row in sorted(sketches_df.collect())
    )
    pair_df = create_local_df(
        spark, [(left_sketch, right_sketch)], "a array<long>, b array<long>"
    )
    assert (
        pair_df.select(sketches.merge(F.col("a"), F.col("b"))).first()[0] == full_sketch
    )
    merged = sketches.merge_sketches(sketches_df.filter("doc_id < 2"), F.lit("book"))
    assert sorted(row.hash for row in merged.collect()) == full_sketch


def test_short_text_sketches_are_distinct_and_merge_exactly(spark):
    docs = make_documents(spark, [(i, f"note number {i}") for i in range(200)])
    all_hashes = [
        row.sketch[0] for row in sorted(sketches.with_sketches(docs, scale=1).collect())
    ]
    sketches_df = sketches.with_sketches(docs)
    assert [row.sketch for row in sorted(sketches_df.collect())] == [
        [value] for value in all_hashes
    ]

    pairs = [sorted(all_hashes[i::100]) for i in range(100)]
    threshold = 2**63 // sketches.SCALE
    expected = [
        [value for value in pair if value < threshold] or pair[:1] for pair in pairs
    ]
    group_key = F.col("doc_id") % 100
    merged = sketches_df.groupBy(group_key).agg(
        sketches.merge(F.min("sketch"), F.max("sketch"))
    )
    assert sorted(merged.collect()) == list(enumerate(expected))
    group_hashes = sorted(sketches.merge_sketches(sketches_df, group_key).collect())
    assert group_hashes == [
        (i, value) for i, values in enumerate(expected) for value in values
    ]


def test_short_text_overlaps_edited_copy_and_is_contained_in_longer_text(spark):
    texts = [prose(i, 1, 20) for i in range(100)]
    rows = [(t, f"{t.rsplit(' ', 4)[0]} and so on", f"{t} {prose(100)}") for t in texts]
    original, edited, extended = (sketches.sketch(F.col(name)) for name in "abc")
    result = create_local_df(spark, rows, "a string, b string, c string").select(
        sketches.containment(original, edited) > 0,
        sketches.containment(original, extended),
    )
    assert result.collect() == [(True, 1)] * 100


def test_short_texts_are_similar_only_if_they_share_a_shingle(spark):
    assert compare(spark, "good morning", "see you soon", 2**20) == (0, 0, 0)
    assert compare(spark, "good morning", "Good  morning", 2**20) == (1, 1, 1)


def test_empty_sketches_match_only_each_other(spark):
    assert compare(spark, None, " ", 1) == (1, 1, 1)
    assert compare(spark, "", "some words", 1) == (0, 0, 0)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    sketches_df = sketches.with_sketches(
        add_conflicting_columns(make_documents(spark, rows)).repartition(2), scale=1
    )
    result = sketches_df.select("doc_id", F.size("sketch"), "shingles")
    assert is_native(get_executed_plan(result))
    assert to_multiset(result.collect()) == to_multiset(
        (i, len(reference_shingles(text)), "mine") for i, text in rows
    )
