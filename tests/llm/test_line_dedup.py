"""Test content-defined chunking and chunk deduplication against a sequential reference."""

import random
from itertools import product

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
)
from weirwatch.llm import line_dedup
from weirwatch.llm.line_dedup import ChunkingParams, remove_repeated_chunks
from weirwatch.session import session_settings

PASSAGE = prose(0, n_lines=60, n_words=5)


def chunk_documents(docs, chunking=ChunkingParams()) -> list[dict[range, str]]:
    """Return a mapping from line range to chunk text for each document."""
    rows = docs.withColumn(
        "chunks", line_dedup.chunks(F.split("text", "\n"), chunking)
    ).collect()
    return [
        {
            range(i, i + n): "\n".join(row.text.split("\n")[i : i + n])
            for i, n in row.chunks
        }
        for row in sorted(rows)
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingParams(), ChunkingParams(window_lines=3, spacing_bytes=96, min_lines=4)],
)
def test_chunks_cover_all_lines_and_are_shift_invariant(spark, chunking):
    texts = [
        PASSAGE,
        *(f"{prose(n, n)}\n{PASSAGE}\n{prose(-n, n)}" for n in range(1, 6)),
    ]
    original, *shifted = doc_chunks = chunk_documents(
        make_documents(spark, enumerate(texts)), chunking
    )
    for text, chunks in zip(texts, doc_chunks):
        assert set().union(*chunks) == set(range(text.count("\n") + 1))
        assert min(map(len, chunks)) >= chunking.min_lines
    interior_chunks = {
        chunk
        for lines, chunk in original.items()
        if lines.start > 1 and lines.stop < 60
    }
    assert len(interior_chunks) > 5
    assert all(interior_chunks <= set(chunks.values()) for chunks in shifted)


def test_boundary_byte_spacing_is_independent_of_line_length(spark):
    texts = [prose(n_words, 12_000 // n_words, n_words) for n_words in (3, 8, 20)]
    doc_chunks = chunk_documents(
        make_documents(spark, enumerate(texts)), ChunkingParams(spacing_bytes=256)
    )
    spacings = [
        len(text.encode()) / len(chunks) for text, chunks in zip(texts, doc_chunks)
    ]
    assert spacings == pytest.approx([256] * 3, rel=0.2)


@pytest.mark.parametrize(
    "chunking", [ChunkingParams(), ChunkingParams(spacing_bytes=4)]
)
@pytest.mark.parametrize("all_hashes_collide", [False, True])
def test_deduplication_matches_sequential_reference(
    spark, monkeypatch, all_hashes_collide, chunking
):
    if all_hashes_collide:
        monkeypatch.setattr(line_dedup, "_chunk_hash", lambda _: F.lit(0))
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices(["a", "A", "a ", "b", ""], k=i % 14)) for i in range(200)
    ]
    docs = make_documents(spark, enumerate([*texts, *[PASSAGE] * 100]))
    seen, expected = set(), []
    for chunks, row in zip(chunk_documents(docs, chunking), sorted(docs.collect())):
        removed_ranges = []
        for lines, chunk in chunks.items():
            if chunk in seen and len(lines) > 1 and chunk.strip():
                removed_ranges.append(lines)
            seen.add(chunk)
        remaining_lines = (
            line
            for i, line in enumerate(row.text.split("\n"))
            if i not in set().union(*removed_ranges)
        )
        expected.append(("\n".join(remaining_lines), len(removed_ranges)))
    actual = sorted(remove_repeated_chunks(docs.repartition(5), chunking).collect())
    assert [(row.text, len(row.removed_chunks)) for row in actual] == expected
    assert [row.text for row in actual[200:]] == [PASSAGE, *[""] * 99]


def test_removes_most_of_short_duplicate_passage_and_keeps_surrounding_text(spark):
    texts = [
        [prose(i, 1 + i % 3), prose(1_000 + i // 2, 10), prose(2_000 + i)]
        for i in range(200)
    ]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    actual = sorted(remove_repeated_chunks(docs).collect())
    n_removed = []
    for row, (prefix, passage, suffix) in zip(actual, texts):
        assert row.text.startswith(prefix) and row.text.endswith(suffix)
        n_removed.append(sum(line not in row.text for line in passage.split("\n")))
    assert not any(n_removed[::2])
    assert sum(map(bool, n_removed)) >= 90 and sum(n_removed) > 500


@pytest.mark.parametrize(("n_lines", "n_words"), [(1, 51), (2, 30), (3, 30), (4, 60)])
def test_fully_removes_duplicate_passage_of_few_long_lines(spark, n_lines, n_words):
    passages = [prose(1_000 + i, n_lines, n_words) for i in range(40)]
    texts = [
        [prose(i, 2, 3), passages[i % 40], prose(2_000 + i, 2, 9)] for i in range(120)
    ]
    result_df = remove_repeated_chunks(
        make_documents(spark, enumerate(map("\n".join, texts)))
    )
    expected = [*texts[:40], *([prefix, suffix] for prefix, _, suffix in texts[40:])]
    assert [row.text for row in sorted(result_df.collect())] == list(
        map("\n".join, expected)
    )


@pytest.mark.parametrize(("n_lines", "min_lines"), [(2, 2), (3, 2), (3, 3)])
def test_fully_removes_duplicate_passage_regardless_of_trailing_line_count(
    spark, n_lines, min_lines
):
    texts, expected = [], []
    for i, (n_after_original, n_after_duplicate) in enumerate(
        product(range(3), repeat=2)
    ):
        passage = prose(1_000 + i, n_lines, 30)
        original = [
            prose(i, 2),
            passage,
            *prose(100 + i, n_after_original).splitlines(),
        ]
        prefix = prose(200 + i, 1)
        suffix = prose(300 + i, n_after_duplicate).splitlines()
        texts += [original, [prefix, passage, *suffix], original]
        expected += [original, [prefix, *suffix], []]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    result_df = remove_repeated_chunks(docs, ChunkingParams(min_lines=min_lines))
    assert [row.text for row in sorted(result_df.collect())] == list(
        map("\n".join, expected)
    )


@pytest.mark.parametrize("n_after", [1, 2])
def test_removes_long_last_line_with_preceding_short_lines(spark, n_after):
    passages = [
        f"{prose(i, 1, 30)}\nNote {i}\nSee {i}\n{prose(50 + i, 1, 30)}"
        for i in range(20)
    ]
    suffixes = [prose(100 + i, n_after) for i in range(40)]
    texts = [f"{passages[i % 20]}\n{suffix}" for i, suffix in enumerate(suffixes)]
    result_df = remove_repeated_chunks(make_documents(spark, enumerate(texts)))
    assert [row.text for row in sorted(result_df.collect())] == [
        *texts[:20],
        *suffixes[20:],
    ]


def test_keeps_duplicate_line_of_exactly_fifty_words(spark):
    rows = [
        (i, f"{prose(i)}\n  {prose(-99, 1, 50)} \t\n{prose(100 + i)}") for i in range(5)
    ]
    result_df = remove_repeated_chunks(make_documents(spark, rows))
    assert sorted(result_df.drop("removed_chunks").collect()) == rows


def test_keeps_isolated_duplicate_lines(spark):
    rows = [(i, f"Same heading\n{prose(i)}\nSame ending") for i in range(30)]
    result_df = remove_repeated_chunks(make_documents(spark, rows))
    assert sorted(result_df.drop("removed_chunks").collect()) == rows


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs = add_conflicting_columns(make_documents(spark, rows))
    result_df = remove_repeated_chunks(docs)
    assert result_df.columns == docs.columns
    expected = [(i, "" if i == 7 else text, "mine") for i, text in rows]
    assert to_multiset(
        result_df.select("doc_id", "text", "key").collect()
    ) == to_multiset(expected)


def test_plan_shuffles_documents_once_without_python_udfs(spark, folder):
    make_documents(spark, [(1, PASSAGE), (2, PASSAGE)]).withColumn(
        "lang", F.lit("x")
    ).write.parquet(f"{folder}/docs")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            remove_repeated_chunks(spark.read.parquet(f"{folder}/docs"))
        )
    assert is_native(plan)
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (2, 2)
