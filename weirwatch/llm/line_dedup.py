"""Remove chunks of lines that the corpus already has, with built-in functions only.

A rolling hash of line hashes decides where the boundaries lie, with a chance that grows with the
length of the lines it spans. Chunks of short lines therefore have many, and chunks of paragraphs
few. A boundary depends on the lines beside it alone, so a shared passage has the same ones wherever
it stands, and a later copy loses everything between the first and the last of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.columns import document_key, let, unpack_fields
from weirwatch.llm.groups import find_duplicate_occurrences


@dataclass(frozen=True)
class ChunkingParams:
    """The rolling hash spans ``window_lines``, and marks a boundary about every ``spacing_bytes``.

    A chunk has at least ``min_lines`` lines. A line of more than ``passage_words`` words is a whole
    unwrapped paragraph, and so also counts as a chunk by itself.
    """

    window_lines: int = 2
    spacing_bytes: int = 64
    min_lines: int = 2
    passage_words: int = 50

    def __post_init__(self) -> None:
        if not 1 <= self.window_lines <= 64 or self.min_lines < 2:
            raise ValueError(
                "need a window of 1 to 64 lines, and min_lines of 2 or more"
            )
        if self.spacing_bytes < 1 or self.passage_words < 1:
            raise ValueError("spacing_bytes and passage_words must be positive")


def chunks(lines: Column, chunking: ChunkingParams = ChunkingParams()) -> Column:
    """The (first_line, n_lines) of the chunks that cover a non-empty array of lines.

    A chunk runs from a boundary to the first one at least ``min_lines`` on. A boundary that it
    passes over starts a chunk too; dropping it would make later chunks depend on earlier lines.
    Likewise every boundary ends a chunk, from the nearest one at least ``min_lines`` back. So the
    last line of a passage or a text is also in a chunk without whatever follows it.
    """

    def digest(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"), (F.octet_length(line) + 1).alias("bytes")
        )

    def boundaries(digests: Column) -> Column:
        n_lines = F.size(digests)

        def is_boundary(line: Column) -> Column:
            window = [
                F.get(digests, line - age) for age in range(chunking.window_lines)
            ]
            return (
                (line == 0)
                | (line == n_lines)
                | _is_chunk_boundary(window, chunking.spacing_bytes)
            )

        return F.filter(F.sequence(F.lit(0), n_lines), is_boundary)

    def spans(cuts: Column) -> Column:
        enough = F.least(F.lit(chunking.min_lines), F.element_at(cuts, -1))

        def between(i: Column, j: Column) -> Column:
            start, end = cuts[i], F.get(cuts, j)
            trimmed = F.least(F.get(cuts, j - 1) - start, end - F.get(cuts, i + 1))
            chunk = F.struct(start.alias("first_line"), (end - start).alias("n_lines"))
            return F.when((end - start >= enough) & (trimmed < enough), chunk)

        def starting_at(i: Column) -> Column:
            return F.array(
                *(between(i, i + 1 + ahead) for ahead in range(chunking.min_lines))
            )

        starts = F.sequence(F.lit(0), F.size(cuts) - 2)
        return F.array_compact(F.flatten(F.transform(starts, starting_at)))

    return let(let(F.transform(lines, digest), boundaries), spans)


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingParams = ChunkingParams()
) -> DataFrame:
    """Rewrite ``text`` without the chunks that stand earlier in the corpus, byte for byte.

    Earlier means in a document with a smaller id, null ids last, or higher up in the same text.
    ``removed_chunks`` lists what went, as (first_line, n_lines) of the original text. The first
    appearance of any line in the corpus always stays.

    Every row is returned; one that loses all its lines has an empty text. Null texts, texts too
    short for a chunk and blank chunks stay as they are. Rows with the same id and text are one
    document and get the same result; different texts with one id are ordered by their hash.
    Work is linear in a text's length.

    Hashes find the suspects, and only suspects are compared. A task sends each suspect's bytes
    once, however many copies it reads. Whole documents are shuffled once.
    """
    # Columns cannot be pruned out of this array, so all joins below read the same shuffle.
    keyed = docs.select(
        document_key().alias("key"), F.array(F.struct("*")).alias("packed")
    )
    row = F.element_at("packed", 1)

    texts = docs.select(document_key().alias("key"), "text")
    hashed = texts.select("key", _hash_chunks(F.col("text"), chunking))
    suspects = _group_by_document(find_duplicate_occurrences(_to_occurrences(hashed)))
    quoted = keyed.join(suspects, "key").select(
        "key", _extract_chunk_texts(row["text"], F.col("chunks"))
    )
    earliest = (
        _to_occurrences(quoted).groupBy("value").agg(F.min("place").alias("place"))
    )
    originals = _group_by_document(earliest).withColumnRenamed("chunks", "originals")
    judged = keyed.join(suspects, "key", "left").join(originals, "key", "left")

    removed = F.array_except("chunks", F.coalesce("originals", F.array()))
    results = {
        "text": F.when(removed.isNull(), row["text"]).otherwise(
            _remove_chunks(row["text"], removed)
        ),
        "removed_chunks": F.coalesce(removed, F.array()),
    }
    return judged.select(unpack_fields(row, docs.columns, results))


def _is_chunk_boundary(window: list[Column], spacing_bytes: int) -> Column:
    """Whether the rolling hash of some lines' digests, newest first, falls within their bytes."""
    turned = (
        _rotate_left(F.coalesce(line["hash"], F.lit(0)), age)
        for age, line in enumerate(window)
    )
    rolling = reduce(lambda a, b: a.bitwiseXOR(b), turned)
    n_bytes = sum(F.coalesce(line["bytes"], F.lit(0)) for line in window)
    return F.pmod(rolling, F.lit(spacing_bytes * len(window))) < n_bytes


def _rotate_left(bits: Column, by: int) -> Column:
    return (
        F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))
        if by
        else bits
    )


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk["first_line"], chunk["first_line"] + chunk["n_lines"] - 1)


def _join_lines(lines: Column, numbers: Column) -> Column:
    return F.concat_ws("\n", F.transform(numbers, lambda number: lines[number]))


def _chunk_with_text(lines: Column, chunk: Column) -> Column:
    return F.struct(
        chunk.alias("chunk"), _join_lines(lines, _line_numbers(chunk)).alias("value")
    )


def _chunk_hash(content: Column) -> Column:
    return F.xxhash64(content)


def _removable_chunks(lines: Column, chunking: ChunkingParams) -> Column:
    """The lines that are paragraphs, and the chunks of enough lines that hold anything else."""

    def alone(is_paragraph: Column, line: Column) -> Column:
        return F.when(
            is_paragraph, F.struct(line.alias("first_line"), F.lit(1).alias("n_lines"))
        )

    def listed(are_paragraphs: Column) -> Column:
        def is_needed(chunk: Column) -> Column:
            own = F.slice(are_paragraphs, chunk["first_line"] + 1, chunk["n_lines"])
            return (chunk["n_lines"] >= chunking.min_lines) & F.array_contains(
                own, False
            )

        paragraphs = F.array_compact(F.transform(are_paragraphs, alone))
        return F.concat(paragraphs, F.filter(chunks(lines, chunking), is_needed))

    enough_words = rf"^\s*+(?:\S++\s++){{{chunking.passage_words}}}+\S"
    return let(F.transform(lines, lambda line: line.rlike(enough_words)), listed)


def _hash_chunks(text: Column, chunking: ChunkingParams) -> Column:
    """Rows of (chunk, value): the removable chunks of a text, each with its hash."""

    def hashed(lines: Column) -> Column:
        quotes = F.transform(
            _removable_chunks(lines, chunking),
            lambda chunk: _chunk_with_text(lines, chunk),
        )
        return F.transform(
            F.filter(
                quotes,
                lambda quote: F.ltrim(quote["value"], F.lit(" \t\n\v\f\r")) != "",
            ),
            lambda quote: quote.withField("value", _chunk_hash(quote["value"])),
        )

    return F.inline(F.when(text.isNotNull(), let(F.split(text, "\n"), hashed)))


def _extract_chunk_texts(text: Column, wanted: Column) -> Column:
    """Rows of (chunk, value): the wanted chunks of a text, each with its content."""
    return F.inline(
        let(
            F.split(text, "\n"),
            lambda lines: F.transform(wanted, lambda c: _chunk_with_text(lines, c)),
        )
    )


def _to_occurrences(found: DataFrame) -> DataFrame:
    return found.select("value", F.struct("key", "chunk").alias("place"))


def _group_by_document(places: DataFrame) -> DataFrame:
    listed = F.sort_array(F.collect_set("place.chunk")).alias("chunks")
    return places.groupBy(F.col("place.key").alias("key")).agg(listed)


def _remove_chunks(text: Column, removed: Column) -> Column:
    def rest(lines: Column) -> Column:
        gone = F.flatten(F.transform(removed, _line_numbers))
        return _join_lines(
            lines, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        )

    return let(F.split(text, "\n"), rest)
