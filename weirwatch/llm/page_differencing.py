"""Extract the main text of web pages by diffing each against neighbouring pages of the same site.

Pages adjacent in URL order share a template. Their text lines are aligned by longest common
subsequence (LCS) and the shared lines are removed. Markup covers the cases a diff cannot: adverts,
comments and menus that vary between pages are also removed, and paragraphs marked up as an article
are kept even if the next article repeats them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import offsets
from weirwatch.llm.columns import null_to_empty
from weirwatch.llm.groups import with_neighbours_of_other_kind
from weirwatch.llm.html_lines import FURNITURE, PROSE, extract_text_lines

# Captures the host (without user or port) and the path (with the query but not the fragment).
_URL = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_COMPARISON_COLUMNS = ("key", "lines")
_LINES_TYPE = pa.struct({"lines": pa.list_(pa.string()), "roles": pa.list_(pa.int8())})
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "n_shared": pa.int32(), "n_furniture": pa.int32()}
)


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Return page_id, url and the main ``text`` for each row of (page_id, url, html).

    Retained text blocks are joined by ``separator``. n_lines counts all of the page's blocks,
    n_shared those removed by the diff, and n_furniture those then removed as boilerplate by markup.

    A page's content is the lines not marked up as boilerplate. Its neighbours are the previous and
    next pages in path order with the same host and different content, skipping any number of
    duplicates. It is diffed against the neighbour that shares the most path segments; on a tie, a
    line must appear in both to be removed. A neighbour with a superset of the page's content is
    ignored, since the diff would leave nothing. Pages with no host or no usable neighbour fall back
    to markup alone. Null or empty HTML yields empty text, pages are never truncated, identical URLs
    are ordered by page_id, and duplicate rows are preserved.

    Only the visible text is shuffled, once, and a large host is split like any other URL range.
    Pages are parsed twice, first to detect duplicates, to avoid persisting their text.
    """

    @F.arrow_udf("lines array<string>, roles array<tinyint>")
    def parse_html(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_lines(html.as_py() or "") for html in documents], _LINES_TYPE
        )

    @F.arrow_udf("text string, n_shared int, n_furniture int")
    def remove_boilerplate(
        page_batch: pa.Array, roles: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        rows = zip(page_batch, roles, neighbours)
        return pa.array(
            [_extract_page_text(*(x.as_py() for x in row), separator) for row in rows],
            _EXTRACTION_TYPE,
        )

    host = F.lower(F.regexp_extract(null_to_empty("url"), _URL, 1))
    path = F.regexp_extract(null_to_empty("url"), _URL, 2)
    sort_key = F.concat_ws(
        "\0", host, path, F.col("page_id").cast("string"), F.hex(F.hash("url"))
    )
    parsed_df = pages.select(
        "page_id", "url", sort_key.alias("key"), parse_html("html").alias("parsed")
    )
    content = F.filter(
        "parsed.lines", lambda _, i: F.col("parsed.roles")[i] != FURNITURE
    )
    hashed_df = parsed_df.select(
        "page_id", "url", "key", "parsed.*", F.xxhash64(content).alias("digest")
    )
    with_neighbours_df = with_neighbours_of_other_kind(
        hashed_df, "key", "digest", _COMPARISON_COLUMNS
    )
    neighbours = F.array_compact(F.array("previous", "following"))
    extraction = remove_boilerplate(F.struct(*_COMPARISON_COLUMNS), "roles", neighbours)
    extracted_df = with_neighbours_df.withColumn("found", extraction)
    return extracted_df.select(
        "page_id", "url", "found.*", F.size("lines").alias("n_lines")
    )


def find_shared_lines(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in ``lines`` of a longest common subsequence with ``other_lines``."""
    codes = {line: code for code, line in enumerate(set(lines) & set(other_lines))}
    indices = [i for i, line in enumerate(lines) if line in codes]
    left = np.array([codes[lines[i]] for i in indices], np.int32)
    right = np.array([codes[line] for line in other_lines if line in codes], np.int32)
    return {indices[match_idx] for match_idx in _hirschberg_align(left, right, 0)}


def _hirschberg_align(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    """Yield the LCS indices in ``left``, shifted by ``offset``.

    Strips the common prefix and suffix, then applies Hirschberg's linear-space algorithm.
    """
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    yield from range(offset + len(left) - suffix_len, offset + len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    offset += prefix_len
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        split = int(np.argmax(forward + backward))
        yield from _hirschberg_align(left[:mid], right[:split], offset)
        yield from _hirschberg_align(left[mid:], right[split:], offset + mid)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``.

    A bit vector marks the prefixes where that length does not increase (Crochemore et al., 2001).
    """
    bit_vector = mask = (1 << len(right)) - 1
    for code in left:
        matched = bit_vector & int.from_bytes(
            np.packbits(right == code, bitorder="little"), "little"
        )
        bit_vector = (bit_vector + matched | bit_vector - matched) & mask
    increments = np.frombuffer(
        (bit_vector ^ mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return offsets(np.unpackbits(increments, count=len(right), bitorder="little"))


def _get_url_segments(page: dict) -> list[str]:
    """Return the page's host followed by the directory segments of its path."""
    host, path, *_ = page["key"].split("\0")
    return [host, *path.partition("?")[0].strip("/").split("/")[:-1]]


def _find_template_lines(
    page: dict, content_indices: set[int], neighbours: list[dict]
) -> set[int]:
    """Return the indices of the lines a page shares with its nearest neighbours."""
    segments = _get_url_segments(page)
    shared_by_depth = {}
    for neighbour in neighbours if segments[0] else []:
        if common_depth := len(
            os.path.commonprefix([segments, _get_url_segments(neighbour)])
        ):
            shared_indices = find_shared_lines(page["lines"], neighbour["lines"])
            if not shared_indices >= content_indices:
                shared_by_depth.setdefault(common_depth, []).append(shared_indices)
    return (
        set.intersection(*shared_by_depth[max(shared_by_depth)])
        if shared_by_depth
        else set()
    )


def _extract_page_text(
    page: dict, roles: list[int], neighbours: list[dict], separator: str
) -> tuple:
    content_indices = {i for i, role in enumerate(roles) if role != FURNITURE}
    template_indices = {
        i
        for i in _find_template_lines(page, content_indices, neighbours)
        if roles[i] != PROSE
    }
    main_lines = [page["lines"][i] for i in sorted(content_indices - template_indices)]
    return (
        separator.join(main_lines),
        len(template_indices),
        len(roles) - len(template_indices) - len(main_lines),
    )
