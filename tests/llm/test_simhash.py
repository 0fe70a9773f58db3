"""Test SimHash fingerprints, covering masks and near-duplicate groups against brute force."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
    split_words,
)
from weirwatch.llm import simhash
from weirwatch.session import create_local_df


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_close_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("agreed", [0, 0x0F0F_3333_5555_00FF])
def test_every_difference_within_radius_is_disjoint_from_some_mask(radius, agreed):
    masks = np.array(simhash.covering_masks(radius, agreed)).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in itertools.combinations(free_bits, radius)], np.uint64
    )
    assert len(masks) == 2 ** (radius + 1) - 1
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 64 - len(free_bits) / 2


@pytest.mark.parametrize("max_bucket", [40, 1024])
def test_dense_cluster_components_match_brute_force_for_any_bucket_size(
    spark, max_bucket
):
    rng = random.Random(0)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(3, 7)))
        for _ in range(900)
    ]
    fingerprints = {-12345 ^ mask for mask in flip_masks} | {
        rng.getrandbits(63) for _ in range(100)
    }
    df = create_local_df(spark, zip([*fingerprints, *fingerprints]), "fingerprint long")
    edges = simhash.link_fingerprints(
        df, simhash.SimilarityParams(max_bucket=max_bucket)
    ).collect()
    expected = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert reference_components(fingerprints, edges) == expected
    assert 200 < len(set(expected.values())) < 900


@pytest.fixture(scope="module")
def rows():
    base_words = split_words(prose(0, n_lines=60))
    near_duplicates = [
        " ".join(base_words[: 900 - 5 * i]).upper().lower() for i in range(40)
    ]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(near_duplicates, 100),
        *((i, prose(i % 5)) for i in range(200, 300)),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, find_close_pairs(set(fingerprints)))
    rows_with_id = [(i, fp) for (i, _), fp in zip(rows, fingerprints) if i is not None]
    return [
        (
            i,
            fp,
            min(
                (j for j, other_fp in rows_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for (i, _), fp in zip(rows, fingerprints)
    ]


def test_groups_duplicates_near_duplicates_and_edge_case_rows(spark, rows, expected):
    result = simhash.group_near_duplicates(
        add_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert to_multiset(
        (i, fp % 2**64, group_id) for i, fp, group_id in result
    ) == to_multiset(expected)
    assert len({fp for _, fp, group_id in expected if group_id == 100}) > 1


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = add_conflicting_columns(make_documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    representatives = {(i, fp) for i, fp, group_id in expected if i == group_id}
    assert to_multiset(deduplicated.select("doc_id", "key").collect()) == to_multiset(
        (i, "mine") for i, _ in representatives
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
