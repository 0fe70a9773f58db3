"""Test detection of license notices in synthetic text against an exhaustive scan."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_documents,
    get_executed_plan,
    is_native,
    prose,
)
from weirwatch.llm.license_scan import MatchingParams, scan_licenses
from weirwatch.llm.license_templates import TEMPLATES

MIT = TEMPLATES["MIT"][1]


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def containment(template: str, text: str) -> float:
    template_shingles, text_shingles = (
        set(zip(w, w[1:], w[2:])) for w in (tokenize(template), tokenize(text))
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


def scan_texts(spark, texts, *options):
    return sorted(
        scan_licenses(make_documents(spark, enumerate(texts)), *options).collect()
    )


def test_each_template_matches_only_its_license_at_every_offset(spark):
    cases = [
        (name, offset, template)
        for name, templates in TEMPLATES.items()
        for template in templates
        for offset in range(6)
    ]
    texts = [
        f"{'pad ' * offset}{text.upper()} {prose(offset, offset % 2)}"
        for _, offset, text in cases
    ]
    for row, (name, offset, template) in zip(
        scan_texts(spark, texts), cases, strict=True
    ):
        assert row.licenses == [name]
        assert (offset, offset + len(tokenize(template)) - 1, name, 1.0) in row.matches


def test_edited_notices_match_exactly_when_containment_meets_threshold(spark):
    texts = []
    for seed in range(200):
        tokens = tokenize(MIT)
        for position in random.Random(seed).sample(range(len(tokens)), seed % 9):
            tokens[position] = "edited"
        texts.append(f"{prose(seed)} {' '.join(tokens)} {prose(-seed)}")
    scores = [containment(MIT, text) for text in texts]
    actual = [
        [match.containment for match in row.matches]
        for row in scan_texts(spark, texts, {"MIT": [MIT]})
    ]
    assert actual == [[score] if score >= 0.8 else [] for score in scores]
    assert 50 < sum(map(len, actual)) < 150


def test_ignores_scattered_words_and_detects_multiple_notices(spark):
    split_notice = f"{MIT[:200]} {prose(1, 40)} {MIT[200:]}"
    two_notices = f"Released under the MIT License.\n{prose(2)}\nAll rights reserved."
    assert [
        row.licenses
        for row in scan_texts(
            spark, [split_notice, "rights are all reserved", two_notices]
        )
    ] == [
        [],
        [],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
    ]


@pytest.mark.parametrize(
    "matching", [MatchingParams(), MatchingParams(rows_per_band=2, window=4, stride=2)]
)
def test_lsh_bands_bound_false_negative_rate(spark, matching):
    for n_shingles in range(1, 300):
        collision_prob = matching.least_similarity(n_shingles) ** matching.rows_per_band
        assert (1 - collision_prob) ** matching.bands_for(
            n_shingles
        ) <= matching.max_miss
    minimal_templates = {f"L{i}": [f"a{i} b{i} c{i}"] for i in range(500)}
    texts = [
        f"{prose(i, 1, 8 + i % 4)} {template} {prose(-i, 1)}"
        for i, (template,) in enumerate(minimal_templates.values())
    ]
    actual = scan_texts(spark, texts, minimal_templates, matching)
    assert sum(row.licenses == [f"L{row.doc_id}"] for row in actual) >= 498


def test_scans_edge_case_rows_natively_in_one_codegen_stage(spark):
    notice_rows = [
        (None, "All rights reserved"),
        (9, f"{EDGE_CASE_ROWS[-1][1]} under the MIT license"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + notice_rows)
    ).repartition(2)
    result_df = scan_licenses(docs)
    plan = get_executed_plan(result_df)
    expected = {i: [] for i, _ in EDGE_CASE_ROWS} | {
        None: ["LicenseRef-All-Rights-Reserved"],
        9: ["MIT"],
    }
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert is_native(plan)
    codegen_ids = re.findall(
        r"(\S+) (?:Generate explode.*\[doc_id|BroadcastHashJoin \[(?:band|templ))", plan
    )
    assert (
        len(codegen_ids) == 4
        and len(set(codegen_ids)) == 1
        and codegen_ids[0].startswith("*")
    )
    assert scan_licenses(docs.limit(0)).collect() == []
