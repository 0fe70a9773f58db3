"""Test word statistics against brute force, and likelihood-ratio filtering on synthetic text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
    spoiled,
    split_words,
)
from weirwatch.llm import quality_rules
from weirwatch.llm.batches import TokenizedTexts

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None, window: int = 8) -> list[int]:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
    ngram_counts = Counter(ngrams)
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(window)
            }
        ),
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aé# \n\r\u00a0", max_size=60), max_size=5),
    st.sampled_from([1, 3, 8]),
)
def test_counts_match_brute_force(texts, window):
    texts = [text * 2 for text in texts]
    result = quality_rules._compute_metrics(
        np.zeros(4), window, pa.array(texts, pa.string())
    ).to_pylist()
    assert [[row[name] for name in COUNT_COLUMNS] for row in result] == [
        reference_counts(t, window) for t in texts
    ]


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    texts = [prose(0), prose(1), spoiled(2)]
    corpus = make_documents(spark, enumerate(texts))
    ratios = quality_rules.fit_log_ratios(
        corpus.where("doc_id < 2"), corpus, 64, prior_count=1
    )
    buckets = [
        TokenizedTexts.of(pa.array([text])).ngram_buckets(64).ravel() for text in texts
    ]
    trusted, raw = (
        np.bincount(np.concatenate(subset), minlength=64)
        for subset in (buckets[:2], buckets)
    )
    trusted, raw = trusted + 1, raw + raw.sum() / trusted.sum()
    np.testing.assert_allclose(
        ratios, np.log(trusted / trusted.sum() / (raw / raw.sum())), atol=1e-12
    )
    result = sorted(quality_rules.apply_rules(corpus, ratios).collect())
    assert [row.log_ratio for row in result] == pytest.approx(
        [ratios[b].mean() for b in buckets]
    )


def test_keeps_unseen_prose_and_drops_low_quality_text_regardless_of_partitioning(
    spark,
):
    corpus = make_documents(
        spark, [(i, prose(i) if i < 900 else spoiled(i)) for i in range(1_200)]
    )
    trusted = corpus.where("doc_id < 500")
    ratios = quality_rules.fit_log_ratios(trusted, corpus)
    np.testing.assert_equal(
        ratios, quality_rules.fit_log_ratios(trusted, corpus.repartition(3))
    )
    scored = quality_rules.apply_rules(corpus, ratios).toPandas()
    assert not scored.base_failed.any()
    assert (scored.kept == (scored.doc_id < 900)).all()


def test_keeps_heavily_duplicated_high_quality_text(spark):
    near_duplicates = [
        " ".join([*split_words(prose(-2, 9)), *split_words(prose(i, 1, 9))])
        for i in range(2_000, 2_600)
    ]
    texts = [
        *map(prose, range(900)),
        *map(spoiled, range(300)),
        *[prose(5_000)] * 600,
        *near_duplicates,
    ]
    corpus = make_documents(spark, enumerate(texts))
    ratios = quality_rules.fit_log_ratios(
        corpus.where("doc_id BETWEEN 10 AND 500"), corpus
    )
    scored = quality_rules.apply_rules(corpus, ratios).toPandas()
    assert (scored.kept != scored.doc_id.between(900, 1_199)).all()


def test_base_rule_thresholds_are_inclusive(spark):
    unique_words = [f"w{i}" for i in range(42)]
    phrase = list("abcdefghi")
    texts = [
        unique_words[:19],
        unique_words[:20],
        phrase + unique_words + phrase,
        phrase + unique_words[:41] + phrase,
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    threshold_args = np.full(4, -0.25), quality_rules.QualityRules(min_log_ratio=-0.25)
    result = sorted(quality_rules.apply_rules(docs, *threshold_args).collect())
    assert [row.kept for row in result] == [False, True, True, False]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs = add_conflicting_columns(make_documents(spark, rows))
    scored = quality_rules.apply_rules(
        docs, quality_rules.fit_log_ratios(docs.limit(0), docs)
    )
    assert scored.columns[: len(docs.columns)] == docs.columns
    expected = [
        (i, *reference_counts(text), 0.0, len(split_words(text)) >= 20, "mine")
        for i, text in rows
    ]
    result = scored.select("doc_id", *COUNT_COLUMNS, "log_ratio", "kept", "row")
    assert to_multiset(result.collect()) == to_multiset(expected)
