"""Test linear-chain inference against brute force, and the classifier on synthetic holdout data."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
    spoiled,
    split_words,
)
from weirwatch.llm import chains, quality_classifier
from weirwatch.llm.line_features import LineFeatures
from weirwatch.llm.quality_classifier import (
    LineModel,
    TrainingParams,
    classify,
    fit_line_model,
)
from weirwatch.session import create_local_df

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, (prose if i % 4 else spoiled)(i, 1 + i % 7)) for i in range(400)]
    return make_documents(spark, rows)


@pytest.fixture(scope="module")
def labels(spark):
    return create_local_df(
        spark, [(i, int(i % 4 > 0)) for i in range(200)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus, labels):
    return fit_line_model(corpus, labels)


@pytest.mark.parametrize("starts", [[0], [0, 1, 6], list(range(9))])
def test_forward_backward_matches_brute_force(starts):
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 3, 9)
    transitions = rng.normal(0, 2, (2, 2))
    is_first = np.isin(np.arange(9), starts)
    paths = np.array(list(itertools.product([0, 1], repeat=9)))
    transition_ids = (2 * np.roll(paths, 1, axis=1) + paths)[:, ~is_first]
    weights = np.exp(paths @ log_odds + transitions.ravel()[transition_ids].sum(axis=1))
    result = chains.forward_backward(log_odds, transitions, is_first)
    assert result.log_partition == pytest.approx(np.log(weights.sum()))
    np.testing.assert_allclose(result.marginals, weights @ paths / weights.sum())
    expected = [
        weights @ (transition_ids == i).sum(axis=1) / weights.sum() for i in range(4)
    ]
    np.testing.assert_allclose(result.transitions.ravel(), expected)


def test_forward_backward_is_stable_on_long_chain_with_extreme_log_odds():
    log_odds = np.resize([5_000.0, -5_000.0], 50_000)
    result = chains.forward_backward(log_odds, 4 * np.eye(2), np.arange(50_000) == 0)
    np.testing.assert_allclose(result.marginals, log_odds > 0, atol=1e-9)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = LineFeatures.of(
        pa.array([prose(1), "", spoiled(2)]), 16, texts_per_chain=2
    )
    labels = rng.integers(0, 2, len(features.owners))
    point, direction = rng.normal(0, 0.3, (2, 4 + features.shapes.shape[1] + 16))

    def evaluate(weights):
        return quality_classifier._loss_and_gradient(
            LineModel.from_vector(weights, 16), features, labels
        )

    slope = (
        evaluate(point + 1e-6 * direction)[0] - evaluate(point - 1e-6 * direction)[0]
    ) / 2e-6
    assert evaluate(point)[1] @ direction == pytest.approx(slope, rel=1e-5)


def test_classifies_holdout_documents(corpus, model):
    result = classify(corpus.where("doc_id >= 200"), model).toPandas()
    assert (result.predicted == (result.doc_id % 4 > 0)).all()


def test_scores_mixed_quality_document_per_line(spark, model):
    text = "\n".join([prose(900, 5), spoiled(901, 4), prose(902, 5)])
    (result,) = classify(make_documents(spark, [(1, text)]), model).collect()
    assert [round(score) for score in result.line_scores] == [1] * 5 + [0] * 4 + [1] * 5
    lengths = [sum(map(len, split_words(line))) for line in text.split("\n")]
    assert result.score == pytest.approx(
        np.average(result.line_scores, weights=lengths)
    )


def test_sample_is_bounded_and_unaffected_by_duplicates_or_partitioning(corpus, labels):
    params = TrainingParams(max_documents=50, max_bytes=30_000)
    sample = quality_classifier._sample_training_data(corpus, labels, params)
    assert 10 < len(sample) < 50 and sum(sample["size"].to_pylist()) <= 30_000
    duplicated_inputs = corpus.union(corpus).repartition(5), labels.union(labels)
    assert sample.equals(
        quality_classifier._sample_training_data(*duplicated_inputs, params)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_unusable_labels(spark, rows):
    docs = add_conflicting_columns(make_documents(spark, rows))
    unusable_labels = create_local_df(
        spark, [(1, 0), (2, 0), (6, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    scored = classify(
        docs, fit_line_model(docs, add_conflicting_columns(unusable_labels))
    )
    expected = [
        (i, 0.5 * bool(split_words(text)), int(bool(split_words(text))), "mine")
        for i, text in rows
    ]
    assert to_multiset(
        scored.select("doc_id", "score", "predicted", "row").collect()
    ) == to_multiset(expected)
