"""Score documents with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import map_slices, offsets, iter_slices
from weirwatch.llm.chains import forward_backward, minimise
from weirwatch.llm.columns import with_struct_fields
from weirwatch.llm.line_features import LineFeatures
from weirwatch.session import cut_lineage

# Per-line features use about as much memory as the word features for 200 bytes of text.
_BYTES_PER_LINE = 200


@dataclass(frozen=True)
class TrainingParams:
    """CRF training hyperparameters.

    Whole labelled documents are sampled by hash, up to ``max_documents`` and ``max_bytes`` in
    total, counting 200 bytes of overhead per line. Documents larger than a tenth of ``max_bytes``
    are excluded. The penalties are L2 regularisation strengths.
    """

    max_documents: int = 5_000
    max_bytes: int = 16 * 2**20
    documents_per_chain: int = 4
    n_buckets: int = 2**16
    shape_penalty: float = 0.02
    ngram_penalty: float = 2.0
    max_steps: int = 80


@dataclass(frozen=True)
class LineModel:
    """CRF weights. Label 1 means good, and ``transitions[s, t]`` scores label s followed by t."""

    transitions: np.ndarray
    shape_weights: np.ndarray
    ngram_weights: np.ndarray

    @classmethod
    def from_vector(cls, weights: np.ndarray, n_buckets: int) -> LineModel:
        return cls(
            weights[:4].reshape(2, 2), weights[4:-n_buckets], weights[-n_buckets:]
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-line marginals and their mean weighted by line length."""
        features = LineFeatures.of(texts, len(self.ngram_weights))
        log_odds = features.log_odds(self.shape_weights, self.ngram_weights)
        marginals = forward_backward(
            log_odds, self.transitions, features.is_first
        ).marginals.clip(0, 1)
        sum_by_text = partial(np.bincount, features.owners, minlength=len(texts))
        score = sum_by_text(marginals * features.lengths) / np.maximum(
            sum_by_text(features.lengths), 1
        )
        line_scores = pa.ListArray.from_arrays(offsets(sum_by_text()), marginals)
        return pa.StructArray.from_arrays(
            [line_scores, score], ["line_scores", "score"]
        )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()
) -> LineModel:
    """Fit the CRF by maximum likelihood to ``labels`` of (doc_id, quality); 1 is good, 0 is bad.

    Lines inherit their document's label. Each training chain concatenates several documents, so the
    model sees label transitions and learns to use a line's own features, not just its context.

    Rows with a null id, text or label, or with empty text, are ignored. Duplicate rows count once,
    and a document with conflicting labels is treated as bad. With no examples, all lines score 0.5.
    """
    sample = _sample_training_data(docs, labels, params)
    texts = sample["text"].combine_chunks()
    quality = sample["quality"].to_numpy()
    batches = []
    for chunk in iter_slices(texts):
        features = LineFeatures.of(
            texts[chunk], params.n_buckets, params.documents_per_chain
        )
        batches.append((features, quality[chunk][features.owners]))
    n_shapes = batches[0][0].shapes.shape[1]
    penalties = np.repeat(
        [params.shape_penalty, params.ngram_penalty], [4 + n_shapes, params.n_buckets]
    )
    # Precondition by the prior's standard deviation so that curvature is similar for all weights.
    prior_std = penalties**-0.5

    def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineModel.from_vector(scaled_weights * prior_std, params.n_buckets)
        losses, gradients = zip(
            *(_loss_and_gradient(model, *batch) for batch in batches)
        )
        return (
            sum(losses) + scaled_weights @ scaled_weights / 2,
            sum(gradients) * prior_std + scaled_weights,
        )

    solution = minimise(objective, np.zeros(len(prior_std)), params.max_steps)
    return LineModel.from_vector(solution * prior_std, params.n_buckets)


def classify(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """Add line_scores, score and predicted columns, without a shuffle.

    line_scores holds each line's probability of being good, and score is their mean weighted by
    non-whitespace character count. predicted is 1 if score is at least ``threshold``, else 0.

    Texts are never truncated. Null, empty or blank text scores 0. Scores depend only on the text,
    so duplicate rows are preserved and get the same score.
    """

    @F.arrow_udf("line_scores array<double>, score double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_slices(model.assess, texts)

    scored_df = with_struct_fields(docs, score_texts("text")).withColumn(
        "score", F.round("score", 9)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, params: TrainingParams
) -> pa.Table:
    """Sample training texts and labels in hash order, independent of partitioning and row order."""
    sampled_labels_df = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(params.max_documents)
    )
    size = F.octet_length("text") + _BYTES_PER_LINE * F.size(
        F.split("text", "\n")
    ).cast("long")
    candidates_df = cut_lineage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select(
            F.xxhash64("doc_id", "text").alias("ticket"),
            "text",
            "quality",
            size.alias("size"),
        )
        .distinct()
    ).filter((F.col("text") != "") & (F.col("size") <= params.max_bytes // 10))
    sizes_df = (
        candidates_df.select("ticket", "size")
        .orderBy("ticket")
        .limit(params.max_documents)
    )
    n_within_budget = (
        np.cumsum([row.size for row in sizes_df.collect()]) <= params.max_bytes
    ).sum()
    return candidates_df.orderBy("ticket").limit(int(n_within_budget)).toArrow()


def _loss_and_gradient(
    model: LineModel, features: LineFeatures, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the line labels and its gradient."""
    log_odds = features.log_odds(model.shape_weights, model.ngram_weights)
    posterior = forward_backward(log_odds, model.transitions, features.is_first)
    transition_ids = (2 * np.roll(labels, 1) + labels)[~features.is_first]
    observed_counts = np.bincount(transition_ids, minlength=4)
    loss = (
        posterior.log_partition
        - log_odds @ labels
        - model.transitions.ravel() @ observed_counts
    )
    feature_gradients = features.feature_sums(
        posterior.marginals - labels, len(model.ngram_weights)
    )
    return loss, np.concatenate(
        [posterior.transitions.ravel() - observed_counts, *feature_gradients]
    )
