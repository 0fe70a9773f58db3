"""Filter documents by heuristic rules and by similarity to trusted text versus the raw corpus.

The trusted texts and the full corpus are each modelled as a multinomial over hashed unigrams and
bigrams (Xie et al., 2023). A document's score is the mean log-likelihood ratio of its n-grams.

A heavily duplicated text would skew the corpus distribution towards its own n-grams and be rejected
regardless of quality, so duplicates and near duplicates are downweighted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.llm.batches import (
    NGRAM_ORDERS,
    TokenizedTexts,
    map_slices,
    splitmix64_mix,
    iter_slices,
)
from weirwatch.llm.columns import null_to_empty, with_struct_fields
from weirwatch.session import run_concurrently

_SYMBOLS = b"#*$%&|<>"
_SHINGLE_WORDS, _MIN_HASHES, _CELLS = 5, 3, 2**16
# Fixed-point scale for weights. Integer weights make sums independent of summation order.
_FULL_WEIGHT = 2**16
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    log_ratio double"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A word is repeated if it is part of an n-gram of ``repeat_window`` words that occurs more than
    once in its text. ``min_log_ratio`` is in nats per n-gram. It is negative because a mostly good
    corpus differs little from the trusted texts, so good documents score near zero.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.2


def fit_log_ratios(
    trusted: DataFrame,
    corpus: DataFrame,
    n_buckets: int = 2**18,
    prior_count: float = 5.0,
) -> np.ndarray:
    """Estimate ``log(p_trusted / p_corpus)`` per hash bucket from all texts in both tables.

    Both distributions are smoothed with the same proportion of a uniform prior, equivalent to
    ``prior_count`` trusted n-grams per bucket, so rare buckets have little influence. If either
    table has no words, all log ratios are zero.
    """
    bucket_weights = _compute_bucket_weights(corpus)

    def count_ngrams(words: TokenizedTexts) -> np.ndarray:
        word_weights = bucket_weights[_assign_lsh_buckets(words)].min(axis=0)[
            words.owners
        ]
        return sum(
            np.bincount(row, word_weights, n_buckets)
            for row in words.ngram_buckets(n_buckets)
        )

    count_jobs = (
        partial(_aggregate_counts, docs, count_ngrams, n_buckets)
        for docs in (trusted, corpus)
    )
    trusted_counts, corpus_counts = np.divide(
        run_concurrently(corpus.sparkSession, *count_jobs), _FULL_WEIGHT
    )
    if not trusted_counts.any() or not corpus_counts.any():
        return np.zeros(n_buckets)
    expected_counts = corpus_counts * (trusted_counts.sum() / corpus_counts.sum())
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def apply_rules(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags to each document, without a shuffle.

    The metrics are n_words, word_chars (code points in words), n_symbols (any of ``#*$%&|<>``),
    n_dup_lines (non-blank lines that duplicate an earlier line), n_repeat_words and log_ratio.
    base_failed flags documents with too few words or too many repeated words; kept flags the
    remaining documents whose log_ratio is at or above the threshold.

    Texts are never truncated. Null or empty text gets zero for every metric and so fails the
    minimum word count. Results depend only on the text, so duplicate rows are preserved and get
    the same flags.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_compute_metrics, broadcast_ratios.value, rules.repeat_window),
            texts,
        )

    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        with_struct_fields(docs, compute_text_metrics("text"))
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _aggregate_counts(
    docs: DataFrame, count: Callable[[TokenizedTexts], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``size`` integer counts over all texts. Each task emits at most one row per bucket."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                counts += count(TokenizedTexts.of(batch["text"][chunk])).astype(
                    np.int64
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partials_df = docs.select(null_to_empty("text").alias("text")).mapInArrow(
        aggregate_partition, "bucket long, n long"
    )
    bucket_counts = partials_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _assign_lsh_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return each text's bucket per LSH table. Duplicates share all, and near duplicates most."""
    buckets = splitmix64_mix(words.min_hashes(_SHINGLE_WORDS, _MIN_HASHES)) % _CELLS
    return buckets.astype(np.int64) + _CELLS * np.arange(_MIN_HASHES)[:, None]


def _compute_bucket_weights(corpus: DataFrame) -> np.ndarray:
    """Return the per-document weight for each LSH bucket.

    Normal buckets get full weight; oversized buckets are downweighted to cap their total weight.
    """
    size = _MIN_HASHES * _CELLS
    counts = _aggregate_counts(
        corpus,
        lambda words: np.bincount(_assign_lsh_buckets(words).ravel(), minlength=size),
        size,
    )
    count_cap = 1 + 4 * counts.mean()
    return np.ceil(_FULL_WEIGHT * (count_cap / np.maximum(counts, count_cap)))


def _compute_metrics(
    log_ratios: np.ndarray, repeat_window: int, texts: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    counts = {
        "n_words": words.counts,
        "word_chars": words.vocabulary_totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": words.totals(_in_repeated_window(words, repeat_window)),
    }
    log_ratio_sums = words.totals(
        log_ratios[words.ngram_buckets(len(log_ratios))].sum(axis=0)
    )
    log_ratio = log_ratio_sums / np.maximum(NGRAM_ORDERS * words.counts, 1)
    columns = [np.asarray(values, np.int64) for values in counts.values()]
    return pa.StructArray.from_arrays([*columns, log_ratio], [*counts, "log_ratio"])


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Flag words in any n-gram of ``window_size`` words that occurs more than once in its text.

    N-grams get collision-free ids by prefix doubling. An n-gram that crosses a text boundary never
    matches another, because words from different texts have different codes.
    """
    ngram_ids = pd.factorize(words.codes_within_texts())[0]
    length = 1
    while length < window_size:
        step = min(length, window_size - length)
        ngram_ids = pd.factorize(
            ngram_ids[:-step] * len(words.codes) + ngram_ids[step:]
        )[0]
        length += step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(words.codes), bool)
    for shift in range(window_size):
        is_repeated[starts + shift] = True
    return is_repeated
