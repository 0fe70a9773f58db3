"""Quality classifier features: shape features of each line and its neighbours, and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from weirwatch.llm.batches import TokenizedTexts, offsets

_SENTENCE_END = r"[\pL\pN][.!?。]['\"”)]?\s*$"
# Match words that contain a digit, contain a symbol, have no letters, or end a sentence.
_WORD_PATTERNS = (r"\pN", r"[^\pL\pM\pN.,;:'’\"()-]", r"^\PL*$", _SENTENCE_END)


@dataclass(frozen=True)
class LineFeatures:
    """Per-line features for a batch of texts, in reading order and grouped into sequences (chains).

    ``owners`` holds the index of each line's source text, and ``lengths`` its non-whitespace
    character count. Each row of ``shapes`` holds the shape features of the current, previous and
    next line. ``buckets`` holds the hashed n-grams of all lines, with ``n_words`` columns per line.
    """

    owners: np.ndarray
    is_first: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray
    n_words: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, n_buckets: int, texts_per_chain: int = 1
    ) -> LineFeatures:
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
        words = TokenizedTexts.of(lines)
        lengths = words.vocabulary_totals(pc.utf8_length(words.vocabulary))
        is_first = np.diff(text_indices // texts_per_chain, prepend=-1) > 0
        is_last = np.roll(is_first, -1)
        current_shapes = _compute_shape_features(lines, text_indices, words, lengths)
        previous_shapes = np.roll(current_shapes, 1, axis=0) * ~is_first[:, None]
        next_shapes = np.roll(current_shapes, -1, axis=0) * ~is_last[:, None]
        shapes = np.hstack([current_shapes, previous_shapes, next_shapes])
        return cls(
            text_indices,
            is_first,
            lengths,
            shapes,
            words.counts,
            words.ngram_buckets(n_buckets),
        )

    def log_odds(
        self, shape_weights: np.ndarray, ngram_weights: np.ndarray
    ) -> np.ndarray:
        """Return each line's weighted feature sum, with n-grams scaled to roughly unit L2 norm."""
        has_words = self.n_words > 0
        ngram_scores = np.zeros(len(has_words))
        word_scores = ngram_weights.take(self.buckets).sum(axis=0)
        ngram_scores[has_words] = np.add.reduceat(
            word_scores, offsets(self.n_words)[:-1][has_words]
        )
        return self.shapes @ shape_weights + ngram_scores * self._ngram_value()

    def feature_sums(
        self, line_weights: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sums of the shape and n-gram features over all lines."""
        word_weights = np.repeat(line_weights * self._ngram_value(), self.n_words)
        ngram_sums = sum(
            np.bincount(buckets, word_weights, n_buckets) for buckets in self.buckets
        )
        return line_weights @ self.shapes, ngram_sums

    def _ngram_value(self) -> np.ndarray:
        return np.maximum(len(self.buckets) * self.n_words, 1) ** -0.5


def _compute_shape_features(
    lines: pa.Array,
    text_indices: np.ndarray,
    words: TokenizedTexts,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return one row per line: a bias term followed by shape features, mostly in [0, 1]."""
    vocabulary = words.vocabulary
    n_words = np.maximum(words.counts, 1)
    word_type_masks = [
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alpha(vocabulary),
        pc.less_equal(pc.utf8_length(vocabulary), 3),
        *(pc.match_substring_regex(vocabulary, pattern) for pattern in _WORD_PATTERNS),
    ]
    word_codes = words.codes_within_texts()
    repeats_previous_word = np.diff(word_codes, prepend=-1) == 0
    is_duplicate_word = pd.Index(word_codes).duplicated()
    line_codes = text_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    return np.column_stack(
        [
            np.ones(len(lines)),
            words.counts == 0,
            np.log1p(words.counts) / 5,
            np.log1p(lengths / n_words) / 2,
            *(words.vocabulary_totals(mask) / n_words for mask in word_type_masks),
            words.totals(repeats_previous_word) / n_words,
            words.totals(is_duplicate_word) / n_words,
            pc.match_substring_regex(lines, _SENTENCE_END).to_numpy(
                zero_copy_only=False
            ),
            pd.Index(line_codes).duplicated(keep=False) & (words.counts > 0),
        ]
    )
