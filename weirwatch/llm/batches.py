"""Word tokenization and n-gram hashing for an Arrow batch of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21
NGRAM_ORDERS = 2
_ALL_BITS = 2**64 - 1


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``max_bytes`` each, to bound task memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``function`` to the texts one slice at a time, treating nulls as empty strings."""
    texts = pc.fill_null(texts, "")
    return pa.concat_arrays([function(texts[chunk]) for chunk in iter_slices(texts)])


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def splitmix64_mix(bits):
    """Apply the SplitMix64 finaliser to a uint64 array or a Python integer."""
    bits = bits & _ALL_BITS
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9 & _ALL_BITS
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB & _ALL_BITS
    return bits ^ bits >> 31


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words from a batch of texts, in order, split on ASCII whitespace.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``owners[i]``; text ``t`` has
    ``counts[t]`` words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_idx, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.owners, word_values, len(self.counts))

    def vocabulary_totals(self, vocab_values: pa.Array) -> np.ndarray:
        """Look up each word's value by vocabulary index and sum the values by text."""
        return self.totals(vocab_values.to_numpy(zero_copy_only=False)[self.codes])

    def codes_within_texts(self) -> np.ndarray:
        """Return an integer key for each word that identifies its (text, word) pair."""
        return self.owners << 32 | self.codes

    def ngram_buckets(self, n_buckets: int) -> np.ndarray:
        """Return hash buckets, with row ``k`` for the ``(k + 1)``-gram ending at each word."""
        hashes = np.stack(self._ngram_hashes(NGRAM_ORDERS))
        return ((hashes >> 32) * n_buckets >> 32).astype(np.int32)

    def min_hashes(self, shingle_size: int, n_hashes: int) -> np.ndarray:
        """Return MinHash signatures of shape (n_hashes, n_texts); texts with no words get zeros."""
        shingles = self._ngram_hashes(shingle_size)[-1]
        has_words = self.counts > 0
        signatures = np.zeros((n_hashes, len(self.counts)), np.uint64)
        for seed, row in enumerate(signatures):
            row[has_words] = np.minimum.reduceat(
                splitmix64_mix(shingles + seed), self._first_words()
            )
        return signatures

    def _first_words(self) -> np.ndarray:
        return offsets(self.counts)[:-1][self.counts > 0]

    def _ngram_hashes(self, max_order: int) -> list[np.ndarray]:
        """Hash the n-grams up to ``max_order``, left-padding each text with a start marker."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = [
            np.fromiter(map(xxhash.xxh64_intdigest, entries), np.uint64)[self.codes]
        ]
        while len(hashes) < max_order:
            prefix_hashes = np.roll(hashes[-1], 1)
            prefix_hashes[self._first_words()] = 0
            hashes.append(splitmix64_mix(prefix_hashes * 3 + hashes[0]))
        return hashes
