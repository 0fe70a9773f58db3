"""Batch-encode texts to token ids with ``tokenizers``, encoding each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weirwatch.llm.batches import TokenizedTexts, offsets

_IDS_TYPE = pa.large_list(pa.uint32())
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
# stem: Latin letters up to the word's end or its first ASCII punctuation or digit; tail: the rest.
_STEM_AND_TAIL = rf"(?s)^(?P<stem>[{_LETTERS}]*)(?P<tail>(?:[!-@\[-`{{-~].*)?)$"
_PROBE_TEXT = f" {_LETTERS}\tIt's  Ünïcode,\r\n\n(x2) e\u0301te\u0301...  naïve-ish_3.14$$$ 日本\vend\f"
_WORD_BATCH_SIZE = 2**14


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Encoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode`` without special tokens.

    If the tokenizer discards whitespace and splits letter sequences from punctuation, each distinct
    sequence only needs encoding once, which is ten times faster. A probe text checks whether this
    fast path applies; otherwise the encoder falls back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        probe = pa.array([_PROBE_TEXT])
        self.by_word = next(self._encode_words([probe])).equals(
            self._encode_whole(probe)
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.LargeListArray]:
        """Yield token ids per batch. The fast path encodes each word once across all batches."""
        return (
            self._encode_words(batches)
            if self.by_word
            else map(self._encode_whole, batches)
        )

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
        return letter

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode
        token_ids = (
            encode(text.as_py(), add_special_tokens=False).ids for text in texts
        )
        return pa.array([np.array(ids, np.uint32) for ids in token_ids], _IDS_TYPE)

    def _encode_words(self, batches: Iterable[pa.Array]) -> Iterator[pa.LargeListArray]:
        """Encode by word, buffering only the vocabulary and dictionary indices across batches."""
        vocabulary = pa.array([], pa.string())
        indexed_batches = []
        for words in map(TokenizedTexts.of, batches):
            prev_vocab_size = len(vocabulary)
            merged = pa.concat_arrays([vocabulary, words.vocabulary.cast(pa.string())])
            merged = merged.dictionary_encode()
            vocabulary = merged.dictionary
            indexed_batches.append(
                (merged.indices[prev_vocab_size:].take(words.codes), words.counts)
            )
            pa.default_memory_pool().release_unused()
        vocab_token_ids = self._encode_vocabulary(vocabulary)
        while indexed_batches:
            word_indices, n_words = indexed_batches.pop(0)
            pa.default_memory_pool().release_unused()
            yield _concatenate(vocab_token_ids.take(word_indices), n_words)

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.LargeListArray:
        stems, tails = pc.extract_regex(vocabulary, _STEM_AND_TAIL).flatten()
        encoded_parts = [
            _encode_distinct(
                self._encode_stems,
                _convert_in_batches(self._spell_stems, pc.fill_null(stems, "")),
            ),
            _encode_distinct(self._encode_whole, pc.coalesce(tails, vocabulary)),
        ]
        interleaved_indices = np.arange(2 * len(stems)).reshape(2, -1).T.ravel()
        return _concatenate(
            pa.concat_arrays(encoded_parts).take(interleaved_indices),
            np.full(len(stems), 2),
        )

    def _spell_stems(self, stems: pa.Array) -> pa.Array:
        return pa.array(
            [stem.translate(self._spelling) for stem in stems.to_pylist()], pa.string()
        )

    def _encode_stems(self, stems: pa.Array) -> pa.LargeListArray:
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(stem)] for stem in stems.to_pylist()],
            _IDS_TYPE,
        )


def _convert_in_batches(
    convert: Callable[[pa.Array], pa.Array], strings: pa.Array
) -> pa.Array:
    """Convert strings in small batches, since they use far more memory as Python objects."""
    pa.default_memory_pool().release_unused()
    starts = range(0, max(len(strings), 1), _WORD_BATCH_SIZE)
    return pa.concat_arrays(
        convert(strings.slice(start, _WORD_BATCH_SIZE)) for start in starts
    )


def _encode_distinct(
    encode: Callable[[pa.Array], pa.Array], strings: pa.Array
) -> pa.Array:
    dict_array = strings.dictionary_encode()
    return _convert_in_batches(encode, dict_array.dictionary).take(dict_array.indices)


def _concatenate(lists: pa.LargeListArray, counts: np.ndarray) -> pa.LargeListArray:
    """Concatenate each group of ``counts[i]`` consecutive lists into output list ``i``."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.take(offsets(counts)), lists.values
    )
