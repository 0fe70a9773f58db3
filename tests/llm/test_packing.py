"""Test encoding against the reference tokenizer, and packing against brute-force best fit."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
)
from weirwatch.llm import queries
from weirwatch.llm.packing import (
    PackingParams,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from weirwatch.llm.tokenizing import Encoder, get_tokenizer_path

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    "It",
    "É",
    "ß",
    "İ",
    "Σ",
    "\u0301",
    " ",
    "\u00a0",
    "\n",
    ".",
    "1",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def both(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == (request.param == queries.PACKING_TOKENIZER)
    return encoder, Tokenizer.from_str(tokenizer_json)


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(both, texts):
    encoder, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    actual = encoder.encode(
        pa.array(batch, pa.string()) for batch in (texts[:1], texts[1:])
    )
    assert pa.concat_arrays(actual).to_pylist() == expected


@deterministic_settings
@given(st.data(), st.sampled_from([1, 7, 16, 100]))
def test_assigns_each_piece_to_best_fit_bin(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), max_size=60)), np.int64
    )
    bins, offsets = best_fit_decreasing(lengths, capacity)
    bin_loads = {}
    for piece in np.argsort(-lengths, kind="stable"):
        feasible_loads = [
            load for load in bin_loads.values() if load + lengths[piece] <= capacity
        ]
        assert (
            offsets[piece]
            == bin_loads.get(bins[piece], 0)
            == max(feasible_loads, default=0)
        )
        bin_loads[bins[piece]] = offsets[piece] + lengths[piece]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, path, rows):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces_df = queries.with_id_checksums(
        pack_documents(add_conflicting_columns(make_documents(spark, rows)), path)
    )
    assert to_multiset(row[:5] for row in pieces_df.collect()) == to_multiset(expected)


def test_sequences_are_contiguous_dense_and_independent_of_partitioning(spark, path):
    docs = make_documents(spark, [(i, prose(i, 1, 1 + i * i % 70)) for i in range(900)])
    packing = PackingParams(capacity=128, pool_bytes=100_000)
    pieces_df = pack_documents(docs, path, packing).cache()
    pieces = sorted(pieces_df.collect())
    assert pieces == sorted(
        pack_documents(docs.repartition(7), path, packing).collect()
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, packing, 7).collect()
    }
    pieces_df.unpersist()
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 1
    assert sum(piece.length for piece in pieces) > 0.98 * 128 * len(sequences)
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    for sequence in sequences.values():
        padding = np.frombuffer(sequence.ids, "<u4")[sum(sequence.lengths) :]
        assert padding.tolist() == [7] * (128 - sum(sequence.lengths))
