"""Test BPE dropout against SentencePiece and a reference encoder, including exact round trips."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    add_conflicting_columns,
    make_documents,
    prose,
)
from weirwatch.llm import piece_model
from weirwatch.llm.merge_dropout import decode, encode_documents, load_piece_model
from weirwatch.llm.piece_model import is_merge_dropped
from weirwatch.llm.queries import PIECE_MODEL
from weirwatch.llm.tokenizing import get_tokenizer_path

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
TEXT_FRAGMENTS = ["the", "ing", " ", "   ", "\n", "é", "🪤", "-" * 70, "an" * 30, "7"]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=8).map(
        "".join
    ),
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


def reference_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode text by applying the highest-scoring merge that is not dropped until none remain."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = [
            (-processor.get_score(piece_id), index)
            for index, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right)) != processor.unk_id()
            and not (
                processor.is_control(piece_id)
                or is_merge_dropped(key, position, piece_id, dropout)
            )
        ]
        if not candidates:
            break
        _, index = min(candidates)
        symbols[index] = (
            symbols[index][0],
            symbols[index][1] + symbols.pop(index + 1)[1],
        )
    pieces = []
    for _, symbol in symbols:
        in_vocab = processor.piece_to_id(symbol) != processor.unk_id()
        pieces += (
            [symbol] if in_vocab else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
    return list(map(processor.piece_to_id, pieces))


@deterministic_settings
@given(text_batches)
def test_ids_match_sentencepiece_without_dropout(model, processor, texts):
    texts = [text.replace("▁", "") for text in texts]
    actual = model.encode(texts, np.zeros(len(texts), np.uint64), 0.0).to_pylist()
    assert actual == [processor.encode(text) for text in texts]


@deterministic_settings
@given(text_batches, st.sampled_from([0.1, 0.5, 1.0]), st.integers(0, 2**64 - 9))
def test_dropout_matches_reference_and_round_trips(
    model, processor, texts, dropout, key
):
    texts = [text.replace("▁", "") for text in texts]
    keys = [key + i for i in range(len(texts))]
    actual = model.encode(texts, np.array(keys, np.uint64), dropout)
    assert actual.to_pylist() == [
        reference_encode(processor, *pair, dropout) for pair in zip(texts, keys)
    ]
    assert (
        model.decode(actual)
        == [processor.decode(ids) for ids in actual.to_pylist()]
        == texts
    )


@pytest.mark.parametrize("window", [1, 7, 300])
def test_ids_are_independent_of_window_size(model, monkeypatch, window):
    texts = [prose(1), "", "=" * 500, "a", f"🪤 {prose(2)}"]
    keys = np.arange(5, dtype=np.uint64) - 2
    expected = model.encode(texts, keys, 0.2)
    monkeypatch.setattr(piece_model, "WINDOW_CHARS", window)
    assert model.encode(texts, keys, 0.2).equals(expected)


def test_merges_are_dropped_at_the_given_rate():
    positions = np.arange(100_000, dtype=np.uint64)
    assert is_merge_dropped(5, positions, 300, 0.1).mean() == pytest.approx(
        0.1, abs=0.005
    )


def test_segmentations_vary_by_seed_and_id_but_not_by_partitioning(spark, model):
    docs = make_documents(spark, [(i, prose(0)) for i in range(20)])

    def collect_encodings(df, seed):
        return [
            tuple(row.ids)
            for row in sorted(encode_documents(df, model, seed=seed).collect())
        ]

    baseline = collect_encodings(docs.coalesce(1), 1)
    assert baseline == collect_encodings(docs.repartition(3), 1)
    assert len({*baseline, *collect_encodings(docs.coalesce(1), 2)}) == 40


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, "a" * 50_000)], []], ids=["odd", "empty"]
)
def test_edge_case_rows_round_trip(spark, model, rows):
    encoded_df = encode_documents(
        add_conflicting_columns(make_documents(spark, rows)).coalesce(2), model
    )
    assert to_multiset(
        encoded_df.select("doc_id", decode(F.col("ids"), model)).collect()
    ) == to_multiset(rows)


def test_decode_skips_control_tokens_and_replaces_invalid_utf8(model, processor):
    ids = [processor.bos_id(), *processor.encode("a"), processor.piece_to_id("<0xC3>")]
    assert model.decode(pa.array([ids, None])) == ["a\ufffd", None]
