"""SentencePiece encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

A hash of the seed, document id, position and piece determines whether a merge is skipped. Each seed
gives a different segmentation, and task retries are deterministic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from weirwatch.llm.piece_model import PieceModel

_ROUND_TRIP_TEXT = "  Unbelievably   ﬁne\ttokenization,\n１２ Ünïcödé 🙂🪤 "


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model. It must be lossless: BPE, byte fallback and no normalisation."""
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    scored_pieces = {
        piece_id: (processor.id_to_piece(piece_id), processor.get_score(piece_id))
        for piece_id in range(len(processor))
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    model = PieceModel(len(processor), scored_pieces, byte_ids)
    (sample_ids,) = model.encode(
        [_ROUND_TRIP_TEXT], np.zeros(1, np.uint64), 0.0
    ).to_pylist()
    if not all(map(processor.is_byte, byte_ids)) or sample_ids != processor.encode(
        _ROUND_TRIP_TEXT
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves text unchanged"
        )
    return model


def encode_documents(
    docs_df: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without a shuffle.

    Each candidate merge is skipped with probability ``dropout``. At 0 the ids match SentencePiece's
    output, except that a literal U+2581 is encoded as bytes so that it does not decode to a space.

    Null texts produce null ids and empty texts an empty array. Identical texts with different
    document ids are segmented independently. Duplicate rows are kept and segmented identically,
    and a null document id is treated like any other key.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, dropout_keys: pa.Array) -> pa.Array:
        ids = model.encode(
            texts.to_pylist(), dropout_keys.to_numpy().view(np.uint64), dropout
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    dropout_key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return docs_df.withColumn("ids", encode("text", dropout_key))


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to the exact original text. Null input returns null."""

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(model.decode(id_lists), pa.string())

    return decode_batch(ids)
