"""Queries that run the corpus operators on a directory's documents, labels and pages tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm import (
    license_scan,
    line_dedup,
    merge_dropout,
    packing,
    page_differencing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from weirwatch.llm.columns import null_to_empty
from weirwatch.llm.tokenizing import get_tokenizer_path
from weirwatch.session import broadcast_if_small, cut_lineage, new_scratch_dir
from weirwatch.sources import tables

N_SHARDS = 40
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "labels").filter(~is_held_out())


def with_rule_verdicts(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Apply the quality rules to ``docs``, with training documents labelled good as the trusted set."""
    good_ids_df = (
        training_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    trusted_df = _load_documents(spark, data_dir).join(
        broadcast_if_small(good_ids_df), "doc_id", "left_semi"
    )
    return quality_rules.apply_rules(
        docs, quality_rules.fit_log_ratios(trusted_df, docs)
    )


def with_quality_scores(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Classify ``docs`` with a model trained on the labelled documents in ``data_dir``."""
    corpus_df = tables.load(spark, data_dir, "documents")
    labels_df = training_labels(spark, data_dir)
    return quality_classifier.classify(
        docs, quality_classifier.fit_line_model(corpus_df, labels_df)
    )


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    packing_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", checksum, *packing_cols, "ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, log-likelihood ratio and quality filter flags."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    flagged_df = with_rule_verdicts(spark, _load_documents(spark, data_dir), data_dir)
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text as a single line, with counts of removed blocks by reason."""
    pages = tables.load(spark, data_dir, "pages", spread=True)
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted_df = page_differencing.extract_main_text(pages, separator=" ")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_lines", "n_shared", "n_furniture"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their positions."""
    return license_scan.scan_licenses(_load_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained without the held-out labels."""
    scored_df = with_quality_scores(spark, _load_documents(spark, data_dir), data_dir)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(
        _load_documents(spark, data_dir, spread=False)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    docs = _load_documents(spark, data_dir, spread=False)
    pieces = packing.pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return with_id_checksums(pieces).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    grouped_df = simhash.group_near_duplicates(_load_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% BPE-dropout and flag whether the ids round-trip to its text."""
    model = merge_dropout.load_piece_model(get_tokenizer_path(PIECE_MODEL))
    is_lossless = merge_dropout.decode(F.col("ids"), model).eqNullSafe(F.col("text"))
    encoded_df = merge_dropout.encode_documents(_load_documents(spark, data_dir), model)
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").alias("n_ids"), is_lossless.alias("lossless")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes; ``slot`` is the position within a shard."""
    sized_df = sharding.with_sharding_columns(
        _load_documents(spark, data_dir, spread=False)
    )
    records_df = cut_lineage(
        sized_df.withColumn("text_crc32", F.crc32(null_to_empty("text"))).drop("text")
    )
    slot_map_dir = new_scratch_dir(spark, "slot-maps")
    sharding.save_slot_map(
        spark, slot_map_dir, sharding.plan_shards(records_df, N_SHARDS)
    )
    slot_map = sharding.load_slot_map(spark, slot_map_dir)
    return sharding.with_positions(sharding.assign_shards(records_df, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return tables.load(spark, data_dir, "documents", spread).select("doc_id", "text")
