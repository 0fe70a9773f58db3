"""Build packed training sequences from raw documents: filter, deduplicate, then pack.

Every stage takes ``(spark, docs, sf_dir)``. ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables used to train the two quality filters. All stages except the
last preserve their input columns, so extra columns pass through regardless of their names, and
empty input produces empty output.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER [--work-folder FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.llm import line_dedup, packing, queries, simhash
from weirwatch.llm.tokenizing import get_tokenizer_path
from weirwatch.plans.stages import run_stage
from weirwatch.session import build_session, new_scratch_dir
from weirwatch.sources import files, store, tables


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Keeps duplicates."""
    return (
        queries.with_rule_verdicts(spark, _pack_rows(docs), sf_dir)
        .filter("kept")
        .select("row.*")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, blank or mostly low-quality lines. Keeps duplicates."""
    scored_df = queries.with_quality_scores(spark, _pack_rows(docs), sf_dir)
    return scored_df.filter("predicted = 1").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and recompute ``n_chars``.

    All rows are kept, including null texts and duplicate rows. A fully duplicated document ends up
    with an empty text.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    nested_df = _pack_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    return (
        line_dedup.remove_repeated_chunks(nested_df)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimilarityParams(shingle_words=3, max_distance=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces assigned to sequences. A null text yields only the EOS id."""
    pieces_df = packing.pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return queries.with_id_checksums(pieces_df)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory.

    If ``work_folder`` is given, outputs go there instead, and an interrupted run resumes after its
    last completed stage. If the input tables have changed, all stages are rerun.
    """
    work_dir = work_folder or new_scratch_dir(spark, "corpus")
    docs = tables.load(spark, sf_dir, "documents", spread=True)
    fingerprints = {
        table: files.fingerprint(spark, tables.table_path(sf_dir, table))
        for table in ("documents", "labels")
    }
    for name, stage in STAGES:
        output_path = f"{work_dir}/{name}"
        run_stage(
            spark,
            output_path,
            fingerprints,
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = store.read_table(spark, output_path)
        fingerprints[name] = files.fingerprint(
            spark, store.resolve_version_path(spark, output_path)
        )
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Write packed training sequences as Parquet."
    )
    parser.add_argument("tables_folder")
    parser.add_argument("output_folder")
    parser.add_argument(
        "--work-folder", help="keeps the stages' results, to resume a stopped run"
    )
    arguments = parser.parse_args()
    packed = run(build_session(), arguments.tables_folder, arguments.work_folder)
    packing.assemble_sequences(packed).write.parquet(arguments.output_folder)
