"""Incrementally ingest capture files into a single typed flow table."""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import StreamParams
from weirwatch.session import run_concurrently
from weirwatch.sources import files
from weirwatch.sources.captures import (
    HIDDEN_CSV_GLOB,
    TYPED_FLOWS_SCHEMA,
    stream_file_names,
    read_captures,
)
from weirwatch.sources.store import AppendTable
from weirwatch.streaming import runner

REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reason string"
FILES_SCHEMA = (
    "file_name string, titles array<string>, names array<string>, label_no int"
)
FILES_PER_BATCH = 10_000


def ingest_captures(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    stream: StreamParams = StreamParams(),
) -> DataFrame:
    """Load each new capture file once, quarantine malformed lines, and return per-file counts.

    Files must be placed in ``raw_dir`` atomically, by a rename or an upload.
    """
    flows = AppendTable(spark, f"{out_dir}/flows", TYPED_FLOWS_SCHEMA)
    rejected = AppendTable(spark, f"{out_dir}/rejected_lines", REJECTED_SCHEMA)
    headers = AppendTable(spark, f"{out_dir}/files", FILES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        captures = read_captures(
            spark, raw_dir, [row.file_name for row in batch.collect()]
        )
        run_concurrently(
            spark,
            lambda: flows.append(captures.typed_flows(), batch_id),
            lambda: rejected.append(captures.surplus_lines(), batch_id),
        )
        headers.append(captures.headers(), batch_id)

    notes_dir = f"{out_dir}/hidden_files"
    max_files = stream.max_files or FILES_PER_BATCH
    write_markers = partial(_write_hidden_file_markers, spark, raw_dir, notes_dir)
    write_markers()
    hidden_file_names = spark.readStream.option("maxFilesPerTrigger", max_files).json(
        notes_dir, "file_name string"
    )
    file_names = stream_file_names(spark, raw_dir, max_files).union(hidden_file_names)
    runner.StreamingJob(spark, out_dir, stream).run(
        file_names, process_batch, write_markers
    )
    return _summarize_ingestion(headers.read(), flows.read(), rejected.read())


def _write_hidden_file_markers(
    spark: SparkSession, raw_dir: str, notes_dir: str
) -> None:
    """Write a visible JSON marker for each hidden capture file, which Spark's file source skips."""
    files.make_dirs(spark, notes_dir)
    for name in files.list_file_stats(spark, raw_dir, HIDDEN_CSV_GLOB):
        marker_path = f"{notes_dir}/{hashlib.sha256(name.encode()).hexdigest()}.json"
        if not files.exists(spark, marker_path):
            tmp_path = f"{notes_dir}/_{uuid.uuid4().hex}"
            files.write_json(spark, tmp_path, {"file_name": name})
            files.rename(spark, tmp_path, marker_path)


def _summarize_ingestion(
    headers: DataFrame, flows: DataFrame, rejected: DataFrame
) -> DataFrame:
    loaded_counts = flows.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.count("label").alias("labelled_rows"),
        F.sum(F.array_size(F.array_compact(F.map_values("features")))).alias(
            "finite_cells"
        ),
    )
    rejected_counts = rejected.groupBy("file_name").agg(
        F.count("*").alias("rejected_rows")
    )
    return (
        headers.join(loaded_counts, "file_name", "left")
        .join(rejected_counts, "file_name", "left")
        .select(
            "file_name", "loaded_rows", "rejected_rows", "labelled_rows", "finite_cells"
        )
        .fillna(0)
    )
