"""Read directories of capture files: unquoted CSV files with differing schemas.

Spark's CSV reader maps all files to one header by position, and one reader per file does not
scale to many files. Instead, the directory is read as splittable text and each line is joined to
its file's header metadata. The text is never persisted: one pass aggregates each split to its line
count and first line, and later queries parse the remaining lines directly from the files.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.config import MAX_FEATURES
from weirwatch.functions.text import (
    infer_cell_type,
    clean_label,
    feature_name,
    deduplicate_names,
    trim_white_space,
)
from weirwatch.kernels.lines import numbers_at
from weirwatch.session import (
    collect_bounded,
    cut_lineage,
    pin_partitions,
    apply_default_settings,
)
from weirwatch.sources import files, store

log = logging.getLogger(__name__)

CSV_GLOB = "*.csv"
# Spark's file listing skips files that start with an underscore or a dot.
HIDDEN_CSV_GLOB = f"[_.]{CSV_GLOB}"
TYPED_FLOWS_SCHEMA = (
    "file_name string, line_no bigint, label string, features map<string, double>"
)
_SPLIT_KEY = ["file_name", "split_start"]
# Recursive lookup disables partition discovery; files in subdirectories are filtered out later.
_FILE_LOOKUP_OPTIONS = {"pathGlobFilter": CSV_GLOB, "recursiveFileLookup": True}
_MAX_BROADCAST_SPLITS = 50_000


def require_captures(spark: SparkSession, folder: str) -> None:
    if not files.any_match(spark, folder, CSV_GLOB):
        raise FileNotFoundError(f"no {CSV_GLOB} file in {folder}")


def read_captures(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> Captures:
    """Read the named files, or all top-level ``.csv`` files (case-sensitive) in ``folder``."""
    if names is None:
        require_captures(spark, folder)
        paths = [folder]
        hidden_names = list(files.list_file_stats(spark, folder, HIDDEN_CSV_GLOB))
    else:
        paths = [f"{folder}/{name}" for name in names]
        hidden_names = [name for name in names if name.startswith(("_", "."))]
    raw_df = (
        apply_default_settings(spark)
        .read.options(**_FILE_LOOKUP_OPTIONS)
        .text(list(map(files.escape_glob, paths)))
    )
    text = _select_lines(raw_df.filter(_is_directly_in(spark, folder)), _file_name())
    return Captures.from_text(
        text.union(_read_hidden_file_lines(spark, folder, hidden_names))
        if hidden_names
        else text
    )


def fingerprint(spark: SparkSession, folder: str) -> list:
    """Return a fingerprint that changes whenever a capture file in ``folder`` changes."""
    require_captures(spark, folder)
    visible_fingerprint = files.fingerprint(
        spark, f"{files.escape_glob(folder)}/{CSV_GLOB}"
    )
    return [visible_fingerprint, files.list_file_stats(spark, folder, HIDDEN_CSV_GLOB)]


def scan_captures(spark: SparkSession, raw_dir: str, report_dir: str) -> DataFrame:
    """Align all capture files by column name and write lines with extra cells to ``report_dir``.

    ``cells`` is sorted by column name in code-point order; the names are stored in its metadata.
    """
    captures = read_captures(spark, raw_dir)
    if n_skipped := store.replace_table(captures.surplus_lines(), report_dir).count():
        log.warning(
            "%d lines have more cells than their header; see %s", n_skipped, report_dir
        )
    names = sorted(captures.column_names())
    cells = F.col("cells").alias("cells", metadata={"names": names})
    return captures.aligned(names).select("file_name", "line_no", cells)


def stream_file_names(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the ``file_name`` of each new capture file, excluding `HIDDEN_CSV_GLOB` matches."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files, **_FILE_LOOKUP_OPTIONS
    )
    files_df = reader.load(files.escape_glob(folder), "binaryFile", schema)
    return files_df.filter(_is_directly_in(spark, folder)).select(
        _file_name().alias("file_name")
    )


def flow_id() -> Column:
    """Return a line ID that stays stable when other files are added or removed."""
    return F.xxhash64("file_name", "line_no").alias("flow_id")


def _is_directly_in(spark: SparkSession, folder: str) -> Column:
    uri_path = F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    return F.regexp_count(uri_path, F.lit("/")) == files.depth(spark, folder) + 1


def _file_name() -> Column:
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _select_lines(text: DataFrame, file_name: Column) -> DataFrame:
    return text.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.make_valid_utf8("value").alias("line"),
    )


def _read_hidden_file_lines(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read hidden files in place through a ViewFs mount table that hex-encodes their names."""
    mount_table = uuid.uuid4().hex
    aliases = {name.encode().hex(): name for name in names}
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": files.qualified_uri(
            spark, f"{folder}/{name}"
        )
        for alias, name in aliases.items()
    }
    text = spark.read.options(**links).text(
        [f"viewfs://{mount_table}/{alias}" for alias in aliases]
    )
    return _select_lines(text, F.unhex("_metadata.file_name").cast("string"))


def with_header_columns(df: DataFrame) -> DataFrame:
    """Parse ``header_line`` into raw ``titles``, ``names``, ``label_no`` and ``keys`` columns.

    ``label_no`` is -1 if there is no label column. ``keys`` holds the non-label column names,
    deduplicated again in case a header contains ``x.1`` as well as two ``x`` columns.
    """
    lowercase_names = F.transform("names", lambda name: F.lower(name))
    return (
        df.withColumn("titles", F.split("header_line", ","))
        .withColumn("names", F.transform("titles", trim_white_space))
        .withColumn("names", deduplicate_names(F.col("names"), "."))
        .withColumn(
            "label_no", F.array_position(lowercase_names, "label").cast("int") - 1
        )
        .withColumn(
            "keys", F.filter("names", lambda _, position: position != F.col("label_no"))
        )
        .withColumn("keys", deduplicate_names(F.col("keys"), "#"))
    )


@dataclass(frozen=True)
class Captures:
    """Capture file lines, with the header and line offset of each file split.

    A file's first non-empty line is its header. Column names are the trimmed header fields, with
    duplicates suffixed ``.1``, ``.2`` and so on. The label column is the first one named ``label``
    (case-insensitive).
    """

    lines: DataFrame
    splits: DataFrame
    n_splits: int

    @classmethod
    def from_text(cls, text: DataFrame) -> Captures:
        """Assign line numbers and extract each file's header.

        A task reads an entire split in order, so ``row_no`` is deterministic once the splits are
        pinned. Subtracting the split's ``origin`` gives the line number within the file.
        """
        lines = pin_partitions(text).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
        non_empty_row_no = F.when(F.col("line") != "", F.col("row_no"))
        file_window = Window.partitionBy("file_name")
        line_offset = F.sum("n_lines").over(file_window.orderBy("split_start")) - F.col(
            "n_lines"
        )
        first_non_empty_line_no = F.col("opening_row") - F.col("origin")
        split_metadata = (
            lines.groupBy(*_SPLIT_KEY)
            .agg(
                F.count("*").alias("n_lines"),
                F.min("row_no").alias("first_row"),
                F.min(non_empty_row_no).alias("opening_row"),
                F.min_by("line", non_empty_row_no).alias("opening"),
            )
            .withColumn("origin", F.col("first_row") - line_offset)
            .withColumn("header_no", F.min(first_non_empty_line_no).over(file_window))
            .withColumn(
                "header_line",
                F.min_by("opening", first_non_empty_line_no).over(file_window),
            )
            .filter(F.isnotnull("header_no"))
            .select(*_SPLIT_KEY, "origin", "header_no", "header_line")
        )
        splits = cut_lineage(with_header_columns(split_metadata).drop("header_line"))
        return cls(lines, splits, splits.count())

    def headers(self) -> DataFrame:
        """Return each file's raw ``titles``, column ``names`` and ``label_no`` (-1 if absent)."""
        return self.splits.select("file_name", "titles", "names", "label_no").distinct()

    def columns(self) -> DataFrame:
        """Return one row per file and column, with the count of files sharing that column name."""
        columns = self._header_cells()
        file_counts = columns.groupBy("column_name").agg(
            F.count_distinct("file_name").alias("n_files")
        )
        return columns.join(file_counts, "column_name").select(
            *columns.columns, "n_files"
        )

    def column_names(self, with_labels: bool = True) -> list[str]:
        """Return distinct column names in order of first occurrence across the sorted files."""
        first_seen = (
            self._header_cells()
            .filter(F.lit(with_labels) | ~F.col("is_label"))
            .groupBy("column_name")
            .agg(F.min(F.struct("file_name", "column_no")).alias("place"))
        )
        rows = collect_bounded(first_seen, MAX_FEATURES, "distinct column names")
        return [row.column_name for row in sorted(rows, key=lambda row: row.place)]

    def data_lines(self, **per_file_cols: Column) -> DataFrame:
        """Return the non-empty lines after the header, split into ``cells``.

        ``is_surplus`` flags lines with more cells than their header. ``per_file_cols`` are
        evaluated against the `headers` once per split rather than once per line.
        """
        split_metadata = self.splits.select(
            *_SPLIT_KEY,
            "origin",
            "header_no",
            "label_no",
            F.array_size("titles").alias("width"),
            *[column.alias(name) for name, column in per_file_cols.items()],
        )
        if self.n_splits <= _MAX_BROADCAST_SPLITS:
            split_metadata = F.broadcast(split_metadata)
        n_commas = F.octet_length("line") - F.octet_length(
            F.replace("line", F.lit(","))
        )
        return (
            self.lines.join(split_metadata, _SPLIT_KEY)
            .withColumn("line_no", F.col("row_no") - F.col("origin"))
            .filter((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
            .withColumn("cells", F.split("line", ","))
            .select(
                "file_name",
                "line_no",
                "line",
                "cells",
                "width",
                (n_commas >= F.col("width")).alias("is_surplus"),
                clean_label(F.get("cells", "label_no")).alias("label"),
                *per_file_cols,
            )
        )

    def surplus_lines(self) -> DataFrame:
        """Return the malformed lines that all readers skip for having too many cells."""
        lines = self.data_lines().filter("is_surplus")
        return lines.select(
            "file_name", "line_no", "line", F.lit("surplus_cells").alias("reason")
        )

    def aligned(self, names: Sequence[str]) -> DataFrame:
        """Return valid lines with cells aligned to ``names``; empty or missing cells are null."""
        cell_exprs = (f"get(cells, places[{i}])" for i in range(len(names)))
        elements_sql = ", ".join(
            f"if({cell} != '', {cell}, NULL)" for cell in cell_exprs
        )
        cells = F.expr(f"CAST(array({elements_sql}) AS array<string>)").alias("cells")
        return self._sound_lines(places=_column_indices(names)).select(
            "file_name", "line_no", cells
        )

    def vectors(self, names: Sequence[str]) -> DataFrame:
        """Return ``flow_id``, ``label`` and the named columns as a numeric ``features`` vector."""
        if self.splits.filter(F.col("label_no") >= 0).isEmpty():
            raise ValueError("no capture file has a label column")
        lines = self._sound_lines(places=_column_indices(names))
        return lines.select(
            flow_id(), "label", _parse_numeric_cells().alias("features")
        )

    def model_vectors(self, features: Sequence[str]) -> DataFrame:
        """Return a vector per valid line, matching a model's ``features`` to normalised headers."""
        named_splits = self.splits.withColumn(
            "names", F.transform("titles", feature_name)
        )
        renamed = replace(
            self,
            splits=named_splits.withColumn(
                "names", deduplicate_names(F.col("names"), "_")
            ),
        )
        lines = renamed._sound_lines(places=_column_indices(features))
        return lines.select(
            "file_name", "line_no", _parse_numeric_cells().alias("features")
        )

    def typed_flows(self) -> DataFrame:
        """Return valid lines with a map of numeric features, so the schema fits any header."""
        indices = F.sequence(F.lit(0), F.array_size("names") - 1)
        feature_indices = F.array_remove(indices, F.col("label_no"))
        features = F.map_from_arrays("keys", _parse_numeric_cells()).alias("features")
        lines = self._sound_lines(places=feature_indices, keys=F.col("keys"))
        return lines.select("file_name", "line_no", "label", features)

    def inferred_types(self) -> DataFrame:
        """Infer each file's column types from all valid lines and count missing and text cells."""
        key_cols = ["file_name", "column_no"]
        cell_type = F.col("kind")
        padding = F.array_repeat(F.lit(""), F.col("width") - F.array_size("cells"))
        column_stats = (
            self._sound_lines()
            .withColumn("cells", F.concat("cells", padding))
            .select("file_name", F.posexplode("cells").alias("column_no", "cell"))
            .groupBy(*key_cols, infer_cell_type(F.col("cell")).alias("kind"))
            .count()
            .groupBy(*key_cols)
            .agg(
                F.sum(F.when(cell_type == "missing", F.col("count"))).alias(
                    "n_missing"
                ),
                F.sum(F.when(cell_type == "text", F.col("count"))).alias("n_text"),
                F.when(F.bool_and(cell_type == "integer"), "bigint")
                .when(F.bool_and(cell_type != "text"), "double")
                .alias("inferred_type"),
            )
        )
        all_columns = (
            self._header_cells().select(*key_cols).join(column_stats, key_cols, "left")
        )
        return all_columns.fillna(
            {"n_missing": 0, "n_text": 0, "inferred_type": "string"}
        )

    def _sound_lines(self, **per_file_cols: Column) -> DataFrame:
        return self.data_lines(**per_file_cols).filter(~F.col("is_surplus"))

    def _header_cells(self) -> DataFrame:
        column_no = F.col("column_no")
        cells = self.headers().select(
            "*", F.posexplode("titles").alias("column_no", "raw_title")
        )
        return cells.select(
            "file_name",
            "column_no",
            "raw_title",
            F.col("names")[column_no].alias("column_name"),
            (column_no == F.col("label_no")).alias("is_label"),
        )


def _column_indices(names: Sequence[str]) -> Column:
    """Return the index of each name in a file's header, or -1 if it is missing."""
    target_names = F.lit(list(names)).cast("array<string>")
    return F.transform(
        target_names, lambda name: F.array_position("names", name).cast("int") - 1
    )


def _parse_numeric_cells() -> Column:
    """Parse cells in an Arrow UDF; a JVM cast accepts ``1f``, so would need a regex per cell."""
    return F.arrow_udf(numbers_at, "array<double>")("line", "places")
