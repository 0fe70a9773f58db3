"""Directory listing, small text file I/O and renames on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def any_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    return len(_glob_status(spark, folder, pattern)) > 0


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern; empty if the directory is missing."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def list_file_stats(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, list[int]]:
    """Return the size and modification time of each file in ``folder`` matching a glob pattern."""
    return {
        status.getPath().getName(): [status.getLen(), status.getModificationTime()]
        for status in _glob_status(spark, folder, pattern)
        if status.isFile()
    }


def qualified_uri(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    # If a concurrent writer creates the target first, the rename nests the source inside it.
    if not moved or exists(spark, f"{target}/{source_path.getName()}"):
        raise FileExistsError(
            f"could not move {source} to {target}; is another job writing there?"
        )


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write ``value`` to a new single-line JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write((json.dumps(value) + "\n").encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash the names, sizes and modification times of the files at or below a path or glob."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(pattern)
    )
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    count, digest = files_df.agg(F.count("*"), F.hex(F.bit_xor(file_hash))).first()
    return f"{count}:{digest}"
