"""Class sizes, the label dictionary and threat levels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import MAX_CLASSES
from weirwatch.operators.ordered import running_totals
from weirwatch.session import collect_bounded, create_local_df

DICTIONARY_SCHEMA = (
    "class_name string, class_idx int, threat_level string, source_rows bigint"
)
DEFAULT_THREAT_LEVEL = "HIGH"

# Threat level of each known traffic class. Web attack labels contain U+FFFD in the capture files.
THREAT_LEVELS = {
    "BENIGN": "LOW",
    "Bot": "HIGH",
    "DDoS": "HIGH",
    "DoS GoldenEye": "HIGH",
    "DoS Hulk": "HIGH",
    "DoS Slowhttptest": "HIGH",
    "DoS slowloris": "HIGH",
    "FTP-Patator": "MEDIUM",
    "Heartbleed": "CRITICAL",
    "Infiltration": "CRITICAL",
    "PortScan": "MEDIUM",
    "SSH-Patator": "MEDIUM",
    "Web Attack \ufffd Brute Force": "MEDIUM",
    "Web Attack \ufffd Sql Injection": "HIGH",
    "Web Attack \ufffd XSS": "MEDIUM",
}


def threat_level(label: Column, levels: Mapping[str, str] = THREAT_LEVELS) -> Column:
    """Look up the threat level by exact label match; unknown classes default to ``HIGH``."""
    names, values = (
        F.lit(list(items)).cast("array<string>") for items in (levels, levels.values())
    )
    matched_level = F.try_element_at(F.map_from_arrays(names, values), label)
    return F.coalesce(matched_level, F.lit(DEFAULT_THREAT_LEVEL))


def class_sizes(flows: DataFrame) -> DataFrame:
    return flows.groupBy("label").agg(F.count("*").alias("n_rows"))


def class_distribution(flows: DataFrame) -> DataFrame:
    """Return each label's row count, share of all flows, and rank by descending count."""
    sizes = class_sizes(flows).withColumn("labels", F.lit(1))
    return running_totals(
        sizes, [], [F.desc("n_rows"), "label"], ["n_rows", "labels"]
    ).select(
        "label",
        "n_rows",
        (F.col("n_rows") / F.col("n_rows_total")).alias("share"),
        F.col("labels_running").cast("int").alias("size_rank"),
    )


def count_classes(flows: DataFrame) -> dict[str, int]:
    """Return the row count of each class, sorted by label in code-point order.

    A model supports at most `MAX_CLASSES` classes. Exceeding that fails here, before any per-class
    data is broadcast. It suggests the wrong label column; check with `class_distribution`.
    """
    return dict(
        sorted(collect_bounded(class_sizes(flows), MAX_CLASSES, "distinct labels"))
    )


def join_class_attributes(
    flows: DataFrame, class_rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Join flows to per-class rows, each holding a label followed by the ``schema`` columns."""
    lookup_df = create_local_df(
        flows.sparkSession, class_rows, f"label string, {schema}"
    )
    return flows.join(F.broadcast(lookup_df), "label")


def dictionary(
    spark: SparkSession,
    sizes: Mapping[str, int],
    levels: Mapping[str, str] = THREAT_LEVELS,
) -> DataFrame:
    """Build the label dictionary with each class's index, threat level and row count."""
    rows = [
        (name, class_idx, levels.get(name, DEFAULT_THREAT_LEVEL), size)
        for class_idx, (name, size) in enumerate(sizes.items())
    ]
    return create_local_df(spark, rows, DICTIONARY_SCHEMA).coalesce(1)


def encode(flows: DataFrame, classes: Iterable[str]) -> DataFrame:
    """Add each label's index in ``classes`` as ``class_idx``, dropping unmatched flows."""
    class_indices = [(name, class_idx) for class_idx, name in enumerate(classes)]
    return join_class_attributes(flows, class_indices, "class_idx int")
