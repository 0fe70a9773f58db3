"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return a 64-bit hash for each shingle of ``shingle_size`` consecutive words, in order.

    Shorter inputs produce a single shingle, and empty inputs produce none.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + i) for i in range(shingle_size))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    return let(words, hash_shingles)


def document_key() -> Column:
    """Return a non-null key that sorts documents by id, with null ids last.

    The text hash distinguishes different documents with duplicate or null ids.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def unpack_fields(
    row: Column, names: Iterable[str], results: Mapping[str, Column]
) -> list[Column]:
    """Select ``names`` from ``row`` and add ``results``, replacing same-named fields in place."""
    pending = {name: result.alias(name) for name, result in results.items()}
    return [pending.pop(name.lower(), row[name].alias(name)) for name in names] + [
        *pending.values()
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once."""
    packed_df = df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    fields = {
        name: F.col("result")[name]
        for name in packed_df.schema["result"].dataType.names
    }
    return packed_df.select(unpack_fields(F.col("row"), df.columns, fields))


def constant_table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from literal records, evaluated entirely in the JVM."""
    parsed = F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
