"""Read labelled flows for a given feature list from any supported source format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.functions.numbers import is_valid_vector
from weirwatch.operators.columns import as_vectors, complete_vectors
from weirwatch.sources import captures, files, store, tables


def read_vectors(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    complete: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read ``flow_id``, trimmed ``label`` and raw ``features`` for each flow.

    ``path`` is a flow table, a directory of capture files, or a table of ingested captures.
    If ``complete`` is set, only rows whose features are all finite are returned.
    See `weirwatch.sources.tables.read` for ``spread``.
    """
    if files.any_match(spark, path, captures.CSV_GLOB):
        vectors = captures.read_captures(spark, path).vectors(features)
    elif store.latest_batch_id(spark, path) is not None:
        feature_values = F.transform(
            F.lit(list(features)), lambda name: F.col("features")[name]
        )
        ingested = store.read_table(spark, path, captures.TYPED_FLOWS_SCHEMA)
        vectors = ingested.select(
            captures.flow_id(), "label", feature_values.alias("features")
        )
    else:
        flows = tables.read(spark, path, "flows", spread)
        return (
            complete_vectors(flows, features)
            if complete
            else as_vectors(flows, features)
        )
    return (
        vectors.filter(is_valid_vector(F.col("features"), len(features)))
        if complete
        else vectors
    )
