"""Table-level profiling of labelled flows: counts per capture and safe type downcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from weirwatch.functions.numbers import INFINITY, is_valid_vector
from weirwatch.operators.cleaning import profile_features
from weirwatch.operators.columns import (
    as_vectors,
    name_at,
    numeric_columns,
    quote_identifier,
    trimmed_label,
    value_array,
)

# Signed integer types with their widths in bits.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT_TOLERANCE = 0.0005


def profile_captures(flows: DataFrame) -> DataFrame:
    """Count rows, classes and incomplete rows per capture, plus a grand total (``is_total``)."""
    numeric_cols = numeric_columns(flows)
    fractional_values = value_array(numeric_columns(flows, FractionalType))
    non_infinite_values = F.array_remove(
        F.array_remove(fractional_values, INFINITY), -INFINITY
    )
    n_infinite = F.array_size(fractional_values) - F.array_size(non_infinite_values)
    class_counts = flows.groupBy("capture", trimmed_label(flows)).agg(
        F.count("*").alias("n"),
        F.count_if(
            ~is_valid_vector(value_array(numeric_cols), len(numeric_cols))
        ).alias("incomplete"),
        F.sum(n_infinite).alias("infinite"),
    )
    # Add a placeholder so that the total row exists even when the input is empty.
    empty_total = flows.sparkSession.range(1).select(
        F.lit(True).alias("is_total"), F.lit("").alias("capture")
    )
    return (
        class_counts.withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn(
            "capture", F.when(F.col("is_total"), "").otherwise(F.col("capture"))
        )
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("is_total", "capture")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("label").isNotNull(), F.col("n"))).alias(
                "labelled_rows"
            ),
            F.count_distinct("label").alias("n_classes"),
            F.sum("incomplete").alias("incomplete_rows"),
            F.sum("infinite").alias("infinite_cells"),
        )
        .fillna(0)
    )


def build_downcast_plan(flows: DataFrame) -> DataFrame:
    """Return the narrowest ``target_type`` that fits each numeric column.

    A fractional column becomes ``float`` only if its rounding error is within `FLOAT_TOLERANCE`.
    """
    numeric_cols = numeric_columns(flows)
    value = F.col("value")
    profiled = profile_features(
        as_vectors(flows, numeric_cols),
        numeric_cols,
        float_error=F.max(F.abs(value - value.cast("float"))),
    )
    is_fractional = ~F.col("column_name").isin(numeric_columns(flows, IntegralType))
    min_value, max_value = (
        F.coalesce(name, F.lit(0.0)) for name in ("min_value", "max_value")
    )
    target_type = F.when(
        is_fractional & (F.col("float_error") > FLOAT_TOLERANCE), "double"
    )
    target_type = target_type.when(is_fractional, "float")
    for name, bits in INTEGER_BITS.items():
        target_type = target_type.when(
            (min_value >= -(2 ** (bits - 1))) & (max_value < 2 ** (bits - 1)), name
        )
    source_types = dict(flows.dtypes)
    return profiled.select(
        "column_name",
        name_at(
            [source_types[name] for name in numeric_cols], F.col("feature_idx")
        ).alias("source_type"),
        "min_value",
        "max_value",
        target_type.otherwise("bigint").alias("target_type"),
    )


def downcast(flows: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast the columns of ``flows`` to the target types from `build_downcast_plan`."""
    target_types = dict(plan.select("column_name", "target_type").collect())
    return flows.withColumns(
        {
            name: F.col(quote_identifier(name)).cast(dtype)
            for name, dtype in target_types.items()
        }
    )
