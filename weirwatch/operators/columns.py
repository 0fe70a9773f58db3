"""Convert a wide table of measurements to rows of ``(flow_id, label, features)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType

from weirwatch.functions.numbers import build_vector
from weirwatch.functions.text import WHITE_SPACE, clean_label


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def find_label_column(flows: DataFrame) -> str:
    """Return the first column name matching ``label``, ignoring case and surrounding whitespace."""
    for name in flows.columns:
        if name.strip(WHITE_SPACE).lower() == "label":
            return name
    raise ValueError(f"no label column among {flows.columns}")


def trimmed_label(flows: DataFrame) -> Column:
    return clean_label(
        F.col(quote_identifier(find_label_column(flows))).cast("string")
    ).alias("label")


def numeric_columns(flows: DataFrame, data_type: type = NumericType) -> list[str]:
    """Return the names of measurement columns of ``data_type`` or a subtype, in schema order."""
    excluded_cols = ("flow_id", find_label_column(flows))
    return [
        f.name
        for f in flows.schema
        if isinstance(f.dataType, data_type) and f.name not in excluded_cols
    ]


def value_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return build_vector(f"double({quote_identifier(name)})" for name in names)


def as_vectors(flows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each flow with its trimmed label and the named columns' raw values as ``features``."""
    return flows.select(
        "flow_id", trimmed_label(flows), value_array(names).alias("features")
    )


def complete_vectors(flows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Apply `as_vectors` to the flows whose named columns are all finite."""
    fractional_cols = set(numeric_columns(flows, FractionalType))
    abs_exprs = [
        "0D",
        "0D",
        *[
            f"abs({quote_identifier(name)})"
            for name in names
            if name in fractional_cols
        ],
    ]
    non_null_df = flows.dropna(subset=[quote_identifier(name) for name in names])
    return as_vectors(
        non_null_df.filter(f"greatest({', '.join(abs_exprs)}) < double('inf')"), names
    )


def filter_labelled(flows: DataFrame) -> DataFrame:
    return flows.filter(F.col("label").isNotNull())


def name_at(names: Sequence[str], index: Column) -> Column:
    """Look up a zero-based index in a short list of names; return null if out of bounds."""
    return F.get(F.lit(list(names)).cast("array<string>"), index)
