"""Balance classes by undersampling large ones and applying SMOTE (Chawla, 2002) to small ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirwatch.config import PrepareParams
from weirwatch.functions.draws import draw, uniform
from weirwatch.functions.numbers import build_vector
from weirwatch.operators.columns import name_at
from weirwatch.operators.neighbours import find_same_class_neighbours
from weirwatch.operators.sampling import undersample
from weirwatch.session import cut_lineage, run_concurrently


def compute_target_size(
    class_sizes: Mapping[str, int], class_rows: int = PrepareParams.class_rows
) -> int:
    """Return the mean class size, rounded up and capped at ``class_rows``."""
    return (
        min(class_rows, -(-sum(class_sizes.values()) // len(class_sizes)))
        if class_sizes
        else 0
    )


def build_resampling_plan(
    class_sizes: DataFrame, target_size: int = PrepareParams.class_rows
) -> DataFrame:
    """Compute how many rows to keep, drop and synthesize per class to reach ``target_size``."""
    n_kept = F.least("n_rows", F.lit(target_size))
    return class_sizes.select(
        "label",
        "n_rows",
        n_kept.alias("kept_rows"),
        (F.col("n_rows") - n_kept).alias("dropped_rows"),
        (target_size - n_kept).alias("synthetic_rows"),
    )


def select_minority_classes(
    flows: DataFrame, class_sizes: Mapping[str, int], target_size: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the flows (materialized for reuse) and sizes of the classes below ``target_size``."""
    minority_sizes = {
        label: size for label, size in class_sizes.items() if size < target_size
    }
    minority_flows = flows.filter(F.col("label").isin(list(minority_sizes)))
    return (
        cut_lineage(minority_flows.select("flow_id", "label", "features")),
        minority_sizes,
    )


def smote(
    flows: DataFrame,
    class_sizes: Mapping[str, int],
    target_size: int,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Generate synthetic rows, with source flow ids, to bring minority classes to ``target_size``.

    Each row is interpolated at a random ``step`` between a random flow and one of its ``k`` nearest
    neighbours. The narrow random draws are shuffled first, so synthetic vectors are never shuffled.
    """
    minority_flows, minority_sizes = select_minority_classes(
        flows, class_sizes, target_size
    )
    (n_features,) = minority_flows.select(F.array_size("features")).first() or [0]
    interpolated_features = build_vector(
        f"base[{i}] + step * (neighbour[{i}] - base[{i}])" for i in range(n_features)
    )
    return (
        _generate_smote_draws(flows.sparkSession, minority_sizes, target_size, k, seed)
        .join(
            _build_neighbour_pairs(minority_flows, minority_sizes, k),
            ["label", "base_no", "neighbour_rank"],
        )
        .withColumn("features", interpolated_features)
        .select("label", "synthetic_no", "base_id", "neighbour_id", "step", "features")
    )


def rebalance(
    flows: DataFrame,
    class_sizes: Mapping[str, int],
    target_size: int,
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Resample to exactly ``target_size`` rows per class, numbered by ``row_no``, originals first."""

    def sample_original_rows() -> DataFrame:
        sampled_df = undersample(flows, class_sizes, target_size, seed).filter(
            "is_kept"
        )
        numbered_df = sampled_df.select(
            "label",
            _row_number_in_class().cast("bigint").alias("row_no"),
            F.lit(False).alias("is_synthetic"),
            "flow_id",
            "features",
        )
        return cut_lineage(numbered_df)

    def generate_synthetic_rows() -> DataFrame:
        return smote(flows, class_sizes, target_size, k, seed).select(
            "label",
            (target_size + 1 - F.col("synthetic_no")).alias("row_no"),
            F.lit(True).alias("is_synthetic"),
            "features",
        )

    original_df, synthetic_df = run_concurrently(
        flows.sparkSession, sample_original_rows, generate_synthetic_rows
    )
    return original_df.unionByName(synthetic_df, allowMissingColumns=True)


def _row_number_in_class() -> Column:
    """Number the rows in each class. Use only on classes known not to exceed the target size."""
    return F.row_number().over(Window.partitionBy("label").orderBy("flow_id"))


def _build_neighbour_pairs(
    flows: DataFrame, class_sizes: Mapping[str, int], k: int
) -> DataFrame:
    """Pair each flow's vector with each neighbour's, or with itself if it has no neighbours."""
    base_no = (_row_number_in_class() - 1).alias("base_no")
    base_vectors = flows.select(
        "label", "flow_id", base_no, F.col("features").alias("base")
    )
    neighbour_vectors = flows.select("flow_id", "features").toDF(
        "neighbour_id", "neighbour"
    )
    neighbours = (
        find_same_class_neighbours(flows, class_sizes, k)
        .drop("label")
        .join(neighbour_vectors, "neighbour_id")
    )
    return cut_lineage(
        base_vectors.join(neighbours, "flow_id", "left").select(
            "label",
            "base_no",
            F.coalesce("neighbour_rank", F.lit(1)).alias("neighbour_rank"),
            F.col("flow_id").alias("base_id"),
            F.coalesce("neighbour_id", "flow_id").alias("neighbour_id"),
            "base",
            F.coalesce("neighbour", "base").alias("neighbour"),
        )
    )


def _generate_smote_draws(
    spark: SparkSession,
    class_sizes: Mapping[str, int],
    target_size: int,
    k: int,
    seed: int,
) -> DataFrame:
    """Draw a base flow, neighbour and step for each row needed to reach ``target_size``."""
    key_cols = ("label", "synthetic_no")
    class_idx = (F.col("id") % max(len(class_sizes), 1)).cast("int")
    n_rows = F.lit(list(class_sizes.values())).cast("array<bigint>")[class_idx]
    n_neighbours = F.greatest(F.least(n_rows - 1, F.lit(k)), F.lit(1))
    neighbour_rank = F.pmod(draw("neighbour", seed, *key_cols), n_neighbours) + 1
    return (
        spark.range(len(class_sizes) * target_size)
        .withColumn("label", name_at(list(class_sizes), class_idx))
        .withColumn("synthetic_no", F.expr(f"id div {max(len(class_sizes), 1)} + 1"))
        .filter(F.col("synthetic_no") <= target_size - n_rows)
        .select(
            *key_cols,
            F.pmod(draw("base", seed, *key_cols), n_rows).cast("int").alias("base_no"),
            neighbour_rank.cast("int").alias("neighbour_rank"),
            uniform("step", seed, *key_cols).alias("step"),
        )
    )
