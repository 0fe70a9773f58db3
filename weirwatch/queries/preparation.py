"""Profiling, cleaning, sampling and scaling of the labelled ``flows`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.operators import (
    balancing,
    cleaning,
    labels,
    neighbours,
    profiling,
    sampling,
)
from weirwatch.operators.columns import filter_labelled
from weirwatch.operators.scaling import fit_scaler
from weirwatch.queries import inputs
from weirwatch.session import cut_lineage, new_scratch_dir
from weirwatch.sources import store, tables

# At this fraction of the search radius, about 98% of the neighbours found are in the exact top 5.
APPROXIMATE_REACH = 0.4


def column_drop_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keep or drop decision for each numeric column, with supporting statistics."""
    decisions = cleaning.with_drop_decisions(
        cleaning.profile_features(*inputs.load_numeric_vectors(spark, data_dir))
    )
    return decisions.select(
        "column_name",
        "n_missing",
        "missing_share",
        "min_value",
        "max_value",
        "decision",
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each numeric column's finite values."""
    medians = cleaning.exact_medians(*inputs.load_numeric_vectors(spark, data_dir))
    return medians.select("column_name", "n_values", "median_value")


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric column's median in one pass, with at most 0.1% rank error."""
    medians = cleaning.approximate_medians(
        *inputs.load_numeric_vectors(spark, data_dir)
    )
    return medians.select("column_name", "n_values", "median_value")


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finite feature vector per flow, with kept and dropped columns in its metadata."""
    cleaned = cleaning.clean(*inputs.load_numeric_vectors(spark, data_dir))
    metadata = {"names": cleaned.features, "dropped": cleaned.dropped}
    features = F.col("features").alias("features", metadata=metadata)
    return cleaned.rows.select("flow_id", features, "n_filled", "label")


def numeric_downcast_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrowest safe type for each numeric column and write the downcast flows."""
    flows = tables.load(spark, data_dir, "flows")
    plan = cut_lineage(profiling.build_downcast_plan(flows))
    store.replace_table(
        profiling.downcast(flows, plan), new_scratch_dir(spark, "narrow-flows")
    )
    return plan


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, classes and incomplete rows per capture and in total."""
    return profiling.profile_captures(tables.load(spark, data_dir, "flows"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, share and size rank of each traffic class."""
    return labels.class_distribution(inputs.load_flow_labels(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a label dictionary, then return each labelled flow's class index."""
    flows = inputs.load_flow_labels(spark, data_dir)
    class_sizes = labels.count_classes(flows)
    store.replace_table(
        labels.dictionary(spark, class_sizes), new_scratch_dir(spark, "labels")
    )
    return labels.encode(flows, class_sizes).select("flow_id", "label", "class_idx")


def class_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes in the labelled flows with their indices and threat levels."""
    class_sizes = labels.count_classes(inputs.load_flow_labels(spark, data_dir))
    classes = labels.dictionary(
        spark, class_sizes, tables.threat_levels(spark, data_dir)
    )
    return classes.drop("source_rows").withColumn("n_classes", F.lit(len(class_sizes)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign flows to an 80/20 train/test split, stratified by class."""
    flows = inputs.load_flow_labels(spark, data_dir)
    split = sampling.stratified_split(flows, labels.count_classes(flows))
    return split.select("flow_id", "label", "class_test_rows", "is_test")


def resampling_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many rows to drop or synthesise to bring each class to 100,000."""
    return balancing.build_resampling_plan(
        labels.class_sizes(inputs.load_flow_labels(spark, data_dir))
    )


def undersample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the flows to keep when each class is capped at the target size."""
    flows = inputs.load_flow_labels(spark, data_dir)
    flagged_flows = sampling.undersample(flows, *_compute_sizes_and_target(flows))
    return flagged_flows.select("flow_id", "label", "quota", "is_kept")


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest neighbours within each class below the target size."""
    flows = _load_training_flows(spark, data_dir)
    minority_flows, class_sizes = balancing.select_minority_classes(
        flows, *_compute_sizes_and_target(flows)
    )
    return neighbours.find_same_class_neighbours(minority_flows, class_sizes)


def same_class_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours within every class, regardless of class size."""
    flows = _load_training_flows(spark, data_dir)
    class_sizes = labels.count_classes(flows)
    return neighbours.find_same_class_neighbours(
        flows, class_sizes, reach=APPROXIMATE_REACH
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SMOTE samples that bring minority classes to the target size, with provenance."""
    flows = _load_training_flows(spark, data_dir)
    return balancing.smote(flows, *_compute_sizes_and_target(flows))


def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the training set so that every class has exactly the target size."""
    flows = _load_training_flows(spark, data_dir)
    return balancing.rebalance(flows, *_compute_sizes_and_target(flows))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the complete flows, then save and return each feature's mean and scale."""
    scaler = fit_scaler(*inputs.load_complete_flows(spark, data_dir))
    return store.replace_table(scaler.to_table(spark), new_scratch_dir(spark, "scaler"))


def standardise_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise live feature vectors with a scaler fitted only on the training flows."""
    scaler = fit_scaler(*inputs.load_complete_flows(spark, data_dir))
    live_flows = inputs.load_distinct_live_flows(spark, data_dir).filter(
        F.lit(scaler.n_rows > 0)
    )
    return live_flows.select("live_id", scaler.transform().alias("scaled"))


def _load_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flows, _ = inputs.load_complete_flows(spark, data_dir)
    return cut_lineage(filter_labelled(flows))


def _compute_sizes_and_target(flows: DataFrame) -> tuple[dict[str, int], int]:
    class_sizes = labels.count_classes(flows)
    return class_sizes, balancing.compute_target_size(class_sizes)
