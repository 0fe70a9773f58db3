"""Persist forest and boosted tree models as three Parquet tables in one directory.

``model_nodes`` has one row per tree node, ``model_features`` holds the ordered feature list and
scaler parameters, and ``model_classes`` holds the label mapping. A directory may contain several
models that share the last two tables. ``folder#name`` selects a model by ``model_role``, and
``folder#stored/name`` selects one from the additional ``stored_nodes`` table by ``location``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import MAX_CLASSES, MAX_FEATURES, MAX_NODES
from weirwatch.kernels.arrays import to_matrix
from weirwatch.kernels.trees import Trees
from weirwatch.session import (
    SPARK_ERRORS,
    create_local_df,
    summarize_error,
    run_concurrently,
)
from weirwatch.sources import files, store, tables

MODEL_TABLES = ("model_nodes", "model_features", "model_classes")
STORED_PREFIX = "stored/"
# Larger models are collected in chunks of whole trees, each compacted before the next is built.
NODES_PER_CHUNK = 200_000


class ModelUnavailable(RuntimeError):
    """Raised when a model is missing, unreadable or inconsistent."""


@dataclass(frozen=True, eq=False)
class Model:
    """The scaler, trees and class labels needed to classify a raw feature vector."""

    name: str
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    classes: list[str]
    threat_levels: list[str]
    trees: Trees

    def standardise(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.minimum((vectors - self.mean) / self.scale, np.finfo(float).max)


def save_model(
    folder: str, name: str, nodes: DataFrame, features: DataFrame, classes: DataFrame
) -> None:
    """Write a model's tables to a directory that does not already contain a model."""
    model_dfs = (
        nodes.withColumn("model_role", F.lit(name)),
        features.select("feature_idx", "feature", "mean", "scale").coalesce(1),
        classes.select("class_idx", "class_name", "threat_level").coalesce(1),
    )
    writes = [
        tables.make_write_action(df, folder, table)
        for df, table in zip(model_dfs, MODEL_TABLES)
    ]
    run_concurrently(nodes.sparkSession, *writes)


def resolve_model_dir(spark: SparkSession, location: str) -> str:
    """Return the directory containing the tables of the model at ``location``."""
    return store.resolve_version_path(spark, location.partition("#")[0])


def read_model_tables(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the nodes, features and classes of the model at ``folder`` or ``folder#name``."""
    folder, model_name = resolve_model_dir(spark, location), location.partition("#")[2]
    is_stored = model_name.startswith(STORED_PREFIX)
    table_names = ("stored_nodes", *MODEL_TABLES[1:]) if is_stored else MODEL_TABLES
    for table in table_names:
        if not files.exists(spark, tables.table_path(folder, table)):
            raise ModelUnavailable(f"no {table} table in {folder}")
    nodes, features, classes = (
        tables.load(spark, folder, table) for table in table_names
    )
    if is_stored:
        nodes = nodes.withColumnRenamed("location", "model_role")
    if model_name:
        nodes = nodes.filter(
            F.col("model_role") == model_name.removeprefix(STORED_PREFIX)
        )
    return nodes, features, classes


def copy_model(spark: SparkSession, location: str, folder: str, name: str) -> None:
    save_model(folder, name, *read_model_tables(spark, location))


def load_model(spark: SparkSession, location: str) -> Model:
    """Load and validate a model, enforcing size limits because every scoring task gets a copy."""
    row_limits = (MAX_NODES, MAX_FEATURES, MAX_CLASSES)
    try:
        model_dfs = read_model_tables(spark, location)
        reads = [
            df.limit(n + 1).toArrow
            for df, n in zip(model_dfs, (NODES_PER_CHUNK, *row_limits[1:]))
        ]
        nodes, features, classes = run_concurrently(spark, *reads)
        is_single_chunk = len(nodes) <= NODES_PER_CHUNK
        row_counts = (
            len(nodes) if is_single_chunk else model_dfs[0].count(),
            len(features),
            len(classes),
        )
        for table, row_count, limit in zip(MODEL_TABLES, row_counts, row_limits):
            if not 0 < row_count <= limit:
                raise ValueError(f"{table} must have from 1 to {limit} rows")
        nodes = [nodes] if is_single_chunk else _iter_node_chunks(model_dfs[0])
        return _build_model(nodes, features, classes)
    except (*SPARK_ERRORS, ValueError) as error:
        reason = summarize_error(error)
        raise ModelUnavailable(
            f"cannot load the model at {location}: {reason}"
        ) from error


def describe_model(spark: SparkSession, model: str) -> DataFrame:
    """Load a model and list its required input features and its output classes."""
    loaded = load_model(spark, model)
    class_levels = zip(loaded.classes, loaded.threat_levels)
    class_rows = [
        ("class", i, name, level) for i, (name, level) in enumerate(class_levels)
    ]
    feature_rows = [
        ("feature", i, name, None) for i, name in enumerate(loaded.features)
    ]
    schema = "kind string, position int, name string, threat_level string"
    return create_local_df(spark, class_rows + feature_rows, schema).withColumn(
        "model", F.lit(loaded.name)
    )


def _iter_node_chunks(nodes: DataFrame) -> Iterator[pa.Table]:
    """Yield consecutive whole trees in chunks of about `NODES_PER_CHUNK` nodes."""
    node_counts = nodes.groupBy("tree_no").count().toArrow().sort_by("tree_no")
    if node_counts["tree_no"].null_count:
        raise ValueError("a node belongs to no tree")
    boundaries = (
        np.flatnonzero(
            np.diff(node_counts["count"].to_numpy().cumsum() // NODES_PER_CHUNK)
        )
        + 1
    )
    for tree_ids in np.split(node_counts["tree_no"].to_numpy(), boundaries):
        yield nodes.filter(
            F.col("tree_no").between(int(tree_ids[0]), int(tree_ids[-1]))
        ).toArrow()


def _build_model(
    node_chunks: Iterable[pa.Table], features: pa.Table, classes: pa.Table
) -> Model:
    features = features.sort_by("feature_idx")
    classes = classes.sort_by("class_idx")
    sort_keys, model_names, tree_chunks = (
        [("tree_no", "ascending"), ("node_no", "ascending")],
        set(),
        [],
    )
    for nodes in node_chunks:
        model_names.update(nodes["model_role"].unique().to_pylist())
        if len(model_names) > 1:
            raise ValueError(
                f"the folder holds {sorted(model_names)}; choose one with #name"
            )
        tree_chunks = [
            *map(Trees.compacted, tree_chunks),
            _build_trees(nodes.sort_by(sort_keys), len(classes)),
        ]
    if len({(chunk.is_forest, chunk.value.shape[1]) for chunk in tree_chunks}) > 1:
        raise ValueError("its trees are of different kinds")
    trees = (
        Trees.joined([chunk.compacted() for chunk in tree_chunks])
        if len(tree_chunks) > 1
        else tree_chunks[0]
    )
    if trees.feature.max() >= len(features) or trees.root_class.max() >= len(classes):
        raise ValueError("its trees use features or classes that it does not list")
    return Model(
        name=model_names.pop(),
        features=features["feature"].to_pylist(),
        mean=features["mean"].to_numpy(),
        scale=features["scale"].to_numpy(),
        classes=classes["class_name"].to_pylist(),
        threat_levels=classes["threat_level"].to_pylist(),
        trees=trees,
    )


def _build_trees(nodes: pa.Table, n_classes: int) -> Trees:
    """Build `Trees`, mapping per-tree node numbers to row indices in the sorted node table."""

    def get_int_column(name: str) -> np.ndarray:
        return nodes[name].to_numpy().astype(np.int64)

    tree_prefix = get_int_column("tree_no") << 32
    node_keys = tree_prefix + get_int_column("node_no")
    is_leaf = get_int_column("feature_idx") < 0
    child_keys = [
        np.where(is_leaf, node_keys, tree_prefix + get_int_column(side))
        for side in ("left_no", "right_no")
    ]
    if not np.isin(child_keys, node_keys).all():
        raise ValueError("a node's child is missing")
    roots = np.flatnonzero(get_int_column("node_no") == 0)
    referenced_keys = np.concatenate(
        [node_keys[roots], *(keys[~is_leaf] for keys in child_keys)]
    )
    if not len(roots) or len(np.unique(referenced_keys)) < len(referenced_keys):
        raise ValueError(
            "its nodes do not form trees: one is reached twice, or none is a root"
        )
    is_forest = nodes["class_shares"].null_count == 0
    value = (
        to_matrix(nodes["class_shares"])
        if is_forest
        else nodes["leaf_value"].to_numpy()
    )
    return Trees(
        roots=roots,
        root_class=get_int_column("class_idx")[roots],
        feature=get_int_column("feature_idx"),
        threshold=nodes["threshold"].to_numpy(),
        children=np.ascontiguousarray(np.searchsorted(node_keys, child_keys).T),
        cover=get_int_column("cover").astype(float),
        value=value.reshape(len(nodes), -1),
        n_classes=n_classes,
        is_forest=is_forest,
    )
