"""Builders for small test tables, models and micro-batches. All data is synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weirwatch.config import (
    BoostParams,
    ForestParams,
    Params,
    PrepareParams,
    TrainParams,
)
from weirwatch.session import create_local_df
from weirwatch.sources import files, tables
from weirwatch.sources.models import save_model

NAN, INF = float("nan"), float("inf")
FLOWS_SCHEMA = "flow_id bigint, label string, features array<double>"
XY_FLOWS_SCHEMA = "flow_id bigint, x double, y double, label string"
FAST_PARAMS = Params(
    prepare=PrepareParams(class_rows=60),
    train=TrainParams(
        ForestParams(trees=5, max_depth=4),
        BoostParams(rounds=3, max_depth=2, row_share=0.8),
        BoostParams(rounds=3, max_depth=2, max_leaves=3),
    ),
)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after a fixed, hour-aligned base time."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with a standard table's schema, filling missing columns with null."""
    schema = StructType.fromDDL(tables.SCHEMAS[name])
    return create_local_df(
        spark, [[row.get(c) for c in schema.names] for row in rows], schema
    )


def live_flows(
    spark: SparkSession, vectors: list, instance: str = "a", first_id: int = 0
):
    rows = [
        (i, timestamp_at(i), instance, vector)
        for i, vector in enumerate(vectors, start=first_id)
    ]
    return create_local_df(spark, rows, tables.SCHEMAS["live_flows"])


def make_clusters(
    class_sizes: Mapping[str, int], width: int = 2, seed: int = 0
) -> list[tuple]:
    """Generate `FLOWS_SCHEMA` rows, with the k-th class clustered around (10k, 10k, ...)."""
    rng = np.random.default_rng(seed)
    labels = [
        (k, label)
        for k, (label, size) in enumerate(class_sizes.items())
        for _ in range(size)
    ]
    return [
        (flow_id, label, rng.normal(10 * k, 1, width).tolist())
        for flow_id, (k, label) in enumerate(labels)
    ]


def save_stump_model(spark: SparkSession, model_dir: str, threshold: float) -> str:
    """Save a stump on ``x`` and ``y`` predicting ``flood`` if ``x >= threshold``, else ``calm``."""
    nodes = [
        (0, 0, 0, -1, 0.0, -1, -1, 4, 0.0),
        (1, 1, 0, 0, (threshold - 1) / 2, 1, 2, 4, 0.0),
        (1, 1, 1, -1, 0.0, -1, -1, 3, -1.0),
        (1, 1, 2, -1, 0.0, -1, -1, 1, 1.0),
    ]
    nodes_schema = """tree_no int, class_idx int, node_no int, feature_idx int, threshold double,
        left_no int, right_no int, cover bigint, leaf_value double"""
    features = [(0, "x", 1.0, 2.0), (1, "y", 0.0, 1.0)]
    classes = [(0, "calm", "LOW"), (1, "flood", "CRITICAL")]
    save_model(
        model_dir,
        Path(model_dir).name,
        create_local_df(spark, nodes, nodes_schema),
        create_local_df(spark, features, tables.SCHEMAS["model_features"]),
        create_local_df(spark, classes, tables.SCHEMAS["model_classes"]),
    )
    return model_dir


def make_micro_batches(data_dir: str, name: str, n_batches: int = 2) -> list[pa.Table]:
    """Split a standard table into random batches to simulate late-arriving data.

    The last batch also duplicates some rows from the first.
    """
    rows = pq.read_table(tables.table_path(data_dir, name))
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), n_batches
    )
    batch_indices[-1] = np.concatenate([batch_indices[-1], batch_indices[0][::3]])
    return [rows.take(indices) for indices in batch_indices]


def write_micro_batch(batch: pa.Table | DataFrame, target_dir: str) -> None:
    Path(target_dir).mkdir(parents=True, exist_ok=True)
    batch = batch.toArrow() if isinstance(batch, DataFrame) else batch
    pq.write_table(batch, f"{target_dir}/{uuid.uuid4().hex}.parquet")


@contextmanager
def stopped_before(part: str) -> Iterator[None]:
    """Inject and expect a failure just before the job commits a path containing ``part``."""
    original_rename = files.rename

    def fail_or_rename(spark: SparkSession, source: str, target: str) -> None:
        if part in target:
            raise InterruptedError("stopped by the test")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "rename", fail_or_rename)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield
