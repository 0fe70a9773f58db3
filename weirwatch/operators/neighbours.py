"""Nearest same-class neighbours, without comparing all pairs of a class.

Each class is partitioned into cells of bounded size along gaps in its features. Each flow's own
cell is searched first, which gives a search radius. Only the other cells that intersect that
radius are then searched as candidates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirwatch.functions.draws import uniform
from weirwatch.kernels import nearest
from weirwatch.kernels.arrays import to_matrix
from weirwatch.operators.labels import encode
from weirwatch.session import cut_lineage, create_local_df

CELL_ROWS = 20_000
MAX_CELLS = 300_000
_MAX_FAN_OUT = 256
_TASKS_PER_CORE = 6
_SAMPLE_ROWS_PER_CELL = 128
_NEIGHBOURS_SCHEMA = (
    "flow_id bigint, label string, neighbour_id bigint, distance double"
)


@dataclass(frozen=True)
class _CellIndex:
    """Spatial index with one k-d tree per class, and each flow's ``root`` and leaf ``cell``."""

    flows: DataFrame
    nodes: np.ndarray
    capacity: int

    @property
    def tasks(self) -> int:
        """Explicit partition count: the search is CPU-bound, so AQE must not size it by bytes."""
        cores = self.flows.sparkSession.sparkContext.defaultParallelism
        return max(1, min(len(self.nodes), _TASKS_PER_CORE * cores))


def find_same_class_neighbours(
    flows: DataFrame, class_sizes: Mapping[str, int], k: int = 5, reach: float = 1.0
) -> DataFrame:
    """Return each flow's ``k`` nearest same-class neighbours, ranked by Euclidean ``distance``.

    The search is exact when ``reach`` is 1. A smaller value searches only the cells within that
    fraction of the search radius, which shuffles less data but may miss neighbours just across a
    cell boundary. Every neighbour nearer than ``reach`` times the true k-th distance is found.
    """
    index = _build_cell_index(flows.select("flow_id", "label", "features"), class_sizes)
    local_results = _search_own_cells(index, k, reach)
    if (index.nodes["feature"] < 0).all():
        return local_results.select(
            "flow_id", "neighbour_rank", "label", "neighbour_id", "distance"
        )

    local_results = cut_lineage(local_results)
    is_query = F.col("cell").isNotNull()
    queries = local_results.filter(is_query).select(
        "cell", "flow_id", "label", "features", "distance"
    )
    distance_window = Window.partitionBy("flow_id").orderBy("distance", "neighbour_id")
    return (
        local_results.filter(~is_query)
        .select("flow_id", "label", "neighbour_id", "distance")
        .unionByName(_search_candidate_cells(index, queries, k))
        .withColumn("neighbour_rank", F.row_number().over(distance_window))
        .filter(F.col("neighbour_rank") <= k)
        .select("flow_id", "neighbour_rank", "label", "neighbour_id", "distance")
    )


def _to_points(table: pa.Table) -> nearest.Points:
    return nearest.Points(table["flow_id"].to_numpy(), to_matrix(table["features"]))


def _build_cell_index(flows: DataFrame, class_sizes: Mapping[str, int]) -> _CellIndex:
    """Start from one cell per class and split oversized cells until none exceeds the capacity.

    The capacity exceeds `CELL_ROWS` only to keep the cell count, and therefore every table that
    is collected or broadcast here, within a small multiple of `MAX_CELLS`.
    """
    cell_sizes = dict(enumerate(class_sizes.values()))
    capacity = max(CELL_ROWS, math.ceil(sum(cell_sizes.values()) / MAX_CELLS))
    flows_with_root = encode(flows, class_sizes).withColumnRenamed("class_idx", "root")

    nodes = np.array([nearest.LEAF] * len(cell_sizes), dtype=nearest.NODE)
    flows_with_cell = flows_with_root.withColumn("cell", F.col("root"))
    while oversized := {
        cell: size for cell, size in cell_sizes.items() if size > capacity
    }:
        nodes = _split_cells(flows_with_cell, nodes, oversized, capacity)
        flows_with_cell = _assign_cells(flows_with_root, nodes)
        cell_sizes = dict(
            flows_with_cell.groupBy("cell")
            .count()
            .filter(F.col("count") > capacity)
            .collect()
        )
    return _CellIndex(flows_with_cell, nodes, capacity)


def _assign_cells(flows_with_root: DataFrame, nodes: np.ndarray) -> DataFrame:
    @F.arrow_udf("int")
    def find_cell(root: pa.Array, flow_id: pa.Array, features: pa.Array) -> pa.Array:
        points = nearest.Points(flow_id.to_numpy(), to_matrix(features))
        return pa.array(nearest.assign_leaves(nodes, root.to_numpy(), points))

    return flows_with_root.withColumn("cell", find_cell("root", "flow_id", "features"))


def _split_cells(
    flows_with_cell: DataFrame,
    nodes: np.ndarray,
    oversized: dict[int, int],
    capacity: int,
) -> np.ndarray:
    """Replace each oversized leaf with a subtree built from a sample of its rows."""
    split_plan = []
    for cell, size in oversized.items():
        fan_out = min(1.5 * size / capacity, _MAX_FAN_OUT)
        split_plan.append((cell, fan_out, fan_out * _SAMPLE_ROWS_PER_CELL / size))

    def build_subtree(sample: pa.Table) -> pa.Table:
        leaf_rows = len(sample) / sample["parts"][0].as_py()
        subtree = nearest.build_kd_tree(
            _to_points(sample.sort_by("flow_id")), leaf_rows
        )
        return pa.table({"cell": sample["cell"][:1], "nodes": [subtree.tobytes()]})

    plan_df = create_local_df(
        flows_with_cell.sparkSession, split_plan, "cell int, parts double, share double"
    )
    subtrees = (
        flows_with_cell.join(F.broadcast(plan_df), "cell")
        .filter(uniform("cell borders", len(nodes), "flow_id") < F.col("share"))
        .groupBy("cell")
        .applyInArrow(build_subtree, "cell int, nodes binary")
    )
    node_arrays, n_nodes = [nodes.copy()], len(nodes)
    for cell, serialized in sorted(subtrees.collect()):
        subtree = np.frombuffer(serialized, dtype=nearest.NODE).copy()
        subtree["child"] += n_nodes - 1
        node_arrays[0][cell] = subtree[0]
        node_arrays.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return np.concatenate(node_arrays)


def _to_neighbour_table(
    queries: pa.Table, ids: np.ndarray, distances: np.ndarray
) -> pa.Table:
    rows, ranks = np.nonzero(ids != queries["flow_id"].to_numpy()[:, None])
    return (
        queries.select(["flow_id", "label"])
        .take(rows)
        .append_column("neighbour_id", pa.array(ids[rows, ranks]))
        .append_column("distance", pa.array(distances[rows, ranks]))
        .append_column("neighbour_rank", pa.array(ranks + 1, pa.int32()))
    )


def _search_own_cells(index: _CellIndex, k: int, reach: float) -> DataFrame:
    """Return each flow's neighbours in its own cell, plus a query row per other candidate ``cell``.

    In a query row, ``distance`` holds the flow's search radius.
    """
    nodes = index.nodes

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("flow_id")
        points = _to_points(cell)
        ids, distances = nearest.find_nearest_neighbours(
            points, points, k, np.full(len(cell), np.inf)
        )
        radius = distances[:, -1]
        rows, leaves = nearest.find_leaves_within_radius(
            nodes, cell["root"][0].as_py(), points, radius * reach
        )
        is_other_cell = leaves != cell["cell"][0].as_py()
        queries = (
            cell.select(["flow_id", "label", "features"])
            .take(rows[is_other_cell])
            .append_column("distance", pa.array(radius[rows[is_other_cell]]))
            .append_column("cell", pa.array(leaves[is_other_cell], pa.int32()))
        )
        tables = [_to_neighbour_table(cell, ids, distances), queries]
        return pa.concat_tables(tables, promote_options="default")

    schema = (
        f"{_NEIGHBOURS_SCHEMA}, neighbour_rank int, features array<double>, cell int"
    )
    by_cell = index.flows.repartitionById(index.tasks, "cell").groupBy("cell")
    return by_cell.applyInArrow(search_cell, schema)


def _search_candidate_cells(index: _CellIndex, queries: DataFrame, k: int) -> DataFrame:
    """Search each query's candidate cell, salting queries and replicating hot cells to limit skew."""
    n_replicas = F.ceil(F.count("*") / index.capacity).cast("int").alias("copies")
    replica_counts = F.broadcast(cut_lineage(queries.groupBy("cell").agg(n_replicas)))
    salted_queries = queries.join(replica_counts, "cell").withColumn(
        "copy", F.pmod(F.hash("flow_id"), "copies")
    )
    replicated_candidates = index.flows.join(replica_counts, "cell").select(
        "cell",
        "flow_id",
        "features",
        F.expr("explode(sequence(0, copies - 1)) AS copy"),
    )

    def search_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(cell_queries):
            empty = np.empty((0, k))
            return _to_neighbour_table(
                cell_queries, empty.astype(np.int64), empty
            ).drop("neighbour_rank")
        ids, distances = nearest.find_nearest_neighbours(
            _to_points(cell_queries),
            _to_points(candidates.sort_by("flow_id")),
            k,
            cell_queries["distance"].to_numpy(),
        )
        return _to_neighbour_table(cell_queries, ids, distances).drop("neighbour_rank")

    grouped_queries, grouped_candidates = (
        df.repartition(index.tasks, "cell", "copy").groupBy("cell", "copy")
        for df in (salted_queries, replicated_candidates)
    )
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_cell, _NEIGHBOURS_SCHEMA
    )
