"""Exact k-nearest-neighbour search without an all-pairs comparison.

The feature space is partitioned into cells with similar point counts. Each point first searches its
own cell, which gives an upper bound on the distance to its true neighbours. It then searches only the
other cells within that radius. The partitioning affects performance only, never the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    xxhash64,
)

from ratewright.functions.columns import uniform
from ratewright.functions.matrices import to_arrays, to_matrix
from ratewright.operators.joins import join_parents
from ratewright.session import get_shuffle_partitions
from ratewright.sources.scratch import materialize

POINTS_PER_CELL = 100_000
MIN_POINTS_PER_CELL = 500
CELLS_PER_TASK = 4

# Queries from other cells are salted into groups of about this size, and the cell's points are replicated per group.
VISITORS_PER_PARTY = 200_000

# Splits are computed from a sample of this many points per cell, which bounds the data collected and broadcast.
SAMPLE_PER_CELL = 32
MAX_CELLS = 32_768

# Within a task, distances are computed between blocks of at most this many points.
_BLOCK = 128


@dataclass(frozen=True)
class Cells:
    """A k-d tree. Cell c splits into 2c (values at or below the threshold) and 2c + 1 (values above it)."""

    cuts: dict[int, tuple[int, float]]

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Build a tree by median splits on the axis of greatest spread, until no cell exceeds `leaf_size` points."""
        cuts, stack = {}, [(1, points)]
        while stack:
            cell, cell_points = stack.pop()
            if len(cell_points) <= leaf_size or cell >= 2**62:
                continue
            median = np.median(cell_points, axis=0)
            axis = int(np.abs(cell_points - median).sum(axis=0).argmax())
            values = cell_points[:, axis]
            # Many points may tie on the median; assign them to the side that gives the more balanced split.
            ties_go_right = np.count_nonzero(values < median[axis]) > np.count_nonzero(
                values > median[axis]
            )
            left_mask = (
                values < median[axis] if ties_go_right else values <= median[axis]
            )
            if not left_mask.all():
                cuts[cell] = (
                    axis,
                    (values[left_mask].max() + values[~left_mask].min()) / 2,
                )
                stack += [
                    (2 * cell, cell_points[left_mask]),
                    (2 * cell + 1, cell_points[~left_mask]),
                ]
        return cls(cuts)

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf cell with the indices of the points inside it or closer to it than their radius."""
        stack = [(1, np.arange(len(points)), np.zeros(points.shape))]
        while stack:
            cell, indices, parent_sq_dists = stack.pop()
            if cell not in self.cuts:
                yield cell, indices
                continue
            axis, threshold = self.cuts[cell]
            offset = points[indices, axis] - threshold
            for child, outside in ((2 * cell, offset > 0), (2 * cell + 1, offset <= 0)):
                sq_dists = parent_sq_dists.copy()
                sq_dists[outside, axis] = offset[outside] ** 2
                in_range = ~outside | (sq_dists.sum(axis=1) < radius[indices] ** 2)
                if in_range.any():
                    stack.append((child, indices[in_range], sq_dists[in_range]))

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf cell that contains each point."""
        cells = np.empty(len(points), np.int64)
        for cell, indices in self.within(points, np.zeros(len(points))):
            cells[indices] = cell
        return cells


def nearest_neighbours(df: DataFrame, count: int) -> DataFrame:
    """For each of `points` (id bigint, features array<double>), its `count` nearest others by Euclidean distance.

    Returns (id, rank, neighbour, distance), with rank counting from 1. `points` is read several times.
    """
    # Identical points need only count + 1 representatives. The rest are excluded from the search, and the
    # rank filter drops most of them before the shuffle.
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("id"))
    representatives_df = materialize(
        df.withColumn("copy", duplicate_rank).filter(col("copy") <= count + 1)
    )
    size, max_copies = representatives_df.agg(F.count("*"), F.max("copy")).collect()[0]
    neighbours_df = _knn_search(
        representatives_df.select("id", "features"), size, count
    )
    if max_copies != count + 1:
        return neighbours_df
    ids_df = representatives_df.groupBy("features").agg(
        sort_array(collect_list("id")).alias("first")
    )
    dupes_df = ids_df.filter(F.size("first") > count).selectExpr(
        "xxhash64(features) AS spot", "features AS at", "first"
    )
    matched_df = join_parents(
        df.withColumn("spot", xxhash64("features")), materialize(dupes_df), "spot"
    )
    excluded_df = matched_df.filter("features = at AND id > array_max(first)")
    pairs_df = excluded_df.select(
        "id", posexplode(F.slice("first", 1, count)).alias("index", "neighbour")
    )
    return neighbours_df.union(
        pairs_df.selectExpr("id", "index + 1 AS rank", "neighbour", "0D AS distance")
    )


def _knn_search(df: DataFrame, size: int, count: int) -> DataFrame:
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    cells_for_parallelism = min(
        CELLS_PER_TASK * num_partitions, size // MIN_POINTS_PER_CELL
    )
    num_cells = min(
        MAX_CELLS, max(1, math.ceil(size / POINTS_PER_CELL), cells_for_parallelism)
    )
    sample = (
        df.filter(uniform(0, "id") * size < num_cells * SAMPLE_PER_CELL)
        .select("features")
        .toArrow()
    )
    cuts = spark.sparkContext.broadcast(
        Cells.around(to_matrix(sample["features"]), SAMPLE_PER_CELL * 3 // 2).cuts
    )
    num_tasks = min(num_partitions, 2 * num_cells)

    result_schema = "id bigint, neighbours array<bigint>, distances array<double>"
    assigned_df = df.mapInArrow(
        partial(_assign_cells, cuts), "id bigint, features array<double>, cell bigint"
    )
    local_df = materialize(
        assigned_df.repartition(num_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell_table: _search_own_cell(cuts, count, cell_table),
            f"{result_schema}, features array<double>, cell bigint, visits array<bigint>",
        )
    )
    queries_df = local_df.selectExpr(
        "explode(visits) AS cell",
        "id",
        "features",
        "element_at(distances, -1) AS radius",
    )
    # Safe to broadcast: with one row per cell, it has the same size bound as the tree.
    salts_df = broadcast(
        queries_df.groupBy("cell").agg(
            ceil(F.count("*") / VISITORS_PER_PARTY).alias("parties")
        )
    )
    queries_df = queries_df.join(salts_df, "cell").withColumn(
        "party", expr("pmod(xxhash64(id), parties)")
    )
    targets_df = local_df.join(salts_df, "cell").selectExpr(
        "cell AS host",
        "explode(sequence(0, parties - 1)) AS copy",
        "id AS resident",
        "features AS place",
    )
    cross_cell_df = (
        queries_df.repartition(num_tasks, "cell", "party")
        .groupBy("cell", "party")
        .cogroup(
            targets_df.repartition(num_tasks, "host", "copy").groupBy("host", "copy")
        )
        .applyInArrow(
            lambda queries, targets: _search_neighbouring_cell(count, queries, targets),
            result_schema,
        )
    )
    candidates_df = cross_cell_df.union(
        local_df.select(cross_cell_df.columns)
    ).selectExpr(
        "id", "inline(arrays_zip(neighbours, distances)) AS (neighbour, distance)"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("id").orderBy("distance", "neighbour"))
        .alias("rank")
    )
    ranked_df = candidates_df.filter("distance < double('inf')").select(
        "id", rank, "neighbour", "distance"
    )
    return ranked_df.filter(col("rank") <= count)


def _assign_cells(
    cuts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "cell", pa.array(Cells(cuts.value).home(to_matrix(batch["features"])))
        )


def _search_own_cell(cuts: Broadcast, count: int, cell_table: pa.Table) -> pa.Table:
    cell_table = cell_table.sort_by("id")
    ids = cell_table["id"].to_numpy()
    points = to_matrix(cell_table["features"])
    neighbours, distances = _local_knn(
        ids, points, np.full(len(ids), np.inf), ids, points, count
    )
    cell_queries = dict(Cells(cuts.value).within(points, distances[:, -1]))
    cell_queries[cell_table["cell"][0].as_py()] = np.empty(0, np.intp)
    query_idx = np.concatenate(list(cell_queries.values()))
    cell_ids = np.repeat(
        np.fromiter(cell_queries, np.int64),
        [len(indices) for indices in cell_queries.values()],
    )
    order = np.argsort(query_idx)
    probe_cells = pa.ListArray.from_arrays(
        np.searchsorted(query_idx[order], np.arange(len(ids) + 1)), cell_ids[order]
    )
    result_cols = {
        "id": ids,
        "neighbours": to_arrays(neighbours),
        "distances": to_arrays(distances),
    }
    point_cols = {"features": cell_table["features"], "cell": cell_table["cell"]}
    return pa.table({**result_cols, **point_cols, "visits": probe_cells})


def _search_neighbouring_cell(
    count: int, queries: pa.Table, targets: pa.Table
) -> pa.Table:
    if not targets.num_rows:
        queries = queries.slice(0, 0)
    targets = targets.sort_by("resident")
    ids = queries["id"].to_numpy()
    radius = queries["radius"].to_numpy()
    neighbours, distances = _local_knn(
        ids,
        to_matrix(queries["features"]),
        radius,
        targets["resident"].to_numpy(),
        to_matrix(targets["place"]),
        count,
    )
    return pa.table(
        {
            "id": ids,
            "neighbours": to_arrays(neighbours),
            "distances": to_arrays(distances),
        }
    )


def _local_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    radius: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the two-phase search in one task, on blocks instead of cells. Missing neighbours have infinite distance."""
    neighbours = np.zeros((len(queries), count), np.int64)
    distances = np.full((len(queries), count), np.inf)
    if not len(queries):
        return neighbours, distances
    tree = Cells.around(points, _BLOCK)
    indices_by_block = dict(tree.within(points, np.zeros(len(points))))

    def search_block(block: int, query_idx: np.ndarray) -> None:
        target_idx = indices_by_block.get(block, [])
        for start in range(0, len(query_idx), _BLOCK):
            rows = query_idx[start : start + _BLOCK]
            difference = queries[rows, None] - points[target_idx]
            dists = np.sqrt(np.einsum("ijk,ijk->ij", difference, difference))
            dists[query_ids[rows, None] == ids[target_idx]] = np.inf
            all_ids = np.hstack(
                [neighbours[rows], np.broadcast_to(ids[target_idx], dists.shape)]
            )
            dists = np.hstack([distances[rows], dists])
            best = np.argsort(dists, axis=1, kind="stable")[:, :count]
            neighbours[rows], distances[rows] = np.take_along_axis(
                all_ids, best, 1
            ), np.take_along_axis(dists, best, 1)

    query_blocks = tree.home(queries)
    for block, query_idx in tree.within(queries, np.zeros(len(queries))):
        search_block(block, query_idx)
    for block, query_idx in tree.within(queries, np.minimum(radius, distances[:, -1])):
        search_block(block, query_idx[query_blocks[query_idx] != block])
    return neighbours, distances
