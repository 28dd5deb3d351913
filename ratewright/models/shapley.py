"""Exact Shapley values for a forest's scores (path-dependent TreeSHAP; Lundberg, Erion and Lee, 2018).

Each leaf contributes its value times one factor per feature on its path. For a known feature, the
factor is 1 if the row follows the path and 0 otherwise. For an unknown feature, it is the fraction
of the cover that follows the path. A feature's Shapley value in this product is the change in its own
factor times the integral, over t from 0 to 1, of the other factors linearly interpolated from unknown
to known. The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import cache, partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, posexplode
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ratewright.functions.matrices import to_arrays, to_matrix
from ratewright.models.forest import Forest, Tree
from ratewright.session import get_task_slots

# Contributions depend only on a row's split decisions. For large inputs, they are precomputed for every decision
# pattern of up to this many splits, provided the lookup tables fit in 128 MB. Larger forests use one temporary
# table per leaf instead, which is applied to all rows of a batch and then discarded.
TABLE_SPLITS = 10
MAX_TABLE_ENTRIES = 2**24
MIN_TABLE_ROWS = 300

# A branch evaluates one row per distinct decision pattern, so pooling more rows deduplicates more work.
# Trees are split into branches with at most this many patterns, and each branch is split again at the next limit.
BRANCH_KINDS = (2**20, 2**13)
MIN_POOLED_ROWS = 4000
MAX_POOLED_ROWS = 2**19

# Block sizes, in rows, that keep the working arrays in the CPU cache.
_LOOKED_UP_ROWS = 2000
_LEAF_ROWS = 256
_BRANCH_ROWS = 2**14


def base_value(forest: Forest) -> float:
    """Return the forest's expected score when no feature values are known."""
    leaf_means = [
        np.average(tree.fraud_share, weights=tree.cover * (tree.left < 0))
        for tree in forest.trees
    ]
    return float(np.mean(leaf_means))


def repartition_for_explain(df: DataFrame, key: str) -> DataFrame:
    """Repartition the materialized `df` by `key` into a multiple of the number of task slots.

    Partitions are as large as `explain` can pool, regardless of input file sizes.
    """
    task_slots = get_task_slots(df.sparkSession)
    return df.repartition(
        task_slots * (1 + df.count() // (task_slots * MAX_POOLED_ROWS)), key
    )


def explain(
    df: DataFrame, forest: Forest, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `key` and `keep` columns, plus `values` and `contributions` arrays in forest feature order."""
    input_df = df.select(key, *keep, forest.feature_values(df).alias("values"))
    schema = StructType(
        [*input_df.schema, StructField("contributions", ArrayType(DoubleType()))]
    )
    return input_df.mapInArrow(
        partial(_explain_batches, forest.broadcast(df.sparkSession)), schema
    )


def explode_contributions(
    shap_df: DataFrame, forest: Forest, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode the output of `explain` to one row per key and feature, and add the forest's `base_value` as a column."""
    key = shap_df.columns[0]
    exploded_df = shap_df.select(
        "*", posexplode(_feature_names(forest)).alias("index", "feature")
    )
    return exploded_df.selectExpr(
        key,
        "feature",
        "values[index] AS feature_value",
        "contributions[index] AS contribution",
        f"{base_value(forest)!r}D AS base_value",
        *keep,
    )


def global_importance(shap_df: DataFrame, forest: Forest) -> DataFrame:
    """Rank features by mean absolute contribution in the output of `explain`, breaking ties by name."""
    means = ", ".join(
        f"-avg(abs(contributions[{index}]))" for index in range(len(forest.features))
    )
    wide_df = shap_df.agg(
        expr(f"CAST(array({means}) AS ARRAY<DOUBLE>) AS falling"),
        _feature_names(forest).alias("feature"),
    )
    return wide_df.selectExpr(
        "posexplode(sort_array(arrays_zip(falling, feature))) AS (index, entry)"
    ).selectExpr(
        "entry.feature",
        "abs(entry.falling) AS mean_abs_contribution",
        "index + 1 AS importance_rank",
    )


def _feature_names(forest: Forest) -> Column:
    return lit(list(forest.features)).cast("array<string>")


def _explain_batches(
    forest: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees = [Tree(*arrays) for arrays in forest.value]
    tree_paths = [(tree, _leaf_paths(tree)) for tree in trees if tree.left[0] >= 0]
    get_leaf_groups = cache(
        lambda: [
            leaves
            for tree, paths in tree_paths
            for leaves in _group_leaves_by_feature_count(tree, paths)
        ]
    )
    get_lookup_tables = cache(partial(_build_lookup_tables, tree_paths))

    def sum_contributions(values: np.ndarray) -> np.ndarray:
        tables = (
            get_lookup_tables(values.shape[1])
            if len(values) >= MIN_TABLE_ROWS
            else None
        )
        if tables is None and len(values) >= MIN_POOLED_ROWS:
            return _contributions_by_branch([tree for tree, _ in tree_paths], values)
        contributions = np.zeros(values.shape)
        block_size = _LOOKED_UP_ROWS if tables else _LEAF_ROWS
        starts = range(0, len(values), block_size)
        blocks = [
            (
                values[start : start + block_size].T.copy(),
                contributions[start : start + block_size],
            )
            for start in starts
        ]
        if tables:
            for columns, total in blocks:
                for leaves, table in tables:
                    total += table.take(_pack_bits(leaves.decisions(columns)), axis=0)
        else:
            for leaves in get_leaf_groups():
                contribution_fn = (
                    leaves.looked_up()
                    if leaves.is_worth_tables(len(values))
                    else leaves.contributions
                )
                for columns, total in blocks:
                    total += contribution_fn(leaves.decisions(columns), len(columns))
        return contributions

    for pool in _pool_batches(batches):
        sums = sum_contributions(
            np.concatenate([to_matrix(batch["values"]) for batch in pool])
        )
        for batch, batch_sums in zip(
            pool,
            np.split(sums, np.cumsum([len(batch) for batch in pool])),
            strict=False,
        ):
            yield batch.append_column(
                "contributions", to_arrays(batch_sums / len(trees))
            )


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Buffer consecutive batches until they reach `MAX_POOLED_ROWS` rows or `MAX_TABLE_ENTRIES` values."""
    pool, row_count = [], 0
    for batch in filter(len, batches):
        pool.append(batch)
        row_count += len(batch)
        if (
            row_count >= MAX_POOLED_ROWS
            or row_count * len(batch["values"][0]) >= MAX_TABLE_ENTRIES
        ):
            yield pool
            pool, row_count = [], 0
    if pool:
        yield pool


def _contributions_by_branch(trees: list[Tree], values: np.ndarray) -> np.ndarray:
    """Return the contributions summed over all trees, with shape (rows, features)."""
    trees, columns = _rank_encode(trees, values)
    total = np.zeros(columns.shape)
    for tree in trees:
        _Branch(tree, [0], {}).add_to(total, columns, BRANCH_KINDS)
    return total.T


def _rank_encode(
    trees: list[Tree], values: np.ndarray
) -> tuple[list[Tree], np.ndarray]:
    """Replace each threshold and feature value with the number of that feature's distinct thresholds below it.

    Return the encoded trees and a (features, rows) array. Split decisions are unchanged, and ranks usually fit in a byte.
    """
    split_features = np.concatenate(
        [np.where(tree.left < 0, -1, tree.feature) for tree in trees]
    )
    thresholds = np.concatenate([tree.threshold for tree in trees])
    bin_edges = [
        np.unique(thresholds[split_features == feature])
        for feature in range(values.shape[1])
    ]
    ranks = np.zeros(len(thresholds), np.min_scalar_type(max(map(len, bin_edges))))
    columns = np.zeros(values.shape[::-1], ranks.dtype)
    for feature, (edges, column) in enumerate(zip(bin_edges, values.T, strict=True)):
        ranks[split_features == feature] = np.searchsorted(
            edges, thresholds[split_features == feature]
        )
        columns[feature] = np.where(np.isnan(column), 0, np.searchsorted(edges, column))
    ranks_by_tree = np.split(ranks, np.cumsum([len(tree.left) for tree in trees]))
    return [
        replace(tree, threshold=tree_ranks)
        for tree, tree_ranks in zip(trees, ranks_by_tree, strict=False)
    ], columns


class _Branch:
    """The subtree rooted at the last node of `path`, in a tree with rank-encoded thresholds.

    Rows with the same decision pattern get the same contributions. Rows share a pattern if they are within the path's
    `bounds` for the same features and agree on the subtree's splits, ignoring splits on out-of-bounds features.
    """

    def __init__(
        self, tree: Tree, path: list[int], bounds: dict[int, tuple[int, float]]
    ):
        self.tree = tree
        self.bounds = bounds
        node = path[-1]
        self.children = []
        self.routes = [path]
        self.cuts = {feature: set() for feature in bounds}
        if tree.left[node] >= 0:
            feature = int(tree.feature[node])
            threshold = int(tree.threshold[node])
            low, high = bounds.get(feature, (-1, math.inf))
            left = _Branch(
                tree,
                [*path, int(tree.left[node])],
                bounds | {feature: (low, min(high, threshold))},
            )
            right = _Branch(
                tree,
                [*path, int(tree.right[node])],
                bounds | {feature: (max(low, threshold), high)},
            )
            self.children = [left, right]
            self.routes = left.routes + right.routes
            self.cuts = {
                key: {*left.cuts.get(key, ()), *right.cuts.get(key, ())}
                for key in left.cuts | right.cuts
            }
            self.cuts[feature].add(threshold)
        self.states = {
            feature: 1 + len(thresholds) + (feature in bounds)
            for feature, thresholds in self.cuts.items()
        }
        self.kind_count = math.prod(self.states.values())

    def add_to(
        self, total: np.ndarray, columns: np.ndarray, pattern_limits: Sequence[int]
    ) -> None:
        """Add the subtree's contributions to `total` in place. `total` and `columns` have shape (features, rows)."""
        if self.kind_count > pattern_limits[0] and self.children:
            for child in self.children:
                child.add_to(total, columns, pattern_limits)
            return
        unique_indices, inverse_indices = _factorize(
            self._kinds(columns), self.kind_count
        )
        remaining_limits = [
            limit for limit in pattern_limits[1:] if limit < self.kind_count
        ]
        table = self._contributions(
            columns.take(unique_indices, axis=1), remaining_limits
        )
        for start in range(0, len(inverse_indices), _BRANCH_ROWS):
            block = slice(start, start + _BRANCH_ROWS)
            for feature in self.cuts:
                total[feature, block] += table[feature].take(
                    inverse_indices[block], mode="wrap"
                )

    def _contributions(
        self, columns: np.ndarray, pattern_limits: Sequence[int]
    ) -> np.ndarray:
        if not pattern_limits:
            leaves = _Leaves(self.tree, self.routes)
            return leaves.contributions(leaves.decisions(columns), len(columns)).T
        table = np.zeros(columns.shape)
        self.add_to(table, columns, pattern_limits)
        return table

    def _kinds(self, columns: np.ndarray) -> np.ndarray:
        """Encode each row's decision pattern as a mixed-radix integer with one digit per feature."""
        patterns = np.zeros(columns.shape[1], np.min_scalar_type(self.kind_count))
        for feature, thresholds in self.cuts.items():
            column = columns[feature]
            radix = self.states[feature]
            digit = np.full(
                len(column), feature in self.bounds, np.min_scalar_type(radix)
            )
            for threshold in thresholds:
                digit += (column > threshold).view(np.uint8)
            low, high = self.bounds.get(feature, (-1, math.inf))
            if low >= 0:
                digit *= (column > low).view(np.uint8)
            if high < math.inf:
                digit *= (column <= high).view(np.uint8)
            patterns *= radix
            patterns += digit
        return patterns


def _factorize(
    patterns: np.ndarray, pattern_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative row index per distinct pattern, and the inverse indices that map every row to one."""
    if pattern_count > 32 * len(patterns):
        return np.unique(patterns, return_index=True, return_inverse=True)[1:]
    patterns, row_indices, lookup = (
        patterns.astype(np.intp),
        np.arange(len(patterns)),
        np.empty(pattern_count, np.intp),
    )
    lookup[patterns] = row_indices
    unique_indices = np.flatnonzero(lookup.take(patterns) == row_indices)
    lookup[patterns[unique_indices]] = row_indices[: len(unique_indices)]
    return unique_indices, lookup.take(patterns)


def _group_leaves_by_feature_count(
    tree: Tree, paths: list[list[int]]
) -> list["_Leaves"]:
    """Group a tree's leaves by the number of distinct split features on their paths."""
    feature = tree.feature.tolist()
    groups = defaultdict(list)
    for path in paths:
        groups[len({feature[node] for node in path[:-1]})].append(path)
    return [_Leaves(tree, group) for group in groups.values()]


def _leaf_paths(tree: Tree) -> list[list[int]]:
    """Return all root-to-leaf paths in depth-first order, so that neighbouring leaves are adjacent."""
    left = tree.left.tolist()
    right = tree.right.tolist()
    paths, stack = [], [[0]]
    while stack:
        path = stack.pop()
        if left[path[-1]] < 0:
            paths.append(path)
        else:
            stack += [[*path, left[path[-1]]], [*path, right[path[-1]]]]
    return paths


class _Leaves:
    """A subset of one tree's leaves, stored as matrices of shape (leaves, depth).

    Each distinct feature on a path has one `slot` for its factor. Shorter paths are padded with steps and slots
    that every row follows, so the padding contributes nothing.
    """

    def __init__(self, tree: Tree, paths: list[list[int]]):
        max_length = max(map(len, paths))
        nodes = np.array(
            [path + path[-1:] * (max_length - len(path)) for path in paths]
        )
        parent, child = nodes[:, :-1], nodes[:, 1:]
        self.is_padding = parent == child
        self.goes_right = tree.right[parent] == child
        split_nodes = np.where(self.is_padding, 0, parent)
        unique_splits = np.unique(split_nodes)
        self.split_feature = tree.feature[unique_splits]
        self.split_threshold = tree.threshold[unique_splits, None]
        self.split = np.searchsorted(unique_splits, split_nodes)
        path_features = tree.feature[split_nodes]
        first_step = (path_features[:, :, None] == path_features[:, None, :]).argmax(
            axis=2
        )
        self.slot = np.take_along_axis(
            (first_step == np.arange(max_length - 1)).cumsum(axis=1) - 1,
            first_step,
            axis=1,
        )
        self.share = np.ones((len(paths), self.slot.max() + 1))
        self.feature = np.zeros(self.share.shape, int)
        np.put_along_axis(self.feature, self.slot, path_features, axis=1)
        np.multiply.at(
            self.share,
            (np.arange(len(paths))[:, None], self.slot),
            tree.cover[child] / tree.cover[parent],
        )
        self.value = tree.fraud_share[nodes[:, -1]]

    def decisions(self, columns: np.ndarray) -> np.ndarray:
        """Map a (features, rows) array to a (splits, rows) mask that is true where the row goes right."""
        return columns[self.split_feature] > self.split_threshold

    def contributions(self, decisions: np.ndarray, feature_count: int) -> np.ndarray:
        """Return these leaves' Shapley contributions for the given split decisions, with shape (rows, features)."""
        follows_path = np.ones((*self.share.shape, decisions.shape[1]), bool)
        for slot, follows_step in zip(
            self.slot.T, ~self._strays(decisions).transpose(1, 0, 2), strict=True
        ):
            follows_path[np.arange(len(slot)), slot] &= follows_step
        return self._per_slot(follows_path).reshape(
            self.share.size, -1
        ).T @ self._slot_features(feature_count)

    def is_worth_tables(self, row_count: int) -> bool:
        return 2 ** self.share.shape[1] <= min(row_count, 2**TABLE_SPLITS)

    def looked_up(self) -> Callable[[np.ndarray, int], np.ndarray]:
        """Return a version of `contributions` that uses per-leaf lookup tables keyed by a bitmask of off-path slots."""
        leaf_count, slot_count = self.share.shape
        all_patterns = (
            np.arange(2**slot_count) >> np.arange(slot_count)[:, None]
        ) & 1 == 0
        table = (
            self._per_slot(all_patterns[None])
            .transpose(0, 2, 1)
            .reshape(-1, slot_count)
        )
        slot_bits = (1 << self.slot[..., None]).astype(np.uint16)
        leaf_offsets = np.arange(leaf_count) << slot_count
        get_slot_features = cache(self._slot_features)

        def look_up_contributions(
            decisions: np.ndarray, feature_count: int
        ) -> np.ndarray:
            indices = (
                np.bitwise_or.reduce(self._strays(decisions) * slot_bits, axis=1).T
                + leaf_offsets
            )
            return table.take(indices, axis=0).reshape(
                len(indices), -1
            ) @ get_slot_features(feature_count)

        return look_up_contributions

    def _strays(self, decisions: np.ndarray) -> np.ndarray:
        """Return a (leaves, depth, rows) mask that is true where the row diverges from the leaf's path."""
        return (decisions[self.split] != self.goes_right[..., None]) & ~self.is_padding[
            ..., None
        ]

    def _slot_features(self, feature_count: int) -> np.ndarray:
        return (self.feature.reshape(-1, 1) == np.arange(feature_count)).astype(float)

    def _per_slot(self, follows_path: np.ndarray) -> np.ndarray:
        """Return each slot's Shapley value given the `follows_path` mask, with shape (leaves, slots, rows)."""
        t, weight = _quadrature((self.share.shape[1] + 1) // 2)
        cover_fraction = self.share[..., None]
        value = self.value[:, None, None]
        off_path_factor = cover_fraction * (1 - t)
        on_path_factor = off_path_factor + t
        # In log space, the products for all rows and quadrature points reduce to one matrix multiplication per leaf.
        log_ratios = np.log(on_path_factor / off_path_factor).transpose(0, 2, 1)
        products = np.exp(
            log_ratios @ follows_path.astype(float)
            + np.log(off_path_factor).sum(axis=1)[..., None]
        )
        on_path_shap = (
            value * weight * (1 - cover_fraction) / on_path_factor
        ) @ products
        off_path_shap = (-value * weight / (1 - t)) @ products
        return np.where(follows_path, on_path_shap, off_path_shap)


def _quadrature(point_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gauss-Legendre points and weights for the interval [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(point_count)
    return (points + 1) / 2, weights / 2


def _build_lookup_tables(
    routed: list[tuple[Tree, list[list[int]]]], feature_count: int
) -> list[tuple] | None:
    """Group leaves and precompute contributions for every decision pattern. Return None if the forest is too large."""
    groups = []
    for tree, paths in routed:
        splits = set()
        for path in paths:
            if not splits or len(splits.union(path[:-1])) > TABLE_SPLITS:
                splits = set()
                groups.append((tree, []))
            splits.update(path[:-1])
            groups[-1][1].append(path)
            if (
                len(splits) > TABLE_SPLITS
                or len(groups) * 2**TABLE_SPLITS * feature_count > MAX_TABLE_ENTRIES
            ):
                return None
    tables = []
    for leaves in starmap(_Leaves, groups):
        bits = np.arange(len(leaves.split_feature))
        all_patterns = (np.arange(2 ** len(bits)) >> bits[:, None]) & 1 == 1
        tables.append((leaves, leaves.contributions(all_patterns, feature_count)))
    return tables


def _pack_bits(decisions: np.ndarray) -> np.ndarray:
    """Pack each row's split decisions into an integer bitmask."""
    return (decisions << np.arange(len(decisions), dtype=np.uint16)[:, None]).sum(
        axis=0, dtype=np.uint16
    )
