"""Load a random forest fraud model from a table with one row per tree, and score Arrow batches with it."""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr
from pyspark.sql.types import DoubleType, StructField, StructType

from ratewright.errors import MissingColumnError, UnsuitableDataError
from ratewright.functions.columns import named, quoted
from ratewright.functions.matrices import to_matrix
from ratewright.operators.encoding import text_columns

# The forest is broadcast to every executor; this many nodes take about 200 MB.
MAX_NODES = 4_000_000

# Round off floating-point error from summing the trees, so that it cannot flip an alert at exactly 0.5.
SCORE_DECIMALS = 13

_NODE_NUMBERS = ("threshold", "left_child", "right_child", "cover", "fraud_share")


@dataclass(frozen=True)
class Tree:
    """A tree as per-node arrays, root first. `feature` indexes the forest's features; leaves have child index -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    fraud_share: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf fraud rate for each row of `values`, using a vectorized level-by-level traversal."""
        feature, threshold, child_offsets, depth = self._steps
        row_starts = np.arange(len(values)) * values.shape[1]
        offsets = np.zeros(len(values), np.intp)
        for _ in range(depth):
            offsets = child_offsets[
                offsets
                + (values.ravel()[row_starts + feature[offsets]] > threshold[offsets])
            ]
        return self.fraud_share[offsets // 2]

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return (feature, threshold, child_offsets, depth) for traversal.

        Node n has offset 2n. Its left and right children's offsets are `child_offsets[2n]` and
        `child_offsets[2n + 1]`. Leaves point to themselves.
        """
        is_leaf = self.left < 0
        children = np.where(is_leaf, np.arange(len(is_leaf)), [self.left, self.right]).T
        depth, level = 0, np.array([0])
        while not is_leaf[level].all():
            depth = depth + 1
            level = np.unique(children[level])
        return (
            self.feature.astype(np.intp).repeat(2),
            self.threshold.repeat(2),
            2 * children.ravel(),
            depth,
        )


@dataclass(frozen=True)
class Forest:
    """A tree ensemble and the names of the features used in its splits."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    @classmethod
    def from_table(cls, df: DataFrame) -> "Forest":
        """Load a saved forest after checking that it is non-empty and small enough to broadcast."""
        node_count = df.selectExpr("sum(size(feature))").collect()[0][0]
        if not node_count or node_count > MAX_NODES:
            raise UnsuitableDataError(
                f"A forest must have 1 to {MAX_NODES} nodes, but this one has {node_count or 0}."
            )
        table = df.toArrow().sort_by("tree_id")
        names = pc.list_flatten(table["feature"])
        features = sorted(set(names.unique().to_pylist()) - {""})
        columns = [pc.index_in(names, pa.array(features, pa.string())).fill_null(0)]
        columns += [pc.list_flatten(table[name]) for name in _NODE_NUMBERS]
        tree_ends = np.cumsum(pc.list_value_length(table["feature"]).to_numpy())[:-1]
        return cls(
            tuple(features),
            tuple(
                map(
                    Tree,
                    *(np.split(column.to_numpy(), tree_ends) for column in columns),
                )
            ),
        )

    def including(self, features: Sequence[str]) -> "Forest":
        """Return a copy with additional features, which appear in explanations with zero contribution."""
        return Forest(tuple(dict.fromkeys([*self.features, *features])), self.trees)

    def feature_values(self, df: DataFrame) -> Column:
        """Build the feature array column. Features not in `df` are one-hot indicators named `<text column>_<level>`."""
        categorical_columns = sorted(text_columns(df), key=len, reverse=True)

        def resolve_feature(name: str) -> Column:
            if name in df.columns:
                return expr(f"coalesce(double({quoted(name)}), 0D)")
            for column in categorical_columns:
                if name.startswith(f"{column}_"):
                    return (
                        named(column)
                        .eqNullSafe(name.removeprefix(f"{column}_"))
                        .cast("double")
                    )
            raise MissingColumnError(
                f"The forest splits on {name}, which the table does not have."
            )

        return array(*map(resolve_feature, self.features)).cast("array<double>")

    def score(
        self, df: DataFrame, keep: Sequence[str], name: str = "fraud_probability"
    ) -> DataFrame:
        """Return the `keep` columns of `df` plus column `name`, each row's leaf fraud rate averaged over the trees."""
        inputs = df.select(*map(named, keep), self.feature_values(df).alias("_values"))
        schema = StructType([*inputs.schema[:-1], StructField(name, DoubleType())])
        return inputs.mapInArrow(
            partial(_score_batches, self.broadcast(df.sparkSession), name), schema
        )

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the trees as plain arrays, from which tasks rebuild each `Tree`."""
        return spark.sparkContext.broadcast([astuple(tree) for tree in self.trees])


def _score_batches(
    forest: Broadcast, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trees = [Tree(*arrays) for arrays in forest.value]
    for batch in batches:
        values = to_matrix(batch["_values"])
        scores = sum(tree.predict(values) for tree in trees) / len(trees)
        yield batch.drop_columns("_values").append_column(
            name, pa.array(scores.round(SCORE_DECIMALS))
        )
