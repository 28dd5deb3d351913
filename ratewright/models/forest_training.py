"""Train a random forest fraud model with MLlib, consistently across data sizes and clusters."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from ratewright.operators.sampling import SEED
from ratewright.sources import scratch, storage

TREE_COUNT = 300
TREE_DEPTH = 10
TOP_FEATURES = 15

# MLlib stores a weight and a node ID per row per tree, ten times the size of the row itself, and a tree of depth 10
# gains very little from more than a hundred rows per leaf.
MAX_TRAINING_ROWS = 100_000

# Every task sends statistics for every node, so very small tasks add too much overhead.
ROWS_PER_TASK = 13_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. `max_training_rows` caps the balanced training set; see `oversample`."""

    tree_count: int = TREE_COUNT
    tree_depth: int = TREE_DEPTH
    max_training_rows: int = MAX_TRAINING_ROWS
    seed: int = SEED


@dataclass(frozen=True)
class TrainedForest:
    """A fitted MLlib random forest and its input feature names."""

    spark: SparkSession
    model: RandomForestClassificationModel
    names: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        row_count: int,
        feature_names: Sequence[str],
        settings: ForestSettings,
    ) -> "TrainedForest":
        """Train on the `row_count` rows of `examples` (features, label, and a reproducible random `draw` in [0, 1)).

        MLlib samples rows by partition and position. Both are derived from `draw` alone, so sampling is deterministic
        across reruns, clusters and partitions recomputed after an executor failure.
        """
        num_partitions = math.ceil(row_count / ROWS_PER_TASK)
        partitioned = examples.withColumn(
            "task", expr(f"int(draw * {num_partitions})")
        ).repartitionById(num_partitions, "task")
        sorted_examples = partitioned.sortWithinPartitions("draw", "label", "features")
        # Caching node IDs halves training time, since rows need not traverse the tree again at every level.
        classifier = RandomForestClassifier(
            numTrees=settings.tree_count,
            maxDepth=settings.tree_depth,
            seed=settings.seed,
            cacheNodeIds=True,
        )
        model = classifier.fit(
            sorted_examples.select(
                array_to_vector("features").alias("features"), "label"
            )
        )
        return cls(examples.sparkSession, model, tuple(feature_names))

    def importances(self, top_n: int = TOP_FEATURES) -> DataFrame:
        """Return the `top_n` features ranked by normalized impurity-based importance."""
        scores = self.model.featureImportances.toArray()
        ranked = sorted(
            zip(self.names, scores.tolist(), strict=True),
            key=lambda feature: (-feature[1], feature[0]),
        )
        rows = [
            (*feature, rank) for rank, feature in enumerate(ranked[:top_n], start=1)
        ]
        return scratch.small_table(
            self.spark, rows, "feature string, importance double, importance_rank int"
        )

    def to_table(self) -> DataFrame:
        """Convert MLlib's saved node data to the table format that `Forest.from_table` loads."""
        path = scratch.new_scratch_path(self.spark, "forest")
        self.model.write().session(self.spark).save(path)
        model_data = self.spark.read.parquet(storage.join(path, "data"))
        nodes = model_data.selectExpr("bigint(treeID) AS tree_id", "nodeData.*")
        node_fields = {
            "feature": coalesce(
                get(lit(list(self.names)), "split.featureIndex"), lit("")
            ),
            "threshold": expr("coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)"),
            "left_child": col("leftChild"),
            "right_child": col("rightChild"),
            "cover": expr("impurityStats[0] + impurityStats[1]"),
            "fraud_share": expr(
                "impurityStats[1] / (impurityStats[0] + impurityStats[1])"
            ),
        }
        node = struct(
            "id", *[column.alias(name) for name, column in node_fields.items()]
        )
        trees = nodes.groupBy("tree_id").agg(
            sort_array(collect_list(node)).alias("nodes")
        )
        return trees.select("tree_id", *[f"nodes.{name}" for name in node_fields])
