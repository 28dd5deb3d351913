"""Binary classification metrics for predicted probabilities and 0/1 labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)

from ratewright.operators.joins import broadcast_if_small
from ratewright.operators.ordering import running_counts
from ratewright.sources.scratch import materialize

AUC_TOLERANCE = 0.005
AUC_BUCKETS = 4096

_AUC = "try_divide(sum(positives * (negatives_below + negatives / 2)), double(sum(positives)) * sum(negatives))"


def roc_curve(rows: DataFrame, label: str, score: str) -> DataFrame:
    """Return true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    return _score_counts(rows, label, score).selectExpr(
        f"{score} AS threshold",
        "positives_total - positives_below AS true_positives",
        "negatives_total - negatives_below AS false_positives",
        "try_divide(true_positives, positives_total) AS true_positive_rate",
        "try_divide(false_positives, negatives_total) AS false_positive_rate",
    )


def classification_metrics(
    rows: DataFrame, label: str, score: str, threshold: float = 0.5
) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, precision, recall and F1 at `threshold`, plus exact AUC."""
    predicted_positive = col(score) >= threshold
    cells = {
        "true_positives": when(predicted_positive, col("positives")),
        "false_positives": when(predicted_positive, col("negatives")),
        "false_negatives": when(~predicted_positive, col("positives")),
        "true_negatives": when(~predicted_positive, col("negatives")),
    }
    confusion_df = _score_counts(rows, label, score).agg(
        *[coalesce(F.sum(count), lit(0)).alias(name) for name, count in cells.items()],
        expr(f"{_AUC} AS roc_auc"),
    )
    rates = {
        "accuracy": f"true_positives + true_negatives, {' + '.join(cells)}",
        "precision": "true_positives, true_positives + false_positives",
        "recall": "true_positives, true_positives + false_negatives",
        "f1": "2 * true_positives, 2 * true_positives + false_positives + false_negatives",
    }
    rate_exprs = [
        f"coalesce(try_divide({fraction}), 0) AS {name}"
        for name, fraction in rates.items()
    ]
    return confusion_df.selectExpr(*cells, *rate_exprs, "roc_auc")


def auc_by_group(rows: DataFrame, label: str, score: str, group_col: str) -> DataFrame:
    """Return `positives`, `negatives` and exact `auc` per non-null group. `auc` is null for single-class groups."""
    return (
        _score_counts(rows, label, score, [group_col])
        .groupBy(group_col)
        .agg(*_auc_columns())
    )


def approximate_auc_by_group(
    rows: DataFrame,
    label: str,
    score: str,
    group_col: str,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Approximate `auc_by_group` to within `tolerance` by counting scores in fixed-width buckets in a single scan.

    Only pairs within a bucket of unequal scores can be misranked, which bounds each group's
    error. Groups whose error bound exceeds the tolerance fall back to the exact AUC.
    """
    rows = rows.dropna(subset=[group_col, label, score])
    bucket = floor(greatest(lit(0), least(score, lit(1))) * AUC_BUCKETS).alias("bucket")
    buckets_df = rows.groupBy(group_col, bucket).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in _class_conditions(label).items()
        ],
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(group_col).orderBy("bucket")
    ) - col("negatives")
    error_bound = "try_divide(sum(IF(mixed, positives / 2 * negatives, 0)), double(sum(positives)) * sum(negatives))"
    exceeds_tolerance = expr(
        f"coalesce({error_bound} > {tolerance!r}D, false) AS crowded"
    )
    estimates_df = materialize(
        buckets_df.withColumn("negatives_below", negatives_below)
        .groupBy(group_col)
        .agg(*_auc_columns(), exceeds_tolerance)
    )
    accepted_df = estimates_df.filter("NOT crowded").drop("crowded")
    fallback_groups_df = estimates_df.filter("crowded")
    if fallback_groups_df.isEmpty():
        return accepted_df
    fallback_rows_df = rows.join(
        broadcast_if_small(fallback_groups_df), group_col, "left_semi"
    )
    return accepted_df.unionByName(
        auc_by_group(fallback_rows_df, label, score, group_col)
    )


def _class_conditions(label: str) -> dict[str, Column]:
    return {"positives": expr(f"{label} = 1"), "negatives": expr(f"{label} != 1")}


def _score_counts(
    rows: DataFrame, label: str, score: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    return running_counts(
        rows.select(*group_cols, label, score).dropna(),
        score,
        _class_conditions(label),
        group_cols,
    )


def _auc_columns() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        expr(f"{_AUC} AS auc"),
    ]
