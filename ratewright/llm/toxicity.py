"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The network is most sensitive to toxicity in its best-represented language, so a single threshold would miss toxic
texts in the others. Thresholds are calibrated on out-of-fold logits. Scores depend only on the text: languages are
inferred by clustering word frequency vectors, since a corpus's language labels may be missing or wrong.

Training uses every labelled text, without truncation. Texts are randomly partitioned into shards of bounded size, on
which tasks count words, train and cluster. Spark aggregates the results, and only the aggregates reach the driver.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt

from ratewright.functions.columns import uniform
from ratewright.functions.matrices import to_arrays, to_matrix
from ratewright.llm.batches import chunk_by_size, make_text_udf
from ratewright.llm.columns import broadcast_if_few_rows, empty_if_null
from ratewright.llm.convnet import (
    VOCAB_SIZE,
    Network,
    hash_words,
    sigmoid,
    train_network,
    init_network,
    count_document_frequencies,
)
from ratewright.session import run_concurrently
from ratewright.sources.scratch import materialize

# Scores are shifted so that a text exactly at its language's threshold gets this score.
DECISION_SCORE = 0.7
FOLDS = 3

# Approximate limits on texts and bytes per shard. Larger inputs produce more shards.
SHARD_TEXTS = 8192
SHARD_BYTES = 2**24

_PIECE_PARAMETERS = 2**13
_MERGED_AT_ONCE = 64
_STEPS_PER_LOGIT = 64

_PROFILE_SIZE = 512
_CLUSTERS = 64
_SAME_LANGUAGE = 0.85
_FEWEST_TEXTS = 8
_SETTLING_STEPS = 3

# Regularization strength: the evidence, in texts, needed to move a language's threshold one logit from the global one.
_SHRINKAGE = 1.0


def _word_frequency_vectors(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the square roots of hashed relative word frequencies: unit vectors dominated by function words."""
    counts = np.array(
        [
            np.bincount(text[:, 0] % _PROFILE_SIZE, minlength=_PROFILE_SIZE)
            for text in texts
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def find_language_centroids(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Find one centroid per language in shuffled texts, using spherical k-means and merging similar centroids."""
    vectors = _word_frequency_vectors(texts)
    # Exclude short and repetitive texts, which would form their own clusters.
    distinct_words = np.count_nonzero(vectors, axis=1)
    vectors = vectors[distinct_words >= np.median(distinct_words) * 2 / 3]
    centroids = vectors[:_CLUSTERS]
    for step in range(10):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        clusters = Counter(assignments.tolist()).most_common()
        large_clusters = [
            cluster
            for cluster, size in clusters
            if size >= min(clusters[0][1], _FEWEST_TEXTS, 2 * step)
        ]
        centroids = np.array(
            [vectors[assignments == cluster].sum(axis=0) for cluster in large_clusters]
        )
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
        if step >= _SETTLING_STEPS:
            centroids = centroids[
                ~np.tril(centroids @ centroids.T > _SAME_LANGUAGE, -1).any(axis=1)
            ]
    return centroids


def best_threshold(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: float
) -> float:
    """Bisect for the logit at which both classes are equally likely, shrinking towards `prior` when data is scarce."""
    low, high = prior - 20, prior + 20
    for _ in range(40):
        middle = (low + high) / 2
        too_low = (sigmoid(logits - middle) - labels) @ weights > _SHRINKAGE * (
            middle - prior
        )
        low, high = (middle, high) if too_low else (low, middle)
    return low


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. If either class had too few examples, `network` is None and all texts get `base_score`."""

    network: Network | None
    languages: np.ndarray
    thresholds: np.ndarray
    base_score: float = 0.0

    def language_of(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        return (_word_frequency_vectors(texts) @ self.languages.T).argmax(axis=1)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), self.base_score)
        hashed = hash_words(texts)
        margins = (
            self.network.logits(hashed) - self.thresholds[self.language_of(hashed)]
        )
        return sigmoid(margins + np.log(DECISION_SCORE / (1 - DECISION_SCORE)))


@dataclass(frozen=True)
class _Shard:
    """Shuffled, hashed texts with their labels."""

    number: int
    texts: list[np.ndarray]
    labels: np.ndarray

    def part(self, fold: int, inside: bool) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the texts and labels inside or outside a fold. Folds are stratified, and fold `FOLDS` is empty."""
        folds = (
            np.argsort(np.argsort(self.labels, kind="stable")) + self.number
        ) % FOLDS
        indices = np.flatnonzero((folds == fold) == inside)
        return [self.texts[i] for i in indices], self.labels[indices]


def _map_shards(
    shards: DataFrame, func: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each shard and return the columns it yields. A task holds one shard in memory at a time."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            _, labels, texts = zip(
                *sorted(set(map(itemgetter("draw", "label", "text"), shard_rows))),
                strict=True,
            )
            hashed = [
                text
                for chunk in chunk_by_size(list(map(len, texts)))
                for text in hash_words(texts[chunk])
            ]
            yield from map(
                pa.record_batch, func(_Shard(shard_id, hashed, np.array(labels)))
            )

    return shards.mapInArrow(process_partition, schema)


def _init_networks(shards: DataFrame, base_rate: float, seed: int) -> list[Network]:
    """Initialize one network per fold from its training split's vocabulary, then a final one from all texts."""
    count_columns = [
        f"{name}_{fold}" for fold in range(FOLDS) for name in ("seen", "hits")
    ]

    def count_words(shard: _Shard) -> Iterator[dict]:
        per_fold = [
            count_document_frequencies(*shard.part(fold, inside=True))
            for fold in range(FOLDS)
        ]
        words = np.flatnonzero(
            np.bincount(np.concatenate([fold_counts[0] for fold_counts in per_fold]))
        )
        table = np.zeros((FOLDS, 2, len(words)), np.int32)
        for columns, fold_counts in zip(table, per_fold, strict=True):
            columns[:, np.searchsorted(words, fold_counts[0])] = fold_counts[1:]
        yield dict(
            zip(
                ["word", *count_columns],
                [words.astype(np.int32), *np.concatenate(table)],
                strict=True,
            )
        )

    def sum_other_folds(fold: int, name: str) -> Column:
        return sum(col(f"{name}_{other}") for other in range(FOLDS) if other != fold)

    per_shard = _map_shards(
        shards,
        count_words,
        ", ".join(f"{name} int" for name in ["word", *count_columns]),
    )
    totals = per_shard.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    counts = materialize(totals.filter(sum_other_folds(FOLDS, "seen") > 1))

    def init_for_fold(fold: int) -> Network:
        candidates = counts.select(
            "word",
            *[sum_other_folds(fold, name).alias(name) for name in ("seen", "hits")],
        ).filter("seen > 1")
        label_association = F.abs(col("hits") - base_rate * col("seen")) / sqrt("seen")
        vocab = (
            candidates.orderBy(label_association.desc(), "word")
            .limit(VOCAB_SIZE - 1)
            .toArrow()
        )
        return init_network(
            np.stack([column.to_numpy() for column in vocab.columns]),
            base_rate,
            np.random.default_rng(seed),
        )

    return list(
        run_concurrently(
            shards.sparkSession,
            {fold: partial(init_for_fold, fold) for fold in range(FOLDS + 1)},
        ).values()
    )


def _train_epoch(
    shards: DataFrame, networks: list[Network], seed: int
) -> list[Network]:
    """Train the networks on each shard and average the parameter updates (McDonald, Hall and Mann, 2010)."""
    broadcast_networks = shards.sparkSession.sparkContext.broadcast(networks)

    def train_shard(shard: _Shard) -> Iterator[dict]:
        for fold, initial_network in enumerate(broadcast_networks.value):
            texts, labels = shard.part(fold, inside=False)
            if texts:
                deltas = train_network(
                    texts, labels, 1, seed, initial_network
                ).steps_from(initial_network)
                for offset in range(0, len(deltas), _PIECE_PARAMETERS):
                    chunk = to_arrays(deltas[None, offset : offset + _PIECE_PARAMETERS])
                    yield {
                        "fold": [fold],
                        "piece": [offset],
                        "size": [len(texts)],
                        "steps": chunk,
                    }

    def average_updates(updates: pa.Table) -> pa.Table:
        sizes = updates["size"].to_numpy()
        deltas = np.round(sizes @ to_matrix(updates["steps"]) / sizes.sum()).astype(
            np.int16
        )
        return (
            updates.select(["fold", "piece"])
            .slice(0, 1)
            .append_column("steps", to_arrays(deltas[None]))
        )

    updates = _map_shards(
        shards,
        train_shard,
        "fold bigint, piece bigint, size bigint, steps array<smallint>",
    )
    means = updates.groupBy("fold", "piece").applyInArrow(
        average_updates, "fold bigint, piece bigint, steps array<smallint>"
    )
    chunks = means.toArrow().sort_by("piece")
    broadcast_networks.unpersist()
    fold_deltas = [
        chunks["steps"].filter(chunks["fold"].to_numpy() == fold)
        for fold in range(len(networks))
    ]
    return [
        network.moved(np.concatenate(deltas.to_numpy()))
        for network, deltas in zip(networks, fold_deltas, strict=True)
    ]


def _compute_language_centroids(shards: DataFrame, shard_count: int) -> np.ndarray:
    """Compute language centroids per shard and merge them with a tree aggregation."""

    def cluster_shard(shard: _Shard) -> Iterator[dict]:
        centroids = find_language_centroids(shard.texts)
        sizes = np.bincount(
            (_word_frequency_vectors(shard.texts) @ centroids.T).argmax(axis=1),
            minlength=len(centroids),
        )
        yield {
            "shard": np.full(len(centroids), shard.number),
            "centre": to_arrays(centroids * sizes[:, None]),
        }

    def merge_group(group: pa.Table) -> pa.Table:
        centroids = _merge_centroids(to_matrix(group["centre"]))
        return pa.table(
            {"shard": group["shard"][: len(centroids)], "centre": to_arrays(centroids)}
        )

    shard_centroids = _map_shards(
        shards, cluster_shard, "shard bigint, centre array<double>"
    )
    while shard_count > 1:
        shard_count = math.ceil(shard_count / _MERGED_AT_ONCE)
        grouped = shard_centroids.withColumn(
            "shard", col("shard") % shard_count
        ).groupBy("shard")
        shard_centroids = grouped.applyInArrow(merge_group, shard_centroids.schema)
    return _l2_normalize(to_matrix(shard_centroids.toArrow()["centre"]))


def _merge_centroids(centroids: np.ndarray) -> np.ndarray:
    """Sum the centroids of each language, largest first. A centroid's norm is its text count."""
    largest, *others = centroids[
        np.lexsort([*centroids.T, -np.linalg.norm(centroids, axis=1)])
    ]
    merged = [largest]
    for centroid in others:
        similarity = _l2_normalize(np.array(merged)) @ _l2_normalize(centroid)
        if similarity.max() > _SAME_LANGUAGE or len(merged) == _CLUSTERS:
            merged[similarity.argmax()] += centroid
        else:
            merged.append(centroid)
    return np.array(merged)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _out_of_fold_logits(
    shards: DataFrame, networks: Broadcast, centroids: np.ndarray
) -> list[np.ndarray]:
    """Score each text out of fold and return arrays of language, label, rounded logit and text count."""

    def score_shard(shard: _Shard) -> Iterator[dict]:
        for fold, network in enumerate(networks.value):
            texts, labels = shard.part(fold, inside=True)
            if texts:
                logits = (
                    np.round(network.logits(texts) * _STEPS_PER_LOGIT)
                    / _STEPS_PER_LOGIT
                )
                yield {
                    "language": (_word_frequency_vectors(texts) @ centroids.T).argmax(
                        axis=1
                    ),
                    "label": labels,
                    "logit": logits,
                }

    scored = _map_shards(
        shards, score_shard, "language bigint, label bigint, logit double"
    )
    histogram = (
        scored.groupBy(scored.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in scored.columns])
    )
    return [column.to_numpy() for column in histogram.columns]


def train_model(
    documents: DataFrame, doc_labels: DataFrame, epochs: int = 2, seed: int = 0
) -> ToxicityModel:
    """Fit the network and cross-validate thresholds on `documents` with materialized `doc_labels` (doc_id, label).

    Texts are deduplicated to prevent leakage across folds, but duplicates still count towards the proportion
    of toxic texts.
    """
    randomized = documents.select(
        "doc_id", empty_if_null("text").alias("text")
    ).withColumn("draw", uniform(seed, "text"))
    labelled = randomized.selectExpr(
        "doc_id", "draw", "octet_length(text) AS size"
    ).join(broadcast_if_few_rows(doc_labels), "doc_id")
    dedup_aggs = F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    deduplicated = materialize(
        labelled.groupBy("label", "draw", "size").agg(*dedup_aggs)
    )
    row_counts, text_counts, byte_counts = totals = np.zeros((3, 2))
    for label, *stats in (
        deduplicated.groupBy("label")
        .agg(F.sum("copies"), count("*"), F.sum("size"))
        .collect()
    ):
        totals[:, label] = stats
    class_priors = row_counts / max(row_counts.sum(), 1)
    if text_counts.min() < 2:
        return ToxicityModel(None, np.empty(0), np.empty(0), float(class_priors[1]))

    shard_count = math.ceil(
        max(text_counts.sum() / SHARD_TEXTS, byte_counts.sum() / SHARD_BYTES)
    )
    examples = randomized.join(broadcast_if_few_rows(deduplicated), ["doc_id", "draw"])
    sharded = examples.selectExpr(
        "draw", "label", "text", f"int(draw * {shard_count}) AS shard"
    )
    shards = materialize(
        sharded.repartitionById(shard_count, "shard"), partition_by=["shard"]
    )
    networks = _init_networks(shards, float(text_counts[1] / text_counts.sum()), seed)
    for epoch in range(epochs):
        networks = _train_epoch(shards, networks, seed + epoch)

    centroids = _compute_language_centroids(shards, shard_count)
    fold_networks = shards.sparkSession.sparkContext.broadcast(networks[:FOLDS])
    language_ids, labels, logits, counts = _out_of_fold_logits(
        shards, fold_networks, centroids
    )
    fold_networks.unpersist()
    calibration_data = np.stack(
        [
            logits,
            labels,
            counts * (class_priors * text_counts.sum() / text_counts)[labels],
        ]
    )
    global_threshold = best_threshold(*calibration_data, 0.0)
    thresholds = [
        best_threshold(*calibration_data[:, language_ids == language], global_threshold)
        for language in range(len(centroids))
    ]
    return ToxicityModel(networks[FOLDS], centroids, np.array(thresholds))


def fit(documents: DataFrame, labels: DataFrame, *, seed: int = 0) -> ToxicityModel:
    """Train on every document labelled 0 or 1 in `labels` (doc_id, toxic), without sampling or truncation.

    Null labels are ignored, and conflicting labels resolve to toxic. Null texts are treated as empty.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    return train_model(documents, materialize(doc_labels), seed=seed)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1) and `is_toxic` columns, computed from the full text only and without a shuffle.

    Null texts are scored as empty texts, which activate no convolutional filter.
    """
    score = make_text_udf(model.scores, "double")("text")
    return documents.withColumns(
        {"toxicity": score, "is_toxic": score >= DECISION_SCORE}
    )
