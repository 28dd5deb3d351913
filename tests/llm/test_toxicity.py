import random

import numpy as np
import pytest

from ratewright.llm import convnet, jobs, toxicity
from ratewright.sources.scratch import small_table
from tests.compare import to_sorted_pandas
from tests.llm import corpus

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_synthetic_examples(
    count: int, toxic_phrase: str, clean_phrase: str
) -> tuple[list[str], np.ndarray]:
    """Return texts and labels, with a synthetic insult in every second text."""
    labels = np.arange(count) % 2
    texts = [
        f"{corpus.random_text(n, n % 90)} {toxic_phrase if n % 2 else clean_phrase} {corpus.random_text(-n, 5)}"
        for n in range(count)
    ]
    return texts, labels


def test_gradients_match_finite_differences():
    texts, labels = make_synthetic_examples(12, "you grumpish oaf", "you kind soul")
    hashed = convnet.hash_words(texts)
    trained = convnet.train_network(hashed, labels, epochs=1, seed=0)
    network = convnet.Network(
        trained.slots, *(param.astype(float) for param in trained.parameters())
    )

    def compute_loss() -> float:
        logits = network.logits(hashed)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for param, grad in zip(
        network.parameters(), network.gradients(hashed, labels), strict=True
    ):
        max_index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        param[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad[max_index], rel=1e-3
        )


def test_wide_filters_learn_word_order():
    texts, labels = make_synthetic_examples(
        1200, "you rotten apple", "apple rotten you"
    )
    hashed = convnet.hash_words(texts)
    network = convnet.train_network(hashed[:1000], labels[:1000], epochs=4, seed=0)
    assert np.mean((network.logits(hashed[1000:]) > 0) == labels[1000:]) > 0.95


def test_clusters_languages_without_labels():
    rng = random.Random(0)
    vocabularies = [corpus.random_text(seed, 30).split() for seed in range(3)]
    texts = [" ".join(rng.choices(vocabularies[n % 3], k=100)) for n in range(120)]
    assert len(toxicity.find_language_centroids(convnet.hash_words(texts))) == 3


def test_language_threshold_shrinks_toward_prior_for_small_samples():
    logits = np.tile([-6.0, -2.0], 500)
    labels = np.tile([0, 1], 500)
    assert toxicity.best_threshold(
        logits, labels, np.ones(1000), prior=0
    ) == pytest.approx(-4, abs=0.1)
    assert -1 < toxicity.best_threshold(logits[:2], labels[:2], np.ones(2), prior=0) < 0


def test_classifies_held_out_documents(spark, medium_book):
    scored_df = jobs.toxicity_scores(spark, medium_book).join(
        jobs.read_table(spark, medium_book, "labels"), "doc_id"
    )
    rows = to_sorted_pandas(scored_df.where("held_out"))
    toxic, clean = (rows[rows["toxic"] == label] for label in (1, 0))
    assert (
        np.mean(toxic["score"].to_numpy()[:, None] > clean["score"].to_numpy()) > 0.88
    )
    assert toxic["predicted"].mean() > 0.6 and clean["predicted"].mean() < 0.03
    assert rows["predicted"].eq(rows["score"] >= 0.7).all()


def test_handles_edge_case_rows(spark):
    texts, labels = make_synthetic_examples(200, "grumpish", "kind")
    label_rows = [*enumerate(labels.tolist()), (1, 0), (2, None), (None, 1), (999, 1)]
    model = toxicity.fit(
        corpus.documents(spark, enumerate(texts)),
        small_table(spark, label_rows, LABELS_SCHEMA),
    )
    documents_df = corpus.documents(
        spark,
        [
            *corpus.edge_case_rows(),
            (20, corpus.random_text(1000, 30_000) + " GRUMPISHLY"),
        ],
    )
    rows = toxicity.with_toxicity(documents_df, model).collect()
    corpus.assert_extra_columns_preserved(rows)
    assert [row.is_toxic for row in rows] == [False] * 11 + [True]
    assert (
        0 <= rows[0].toxicity == rows[1].toxicity
        and rows[5].toxicity == rows[6].toxicity
    )


def test_vocabulary_counts_every_labelled_text_in_large_corpus(spark):
    # Each synthetic word appears in exactly two texts, so it enters the vocabulary only if both are counted.
    words = [f"word{n}" for n in range(5000)]
    documents_df = corpus.documents(
        spark, [(n, words[n // 2] + "." * (n % 2)) for n in range(10_000)]
    )
    model = toxicity.fit(
        documents_df,
        small_table(spark, [(n, n // 2 % 2) for n in range(10_000)], LABELS_SCHEMA),
    )
    assert all(
        model.network.slots[hashed[0, 0]] for hashed in convnet.hash_words(words)
    )


def test_training_does_not_truncate_long_texts(spark):
    suffixes, labels = make_synthetic_examples(60, "grumpish", "kind")
    texts = [f"{corpus.random_text(-1000, 2500)} {suffix}" for suffix in suffixes]
    labels_df = small_table(spark, enumerate(labels.tolist()), LABELS_SCHEMA)
    model = toxicity.fit(corpus.documents(spark, enumerate(texts)), labels_df)
    assert list(
        model.scores(["so grumpish", "so kind"]) >= toxicity.DECISION_SCORE
    ) == [True, False]


def test_sharded_training_is_independent_of_row_order(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARD_TEXTS", 120)
    monkeypatch.setattr(toxicity, "_MERGED_AT_ONCE", 3)
    # Three synthetic languages, each with its own synthetic insult.
    rng = random.Random(0)
    insults = ("grumpish", "snarkle", "blighty")
    vocabularies = [corpus.random_text(seed, 30).split() for seed in range(3)]
    texts = [
        " ".join(rng.choices(vocabularies[n % 3], k=100) + [insults[n % 3]] * (n % 2))
        for n in range(660)
    ]
    labels_df = small_table(spark, [(n, n % 2) for n in range(600)], LABELS_SCHEMA)
    rows = list(enumerate(texts))
    model = toxicity.fit(corpus.documents(spark, rows), labels_df)
    assert len(model.languages) == 3
    assert (
        list(model.scores(texts[600:]) >= toxicity.DECISION_SCORE) == [False, True] * 30
    )
    reordered_model = toxicity.fit(
        corpus.documents(spark, rows[::-1]).repartition(7), labels_df
    )
    np.testing.assert_array_equal(reordered_model.scores(texts), model.scores(texts))


def test_model_fitted_without_labels_scores_zero(spark):
    empty_df = corpus.documents(spark, [])
    model = toxicity.fit(empty_df, small_table(spark, [], LABELS_SCHEMA))
    assert (
        list(model.scores(["words"])) == [0]
        and toxicity.with_toxicity(empty_df, model).collect() == []
    )
