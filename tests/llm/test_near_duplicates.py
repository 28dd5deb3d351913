import random
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pytest

from ratewright.errors import SettingsError
from ratewright.llm import jobs, jobs_sql, near_duplicates
from ratewright.llm.components import connected_components
from ratewright.llm.minhash import SimilarityConfig, compute_min_matches
from ratewright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ratewright.sources.scratch import small_table
from tests.compare import assert_same_rows
from tests.llm import corpus


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_min_matches_is_smallest_count_whose_posterior_tail_reaches_miss_probability():
    similarity = np.linspace(0, 1, 200_001)

    def posterior_tail(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    min_matches = compute_min_matches(64, 0.8, 1e-3)
    assert posterior_tail(min_matches - 1) < 1e-3 <= posterior_tail(min_matches)


def test_prunes_dissimilar_candidates_and_keeps_those_at_threshold():
    config = SimilarityConfig(shingle_words=1)
    base_text = corpus.random_text(0, 180)
    texts = [
        base_text,
        *(
            apply_random_edits(base_text, num_edits, seed)
            for num_edits in (35, 110)
            for seed in range(300)
        ),
    ]
    signatures = np.stack(
        [config.signature(config.shingles(text)) for text in texts], axis=1
    )
    assert sorted(config.survivors(signatures, 0, np.arange(1, 601))) == list(
        range(1, 301)
    )
    assert config.confirms(set(b"abcd"), set(b"abcde")) and not config.confirms(
        set(b"abc"), set(b"abcd")
    )
    with pytest.raises(SettingsError):
        SimilarityConfig(threshold=0.05)


def test_sample_documents_match_brute_force(spark, medium_book):
    with duckdb.connect() as connection:
        connection.register(
            "documents", jobs.read_table(spark, medium_book, "documents").toArrow()
        )
        expected = connection.sql(jobs_sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_book), expected)


def test_splitting_sparse_cluster_into_blocks_preserves_components(spark):
    rng = random.Random(0)
    texts = [corpus.random_text(0, 150)]
    for seed in range(200):
        texts.append(
            apply_random_edits(
                rng.choice([texts[0], rng.choice(texts)]), rng.randint(0, 5), seed
            )
        )
    rng.shuffle(texts)
    shingles = [
        set(zip(*(text.split()[start:] for start in range(5)), strict=False))
        for text in texts
    ]
    ids = list(range(len(texts)))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    expected = find_connected_components(ids, edges)
    actual = find_near_duplicates(
        corpus.documents(spark, enumerate(texts)), block_shingles=3000
    ).collect()
    assert (
        10 < len(set(expected.values())) < 150
        and {row.doc_id: row.component_id for row in actual} == expected
    )


def test_large_dense_cluster_skips_pairwise_block_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "_stray_seats",
        lambda members: pytest.fail("Blocks were paired."),
    )
    base_text = corpus.random_text(0, 150)
    texts = [
        *(apply_random_edits(base_text, 1, seed) for seed in range(3000)),
        *[base_text] * 3000,
    ]
    actual_df = find_near_duplicates(corpus.documents(spark, enumerate(texts)))
    assert actual_df.groupBy("component_id").count().collect() == [(0, 6000)]


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 50),
        (7, 7),
    ]
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    actual = connected_components(
        small_table(spark, edges, "first bigint, second bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(spark):
    duplicates = [
        (30, apply_random_edits(corpus.random_text(5, 30_000), 100, 0)),
        (31, corpus.random_text(6, 60).upper()),
        (32, ""),
        (33, None),
    ]
    documents_df = corpus.documents(
        spark, [*corpus.edge_case_rows(), *duplicates, (None, "12345\n!!!")]
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    rows = deduplicated_df.collect()
    corpus.assert_extra_columns_preserved(rows)
    assert sorted((row.doc_id for row in rows), key=str) == [
        -8,
        1,
        2,
        3,
        32,
        33,
        4,
        5,
        6,
        7,
        7,
        None,
    ]
    assert deduplicated_df.columns == documents_df.columns


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
