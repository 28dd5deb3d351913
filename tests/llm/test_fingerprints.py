import re

import numpy as np
import pytest

from ratewright.errors import SettingsError
from ratewright.llm.fingerprints import Fingerprinter, with_fingerprint
from ratewright.sources.scratch import small_table
from tests.compare import to_sorted_pandas
from tests.llm import corpus


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, bits):
    # Texts a and b each have 3 * offset shingles and share 2 * offset, giving a Jaccard similarity of 0.5.
    rows = []
    for offset in (1, 10, 200):
        for seed in range(150):
            words = corpus.random_text(seed, 4 * offset + 4).split()
            rows.append(
                (
                    offset,
                    " ".join(words[offset:]),
                    " ".join(words[:-offset]),
                    corpus.random_text(seed + 999, offset),
                )
            )
    fingerprinter = Fingerprinter(bits=bits)
    texts_df = small_table(spark, rows, "third int, a string, b string, c string")
    fingerprints_df = texts_df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "abc"}
    )
    estimates_df = fingerprints_df.select(
        "third", *[fingerprinter.likeness("a", other).alias(other) for other in "bc"]
    )
    by_size = to_sorted_pandas(estimates_df).groupby("third")
    assert (
        np.allclose(by_size["b"].mean(), 0.5, atol=0.02)
        and (by_size["b"].std() < 0.08).all()
    )
    assert (by_size["c"].mean() < 0.04).all()


def test_handles_edge_case_rows(spark):
    long_text = corpus.random_text(5, 30_000)
    variants = [
        (20, corpus.random_text(6, 60).upper().replace(" ", "\n")),
        (21, long_text[: len(long_text) // 2]),
    ]
    fingerprinted_df = with_fingerprint(
        corpus.documents(spark, corpus.edge_case_rows() + variants).repartition(1)
    )
    rows = fingerprinted_df.collect()
    corpus.assert_extra_columns_preserved(rows)
    hashes = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == 13 and all(
        re.fullmatch("[0-9a-f]{256}", row.fingerprint) for row in rows
    )
    assert (
        hashes[1] == hashes[2] == hashes[3] != hashes[4]
        and hashes[6] == hashes[20]
        and hashes[5] != hashes[21]
    )
    assert not re.search("Python|Arrow|Pandas", corpus.executed_plan(fingerprinted_df))
    assert with_fingerprint(corpus.documents(spark, [])).collect() == []


def test_rejects_invalid_bin_count():
    with pytest.raises(SettingsError):
        Fingerprinter(bins=100)
