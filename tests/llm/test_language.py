import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.errors import UnsuitableDataError
from ratewright.llm import jobs, language
from tests.llm import corpus


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abé ", max_size=80),
    st.lists(st.text("abcé Z,", max_size=50), min_size=1, max_size=3),
)
def test_automaton_phrase_counts_match_greedy_parse(reference, texts):
    reference, texts = language.normalise(reference), [texts[0] * 20, *texts]
    automaton = language.build_suffix_automaton(reference)
    transitions = np.array(
        [
            (state, *edge)
            for state, edges in enumerate(automaton)
            for edge in edges.items()
        ],
        np.int32,
    )
    counts = language.LanguageModel(
        [language.LanguageProfile("xx", len(reference), transitions)]
    ).phrase_counts(texts)
    for count, data in zip(counts[:, 0], map(language.normalise, texts), strict=True):
        segments = [
            data[start : start + language.SEGMENT_LENGTH]
            for start in range(0, len(data), language.SEGMENT_LENGTH)
        ]
        assert count == sum(
            count_greedy_phrases(segment, reference) for segment in segments
        )


def test_predicts_language_of_held_out_documents(spark, medium_book):
    labels_df = jobs.read_table(spark, medium_book, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.language_predictions(spark, medium_book)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    )
    assert all(0 < row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark):
    non_english_rows = [
        (19, "a", "barely known"),
        (20, "xyzzy wxyz zyx " * 20, "xx"),
        (21, "zyx wxyz", None),
    ]
    documents_df = corpus.documents(spark, corpus.edge_case_rows() + non_english_rows)
    model = language.fit(documents_df)
    rows = language.with_language(documents_df, model).collect()
    corpus.assert_extra_columns_preserved(rows)
    assert [(row.lang_pred, row.lang_score) for row in rows[:4]] == [("und", 0)] * 4
    assert [row.lang_pred for row in rows[4:10] + rows[-2:]] == ["en"] * 6 + ["xx"] * 2
    english_rows = language.filter_by_language(
        documents_df, model, 0.9, ["en"]
    ).collect()
    assert [row.doc_id for row in english_rows][:5] == [5, 6, 6, 7, 7]
    with pytest.raises(UnsuitableDataError):
        language.fit(documents_df, max_languages=1)


def test_language_is_undetermined_without_labels(spark):
    empty_df = corpus.documents(spark, [])
    model = language.fit(empty_df)
    assert (
        model.identify(["words"]) == [("und", 0)]
        and language.with_language(empty_df, model).collect() == []
    )
