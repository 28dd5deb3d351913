from hypothesis import example, given, settings
from hypothesis import strategies as st

from ratewright.llm import jobs
from ratewright.llm.repeated_spans import SpanRule, remove_spans, remove_repeated_spans
from tests.llm import corpus

WORDS_STRATEGY = st.sampled_from(
    ["a ", "a ", "b ", "c  ", "D ", "e\t", "1.5 ", "f. ", "g!\n", "h\n", "文。字 "]
)


def extract_span_texts(text: str) -> list[str]:
    return [
        text[start:end]
        for _, start, end in SpanRule(sentences=2, min_words=4, enough_words=6).spans(
            text
        )
    ]


def test_spans_meet_sentence_and_word_thresholds():
    assert extract_span_texts(" A b. C! D 1.5?\nE f g h i j\nK.") == [
        "A b. C! D 1.5?",
        "C! D 1.5?\nE f g h i j",
        "D 1.5?\nE f g h i j",
        "E f g h i j",
    ]
    assert extract_span_texts("") == extract_span_texts("A. B. C.") == []


@settings(max_examples=500, deadline=None)
@example(passage=["a "] * 7 + ["b ", "a "], around=([], [], ["a "], []))
@given(
    passage=st.lists(WORDS_STRATEGY, min_size=9, max_size=9),
    around=st.tuples(*[st.lists(WORDS_STRATEGY, max_size=8)] * 4),
)
def test_long_passage_shares_span_hash_in_any_context(passage, around):
    def get_passage_hashes(prefix: str, suffix: str) -> set[int]:
        spans = SpanRule(sentences=2, min_words=3, enough_words=4).spans(
            prefix + shared + suffix
        )
        return {
            digest
            for digest, start, end in spans
            if len(prefix) <= start and end <= len(prefix + shared)
        }

    shared, *contexts = map("".join, (passage, *around))
    assert get_passage_hashes(*contexts[:2]) & get_passage_hashes(*contexts[2:])


def test_removes_unpunctuated_duplicate_and_preserves_surrounding_text(spark):
    excerpt, *unique = (
        corpus.random_text(seed, 51).replace(".", "") for seed in range(6)
    )
    texts = {
        1: f"{unique[0]} {excerpt} {unique[1]}",
        2: f"{unique[2]} {excerpt} {unique[3]}",
        3: unique[4],
    }
    actual = dict(
        remove_repeated_spans(corpus.documents(spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert (actual[1], actual[3]) == (texts[1], texts[3])
    assert (
        actual[2].startswith(unique[2])
        and actual[2].endswith(unique[3])
        and len(actual[2].split()) <= 3 * 51 - 25
    )


def test_span_starts_at_every_word_when_all_words_are_identical():
    assert [span[1:] for span in SpanRule().spans("spam " * 28)] == [
        (0, 124),
        (0, 140),
        (5, 129),
        (10, 134),
    ]


def test_remove_spans_merges_ranges_and_preserves_line_breaks():
    assert remove_spans("A. B. C.\nD. E. F.", [(6, 8), (3, 5), (15, 17)]) == (
        "A.\nD. E.",
        [(3, 8), (15, 17)],
    )


def test_widely_duplicated_passage_is_kept_only_in_first_document(spark):
    passage = corpus.random_text(-1, 54)
    unique = {
        n: (corpus.random_text(2 * n + 10, 12), corpus.random_text(2 * n + 11, 12))
        for n in range(1500)
    }
    texts = {
        n: f"{prefix} {passage.upper() if n % 2 else passage}\n{suffix}"
        for n, (prefix, suffix) in unique.items()
    }
    actual = dict(
        remove_repeated_spans(corpus.documents(spark, texts.items()))
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {n: "\n".join(parts) for n, parts in unique.items()} | {
        0: texts[0]
    }


def test_deduplication_matches_sequential_scan(spark, small_book):
    seen, expected = set(), {}
    for doc_id, text in sorted(
        jobs.read_table(spark, small_book, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        duplicate_spans = []
        for _, start, end in SpanRule().spans(text):
            words = tuple(text[start:end].lower().split())
            duplicate_spans += [(start, end)] * (words in seen)
            seen.add(words)
        expected[doc_id] = (
            remove_spans(text, duplicate_spans)[0],
            bool(duplicate_spans),
        )
    actual = jobs.texts_without_repeats(spark, small_book).collect()
    assert {row.doc_id: (row.text, row.has_repeats) for row in actual} == expected
    assert 5 < sum(row.has_repeats for row in actual) < 60


def test_handles_edge_case_rows(spark):
    passage = corpus.random_text(20, 24)
    extra_rows = [
        (20, f"{passage} {passage}"),
        (21, corpus.random_text(5, 30_000)),
        (22, corpus.random_text(9, 60)),
    ]
    rows = remove_repeated_spans(
        corpus.documents(spark, corpus.edge_case_rows() + extra_rows)
    ).collect()
    corpus.assert_extra_columns_preserved(rows)
    assert {row.doc_id: row.text for row in rows if row.n_removed_chars} == {
        20: passage,
        21: "",
        None: "",
    }
    unchanged = [
        row[:2]
        for row in corpus.edge_case_rows() + extra_rows
        if row[0] not in (20, 21, None)
    ]
    assert sorted(
        (row[:2] for row in rows if not row.removed_spans), key=str
    ) == sorted(unchanged, key=str)
    assert remove_repeated_spans(corpus.documents(spark, [])).collect() == []
