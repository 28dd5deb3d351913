import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ratewright.llm import extraction, jobs
from ratewright.llm.markup import extract_text_lines
from ratewright.sources.scratch import small_table

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINES_STRATEGY = st.lists(st.integers(0, 4), max_size=40)


def longest_common_subsequence_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths, lengths = lengths, [0]
        for index, right_line in enumerate(right):
            lengths.append(
                prev_lengths[index] + 1
                if left_line == right_line
                else max(prev_lengths[index + 1], lengths[-1])
            )
    return lengths[-1]


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a synthetic page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>{body}</div><div>All about {section}</div>"


@given(LINES_STRATEGY, LINES_STRATEGY, st.sampled_from([4, 10**6]))
def test_alignment_is_longest_common_subsequence(left, right, max_cells):
    lcs = [
        left[position]
        for position in sorted(extraction.find_lcs_positions(left, right, max_cells))
    ]
    assert (
        len(lcs)
        == longest_common_subsequence_length(left, right)
        == longest_common_subsequence_length(lcs, right)
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; <b>b</b>c\n d<p>&#233;&nbsp;", "a &lt; bc d\n\né"),
        (
            '<script>x="</p>"</script><!-- <p>no --><style>p{}</style><a title="a>b"></a>1 < 2',
            "1 < 2",
        ),
        (
            "<nav><ul><li>menu</nav><div class='top-ad'>buy</div><p>story<form>name</form>",
            "story",
        ),
        (
            "<p>intro<article><header><h1>T</h1>by me</header><p>x<div id=comments><article>hi</article>",
            "T\n\nx",
        ),
        (
            "<form><div class=menu>home</div><h1>Title</h1><p>the long story</p></form>",
            "Title\n\nthe long story",
        ),
        (
            "<p>read <button>share</button>on</p><div><a href=/>home</a></div><p hidden>no",
            "read on",
        ),
        ("</div></p>text<a " + "<a " * 50_000, "text"),
        ("<div>" * 50_000 + "deep", "deep"),
        ("&#" + "9" * 5000, "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(9),
)
def test_strips_markup_and_tagged_boilerplate(page, text):
    assert extraction.extract_page_text(page, ())[0] == text


def test_keeps_shared_lines_only_within_article():
    page = make_non_semantic_page("news", "first", "a quotation", "last")
    reference_outline = extraction.outline(
        extract_text_lines(make_non_semantic_page("news", "other", "a quotation"))
    )
    assert extraction.extract_page_text(page, reference_outline) == (
        "first\n\na quotation\n\nlast",
        2,
        0,
    )
    assert (
        "first"
        in extraction.extract_page_text(
            page, extraction.outline(extract_text_lines(page))
        )[0]
    )


def test_diff_removes_untagged_boilerplate_inside_article():
    page = "<article><div>Tell a friend</div><p>A common opening<p>{}</article>"
    reference_outline = extraction.outline(extract_text_lines(page.format("theirs")))
    assert extraction.extract_page_text(page.format("ours"), reference_outline) == (
        "A common opening\n\nours",
        1,
        0,
    )


def test_diffs_each_page_against_nearest_url_on_same_host(spark):
    sections = ["news"] * 2 + ["shop"] * 300 + ["wiki"] * 3
    rows = [
        (n, f"https://A.example/{name}/{n}", make_non_semantic_page(name, f"story {n}"))
        for n, name in enumerate(sections)
    ]
    expected = [(n, f"story {n}") for n in range(len(rows))]
    edge_cases = [
        (rows[0], "story 0"),
        ((None, "http://a.example/news/0?utm_source=feed#top", rows[0][2]), "story 0"),
        (
            (-1, "http://b.example/news/1", make_non_semantic_page("news", "x")),
            "Welcome to news\n\nx\n\nAll about news",
        ),
        ((-2, None, "<p>no address"), "no address"),
        ((-3, "http://c.example/", None), ""),
        ((-4, "", ""), ""),
    ]
    pages_df = small_table(spark, rows + [row for row, _ in edge_cases], PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "_address", "_partner", "_salt", "host"], lit("extra"))
    )
    actual = extraction.extract_main_text(pages_df).collect()
    expected += [(row[0], text) for row, text in edge_cases]
    assert sorted(((row.page_id, row.text) for row in actual), key=str) == sorted(
        expected, key=str
    )
    assert {(row._address, row._partner, row._salt, row.host) for row in actual} == {
        ("extra",) * 4
    }


def test_handles_empty_input(spark):
    assert (
        extraction.extract_main_text(small_table(spark, [], PAGES_SCHEMA)).collect()
        == []
    )


def test_extracts_articles_from_sample_pages(spark, medium_book):
    rows = (
        jobs.page_texts(spark, medium_book)
        .join(jobs.read_table(spark, medium_book, "pages"), "page_id")
        .collect()
    )
    assert len(rows) == 250
    for row in rows:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        assert row.text == "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
