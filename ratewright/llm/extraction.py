"""Main-text extraction by diffing each page against its partner, the page with the nearest URL on the same host.

Pages with adjacent URLs come from the same template. Their text lines are aligned by longest common subsequence
(LCS), and the shared lines are removed. Markup heuristics then handle two cases that a diff cannot detect:
boilerplate that varies between pages, such as adverts, and article text that appears on both pages.
"""

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    xxhash64,
    zip_with,
)

from ratewright.functions.columns import get_unused_column_name
from ratewright.llm.batches import make_text_udf
from ratewright.llm.markup import Line, extract_text_lines
from ratewright.operators.joins import frequent_keys, lookup
from ratewright.operators.ordering import with_row_number

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"[?&](?:utm_\w+|fbclid|gclid)=[^&]*"

# Generic container elements that do not imply prose.
_LAYOUT_TAGS = ("div", "section")

# Maximum number of LCS table cells held in memory, one bit each. Larger problems are split first (Hirschberg, 1975).
_MAX_LCS_CELLS = 2**26


def _iter_lcs_bit_vectors(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield the LCS table, one bit vector per prefix of `right`; a 0 bit marks a length increase (Hyyrö, 2004)."""
    right_lines = set(right)
    positions_by_line = defaultdict(list)
    for position, line in enumerate(left):
        if line in right_lines:
            positions_by_line[line].append(position)
    masks = {
        line: sum(1 << i for i in indices)
        for line, indices in positions_by_line.items()
        if len(indices) > 8
    }
    column = all_ones = (1 << len(left)) - 1
    yield column
    for line in right:
        matches = column & (
            masks.get(line) or sum(1 << i for i in positions_by_line.get(line, ()))
        )
        column = ((column + matches) | (column - matches)) & all_ones
        yield column


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS length of each prefix of `left` against all of `right`."""
    (column,) = deque(_iter_lcs_bit_vectors(left, right), maxlen=1)
    return [0, *accumulate(bit == "0" for bit in reversed(f"{column:0{len(left)}b}"))]


def find_lcs_positions(
    left: Sequence[int], right: Sequence[int], max_cells: int = _MAX_LCS_CELLS
) -> set[int]:
    """Return the positions in `left` of a longest common subsequence with `right`."""
    if len(left) * len(right) > max_cells and len(right) > 1:
        head = right[: len(right) // 2]
        tail = right[len(right) // 2 :]
        forward = _compute_lcs_lengths(left, head)
        backward = _compute_lcs_lengths(left[::-1], tail[::-1])[::-1]
        split = max(range(len(left) + 1), key=lambda i: forward[i] + backward[i])
        tail_positions = {
            split + i for i in find_lcs_positions(left[split:], tail, max_cells)
        }
        return find_lcs_positions(left[:split], head, max_cells) | tail_positions
    columns = list(_iter_lcs_bit_vectors(left, right))
    positions, prefix_length = set(), len(left)
    for column, previous in pairwise(reversed(columns)):
        prefix_mask = (1 << prefix_length) - 1
        increments = ~column & prefix_mask
        if increments.bit_count() > (~previous & prefix_mask).bit_count():
            prefix_length = increments.bit_length() - 1
            positions.add(prefix_length)
    return positions


def outline(lines: Sequence[Line]) -> list[int]:
    """Return a signed 32-bit hash per line, which is all that is needed to diff against a page."""
    return [zlib.crc32(line.text.encode()) - 2**31 for line in lines]


def extract_page_text(page: str, partner_hashes: Sequence[int]) -> tuple[str, int, int]:
    """Return the page's main text and the numbers of lines removed by the partner diff and by markup heuristics."""
    lines = extract_text_lines(page)
    regions = {line.region for line in lines if not line.furniture}
    content_region = next(
        (region for region in ("article", "main") if region in regions), ""
    )

    def may_be_content(line: Line) -> bool:
        return not line.furniture and (
            line.region == content_region if content_region else not line.is_links
        )

    shared = find_lcs_positions(outline(lines), partner_hashes)
    unshared_by_block = defaultdict(list)
    for position, line in enumerate(lines):
        if position not in shared and may_be_content(line):
            unshared_by_block[line.block].append(position)

    def is_shared_content(position: int, line: Line) -> bool:
        """Check if a shared line is content: among unshared paragraphs, marked up as prose, or on a duplicate page."""
        siblings = unshared_by_block.get(line.block)
        in_content_block = bool(siblings) and (
            bool(content_region) or siblings[0] < position < siblings[-1]
        )
        is_prose = content_region == "article" and line.block[1] not in _LAYOUT_TAGS
        return may_be_content(line) and (
            in_content_block or is_prose or not unshared_by_block
        )

    after_diff = [
        line
        for position, line in enumerate(lines)
        if position not in shared or is_shared_content(position, line)
    ]
    content = [line.text for line in after_diff if may_be_content(line)]
    return (
        "\n\n".join(content),
        len(lines) - len(after_diff),
        len(after_diff) - len(content),
    )


def _address() -> tuple[Column, Column]:
    """Normalize the URL to its host and its path with query, dropping the scheme, fragment and tracking parameters."""
    path = regexp_replace(
        regexp_extract("url", _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
    )
    return lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"), path.alias(
        "path"
    )


def find_nearest_urls(pages: DataFrame) -> DataFrame:
    """Return (address, partner) hashes, pairing each URL with the same-host path sharing the longest prefix.

    The partner is adjacent in sort order, and the earlier one wins ties. The sort is distributed across the cluster,
    so a large host does not cause skew.
    """
    addresses = pages.select(*_address()).filter("host != ''").distinct()
    ranked = with_row_number(addresses, ["host", "path"], "rank").withColumn(
        "address", xxhash64("host", "path")
    )
    adjacent = ranked.selectExpr(
        "host",
        "explode(array(rank - 1, rank + 1)) AS rank",
        "path AS other",
        "address AS partner",
    )
    char_matches = zip_with(
        F.split("path", ""),
        F.split("other", ""),
        lambda left, right: left.eqNullSafe(right),
    )
    score = 2 * array_position(char_matches, False) + (col("other") < col("path")).cast(
        "int"
    )
    return (
        ranked.join(adjacent, ["rank", "host"])
        .groupBy("address")
        .agg(max_by("partner", score).alias("partner"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with its main `text`; `n_shared_lines` and `n_marked_lines` count removed lines by reason.

    Blocks are separated by a blank line. Null HTML yields empty text. A page without a partner, because it has no
    URL or is the only one on its host, is cleaned by markup heuristics only. Pages with the same normalized URL are
    never paired, and every input row is returned exactly once.
    """
    url_hash = xxhash64(*_address())
    outline_udf = make_text_udf(
        lambda htmls: [outline(extract_text_lines(page)) for page in htmls],
        "array<int>",
    )
    outlines = pages.select(
        url_hash.alias("partner"), outline_udf("html").alias("outline")
    )
    outlines = outlines.groupBy("partner").agg(F.max("outline").alias("outline"))
    join_key = get_unused_column_name(pages, "_address")
    partner_col = get_unused_column_name(pages, "_partner")
    partners = (
        find_nearest_urls(pages)
        .join(outlines, "partner")
        .select("address", "outline")
        .toDF(join_key, partner_col)
    )
    keyed_pages = pages.withColumn(join_key, url_hash)
    paired = lookup(
        keyed_pages,
        partners,
        join_key,
        hot=frequent_keys(keyed_pages, join_key),
        has_copies=True,
    )
    extract_udf = make_text_udf(
        lambda htmls, hash_lists: [
            extract_page_text(page, hashes or ())
            for page, hashes in zip(htmls, hash_lists, strict=True)
        ],
        "struct<text: string, n_shared_lines: int, n_marked_lines: int>",
    )
    result = extract_udf("html", partner_col)
    new_columns = {
        name: result[name] for name in ("text", "n_shared_lines", "n_marked_lines")
    }
    return paired.withColumns(new_columns).drop("html", join_key, partner_col)
