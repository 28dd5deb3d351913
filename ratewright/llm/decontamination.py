"""Finding benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of every `window` consecutive words, only the k-gram with the smallest hash is kept. Two texts that share such a
window keep the same k-gram of it, so joining the fingerprints misses no shared span of that length. Each hit is then
extended word by word in both directions, which makes the result exact. It is all done with built-in functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_count,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from ratewright.llm.columns import (
    broadcast_if_few_rows,
    document_key,
    ngram_hashes,
    join_on_document_key,
    let,
    extract_lowercase_words,
    empty_if_null,
)
from ratewright.operators.joins import broadcast_if_small, join_parents, union_all
from ratewright.sources.scratch import materialize

# A word is a run of ASCII letters, digits and characters beyond ASCII. The separators are listed one by one, which
# Java matches with a table and three times as fast as ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
WINDOW_SIZE = 13
NGRAM_SIZE = 5
CONTAMINATION_THRESHOLD_PCT = 5

# A fingerprint is one number: a k-gram's hash, with its position in the low bits. Ties go to the leftmost.
_POSITION_MASK = 2**30 - 1


def _sliding_minimum(values: Column, width: int) -> Column:
    """The minimum of the `width` values from each position on, as that of two overlapping halves."""
    if width == 1:
        return values
    shift = width // 2

    def of_halves(halves: Column) -> Column:
        return zip_with(
            halves,
            F.slice(halves, shift + 1, size(halves)),
            lambda early, late: least(early, late),
        )

    return let(_sliding_minimum(values, width - shift), of_halves)


def winnow(words: Column, window: int) -> Column:
    """The fingerprints that cover every run of `window` words."""
    gram = min(NGRAM_SIZE, window)
    choices = window - gram + 1
    placed = transform(
        ngram_hashes(words, gram),
        lambda value, at: value.bitwiseAND(~_POSITION_MASK) + at,
    )
    full_windows = greatest(size(words) - window + 1, lit(0))
    return array_distinct(F.slice(_sliding_minimum(placed, choices), 1, full_windows))


def _explode_fingerprints(worded: DataFrame, windows: list[int]) -> DataFrame:
    """A row per fingerprint of the column `words`, with its `hash` and the `position` of its first word."""
    prints = reduce(array_union, [winnow(col("words"), window) for window in windows])
    # A plain column is exploded in generated code, which hands `words` on to each row without copying them. Unlike
    # `explode`, the outer form makes the optimizer add no filter that would compute the array again.
    exploded = worded.withColumn("print", prints).withColumn(
        "print", explode_outer("print")
    )
    position = col("print").bitwiseAND(_POSITION_MASK).cast("int")
    return exploded.withColumns(
        {"hash": col("print").bitwiseAND(~_POSITION_MASK), "position": position}
    )


def _context_columns(window: int) -> list[Column]:
    """As far as a hit is extended: the words `before` its position, nearest first, and those from there `onward`."""
    position = col("position")
    reach = least(position, lit(window - 1))
    before = reverse(F.slice("words", position - reach + 1, reach))
    return [
        before.alias("before"),
        F.slice("words", position + 1, window).alias("onward"),
    ]


def _index(benchmark: DataFrame, window: int) -> tuple[DataFrame, list[int]]:
    """The stored fingerprints of the items, and the window lengths with which they were taken.

    An item shorter than `window` must be found whole. It is winnowed with the power of two that fits into it, which
    keeps the number of ways in which each document has to be winnowed small.
    """
    items = benchmark.select(
        "item_id", extract_lowercase_words("text", WORD_PATTERN).alias("words")
    ).filter("size(words) > 0")
    items = items.withColumn("needed", least(size("words"), lit(window)))
    fitting = expr(
        f"if(needed = {window}, needed, shiftleft(1, length(bin(needed)) - 1))"
    )
    windows = sorted(row[0] for row in items.select(fitting).distinct().collect()) or [
        window
    ]
    prints = union_all(
        *[
            _explode_fingerprints(items.filter(fitting == length), [length])
            for length in windows
        ]
    )
    index = prints.select(
        "hash", "item_id", "needed", struct(*_context_columns(window)).alias("item")
    )
    return materialize(index.distinct()), windows


def _common_prefix_length(ours: str, theirs: str) -> Column:
    """How many words two lists have in common from their start."""
    same = zip_with(ours, theirs, lambda our, their: our.eqNullSafe(their))
    return (array_position(array_append(same, False), False) - 1).cast("int")


def _find_seed_matches(
    documents: DataFrame, hashes: DataFrame, windows: list[int]
) -> DataFrame:
    """(document, words, hash, position) for the fingerprints that are among the benchmark's `hashes`.

    While those are counted to be few, documents are screened where they are read. Beyond that the bare fingerprints
    are shuffled, salted where many documents hold one passage, and only the hits go back to their texts.
    """
    worded = [
        document_key().alias("document"),
        extract_lowercase_words("text", WORD_PATTERN).alias("words"),
    ]
    prints = _explode_fingerprints(documents.select(worded), windows)
    screen = broadcast_if_few_rows(hashes)
    if screen is not hashes:
        return prints.join(screen, "hash", "left_semi")
    hits = join_parents(
        materialize(prints.select("document", "hash", "position")),
        hashes.distinct(),
        "hash",
    )
    hits = hits.groupBy("document").agg(
        collect_set(struct("hash", "position")).alias("hits")
    )
    suspects = join_on_document_key(
        documents.select("doc_id", "text"), hits, "inner"
    ).select(*worded, "hits")
    return suspects.select("document", "words", inline_outer("hits"))


def find_shared_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """(document, n_words, item_id, start, end): spans of words, which may overlap, that cover all shared windows."""
    index, windows = _index(benchmark, window)
    seeds = _find_seed_matches(documents, index.select("hash"), windows)
    seeds = seeds.select(
        "document",
        size("words").alias("n_words"),
        "hash",
        "position",
        *_context_columns(window),
    )
    small_index = broadcast_if_small(index)
    pairs = (
        join_parents(materialize(seeds), index, "hash")
        if small_index is index
        else seeds.join(small_index, "hash")
    )
    start = col("position") - _common_prefix_length("before", "item.before")
    end = col("position") + _common_prefix_length("onward", "item.onward")
    extended = pairs.withColumns({"start": start, "end": end}).filter(
        "end - start >= needed"
    )
    return extended.select("document", "n_words", "item_id", "start", "end")


def _summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, percent: float
) -> DataFrame:
    """One row per document with a hit. What is gathered per document is bounded by its words and the items."""
    gathered = find_shared_spans(documents, benchmark, window).groupBy(
        "document", "n_words"
    )
    gathered = gathered.agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered = flatten(
        transform("spans", lambda span: sequence(span.start, span.end - 1))
    )
    hit = col("hit")
    starts = F.filter(hit, lambda word, at: ~get(hit, at - 1).eqNullSafe(word - 1))
    lasts = F.filter(hit, lambda word, at: ~get(hit, at + 1).eqNullSafe(word + 1))
    merged = zip_with(
        starts,
        lasts,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
    n_hit = size(hit).cast("bigint")
    return gathered.withColumn("hit", sort_array(array_distinct(covered))).select(
        "document",
        n_hit.alias("n_hit"),
        merged.alias("hit_spans"),
        "item_ids",
        (100 * n_hit >= col("n_words").cast("bigint") * percent).alias("contaminated"),
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PCT,
) -> DataFrame:
    """Add how much of each document stands in `benchmark` (item_id, text), ignoring ASCII case and punctuation.

    A word is hit if it lies in `window` consecutive words of an item, or in a whole item that is shorter. Added are
    `n_words`, `n_hit`, the merged `hit_spans` (word positions, end exclusive), the sorted `item_ids` and
    `contaminated`: whether some words, and at least `percent` of them, are hit.

    A null text has no words, in a document or an item. A repeated item counts once; one without an id hits words
    but is not listed. Every row of `documents` comes back once and is judged by its own text.
    """
    findings = _summarize_contamination(documents, benchmark, window, percent)
    counted = documents.withColumn(
        "n_words", regexp_count(empty_if_null("text"), lit(WORD_PATTERN)).cast("bigint")
    )
    nothing = {
        "n_hit": lit(0),
        "hit_spans": array(),
        "item_ids": array(),
        "contaminated": lit(False),
    }
    return join_on_document_key(counted, findings).withColumns(
        {name: coalesce(name, nothing[name]) for name in nothing}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PCT,
) -> DataFrame:
    """The documents that `with_contamination` does not mark, unchanged."""
    marked = (
        _summarize_contamination(documents, benchmark, window, percent)
        .filter("contaminated")
        .select("document")
    )
    return join_on_document_key(
        documents, broadcast_if_few_rows(materialize(marked)), "left_anti"
    )
