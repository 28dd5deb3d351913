"""Jobs that each apply one operator to the tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from ratewright.functions.columns import is_true
from ratewright.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    repeated_spans,
    secret_scan,
    toxicity,
)
from ratewright.llm.chat import ChatFormat, format_conversations
from ratewright.llm.fingerprints import with_fingerprint
from ratewright.llm.minhash import SimilarityConfig
from ratewright.llm.near_duplicates import find_near_duplicates
from ratewright.sources import storage
from ratewright.sources.readers import read_dataset
from ratewright.sources.scratch import materialize

# Default mix: sources cycle through these weights and share a budget of 150% of the corpus, at most two epochs each.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_dataset(spark, storage.join(folder, name))


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag holdout rows with a hash split that other tools can reproduce. A null `doc_id` is never held out."""
    return is_true(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
    ).alias("held_out")


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training to measure accuracy."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _is_holdout(4, 2)
    predictions = language.with_language(
        documents, language.fit(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    texts = extraction.extract_main_text(pages)
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        *texts.columns[3:],
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix, with its source's size and target."""
    documents = read_table(spark, source_dir, "documents")
    doc_sizes = materialize(
        mixing.with_size(documents).select("doc_id", "source", "size")
    )
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.cyclic_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )
    return mixing.with_copy_counts(doc_sizes, targets).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    documents, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.with_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(
    spark: SparkSession,
    source_dir: str,
    *,
    tokenizer_file: str | None = None,
    learn_closing: bool = False,
) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask over the assistant turns."""
    chat_format = ChatFormat(tokenizer_file, learn_closing=learn_closing)
    return format_conversations(
        read_table(spark, source_dir, "conversations"), chat_format
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a MinHash fingerprint of each document, for estimating pairwise similarity."""
    return with_fingerprint(read_table(spark, source_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def near_duplicate_groups(
    spark: SparkSession,
    source_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Group near-duplicates, linking documents whose shingle sets have a Jaccard similarity of at least `threshold`."""
    documents = read_table(spark, source_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words, threshold)
    ).drop("document")


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and list the removed spans as start:end."""
    cleaned = repeated_spans.remove_repeated_spans(
        read_table(spark, source_dir, "documents")
    )
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return cleaned.select(
        "doc_id",
        "text",
        (col("n_removed_chars") > 0).alias("has_repeats"),
        "n_removed_chars",
        array_join(spans, ",").alias("removed_spans"),
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the pattern-matched ones."""
    documents = read_table(spark, source_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.with_secrets(documents, secret_scan.fit(documents)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the labels out of training to measure accuracy."""
    documents, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_holdout(3, 1)
    scored = toxicity.with_toxicity(
        documents, toxicity.fit(documents, labels.filter(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out,
        expr("toxicity AS score"),
        expr("int(is_toxic) AS predicted"),
    )
