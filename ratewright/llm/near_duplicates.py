"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

1. Deduplicate texts that are identical after normalization.
2. Pick a leader for each LSH bucket with multiple texts. Buckets with the same leader form a candidate group, so a
   text is shuffled once per group instead of once per band, and every candidate pair shares at least one group.
3. Split each group into blocks of bounded size. Compare each block's members with each other and with the leader.
4. Compare members still not connected to the leader with all other blocks, one tile (block pair) at a time. A tight
   cluster of duplicates has no such members and takes linear work; no pair that could merge two components is skipped.
5. Emit only a spanning forest of each task's matches, and merge those edges into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ratewright.functions.columns import get_unused_column_name
from ratewright.llm.batches import make_text_udf
from ratewright.llm.columns import (
    broadcast_if_few_rows,
    document_key,
    join_on_document_key,
)
from ratewright.llm.components import connected_components
from ratewright.llm.minhash import SimilarityConfig
from ratewright.operators.joins import frequent_keys, find_skewed_keys, lookup
from ratewright.session import get_shuffle_partitions
from ratewright.sources.scratch import materialize

# Approximate number of shingles per block. Short texts count as `_LEAST_SHINGLES`, which also bounds the row count.
BLOCK_SHINGLES = 2**17
_LEAST_SHINGLES = 256

_LINKS = "leader bigint, node bigint, bands bigint, weight bigint, linked_to bigint"
_LINKS_PER_BATCH = 10_000


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return (document, doc_id, n_shingles, component_id, kept) for each input row.

    `document` is the document key. `component_id` is the smallest doc_id in the connected component, and the document
    with that ID is marked `kept`. Null or blank texts never match. Rows that share an ID are a single graph node. A
    row with a null ID joins the component of a document with the same normalized text, if there is one; otherwise it
    has no component and is kept.
    """
    similarity = similarity or SimilarityConfig()
    sketch_udf = make_text_udf(
        lambda texts: [similarity.sketch(text) for text in texts],
        "struct<digest: binary, n_shingles: bigint, buckets: array<bigint>>",
    )
    sketched = documents.select(
        document_key().alias("document"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketched.select("document", "sketch.*"))
    valid_sketches = sketches.filter("n_shingles > 0 AND document.doc_id IS NOT NULL")
    unique_sketches = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("document.doc_id").cast("bigint").alias("node"),
            greatest(F.min("n_shingles"), lit(_LEAST_SHINGLES)).alias("weight"),
            first("buckets").alias("buckets"),
        )
    )
    roots = connected_components(
        _verify_candidate_links(
            documents,
            _group_candidates_by_leader(unique_sketches),
            similarity,
            block_shingles,
        )
    )
    digest_roots = unique_sketches.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    rows = sketches.drop("buckets")
    component_id = coalesce("root", "document.doc_id")
    return lookup(
        rows, digest_roots, "digest", hot=frequent_keys(rows, "digest")
    ).select(
        "document",
        "document.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("document.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep one unmodified document per near-duplicate cluster. Rows with the same ID and text are deduplicated too."""
    key_counts = (
        find_near_duplicates(documents, similarity).groupBy("document", "kept").count()
    )
    duplicates = materialize(key_counts.filter("NOT kept OR count > 1"))
    unique_docs = join_on_document_key(
        documents, broadcast_if_few_rows(duplicates.select("document")), "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select("document")
    if repeated_keys.isEmpty():
        return unique_docs
    row_col = get_unused_column_name(documents, "_row")
    repeated_docs = join_on_document_key(
        documents, broadcast_if_few_rows(repeated_keys), "left_semi"
    ).withColumn(row_col, struct("*"))
    deduplicated = repeated_docs.groupBy(document_key()).agg(
        min_by(row_col, xxhash64(col(row_col).cast("string"))).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def _group_candidates_by_leader(unique_sketches: DataFrame) -> DataFrame:
    """Return (leader, node, bands, weight), where `bands` is a bitmask of the leader's buckets containing the node.

    A bucket's leader is the member with the most collisions across all buckets, which tends to be the text that the
    others were derived from. As a result, most buckets of a cluster have the same leader.
    """
    banded = unique_sketches.select(
        "node", "weight", posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = materialize(banded.groupBy("bucket").count().filter("count > 1"))
    candidates = lookup(
        banded,
        shared_buckets,
        "bucket",
        "inner",
        find_skewed_keys(banded, shared_buckets, "bucket"),
    )
    candidates = materialize(
        candidates.withColumn("mates", F.sum("count").over(Window.partitionBy("node")))
    )
    leaders = candidates.groupBy("bucket").agg(
        F.max(struct("mates", "node"))["node"].alias("leader")
    )
    members = lookup(
        candidates, leaders, "bucket", "inner", frequent_keys(candidates, "bucket")
    )
    return materialize(
        members.groupBy("node", "leader", "weight").agg(
            expr("bit_or(shiftleft(1L, band)) AS bands")
        )
    )


def _verify_candidate_links(
    documents: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return edges (first, second) that form the same connected components as the verified candidate pairs."""
    texts = documents.selectExpr("bigint(doc_id) AS node", "text").filter(
        col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    texts = materialize(
        texts.join(
            broadcast_if_few_rows(members.select("node")), "node", "left_semi"
        ).distinct()
    )
    join_on_leader = partial(
        lookup, key="leader", how="inner", hot=frequent_keys(members, "leader")
    )

    def count_blocks(condition: str) -> Column:
        return expr(
            f"least(ceil(sum(if({condition}, weight, 0)) / {block_shingles}), count_if({condition}))"
        )

    block_counts = members.groupBy("leader").agg(count_blocks("true").alias("blocks"))
    block_expr = "array(pmod(xxhash64(node), blocks))"
    block_assignments = join_on_leader(members, block_counts).selectExpr(
        "*",
        f"transform(if(node = leader, sequence(0, blocks - 1), {block_expr}), n -> (n AS tile, 0 AS side)) AS seats",
    )
    links = _compare_candidates(block_assignments, texts, similarity)

    # The leader has been compared with every member, and members connected to it need not be compared with each other.
    non_leaders = links.filter("node != leader").withColumn(
        "is_stray", expr("linked_to != leader")
    )
    second_pass_counts = non_leaders.groupBy("leader").agg(
        count_blocks("is_stray").alias("stray_blocks"),
        count_blocks("NOT is_stray").alias("core_blocks"),
    )
    unresolved_groups = materialize(
        second_pass_counts.filter("stray_blocks > 0").join(
            block_counts.filter("blocks > 1"), "leader", "left_semi"
        )
    )
    if not unresolved_groups.isEmpty():
        tile_assignments = _stray_seats(
            join_on_leader(
                non_leaders.select("node", "leader", "bands", "weight", "is_stray"),
                unresolved_groups,
            )
        )
        links = links.union(_compare_candidates(tile_assignments, texts, similarity))
    return links.selectExpr("node AS first", "linked_to AS second")


def _stray_seats(members: DataFrame) -> DataFrame:
    """Add `seats`, each member's (tile, side) assignments for the second comparison pass.

    Blocks of members not connected to the leader (`is_stray`) are numbered first. Each of these blocks is paired with
    itself and with every later block, one tile per pair.
    """
    num_blocks = col("stray_blocks") + col("core_blocks")
    node_hash = xxhash64("node")
    block = when(col("is_stray"), pmod(node_hash, "stray_blocks")).otherwise(
        col("stray_blocks") + pmod(node_hash, "core_blocks")
    )
    paired_blocks = sequence(
        lit(0), when(col("is_stray"), num_blocks).otherwise(col("stray_blocks")) - 1
    )

    def assign_tile(paired_block: Column) -> Column:
        tile = least(block, paired_block) * num_blocks + greatest(block, paired_block)
        return struct(
            tile.alias("tile"), (block > paired_block).cast("int").alias("side")
        )

    return members.withColumn("seats", transform(paired_blocks, assign_tile))


def _compare_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle each member's text to every (tile, side) in `seats`, and materialize the links found in each tile."""
    tile_rows = members.join(texts, "node").select(
        "leader", inline("seats"), "node", "bands", "weight", "text"
    )
    repartitioned = tile_rows.repartition(
        get_shuffle_partitions(members.sparkSession), "leader", "tile"
    )
    leader_first = repartitioned.sortWithinPartitions(
        "leader", "tile", expr("node != leader"), "node"
    )
    return materialize(
        leader_first.mapInArrow(partial(_link_tiles, similarity), _LINKS)
    )


def _link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _LINKS.split(", ")]
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    rows = (
        row for chunk in chunks for row in zip(*chunk.to_pydict().values(), strict=True)
    )
    links = []
    for (leader, _), members in groupby(rows, itemgetter(0, 1)):
        _, _, sides, nodes, bands, weights, texts = zip(*members, strict=True)
        roots = similarity.connect(texts, np.array(bands), np.array(sides))
        links += [
            (leader, *member, nodes[root])
            for *member, root in zip(nodes, bands, weights, roots, strict=True)
        ]
        if len(links) >= _LINKS_PER_BATCH:
            yield pa.record_batch(list(np.array(links, np.int64).T), column_names)
            links = []
    if links:
        yield pa.record_batch(list(np.array(links, np.int64).T), column_names)
