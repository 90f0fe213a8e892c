"""Cluster similar documents without materialising all pairs in any group.

Exact duplicates are collapsed first. The remaining documents are grouped into blocks that share a
candidate key, directly or transitively. Each block is split into tiles of bounded size. A task compares
two tiles and returns only the spanning edges of the clusters it finds, at most one per document.

The first pass compares adjacent tiles. This resolves small blocks and merges most of a huge group of
near-duplicates into one cluster at linear cost. The second pass compares only the documents outside a
block's largest cluster against every tile. If there are many of those, the block is a long chain of
different texts, and the second pass runs per candidate key instead.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, greatest, lit

from connsift.llm.components import connected_components
from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot

# Target tile size: about TILE_ROWS documents, or fewer if their content exceeds TILE_BYTES.
TILE_ROWS = 512
TILE_BYTES = 8 << 20
# Blocks with more than this many tiles outside their largest cluster are split by candidate key.
MAX_REST_TILES = 64
# In a ring of up to this many tiles, every pair of tiles is adjacent.
_FULL_RING = 3


def cluster_by_similarity(
    docs: DataFrame,
    candidate_keys: Callable[[DataFrame], DataFrame],
    label: Callable[[pa.Array], np.ndarray],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` that is similar to another, with its cluster's minimum id as ``component_id``.

    ``docs`` has ``doc_id``, ``content``, and the content's ``digest`` and ``bytes``; it is scanned twice.
    ``candidate_keys`` maps these rows to ``doc_id`` and ``key`` so that similar documents share a key.
    ``label`` maps each element of a content array to the index of its cluster's representative.
    """
    agg_exprs = (
        "min(doc_id) AS doc_id",
        "count(*) AS copies",
        "first(content) AS content",
        "first(bytes) AS bytes",
    )
    unique_docs = snapshot(docs.groupBy("digest").agg(*map(expr, agg_exprs)))
    canonical_ids = snapshot(
        unique_docs.filter("copies > 1").selectExpr("digest", "doc_id AS original")
    )
    duplicate_edges = join_lookup(
        docs.select("doc_id", "digest"), canonical_ids, ["digest"]
    ).drop("digest")

    postings = snapshot(candidate_keys(unique_docs))
    blocks = _assign_blocks(postings)
    load = greatest("bytes", lit(TILE_BYTES // tile_rows)).alias("load")
    members = join_lookup(
        unique_docs.select("doc_id", "content", load), blocks, ["doc_id"]
    ).dropna(subset="block")
    tile_counts = snapshot(
        members.groupBy("block").agg(expr(f"ceil(sum(load) / {TILE_BYTES}) AS tiles"))
    )
    tiled = join_lookup(members, tile_counts, ["block"]).withColumn(
        "tile", expr("pmod(xxhash64(doc_id), tiles)")
    )
    neighbours_expr = (
        "array_distinct(array(pmod(tile - 1, tiles), pmod(tile + 1, tiles)))"
    )
    clusters = connected_components(
        duplicate_edges.union(_compare_tile_pairs(tiled, neighbours_expr, label))
    )

    if not tile_counts.filter(f"tiles > {_FULL_RING}").isEmpty():
        large_blocks = tiled.filter(f"tiles > {_FULL_RING}").drop("tiles", "tile")
        clusters = connected_components(
            clusters.union(
                _find_remaining_edges(large_blocks, clusters, postings, label)
            )
        )
    release(unique_docs, canonical_ids, postings, tile_counts)
    return clusters.toDF("doc_id", "component_id")


def merge_clusters(labels: np.ndarray, first: int, second: int) -> None:
    """Merge the clusters of two members in place, keeping the smaller label."""
    low, high = sorted((labels[first], labels[second]))
    labels[labels == high] = low


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign a ``block`` to each document that shares a key, linking it only to that key's minimum ``doc_id``."""
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("first"), expr("count(*) AS holders")
    )
    shared_keys = snapshot(key_stats.filter("holders > 1").drop("holders"))
    blocks = connected_components(
        join_lookup(postings, shared_keys, ["key"]).select("doc_id", "first")
    )
    release(shared_keys)
    return blocks.toDF("doc_id", "block")


def _find_remaining_edges(
    members: DataFrame,
    classes: DataFrame,
    postings: DataFrame | None,
    label: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    """Re-tile each block to isolate its largest cluster, then compare the other documents against every tile."""
    clustered = join_lookup(members, classes.toDF("doc_id", "class"), ["doc_id"])
    clustered = clustered.withColumn("class", coalesce("class", "doc_id"))
    cluster_loads = clustered.groupBy("block", "class").agg(F.sum("load").alias("load"))
    block_stats = snapshot(
        cluster_loads.groupBy("block").agg(
            expr("max_by(class, load) AS core"),
            expr(f"ceil(max(load) / {TILE_BYTES}) AS core_tiles"),
            expr(f"ceil((sum(load) - max(load)) / {TILE_BYTES}) AS rest_tiles"),
        )
    )
    tile_expr = "IF(class = core, rest_tiles + pmod(xxhash64(doc_id), core_tiles), pmod(xxhash64(doc_id), rest_tiles))"
    tiled = (
        join_lookup(clustered, block_stats, ["block"])
        .filter("rest_tiles > 0")
        .withColumn("tile", expr(tile_expr))
    )
    partners_expr = (
        "sequence(0L, IF(class = core, rest_tiles, rest_tiles + core_tiles) - 1)"
    )
    oversized = col("rest_tiles") > MAX_REST_TILES
    if postings is None or block_stats.filter(oversized).isEmpty():
        return _compare_tile_pairs(tiled, partners_expr, label)
    by_key = (
        tiled.filter(oversized)
        .select("doc_id", "content", "load")
        .join(postings.toDF("doc_id", "block"), "doc_id")
    )
    return _compare_tile_pairs(tiled.filter(~oversized), partners_expr, label).union(
        _find_remaining_edges(by_key, classes, None, label)
    )


def _compare_tile_pairs(
    tiled: DataFrame, partners_expr: str, label: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Pair each tile with those in the SQL array ``partners_expr`` and return the cluster edges for each pair."""

    def find_edges(members: pa.Table) -> pa.Table:
        labels = label(members["content"].combine_chunks())
        merged = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table(
            {
                "doc_id": members["doc_id"].take(merged),
                "other": members["doc_id"].take(labels[merged]),
            }
        )

    paired = tiled.withColumn("partner", explode(expr(partners_expr))).selectExpr(
        "block",
        "least(tile, partner) AS low",
        "greatest(tile, partner) AS high",
        "doc_id",
        "content",
    )
    return paired.groupBy("block", "low", "high").applyInArrow(
        find_edges, "doc_id long, other long"
    )
