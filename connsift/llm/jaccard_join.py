"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Bitmaps that are OR-combined over many unrelated documents saturate and prune nothing, so one tree is
built per block of candidate documents. Blocking uses two filters, neither of which has false negatives:

1. A document with too many shingles unique to it cannot reach the threshold. This prunes most documents.
2. Similar documents share one of their rarest shingles (prefix filtering, Bayardo et al., WWW 2007).

Shingles are compared by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import col, desc, expr, min_by, row_number, struct

from connsift.functions.expressions import quoted, unique_column_name
from connsift.llm.batches import (
    release_memory,
    lengths_to_offsets,
    packed,
    chunk_slices,
    concat_ranges,
    segment_sums,
    sanitize_text,
    unpack_arrays,
    with_computed_columns,
)
from connsift.llm.classes import TILE_ROWS, cluster_by_similarity
from connsift.llm.signature_tree import jaccard_labels
from connsift.llm.words import ngram_hashes, mixed, split_words, word_hashes
from connsift.operators.joins import join_lookup, join_salted
from connsift.sources.storage import release, snapshot

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target bytes of input text per bucket when hash-partitioning the shingles of the corpus.
BUCKET_BYTES = 16 << 20

_LOW_32_MASK = (1 << 32) - 1
_SIZE_AGGREGATES = {"n_shingles": "max", "n_rows": "sum", "n_shared": "sum"}
_SIZE_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *_SIZE_AGGREGATES))


def cluster_by_jaccard(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    text: str = "text",
    key: str = "doc_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per distinct integer ``key``, with ``n_shingles``, ``component_id`` and ``n_rows``.

    A text's shingles are its distinct n-grams of ``words`` words, with A-Z lowercased; a shorter text forms
    a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest key in the connected component. Null texts and texts without words match
    nothing. The ``n_rows`` rows that share a key are treated as one document, with the links of all their
    texts and the largest shingle count. A null key matches nothing and gets a null ``component_id``. Other
    columns are ignored.

    Texts are never truncated, the threshold is inclusive, and empty input produces empty output.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be at least 1, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs.select(
        expr(f"bigint({quoted(key)}) AS doc_id"), sanitize_text(text).alias("text")
    )
    doc_stats_df = snapshot(_count_shared_shingles(texts_df, words))
    overlap_condition = (
        f"n_shared * {min_jaccard.denominator} >= n_shingles * {min_jaccard.numerator}"
    )
    candidates_df = doc_stats_df.where(
        f"doc_id IS NOT NULL AND n_shingles > 0 AND (n_rows > 1 OR {overlap_condition})"
    )

    def compute_shingle_columns(batch: pa.Array) -> list:
        shingles, offsets = shingle_sets(batch, words)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets)
        ]
        return [
            pa.ListArray.from_arrays(offsets.astype(np.int32), shingles),
            digests,
            8 * np.diff(offsets),
        ]

    candidate_texts_df = join_lookup(
        texts_df, candidates_df.selectExpr("doc_id", "true AS hopeful"), ["doc_id"]
    ).where("hopeful")
    shingled_df = with_computed_columns(
        candidate_texts_df,
        col("text"),
        "content array<long>, digest binary, bytes long",
        compute_shingle_columns,
    )
    shingle_sets_df = snapshot(shingled_df.drop("text", "hopeful"))
    clusters_df = cluster_by_similarity(
        shingle_sets_df,
        lambda df: _prefix_shingles(df, min_jaccard),
        lambda tile: jaccard_labels(tile, min_jaccard),
        tile_rows,
    )
    release(shingle_sets_df)
    return join_lookup(doc_stats_df, clusters_df, ["doc_id"]).selectExpr(
        f"doc_id AS {quoted(key)}",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Keep the document with the smallest key in each :func:`cluster_by_jaccard` cluster, with all its columns.

    Rows that share a key are deduplicated to one whose text sorts first. All rows with a null key are kept.
    """
    row_count_col = unique_column_name("times", docs.columns)
    clusters_df = cluster_by_jaccard(docs, words, threshold, text, key).toDF(
        "id", "size", "first", "n_rows"
    )
    duplicates_df = clusters_df.where("id IS NOT NULL AND (id != first OR n_rows > 1)")
    dedup_lookup_df = snapshot(
        duplicates_df.selectExpr(
            f"id AS {quoted(key)}", f"IF(id = first, n_rows, 0) AS {row_count_col}"
        )
    )
    flagged_df = join_lookup(docs, dedup_lookup_df, [key])
    passthrough_df = flagged_df.where(f"{row_count_col} IS NULL").drop(row_count_col)
    if dedup_lookup_df.where(f"{row_count_col} > 1").isEmpty():
        return passthrough_df
    min_text_row = min_by(
        struct(*map(quoted, docs.columns)), sanitize_text(text)
    ).alias(row_count_col)
    return passthrough_df.union(
        flagged_df.where(f"{row_count_col} > 1")
        .groupBy(quoted(key))
        .agg(min_text_row)
        .select(f"{row_count_col}.*")
    )


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
    word_batch = split_words(texts)
    word_counts = np.diff(word_batch.offsets)
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    start_words = concat_ranges(word_batch.offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    hashes = np.empty(len(start_words), np.uint64)
    for length, ngrams in ngram_hashes(word_hashes(word_batch), words):
        length_mask = (np.minimum(word_counts, words) == length).repeat(shingle_counts)
        hashes[length_mask] = ngrams[start_words[length_mask]]
    shingles = mixed(hashes).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], lengths_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


def _count_shared_shingles(texts_df: DataFrame, words: int) -> DataFrame:
    """Compute ``n_shingles``, ``n_rows`` and ``n_shared`` (an upper bound on shared shingles) per document.

    This shuffles every shingle, so each is reduced to a bucket ID plus 32 hash bits and packed into binary
    columns. The resulting counts are also packed for the second shuffle. Hash collisions can only
    overestimate ``n_shared``, which is safe.
    """
    total_bytes = texts_df.selectExpr("sum(octet_length(text))").first()[0] or 0
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(math.ceil(total_bytes / BUCKET_BYTES), shuffle_partitions)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_postings(batch, words, num_buckets).to_batches()
        release_memory()

    def count_shared(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = _count_shared_in_bucket(bucket)
        release_memory()
        doc_stats = bucket.filter(bucket["n_rows"].is_valid()).select(
            ["bucket", "doc_id", *_SIZE_AGGREGATES]
        )
        return _concat_tables(
            doc_stats,
            _pack_by_bucket(
                _hash_to_bucket(doc_ids, num_buckets), owners=doc_ids, counts=counts
            ),
        )

    def aggregate_counts(bucket: pa.Table) -> pa.Table:
        doc_ids, counts = (
            unpack_arrays(bucket[name], np.int64)[0] for name in ("owners", "counts")
        )
        doc_stats = bucket.filter(bucket["n_rows"].is_valid()).select(
            ["doc_id", *_SIZE_AGGREGATES]
        )
        return _aggregate_by_document(
            _concat_tables(doc_stats, pa.table({"doc_id": doc_ids, "n_shared": counts}))
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_buckets, "bucket").groupBy("bucket")

    postings_df = texts_df.mapInArrow(
        emit_postings,
        f"{_SIZE_SCHEMA}, bucket int, marks binary, owners binary, common binary",
    )
    partial_counts_df = group_by_bucket(postings_df).applyInArrow(
        count_shared, f"bucket int, {_SIZE_SCHEMA}, owners binary, counts binary"
    )
    return group_by_bucket(partial_counts_df).applyInArrow(
        aggregate_counts, _SIZE_SCHEMA
    )


def _build_postings(batch: pa.RecordBatch, words: int, num_buckets: int) -> pa.Table:
    """Build per-document counts and shingle postings. A shingle shared within the batch is emitted once, as ``common``."""
    chunk_sets = [
        shingle_sets(batch["text"][chunk], words)
        for chunk in chunk_slices(batch["text"])
    ]
    shingles = np.concatenate([hashes for hashes, _ in chunk_sets])
    counts = np.concatenate([np.diff(offsets) for _, offsets in chunk_sets])
    shared_shingles = _find_duplicates(shingles)
    is_unique = pd.Index(shared_shingles).get_indexer(shingles) < 0

    stat_columns = (
        counts,
        np.ones_like(counts),
        segment_sums(~is_unique, lengths_to_offsets(counts)),
    )
    doc_stats = _aggregate_by_document(
        pa.table([batch["doc_id"], *stat_columns], names=["doc_id", *_SIZE_AGGREGATES])
    )
    is_unique &= (
        batch["doc_id"].is_valid().to_numpy(zero_copy_only=False).repeat(counts)
    )
    shingles = shingles[is_unique]
    doc_ids = batch["doc_id"].fill_null(0).to_numpy().repeat(counts)[is_unique]
    return _concat_tables(
        doc_stats.append_column(
            "bucket",
            [_hash_to_bucket(doc_stats["doc_id"].fill_null(0).to_numpy(), num_buckets)],
        ),
        _pack_by_bucket(
            _hash_to_bucket(shingles, num_buckets),
            marks=shingles.astype(np.uint32),
            owners=doc_ids,
        ),
        _pack_by_bucket(
            _hash_to_bucket(shared_shingles, num_buckets),
            common=shared_shingles.astype(np.uint32),
        ),
    )


def _count_shared_in_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of documents with shared shingles in this bucket, and the number shared by each."""
    hashes, shared_hashes = (
        unpack_arrays(bucket[name], np.uint32)[0] for name in ("marks", "common")
    )
    is_shared = (
        pd.Index(np.union1d(_find_duplicates(hashes), shared_hashes)).get_indexer(
            hashes
        )
        >= 0
    )
    return np.unique(
        unpack_arrays(bucket["owners"], np.int64)[0][is_shared], return_counts=True
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return pd.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])


def _hash_to_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((mixed(values.view(np.uint64)) >> 32) * num_buckets >> 32).astype(np.int32)


def _pack_by_bucket(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per non-empty bucket, with its values from each column packed as binary."""
    bucket_ids, sort_indices = _sort_with_indices(bucket_ids)
    offsets = np.append(
        np.flatnonzero(np.diff(bucket_ids, prepend=-1)), len(bucket_ids)
    )
    packed_columns = {
        name: packed(column[sort_indices], offsets) for name, column in columns.items()
    }
    return pa.table(
        {"bucket": bucket_ids[offsets[:-1]].astype(np.int32), **packed_columns}
    )


def _aggregate_by_document(doc_stats: pa.Table) -> pa.Table:
    aggregated = doc_stats.group_by("doc_id", use_threads=False).aggregate(
        list(_SIZE_AGGREGATES.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{agg_func}": name for name, agg_func in _SIZE_AGGREGATES.items()}
    )


def _concat_tables(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables, promote_options="default")


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit values and their original indices, like a stable argsort but several times faster."""
    sorted_pairs = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    return (sorted_pairs >> 32).view(np.int64), (sorted_pairs & _LOW_32_MASK).view(
        np.int64
    )


def _prefix_shingles(shingle_sets_df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the shared shingles in each set's prefix as blocking keys.

    The prefix excludes the set's most frequent shingles, which alone are too few to reach the threshold.
    """
    min_overlap_sql = f"int((size(content) * {min_jaccard.numerator}L + {min_jaccard.denominator - 1}) div {min_jaccard.denominator})"
    postings_df = shingle_sets_df.selectExpr(
        "doc_id", f"{min_overlap_sql} AS needed", "explode(content) AS key"
    )
    frequencies_df = snapshot(postings_df.groupBy("key").count().where("count > 1"))
    frequency_window = Window.partitionBy("doc_id", "needed").orderBy(
        desc("count"), "key"
    )
    shared_df = join_salted(postings_df, frequencies_df, ["key"]).dropna(subset="count")
    ranked_df = shared_df.withColumn("place", row_number().over(frequency_window))
    return ranked_df.where("place >= needed").select("doc_id", "key")
