"""A corpus-wide unigram model, used as the baseline for language model scores.

Texts are split on whitespace, with A-Z lowercased and one end token appended per text. Words are
identified by 64-bit hashes. The count table grows with the corpus, so it stays distributed: only the
most frequent words are broadcast. The remaining words, which cannot be hot keys, are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr, sha2, unhex

from connsift.llm.batches import (
    lengths_to_offsets,
    chunk_slices,
    segment_sums,
    sanitize_text,
    with_computed_columns,
)
from connsift.llm.tiers import approx_top_k_filter
from connsift.llm.words import split_words, word_hashes
from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot

# Additive smoothing constant, applied to every token plus one extra entry for all unknown tokens.
SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 1_000_000


@dataclass(frozen=True)
class WordCounts:
    """A materialised ``table`` of each ``word`` and its count ``n``, with total and distinct token counts."""

    table: DataFrame
    tokens: int
    distinct: int


def text_digest(text_col: str = "text") -> Column:
    """Return the SHA-256 digest of the text, the join key for :func:`unigram_scores` output."""
    return unhex(sha2(sanitize_text(text_col), 256)).alias("digest")


def count_words(docs: DataFrame, text_col: str = "text") -> WordCounts:
    """Count tokens across all rows. Null or empty text contributes only the end token."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.concatenate(
                [_hash_tokens(batch[0][chunk])[0] for chunk in chunk_slices(batch[0])]
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), names=["word", "n"]
            )

    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_batches, "word long, n long"
    )
    table = snapshot(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    return WordCounts(
        table, *table.selectExpr("coalesce(sum(n), 0)", "count(*)").first()
    )


def unigram_scores(
    docs: DataFrame,
    counts: WordCounts,
    text_col: str = "text",
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, ``n_tokens``, ``n_known`` and log10 ``base_score``."""
    frequent_words = counts.table.where(
        approx_top_k_filter(counts.table, col("n"), broadcast_words)
    ).toArrow()
    log_counts = np.append(np.log10(frequent_words["n"].to_numpy() + SMOOTHING), 0)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent_words["word"].to_numpy()), log_counts)
    )

    def score_frequent_words(texts: pa.Array) -> list:
        (tokens, offsets), (vocab, vocab_log_counts) = (
            _hash_tokens(texts),
            broadcast_lookup.value,
        )
        indices = vocab.get_indexer(tokens)
        rare_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(segment_sums(indices < 0, offsets)).astype(np.int32),
            tokens[indices < 0],
        )
        return [
            np.diff(offsets),
            segment_sums(indices >= 0, offsets),
            segment_sums(vocab_log_counts[indices], offsets),
            rare_tokens,
        ]

    texts_df = docs.select(text_digest(text_col), sanitize_text(text_col).alias("text"))
    schema = "n_tokens long, n_frequent long, frequent_logs double, rare array<long>"
    partial_scores = snapshot(
        with_computed_columns(texts_df, col("text"), schema, score_frequent_words)
        .drop("text")
        .dropDuplicates(["digest"])
    )
    rare_df = join_lookup(
        partial_scores.withColumn("word", explode_outer("rare")).drop("rare"),
        counts.table,
        ["word"],
    )
    rare_log_sum = f"sum(IF(word IS NULL, 0D, log10(coalesce(n, 0) + {SMOOTHING}D)))"
    log_total = math.log10(counts.tokens + SMOOTHING * (counts.distinct + 1))
    scores = snapshot(
        rare_df.groupBy("digest", "n_tokens").agg(
            expr("max(n_frequent) + count(n) AS n_known"),
            expr(
                f"max(frequent_logs) + {rare_log_sum} - n_tokens * {log_total!r}D AS base_score"
            ),
        )
    )
    release(partial_scores)
    return scores


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes, with 0 as each text's end token, and the per-text offsets."""
    words = split_words(texts)
    tokens = np.insert(word_hashes(words).view(np.int64), words.offsets[1:], 0)
    return tokens, words.offsets + np.arange(len(words.offsets))
