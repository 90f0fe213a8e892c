"""Distributed training of the attention model on a full corpus, and document scoring.

Training uses local SGD. Documents are hash-partitioned across replicas of bounded size, each replica
trains on its own partition, and the weights are averaged. This runs in a few phases over growing fractions
of the corpus, so the replicas in the long final phase start from weights they largely agree on. Every token
is used for training, and the result is independent of the input's row order and partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from connsift.layout import SEED
from connsift.llm.attention import AttentionModel, AdamTrainer
from connsift.llm.batches import (
    lengths_to_offsets,
    packed,
    chunk_slices,
    sanitize_text,
    unpack_arrays,
    with_computed_columns,
)
from connsift.llm.subwords import ENCODE_BATCH_SIZE, PieceModel
from connsift.llm.words import SPACE, split_words

# Phases of an epoch as (start bucket, exclusive end bucket, learning rate), over 64 document hash buckets.
PHASES = ((0, 2, 0.02), (2, 12, 0.01), (12, 64, 0.005))
REPLICA_TOKENS = 3_000_000

_SHUFFLED_AT_ONCE = 2 << 20
_ADDING_TASKS = 8


def with_tokens(
    docs: DataFrame, vocabulary: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``tokens``: the subword ids of the text's ASCII-lowercased words, followed by the EOS id.

    Ids are packed as uint16 in a binary column. A null or empty text yields only the EOS id.
    """
    if len(vocabulary.surfaces) > 1 << 16 or vocabulary.end_id < 0:
        raise ValueError("the vocabulary needs an end id and may have up to 65,536 ids")

    def tokenize(texts: pa.Array) -> list:
        words = split_words(texts)
        data = np.frombuffer(words.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[words.starts - 1] = True
        ids, word_offsets = vocabulary.encode_words(
            packed(data[keep_mask], lengths_to_offsets(words.ends - words.starts + 1))
        )
        doc_offsets = word_offsets[words.offsets]
        ids_with_eos = np.insert(
            ids.astype(np.uint16), doc_offsets[1:], vocabulary.end_id
        )
        return [packed(ids_with_eos, doc_offsets + np.arange(len(doc_offsets)))]

    return with_computed_columns(
        docs, sanitize_text(text), "tokens binary", tokenize, ENCODE_BATCH_SIZE
    )


def fit_attention(
    tokenized: DataFrame, vocabulary: PieceModel, epochs: int = 1, seed: int = SEED
) -> AttentionModel:
    """Train on the materialized output of :func:`with_tokens`. Empty input yields a uniform model.

    Duplicate rows are trained on each time. Other columns, such as an id, only affect the row hash used
    to distribute the rows.
    """
    vocab_size = len(vocabulary.surfaces)
    tokens_df = tokenized.select("tokens")
    counts = _sum_over_partitions(
        tokens_df,
        vocab_size,
        lambda chunks: sum(np.bincount(ids, minlength=vocab_size) for ids, _ in chunks),
    )
    model = AttentionModel.untrained(
        counts, pc.sort_indices(vocabulary.surfaces).to_numpy(), seed
    )
    for epoch in range(epochs):
        # Hash the whole row to spread duplicate texts across replicas.
        hashed_df = tokenized.select(
            "tokens", xxhash64(lit(seed + epoch), "*").alias("mark")
        )
        for start, end, learning_rate in PHASES:
            num_replicas = max(
                1, math.ceil(counts.sum() * (end - start) / 64 / REPLICA_TOKENS)
            )
            phase_df = hashed_df.filter(f"mark & 63 >= {start} AND mark & 63 < {end}")
            partitioned_df = phase_df.repartitionById(
                num_replicas, expr(f"int(pmod(mark >> 6, {num_replicas}))")
            )
            model = _train_and_average(
                partitioned_df.sortWithinPartitions("mark"), model, learning_rate, seed
            )
    return model


def score_tokens(tokenized: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``n_subwords`` and ``score``, the log10 probability of all ``tokens``, each scored once.

    Long texts are scored in windows without truncation, and a null or empty text is scored as its EOS id.
    Duplicate rows are preserved, empty input yields empty output, and existing columns with the same names
    as the output columns are overwritten.
    """

    def score_batch(packed_tokens: pa.Array) -> list:
        tokens, offsets = unpack_arrays(packed_tokens, np.uint16)
        return [
            np.diff(offsets),
            model.log_probabilities(tokens, offsets) / math.log(10),
        ]

    return with_computed_columns(
        tokenized, col("tokens"), "n_subwords long, score double", score_batch
    )


def _train_and_average(
    partitioned_df: DataFrame, model: AttentionModel, learning_rate: float, seed: int
) -> AttentionModel:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def train_partition(chunks: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        trainer = AdamTrainer(model, learning_rate, seed)
        num_tokens = 0
        for tokens, offsets in chunks:
            trainer.learn(tokens, offsets)
            num_tokens += len(tokens)
        return num_tokens * np.append(trainer.model.weights.astype(np.float64), 1)

    weighted_sum = _sum_over_partitions(
        partitioned_df, len(model.weights) + 1, train_partition
    )
    return (
        replace(
            model, weights=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        )
        if weighted_sum[-1]
        else model
    )


def _sum_over_partitions(
    tokens_df: DataFrame, size: int, partition_fn: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's tokens and sum the vectors, pre-aggregating on the executors."""

    def to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"vector": [(np.zeros(size) + vector).tobytes()]})

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (batch["tokens"] for batch in batches)
        chunks = (
            column[chunk]
            for column in columns
            for chunk in chunk_slices(column, _SHUFFLED_AT_ONCE)
        )
        yield to_record_batch(
            partition_fn(unpack_arrays(chunk, np.uint16) for chunk in chunks)
        )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            sum(
                np.frombuffer(row)
                for batch in batches
                for row in batch["vector"].to_pylist()
            )
        )

    vectors = tokens_df.mapInArrow(map_partition, "vector binary").repartition(
        _ADDING_TASKS
    )
    partial_sums = vectors.mapInArrow(sum_vectors, "vector binary").collect()
    return sum((np.frombuffer(row.vector) for row in partial_sums), np.zeros(size))
