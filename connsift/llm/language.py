"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree, built from n-gram counts that Spark aggregates over all
labelled texts. A text is assigned to the language whose tree compresses it best. Code lengths use escape
method C with exclusion (Moffat, 1990), and the model is static: counts are not updated during scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, struct

from connsift.functions.expressions import quoted
from connsift.llm.batches import (
    flatten_bytes,
    release_memory,
    chunk_slices,
    segment_sums,
    sanitize_text,
    with_computed_columns,
)
from connsift.llm.tiers import approx_top_k_filter
from connsift.sources.storage import release, snapshot

UNDETERMINED = "und"
# An n-gram of up to seven bytes is packed into one integer: a sentinel 1 bit, then its bytes. The empty n-gram is 1.
MAX_ORDER = 6
# Prose in a known language takes two to three bits per byte; other text takes far more.
MAX_BITS_PER_BYTE = 5.0
MIN_SCORE = 0.65

_SCORE_BATCH_SIZE = 1 << 20


class ContextLevel(NamedTuple):
    """Code lengths for all contexts of one length: bits per observed next byte and per escape.

    ``grams`` and ``contexts`` are sorted. Both bit arrays end with a 0, so the not-found index -1 costs nothing.
    """

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """PPM context trees keyed by language in alphabetical order, each stored as levels from the root down."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        ngrams, offsets = _longest_ngrams(texts, self.order)
        inverse, unique_ngrams = pd.factorize(ngrams)
        return np.array(
            [
                segment_sums(_code_lengths(tree, unique_ngrams)[inverse], offsets)
                for tree in self.trees.values()
            ]
        )


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    order: int = 4,
    max_nodes: int | None = None,
) -> LanguageModel:
    """Fit one PPM tree per language on all labelled texts, using contexts of up to ``order`` bytes.

    By default the trees keep every n-gram, and they are broadcast to every task for scoring. Null and
    empty texts are ignored; duplicate rows are counted each time.

    ``max_nodes`` limits the model size: a language that exceeds its share has its rarest n-grams pruned.
    The remaining n-grams keep their original probabilities, and the pruned mass goes to the escape symbol.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in chunk_slices(texts, 4 * _SCORE_BATCH_SIZE):
                    ngrams, counts = _count_ngrams(texts[chunk], order)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )
        release_memory()

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    labelled = docs.select(
        expr(f"string({quoted(label)}) AS lang"), sanitize_text(text).alias("text")
    ).dropna()
    longest_counts = sum_counts(
        labelled.mapInArrow(count_partition_ngrams, "lang string, gram long, n long")
    )
    sentinels_sql = f"filter(array({', '.join(f'{256 << 8 * depth}L' for depth in range(order + 1))}), m -> m <= gram)"
    suffixes_sql = f"explode(transform({sentinels_sql}, m -> m + gram % m)) AS gram"
    counts = snapshot(sum_counts(longest_counts.selectExpr("lang", suffixes_sql, "n")))
    languages = sorted(name for (name,) in counts.select("lang").distinct().collect())
    trees = {}
    context_window = Window.partitionBy(shiftright("gram", 8))
    # A context's escape count is its number of distinct next bytes, or zero once all 256 have been seen.
    context_total = (
        F.sum("n").over(context_window) + count("n").over(context_window) % 256
    )
    for language in languages:
        language_counts = counts.where(col("lang") == language).drop("lang")
        nodes = language_counts.withColumn("total", context_total)
        if max_nodes is not None:
            # An n-gram is never more frequent than its suffixes, so pruning by count keeps the tree connected.
            nodes = nodes.where(
                approx_top_k_filter(
                    language_counts, col("n"), max_nodes // len(languages)
                )
            )
        nodes = nodes.toArrow().sort_by("gram")
        trees[language] = _build_context_tree(
            *(nodes[name].to_numpy() for name in ("gram", "n", "total")), order
        )
        release_memory()
    release(counts)
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the model's languages, and its ``bits_per_byte``.

    Ties are broken alphabetically. If a text is null or has no letters, or the model has no languages,
    the prediction is ``und`` with score 0 and null ``bits_per_byte``.

    Texts are never truncated. Duplicate rows are preserved, empty input yields empty output, and existing
    columns with the same names as the output columns are overwritten.
    """
    labels = np.array([*model.trees, UNDETERMINED])
    order = model.order
    # Broadcast plain tuples, since executors can only deserialize classes they can import.
    broadcast_trees = docs.sparkSession.sparkContext.broadcast(
        {name: [*map(tuple, tree)] for name, tree in model.trees.items()}
    )

    def predict_batch(texts: pa.Array) -> list:
        trees = {
            name: [ContextLevel(*level) for level in tree]
            for name, tree in broadcast_trees.value.items()
        }
        if not trees:
            return [
                labels.repeat(len(texts)),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits = LanguageModel(order, trees).code_lengths(texts)
        min_bits = bits.min(axis=0)
        return [
            labels[np.where(has_letter, bits.argmin(axis=0), -1)],
            has_letter / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        ]

    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs, sanitize_text(text), schema, predict_batch, _SCORE_BATCH_SIZE
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep documents whose predicted language satisfies both ``min_score`` and ``max_bits_per_byte``.

    The schema is unchanged. Texts that are null or have no letters are always dropped. If the model has
    no languages, all other rows are kept.
    """
    if not model.trees:
        return docs.where(sanitize_text(text).rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(struct("*").alias("row"), sanitize_text(text).alias("text")), model
    )
    return predictions.where(
        f"score >= {min_score}D AND bits_per_byte <= {max_bits_per_byte}D"
    ).select("row.*")


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _longest_ngrams(texts, order)[0]
    ngrams.sort()
    run_starts = np.flatnonzero(np.append(len(ngrams) > 0, ngrams[1:] != ngrams[:-1]))
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))


def _longest_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with up to ``order`` preceding bytes of the same text, plus the text offsets."""
    data, offsets = flatten_bytes(texts)
    byte_windows = np.ndarray(
        len(data), ">i8", bytes(7) + data.tobytes() + bytes(1), strides=1
    )
    ngrams = _ngram_suffixes(byte_windows, order + 1)
    for depth in range(order):
        prefix_indices = offsets[:-1][np.diff(offsets) > depth] + depth
        ngrams[prefix_indices] = _ngram_suffixes(ngrams[prefix_indices], depth + 1)
    return ngrams, offsets


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    suffixes = ngrams & (sentinel - 1)
    suffixes |= sentinel
    return suffixes


def _find_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    indices = sorted_values.searchsorted(targets, "right") - 1
    return (
        np.where(sorted_values[indices] == targets, indices, -1)
        if len(sorted_values)
        else indices
    )


def _build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray, order: int
) -> list[ContextLevel]:
    """Convert n-gram counts to code lengths for each level of the context tree.

    A context's escape count is its total minus the counts of its given n-grams. After an escape, bytes
    seen in the longer context cannot occur, so the shorter context excludes them. With static counts this
    rescales all remaining probabilities equally, so the factor is folded into the escape probability.
    """
    # The order -1 fallback is uniform: each of the 256 bytes has count 1.
    parent_ngrams = np.arange(256, 512)
    parent_counts = np.ones(256)
    parent_totals = np.full(256, 256.0)
    levels = []
    for depth in range(order + 1):
        level_mask = ngrams >> 8 * (depth + 1) == 1
        level_ngrams, level_counts = ngrams[level_mask], counts[level_mask]
        contexts, first_idx, context_idx = np.unique(
            level_ngrams >> 8, return_index=True, return_inverse=True
        )
        totals = context_totals[level_mask][first_idx]
        escape_counts = totals - np.bincount(context_idx, level_counts)
        parent_idx = parent_ngrams.searchsorted(
            _ngram_suffixes(level_ngrams, depth) if depth else level_ngrams
        )
        remaining_mass = (
            1
            - np.bincount(context_idx, parent_counts[parent_idx])
            / parent_totals[parent_idx[first_idx]]
        )
        escape_weights = np.divide(
            escape_counts / totals,
            remaining_mass,
            out=np.ones(len(totals)),
            where=escape_counts > 0,
        )
        gram_bits, escape_bits = (
            np.append(-np.log2(p), 0)
            for p in (level_counts / totals[context_idx], escape_weights)
        )
        levels.append(ContextLevel(level_ngrams, gram_bits, contexts, escape_bits))
        parent_ngrams = level_ngrams
        parent_counts = level_counts
        parent_totals = totals[context_idx]
    return levels


def _code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including escapes to the longest context that has seen it."""
    bits = np.zeros(len(ngrams))
    is_encoded = np.zeros(len(ngrams), bool)
    for depth, level in reversed(list(enumerate(tree))):
        pending = np.flatnonzero(~is_encoded & (ngrams >= 256 << 8 * depth))
        suffixes = _ngram_suffixes(ngrams[pending], depth + 1)
        indices = _find_indices(level.grams, suffixes)
        unseen = indices < 0
        bits[pending] += level.gram_bits[indices]
        bits[pending[unseen]] += level.escape_bits[
            _find_indices(level.contexts, suffixes[unseen] >> 8)
        ]
        is_encoded[pending] = ~unseen
    return bits + 8 * ~is_encoded
