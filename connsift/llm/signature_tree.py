"""Exact Jaccard self-join of the sets within one task, using a signature tree.

Each leaf stores a set's token bitmap and size. Each internal node stores the bitwise OR of its children's
bitmaps and their size range. A dual-tree traversal prunes a pair of nodes when the upper bound on their
overlap is too small for sets of those sizes to meet the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from connsift.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from connsift.llm.classes import merge_clusters

FAN_OUT = 4
# Caps the bitmap width at this many bits per token of an average set. Beyond that, rare tokens share bits.
BITS_PER_TOKEN = 8

_BITMAP_BATCH_WORDS = 1 << 16


class TreeLevel(NamedTuple):
    """The nodes at one height. ``slack`` is the most tokens any descendant set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    slack: np.ndarray


def jaccard_labels(sets: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Label each set with the index of its cluster's representative. Sets must be sorted and non-empty."""
    tokens = sets.flatten().to_numpy()
    offsets = lengths_to_offsets(sets.value_lengths().to_numpy())
    token_sets = np.split(tokens, offsets[1:-1])
    # Similar sets tend to share their minimum token, so sorting by it keeps the parent bitmaps sparse.
    order = np.lexsort((np.diff(offsets), tokens[offsets[:-1]]))
    labels = np.arange(len(sets))
    for left, right in find_candidate_pairs(
        build_tree(tokens, offsets, order), threshold, labels
    ):
        left_set = token_sets[order[left]]
        right_set = token_sets[order[right]]
        overlap = np.count_nonzero(
            left_set.take(left_set.searchsorted(right_set), mode="clip") == right_set
        )
        if _meets_threshold(overlap, len(left_set) + len(right_set), threshold):
            merge_clusters(labels, left, right)
    return order[labels][order.argsort()]


def build_tree(
    tokens: np.ndarray, offsets: np.ndarray, order: np.ndarray
) -> list[TreeLevel]:
    """Build the levels bottom-up, with leaves in the given order. Tokens unique to one set get no bit."""
    codes = pd.factorize(tokens)[0]
    counts = np.bincount(codes)
    sizes = np.diff(offsets)
    is_shared = counts[codes] > 1
    width = 64 * (
        1 + min(np.count_nonzero(counts > 1), int(BITS_PER_TOKEN * sizes.mean())) // 64
    )
    set_ids = offsets_to_segment_ids(offsets)[is_shared]
    bits = np.zeros((len(sizes), width), bool)
    bits[set_ids, (-counts).argsort().argsort()[codes[is_shared]] % width] = True
    slack = np.bincount(set_ids, minlength=len(sizes)) - np.count_nonzero(bits, axis=1)
    levels = [
        TreeLevel(
            np.packbits(bits, axis=1).view(np.uint64)[order],
            sizes[order],
            sizes[order],
            slack[order],
        )
    ]
    while len(levels[-1].slack) > 1:
        starts = np.arange(0, len(levels[-1].slack), FAN_OUT)
        reductions = zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum), levels[-1]
        )
        levels.append(
            TreeLevel(*(ufunc.reduceat(column, starts) for ufunc, column in reductions))
        )
    return levels


def find_candidate_pairs(
    levels: list[TreeLevel], threshold: Fraction, labels: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield potentially similar leaf pairs from different clusters. ``labels`` may be updated during iteration."""
    batch_size = max(FAN_OUT**2, _BITMAP_BATCH_WORDS // levels[0].bitmaps.shape[1])
    child_pairs = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, left, right = stack.pop()
        starts = np.arange(0, len(labels), FAN_OUT**height)
        min_label = np.minimum.reduceat(labels, starts)
        max_label = np.maximum.reduceat(labels, starts)
        is_unmerged = np.minimum(min_label[left], min_label[right]) != np.maximum(
            max_label[left], max_label[right]
        )
        left, right = _prune_pairs(
            levels[height], left[is_unmerged], right[is_unmerged], threshold
        )
        if not height:
            yield from (
                pair
                for pair in zip(left.tolist(), right.tolist())
                if labels[pair[0]] != labels[pair[1]]
            )
            continue
        left, right = (
            (FAN_OUT * nodes[:, None] + offset).ravel()
            for nodes, offset in zip((left, right), child_pairs)
        )
        valid_indices = np.flatnonzero(
            (left <= right) & (right < len(levels[height - 1].slack))
        )
        for start in range(0, len(valid_indices), batch_size):
            batch = valid_indices[start : start + batch_size]
            stack.append((height - 1, left[batch], right[batch]))


def _prune_pairs(
    level: TreeLevel, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    common_bits = np.bitwise_count(level.bitmaps[left] & level.bitmaps[right]).sum(
        axis=1, dtype=np.int64
    )
    bitmap_bound = common_bits + np.minimum(level.slack[left], level.slack[right])
    max_overlap = np.minimum(
        bitmap_bound, np.minimum(level.largest[left], level.largest[right])
    )
    is_candidate = _meets_threshold(
        max_overlap, level.smallest[left] + level.smallest[right], threshold
    )
    return left[is_candidate], right[is_candidate]


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return overlap * threshold.denominator >= threshold.numerator * (size_sum - overlap)
