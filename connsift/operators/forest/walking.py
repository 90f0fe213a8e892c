"""Vectorized tree traversal for scoring a batch of rows within a task.

Most traversal steps occur in a tree's most visited nodes, its *top splits*. Each of these is evaluated with
three bitwise operations on bitmaps of the whole batch. Rows are only routed individually below the top splits.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import accumulate, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from connsift.operators.forest.codes import BIN_BITS, BINS, LEAF
from connsift.operators.forest.growing import LEAF_VOTES

# Maximum nodes per broadcast to the Python workers. Each node takes under 30 bytes.
BROADCAST_NODES = 6_000_000
# Maximum top splits per tree, and the minimum batch size at which bitmap traversal is worthwhile.
TOP_SPLITS = 700
BITMAP_ROWS = 12_000
# A bitmap has a fixed cost, so per-row traversal is cheaper for splits reached by less than this fraction of rows.
TOP_SHARE = 1 / 250

_STEPS_PER_CHECK = 2
_CACHE_LINE_WORDS = 8
# Chunk size that keeps the vote counts in the CPU cache.
_CACHED_ROWS = 1 << 13
# Early-exit checkpoints, as fractions of the forest. No prediction can be final before half the trees have voted.
_RECOUNTS = (0.53, 0.6, 0.7, 0.85)


class Tree(NamedTuple):
    """A tree stored in level order: the root, followed by the two children of each split.

    ``payload`` has one row per leaf. ``top`` and ``exits`` come from :func:`_select_top_splits`.
    """

    number: int
    feature: np.ndarray
    cut: np.ndarray
    payload: np.ndarray
    top: np.ndarray
    exits: np.ndarray


def pack_trees(nodes: pa.Table, payload_columns: Sequence[str]) -> list[Tree]:
    """Convert a node table of complete trees to ``Tree`` tuples, with ``payload_columns`` as the leaf values."""
    nodes = nodes.combine_chunks().sort_by(
        [("tree", "ascending"), ("node", "ascending")]
    )
    trees = []
    for start, end in pairwise(
        [*np.flatnonzero(nodes["node"].to_numpy() == 1), len(nodes)]
    ):
        tree_nodes = nodes[start:end]
        feature, cut = tree_nodes["feature"].to_numpy(), tree_nodes["cut"].to_numpy()
        payload = np.column_stack(
            [tree_nodes[name].to_numpy()[feature == LEAF] for name in payload_columns]
        )
        top = _select_top_splits(
            feature != LEAF, tree_nodes["row_count"].fill_null(0).to_numpy()
        )
        downcast_feature = feature.astype(np.min_scalar_type(-feature.max() - 2))
        trees.append(
            Tree(tree_nodes["tree"][0].as_py(), downcast_feature, cut, payload, *top)
        )
    return trees


def drop_unused_indicators(
    forests: Sequence[Sequence[Tree]], num_numeric: int, width: int
) -> tuple[list[list[Tree]], np.ndarray]:
    """Drop indicators that no split uses, so codes per row scale with model size rather than vocabulary size.

    Returns the reindexed trees and each feature's new index (``LEAF`` if dropped).
    """
    is_used = np.arange(width + 1) < num_numeric
    for tree in chain(*forests):
        is_used[tree.feature] = True
    is_used[LEAF] = False
    index_map = np.where(is_used, is_used.cumsum() - 1, LEAF).astype(
        np.min_scalar_type(-is_used.sum() - 1)
    )
    return [
        [tree._replace(feature=index_map[tree.feature]) for tree in trees]
        for trees in forests
    ], index_map


def walk(trees: Sequence[Tree], codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, yield the leaf that each row reaches as an index into the tree's ``payload``."""
    canonical_features = _first_identical_features(codes)
    num_rows = codes.shape[1]
    evaluate_split = _make_split_evaluator(codes, canonical_features)
    for tree in trees:
        steps, entries = _steps(tree, canonical_features.take(tree.feature) * num_rows)
        if num_rows >= BITMAP_ROWS:
            top_nodes = tree.top["node"]
            split_keys = (
                canonical_features[tree.feature[top_nodes]] * BINS + tree.cut[top_nodes]
            )
            row_entries = entries[tree.exits].take(
                _traverse_top_splits(
                    tree, map(evaluate_split, split_keys.tolist()), num_rows
                ),
                mode="wrap",
            )
        else:
            row_entries = np.full(num_rows, entries[0])
        yield _traverse_to_leaves(steps, row_entries, codes)


def count_votes(
    trees: Sequence[Tree],
    codes: np.ndarray,
    classes: int,
    tree_counts: Sequence[int],
    bag_mask: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's per-class votes from the first n trees, concatenated for each n in ``tree_counts``.

    ``tree_counts`` must be ascending. The optional ``bag_mask`` selects the bags whose trees may vote on each row.
    """
    if bag_mask is not None:
        votes = np.zeros((codes.shape[1], classes * len(tree_counts)), np.int64)
        for bag, rows in enumerate(map(np.flatnonzero, bag_mask.T)):
            bag_trees = [
                tree for tree in trees if tree.number % bag_mask.shape[1] == bag
            ]
            votes[rows] += count_votes(
                bag_trees, codes.take(rows, axis=1), classes, tree_counts
            )
        return votes
    # NumPy copies rows fastest when they are short and their size is a power of two.
    width = 1 << (classes - 1).bit_length()
    dtype = np.int32 if len(trees) * LEAF_VOTES < 2**31 else np.int64
    votes = np.zeros((len(tree_counts) + 1, codes.shape[1], width), dtype)
    for tree, leaves in zip(trees, walk(trees, codes)):
        payload = np.zeros((len(tree.payload), width), dtype)
        payload[:, :classes] = tree.payload
        stage_votes = votes[bisect_right(tree_counts, tree.number)]
        for start in range(0, len(leaves), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            stage_votes[chunk] += payload.take(leaves[chunk], axis=0, mode="wrap")
    return np.hstack(
        list(accumulate(stage[:, :classes].astype(np.int64) for stage in votes[:-1]))
    )


def count_votes_with_early_exit(
    trees: Sequence[Tree], codes: np.ndarray, classes: int
) -> np.ndarray:
    """Count each row's per-class votes, stopping once the top class's margin exceeds the remaining votes.

    The predicted class always matches a full evaluation. Close or tied rows are scored by every tree.
    """
    votes = np.zeros((codes.shape[1], classes), np.int64)
    rows = np.arange(codes.shape[1])
    for start, end in pairwise(
        sorted({0, *(int(fraction * len(trees)) for fraction in _RECOUNTS), len(trees)})
    ):
        votes[rows] += count_votes(
            trees[start:end], codes, classes, [trees[-1].number + 1]
        )
        sorted_votes = np.sort(votes[rows])
        undecided = (
            sorted_votes[:, -1] - sorted_votes[:, :-1].max(axis=1, initial=0)
            <= (len(trees) - end) * LEAF_VOTES
        )
        if not undecided.any():
            break
        rows = rows[undecided]
        codes = codes.compress(undecided, axis=1)
    return votes


def _first_identical_features(codes: np.ndarray) -> np.ndarray:
    """Map each feature to the first with identical codes, so different scalings of a feature share bitmaps."""
    first_seen = {}
    return np.array(
        [
            first_seen.setdefault(feature_codes.tobytes(), feature)
            for feature, feature_codes in enumerate(codes)
        ]
    )


def _allocate_bitmaps(count: int, rows: int) -> np.ndarray:
    """Allocate zeroed bitmaps in one contiguous buffer, each aligned to a cache line for fast access."""
    num_words = -(-rows // (64 * _CACHE_LINE_WORDS)) * _CACHE_LINE_WORDS
    buffer = np.zeros(count * num_words + _CACHE_LINE_WORDS, np.uint64)
    start = -buffer.ctypes.data // buffer.itemsize % _CACHE_LINE_WORDS
    return buffer[start : start + count * num_words].reshape(count, num_words)


def _make_split_evaluator(
    codes: np.ndarray, canonical_features: np.ndarray
) -> Callable[[int], np.ndarray]:
    """Return a memoized function mapping a split key (``feature * BINS + cut``) to the bitmap of rows that go right."""
    max_codes = codes.max(axis=1, initial=0)
    empty_bitmap, *free_bitmaps = _allocate_bitmaps(
        1 + max_codes[np.unique(canonical_features)].sum(), codes.shape[1]
    )

    @cache
    def evaluate_split(split_key: int) -> np.ndarray:
        feature, cut = divmod(split_key, BINS)
        if cut >= max_codes[feature]:
            return empty_bitmap
        bitmap = free_bitmaps.pop()
        bits = np.packbits(codes[feature] > cut)
        bitmap.view(np.uint8)[: len(bits)] = bits
        return bitmap

    return evaluate_split


def _select_top_splits(
    is_internal: np.ndarray, row_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most visited splits in preorder and their *exits*, the nodes where rows leave that subtree.

    Exits and splits alternate from left to right. A split's bitmap, stored in slot ``own``, marks the rows
    that exit to its right: ``(low & predicate) | high``, where ``low`` and ``high`` refer to the bitmaps of
    its nearest ancestors on the left and right. Exits are indexed by Gray code, so adjacent exits differ
    in a single ``bit``, which the split between them flips for the rows in its bitmap.
    """
    # The stable sort keeps parents ahead of children. Models saved without row counts use their first levels.
    splits = np.flatnonzero(is_internal)
    most_visited = np.argsort(-row_counts[splits], stable=True)[:TOP_SPLITS]
    most_visited = most_visited[
        row_counts[splits[most_visited]] >= TOP_SHARE * row_counts[0]
    ]
    left_child = dict(
        zip(splits[most_visited].tolist(), (2 * most_visited + 1).tolist())
    )
    top, exits = [], []

    def visit(node: int, low_slot: int, high_slot: int, out_slot: int) -> None:
        if node not in left_child:
            exits.append(node)
            return
        idx = len(top)
        top.append(None)
        visit(left_child[node], low_slot, out_slot, out_slot + 1)
        top[idx] = (
            node,
            low_slot,
            high_slot,
            out_slot,
            (len(exits) & -len(exits)).bit_length() - 1,
        )
        visit(left_child[node] + 1, out_slot, high_slot, out_slot + 1)

    visit(0, 0, 1, 2)
    order = np.arange(len(exits))
    exits_by_gray_code = np.zeros(1 << len(top).bit_length(), np.int32)
    exits_by_gray_code[order ^ order >> 1] = exits
    return (
        np.array(
            top,
            [("node", "i4"), *((name, "u1") for name in ("low", "high", "own", "bit"))],
        ),
        exits_by_gray_code,
    )


def _traverse_top_splits(
    tree: Tree, predicates: Iterator[np.ndarray], rows: int
) -> np.ndarray:
    """Return each row's index into ``tree.exits``. ``predicates`` yields the predicate bitmap of each top split."""
    num_bits = len(tree.top).bit_length()
    num_slots = int(tree.top["own"].max(initial=1)) + 1
    bitmaps = list(_allocate_bitmaps(num_bits + num_slots, rows))
    bit_planes = bitmaps[:num_bits]
    slots = bitmaps[num_bits:]
    np.invert(slots[0], slots[0])
    bit_and = np.bitwise_and
    bit_or = np.bitwise_or
    bit_xor = np.bitwise_xor
    fields = (tree.top[name].tolist() for name in ("low", "high", "own", "bit"))
    for low_slot, high_slot, out_slot, bit, predicate in zip(*fields, predicates):
        right, plane = slots[out_slot], bit_planes[bit]
        bit_xor(
            plane,
            bit_or(bit_and(slots[low_slot], predicate, right), slots[high_slot], right),
            plane,
        )
    # Combine eight bit planes at a time in uint8 to avoid a dtype conversion per plane.
    exit_idx = np.zeros(rows, np.min_scalar_type(len(tree.exits) - 1))
    for start in range(0, num_bits, 8):
        byte = np.zeros(rows, np.uint8)
        for plane in reversed(bit_planes[start : start + 8]):
            byte += byte
            byte += np.unpackbits(plane.view(np.uint8), count=rows)
        exit_idx |= byte.astype(exit_idx.dtype) << start
    return exit_idx


def _steps(tree: Tree, feature_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree's transition table and each node's *entry* into it.

    The table has one packed 64-bit *step* per leaf, followed by one per node. The high 32 bits hold the offset
    of the feature's codes, or -1 for a leaf. The next step's index is ``(low 32 bits + row's code) // BINS``,
    and leaves transition to themselves. A leaf's entry is its leaf index; a split's entry is the bitwise
    complement of its step index.
    """
    is_internal = tree.feature != LEAF
    num_leaves = len(tree.payload)
    nodes = np.arange(len(is_internal))
    split_ranks = is_internal.cumsum()
    split_steps = (
        feature_offsets << 32 | (num_leaves + 2 * split_ranks) * BINS - 1 - tree.cut
    )
    leaf_steps = np.append(np.arange(num_leaves), nodes - split_ranks) * BINS | -1 << 32
    steps = np.append(
        leaf_steps[:num_leaves],
        np.where(is_internal, split_steps, leaf_steps[num_leaves:]),
    )
    return steps, np.where(
        is_internal, ~(num_leaves + nodes), nodes - split_ranks
    ).astype(np.int32)


def _traverse_to_leaves(
    steps: np.ndarray, row_entries: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Resolve each value in ``row_entries`` in place to the index of the leaf that the row reaches."""
    # "wrap" is NumPy's fastest take mode. Only leaves read out of bounds, and they self-loop for any code.
    (rows,) = (row_entries < 0).nonzero()
    step = steps.take(~row_entries.take(rows, mode="wrap"), mode="wrap")
    while len(rows):
        for _ in range(_STEPS_PER_CHECK):
            next_idx = step.astype(np.int32)
            step >>= 32
            step += rows
            next_idx += codes.take(step, mode="wrap")
            next_idx >>= BIN_BITS
            steps.take(next_idx, out=step, mode="wrap")
        row_entries[rows] = step.astype(np.int32) >> BIN_BITS
        (pending,) = (step >= 0).nonzero()
        rows = rows.take(pending, mode="wrap")
        step = step.take(pending, mode="wrap")
    return row_entries
