"""Grow a decision tree within a single task from a bounded-size bootstrap sample (bag)."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from connsift.operators.forest.codes import (
    BIN_BITS,
    BINS,
    LEAF,
    active_features,
    padded_bins,
)

# Votes per leaf, distributed across the classes. Integer votes make sums independent of summation order.
LEAF_VOTES = 1 << 20
# Row count at which a per-node histogram becomes cheaper than batching the node with the rest of its level.
LARGE_NODE_ROWS = 250
_SLOTS_PER_ROW = 48
# Chunk size that keeps intermediate arrays in the CPU cache.
_CACHED_ROWS = 1_500


class Bag(NamedTuple):
    """A bootstrap sample. Indicators are stored sparsely, so its size is independent of the vocabulary.

    ``bins`` has one column per numeric feature plus a trailing zero column. ``active`` lists the indicators set to 1.
    """

    bins: np.ndarray
    active: np.ndarray
    class_no: np.ndarray
    draws: np.ndarray

    def codes(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the bin code for each ``(rows[i], features[i])`` pair."""
        width = self.bins.shape[1]
        codes = self.bins.take(
            np.minimum(features, width - 1) + rows * width, mode="wrap"
        )
        for active in self.active:
            codes |= (features == active.take(rows)).view(np.int8)
        return codes


def read_bag(batches: Iterable[pa.RecordBatch], num_numeric: int, classes: int) -> Bag:
    """Build a bag from batches of ``bins``, ``positions``, ``class_no`` and ``draws`` without retaining them."""
    bins, active, class_no, draws = bytearray(), [], [], []
    for batch in batches:
        bins += padded_bins(batch["bins"], num_numeric, num_numeric + 1).tobytes()
        active.append(active_features(batch["positions"], num_numeric))
        class_no.append(
            batch["class_no"].to_numpy().astype(np.min_scalar_type(classes))
        )
        draws.append(batch["draws"].to_numpy().astype(np.uint8))
    max_active = max(map(len, active))
    active = np.hstack(
        [
            np.pad(chunk, ((0, max_active - len(chunk)), (0, 0)), constant_values=-1)
            for chunk in active
        ]
    )
    return Bag(
        np.frombuffer(bins, np.int8).reshape(-1, num_numeric + 1),
        active,
        np.hstack(class_no),
        np.hstack(draws),
    )


def drop_rare_indicators(bag: Bag, min_rows: int) -> tuple[Bag, np.ndarray]:
    """Drop indicators set in fewer than ``min_rows`` rows and reindex the rest, preserving order.

    Also returns each feature's original index. The last entry of that array maps ``LEAF`` to itself.
    """
    num_numeric = bag.bins.shape[1] - 1
    frequencies = np.bincount(bag.active[bag.active >= 0])
    frequent = np.flatnonzero(frequencies >= min_rows)
    index_map = np.full(len(frequencies) + 1, -1, np.int32)
    index_map[frequent] = num_numeric + np.arange(len(frequent))
    return bag._replace(active=index_map[bag.active]), np.r_[
        :num_numeric, frequent, LEAF
    ].astype(np.int32)


class NodeRows(NamedTuple):
    """The row indices of a large node and their histogram from :meth:`ColumnarBag.count`."""

    rows: np.ndarray
    sums: np.ndarray


class ColumnarBag:
    """A bag layout optimized for large nodes. Code ``c`` of feature ``f`` maps to histogram cell ``starts[f] + c``.

    Most splits of a large node are unbalanced, so only the smaller child is counted. The larger child
    is derived by histogram subtraction.
    """

    def __init__(self, bag: Bag, classes: int) -> None:
        self.bag, self.classes = bag, classes
        # Deduplicate columns: different scalings of the same feature have identical codes.
        distinct = {}
        column_ids = [
            distinct.setdefault(codes.tobytes(), len(distinct))
            for codes in bag.bins.T[:-1]
        ]
        columns = [np.frombuffer(data, np.int8) for data in distinct]
        max_codes = np.array([codes.max(initial=0) for codes in columns], np.intp)
        starts = np.append(0, (max_codes + 1).cumsum())
        indicators = np.arange(bag.active.max(initial=-1) + 1 - len(column_ids))
        self.numbers = [columns[column_id] for column_id in column_ids]
        self.starts = np.append(starts[column_ids], starts[-1] + indicators)
        self.highest = np.append(max_codes[column_ids], np.ones_like(indicators))

        self.slot_count = (starts[-1] + 1 + len(indicators)) * classes
        self.slots = np.empty(
            (len(bag.bins), len(columns) + len(bag.active)),
            np.min_scalar_type(self.slot_count),
        )
        indicator_cells = (
            starts[-1] + np.maximum(active + 1 - len(column_ids), 0)
            for active in bag.active
        )
        for slots, cells in zip(
            self.slots.T, chain(map(np.add, columns, starts), indicator_cells)
        ):
            slots[:] = cells * classes + bag.class_no
        # Scale the threshold so per-level histogram memory stays proportional to the bag for any vocabulary size.
        self.large_rows = max(LARGE_NODE_ROWS, self.slot_count // _SLOTS_PER_ROW)
        # Each row adds row_unit plus its draws. row_unit exceeds the total draws, so one sum encodes both counts.
        self.row_unit = float(1 << int(bag.draws.sum()).bit_length())
        rows = np.arange(len(bag.bins))
        self.root = NodeRows(rows, self.count(rows))

    def count(self, rows: np.ndarray) -> np.ndarray:
        """Return the histogram of ``rows`` by cell and class, packed as ``row_count * row_unit + draws``."""
        if len(rows) > _CACHED_ROWS:
            return self.count(rows[: len(rows) // 2]) + self.count(
                rows[len(rows) // 2 :]
            )
        packed_counts = (self.bag.draws.take(rows) + self.row_unit).repeat(
            self.slots.shape[1]
        )
        return np.bincount(
            self.slots.take(rows, axis=0).ravel(), packed_counts, self.slot_count
        ).reshape(-1, self.classes)

    def divide(
        self, rows: np.ndarray, feature: int, cut: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Partition ``rows`` into the left and right children of a split."""
        if feature < len(self.numbers):
            goes_right = self.numbers[feature].take(rows) > cut
        else:
            goes_right = (self.bag.active.take(rows, axis=1) == feature).any(axis=0)
        return rows.compress(~goes_right), rows.compress(goes_right)


class GrowthParams(NamedTuple):
    """Tree hyperparameters: per-draw class weights, candidate features per node and stopping criteria."""

    weights: np.ndarray
    tries: int
    max_depth: int
    min_leaf_rows: int
    min_split_rows: int


def splittable_features(bag: Bag, rules: GrowthParams) -> np.ndarray:
    """Return the features that have at least ``min_leaf_rows`` rows above their minimum code."""
    min_codes = bag.bins.min(axis=0)
    chunks = np.split(bag.bins, range(_CACHED_ROWS, len(bag.bins), _CACHED_ROWS))
    rows_above_min = sum(
        np.count_nonzero(chunk > min_codes, axis=0) for chunk in chunks
    )
    indicators, frequencies = np.unique(bag.active[bag.active >= 0], return_counts=True)
    is_splittable = (frequencies >= rules.min_leaf_rows) & (frequencies < len(bag.bins))
    return np.concatenate(
        [
            np.flatnonzero(rows_above_min >= rules.min_leaf_rows),
            indicators[is_splittable],
        ]
    )


def grow_tree(
    columns: ColumnarBag,
    features: np.ndarray,
    rules: GrowthParams,
    rng: np.random.Generator,
) -> dict[str, np.ndarray]:
    """Grow a tree, sampling split candidates from ``features``, and return its node table as column arrays.

    The tree grows level by level, and nodes are indexed within their level. ``large_nodes`` maps each large
    node's index to its rows and histogram. Small nodes are processed as one batch: ``rows`` holds their
    row indices, and ``node_idx`` the node each row belongs to.
    """
    bag = columns.bag
    large_nodes = {0: columns.root}
    rows = node_idx = np.empty(0, np.intp)
    nodes = np.array([1])
    sizes = np.array([len(bag.bins)])
    class_totals = np.bincount(bag.class_no, bag.draws, columns.classes)[None]
    levels = []
    while len(nodes):
        feature = np.full(len(nodes), LEAF, np.int32)
        cut = np.zeros(len(nodes), np.int8)
        decrease = np.zeros(len(nodes))
        parent_counts = np.column_stack([class_totals, sizes])
        right_counts = np.zeros_like(parent_counts)

        is_splittable = (sizes >= rules.min_split_rows) & (
            np.count_nonzero(class_totals, axis=1) > 1
        )
        if is_splittable.any() and len(features) and nodes[0] < 2**rules.max_depth:
            random_keys = rng.random((len(nodes), len(features)))
            is_large = np.zeros_like(is_splittable)
            is_large[list(large_nodes)] = True
            rows, node_idx = _select_node_rows(is_splittable, rows, node_idx)
            for group in filter(
                len,
                (
                    np.flatnonzero(is_splittable & is_large),
                    np.flatnonzero(is_splittable & ~is_large),
                ),
            ):
                candidates = features[
                    _smallest_k_indices(random_keys[group], rules.tries)
                ]
                if is_large[group[0]]:
                    cells = _large_node_histograms(
                        columns, [large_nodes[idx] for idx in group], candidates
                    )
                else:
                    group_idx = ((is_splittable & ~is_large).cumsum() - 1)[node_idx]
                    cells = _build_histograms(columns, rows, group_idx, candidates)
                found, best_candidate, *best = _find_best_splits(
                    *cells,
                    candidates.shape[1],
                    class_totals[group],
                    sizes[group],
                    rules,
                )
                split = group[found]
                feature[split], cut[split], decrease[split], right_counts[split] = (
                    candidates[found, best_candidate],
                    *best,
                )

        is_internal = feature != LEAF
        probabilities = (
            class_totals * rules.weights / (class_totals @ rules.weights)[:, None]
        )
        votes = np.where(
            is_internal[:, None], 0, np.rint(probabilities * LEAF_VOTES)
        ).astype(np.int32)
        splits = {"node": nodes, "feature": feature, "cut": cut, "decrease": decrease}
        levels.append(splits | {"row_count": sizes.astype(np.int32), "votes": votes})

        large_nodes, rows, node_idx = _descend(
            columns, large_nodes, rows, node_idx, feature, cut
        )
        child_counts = np.hstack([parent_counts - right_counts, right_counts])[
            is_internal
        ].reshape(-1, parent_counts.shape[1])
        class_totals = child_counts[:, :-1].copy()
        sizes = child_counts[:, -1].astype(np.int64)
        nodes = (2 * nodes[is_internal, None] + (0, 1)).ravel()
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` smallest values in each row, smallest first."""
    indices = values.argpartition(min(count, values.shape[1]) - 1)[:, :count]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, 1).argsort(), 1
    )


def _descend(
    columns: ColumnarBag,
    large_nodes: dict,
    rows: np.ndarray,
    node_idx: np.ndarray,
    feature: np.ndarray,
    cut: np.ndarray,
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Apply this level's splits and return ``large_nodes``, ``rows`` and ``node_idx`` for the next level."""
    is_internal = feature != LEAF
    left_child = 2 * is_internal.cumsum() - 2
    rows, node_idx = _select_node_rows(is_internal, rows, node_idx)
    goes_right = columns.bag.codes(rows, feature[node_idx]) > cut[node_idx]
    next_large_nodes = {}
    small_rows = [rows]
    small_node_idx = [left_child[node_idx] + goes_right]
    for parent in filter(is_internal.item, large_nodes):
        children = columns.divide(
            large_nodes[parent].rows, feature[parent], cut[parent]
        )
        smaller, larger = sorted(children, key=len)
        smaller_sums = (
            columns.count(smaller) if len(larger) >= columns.large_rows else None
        )
        for child, child_rows in enumerate(children, start=left_child[parent]):
            if len(child_rows) >= columns.large_rows:
                next_large_nodes[child] = NodeRows(
                    child_rows,
                    (
                        smaller_sums
                        if child_rows is smaller
                        else large_nodes[parent].sums - smaller_sums
                    ),
                )
            else:
                small_rows.append(child_rows)
                small_node_idx.append(np.full(len(child_rows), child))
    return next_large_nodes, np.concatenate(small_rows), np.concatenate(small_node_idx)


def _select_node_rows(
    node_mask: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if node_mask.all():
        return rows, node_idx
    selected = np.flatnonzero(node_mask[node_idx])
    return rows[selected], node_idx[selected]


def _build_histograms(
    columns: ColumnarBag, rows: np.ndarray, node_idx: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count rows by node, candidate feature and code. Code 0, the most common, always goes left and is skipped.

    Returns the histogram ID (``node * tries + candidate``) and code of each non-empty cell in ascending order,
    and a matrix with one column per cell: the draws per class, followed by the row count.
    """
    bag = columns.bag
    classes = columns.classes
    lengths = columns.highest[candidates]
    # Histograms are stored contiguously, so code c maps to its histogram's offset plus c.
    offsets = lengths.cumsum().reshape(candidates.shape) - lengths
    row_idx, cells = map(
        np.concatenate,
        zip(*_iter_nonzero_cells(columns, rows, node_idx, candidates, offsets)),
    )
    cell_row_counts = np.bincount(cells)
    nonempty = np.flatnonzero(cell_row_counts != 0)
    cell_to_column = np.empty(len(cell_row_counts), np.intp)
    cell_to_column[nonempty] = np.arange(len(nonempty))
    slots = (bag.class_no[rows] * np.intp(len(nonempty)))[row_idx] + cell_to_column[
        cells
    ]
    class_draws = np.bincount(
        slots, bag.draws[rows][row_idx], classes * len(nonempty)
    ).reshape(classes, -1)
    histogram_ids = offsets.ravel().searchsorted(nonempty) - 1
    return (
        histogram_ids,
        nonempty - offsets.take(histogram_ids),
        np.vstack([class_draws, cell_row_counts[nonempty]]),
    )


def _iter_nonzero_cells(
    columns: ColumnarBag,
    rows: np.ndarray,
    node_idx: np.ndarray,
    candidates: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices into ``rows`` and the histogram cells of all nonzero candidate feature codes.

    Each row looks up only its active indicators, so its cost is independent of the number of candidate indicators.
    """
    bag = columns.bag
    width = columns.bag.bins.shape[1]
    is_numeric = candidates < width - 1
    numeric_idx = np.argsort(~is_numeric, stable=True)[
        :, : max(is_numeric.sum(axis=1).max(), 1)
    ]
    numeric_features = np.minimum(
        np.take_along_axis(candidates, numeric_idx, 1), width - 1
    )
    codes = bag.bins.take(
        numeric_features.take(node_idx, axis=0) + (rows * width)[:, None], mode="wrap"
    )
    nonzero = np.flatnonzero(codes != 0)
    row_idx = nonzero // codes.shape[1]
    starts = np.take_along_axis(offsets, numeric_idx, 1).take(
        nonzero + (node_idx[row_idx] - row_idx) * codes.shape[1]
    )
    yield row_idx, starts + codes.take(nonzero)

    # The last column stays 0 so that missing indicators (padded with -1) are skipped.
    cell_lookup = np.zeros((len(candidates), len(columns.highest) + 1), np.intp)
    np.put_along_axis(cell_lookup, candidates, offsets + 1, 1)
    for active in bag.active:
        cells = cell_lookup[node_idx, active.take(rows)]
        row_idx = np.flatnonzero(cells != 0)
        yield row_idx, cells.take(row_idx)


def _large_node_histograms(
    columns: ColumnarBag, nodes: list[NodeRows], candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return histograms in the format of :func:`_build_histograms` for nodes with precomputed counts."""
    lengths = columns.highest[candidates]
    ends = lengths.cumsum().reshape(candidates.shape)
    histogram_ids = np.arange(candidates.size).repeat(lengths.ravel())
    codes = np.arange(1, len(histogram_ids) + 1) - (ends - lengths).take(histogram_ids)
    cells = np.split(
        columns.starts[candidates].take(histogram_ids) + codes, ends[:-1, -1]
    )
    packed_counts = np.vstack(
        [node.sums.take(node_cells, axis=0) for node, node_cells in zip(nodes, cells)]
    ).T.copy()
    nonempty = np.flatnonzero(packed_counts.sum(axis=0))
    packed_counts = packed_counts.take(nonempty, axis=1)
    row_counts = np.floor(packed_counts / columns.row_unit)
    return (
        histogram_ids[nonempty],
        codes[nonempty],
        np.vstack(
            [packed_counts - row_counts * columns.row_unit, row_counts.sum(axis=0)]
        ),
    )


def _find_best_splits(
    histogram_ids: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
    tries: int,
    class_totals: np.ndarray,
    sizes: np.ndarray,
    rules: GrowthParams,
) -> tuple[np.ndarray, ...]:
    """Return each splittable node's index, best candidate, cut, impurity decrease and right-child counts."""
    node_idx, candidate_idx = np.divmod(histogram_ids, tries)
    # A cut just below a cell sends that cell and the rest of its histogram to the right child.
    cumulative = counts.cumsum(axis=1)
    last_cell = np.bincount(histogram_ids).cumsum()[histogram_ids] - 1
    suffix_sums = cumulative.take(last_cell, axis=1) - cumulative + counts
    valid = np.flatnonzero(
        np.minimum(suffix_sums[-1], sizes[node_idx] - suffix_sums[-1])
        >= rules.min_leaf_rows
    )
    right_counts = suffix_sums[:-1].take(valid, axis=1)
    node_idx = node_idx[valid]
    left_counts = class_totals.T.take(node_idx, axis=1) - right_counts
    parent_purity = _weighted_purity(class_totals.T, rules.weights)[node_idx]
    decrease = (
        _weighted_purity(right_counts, rules.weights)
        + _weighted_purity(left_counts, rules.weights)
        - parent_purity
    )

    max_decrease = np.zeros(len(sizes))
    np.maximum.at(max_decrease, node_idx, decrease)
    maxima = np.flatnonzero(
        (decrease == max_decrease[node_idx]) & (decrease > 1e-12 * parent_purity)
    )
    split_nodes, first_max = np.unique(node_idx[maxima], return_index=True)
    best = valid[maxima[first_max]]
    prev_code = np.where(
        (best > 0) & (histogram_ids[best - 1] == histogram_ids[best]),
        codes[best - 1],
        0,
    )
    return (
        split_nodes,
        candidate_idx[best],
        (prev_code + codes[best] - 1) // 2,
        max_decrease[split_nodes],
        suffix_sums[:, best].T,
    )


def _weighted_purity(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``total weight * (1 - Gini impurity)`` for each column of class counts."""
    weighted = counts * weights[:, None]
    return (weighted * weighted).sum(axis=0) / weighted.sum(axis=0)
