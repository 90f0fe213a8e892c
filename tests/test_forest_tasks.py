"""Tests for task-level tree training and traversal, using synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from connsift.operators.forest import codes, growing, walking
from connsift.operators.forest.codes import LEAF
from connsift.operators.forest.growing import (
    Bag,
    ColumnarBag,
    GrowthParams,
    grow_tree,
    read_bag,
    splittable_features,
)

NUMBERS, INDICATORS = 20, 30
RULES = GrowthParams(
    np.array([25.0, 20, 3, 5, 1]),
    tries=12,
    max_depth=30,
    min_leaf_rows=5,
    min_split_rows=10,
)


def make_random_bag(num_rows: int, noise: float = 0.1) -> Bag:
    """Build a random bag: half the numeric features are sparse, two are identical, and some rows lack an indicator."""
    rng = np.random.default_rng(num_rows)
    bins = rng.integers(0, 128, (num_rows, NUMBERS + 1), np.int8)
    bins[:, 10:] *= rng.random((num_rows, 11)) < 0.1
    bins[:, 1], bins[:, NUMBERS] = bins[:, 0], 0
    active = (
        NUMBERS + rng.integers([[0], [3]], [[3], [INDICATORS]], (2, num_rows))
    ).astype(np.int32)
    active[1, ::7] = -1
    clean_labels = (bins[:, 0] // 50 + (bins[:, 12] > 0) + (active[0] == NUMBERS)) % 5
    labels = np.where(
        rng.random(num_rows) < noise, rng.integers(0, 5, num_rows), clean_labels
    )
    return Bag(
        bins, active, labels.astype(np.uint8), rng.integers(1, 10, num_rows, np.uint8)
    )


def grown(
    bag: Bag, seed: int = 0, rules: GrowthParams = RULES
) -> dict[str, np.ndarray]:
    return grow_tree(
        ColumnarBag(bag, 5),
        splittable_features(bag, rules),
        rules,
        np.random.default_rng(seed),
    )


def packed(trees: list[dict[str, np.ndarray]], **overrides) -> list[walking.Tree]:
    vote_columns = [f"class_{class_idx}" for class_idx in range(5)]
    tables = []
    for tree_idx, nodes in enumerate(trees):
        node_columns = {
            name: column for name, column in nodes.items() if name != "votes"
        }
        constants = {
            name: pa.repeat(value, len(nodes["node"]))
            for name, value in {"tree": tree_idx, **overrides}.items()
        }
        tables.append(
            pa.table(
                node_columns | constants | dict(zip(vote_columns, nodes["votes"].T))
            )
        )
    return walking.pack_trees(pa.concat_tables(tables), vote_columns)


def build_feature_codes(bag: Bag) -> np.ndarray:
    indicators = (bag.active == NUMBERS + np.arange(INDICATORS)[:, None, None]).any(
        axis=1
    )
    return np.ascontiguousarray(np.vstack([bag.bins.T[:NUMBERS], indicators]))


def reference_votes(
    nodes: dict[str, np.ndarray], feature_codes: np.ndarray
) -> np.ndarray:
    node_idx = np.zeros(feature_codes.shape[1], int)
    while (is_internal := nodes["feature"][node_idx] != LEAF).any():
        go_right = (
            feature_codes[nodes["feature"][node_idx], np.arange(len(node_idx))]
            > nodes["cut"][node_idx]
        )
        node_idx = np.where(
            is_internal,
            nodes["node"].searchsorted(2 * nodes["node"][node_idx] + go_right),
            node_idx,
        )
    return nodes["votes"][node_idx]


@pytest.fixture(scope="module")
def trees():
    """Return one single-leaf tree and 19 deep trees."""
    bag = make_random_bag(3_000)
    return [
        grown(bag, rules=RULES._replace(max_depth=0)),
        *(grown(bag, seed) for seed in range(19)),
    ]


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("large_rows", [1, 300])
def test_per_node_and_batched_histograms_produce_same_splits(monkeypatch, large_rows):
    bag = make_random_bag(5_000)
    monkeypatch.setattr(growing, "LARGE_NODE_ROWS", 10**9)
    batched_tree = grown(bag)
    monkeypatch.setattr(growing, "LARGE_NODE_ROWS", large_rows)
    monkeypatch.setattr(growing, "_SLOTS_PER_ROW", 10**9)
    assert len(batched_tree["node"]) > 300
    np.testing.assert_equal(grown(bag), batched_tree)


def test_large_node_computes_histogram_only_for_smaller_child(monkeypatch):
    bag, row_counts = make_random_bag(1_500), []
    columns = ColumnarBag(bag, 5)
    monkeypatch.setattr(
        columns,
        "count",
        lambda rows: row_counts.append(len(rows)) or ColumnarBag.count(columns, rows),
    )
    nodes = grow_tree(
        columns, np.array([12]), RULES._replace(max_depth=1), np.random.default_rng(0)
    )
    assert (
        row_counts == [np.count_nonzero(bag.bins[:, 12] > nodes["cut"][0])]
        and row_counts[0] < 200
    )


def test_dropping_rare_indicators_does_not_change_tree():
    bag = make_random_bag(3_000)
    bag.active[1, ::3] = NUMBERS + INDICATORS + np.arange(1_000) // 4
    bag.active[1, (bag.class_no == 2) & (bag.draws > 4)] = 5_000
    reduced_bag, original_indices = growing.drop_rare_indicators(
        bag, RULES.min_leaf_rows
    )
    nodes = grown(reduced_bag)
    assert (
        reduced_bag.active.max() == NUMBERS + INDICATORS
        and 5_000 in original_indices[nodes["feature"]]
    )
    np.testing.assert_equal(
        nodes | {"feature": original_indices[nodes["feature"]]}, grown(bag)
    )


def test_peak_memory_is_bounded_with_many_candidate_indicators():
    bag = make_random_bag(5_000)
    bag.active[1] = NUMBERS + 3 + np.arange(5_000) % 500
    assert (
        measure_peak_memory(lambda: grown(bag, rules=RULES._replace(tries=170)))
        < 8 << 20
    )


def test_grow_tree_uses_under_8_bytes_per_row_per_candidate_feature():
    bag = make_random_bag(200_000)
    columns = ColumnarBag(bag, 5)
    features = splittable_features(bag, RULES)
    params = RULES._replace(max_depth=5)
    assert (
        measure_peak_memory(
            lambda: grow_tree(columns, features, params, np.random.default_rng(0))
        )
        < 8 * params.tries * 200_000
    )


@pytest.mark.parametrize("changes", [{}, {"row_count": pa.scalar(None, pa.int32())}])
@pytest.mark.parametrize("top_splits", [0, 1, 64, 10_000])
def test_bitmap_traversal_matches_reference_votes(
    trees, monkeypatch, top_splits, changes
):
    monkeypatch.setattr(walking, "TOP_SPLITS", top_splits)
    feature_codes = build_feature_codes(make_random_bag(walking.BITMAP_ROWS + 13))
    vote_mask = np.random.default_rng(0).random((feature_codes.shape[1], 3)) < 0.4
    tree_votes = [
        reference_votes(nodes, feature_codes) * vote_mask[:, i % 3, None]
        for i, nodes in enumerate(trees)
    ]
    actual = walking.count_votes(
        packed(trees, **changes), feature_codes, 5, [3, 18], vote_mask
    )
    np.testing.assert_array_equal(
        actual, np.hstack([sum(tree_votes[:3]), sum(tree_votes[:18])])
    )


def test_bitmaps_are_cache_line_aligned_and_empty_bitmap_is_shared():
    feature_codes = build_feature_codes(make_random_bag(1_001))
    evaluate_split = walking._make_split_evaluator(
        feature_codes, walking._first_identical_features(feature_codes)
    )
    for feature, threshold in [(0, 0), (0, 126), (12, 40), (NUMBERS, 0), (NUMBERS, 1)]:
        bitmap = evaluate_split(feature * codes.BINS + threshold)
        assert bitmap.ctypes.data % 64 == 0
        np.testing.assert_array_equal(
            np.unpackbits(bitmap.view(np.uint8), count=1_001),
            feature_codes[feature] > threshold,
        )
    assert evaluate_split(127) is evaluate_split(NUMBERS * codes.BINS + 1)


def test_shallow_tree_traversal_uses_under_20_bytes_per_row():
    shallow_trees = packed(
        [grown(make_random_bag(3_000), rules=RULES._replace(max_depth=6))]
    )
    leaves = walking.walk(
        shallow_trees * 2, build_feature_codes(make_random_bag(100_000))
    )
    next(leaves)
    assert measure_peak_memory(lambda: next(leaves)) < 20 * 100_000


def test_vote_counts_do_not_overflow_with_thousands_of_trees():
    bag = make_random_bag(20)._replace(class_no=np.zeros(20, np.uint8))
    votes = walking.count_votes(
        packed([grown(bag)]) * 2_100, build_feature_codes(bag), 5, [1]
    )
    assert votes.tolist() == [[2_100 * growing.LEAF_VOTES, 0, 0, 0, 0]] * 20


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([3, 0, 4, 25, 1], [10, 10, 10, 3]), ([5, 5], [10]), ([0], [])],
)
def test_batches_are_merged_and_split_into_bounded_chunks(monkeypatch, sizes, expected):
    monkeypatch.setattr(codes, "CHUNK_CODES", 70)
    parts = np.split(np.arange(sum(sizes)), np.cumsum(sizes)[:-1])
    chunks = list(
        codes.iter_chunks((pa.record_batch({"row": part}) for part in parts), width=7)
    )
    assert [len(chunk) for chunk in chunks] == expected
    assert [row for chunk in chunks for row in chunk["row"].to_pylist()] == list(
        range(sum(sizes))
    )


def test_early_exit_preserves_predicted_class(trees):
    feature_codes = build_feature_codes(make_random_bag(2_000))
    full_votes = sum(reference_votes(nodes, feature_codes) for nodes in trees)
    early_exit_votes = walking.count_votes_with_early_exit(
        packed(trees), feature_codes, 5
    )
    np.testing.assert_array_equal(
        early_exit_votes.argmax(axis=1), full_votes.argmax(axis=1)
    )
    assert 0 < (early_exit_votes != full_votes).any(axis=1).mean() < 1


def test_traversal_skips_rows_excluded_by_vote_mask(trees, monkeypatch):
    traversal_counts, original_walk = [], walking.walk
    monkeypatch.setattr(
        walking,
        "walk",
        lambda tree_subset, rows: traversal_counts.append(
            len(tree_subset) * rows.shape[1]
        )
        or original_walk(tree_subset, rows),
    )
    feature_codes = build_feature_codes(make_random_bag(500))
    vote_mask = np.random.default_rng(0).random((500, 4)) < [0, 0.3, 0.4, 1]
    expected = sum(
        reference_votes(nodes, feature_codes) * vote_mask[:, i % 4, None]
        for i, nodes in enumerate(trees)
    )
    np.testing.assert_array_equal(
        walking.count_votes(packed(trees), feature_codes, 5, [20], vote_mask), expected
    )
    assert sum(traversal_counts) == 5 * vote_mask.sum()


def test_no_early_exit_while_remaining_trees_can_tie():
    bag = make_random_bag(20)
    class_4_tree, class_0_tree = (
        grown(bag._replace(class_no=np.full(20, label, np.uint8))) for label in (4, 0)
    )
    votes = walking.count_votes_with_early_exit(
        packed([class_4_tree] * 10 + [class_0_tree] * 10), build_feature_codes(bag), 5
    )
    assert (votes / growing.LEAF_VOTES).tolist() == [[10, 0, 0, 0, 10]] * 20


def test_read_bag_does_not_retain_input_batches():
    column_types = {
        "bins": pa.binary(),
        "positions": pa.list_(pa.int32()),
        "class_no": pa.int32(),
        "draws": pa.int64(),
    }
    allocated_bytes = []

    def generate_batches():
        for i in range(20):
            allocated_bytes.append(pa.total_allocated_bytes())
            row = {
                "bins": bytes([i] * NUMBERS),
                "positions": [0, 5][: i % 3],
                "class_no": 4,
                "draws": 9,
            }
            yield pa.RecordBatch.from_pylist([row] * 1_000, pa.schema(column_types))

    bag = read_bag(generate_batches(), NUMBERS, 5)
    assert max(allocated_bytes) - allocated_bytes[0] < 3 * (
        allocated_bytes[1] - allocated_bytes[0]
    )
    assert bag.bins[::1_000].tolist() == [[i] * NUMBERS + [0] for i in range(20)]
    assert bag.active.T[:3_000:1_000].tolist() == [
        [-1, -1],
        [NUMBERS, -1],
        [NUMBERS, NUMBERS + 5],
    ]
    assert (bag.class_no.tolist(), bag.draws.tolist()) == ([4] * 20_000, [9] * 20_000)


def test_large_packed_tree_uses_under_16_bytes_per_node():
    (tree,) = packed([grown(make_random_bag(30_000, noise=1))])
    assert len(tree.feature) > 5_000
    assert sum(array.nbytes for array in tree[1:]) < 16 * len(tree.feature)


def test_splits_with_low_row_counts_have_no_bitmap():
    nodes = grown(make_random_bag(10_000))
    (tree,) = packed([nodes])
    large_split_nodes = np.flatnonzero(
        (nodes["feature"] != LEAF) & (nodes["row_count"] >= 40)
    )
    assert sorted(tree.top["node"]) == large_split_nodes.tolist() and len(
        large_split_nodes
    ) < np.count_nonzero(nodes["feature"] != LEAF)


def test_fewer_features_allow_more_rows_per_chunk():
    batch = pa.record_batch({"row": np.zeros(1_000_000, np.int8)})
    narrow_chunk_rows, wide_chunk_rows = (
        len(next(codes.iter_chunks([batch], width))) for width in (25, 150)
    )
    assert (
        narrow_chunk_rows > 1.9 * wide_chunk_rows
        and 25 * narrow_chunk_rows < 150 * wide_chunk_rows <= codes.CHUNK_CODES
    )


def test_iter_chunks_reads_ahead_at_most_one_chunk():
    batches = iter(
        [pa.record_batch({"row": np.zeros(codes.CHUNK_ROWS // 10, np.int8)})] * 100
    )
    assert len(next(codes.iter_chunks(batches, width=1))) == codes.CHUNK_ROWS
    assert len(list(batches)) == 90
