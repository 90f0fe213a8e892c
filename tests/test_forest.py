"""Test the random forest against a reference traversal of its node table and on held-out data."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import array_append

from connsift.layout import CLASS_WEIGHTS, KNOWN_CLASSES, PROBABILITY_COLUMNS
from connsift.operators.encoding import Encoder
from connsift.operators.forest import (
    Forest,
    ForestSettings,
    TrainingSet,
    codes,
    fit_forest,
    model,
    with_predictions,
)
from connsift.operators.forest.binning import Binning
from connsift.operators.forest.codes import LEAF
from connsift.operators.forest.growing import LEAF_VOTES
from connsift.operators.forest.training import _make_training_task
from connsift.operators.labels import with_attack_class
from connsift.sources.storage import snapshot
from tests.comparison import count_shuffles
from tests.records import connection, create_dataframe, generate_connections

FEATURES = ["src_bytes", "count", "same_srv_rate", "root_shell", "land"]
WEIGHTS = np.array([CLASS_WEIGHTS[name] for name in KNOWN_CLASSES])
SETTINGS = ForestSettings(trees=14, bags=4, max_depth=8)


@pytest.fixture(scope="module")
def encode(spark, attack_classes, tmp_path_factory):
    encoder = Encoder.fit(
        create_dataframe(spark, generate_connections(100, 1)),
        str(tmp_path_factory.mktemp("encoder")),
        ["service"],
    )
    return lambda records: snapshot(
        encoder.transform(
            with_attack_class(create_dataframe(spark, records), attack_classes)
        )
    )


@pytest.fixture(scope="module")
def rows(encode):
    """Return encoded connections with edge-case values; a third duplicate one record with conflicting labels."""
    duplicates = [
        connection(conn_id, label="smurf." if conn_id < 2 else "normal.")
        for conn_id in range(300)
    ]
    return encode(generate_connections(600, 1, dirt=0.01) + duplicates)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.build(rows, FEATURES, indicators=4)


@pytest.fixture(scope="module")
def forest(training, tmp_path_factory):
    return fit_forest(
        training, CLASS_WEIGHTS, str(tmp_path_factory.mktemp("forest")), SETTINGS
    )


@pytest.fixture(scope="module")
def nodes(forest):
    return {(node.tree, node.node): node for node in forest.nodes.collect()}


@pytest.fixture(scope="module")
def binned(training):
    draws_expr = f"transform({SETTINGS.all_bags}, bag -> {SETTINGS.draws('key', 'bag')}) AS draws"
    return training.rows.selectExpr("*", draws_expr).collect()


def get_feature_code(row, feature_index: int) -> int:
    return (
        row.bins[feature_index]
        if feature_index < len(FEATURES)
        else int(feature_index - len(FEATURES) in row.positions)
    )


def path(nodes, tree: int, row) -> list:
    visited = [nodes[tree, 1]]
    while (node := visited[-1]).feature != LEAF:
        visited.append(
            nodes[
                tree, 2 * node.node + (get_feature_code(row, node.feature) > node.cut)
            ]
        )
    return visited


def votes(nodes, trees, row) -> list[int]:
    return sum(
        (np.array(path(nodes, tree, row)[-1][-5:]) for tree in trees), np.zeros(5, int)
    ).tolist()


def test_node_statistics_match_bootstrap_samples(nodes, binned):
    rows_by_node = defaultdict(list)
    for tree in range(SETTINGS.trees):
        for row in binned:
            for node in (
                path(nodes, tree, row) if row.draws[tree % SETTINGS.bags] else ()
            ):
                rows_by_node[tree, node.node].append(row)
    assert rows_by_node.keys() == nodes.keys()

    def weighted_gini(weights):
        totals = weights.sum(axis=0)
        return totals.sum() - (totals**2).sum() / totals.sum()

    for key, node in nodes.items():
        node_rows = rows_by_node[key]
        weights = np.array(
            [
                np.eye(5)[row.class_no] * row.draws[node.tree % SETTINGS.bags]
                for row in node_rows
            ]
        )
        weights *= WEIGHTS
        assert len(node_rows) >= SETTINGS.min_leaf_rows
        assert node.node < 2 ** (SETTINGS.max_depth + 1)
        if node.feature == LEAF:
            assert node[-5:] == pytest.approx(
                LEAF_VOTES * weights.sum(axis=0) / weights.sum(), abs=1
            )
            continue
        feature_codes = np.array(
            [get_feature_code(row, node.feature) for row in node_rows]
        )
        impurity_decreases = {
            threshold: weighted_gini(weights)
            - weighted_gini(weights[feature_codes <= threshold])
            - weighted_gini(weights[feature_codes > threshold])
            for threshold in {node.cut, *feature_codes}
            if min(
                (feature_codes <= threshold).sum(), (feature_codes > threshold).sum()
            )
            >= SETTINGS.min_leaf_rows
        }
        assert (
            node.decrease
            == pytest.approx(impurity_decreases[node.cut])
            == max(impurity_decreases.values())
        )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_votes_match_reference_traversal(
    forest, nodes, rows, binned, monkeypatch, in_blocks
):
    monkeypatch.setattr(codes, "CHUNK_CODES", 1_000)
    if in_blocks:
        monkeypatch.setattr(model, "BROADCAST_NODES", 2 * max(forest.tree_sizes))
    reloaded = Forest.load(forest.spark, forest.folder)
    block_sizes = [
        sum(tree in block for tree, _ in nodes) for block in reloaded.blocks()
    ]
    assert (len(block_sizes) > 1) == in_blocks and max(
        block_sizes
    ) <= model.BROADCAST_NODES
    assert count_shuffles(reloaded.out_of_bag(rows)) == 0
    actual_votes = dict(
        reloaded.with_votes(rows, tree_counts=[3, 13])
        .select("conn_id", "votes")
        .collect()
    )
    oob_results = {row.conn_id: row for row in reloaded.out_of_bag(rows).collect()}
    assert len(actual_votes) == len(oob_results) == 900

    for row in binned:
        assert actual_votes[row.key] == votes(nodes, range(3), row) + votes(
            nodes, range(13), row
        )
        oob_trees = [
            tree
            for tree in range(SETTINGS.trees)
            if not row.draws[tree % SETTINGS.bags]
        ]
        expected_class = (
            KNOWN_CLASSES[np.argmax(votes(nodes, oob_trees, row))]
            if oob_trees
            else None
        )
        assert (oob_results[row.key].oob_trees, oob_results[row.key].predicted) == (
            len(oob_trees),
            expected_class,
        )


def test_single_pass_predictions_match_individual_forests(
    forest, training, rows, tmp_path, capsys
):
    unweighted_forest = fit_forest(
        training, dict.fromkeys(KNOWN_CLASSES, 1), str(tmp_path), SETTINGS
    )
    forests = {"custom": forest, "plain": unweighted_forest}
    predictions_df = with_predictions(rows, forests)
    predictions_df.explain()
    assert capsys.readouterr().out.count("votes(") == 1
    assert not predictions_df.filter("custom != plain").isEmpty()
    for name, single_forest in forests.items():
        expected_df = single_forest.with_votes(rows).selectExpr(
            "conn_id", single_forest.winner()
        )
        assert dict(predictions_df.select("conn_id", name).collect()) == dict(
            expected_df.collect()
        )
    with pytest.raises(ValueError, match="same training set"):
        with_predictions(
            rows,
            forests
            | {"other": replace(forest, binning=replace(forest.binning, indicators=9))},
        )


def test_scoring_skips_unused_indicator_features(forest, nodes, rows):
    wide_forest = replace(forest, binning=replace(forest.binning, indicators=1_000_000))
    extra_indicator_df = rows.coalesce(1).withColumn(
        "active_positions", array_append("active_positions", 999_999)
    )
    used_features = {node.feature for node in nodes.values()} - {LEAF} | set(
        range(len(FEATURES))
    )
    shapes_df = model._with_vote_counts(
        extra_indicator_df,
        [wide_forest],
        lambda _, matrix, __: np.tile(matrix.shape, (matrix.shape[1], 1)),
    )
    assert shapes_df.select("votes").distinct().collect() == [
        ([len(used_features), 900],)
    ]
    actual_df, expected_df = (
        df.select("conn_id", "votes")
        for df in (wide_forest.with_votes(extra_indicator_df), forest.with_votes(rows))
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_preprocessing_runs_only_on_sampled_rows(rows):
    settings = ForestSettings(max_rows=100)
    row_counts = []

    def double_src_bytes(df):
        row_counts.append(df.count())
        return df.selectExpr("conn_id", "attack", "2 * src_bytes AS doubled")

    sampled_first = TrainingSet.build(
        rows, ["doubled"], settings=settings, prepare=double_src_bytes
    )
    prepared_first = TrainingSet.build(
        double_src_bytes(rows), ["doubled"], settings=settings
    )
    assert row_counts == [100, 900]
    assert replace(sampled_first, rows=sorted(sampled_first.rows.collect())) == replace(
        prepared_first, rows=sorted(prepared_first.rows.collect())
    )


def test_recall_is_high_on_held_out_data(forest, encode):
    predictions = forest.with_prediction(
        forest.with_probabilities(encode(generate_connections(300, 2)))
    ).collect()
    assert all(
        sum(row[name] for name in PROBABILITY_COLUMNS.values()) == pytest.approx(1)
        for row in predictions
    )
    for attack in ("DoS", "Probe"):
        assert (
            np.mean(
                [row.predicted == attack for row in predictions if row.attack == attack]
            )
            > 0.9
        )


def test_importances_equal_mean_normalized_impurity_decrease(forest, nodes):
    impurity_decreases = np.zeros((SETTINGS.trees, forest.binning.width))
    for node in nodes.values():
        impurity_decreases[node.tree, node.feature] += node.decrease
    split_tree_decreases = impurity_decreases[impurity_decreases.sum(axis=1) > 0]
    expected = (
        split_tree_decreases / split_tree_decreases.sum(axis=1, keepdims=True)
    ).mean(axis=0)
    actual = dict(forest.importances().collect())
    assert [
        actual.get(feature + 1, 0) for feature in range(len(expected))
    ] == pytest.approx(expected)
    assert expected[FEATURES.index("land")] == 0


def test_out_of_bag_fraction_is_about_37_percent(binned):
    draws = np.array([row.draws for row in binned])
    assert (draws == 0).mean() == pytest.approx(0.368, abs=0.03)
    assert draws.mean() == pytest.approx(1, abs=0.06)


def test_scoring_imputes_missing_values_with_median(forest, encode):
    median = forest.binning.medians[FEATURES.index("count")]
    values = [median, None, float("nan"), float("inf")]
    encoded_df = encode(
        [connection(conn_id, count=value) for conn_id, value in enumerate(values)]
    )
    assert forest.with_votes(encoded_df).select("votes").distinct().count() == 1


def test_training_is_independent_of_row_order(training, tmp_path):
    reordered = replace(training, rows=training.rows.orderBy("key", ascending=False))
    first = fit_forest(training, CLASS_WEIGHTS, str(tmp_path / "first"), SETTINGS)
    second = fit_forest(reordered, CLASS_WEIGHTS, str(tmp_path / "second"), SETTINGS)
    assert set(first.nodes.collect()) == set(second.nodes.collect())


def test_training_task_yields_one_batch_per_tree(training):
    input_batches = (
        training.rows.selectExpr("*", "1L AS draws").toArrow().to_batches(100)
    )
    weights = {name: CLASS_WEIGHTS[name] for name in KNOWN_CLASSES}
    output_batches = _make_training_task(training, weights, SETTINGS, tasks=4)(
        (pa.scalar(1),), iter(input_batches)
    )
    assert [set(batch["tree"].to_pylist()) for batch in output_batches] == [
        {1},
        {5},
        {9},
        {13},
    ]


def test_training_is_independent_of_parallelism(
    forest, training, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 10)
    retrained_forest = fit_forest(training, CLASS_WEIGHTS, str(tmp_path), SETTINGS)
    assert len(retrained_forest.nodes.inputFiles()) == 12
    assert set(retrained_forest.nodes.collect()) == set(forest.nodes.collect())


@pytest.mark.parametrize("max_rows", [1_000, 999, 100])
def test_every_tree_splits_on_the_only_informative_feature(spark, tmp_path, max_rows):
    feature_exprs = [
        "double(id % 2) AS telling",
        *(f"1D AS constant_{index}" for index in range(39)),
    ]
    df = spark.range(1_000).selectExpr(
        "id AS conn_id", "IF(id % 2 = 0, 'DoS', 'normal') AS attack", *feature_exprs
    )
    settings = ForestSettings(max_rows=max_rows)
    training = TrainingSet.build(df, df.columns[2:], settings=settings)
    forest = fit_forest(training, CLASS_WEIGHTS, str(tmp_path), settings)
    assert training.offered_sizes == {"DoS": 500, "normal": 500}
    assert training.class_sizes == {
        "DoS": max_rows - max_rows // 2,
        "normal": max_rows // 2,
    }
    assert training.rows.count() == max_rows
    assert forest.tree_sizes == [3] * 500
    assert forest.with_prediction(df).filter("predicted = attack").count() == 1_000


@pytest.mark.parametrize("bins", [8, codes.BINS])
def test_derived_feature_bin_edges_match_independent_fit(rows, bins):
    scaled_df = rows.selectExpr(
        "src_bytes", "(src_bytes - 7) / 3 AS scaled", "count", "double(NULL) AS absent"
    )
    shared_binning = Binning.fit(
        scaled_df, scaled_df.columns, 0, bins, {"scaled": "src_bytes"}
    )
    assert shared_binning == Binning.fit(scaled_df, scaled_df.columns, 0, bins)
    assert (
        bins // 2 <= len(shared_binning.edges[0]) < bins
        and shared_binning.medians[3] is None
    )


def test_single_training_row_produces_leaf_only_trees(encode, tmp_path):
    df = encode([connection(label="satan.", count=None)])
    forest = fit_forest(
        TrainingSet.build(df, FEATURES), CLASS_WEIGHTS, str(tmp_path), SETTINGS
    )
    assert forest.with_probabilities(df).first()[-5:] == (0, 1, 0, 0, 0)
    assert forest.importances().isEmpty()


def test_invalid_input_raises_value_error(forest, training, rows, tmp_path):
    with pytest.raises(ValueError, match="root_shell"):
        forest.with_probabilities(rows.drop("root_shell"))
    with pytest.raises(ValueError, match="positive weight"):
        fit_forest(training, {"DoS": 1.0}, str(tmp_path))
    with pytest.raises(ValueError, match="max_depth"):
        ForestSettings(max_depth=63)
