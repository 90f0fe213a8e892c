"""Test iterative and approximate jobs against brute-force reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from connsift.layout import (
    CLASS_WEIGHTS,
    FEATURES,
    KNOWN_CLASSES,
    NUMERIC_FEATURES,
    PROBABILITY_COLUMNS,
)
from connsift.operators import greedy_selection
from connsift.operators.selection import compute_target_gains
from connsift.queries import audits, decisions, features, gains
from connsift.queries.inputs import read_labelled_records


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load(data_dir, table_name) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    label_to_class = (
        pd.read_parquet(f"{data_dir}/attack_classes.parquet").set_index("label").attack
    )
    return pdf.assign(attack=pdf.label.map(label_to_class).fillna("other"))


def assert_rows(result_df, expected):
    actual = sorted(tuple(row) for row in result_df.collect())
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected)):
        assert row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-11)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def entropy(labels) -> float:
    probabilities = [count / len(labels) for count in Counter(labels).values()]
    return -sum(p * math.log2(p + 1e-10) for p in probabilities)


def gain(values, labels) -> float:
    groups = defaultdict(list)
    for value, label in zip(values, labels):
        groups[value].append(label)
    return entropy(labels) - sum(
        len(group) * entropy(group) for group in groups.values()
    ) / len(labels)


def reference_greedy_steps(pdf):
    bins = {
        name: (4 * (pdf[name].rank() - 0.5) // pdf[name].count()).fillna(-1).tolist()
        for name in NUMERIC_FEATURES
    }
    selected, steps, current_gain = [], [], 0.0
    while len(selected) < 25:
        joint_gains = {
            name: gain(
                zip(*(bins[feature] for feature in [*selected, name])),
                pdf.attack.tolist(),
            )
            for name in sorted(bins.keys() - selected)
        }
        best_feature = max(joint_gains, key=lambda name: round(joint_gains[name], 9))
        if joint_gains[best_feature] - current_gain < 0.001:
            break
        selected.append(best_feature)
        steps.append(
            (
                len(selected),
                best_feature,
                joint_gains[best_feature],
                joint_gains[best_feature] - current_gain,
            )
        )
        current_gain = joint_gains[best_feature]
    return steps


def reference_tuning_steps(scores):
    argmax_classes = np.array(KNOWN_CLASSES)[
        scores[list(PROBABILITY_COLUMNS.values())].to_numpy().argmax(axis=1)
    ]
    class_masks = {name: (scores.attack == name).to_numpy() for name in KNOWN_CLASSES}

    def macro_f1(dos_pct, probe_pct):
        fallback = np.where(scores.p_probe >= probe_pct / 100, "Probe", argmax_classes)
        predictions = np.where(scores.p_dos >= dos_pct / 100, "DoS", fallback)
        mask_pairs = (
            (predictions == name, y_true) for name, y_true in class_masks.items()
        )
        return np.mean(
            [
                2 * (y_pred & y_true).sum() / max(1, y_pred.sum() + y_true.sum())
                for y_pred, y_true in mask_pairs
            ]
        )

    dos_pct = probe_pct = 30
    steps = [(0, dos_pct, probe_pct, macro_f1(dos_pct, probe_pct))]
    while len(steps) == 1 or steps[-1][1:3] != steps[-2][1:3]:
        dos_pct = max(
            [dos_pct, *range(1, 100)],
            key=lambda pct: round(macro_f1(pct, probe_pct), 9),
        )
        probe_pct = max(
            [probe_pct, *range(1, 100)],
            key=lambda pct: round(macro_f1(dos_pct, pct), 9),
        )
        steps.append((len(steps), dos_pct, probe_pct, macro_f1(dos_pct, probe_pct)))
    return steps


def reference_tree_nodes(pdf):
    pdf = pdf[pdf.attack != "other"]
    values = {
        name: pdf[name].fillna(pdf[name].dropna().median()).to_numpy()
        for name in NUMERIC_FEATURES
    }
    class_masks = {name: (pdf.attack == name).to_numpy() for name in KNOWN_CLASSES}
    weights = np.array(
        [
            mask * CLASS_WEIGHTS[name] / max(1, mask.sum())
            for name, mask in class_masks.items()
        ]
    ).T

    def weighted_gini(indices):
        totals = weights[indices].sum(axis=0)
        return totals.sum() * (1 - ((totals / totals.sum()) ** 2).sum())

    def build_subtree(node_id, indices):
        best_split = (0, None, None)
        for name in sorted(values) if node_id < 64 else ():
            column = values[name][indices]
            distinct = np.unique(column)
            for threshold in (distinct[:-1] + distinct[1:]) / 2:
                left = indices[column < threshold]
                right = indices[column > threshold]
                if min(len(left), len(right)) >= 5:
                    decrease = (
                        weighted_gini(indices)
                        - weighted_gini(left)
                        - weighted_gini(right)
                    ) / weights[indices].sum()
                    if round(decrease, 9) > best_split[0]:
                        best_split = (round(decrease, 9), name, threshold)
        _, name, threshold = best_split
        yield node_id, len(indices), KNOWN_CLASSES[
            weights[indices].sum(axis=0).argmax()
        ], name, threshold
        if name:
            yield from build_subtree(
                2 * node_id, indices[values[name][indices] < threshold]
            )
            yield from build_subtree(
                2 * node_id + 1, indices[values[name][indices] > threshold]
            )

    return list(build_subtree(1, np.arange(len(pdf))))


def test_greedy_selection(spark, data_dir):
    expected = reference_greedy_steps(load(data_dir, "training_connections"))
    assert_rows(gains.greedy_gain_selection(spark, data_dir), expected)


def test_greedy_selection_with_pure_group_pruning(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(greedy_selection, "FEW_GROUPS", 0)
    expected = reference_greedy_steps(load(tiny_dir, "training_connections"))
    assert_rows(gains.greedy_gain_selection(spark, tiny_dir), expected)


def test_threshold_tuning(spark, data_dir):
    assert_rows(
        decisions.tune_thresholds(spark, data_dir),
        reference_tuning_steps(load(data_dir, "score_log")),
    )


def test_gains_are_exact_when_table_is_below_sample_size(spark, awkward_dir):
    pdf = load(awkward_dir, "connections")
    targets = (pdf.attack, pdf.attack == "DoS", pdf.attack == "Probe")
    expected = []
    for name in NUMERIC_FEATURES:
        values = pdf[name].fillna(pdf[name].dropna().median()).fillna(0)
        scores = (gain(values, target.tolist()) for target in targets)
        expected.append(
            (name, len(pdf), *(score if score >= 1e-9 else 0 for score in scores))
        )
    assert_rows(gains.sampled_feature_gains(spark, awkward_dir), expected)


def test_sampled_gains_approximate_full_table_gains(spark, sample_tables):
    data_dir = f"{sample_tables}/sf0.1"
    sampled = (
        gains.sampled_feature_gains(spark, data_dir).toPandas().set_index("feature")
    )
    df = read_labelled_records(spark, data_dir, "connections")
    exact = (
        compute_target_gains(df, NUMERIC_FEATURES)[0].toPandas().set_index("feature")
    )
    errors = sampled[exact.columns] - exact
    high_cardinality = (
        pd.read_parquet(
            f"{data_dir}/connections.parquet", columns=list(errors.index)
        ).nunique()
        > 1_000
    )
    assert df.count() > 100_000 and set(sampled.sample_rows) == {100_000}
    assert (
        errors.min(axis=None) >= -0.02
        and 0 < errors[~high_cardinality].max(axis=None) <= 0.04
    )
    assert errors.max(axis=None) <= 0.25


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = load(data_dir, "connections")

    medians = features.approximate_medians(spark, data_dir).collect()
    assert sorted(row.feature for row in medians) == sorted(NUMERIC_FEATURES)
    for name, value_count, median in medians:
        values = pdf[name].dropna()
        assert value_count == len(values)
        assert (median is None) == values.empty
        if median is not None:
            assert (values == median).any()
            assert max((values < median).sum(), (values > median).sum()) <= math.ceil(
                0.501 * len(values)
            )

    estimates = audits.approximate_distinct_values(spark, data_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(FEATURES)
    for name, value_count, estimate in estimates:
        assert value_count == pdf[name].count()
        assert (estimate == 0) == (value_count == 0)
        assert abs(estimate - pdf[name].nunique()) <= max(1, 0.05 * pdf[name].nunique())
