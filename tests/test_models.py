"""Tests for the jobs that train the full forest, based on accuracy on held-out data."""

import pandas as pd
import pytest

from connsift.functions.decisions import Thresholds
from connsift.layout import PROBABILITY_COLUMNS
from connsift.operators.forest import ForestSettings, TrainingSet
from connsift.plans import experiments
from connsift.queries import features, inputs
from connsift.queries.inputs_sql import usable
from tests.comparison import run_sql
from tests.test_refitting import macro_f1

MAIN_CLASSES = ["DoS", "Probe", "normal"]


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return inputs.create_fitted_workspace(spark, small_dir, "shared", with_test=True)


def get_usable_labels(data_dir: str, table_name: str) -> dict:
    return dict(
        run_sql(data_dir, f"SELECT conn_id, attack FROM {usable(table_name)}")
        .to_pandas()
        .to_numpy()
    )


def compute_min_recall(predictions: pd.DataFrame) -> float:
    return (
        (predictions.attack == predictions.predicted)
        .groupby(predictions.attack)
        .mean()[MAIN_CLASSES]
        .min()
    )


def assert_follows_decision_rule(predictions: pd.DataFrame) -> None:
    probabilities = predictions[list(PROBABILITY_COLUMNS.values())].set_axis(
        list(PROBABILITY_COLUMNS), axis=1
    )
    most_probable = probabilities.idxmax(axis=1)
    expected = most_probable.mask(predictions.p_probe >= 0.3, "Probe").mask(
        predictions.p_dos >= 0.3, "DoS"
    )
    assert probabilities.sum(axis=1).tolist() == pytest.approx([1] * len(predictions))
    assert predictions.predicted.tolist() == expected.tolist()
    assert predictions.conn_id.is_unique


def test_prepared_datasets_contain_all_usable_rows(spark, awkward_dir):
    prepared_pdf = features.prepare_datasets(spark, awkward_dir).toPandas()
    test_pdf = prepared_pdf[prepared_pdf.split == "test"]
    training_pdf = prepared_pdf[prepared_pdf.split != "test"]
    assert dict(zip(test_pdf.conn_id, test_pdf.attack)) == get_usable_labels(
        awkward_dir, "connections"
    )
    assert dict(zip(training_pdf.conn_id, training_pdf.attack)) == get_usable_labels(
        awkward_dir, "training_connections"
    )


@pytest.fixture(scope="module")
def overlapping(spark):
    """Build overlapping classes: level 1 is all DoS; level 0 has the normal rows and a quarter of the DoS rows."""
    df = spark.range(800).selectExpr(
        "id AS conn_id",
        "IF(id < 400, 'DoS', 'normal') AS attack",
        "double(id < 300) AS level",
    )
    return TrainingSet.build(df, ["level"]), df


def test_long_weight_search_converges_within_budget(overlapping, tmp_path):
    trials = experiments.search_class_weights(
        *overlapping, str(tmp_path), ForestSettings(trees=2), Thresholds(dos=0.5)
    ).collect()
    (best_trial,) = (trial for trial in trials if trial.chosen)
    assert len(trials) > 5 and not trials[0].within_budget
    assert best_trial.within_budget and best_trial.held_out_within_budget
    assert (
        best_trial.dos_detection_rate + best_trial.held_out_dos_detection_rate
        == pytest.approx(1.5)
    )


def test_weight_search_warns_when_budget_cannot_be_met(overlapping, tmp_path, caplog):
    trials = experiments.search_class_weights(
        *overlapping, str(tmp_path), ForestSettings(trees=2), Thresholds(dos=0)
    ).collect()
    assert [trial.within_budget for trial in trials if trial.chosen] == [False]
    assert "found no class weights" in caplog.text


def test_compass_search_continues_while_objective_improves():
    evaluated_points = []

    def objective(point):
        evaluated_points.append(point)
        return (abs(point[0] - 13) + abs(point[1] + 7),)

    assert experiments.compass_search(objective, 2) == ((13, -7), (0,))
    assert len(evaluated_points) == len(set(evaluated_points))
