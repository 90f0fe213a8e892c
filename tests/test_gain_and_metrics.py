"""Tests for information gain, decision rules and metrics, using data small enough to verify by hand."""

import pytest
from pyspark.errors import PySparkException

from connsift.functions.decisions import floor_percent
from connsift.layout import PROBABILITY_COLUMNS
from connsift.operators import metrics, thresholds
from connsift.operators.counting import class_value_counts
from connsift.operators.gain import batched_gains, feature_gains
from connsift.operators.selection import fit_selector
from connsift.sources.tables import create_small_dataframe

FEATURES = ["telling", "mixed", "constant"]
SCORES_SCHEMA = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS.values())


@pytest.fixture(scope="module")
def rows(spark):
    return create_small_dataframe(
        spark,
        [
            (50, "normal", 2, 2, 7),
            (1, "DoS", 1, 1, 7),
            (30, "normal", None, 1, 7),
            (4, "DoS", 1, 2, 7),
        ],
        "conn_id bigint, attack string, telling double, mixed double, constant double",
    )


def test_gain_for_informative_uninformative_and_constant_features(rows):
    gains = feature_gains(class_value_counts(rows, FEATURES), FEATURES).collect()
    assert {
        row.feature: (row.distinct_values, row.information_gain) for row in gains
    } == {
        "telling": (3, pytest.approx(1)),
        "mixed": (2, 0),
        "constant": (1, 0),
    }


def test_all_features_are_reported_for_empty_input(rows):
    gains = feature_gains(
        class_value_counts(rows.filter("false"), FEATURES), FEATURES
    ).collect()
    assert {(row.feature, row.row_count, row.information_gain) for row in gains} == {
        (name, 0, 0) for name in FEATURES
    }


def test_single_class_batches_inflate_gain_of_constant_feature(rows):
    (result,) = batched_gains(rows, ["constant"], batch_rows=2).collect()
    assert (result.batch_count, result.batched_gain) == (2, pytest.approx(1))


def test_unexpected_class_raises_error(rows):
    with pytest.raises(PySparkException, match="unexpected class: normal"):
        class_value_counts(rows, FEATURES, classes=["DoS", "Probe"]).collect()


def test_selector_supports_alternative_score_and_breaks_ties_by_name(rows):
    selector, _ = fit_selector(rows, FEATURES, count=2, score="dos_importance")
    assert selector.fill_values == {"telling": 1.0, "constant": 7.0}
    with pytest.raises(ValueError, match="telling"):
        selector.transform(rows.drop("telling"), ["conn_id"])


def test_decision_precedence_is_dos_then_probe_then_most_probable_class(spark):
    expected = {
        (0.3, 0.7, 0, 0, 0): ("Probe", "DoS", "dos_threshold"),
        (0.29, 0.3, 0, 0, 0.41): ("normal", "Probe", "probe_threshold"),
        (0.2, 0.2, 0.2, 0.2, 0.2): ("DoS", "DoS", "top_class"),
        (0, 0, 0, 0.5, 0.5): ("U2R", "U2R", "top_class"),
    }
    decisions = thresholds.with_decisions(
        create_small_dataframe(spark, expected, SCORES_SCHEMA)
    ).collect()
    assert {row[:5]: row[5:] for row in decisions} == expected


def test_floor_percent_is_exact_at_and_just_below_every_threshold(spark):
    boundaries_df = spark.range(1, 101).selectExpr(
        "id", "id / 100 AS exact", "id / 100 - 2e-16 AS below"
    )
    floored = boundaries_df.selectExpr(
        "id", floor_percent("exact"), floor_percent("below")
    ).collect()
    assert all(
        (exact, below) == (percent, percent - 1) for percent, exact, below in floored
    )


def test_classification_report_includes_predicted_class_with_zero_support(spark):
    pairs = [
        ("DoS", "DoS"),
        ("DoS", "Probe"),
        ("normal", "DoS"),
        ("normal", "normal"),
        ("normal", "normal"),
    ]
    confusion_df = metrics.compute_confusion_counts(
        create_small_dataframe(spark, pairs, "attack string, predicted string")
    )
    assert {
        row.entry: row[1:]
        for row in metrics.build_classification_report(confusion_df).collect()
    } == {
        "DoS": (0.5, 0.5, 0.5, 2),
        "Probe": (0, 0, 0, 0),
        "normal": pytest.approx((1, 2 / 3, 0.8, 3)),
        "accuracy": (0.6, 0.6, 0.6, 5),
        "macro avg": pytest.approx((0.5, 7 / 18, 1.3 / 3, 5)),
        "weighted avg": pytest.approx((0.8, 0.6, 0.68, 5)),
    }
    assert metrics.build_confusion_matrix(confusion_df).count() == 9


def test_threshold_reports_keep_their_shape_for_empty_input(spark):
    empty_df = create_small_dataframe(spark, [], f"attack string, {SCORES_SCHEMA}")
    assert [row[2:] for row in thresholds.sweep_thresholds(empty_df).collect()] == [
        (0,) * 5
    ] * 361
    assert [
        row[2:]
        for row in thresholds.find_thresholds_within_budgets(
            empty_df, ["DoS"]
        ).collect()
    ] == [(None, 0, 0, 0)] * 3
