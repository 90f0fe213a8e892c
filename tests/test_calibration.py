"""Test isotonic calibration against the max-min formula and apply saved mappings to new scores."""

import math

import numpy as np
import pandas as pd
import pytest

from connsift.layout import PROBABILITY_COLUMNS
from connsift.operators import calibration
from connsift.operators.calibration import CALIBRATED_COLUMNS, Calibration
from connsift.queries import decisions
from connsift.sources.tables import create_small_dataframe
from tests.comparison import count_shuffles
from tests.test_brute_force import load

SCHEMA = f"score_id bigint, attack string, {', '.join(f'{name} double' for name in PROBABILITY_COLUMNS.values())}"


def scores(spark, labelled_scores):
    return create_small_dataframe(
        spark,
        [
            (score_id, attack, *[score] * 5)
            for score_id, (score, attack) in enumerate(labelled_scores)
        ],
        SCHEMA,
    )


def reference_isotonic_regression(
    values: pd.Series, is_positive: pd.Series
) -> pd.Series:
    """Compute isotonic regression using the max-min formula.

    The fit at value ``x`` is the maximum over ``start <= x`` of the minimum over ``end >= x``
    of the positive rate in ``[start, end]``.
    """
    counts = is_positive.groupby(values).agg(["sum", "size"])
    cum_positives, cum_rows = (np.r_[0, counts[name].cumsum()] for name in counts)
    fitted = np.zeros(len(counts))
    for start in range(len(counts)):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return values.map(pd.Series(fitted, counts.index))


def assert_calibration_matches_reference(spark, data_dir):
    score_log = load(data_dir, "score_log").set_index("score_id").sort_index()
    actual = (
        decisions.calibrate_probabilities(spark, data_dir)
        .toPandas()
        .set_index("score_id")
        .sort_index()
    )
    assert list(actual) == list(CALIBRATED_COLUMNS.values()) and actual.index.equals(
        score_log.index
    )
    for name, column in CALIBRATED_COLUMNS.items():
        np.testing.assert_allclose(
            actual[column],
            reference_isotonic_regression(
                score_log[PROBABILITY_COLUMNS[name]], score_log.attack == name
            ),
        )
        assert actual[column].sum() == pytest.approx((score_log.attack == name).sum())


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_mappings_minimize_squared_error(spark, request, folder):
    assert_calibration_matches_reference(spark, request.getfixturevalue(folder))


@pytest.mark.usefixtures("as_if_large")
def test_range_partitioned_pooling_matches_reference(spark, tiny_dir):
    assert_calibration_matches_reference(spark, tiny_dir)


@pytest.mark.parametrize("joined", [False, True])
def test_saved_mappings_calibrate_new_scores(spark, tmp_path, monkeypatch, joined):
    if joined:
        monkeypatch.setattr(calibration, "BROADCAST_STEPS", 0)
    training_scores = [
        (0.1, "other"),
        (0.3, "DoS"),
        (0.4, "normal"),
        (0.8, "DoS"),
        (None, "DoS"),
        (math.nan, "normal"),
    ]
    Calibration.fit(scores(spark, training_scores), f"{tmp_path}/mappings")
    new_scores_df = scores(
        spark,
        [(score, None) for score in (0.0, 0.29, 0.3, 0.79, 0.8, 1.0, None, math.nan)],
    )
    calibrated_df = Calibration.load(spark, f"{tmp_path}/mappings").transform(
        new_scores_df
    )
    assert [row.calibrated_dos for row in sorted(calibrated_df.collect())] == [
        0,
        0,
        0.5,
        0.5,
        1,
        1,
        None,
        None,
    ]
    assert joined or count_shuffles(calibrated_df) == 0


def test_calibration_fitted_on_empty_input_returns_null(spark, tmp_path):
    model = Calibration.fit(scores(spark, []), f"{tmp_path}/mappings")
    assert model.transform(scores(spark, [(0.5, None)])).first().calibrated_dos is None
