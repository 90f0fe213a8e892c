"""Test the CSV export of the training and validation sets after feature selection."""

from pathlib import Path

import numpy as np
import pandas as pd

from connsift.layout import NUMERIC_FEATURES
from connsift.operators.preparation import BASE_FEATURES, SCALED_FEATURES
from connsift.queries import gains
from connsift.queries.inputs_sql import FLAGS, usable
from tests.comparison import run_sql
from tests.test_brute_force import gain


def read_csv_parts(csv_dir: Path, **options) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part, **options) for part in sorted(csv_dir.glob("*.csv"))
    )


def combined_score(values: pd.Series, attack: pd.Series) -> float:
    imputed = values.fillna(values.median() if values.count() else 0).tolist()
    overall_gain, dos_gain, probe_gain = (
        gain(imputed, target.tolist())
        for target in (attack, attack == "DoS", attack == "Probe")
    )
    return (
        (overall_gain * (dos_gain + 0.001) * (probe_gain + 0.001)) ** 0.5
        if overall_gain >= 1e-9
        else 0
    )


def scaled(values: pd.Series, feature_name: str) -> pd.Series:
    if values.nunique() <= 1:
        return values * 0
    if feature_name.startswith("z_"):
        return (values - values.mean()) / values.std(ddof=0)
    return (values - values.min()) / (values.max() - values.min())


def test_features_are_ranked_on_train_split_and_exported_with_labels(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("connsift.queries.inputs.new_folder", lambda *_: str(tmp_path))
    result = (
        gains.export_selected_sets(spark, awkward_dir)
        .toPandas()
        .set_index("conn_id")
        .sort_index()
    )
    sql = f"SELECT conn_id, attack, {', '.join(NUMERIC_FEATURES)}, {FLAGS} FROM {usable('training_connections')}"
    records = run_sql(awkward_dir, sql).to_pandas().set_index("conn_id").sort_index()
    assert result.attack.equals(records.attack)

    train = records[result.split == "train"]
    scores = {
        name: round(combined_score(train[name], train.attack), 9)
        for name in BASE_FEATURES
    }
    top_features = sorted(
        SCALED_FEATURES, key=lambda name: (-scores[SCALED_FEATURES[name]], name)
    )[:25]
    assert {tuple(names) for names in result.selected_features} == {tuple(top_features)}
    assert (
        read_csv_parts(tmp_path / "export/selected_features", header=None)[0].tolist()
        == top_features
    )

    expected = pd.DataFrame(
        {name: scaled(records[SCALED_FEATURES[name]], name) for name in top_features}
    )
    np.testing.assert_allclose(
        np.array(result.selected_values.tolist(), float), expected, atol=1e-12
    )
    for split, rows in result.groupby("split"):
        features = read_csv_parts(tmp_path / "export" / split / "features")
        assert list(features) == top_features
        np.testing.assert_allclose(features, expected.loc[rows.index], atol=1e-12)
        assert (
            read_csv_parts(tmp_path / "export" / split / "classes").attack.tolist()
            == rows.attack.tolist()
        )
