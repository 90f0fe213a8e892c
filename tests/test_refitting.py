"""Tests for cross-validation and retraining through the CLI, using small forests."""

from collections import Counter
from fractions import Fraction
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from connsift.__main__ import execute, parse_arguments
from connsift.layout import KNOWN_CLASSES
from connsift.operators.forest import Forest
from connsift.operators.ordering import compute_exact_quantile
from connsift.operators.preparation import Preprocessor
from connsift.operators.sampling import with_folds
from connsift.plans import retrain
from connsift.plans.cross_validate import read_fold_predictions
from connsift.plans.evaluate import Detector
from connsift.plans.run import Workspace
from connsift.sources.tables import create_small_dataframe
from tests.records import (
    create_arrow_table,
    make_timestamp,
    connection,
    generate_connections,
)
from tests.test_stages import read_report

CAPTURE = generate_connections(200, 1)


def command(workspace: Workspace, subcommand: str, *args: str) -> dict:
    return execute(
        workspace.spark, parse_arguments([subcommand, workspace.root, *args])
    )["stages"][0]


def write_rows(path: Path, rows: list[dict]) -> str:
    pq.write_table(create_arrow_table(rows), path)
    return str(path)


def macro_f1(actual: pd.Series, predicted: pd.Series) -> float:
    true_positives = Counter(actual[actual == predicted])
    totals = Counter([*actual, *predicted])
    return sum(
        2 * true_positives[name] / totals[name]
        for name in KNOWN_CLASSES
        if totals[name]
    ) / len(KNOWN_CLASSES)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("refitting")
    capture_path = write_rows(
        root / "capture.parquet", [*CAPTURE, connection(-1, label="unheard_of.")]
    )
    workspace = Workspace(spark, str(root / "workspace"))
    command(
        workspace,
        "prepare",
        "--parquet",
        "--training",
        capture_path,
        "--test",
        capture_path,
    )
    return workspace


def test_folds_are_stratified_balanced_and_independent_of_partitioning(spark):
    attack_expr = "CASE WHEN id < 3 THEN string(id) WHEN id < 35 THEN 'Probe' ELSE 'normal' END AS attack"
    df = spark.range(20_000).selectExpr("id AS conn_id", attack_expr)
    folds_pdf = with_folds(df, 3).toPandas()
    fold_sizes = pd.crosstab(folds_pdf.attack, folds_pdf.fold, margins=True)[[1, 2, 3]]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() == 1
    assert abs(folds_pdf.conn_id.corr(folds_pdf.fold)) < 0.03
    repartitioned_folds = (
        with_folds(df.repartition(7), 3).select("conn_id", "fold").collect()
    )
    assert dict(repartitioned_folds) == dict(zip(folds_pdf.conn_id, folds_pdf.fold))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([5, 4, None, 3, 2, 1], 4),
        ([1, 2, 3, 4, 5, 6], 5),
        ([1, 1, 1, 1, 2], 1),
        ([None], None),
    ],
)
def test_exact_quantile_rounds_rank_up(spark, values, expected):
    assert (
        compute_exact_quantile(
            create_small_dataframe(spark, zip(values), "time bigint"),
            "time",
            Fraction(4, 5),
        )
        == expected
    )


def test_cross_validation_excludes_held_out_fold_and_saves_best_model(spark, workspace):
    options = [
        "--trees",
        "8",
        "--folds",
        "2",
        "--leaf-sizes",
        "40",
        "1",
        "--class-weights",
        "DoS=2",
    ]
    summary = command(workspace, "cross-validate", *options)
    output_dir = workspace.output("cross-validate").current().folder
    predictions = read_fold_predictions(spark, output_dir).toPandas()
    assert (
        len(predictions.drop_duplicates(["leaf_rows", "conn_id"]))
        == len(predictions)
        == summary["stored_rows"]
        == 400
    )

    scores = {
        leaf_size: macro_f1(rows.attack, rows.predicted)
        for leaf_size, rows in predictions.groupby("leaf_rows")
    }
    for output_pdf in (predictions, read_report(Path(output_dir, "macro_f1"))):
        assert dict(zip(output_pdf.leaf_rows, output_pdf.macro_f1)) == pytest.approx(
            scores
        )
        assert output_pdf.chosen.equals(output_pdf.leaf_rows == 1)

    training_pdf = pd.DataFrame(CAPTURE).merge(
        predictions.query("leaf_rows == 1 and fold != 1")
    )
    scaler_stats = Preprocessor.load(
        spark, f"{output_dir}/folds/1/preprocessor"
    ).scaler.summaries["src_bytes"]
    assert scaler_stats[:2] == pytest.approx((100, training_pdf.src_bytes.mean()))
    weights = Forest.load(spark, f"{output_dir}/folds/1/leaf_1").row_weights
    assert weights["DoS"] == pytest.approx(
        2 * 100 / (training_pdf.attack.nunique() * (training_pdf.attack == "DoS").sum())
    )

    saved_detector = Detector.load(spark, output_dir)
    assert (
        saved_detector.forest.settings.min_leaf_rows,
        saved_detector.forest.settings.min_split_rows,
    ) == (1, 2)
    assert saved_detector.preprocessor.scaler.summaries["src_bytes"].value_count == 200


def test_retrain_promotes_only_when_run_completes_and_candidate_is_better(
    spark, workspace, tmp_path, monkeypatch
):
    options = [
        "--trees",
        "12",
        "--min-leaf-rows",
        "2",
        "--class-weights",
        "DoS=1",
        "Probe=1",
    ]
    expected_row_count = (
        sum(command(workspace, "train", *options)["fitted_rows"].values()) + 250
    )
    baseline_forest = workspace.detector().forest

    # The feed reuses IDs from the training capture and adds an attack type that is absent from it.
    new_attack = {"label": "spy.", "service": "tunnel", "hot": 9.0, "num_shells": 2.0}
    records = [
        record | (new_attack if i % 3 == 0 else {})
        for i, record in enumerate(generate_connections(310, 2))
    ]
    verdicts = [
        {
            "conn_id": record["conn_id"],
            "labelled_at": make_timestamp(0),
            "label": record.pop("label"),
        }
        for record in records
    ]
    verdicts_path = write_rows(tmp_path / "verdicts.parquet", verdicts)

    def run_retrain(file_name: str, minutes: list) -> dict:
        feed = [
            record | {"seen_at": make_timestamp(minute)}
            for record, minute in zip(records, minutes)
        ]
        return command(
            workspace,
            "retrain",
            "--feed",
            write_rows(tmp_path / file_name, feed * 2),
            "--verdicts",
            verdicts_path,
        )

    def raise_memory_error(*_):
        raise MemoryError

    event_minutes = [None] * 10 + list(range(300))
    with monkeypatch.context() as patch, pytest.raises(MemoryError):
        patch.setattr(retrain, "_write_comparison", raise_memory_error)
        run_retrain("stopped.parquet", event_minutes)
    assert workspace.detector().forest.folder == baseline_forest.folder

    first_run = run_retrain("first.parquet", event_minutes)
    output_dir = workspace.output("retrain").current().folder
    decisions = pd.read_parquet(f"{output_dir}/decisions")
    assert sorted(decisions.conn_id) == [record["conn_id"] for record in records[250:]]
    scores = {
        name: macro_f1(decisions.attack, decisions[f"{name}_predicted"])
        for name in ("current", "candidate")
    }
    assert dict(read_report(Path(output_dir, "macro_f1")).to_numpy()) == pytest.approx(
        scores
    )
    assert len(read_report(Path(output_dir, "detection_rates"))) == 2 * len(
        KNOWN_CLASSES
    )
    assert (
        first_run["promoted"]
        and sum(first_run["fitted_rows"].values()) == expected_row_count
    )

    active_detector = workspace.detector()
    assert (active_detector.forest.folder, active_detector.forest.settings) == (
        f"{output_dir}/model",
        baseline_forest.settings,
    )
    assert active_detector.forest.row_weights["DoS"] == pytest.approx(
        expected_row_count / (5 * first_run["fitted_rows"]["DoS"])
    )
    assert (
        active_detector.preprocessor.scaler.summaries["hot"].value_count
        == expected_row_count
    )
    assert (
        Forest.load(spark, baseline_forest.folder).node_count
        == baseline_forest.node_count
    )

    # The promoted model was trained on all of these records, so none may be used for evaluation or counted twice.
    second_run = run_retrain("second.parquet", event_minutes[:250])
    assert (
        second_run["promoted"],
        second_run["stored_rows"],
        second_run["fitted_rows"],
    ) == (False, 0, first_run["fitted_rows"])
    assert workspace.detector().forest.folder == active_detector.forest.folder
