"""End-to-end tests for the pipeline stages and CLI, using a small random forest."""

import gzip
import json
import random
from pathlib import Path

import pandas as pd
import pytest

from connsift.__main__ import execute, parse_arguments
from connsift.layout import ATTACK_NAMES, CLASS_WEIGHTS
from connsift.operators import ordering
from connsift.operators.forest import Forest
from connsift.operators.preparation import SCALED_FEATURES
from connsift.plans.ingest import read_quarantined_lines
from connsift.plans.prepare import PreparedData, PrepareSettings, prepare_stage
from connsift.plans.run import Workspace
from connsift.session import session_settings
from tests.records import connection, create_dataframe, line, generate_connections
from tests.test_brute_force import gain


def read_report(report_dir: Path, **options) -> pd.DataFrame:
    (part_file,) = report_dir.glob("*.csv")
    return pd.read_csv(part_file, **options)


def output(root: Path, stage: str) -> Path:
    return root / "workspace" / stage / "version=00000001"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("run")
    unknown_lines = [line(label="new_attack.")] * 5
    (root_dir / "fit").write_text(
        "\n".join(
            [*(line(**r) for r in generate_connections(495, 1)), *unknown_lines, "junk"]
        )
    )
    test_lines = [
        *(line(**record) for record in generate_connections(299, 2)),
        line(src_bytes=9999, service="unseen"),
    ]
    (root_dir / "full.gz").write_bytes(gzip.compress("\n".join(test_lines).encode()))
    return root_dir


@pytest.fixture(scope="module")
def command(spark, root):
    return lambda name, *options: execute(
        spark, parse_arguments([name, f"{root}/workspace", *options])
    )


@pytest.fixture(scope="module")
def run_options(root):
    return ["--training", f"{root}/fit", "--test", f"{root}/full.gz", "--trees", "20"]


@pytest.fixture(scope="module")
def first_run(command, run_options):
    return command("run", *run_options)


def test_run_records_stage_metadata(first_run):
    prepare, train, evaluate = first_run["stages"]
    assert [
        (s["stage"], s["outcome"], s["stored_rows"]) for s in (prepare, train, evaluate)
    ] == [
        ("prepare", "ran", 800),
        ("train", "ran", 100),
        ("evaluate", "ran", 300),
    ]
    assert (sum(train["fitted_rows"].values()), train["rows_set_aside"]) == (396, 4)
    assert (
        min(
            train["validation_accuracy"],
            train["out_of_bag_accuracy"],
            evaluate["accuracy"],
        )
        > 0.8
    )
    assert first_run["started_at"] <= first_run["ended_at"]


@pytest.mark.usefixtures("first_run")
def test_prepare_writes_datasets_and_metadata(spark, root):
    prepare_dir = output(root, "prepare")
    training_pdf = pd.read_parquet(prepare_dir / "training")
    test_pdf = pd.read_parquet(prepare_dir / "test")
    assert list(test_pdf.columns) == [
        "conn_id",
        "attack",
        *SCALED_FEATURES,
        "active_positions",
    ]
    assert (
        training_pdf.z_count.mean(),
        training_pdf.z_count.std(ddof=0),
    ) == pytest.approx((0, 1))
    assert (test_pdf.mm_src_bytes.min(), test_pdf.mm_src_bytes.max()) == (0, 1)
    assert test_pdf.active_positions.map(len).value_counts().to_dict() == {3: 299, 2: 1}
    assert len(pd.read_parquet(prepare_dir / "feature_order")) == 84 + 6
    assert len(json.loads((prepare_dir / "rule_flags.json").read_text())) == 4
    assert [
        row.raw_line
        for row in read_quarantined_lines(
            spark, f"{prepare_dir}/ingested_training"
        ).collect()
    ] == ["junk"]
    label_to_class = {
        row.label: row.attack
        for row in spark.read.json(f"{prepare_dir}/attack_classes").collect()
    }
    assert label_to_class == {
        label: attack for attack, labels in ATTACK_NAMES.items() for label in labels
    }
    assert (len(label_to_class), label_to_class["smurf."]) == (39, "DoS")


def test_train_and_evaluate_write_reports(root, first_run):
    train_dir = output(root, "train")
    evaluate_dir = output(root, "evaluate")
    assert dict(read_report(train_dir / "class_weights").to_numpy()) == CLASS_WEIGHTS
    assert read_report(train_dir / "top_features").importance_rank.tolist() == list(
        range(1, 21)
    )
    assert read_report(train_dir / "missing_cells").missing_cells.sum() == 0
    assert read_report(train_dir / "confusion_matrix").row_count.sum() == 100

    summary = json.loads((evaluate_dir / "evaluation.json").read_text())
    accuracy_row = (
        read_report(evaluate_dir / "classification_report")
        .set_index("entry")
        .loc["accuracy"]
    )
    assert (summary["dos_threshold"], summary["probe_threshold"]) == (0.3, 0.3)
    assert (accuracy_row.recall, accuracy_row.support) == pytest.approx(
        (first_run["stages"][2]["accuracy"], 300)
    )
    assert len(read_report(evaluate_dir / "detection_rates")) == 5


@pytest.mark.usefixtures("first_run")
def test_rerun_only_evaluates_and_leaves_upstream_outputs_unchanged(
    spark, root, command, run_options
):
    def get_mtimes():
        files = [
            *output(root, "prepare").parent.rglob("*"),
            *output(root, "train").parent.rglob("*"),
        ]
        return {path: path.stat().st_mtime_ns for path in files}

    mtimes_before = get_mtimes()
    second_run = command("run", *run_options, "--dos-threshold", "0")
    assert [stage["outcome"] for stage in second_run["stages"]] == [
        "skipped",
        "skipped",
        "ran",
    ]
    assert [stage["ignored_changes"] for stage in second_run["stages"][:2]] == [[], []]
    assert get_mtimes() == mtimes_before
    assert {
        row.predicted
        for row in Workspace(spark, f"{root}/workspace").decisions().collect()
    } == {"DoS"}


@pytest.mark.usefixtures("first_run")
def test_run_warns_about_ignored_changes(root, command, run_options, caplog):
    run = command("run", *run_options, "--test", f"{root}/fit", "--trees", "30")
    assert [stage["ignored_changes"] for stage in run["stages"][:2]] == [
        ["test", "test_bytes"],
        ["trees"],
    ]
    assert "stage train is skipped although ['trees'] changed" in caplog.text


@pytest.mark.usefixtures("first_run")
def test_select_writes_selected_features_and_reduced_datasets(root, command):
    selected_features = command("select", "--count", "5", "--sample-rows", "400")[
        "stages"
    ][0]["selected_features"]
    select_dir = output(root, "select")
    assert (
        read_report(select_dir / "feature_importance").feature.tolist()[:5]
        == selected_features
    )
    assert (
        read_report(select_dir / "selected_features", header=None)[0].tolist()
        == selected_features
    )
    assert [
        entry["feature"]
        for entry in json.loads((select_dir / "selector.json").read_text())
    ] == selected_features
    for split, row_count in (("train", 400), ("val", 100)):
        reduced_pdf = pd.read_parquet(select_dir / split)
        assert (list(reduced_pdf.columns), len(reduced_pdf)) == (
            ["conn_id", *selected_features, "attack"],
            row_count,
        )
    command("export", f"{root}/reduced", "--selected-only")
    assert (
        read_report(root / "reduced/val/features").columns.tolist() == selected_features
    )


@pytest.mark.usefixtures("first_run")
def test_export_expands_one_hot_columns(root, command):
    command("export", f"{root}/csv")
    features_pdf = read_report(root / "csv/val/features")
    assert features_pdf.shape == (100, 90)
    assert (
        features_pdf[
            ["service_dns", "service_http", "service_shell", "service_smtp"]
        ].sum(axis=1)
        == 1
    ).all()
    assert read_report(root / "csv/val/classes").columns.tolist() == ["attack"]


def test_stages_apply_tuning_options_and_reject_stale_feature_selection(
    spark, root, tmp_path
):
    def run_stage(name, *options):
        return execute(spark, parse_arguments([name, str(tmp_path), *options]))[
            "stages"
        ][0]

    workspace = Workspace(spark, str(tmp_path))
    run_stage("prepare", "--training", f"{root}/fit", "--test", f"{root}/full.gz")
    run_stage("select", "--train-only", "--count", "6")
    train_pdf = workspace.prepared().records.where("split = 'train'").toPandas()
    gains = (
        pd.read_parquet(tmp_path / "select/version=00000001/ranking")
        .set_index("feature")
        .information_gain
    )
    assert gains["z_count"] == pytest.approx(
        gain(train_pdf["count"], train_pdf.attack.tolist())
    )

    options = "--trees 3 --min-leaf-rows 7 --min-split-rows 30 --max-rows 200 --bins 16 --class-weights DoS=2.5"
    summary = run_stage("train", "--selected-only", *options.split())
    forest = Forest.load(spark, workspace.model_folder())
    assert [
        sum(summary[name].values()) for name in ("offered_rows", "fitted_rows")
    ] == [396, 200]
    assert (
        forest.settings.min_leaf_rows,
        forest.settings.min_split_rows,
        summary["stored_rows"],
    ) == (7, 30, 100)
    assert len(forest.binning.edges) == 6 and max(map(len, forest.binning.edges)) < 16
    assert forest.row_weights["DoS"] == pytest.approx(
        2.5 * 200 / (5 * summary["fitted_rows"]["DoS"])
    )

    workspace.run({"prepare": lambda _: {}})
    with pytest.raises(RuntimeError, match="select again"):
        run_stage("train", "--selected-only")
    with pytest.raises(SystemExit):
        run_stage("train", "--class-weights", "Dos=2")


def test_results_are_independent_of_input_order_compression_and_partitioning(
    spark, tmp_path, monkeypatch
):
    lines = [line(**record) for record in generate_connections(200, 3)] + [line()] * 100
    (tmp_path / "packed.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    random.Random(0).shuffle(lines)
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain/a").write_text("\n".join(lines[:120]))
    (tmp_path / "plain/b").write_text("\n".join(lines[120:]))

    def run_pipeline(input_path: Path) -> tuple:
        args = [
            "run",
            f"{input_path}-run",
            "--training",
            str(input_path),
            "--test",
            str(input_path),
            "--trees",
            "4",
        ]
        execute(spark, parse_arguments(args))
        workspace = Workspace(spark, f"{input_path}-run")
        return set(workspace.prepared().records.drop("file_name").collect()), set(
            workspace.decisions().collect()
        )

    records, predictions = run_pipeline(tmp_path / "packed.gz")
    assert len({row.conn_id for row in records}) == len(predictions) == 300
    monkeypatch.setattr(ordering, "COPIES_PER_RUN", 7)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert run_pipeline(tmp_path / "plain") == (records, predictions)


def test_prepared_features_match_hand_computed_values(spark, attack_classes, tmp_path):
    training_rows = [
        connection(conn_id, count=value)
        for conn_id, value in enumerate([1.0, 1.0, 5.0, 5.0])
    ]
    test_rows = [
        connection(1, count=9.0, service="ftp"),
        connection(2, count=7.0, dst_bytes=2e6),
    ]
    prepare_stage(
        create_dataframe(spark, training_rows),
        create_dataframe(spark, test_rows),
        attack_classes,
        str(tmp_path),
    )
    prepared = PreparedData(spark, str(tmp_path))

    def collect_features(df):
        return [
            (r.z_count, r.mm_count, r.z_high_traffic, r.active_positions)
            for r in sorted(df.collect())
        ]

    # The training counts have mean 3 and standard deviation 2; the test set is min-max scaled using its own range.
    assert (
        collect_features(prepared.training)
        == [(-1, 0, 0, [0, 1, 2])] * 2 + [(1, 1, 0, [0, 1, 2])] * 2
    )
    assert collect_features(prepared.split("test")) == [
        (3, 1, 0, [0, 2]),
        (2, 0, 1, [0, 1, 2]),
    ]


def test_scaler_supports_train_only_fit_and_frozen_ranges(
    spark, attack_classes, tmp_path
):
    training_df = create_dataframe(spark, generate_connections(50, 1))
    test_df = create_dataframe(spark, [connection(src_bytes=1e5)]).drop("hot")
    settings = PrepareSettings(fit_on_train_only=True, freeze_ranges=True)
    summary = prepare_stage(
        training_df, test_df, attack_classes, str(tmp_path), settings
    )
    prepared = PreparedData(spark, str(tmp_path))
    assert summary["added_test_features"] == ["hot"]
    assert prepared.preprocessor.scaler.summaries["count"].value_count == 40
    assert prepared.split("test").first().mm_src_bytes > 1


def test_prepare_raises_when_no_rows_are_valid(spark, attack_classes, tmp_path):
    with pytest.raises(ValueError, match="no usable rows"):
        prepare_stage(
            create_dataframe(spark, [connection(protocol_type="icmp")]),
            None,
            attack_classes,
            str(tmp_path),
        )


def test_failed_stage_aborts_run_and_is_retried_on_next_run(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    stages = dict.fromkeys(
        ("prepare", "train", "evaluate"), lambda _: {"stored_rows": 1}
    )

    def fail_after_partial_write(output_dir):
        Path(output_dir, "model").mkdir(parents=True)
        raise MemoryError

    def get_outcomes(run):
        return [stage["outcome"] for stage in run["stages"]]

    with pytest.raises(MemoryError):
        workspace.run({**stages, "train": fail_after_partial_write})
    assert get_outcomes(workspace.last_run()) == ["ran", "stopped"]
    assert get_outcomes(workspace.run(stages)) == ["skipped", "ran", "ran"]
    assert get_outcomes(workspace.run(stages, force=True)) == ["ran", "ran", "ran"]

    workspace.run({"prepare": stages["prepare"]})
    with pytest.raises(RuntimeError, match="train again"):
        workspace.model_folder()
    assert get_outcomes(workspace.run(stages)) == ["skipped", "ran", "ran"]
