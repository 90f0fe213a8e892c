"""Command-line interface: ``python -m connsift --help``."""

import argparse
import json
import logging
import math
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from connsift.functions.decisions import Thresholds
from connsift.layout import CLASS_WEIGHTS
from connsift.operators.forest import ForestSettings
from connsift.operators.selection import NUM_SELECTED_FEATURES
from connsift.plans.cross_validate import NUM_FOLDS, LEAF_SIZES
from connsift.plans.prepare import SPLITS, PrepareSettings
from connsift.plans.run import Stage, Workspace, prepare_from_lines, prepare_from_tables
from connsift.plans.select import export_selected_features
from connsift.session import build_session
from connsift.sources.raw_files import read_lines
from connsift.sources.tables import default_attack_classes


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "workspace", help="the folder that holds the output of every stage"
    )

    prepare = argparse.ArgumentParser(add_help=False)
    prepare.add_argument(
        "--training", required=True, nargs="+", help="the capture to learn from"
    )
    prepare.add_argument(
        "--test", required=True, nargs="+", help="the capture to evaluate on"
    )
    prepare.add_argument(
        "--parquet",
        action="store_true",
        help="the captures are tables, not record files",
    )
    prepare.add_argument(
        "--classes",
        help="a Parquet table of label and attack, instead of the built-in one",
    )
    prepare.add_argument(
        "--fit-on-train-only",
        action="store_true",
        help="keep val rows out of statistics",
    )
    prepare.add_argument(
        "--freeze-ranges",
        action="store_true",
        help="scale the test set by training ranges",
    )

    select = argparse.ArgumentParser(add_help=False)
    select.add_argument(
        "--count", type=int, default=NUM_SELECTED_FEATURES, help="the features to keep"
    )
    select.add_argument(
        "--sample-rows", type=int, help="score a stratified sample of this size"
    )
    select.add_argument(
        "--train-only", action="store_true", help="keep val rows out of the scores"
    )

    forest = argparse.ArgumentParser(add_help=False)
    forest.add_argument("--trees", type=int, default=ForestSettings.trees)
    forest.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    forest.add_argument(
        "--max-rows",
        type=int,
        default=ForestSettings.max_rows,
        help="the most rows to fit on",
    )
    forest.add_argument(
        "--bins",
        type=int,
        default=ForestSettings.bins,
        help="the most bins of a feature",
    )
    forest.add_argument(
        "--class-weights",
        type=_parse_class_weight,
        nargs="+",
        default=[],
        metavar="CLASS=WEIGHT",
    )

    train = argparse.ArgumentParser(add_help=False, parents=[forest])
    train.add_argument(
        "--min-leaf-rows", type=int, default=ForestSettings.min_leaf_rows
    )
    train.add_argument(
        "--min-split-rows", type=int, default=ForestSettings.min_split_rows
    )
    train.add_argument(
        "--selected-only",
        action="store_true",
        help="use only the features that select chose",
    )

    cross_validate = argparse.ArgumentParser(add_help=False, parents=[forest])
    cross_validate.add_argument(
        "--leaf-sizes", type=int, nargs="+", default=LEAF_SIZES, help="the sizes to try"
    )
    cross_validate.add_argument("--folds", type=int, default=NUM_FOLDS)

    retrain = argparse.ArgumentParser(add_help=False)
    retrain.add_argument(
        "--feed",
        required=True,
        nargs="+",
        help="Parquet connections with conn_id and seen_at",
    )
    retrain.add_argument(
        "--verdicts",
        required=True,
        nargs="+",
        help="Parquet conn_id, labelled_at and label",
    )

    evaluate = argparse.ArgumentParser(add_help=False)
    evaluate.add_argument("--dos-threshold", type=float, default=Thresholds.dos)
    evaluate.add_argument("--probe-threshold", type=float, default=Thresholds.probe)

    export = argparse.ArgumentParser(add_help=False)
    export.add_argument("target", help="a new folder for the CSV files")
    export.add_argument(
        "--selected-only",
        action="store_true",
        help="only the features that select chose",
    )

    parser = argparse.ArgumentParser(
        prog="connsift", description="Train and evaluate an attack detector."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, parent_parsers, help_text in (
        (
            "run",
            [prepare, train, evaluate],
            "prepare and train unless already done, then evaluate",
        ),
        ("prepare", [prepare], "filter, scale, encode and split the captures"),
        ("select", [select], "rank the prepared features by information gain"),
        ("train", [train], "fit and validate the forest"),
        ("evaluate", [evaluate], "score the test set and write the reports"),
        (
            "cross-validate",
            [cross_validate],
            "choose the leaf size by stratified cross-validation",
        ),
        (
            "retrain",
            [retrain],
            "refit with judged traffic, and put the result to use if it is better",
        ),
        (
            "export",
            [export],
            "write the prepared sets as CSV, features and classes apart",
        ),
    ):
        subparsers.add_parser(name, parents=[common, *parent_parsers], help=help_text)
    return parser.parse_args(argv)


def _parse_class_weight(argument: str) -> tuple[str, float]:
    name, _, weight = argument.partition("=")
    if name not in CLASS_WEIGHTS or not 0 < float(weight) < math.inf:
        raise argparse.ArgumentTypeError(
            f"expected one of {list(CLASS_WEIGHTS)}, '=' and a positive number"
        )
    return name, float(weight)


def execute(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a command and return its summary."""
    workspace = Workspace(spark, options.workspace)
    if options.command == "export":
        output_dirs = {name: f"{options.target}/{name}" for name in SPLITS}
        if options.selected_only:
            export_selected_features(
                workspace.prepared(),
                workspace.selected_features(),
                SPLITS,
                options.target,
            )
        else:
            for name, output_dir in output_dirs.items():
                workspace.prepared().export_csv(name, output_dir)
        return output_dirs
    builders = {
        "prepare": _prepare,
        "select": _select,
        "train": _train,
        "evaluate": _evaluate,
        "cross-validate": _cross_validate,
        "retrain": _retrain,
    }
    stage_names = (
        ["prepare", "train", "evaluate"]
        if options.command == "run"
        else [options.command]
    )
    return workspace.run(
        {name: builders[name](workspace, options) for name in stage_names}
    )


def _prepare(workspace: Workspace, options: argparse.Namespace) -> Stage:
    spark = workspace.spark
    classes_df = (
        spark.read.parquet(options.classes)
        if options.classes
        else default_attack_classes(spark)
    )
    settings = PrepareSettings(options.fit_on_train_only, options.freeze_ranges)
    input_paths = (options.training, options.test)
    if options.parquet:
        stage = prepare_from_tables(
            *(spark.read.parquet(*paths) for paths in input_paths), classes_df, settings
        )
    else:
        stage = prepare_from_lines(
            *(read_lines(spark, paths) for paths in input_paths), classes_df, settings
        )
    return stage.noting(
        training=options.training, test=options.test, classes=options.classes
    )


def _select(workspace: Workspace, options: argparse.Namespace) -> Stage:
    return workspace.selection(
        count=options.count,
        sample_rows=options.sample_rows,
        train_only=options.train_only,
    )


def _train(workspace: Workspace, options: argparse.Namespace) -> Stage:
    features = workspace.selected_features() if options.selected_only else None
    return workspace.training(**_forest_options(options), features=features)


def _cross_validate(workspace: Workspace, options: argparse.Namespace) -> Stage:
    return workspace.cross_validation(
        **_forest_options(options), leaf_sizes=options.leaf_sizes, folds=options.folds
    )


def _forest_options(options: argparse.Namespace) -> dict:
    kwargs = {
        field.name: getattr(options, field.name)
        for field in fields(ForestSettings)
        if field.name in options
    }
    return {
        "settings": ForestSettings(**kwargs),
        "class_weights": CLASS_WEIGHTS | dict(options.class_weights),
    }


def _retrain(workspace: Workspace, options: argparse.Namespace) -> Stage:
    return workspace.retraining(
        *(
            workspace.spark.read.parquet(*paths)
            for paths in (options.feed, options.verdicts)
        )
    )


def _evaluate(workspace: Workspace, options: argparse.Namespace) -> Stage:
    return workspace.evaluation(
        Thresholds(options.dos_threshold, options.probe_threshold)
    )


def main() -> None:
    options = parse_arguments()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("connsift").setLevel(logging.INFO)
    with build_session() as spark:
        print(json.dumps(execute(spark, options), indent=2))


if __name__ == "__main__":
    main()
