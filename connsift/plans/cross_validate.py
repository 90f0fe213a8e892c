"""The cross-validation stage: tune the forest's minimum leaf size, then refit on all records."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from connsift.functions.entropy import RANK_DECIMALS
from connsift.functions.expressions import array_of
from connsift.layout import CLASS_WEIGHTS, OTHER
from connsift.operators.forest import ForestSettings, with_predictions
from connsift.operators.joins import join_lookup, repartition_small_scan
from connsift.operators.metrics import compute_confusion_counts, macro_f1
from connsift.operators.sampling import with_folds
from connsift.plans.reports import write_class_weights
from connsift.plans.train import fit_weighted, prepare_anew
from connsift.session import run_concurrently
from connsift.sources.storage import release, snapshot, materialize_table, write_report
from connsift.sources.tables import create_small_dataframe

LEAF_SIZES = (2, 5, 20)
NUM_FOLDS = 3


def cross_validate_stage(
    records_df: DataFrame,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
    leaf_sizes: Sequence[int] = LEAF_SIZES,
    folds: int = NUM_FOLDS,
) -> dict:
    """Run k-fold cross-validation for each leaf size and save a detector trained with the best one.

    ``records_df`` must hold valid, unscaled records with an ``attack`` column. Class ``other`` is excluded,
    and at least two records must remain. Scaling, categories, medians and balancing weights are refitted
    with each fold held out. The minimum split size is twice the leaf size. The size with the highest
    macro F1 over all folds is selected; ties go to the largest, which gives the smallest model. Load the
    result from ``output_dir`` with ``Detector.load``.
    """
    if not leaf_sizes:
        raise ValueError("there must be a leaf size to try")
    spark = records_df.sparkSession
    param_grid = {
        size: replace(settings, min_leaf_rows=size, min_split_rows=2 * size)
        for size in sorted(leaf_sizes)
    }
    folds_df = snapshot(
        with_folds(records_df.filter(col("attack") != OTHER), folds, seed=settings.seed)
    )

    def run_fold(fold: int) -> None:
        fold_dir = f"{output_dir}/folds/{fold}"
        preprocessor, training_set = prepare_anew(
            folds_df.filter(f"fold != {fold}"), fold_dir, settings
        )
        held_out_df = preprocessor.transform(
            repartition_small_scan(folds_df.filter(f"fold = {fold}")),
            ["conn_id", "attack"],
        )
        forests = {
            f"by_{size}": fit_weighted(
                training_set, f"{fold_dir}/leaf_{size}", trial_settings, class_weights
            )
            for size, trial_settings in param_grid.items()
        }
        held_out_df = with_predictions(held_out_df, forests)
        predictions_expr = array_of(
            f"struct({size} AS leaf_rows, by_{size} AS predicted)"
            for size in param_grid
        )
        held_out_df.selectExpr(
            "conn_id", "attack", f"inline({predictions_expr})"
        ).write.parquet(f"{output_dir}/predictions/fold={fold}")
        release(training_set.rows)

    (_, full_training_set), *_ = run_concurrently(
        spark,
        partial(prepare_anew, folds_df, output_dir, settings),
        *(partial(run_fold, fold + 1) for fold in range(folds)),
    )
    scores = macro_f1(
        compute_confusion_counts(
            spark.read.parquet(f"{output_dir}/predictions"), ["leaf_rows"]
        ),
        "leaf_rows",
    )
    best_leaf_size = max(
        param_grid, key=lambda size: (round(scores[size], RANK_DECIMALS), size)
    )
    fit_weighted(
        full_training_set,
        f"{output_dir}/model",
        param_grid[best_leaf_size],
        class_weights,
    )
    release(folds_df, full_training_set.rows)

    report_rows = [(size, scores[size], size == best_leaf_size) for size in param_grid]
    report_df = create_small_dataframe(
        spark, report_rows, "leaf_rows int, macro_f1 double, chosen boolean"
    )
    write_report(
        materialize_table(report_df.coalesce(1), f"{output_dir}/scores"),
        f"{output_dir}/macro_f1",
    )
    write_class_weights(spark, class_weights, output_dir)
    return {
        "stored_rows": sum(full_training_set.offered_sizes.values()) * len(param_grid),
        "leaf_rows": best_leaf_size,
        "macro_f1": scores[best_leaf_size],
        "offered_rows": full_training_set.offered_sizes,
        "fitted_rows": full_training_set.class_sizes,
    }


def read_fold_predictions(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the out-of-fold predictions per leaf size and record, joined with each leaf size's score."""
    predictions_df, scores_df = (
        spark.read.parquet(f"{stage_dir}/{name}") for name in ("predictions", "scores")
    )
    joined_df = join_lookup(predictions_df, scores_df, ["leaf_rows"])
    return joined_df.select(
        "leaf_rows", "conn_id", "attack", "fold", "predicted", "macro_f1", "chosen"
    )
