"""Training stage: fit the class-weighted forest, validate it and save it with its reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from connsift.layout import CLASS_WEIGHTS, OTHER
from connsift.operators.cleaning import missing_cells
from connsift.operators.forest import Forest, ForestSettings, TrainingSet, fit_forest
from connsift.operators.joins import repartition_small_scan, union_with_source
from connsift.operators.labels import balanced_weights
from connsift.operators.ordering import with_global_running_totals
from connsift.operators.preparation import SCALED_FEATURES, Preprocessor
from connsift.plans.prepare import PreparedData
from connsift.plans.reports import write_class_weights, write_quality_reports
from connsift.session import run_concurrently
from connsift.sources.storage import materialize_table, write_report
from connsift.sources.tables import create_small_dataframe

NUM_REPORTED_FEATURES = 20


def load_training_set(
    prepared: PreparedData,
    features: Sequence[str] | None = None,
    settings: ForestSettings = ForestSettings(),
) -> TrainingSet:
    """Load the train split, excluding class ``other``, with all prepared features or the given scaled ones."""
    return _build_training_set(
        prepared.split("train"), prepared.preprocessor, features, settings
    )


def prepare_anew(
    records: DataFrame,
    folder: str,
    settings: ForestSettings,
    features: Sequence[str] | None = None,
) -> tuple[Preprocessor, TrainingSet]:
    """Fit ``<folder>/preprocessor`` on only these unscaled records and build a training set from them."""
    preprocessor = Preprocessor.fit(records, f"{folder}/preprocessor")
    transform = partial(preprocessor.transform, keep=["conn_id", "attack"])
    return preprocessor, _build_training_set(
        records, preprocessor, features, settings, transform
    )


def _build_training_set(
    df: DataFrame,
    preprocessor: Preprocessor,
    features: Sequence[str] | None,
    settings: ForestSettings,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> TrainingSet:
    feature_names = list(features or SCALED_FEATURES)
    num_indicators = 0 if features else preprocessor.encoder.width
    return TrainingSet.build(
        df, feature_names, num_indicators, settings, SCALED_FEATURES, prepare=transform
    )


def fit_weighted(
    training: TrainingSet,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
) -> Forest:
    """Fit a forest using balanced class weights multiplied by ``class_weights``."""
    balancing_weights = balanced_weights(training.class_sizes)
    row_weights = {
        name: weight * class_weights.get(name, 0.0)
        for name, weight in balancing_weights.items()
    }
    return fit_forest(training, row_weights, folder, settings)


def out_of_bag_accuracy(predictions_df: DataFrame) -> float | None:
    """Return the accuracy of the :meth:`Forest.out_of_bag` predictions, or ``None`` if there are none."""
    return predictions_df.selectExpr("avg(int(predicted = attack))").first()[0]


def rank_feature_importances(forest: Forest, prepared: PreparedData) -> DataFrame:
    """Return the name, importance and 1-based importance rank of each of the forest's features."""
    scaled_features = forest.binning.features
    features_df = create_small_dataframe(
        prepared.spark,
        enumerate(scaled_features, start=1),
        "ordinal int, feature string",
    )
    if forest.binning.indicators:
        indicators_df = prepared.preprocessor.encoder.indicators()
        features_df = features_df.union(
            indicators_df.selectExpr(
                f"position + {len(scaled_features) + 1}", "indicator_name"
            )
        )
    importances_df = features_df.join(forest.importances(), "ordinal", "left").fillna(
        {"importance": 0.0}
    )
    # There is a one-hot indicator per category, so even the feature list may be too large for a single task.
    keyed_df = importances_df.selectExpr("*", "struct(-importance, ordinal) AS place")
    return with_global_running_totals(keyed_df, "place", {"features": "1"}).selectExpr(
        "ordinal", "feature", "importance", "int(features_through) AS importance_rank"
    )


def train_stage(
    prepared: PreparedData,
    folder: str,
    settings: ForestSettings = ForestSettings(),
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
    features: Sequence[str] | None = None,
) -> dict:
    """Train and write the ``model``, its ``validation`` predictions and reports, and return summary metrics."""
    spark = prepared.spark
    train_df = prepared.split("train")
    val_df = prepared.split("val")
    training_set = load_training_set(prepared, features, settings)

    def profile_input() -> int:
        model_features = training_set.binning.features
        missing_by_split = {
            "train": missing_cells(train_df, model_features),
            "val": missing_cells(val_df, model_features),
        }
        write_report(
            union_with_source(missing_by_split, "split"), f"{folder}/missing_cells"
        )
        write_class_weights(spark, class_weights, folder)
        return train_df.filter(col("attack") == OTHER).count()

    forest, excluded_count = run_concurrently(
        spark,
        lambda: fit_weighted(training_set, f"{folder}/model", settings, class_weights),
        profile_input,
    )
    val_predictions_df = forest.with_prediction(repartition_small_scan(val_df)).select(
        "conn_id", "attack", "predicted"
    )
    oob_predictions_df = forest.out_of_bag(
        repartition_small_scan(train_df.filter(col("attack") != OTHER))
    )

    def write_top_features() -> None:
        ranked_df = rank_feature_importances(forest, prepared).orderBy(
            "importance_rank"
        )
        write_report(ranked_df.limit(NUM_REPORTED_FEATURES), f"{folder}/top_features")

    (_, val_metrics), oob_accuracy, _ = run_concurrently(
        spark,
        lambda: write_quality_reports(
            materialize_table(val_predictions_df, f"{folder}/validation"), folder
        ),
        lambda: out_of_bag_accuracy(oob_predictions_df),
        write_top_features,
    )
    return {
        "stored_rows": val_metrics["row_count"],
        "validation_accuracy": val_metrics["accuracy"],
        "out_of_bag_accuracy": oob_accuracy,
        "offered_rows": training_set.offered_sizes,
        "fitted_rows": training_set.class_sizes,
        "rows_set_aside": excluded_count,
    }
