"""Feature selection stage: rank the scaled features and write the splits with only the top-ranked ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from connsift.functions.expressions import quoted, text
from connsift.operators.preparation import BASE_FEATURES, with_base_features
from connsift.operators.sampling import bootstrap
from connsift.operators.scaling import MINMAX_PREFIX, ZSCORE_PREFIX
from connsift.operators.selection import (
    COMBINED_SCORE,
    NUM_SELECTED_FEATURES,
    Selector,
    compute_target_gains,
    rank_features,
)
from connsift.plans.prepare import PreparedData
from connsift.session import run_concurrently
from connsift.sources.storage import write_report
from connsift.sources.tables import create_small_dataframe


def rank_scaled_features(
    prepared: PreparedData,
    count: int = NUM_SELECTED_FEATURES,
    sample_rows: int | None = None,
    train_only: bool = False,
) -> tuple[Selector, DataFrame]:
    """Return a selector for the top ``count`` scaled features and a ranking of all 84, best first.

    Scaling does not change which rows share a value, so each feature is scored once, unscaled, for
    both of its scaled columns. All training records are used unless ``sample_rows`` sets a sample size or
    ``train_only`` excludes the validation rows to avoid leaking them into feature selection.
    """
    records_df = (
        prepared.records.filter("split = 'train'") if train_only else prepared.records
    )
    records_df = (
        records_df if sample_rows is None else bootstrap(records_df, sample_rows)
    )
    gains_df, medians = compute_target_gains(
        with_base_features(records_df), BASE_FEATURES
    )
    scores_df = gains_df.selectExpr(
        f"explode(array({text(ZSCORE_PREFIX)} || feature, {text(MINMAX_PREFIX)} || feature)) AS feature",
        *gains_df.drop("feature").columns,
        f"{COMBINED_SCORE} AS combined_score",
    )
    ranking_df = rank_features(scores_df, "combined_score").selectExpr(
        "*", f"feature_rank <= {count} AS selected"
    )
    ranking_rows = ranking_df.collect()
    fill_values = _scale_feature_values(prepared, medians)
    selector = Selector(
        {row.feature: fill_values[row.feature] for row in ranking_rows if row.selected}
    )
    return selector, create_small_dataframe(
        prepared.spark, ranking_rows, ranking_df.schema
    )


def select_stage(prepared: PreparedData, folder: str, **options) -> dict:
    """Write the ranking, the selected feature names, the selector and the reduced train and val splits.

    ``options`` are passed to :func:`rank_scaled_features`.
    """
    selector, ranking_df = rank_scaled_features(prepared, **options)
    selector.save(prepared.spark, f"{folder}/selector.json")

    def write_reduced_split(split_name: str) -> None:
        reduced_df = prepared.split(split_name).select(
            "conn_id", *selector.features, "attack"
        )
        reduced_df.write.parquet(f"{folder}/{split_name}")

    feature_names_df = ranking_df.filter("selected").select("feature")
    run_concurrently(
        prepared.spark,
        lambda: ranking_df.coalesce(1).write.parquet(f"{folder}/ranking"),
        lambda: write_report(ranking_df, f"{folder}/feature_importance"),
        lambda: write_report(
            feature_names_df, f"{folder}/selected_features", header=False
        ),
        lambda: write_reduced_split("train"),
        lambda: write_reduced_split("val"),
    )
    return {"selected_features": selector.features}


def export_selected_features(
    prepared: PreparedData, features: Sequence[str], splits: Sequence[str], folder: str
) -> None:
    """Export each split's selected features and classes as separate CSVs, plus the ordered feature names."""
    feature_names_df = create_small_dataframe(
        prepared.spark, [(name,) for name in features], "feature string"
    )
    run_concurrently(
        prepared.spark,
        lambda: write_report(
            feature_names_df, f"{folder}/selected_features", header=False
        ),
        *(
            partial(prepared.export_csv, split_name, f"{folder}/{split_name}", features)
            for split_name in splits
        ),
    )


def _scale_feature_values(
    prepared: PreparedData, feature_values: dict[str, float | None]
) -> dict[str, float | None]:
    """Apply z-score and min-max scaling to one value per feature, returning a dict keyed by scaled column."""
    scaler = prepared.preprocessor.scaler
    schema = ", ".join(f"{quoted(name)} double" for name in feature_values)
    values_df = create_small_dataframe(
        prepared.spark, [feature_values.values()], schema
    )
    return (
        values_df.selectExpr(*scaler.zscores(), *scaler.minmax_scores())
        .first()
        .asDict()
    )
