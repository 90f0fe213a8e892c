"""Report writers for the training and evaluation stages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from connsift.operators.metrics import (
    compute_confusion_counts,
    detection_rates,
    build_confusion_matrix,
    build_classification_report,
)
from connsift.session import run_concurrently
from connsift.sources.storage import write_report
from connsift.sources.tables import create_small_dataframe


def write_quality_reports(
    predictions_df: DataFrame, folder: str
) -> tuple[DataFrame, dict]:
    """Write the classification report, confusion matrix and detection rates from a single scan.

    Returns the confusion counts (at most one row per class pair) and a dict with the row count and accuracy.
    """
    spark = predictions_df.sparkSession
    counts_df = compute_confusion_counts(predictions_df)
    count_rows = counts_df.collect()
    confusion_df = create_small_dataframe(spark, count_rows, counts_df.schema).coalesce(
        1
    )
    run_concurrently(
        spark,
        lambda: write_report(
            build_classification_report(confusion_df), f"{folder}/classification_report"
        ),
        lambda: write_report(
            build_confusion_matrix(confusion_df), f"{folder}/confusion_matrix"
        ),
        lambda: write_report(
            detection_rates(confusion_df), f"{folder}/detection_rates"
        ),
    )
    row_count = sum(row.row_count for row in count_rows)
    correct_count = sum(
        row.row_count for row in count_rows if row.actual == row.predicted
    )
    return confusion_df, {
        "row_count": row_count,
        "accuracy": correct_count / row_count if row_count else 0.0,
    }


def write_class_weights(
    spark: SparkSession, class_weights: Mapping[str, float], folder: str
) -> None:
    """Write the weight of each class as CSV."""
    weights_df = create_small_dataframe(
        spark, class_weights.items(), "class string, weight double"
    )
    write_report(weights_df, f"{folder}/class_weights")
