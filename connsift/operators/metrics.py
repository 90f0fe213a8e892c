"""Classification metrics, all derived from confusion counts that are aggregated once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from connsift.functions.expressions import array_of, ratio, text
from connsift.layout import KNOWN_CLASSES

DETECTION_RATE = f"{ratio('true_positives', 'support')} AS detection_rate"
FALSE_ALARM_RATE = (
    f"{ratio('false_positives', 'row_count - support')} AS false_alarm_rate"
)
PRECISION = (
    f"{ratio('true_positives', 'true_positives + false_positives')} AS precision"
)
F1 = (
    f"{ratio('2 * true_positives', 'true_positives + false_positives + support')} AS f1"
)
DETECTION_COLUMNS = (
    "attack",
    "support",
    "true_positives",
    "false_positives",
    "detection_rate",
    "false_alarm_rate",
)


def compute_confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``row_count`` for each pair of ``actual`` class (from ``attack``) and ``predicted`` class."""
    grouped = predictions_df.groupBy(
        *group_cols, col("attack").alias("actual"), "predicted"
    )
    return grouped.agg(count("*").alias("row_count"))


def build_confusion_matrix(confusion_df: DataFrame) -> DataFrame:
    """Build the confusion matrix over the observed classes, including zero counts and class indexes."""
    return (
        _collect_confusion_matrices(confusion_df)
        .selectExpr("*", "posexplode(classes) AS (actual_index, actual)")
        .selectExpr("*", "posexplode(classes) AS (predicted_index, predicted)")
        .selectExpr(
            "actual",
            "predicted",
            "actual_index",
            "predicted_index",
            f"{_conditional_count_sql('cell.actual = actual AND cell.predicted = predicted')} AS row_count",
        )
    )


def compute_class_metrics(
    confusion_df: DataFrame,
    group_cols: Sequence[str] = (),
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Compute TP, FP, FN and TN counts and the derived rates per group and class (``attack``).

    Reports the given ``classes``, defaulting to all observed actual or predicted classes.
    """
    counts_df = (
        _collect_confusion_matrices(confusion_df, group_cols, classes)
        .selectExpr("*", "explode(classes) AS attack")
        .selectExpr(
            *group_cols,
            "attack",
            f"{_conditional_count_sql('true')} AS row_count",
            f"{_conditional_count_sql('cell.actual = attack')} AS support",
            f"{_conditional_count_sql('cell.actual = attack AND cell.predicted = attack')} AS true_positives",
            f"{_conditional_count_sql('cell.actual != attack AND cell.predicted = attack')} AS false_positives",
        )
    )
    return counts_df.selectExpr(
        "*",
        "support - true_positives AS false_negatives",
        "row_count - support - false_positives AS true_negatives",
        DETECTION_RATE,
        FALSE_ALARM_RATE,
        PRECISION,
        F1,
    )


def macro_f1(confusion_df: DataFrame, model_col: str) -> dict:
    """Collect each model's mean F1 over all five known classes. ``model_col`` should have low cardinality."""
    return dict(
        sorted(
            compute_class_metrics(confusion_df, [model_col], KNOWN_CLASSES)
            .groupBy(model_col)
            .avg("f1")
            .collect()
        )
    )


def detection_rates(confusion_df: DataFrame) -> DataFrame:
    """Compute the detection and false-alarm rates of each observed class, with the underlying counts."""
    return compute_class_metrics(confusion_df).select(
        "attack",
        "true_positives",
        "false_negatives",
        "false_positives",
        "true_negatives",
        "detection_rate",
        "false_alarm_rate",
    )


def build_classification_report(confusion_df: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and macro and weighted averages."""
    class_metrics_df = compute_class_metrics(confusion_df).withColumnRenamed(
        "detection_rate", "recall"
    )

    def build_summary_sql(entry: str, template: str) -> str:
        metric_exprs = (
            f"{template.format(name)} AS {name}"
            for name in ("precision", "recall", "f1")
        )
        support_sql = "coalesce(sum(support), 0L) AS support"
        return (
            f"struct({text(entry)} AS entry, {', '.join(metric_exprs)}, {support_sql})"
        )

    summary_structs = [
        build_summary_sql("accuracy", ratio("sum(true_positives)", "sum(support)")),
        build_summary_sql("macro avg", ratio("sum({})", "count(*)")),
        build_summary_sql("weighted avg", ratio("sum({} * support)", "sum(support)")),
    ]
    class_entries_sql = "sort_array(collect_list(struct(attack AS entry, precision, recall, f1, support)))"
    report_df = class_metrics_df.selectExpr(
        f"concat({class_entries_sql}, {array_of(summary_structs)}) AS entries"
    )
    return report_df.selectExpr("inline(entries)")


def _collect_confusion_matrices(
    confusion_df: DataFrame,
    group_cols: Sequence[str] = (),
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per group with arrays of its ``cells`` (at most one per class pair) and ``classes``."""
    matrices_df = confusion_df.groupBy(*group_cols).agg(
        expr("collect_list(struct(actual, predicted, row_count)) AS cells")
    )
    observed_classes_sql = "sort_array(array_union(cells.actual, cells.predicted))"
    return matrices_df.selectExpr(
        "*",
        f"{array_of(map(text, classes)) if classes else observed_classes_sql} AS classes",
    )


def _conditional_count_sql(condition: str) -> str:
    return f"aggregate(cells, 0L, (total, cell) -> total + IF({condition}, cell.row_count, 0L))"
