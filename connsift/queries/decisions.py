"""Jobs that classify logged probabilities, evaluate the predictions and tune decision thresholds."""

from pyspark.sql import DataFrame, SparkSession

from connsift.layout import KNOWN_CLASSES, NORMAL
from connsift.operators import metrics, profiles, thresholds
from connsift.operators.calibration import CALIBRATED_COLUMNS, Calibration
from connsift.plans.evaluate import write_decision_reports
from connsift.queries.inputs import (
    TRAINING,
    read_labelled_records,
    read_logged_decisions,
)
from connsift.sources.storage import new_folder
from connsift.sources.tables import read_table


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the argmax class, thresholded prediction and matching rule branch for each logged score."""
    decisions_df = thresholds.with_decisions(read_table(spark, data_dir, "score_log"))
    return decisions_df.select("score_id", "top_class", "predicted", "decided_by")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by actual and predicted class, including pairs with a zero count."""
    return metrics.build_confusion_matrix(
        metrics.compute_confusion_counts(read_logged_decisions(spark, data_dir))
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(read_logged_decisions(spark, data_dir))
    )


def evaluate_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write evaluation reports for the logged scores and return per-class detection and false alarm rates."""
    output_dir = new_folder(spark, "evaluate_logged_scores")
    confusion_df, _ = write_decision_reports(
        read_logged_decisions(spark, data_dir), output_dir
    )
    return metrics.detection_rates(confusion_df)


def threshold_rule_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-class detections and false alarms under the lowered thresholds with the argmax baseline."""
    return thresholds.compare_rule_to_argmax(read_logged_decisions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, detection and false alarm rates over a grid of DoS and Probe thresholds in 5% steps."""
    return thresholds.sweep_thresholds(
        read_labelled_records(spark, data_dir, "score_log")
    )


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the DoS and Probe thresholds by coordinate ascent from 30% until macro F1 stops improving."""
    return thresholds.optimize_thresholds(
        read_labelled_records(spark, data_dir, "score_log")
    )


def detection_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's ROC curve, using every distinct probability as a threshold."""
    return thresholds.compute_detection_curves(
        read_labelled_records(spark, data_dir, "score_log")
    ).drop("row_count", "support")


def threshold_for_false_alarm_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each attack class's lowest threshold within budgets of 1, 10 and 50 false alarms per thousand."""
    attacks = [name for name in KNOWN_CLASSES if name != NORMAL]
    return thresholds.find_thresholds_within_budgets(
        read_labelled_records(spark, data_dir, "score_log"), attacks
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate logged probabilities to observed class frequencies and save the mappings for new scores."""
    output_dir = new_folder(spark, "calibrate_probabilities")
    calibration = Calibration.fit(
        read_labelled_records(spark, data_dir, "score_log"), f"{output_dir}/mappings"
    )
    calibrated_df = calibration.transform(read_table(spark, data_dir, "score_log"))
    return calibrated_df.select("score_id", *CALIBRATED_COLUMNS.values())


def detection_by_attack_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detection rate per raw attack label, flagging labels unseen in training."""
    training_df = read_table(spark, data_dir, TRAINING)
    return profiles.compute_detection_by_label(
        read_logged_decisions(spark, data_dir), training_df
    )


def alarm_rates_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false alarm and miss rates per service."""
    return profiles.compute_alarm_rates(
        read_logged_decisions(spark, data_dir), "service"
    )
