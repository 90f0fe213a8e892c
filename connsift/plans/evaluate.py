"""The evaluation stage: score the test set, apply the thresholds and write the reports."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.decisions import Thresholds
from connsift.layout import PROBABILITY_COLUMNS
from connsift.operators.forest import Forest
from connsift.operators.joins import repartition_small_scan
from connsift.operators.preparation import Preprocessor
from connsift.operators.thresholds import with_decisions
from connsift.plans.prepare import PreparedData
from connsift.plans.reports import write_quality_reports
from connsift.sources.storage import materialize_table, write_json

DECISION_COLUMNS = (*PROBABILITY_COLUMNS.values(), "predicted")


@dataclass(frozen=True)
class Detector:
    """Classifies raw records. Scaling statistics are fixed at fit time, so records are scored independently."""

    preprocessor: Preprocessor
    forest: Forest
    thresholds: Thresholds = Thresholds()

    @classmethod
    def load(
        cls, spark: SparkSession, stage_dir: str, thresholds: Thresholds = Thresholds()
    ) -> "Detector":
        """Load a detector from a stage directory that contains both a ``preprocessor`` and a ``model``."""
        preprocessor = Preprocessor.load(spark, f"{stage_dir}/preprocessor")
        return cls(preprocessor, Forest.load(spark, f"{stage_dir}/model"), thresholds)

    def classify(self, records_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``conn_id`` (which must be unique), the ``keep`` columns, the probabilities and the prediction."""
        scores_df = self.forest.with_probabilities(
            self.preprocessor.transform(records_df, ["conn_id", *keep])
        )
        return with_decisions(scores_df, self.thresholds).select(
            "conn_id", *keep, *DECISION_COLUMNS
        )


def evaluate_stage(
    prepared: PreparedData,
    model_dir: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> dict:
    """Score the stored test set with the saved model; write the ``decisions`` table and the reports."""
    start_time = time.monotonic()
    forest = Forest.load(prepared.spark, model_dir)
    scores_df = forest.with_probabilities(
        repartition_small_scan(prepared.split("test"))
    )
    decisions_df = with_decisions(scores_df, thresholds).select(
        "conn_id", "attack", *DECISION_COLUMNS
    )
    _, summary = write_decision_reports(
        materialize_table(decisions_df, f"{output_dir}/decisions"),
        output_dir,
        thresholds,
        start_time,
    )
    return {"stored_rows": summary["row_count"], "accuracy": summary["accuracy"]}


def write_decision_reports(
    decisions_df: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    start_time: float | None = None,
) -> tuple[DataFrame, dict]:
    """Write reports for decisions made with ``thresholds``; return the confusion counts and a summary."""
    start_time = time.monotonic() if start_time is None else start_time
    confusion_df, metrics = write_quality_reports(decisions_df, output_dir)
    summary = {
        **metrics,
        "dos_threshold": thresholds.dos,
        "probe_threshold": thresholds.probe,
        "evaluation_time": datetime.now(UTC).isoformat(timespec="seconds"),
        "elapsed_seconds": time.monotonic() - start_time,
    }
    write_json(decisions_df.sparkSession, f"{output_dir}/evaluation.json", summary)
    return confusion_df, summary
