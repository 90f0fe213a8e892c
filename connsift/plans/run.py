"""Pipeline orchestration: prepare, train and evaluate in one workspace, reusing completed stage outputs."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.decisions import Thresholds
from connsift.layout import CLASS_WEIGHTS
from connsift.operators.forest import Forest, ForestSettings
from connsift.operators.joins import estimated_bytes
from connsift.plans.cross_validate import cross_validate_stage
from connsift.plans.evaluate import Detector, evaluate_stage
from connsift.plans.ingest import ingest_stage, read_ingested_records
from connsift.plans.prepare import PreparedData, PrepareSettings, prepare_stage
from connsift.plans.retrain import (
    get_labelled_traffic,
    retrain_stage,
    read_retraining_records,
    read_training_records,
)
from connsift.plans.select import select_stage
from connsift.plans.train import train_stage
from connsift.session import run_concurrently
from connsift.sources.storage import write_json
from connsift.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

# A stage writes its output to the given folder and returns the metrics to record in its manifest.
Stage = Callable[[str], dict]


@dataclass(frozen=True)
class DescribedStage:
    """A stage plus the inputs and settings that determine its output (``recipe``), recorded in its manifest."""

    run: Stage
    recipe: dict

    def __call__(self, folder: str) -> dict:
        return self.run(folder)

    def noting(self, **metadata) -> "DescribedStage":
        return DescribedStage(self.run, self.recipe | metadata)


@dataclass(frozen=True)
class Workspace:
    """The root folder for stage outputs and the run log.

    Stages share no in-memory state: each reads the latest completed output of its upstream
    stages, so they can also run in separate Spark applications.
    """

    spark: SparkSession
    root: str

    def output(self, stage_name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/{stage_name}")

    def prepared(self) -> PreparedData:
        return PreparedData(self.spark, self.output("prepare").current().folder)

    def selected_features(self) -> list[str]:
        """Return the names of the features selected from the current prepared data."""
        selection_version = self.output("select").current()
        if (
            selection_version.manifest["prepared_version"]
            != self.output("prepare").current().number
        ):
            raise RuntimeError(
                "the data was prepared again after the features were selected; select again"
            )
        return selection_version.manifest["selected_features"]

    def model_folder(self) -> str:
        """Return the model's path. The model is only valid with the scaling and categories it was trained on."""
        trained_version = self.output("train").current()
        if (
            trained_version.manifest["prepared_version"]
            != self.output("prepare").current().number
        ):
            raise RuntimeError(
                "the data was prepared again after the model was trained; train again"
            )
        return f"{trained_version.folder}/model"

    def detector(self, thresholds: Thresholds = Thresholds()) -> Detector:
        """Load the active model: the latest candidate promoted since training, or else the trained model."""
        if promoted_version := self._promoted():
            return Detector.load(self.spark, promoted_version.folder, thresholds)
        forest = Forest.load(self.spark, self.model_folder())
        return Detector(self.prepared().preprocessor, forest, thresholds)

    def decisions(self) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.output('evaluate').current().folder}/decisions"
        )

    def last_run(self) -> dict:
        """Return the timings of the latest run and the outcome of each stage it reached."""
        return self.output("runs").current().manifest

    def stages(
        self,
        prepare: Stage,
        settings: ForestSettings = ForestSettings(),
        thresholds: Thresholds = Thresholds(),
    ) -> dict[str, Stage]:
        """Return the prepare, train and evaluate stages to pass to :meth:`run`."""
        return {
            "prepare": prepare,
            "train": self.training(settings),
            "evaluate": self.evaluation(thresholds),
        }

    def selection(self, **options) -> Stage:
        return DescribedStage(
            lambda folder: select_stage(self.prepared(), folder, **options), options
        )

    def training(self, settings: ForestSettings = ForestSettings(), **options) -> Stage:
        signature = asdict(settings) | options
        return DescribedStage(
            lambda folder: train_stage(self.prepared(), folder, settings, **options),
            signature,
        )

    def evaluation(self, thresholds: Thresholds = Thresholds()) -> Stage:
        return lambda folder: evaluate_stage(
            self.prepared(), self.model_folder(), folder, thresholds
        )

    def cross_validation(
        self, settings: ForestSettings = ForestSettings(), **options
    ) -> Stage:
        def cross_validate(folder: str) -> dict:
            return cross_validate_stage(
                self.prepared().records, folder, settings, **options
            )

        return DescribedStage(cross_validate, asdict(settings) | options)

    def retraining(self, feed_df: DataFrame, verdicts_df: DataFrame) -> Stage:
        """Build the ``retrain`` stage. Its manifest commits the promotion, so an interrupted run promotes nothing."""

        def retrain(folder: str) -> dict:
            prepared = self.prepared()
            trained_version = self.output("train").current()
            promoted_version = self._promoted()
            previous_train_df = (
                read_retraining_records(self.spark, promoted_version.folder)
                if promoted_version
                else read_training_records(prepared)
            )
            traffic_df = get_labelled_traffic(
                feed_df, verdicts_df, prepared.attack_classes
            )
            class_weights = trained_version.manifest["recipe"].get(
                "class_weights", CLASS_WEIGHTS
            )
            metrics = retrain_stage(
                self.detector(), previous_train_df, traffic_df, folder, class_weights
            )
            return metrics | {"trained_version": trained_version.number}

        return retrain

    def run(self, stages: dict[str, Stage], force: bool = False) -> dict:
        """Run stages in order and log the run, even if a stage fails and aborts it.

        The last stage always runs. An earlier stage is skipped if it has a completed output built from
        the current prepared data, unless ``force`` is set. If its inputs or settings have since changed,
        the changed keys are logged as a warning and listed under ``ignored_changes`` in the run log.
        """
        started_at = _utc_now_iso()
        start_monotonic = time.monotonic()
        stage_results = []
        try:
            for name, stage in stages.items():
                result = {"stage": name, "outcome": "stopped", "stored_rows": None}
                stage_results.append(result)
                result.update(
                    self._run_stage(
                        name, stage, force or len(stage_results) == len(stages)
                    )
                )
                log.info("stage %s %s", name, result["outcome"])
        finally:
            timings = {
                "started_at": started_at,
                "ended_at": _utc_now_iso(),
                "elapsed_seconds": time.monotonic() - start_monotonic,
            }
            run_version = self.output("runs").publish(
                lambda _: {**timings, "stages": stage_results}
            )
        return run_version.manifest

    def _promoted(self) -> Version | None:
        upstream_versions = (
            self.output("prepare").current().number,
            self.output("train").current().number,
        )
        for version in self.output("retrain").finished():
            if (
                version.manifest["prepared_version"],
                version.manifest["trained_version"],
            ) != upstream_versions:
                break
            if version.manifest["promoted"]:
                return version
        return None

    def _run_stage(self, name: str, stage: Stage, force: bool) -> dict:
        prepared_version = (
            None if name == "prepare" else self.output("prepare").current().number
        )
        version = self.output(name).latest()
        is_reusable = (
            not force
            and version is not None
            and version.manifest["prepared_version"] == prepared_version
        )
        signature = (
            json.loads(json.dumps(stage.recipe))
            if isinstance(stage, DescribedStage)
            else {}
        )
        if not is_reusable:
            lineage = {"prepared_version": prepared_version, "recipe": signature}
            return {
                "outcome": "ran",
                **self.output(name)
                .publish(lambda folder: stage(folder) | lineage)
                .manifest,
            }
        changed_keys = sorted(
            key
            for key in signature
            if signature[key] != version.manifest.get("recipe", {}).get(key)
        )
        if changed_keys:
            log.warning(
                "stage %s is skipped although %s changed; run it by name to redo it",
                name,
                changed_keys,
            )
        return {
            "outcome": "skipped",
            **version.manifest,
            "ignored_changes": changed_keys,
        }


def prepare_from_tables(
    training_df: DataFrame,
    test_df: DataFrame | None,
    attack_classes: DataFrame,
    settings: PrepareSettings = PrepareSettings(),
) -> DescribedStage:
    """Build the preparation stage for captures that are already loaded as tables."""
    signature = _build_stage_signature(training_df, test_df, settings)
    return DescribedStage(
        lambda folder: prepare_stage(
            training_df, test_df, attack_classes, folder, settings
        ),
        signature,
    )


def prepare_from_lines(
    training_df: DataFrame,
    test_df: DataFrame,
    attack_classes: DataFrame,
    settings: PrepareSettings = PrepareSettings(),
) -> DescribedStage:
    """Build a preparation stage that first ingests the lines of raw record files."""
    spark = training_df.sparkSession

    def ingest(lines_df: DataFrame, folder: str) -> DataFrame:
        write_json(spark, f"{folder}/counts.json", ingest_stage(lines_df, folder))
        return read_ingested_records(spark, folder)

    def prepare(folder: str) -> dict:
        capture_dfs = run_concurrently(
            spark,
            lambda: ingest(training_df, f"{folder}/ingested_training"),
            lambda: ingest(test_df, f"{folder}/ingested_test"),
        )
        return prepare_stage(*capture_dfs, attack_classes, folder, settings)

    return DescribedStage(
        prepare, _build_stage_signature(training_df, test_df, settings)
    )


def _build_stage_signature(
    training_df: DataFrame, test_df: DataFrame | None, settings: PrepareSettings
) -> dict:
    """Return the settings and estimated capture sizes, used to detect changes without scanning the data."""
    test_bytes = None if test_df is None else estimated_bytes(test_df)
    return asdict(settings) | {
        "training_bytes": estimated_bytes(training_df),
        "test_bytes": test_bytes,
    }


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
