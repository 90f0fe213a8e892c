"""Retraining stage: refit with labelled live traffic and evaluate on a holdout of the most recent connections."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_micros, xxhash64

from connsift.functions.entropy import RANK_DECIMALS
from connsift.functions.expressions import array_of, text
from connsift.layout import CLASS_WEIGHTS, FEATURES, KNOWN_CLASSES, NORMAL, OTHER
from connsift.operators.cleaning import align_to_schema, filter_valid_connections
from connsift.operators.joins import repartition_small_scan
from connsift.operators.labels import join_verdicts, with_attack_class
from connsift.operators.metrics import (
    DETECTION_COLUMNS,
    compute_class_metrics,
    compute_confusion_counts,
    macro_f1,
)
from connsift.operators.ordering import compute_exact_quantile
from connsift.plans.evaluate import Detector
from connsift.plans.prepare import PreparedData
from connsift.plans.train import fit_weighted, prepare_anew
from connsift.sources.storage import release, snapshot, materialize_table, write_report
from connsift.sources.tables import create_small_dataframe

# Time-based split: train on this earliest fraction of the labelled traffic and hold out strictly later rows.
LEARNED_SHARE = Fraction(4, 5)

_MODELS = ("current", "candidate")
# Composite key of a training record: ``conn_id`` is scoped to its ``source`` (capture or feed).
_IDENTITY = ["source", "conn_id"]


def get_labelled_traffic(
    feed: DataFrame, verdicts: DataFrame, attack_classes: DataFrame
) -> DataFrame:
    """Return the valid feed connections that have a verdict, deduplicated, with ``seen_at`` and ``attack``."""
    valid_df = filter_valid_connections(
        align_to_schema(feed, keep=["conn_id", "seen_at"])
    )
    return with_attack_class(join_verdicts(valid_df, verdicts), attack_classes).drop(
        "label", "labelled_at"
    )


def read_training_records(prepared: PreparedData) -> DataFrame:
    """Read the training stage's unscaled records, with the same schema as :func:`read_retraining_records`."""
    train_df = prepared.records.filter(f"split = 'train' AND attack != {text(OTHER)}")
    return align_to_schema(
        train_df.withColumn("source", lit("capture")), keep=[*_IDENTITY, "attack"]
    )


def read_retraining_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unscaled records that the candidate model in ``folder`` was trained on."""
    return spark.read.parquet(f"{folder}/records")


def retrain_stage(
    current: Detector,
    previous_train_df: DataFrame,
    traffic_df: DataFrame,
    folder: str,
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
) -> dict:
    """Fit a candidate with ``current``'s settings on ``previous_train_df`` and the earlier rows of ``traffic_df``.

    Connections with a null timestamp go to the training set. Connections that ``current`` was trained on
    are never held out and appear once, with their latest verdict. Class ``other`` is excluded. The candidate
    gets its own scaler statistics and categories, and can be loaded from ``folder`` with ``Detector.load``.
    Both models' holdout predictions (``decisions``) and reports are written to the same folder. The
    candidate is ``promoted`` only if its macro F1 is strictly higher, so never when the holdout is empty.
    """
    settings = current.forest.settings
    binning = current.forest.binning
    labelled_df = snapshot(traffic_df.withColumn("source", lit("feed")))
    known_class_df = labelled_df.filter(col("attack") != OTHER)
    cutoff = compute_exact_quantile(
        known_class_df, "unix_micros(seen_at)", LEARNED_SHARE
    )
    is_after_cutoff = coalesce(unix_micros("seen_at") > lit(cutoff), lit(False))

    previous_feed_df = previous_train_df.filter("source = 'feed'")
    holdout_df = known_class_df.filter(is_after_cutoff).join(
        previous_feed_df, "conn_id", "left_anti"
    )
    upserts_df = known_class_df.filter(~is_after_cutoff).unionByName(
        known_class_df.filter(is_after_cutoff).join(
            previous_feed_df, "conn_id", "left_semi"
        )
    )
    unchanged_df = previous_train_df.filter("source != 'feed'").unionByName(
        previous_feed_df.join(labelled_df, "conn_id", "left_anti")
    )
    train_df = materialize_table(
        unchanged_df.unionByName(upserts_df.drop("seen_at")), f"{folder}/records"
    )

    # IDs are only used to seed bagging. Hash in the source so equal IDs from the two sources get independent bags.
    reseeded_df = train_df.withColumn("conn_id", xxhash64(*_IDENTITY))
    preprocessor, training_set = prepare_anew(
        reseeded_df, folder, settings, None if binning.indicators else binning.features
    )
    forest = fit_weighted(training_set, f"{folder}/model", settings, class_weights)
    candidate = Detector(preprocessor, forest, current.thresholds)

    predictions_df = materialize_table(
        _predict_with_both_models(
            current, candidate, repartition_small_scan(holdout_df)
        ),
        f"{folder}/decisions",
    )
    release(labelled_df, training_set.rows)
    f1_scores = _write_comparison(predictions_df, folder)
    return {
        "stored_rows": predictions_df.count(),
        "cutoff_unix_micros": cutoff,
        "macro_f1": f1_scores,
        "promoted": round(f1_scores["candidate"], RANK_DECIMALS)
        > round(f1_scores["current"], RANK_DECIMALS),
        "offered_rows": training_set.offered_sizes,
        "fitted_rows": training_set.class_sizes,
    }


def _predict_with_both_models(
    current: Detector, candidate: Detector, df: DataFrame
) -> DataFrame:
    """Score the records with both models in sequence, which avoids joining their predictions."""
    current_scored_df = current.classify(df, ["attack", *FEATURES]).withColumnRenamed(
        "predicted", "current_predicted"
    )
    both_scored_df = candidate.classify(
        current_scored_df, ["attack", "current_predicted"]
    )
    return both_scored_df.selectExpr(
        "conn_id", "attack", "current_predicted", "predicted AS candidate_predicted"
    )


def _write_comparison(predictions_df: DataFrame, folder: str) -> dict[str, float]:
    """Write each model's macro F1 and per-class rates (all 0 for empty input), and return the F1 scores."""
    spark = predictions_df.sparkSession
    predictions_expr = array_of(
        f"struct({text(name)} AS model, {name}_predicted AS predicted)"
        for name in _MODELS
    )
    counts_df = compute_confusion_counts(
        predictions_df.selectExpr("attack", f"inline({predictions_expr})"), ["model"]
    )
    confusion_df = create_small_dataframe(
        spark,
        [*counts_df.collect(), *((name, NORMAL, NORMAL, 0) for name in _MODELS)],
        counts_df.schema,
    )
    f1_scores = macro_f1(confusion_df, "model")
    write_report(
        create_small_dataframe(
            spark, f1_scores.items(), "model string, macro_f1 double"
        ),
        f"{folder}/macro_f1",
    )
    rates_df = compute_class_metrics(confusion_df, ["model"], KNOWN_CLASSES).select(
        "model", *DETECTION_COLUMNS
    )
    write_report(rates_df, f"{folder}/detection_rates")
    return f1_scores
