"""Experiments that compare forests by tree count and class weighting."""

import logging
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from connsift.functions.decisions import Thresholds
from connsift.functions.expressions import array_of, ratio, text
from connsift.layout import ALL_CLASSES, CLASS_WEIGHTS, FOCUS_CLASSES, NORMAL
from connsift.operators.forest import (
    Forest,
    ForestSettings,
    TrainingSet,
    fit_forest,
    with_predictions,
)
from connsift.operators.labels import balanced_weights
from connsift.operators.metrics import (
    DETECTION_COLUMNS,
    compute_class_metrics,
    compute_confusion_counts,
)
from connsift.operators.sampling import with_split
from connsift.operators.thresholds import with_decisions
from connsift.plans.train import fit_weighted
from connsift.session import run_concurrently
from connsift.sources.storage import release, snapshot
from connsift.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# 100 trees agree with the full 500 on nearly every row, which is enough to compare weights.
TRIAL_FOREST_SETTINGS = ForestSettings(trees=100)

# Each search step multiplies or divides one weight by _STEP_FACTOR ** step_size, largest step size first.
_STEP_FACTOR = 3.0
_STEP_SIZES = (2, 1)
_TRIAL_SCHEMA = (
    "trial_no int, dos_weight double, probe_weight double, dos_detection_rate double, "
    "probe_detection_rate double, dos_false_alarm_rate double, probe_false_alarm_rate double, "
    "within_budget boolean, held_out_dos_detection_rate double, held_out_probe_detection_rate double, "
    "held_out_dos_false_alarm_rate double, held_out_probe_false_alarm_rate double, "
    "held_out_within_budget boolean, chosen boolean"
)


class _TrialMetrics(NamedTuple):
    """DoS and Probe detection and false alarm rates on one split, and the excess over the false alarm budget."""

    detected: Sequence[float]
    false_alarms: Sequence[float]
    excess: float

    @property
    def cost(self) -> tuple[float, float, float]:
        return self.excess, -sum(self.detected), sum(self.false_alarms)

    @property
    def figures(self) -> tuple:
        return *self.detected, *self.false_alarms, self.excess == 0


def evaluate_tree_counts(
    forest: Forest, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """For each tree count n, compute the first n trees' accuracy and agreement with the largest count.

    ``tree_counts`` must be ascending. Each tree scores each row once, however many counts are compared.
    """
    stages = range(len(tree_counts))
    predictions_df = forest.with_votes(df, tree_counts=tree_counts).selectExpr(
        "attack", *(f"{forest.winner(stage)} AS winner_{stage}" for stage in stages)
    )
    metric_structs = (
        f"""struct({tree_count} AS tree_count, count(*) AS scored_rows,
                   {ratio(f"count_if(winner_{stage} = attack)", "count(*)")} AS accuracy,
                   {ratio(f"count_if(winner_{stage} = winner_{stages[-1]})", "count(*)")} AS agreement)"""
        for stage, tree_count in enumerate(tree_counts)
    )
    return predictions_df.selectExpr(f"{array_of(metric_structs)} AS sizes").selectExpr(
        "inline(sizes)"
    )


def compare_weightings(
    training_set: TrainingSet,
    df: DataFrame,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare detection and false alarm metrics on ``df`` for unweighted, balanced and custom-weighted forests."""
    spark = df.sparkSession
    sizes = training_set.class_sizes
    fit_fns = {
        "none": partial(
            fit_forest,
            training_set,
            dict.fromkeys(sizes, 1.0),
            f"{output_dir}/none",
            settings,
        ),
        "balanced": partial(
            fit_forest,
            training_set,
            balanced_weights(sizes),
            f"{output_dir}/balanced",
            settings,
        ),
        "custom": partial(fit_weighted, training_set, f"{output_dir}/custom", settings),
    }
    forests = run_concurrently(spark, *fit_fns.values())
    df = with_predictions(
        df, {f"by_{name}": forest for name, forest in zip(fit_fns, forests)}
    )
    prediction_structs = (
        f"struct({text(name)} AS weighting, by_{name} AS predicted)" for name in fit_fns
    )
    confusion_df = compute_confusion_counts(
        df.selectExpr("attack", f"inline({array_of(prediction_structs)})"),
        ["weighting"],
    )
    zero_counts_df = create_small_dataframe(
        spark, [(name, NORMAL, NORMAL, 0) for name in fit_fns], confusion_df.schema
    )
    metrics_df = compute_class_metrics(
        confusion_df.union(zero_counts_df), ["weighting"], ALL_CLASSES
    )
    return metrics_df.select("weighting", *DETECTION_COLUMNS)


def search_class_weights(
    training_set: TrainingSet,
    val_df: DataFrame,
    output_dir: str,
    settings: ForestSettings = TRIAL_FOREST_SETTINGS,
    thresholds: Thresholds = Thresholds(),
    false_alarm_budget: float = 0.02,
) -> DataFrame:
    """Search for the DoS and Probe weights that maximize detection within a per-class false alarm budget.

    The search starts from the default weights and stops when no step improves on one half of ``val_df``;
    the ``held_out_`` rates come from the other half. Returns one row per trial. The ``chosen`` trial has
    the lowest budget excess, then the highest detection rates, then the lowest false alarm rates; its
    model is in ``<output_dir>/trial_<trial_no>``. Logs a warning if that trial is not ``within_budget``.
    """
    spark = val_df.sparkSession
    split_df = snapshot(with_split(val_df, train_share=Fraction(1, 2)))
    trial_results = {}

    def get_split_metrics(metric_rows: list, split: str) -> _TrialMetrics:
        rates_by_class = {
            row.attack: (row.detection_rate, row.false_alarm_rate)
            for row in metric_rows
            if row.split == split
        }
        detection_rates, false_alarm_rates = zip(
            *(rates_by_class.get(name, (0.0, 0.0)) for name in FOCUS_CLASSES)
        )
        return _TrialMetrics(
            detection_rates,
            false_alarm_rates,
            sum(max(0.0, rate - false_alarm_budget) for rate in false_alarm_rates),
        )

    def run_trial(exponents: tuple[int, ...]) -> tuple:
        weight_overrides = {
            name: CLASS_WEIGHTS[name] * _STEP_FACTOR**exponent
            for name, exponent in zip(FOCUS_CLASSES, exponents)
        }
        forest = fit_weighted(
            training_set,
            f"{output_dir}/trial_{len(trial_results) + 1}",
            settings,
            CLASS_WEIGHTS | weight_overrides,
        )
        confusion_df = compute_confusion_counts(
            with_decisions(forest.with_probabilities(split_df), thresholds), ["split"]
        )
        metric_rows = compute_class_metrics(
            confusion_df, ["split"], FOCUS_CLASSES
        ).collect()
        tuning_metrics = get_split_metrics(metric_rows, "train")
        held_out_metrics = get_split_metrics(metric_rows, "val")
        trial_results[exponents] = (
            *weight_overrides.values(),
            *tuning_metrics.figures,
            *held_out_metrics.figures,
        )
        return tuning_metrics.cost

    best_exponents, (excess, *_) = compass_search(run_trial, len(FOCUS_CLASSES))
    release(split_df)
    if excess:
        log.warning(
            "found no class weights that keep false alarms within %s",
            false_alarm_budget,
        )
    report_rows = [
        (trial_no, *result, exponents == best_exponents)
        for trial_no, (exponents, result) in enumerate(trial_results.items(), start=1)
    ]
    return create_small_dataframe(spark, report_rows, _TRIAL_SCHEMA)


def compass_search(
    cost_fn: Callable[[tuple[int, ...]], tuple], num_dims: int
) -> tuple[tuple[int, ...], tuple]:
    """Search an integer grid from the origin, stepping along each axis until no step lowers the cost.

    Returns the best point and its cost. Evaluations are memoized, and a successful step is retried first.
    """
    cost_fn = cache(cost_fn)
    best_point = (0,) * num_dims
    best_cost = cost_fn(best_point)
    for step_size in _STEP_SIZES:
        steps = [
            (axis, sign * step_size) for axis in range(num_dims) for sign in (-1, 1)
        ]
        failures = 0
        while failures < len(steps):
            axis, delta = steps[0]
            candidate = (
                *best_point[:axis],
                best_point[axis] + delta,
                *best_point[axis + 1 :],
            )
            if cost_fn(candidate) < best_cost:
                best_point = candidate
                best_cost = cost_fn(candidate)
                failures = 0
            else:
                steps = [*steps[1:], steps[0]]
                failures = failures + 1
    return best_point, best_cost
