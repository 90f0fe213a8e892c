"""Apply the threshold decision rule, and evaluate and tune its thresholds."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from connsift.functions.decisions import (
    Thresholds,
    predicted_class,
    floor_percent,
    top_class,
)
from connsift.functions.entropy import RANK_DECIMALS
from connsift.functions.expressions import array_of, ratio, text
from connsift.layout import FOCUS_CLASSES, KNOWN_CLASSES, NORMAL, PROBABILITY_COLUMNS
from connsift.operators.metrics import (
    DETECTION_RATE,
    FALSE_ALARM_RATE,
    compute_class_metrics,
)
from connsift.operators.ordering import with_running_totals
from connsift.sources.storage import snapshot
from connsift.sources.tables import create_small_dataframe

_THRESHOLD_COLUMNS = ("dos_percent", "probe_percent")


def with_decisions(
    scores_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the argmax class, the rule's ``predicted`` class and the rule branch that produced it."""
    return scores_df.selectExpr("*", f"{top_class()} AS top_class").selectExpr(
        "*",
        f"{predicted_class(thresholds.dos_reached, thresholds.probe_reached, 'top_class')} AS predicted",
        f"""CASE WHEN {thresholds.dos_reached} THEN 'dos_threshold'
                 WHEN {thresholds.probe_reached} THEN 'probe_threshold'
                 ELSE 'top_class' END AS decided_by""",
    )


def compare_rule_to_argmax(decisions_df: DataFrame) -> DataFrame:
    """Compare the per-class true and false positives of the threshold rule with those of argmax."""
    counts_df = decisions_df.groupBy(
        col("attack").alias("actual"), "top_class", "predicted"
    ).count()
    per_class_df = counts_df.selectExpr(
        "*", "explode(array_distinct(array(actual, top_class, predicted))) AS attack"
    )
    conditions = {
        "support": "actual = attack",
        "plain_hits": "actual = attack AND top_class = attack",
        "rule_hits": "actual = attack AND predicted = attack",
        "gained": "actual = attack AND predicted = attack AND top_class != attack",
        "lost": "actual = attack AND predicted != attack AND top_class = attack",
        "plain_false_alarms": "actual != attack AND top_class = attack",
        "rule_false_alarms": "actual != attack AND predicted = attack",
    }
    return per_class_df.groupBy("attack").agg(
        *(
            expr(f"sum(IF({condition}, `count`, 0L)) AS {name}")
            for name, condition in conditions.items()
        )
    )


def sweep_thresholds(
    scores_df: DataFrame, percents: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute accuracy and the DoS and Probe rates for every pair of thresholds, given as integer percentages."""
    metrics_df = _evaluate_thresholds(
        _count_by_score_bucket(scores_df, math.gcd(*percents)), percents, percents
    )
    rates = (
        expr(f"max(IF(attack = {text(name)}, {rate}, NULL)) AS {name.lower()}_{rate}")
        for name in FOCUS_CLASSES
        for rate in ("detection_rate", "false_alarm_rate")
    )
    accuracy = expr(f"{ratio('sum(true_positives)', 'max(row_count)')} AS accuracy")
    return metrics_df.groupBy(*_THRESHOLD_COLUMNS).agg(accuracy, *rates)


def optimize_thresholds(
    scores_df: DataFrame, start: tuple[int, int] = (30, 30)
) -> DataFrame:
    """Maximize macro F1 by coordinate ascent on the DoS and Probe thresholds until convergence.

    Returns the thresholds, in percent, and the macro F1 at the start and after each iteration.
    """
    counts_df = snapshot(_count_by_score_bucket(scores_df))
    percents = range(1, 100)
    macro_f1 = {}

    def find_best_pair(
        current: tuple[int, int],
        dos_percents: Sequence[int],
        probe_percents: Sequence[int],
    ) -> tuple[int, int]:
        candidates = [(dos, probe) for dos in dos_percents for probe in probe_percents]
        if not macro_f1.keys() >= set(candidates):
            f1_rows = (
                _evaluate_thresholds(counts_df, dos_percents, probe_percents)
                .groupBy(*_THRESHOLD_COLUMNS)
                .avg("f1")
                .collect()
            )
            macro_f1.update({(dos, probe): mean_f1 for dos, probe, mean_f1 in f1_rows})
        return min(
            candidates,
            key=lambda pair: (
                -round(macro_f1[pair], RANK_DECIMALS),
                pair != current,
                pair,
            ),
        )

    history = [start]
    while len(history) == 1 or history[-1] != history[-2]:
        after_dos_step = find_best_pair(history[-1], percents, [history[-1][1]])
        history.append(find_best_pair(after_dos_step, [after_dos_step[0]], percents))
    return create_small_dataframe(
        scores_df.sparkSession,
        [(iteration, *pair, macro_f1[pair]) for iteration, pair in enumerate(history)],
        "round_no int, dos_percent int, probe_percent int, macro_f1 double",
    )


def compute_detection_curves(
    scores_df: DataFrame, classes: Sequence[str] = KNOWN_CLASSES
) -> DataFrame:
    """Compute a one-vs-rest ROC curve per class, using each distinct probability as a ``threshold``."""
    probabilities = array_of(PROBABILITY_COLUMNS[name] for name in classes)
    class_names = array_of(map(text, classes))
    counts_df = (
        scores_df.selectExpr(
            f"array_position({class_names}, attack) - 1 AS actual_no",
            f"posexplode({probabilities}) AS (class_no, threshold)",
        )
        .groupBy("class_no", "threshold")
        .agg(expr("count_if(actual_no = class_no) AS own"), expr("count(*) AS flagged"))
        .selectExpr(f"{class_names}[class_no] AS attack", "threshold", "own", "flagged")
    )
    measures = {"own": "own", "flagged": "flagged"}
    cumulative_df = with_running_totals(
        snapshot(counts_df), ["attack"], "threshold", measures, descending=True
    )
    return cumulative_df.selectExpr(
        "attack",
        "threshold",
        "flagged_total AS row_count",
        "own_total AS support",
        "own_through AS true_positives",
        "flagged_through - own_through AS false_positives",
    ).selectExpr("*", DETECTION_RATE, FALSE_ALARM_RATE)


def find_thresholds_within_budgets(
    scores_df: DataFrame,
    classes: Sequence[str],
    budgets_per_mille: Sequence[int] = (1, 10, 50),
) -> DataFrame:
    """For each class and budget, find the lowest threshold whose false alarm rate is within the budget.

    If every threshold exceeds the budget, the threshold is null and no rows are flagged.
    """
    within_budget_df = (
        compute_detection_curves(scores_df, classes)
        .selectExpr(
            "*", f"explode({array_of(map(str, budgets_per_mille))}) AS budget_per_mille"
        )
        .filter("1000 * false_positives <= budget_per_mille * (row_count - support)")
    )
    fallback_df = create_small_dataframe(
        scores_df.sparkSession,
        [
            (name, budget, None, 0, 0, 0.0)
            for name in classes
            for budget in budgets_per_mille
        ],
        "attack string, budget_per_mille int, threshold double, "
        "true_positives bigint, false_positives bigint, detection_rate double",
    )
    # Counts grow monotonically as the threshold decreases, so each maximum belongs to the lowest threshold.
    max_aggregates = (
        F.max(name).alias(name)
        for name in ("true_positives", "false_positives", "detection_rate")
    )
    return (
        fallback_df.unionByName(within_budget_df.select(*fallback_df.columns))
        .groupBy("attack", "budget_per_mille")
        .agg(F.min("threshold").alias("threshold"), *max_aggregates)
    )


def _count_by_score_bucket(scores_df: DataFrame, bucket_width: int = 1) -> DataFrame:
    """Count rows by actual class, argmax class, and DoS and Probe score buckets of ``bucket_width`` percent.

    There are at most 101 * 101 groups per pair of classes, regardless of input size. A zero-count
    row is added so that every threshold is reported even for empty input.
    """
    group_keys = (
        f"({floor_percent('p_dos')}) div {bucket_width} * {bucket_width} AS dos_reached",
        f"({floor_percent('p_probe')}) div {bucket_width} * {bucket_width} AS probe_reached",
        f"{top_class()} AS top_class",
        "attack AS actual",
    )
    counts_df = scores_df.groupBy(*map(expr, group_keys)).agg(
        count("*").alias("row_count")
    )
    return counts_df.union(
        create_small_dataframe(
            scores_df.sparkSession, [(0, 0, NORMAL, NORMAL, 0)], counts_df.schema
        )
    )


def _evaluate_thresholds(
    counts_df: DataFrame, dos_percents: Sequence[int], probe_percents: Sequence[int]
) -> DataFrame:
    predicted_expr = predicted_class(
        "dos_reached >= dos_percent", "probe_reached >= probe_percent", "top_class"
    )
    confusion_df = (
        counts_df.selectExpr(
            "*", f"explode({array_of(map(str, dos_percents))}) AS dos_percent"
        )
        .selectExpr(
            "*", f"explode({array_of(map(str, probe_percents))}) AS probe_percent"
        )
        .groupBy(*_THRESHOLD_COLUMNS, "actual", expr(f"{predicted_expr} AS predicted"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    return compute_class_metrics(confusion_df, _THRESHOLD_COLUMNS, KNOWN_CLASSES)
