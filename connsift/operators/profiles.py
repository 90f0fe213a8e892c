"""Reports that describe traffic, rule flags and alarms by class, service or feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit

from connsift.functions.entropy import zero_if_negligible
from connsift.functions.expressions import array_of, number, ratio, text
from connsift.functions.rules import RULE_NAMES, RULES
from connsift.layout import NORMAL
from connsift.operators.cleaning import with_rule_flags
from connsift.operators.counting import (
    aggregate_features,
    with_feature_names,
    unpivot,
    value_counts,
)
from connsift.operators.metrics import DETECTION_RATE, FALSE_ALARM_RATE, PRECISION
from connsift.operators.quantiles import medians
from connsift.operators.scaling import SUMMARY_AGGREGATES, Scaler, merge_summaries
from connsift.sources.storage import snapshot

_IS_ATTACK = f"attack != {text(NORMAL)}"
_IS_ALARM = f"predicted != {text(NORMAL)}"


def compute_flag_rates(df: DataFrame) -> DataFrame:
    """Compute the fraction of rows flagged by each rule, per class."""
    rate_exprs = (avg(name).alias(f"{name}_rate") for name in RULE_NAMES)
    return (
        with_rule_flags(df)
        .groupBy("attack")
        .agg(count("*").alias("row_count"), *rate_exprs)
    )


def evaluate_rules(df: DataFrame) -> DataFrame:
    """Evaluate each rule as a binary classifier for its target class."""
    structs = (
        f"""struct(
            {text(rule.name)} AS rule_name, {text(rule.target)} AS target, count(*) AS row_count,
            count_if(attack = {text(rule.target)}) AS support,
            count_if({rule.name} = 1 AND attack = {text(rule.target)}) AS true_positives,
            count_if({rule.name} = 1 AND attack != {text(rule.target)}) AS false_positives)"""
        for rule in RULES
    )
    counts_df = (
        with_rule_flags(df)
        .selectExpr(f"{array_of(structs)} AS rules")
        .selectExpr("inline(rules)")
    )
    rates_df = counts_df.selectExpr("*", DETECTION_RATE, FALSE_ALARM_RATE, PRECISION)
    return rates_df.drop("row_count", "support")


def profile_traffic(
    df: DataFrame, group_col: str, size_cols: Sequence[str] = ("src_bytes", "dst_bytes")
) -> DataFrame:
    """Compute each group's row count, attack share, most frequent attack and exact medians of ``size_cols``."""
    attack_stats_df = (
        df.groupBy(group_col, "attack")
        .agg(count("*").alias("support"))
        .groupBy(group_col)
        .agg(
            expr("sum(support) AS row_count"),
            expr(f"sum(IF({_IS_ATTACK}, support, 0L)) / sum(support) AS attack_share"),
            expr(
                f"min(IF({_IS_ATTACK}, struct(-support, attack), NULL)).attack AS top_attack"
            ),
        )
    )
    medians_df = (
        medians(snapshot(value_counts(df, size_cols, [group_col])), [group_col])
        .groupBy(col(group_col).alias("_group"))
        .agg(
            *(
                expr(
                    f"max(median_value) FILTER (WHERE feature = {text(name)}) AS median_{name}"
                )
                for name in size_cols
            )
        )
    )
    return attack_stats_df.join(
        medians_df, col(group_col).eqNullSafe(col("_group")), "left"
    ).drop("_group")


def profile_classes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean per class and feature, and its z-score against the feature's overall distribution."""
    grouped = unpivot(df, features, ["attack"]).groupBy("attack", "feature_no")
    class_stats_df = snapshot(
        with_feature_names(grouped.agg(*map(expr, SUMMARY_AGGREGATES)), features)
    )
    overall_stats_df = merge_summaries(class_stats_df).selectExpr(
        "feature", "mean_value AS centre", "std_value AS unit"
    )
    zscore_sql = "(mean_value - centre) / IF(unit = 0, 1D, unit)"
    # The overall statistics have one row per feature, so they are safe to broadcast.
    return class_stats_df.join(broadcast(overall_stats_df), "feature").selectExpr(
        "attack",
        "feature",
        "value_count",
        "mean_value",
        f"{zero_if_negligible(zscore_sql)} AS mean_z",
    )


def compute_range_drift(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Count the values outside the fitted range and compute the standardized mean shift, per feature."""

    def build_lookup_sql(values) -> str:
        return f"{array_of(map(number, values))}[feature_no]"

    summaries = scaler.summaries.values()
    train_min = build_lookup_sql(summary.min_value for summary in summaries)
    train_max = build_lookup_sql(summary.max_value for summary in summaries)
    train_mean = build_lookup_sql(summary.mean_value for summary in summaries)
    train_std = build_lookup_sql(summary.std_value or 1 for summary in summaries)
    return aggregate_features(
        df,
        list(scaler.summaries),
        f"{train_min} AS train_min",
        f"{train_max} AS train_max",
        "min(value) AS test_min",
        "max(value) AS test_max",
        f"count_if(value < {train_min}) AS below_range",
        f"count_if(value > {train_max}) AS above_range",
        f"{zero_if_negligible(f'(avg(value) - {train_mean}) / {train_std}')} AS mean_shift",
    )


def compute_alarm_rates(predictions_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each group's false-alarm rate on normal rows and miss rate on attack rows."""
    counts_df = predictions_df.groupBy(group_col).agg(
        expr(f"count_if(NOT {_IS_ATTACK}) AS normal_rows"),
        expr(f"count_if(NOT {_IS_ATTACK} AND {_IS_ALARM}) AS false_alarms"),
        expr(f"count_if({_IS_ATTACK}) AS attack_rows"),
        expr(f"count_if({_IS_ATTACK} AND NOT {_IS_ALARM}) AS missed_attacks"),
    )
    return counts_df.selectExpr(
        "*",
        f"{ratio('false_alarms', 'normal_rows')} AS false_alarm_rate",
        f"{ratio('missed_attacks', 'attack_rows')} AS miss_rate",
    )


def compute_detection_by_label(
    predictions_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Compute the detection rate per raw label and flag whether the label appears in the training data."""
    counts_df = predictions_df.groupBy("label", "attack").agg(
        expr("count(*) AS row_count"),
        expr("count_if(predicted = attack) AS correct_rows"),
        expr(f"count_if({_IS_ALARM}) AS alarm_rows"),
    )
    train_labels_df = (
        train_df.select("label").distinct().withColumn("trained", lit(True))
    )
    return counts_df.join(train_labels_df, "label", "left").selectExpr(
        "label",
        "attack",
        "trained IS NOT NULL AS in_training",
        "row_count",
        "correct_rows",
        "alarm_rows",
        "correct_rows / row_count AS detection_rate",
    )
