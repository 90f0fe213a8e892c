"""Information gain of features with respect to the class label.

All variants read a count table from :func:`connsift.operators.counting.class_value_counts`. It has
one count column per class, so per-value entropy needs no further shuffle, and multiple targets
can be scored in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number

from connsift.functions.entropy import (
    RANK_DECIMALS,
    entropy,
    weighted_entropy,
    gain,
    self_information,
)
from connsift.functions.expressions import array_of, number, ratio, text
from connsift.layout import ALL_CLASSES, FOCUS_CLASSES
from connsift.operators.counting import (
    class_columns,
    class_count_aggregates,
    class_value_counts,
    sum_class_counts,
    with_class_no,
    with_feature_placeholders,
)
from connsift.operators.ordering import with_row_numbers
from connsift.operators.quantiles import with_quantile_bins, fit_medians
from connsift.session import run_concurrently
from connsift.sources.storage import snapshot

BATCH_ROWS = 10_000
GAIN_BINS = 32


def one_vs_rest_counts(
    class_name: str, classes: Sequence[str] = ALL_CLASSES
) -> list[str]:
    """Return SQL expressions for the positive and negative counts of a one-vs-rest target."""
    positive_col = class_columns(classes)[classes.index(class_name)]
    return [positive_col, f"row_count - {positive_col}"]


def feature_gains(
    counts_df: DataFrame,
    features: Sequence[str],
    one_vs_rest: Mapping[str, str] | None = None,
    classes: Sequence[str] = ALL_CLASSES,
) -> DataFrame:
    """Compute each feature's information gain, treating each row of ``counts_df`` as one group.

    Returns the feature's total counts, ``distinct_values`` (its group count), ``conditional_entropy``
    and ``information_gain``. ``one_vs_rest`` maps additional output columns to the class whose
    one-vs-rest gain they hold.
    """
    targets = {"information_gain": class_columns(classes)}
    for column, class_name in (one_vs_rest or {}).items():
        targets[column] = one_vs_rest_counts(class_name, classes)
    weighted_entropy_df = counts_df.selectExpr(
        "*",
        *(
            f"{weighted_entropy(count_exprs, 'row_count')} AS {column}"
            for column, count_exprs in targets.items()
        ),
    )
    totals_df = (
        with_feature_placeholders(weighted_entropy_df, features)
        .groupBy("feature")
        .agg(
            expr("count(row_count) AS distinct_values"),
            *sum_class_counts(classes),
            *(
                expr(f"{ratio(f'sum({column})', 'sum(row_count)')} AS {column}_left")
                for column in targets
            ),
        )
    )
    return totals_df.selectExpr(
        "feature",
        "coalesce(row_count, 0L) AS row_count",
        *class_columns(classes),
        "distinct_values",
        "information_gain_left AS conditional_entropy",
        *(
            f"{gain(entropy(count_exprs, 'row_count'), f'{column}_left')} AS {column}"
            for column, count_exprs in targets.items()
        ),
    )


def gain_changes(counts_df: DataFrame) -> DataFrame:
    """Compute the deltas in each feature's counts and ``mass`` (conditional entropy times row count).

    ``counts_df`` holds the counts of new rows, flagged ``added``, and the updated totals of each affected value.
    """
    count_cols = ["row_count", *class_columns()]
    per_value_df = counts_df.groupBy("feature", "value").agg(
        *(expr(f"sum(IF(added, {name}, 0)) AS {name}") for name in count_cols),
        *(expr(f"sum(IF(added, 0, {name})) AS all_{name}") for name in count_cols),
    )
    current = [f"all_{name}" for name in count_cols]
    previous = [f"all_{name} - {name}" for name in count_cols]
    delta_sql = f"sum({weighted_entropy(current[1:], current[0])} - {weighted_entropy(previous[1:], previous[0])}) AS mass"
    return per_value_df.groupBy("feature").agg(*sum_class_counts(), expr(delta_sql))


def gains_from_sums(deltas_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sum the deltas from :func:`gain_changes` per feature and add ``information_gain``."""
    totals_df = (
        with_feature_placeholders(deltas_df, features)
        .groupBy("feature")
        .agg(*sum_class_counts(), expr("sum(mass) AS mass"))
    )
    gain_sql = gain(entropy(class_columns(), "row_count"), ratio("mass", "row_count"))
    return totals_df.fillna(0).selectExpr("*", f"{gain_sql} AS information_gain")


def imputed_counts(
    counts_df: DataFrame,
    fill_values: Mapping[str, float | None],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Impute a count table by merging each feature's null counts into those of its fill value."""
    map_entries = ", ".join(
        f"{text(name)}, {number(value)}" for name, value in fill_values.items()
    )
    value = expr(f"coalesce(value, map({map_entries})[feature]) AS value")
    return counts_df.groupBy(*group_cols, "feature", value).agg(*sum_class_counts())


def one_vs_rest_gains(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by one-vs-rest information gain for each observed class."""
    class_by_column = {
        f"gain_{class_no}": class_name
        for class_no, class_name in enumerate(ALL_CLASSES)
    }
    gains_df = feature_gains(
        class_value_counts(df, features), features, class_by_column
    )
    structs = (
        f"struct({text(class_name)} AS attack, feature, {gain_col} AS information_gain, {count_col} AS support)"
        for (gain_col, class_name), count_col in zip(
            class_by_column.items(), class_columns()
        )
    )
    unpivoted_df = (
        gains_df.selectExpr(f"inline({array_of(structs)})")
        .filter("support > 0")
        .drop("support")
    )
    rank_window = Window.partitionBy("attack").orderBy(
        F.round("information_gain", RANK_DECIMALS).desc(), "feature"
    )
    return unpivoted_df.withColumn("feature_rank", row_number().over(rank_window))


def batched_gains(
    df: DataFrame,
    features: Sequence[str],
    order_col: str = "conn_id",
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Compute information gain with values grouped separately within each batch of consecutive rows.

    Equals the standard gain for a single batch, and increases the more the classes cluster by batch.
    """
    numbered_df, fill_values = run_concurrently(
        df.sparkSession,
        lambda: with_row_numbers(df.select(order_col, "attack", *features), order_col),
        lambda: fit_medians(df, features),
    )
    # Partition by batch so that each batch is counted within one task and its counts need no shuffle.
    batched_df = numbered_df.selectExpr(
        "*", f"(row_no - 1) div {batch_rows} AS batch"
    ).repartition("batch")
    counts_df = imputed_counts(
        class_value_counts(batched_df, features, ["batch"]), fill_values, ["batch"]
    )
    return feature_gains(counts_df, features).selectExpr(
        "feature",
        f"(row_count + {batch_rows - 1}) div {batch_rows} AS batch_count",
        "information_gain AS batched_gain",
    )


def binned_gains(
    df: DataFrame, features: Sequence[str], num_bins: int = GAIN_BINS
) -> DataFrame:
    """Compute information gain over equal-frequency bins to avoid bias towards high-cardinality features."""
    binned_df = with_quantile_bins(snapshot(class_value_counts(df, features)), num_bins)
    gains_df = feature_gains(
        binned_df.groupBy("feature", "bin").agg(*sum_class_counts()), features
    )
    return gains_df.selectExpr(
        "feature", "int(distinct_values) AS bin_count", "information_gain"
    )


def indicator_gains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the information gain of each one-hot indicator (one category versus all others)."""
    counts_df = snapshot(class_value_counts(df, columns))
    class_cols = class_columns()
    totals_df = counts_df.groupBy("feature").agg(
        *(expr(f"sum({name}) AS all_{name}") for name in ("row_count", *class_cols))
    )
    category_entropy = weighted_entropy(class_cols, "row_count")
    rest_entropy = weighted_entropy(
        [f"all_{name} - {name}" for name in class_cols], "all_row_count - row_count"
    )
    prior_entropy = entropy([f"all_{name}" for name in class_cols], "all_row_count")
    # The totals have one row per categorical column, so they are safe to broadcast.
    entropies_df = counts_df.join(broadcast(totals_df), "feature").selectExpr(
        "*",
        f"{prior_entropy} AS before",
        f"({category_entropy} + {rest_entropy}) / all_row_count AS after",
    )
    return entropies_df.selectExpr(
        "feature",
        "value AS category",
        "row_count",
        f"{gain('before', 'after')} AS information_gain",
    )


def target_entropies(
    df: DataFrame, group_col: str, focus_classes: Sequence[str] = FOCUS_CLASSES
) -> DataFrame:
    """Compute the unweighted and class-balanced entropy of ``attack`` and each one-vs-rest target per group."""
    counts_df = with_class_no(df).groupBy(group_col).agg(*class_count_aggregates())
    targets = {
        "attack": class_columns(),
        **{name: one_vs_rest_counts(name) for name in focus_classes},
    }
    structs = (
        f"""struct({text(target)} AS target,
                   {" + ".join(f"int({count_expr} > 0)" for count_expr in count_exprs)} AS class_count,
                   {entropy(count_exprs, "row_count")} AS entropy)"""
        for target, count_exprs in targets.items()
    )
    # With balanced weights, each of the k classes has probability 1/k.
    return counts_df.selectExpr(group_col, f"inline({array_of(structs)})").selectExpr(
        "*", f"{self_information('1 / class_count')} AS balanced_entropy"
    )
