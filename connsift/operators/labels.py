"""Label-to-class mapping, class counts and weights, and analyst verdicts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from connsift.functions.expressions import number, text
from connsift.layout import CLASS_WEIGHTS, FOCUS_CLASSES, OTHER
from connsift.operators.joins import join_lookup

# Structs compare field by field with nulls first, so the maximum is the latest verdict, with
# ties broken by the greatest label.
VERDICT = "struct(labelled_at, label)"


def with_attack_class(df: DataFrame, attack_classes_df: DataFrame) -> DataFrame:
    """Add the ``attack`` class by exact-match lookup on ``label``, defaulting to ``other``."""
    joined_df = join_lookup(df, attack_classes_df.select("label", "attack"), ["label"])
    return joined_df.withColumn("attack", expr(f"coalesce(attack, {text(OTHER)})"))


def with_one_vs_rest_targets(
    df: DataFrame, classes: Sequence[str] = FOCUS_CLASSES
) -> DataFrame:
    """Add a 0/1 column such as ``is_dos`` for each class."""
    return df.selectExpr(
        "*", *(f"int(attack = {text(name)}) AS is_{name.lower()}" for name in classes)
    )


def class_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count of each observed class, sorted by class name in code-point order."""
    return dict(sorted(df.groupBy("attack").count().collect()))


def class_shares(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the row count, share and rank (largest first) of each class within each group."""
    group_window = Window.partitionBy(group_col)
    counts_df = df.groupBy(group_col, "attack").agg(F.count("*").alias("row_count"))
    return counts_df.select(
        "*",
        (col("row_count") / F.sum("row_count").over(group_window)).alias("class_share"),
        row_number()
        .over(group_window.orderBy(desc("row_count"), "attack"))
        .alias("class_rank"),
    )


def unknown_labels(
    df: DataFrame, attack_classes_df: DataFrame, source_col: str
) -> DataFrame:
    """Return labels missing from the lookup, with their row count, share of the source and lowest ID.

    ``source_col`` identifies each row's source and is expected to have low cardinality.
    """
    label_counts_df = df.groupBy(source_col, "label").agg(
        F.count("*").alias("row_count"), F.min("conn_id").alias("first_conn_id")
    )
    totals_df = df.groupBy(source_col).agg(F.count("*").alias("table_rows"))
    return (
        label_counts_df.join(broadcast(totals_df), source_col)
        .join(attack_classes_df, "label", "left_anti")
        .selectExpr(
            source_col,
            "label",
            "row_count",
            "row_count / table_rows AS table_share",
            "first_conn_id",
        )
    )


def balanced_weights(class_counts: Mapping[str, int]) -> dict[str, float]:
    """Compute class weights that give every class the same total weight, with a mean row weight of 1."""
    total = sum(class_counts.values())
    return {
        name: total / (len(class_counts) * count)
        for name, count in class_counts.items()
    }


def with_row_weights(
    df: DataFrame, class_weights: Mapping[str, float] = CLASS_WEIGHTS
) -> DataFrame:
    """Add the custom weight, balanced weight and their product; null for classes not in ``class_weights``."""
    class_counts = {
        name: count for name, count in class_sizes(df).items() if name in class_weights
    }
    balanced_class_weights = balanced_weights(class_counts)

    def build_weight_sql(weights: Mapping[str, float]) -> str:
        branches = (
            f"WHEN {text(name)} THEN {number(weights.get(name))}"
            for name in class_weights
        )
        return f"CASE attack {' '.join(branches)} END"

    weighted_df = df.selectExpr(
        "*",
        f"{build_weight_sql(class_weights)} AS custom_weight",
        f"{build_weight_sql(balanced_class_weights)} AS balanced_weight",
    )
    return weighted_df.selectExpr("*", "custom_weight * balanced_weight AS row_weight")


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest ``label`` and ``labelled_at`` per connection, regardless of row order or duplicates."""
    latest_df = verdicts_df.groupBy("conn_id").agg(expr(f"max({VERDICT}) AS verdict"))
    return latest_df.select("conn_id", "verdict.label", "verdict.labelled_at")


def join_verdicts(feed_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Inner join deduplicated connections to their latest verdict.

    Both sides are reduced to one row per connection before the shuffle, so connections with many
    duplicate records or verdicts do not skew the join.
    """
    return feed_df.dropDuplicates(["conn_id"]).join(
        get_latest_verdicts(verdicts_df), "conn_id"
    )
