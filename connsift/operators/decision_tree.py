"""A single shallow, class-weighted decision tree with exact splits, built for interpretability.

MLlib's trees only split on bin edges. Here every boundary between adjacent distinct values is a
candidate: each level takes one scan to count values per node, then running totals over the counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from connsift.functions.entropy import RANK_DECIMALS
from connsift.functions.expressions import array_of, number, quoted
from connsift.functions.impurity import gini_decrease, weighted
from connsift.layout import CLASS_WEIGHTS
from connsift.operators.counting import class_columns, class_value_counts
from connsift.operators.labels import class_sizes
from connsift.operators.ordering import with_running_totals
from connsift.operators.quantiles import fit_medians, impute
from connsift.session import run_concurrently
from connsift.sources.storage import snapshot
from connsift.sources.tables import create_small_dataframe

_SCHEMA = (
    "node_id int, row_count bigint, predicted string, feature string, threshold double"
)


@dataclass
class _Node:
    class_rows: list[int]
    split: Row | None = None


def grow_exact_tree(
    df: DataFrame,
    features: Sequence[str],
    class_weights: Mapping[str, float] = CLASS_WEIGHTS,
    max_depth: int = 6,
    min_leaf_rows: int = 5,
) -> DataFrame:
    """Fit the tree on the classes in ``class_weights``, dividing each class's weight equally among its rows.

    Missing values are imputed with the median. The root is node 1; node ``i`` routes values below its
    threshold to ``2i`` and the rest to ``2i + 1``.
    """
    spark = df.sparkSession
    train_df = df.filter(col("attack").isin(*class_weights)).select("attack", *features)
    class_counts, medians = run_concurrently(
        spark, lambda: class_sizes(train_df), lambda: fit_medians(train_df, features)
    )
    if not class_counts:
        return create_small_dataframe(spark, [], _SCHEMA)
    imputed_df = snapshot(impute(train_df, medians))
    row_weights = {
        name: Fraction(class_weights[name]) / count
        for name, count in class_counts.items()
    }

    nodes = {1: _Node(list(class_counts.values()))}
    for depth in range(max_depth):
        impure_node_ids = [
            node_id
            for node_id, node in nodes.items()
            if node_id >> depth == 1 and max(node.class_rows) < sum(node.class_rows)
        ]
        if not impure_node_ids:
            break
        routed_df = imputed_df.selectExpr(
            "*", f"{_routing_expression(nodes, 1)} AS node_id"
        )
        active_df = routed_df.filter(col("node_id").isin(impure_node_ids))
        for node_id, split in _find_best_splits(
            active_df, features, row_weights, min_leaf_rows
        ).collect():
            parent = nodes[node_id]
            parent.split = split
            nodes[2 * node_id] = _Node(split.left_rows)
            nodes[2 * node_id + 1] = _Node(
                [a - b for a, b in zip(parent.class_rows, split.left_rows)]
            )
    node_rows = [
        _node_to_row(node_id, nodes[node_id], row_weights) for node_id in sorted(nodes)
    ]
    return create_small_dataframe(spark, node_rows, _SCHEMA)


def _routing_expression(nodes: Mapping[int, _Node], node_id: int) -> str:
    """Build the SQL expression that routes a row from ``node_id`` to a leaf of the current tree."""
    split = nodes[node_id].split
    if split is None:
        return str(node_id)
    left = _routing_expression(nodes, 2 * node_id)
    right = _routing_expression(nodes, 2 * node_id + 1)
    return f"IF({quoted(split.feature)} <= {number(split.value)}, {left}, {right})"


def _find_best_splits(
    df: DataFrame,
    features: Sequence[str],
    row_weights: Mapping[str, Fraction],
    min_leaf_rows: int,
) -> DataFrame:
    """Return the best split of each splittable node, breaking ties by feature name, then by lowest value."""
    classes = list(row_weights)
    weights = [float(weight) for weight in row_weights.values()]
    count_columns = class_columns(classes)
    counts_df = snapshot(class_value_counts(df, features, ["node_id"], classes=classes))
    measures = {name: name for name in ("row_count", *count_columns)}
    candidates_df = with_running_totals(
        counts_df, ["node_id", "feature"], "value", measures
    ).filter(
        f"least(row_count_through, row_count_total - row_count_through) >= {min_leaf_rows}"
    )
    left_counts, parent_counts = (
        [f"{name}_{suffix}" for name in count_columns]
        for suffix in ("through", "total")
    )
    gain = f"{gini_decrease(left_counts, parent_counts, weights)} / ({' + '.join(weighted(parent_counts, weights))})"
    scored_df = candidates_df.selectExpr(
        "node_id",
        f"""struct(-rint({gain} * 1e{RANK_DECIMALS}) AS change, feature, value, next_value,
                   {array_of(left_counts)} AS left_rows) AS split""",
    )
    return (
        scored_df.groupBy("node_id")
        .agg(F.min("split").alias("split"))
        .filter("split.change < 0")
    )


def _node_to_row(
    node_id: int, node: _Node, row_weights: Mapping[str, Fraction]
) -> tuple:
    weighted_counts = {
        name: weight * count
        for (name, weight), count in zip(row_weights.items(), node.class_rows)
    }
    split = node.split
    split_rule = (
        (split.feature, split.value / 2 + split.next_value / 2)
        if split
        else (None, None)
    )
    return (
        node_id,
        sum(node.class_rows),
        max(weighted_counts, key=weighted_counts.get),
        *split_rule,
    )
