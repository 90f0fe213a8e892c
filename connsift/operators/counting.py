"""Frequency tables: how often each value of each feature occurs.

Medians, bins, gains and tree splits are all derived from these tables. Building one takes a single scan,
and partial aggregation before the shuffle prevents very common values from causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import NumericType

from connsift.functions.expressions import array_of, finite, quoted, text
from connsift.layout import ALL_CLASSES

_SKETCH_BITS = 14


def class_columns(classes: Sequence[str] = ALL_CLASSES) -> list[str]:
    """Return the names of the per-class count columns."""
    return [f"class_{class_no}" for class_no in range(len(classes))]


def with_class_no(
    df: DataFrame, classes: Sequence[str] = ALL_CLASSES, target: str = "attack"
) -> DataFrame:
    """Add ``class_no``, the index of the row's class in ``classes``. An unknown class fails the query."""
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN {class_no}" for class_no, name in enumerate(classes)
    )
    error_sql = (
        f"raise_error(concat('unexpected class: ', coalesce({quoted(target)}, 'null')))"
    )
    return df.selectExpr(
        "*", f"CASE {quoted(target)} {when_clauses} ELSE {error_sql} END AS class_no"
    )


def class_count_aggregates(classes: Sequence[str] = ALL_CLASSES) -> list[Column]:
    """Return aggregate expressions for the total row count and the row count per ``class_no``."""
    class_counts = (
        expr(f"count_if(class_no = {class_no}) AS {name}")
        for class_no, name in enumerate(class_columns(classes))
    )
    return [expr("count(*) AS row_count"), *class_counts]


def sum_class_counts(classes: Sequence[str] = ALL_CLASSES) -> list[Column]:
    """Return aggregate expressions that sum the :func:`class_count_aggregates` columns, keeping their names."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in ("row_count", *class_columns(classes))
    ]


def unpivot(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features to long format, as ``feature_no`` and ``value``. Non-finite numbers become null.

    The features must be either all numeric or all strings.
    """
    id_columns = [quoted(name) for name in keep]
    values_sql = array_of(map(quoted, features))
    long_df = df.selectExpr(
        *id_columns, f"posexplode({values_sql}) AS (feature_no, value)"
    )
    if isinstance(long_df.schema["value"].dataType, NumericType):
        return long_df.selectExpr(
            *id_columns, "feature_no", f"{finite('value')} AS value"
        )
    return long_df


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``feature_no``, which is cheaper to group by, with the name in ``feature``."""
    feature_name_sql = f"{array_of(map(text, features))}[feature_no] AS feature"
    return df.selectExpr(
        *(
            feature_name_sql if name == "feature_no" else quoted(name)
            for name in df.columns
        )
    )


def with_feature_placeholders(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append a null placeholder row per feature, so that aggregations also report features with no rows."""
    placeholders_df = df.sparkSession.range(0, len(features), 1, 1).selectExpr(
        "int(id) AS feature_no"
    )
    if "feature" in df.columns:
        placeholders_df = with_feature_names(placeholders_df, features)
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def aggregate_features(
    df: DataFrame, features: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return one row per feature with the given SQL aggregates over its non-null ``value``."""
    long_df = with_feature_placeholders(unpivot(df, features), features)
    return with_feature_names(
        long_df.groupBy("feature_no").agg(*map(expr, aggregates)), features
    )


def value_counts(
    df: DataFrame, features: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` per group, ``feature`` and ``value``, including null values."""
    grouped = unpivot(df, features, group_by).groupBy(*group_by, "feature_no", "value")
    return with_feature_names(grouped.agg(count("*").alias("row_count")), features)


def class_value_counts(
    df: DataFrame,
    features: Sequence[str],
    group_by: Sequence[str] = (),
    *,
    classes: Sequence[str] = ALL_CLASSES,
    target: str = "attack",
) -> DataFrame:
    """Like :func:`value_counts`, with an additional count column for each class of the ``target`` column."""
    long_df = unpivot(
        with_class_no(df, classes, target), features, [*group_by, "class_no"]
    )
    counts_df = long_df.groupBy(*group_by, "feature_no", "value").agg(
        *class_count_aggregates(classes)
    )
    return with_feature_names(counts_df, features)


def class_cells(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the :func:`class_value_counts` columns unaggregated, with one row per input row and feature."""
    class_flags = (
        f"bigint(class_no = {class_no}) AS {name}"
        for class_no, name in enumerate(class_columns())
    )
    long_df = unpivot(with_class_no(df), features, ["class_no"])
    return with_feature_names(
        long_df.selectExpr("feature_no", "value", "1L AS row_count", *class_flags),
        features,
    )


def estimate_distinct_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact ``value_count`` and a ``distinct_estimate`` with a standard error of 0.8%.

    Only one HyperLogLog sketch per task and feature is shuffled, regardless of cardinality.
    """
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}

    def build_stats_struct(name: str) -> str:
        column = quoted(name)
        is_present = (
            f"abs({column}) < double('inf')"
            if name in double_columns
            else f"{column} IS NOT NULL"
        )
        sketch = f"hll_sketch_agg(IF({is_present}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        return f"""struct({text(name)} AS feature, count_if({is_present}) AS value_count,
                          hll_sketch_estimate({sketch}) AS distinct_estimate)"""

    return df.selectExpr(
        f"{array_of(map(build_stats_struct, features))} AS entries"
    ).selectExpr("inline(entries)")
