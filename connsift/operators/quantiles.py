"""Exact medians and equal-frequency bins from count tables, and median imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from connsift.functions.expressions import finite, number, quoted, wide_projection
from connsift.operators.counting import aggregate_features, value_counts
from connsift.operators.ordering import with_running_totals
from connsift.sources.storage import release, snapshot


def median_sql(value_sql: str) -> str:
    """Build a SQL aggregate for the median of ranked values, averaging the middle two for even counts."""
    return f"""min(IF(2 * rows_through >= rows_total, {value_sql}, NULL)) / 2
             + min(IF(2 * rows_through > rows_total, {value_sql}, NULL)) / 2"""


def rank_values(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the non-null values of a materialized count table with cumulative row and distinct-value counts."""
    non_null_df = counts_df.filter("value IS NOT NULL")
    return with_running_totals(
        non_null_df,
        [*group_cols, "feature"],
        "value",
        {"rows": "row_count", "kinds": "1"},
    )


def medians(counts_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``median_value`` of each group and feature with non-null values in a materialized count table."""
    median_expr = expr(median_sql("value")).alias("median_value")
    return (
        rank_values(counts_df, group_cols)
        .groupBy(*group_cols, "feature")
        .agg(median_expr)
    )


def collect_medians(
    counts_df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Collect each feature's median from a materialized count table; None for features without values."""
    median_by_feature = dict(medians(counts_df).collect())
    return {name: median_by_feature.get(name) for name in features}


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each feature's finite values."""
    counts_df = snapshot(value_counts(df, features))
    median_by_feature = collect_medians(counts_df, features)
    release(counts_df)
    return median_by_feature


def estimate_medians(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Approximate each feature's median to within a relative ``rank_error``, using bounded-size sketches."""
    # Reserve half of the error budget for merging the sketches of many tasks.
    accuracy = round(2 / rank_error)
    return aggregate_features(
        df,
        features,
        "count(value) AS value_count",
        f"percentile_approx(value, 0.5D, {accuracy}) AS median_value",
    )


def with_quantile_bins(counts_df: DataFrame, num_bins: int) -> DataFrame:
    """Add an equal-frequency ``bin`` to a materialized count table, based on each value's midrank.

    Bins are 0-based; nulls go in a separate bin with index ``num_bins``.
    """
    bin_sql = (
        f"int({num_bins} * (2 * rows_through - row_count) div (2 * rows_total)) AS bin"
    )
    binned_df = rank_values(counts_df).selectExpr(*counts_df.columns, bin_sql)
    return binned_df.unionByName(
        counts_df.filter("value IS NULL").withColumn("bin", lit(num_bins))
    )


def impute(
    df: DataFrame, fill_values: Mapping[str, float | None], count_as: str | None = None
) -> DataFrame:
    """Fill null and non-finite feature values; ``count_as`` names an optional per-row count of imputed values."""
    column_exprs = {name: quoted(name) for name in df.columns}
    for name, value in fill_values.items():
        column_exprs[name] = f"coalesce({finite(quoted(name))}, {number(value)})"
    if count_as:
        imputed_cols = (
            name for name, value in fill_values.items() if value is not None
        )
        column_exprs[count_as] = (
            " + ".join(f"int({finite(quoted(name))} IS NULL)" for name in imputed_cols)
            or "0"
        )
    return df.selectExpr(*wide_projection(column_exprs))
