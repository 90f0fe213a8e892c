"""Z-score and min-max scaling, and the summary statistics they require.

MLlib's scalers are not used: they use the sample standard deviation, map a constant feature to 0.5
and do not pass missing values through.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from connsift.functions.expressions import finite, number, quoted, wide_projection
from connsift.operators.counting import aggregate_features, with_feature_placeholders
from connsift.sources.storage import read_json, write_json

ZSCORE_PREFIX = "z_"
MINMAX_PREFIX = "mm_"

# Detect constant features by min = max, since summing adds rounding error to the mean and standard deviation.
SUMMARY_AGGREGATES = (
    "count(value) AS value_count",
    "IF(min(value) = max(value), min(value), avg(value)) AS mean_value",
    "IF(min(value) = max(value), 0D, stddev_pop(value)) AS std_value",
    "min(value) AS min_value",
    "max(value) AS max_value",
)


class FeatureSummary(NamedTuple):
    """Statistics of one feature's finite values. If there are none, every field except the count is None."""

    value_count: int
    mean_value: float | None
    std_value: float | None
    min_value: float | None
    max_value: float | None


def summarize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row of :class:`FeatureSummary` fields per feature in a single scan."""
    return aggregate_features(df, features, *SUMMARY_AGGREGATES)


def summarize_counts(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the same statistics as :func:`summarize` from a stored table of value counts."""
    non_null_df = counts_df.filter("value IS NOT NULL")
    mean_expr = "IF(min(value) = max(value), min(value), sum(value * row_count) / sum(row_count))"
    means_df = non_null_df.groupBy("feature").agg(expr(f"{mean_expr} AS mean"))
    # The means are small enough to broadcast: one row per feature.
    with_means_df = with_feature_placeholders(
        non_null_df.join(broadcast(means_df), "feature"), features
    )
    return with_means_df.groupBy("feature").agg(
        expr("coalesce(sum(row_count), 0L) AS value_count"),
        expr("min(mean) AS mean_value"),
        expr(
            "sqrt(sum(row_count * (value - mean) * (value - mean)) / sum(row_count)) AS std_value"
        ),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )


def merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Merge a small number of partial summaries per feature into one overall summary.

    The variance is the sum of the within-group and between-group variances, which is numerically
    stable where a raw sum of squares is not.
    """
    centred_df = summaries_df.selectExpr(
        "*",
        """mean_value - try_divide(sum(value_count * mean_value) OVER (PARTITION BY feature),
                                   sum(value_count) OVER (PARTITION BY feature)) AS shift""",
    )
    is_constant = "min(min_value) = max(max_value)"
    mean_expr = "try_divide(sum(value_count * mean_value), sum(value_count))"
    sum_squared_deviations = (
        "sum(value_count * (std_value * std_value + shift * shift))"
    )
    return centred_df.groupBy("feature").agg(
        expr("sum(value_count) AS value_count"),
        expr(f"IF({is_constant}, min(min_value), {mean_expr}) AS mean_value"),
        expr(
            f"IF({is_constant}, 0D, sqrt(try_divide({sum_squared_deviations}, sum(value_count)))) AS std_value"
        ),
        expr("min(min_value) AS min_value"),
        expr("max(max_value) AS max_value"),
    )


@dataclass(frozen=True)
class Scaler:
    """Applies fitted statistics as literals, so scaling is a projection in both batch and streaming.

    Missing and non-finite values map to null, as does a feature that had no values at fit time.
    Results are not clipped.
    """

    summaries: dict[str, FeatureSummary]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        summaries = {
            name: FeatureSummary(*values)
            for name, *values in summarize(df, features).collect()
        }
        return cls({name: summaries[name] for name in features})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(
            {
                name: FeatureSummary(**fields)
                for name, fields in read_json(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark,
            path,
            {name: summary._asdict() for name, summary in self.summaries.items()},
        )

    def zscores(self) -> list[str]:
        """Return a SQL expression for each ``z_<feature>``. Features constant at fit time are only centred."""
        return self._columns(ZSCORE_PREFIX, _zscore_sql)

    def minmax_scores(self) -> list[str]:
        """Return a SQL expression for each ``mm_<feature>``. Features constant at fit time map to 0."""
        return self._columns(MINMAX_PREFIX, _minmax_sql)

    def _columns(
        self, prefix: str, scale_fn: Callable[[str, FeatureSummary], str]
    ) -> list[str]:
        return wide_projection(
            {
                prefix + name: scale_fn(finite(quoted(name)), summary)
                for name, summary in self.summaries.items()
            }
        )


def _zscore_sql(value: str, found: FeatureSummary) -> str:
    return f"({value} - {number(found.mean_value)}) / {number(found.std_value or 1)}"


def _minmax_sql(value: str, found: FeatureSummary) -> str:
    if not found.value_count:
        return number(None)
    if found.min_value == found.max_value:
        return f"IF({value} IS NULL, NULL, 0D)"
    return f"({value} - {number(found.min_value)}) / {number(found.max_value - found.min_value)}"
