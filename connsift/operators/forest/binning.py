"""Input preprocessing for the forest: feature order, imputation medians and bin edges."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from connsift.functions.expressions import array_of, finite, quoted
from connsift.operators.cleaning import require_columns
from connsift.operators.encoding import POSITIONS
from connsift.operators.forest.codes import BINS, to_bins
from connsift.operators.quantiles import median_sql, rank_values
from connsift.sources.storage import release, snapshot


def _is_bin_boundary(max_bins: int) -> str:
    """Build the SQL predicate for a bin edge. With more distinct values than bins, half of the edges are quantiles
    of the rows and half of the distinct values. The latter separate the rare values of a near-constant feature.
    """
    half_bins = max_bins // 2
    return f"""kinds_total <= {max_bins}
        OR {half_bins} * rows_through div rows_total > {half_bins} * (rows_through - row_count) div rows_total
        OR {half_bins} * kinds_through div kinds_total > {half_bins} * (kinds_through - 1) div kinds_total"""


@dataclass(frozen=True)
class Binning:
    """Fitted binning for a forest's features: the named numeric columns, then ``indicators`` one-hot positions."""

    features: list[str]
    indicators: int
    medians: list[float | None]
    edges: list[list[float]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        num_indicators: int,
        max_bins: int = BINS,
        source_columns: Mapping[str, str] | None = None,
    ) -> "Binning":
        """Compute exact medians and bin edges (midpoints of adjacent values) from one frequency table.

        ``source_columns`` maps a feature to the column it is an increasing function of. Features with the
        same source column have the same sort order, so they are counted together.
        """
        features_by_source = {}
        for name in features:
            features_by_source.setdefault(
                (source_columns or {}).get(name, name), []
            ).append(name)
        groups = list(features_by_source.values())
        indices = range(max(map(len, groups)))
        group_exprs = (
            array_of(f"double({quoted(group[i % len(group)])})" for i in indices)
            for group in groups
        )
        counts_df = snapshot(
            df.selectExpr(f"posexplode({array_of(group_exprs)}) AS (feature, cell)")
            .groupBy(
                "feature", *(expr(f"{finite(f'cell[{i}]')} AS v{i}") for i in indices)
            )
            .count()
            .dropna()
            .selectExpr(
                "feature",
                f"{array_of(f'v{i}' for i in indices)} AS value",
                "count AS row_count",
            )
        )
        stats_exprs = (
            f"""struct({median_sql(f"value[{i}]")}, sort_array(collect_list(
                IF({_is_bin_boundary(max_bins)}, value[{i}] / 2 + next_value[{i}] / 2, NULL))))"""
            for i in indices
        )
        stats_by_feature = {}
        for group_no, stats in (
            rank_values(counts_df)
            .groupBy("feature")
            .agg(expr(array_of(stats_exprs)))
            .collect()
        ):
            stats_by_feature.update(zip(groups[group_no], stats))
        release(counts_df)
        medians, edges = zip(
            *(stats_by_feature.get(name, (None, [])) for name in features)
        )
        return cls(list(features), num_indicators, list(medians), list(edges))

    @property
    def width(self) -> int:
        """The number of features, including indicators."""
        return len(self.features) + self.indicators

    @property
    def shape(self) -> tuple[int, int]:
        """The number of numeric features and the total number of features."""
        return len(self.features), self.width

    def inputs(self, df: DataFrame) -> tuple[Column, Column]:
        """Return array columns for the numeric values of ``df``, in fitted order, and its indicator positions."""
        require_columns(
            df, [*self.features, POSITIONS] if self.indicators else self.features
        )
        positions_sql = POSITIONS if self.indicators else "CAST(array() AS array<int>)"
        return expr(
            array_of(f"double({quoted(name)})" for name in self.features)
        ), expr(positions_sql)

    def binner(self) -> Callable[[pa.Array], pa.Array]:
        """Return the executor-side function that bins a batch of numeric values."""
        medians = [median or 0.0 for median in self.medians]
        edges = [np.array(feature_edges, float) for feature_edges in self.edges]
        return lambda values: to_bins(values, medians, edges)

    def transform(self, df: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
        """Return the ``keep`` columns, ``bins`` (one byte per numeric feature) and ``positions``."""
        binner = self.binner()

        @arrow_udf("binary")
        def bin_values(values: pa.Array) -> pa.Array:
            return binner(values)

        values, positions = self.inputs(df)
        return df.select(
            *keep, bin_values(values).alias("bins"), positions.alias("positions")
        )
