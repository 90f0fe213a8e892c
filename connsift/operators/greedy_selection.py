"""Greedy forward feature selection by marginal information gain.

Rows are aggregated once into *patterns*: the quartile bins of all features, bit-packed into a few
bigints, with class counts. Applying a bitmask to a pattern gives the grouping key for a subset of
features, so one aggregation scores every candidate in a step.
"""

import math
from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from connsift.functions.entropy import (
    LOG_OFFSET,
    RANK_DECIMALS,
    entropy,
    weighted_entropy,
)
from connsift.functions.expressions import (
    array_of,
    finite,
    number,
    quoted,
    wide_projection,
)
from connsift.operators.counting import (
    class_columns,
    class_count_aggregates,
    sum_class_counts,
    value_counts,
    with_class_no,
)
from connsift.operators.joins import join_lookup
from connsift.operators.quantiles import with_quantile_bins
from connsift.operators.selection import NUM_SELECTED_FEATURES
from connsift.sources.storage import release, snapshot
from connsift.sources.tables import create_small_dataframe

_BINS = 4
_BIN_BITS = 3
_BINS_PER_WORD = 21
_PURE = f"greatest({', '.join(class_columns())}) = row_count"
_PURE_ENTROPY = -math.log2(1 + LOG_OFFSET)
# Up to this many groups, re-aggregating the pure groups is cheaper than filtering them out.
FEW_GROUPS = 20_000


def select_greedily(
    rows: DataFrame,
    features: Sequence[str],
    count: int = NUM_SELECTED_FEATURES,
    min_gain: float = 0.001,
) -> DataFrame:
    """Run forward selection and return the selected feature, joint gain and marginal gain of each step.

    Stops after ``count`` features, or when the best marginal gain is below ``min_gain``.
    """
    patterns_df = _count_patterns(rows, features)
    totals_df = patterns_df.agg(*sum_class_counts()).selectExpr(
        "row_count", entropy(class_columns(), "row_count")
    )
    row_count, overall_entropy = totals_df.first()

    selected, steps, joint_gain = [], [], 0.0
    while len(selected) < min(count, len(features)):
        candidate_stats = _evaluate_candidates(patterns_df, features, selected)
        gains = {
            name: overall_entropy
            - (stats.mass + (row_count - stats.row_count) * _PURE_ENTROPY) / row_count
            for name, stats in candidate_stats.items()
        }
        best = min(
            gains,
            key=lambda name: (-round(gains[name], RANK_DECIMALS), name),
            default=None,
        )
        if best is None or gains[best] - joint_gain < min_gain:
            break
        selected.append(best)
        steps.append((len(selected), best, gains[best], gains[best] - joint_gain))
        joint_gain = gains[best]
        # A pure (single-class) group stays pure under further splits, so later steps can skip its rows.
        if (
            candidate_stats[best].pure_groups > candidate_stats[best].groups / 2
            and candidate_stats[best].groups > FEW_GROUPS
        ):
            previous_df = patterns_df
            patterns_df = _filter_impure_groups(
                patterns_df, _feature_masks(features, selected)
            )
            release(previous_df)
    release(patterns_df)
    schema = "round_no int, feature string, joint_gain double, added_gain double"
    return create_small_dataframe(rows.sparkSession, steps, schema)


def _count_patterns(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    binned_df = with_quantile_bins(snapshot(value_counts(rows, features)), _BINS)
    upper_bounds = {name: [] for name in features}
    for name, _, bound in sorted(
        binned_df.dropna().groupBy("feature", "bin").max("value").collect()
    ):
        upper_bounds[name].append(bound)

    def build_bin_sql(name: str, position: int) -> str:
        value = finite(quoted(name))
        multiplier = 1 << _BIN_BITS * position
        branches = (
            f"WHEN {value} <= {number(bound)} THEN {i * multiplier}L"
            for i, bound in enumerate(upper_bounds[name])
        )
        return f"CASE WHEN {value} IS NULL THEN {_BINS * multiplier}L {' '.join(branches)} END"

    word_exprs = {
        f"word_{word_index}": " | ".join(
            build_bin_sql(name, position) for position, name in enumerate(names)
        )
        for word_index, names in enumerate(batched(features, _BINS_PER_WORD))
    }
    packed_df = with_class_no(rows).selectExpr("class_no", *wide_projection(word_exprs))
    return snapshot(packed_df.groupBy(*word_exprs).agg(*class_count_aggregates()))


def _feature_masks(features: Sequence[str], selected: Collection[str]) -> list[int]:
    """Return one bitmask per pattern word, covering the bits of the ``selected`` features."""
    return [
        sum(
            (2**_BIN_BITS - 1) << _BIN_BITS * position
            for position, name in enumerate(names)
            if name in selected
        )
        for names in batched(features, _BINS_PER_WORD)
    ]


def _evaluate_candidates(
    patterns_df: DataFrame, features: Sequence[str], selected: Sequence[str]
) -> dict[str, Row]:
    """Return the group counts and weighted entropy (``mass``) that result from adding each unselected feature."""

    def build_candidate_sql(feature_index: int) -> str:
        masks = enumerate(
            _feature_masks(features, [*selected, features[feature_index]])
        )
        return f"struct({feature_index} AS feature_no, {', '.join(f'{mask}L AS mask_{i}' for i, mask in masks)})"

    candidates_sql = array_of(
        build_candidate_sql(i)
        for i, name in enumerate(features)
        if name not in selected
    )
    group_keys = (
        expr(f"word_{i} & mask_{i}")
        for i in range(math.ceil(len(features) / _BINS_PER_WORD))
    )
    stats_df = (
        patterns_df.selectExpr("*", f"inline({candidates_sql})")
        .groupBy("feature_no", *group_keys)
        .agg(*sum_class_counts())
        .groupBy("feature_no")
        .agg(
            expr(f"sum({weighted_entropy(class_columns(), 'row_count')}) AS mass"),
            expr("sum(row_count) AS row_count"),
            expr("count(*) AS groups"),
            expr(f"count_if({_PURE}) AS pure_groups"),
        )
    )
    return {features[row.feature_no]: row for row in stats_df.collect()}


def _filter_impure_groups(patterns_df: DataFrame, masks: Sequence[int]) -> DataFrame:
    group_keys = {
        f"key_{i}": expr(f"word_{i} & {mask}L") for i, mask in enumerate(masks)
    }
    keyed_df = patterns_df.withColumns(group_keys)
    impure_df = (
        keyed_df.groupBy(*group_keys)
        .agg(*sum_class_counts())
        .filter(f"NOT {_PURE}")
        .selectExpr(*group_keys, "true AS mixed")
    )
    impure_df = snapshot(impure_df)
    filtered_df = snapshot(
        join_lookup(keyed_df, impure_df, list(group_keys))
        .filter("mixed")
        .select(*patterns_df.columns)
    )
    release(impure_df)
    return filtered_df
