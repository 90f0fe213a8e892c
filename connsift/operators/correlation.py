"""Pearson correlation of every feature pair, using pairwise-complete observations.

MLlib's correlation matrix needs complete rows, and ``corr`` per pair would update hundreds of
aggregates for every row. Instead, each task reduces its partition to centred moments using matrix
products, so only one row per task and pair is shuffled.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from connsift.functions.expressions import finite, quoted, wide_projection
from connsift.sources.tables import create_small_dataframe

# Pickle this module by value, because the package is not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Correlations of smaller magnitude are floating-point noise and are reported as 0.
NOISE_TOLERANCE = 1e-9
# A row with missing values needs one array element per feature pair; cap the elements per chunk to bound memory.
_CELLS_PER_CHUNK = 1 << 18
_MOMENT_SCHEMA = (
    "pair bigint, rows bigint, products double, "
    "low_a double, rise_a double, squares_a double, low_b double, rise_b double, squares_b double"
)


class _Moments(NamedTuple):
    """Square matrices whose entry (a, b) describes feature a over the rows where feature b is also present.

    The mean is stored as an offset (``rise``) from the minimum (``low``). This preserves precision for
    values far from zero, and makes a constant's centred sum of squares (``squares``) exactly 0.
    """

    rows: np.ndarray
    low: np.ndarray
    rise: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row per pair in a single scan, where ``feature_a`` precedes ``feature_b`` in ``features``.

    ``pair_rows`` counts the rows in which both are finite; nothing is imputed. ``correlation`` is
    null if either feature is constant in those rows, or if there are fewer than two of them.
    """
    value_exprs = wide_projection(
        {f"value_{index}": finite(quoted(name)) for index, name in enumerate(features)}
    )
    moments_df = (
        df.selectExpr(*value_exprs)
        .mapInArrow(_task_moments, _MOMENT_SCHEMA)
        .filter("rows > 0")
    )
    window = "OVER (PARTITION BY pair)"
    centred_df = moments_df.selectExpr(
        "*",
        *(
            f"low_{side} - min(low_{side}) {window} + rise_{side} AS mean_{side}"
            for side in "ab"
        ),
    ).selectExpr(
        "*",
        *(
            f"mean_{side} - sum(rows * mean_{side}) {window} / sum(rows) {window} AS shift_{side}"
            for side in "ab"
        ),
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + rows * shift_{side} * shift_{side}))"
        for side in "ab"
    )
    correlations_df = centred_df.groupBy("pair").agg(
        expr("sum(rows) AS rows"),
        expr(
            f"try_divide(sum(products + rows * shift_a * shift_b), {denominator}) AS r"
        ),
    )
    pairs = [(index, *pair) for index, pair in enumerate(combinations(features, 2))]
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair bigint, feature_a string, feature_b string"
    )
    return pairs_df.join(correlations_df, "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(rows, 0L) AS pair_rows",
        f"CASE WHEN abs(r) < {NOISE_TOLERANCE}D THEN 0D WHEN abs(r) > 1 THEN signum(r) ELSE r END AS correlation",
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_moments = (
        moments for batch in batches for moments in _batch_moments(batch)
    )
    first = next(partial_moments, None)
    if first is None:
        return
    total = reduce(_merge, partial_moments, first)
    a, b = np.triu_indices(len(total.rows), 1)
    columns = {
        "pair": np.arange(len(a)),
        "rows": total.rows[a, b],
        "products": total.products[a, b],
    }
    for side, indices in (("a", (a, b)), ("b", (b, a))):
        columns |= {
            f"{name}_{side}": getattr(total, name)[indices]
            for name in ("low", "rise", "squares")
        }
    yield pa.record_batch(columns)


def _batch_moments(batch: pa.RecordBatch) -> Iterator[_Moments]:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    has_missing = np.isnan(values).any(axis=1)
    if not has_missing.all():
        yield _complete_moments(values[~has_missing])
    incomplete_rows = values[has_missing]
    chunk_size = max(_CELLS_PER_CHUNK // batch.num_columns**2, 1)
    for start in range(0, len(incomplete_rows), chunk_size):
        yield _incomplete_moments(incomplete_rows[start : start + chunk_size])


def _complete_moments(values: np.ndarray) -> _Moments:
    minimum = values.min(axis=0)
    shifted = values - minimum
    mean_offset = shifted.mean(axis=0)
    centred = shifted - mean_offset
    products = centred.T @ centred
    feature_stats = (
        np.broadcast_to(stat[:, None], products.shape)
        for stat in (minimum, mean_offset, products.diagonal())
    )
    return _Moments(np.full(products.shape, len(values)), *feature_stats, products)


def _incomplete_moments(values: np.ndarray) -> _Moments:
    is_present = ~np.isnan(values)
    pair_mask = is_present[:, :, None] & is_present[:, None, :]
    row_counts = pair_mask.sum(axis=0)
    pair_values = np.broadcast_to(values[:, :, None], pair_mask.shape)
    minimum = pair_values.min(axis=0, where=pair_mask, initial=np.inf)
    shifted = np.subtract(
        pair_values, minimum, out=np.zeros(pair_mask.shape), where=pair_mask
    )
    mean_offset = shifted.sum(axis=0) / np.maximum(row_counts, 1)
    centred = np.subtract(shifted, mean_offset, out=shifted, where=pair_mask)
    squares, products = (
        np.einsum(f"nab,n{axes}->ab", centred, centred) for axes in ("ab", "ba")
    )
    return _Moments(row_counts, minimum, mean_offset, squares, products)


def _merge(left: _Moments, right: _Moments) -> _Moments:
    """Merge the moments of two groups of rows by adding the within-group and between-group terms."""
    row_counts = left.rows + right.rows
    minimum = np.minimum(left.low, right.low)
    left_offset, right_offset = (
        np.subtract(part.low, minimum, out=np.zeros(minimum.shape), where=part.rows > 0)
        + part.rise
        for part in (left, right)
    )
    delta = right_offset - left_offset
    right_weight = right.rows / np.maximum(row_counts, 1)
    weighted_delta = left.rows * right_weight * delta
    squares = left.squares + right.squares + weighted_delta * delta
    products = left.products + right.products + weighted_delta * delta.T
    return _Moments(
        row_counts, minimum, left_offset + right_weight * delta, squares, products
    )
