"""Stratified splits, folds and samples with exact class quotas.

Rows are selected by a seeded hash of their id, so results do not depend on the table's physical
layout, and a retried task selects the same rows. The table itself is neither sorted nor shuffled.
"""

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, expr, row_number, shiftright

from connsift.functions.expressions import quoted, text
from connsift.layout import SEED
from connsift.operators.labels import class_sizes
from connsift.sources.tables import create_small_dataframe

TRAIN_SHARE = Fraction(4, 5)

_HASH_BITS = 64
# Bits of the hash cutoff resolved per scan; each scan returns at most 2 ** _RADIX_BITS counts per class.
_RADIX_BITS = 11


def allocate_proportional_quotas(
    sizes: Mapping[str, int], sample_size: int
) -> dict[str, int]:
    """Allocate ``sample_size`` proportionally using the largest remainder method, breaking ties by name."""
    total = sum(sizes.values())
    quotas = {name: size * sample_size // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * sample_size % total), name)
    )
    for name in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def train_quotas(
    sizes: Mapping[str, int], train_share: Fraction = TRAIN_SHARE
) -> dict[str, int]:
    """Return the number of training rows per class, with the total rounded down."""
    return allocate_proportional_quotas(
        sizes, math.floor(sum(sizes.values()) * train_share)
    )


def with_split(
    df: DataFrame,
    key: str = "conn_id",
    train_share: Fraction = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``train`` for exactly each class's quota of rows and ``val`` for the rest.

    Rows with the lowest hashes go to ``train``. ``key`` must be a unique bigint, so hashes never collide.
    """
    return df.selectExpr(
        "*",
        f"IF({_build_sample_predicate(df, key, train_share, seed)}, 'train', 'val') AS split",
    )


def stratified_sample(
    df: DataFrame, fraction: Fraction, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Sample without replacement, taking exactly the :func:`train_quotas` of each class for ``fraction``."""
    return df.filter(_build_sample_predicate(df, key, fraction, seed))


def with_folds(
    df: DataFrame, folds: int, key: str = "conn_id", seed: int = SEED
) -> DataFrame:
    """Add or replace a 1-based ``fold`` column. Fold sizes differ by at most one, per class and overall."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    quota_fns = (
        partial(_cumulative_fold_quotas, folds=folds, first=fold)
        for fold in range(1, folds)
    )
    predicates = _build_quota_predicates(
        df, f"xxhash64({seed}, 'fold', {quoted(key)})", *quota_fns
    )
    branches = " ".join(
        f"WHEN {predicate} THEN {fold}"
        for fold, predicate in enumerate(predicates, start=1)
    )
    return df.withColumn("fold", expr(f"CASE {branches} ELSE {folds} END"))


def _cumulative_fold_quotas(
    sizes: Mapping[str, int], folds: int, first: int
) -> dict[str, int]:
    """Return each class's row count in folds 1 to ``first``, assigning rows round-robin, class by class."""
    names = sorted(sizes)
    offsets = accumulate((sizes[name] for name in names), initial=0)
    cumulative_counts = (
        offset // folds * first + min(offset % folds, first) for offset in offsets
    )
    return {
        name: end - start
        for name, (start, end) in zip(names, pairwise(cumulative_counts))
    }


def _build_sample_predicate(
    df: DataFrame, key: str, fraction: Fraction, seed: int
) -> str:
    return _build_quota_predicates(
        df,
        f"xxhash64({seed}, {quoted(key)})",
        partial(train_quotas, train_share=fraction),
    )[0]


def _build_quota_predicates(
    df: DataFrame,
    hash_expr: str,
    *quota_fns: Callable[[Mapping[str, int]], dict[str, int]],
) -> list[str]:
    """For each function from class sizes to quotas, build a SQL predicate that selects exactly those quotas."""
    hashes_df = df.selectExpr("attack", f"{hash_expr} AS lot")
    bucket_counts = _count_rows_per_bucket(hashes_df, _HASH_BITS - _RADIX_BITS)
    sizes = {name: sum(counts.values()) for name, counts in bucket_counts.items()}
    return [
        f"{hash_expr} <= {_case_by_class_sql(_find_hash_cutoffs(hashes_df, bucket_counts, quota_fn(sizes)))}"
        for quota_fn in quota_fns
    ]


def bootstrap(
    df: DataFrame,
    sample_size: int,
    key: str = "conn_id",
    seed: int = SEED,
    sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Draw a stratified sample with replacement; a table of at most ``sample_size`` rows is kept in full.

    Adds ``draw_no``, 1-based within each class. Each draw picks a row index in its class. The drawn
    indices are then mapped to the rows with the lowest hashes, which is as random as indexing every
    row but processes only about ``sample_size`` rows after the scan.
    """
    sizes = class_sizes(df) if sizes is None else sizes
    class_window = Window.partitionBy("attack")
    if sum(sizes.values()) <= sample_size:
        return df.withColumn("draw_no", row_number().over(class_window.orderBy(key)))

    quotas = {
        name: quota
        for name, quota in allocate_proportional_quotas(sizes, sample_size).items()
        if quota
    }
    quota_rows = [(name, quota, sizes[name]) for name, quota in quotas.items()]
    draws_df = (
        create_small_dataframe(
            df.sparkSession, quota_rows, "attack string, quota int, class_rows bigint"
        )
        .selectExpr("attack", "class_rows", "explode(sequence(1, quota)) AS draw_no")
        .selectExpr(
            "*",
            f"pmod(xxhash64({seed}, {sample_size}, attack, draw_no), class_rows) AS pick",
        )
        .select(
            "attack",
            "draw_no",
            dense_rank().over(class_window.orderBy("pick")).alias("_place"),
        )
    )
    hash_bounds = {
        name: _estimate_hash_upper_bound(quota, sizes[name])
        for name, quota in quotas.items()
    }
    candidates_df = (
        df.selectExpr("*", f"xxhash64({seed}, {sample_size}, {quoted(key)}) AS _lot")
        .filter(f"_lot <= {_case_by_class_sql(hash_bounds)}")
        .withColumn("_place", row_number().over(class_window.orderBy("_lot")))
    )
    return draws_df.join(candidates_df, ["attack", "_place"]).selectExpr(
        *map(quoted, df.columns), "draw_no"
    )


def _estimate_hash_upper_bound(min_rows: int, class_size: int) -> int:
    """Return a hash bound covering at least ``min_rows`` rows, with failure probability below 1e-30."""
    fraction = min(Fraction(min_rows + 12 * math.isqrt(min_rows) + 160, class_size), 1)
    return math.floor(fraction * 2**_HASH_BITS) - 2 ** (_HASH_BITS - 1) - 1


def _find_hash_cutoffs(
    hashes_df: DataFrame,
    bucket_counts: Mapping[str, dict[int, int]],
    quotas: Mapping[str, int],
) -> dict[str, int]:
    """For each class with a nonzero quota, find the inclusive hash cutoff that selects exactly that many rows.

    Uses radix selection: each scan counts rows by the next hash bits within the bucket that contained
    the cutoff in the previous scan, until the cutoff falls on a bucket boundary. This takes two scans
    for a million rows and four for a trillion. ``bucket_counts`` comes from the first scan.
    """
    shift = _HASH_BITS - _RADIX_BITS
    target_ranks = {name: quota for name, quota in quotas.items() if quota}
    cutoffs = {}
    while True:
        unresolved_buckets = {}
        for name in target_ranks.keys() - cutoffs.keys():
            bucket, target_ranks[name] = _find_bucket_for_rank(
                bucket_counts[name], target_ranks[name]
            )
            if target_ranks[name] == bucket_counts[name][bucket] or shift == 0:
                cutoffs[name] = ((bucket + 1) << shift) - 1
            else:
                unresolved_buckets[name] = bucket
        if not unresolved_buckets:
            return cutoffs
        candidates_df = hashes_df.filter(
            f"shiftright(lot, {shift}) = {_case_by_class_sql(unresolved_buckets)}"
        )
        shift = max(shift - _RADIX_BITS, 0)
        bucket_counts = _count_rows_per_bucket(candidates_df, shift)


def _count_rows_per_bucket(
    hashes_df: DataFrame, shift: int
) -> dict[str, dict[int, int]]:
    bucket_counts = {}
    for name, bucket, size in (
        hashes_df.groupBy("attack", shiftright("lot", shift)).count().collect()
    ):
        bucket_counts.setdefault(name, {})[bucket] = size
    return bucket_counts


def _find_bucket_for_rank(sizes: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at the 1-based ``rank``, and that row's rank within the bucket."""
    for bucket, size in sorted(sizes.items()):
        if rank <= size:
            return bucket, rank
        rank -= size
    raise RuntimeError("the rows changed while they were being split")


def _case_by_class_sql(values: Mapping[str, int]) -> str:
    branches = " ".join(
        f"WHEN {text(name)} THEN {value}L" for name, value in sorted(values.items())
    )
    return f"CASE attack {branches} END" if values else "bigint(NULL)"
