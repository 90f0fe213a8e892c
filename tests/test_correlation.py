"""Test pairwise correlations against a reference that uses exact rational arithmetic."""

import math
import random
from fractions import Fraction
from itertools import combinations

import pytest

from connsift.operators.correlation import pairwise_correlations
from connsift.session import session_settings
from connsift.sources.tables import create_small_dataframe

COLUMN_NAMES = [
    "plain",
    "shifted",
    "mirrored",
    "tenth",
    "absent",
    "rare",
    "odd.name",
    "huge_in_gaps",
    "flat_beside_rare",
]
SCHEMA = ", ".join(f"`{name}` double" for name in COLUMN_NAMES)


def make_edge_case_rows() -> list[tuple]:
    rng, rows = random.Random(1), []
    for index in range(300):
        base = float(rng.randint(0, 9))
        sparse = float(index) if index % 50 == 0 else None
        maybe_missing = rng.choice(
            [None, math.nan, -math.inf, base + rng.random(), rng.random()]
        )
        outlier_if_missing = (
            rng.random()
            if maybe_missing is not None and math.isfinite(maybe_missing)
            else 1e15
        )
        constant_on_overlap = rng.random() if sparse is None else 0.3
        rows.append(
            (
                base,
                base + 1e14,
                -3 * base,
                0.1,
                None,
                sparse,
                maybe_missing,
                outlier_if_missing,
                constant_on_overlap,
            )
        )
    return rows


def exact(pairs: list[tuple]) -> tuple[int, float | None]:
    valid_pairs = [
        tuple(map(Fraction, pair))
        for pair in pairs
        if None not in pair and all(map(math.isfinite, pair))
    ]

    def scaled_covariance(a: int, b: int) -> Fraction:
        return len(valid_pairs) * sum(p[a] * p[b] for p in valid_pairs) - sum(
            p[a] for p in valid_pairs
        ) * sum(p[b] for p in valid_pairs)

    variance_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
    return len(valid_pairs), (
        scaled_covariance(0, 1) / math.sqrt(variance_product)
        if variance_product
        else None
    )


@pytest.mark.parametrize(
    ("tasks", "width"), [(1, len(COLUMN_NAMES)), (5, len(COLUMN_NAMES)), (3, 4)]
)
def test_correlations_match_reference_on_pairwise_complete_rows(spark, tasks, width):
    rows = make_edge_case_rows()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        actual = pairwise_correlations(
            create_small_dataframe(spark, rows, SCHEMA).repartition(tasks),
            COLUMN_NAMES[:width],
        ).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (COLUMN_NAMES[a], COLUMN_NAMES[b]): pytest.approx(
            exact([(row[a], row[b]) for row in rows]), abs=1e-12
        )
        for a, b in combinations(range(width), 2)
    }
    assert all(abs(row.correlation or 0) <= 1 for row in actual)


def test_independent_features_have_exactly_zero_correlation(spark):
    grid_df = create_small_dataframe(
        spark,
        [(a / 10, b / 7) for a in range(7) for b in range(9)],
        "a double, b double",
    )
    assert pairwise_correlations(grid_df, ["a", "b"]).first().correlation == 0


def test_empty_input_returns_all_column_pairs(spark):
    actual = pairwise_correlations(
        create_small_dataframe(spark, [], SCHEMA), COLUMN_NAMES
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*pair, 0, None) for pair in combinations(COLUMN_NAMES, 2)
    )
