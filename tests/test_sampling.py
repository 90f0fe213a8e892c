"""Tests for stratified splitting and sampling."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from connsift.operators.sampling import (
    bootstrap,
    allocate_proportional_quotas,
    train_quotas,
    with_split,
)
from connsift.queries import classes

CLASS_SIZES = {"DoS": 9_000, "Probe": 30, "U2R": 1, "normal": 20_972}


@pytest.fixture(scope="module")
def rows(spark):
    attack_expr = "CASE WHEN id < 9000 THEN 'DoS' WHEN id < 9030 THEN 'Probe' WHEN id = 9030 THEN 'U2R' END"
    return spark.range(sum(CLASS_SIZES.values())).selectExpr(
        "id AS conn_id", f"nvl({attack_expr}, 'normal') AS attack"
    )


@settings(deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    st.dictionaries(st.sampled_from("abcdef"), st.integers(1, 10**15), min_size=1),
    st.fractions(0, 1),
)
def test_quotas_sum_to_sample_size_and_are_within_one_of_exact_allocation(
    class_sizes, fraction
):
    total = sum(class_sizes.values())
    sample_size = int(total * fraction)
    quotas = allocate_proportional_quotas(class_sizes, sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(
        abs(quotas[name] - Fraction(size * sample_size, total)) < 1
        for name, size in class_sizes.items()
    )


def test_quota_remainder_ties_are_broken_by_class_name():
    assert allocate_proportional_quotas({"normal": 1, "Probe": 1, "DoS": 1}, 2) == {
        "DoS": 1,
        "Probe": 1,
        "normal": 0,
    }


def test_split_is_exact_random_and_independent_of_partitioning(rows):
    train_rows = with_split(rows).filter("split = 'train'").collect()
    assert Counter(row.attack for row in train_rows) == +Counter(
        train_quotas(CLASS_SIZES)
    )
    assert len(train_rows) == 24_002
    assert sum(row.conn_id < 4_500 for row in train_rows) == pytest.approx(
        3_600, abs=100
    )

    reordered_df = rows.repartition(3).sortWithinPartitions("conn_id", ascending=False)
    assert set(with_split(reordered_df).filter("split = 'train'").collect()) == set(
        train_rows
    )
    assert set(with_split(rows, seed=1).filter("split = 'train'").collect()) != set(
        train_rows
    )


def test_split_handles_single_row_and_empty_input(rows):
    assert [row.split for row in with_split(rows.filter("conn_id = 0")).collect()] == [
        "val"
    ]
    assert with_split(rows.filter("false")).isEmpty()


def test_bootstrap_draws_uniformly_with_replacement(rows):
    sample = bootstrap(rows, 10_000).collect()
    quotas = allocate_proportional_quotas(CLASS_SIZES, 10_000)
    assert sorted((row.attack, row.draw_no) for row in sample) == [
        (name, draw_no)
        for name, quota in quotas.items()
        for draw_no in range(1, quota + 1)
    ]
    dos_ids = [row.conn_id for row in sample if row.attack == "DoS"]
    assert max(dos_ids) < 9_000
    assert sum(dos_ids) / len(dos_ids) == pytest.approx(4_500, abs=200)
    assert len(set(dos_ids)) == pytest.approx(
        9_000 * (1 - (1 - 1 / 9_000) ** len(dos_ids)), abs=70
    )
    assert set(bootstrap(rows.repartition(3), 10_000).collect()) == set(sample)


def test_stratified_split_counts_match_size_report(spark, tiny_dir):
    report = (
        classes.split_size_report(spark, tiny_dir).filter("split != 'test'").collect()
    )
    split_counts = Counter(
        (row.split, row.attack)
        for row in classes.stratified_split(spark, tiny_dir).collect()
    )
    assert split_counts == {(row.split, row.attack): row.row_count for row in report}


def test_bootstrap_returns_all_rows_when_sample_size_exceeds_table(spark, tiny_dir):
    attack_by_id = {
        row.conn_id: row.attack
        for row in classes.map_attack_classes(spark, tiny_dir).collect()
    }
    sampled_rows = classes.stratified_bootstrap(spark, tiny_dir).collect()
    assert all(attack_by_id[row.conn_id] == row.attack for row in sampled_rows)
    assert sorted(
        row.conn_id for row in sampled_rows if row.sample_size == 100_000
    ) == sorted(attack_by_id)
    assert sum(row.sample_size == 1_000 for row in sampled_rows) == 1_000
