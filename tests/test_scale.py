"""Tests for query plans that matter at scale and for code paths used only on large inputs."""

import re
from itertools import accumulate

import pytest

from connsift.operators import joins
from connsift.operators.joins import join_lookup
from connsift.operators.labels import join_verdicts
from connsift.operators.ordering import with_row_numbers, with_running_totals
from connsift.plans.ingest import ingest_stage
from connsift.queries import audits, classes, features
from connsift.session import session_settings
from connsift.sources.tables import read_table, create_small_dataframe
from tests.comparison import count_shuffles


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows Spark reads."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_ingest_reads_each_line_once(spark, tiny_dir, tmp_path):
    lines_df, counter = with_row_counter(
        read_table(spark, tiny_dir, "connection_lines")
    )
    assert ingest_stage(lines_df, str(tmp_path))["lines_read"] == counter.value > 0


def test_statistics_and_medians_share_one_scan(spark, tiny_dir, monkeypatch):
    training_df = read_table(spark, tiny_dir, "training_connections")
    instrumented_df, counter = with_row_counter(training_df)
    monkeypatch.setattr(features, "read_table", lambda *_: instrumented_df)
    features.scaler_statistics(spark, tiny_dir).collect()
    assert counter.value == training_df.count()


def test_join_verdicts_shuffles_each_input_once(spark, tiny_dir):
    input_dfs = (
        read_table(spark, tiny_dir, name) for name in ("connection_feed", "feed_labels")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles(join_verdicts(*input_dfs)) == 2


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(audits.flag_rates_by_class(spark, tiny_dir), capsys)
    assert "In(protocol_type, [tcp,udp])" in plan
    assert "GreaterThan(src_bytes,0.0)" in plan
    assert "dst_host_count" not in plan


@pytest.mark.parametrize(
    "job",
    [
        classes.stratified_split,
        features.one_hot_encode,
        features.zscore_with_training_stats,
    ],
)
def test_fitted_state_is_applied_without_shuffle_or_python_udf(
    spark, tiny_dir, capsys, job
):
    plan = get_query_plan(job(spark, tiny_dir), capsys)
    assert " Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_join_is_salted_and_matches_each_row_once(spark, capsys):
    skewed_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "IF(id < 90, 1, nullif(id, 99)) AS key"
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "hot"), (None, "null"), (500, "unused")], "key bigint, name string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        plan = get_query_plan(joined_df, capsys)
        assert (
            count_shuffles(joined_df) == 2
            and len(re.findall(r"hashpartitioning\(.*salt", plan)) == 2
        )
        assert joins._find_skewed_keys(skewed_df, ["key"], "salts").collect() == [
            (1, 18)
        ]
        assert [row.name for row in sorted(joined_df.collect())] == ["hot"] * 90 + [
            None
        ] * 9 + ["null"]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_carry_across_range_partitions(spark, descending):
    groups = {"hot": range(40), None: range(9), "single": [5]}
    df = create_small_dataframe(
        spark,
        [(name, v) for name in groups for v in groups[name]],
        "name string, value int",
    )
    actual = with_running_totals(
        df, ["name"], "value", {"sum": "value"}, descending=descending
    ).collect()

    expected = {}
    for name, values in groups.items():
        ordered = sorted(values, reverse=descending)
        for value, running_total, next_value in zip(
            ordered, accumulate(ordered), [*ordered[1:], None]
        ):
            expected[name, value] = (running_total, sum(ordered), next_value)
    assert {
        (r.name, r.value): (r.sum_through, r.sum_total, r.next_value) for r in actual
    } == expected


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(200).selectExpr("xxhash64(id) AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = sorted(
            with_row_numbers(df, "key").collect(), key=lambda row: row.key
        )
    assert [row.row_no for row in numbered_rows] == list(range(1, 201))
