"""Test rule flags, scaling, imputation and encoding on small, hand-verifiable inputs."""

import math

import pytest

from connsift.functions.rules import RULE_NAMES
from connsift.layout import RECORD_SCHEMA
from connsift.operators import encoding
from connsift.operators.cleaning import (
    align_to_schema,
    filter_valid_connections,
    with_rule_flags,
)
from connsift.operators.encoding import Encoder
from connsift.operators.quantiles import fit_medians, impute
from connsift.operators.scaling import Scaler
from connsift.plans.statistics import RunningStatistics
from connsift.sources.tables import create_small_dataframe
from tests.records import connection, create_dataframe


def test_valid_connections_require_finite_positive_bytes(spark):
    values = [1.0, 0.0, -1.0, None, math.nan, math.inf]
    df = create_dataframe(
        spark,
        [connection(conn_id, dst_bytes=value) for conn_id, value in enumerate(values)],
    )
    assert [row.conn_id for row in filter_valid_connections(df).collect()] == [0]


def test_rule_flags_handle_boundary_and_missing_values(spark):
    cases = [
        ({"src_bytes": 1e6, "dst_bytes": 1000.0, "srv_count": 50.0}, (0, 0, 0, 1)),
        ({"src_bytes": None, "dst_bytes": 1e6 + 1, "srv_count": 51.0}, (1, 1, 1, 1)),
        (
            {"src_bytes": math.nan, "dst_bytes": math.inf, "srv_count": math.nan},
            (0, 0, 0, 1),
        ),
        ({"srv_count": 51.0, "same_srv_rate": 0.1, "service": "HTTP"}, (0, 0, 0, 0)),
        ({"duration": -math.inf, "dst_bytes": 1001.0, "service": None}, (0, 0, 0, 0)),
    ]
    flagged_df = with_rule_flags(
        create_dataframe(spark, [connection(**overrides) for overrides, _ in cases])
    )
    assert list(map(tuple, flagged_df.select(*RULE_NAMES).collect())) == [
        flags for _, flags in cases
    ]


def test_schema_alignment_is_idempotent_and_rejects_missing_string_columns(spark):
    df = create_dataframe(spark, [connection(count=math.inf, remark="old")]).drop("hot")
    aligned_df = align_to_schema(df, RECORD_SCHEMA)
    assert aligned_df.columns == RECORD_SCHEMA.names
    assert (aligned_df.first()["hot"], aligned_df.first()["count"]) == (0.0, None)
    assert align_to_schema(aligned_df, RECORD_SCHEMA).collect() == aligned_df.collect()
    with pytest.raises(ValueError, match="service"):
        align_to_schema(df.drop("service"), RECORD_SCHEMA)


def test_scaler_handles_varying_constant_and_all_missing_features(spark, tmp_path):
    schema = "`a.b` double, constant double, empty double"
    training_df = create_small_dataframe(
        spark, [(1.0, 0.1, None), (5.0, 0.1, math.nan), (math.inf, 0.1, None)], schema
    )
    Scaler.fit(training_df, training_df.columns).save(
        spark, str(tmp_path / "scaler.json")
    )
    scaler = Scaler.load(spark, str(tmp_path / "scaler.json"))

    df = create_small_dataframe(
        spark, [(9.0, 2.1, 1.0), (math.nan, None, None)], schema
    )
    assert list(
        map(tuple, df.selectExpr(*scaler.zscores(), *scaler.minmax_scores()).collect())
    ) == [
        (3.0, 2.0, None, 2.0, 0.0, None),
        (None,) * 6,
    ]


def test_median_averages_middle_values_for_even_count(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.inf]
    df = create_small_dataframe(
        spark, [(value, None) for value in values], "size double, empty double"
    )
    fill_values = fit_medians(df, df.columns)
    assert fill_values == {"size": 2.5, "empty": None}
    assert list(map(tuple, impute(df, fill_values, "filled").collect()))[3:] == [
        (10.0, None, 0),
        (2.5, None, 1),
        (2.5, None, 1),
    ]


def test_one_hot_encoding_handles_edge_case_and_unseen_categories(
    spark, tmp_path, monkeypatch
):
    def create_services_df(*names):
        return create_small_dataframe(
            spark, [(name,) for name in names], "service string"
        )

    Encoder.fit(
        create_services_df("a.b", "http", "HTTP", None, "nan", "http"),
        str(tmp_path),
        ["service"],
    )
    encoder = Encoder.load(spark, str(tmp_path))
    one_hot_df = encoder.expand(
        encoder.transform(create_services_df("http", None, "unseen"))
    )
    assert one_hot_df.columns[1:] == [
        f"service_{name}" for name in ("HTTP", "a.b", "http#2", "nan", "nan#4")
    ]
    assert {row[0]: row[1:] for row in one_hot_df.collect()} == {
        "http": (0, 0, 1, 0, 0),
        None: (0, 0, 0, 0, 1),
        "unseen": (0, 0, 0, 0, 0),
    }
    monkeypatch.setattr(encoding, "MAX_INDICATOR_COLUMNS", 4)
    with pytest.raises(ValueError, match="too many"):
        encoder.expand(one_hot_df)


def test_running_statistics_skip_duplicate_loads_and_preserve_precision(
    spark, tmp_path
):
    def create_batch_df(*offsets):
        return create_small_dataframe(
            spark, [(1e12 + offset,) for offset in offsets], "size double"
        )

    def open_statistics():
        return RunningStatistics(spark, str(tmp_path), ["size", "absent"])

    assert open_statistics().add("monday", create_batch_df(1, 3))
    assert open_statistics().add("tuesday", create_batch_df(5, 7))
    assert not open_statistics().add("monday", create_batch_df(1, 3))
    history = {
        (row.load_no, row.feature): row[2:]
        for row in open_statistics().history().collect()
    }
    assert len(history) == 4
    assert history[2, "size"] == (
        4,
        1e12 + 4,
        pytest.approx(math.sqrt(5)),
        1e12 + 1,
        1e12 + 7,
    )
    assert history[2, "absent"] == (0, None, None, None, None)
