"""Tests for versioned outputs, JSON files, the checkpoint directory and paired CSV files."""

from pathlib import Path

import pytest

from connsift.session import run_concurrently, session_settings
from connsift.sources import csv_pairs
from connsift.sources.storage import read_json, get_checkpoint_dir, snapshot, write_json
from connsift.sources.tables import read_table
from connsift.sources.versions import VersionStore
from tests.records import EDGE_CASE_TEXTS, create_dataframe


def test_uncommitted_version_is_not_read_or_reused(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "run [1]"))

    def fail_after_partial_write(output_dir):
        spark.range(1).write.parquet(output_dir)
        raise InterruptedError

    assert store.latest() is None
    store.publish(lambda _: {"rows": 1})
    with pytest.raises(InterruptedError):
        store.publish(fail_after_partial_write)
    assert (store.current().number, store.current().manifest) == (1, {"rows": 1})
    assert store.publish(lambda _: {"rows": 2}).number == 3
    assert store.current().manifest == {"rows": 2}


def test_json_files_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "new/state.json")
    write_json(spark, path, {"name": "tél", "value": 0.1 + 0.2})
    with pytest.raises(FileExistsError):
        write_json(spark, path, {})
    assert read_json(spark, path) == {"name": "tél", "value": 0.1 + 0.2}


def test_snapshots_are_written_to_checkpoint_dir(spark):
    snapshot_df = snapshot(spark.range(3))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in snapshot_df.inputFiles()
    )
    assert snapshot_df.count() == 3


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "17", "connsift.test": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "17"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "17"
    assert spark.conf.get("connsift.test", None) is None


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda: 1, spark.range(2).count) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_built_in_attack_classes_match_sample_table(spark, attack_classes, tiny_dir):
    assert sorted(attack_classes.collect()) == sorted(
        read_table(spark, tiny_dir, "attack_classes").collect()
    )


def test_csv_pair_round_trip_preserves_order_and_values_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pairs, "RECORDS_PER_FILE", 4)
    rows = [
        {
            "conn_id": 3 * index,
            "service": text,
            "hot": index / 7 or None,
            "attack": f"class {index}",
        }
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    csv_pairs.write_csv_pair(
        create_dataframe(spark, rows[::-1]),
        "conn_id",
        ["service", "hot"],
        "attack",
        str(tmp_path),
    )
    paired_df = csv_pairs.read_csv_pair(
        spark, str(tmp_path), "service string, hot double", "attack string"
    )
    assert len(list(tmp_path.glob("features/*.csv"))) > 1
    assert sorted(map(tuple, paired_df.collect())) == [
        (row_number, row["service"], row["hot"], row["attack"])
        for row_number, row in enumerate(rows, start=1)
    ]


def write_files(output_dir: Path, files: dict[str, str]) -> None:
    output_dir.mkdir()
    for name, content in files.items():
        (output_dir / name).write_text(content)


def test_part_files_are_sorted_numerically(spark, tmp_path):
    file_names = [
        "part-99999-x-c999.csv",
        "part-99999-x-c1000.csv",
        "part-100000-x-c000.csv",
    ]
    write_files(
        tmp_path / "parts",
        {name: f"place\n{index}\n" for index, name in enumerate(file_names, start=1)},
    )
    numbered_df = csv_pairs.read_csv_with_row_numbers(
        spark, str(tmp_path / "parts"), "place int"
    )
    assert sorted(map(tuple, numbered_df.collect())) == [(1, 1), (2, 2), (3, 3)]


def test_read_csv_pair_rejects_mismatched_row_counts(spark, tmp_path):
    write_files(tmp_path / "features", {"a.csv": "hot\n1\n2\n"})
    write_files(tmp_path / "classes", {"a.csv": "attack\nDoS\n"})
    with pytest.raises(ValueError, match="2 feature records with 1 classes"):
        csv_pairs.read_csv_pair(spark, str(tmp_path), "hot double", "attack string")
