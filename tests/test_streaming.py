"""Tests for streaming jobs with controlled arrival order, restarts and micro-batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from connsift.layout import CLASS_WEIGHTS, PROBABILITY_COLUMNS
from connsift.operators.cleaning import filter_valid_connections
from connsift.operators.counting import class_value_counts
from connsift.operators.forest import ForestSettings, TrainingSet, fit_forest, model
from connsift.operators.gain import feature_gains, gain_changes
from connsift.operators.labels import with_attack_class
from connsift.operators.preparation import Preprocessor
from connsift.plans.evaluate import Detector
from connsift.session import session_settings
from connsift.sources.raw_files import stream_lines
from connsift.sources.storage import list_folder, get_checkpoint_dir
from connsift.sources.tables import SCHEMAS, create_small_dataframe
from connsift.streaming import jobs
from connsift.streaming.keyed_table import KeyedTable
from connsift.streaming.replay import replay, create_table_replay_source
from tests.comparison import assert_same_table, count_shuffles
from tests.records import (
    create_arrow_table,
    make_timestamp,
    connection,
    create_dataframe,
    line,
    generate_connections,
)


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder = base_dir / table
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            create_arrow_table(list(rows)),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


def delete_last_commit(job_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("checkpoint*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def score(label: str, minutes: float | None, p_dos: float) -> dict:
    zeros = dict.fromkeys(PROBABILITY_COLUMNS.values(), 0.0)
    return {
        "label": label,
        "seen_at": make_timestamp(minutes),
        **zeros,
        "p_dos": p_dos,
        "p_normal": 1 - p_dos,
    }


def verdict(conn_id: int, minutes: float | None, label: str | None) -> dict:
    return {"conn_id": conn_id, "labelled_at": make_timestamp(minutes), "label": label}


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for updates in (
        [(1, "a"), (2, "a")],
        [],
        [(2, "b"), (3, "b")],
        [(1, "c")],
        [(None, "d")],
        [(None, "e")],
    ):
        table.upsert(
            create_small_dataframe(spark, updates, "key int, value string").coalesce(1)
        )
    assert sorted(table.read().collect(), key=str) == [
        (1, "c"),
        (2, "b"),
        (3, "b"),
        (None, "e"),
    ]
    assert (
        table.obsolete_parts()
        and len(table.read().inputFiles()) == len(table.parts()) <= 4
    )


def test_small_upserts_do_not_rewrite_large_part_and_obsolete_parts_expire(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    (large_part,) = table.parts()
    for key in range(10):
        table.upsert(
            create_small_dataframe(spark, [(key, 0)], "key long, value long").coalesce(
                1
            )
        )
    first_part, *others = table.parts()
    assert (
        first_part == large_part
        and len(others) <= 4
        and sum(part.size for part in others) < large_part.size / 100
    )
    assert len(table.obsolete_parts()) <= 5
    assert count_shuffles(table.read()) == 0
    assert table.read().selectExpr("count(*)", "count_if(value = 0)").first() == (
        100_000,
        10,
    )


def test_gains_update_incrementally_and_replay_is_idempotent(
    spark, attack_classes, tmp_path, monkeypatch
):
    row_counts = []
    monkeypatch.setattr(
        jobs,
        "gain_changes",
        lambda df: row_counts.append(df.count()) or gain_changes(df),
    )
    records = generate_connections(400, 1, dirt=0.02)
    features = ["count", "src_bytes"]
    source = FileStreamSource(spark, tmp_path, "training_connections")
    job = jobs.track_gains(source.stream, attack_classes, str(tmp_path), features)
    source.deliver(*records)
    job.catch_up()
    delete_last_commit(tmp_path)
    records.append(connection(count=records[0]["count"], label="perl."))
    source.deliver(records[-1])
    job.catch_up()

    labelled_df = with_attack_class(
        filter_valid_connections(create_dataframe(spark, records)), attack_classes
    )
    expected_df = feature_gains(
        class_value_counts(labelled_df, features), features
    ).select(*job.result().columns)
    assert_same_table(job.result().toArrow(), expected_df.toArrow())
    assert row_counts[0] == row_counts[1] > 1_000 and row_counts[2:] == [
        2 * len(features)
    ]


def test_confusion_counts_are_idempotent_on_replay(spark, attack_classes, tmp_path):
    scores = FileStreamSource(spark, tmp_path, "score_log")
    job = jobs.count_confusion(scores.stream, attack_classes, str(tmp_path))
    for p_dos in (0.9, 0.1):
        scores.deliver(score("smurf.", 0, 1), score("smurf.", 0, p_dos))
        job.catch_up()
        delete_last_commit(tmp_path)
    assert sorted(job.result().collect()) == [
        ("DoS", "DoS", 3, 0.75),
        ("DoS", "normal", 1, 0.25),
    ]


def test_flagged_connections_are_deduplicated_across_restarts(spark, tmp_path):
    feed = FileStreamSource(spark, tmp_path, "connection_feed")
    job = jobs.flag_connections(feed.stream, str(tmp_path))
    feed.deliver(connection(1), connection(1), connection(2, protocol_type="icmp"))
    job.catch_up()
    delete_last_commit(tmp_path)
    feed.deliver(connection(1), connection(3))
    job.catch_up()
    assert sorted(row.conn_id for row in job.result().collect()) == [1, 3]


def test_late_rows_update_hourly_utc_window_and_replay_is_idempotent(
    spark, attack_classes, tmp_path
):
    scores = FileStreamSource(spark, tmp_path, "score_log")
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        job = jobs.monitor_hourly_rates(scores.stream, attack_classes, str(tmp_path))
        scores.deliver(
            score("smurf.", 0, 0.9),
            score("normal.", 6000, 0.3),
            score("smurf.", None, 1),
        )
        job.catch_up()
        delete_last_commit(tmp_path)
        scores.deliver(score("smurf.", 59.9, 0.1))
        job.catch_up()
    hourly_rates = job.result().filter("attack = 'DoS'").toArrow().to_pylist()
    assert {
        r["hour_start"]: (r["row_count"], r["detection_rate"], r["false_alarm_rate"])
        for r in hourly_rates
    } == {
        make_timestamp(0): (2, 0.5, 0),
        make_timestamp(6000): (1, 0, 1),
    }


def test_upsert_labels_handles_early_late_and_missing_labels(
    spark, attack_classes, tmp_path
):
    feed = FileStreamSource(spark, tmp_path, "connection_feed")
    labels = FileStreamSource(spark, tmp_path, "feed_labels")
    job = jobs.upsert_labels(feed.stream, labels.stream, attack_classes, str(tmp_path))
    feed.deliver(connection(1), connection(2), connection(3))
    labels.deliver(
        verdict(1, 10, "smurf."), verdict(4, None, "satan."), verdict(5, 0, "spy.")
    )
    job.catch_up()
    delete_last_commit(tmp_path)
    feed.deliver(connection(4), connection(1))
    labels.deliver(
        verdict(1, 5, "spy."), verdict(1, 10, "normal."), verdict(3, None, None)
    )
    job.catch_up()
    assert sorted(
        (row.conn_id, row.label, row.attack) for row in job.result().collect()
    ) == [
        (1, "smurf.", "DoS"),
        (2, None, None),
        (3, None, "other"),
        (4, "satan.", "Probe"),
    ]


def test_raw_files_are_ingested_exactly_once_and_invalid_lines_are_quarantined(
    spark, attack_classes, tmp_path
):
    (tmp_path / "raw").mkdir()
    job = jobs.ingest_lines(
        stream_lines(spark, str(tmp_path / "raw")), attack_classes, str(tmp_path)
    )
    (tmp_path / "raw/first").write_text(f"{line()}\n{line()}\njunk\n")
    job.catch_up()
    delete_last_commit(tmp_path)
    (tmp_path / "raw/second").write_text(line(label="smurf."))
    job.catch_up()
    ingested_rows = sorted(
        (row.file_name, row.attack) for row in job.result().collect()
    )
    assert ingested_rows == [
        ("first", "normal"),
        ("first", "normal"),
        ("second", "DoS"),
    ]
    assert [
        row.raw_line for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ] == ["junk"]


@pytest.mark.parametrize(
    ("files", "rows_per_file", "batches"), [(1, 0, 1), (1, 6, 3), (3, 2, 3)]
)
def test_table_replay_processes_all_rows(
    spark, attack_classes, tmp_path, files, rows_per_file, batches
):
    (tmp_path / "log").mkdir()
    for file_index in range(files):
        pq.write_table(
            create_arrow_table([score("smurf.", 0, 1)] * 6)[:rows_per_file],
            tmp_path / f"log/{file_index}",
        )
    scores = create_table_replay_source(
        spark, f"{tmp_path}/log", SCHEMAS["score_log"], f"{tmp_path}/inbox"
    )
    confusion_counts = replay(
        jobs.count_confusion(scores.stream, attack_classes, str(tmp_path)), scores
    ).collect()
    assert sum(row.row_count for row in confusion_counts) == files * rows_per_file
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == batches


def test_streaming_predictions_match_batch_after_replay(
    spark, attack_classes, tmp_path, monkeypatch
):
    labelled_df = with_attack_class(
        create_dataframe(spark, generate_connections(200, 1)), attack_classes
    )
    preprocessor = Preprocessor.fit(labelled_df, f"{tmp_path}/preprocessor")
    prepared_df = preprocessor.transform(labelled_df, ["conn_id", "attack"])
    training_set = TrainingSet.build(
        prepared_df, ["z_count", "mm_same_srv_rate"], preprocessor.encoder.width
    )
    forest = fit_forest(
        training_set, CLASS_WEIGHTS, f"{tmp_path}/model", ForestSettings(trees=4)
    )
    detector = Detector(preprocessor, forest)
    monkeypatch.setattr(model, "BROADCAST_NODES", max(forest.tree_sizes))

    stream_records = generate_connections(40, 2)
    feed = FileStreamSource(spark, tmp_path, "connection_feed")
    job = jobs.classify_connections(feed.stream, detector, str(tmp_path))
    scratch_tables = list_folder(
        spark, f"{get_checkpoint_dir(spark)}/connsift", "scratch"
    )
    for micro_batch in (stream_records[:25], stream_records[20:] + stream_records[30:]):
        feed.deliver(*micro_batch)
        job.catch_up()
        delete_last_commit(tmp_path)
    assert len(forest.blocks()) > 1
    assert (
        list_folder(spark, f"{get_checkpoint_dir(spark)}/connsift", "scratch")
        == scratch_tables
    )
    batch_predictions_df = detector.classify(create_dataframe(spark, stream_records))
    assert sorted(job.result().drop("seen_at").collect()) == sorted(
        batch_predictions_df.collect()
    )
