"""Streaming jobs run by replaying stored tables in several batches, with a restart after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from connsift.queries.inputs import TRAINING, attack_classes, create_fitted_workspace
from connsift.sources.storage import new_folder
from connsift.sources.tables import SCHEMAS, read_table, table_path
from connsift.streaming import jobs
from connsift.streaming.replay import (
    ReplaySource,
    create_line_replay_source,
    replay,
    create_table_replay_source,
)


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files as they arrive and count the stored records per file and class."""
    work_dir = new_folder(spark, "stream_raw_file_ingest")
    line_source = create_line_replay_source(
        read_table(spark, data_dir, "connection_lines"), f"{work_dir}/raw"
    )
    records_df = replay(
        jobs.ingest_lines(
            line_source.stream, attack_classes(spark, data_dir), work_dir
        ),
        line_source,
    )
    return records_df.groupBy("file_name", "attack").agg(count("*").alias("row_count"))


def stream_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the live feed, add rule flags and save the deduplicated connections."""
    work_dir = new_folder(spark, "stream_rule_flags")
    feed_source = _create_replay_source(spark, data_dir, "connection_feed", work_dir)
    return replay(jobs.flag_connections(feed_source.stream, work_dir), feed_source)


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the live feed with the saved random forest and the threshold rule."""
    workspace, _ = create_fitted_workspace(spark, data_dir, "stream_forest_scoring")
    work_dir = f"{workspace.root}/stream"
    feed_source = _create_replay_source(spark, data_dir, "connection_feed", work_dir)
    return replay(
        jobs.classify_connections(feed_source.stream, workspace.detector(), work_dir),
        feed_source,
    )


def stream_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running confusion matrix over the logged scores."""
    work_dir = new_folder(spark, "stream_confusion_counts")
    score_source = _create_replay_source(spark, data_dir, "score_log", work_dir)
    return replay(
        jobs.count_confusion(
            score_source.stream, attack_classes(spark, data_dir), work_dir
        ),
        score_source,
    )


def stream_hourly_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly DoS and Probe detection and false alarm rates, updating them for late-arriving scores."""
    work_dir = new_folder(spark, "stream_hourly_detection_rates")
    score_source = _create_replay_source(spark, data_dir, "score_log", work_dir)
    return replay(
        jobs.monitor_hourly_rates(
            score_source.stream, attack_classes(spark, data_dir), work_dir
        ),
        score_source,
    )


def stream_label_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the connection feed and the label stream into one current-state table of connections."""
    work_dir = new_folder(spark, "stream_label_upsert")
    feed_source = _create_replay_source(spark, data_dir, "connection_feed", work_dir)
    label_source = _create_replay_source(spark, data_dir, "feed_labels", work_dir)
    job = jobs.upsert_labels(
        feed_source.stream,
        label_source.stream,
        attack_classes(spark, data_dir),
        work_dir,
    )
    return replay(job, feed_source, label_source)


def stream_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each numeric feature's information gain as labelled records arrive."""
    work_dir = new_folder(spark, "stream_information_gain")
    record_source = _create_replay_source(spark, data_dir, TRAINING, work_dir)
    return replay(
        jobs.track_gains(
            record_source.stream, attack_classes(spark, data_dir), work_dir
        ),
        record_source,
    )


def _create_replay_source(
    spark: SparkSession, data_dir: str, table_name: str, work_dir: str
) -> ReplaySource:
    return create_table_replay_source(
        spark,
        table_path(data_dir, table_name),
        SCHEMAS[table_name],
        f"{work_dir}/inbox_{table_name}",
    )
