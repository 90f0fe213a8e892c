"""Ingestion and export jobs: raw files, schema alignment, paired CSV files and the labelled feed."""

from pyspark.sql import DataFrame, SparkSession

from connsift.layout import FEATURES, RECORD_FIELDS, RECORD_SCHEMA
from connsift.operators.cleaning import (
    FEATURE_SCHEMA,
    find_missing_columns,
    align_to_schema,
    filter_valid_connections,
)
from connsift.operators.joins import union_with_source
from connsift.operators.labels import join_verdicts, with_attack_class
from connsift.plans.ingest import ingest_stage, read_ingested_records
from connsift.queries.inputs import (
    FULL,
    LEGACY,
    TRAINING,
    attack_classes,
    restore_archived_lines,
    read_usable_records,
)
from connsift.sources.csv_pairs import read_csv_pair, write_csv_pair
from connsift.sources.raw_files import audit_lines, invalid_lines
from connsift.sources.storage import new_folder, materialize_table, write_json
from connsift.sources.tables import read_table
from connsift.sources.versions import VersionStore


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest plain-text and gzip files, quarantine malformed lines and save the valid connections."""
    output_dir = new_folder(spark, "ingest_raw_files")
    lines_df = restore_archived_lines(spark, data_dir, f"{output_dir}/raw")
    version = VersionStore(spark, f"{output_dir}/ingested").publish(
        lambda version_dir: ingest_stage(lines_df, version_dir)
    )
    return read_ingested_records(spark, version.folder).selectExpr(
        "file_name", *RECORD_FIELDS
    )


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed line with its rejection reason so that it can be repaired."""
    invalid_df = invalid_lines(read_table(spark, data_dir, "connection_lines"))
    return materialize_table(
        invalid_df, f"{new_folder(spark, 'quarantine_malformed_lines')}/quarantine"
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid, filtered and retained lines in each file."""
    return audit_lines(read_table(spark, data_dir, "connection_lines"))


def combine_filtered_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid connections from all three datasets and save them with the standard schema."""
    datasets = {
        name: align_to_schema(
            filter_valid_connections(read_table(spark, data_dir, name)),
            RECORD_SCHEMA,
            ["conn_id"],
        )
        for name in (TRAINING, FULL, LEGACY)
    }
    output_dir = new_folder(spark, "combine_filtered_sources")
    return materialize_table(
        union_with_source(datasets, "source_table"), f"{output_dir}/connections"
    )


def align_legacy_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align legacy records to the training schema and write the added feature names as JSON."""
    legacy_df = read_table(spark, data_dir, LEGACY)
    training_schema = read_table(spark, data_dir, TRAINING).schema
    output_dir = new_folder(spark, "align_legacy_schema")
    write_json(
        spark,
        f"{output_dir}/added_features.json",
        find_missing_columns(legacy_df, training_schema),
    )
    return align_to_schema(legacy_df, training_schema)


def export_and_pair_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export features and classes as CSV without IDs, then read them back joined by row position."""
    output_dir = new_folder(spark, "export_and_pair_csv_files")
    df = align_to_schema(
        read_usable_records(spark, data_dir, FULL), keep=["conn_id", "attack"]
    )
    write_csv_pair(df, "conn_id", FEATURES, "attack", output_dir)
    return read_csv_pair(spark, output_dir, FEATURE_SCHEMA, "attack string")


def attach_feed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each connection in the feed to its latest analyst label."""
    feed_df = align_to_schema(
        read_table(spark, data_dir, "connection_feed"), keep=["conn_id"]
    )
    labelled_df = join_verdicts(feed_df, read_table(spark, data_dir, "feed_labels"))
    return with_attack_class(labelled_df, attack_classes(spark, data_dir))
