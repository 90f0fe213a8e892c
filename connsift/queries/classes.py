"""Jobs for attack class mapping, class weights, and stratified splits and samples."""

from pyspark.sql import DataFrame, SparkSession

from connsift.layout import CLASS_WEIGHTS
from connsift.operators.joins import union_with_source
from connsift.operators.labels import (
    class_shares,
    class_sizes,
    with_one_vs_rest_targets,
    with_row_weights,
)
from connsift.operators.sampling import bootstrap, train_quotas, with_split
from connsift.operators.selection import SAMPLE_ROWS
from connsift.plans.reports import write_class_weights
from connsift.queries.inputs import (
    FULL,
    TRAINING,
    read_labelled_records,
    read_usable_records,
)
from connsift.session import run_concurrently
from connsift.sources.storage import new_folder
from connsift.sources.tables import create_small_dataframe

SAMPLE_SIZES = (SAMPLE_ROWS, 1_000)


def map_attack_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each connection to its attack class and add one-vs-rest targets for DoS and Probe."""
    return with_one_vs_rest_targets(
        read_labelled_records(spark, data_dir, FULL).select(
            "conn_id", "label", "attack"
        )
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the valid rows in the training and full captures."""
    capture_dfs = {
        name: read_usable_records(spark, data_dir, name).select("attack")
        for name in (TRAINING, FULL)
    }
    return class_shares(union_with_source(capture_dfs, "source_table"), "source_table")


def training_row_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample weight of each valid training row and write the class weights as CSV."""
    write_class_weights(spark, CLASS_WEIGHTS, new_folder(spark, "training_row_weights"))
    return with_row_weights(
        read_usable_records(spark, data_dir, TRAINING).select("conn_id", "attack")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid training rows 80/20 into train and val, stratified by class."""
    return with_split(
        read_usable_records(spark, data_dir, TRAINING).select("conn_id", "attack")
    )


def split_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class row counts for the train, val and test splits, derived from class sizes alone."""
    train_val_sizes, test_sizes = run_concurrently(
        spark,
        lambda: class_sizes(read_usable_records(spark, data_dir, TRAINING)),
        lambda: class_sizes(read_usable_records(spark, data_dir, FULL)),
    )
    train_sizes = train_quotas(train_val_sizes)
    val_sizes = {
        name: size - train_sizes[name] for name, size in train_val_sizes.items()
    }
    report_rows = [
        (split, attack, size, size / sum(sizes.values()))
        for split, sizes in (
            ("train", train_sizes),
            ("val", val_sizes),
            ("test", test_sizes),
        )
        for attack, size in sizes.items()
        if size
    ]
    return create_small_dataframe(
        spark,
        report_rows,
        "split string, attack string, row_count bigint, split_share double",
    )


def stratified_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a large and a small stratified sample of the full capture, with replacement."""
    labelled_df = read_labelled_records(spark, data_dir, FULL).select(
        "conn_id", "attack"
    )
    sizes = class_sizes(labelled_df)
    samples_by_size = {
        sample_size: bootstrap(labelled_df, sample_size, sizes=sizes)
        for sample_size in SAMPLE_SIZES
    }
    return union_with_source(samples_by_size, "sample_size").select(
        "sample_size", "attack", "draw_no", "conn_id"
    )
