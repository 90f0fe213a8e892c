"""Data quality audits of the captures: missing values, dropped rows, unknown values, drift and traffic profiles."""

from pyspark.sql import DataFrame, SparkSession

from connsift.layout import FEATURES, NUMERIC_FEATURES
from connsift.operators import profiles
from connsift.operators.cleaning import (
    count_filter_outcomes,
    filter_valid_connections,
    missing_cells,
)
from connsift.operators.correlation import pairwise_correlations
from connsift.operators.counting import estimate_distinct_values
from connsift.operators.encoding import unseen_categories
from connsift.operators.joins import union_with_source
from connsift.operators.labels import unknown_labels, with_attack_class
from connsift.operators.scaling import Scaler
from connsift.queries.inputs import (
    FULL,
    LEGACY,
    TRAINING,
    attack_classes,
    read_labelled_records,
    read_usable_records,
)
from connsift.sources.tables import read_table

_CAPTURES = (TRAINING, FULL, LEGACY)


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and kept by the protocol and byte filters in each capture."""
    counts_by_table = {
        name: count_filter_outcomes(read_table(spark, data_dir, name))
        for name in _CAPTURES
    }
    return union_with_source(counts_by_table, "source_table")


def filter_loss_by_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and fraction of rows filtered out before modelling, per raw label."""
    counts_df = count_filter_outcomes(read_table(spark, data_dir, FULL), ["label"])
    return with_attack_class(counts_df, attack_classes(spark, data_dir)).selectExpr(
        "label",
        "attack",
        *counts_df.drop("label").columns,
        "(rows_in - rows_kept) / rows_in AS lost_share"
    )


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the training and full captures, per feature and in total."""
    missing_by_table = {
        name: missing_cells(read_table(spark, data_dir, name), FEATURES)
        for name in (TRAINING, FULL)
    }
    return union_with_source(missing_by_table, "source_table")


def unknown_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw labels in each capture that have no class mapping, with their row counts."""
    capture_dfs = {
        name: read_table(spark, data_dir, name).select("conn_id", "label")
        for name in _CAPTURES
    }
    return unknown_labels(
        union_with_source(capture_dfs, "source_table"),
        attack_classes(spark, data_dir),
        "source_table",
    )


def unseen_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories in the full capture that were unseen in training and would be encoded as all zeros."""
    training_df = filter_valid_connections(read_table(spark, data_dir, TRAINING))
    return unseen_categories(training_df, read_usable_records(spark, data_dir, FULL))


def feature_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the full capture's drift from the training ranges and means that saved scalers rely on."""
    scaler = Scaler.fit(
        filter_valid_connections(read_table(spark, data_dir, TRAINING)),
        NUMERIC_FEATURES,
    )
    return profiles.compute_range_drift(
        filter_valid_connections(read_table(spark, data_dir, FULL)), scaler
    )


def approximate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality, which drives one-hot width and the cost of computing information gain."""
    return estimate_distinct_values(read_table(spark, data_dir, FULL), FEATURES)


def flag_rates_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each rule flag fires in each class of valid traffic."""
    return profiles.compute_flag_rates(read_usable_records(spark, data_dir, FULL))


def rule_flag_detection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each rule flag as a standalone detector of its target class."""
    return profiles.evaluate_rules(read_usable_records(spark, data_dir, FULL))


def service_attack_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each service's volume, attack mix and median bytes in both directions."""
    return profiles.profile_traffic(
        read_labelled_records(spark, data_dir, FULL), "service"
    )


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score per class and feature, relative to all valid traffic."""
    return profiles.profile_classes(
        read_usable_records(spark, data_dir, FULL), NUMERIC_FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features in valid traffic to identify redundant features."""
    return pairwise_correlations(
        filter_valid_connections(read_table(spark, data_dir, FULL)), NUMERIC_FEATURES
    )
