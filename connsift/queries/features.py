"""Feature engineering jobs: rule flags, scaling, imputation and one-hot encoding."""

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.rules import RULE_DESCRIPTIONS, RULE_NAMES
from connsift.layout import NUMERIC_FEATURES
from connsift.operators.cleaning import filter_valid_connections, with_rule_flags
from connsift.operators.counting import value_counts
from connsift.operators.encoding import POSITIONS, Encoder
from connsift.operators.joins import union_with_source
from connsift.operators.preparation import feature_order
from connsift.operators.quantiles import estimate_medians, fit_medians, impute, medians
from connsift.operators.scaling import Scaler, summarize_counts
from connsift.plans.prepare import SPLITS
from connsift.plans.statistics import RunningStatistics
from connsift.queries.inputs import FULL, LEGACY, TRAINING, create_prepared_workspace
from connsift.sources.storage import new_folder, snapshot, materialize_table, write_json
from connsift.sources.tables import read_table


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four rule flags for each connection and write the rule descriptions as JSON."""
    write_json(
        spark, f"{new_folder(spark, 'rule_flags')}/rule_flags.json", RULE_DESCRIPTIONS
    )
    return with_rule_flags(read_table(spark, data_dir, FULL)).select(
        "conn_id", *RULE_NAMES
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the ordered category vocabulary for protocol, service and flag."""
    training_df = read_table(spark, data_dir, TRAINING)
    return Encoder.fit(training_df, new_folder(spark, "category_vocabulary")).vocabulary


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the full dataset as sparse vectors using the training vocabulary."""
    encoder = Encoder.fit(
        read_table(spark, data_dir, TRAINING), new_folder(spark, "one_hot_encode")
    )
    encoded_df = encoder.transform(read_table(spark, data_dir, FULL))
    return encoded_df.selectExpr(
        "conn_id", f"{encoder.width} AS vector_size", POSITIONS
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the catalog of prepared features in the order that downstream stages rely on."""
    output_dir = new_folder(spark, "feature_catalog")
    encoder = Encoder.fit(
        filter_valid_connections(read_table(spark, data_dir, TRAINING)),
        f"{output_dir}/encoder",
    )
    return materialize_table(feature_order(encoder), f"{output_dir}/feature_order")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each numeric feature's count, mean, standard deviation, range and exact median."""
    counts_df = snapshot(
        value_counts(read_table(spark, data_dir, TRAINING), NUMERIC_FEATURES)
    )
    statistics_df = summarize_counts(counts_df, NUMERIC_FEATURES).join(
        medians(counts_df), "feature", "left"
    )
    return materialize_table(
        statistics_df, f"{new_folder(spark, 'scaler_statistics')}/statistics"
    )


def update_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored statistics from three datasets, reading each dataset once."""
    statistics = RunningStatistics(spark, new_folder(spark, "update_scaler_statistics"))
    for name in (TRAINING, LEGACY, FULL):
        statistics.add(name, read_table(spark, data_dir, name))
    return statistics.history()


def zscore_with_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the full dataset using the training mean and population standard deviation."""
    scaler = Scaler.fit(read_table(spark, data_dir, TRAINING), NUMERIC_FEATURES)
    return read_table(spark, data_dir, FULL).selectExpr("conn_id", *scaler.zscores())


def minmax_with_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the full dataset using the training ranges, so values stay comparable with training."""
    scaler = Scaler.fit(read_table(spark, data_dir, TRAINING), NUMERIC_FEATURES)
    return read_table(spark, data_dir, FULL).selectExpr(
        "conn_id", *scaler.minmax_scores()
    )


def minmax_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the full dataset to [0, 1] using its own feature ranges."""
    df = read_table(spark, data_dir, FULL)
    return df.selectExpr("conn_id", *Scaler.fit(df, NUMERIC_FEATURES).minmax_scores())


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the full dataset with exact training medians and count imputations per row."""
    fill_values = fit_medians(read_table(spark, data_dir, TRAINING), NUMERIC_FEATURES)
    df = read_table(spark, data_dir, FULL).selectExpr("conn_id", *NUMERIC_FEATURES)
    return impute(df, fill_values, count_as="imputed_cells")


def approximate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full dataset's medians in bounded memory, with a relative rank error of at most 0.001."""
    return estimate_medians(read_table(spark, data_dir, FULL), NUMERIC_FEATURES)


def prepare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation stage and return the stored train, val and test sets."""
    _, prepared = create_prepared_workspace(
        spark, data_dir, "prepare_datasets", with_test=True
    )
    return union_with_source({name: prepared.split(name) for name in SPLITS}, "split")
