"""Jobs that score and select features by information gain."""

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.expressions import array_of, quoted, text
from connsift.layout import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from connsift.operators import gain
from connsift.operators.counting import class_value_counts
from connsift.operators.greedy_selection import select_greedily
from connsift.operators.joins import union_with_source
from connsift.operators.labels import class_sizes
from connsift.operators.sampling import bootstrap
from connsift.operators.selection import (
    SAMPLE_ROWS,
    Selector,
    fit_selector,
    compute_target_gains,
)
from connsift.plans.select import export_selected_features, rank_scaled_features
from connsift.queries.inputs import (
    FULL,
    TRAINING,
    read_labelled_records,
    create_prepared_workspace,
    read_usable_records,
)
from connsift.sources.storage import new_folder, materialize_table


def label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of the class, DoS and Probe targets per dataset: the upper bound on information gain."""
    datasets = {
        name: read_labelled_records(spark, data_dir, name).select("attack")
        for name in (TRAINING, FULL)
    }
    return gain.target_entropies(
        union_with_source(datasets, "source_table"), "source_table"
    )


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact information gain of each of the 41 raw features over the full dataset."""
    df = read_labelled_records(spark, data_dir, FULL)
    numeric_gains_df, categorical_gains_df = (
        gain.feature_gains(class_value_counts(df, features), features)
        for features in (NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    )
    return numeric_gains_df.unionByName(categorical_gains_df).select(
        "feature", "distinct_values", "conditional_entropy", "information_gain"
    )


def batched_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's information gain within batches of 10,000 consecutive records."""
    return gain.batched_gains(
        read_labelled_records(spark, data_dir, FULL), NUMERIC_FEATURES
    )


def binned_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's information gain over 32 equal-frequency bins."""
    return gain.binned_gains(
        read_labelled_records(spark, data_dir, FULL), NUMERIC_FEATURES
    )


def one_vs_rest_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by one-vs-rest information gain for each class."""
    return gain.one_vs_rest_gains(
        read_labelled_records(spark, data_dir, FULL), NUMERIC_FEATURES
    )


def category_indicator_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information gain of each protocol, service and flag value to identify attack indicators."""
    return gain.indicator_gains(
        read_labelled_records(spark, data_dir, FULL), CATEGORICAL_FEATURES
    )


def sampled_feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate overall, DoS and Probe information gain from a stratified sample of up to 100,000 rows."""
    df = read_labelled_records(spark, data_dir, FULL)
    class_counts = class_sizes(df)
    row_count = sum(class_counts.values())
    sample_df = (
        bootstrap(df, SAMPLE_ROWS, sizes=class_counts)
        if row_count > SAMPLE_ROWS
        else df
    )
    gains_df, _ = compute_target_gains(sample_df, NUMERIC_FEATURES)
    sample_rows_expr = f"{min(row_count, SAMPLE_ROWS)}L AS sample_rows"
    return gains_df.selectExpr(
        "feature", sample_rows_expr, *gains_df.drop("feature").columns
    )


def top_features_by_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the basic selector: the top 25 numeric features by information gain, with their medians."""
    selector, report_df = fit_selector(
        read_usable_records(spark, data_dir, TRAINING), NUMERIC_FEATURES
    )
    selector.save(spark, f"{new_folder(spark, 'top_features_by_gain')}/selector.json")
    return report_df.select("feature", "feature_rank", "information_gain", "fill_value")


def project_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the full dataset onto a saved selector's 25 features, impute missing values and save the result."""
    output_dir = new_folder(spark, "project_selected_features")
    fitted_selector, _ = fit_selector(
        read_usable_records(spark, data_dir, TRAINING), NUMERIC_FEATURES
    )
    fitted_selector.save(spark, f"{output_dir}/selector.json")

    selector = Selector.load(spark, f"{output_dir}/selector.json")
    projected_df = selector.transform(
        read_labelled_records(spark, data_dir, FULL), ["conn_id", "attack"]
    )
    return materialize_table(projected_df, f"{output_dir}/reduced").selectExpr(
        "conn_id",
        "attack",
        f"{array_of(map(quoted, selector.features))} AS selected_values",
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the selection stage and return its ranking of the 84 scaled features."""
    workspace, _ = create_prepared_workspace(spark, data_dir, "select_features")
    workspace.run({"select": workspace.selection()})
    return spark.read.parquet(f"{workspace.output('select').current().folder}/ranking")


def export_selected_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and val sets as CSV with the top 25 features, ranked on the train split only."""
    workspace, prepared = create_prepared_workspace(
        spark, data_dir, "export_selected_sets"
    )
    selector, _ = rank_scaled_features(prepared, train_only=True)
    export_selected_features(
        prepared, selector.features, ["train", "val"], f"{workspace.root}/export"
    )
    return prepared.training.selectExpr(
        "conn_id",
        "split",
        "attack",
        f"{array_of(map(text, selector.features))} AS selected_features",
        f"{array_of(map(quoted, selector.features))} AS selected_values",
    )


def greedy_gain_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 25 features by marginal information gain to exclude redundant ones."""
    return select_greedily(
        read_labelled_records(spark, data_dir, TRAINING), NUMERIC_FEATURES
    )
