"""Input readers and workspace helpers shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from connsift.operators.cleaning import filter_valid_connections
from connsift.operators.labels import with_attack_class
from connsift.operators.thresholds import with_decisions
from connsift.plans.prepare import PreparedData
from connsift.plans.run import Stage, Workspace, prepare_from_tables
from connsift.plans.train import fit_weighted, load_training_set
from connsift.sources.raw_files import read_lines, write_lines
from connsift.sources.storage import new_folder
from connsift.sources.tables import read_table

TRAINING = "training_connections"
FULL = "connections"
LEGACY = "legacy_connections"


def attack_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_classes")


def read_labelled_records(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read all rows of a table and add the ``attack`` class column."""
    return with_attack_class(
        read_table(spark, data_dir, table_name), attack_classes(spark, data_dir)
    )


def read_usable_records(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table's valid connections and add the ``attack`` class column."""
    return filter_valid_connections(read_labelled_records(spark, data_dir, table_name))


def read_logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged scores with their actual class and thresholded prediction."""
    return with_decisions(read_labelled_records(spark, data_dir, "score_log"))


def restore_archived_lines(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Restore the archived lines to raw files in ``output_dir`` and read them back."""
    write_lines(read_table(spark, data_dir, "connection_lines"), output_dir)
    return read_lines(spark, output_dir)


def build_prepare_stage(spark: SparkSession, data_dir: str, with_test: bool) -> Stage:
    """Build the preparation stage for the training dataset, optionally using the full dataset as the test set."""
    test_df = read_table(spark, data_dir, FULL) if with_test else None
    return prepare_from_tables(
        read_table(spark, data_dir, TRAINING), test_df, attack_classes(spark, data_dir)
    )


def create_prepared_workspace(
    spark: SparkSession, data_dir: str, job_name: str, with_test: bool = False
) -> tuple[Workspace, PreparedData]:
    """Create a workspace, run the preparation stage and return the workspace and prepared data."""
    workspace = Workspace(spark, new_folder(spark, job_name))
    workspace.run({"prepare": build_prepare_stage(spark, data_dir, with_test)})
    return workspace, workspace.prepared()


def create_fitted_workspace(
    spark: SparkSession, data_dir: str, job_name: str, with_test: bool = False
) -> tuple[Workspace, PreparedData]:
    """Run :func:`create_prepared_workspace`, then fit and save the default random forest without reports."""
    workspace, prepared = create_prepared_workspace(
        spark, data_dir, job_name, with_test
    )

    def fit_model(output_dir: str) -> dict:
        return {
            "node_count": fit_weighted(
                load_training_set(prepared), f"{output_dir}/model"
            ).node_count
        }

    workspace.run({"train": fit_model})
    return workspace, prepared
