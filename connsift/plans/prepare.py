"""The preparation stage: fit scaling and encoding, split, and write the train, val and test sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.rules import RULE_DESCRIPTIONS
from connsift.operators.cleaning import find_missing_columns, filter_valid_connections
from connsift.operators.labels import with_attack_class
from connsift.operators.preparation import Preprocessor, feature_order, fit_scaler
from connsift.operators.sampling import with_split
from connsift.session import run_concurrently
from connsift.sources.csv_pairs import write_csv_pair
from connsift.sources.storage import materialize_table, write_json
from connsift.sources.tables import SCHEMAS

SPLITS = ("train", "val", "test")


@dataclass(frozen=True)
class PrepareSettings:
    """Controls which rows the preprocessing statistics are fitted on.

    By default they are fitted on the whole training capture, before it is split, and the test set
    is min-max scaled by its own ranges. ``fit_on_train_only`` excludes validation rows from the fit;
    ``freeze_ranges`` scales the test set by the training ranges, as in streaming.
    """

    fit_on_train_only: bool = False
    freeze_ranges: bool = False


@dataclass(frozen=True)
class PreparedData:
    """Provides access to the outputs that :func:`prepare_stage` wrote to ``folder``."""

    spark: SparkSession
    folder: str

    @cached_property
    def preprocessor(self) -> Preprocessor:
        return Preprocessor.load(self.spark, f"{self.folder}/preprocessor")

    @cached_property
    def attack_classes(self) -> DataFrame:
        """The ``label`` to ``attack`` lookup table used to label the datasets."""
        return self.spark.read.json(
            f"{self.folder}/attack_classes", SCHEMAS["attack_classes"]
        )

    @cached_property
    def records(self) -> DataFrame:
        """The valid training records before scaling, with ``attack`` and ``split`` columns."""
        return self.spark.read.parquet(f"{self.folder}/records")

    @cached_property
    def training(self) -> DataFrame:
        """The combined train and val sets, distinguished by the ``split`` column."""
        return self.spark.read.parquet(f"{self.folder}/training")

    def split(self, name: str) -> DataFrame:
        """Return the named split with ``conn_id``, ``attack`` and the feature columns."""
        if name not in SPLITS:
            raise ValueError(f"{name!r} is none of {SPLITS}")
        if name == "test":
            return self.spark.read.parquet(f"{self.folder}/test")
        return self.training.filter(f"split = '{name}'").drop("split")

    def export_csv(
        self, name: str, output_dir: str, features: Sequence[str] | None = None
    ) -> None:
        """Export a split as separate feature and label CSVs. Defaults to all features, with categories one-hot encoded."""
        df = self.split(name)
        export_df = (
            df.select("conn_id", "attack", *features)
            if features
            else self.preprocessor.encoder.expand(df)
        )
        write_csv_pair(
            export_df,
            "conn_id",
            export_df.drop("conn_id", "attack").columns,
            "attack",
            output_dir,
        )


def prepare_stage(
    training_df: DataFrame,
    test_df: DataFrame | None,
    attack_classes_df: DataFrame,
    output_dir: str,
    settings: PrepareSettings = PrepareSettings(),
) -> dict:
    """Preprocess the valid rows of a training capture and an optional test capture.

    Both need a unique bigint ``conn_id``. A numeric feature missing from either is filled with 0.
    Returns the written row counts and the names of the missing features.
    """
    spark = training_df.sparkSession
    valid_df = filter_valid_connections(training_df)

    def split_records() -> DataFrame:
        return materialize_table(
            with_split(with_attack_class(valid_df, attack_classes_df)),
            f"{output_dir}/records",
        )

    def fit_preprocessor(df: DataFrame) -> Preprocessor:
        return Preprocessor.fit(df, f"{output_dir}/preprocessor")

    records_df, preprocessor, test_scaler = run_concurrently(
        spark,
        split_records,
        lambda: None if settings.fit_on_train_only else fit_preprocessor(valid_df),
        lambda: (
            None
            if settings.freeze_ranges or test_df is None
            else fit_scaler(filter_valid_connections(test_df))
        ),
    )
    preprocessor = preprocessor or fit_preprocessor(
        records_df.filter("split = 'train'")
    )
    if not preprocessor.encoder.width:
        raise ValueError("the training capture has no usable rows to fit on")

    def write_training_set() -> int:
        prepared_df = preprocessor.transform(records_df, ["conn_id", "attack", "split"])
        return materialize_table(prepared_df, f"{output_dir}/training").count()

    def write_test_set() -> int:
        if test_df is None:
            return 0
        labelled_df = with_attack_class(
            filter_valid_connections(test_df), attack_classes_df
        )
        prepared_df = preprocessor.transform(
            labelled_df, ["conn_id", "attack"], test_scaler
        )
        return materialize_table(prepared_df, f"{output_dir}/test").count()

    def write_metadata() -> None:
        feature_order(preprocessor.encoder).write.parquet(f"{output_dir}/feature_order")
        attack_classes_df.write.json(f"{output_dir}/attack_classes")
        write_json(spark, f"{output_dir}/rule_flags.json", RULE_DESCRIPTIONS)

    training_count, test_count, _ = run_concurrently(
        spark, write_training_set, write_test_set, write_metadata
    )
    return {
        "stored_rows": training_count + test_count,
        "training_rows": training_count,
        "test_rows": test_count,
        "added_training_features": find_missing_columns(training_df),
        "added_test_features": [] if test_df is None else find_missing_columns(test_df),
    }
