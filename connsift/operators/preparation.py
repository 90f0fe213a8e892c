"""Feature preprocessing for connection records: rule flags, z-score and min-max scaling, and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.expressions import quoted
from connsift.functions.rules import RULE_NAMES
from connsift.layout import NUMERIC_FEATURES
from connsift.operators.cleaning import with_rule_flags
from connsift.operators.encoding import POSITIONS, Encoder
from connsift.operators.scaling import MINMAX_PREFIX, ZSCORE_PREFIX, Scaler
from connsift.session import run_concurrently
from connsift.sources.tables import create_small_dataframe

BASE_FEATURES = (*NUMERIC_FEATURES, *RULE_NAMES)
_SCALING_PREFIXES = {"zscore": ZSCORE_PREFIX, "minmax": MINMAX_PREFIX}
# Maps each of the 84 scaled columns to its base feature. The column order must be preserved.
SCALED_FEATURES = {
    prefix + name: name
    for prefix in _SCALING_PREFIXES.values()
    for name in BASE_FEATURES
}


def with_base_features(df: DataFrame) -> DataFrame:
    """Add the scaler's inputs: a zero column for each missing numeric feature, and the rule flags."""
    existing_cols = set(df.columns)
    default_exprs = (
        f"0D AS {quoted(name)}"
        for name in NUMERIC_FEATURES
        if name not in existing_cols
    )
    return with_rule_flags(df.selectExpr("*", *default_exprs))


def fit_scaler(df: DataFrame) -> Scaler:
    """Fit a scaler on the numeric features and rule flags."""
    return Scaler.fit(with_base_features(df), BASE_FEATURES)


@dataclass(frozen=True)
class Preprocessor:
    """The scaler and categorical encoder fitted on the training data."""

    scaler: Scaler
    encoder: Encoder

    @classmethod
    def fit(cls, df: DataFrame, path: str) -> "Preprocessor":
        """Fit the scaler and encoder, and save them under ``path``."""
        spark = df.sparkSession
        scaler, encoder = run_concurrently(
            spark, lambda: fit_scaler(df), lambda: Encoder.fit(df, f"{path}/encoder")
        )
        scaler.save(spark, f"{path}/scaler.json")
        return cls(scaler, encoder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls(
            Scaler.load(spark, f"{path}/scaler.json"),
            Encoder.load(spark, f"{path}/encoder"),
        )

    def transform(
        self, df: DataFrame, keep: Sequence[str], minmax_scaler: Scaler | None = None
    ) -> DataFrame:
        """Return the columns in ``keep``, the scaled features and ``active_positions``.

        Min-max scaling uses the training ranges unless ``minmax_scaler`` is given.
        """
        encoded_df = self.encoder.transform(with_base_features(df))
        return encoded_df.selectExpr(
            *map(quoted, keep),
            *self.scaler.zscores(),
            *(minmax_scaler or self.scaler).minmax_scores(),
            POSITIONS,
        )


def feature_order(encoder: Encoder) -> DataFrame:
    """List all prepared features with their 1-based ``ordinal``, origin and eligibility for feature selection."""
    scaled_entries = [
        (prefix + name, block, name)
        for block, prefix in _SCALING_PREFIXES.items()
        for name in BASE_FEATURES
    ]
    scaled_df = create_small_dataframe(
        encoder.vocabulary.sparkSession,
        [
            (ordinal, *entry, True)
            for ordinal, entry in enumerate(scaled_entries, start=1)
        ],
        "ordinal int, feature string, block string, base_feature string, selectable boolean",
    )
    indicators_df = encoder.indicators().selectExpr(
        f"position + {len(scaled_entries) + 1} AS ordinal",
        "indicator_name AS feature",
        "'one_hot' AS block",
        "feature AS base_feature",
        "false AS selectable",
    )
    return scaled_df.unionByName(indicators_df)
