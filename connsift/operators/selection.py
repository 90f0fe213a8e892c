"""Feature selection by information gain."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.entropy import RANK_DECIMALS
from connsift.functions.expressions import quoted
from connsift.operators.cleaning import require_columns
from connsift.operators.counting import class_value_counts
from connsift.operators.gain import feature_gains, imputed_counts
from connsift.operators.quantiles import collect_medians, impute
from connsift.sources.storage import read_json, snapshot, write_json
from connsift.sources.tables import create_small_dataframe

NUM_SELECTED_FEATURES = 25
SAMPLE_ROWS = 100_000
CLASS_GAIN_TARGETS = {"dos_importance": "DoS", "probe_importance": "Probe"}
# The smoothing terms prevent a score of 0 when a feature has no gain for one of the two attack classes.
COMBINED_SCORE = (
    "sqrt(information_gain * (dos_importance + 1e-3) * (probe_importance + 1e-3))"
)


@dataclass(frozen=True)
class Selector:
    """The selected features, best first, and their imputation values."""

    fill_values: dict[str, float | None]

    @property
    def features(self) -> list[str]:
        return list(self.fill_values)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Selector":
        return cls(
            {entry["feature"]: entry["fill_value"] for entry in read_json(spark, path)}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        entries = [
            {"feature": name, "fill_value": value}
            for name, value in self.fill_values.items()
        ]
        write_json(spark, path, entries)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the selected features, imputing missing feature values."""
        require_columns(df, self.features)
        return impute(
            df.selectExpr(*map(quoted, [*keep, *self.features])), self.fill_values
        )


def rank_features(scores_df: DataFrame, score: str) -> DataFrame:
    """Add ``feature_rank`` to one row per feature, ordering by the ``score`` SQL descending, then by name."""
    entry_expr = f"struct(-round({score}, {RANK_DECIMALS}) AS place, feature, struct(*) AS scores)"
    ranked_df = scores_df.selectExpr(f"{entry_expr} AS entry").selectExpr(
        "posexplode(sort_array(collect_list(entry))) AS (ahead, entry)"
    )
    return ranked_df.selectExpr("entry.scores.*", "ahead + 1 AS feature_rank")


def compute_target_gains(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return each feature's overall, DoS and Probe information gain after median imputation, and the medians."""
    counts_df = snapshot(class_value_counts(df, features))
    fill_values = collect_medians(counts_df, features)
    gains_df = feature_gains(
        imputed_counts(counts_df, fill_values), features, CLASS_GAIN_TARGETS
    )
    return (
        gains_df.select("feature", "information_gain", *CLASS_GAIN_TARGETS),
        fill_values,
    )


def fit_selector(
    df: DataFrame,
    features: Sequence[str],
    count: int = NUM_SELECTED_FEATURES,
    score: str = "information_gain",
) -> tuple[Selector, DataFrame]:
    """Return a selector for the top ``count`` features and a report of their gains, ranks and fill values.

    ``score`` is any SQL expression over the columns of :func:`compute_target_gains`, such as ``COMBINED_SCORE``.
    """
    gains_df, fill_values = compute_target_gains(df, features)
    ranked_df = rank_features(gains_df, score).filter(f"feature_rank <= {count}")
    top_features = ranked_df.collect()
    report_df = create_small_dataframe(
        df.sparkSession,
        [(*row, fill_values[row.feature]) for row in top_features],
        f"{ranked_df.schema.toDDL()}, fill_value double",
    )
    return (
        Selector({row.feature: fill_values[row.feature] for row in top_features}),
        report_df,
    )
