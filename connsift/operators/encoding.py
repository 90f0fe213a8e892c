"""One-hot encoding with a vocabulary of any size.

The number of distinct services grows with traffic volume, so the vocabulary is kept as a DataFrame and
rows store only their active positions. Dense output, one column per category, is available for export.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from connsift.functions.expressions import array_of, quoted, text
from connsift.layout import CATEGORICAL_FEATURES, NORMAL
from connsift.operators.counting import with_feature_names, unpivot, value_counts
from connsift.operators.joins import join_lookup, union_with_source
from connsift.operators.ordering import with_running_totals
from connsift.sources.storage import read_json, snapshot, materialize_table, write_json

POSITIONS = "active_positions"
# Maximum vocabulary size that can be expanded into columns.
MAX_INDICATOR_COLUMNS = 2_000

_VOCABULARY = (
    "feature string, slot int, category string, indicator_name string, row_count bigint"
)


@dataclass(frozen=True)
class Encoder:
    """A fitted one-hot encoder: the vocabulary and the cardinality of each column.

    ``slot`` indexes a column's categories from 0 in code-point order. Null is a category and sorts last.
    """

    vocabulary: DataFrame
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, rows: DataFrame, folder: str, columns: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "Encoder":
        """Build the vocabulary and save it in ``folder``."""
        counts_df = snapshot(value_counts(rows, columns))
        indexed_df = with_running_totals(
            counts_df, ["feature"], "value", {"kinds": "1"}
        ).selectExpr(
            "feature",
            "int(kinds_through - 1) AS slot",
            "value AS category",
            "concat(feature, '_', coalesce(value, 'nan')) AS indicator_name",
            "row_count",
        )
        vocabulary = materialize_table(indexed_df, f"{folder}/vocabulary")
        cardinalities = dict(vocabulary.groupBy("feature").count().collect())
        sizes = {name: cardinalities.get(name, 0) for name in columns}
        write_json(rows.sparkSession, f"{folder}/sizes.json", sizes)
        return cls(vocabulary, sizes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoder":
        vocabulary = spark.read.schema(_VOCABULARY).parquet(f"{folder}/vocabulary")
        return cls(vocabulary, read_json(spark, f"{folder}/sizes.json"))

    @property
    def width(self) -> int:
        """The length of the one-hot vector."""
        return sum(self.sizes.values())

    def indicators(self) -> DataFrame:
        """Return the vocabulary with each category's ``position`` in the full one-hot vector."""
        offsets = zip(self.sizes, accumulate(self.sizes.values(), initial=0))
        when_clauses = " ".join(
            f"WHEN {text(name)} THEN {offset}" for name, offset in offsets
        )
        return self.vocabulary.selectExpr(
            "*", f"slot + CASE feature {when_clauses} END AS position"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``active_positions``, in ascending order. Unseen categories contribute no position."""
        indicators_df = self.indicators()
        position_columns = [
            f"_position_{column_no}" for column_no in range(len(self.sizes))
        ]
        for name, position_column in zip(self.sizes, position_columns):
            lookup_df = indicators_df.filter(f"feature = {text(name)}").selectExpr(
                f"category AS {quoted(name)}", f"position AS {position_column}"
            )
            rows = join_lookup(rows, lookup_df, [name])
        return rows.selectExpr(
            "*", f"array_compact({array_of(position_columns)}) AS {POSITIONS}"
        ).drop(*position_columns)

    def expand(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``active_positions`` with one 0/1 column per category, named after its indicator.

        Spark column names are case-insensitive, so later duplicates get a ``#<position>`` suffix.
        """
        if self.width > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{self.width} categories are too many for columns; use {POSITIONS}"
            )
        used_names = {name.lower() for name in encoded_df.columns}
        indicator_exprs = []
        for position, name in sorted(
            self.indicators().select("position", "indicator_name").collect()
        ):
            unique_name = f"{name}#{position}" if name.lower() in used_names else name
            used_names.add(unique_name.lower())
            indicator_exprs.append(
                f"double(array_contains({POSITIONS}, {position})) AS {quoted(unique_name)}"
            )
        return encoded_df.selectExpr("*", *indicator_exprs).drop(POSITIONS)


def unseen_categories(
    train_df: DataFrame,
    scoring_df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return the categories in ``scoring_df`` but not in ``train_df``, with their total and attack row counts."""
    source_dfs = {
        True: train_df.select(*columns, lit(False).alias("hostile")),
        False: scoring_df.select(*columns, (col("attack") != NORMAL).alias("hostile")),
    }
    long_df = unpivot(
        union_with_source(source_dfs, "fitted"), columns, ["fitted", "hostile"]
    )
    counts_df = long_df.groupBy("feature_no", col("value").alias("category")).agg(
        count("*").alias("row_count"),
        count_if("hostile").alias("attack_rows"),
        bool_or("fitted").alias("seen"),
    )
    return with_feature_names(counts_df.filter("NOT seen").drop("seen"), columns)
