"""Incremental scaler statistics, updated with each load without rescanning earlier loads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from connsift.functions.expressions import quoted
from connsift.layout import NUMERIC_FEATURES
from connsift.operators.scaling import merge_summaries, summarize
from connsift.sources.versions import Version, VersionStore

_SCHEMA = (
    "load_no int, feature string, value_count bigint, "
    "mean_value double, std_value double, min_value double, max_value double"
)


@dataclass(frozen=True)
class RunningStatistics:
    """A versioned table of cumulative feature statistics as of each ``load_no``."""

    spark: SparkSession
    root: str
    features: Sequence[str] = NUMERIC_FEATURES

    def history(self) -> DataFrame:
        return self._read(VersionStore(self.spark, self.root).current())

    def add(self, load_name: str, df: DataFrame) -> bool:
        """Merge a load unless ``load_name`` has already been processed, and return whether it was new.

        Features missing from the load are treated as null and contribute no values.
        """
        store = VersionStore(self.spark, self.root)
        latest_version = store.latest()
        processed_loads = latest_version.manifest["loads"] if latest_version else []
        if load_name in processed_loads:
            return False

        input_columns = set(df.columns)
        null_exprs = (
            f"double(NULL) AS {quoted(name)}"
            for name in self.features
            if name not in input_columns
        )
        stats_df = summarize(df.selectExpr("*", *null_exprs), self.features)
        if latest_version:
            history_df = self._read(latest_version)
            previous_stats_df = history_df.filter(
                f"load_no = {len(processed_loads)}"
            ).drop("load_no")
            stats_df = merge_summaries(stats_df.unionByName(previous_stats_df))
        stats_df = stats_df.selectExpr(f"{len(processed_loads) + 1} AS load_no", "*")

        def write_history(folder: str) -> dict:
            (history_df.unionByName(stats_df) if latest_version else stats_df).coalesce(
                1
            ).write.parquet(folder)
            return {"loads": [*processed_loads, load_name]}

        store.publish(write_history)
        return True

    def _read(self, version: Version) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(version.folder)
