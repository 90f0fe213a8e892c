"""Isotonic calibration: map each class's score to the observed frequency of that class.

Rows are counted per score, then the pool adjacent violators algorithm (PAVA) merges neighbours with
non-increasing hit rates into steps. The result does not depend on the merge order, so range partitions
are pooled independently and their steps are pooled again over progressively fewer partitions. Each step
has a distinct rate (hits / rows), so n rows produce at most about n ** (2 / 3) steps per class. Rates
are compared with integer arithmetic; scores are never rounded or binned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from connsift.functions.expressions import array_of, finite, text, unique_column_name
from connsift.layout import PROBABILITY_COLUMNS
from connsift.operators.joins import join_lookup
from connsift.operators.ordering import (
    with_global_running_totals,
    get_range_partition_count,
)
from connsift.sources.storage import release, snapshot, materialize_table

CALIBRATED_COLUMNS = {
    name: f"calibrated_{name.lower()}" for name in PROBABILITY_COLUMNS
}
# Mappings with up to this many steps (16 bytes each) are broadcast; larger ones are joined.
BROADCAST_STEPS = 2_000_000

_STEP_FIELDS = ("attack", "lowest_score", "highest_score", "hits", "row_count")
_STEP_SCHEMA = "step_no bigint, attack string, lowest_score double, highest_score double, hits bigint, row_count bigint"


@dataclass(frozen=True)
class Calibration:
    """Per-class step functions. The stored ``steps`` are numbered from 1, each with its ``probability``."""

    steps: DataFrame

    @classmethod
    def fit(cls, scores_df: DataFrame, folder: str) -> "Calibration":
        """Fit and save, per class, the non-decreasing mapping that minimises squared error against ``attack``.

        Rows are weighted equally. A null or non-finite score is excluded from that class's mapping only.
        """
        steps = snapshot(_score_counts(scores_df))
        num_partitions = get_range_partition_count(steps)
        while num_partitions > 1:
            pooled_df = snapshot(
                _pool_within_partitions(
                    steps.repartitionByRange(num_partitions, "attack", "lowest_score")
                )
            )
            release(steps)
            steps = pooled_df
            num_partitions = min(
                get_range_partition_count(pooled_df), num_partitions // 2
            )
        mappings_df = _pool_within_partitions(steps.repartition("attack")).selectExpr(
            "*", "hits / row_count AS probability"
        )
        materialized_df = materialize_table(mappings_df, folder)
        release(steps)
        return cls(materialized_df)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        return cls(spark.read.parquet(folder))

    def transform(self, scores_df: DataFrame) -> DataFrame:
        """Add or replace the ``calibrated_<class>`` columns. A row's five values need not sum to 1.

        A score maps to the last step that starts at or below it, or to the first step if there is none.
        The result is null for a null or non-finite score, or if the mapping was fitted on no rows.
        """
        if self._step_count <= BROADCAST_STEPS:
            return scores_df.withColumns(
                {
                    column: self._searched(name)
                    for name, column in CALIBRATED_COLUMNS.items()
                }
            )
        calibrated_df = scores_df.drop(*CALIBRATED_COLUMNS.values())
        join_key = unique_column_name("score", scores_df.columns)
        for name, column in PROBABILITY_COLUMNS.items():
            score = expr(finite(column))
            lookup_df = self._by_score(scores_df.select(score), name).toDF(
                join_key, CALIBRATED_COLUMNS[name]
            )
            calibrated_df = join_lookup(
                calibrated_df.withColumn(join_key, score),
                snapshot(lookup_df),
                [join_key],
            ).drop(join_key)
        return calibrated_df

    def _searched(self, name: str) -> Column:
        broadcast_mappings = self._shared_mappings

        @arrow_udf("double")
        def calibrate(scores: pa.Array) -> pa.Array:
            lower_bounds, probabilities = broadcast_mappings.value[name]
            if not len(lower_bounds):
                return pa.nulls(len(scores), pa.float64())
            values = scores.to_numpy(zero_copy_only=False)
            return pa.array(
                probabilities[np.searchsorted(lower_bounds[1:], values, "right")],
                mask=np.isnan(values),
            )

        return calibrate(expr(finite(PROBABILITY_COLUMNS[name])))

    def _by_score(self, scores_df: DataFrame, name: str) -> DataFrame:
        """Return the probability of each distinct score, finding its step by a running count of step starts."""
        steps = self.steps.filter(col("attack") == name)
        valid_scores_df = (
            scores_df.toDF("score").dropna().selectExpr("score", "0 AS starts")
        )
        flagged_df = (
            valid_scores_df.union(steps.selectExpr("lowest_score", "1"))
            .groupBy("score")
            .agg(expr("max(starts) starts"))
        )
        cumulative_df = with_global_running_totals(
            flagged_df, "score", {"steps": "starts"}
        )
        indexed_df = cumulative_df.selectExpr(
            "score", "greatest(steps_through, 1L) AS step_no"
        )
        return join_lookup(
            indexed_df, steps.select("step_no", "probability"), ["step_no"]
        ).drop("step_no")

    @cached_property
    def _step_count(self) -> int:
        return self.steps.count()

    @cached_property
    def _shared_mappings(self) -> Broadcast:
        steps = (
            self.steps.select("attack", "lowest_score", "probability")
            .toArrow()
            .sort_by("lowest_score")
        )
        classes, lower_bounds, probabilities = (
            column.to_numpy() for column in steps.columns
        )
        mappings = {
            name: (lower_bounds[classes == name], probabilities[classes == name])
            for name in PROBABILITY_COLUMNS
        }
        return self.steps.sparkSession.sparkContext.broadcast(mappings)


def _score_counts(scores_df: DataFrame) -> DataFrame:
    """Build the initial steps: one per class and distinct score, with its hit and row counts."""
    class_names_sql = array_of(map(text, PROBABILITY_COLUMNS))
    return (
        scores_df.selectExpr(
            f"array_position({class_names_sql}, attack) - 1 AS actual_no",
            f"posexplode({array_of(map(finite, PROBABILITY_COLUMNS.values()))}) AS (class_no, score)",
        )
        .filter("score IS NOT NULL")
        .groupBy("class_no", "score")
        .agg(
            expr("count_if(actual_no = class_no) AS hits"),
            expr("count(*) AS row_count"),
        )
        .selectExpr(
            f"{class_names_sql}[class_no]", "score", "score", "hits", "row_count"
        )
        .toDF(*_STEP_FIELDS)
    )


def _pool_within_partitions(steps: DataFrame) -> DataFrame:
    """Run PAVA within each partition. A partition must hold a contiguous range of each class's steps."""
    sorted_df = steps.select(*_STEP_FIELDS).sortWithinPartitions(
        "attack", "lowest_score"
    )
    return sorted_df.mapInArrow(_make_pooling_task(), _STEP_SCHEMA)


def _make_pooling_task() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Return a ``mapInArrow`` function that pools sorted steps until each class's hit rates strictly increase."""

    def pool_adjacent_violators(batches):
        steps = (step for batch in batches for step in zip(*batch.to_pydict().values()))
        for name, class_steps in groupby(steps, itemgetter(0)):
            pooled = []
            for _, min_score, max_score, hits, row_count in class_steps:
                while pooled and pooled[-1][-2] * row_count >= hits * pooled[-1][-1]:
                    _, min_score, _, prev_hits, prev_row_count = pooled.pop()
                    hits = hits + prev_hits
                    row_count = row_count + prev_row_count
                pooled.append((name, min_score, max_score, hits, row_count))
            yield pa.record_batch(
                {
                    "step_no": np.arange(len(pooled)) + 1,
                    **dict(zip(_STEP_FIELDS, zip(*pooled))),
                }
            )

    return pool_adjacent_violators
