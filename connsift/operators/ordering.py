"""Distributed running totals and row numbers that avoid sorting a large group in one task.

Rows are range-partitioned and each partition is summed independently. Only the subtotals, one per
partition, are brought together to compute each partition's starting offset.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lead,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from connsift.operators.joins import estimated_bytes, join_lookup
from connsift.sources.storage import snapshot

# Target partition size when sorting a materialized count table: about a million rows per task.
BYTES_PER_RANGE = 4 << 20
# Maximum number of range partitions; beyond this, partitions exceed the target size.
MAX_RANGES = 100_000

# Maximum number of duplicates of one row that a task numbers in a single chunk.
COPIES_PER_RUN = 1 << 20

_BLOCK_BITS = 16
# A content ID is a 23-bit hash bucket followed by a per-bucket sequence number of this many bits.
_SERIAL_BITS = 40


def get_range_partition_count(table: DataFrame) -> int:
    """Return the number of range partitions to use for a materialized table."""
    return min(math.ceil(estimated_bytes(table) / BYTES_PER_RANGE), MAX_RANGES)


def with_running_totals(
    table: DataFrame,
    group_cols: Sequence[str],
    order: str,
    measures: Mapping[str, str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add running totals of ``measures``, sorted by ``order`` (unique within each group, nulls last).

    For a measure ``m`` this adds ``m_through``, the sum up to and including the row, and
    ``m_total``, the group total. ``next_value`` is the next value of ``order``. The table
    should be materialized, since its estimated size determines the number of partitions.
    """
    sort_order = desc_nulls_last(order) if descending else asc_nulls_last(order)
    num_partitions = get_range_partition_count(table)
    if num_partitions <= 1:
        group_window = Window.partitionBy(*group_cols)
        totals = {
            f"{name}_total": F.sum(expr(sql)).over(group_window)
            for name, sql in measures.items()
        }
        return table.withColumns(
            {
                **_running_total_columns(
                    group_window.orderBy(sort_order), order, measures
                ),
                **totals,
            }
        )

    # Range boundaries are sampled, so materialize the result to keep them stable when it is reused.
    partitioned_df = snapshot(
        table.repartitionByRange(num_partitions, *group_cols, sort_order).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_group", struct(*group_cols))
    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        (F.max(order) if descending else F.min(order)).alias("_first"),
        *(F.sum(expr(sql)).alias(name) for name, sql in measures.items()),
    )
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy("_range")
    offsets_df = subtotals_df.select(
        "_group",
        "_range",
        lead("_first").over(offset_window).alias("_following"),
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(sort_order)
    partial_sums_df = partitioned_df.withColumns(
        _running_total_columns(partition_window, order, measures)
    )
    return partial_sums_df.join(offsets_df, ["_group", "_range"]).select(
        *table.columns,
        *(
            expr(f"{name}_through + _{name}_before AS {name}_through")
            for name in measures
        ),
        coalesce("next_value", "_following").alias("next_value"),
        *(f"{name}_total" for name in measures),
    )


def with_global_running_totals(
    table: DataFrame, order: str, measures: Mapping[str, str]
) -> DataFrame:
    """Materialize a table and apply :func:`with_running_totals` to it as a single group."""
    return with_running_totals(
        snapshot(table.withColumn("_all", lit(0))), ["_all"], order, measures
    )


def compute_exact_quantile(
    rows: DataFrame, expression: str, quantile: Fraction
) -> object:
    """Return the value at ascending rank ``ceil(quantile * n)`` of the n non-null values, or None if n is 0."""
    counts_df = (
        rows.selectExpr(f"{expression} AS value")
        .dropna()
        .groupBy("value")
        .agg(count("*").alias("size"))
    )
    cumulative_df = with_global_running_totals(counts_df, "value", {"rows": "size"})
    upper_tail_df = cumulative_df.filter(
        f"rows_through * {quantile.denominator} >= rows_total * {quantile.numerator}"
    )
    return upper_tail_df.agg(F.min("value")).first()[0]


def with_row_numbers(rows: DataFrame, key: str) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` ordered by a unique bigint ``key``.

    Keys that differ only in their low 16 bits form a block, which uniqueness limits to 65,536 rows.
    Each block is numbered by one task, and its offset is computed from a scan of the keys alone.
    """
    blocked_df = rows.withColumn("_block", shiftright(key, _BLOCK_BITS))
    block_sizes_df = blocked_df.groupBy("_block").agg(count("*").alias("size"))
    cumulative_df = with_global_running_totals(
        block_sizes_df, "_block", {"rows": "size"}
    )
    numbered_df = blocked_df.withColumn(
        "_place", row_number().over(Window.partitionBy("_block").orderBy(key))
    )
    joined_df = numbered_df.join(
        cumulative_df.selectExpr("_block", "rows_through - size AS _before"), "_block"
    )
    return joined_df.selectExpr("_before + _place AS row_no", "*").drop(
        "_block", "_before", "_place"
    )


def with_row_numbers_by_block(
    rows: DataFrame, block_sql: str, block_order_sql: str
) -> DataFrame:
    """Add ``row_no`` to rows grouped in blocks, each of which is read sequentially by a single task.

    ``block_sql`` identifies a row's block, such as its input file. ``block_order_sql`` sorts the
    blocks and refers to that identifier as ``_block``. The rows themselves are not shuffled.
    """
    indexed_df = snapshot(
        rows.selectExpr(
            "*", f"{block_sql} AS _block", "monotonically_increasing_id() AS _mark"
        )
    )
    block_stats_df = indexed_df.groupBy("_block").agg(
        F.min("_mark").alias("first"), count("*").alias("size")
    )
    cumulative_df = with_global_running_totals(
        block_stats_df.withColumn("place", expr(block_order_sql)),
        "place",
        {"rows": "size"},
    )
    offsets_df = cumulative_df.selectExpr(
        "_block", "rows_through - size - first + 1 AS _shift"
    )
    joined_df = join_lookup(indexed_df, snapshot(offsets_df), ["_block"])
    return joined_df.selectExpr("_mark + _shift AS row_no", "*").drop(
        "_block", "_mark", "_shift"
    )


def with_content_ids(rows: DataFrame, content_col: str, name: str) -> DataFrame:
    """Add a unique bigint ID derived from ``content_col``, independent of row order and partitioning.

    Duplicate rows are counted before any shuffle and numbered within their hash bucket, so collisions
    only produce adjacent IDs. Heavily duplicated rows are re-expanded in chunks across many tasks.
    """
    bucket_sql = f"shiftleft(shiftrightunsigned(xxhash64({content_col}), {_SERIAL_BITS + 1}), {_SERIAL_BITS})"
    counts_df = (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_bucket", expr(bucket_sql))
    )
    bucket_window = Window.partitionBy("_bucket").orderBy(
        content_col, *rows.drop(content_col).columns
    )
    cumulative_df = counts_df.withColumn("_end", F.sum("_copies").over(bucket_window))

    chunk_starts_sql = f"explode(sequence(_end - _copies, _end - 1, {COPIES_PER_RUN}L))"
    unchunked_df = cumulative_df.filter(f"_end <= {COPIES_PER_RUN}").withColumn(
        "_first", expr("_end - _copies")
    )
    chunked_df = cumulative_df.filter(f"_end > {COPIES_PER_RUN}").withColumn(
        "_first", expr(chunk_starts_sql)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids_sql = f"explode(sequence(_bucket + _first, _bucket + least(_first + {COPIES_PER_RUN}, _end) - 1))"
    return unchunked_df.union(
        chunked_df.repartition(num_partitions, "_bucket", "_first")
    ).select(*rows.columns, expr(ids_sql).alias(name))


def _running_total_columns(
    window: WindowSpec, order: str, measures: Mapping[str, str]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        f"{name}_through": F.sum(expr(sql)).over(cumulative_window)
        for name, sql in measures.items()
    }
    return {**running_totals, "next_value": lead(order).over(window)}
