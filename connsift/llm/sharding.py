"""Size-balanced sharding with the Karmarkar-Karp differencing method, co-locating identical texts.

Each group of identical texts starts as a partial partition with the group in one subset and all other
subsets empty. The two partial partitions with the largest spread are merged, pairing the largest subset
of one with the smallest of the other, until one remains. Each task merges a bounded number of partial
partitions, and the task results are merged recursively in the same way.

If every task balanced its own input independently, no shard would have room for a large group. The
largest groups are therefore assigned first, and every later task includes the resulting imbalance,
scaled to its share of the bytes, as an extra partial partition. The smallest groups are assigned last
and even out the remaining imbalance in the same way.
"""

import heapq
import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lit, row_number, when

from connsift.functions.expressions import quoted, unique_column_name
from connsift.llm.tiers import approx_top_k_filter
from connsift.operators.joins import join_lookup
from connsift.sources.storage import snapshot

# Bytes added to each row's text size to account for its id.
ROW_OVERHEAD_BYTES = 8
# Approximate number of partial partitions merged per task, reduced if needed to stay within TASK_SUBSETS.
FAN_IN = 20_000
TASK_SUBSETS = 8_000_000
# Number of salt buckets used to number a group's rows, so that a huge group is not sorted by one task.
SLICES = 256


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    text_col: str = "text",
    key_col: str = "doc_id",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``size`` (text bytes plus 8), ``shard`` (0-based) and ``slot`` (0-based, contiguous per shard).

    Null text is treated as empty. Identical texts get consecutive slots in one shard, so a group larger
    than the average shard produces an oversized shard, and some shards are empty if there are fewer groups
    than shards. Ties are broken by text hash and ``key_col`` (may be null or non-unique), never by row order.

    Texts are never split, and duplicate rows each get a slot. Empty input produces empty output, and
    existing columns with the same names as the added columns are overwritten.
    """
    if num_shards < 1 or fan_in < 2:
        raise ValueError("shards must be at least 1 and fan_in at least 2")
    fan_in = max(2, min(fan_in, TASK_SUBSETS // num_shards))
    group_col, salt_col, offset_col = (
        unique_column_name(name, docs.columns) for name in ("group", "slice", "first")
    )
    text_expr = f"coalesce(string({quoted(text_col)}), '')"
    keyed_df = docs.withColumns(
        {
            "size": expr(f"bigint(octet_length({text_expr})) + {ROW_OVERHEAD_BYTES}"),
            group_col: expr(f"unhex(left(sha2({text_expr}, 256), 32))"),
            salt_col: expr(f"pmod(xxhash64({quoted(key_col)}), {SLICES})"),
        }
    ).drop("shard", "slot")
    aggs = F.sum("size").alias("bytes"), count("*").alias("rows")
    slices = snapshot(
        keyed_df.groupBy(
            col(group_col).alias("part"), col(salt_col).alias("slice")
        ).agg(*aggs)
    )
    assignments = _assign_groups(
        snapshot(_aggregate_subsets(slices.withColumn("subset", lit(0)))),
        num_shards,
        fan_in,
    )

    start_slot = (
        col("slot")
        + F.sum("rows").over(Window.partitionBy("part").orderBy("slice"))
        - col("rows")
    )
    offsets_df = (
        slices.join(assignments, "part")
        .select("part", "slice", "shard", start_slot)
        .toDF(group_col, salt_col, "shard", offset_col)
    )
    row_index = (
        row_number().over(
            Window.partitionBy(group_col, salt_col).orderBy(quoted(key_col))
        )
        - 1
    )
    return (
        keyed_df.join(offsets_df, [group_col, salt_col])
        .withColumn("slot", col(offset_col) + row_index)
        .drop(group_col, salt_col, offset_col)
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def merge_by_differencing(loads: np.ndarray) -> np.ndarray:
    """Merge partial partitions (one per row of ``loads``) and return the final subset of each input subset."""
    loads = loads.copy()
    heap = list(zip((-np.ptp(loads, axis=1)).tolist(), range(len(loads))))
    heapq.heapify(heap)
    targets = np.tile(np.arange(loads.shape[1], dtype=np.int32), (len(loads), 1))
    merges = []
    while len(heap) > 1:
        (_, dst), (_, src) = heapq.heappop(heap), heapq.heappop(heap)
        targets[src, loads[src].argsort(stable=True)[::-1]] = loads[dst].argsort(
            stable=True
        )
        loads[dst, targets[src]] += loads[src]
        heapq.heappush(heap, (int(loads[dst].min() - loads[dst].max()), dst))
        merges.append((dst, src))
    for dst, src in reversed(merges):
        targets[src] = targets[dst, targets[src]]
    return targets


def _aggregate_subsets(subsets: DataFrame) -> DataFrame:
    return subsets.groupBy("part", "subset").agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def _assign_groups(groups: DataFrame, num_shards: int, fan_in: int) -> DataFrame:
    """Assign each group a ``shard`` and first ``slot``, in phases by size. The first and last phases each fit one task."""
    phase = (
        when(approx_top_k_filter(groups, col("bytes"), fan_in), 0)
        .when(approx_top_k_filter(groups, 1 / col("bytes"), fan_in), 3)
        .when(2 * col("bytes") < (groups.agg(avg("bytes")).first()[0] or 0), 2)
        .otherwise(1)
    )
    phase_stats = sorted(
        groups.groupBy(phase).agg(count("*"), F.sum("bytes")).collect()
    ) or [(0, 0, 1)]
    (loads, row_counts), assignments = np.zeros((2, num_shards), np.int64), []
    for phase_id, num_groups, phase_bytes in phase_stats:
        # Water-filling: this phase fills the shards up to a target load. Shards already above it get no groups.
        target_load = (
            (phase_bytes + np.sort(loads).cumsum()) / np.arange(1, num_shards + 1)
        ).min()
        imbalance = (np.minimum(loads, target_load) - loads.min()) / phase_bytes
        assigned_df = _place(
            groups.where(phase == phase_id), num_groups, imbalance, fan_in
        )
        assignments.append(
            assigned_df.withColumn(
                "slot", col("slot") + get(lit(row_counts), col("shard"))
            )
        )
        for shard, load, num_rows in (
            assigned_df.groupBy("shard").agg(F.sum("bytes"), F.sum("rows")).collect()
        ):
            loads[shard] += load
            row_counts[shard] += num_rows
    return reduce(DataFrame.union, assignments).select("part", "shard", "slot")


def _place(
    subsets: DataFrame, num_parts: int, imbalance: np.ndarray, fan_in: int
) -> DataFrame:
    """Add the ``shard`` and first ``slot`` of each non-empty ``subset`` of ``num_parts`` partial partitions."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(
            [("part", "ascending"), ("subset", "ascending")]
        ).combine_chunks()
        indices = (
            bucket["part"].chunk(0).dictionary_encode().indices.to_numpy(),
            bucket["subset"].to_numpy(),
        )
        loads = np.zeros((indices[0].max() + 2, len(imbalance)), np.int64)
        loads[indices] = bucket["bytes"].to_numpy()
        loads[-1] = np.rint(imbalance * loads.sum())
        targets = merge_by_differencing(loads)
        # Renumber the subsets to match the imbalance row, so that final-level subset ids are shard ids.
        target = targets[-1].argsort().astype(np.int32)[targets[indices]]
        row_counts = bucket["rows"].to_numpy()
        row_offsets = (
            pd.Series(row_counts).groupby(target).cumsum().to_numpy() - row_counts
        )
        return bucket.append_column("target", pa.array(target)).append_column(
            "ahead", pa.array(row_offsets)
        )

    num_buckets = max(1, math.ceil(num_parts / fan_in))
    bucketed_df = subsets.withColumn(
        "cell", expr(f"pmod(xxhash64(part), {num_buckets})")
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in bucketed_df.dtypes)
    merged_df = snapshot(
        bucketed_df.groupBy("cell").applyInArrow(
            merge_bucket, f"{schema}, target int, ahead long"
        )
    )
    if num_buckets == 1:
        return merged_df.selectExpr(
            *subsets.columns, "target AS shard", "ahead AS slot"
        )
    next_level = _aggregate_subsets(
        merged_df.selectExpr("cell AS part", "target AS subset", "bytes", "rows")
    )
    assignments = _place(next_level, num_buckets, imbalance, fan_in).selectExpr(
        "part AS cell", "subset AS target", "shard", "slot"
    )
    return join_lookup(merged_df, assignments, ["cell", "target"]).selectExpr(
        *subsets.columns, "shard", "slot + ahead AS slot"
    )
