"""Joins and repartitioning that adapt to the size of their input."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from connsift.functions.expressions import quoted, unique_column_name

# Maximum stored size of a lookup table for a broadcast join.
BROADCAST_BYTES = 8 << 20
# Larger lookups use a salted join: each key gets one salt per this many rows, estimated from a sample.
ROWS_PER_SALT = 500_000
SAMPLED_SHARE = 0.001
MAX_HOT_KEYS = 50_000
STREAM_SALTS = 64


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size of a stored table, otherwise a conservative estimate."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df`` on ``join_keys`` using null-safe equality.

    Small lookup tables are broadcast to avoid shuffling ``rows``; larger ones use :func:`join_salted`.
    """
    if estimated_bytes(lookup_df) <= BROADCAST_BYTES:
        return _left_join(rows, broadcast(lookup_df), join_keys)
    return join_salted(rows, lookup_df, join_keys)


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join like :func:`join_lookup`, using a shuffle join that salts only the skewed keys of ``rows``."""
    salt_col = unique_column_name("salt", [*rows.columns, *lookup_df.columns])
    if rows.isStreaming:
        # Key frequencies of a stream are not known in advance, so salt every key.
        rows, lookup_df = (
            df.withColumn(salt_col, lit(STREAM_SALTS)) for df in (rows, lookup_df)
        )
    else:
        skewed_keys_df = broadcast(_find_skewed_keys(rows, join_keys, salt_col))
        rows, lookup_df = (
            _left_join(df, skewed_keys_df, join_keys) for df in (rows, lookup_df)
        )
    rows = rows.withColumn(
        salt_col, expr(f"pmod(spark_partition_id(), coalesce({salt_col}, 1))")
    )
    lookup_df = lookup_df.withColumn(
        salt_col, expr(f"explode(sequence(0, coalesce({salt_col}, 1) - 1))")
    )
    return _left_join(rows, lookup_df, [*join_keys, salt_col]).drop(salt_col)


def _find_skewed_keys(
    rows: DataFrame, join_keys: Sequence[str], salt_count_col: str
) -> DataFrame:
    """Estimate the skewed keys and their salt counts from a sample. Sampling error cannot change the join result."""
    salt_count = expr(
        f"int(ceil(count(*) / {SAMPLED_SHARE * ROWS_PER_SALT}D)) AS {salt_count_col}"
    )
    key_cols = [quoted(key) for key in join_keys]
    salt_counts_df = (
        rows.select(*key_cols)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(*key_cols)
        .agg(salt_count)
    )
    skewed_keys_df = (
        salt_counts_df.filter(f"{salt_count_col} > 1")
        .orderBy(desc(salt_count_col))
        .limit(MAX_HOT_KEYS)
    )
    return rows.sparkSession.createDataFrame(
        skewed_keys_df.toArrow(), skewed_keys_df.schema
    )


def _left_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(f"lookup_{key}", rows.columns) for key in join_keys
    }
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), "left"
    ).drop(*key_aliases.values())


def union_with_source(
    dfs_by_source: Mapping[object, DataFrame], name: str
) -> DataFrame:
    """Union DataFrames by column name, prepending a column ``name`` that holds each one's source key."""
    tagged_dfs = (
        df.select(lit(source).alias(name), "*") for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    A gzip file or a Parquet row group is read by one task, even when Spark plans a split per core.
    Input with at least two partitions per core is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < 2 * parallelism
        else rows
    )
