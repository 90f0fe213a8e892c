"""Approximate top-k row selection without sorting the DataFrame."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2


def approx_top_k_filter(df: DataFrame, value: Column, k: int) -> Column:
    """Return a predicate for all rows whose ``value`` meets a positive cutoff, chosen so at most ``k`` match.

    Uses a log-scale histogram with 16 buckets per doubling, so at most about a thousand counts are collected.
    """
    bucket = floor(16 * log2(value))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    return bucket > next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > k
        ),
        -math.inf,
    )
