"""Repartitioning helpers that bound the number of rows per task, regardless of table size."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

from wellstar.functions.sql import total

# Filing lines compress to a few bytes, so a task sized by bytes would sort or hash many millions of rows.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 50_000

# Lines are counted per hash bucket of the well ID, which detects skew without shuffling every ID.
COUNTED_HASHES = 4096


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that respects `ROWS_PER_TASK` and uses every core if there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(row_count / MIN_ROWS_PER_TASK)
    )
    return max(ceil(row_count / ROWS_PER_TASK), parallelism, 1)


def choose_well_bucket_count(lines: DataFrame) -> int | None:
    """Return the bucket count for partitioning by well, or None if any well is too large for one task."""
    counts = lines.groupBy(pmod(xxhash64("uwi"), lit(COUNTED_HASHES))).count()
    row_count, max_bucket_rows = counts.selectExpr(
        total("count"), "coalesce(max(count), 0)"
    ).first()
    if max_bucket_rows > ROWS_PER_TASK + 2 * row_count / COUNTED_HASHES:
        return None
    return task_count(lines.sparkSession, row_count)


def repartition_by_well(df: DataFrame, num_buckets: int | None) -> DataFrame:
    """Repartition by well, so downstream per-well aggregations, windows and joins share one shuffle.

    Without `num_buckets`, `df` is returned unchanged and each of those steps does its own shuffle.
    """
    return df.repartition(num_buckets, "uwi") if num_buckets else df


def repartition_and_group(df: DataFrame, row_count: int, *keys: str) -> GroupedData:
    """Group by high-cardinality `keys`, repartitioning large inputs first to bound the task size.

    Otherwise Spark's partial aggregation builds a hash table of nearly every row in each input split.
    """
    if row_count > ROWS_PER_TASK:
        df = df.repartition(task_count(df.sparkSession, row_count), *keys)
    return df.groupBy(*keys)


def repartition_by_group_size(
    df: DataFrame, key: str, group_sizes: Mapping[str, int]
) -> DataFrame:
    """Assign dedicated partitions to each value of `key`, in proportion to its row count."""
    partition_counts = [
        max(ceil(size / ROWS_PER_TASK), 1) for size in group_sizes.values()
    ]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)
    offset, count = (
        map_from_arrays(lit(list(group_sizes)), lit(values))[col(key)]
        for values in (offsets, partition_counts)
    )
    return df.repartitionById(num_partitions, offset + pmod(F.hash(*df.columns), count))
