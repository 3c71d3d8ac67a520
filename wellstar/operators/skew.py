"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wellstar.functions.sql import total

MAX_BROADCAST_BYTES = 64 * 2**20

# Estimated size of one value in a broadcast hash table, excluding string contents.
CELL_BYTES = 24


def is_broadcastable(lookup: DataFrame) -> bool:
    """Scan a materialized table of strings and numbers to check if it is small enough to broadcast."""
    string_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(CELL_BYTES * len(lookup.columns)), *string_sizes])
    return lookup.selectExpr(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key to `rows`, whose keys may be skewed.

    Spark broadcasts the lookup if it is below the broadcast threshold. Otherwise, adaptive query
    execution splits a hot key across tasks, but only if both sides are read directly from the join's
    own shuffle. A lookup that was just aggregated by these keys would skip that shuffle and leave
    the hot key in one task, so it is first repartitioned in a way that the join cannot reuse.
    """
    # Round-robin would also work, but could assign recomputed sums to other partitions after executor loss.
    repartitioned = lookup.repartition(expr(f"xxhash64({', '.join(keys)})"))
    return rows.join(repartitioned, list(keys), how)


def size_aware_join(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized table, broadcasting it when small enough to avoid shuffling wide `rows`."""
    return rows.join(
        broadcast(stored) if is_broadcastable(stored) else stored, list(keys), how
    )


def anti_join_aggregated(
    aggregated: DataFrame, other: DataFrame, key: str
) -> DataFrame:
    """Return the aggregated rows whose key is not in `other`.

    Catalyst may push an anti-join below the aggregate, where it would shuffle every row of a hot
    key to one task. A left outer join is used instead because it is not pushed down.
    """
    other_keys = other.select(key).distinct().selectExpr(key, "true AS matched")
    return (
        aggregated.join(other_keys, key, "left")
        .filter("matched IS NULL")
        .drop("matched")
    )
