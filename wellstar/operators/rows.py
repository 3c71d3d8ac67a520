"""Row-level DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number

from wellstar.functions.sql import aliased_columns


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing expensive derived `columns`.

    Catalyst pushes a filter below a projection by inlining the expression into every comparison.
    It cannot do that across a generator, so this adds one that emits each row once. Filters on all
    other columns are still pushed down to the scan.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"stack(1, {column_list}) AS ({column_list})"
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by`, including its null values.

    `order_by` must have no ties. Partial aggregation runs before the shuffle, so hot keys cause no skew.
    """
    latest_aggs = {c: f"max_by({c}, {order_by})" for c in df.columns if c not in keys}
    return df.groupBy(*keys).agg(*aliased_columns(**latest_aggs))


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_by_key(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames that have one row per key, like a null-safe full outer join."""
    if len(dfs) == 1:
        return dfs[0]
    unioned = append(dfs)
    value_aggs = {
        column: f"max({column})" for column in unioned.columns if column not in keys
    }
    return unioned.groupBy(*keys).agg(*aliased_columns(**value_aggs))


def key_presence(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a flag per source indicating whether it contains the key."""
    tagged = append(
        df.selectExpr(*keys, f"'{source}' AS side") for source, df in sources.items()
    )
    flags = {source: f"bool_or(side = '{source}')" for source in sources}
    return tagged.groupBy(*keys).agg(*aliased_columns(**flags))


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 5, descending: bool = False
) -> DataFrame:
    """Return the top `n` rows in the given order, numbered as `row_no`, without a full sort.

    Nulls sort last. Ties are broken by the remaining columns from left to right, ascending, so the
    result is deterministic regardless of storage layout. Duplicate rows are preserved.
    """
    if unknown_columns := [column for column in order_by if column not in df.columns]:
        raise ValueError(
            f"Cannot order by {unknown_columns}; the columns are {df.columns}."
        )
    if n < 0:
        raise ValueError("A preview cannot have a negative number of rows.")
    primary_order = map(desc_nulls_last if descending else asc_nulls_last, order_by)
    sort_order = [
        *primary_order,
        *(asc_nulls_last(column) for column in df.columns if column not in order_by),
    ]
    row_no = row_number().over(Window.orderBy(*sort_order)).alias("row_no")
    return df.orderBy(*sort_order).limit(n).select(row_no, "*")


def content_digest(columns: Iterable[str]) -> str:
    """Return SQL for an order-independent checksum that detects changed values and duplicate rows.

    It is a sum of positive row hashes, so per-partition digests add up to the digest of the table.
    """
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(27, 0)) + {2**64})"
