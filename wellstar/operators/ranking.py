"""Row numbers, dense ranks and exact percentiles over tables of any size.

A window or `percentile` would move a whole group into one task. Instead, rows are range-partitioned
into sorted blocks, each block is processed independently, and a per-block summary supplies the
offsets. Range bounds come from a sample, so the blocks are materialized before they are read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc_nulls_last, expr

from wellstar.functions.sql import column_map, literal, aliased_columns, sum_columns
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize


def _sort_into_blocks(
    rows: DataFrame, order_by: Sequence[Column | str], **derived_columns: str
) -> DataFrame:
    """Add `block` (increasing in sort order), `row_id` (consecutive per block) and `derived_columns`."""
    ordered = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = ordered.withColumns(
        column_map(block="spark_partition_id()", row_id="monotonically_increasing_id()")
    )
    return materialize(
        numbered.select("*", *aliased_columns(**derived_columns)), "sorted"
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must have no ties."""
    blocks = _sort_into_blocks(rows, order_by)
    offsets = (
        blocks.groupBy("block")
        .agg(*aliased_columns(size="count(*)", last_id="max(row_id)"))
        .selectExpr(
            "block", "sum(size) OVER (ORDER BY block) - last_id AS block_offset"
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    with_offsets = blocks.join(broadcast(offsets), "block")
    return with_offsets.selectExpr(*rows.columns, f"row_id + block_offset AS {name}")


def dense_rank(
    rows: DataFrame, value: str, within: Sequence[str], identity: str, name: str
) -> DataFrame:
    """Dense-rank the rows of each `within` group by `value`, descending with nulls last.

    `identity` is a unique column, which lets a large run of tied values span several blocks.
    """
    return dense_ranks(rows, value, identity, {name: within})


def dense_ranks(
    rows: DataFrame, value: str, identity: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute several dense ranks from one sort. `scopes` maps output names to partition columns.

    The sort starts with the columns that all scopes share. Any other column multiplies the size of
    the block summary by its cardinality, so it should have few distinct values.
    """
    shared_keys = sorted(set.intersection(*map(set, scopes.values())))
    block_ranks = {
        name: f"dense_rank() OVER (PARTITION BY {', '.join(['block', *within])} ORDER BY score DESC)"
        for name, within in scopes.items()
    }
    scored = rows.withColumns(column_map(score=value))
    ranked = blocks = _sort_into_blocks(
        scored, [*shared_keys, desc_nulls_last("score"), identity], **block_ranks
    )
    for name, within in scopes.items():
        # Wrap the keys in a struct to make the join null-safe.
        scope = column_map(scope=f"struct({', '.join(within)})" if within else "0")
        offsets = _rank_offsets(blocks.withColumns(scope), name)
        ranked = lookup_join(ranked.withColumns(scope), offsets, ["scope", "block"])
        ranked = ranked.withColumn(name, expr(f"{name} + block_offset")).drop(
            "block_offset"
        )
    return ranked.selectExpr(*rows.columns, *scopes)


def _rank_offsets(blocks: DataFrame, rank_column: str) -> DataFrame:
    """Return the rank offset for each scope and block. A tie across blocks counts as one rank."""
    window = "OVER (PARTITION BY scope ORDER BY block)"
    return (
        blocks.groupBy("scope", "block")
        .agg(
            *aliased_columns(
                ranks=f"max({rank_column})",
                top="max(score)",
                bottom="max_by(score, row_id)",
            )
        )
        .withColumns(
            column_map(
                tied=f"lag(block) {window} IS NOT NULL AND lag(bottom) {window} <=> top"
            )
        )
        .selectExpr(
            "scope", "block", f"sum(ranks - int(tied)) {window} - ranks AS block_offset"
        )
    )


def exact_percentiles(
    histogram: DataFrame,
    group_key: str,
    value: str,
    frequency: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact percentiles per non-null `group_key`, using linear interpolation.

    Each row of `histogram` represents `frequency` occurrences of `value`. The result has one column
    per entry of `quantiles`, plus the group's sum of `frequency` and of any additional column.
    """
    measures = [
        column for column in histogram.columns if column not in (group_key, value)
    ]
    positions = {
        name: f"{literal(p)} * ({frequency} - 1)" for name, p in quantiles.items()
    }
    blocks = _sort_into_blocks(histogram, [group_key, value])
    contains_position = " OR ".join(
        f"(ceil({position}) >= before AND floor({position}) < before + size)"
        for position in positions.values()
    )
    candidate_blocks = (
        blocks.groupBy(group_key, "block")
        .agg(*sum_columns(*measures))
        .selectExpr(
            group_key,
            "block",
            f"{frequency} AS size",
            f"sum({frequency}) OVER (PARTITION BY {group_key} ORDER BY block) - {frequency} AS before",
            *[
                f"sum({column}) OVER (PARTITION BY {group_key}) AS {column}"
                for column in measures
            ],
        )
        .filter(contains_position)
    )
    candidates = (
        blocks.selectExpr(group_key, "block", "row_id", value, f"{frequency} AS copies")
        .join(candidate_blocks, [group_key, "block"])
        .withColumns(
            column_map(
                reached=f"before + sum(copies) OVER (PARTITION BY {group_key}, block ORDER BY row_id)"
            )
        )
    )

    def interpolate_percentile(position: str) -> str:
        lower = f"min(IF(reached > floor({position}), {value}, NULL))"
        upper = f"min(IF(reached > ceil({position}), {value}, NULL))"
        interpolated = f"{lower} + ({upper} - {lower}) * max(({position}) % 1)"
        return f"IF({lower} = {upper}, {lower}, {interpolated})"

    return candidates.groupBy(group_key).agg(
        *aliased_columns(**{column: f"max({column})" for column in measures}),
        *aliased_columns(
            **{
                name: interpolate_percentile(position)
                for name, position in positions.items()
            }
        ),
    )
