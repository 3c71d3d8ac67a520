"""Compute corpus-wide counts for each block's keys using tree aggregation.

This is a group-by and join back, with keys packed into cells instead of stored one per row. Each block
partitions its keys into `FAN` ranges, and each range is summed over groups of about `FAN` blocks. If
there are multiple groups, their partial sums are repartitioned into finer ranges and aggregated
recursively. The totals then propagate back down the tree.

A block therefore emits `FAN` rows regardless of corpus size, and no group holds more than about one
block's worth of keys, even if a key occurs in every block. One level supports 512 blocks; three
levels support 134 million.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wellstar.functions.sql import column_map
from wellstar.llm.tasks import cells

FAN = 512
CELLS = from_arrow_schema(cells.CELL_SCHEMA)


def compute_global_totals(
    partial_counts: DataFrame, num_blocks: int, buckets: int
) -> DataFrame:
    """Aggregate counts from `num_blocks` blocks in `buckets` key ranges into cells for `gather_totals`."""
    num_groups = max(math.ceil(num_blocks / FAN), 1)
    grouped_counts = partial_counts.withColumns(
        column_map(team=f"pmod(xxhash64(sender), {num_groups})")
    ).groupBy("team", "bucket")
    if num_groups == 1:
        return grouped_counts.applyInArrow(
            lambda group: cells.resolve_totals(group, None), CELLS
        )

    fan_out = min(num_groups, FAN)
    subtotals = grouped_counts.applyInArrow(
        lambda group: cells.combine_and_repartition(group, buckets * fan_out), CELLS
    )
    global_totals = compute_global_totals(subtotals, num_groups, buckets * fan_out)
    grouped_totals = global_totals.withColumns(
        column_map(coarser=f"bucket DIV {fan_out}")
    ).groupBy("sender", "coarser")
    return grouped_counts.cogroup(grouped_totals).applyInArrow(
        lambda group, totals: cells.resolve_totals(group, totals), CELLS
    )
