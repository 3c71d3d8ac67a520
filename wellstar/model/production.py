"""The production fact table: marketed lines with revenue, costs, emissions and cumulative volume.

Measures are computed at the well-month grain. Normally the lines are shuffled once, by well, and nested
in their well-month rows. If a well has too many lines for one task, the lines are kept separate and
amounts are allocated in a final join, whose skewed partitions adaptive query execution (AQE) can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.functions.sql import column_map, aliased_columns, sum_columns
from wellstar.model.costs import OPEX_TOTAL
from wellstar.model.filings import WELL_MONTH_KEYS
from wellstar.model.prices import with_revenue
from wellstar.model.well_months import (
    NESTED_LINES,
    join_well_months,
    amount_for_product,
    pivot_by_product,
    to_well_months,
)
from wellstar.operators.layout import repartition_by_well
from wellstar.operators.rows import append
from wellstar.tables import PRODUCTION_FACT


def _pro_rata(amount: str, total_boe: str) -> str:
    return f"coalesce({amount} * try_divide(volume_boe, {total_boe}), 0)"


# Pro rata share of well-month amounts for a line or product row; 0 if there is no amount or no volume.
ALLOCATION_EXPRS = {
    "opex_cad": _pro_rata(
        amount_for_product("opex_total"), amount_for_product("volume_boe")
    ),
    "co2_tonnes": _pro_rata("co2_tonnes", "month_boe"),
    "co2eq_tonnes": _pro_rata("co2eq_total", "month_boe"),
}


def with_cumulative_boe(well_months: DataFrame) -> DataFrame:
    """Add each ID's running total of boe across all products, through the end of the month."""
    running_total = "sum(month_boe) OVER (PARTITION BY uwi ORDER BY date_key)"
    return well_months.withColumns(column_map(production_cumulative_boe=running_total))


def _to_fact_rows(lines: DataFrame, prices: DataFrame) -> DataFrame:
    return PRODUCTION_FACT.project(
        with_revenue(lines.withColumns(column_map(**ALLOCATION_EXPRS)), prices)
    )


def allocate_to_nested_lines(well_months: DataFrame, prices: DataFrame) -> DataFrame:
    """Allocate like `allocate_to_lines`, but explode the nested `own_lines` to avoid a shuffle."""
    lines = well_months.selectExpr(
        "* EXCEPT (own_lines)", "inline(own_lines)", "'PROD' AS activity_type"
    )
    return _to_fact_rows(lines, prices)


def allocate_to_lines(
    marketed_lines: DataFrame, well_months: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build the fact table from well-months that include operating costs, emissions and cumulative volume."""
    # Well-months grow with the lines, so they are never broadcast. They are partitioned by well,
    # so the join reshuffles both sides, which lets AQE split a skewed well's lines.
    return _to_fact_rows(
        marketed_lines.join(well_months.hint("merge"), WELL_MONTH_KEYS, "left"), prices
    )


def production_fact(
    marketed_lines: DataFrame,
    prices: DataFrame,
    costs: DataFrame,
    emissions: DataFrame,
    num_buckets: int | None = None,
) -> DataFrame:
    """Build the fact table from precomputed cost and emission tables, with exactly one row per marketed line.

    If `num_buckets` is set, it is partitioned by well, and tables with that bucket count are not shuffled.
    """
    opex_exprs = pivot_by_product("opex_total", f"sum({OPEX_TOTAL})")
    if num_buckets:
        well_months = with_cumulative_boe(
            to_well_months(
                repartition_by_well(marketed_lines, num_buckets), own_lines=NESTED_LINES
            )
        )
        for table, aggregations in [
            (costs, aliased_columns(**opex_exprs)),
            (emissions, sum_columns("co2_tonnes", "co2eq_total")),
        ]:
            well_months = join_well_months(
                well_months,
                table.groupBy(*WELL_MONTH_KEYS).agg(*aggregations).hint("merge"),
            )
        return allocate_to_nested_lines(well_months, prices)

    well_months = to_well_months(
        append([marketed_lines, costs, emissions]),
        **opex_exprs,
        co2_tonnes="sum(co2_tonnes)",
        co2eq_total="sum(co2eq_total)",
    )
    return allocate_to_lines(marketed_lines, with_cumulative_boe(well_months), prices)
