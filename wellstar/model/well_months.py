"""Pivot filing lines to well-months, and unpivot well-months to one row per product.

Products are pivoted into columns named `<measure>_<product>`, so a calculation across a well's
products is arithmetic on a single row. The long format would need a window and an extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from wellstar.constants import MARKETED_PRODUCTS
from wellstar.functions.sql import column_map, literals, aliased_columns
from wellstar.model.filings import LINE_MEASURES, WELL_MONTH_KEYS

# Collects a well-month's marketed lines into an array. Only safe for wells that fit in one task.
NESTED_LINES = "collect_list(struct(product_type, volume_brut, volume_boe)) FILTER (WHERE line_count > 0)"

_RIGHT_KEY_ALIASES = {"uwi": "other_uwi", "date_key": "other_key"}
_SAME_MONTH = "date_key >= other_key AND date_key <= other_key"


def pivot_by_product(measure: str, agg_expr: str) -> dict[str, str]:
    """Return one filtered aggregate expression per product, keyed by `<measure>_<product>`."""
    return {
        f"{measure}_{product}": f"{agg_expr} FILTER (WHERE product_type = '{product}')"
        for product in MARKETED_PRODUCTS
    }


def amount_for_product(measure: str) -> str:
    """Return SQL that selects the pivoted `measure` column matching the row's `product_type`."""
    cases = " ".join(
        f"WHEN '{product}' THEN {measure}_{product}" for product in MARKETED_PRODUCTS
    )
    return f"CASE product_type {cases} END"


def sum_across_products(measure: str) -> str:
    """Return SQL that sums the pivoted `measure` columns. The sum is null only if all are null."""
    columns = [f"{measure}_{product}" for product in MARKETED_PRODUCTS]
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    return f"IF(coalesce({', '.join(columns)}) IS NULL, NULL, {sum_expr})"


def to_well_months(lines: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate by well ID and month into per-product volumes, `month_boe` and any extra `aggregates`.

    `month_boe` is null if the well ID has no marketed line that month.
    """
    volume_aggs = {}
    for measure in LINE_MEASURES:
        volume_aggs |= pivot_by_product(measure, f"sum({measure})")
    totals = lines.groupBy(*WELL_MONTH_KEYS).agg(
        *aliased_columns(**volume_aggs, **aggregates)
    )
    return totals.withColumns(column_map(month_boe=sum_across_products("volume_boe")))


def join_well_months(
    df: DataFrame, well_months: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on well and month without reshuffling inputs that are already partitioned by well.

    Spark reshuffles unless the partitioning covers every equi-join key, so months use a range condition.
    """
    join_condition = expr(f"uwi = other_uwi AND {_SAME_MONTH}")
    return df.join(
        well_months.withColumnsRenamed(_RIGHT_KEY_ALIASES), join_condition, how
    ).drop(*_RIGHT_KEY_ALIASES.values())


def full_join_well_months(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join two well-month tables as in `join_well_months`, with a null-safe month match."""
    join_condition = expr(
        f"uwi = other_uwi AND ({_SAME_MONTH} OR date_key IS NULL AND other_key IS NULL)"
    )
    joined = left.join(
        right.withColumnsRenamed(_RIGHT_KEY_ALIASES), join_condition, "full"
    )
    coalesced_keys = {
        key: coalesce(key, alias) for key, alias in _RIGHT_KEY_ALIASES.items()
    }
    return joined.withColumns(coalesced_keys).drop(*_RIGHT_KEY_ALIASES.values())


def unpivot_products(well_months: DataFrame, *measures: str) -> DataFrame:
    """Unpivot each well-month to one row per product that has lines, with its volumes and `measures`."""
    exploded = well_months.selectExpr(
        "*", f"explode(array({literals(MARKETED_PRODUCTS)})) AS product_type"
    )
    measure_exprs = {
        measure: amount_for_product(measure) for measure in (*LINE_MEASURES, *measures)
    }
    return exploded.withColumns(column_map(**measure_exprs)).filter("line_count > 0")
