"""Operating and capital costs.

Only positive volume incurs costs. The cost inputs have no unique keys, so each is deduplicated to one
row per well or well-month before joining: nulls and NaN are ignored, and duplicates take the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import (
    CURRENCY,
    DAYS_PER_YEAR,
    DEFAULT_RATES,
    INCIDENT_SURCHARGE,
    MARKETED_PRODUCTS,
    WINTER_SURCHARGE,
    YOUNG_WELL_UPLIFT,
    YOUNG_WELL_YEARS,
)
from wellstar.functions.months import is_winter, month_start
from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.model.filings import WELL_MONTH_KEYS
from wellstar.model.well_months import (
    join_well_months,
    pivot_by_product,
    unpivot_products,
)
from wellstar.model.wells import with_region
from wellstar.tables import COSTS

OPEX_TOTAL = "(opex_forage + opex_maintenance)"
UNIT_COST = f"try_divide({OPEX_TOTAL}, volume_boe)"


def _opex_expr(cost_type: str, product: str) -> str:
    rate = f"greatest(coalesce({cost_type}_{product}, {literal(DEFAULT_RATES[cost_type][product])}), 0)"
    winter_factor = f"IF({is_winter('date_key')}, {literal(WINTER_SURCHARGE)}, 1)"
    incident_factor = f"IF(incidents_{product} > 0, {literal(INCIDENT_SURCHARGE)}, 1)"
    boe = f"volume_boe_{product}"
    return f"IF({boe} > 0, {rate} * {boe} * {winter_factor} * {incident_factor}, NULL)"


def with_opex(
    well_months: DataFrame, rates: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Add `opex_forage`, `opex_maintenance` and their sum `opex_total`, per product.

    Each cost is the well's rate (or the default) times boe, with winter and incident surcharges.
    """
    incident_counts = incidents.groupBy(*WELL_MONTH_KEYS).agg(
        *aliased_columns(**pivot_by_product("incidents", "count(*)"))
    )
    well_rates = rates.groupBy("uwi").agg(
        *aliased_columns(
            **pivot_by_product("forage", "max(nanvl(forage, NULL))"),
            **pivot_by_product("maintenance", "max(nanvl(maintenance, NULL))"),
        )
    )
    cost_exprs = {}
    for product in MARKETED_PRODUCTS:
        components = {
            f"opex_{cost_type}_{product}": _opex_expr(cost_type, product)
            for cost_type in DEFAULT_RATES
        }
        cost_exprs |= components | {f"opex_total_{product}": " + ".join(components)}
    joined_df = join_well_months(well_months, incident_counts).join(
        well_rates, "uwi", "left"
    )
    return joined_df.withColumns(column_map(**cost_exprs))


def _with_capex_base(well_months: DataFrame, capex_base: DataFrame) -> DataFrame:
    """Add `capex_base` from the first produced product with an amount, since capex applies to the whole well."""
    amounts = capex_base.groupBy(*WELL_MONTH_KEYS).agg(
        *aliased_columns(**pivot_by_product("amount", "max(nanvl(amount, NULL))"))
    )
    amount_exprs = [
        f"IF(volume_boe_{p} > 0, amount_{p}, NULL)" for p in sorted(MARKETED_PRODUCTS)
    ]
    joined_df = join_well_months(well_months, amounts)
    return joined_df.withColumns(
        column_map(capex_base=f"coalesce({', '.join(amount_exprs)})")
    )


def with_costs(
    well_months: DataFrame,
    rates: DataFrame,
    incidents: DataFrame,
    capex_base: DataFrame,
    wells: DataFrame,
) -> DataFrame:
    """Add the operating costs, `capex` with its uplift for young wells, and the well's `region`.

    All four joins are keyed by well, so the well-months are shuffled at most once.
    """
    costs_df = with_opex(_with_capex_base(well_months, capex_base), rates, incidents)
    age_years = (
        f"datediff({month_start('date_key')}, spud_date) / {literal(DAYS_PER_YEAR)}"
    )
    uplift = f"IF({age_years} < {YOUNG_WELL_YEARS}, {literal(YOUNG_WELL_UPLIFT)}, 1)"
    enriched_df = with_region(costs_df, wells, "spud_date")
    return enriched_df.withColumns(column_map(capex=f"capex_base * {uplift}"))


def build_cost_table(costed_well_months: DataFrame) -> DataFrame:
    """Build the cost table plus `volume_boe`, with one row per well, month and product with positive volume."""
    product_costs = unpivot_products(
        costed_well_months, "opex_forage", "opex_maintenance"
    ).filter("volume_boe > 0")
    return product_costs.withColumns(column_map(devise=literal(CURRENCY))).selectExpr(
        *COSTS.columns, "volume_boe"
    )
