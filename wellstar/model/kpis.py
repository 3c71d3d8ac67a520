"""The main KPI mart: production, revenue, costs and CO2 per month and region.

A well's capital cost is counted once, in its first month with costs. A region and month without
marketed production lines is excluded, even if it has emissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import MARKETED_PRODUCTS
from wellstar.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    sum_columns,
    total,
)
from wellstar.model.filings import WELL_MONTH_KEYS
from wellstar.model.prices import price_per_boe, with_prices
from wellstar.model.well_months import sum_across_products
from wellstar.model.wells import with_region
from wellstar.operators.rows import append


def _regional_totals(measures: DataFrame) -> DataFrame:
    totals = measures.groupBy("date_key", "region").agg(
        *aliased_columns(
            production_boe="sum(month_boe)",
            revenu_estime_cad="sum(revenu_estime_cad)",
            opex_total_cad=total("opex_cad"),
            capex_total_cad=total("first_capex"),
            co2_tonnes=total("co2_tonnes"),
        )
    )
    return totals.filter("production_boe IS NOT NULL").withColumns(
        column_map(
            opex_par_boe="try_divide(opex_total_cad, production_boe)",
            intensite_carbone="try_divide(co2_tonnes, production_boe)",
        )
    )


def kpis_from_ledger(costed_ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the KPI mart from well-months that already include emissions, costs and region."""
    revenue_exprs = {
        f"revenue_{product}": f"volume_boe_{product} * {price_per_boe(literal(product))}"
        for product in MARKETED_PRODUCTS
    }
    first_cost_month = "min(IF(month_boe > 0, date_key, NULL)) OVER (PARTITION BY uwi)"
    measures = with_prices(costed_ledger, prices).withColumns(
        column_map(
            **revenue_exprs,
            revenu_estime_cad=sum_across_products("revenue"),
            opex_cad=sum_across_products("opex_total"),
        )
    )
    return _regional_totals(
        measures.withColumns(
            column_map(first_capex=f"IF(date_key = {first_cost_month}, capex, NULL)")
        )
    )


def kpis_from_tables(
    fact: DataFrame, costs: DataFrame, emissions: DataFrame, wells: DataFrame
) -> DataFrame:
    """Build the KPI mart from precomputed tables, using a union instead of joins to avoid fan-out."""
    monthly_production = fact.groupBy(*WELL_MONTH_KEYS).agg(
        *aliased_columns(month_boe="sum(volume_boe)"),
        *sum_columns("revenu_estime_cad", "opex_cad"),
    )
    initial_capex = costs.groupBy("uwi").agg(
        *aliased_columns(
            date_key="min(date_key)", first_capex="min_by(capex, date_key)"
        )
    )
    # Join regions before the union so that inputs already bucketed by well avoid a shuffle.
    return _regional_totals(
        append(
            with_region(df, wells)
            for df in (monthly_production, initial_capex, emissions)
        )
    )
