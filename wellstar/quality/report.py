"""Run all data quality checks on a star schema and report the status of each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.operators.rows import append
from wellstar.quality import plausibility, reconciliation
from wellstar.quality.rules import RULE_KEY, References, count_failures
from wellstar.quality.structure import STAR_RULES, star_tables
from wellstar.star import SourcedStar
from wellstar.storage.scratch import materialize
from wellstar.tables import QUALITY_REPORT


def _failing_rows(star: SourcedStar) -> dict[str, DataFrame]:
    amount_columns = ("opex_cad", "revenu_estime_cad", "co2_tonnes", "co2eq_tonnes")
    product_totals = materialize(
        plausibility.aggregate_by_product(
            star.production(*amount_columns), *amount_columns
        ),
        "products",
    )
    check_results = {
        "check_boe_factor": plausibility.check_boe_ratios(product_totals),
        "check_opex_band": plausibility.opex_band(product_totals),
        "check_revenue_coverage": plausibility.revenue_coverage(product_totals),
        "check_carbon_intensity": plausibility.carbon_intensity(star.kpis),
        "check_emission_scope": reconciliation.unallocated_emissions_share(star.ledger),
        "check_co2e_ratio": plausibility.co2e_ratio(product_totals),
        "check_gas_price": plausibility.gas_price(star.prices),
    }
    failures = {name: df.filter("failed") for name, df in check_results.items()}
    failures["check_shared_universe"] = reconciliation.find_unmatched_well_months(
        star.production(), star.costs
    )
    return failures


def run_quality_checks(star: SourcedStar) -> DataFrame:
    """Return the failure count and status of each check. All checks run even if some fail.

    A fact UWI missing from the well dimension is only a warning, because reports join on the well key.
    """
    structural_results = count_failures(star_tables(star), STAR_RULES).withColumns(
        column_map(check_name=f"concat_ws(':', {', '.join(RULE_KEY)})")
    )
    business_results = [
        df.agg(*aliased_columns(check_name=literal(name), failures="count(*)"))
        for name, df in _failing_rows(star).items()
    ]
    status_expr = f"""CASE WHEN failures = 0 THEN 'pass'
        WHEN rule = '{References.name}' THEN 'warn' ELSE 'error' END"""
    return QUALITY_REPORT.project(
        append([structural_results, *business_results]).withColumns(
            column_map(status=status_expr)
        )
    )
