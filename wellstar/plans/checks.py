"""Jobs that each run one data quality check and return its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar.model.emissions import filter_emitting_lines
from wellstar.model.filings import clean_filings
from wellstar.quality import plausibility, reconciliation
from wellstar.quality.rules import count_failures, violations
from wellstar.quality.structure import (
    INPUT_RULES,
    STAR_RULES,
    input_tables,
    star_tables,
)
from wellstar.sources.feeds import price_observations
from wellstar.sources.landing import Landing
from wellstar.star import open_star
from wellstar.tables import PRICE_FEEDS, RAW_FILINGS


def check_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structural rule violations in the raw inputs, before cleaning masks them."""
    return count_failures(input_tables(Landing(spark, data_dir)), INPUT_RULES)


def raw_input_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid values counted by `check_raw_inputs`, for reporting to the data provider."""
    return violations(input_tables(Landing(spark, data_dir)), INPUT_RULES)


def check_required_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the price series and emission pathways a build needs are present, without raising.

    A missing input is treated as empty.
    """
    feeds, raw_filings = map(
        Landing(spark, data_dir).read_if_landed, (PRICE_FEEDS, RAW_FILINGS)
    )
    return plausibility.validate_required_inputs(
        price_observations(feeds), filter_emitting_lines(clean_filings(raw_filings))
    )


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicate keys, unexpected codes and unmatched wells in the star schema."""
    return count_failures(star_tables(open_star(spark, data_dir)), STAR_RULES)


def check_fact_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filed well IDs that are spelled differently in the well dimension, with the matching well."""
    star = open_star(spark, data_dir)
    return reconciliation.find_well_id_variants(star.lines, star.wells)


def unregistered_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List producing wells missing from the register, with their first month and total boe."""
    star = open_star(spark, data_dir)
    return reconciliation.find_unregistered_producers(star.lines, star.register)


def check_shared_universe(
    spark: SparkSession, data_dir: str, positive_only: bool = False
) -> DataFrame:
    """List well-months present in either the production fact or the cost table, but not both.

    Well-months with only zero-volume lines have no cost by design; `positive_only` excludes them.
    """
    star = open_star(spark, data_dir)
    production_lines = (
        star.lines.filter("volume_boe > 0") if positive_only else star.lines
    )
    return reconciliation.find_unmatched_well_months(production_lines, star.costs)


def check_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cost rows whose operating cost per boe is outside the plausible range."""
    return plausibility.find_implausible_unit_costs(
        open_star(spark, data_dir).costed_volumes
    )


def check_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """List months whose prices suggest swapped series, a unit change or missing data."""
    return plausibility.find_price_band_violations(open_star(spark, data_dir).prices)


def check_boe_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each line's boe conversion factor, to catch gas read as m3 instead of thousands of m3."""
    return plausibility.boe_factor(open_star(spark, data_dir).lines)


def check_opex_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check operating cost per boe for each product, since the total can mask a unit error."""
    return plausibility.opex_band(open_star(spark, data_dir).production("opex_cad"))


def check_revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every product with volume has revenue, to catch missing prices."""
    return plausibility.revenue_coverage(
        open_star(spark, data_dir).production("revenu_estime_cad")
    )


def check_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each region's CO2 per boe and the share of CO2 attributed to unregistered IDs."""
    return plausibility.carbon_intensity(open_star(spark, data_dir).kpis)


def check_emission_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that emissions and production cover the same well-months, within tolerance."""
    return reconciliation.unallocated_emissions_share(open_star(spark, data_dir).ledger)


def check_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that allocation preserves each month's declared CO2 equivalent."""
    star = open_star(spark, data_dir)
    return reconciliation.reconcile_emissions_allocation(star.pools, star.emissions)


def check_co2e_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the production fact's CO2 equivalent exceeds its CO2 by no more than methane explains."""
    return plausibility.co2e_ratio(
        open_star(spark, data_dir).production("co2_tonnes", "co2eq_tonnes")
    )


def check_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every month has a plausible gas price and that few of those prices were imputed."""
    return plausibility.gas_price(open_star(spark, data_dir).prices)


def reconcile_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly declared CO2 with the lower totals in the KPI and production fact tables."""
    return reconciliation.co2_bridge(open_star(spark, data_dir))
