"""Jobs that each build one model table directly from the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar import tables
from wellstar.analytics.histories import build_operator_periods
from wellstar.model import filings
from wellstar.model.calendars import daily_calendar
from wellstar.model.emissions import (
    MASS_COLUMNS,
    filter_emitting_lines,
    operator_shares,
    unallocated_facility_emissions,
)
from wellstar.model.wells import with_well_key
from wellstar.operators.gaps import fill_gaps, month_bounds
from wellstar.sources.landing import Landing
from wellstar.star import LiveStar, open_star
from wellstar.storage.warehouse import Warehouse


def _create_live_star(spark: SparkSession, data_dir: str) -> LiveStar:
    return LiveStar(Landing(spark, data_dir))


def marketed_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dated production lines for the products that are sold and costed: oil, gas and condensate."""
    return with_well_key(
        filings.filter_marketed_lines(open_star(spark, data_dir).filings)
    ).selectExpr(
        "operator_id",
        "uwi",
        "well_key",
        "date_key",
        "product_type",
        "volume_brut",
        "volume_boe",
    )


def monthly_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum marketed boe by well ID, month and product, excluding groups with no volume."""
    return filings.monthly_volumes(open_star(spark, data_dir).lines)


def well_month_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum marketed boe by well ID and month across all products, excluding groups with no volume."""
    return filings.monthly_volumes(open_star(spark, data_dir).lines, by_product=False)


def declared_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel, vent and flare gas line with its emissions in tonnes, before allocation."""
    return filter_emitting_lines(open_star(spark, data_dir).filings).selectExpr(
        "uwi",
        "operator_id",
        "date_key",
        "activity_type",
        "volume_m3",
        "is_facility",
        *MASS_COLUMNS,
    )


def allocation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's monthly share of its operator's facility emissions."""
    star = open_star(spark, data_dir)
    return operator_shares(star.filings, star.pools)


def unallocated_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facilities, by operator and month, whose emissions found no producing well."""
    star = open_star(spark, data_dir)
    return unallocated_facility_emissions(star.filings, star.pools)


def fill_well_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each well's missing months, returning both forward-filled and interpolated volumes."""
    series = filings.monthly_well_series(open_star(spark, data_dir).lines)
    filled = fill_gaps(
        series, ["well_key"], "volume_boe", *month_bounds(series, "volume_boe")
    )
    return filled.selectExpr(
        "well_key",
        "date_key",
        "observed AS observed_boe",
        "observed IS NULL AS is_filled",
        "carried AS carried_boe",
        "interpolated AS interpolated_boe",
    )


def date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar of the filing years and spud years, for date drill-down."""
    star = open_star(spark, data_dir)
    filing_days = daily_calendar(star.dates, "date", "filing")
    return filing_days.union(daily_calendar(star.register, "spud_date", "spud"))


def build_production_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    parse_once: bool = False,
) -> DataFrame:
    """Write the production fact: each marketed line with its revenue, cost, emissions and cumulative boe.

    By default, a few filing columns are scanned three times. `parse_once` materialises the cleaned lines
    instead, which uses more CPU but avoids repeated reads from slow or metered landing storage.
    """
    star = _create_live_star(spark, data_dir)
    fact = star.fact_from_one_pass() if parse_once else star.fact
    return Warehouse.at(spark, output_dir).write(tables.PRODUCTION_FACT, fact)


def build_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write production, revenue, costs, CO2 and their ratios per month and region."""
    return Warehouse.at(spark, output_dir).write(
        tables.MONTHLY_KPIS, _create_live_star(spark, data_dir).kpis
    )


def build_emissions_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all declared emissions per month, region and scope, with or without matching production."""
    emissions_fact = _create_live_star(spark, data_dir).emissions_fact
    return Warehouse.at(spark, output_dir).write(tables.EMISSIONS_FACT, emissions_fact)


def build_well_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the well dimension, including unregistered wells so that every marketed line has a match."""
    return Warehouse.at(spark, output_dir).write(
        tables.WELL_DIM, _create_live_star(spark, data_dir).wells
    )


def build_date_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, with one row per month from the first filing to the last."""
    return Warehouse.at(spark, output_dir).write(
        tables.DATE_DIM, _create_live_star(spark, data_dir).dates
    )


def build_region_dim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conformed region dimension shared by the well dimension and all three fact tables."""
    return Warehouse.at(spark, output_dir).write(
        tables.REGION_DIM, _create_live_star(spark, data_dir).regions
    )


def build_operator_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each well's operator periods, capturing transfers that the register does not record."""
    periods = build_operator_periods(
        filings.filter_marketed_lines(open_star(spark, data_dir).filings)
    )
    return Warehouse.at(spark, output_dir).write(tables.OPERATOR_HISTORY, periods)
