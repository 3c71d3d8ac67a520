"""Jobs that ingest the raw inputs and write the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellstar import tables
from wellstar.etl.stages import SourceStages
from wellstar.model.wells import with_location, resolve_names
from wellstar.periods import DEFAULT_RUN_DATE, MonthSpan
from wellstar.sources import archives
from wellstar.sources.feeds import price_observations
from wellstar.sources.landing import Landing
from wellstar.sources.register import parse_register
from wellstar.star import LiveStar, PublishedStar
from wellstar.storage.warehouse import Warehouse


def _create_source_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_date: date = DEFAULT_RUN_DATE,
) -> SourceStages:
    """Create stages that require upstream tables in `output_dir`, or derive them if it is not set."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    upstream = PublishedStar(warehouse) if output_dir else LiveStar(landing)
    return SourceStages(landing, warehouse, upstream, run_date)


def ingest_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the filing lines that pass the four cleaning rules, with their volume in boe."""
    return _create_source_stages(spark, data_dir, output_dir).save_filings()


def ingest_well_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per registered well with its location, operator and status."""
    return _create_source_stages(spark, data_dir, output_dir).save_wells()


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write crude prices, the gas price and the exchange rate for every filing month, with gaps filled.

    Fails if a crude or gas price series is missing entirely, or if gas is not priced per GJ.
    """
    return _create_source_stages(spark, data_dir, output_dir, run_date).save_prices()


def build_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write operating and capital costs for each well, month and product with positive volume."""
    return _create_source_stages(spark, data_dir, output_dir).save_costs()


def build_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ID's monthly direct emissions plus its share of its operator's facility emissions.

    Fails if no emissions are declared.
    """
    return _create_source_stages(spark, data_dir, output_dir).save_emissions()


def ingest_filing_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Write the cleaned lines from the monthly ZIP archives in the run date's window.

    Failed archives are recorded in a separate table with the failure reason. If no archive loads,
    nothing is written, so a failed download cannot overwrite the last good table.
    """
    return _create_source_stages(
        spark, data_dir, output_dir, run_date
    ).save_archived_filings()


def archive_manifest(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List the status (ok or failed) of each archive in the run date's window, plus any missing months."""
    raw_archives = Landing(spark, data_dir).read(tables.FILING_ARCHIVES)
    return archives.manifest(raw_archives, MonthSpan.window(run_date))


def read_well_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well register's lines into 24 named columns of raw strings."""
    return parse_register(Landing(spark, data_dir).read(tables.WELL_REGISTER))


def locate_wells(
    spark: SparkSession, data_dir: str, correct_mirror: bool = False
) -> DataFrame:
    """Derive each register line's well ID, coordinates, region and area from its grid position."""
    located = with_location(read_well_register(spark, data_dir), correct_mirror)
    return located.select("line_no", "uwi", "latitude", "longitude", "region", "area")


def resolve_well_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each register line's operator and field names from their lookup tables."""
    landing = Landing(spark, data_dir)
    lookup_tables = landing.read(tables.OPERATOR_CODES), landing.read(
        tables.FIELD_CODES
    )
    resolved = resolve_names(read_well_register(spark, data_dir), *lookup_tables)
    return resolved.select("line_no", "operator_name", "field")


def read_price_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price feed responses into dated observations. Fails if gas is not priced per GJ."""
    return price_observations(Landing(spark, data_dir).read(tables.PRICE_FEEDS))
