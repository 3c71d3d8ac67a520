"""Rebuild the six marts from the persisted source tables and expose them to Spark SQL."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from wellstar import tables
from wellstar.model.calendars import date_dimension
from wellstar.model.emissions import regional_emissions
from wellstar.model.filings import filter_marketed_lines
from wellstar.model.kpis import kpis_from_tables
from wellstar.model.production import production_fact
from wellstar.model.staging import STAGING_VIEWS
from wellstar.model.wells import well_dimension
from wellstar.quality.report import run_quality_checks
from wellstar.session import run_concurrently
from wellstar.star import PublishedStar
from wellstar.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Column summed as the control total for reconciling each published object with its source.
CONTROL_COLUMNS = {
    "stg_production": "volume_boe",
    "stg_costs": "opex_total",
    "stg_emissions": "co2eq_total",
    tables.PRODUCTION_FACT.name: "volume_boe",
    tables.MONTHLY_KPIS.name: "production_boe",
    tables.EMISSIONS_FACT.name: "co2eq_total",
}


def build_marts(warehouse: Warehouse) -> None:
    """Overwrite all six marts. Nothing is written unless all five source tables are complete."""
    star = PublishedStar(warehouse, by_well=True)
    write = warehouse.write
    marketed = filter_marketed_lines(star.filings)
    register = star.register
    prices = star.prices
    costs = star.costs
    emissions = star.emissions
    fact = production_fact(marketed, prices, costs, emissions, star.buckets)

    _, wells, _ = run_concurrently(
        star.spark,
        lambda: write(tables.DATE_DIM, date_dimension(star.spark, star.span)),
        lambda: write(tables.WELL_DIM, well_dimension(register, marketed)),
        lambda: write(tables.PRODUCTION_FACT, fact, buckets=star.buckets),
    )
    kpis, _ = run_concurrently(
        star.spark,
        lambda: write(
            tables.MONTHLY_KPIS, kpis_from_tables(star.fact, costs, emissions, wells)
        ),
        lambda: write(tables.EMISSIONS_FACT, regional_emissions(emissions, wells)),
    )
    write(
        tables.REGION_DIM,
        wells.select("region").union(kpis.select("region")).distinct(),
    )


def register_temp_views(warehouse: Warehouse) -> dict[str, str]:
    """Register the staging views and marts as temp views, and return a mapping of name to object type."""
    views = PublishedStar(warehouse).staging_views()
    marts = {mart.name: warehouse.read(mart) for mart in tables.MARTS}
    for name, df in (views | marts).items():
        df.createOrReplaceTempView(name)
    return dict.fromkeys(views, "view") | dict.fromkeys(marts, "table")


def register_in_catalog(warehouse: Warehouse, database: str) -> None:
    """Register the tables and staging views in a dedicated database so other sessions can query them."""
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in (*(view.source for view in STAGING_VIEWS), *tables.MARTS):
        name = f"{database}.{table.name}"
        warehouse.declare(table, name)
        if table.partition_by:
            spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        spark.catalog.refreshTable(name)
    for view in STAGING_VIEWS:
        spark.sql(f"""CREATE OR REPLACE VIEW {database}.{view.name} AS
            SELECT {", ".join(view.columns)} FROM {database}.{view.source.name}""")


def compute_control_totals(spark: SparkSession, objects: dict[str, str]) -> DataFrame:
    """Compute each registered object's row count and control total, querying by name as a consumer would."""
    return spark.sql(
        " UNION ALL ".join(
            f"""SELECT '{name}' AS object_name, '{object_type}' AS kind, count(*) AS row_count,
                sum({CONTROL_COLUMNS.get(name, "double(NULL)")}) AS control_total FROM {name}"""
            for name, object_type in objects.items()
        )
    )


def check_marts(warehouse: Warehouse) -> DataFrame:
    """Run, save and log all quality checks on the published star schema. Failures don't roll back the build."""
    report = warehouse.write(
        tables.QUALITY_REPORT,
        run_quality_checks(PublishedStar(warehouse, by_well=True)),
    )
    checks = report.collect()
    for check in checks:
        if check.failures:
            log.warning("%s has %d failures: %s", *check)
    status_counts = Counter(check.status for check in checks)
    log.info(
        "Checks: %d pass, %d warn, %d error.",
        status_counts["pass"],
        status_counts["warn"],
        status_counts["error"],
    )
    return report
