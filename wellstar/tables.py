"""Definitions of all input and output tables. Schemas are always explicit, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PARQUET_CODEC = "zstd"


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and optional partition column.

    Incrementally updated tables instead set `log`, the manifest listing their current parts.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    log: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def project(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order."""
        return df.selectExpr(*self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        ]
        return spark.range(0).filter("false").selectExpr(*null_exprs)


# Raw landing tables.

RAW_FILINGS = Table(
    "filings",
    """operator_baid string, from_to_id string, production_month string, product_id string,
    activity_id string, volume string, facility_id string, file_month string""",
)
FILING_ARCHIVES = Table(
    "filing_archives",
    "archive_id bigint, file_month string, file_name string, content binary",
)
WELL_REGISTER = Table("well_register", "line_no bigint, raw_line string")
OPERATOR_CODES = Table(
    "operator_codes", "line_no bigint, ba_code string, ba_name string"
)
FIELD_CODES = Table(
    "field_codes", "line_no bigint, field_code string, field_name string"
)
PRICE_FEEDS = Table("price_feeds", "response_no bigint, feed string, body string")
WELL_RATES = Table(
    "well_rates", "uwi string, product_type string, forage double, maintenance double"
)
INCIDENTS = Table("incidents", "uwi string, date_key int, product_type string")
CAPEX_BASE = Table(
    "capex_base", "uwi string, date_key int, product_type string, amount double"
)

# The five source tables for the star schema.

CLEAN_FILINGS = Table(
    "clean_filings",
    """operator_id string, uwi string, date date, date_key int, product_type string,
    activity_type string, volume_brut double, volume_boe double""",
)
REGISTERED_WELLS = Table(
    "registered_wells",
    """uwi string, operator_name string, area string, region string, field string,
    well_type string, status string, spud_date date, latitude double, longitude double""",
)
PRICES = Table(
    "prices",
    """date_key int, date date, wti_usd double, wcs_usd double, taux_usdcad double,
    wcs_cad double, gaz_cad_gj double, gaz_prix_reporte boolean""",
)
COSTS = Table(
    "costs",
    """uwi string, date_key int, product_type string, opex_forage double,
    opex_maintenance double, capex double, devise string""",
)
EMISSIONS = Table(
    "emissions",
    """uwi string, date_key int, co2_tonnes double, ch4_tonnes double, co2eq_total double,
    scope string, co2eq_declare_puits double, co2eq_reparti_installation double,
    co2eq_hors_puits double""",
)

# The six marts.

DATE_DIM = Table(
    "dim_date",
    """date_key int, date date, annee int, trimestre int, mois int, mois_nom string,
    is_hiver boolean""",
)
WELL_DIM = Table("dim_puits", REGISTERED_WELLS.ddl)
REGION_DIM = Table("dim_region", "region string")
PRODUCTION_FACT = Table(
    "fact_production_enriched",
    """date_key int, uwi string, product_type string, activity_type string, volume_boe double,
    volume_brut double, wcs_cad double, gaz_cad_gj double, revenu_estime_cad double,
    opex_cad double, co2_tonnes double, co2eq_tonnes double, production_cumulative_boe double""",
    partition_by="date_key",
)
MONTHLY_KPIS = Table(
    "fact_kpis_mensuels",
    """date_key int, region string, production_boe double, revenu_estime_cad double,
    opex_total_cad double, capex_total_cad double, co2_tonnes double, opex_par_boe double,
    intensite_carbone double""",
)
EMISSIONS_FACT = Table(
    "fact_emissions_scope",
    """date_key int, region string, scope string, co2_tonnes double, ch4_tonnes double,
    co2eq_total double""",
)
MARTS = (DATE_DIM, WELL_DIM, REGION_DIM, PRODUCTION_FACT, MONTHLY_KPIS, EMISSIONS_FACT)

# Auxiliary outputs outside the star schema.

ARCHIVED_FILINGS = Table("archived_filings", f"archive_id bigint, {CLEAN_FILINGS.ddl}")
REJECTED_ARCHIVES = Table(
    "rejected_archives", "archive_id bigint, file_month string, reason string"
)
QUALITY_REPORT = Table(
    "quality_report", "check_name string, failures bigint, status string"
)
OPERATOR_HISTORY = Table(
    "operator_history",
    """well_key string, period_no int, operator_id string, previous_operator_id string,
    first_key int, last_key int, months int, production_boe double, is_latest boolean""",
)
