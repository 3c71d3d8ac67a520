"""Structural validation rules for the landing tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar import tables
from wellstar.constants import ACTIVITIES, EMISSION_SCOPE, PRODUCTS
from wellstar.quality.rules import AcceptedValues, NotNull, References, Unique
from wellstar.sources.landing import Landing
from wellstar.star import SourcedStar

INPUT_RULES = (
    NotNull("filings", "operator_baid"),
    NotNull("filings", "from_to_id"),
    NotNull("filings", "production_month"),
    NotNull("filings", "volume"),
    AcceptedValues("filings", "product_id", PRODUCTS),
    AcceptedValues("filings", "activity_id", ACTIVITIES),
    References("filings", "operator_baid", "operator_codes", "ba_code"),
    Unique("operator_codes", "ba_code"),
    Unique("field_codes", "field_code"),
    References("well_rates", "uwi", "filings", "from_to_id"),
    References("incidents", "uwi", "filings", "from_to_id"),
    References("capex_base", "uwi", "filings", "from_to_id"),
)

STAR_RULES = (
    NotNull("stg_production", "uwi"),
    NotNull("stg_production", "date_key"),
    NotNull("stg_production", "volume_boe"),
    AcceptedValues("stg_production", "product_type", PRODUCTS),
    AcceptedValues("stg_production", "activity_type", ACTIVITIES),
    NotNull("stg_wells", "uwi"),
    NotNull("stg_wells", "latitude"),
    NotNull("stg_wells", "longitude"),
    Unique("stg_wells", "uwi"),
    NotNull("stg_prices", "date_key"),
    NotNull("stg_prices", "wcs_cad"),
    Unique("stg_prices", "date_key"),
    NotNull("stg_costs", "uwi"),
    NotNull("stg_costs", "date_key"),
    NotNull("stg_emissions", "uwi"),
    NotNull("stg_emissions", "date_key"),
    AcceptedValues("stg_emissions", "scope", (EMISSION_SCOPE,)),
    NotNull("dim_date", "date_key"),
    NotNull("dim_date", "date"),
    Unique("dim_date", "date_key"),
    NotNull("dim_puits", "uwi"),
    Unique("dim_puits", "uwi"),
    NotNull("fact_production_enriched", "uwi"),
    NotNull("fact_production_enriched", "date_key"),
    References("fact_production_enriched", "uwi", "dim_puits", "uwi"),
    NotNull("fact_kpis_mensuels", "date_key"),
    NotNull("fact_emissions_scope", "date_key"),
    AcceptedValues("fact_emissions_scope", "scope", (EMISSION_SCOPE,)),
)


def input_tables(landing: Landing) -> dict[str, DataFrame]:
    """Return the tables referenced by `INPUT_RULES`, keyed by name."""
    inputs = (
        tables.RAW_FILINGS,
        tables.OPERATOR_CODES,
        tables.FIELD_CODES,
        tables.WELL_RATES,
        tables.INCIDENTS,
        tables.CAPEX_BASE,
    )
    return {table.name: landing.read(table) for table in inputs}


def star_tables(star: SourcedStar) -> dict[str, DataFrame]:
    """Return the tables referenced by `STAR_RULES`, keyed by name."""
    star.reuse("ledger", "register")
    return star.staging_views() | {
        tables.DATE_DIM.name: star.dates,
        tables.WELL_DIM.name: star.wells,
        tables.PRODUCTION_FACT.name: star.lines,
        tables.MONTHLY_KPIS.name: star.kpis,
        tables.EMISSIONS_FACT.name: star.emissions_fact,
    }
