"""Exploratory analyses and tests of the model's assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import EMITTING_ACTIVITIES, FIXED_DIFFERENTIAL_USD
from wellstar.functions.months import month_index, parse_month, year_of
from wellstar.functions.sql import column_map, aliased_columns, sum_columns, total
from wellstar.functions.text import well_key
from wellstar.model.emissions import (
    apply_emission_factors,
    filter_producing_or_emitting,
)
from wellstar.model.filings import IS_MARKETED, WELL_MONTH_KEYS
from wellstar.model.prices import price_per_boe, with_prices
from wellstar.model.wells import with_region
from wellstar.reporting.measures import target_gap


def gas_share_vs_opex(production: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the gas/liquids production mix and the opex per boe of each, by region."""
    is_gas = "product_type = 'GAS'"
    is_liquid = "product_type <> 'GAS'"
    well_months = (
        production.withColumns(column_map(uwi=well_key("uwi")))
        .groupBy(*WELL_MONTH_KEYS)
        .agg(
            *aliased_columns(
                gas_boe=total("volume_boe", where=is_gas),
                liquid_boe=total("volume_boe", where=is_liquid),
                gas_opex=total("opex_cad", where=is_gas),
                liquid_opex=total("opex_cad", where=is_liquid),
            )
        )
    )
    total_boe = "sum(gas_boe + liquid_boe)"
    mixed_boe = total("gas_boe + liquid_boe", where="gas_boe > 0 AND liquid_boe > 0")
    return (
        with_region(well_months, register)
        .groupBy("region")
        .agg(
            *aliased_columns(
                production_boe=total_boe,
                gas_share=f"try_divide(sum(gas_boe), {total_boe})",
                mixed_share=f"try_divide({mixed_boe}, {total_boe})",
                opex_per_boe=f"try_divide(sum(gas_opex + liquid_opex), {total_boe})",
                gas_opex_per_boe="try_divide(sum(gas_opex), sum(gas_boe))",
                liquid_opex_per_boe="try_divide(sum(liquid_opex), sum(liquid_boe))",
            )
        )
    )


def operator_carbon_intensity(filings: DataFrame) -> DataFrame:
    """Compute reported emissions per boe produced, by filing operator and year, without allocation."""
    operator_filings = filter_producing_or_emitting(filings).filter(
        "operator_id IS NOT NULL"
    )
    co2eq_by_activity = {
        f"{activity.lower()}_co2eq": total(
            "co2eq_total", where=f"activity_type = '{activity}'"
        )
        for activity in EMITTING_ACTIVITIES
    }
    operator_years = (
        apply_emission_factors(operator_filings)
        .groupBy("operator_id", *aliased_columns(annee=year_of("date_key")))
        .agg(
            *aliased_columns(
                production_boe=total("volume_boe", where=IS_MARKETED),
                co2_tonnes=total("co2_tonnes"),
                co2eq_tonnes=total("co2eq_total"),
                **co2eq_by_activity,
            )
        )
    )
    return operator_years.withColumns(
        column_map(
            carbon_intensity="try_divide(co2_tonnes, production_boe)",
            target_gap=target_gap("carbon_intensity"),
        )
    )


def count_inactive_wells(register: DataFrame, marketed: DataFrame) -> DataFrame:
    """Count registered wells with no marketed filing lines, by operator, region and status."""
    producers = marketed.groupBy(*aliased_columns(uwi=well_key("uwi"))).agg(
        *sum_columns("line_count")
    )
    return (
        register.join(producers, "uwi", "left")
        .groupBy("operator_name", "region", "status")
        .agg(
            *aliased_columns(
                wells="count(*)",
                inactive_wells="count_if(line_count IS NULL)",
                inactive_share="count_if(line_count IS NULL) / count(*)",
                oldest_inactive_spud="min(IF(line_count IS NULL, spud_date, NULL))",
            )
        )
    )


def compare_pricing_scenarios(marketed: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute monthly revenue under the baseline model and three simplified pricing scenarios."""
    fixed_differential_price = f"(wti_usd - {FIXED_DIFFERENTIAL_USD}) * taux_usdcad"
    scenarios = {
        "revenue_cad": price_per_boe(),
        "fixed_differential_cad": price_per_boe(crude_price=fixed_differential_price),
        "liquids_only_cad": price_per_boe(gas_price="0"),
        "gas_as_oil_cad": "wcs_cad",
    }
    volumes = marketed.groupBy("date_key", "product_type").agg(
        *sum_columns("volume_boe")
    )
    revenues = {name: f"sum(volume_boe * {price})" for name, price in scenarios.items()}
    return (
        with_prices(volumes, prices)
        .groupBy("date_key")
        .agg(*aliased_columns(**revenues))
    )


def summarise_late_filings(marketed: DataFrame) -> DataFrame:
    """Summarise on-time and late-arriving volume by operator and production month."""
    submissions = (
        marketed.groupBy("operator_id", "date_key", "file_month")
        .agg(*sum_columns("volume_boe", "line_count"))
        .withColumns(column_map(file_key=parse_month("file_month")))
        .withColumns(
            column_map(
                delay=f"coalesce({month_index('file_key')} - {month_index('date_key')}, 0)"
            )
        )
    )
    late_boe = total("volume_boe", where="delay > 0")
    return submissions.groupBy("operator_id", "date_key").agg(
        *aliased_columns(
            first_boe=total("volume_boe", where="delay <= 0"),
            late_boe=late_boe,
            late_lines=total("line_count", where="delay > 0"),
            max_delay="greatest(max(delay), 0)",
            late_share=f"try_divide({late_boe}, sum(volume_boe))",
        )
    )
