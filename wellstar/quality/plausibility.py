"""Checks that values fall within plausible physical and market ranges.

Checks with a `failed` column return every evaluated group, whether it passed or failed. The others
return only the violating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar import constants
from wellstar.functions.sql import (
    column_map,
    literal,
    lookup,
    aliased_columns,
    sum_columns,
    total,
    within,
)
from wellstar.model.costs import OPEX_TOTAL, UNIT_COST
from wellstar.model.filings import WELL_MONTH_PRODUCT_KEYS
from wellstar.model.prices import SERIES_FILTERS
from wellstar.operators.rows import append
from wellstar.tables import PRICES

# Rounding keeps costs exactly on a boundary within range. It is slow, so it is evaluated second.
IMPLAUSIBLE_UNIT_COST = f"""NOT {within(UNIT_COST, constants.UNIT_COST_BAND)}
    AND NOT {within(f"round({UNIT_COST}, 6)", constants.UNIT_COST_BAND)}"""

# Price series required to value production.
REQUIRED_PRICES = {
    "WTI": SERIES_FILTERS["WTI"],
    "WCS": SERIES_FILTERS["WCS"],
    "GAS_PRICE": SERIES_FILTERS["GAS"],
}


def flag_failures(metrics: DataFrame, condition: str) -> DataFrame:
    """Add a `failed` column from `condition`. A null condition does not count as a failure."""
    return metrics.withColumns(column_map(failed=f"({condition}) IS TRUE"))


def aggregate_by_product(fact: DataFrame, *amount_columns: str) -> DataFrame:
    """Compute each product's min and max boe conversion ratio, and sum its boe and `amount_columns`.

    Checks that only sum the fact table return the same result on this small aggregate.
    """
    ratio = "IF(volume_brut > 0, volume_boe / volume_brut, NULL)"
    return fact.groupBy("product_type").agg(
        *aliased_columns(ratio_min=f"min({ratio})", ratio_max=f"max({ratio})"),
        *sum_columns("volume_boe", *amount_columns),
    )


def boe_factor(fact: DataFrame) -> DataFrame:
    """Check each product's min and max boe conversion ratio against the expected factor."""
    return check_boe_ratios(aggregate_by_product(fact))


def check_boe_ratios(product_metrics: DataFrame) -> DataFrame:
    """Run the `boe_factor` check on the output of `aggregate_by_product`."""
    expected = lookup("product_type", constants.EXPECTED_BOE_RATIOS)
    ratio_ranges = product_metrics.filter("ratio_min IS NOT NULL").selectExpr(
        "product_type", "ratio_min", "ratio_max", f"{expected} AS expected"
    )
    deviation = "greatest(expected - ratio_min, ratio_max - expected)"
    return flag_failures(
        ratio_ranges, f"{deviation} > {constants.BOE_FACTOR_TOLERANCE}"
    )


def opex_band(fact: DataFrame) -> DataFrame:
    """Check operating cost per boe against the expected range for each product with positive volume."""
    unit_costs = (
        fact.groupBy("product_type")
        .agg(*sum_columns("volume_boe", "opex_cad"))
        .filter("volume_boe > 0")
        .withColumns(column_map(opex_par_boe="try_divide(opex_cad, volume_boe)"))
    )
    when_clauses = " ".join(
        f"WHEN '{product}' THEN {within('opex_par_boe', band)}"
        for product, band in constants.PRODUCT_OPEX_BANDS.items()
    )
    return flag_failures(unit_costs, f"NOT CASE product_type {when_clauses} END")


def revenue_coverage(fact: DataFrame) -> DataFrame:
    """Check that each product with volume has positive revenue. Unpriced products have zero revenue."""
    product_totals = fact.groupBy("product_type").agg(
        *aliased_columns(
            volume_boe="sum(volume_boe)", revenu_estime_cad=total("revenu_estime_cad")
        )
    )
    return flag_failures(product_totals, "volume_boe > 0 AND revenu_estime_cad <= 0")


def carbon_intensity(kpis: DataFrame) -> DataFrame:
    """Check each region's carbon intensity or, for the unregistered region, its share of total CO2."""
    region_totals = kpis.groupBy("region").agg(
        *sum_columns("production_boe", "co2_tonnes")
    )
    # An unpartitioned window is safe because there are at most five regions.
    ratios = region_totals.withColumns(
        column_map(
            intensite_carbone="try_divide(co2_tonnes, production_boe)",
            co2_share="try_divide(co2_tonnes, sum(co2_tonnes) OVER ())",
        )
    )
    return flag_failures(
        ratios,
        f"""IF(region = {literal(constants.UNREGISTERED_REGION)},
            co2_share > {constants.MAX_UNREGISTERED_CO2_SHARE},
            NOT {within("intensite_carbone", constants.CARBON_INTENSITY_BAND)})""",
    )


def co2e_ratio(fact: DataFrame) -> DataFrame:
    """Check the ratio of total CO2 equivalent to total CO2, to catch inconsistent calculation bases."""
    ratio = fact.agg(*sum_columns("co2_tonnes", "co2eq_tonnes")).withColumns(
        column_map(ratio="IF(co2_tonnes > 0, co2eq_tonnes / co2_tonnes, NULL)")
    )
    return flag_failures(ratio, f"NOT {within('ratio', constants.CO2E_RATIO_BAND)}")


def gas_price(prices: DataFrame) -> DataFrame:
    """Check the number of months with non-null, out-of-range and imputed gas prices."""
    counts = prices.agg(
        *aliased_columns(
            n_mois="count(*)",
            n_renseignes="count(gaz_cad_gj)",
            n_hors_bande=f"count_if(NOT {within('gaz_cad_gj', constants.GAS_PRICE_BAND)})",
            n_reportes="count_if(gaz_prix_reporte)",
        )
    )
    too_many_imputed = f"n_reportes > {constants.MAX_CARRIED_GAS_MONTHS}"
    return flag_failures(
        counts, f"n_renseignes < n_mois OR n_hors_bande > 0 OR {too_many_imputed}"
    )


def find_price_band_violations(prices: DataFrame) -> DataFrame:
    """Return one row per month and violated price rule, with the observed value."""
    range_rules = {
        "differential": ("wti_usd - wcs_usd", constants.DIFFERENTIAL_BAND),
        "fx": ("taux_usdcad", constants.EXCHANGE_RATE_BAND),
        "gas": ("gaz_cad_gj", constants.GAS_PRICE_BAND),
    }
    rule_exprs = [
        "'wcs_positive', wcs_usd, wcs_usd <= 0",
        *(
            f"'{rule}', {value}, {within(value, band)} IS NOT TRUE"
            for rule, (value, band) in range_rules.items()
        ),
        f"'nulls', double(NULL), {' OR '.join(f'{column} IS NULL' for column in PRICES.columns)}",
    ]
    stack_expr = (
        f"stack({len(rule_exprs)}, {', '.join(rule_exprs)}) AS (rule, observed, broken)"
    )
    return prices.selectExpr("date_key", stack_expr).filter("broken").drop("broken")


def find_implausible_unit_costs(costed_volumes: DataFrame) -> DataFrame:
    """Return the cost rows whose operating cost per boe is out of range."""
    return costed_volumes.filter(IMPLAUSIBLE_UNIT_COST).select(
        *WELL_MONTH_PRODUCT_KEYS,
        "volume_boe",
        *aliased_columns(opex_total=OPEX_TOTAL, opex_per_boe=UNIT_COST),
    )


def _count_matches(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    counts = df.agg(
        *aliased_columns(
            **{name: f"count_if({condition})" for name, condition in conditions.items()}
        )
    )
    return counts.unpivot([], list(conditions), "input_name", "found")


def count_required_prices(observations: DataFrame) -> DataFrame:
    """Return the observation count (`found`) for each required price series."""
    return _count_matches(observations, REQUIRED_PRICES)


def validate_required_inputs(
    observations: DataFrame, emitting_lines: DataFrame
) -> DataFrame:
    """Return a validation status for each required price series and emission pathway. Flaring is optional."""
    pathway_counts = _count_matches(
        emitting_lines, {"EMITTING": "true", "FLARE": "activity_type = 'FLARE'"}
    )
    status_expr = "CASE WHEN found > 0 THEN 'pass' WHEN input_name = 'FLARE' THEN 'info' ELSE 'error' END"
    return append([count_required_prices(observations), pathway_counts]).withColumns(
        column_map(status=status_expr)
    )
