"""Jobs for forecasts, approximate aggregates and analytical studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar.analytics import (
    appraisal,
    forecasts,
    histories,
    networks,
    sketches,
    studies,
)
from wellstar.constants import OFFSET_RADIUS_KM
from wellstar.model.filings import (
    clean_filings,
    filter_marketed_lines,
    normalize_filings,
    monthly_well_series,
)
from wellstar.reporting import EVERYTHING, Selection
from wellstar.sources.landing import Landing
from wellstar.star import open_star
from wellstar.tables import RAW_FILINGS


def forecast_production(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 6,
    level: float = 0.95,
    ignore_last: int = 0,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Forecast monthly production for each region and the whole basin, with a prediction interval.

    `ignore_last` excludes recent months that late filings will still change.
    """
    series = forecasts.build_regional_series(open_star(spark, data_dir), selection)
    return forecasts.forecast(series, "region", horizon, level, ignore_last)


def forecast_operator_production(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 6,
    level: float = 0.95,
    ignore_last: int = 0,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Forecast each operator's monthly production, with a prediction interval."""
    series = forecasts.build_operator_series(open_star(spark, data_dir), selection)
    return forecasts.forecast(series, "operator_name", horizon, level, ignore_last)


def forecast_well_production(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 6,
    level: float = 0.95,
    ignore_last: int = 0,
) -> DataFrame:
    """Forecast each well's monthly production, with a prediction interval."""
    series = monthly_well_series(open_star(spark, data_dir).lines)
    return forecasts.forecast(series, "well_key", horizon, level, ignore_last)


def forecast_backtest(
    spark: SparkSession, data_dir: str, held_out: int = 6, level: float = 0.95
) -> DataFrame:
    """Backtest each well's forecast on held-out months against actuals and a naive baseline."""
    series = monthly_well_series(open_star(spark, data_dir).lines)
    return forecasts.backtest(series, "well_key", held_out, level)


def well_decline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline curve to each well and project its total for the next six months."""
    return forecasts.fit_decline_curve(
        monthly_well_series(open_star(spark, data_dir).lines), "well_key"
    )


def gathering_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facilities connected by deliveries into networks, with their boe and emissions."""
    return networks.build_facility_networks(
        normalize_filings(Landing(spark, data_dir).read(RAW_FILINGS))
    )


def approx_producing_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct producing wells by filing operator and year, without shuffling well IDs."""
    return sketches.estimate_producing_wells(
        filter_marketed_lines(open_star(spark, data_dir).filings)
    )


def approx_unit_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of operating cost per boe by month and product, without sorting."""
    return sketches.estimate_unit_cost_quantiles(
        open_star(spark, data_dir).costed_volumes
    )


def gas_share_vs_opex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional unit costs with gas share, which alone should explain the variation."""
    star = open_star(spark, data_dir)
    return studies.gas_share_vs_opex(star.production("opex_cad"), star.register)


def operator_carbon_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each filing operator's annual CO2 per boe, independent of any allocation rule."""
    return studies.operator_carbon_intensity(open_star(spark, data_dir).filings)


def inactive_well_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered wells with no production, as a measure of clean-up liability."""
    star = open_star(spark, data_dir)
    return studies.count_inactive_wells(star.register, star.lines)


def price_assumption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each month under three scenarios: flat crude discount, zero gas price, gas priced as oil."""
    star = open_star(spark, data_dir)
    return studies.compare_pricing_scenarios(star.lines, star.prices)


def late_filing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the production filed after initial publication, by operator and month."""
    raw_filings = Landing(spark, data_dir).read(RAW_FILINGS)
    return studies.summarise_late_filings(
        filter_marketed_lines(clean_filings(raw_filings))
    )


def production_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each region's monthly production change to new, restarted, stopped and continuing wells."""
    star = open_star(spark, data_dir)
    return histories.build_change_bridge(star.lines, star.register, star.span)


def well_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month in which each well's cumulative operating margin covers its capital cost."""
    star = open_star(spark, data_dir).reuse("filings")
    return appraisal.compute_payback(
        star.production("revenu_estime_cad", "opex_cad"), star.costs
    )


def offset_well_benchmark(
    spark: SparkSession, data_dir: str, radius_km: float = OFFSET_RADIUS_KM
) -> DataFrame:
    """Benchmark each producing well against its offset wells to find under- and outperformers."""
    star = open_star(spark, data_dir)
    return appraisal.benchmark_against_offsets(star.lines, star.register, radius_km)
