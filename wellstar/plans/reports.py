"""Jobs that run the report queries for a given slicer selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellstar.constants import ROLE_REGIONS
from wellstar.reporting import (
    EVERYTHING,
    Selection,
    apply_role,
    evaluate,
    overviews,
    pages,
    rollup,
)
from wellstar.star import open_star

# Default measures for `answer_report_query`.
SCORECARD = (
    "production_boe",
    "producing_wells",
    "active_wells",
    "region_share",
    "yoy_trend",
    "revenue_cad",
    "opex_per_boe",
    "operating_margin",
    "carbon_intensity",
)

# Default selection for `slice_star`.
OPERATED_NORTHERN_WELLS = (
    Selection()
    .include(region=["Nord", "Central"], annee=2025, status=["ACTIVE", "SUSPENDED"])
    .exclude(product_type="COND", operator_name=None)
)


def answer_report_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = SCORECARD,
    by: Sequence[str] = ("region", "annee"),
    selection: Selection = EVERYTHING,
    role: str = "Admin",
    totals: bool = True,
) -> DataFrame:
    """Evaluate measures by the given dimensions, applying slicers and the role's row-level security.

    With `totals`, add subtotals, a grand total and a `grain` column identifying the aggregation level.
    """
    star = apply_role(open_star(spark, data_dir), role)
    return evaluate(star, measures, rollup(*by) if totals else by, selection)


def slice_star(
    spark: SparkSession, data_dir: str, selection: Selection = OPERATED_NORTHERN_WELLS
) -> DataFrame:
    """Summarise each fact table by region and month after propagating the slicer filters."""
    return overviews.sliced_overview(open_star(spark, data_dir), selection)


def role_scoped_star(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = tuple(ROLE_REGIONS)
) -> DataFrame:
    """Summarise the wells and facts visible to each role by region, with shares of the role's totals."""
    return overviews.role_overview(open_star(spark, data_dir), roles)


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for each slicer."""
    return pages.slicer_values(open_star(spark, data_dir))


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = EVERYTHING,
    spud_anchor: int | None = 202312,
) -> DataFrame:
    """Return monthly revenue and the mean cumulative production of one spud cohort.

    The cohort covers the four months ending at `spud_anchor`; None means the end of the latest spud year.
    """
    return pages.revenue_trend(open_star(spark, data_dir), selection, spud_anchor)


def executive_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return production, revenue, unit cost and carbon intensity, overall and per slicer value."""
    return pages.executive_summary(open_star(spark, data_dir), selection)


def production_vs_price(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return monthly production and the heavy crude price."""
    return pages.production_vs_price(open_star(spark, data_dir), selection)


def operator_league(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank the register's operators by production, with well counts and production per well."""
    return pages.operator_ranking(open_star(spark, data_dir), selection)


def region_share(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each region's share by month and product. The denominator ignores the region slicer."""
    return pages.region_share(open_star(spark, data_dir), selection)


def measure_rollup(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the core measures by operator, year and month, with recomputed subtotals and grand total."""
    return pages.measure_rollup(open_star(spark, data_dir), selection)


def well_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Count producing, active and abandoned wells, overall and per slicer value."""
    return pages.well_summary(open_star(spark, data_dir), selection)


def production_trend(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return monthly production and its moving average over the last three months with data."""
    return pages.production_trend(open_star(spark, data_dir), selection)


def well_league(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank all producing wells by production, combining variants of the same well ID."""
    return pages.well_ranking(open_star(spark, data_dir), selection)


def well_map_points(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return attributes, volumes and revenue for each producing well that has coordinates."""
    return pages.well_map_points(open_star(spark, data_dir), selection)


def well_revenue_rank(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Rank wells by revenue, overall and within each region. Ranks ignore the well slicer."""
    return pages.well_revenue_rank(open_star(spark, data_dir), selection)


def spud_cohort_rolling_avg(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return mean cumulative production by spud month and its rolling average over four spud months."""
    return pages.spud_cohort_rolling_avg(open_star(spark, data_dir), selection)


def cost_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return revenue, opex, unit cost and margin by region and year, with subtotals and grand total."""
    return pages.cost_summary(open_star(spark, data_dir), selection)


def opex_waterfall(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return a waterfall of operating cost by region, in descending order, accumulating to the total."""
    return pages.opex_waterfall(open_star(spark, data_dir), selection)


def esg_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return emissions, intensity and its gap to target by region and year, with subtotals and grand total."""
    return pages.esg_summary(open_star(spark, data_dir), selection)


def co2_by_region(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return total declared CO2 by region, including emissions not in the production fact."""
    return pages.co2_by_region(open_star(spark, data_dir), selection)


def trend_summary(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the latest month, run rate, YoY change and variability, overall and per status and year."""
    return pages.trend_summary(open_star(spark, data_dir), selection)


def operator_trailing_windows(
    spark: SparkSession, data_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return each operator's moving average, trailing-year and prior-year values as of each month."""
    return pages.operator_trailing_windows(open_star(spark, data_dir), selection)
