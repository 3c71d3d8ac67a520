"""Queries for the cards, charts and tables on the five report pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from wellstar.constants import TOTAL_LABEL
from wellstar.functions.months import month_label
from wellstar.functions.sql import column_map, aliased_columns
from wellstar.operators.ranking import dense_ranks, number_rows
from wellstar.operators.rows import append
from wellstar.reporting.evaluate import evaluate
from wellstar.reporting.grains import cube, rollup
from wellstar.reporting.selection import EVERYTHING, Selection
from wellstar.reporting.slicing import apply_slicers
from wellstar.star import Star

# Maps each report slicer to the dimension it filters.
SLICERS = {
    "product": "product_type",
    "region": "region",
    "operator": "operator_name",
    "status": "status",
    "well": "uwi",
    "year": "annee",
    "month": "date_key",
}


def _slicer_text(slicer: str) -> str:
    """Return the SQL expression for a slicer's display value."""
    formats = {"year": "lpad(string(annee), 4, '0')", "month": month_label("date_key")}
    return formats.get(slicer, SLICERS[slicer])


def slicer_values(star: Star) -> DataFrame:
    """Return the distinct values of each slicer, including null."""

    def unpivot_slicers(df: DataFrame, *slicers: str) -> DataFrame:
        pairs = ", ".join(f"'{slicer}', {_slicer_text(slicer)}" for slicer in slicers)
        return df.selectExpr(
            f"stack({len(slicers)}, {pairs}) AS (slicer, slicer_value)"
        )

    value_dfs = [
        unpivot_slicers(star.production(), "product"),
        unpivot_slicers(star.regions, "region"),
        unpivot_slicers(star.wells, "operator", "status", "well"),
        unpivot_slicers(star.dates, "year", "month"),
    ]
    return append(value_dfs).distinct()


def _cards_per_slicer(
    star: Star, measures: Sequence[str], slicers: Sequence[str], selection: Selection
) -> DataFrame:
    """Evaluate card measures for the whole selection and for each value of each slicer."""
    grains = {"none": []} | {slicer: [SLICERS[slicer]] for slicer in slicers}
    value_expr = f"coalesce({', '.join(map(_slicer_text, slicers))})"
    cards_df = evaluate(star, measures, grains, selection)
    return cards_df.selectExpr(
        "grain AS slicer", f"{value_expr} AS slicer_value", *measures
    )


def _with_region_totals(
    star: Star,
    measures: Sequence[str],
    grains: Mapping[str, Sequence[str]],
    selection: Selection,
) -> DataFrame:
    """Evaluate measures at each grain and label the all-region totals.

    Region is never null in the data, so the dimension columns identify the grain without `grain`.
    """
    return (
        evaluate(star, measures, grains, selection)
        .drop("grain")
        .fillna(TOTAL_LABEL, "region")
    )


def _rank_rows(df: DataFrame, name: str) -> DataFrame:
    # Round so that floating-point summation order cannot change how equal volumes are ranked.
    order_by = [expr("round(production_boe, 4)").desc(), asc_nulls_last(name)]
    return number_rows(df, order_by, "place")


# Executive page


def executive_summary(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return headline KPIs overall and per product, region, operator and year with production records."""
    measures = ["production_boe", "revenue_cad", "opex_per_boe", "carbon_intensity"]
    return _cards_per_slicer(
        star, measures, ["product", "region", "operator", "year"], selection
    )


def production_vs_price(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return production and mean WCS price for each month with production records."""
    return evaluate(star, ["production_boe", "mean_wcs_cad"], ["date_key"], selection)


def operator_ranking(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Rank the operator names in the register by production. Wells without one form a separate group."""
    measures = ["production_boe", "producing_wells", "production_per_well"]
    return _rank_rows(
        evaluate(star, measures, ["operator_name"], selection), "operator_name"
    )


def region_share(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return production and regional share for each month, product and region with production records."""
    group_by = ["date_key", "product_type", "region"]
    return evaluate(star, ["production_boe", "region_share"], group_by, selection)


def measure_rollup(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Roll up measures at four grains, keeping only groups with production records."""
    measures = [
        "production_boe",
        "revenue_cad",
        "opex_cad",
        "co2_tonnes",
        "co2eq_tonnes",
        "producing_wells",
        "production_per_well",
        "revenue_per_boe",
        "opex_per_boe",
        "carbon_intensity",
        "operating_margin",
    ]
    grains = {
        "month": ["operator_name", "annee", "mois"],
        "year": ["operator_name", "annee"],
        "operator": ["operator_name"],
        "total": [],
    }
    return evaluate(star, measures, grains, selection).filter("producing_wells > 0")


# Production page


def well_summary(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return well KPIs overall and per operator, status and year, with or without production records."""
    measures = [
        "producing_wells",
        "production_per_well",
        "active_wells",
        "abandoned_wells",
    ]
    return _cards_per_slicer(star, measures, ["operator", "status", "year"], selection)


def production_trend(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return production and its moving average for every selected month, even those without records."""
    return evaluate(star, ["production_boe", "production_ma3"], ["date_key"], selection)


def well_ranking(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Rank wells with production records by volume, including unregistered wells."""
    return _rank_rows(
        evaluate(star, ["production_boe"], ["uwi", "operator_name"], selection), "uwi"
    )


def well_map_points(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return one map point per registered well with production records."""
    attributes = [
        "uwi",
        "latitude",
        "longitude",
        "status",
        "operator_name",
        "area",
        "region",
        "field",
        "spud_year",
        "spud_month",
    ]
    measures = [
        "production_boe",
        "volume_brut",
        "revenue_cad",
        "cumulative_boe",
        "mean_wcs_cad",
    ]
    return evaluate(star, measures, attributes, selection.exclude(latitude=None))


def well_revenue_rank(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Dense-rank wells with production records by revenue rounded to the cent, overall and per region."""
    wells_df = evaluate(
        star, ["revenue_cad"], ["uwi", "region"], selection.without({"uwi"})
    )
    scopes = {"revenue_rank": [], "region_rank": ["region"]}
    return selection.on({"uwi"}).apply(
        dense_ranks(wells_df, "round(revenue_cad, 2)", "uwi", scopes)
    )


def revenue_trend(
    star: Star, selection: Selection = EVERYTHING, spud_anchor: int | None = None
) -> DataFrame:
    """Return revenue and the cohort rolling average for each month with production records.

    Revenue covers all wells, not just the cohort.
    """
    measures = ["revenue_cad", "cohort_rolling_avg"]
    return evaluate(star, measures, ["date_key"], selection, spud_anchor)


def spud_cohort_rolling_avg(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return mean cumulative BOE and the rolling average per spud-month cohort with production records."""
    measures = ["mean_cumulative_boe", "cohort_rolling_avg"]
    cohorts_df = evaluate(
        star, measures, ["spud_key"], selection.exclude(spud_key=None)
    )
    return cohorts_df.withColumnRenamed("cohort_rolling_avg", "rolling_avg")


# Cost page


def cost_summary(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return cost KPIs per region and year with production records, plus totals. Excludes capex."""
    measures = ["revenue_cad", "opex_cad", "opex_per_boe", "operating_margin"]
    return _with_region_totals(star, measures, cube("region", "annee"), selection)


def opex_waterfall(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return one cumulative opex step per region, followed by a total step that starts at zero."""
    steps_df = _with_region_totals(star, ["opex_cad"], rollup("region"), selection)
    is_total = f"region = '{TOTAL_LABEL}'"
    # Unpartitioned windows are safe here: the input is at most five regions plus the total.
    order_by = f"ORDER BY {is_total}, round(opex_cad, 2) DESC, region"
    preceding_sum = f"sum(opex_cad) OVER ({order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return steps_df.withColumns(
        column_map(
            step_no=f"row_number() OVER ({order_by})",
            step_start=f"IF({is_total}, 0, coalesce({preceding_sum}, 0))",
        )
    ).withColumns(column_map(step_end="step_start + opex_cad"))


# Emissions page


def esg_summary(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return emissions KPIs per region and year with production records, plus totals.

    Only emissions allocated to those records are counted.
    """
    measures = [
        "co2_tonnes",
        "co2eq_tonnes",
        "carbon_intensity",
        "intensity_target",
        "target_gap",
    ]
    return _with_region_totals(star, measures, cube("region", "annee"), selection)


def co2_by_region(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Sum CO2 by region from the emissions fact table. Only month and region slicers apply."""
    emissions_df = apply_slicers(star, selection).emissions_fact
    return emissions_df.groupBy("region").agg(
        *aliased_columns(co2_tonnes="sum(co2_tonnes)")
    )


# Trend page


def trend_summary(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return trend KPIs overall, per status with production records, and as of each year end."""
    measures = [
        "last_month_boe",
        "run_rate_boe",
        "prior_12m_boe",
        "yoy_trend",
        "monthly_mean",
        "monthly_stddev",
        "monthly_cv",
    ]
    return _cards_per_slicer(star, measures, ["status", "year"], selection)


def operator_trailing_windows(
    star: Star, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return trailing-window measures by operator and month.

    Each operator with production records gets a row for every selected month, even those without records.
    """
    measures = [
        "production_boe",
        "production_ma3",
        "trailing_12m_boe",
        "prior_12m_boe",
        "yoy_trend",
    ]
    return evaluate(star, measures, ["operator_name", "date_key"], selection)
