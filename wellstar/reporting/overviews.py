"""Side-by-side summaries of the three fact tables, showing how a selection or role filters each."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wellstar.functions.months import index_to_month_key
from wellstar.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    sum_columns,
    total,
)
from wellstar.operators.rows import append
from wellstar.reporting.dimensions import CALENDAR_DIMENSIONS
from wellstar.reporting.evaluate import evaluate
from wellstar.reporting.selection import Selection
from wellstar.reporting.slicing import apply_slicers, role_selection
from wellstar.star import Star
from wellstar.storage.scratch import materialize


def _summary_facts(star: Star) -> list[DataFrame]:
    return [
        star.kpis.selectExpr("region", "date_key", "production_boe AS kpi_boe"),
        star.emissions_fact.selectExpr(
            "region", "date_key", "co2_tonnes AS emissions_co2"
        ),
    ]


def sliced_overview(star: Star, selection: Selection) -> DataFrame:
    """Return each fact table's totals under the selection, one row per selected region and month."""
    star.reuse("ledger", "register")
    filtered_star = apply_slicers(star, selection)
    all_status_wells = apply_slicers(star, selection.without({"status"})).register
    abandoned_df = all_status_wells.filter("status = 'ABANDONED'").selectExpr(
        "region", "uwi AS abandoned"
    )
    region_month_spine = (
        append([filtered_star.regions, abandoned_df])
        .groupBy("region")
        .agg(*aliased_columns(abandoned_wells="count(abandoned)"))
        .selectExpr(
            "*", f"explode(sequence({star.span.first}, {star.span.last})) AS month"
        )
        .selectExpr(
            "region", f"{index_to_month_key('month')} AS date_key", "abandoned_wells"
        )
    )
    keys = ["region", "date_key"]
    production_df = evaluate(
        star, ["production_boe", "producing_wells"], keys, selection
    )
    dfs = [
        selection.on(CALENDAR_DIMENSIONS).apply(region_month_spine),
        production_df,
        *_summary_facts(filtered_star),
    ]
    return (
        append(dfs)
        .groupBy(*keys)
        .agg(
            *sum_columns("production_boe"),
            *aliased_columns(producing_wells=total("producing_wells")),
            *sum_columns("kpi_boe", "emissions_co2", "abandoned_wells"),
        )
        # Only spine rows have this count. Unallocated emissions may have a region missing from the dimension.
        .filter("abandoned_wells IS NOT NULL")
    )


def role_overview(star: Star, roles: Iterable[str]) -> DataFrame:
    """Return one row per role and each region it can access in the region dimension.

    Roles are sets of regions, so each table is aggregated by region once for all roles. The region
    share depends on other regions, so it is computed after applying each role's filter.
    """
    selections = {role: role_selection(role) for role in roles}
    star.reuse("ledger", "register")
    dfs = [
        star.regions.selectExpr("region", "true AS listed"),
        star.wells.selectExpr("region", "1 AS wells"),
        evaluate(star, ["fact_lines", "production_boe"], ["region"]),
        *_summary_facts(star),
    ]
    totals_df = (
        append(dfs)
        .groupBy("region")
        .agg(
            *aliased_columns(
                listed="bool_or(listed)",
                wells=total("wells"),
                fact_lines=total("fact_lines"),
            ),
            *sum_columns("production_boe", "kpi_boe", "emissions_co2"),
        )
    )
    region_totals = materialize(totals_df.filter("listed").drop("listed"), "regions")
    role_regions_df = append(
        selection.apply(region_totals).selectExpr(f"{literal(role)} AS role_name", "*")
        for role, selection in selections.items()
    )
    role_total_expr = "sum(production_boe) OVER (PARTITION BY role_name)"
    return role_regions_df.withColumns(
        column_map(region_share=f"try_divide(production_boe, {role_total_expr})")
    )
