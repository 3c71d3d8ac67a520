"""Well-level evaluation: payback analysis and benchmarking against offset wells."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wellstar.constants import EARTH_RADIUS_KM, LATITUDE_BAND
from wellstar.functions.months import month_index
from wellstar.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    sum_columns,
    total,
)
from wellstar.model.filings import WELL_MONTH_KEYS, monthly_well_series
from wellstar.operators.rows import append
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize

_LOCATION_COLUMNS = ["latitude", "longitude"]


def compute_payback(production: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute capex, total revenue and opex, and the payback month for each well id with cost data.

    Capex comes from the well's first month with costs. The monthly balance is cumulative revenue minus
    cumulative opex minus capex, undiscounted and rounded to the cent. `payback_months` counts calendar
    months from the first cost month to the first non-negative balance, inclusive. Payback is null for
    wells with no capex or no priced lines.

    Both inputs are aggregated to well-months first, so a window partition has at most one row per month.
    """
    well_months = append(
        [
            production,
            costs.selectExpr(*WELL_MONTH_KEYS, "capex", "date_key AS costed_key"),
        ]
    )
    well_months = well_months.groupBy(*WELL_MONTH_KEYS).agg(
        *aliased_columns(
            revenue_cad="sum(revenu_estime_cad)",
            capex="max(capex)",
            costed_key="max(costed_key)",
        ),
        *sum_columns("opex_cad"),
    )
    well_window = "OVER (PARTITION BY uwi)"
    running_window = "OVER (PARTITION BY uwi ORDER BY date_key)"
    with_margin = well_months.withColumns(
        column_map(
            first_key=f"min(costed_key) {well_window}",
            capex_cad=f"min_by(capex, costed_key) {well_window}",
            margin=f"sum(coalesce(revenue_cad, 0) - opex_cad) {running_window}",
        )
    )
    is_paid_back = "date_key >= first_key AND round(margin - capex_cad, 2) >= 0"
    wells = with_margin.groupBy("uwi", "first_key", "capex_cad").agg(
        *sum_columns("revenue_cad", "opex_cad"),
        *aliased_columns(
            payback_key=f"IF(count(revenue_cad) > 0, min(date_key) FILTER (WHERE {is_paid_back}), NULL)"
        ),
    )
    return wells.filter("first_key IS NOT NULL").withColumns(
        column_map(
            payback_months=f"{month_index('payback_key')} - {month_index('first_key')} + 1"
        )
    )


def benchmark_against_offsets(
    marketed: DataFrame, register: DataFrame, radius_km: float
) -> DataFrame:
    """Compare each registered producing well's mean monthly boe with that of its offset wells.

    Offset wells are all other producing wells within a great-circle distance of `radius_km`. Only months
    with positive volume are included. A well with no offsets gets a count of 0 and null comparison metrics.

    Wells are pre-aggregated by location, and each location is joined only to those in the same or adjacent
    grid cells. Locations lie on the survey grid, so the radius bounds the number of locations per cell
    regardless of the well count.
    """
    if not 0 < radius_km <= 1000:
        raise ValueError("The radius must be above 0 and at most 1,000 km.")
    by_well = (
        monthly_well_series(marketed)
        .filter("volume_boe > 0")
        .groupBy(*aliased_columns(uwi="well_key"))
    )
    producers = by_well.agg(
        *aliased_columns(wells="1L", boe="sum(volume_boe)", months="count(*)")
    )
    producers = materialize(
        producers.join(register.select("uwi", *_LOCATION_COLUMNS), "uwi"),
        "located_producers",
    )
    locations = producers.groupBy(*_LOCATION_COLUMNS).agg(
        *sum_columns("wells", "boe", "months")
    )

    def offset_total(metric: str) -> str:
        return f"(around_{metric} + (here_{metric} - {metric}))"

    return lookup_join(
        producers, _aggregate_neighbours(locations, radius_km), _LOCATION_COLUMNS
    ).selectExpr(
        "uwi",
        "boe / months AS monthly_boe",
        f"{offset_total('wells')} AS offset_wells",
        "IF(here_wells > 1, 0D, nearest_km) AS nearest_km",
        f"try_divide({offset_total('boe')}, {offset_total('months')}) AS offset_monthly_boe",
        "try_divide(monthly_boe, offset_monthly_boe) AS relative_output",
    )


def _aggregate_neighbours(locations: DataFrame, radius_km: float) -> DataFrame:
    """Return each location's totals (`here_*`), neighbour totals (`around_*`) and nearest-neighbour distance."""
    angular_radius = radius_km / EARTH_RADIUS_KM
    # Size the cell width for the basin's northern edge, where a degree of longitude is shortest.
    cell_width = math.asin(
        math.sin(angular_radius) / math.cos(math.radians(max(LATITUDE_BAND)))
    )
    cells = locations.withColumns(
        column_map(
            row=f"floor(radians(latitude) / {literal(angular_radius)})",
            column=f"floor(radians(longitude) / {literal(cell_width)})",
        )
    )
    candidates = cells.toDF(
        *(
            f"other_{name}" if name in _LOCATION_COLUMNS else name
            for name in cells.columns
        )
    )
    search_cells = cells.select(*_LOCATION_COLUMNS, "row", "column")
    for axis in ("row", "column"):
        search_cells = search_cells.withColumns(
            column_map(**{axis: f"explode(sequence({axis} - 1, {axis} + 1))"})
        )

    lat_term, lon_term = (
        f"pow(sin(radians(other_{axis} - {axis}) / 2), 2)" for axis in _LOCATION_COLUMNS
    )
    haversine = f"{lat_term} + cos(radians(latitude)) * cos(radians(other_latitude)) * {lon_term}"
    is_same_location = "(latitude = other_latitude AND longitude = other_longitude)"
    aggregations = {
        f"{prefix}_{metric}": total(metric, condition)
        for prefix, condition in [
            ("here", is_same_location),
            ("around", f"NOT {is_same_location}"),
        ]
        for metric in ("wells", "boe", "months")
    }
    return (
        search_cells.join(candidates, ["row", "column"])
        .withColumns(column_map(km=f"2 * {EARTH_RADIUS_KM} * asin(sqrt({haversine}))"))
        .filter(f"km <= {literal(float(radius_km))}")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            *aliased_columns(
                **aggregations,
                nearest_km=f"min(km) FILTER (WHERE NOT {is_same_location})",
            )
        )
    )
