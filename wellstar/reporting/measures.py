"""Measure definitions. To define a new measure, add an entry to `MEASURES`.

Every ratio is computed from sums over the same fact, so it stays correct under any filter and on
total rows. A ratio is null when its denominator is 0 or null.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from wellstar.constants import INTENSITY_TARGET
from wellstar.functions.sql import literal
from wellstar.reporting.contexts import (
    ALL_MONTHS,
    ALL_REGIONS,
    ALL_VINTAGES,
    ALL_WELLS,
    WELL_CONTEXT,
    Context,
)


@dataclass(frozen=True)
class Additive:
    """A fact value that can be safely re-aggregated in any number of stages."""

    fact_column: str
    per_row: str | None = None
    combine: str = "sum"


ADDITIVES = {
    "line_count": Additive("line_count"),
    "volume_boe": Additive("volume_boe"),
    "volume_brut": Additive("volume_brut"),
    "revenu_estime_cad": Additive("revenu_estime_cad"),
    "opex_cad": Additive("opex_cad"),
    "co2_tonnes": Additive("co2_tonnes"),
    "co2eq_tonnes": Additive("co2eq_tonnes"),
    "price_sum": Additive("wcs_cad", "wcs_cad * line_count"),
    "priced_lines": Additive("wcs_cad", "IF(wcs_cad IS NULL, 0, line_count)"),
    "cumulative_sum": Additive(
        "production_cumulative_boe", "production_cumulative_boe * line_count"
    ),
    "cumulative_max": Additive("production_cumulative_boe", combine="max"),
}


@dataclass(frozen=True)
class Aggregate:
    """An aggregate over the rows of a context. If `context` is None, any context can be used."""

    sql: str
    additives: tuple[str, ...] = ()
    context: Context | None = None


class Count(Aggregate):
    """An aggregate that returns 0 instead of null for a group with no fact rows."""


@dataclass(frozen=True)
class WellCount:
    """A count of registered wells with one status. Overrides status filters; ignores month and product."""

    status: str


@dataclass(frozen=True)
class Formula:
    """An expression over other measures of the same row."""

    sql: str
    inputs: tuple[str, ...] = ()


Measure = Aggregate | WellCount | Formula


def _sum(additive: str) -> Aggregate:
    return Aggregate(f"sum({additive})", (additive,))


def _ratio(numerator: str, denominator: str) -> Formula:
    return Formula(f"try_divide({numerator}, {denominator})", (numerator, denominator))


def _monthly_aggregate(sql: str) -> Aggregate:
    return Aggregate(sql, ("volume_boe",), ALL_MONTHS)


def target_gap(intensity: str) -> str:
    """Return SQL for the relative deviation of `intensity` from the target. Positive is worse."""
    return f"({intensity} - {literal(INTENSITY_TARGET)}) / {literal(INTENSITY_TARGET)}"


MEASURES: dict[str, Measure] = {
    # Production
    "production_boe": _sum("volume_boe"),
    "volume_brut": _sum("volume_brut"),
    "fact_lines": Count("sum(line_count)"),
    "producing_wells": Count("sum(wells)", context=WELL_CONTEXT),
    "production_per_well": _ratio("production_boe", "producing_wells"),
    "region_share": Aggregate(
        "try_divide(sum(volume_boe), max(all_regions_boe))",
        ("volume_boe",),
        ALL_REGIONS,
    ),
    # Trends. Windows end in the last selected month of the group.
    "last_month_boe": _monthly_aggregate("max_by(volume_boe, date_key)"),
    "production_ma3": _monthly_aggregate("max_by(mean_of_3, date_key)"),
    "trailing_12m_boe": _monthly_aggregate("max_by(last_12, date_key)"),
    "prior_12m_boe": _monthly_aggregate("max_by(prior_12, date_key)"),
    "run_rate_boe": Formula("trailing_12m_boe", ("trailing_12m_boe",)),
    "yoy_trend": Formula(
        "try_divide(coalesce(trailing_12m_boe, 0), prior_12m_boe) - 1",
        ("trailing_12m_boe", "prior_12m_boe"),
    ),
    "monthly_mean": _monthly_aggregate("avg(volume_boe)"),
    "monthly_stddev": _monthly_aggregate("stddev_pop(volume_boe)"),
    "monthly_cv": _ratio("monthly_stddev", "monthly_mean"),
    # Revenue and cost
    "revenue_cad": _sum("revenu_estime_cad"),
    "opex_cad": _sum("opex_cad"),
    "revenue_per_boe": _ratio("revenue_cad", "production_boe"),
    "opex_per_boe": _ratio("opex_cad", "production_boe"),
    "operating_margin": Formula(
        "try_divide(revenue_cad - opex_cad, revenue_cad)", ("revenue_cad", "opex_cad")
    ),
    "mean_wcs_cad": Aggregate(
        "try_divide(sum(price_sum), sum(priced_lines))", ("price_sum", "priced_lines")
    ),
    "revenue_rank": Aggregate("max(well_rank)", ("revenu_estime_cad",), ALL_WELLS),
    # Emissions allocated to production rows
    "co2_tonnes": _sum("co2_tonnes"),
    "co2eq_tonnes": _sum("co2eq_tonnes"),
    "carbon_intensity": _ratio("co2_tonnes", "production_boe"),
    "intensity_target": Formula(literal(INTENSITY_TARGET)),
    "target_gap": Formula(target_gap("carbon_intensity"), ("carbon_intensity",)),
    # Wells
    "active_wells": WellCount("ACTIVE"),
    "abandoned_wells": WellCount("ABANDONED"),
    "cumulative_boe": Aggregate("max(cumulative_max)", ("cumulative_max",)),
    "mean_cumulative_boe": Aggregate(
        "sum(cumulative_sum) / sum(line_count)", ("cumulative_sum",)
    ),
    "cohort_rolling_avg": Aggregate(
        "avg(cohort_value)", ("cumulative_sum",), ALL_VINTAGES
    ),
}


def resolve_dependencies(names: Iterable[str]) -> dict[str, Measure]:
    """Return the named measures and their transitive dependencies in topological order."""
    resolved: dict[str, Measure] = {}
    for name in names:
        if name not in MEASURES:
            raise ValueError(
                f"Unknown measure {name!r}; choose from {sorted(MEASURES)}."
            )
        measure = MEASURES[name]
        if isinstance(measure, Formula):
            resolved |= resolve_dependencies(measure.inputs)
        resolved[name] = measure
    return resolved
