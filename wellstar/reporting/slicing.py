"""Filter a star schema by slicers or role. Filters propagate one way, from dimensions to facts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from wellstar.constants import ROLE_REGIONS
from wellstar.functions.sql import column_map
from wellstar.model.wells import REGION_OR_UNREGISTERED, with_well_key
from wellstar.operators.skew import lookup_join
from wellstar.periods import MonthSpan
from wellstar.reporting.dimensions import (
    CALENDAR_DIMENSIONS,
    LINE_DIMENSIONS,
    WELL_DIMENSIONS,
)
from wellstar.reporting.selection import Selection
from wellstar.star import Star

# The two aggregate fact tables have no well or product dimension.
SUMMARY_DIMENSIONS = CALENDAR_DIMENSIONS | {"region"}


class SlicedStar(Star):
    def __init__(self, base_star: Star, selection: Selection) -> None:
        self.spark = base_star.spark
        self._whole = base_star
        self._selection = selection

    @property
    def span(self) -> MonthSpan:
        return self._whole.span

    @cached_property
    def dates(self) -> DataFrame:
        return self._selection.on(CALENDAR_DIMENSIONS).apply(self._whole.dates)

    @cached_property
    def regions(self) -> DataFrame:
        return self._selection.on({"region"}).apply(self._whole.regions)

    @cached_property
    def register(self) -> DataFrame:
        return self._selection.on(WELL_DIMENSIONS).apply(self._whole.register)

    @cached_property
    def wells(self) -> DataFrame:
        return self._selection.on(WELL_DIMENSIONS).apply(self._whole.wells)

    @cached_property
    def kpis(self) -> DataFrame:
        return self._selection.on(SUMMARY_DIMENSIONS).apply(self._whole.kpis)

    @cached_property
    def emissions_fact(self) -> DataFrame:
        return self._selection.on(SUMMARY_DIMENSIONS).apply(self._whole.emissions_fact)

    def production(self, *amounts: str) -> DataFrame:
        production_df = self._selection.on(LINE_DIMENSIONS).apply(
            self._whole.production(*amounts)
        )
        well_selection = self._selection.on(WELL_DIMENSIONS)
        if not well_selection.slicers:
            return production_df
        enriched_df = lookup_join(
            with_well_key(production_df),
            self._whole.register.withColumnRenamed("uwi", "well_key"),
            ["well_key"],
        ).withColumns(column_map(region=REGION_OR_UNREGISTERED))
        return well_selection.apply(enriched_df).selectExpr(*production_df.columns)

    def reuse(self, *names: str) -> SlicedStar:
        self._whole.reuse(*names)
        return self


def apply_slicers(star: Star, selection: Selection) -> Star:
    """Return the star schema filtered by `selection`.

    Month and region filters apply to all three fact tables; well and product filters only to production.
    """
    return SlicedStar(star, selection)


def role_selection(role: str) -> Selection:
    """Return a selection of the regions that a report role can access."""
    if role not in ROLE_REGIONS:
        raise ValueError(f"Unknown role {role!r}; choose from {sorted(ROLE_REGIONS)}.")
    regions = ROLE_REGIONS[role]
    return Selection() if regions is None else Selection().include(region=regions)


def apply_role(star: Star, role: str) -> Star:
    """Apply row-level security for a report role.

    Restricted rows are absent from the returned star, so no measure can bypass the filter. This only
    filters rows; assigning roles to users is left to the platform.
    """
    selection = role_selection(role)
    return SlicedStar(star, selection) if selection.slicers else star
