"""Slicer filters for report queries."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wellstar.functions.text import well_key
from wellstar.reporting.dimensions import derive_dimensions, require_dimensions


@dataclass(frozen=True)
class Slicer:
    """A null-safe filter that includes or excludes values of one dimension. `None` matches null."""

    dimension: str
    values: tuple[Any, ...]
    exclude: bool = False

    def condition(self) -> Column:
        column = expr(self.dimension)
        values = [value for value in self.values if value is not None]
        if self.dimension == "uwi":
            column = expr(well_key("uwi"))
            values = [value.strip(" ").upper() for value in values]
        is_match = column.isNotNull() & column.isin(values)
        if None in self.values:
            is_match |= column.isNull()
        return ~is_match if self.exclude else is_match


@dataclass(frozen=True)
class Selection:
    """A set of slicers combined with AND.

    For example: `Selection().include(region=["Nord", "Sud"], annee=2025).exclude(status=None)`.
    """

    slicers: tuple[Slicer, ...] = ()

    def include(self, **filters: Any) -> Selection:
        return self._with(filters, exclude=False)

    def exclude(self, **filters: Any) -> Selection:
        return self._with(filters, exclude=True)

    @property
    def dimensions(self) -> frozenset[str]:
        return frozenset(slicer.dimension for slicer in self.slicers)

    def on(self, dimensions: Collection[str]) -> Selection:
        """Return a selection with only the slicers on the given dimensions."""
        return Selection(tuple(s for s in self.slicers if s.dimension in dimensions))

    def without(self, dimensions: Collection[str]) -> Selection:
        """Return a selection without the slicers on the given dimensions."""
        return self.on(self.dimensions.difference(dimensions))

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df`, which must contain the sliced dimensions or the keys they are derived from."""
        if not self.slicers:
            return df
        filtered_df = derive_dimensions(df, self.dimensions.difference(df.columns))
        for slicer in self.slicers:
            filtered_df = filtered_df.filter(slicer.condition())
        return filtered_df.selectExpr(*df.columns)

    def _with(self, filters: dict[str, Any], exclude: bool) -> Selection:
        require_dimensions(filters)
        new_slicers = (
            Slicer(name, _as_tuple(values), exclude) for name, values in filters.items()
        )
        return Selection((*self.slicers, *new_slicers))


def _as_tuple(values: Any) -> tuple[Any, ...]:
    is_collection = isinstance(values, Iterable) and not isinstance(values, str)
    return tuple(values) if is_collection else (values,)


EVERYTHING = Selection()
