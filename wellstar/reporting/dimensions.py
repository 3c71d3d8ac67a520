"""The columns that a report can group and filter by."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from wellstar.functions.months import date_to_month_key
from wellstar.functions.sql import column_map
from wellstar.model.calendars import MONTH_ATTRIBUTES
from wellstar.tables import DATE_DIM, WELL_DIM

SPUD_ATTRIBUTES = {
    "spud_year": "year(spud_date)",
    "spud_month": "month(spud_date)",
    "spud_key": date_to_month_key("spud_date"),
}

CALENDAR_DIMENSIONS = frozenset(DATE_DIM.columns)
SPUD_DIMENSIONS = frozenset(["spud_date", *SPUD_ATTRIBUTES])
WELL_DIMENSIONS = frozenset(WELL_DIM.columns) | SPUD_DIMENSIONS

# Dimensions available from a fact row without joining the well dimension.
LINE_DIMENSIONS = CALENDAR_DIMENSIONS | {"product_type"}

DIMENSIONS = LINE_DIMENSIONS | WELL_DIMENSIONS


def require_dimensions(names: Collection[str]) -> None:
    if unknown := set(names) - DIMENSIONS:
        raise ValueError(
            f"Unknown dimensions {sorted(unknown)}; choose from {sorted(DIMENSIONS)}."
        )


def derive_dimensions(df: DataFrame, dimensions: Collection[str]) -> DataFrame:
    """Add the requested dimensions that can be derived from `date_key` or `spud_date`."""
    derived_exprs = {
        name: sql
        for name, sql in (MONTH_ATTRIBUTES | SPUD_ATTRIBUTES).items()
        if name in dimensions
    }
    return df.withColumns(column_map(**derived_exprs)) if derived_exprs else df
