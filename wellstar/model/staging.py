"""Staging views that expose the source tables with the names and columns that SQL consumers use."""

from __future__ import annotations

from typing import NamedTuple

from wellstar.model.costs import OPEX_TOTAL
from wellstar.model.emissions import ORIGIN_COLUMNS
from wellstar.tables import (
    CLEAN_FILINGS,
    COSTS,
    EMISSIONS,
    PRICES,
    REGISTERED_WELLS,
    Table,
)


class StagingView(NamedTuple):
    name: str
    source: Table
    columns: list[str]


STAGING_VIEWS = (
    StagingView("stg_production", CLEAN_FILINGS, CLEAN_FILINGS.columns),
    StagingView("stg_wells", REGISTERED_WELLS, REGISTERED_WELLS.columns),
    StagingView("stg_prices", PRICES, PRICES.columns),
    StagingView("stg_costs", COSTS, [*COSTS.columns, f"{OPEX_TOTAL} AS opex_total"]),
    StagingView(
        "stg_emissions",
        EMISSIONS,
        [c for c in EMISSIONS.columns if c not in ORIGIN_COLUMNS.values()],
    ),
)
