"""Star schema backed by published warehouse tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from wellstar import tables
from wellstar.functions.sql import column_map, aliased_columns
from wellstar.model.calendars import get_filing_span
from wellstar.model.emissions import MASS_COLUMNS
from wellstar.model.filings import (
    WELL_MONTH_PRODUCT_KEYS,
    WELL_MONTH_KEYS,
    monthly_volumes,
)
from wellstar.model.well_months import full_join_well_months, to_well_months
from wellstar.operators.layout import choose_well_bucket_count
from wellstar.operators.rows import append
from wellstar.periods import MonthSpan
from wellstar.star.base import SourcedStar
from wellstar.storage.warehouse import Warehouse


def _table_property(table: tables.Table) -> cached_property[DataFrame]:
    return cached_property(lambda star: star.warehouse.read(table, star.by_well))


class PublishedStar(SourcedStar):
    """Reads committed tables, raising `MissingInputError` if one is missing or incomplete.

    Set `by_well` to use bucketed scans when joining entire tables on well ID.
    """

    filings = _table_property(tables.CLEAN_FILINGS)
    register = _table_property(tables.REGISTERED_WELLS)
    prices = _table_property(tables.PRICES)
    costs = _table_property(tables.COSTS)
    emissions = _table_property(tables.EMISSIONS)

    dates = _table_property(tables.DATE_DIM)
    wells = _table_property(tables.WELL_DIM)
    regions = _table_property(tables.REGION_DIM)
    fact = _table_property(tables.PRODUCTION_FACT)
    kpis = _table_property(tables.MONTHLY_KPIS)
    emissions_fact = _table_property(tables.EMISSIONS_FACT)

    def __init__(self, warehouse: Warehouse, by_well: bool = False) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.by_well = by_well

    @cached_property
    def buckets(self) -> int | None:
        return choose_well_bucket_count(self.filings)

    @cached_property
    def span(self) -> MonthSpan:
        return get_filing_span(self.prices)

    @cached_property
    def lines(self) -> DataFrame:
        return self.fact.withColumns(column_map(line_count="1L"))

    @cached_property
    def ledger(self) -> DataFrame:
        mass_aggs = {column: f"sum({column})" for column in MASS_COLUMNS}
        if self.by_well:
            emission_totals = self.emissions.groupBy(*WELL_MONTH_KEYS).agg(
                *aliased_columns(**mass_aggs)
            )
            return full_join_well_months(to_well_months(self.lines), emission_totals)
        return to_well_months(
            append([self.lines.drop(*MASS_COLUMNS), self.emissions]), **mass_aggs
        )

    @cached_property
    def costed_volumes(self) -> DataFrame:
        return self.costs.join(
            monthly_volumes(self.lines).hint("merge"), WELL_MONTH_PRODUCT_KEYS
        )

    def production(self, *measures: str) -> DataFrame:
        return self.lines
