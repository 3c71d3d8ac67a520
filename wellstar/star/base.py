"""Abstract interfaces for the star schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wellstar import tables
from wellstar.model.calendars import date_dimension, get_filing_span
from wellstar.model.emissions import compute_operator_pools
from wellstar.model.staging import STAGING_VIEWS
from wellstar.periods import MonthSpan

# Maps each table to the `SourcedStar` attribute that exposes it.
_ATTRIBUTES = {
    tables.CLEAN_FILINGS: "filings",
    tables.REGISTERED_WELLS: "register",
    tables.PRICES: "prices",
    tables.COSTS: "costs",
    tables.EMISSIONS: "emissions",
    tables.DATE_DIM: "dates",
    tables.WELL_DIM: "wells",
    tables.REGION_DIM: "regions",
    tables.PRODUCTION_FACT: "fact",
    tables.MONTHLY_KPIS: "kpis",
    tables.EMISSIONS_FACT: "emissions_fact",
}


class Star(ABC):
    """A star schema with three fact tables and three dimensions, each built or loaded lazily."""

    spark: SparkSession
    span: MonthSpan
    """The month range covered by the date dimension."""
    register: DataFrame
    """The registered wells."""
    wells: DataFrame
    """The well dimension: `register` plus unregistered producing wells."""
    regions: DataFrame
    kpis: DataFrame
    emissions_fact: DataFrame

    @property
    def dates(self) -> DataFrame:
        return date_dimension(self.spark, self.span)

    @abstractmethod
    def production(self, *measures: str) -> DataFrame:
        """Return the production fact's keys, volumes and requested measures for aggregation.

        Each row represents `line_count` filing lines for one well ID, month and product.
        """

    def reuse(self, *names: str) -> Star:
        """Hint that the named tables will be read multiple times, and return `self`.

        This is a no-op by default; only implementations that compute their tables benefit.
        """
        return self


class SourcedStar(Star):
    """A complete star schema that also exposes its five source tables."""

    filings: DataFrame
    prices: DataFrame
    costs: DataFrame
    emissions: DataFrame
    fact: DataFrame
    lines: DataFrame
    """The production fact's keys and volumes at filing-line grain."""
    ledger: DataFrame
    """Volumes and emission masses for every well-month with production or emissions."""
    costed_volumes: DataFrame
    """`costs` with the `volume_boe` of each row."""
    buckets: int | None = None
    """Number of well ID buckets to use when writing tables derived from `filings`."""

    @cached_property
    def pools(self) -> DataFrame:
        """Clean filing totals per operator and month. The first access triggers a scan of the filings."""
        return compute_operator_pools(self.filings)

    def months_filed(self, run_date: date) -> MonthSpan:
        """Return the month range of the clean filings, which the prices and date dimension must cover."""
        return get_filing_span(self.filings, run_date)

    def table(self, name: str) -> DataFrame:
        """Return a source table or mart by its published name."""
        for table, attribute in _ATTRIBUTES.items():
            if table.name == name:
                return table.project(getattr(self, attribute))
        raise ValueError(
            f"There is no table {name}; choose from {[table.name for table in _ATTRIBUTES]}."
        )

    def staging_views(self) -> dict[str, DataFrame]:
        """Return the SQL staging views over the source tables, keyed by view name."""
        sources = {
            tables.CLEAN_FILINGS: self.filings,
            tables.REGISTERED_WELLS: self.register,
            tables.PRICES: self.prices,
            tables.COSTS: self.costs,
            tables.EMISSIONS: self.emissions,
        }
        return {
            view.name: sources[view.source].selectExpr(*view.columns)
            for view in STAGING_VIEWS
        }
