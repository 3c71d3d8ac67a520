"""Star schema derived on demand from the raw inputs, computing only what a query needs."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from wellstar import tables
from wellstar.functions.sql import column_map
from wellstar.model.calendars import get_filing_span, get_raw_filing_span
from wellstar.model.costs import build_cost_table, with_costs, with_opex
from wellstar.model.emissions import (
    ACTIVITY_GRAIN,
    build_emission_ledger,
    compute_operator_pools,
    filter_producing_or_emitting,
    regional_emissions,
    well_emissions,
)
from wellstar.model.filings import clean_filings, convert_to_boe, filter_marketed_lines
from wellstar.model.kpis import kpis_from_ledger
from wellstar.model.prices import monthly_prices, with_revenue
from wellstar.model.production import (
    ALLOCATION_EXPRS,
    allocate_to_lines,
    with_cumulative_boe,
)
from wellstar.model.well_months import unpivot_products, to_well_months
from wellstar.model.wells import (
    region_dimension,
    build_registered_wells,
    well_dimension,
)
from wellstar.operators.tally import MetricsCollector
from wellstar.periods import DEFAULT_RUN_DATE, MonthSpan
from wellstar.session import run_concurrently
from wellstar.sources.feeds import price_observations
from wellstar.sources.landing import Landing
from wellstar.star.base import SourcedStar
from wellstar.storage.scratch import materialize

PRICED_AMOUNTS = {"wcs_cad", "gaz_cad_gj", "revenu_estime_cad"}
EMITTED_AMOUNTS = {"co2_tonnes", "co2eq_tonnes"}
WELL_MONTH_AMOUNTS = {"opex_cad", "production_cumulative_boe", *EMITTED_AMOUNTS}


class LiveStar(SourcedStar):
    """Computes the same rows as `PublishedStar` without publishing the tables first.

    Each table takes one scan of the filings, preceded by an aggregation pass if it needs the month
    range or the emission pools. Costs and emissions are added sequentially to the same well-month
    rows instead of being built separately and joined. The production fact scans the filing lines a
    third time, which is cheaper than materializing them.
    """

    def __init__(self, landing: Landing) -> None:
        self.spark = landing.spark
        self.landing = landing
        self._written: set[str] = set()

    def reuse(self, *names: str) -> LiveStar:
        """Materialize the named tables once so that downstream queries don't recompute them."""

        def materialize_table(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name), name))

        run_concurrently(
            self.spark,
            *(partial(materialize_table, name) for name in set(names) - self._written),
        )
        self._written.update(names)
        return self

    @cached_property
    def filings(self) -> DataFrame:
        return tables.CLEAN_FILINGS.project(clean_filings(self._raw))

    @cached_property
    def lines(self) -> DataFrame:
        return filter_marketed_lines(self.filings)

    @cached_property
    def ledger(self) -> DataFrame:
        return build_emission_ledger(self.filings, self.pools)

    @cached_property
    def span(self) -> MonthSpan:
        return self.months_filed(DEFAULT_RUN_DATE)

    @cached_property
    def register(self) -> DataFrame:
        input_dfs = self._read(
            tables.WELL_REGISTER, tables.OPERATOR_CODES, tables.FIELD_CODES
        )
        return tables.REGISTERED_WELLS.project(build_registered_wells(*input_dfs))

    @cached_property
    def observations(self) -> DataFrame:
        return price_observations(self.landing.read(tables.PRICE_FEEDS))

    @cached_property
    def prices(self) -> DataFrame:
        return monthly_prices(self.observations, self.span)

    @cached_property
    def costed_volumes(self) -> DataFrame:
        return build_cost_table(self._with_costs(self._well_months))

    @cached_property
    def costs(self) -> DataFrame:
        return tables.COSTS.project(self.costed_volumes)

    @cached_property
    def emissions(self) -> DataFrame:
        return well_emissions(self.ledger)

    @cached_property
    def wells(self) -> DataFrame:
        return well_dimension(self.register, self.production())

    @cached_property
    def regions(self) -> DataFrame:
        return region_dimension(self.register, self.production())

    @cached_property
    def fact(self) -> DataFrame:
        well_months = with_cumulative_boe(self._with_opex(self.ledger))
        return allocate_to_lines(self.lines, well_months, self.prices)

    @cached_property
    def kpis(self) -> DataFrame:
        return kpis_from_ledger(self._with_costs(self.ledger), self.prices)

    @cached_property
    def emissions_fact(self) -> DataFrame:
        return regional_emissions(self.emissions, self.register)

    def months_filed(self, run_date: date) -> MonthSpan:
        has_cached_pools = "pools" in vars(self)
        if has_cached_pools:
            return get_filing_span(self.pools, run_date)
        return get_raw_filing_span(self._raw, run_date)

    def production(self, *measures: str) -> DataFrame:
        df = self.lines
        if self._has_ledger or not WELL_MONTH_AMOUNTS.isdisjoint(measures):
            df = self._cells(set(measures))
        if not PRICED_AMOUNTS.isdisjoint(measures):
            df = with_revenue(df, self.prices)
        return df

    def fact_from_one_pass(self) -> DataFrame:
        """Build `fact`, parsing the filings only once by materializing the production and emission lines."""
        metrics = MetricsCollector()
        observed_filings = metrics.watch(
            self.filings, first="min(date_key)", last="max(date_key)"
        )
        activity = filter_producing_or_emitting(observed_filings).select(
            *ACTIVITY_GRAIN, "volume_brut"
        )
        lines = convert_to_boe(materialize(activity, "activity"))
        min_date_key, max_date_key = metrics.result().values()
        span = (
            MonthSpan.between(min_date_key, max_date_key)
            if min_date_key
            else MonthSpan.window(DEFAULT_RUN_DATE)
        )
        well_months = with_cumulative_boe(
            self._with_opex(build_emission_ledger(lines, compute_operator_pools(lines)))
        )
        return allocate_to_lines(
            filter_marketed_lines(lines),
            well_months,
            monthly_prices(self.observations, span),
        )

    def _cells(self, measures: set[str]) -> DataFrame:
        well_months = self.ledger if measures & EMITTED_AMOUNTS else self._well_months
        if "opex_cad" in measures:
            well_months = self._with_opex(well_months)
        if "production_cumulative_boe" in measures:
            well_months = with_cumulative_boe(well_months)
        allocation_exprs = {
            measure: expr
            for measure, expr in ALLOCATION_EXPRS.items()
            if measure in measures
        }
        return unpivot_products(well_months).withColumns(column_map(**allocation_exprs))

    @cached_property
    def _raw(self) -> DataFrame:
        return self.landing.read(tables.RAW_FILINGS)

    @property
    def _has_ledger(self) -> bool:
        return "ledger" in self._written

    @property
    def _well_months(self) -> DataFrame:
        return self.ledger if self._has_ledger else to_well_months(self.lines)

    def _with_opex(self, well_months: DataFrame) -> DataFrame:
        return with_opex(well_months, *self._read(tables.WELL_RATES, tables.INCIDENTS))

    def _with_costs(self, well_months: DataFrame) -> DataFrame:
        input_dfs = self._read(tables.WELL_RATES, tables.INCIDENTS, tables.CAPEX_BASE)
        return with_costs(well_months, *input_dfs, self.register)

    def _read(self, *input_tables: tables.Table) -> list[DataFrame]:
        return [self.landing.read(table) for table in input_tables]
