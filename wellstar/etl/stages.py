"""ETL stages for the source tables. Each validates its input, writes its output and logs metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from wellstar import tables
from wellstar.constants import MIN_CONSERVED_CO2E_SHARE, UNIT_COST_BAND
from wellstar.errors import UnusableInputError
from wellstar.functions.sql import sum_columns, total
from wellstar.model.costs import build_cost_table, with_costs
from wellstar.model.emissions import build_emission_ledger, well_emissions
from wellstar.model.filings import (
    WELL_MONTH_PRODUCT_KEYS,
    CLEANING_RULES,
    convert_to_boe,
    filter_filings,
    filter_marketed_lines,
    normalize_filings,
    with_failed_rule,
)
from wellstar.model.prices import monthly_prices
from wellstar.model.well_months import to_well_months
from wellstar.model.wells import build_well_records, filter_valid_wells, with_location
from wellstar.operators.layout import repartition_by_well
from wellstar.operators.rows import preview
from wellstar.operators.tally import MetricsCollector
from wellstar.periods import DEFAULT_RUN_DATE, MonthSpan
from wellstar.quality.plausibility import (
    IMPLAUSIBLE_UNIT_COST,
    find_price_band_violations,
    count_required_prices,
)
from wellstar.quality.profiles import DROPPED_LINE_COUNTS, prices_profile
from wellstar.sources import archives
from wellstar.sources.feeds import price_observations
from wellstar.sources.landing import Landing
from wellstar.sources.register import parse_register
from wellstar.star import SourcedStar
from wellstar.storage.scratch import short_lived
from wellstar.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceStages:
    """Reads raw inputs from `landing` and the outputs of earlier stages from `upstream`."""

    landing: Landing
    warehouse: Warehouse
    upstream: SourcedStar
    run_date: date = DEFAULT_RUN_DATE
    csv_copies: bool = True
    csv_compression: str = "none"

    def save_filings(self) -> DataFrame:
        metrics = MetricsCollector()
        typed_filings = with_failed_rule(
            normalize_filings(self.landing.read(tables.RAW_FILINGS))
        )
        valid_filings = filter_filings(
            metrics.watch(typed_filings, read="count(*)", **DROPPED_LINE_COUNTS)
        )
        stored = self._save(tables.CLEAN_FILINGS, convert_to_boe(valid_filings))

        read_count, *dropped_counts = metrics.result().values()
        dropped_summary = ", ".join(
            f"{rule}: {count}" for rule, count in zip(CLEANING_RULES, dropped_counts)
        )
        log.info("Filing lines: %s read; lost to rule %s.", read_count, dropped_summary)
        return stored

    def save_archived_filings(self) -> DataFrame:
        all_archives = self.landing.read(tables.FILING_ARCHIVES)
        selected_archives = archives.select_month_window(
            all_archives, MonthSpan.window(self.run_date)
        )
        with short_lived():
            lines, load_results = archives.load_archives(selected_archives)
            rejected = tables.REJECTED_ARCHIVES.project(
                archives.rejected_archives(load_results)
            )
            for archive in rejected.toLocalIterator():
                log.warning("Skipped archive %s of %s. %s", *archive)
            if load_results.filter("status = 'ok'").isEmpty():
                log.error("No archive could be loaded, so nothing was written.")
                return tables.ARCHIVED_FILINGS.empty(self.warehouse.spark)
            self.warehouse.write(tables.REJECTED_ARCHIVES, rejected)
            return self._save(tables.ARCHIVED_FILINGS, lines)

    def save_wells(self) -> DataFrame:
        code_lookups = self.landing.read(tables.OPERATOR_CODES), self.landing.read(
            tables.FIELD_CODES
        )
        metrics = MetricsCollector()
        lines = metrics.watch(self.landing.read(tables.WELL_REGISTER), read="count(*)")
        parsed = metrics.watch(parse_register(lines), parsed="count(*)")
        located = metrics.watch(with_location(parsed), located="count(*)")
        valid = metrics.watch(filter_valid_wells(located), valid="count(*)")
        wells = metrics.watch(
            build_well_records(valid, *code_lookups), wells="count(*)"
        )
        stored = self._save(tables.REGISTERED_WELLS, wells)

        row_counts = list(metrics.result().values())
        log.info(
            "Register lines: %d read; %d rejected for their layout and %d for their location; "
            "%d removed as invalid and %d as superseded; %d wells kept.",
            row_counts[0],
            *(before - after for before, after in pairwise(row_counts)),
            row_counts[-1],
        )
        return stored

    def save_prices(self) -> DataFrame:
        observations = price_observations(self.landing.read(tables.PRICE_FEEDS))
        missing = [
            row.input_name
            for row in count_required_prices(observations).collect()
            if not row.found
        ]
        if missing:
            raise UnusableInputError(
                f"The price feeds hold no usable value for {', '.join(missing)}."
            )

        span = self.upstream.months_filed(self.run_date)
        stored = self._save(tables.PRICES, monthly_prices(observations, span))
        # Safe to collect: at most five rows per calendar month.
        for violation in find_price_band_violations(stored).collect():
            log.warning("Prices of %d break rule '%s' with %s.", *violation)
        log.info(
            "Gas price carried in: %s",
            prices_profile(stored).first().carried_months or "no month",
        )
        return stored

    def save_costs(self) -> DataFrame:
        buckets = self.upstream.buckets
        cost_inputs = map(
            self.landing.read, (tables.WELL_RATES, tables.INCIDENTS, tables.CAPEX_BASE)
        )
        well_month_costs = with_costs(
            to_well_months(
                repartition_by_well(
                    filter_marketed_lines(self.upstream.filings), buckets
                )
            ),
            *(repartition_by_well(df, buckets) for df in cost_inputs),
            self.upstream.register,
        )
        metrics = MetricsCollector()
        costs = metrics.watch(
            build_cost_table(well_month_costs), odd=f"count_if({IMPLAUSIBLE_UNIT_COST})"
        )
        stored = self._save(tables.COSTS, costs, buckets)
        if outlier_count := metrics.result()["odd"]:
            log.warning(
                "%d cost rows lie outside %g to %g CAD per boe.",
                outlier_count,
                *UNIT_COST_BAND,
            )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "First cost rows:\n%s",
                "\n".join(map(str, preview(stored, WELL_MONTH_PRODUCT_KEYS).collect())),
            )
        return stored

    def save_emissions(self) -> DataFrame:
        pools = self.upstream.pools
        declared = pools.agg(*sum_columns("declared_co2eq", "flare_lines")).first()
        if declared.declared_co2eq is None:
            raise UnusableInputError("No filing line declares fuel, vent or flare gas.")
        if not declared.flare_lines:
            log.warning(
                "No FLARE line was filed, so emissions cover fuel and vent gas only."
            )

        metrics = MetricsCollector()
        buckets = self.upstream.buckets
        emissions = well_emissions(
            build_emission_ledger(self.upstream.filings, pools, buckets)
        )
        observed = metrics.watch(
            emissions, kept=total("co2eq_total"), unplaced=total("co2eq_hors_puits")
        )
        stored = self._save(tables.EMISSIONS, observed, buckets)

        co2eq_totals = metrics.result()
        log.info(
            "%(unplaced).1f of %(kept).1f t CO2e found no producing well.", co2eq_totals
        )
        if co2eq_totals["kept"] < MIN_CONSERVED_CO2E_SHARE * declared.declared_co2eq:
            log.warning(
                "Only %.1f of %.1f t CO2e remain.",
                co2eq_totals["kept"],
                declared.declared_co2eq,
            )
        return stored

    def _save(
        self, table: tables.Table, df: DataFrame, buckets: int | None = None
    ) -> DataFrame:
        return self.warehouse.write(
            table, df, self.csv_copies, self.csv_compression, buckets
        )
