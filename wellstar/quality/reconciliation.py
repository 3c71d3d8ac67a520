"""Reconciliation checks for consistency between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import (
    MAX_IDLE_WELL_CO2E_SHARE,
    MIN_CONSERVED_CO2E_SHARE,
    MIN_KEY_COVERAGE_PCT,
)
from wellstar.functions.sql import column_map, aliased_columns, sum_columns, total
from wellstar.model.emissions import IS_FACILITY
from wellstar.model.filings import WELL_MONTH_KEYS
from wellstar.model.well_months import full_join_well_months
from wellstar.model.wells import with_well_key
from wellstar.operators.rows import append, key_presence, align_by_key
from wellstar.operators.skew import anti_join_aggregated
from wellstar.quality.plausibility import flag_failures
from wellstar.star import SourcedStar


def key_coverage(filings: DataFrame, register: DataFrame) -> DataFrame:
    """Measure how many filed IDs, including facility codes, have an exact match in the register."""
    id_presence = key_presence(["uwi"], filed=filings, registered=register)
    counts = id_presence.agg(
        *aliased_columns(
            filed_ids="count_if(filed)",
            registered_ids="count_if(registered)",
            common_ids="count_if(filed AND registered)",
        )
    )
    return counts.withColumns(
        column_map(
            coverage_pct="coalesce(try_divide(100 * common_ids, filed_ids), 0)",
            warn=f"coverage_pct < {MIN_KEY_COVERAGE_PCT}",
        )
    )


def find_well_id_variants(lines: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the fact table's well IDs that are spelled differently in the well dimension."""
    uwi_totals = lines.groupBy("uwi").agg(
        *aliased_columns(line_count="sum(line_count)", production_boe="sum(volume_boe)")
    )
    well_lookup = with_well_key(wells).selectExpr(
        "well_key", "uwi AS matched_uwi", "region"
    )
    return (
        with_well_key(uwi_totals)
        .join(well_lookup, "well_key", "left")
        .filter("NOT uwi <=> matched_uwi")
        .selectExpr("uwi", "matched_uwi", "region", "line_count", "production_boe")
    )


def find_unregistered_producers(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Return producing wells missing from the register, each under the ID variant that sorts first."""
    uwi_totals = lines.groupBy("uwi").agg(
        *aliased_columns(first_key="min(date_key)"), *sum_columns("volume_boe")
    )
    unregistered = anti_join_aggregated(
        with_well_key(uwi_totals), register.selectExpr("uwi AS well_key"), "well_key"
    )
    agg_columns = aliased_columns(
        uwi="min(uwi)", first_key="min(first_key)", production_boe="sum(volume_boe)"
    )
    return unregistered.groupBy("well_key").agg(*agg_columns).drop("well_key")


def find_unmatched_well_months(fact: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the well-months that have production but no cost, or cost but no production."""
    sides = {"produced": fact, "costed": costs}
    well_month_counts = (
        df.groupBy(*WELL_MONTH_KEYS).agg(*aliased_columns(**{side: "count(*)"}))
        for side, df in sides.items()
    )
    unmatched = full_join_well_months(*well_month_counts).filter(
        "produced IS NULL OR costed IS NULL"
    )
    # Rows with a null ID do not match in the join, so match them by grouping.
    presence_flags = aliased_columns(**{side: f"count({side}) > 0" for side in sides})
    anomalies = (
        unmatched.groupBy(*WELL_MONTH_KEYS)
        .agg(*presence_flags)
        .filter("produced <> costed")
    )
    label = "IF(produced, 'production sans cout', 'cout sans production')"
    return anomalies.selectExpr(*WELL_MONTH_KEYS, f"{label} AS anomalie")


def unallocated_emissions_share(ledger: DataFrame) -> DataFrame:
    """Check the share of total CO2 equivalent attributed to well-months with no production line."""
    is_idle_well = f"month_boe IS NULL AND NOT {IS_FACILITY}"
    co2e_totals = ledger.agg(
        *aliased_columns(
            co2eq_hors_production=total("co2eq_total", where=is_idle_well)
        ),
        *sum_columns("co2eq_total"),
    )
    share = co2e_totals.withColumns(
        column_map(orphan_share="try_divide(co2eq_hors_production, co2eq_total)")
    )
    return flag_failures(share, f"orphan_share > {MAX_IDLE_WELL_CO2E_SHARE}")


def reconcile_emissions_allocation(pools: DataFrame, emissions: DataFrame) -> DataFrame:
    """Compare each month's declared CO2 equivalent with the total after allocation."""
    declared = (
        pools.groupBy("date_key")
        .agg(*sum_columns("declared_co2eq"))
        .filter("declared_co2eq > 0")
    )
    allocated = emissions.groupBy("date_key").agg(
        *aliased_columns(
            final_co2eq="sum(co2eq_total)", unplaced_co2eq="sum(co2eq_hors_puits)"
        )
    )
    return align_by_key([declared, allocated], ["date_key"]).withColumns(
        column_map(
            conserved="try_divide(coalesce(final_co2eq, 0), declared_co2eq)",
            warn=f"(conserved < {MIN_CONSERVED_CO2E_SHARE}) IS TRUE",
        )
    )


def co2_bridge(star: SourcedStar) -> DataFrame:
    """Return monthly CO2 per fact table, plus the idle-well and facility CO2 not allocated to production."""
    star.reuse("ledger", "register")
    non_producing = star.ledger.filter("(month_boe > 0) IS NOT TRUE")
    components = [
        star.pools.filter("date_key IS NOT NULL").select("date_key", "declared_co2"),
        star.emissions_fact.selectExpr("date_key", "co2_tonnes AS emissions_fact_co2"),
        star.kpis.selectExpr("date_key", "co2_tonnes AS kpi_co2"),
        star.production("co2_tonnes").selectExpr(
            "date_key", "co2_tonnes AS production_fact_co2"
        ),
        non_producing.selectExpr(
            "date_key",
            f"IF({IS_FACILITY}, 0, co2_tonnes) AS idle_well_co2",
            f"IF({IS_FACILITY}, co2_tonnes, 0) AS unplaced_co2",
        ),
    ]
    combined = append([star.dates.select("date_key"), *components])
    sum_exprs = {
        column: total(column) for column in combined.columns if column != "date_key"
    }
    return combined.groupBy("date_key").agg(*aliased_columns(**sum_exprs))
