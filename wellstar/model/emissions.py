"""Convert declared fuel, vent and flare gas into tonnes of emissions per well and month.

A facility's emissions are allocated across its operator's producing wells for that month. This takes
two passes over the lines and no window function: the first aggregates a small allocation *pool* per
operator and month, and the second computes each line's share of its pool. This avoids joining
facilities to wells and shuffling all of a large operator's lines to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wellstar.constants import (
    CH4_KG_PER_M3,
    CO2_KG_PER_M3,
    EMISSION_SCOPE,
    EMITTING_ACTIVITIES,
    MARKETED_PRODUCTS,
    METHANE_WARMING_POTENTIAL,
    WELL_ID_LENGTH,
)
from wellstar.functions.sql import (
    column_map,
    literal,
    lookup,
    aliased_columns,
    is_in,
    sum_columns,
    total,
)
from wellstar.model.filings import WELL_MONTH_PRODUCT_KEYS, LINE_MEASURES, IS_MARKETED
from wellstar.model.well_months import NESTED_LINES, to_well_months
from wellstar.model.wells import with_region
from wellstar.operators.layout import repartition_by_well
from wellstar.operators.skew import is_broadcastable, lookup_join
from wellstar.storage.scratch import materialize
from wellstar.tables import EMISSIONS

POOL_KEYS = ["operator_id", "date_key"]
ACTIVITY_GRAIN = ["operator_id", *WELL_MONTH_PRODUCT_KEYS, "activity_type"]
MASS_COLUMNS = ["co2_tonnes", "ch4_tonnes", "co2eq_total"]

# Maps each origin (how emissions were attributed to an ID) to its CO2 equivalent column.
ORIGIN_COLUMNS = {
    "declared": "co2eq_declare_puits",
    "allocated": "co2eq_reparti_installation",
    "unplaced": "co2eq_hors_puits",
}

EMITTING = f"""(product_type = 'GAS' AND {is_in("activity_type", EMITTING_ACTIVITIES)}
    AND operator_id IS NOT NULL AND date_key IS NOT NULL AND volume_brut > 0)"""
IS_FACILITY = f"(length(uwi) <> {WELL_ID_LENGTH})"
CO2_EQUIVALENT = f"(co2_tonnes + {METHANE_WARMING_POTENTIAL} * ch4_tonnes)"


def apply_emission_factors(filings: DataFrame) -> DataFrame:
    """Add gas volume and emission masses to clean lines. These are null for non-emitting lines."""
    return filings.withColumns(
        column_map(
            volume_m3=f"IF({EMITTING}, volume_brut * 1000, NULL)",
            is_facility=IS_FACILITY,
            co2_tonnes=f"volume_m3 * {lookup('activity_type', CO2_KG_PER_M3)} / 1000",
            ch4_tonnes=f"volume_m3 * {lookup('activity_type', CH4_KG_PER_M3)} / 1000",
            co2eq_total=CO2_EQUIVALENT,
        )
    )


def filter_emitting_lines(filings: DataFrame) -> DataFrame:
    """Return the clean lines that declare fuel, vent or flare gas, with their emission masses."""
    return apply_emission_factors(filings.filter(EMITTING))


def filter_producing_or_emitting(filings: DataFrame) -> DataFrame:
    """Return the clean lines that are marketed or emitting, each with a `line_count` of 1."""
    # Both conditions imply the product filter, but it is only pushed down to the scan as a separate predicate.
    hydrocarbons = filings.filter(is_in("product_type", MARKETED_PRODUCTS))
    return hydrocarbons.filter(f"{IS_MARKETED} OR {EMITTING}").withColumns(
        column_map(line_count="1L")
    )


def compute_operator_pools(filings: DataFrame) -> DataFrame:
    """Aggregate clean lines into produced boe, facility emissions and declared totals per operator and month.

    This is the first pass. The result is materialized eagerly so that its size can be measured.
    """
    activity_count_exprs = {
        f"{activity.lower()}_lines": f"count_if(volume_m3 > 0 AND activity_type = '{activity}')"
        for activity in EMITTING_ACTIVITIES
    }
    aggregations = aliased_columns(
        pool_boe=total("volume_boe", where=IS_MARKETED),
        pool_co2="sum(IF(is_facility, co2_tonnes, NULL))",
        pool_ch4="sum(IF(is_facility, ch4_tonnes, NULL))",
        facility_m3=total("volume_m3", where="is_facility"),
        declared_m3="sum(volume_m3)",
        declared_co2="sum(co2_tonnes)",
        declared_co2eq="sum(co2eq_total)",
        **activity_count_exprs,
    )
    return materialize(
        apply_emission_factors(filings).groupBy(*POOL_KEYS).agg(*aggregations), "pools"
    )


def aggregate_by_activity(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines to the activity grain. Allocation is linear in volume, so results are unchanged."""
    return lines.groupBy(*ACTIVITY_GRAIN).agg(*sum_columns(*LINE_MEASURES))


def _with_pools(lines: DataFrame, pools: DataFrame, add_up: bool) -> DataFrame:
    """Broadcast-join the pools if they fit. Otherwise shuffle the lines, pre-aggregating if `add_up` is set."""
    facility_pools = pools.filter("pool_co2 IS NOT NULL").select(
        *POOL_KEYS, "pool_boe", "pool_co2", "pool_ch4"
    )
    if is_broadcastable(facility_pools):
        return lines.join(broadcast(facility_pools), POOL_KEYS, "left")
    return lookup_join(
        aggregate_by_activity(lines) if add_up else lines, facility_pools, POOL_KEYS
    )


def _allocate_to_lines(filings: DataFrame, pools: DataFrame, add_up: bool) -> DataFrame:
    """Attribute emissions to each marketed or emitting line and record their `origin`.

    Wells keep their declared emissions, and producing lines get a pro rata share of the pool. A facility
    line keeps its emissions only if its operator had no production. Both cases read the same pool row,
    so nothing is lost or double-counted. Volumes are populated for marketed lines only.
    """
    lines = _with_pools(filter_producing_or_emitting(filings), pools, add_up)
    classified_lines = apply_emission_factors(lines).withColumns(
        column_map(
            marketed=IS_MARKETED,
            origin="""CASE
                WHEN marketed THEN IF(volume_boe > 0 AND pool_co2 IS NOT NULL, 'allocated', NULL)
                WHEN NOT is_facility THEN 'declared'
                WHEN pool_boe = 0 THEN 'unplaced' END""",
        )
    )

    def build_mass_expr(declared_column: str, pool_column: str) -> str:
        return f"""CASE WHEN origin = 'allocated' THEN {pool_column} * (volume_boe / pool_boe)
            WHEN origin IS NOT NULL THEN {declared_column} END"""

    return classified_lines.select(
        *WELL_MONTH_PRODUCT_KEYS,
        "origin",
        *aliased_columns(
            **{measure: f"IF(marketed, {measure}, NULL)" for measure in LINE_MEASURES},
            co2_tonnes=build_mass_expr("co2_tonnes", "pool_co2"),
            ch4_tonnes=build_mass_expr("ch4_tonnes", "pool_ch4"),
        ),
    )


def build_emission_ledger(
    filings: DataFrame, pools: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Build the *ledger*: volumes and emissions for every producing or emitting well-month.

    If `num_buckets` is set, it is partitioned by well and each row nests its marketed lines in `own_lines`.
    """
    origin_total_exprs = {
        column: total(CO2_EQUIVALENT, where=f"origin = '{origin}'")
        for origin, column in ORIGIN_COLUMNS.items()
    }
    ledger = to_well_months(
        repartition_by_well(
            _allocate_to_lines(filings, pools, add_up=not num_buckets), num_buckets
        ),
        co2_tonnes="sum(co2_tonnes)",
        ch4_tonnes="sum(ch4_tonnes)",
        **origin_total_exprs,
        **({"own_lines": NESTED_LINES} if num_buckets else {}),
    )
    return ledger.withColumns(column_map(co2eq_total=CO2_EQUIVALENT))


def well_emissions(ledger: DataFrame) -> DataFrame:
    """Build the emissions table, with one row per ID and month that has attributed emissions."""
    emitting_well_months = ledger.filter("co2_tonnes IS NOT NULL")
    return EMISSIONS.project(
        emitting_well_months.withColumns(column_map(scope=literal(EMISSION_SCOPE)))
    )


def operator_shares(filings: DataFrame, pools: DataFrame) -> DataFrame:
    """Return each producing ID's boe and pool allocation `weight` per operator and month."""
    producing_lines = filings.filter(
        f"{IS_MARKETED} AND operator_id IS NOT NULL AND volume_boe > 0"
    )
    producer_volumes = producing_lines.groupBy(*POOL_KEYS, "uwi").agg(
        *sum_columns("volume_boe")
    )
    return lookup_join(producer_volumes, pools, POOL_KEYS).selectExpr(
        *POOL_KEYS, "uwi", "volume_boe", "volume_boe / pool_boe AS weight"
    )


def unallocated_facility_emissions(filings: DataFrame, pools: DataFrame) -> DataFrame:
    """Return emissions per operator, month and facility where there is no production to allocate them to."""
    facility_totals = (
        filter_emitting_lines(filings)
        .filter("is_facility")
        .groupBy(*POOL_KEYS, "uwi")
        .agg(*sum_columns(*MASS_COLUMNS))
    )
    return (
        lookup_join(facility_totals, pools, POOL_KEYS)
        .filter("pool_boe = 0")
        .select(*POOL_KEYS, "uwi", *MASS_COLUMNS)
    )


def regional_emissions(emissions: DataFrame, wells: DataFrame) -> DataFrame:
    """Sum all declared emissions by month, region and scope, including those with no matching production."""
    emissions_with_region = with_region(emissions, wells)
    return emissions_with_region.groupBy("date_key", "region", "scope").agg(
        *sum_columns(*MASS_COLUMNS)
    )
