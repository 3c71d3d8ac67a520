"""Gathering networks: facilities linked by deliveries, with their production and emissions totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import FACILITY_ID_LENGTH
from wellstar.functions.sql import column_map, aliased_columns, sum_columns, total
from wellstar.model.emissions import apply_emission_factors
from wellstar.model.filings import IS_MARKETED, convert_to_boe, with_failed_rule
from wellstar.operators.components import connected_components
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize

IS_FACILITY_LINK = (
    f"activity_type IN ('DISP', 'REC') AND length(uwi) = {FACILITY_ID_LENGTH}"
)


def _aggregate_facility_flows(typed_filings: DataFrame) -> DataFrame:
    """Aggregate filing lines to each facility's distinct links and its boe and CO2e totals."""
    facility_filings = with_failed_rule(typed_filings.filter("facility_id IS NOT NULL"))
    lines = apply_emission_factors(convert_to_boe(facility_filings))
    return lines.groupBy(
        "facility_id", *aliased_columns(partner=f"IF({IS_FACILITY_LINK}, uwi, NULL)")
    ).agg(
        *aliased_columns(
            boe=total("volume_boe", where=f"{IS_MARKETED} AND failed_rule IS NULL"),
            co2eq=total("co2eq_total", where="failed_rule IS NULL"),
        )
    )


def build_facility_networks(typed_filings: DataFrame) -> DataFrame:
    """Return one row per facility with its network's id (smallest facility id), size, boe and CO2e.

    Expects typed filing lines before cleaning, because cleaning drops the delivery lines.
    """
    flows = materialize(_aggregate_facility_flows(typed_filings), "flows")
    edges = flows.filter("partner <> facility_id").selectExpr(
        "facility_id AS a", "partner AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "facility_id")

    endpoints = flows.selectExpr(
        "stack(2, facility_id, boe, co2eq, partner, 0D, 0D) AS (facility_id, boe, co2eq)"
    ).filter("facility_id IS NOT NULL")
    facilities = (
        endpoints.groupBy("facility_id")
        .agg(*sum_columns("boe", "co2eq"))
        .join(components, "facility_id", "left")
        .withColumns(column_map(component="coalesce(component, facility_id)"))
    )
    networks = facilities.groupBy("component").agg(
        *aliased_columns(
            network_id="min(facility_id)",
            facilities="count(*)",
            network_boe="sum(boe)",
            network_co2eq="sum(co2eq)",
        )
    )
    members = facilities.select("component", "facility_id")
    return lookup_join(members, networks, ["component"]).drop("component")
