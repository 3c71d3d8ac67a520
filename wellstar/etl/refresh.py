"""Full refresh from raw inputs to a published, validated star schema, restartable at any point."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from wellstar import tables
from wellstar.etl.marts import build_marts, check_marts, register_temp_views
from wellstar.etl.stages import SourceStages
from wellstar.functions.sql import aliased_columns, sum_columns
from wellstar.operators.rows import append
from wellstar.periods import DEFAULT_RUN_DATE
from wellstar.sources.landing import Landing
from wellstar.star import PublishedStar, Star
from wellstar.storage import files
from wellstar.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_INPUTS = (
    tables.RAW_FILINGS,
    tables.WELL_REGISTER,
    tables.OPERATOR_CODES,
    tables.FIELD_CODES,
    tables.PRICE_FEEDS,
    tables.WELL_RATES,
    tables.INCIDENTS,
    tables.CAPEX_BASE,
)


class Stage(NamedTuple):
    name: str
    run: Callable[[], object]
    outputs: Sequence[tables.Table]


def _build_stages(
    landing: Landing, warehouse: Warehouse, run_date: date
) -> list[Stage]:
    sources = SourceStages(
        landing, warehouse, PublishedStar(warehouse), run_date, csv_compression="gzip"
    )
    return [
        Stage("ingest_filings", sources.save_filings, [tables.CLEAN_FILINGS]),
        Stage("ingest_well_register", sources.save_wells, [tables.REGISTERED_WELLS]),
        Stage("ingest_prices", sources.save_prices, [tables.PRICES]),
        Stage("build_costs", sources.save_costs, [tables.COSTS]),
        Stage("build_emissions", sources.save_emissions, [tables.EMISSIONS]),
        Stage("publish_star", lambda: build_marts(warehouse), tables.MARTS),
        Stage(
            "quality_report", lambda: check_marts(warehouse), [tables.QUALITY_REPORT]
        ),
    ]


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    run_date: date = DEFAULT_RUN_DATE,
    stop_after: str | None = None,
) -> list[str]:
    """Run the stages not yet completed for the current inputs, and return their names.

    Stages exchange data only through persisted tables. A stage is complete if it is listed in the
    checkpoint file (updated after its last write) and its output tables are fully written. Once a stage
    runs, all downstream stages run too. A change to any input file or the run date triggers a full rerun.
    The CSV copies are gzipped, as they would otherwise be larger than all the tables combined.
    """
    spark = warehouse.spark
    stages = _build_stages(landing, warehouse, run_date)
    stage_names = [stage.name for stage in stages]
    if stop_after not in (None, *stage_names):
        raise ValueError(f"Unknown stage {stop_after!r}; choose from {stage_names}.")

    checkpoint_path = f"{warehouse.root}/_refresh.json"
    fingerprint = {
        "files": landing.fingerprint(*RAW_INPUTS),
        "run_date": run_date.isoformat(),
    }
    checkpoint = files.read_json(spark, checkpoint_path)
    completed_stages = (
        checkpoint["finished"] if checkpoint.get("delivery") == fingerprint else []
    )

    def save_checkpoint(completed: list[str]) -> None:
        files.write_json(
            spark, checkpoint_path, {"delivery": fingerprint, "finished": completed}
        )

    executed_stages = []
    for index, stage in enumerate(stages):
        if (
            not executed_stages
            and stage.name in completed_stages
            and all(map(warehouse.has, stage.outputs))
        ):
            log.info("Stage %s is already finished.", stage.name)
        else:
            log.info("Running stage %s.", stage.name)
            save_checkpoint(stage_names[:index])
            stage.run()
            save_checkpoint(stage_names[: index + 1])
            executed_stages.append(stage.name)
        if stage.name == stop_after:
            return executed_stages
    register_temp_views(warehouse)
    return executed_stages


def compute_regional_totals(star: Star) -> DataFrame:
    """Compute counts and totals of the published data by region, for comparing runs."""
    measure_columns = [
        "production_boe",
        "revenu_estime_cad",
        "opex_total_cad",
        "capex_total_cad",
    ]
    dfs = [
        star.regions,
        star.wells.select("region", "uwi"),
        star.kpis.select("region", "date_key", *measure_columns),
        star.emissions_fact.select("region", "co2eq_total"),
    ]
    totals = (
        append(dfs)
        .groupBy("region")
        .agg(
            *aliased_columns(wells="count(uwi)", months="count(date_key)"),
            *sum_columns(*measure_columns, "co2eq_total"),
        )
    )
    return totals.join(star.regions, "region", "left_semi")
