"""Streaming job entry points.

Each job processes the files that arrived since its last run with the same `output_dir`, at most
`files_per_batch` per micro-batch, and returns its output table. They use the same transformations as
the batch jobs, so results do not depend on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellstar.model.emissions import ACTIVITY_GRAIN, filter_producing_or_emitting
from wellstar.model.filings import (
    WELL_MONTH_PRODUCT_KEYS,
    LINE_MEASURES,
    clean_filings,
    filter_marketed_lines,
)
from wellstar.model.wells import build_registered_wells
from wellstar.sources import archives
from wellstar.sources.landing import Landing
from wellstar.star import LiveStar
from wellstar.storage.revisions import Revision
from wellstar.storage.warehouse import Warehouse
from wellstar.streaming import tables
from wellstar.streaming.sinks import process_available, process_available_in_revisions
from wellstar.tables import (
    FIELD_CODES,
    FILING_ARCHIVES,
    OPERATOR_CODES,
    RAW_FILINGS,
    WELL_REGISTER,
)


def _marketed_stream(landing: Landing, files_per_batch: int | None) -> DataFrame:
    raw_filings = landing.stream(RAW_FILINGS, files_per_batch)
    return filter_marketed_lines(clean_filings(raw_filings)).selectExpr(
        *WELL_MONTH_PRODUCT_KEYS, *LINE_MEASURES
    )


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the clean filing lines from each new archive, and record rejected archives with a reason."""
    warehouse = Warehouse.at(spark, output_dir)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines, load_results = archives.load_archives(batch_df)
        warehouse.write_batch(tables.ARCHIVE_LINES, lines, batch_id)
        warehouse.write_batch(
            tables.BAD_ARCHIVES, archives.rejected_archives(load_results), batch_id
        )

    stream_df = Landing(spark, data_dir).stream(FILING_ARCHIVES, files_per_batch)
    process_available(stream_df, warehouse, tables.ARCHIVE_LINES, ingest_batch)
    return warehouse.read_partitions(tables.ARCHIVE_LINES)


def stream_monthly_volumes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate marketed boe and line counts by well ID, month and product."""
    marketed_lines = _marketed_stream(Landing(spark, data_dir), files_per_batch)
    warehouse = Warehouse.at(spark, output_dir)
    process_available_in_revisions(
        marketed_lines, warehouse, tables.VOLUMES.table, tables.VOLUMES.apply
    )
    return tables.VOLUMES.current(warehouse)


def stream_region_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate production and revenue by month and region.

    The well register and prices are read once per run. Each line keeps the region assigned at ingestion.
    """
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    reference_data = LiveStar(landing).reuse("register", "prices")
    apply_batch = partial(
        tables.revise_revenue,
        register=reference_data.register,
        prices=reference_data.prices,
    )
    process_available_in_revisions(
        _marketed_stream(landing, files_per_batch),
        warehouse,
        tables.REVENUE,
        apply_batch,
    )
    return warehouse.read_partitions(tables.REVENUE)


def stream_emission_allocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update allocated emissions by well or facility ID and month.

    Every operator-month in a batch is reallocated. Late production therefore changes the shares of the
    operator's other wells, and a facility's unallocated row is removed once an eligible well appears.
    """
    raw_filings = Landing(spark, data_dir).stream(RAW_FILINGS, files_per_batch)
    lines = filter_producing_or_emitting(clean_filings(raw_filings)).selectExpr(
        *ACTIVITY_GRAIN, *LINE_MEASURES
    )
    warehouse = Warehouse.at(spark, output_dir)
    process_available_in_revisions(
        lines, warehouse, tables.WELL_EMISSIONS.table, tables.revise_emissions
    )
    return tables.WELL_EMISSIONS.current(warehouse).drop("revision")


def stream_filing_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Quarantine invalid filing lines with the rule they failed, and update quality counts per monthly file."""
    warehouse = Warehouse.at(spark, output_dir)

    def quarantine_and_count(revision: Revision, batch_df: DataFrame) -> None:
        warehouse.write_batch(
            tables.QUARANTINE,
            batch_df.filter("rule IS NOT NULL"),
            revision.notes["batch_id"],
        )
        tables.FILE_QUALITY.apply(revision, tables.count_lines(batch_df))

    raw_filings = Landing(spark, data_dir).stream(RAW_FILINGS, files_per_batch)
    process_available_in_revisions(
        tables.validate_lines(raw_filings),
        warehouse,
        tables.FILE_QUALITY.table,
        quarantine_and_count,
    )
    return tables.FILE_QUALITY.current(warehouse)


def stream_well_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert one row per well, keeping the valid register record with the highest line number."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    code_lookups = landing.read(OPERATOR_CODES), landing.read(FIELD_CODES)

    def upsert_wells(revision: Revision, batch_df: DataFrame) -> None:
        tables.WELLS.apply(revision, build_registered_wells(batch_df, *code_lookups))

    process_available_in_revisions(
        landing.stream(WELL_REGISTER, files_per_batch),
        warehouse,
        tables.WELLS.table,
        upsert_wells,
    )
    return tables.WELLS.current(warehouse)
