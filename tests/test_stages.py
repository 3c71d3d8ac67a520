"""Tests for pipeline stage input validation, logging and refresh recovery."""

import logging
import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import basins
from tests.basins import NORTH_WELL_UWI, SOUTH_WELL_UWI, make_filing, make_register_line
from tests.comparison import collect_sorted_rows
from wellstar import tables
from wellstar.errors import MissingInputError, UnusableInputError
from wellstar.etl.refresh import refresh
from wellstar.plans import ingest, marts
from wellstar.sources.landing import Landing
from wellstar.storage.warehouse import Warehouse


@pytest.fixture(autouse=True)
def full_log(caplog):
    caplog.set_level(logging.INFO, logger="wellstar")


@pytest.mark.parametrize("absent", ["well_register", "operator_codes", "field_codes"])
def test_well_register_requires_all_three_inputs(spark, tmp_path, absent):
    inputs = {
        name: rows
        for name, rows in basins.make_example_inputs().items()
        if name != absent
    }
    with pytest.raises(MissingInputError, match=absent):
        ingest.ingest_well_register(spark, basins.write(tmp_path, inputs))


def test_prices_require_wcs_wti_and_gas_series(spark, land):
    wcs_only_dir = land(
        price_feeds=[(1, "oil", basins.make_oil_payload(("2025-01", "WCS", 60)))]
    )
    with pytest.raises(UnusableInputError, match="WTI, GAS_PRICE"):
        ingest.ingest_prices(spark, wcs_only_dir)


def test_prices_fall_back_to_run_date_window_without_filings(spark, land, caplog):
    prices_df = ingest.ingest_prices(
        spark, land(filings=[]), run_date=date(2024, 12, 31)
    )
    assert collect_sorted_rows(
        prices_df, "min(date_key)", "max(date_key)", "count(*)", "count(wcs_cad)"
    ) == [(202211, 202410, 24, 0)]
    assert "Prices of 202211 break rule 'nulls'" in caplog.text
    assert "Gas price carried in: 2022-11, 2022-12," in caplog.text


def test_emissions_require_at_least_one_emitting_record(spark, land):
    with pytest.raises(UnusableInputError):
        ingest.build_emissions(
            spark,
            land(filings=[make_filing(SOUTH_WELL_UWI, "2025-01", "GAS", 0, "FUEL")]),
        )


def test_emissions_log_missing_flare_records_and_unallocated_co2e(spark, land, caplog):
    ingest.build_emissions(
        spark, land(filings=[make_filing("0000001", "2025-01", "GAS", 10, "FUEL")])
    )
    assert "No FLARE line" in caplog.text
    assert "19.2 of 19.2 t CO2e found no producing well" in caplog.text


def test_filings_log_rejected_counts_per_rule(spark, land, caplog):
    filings = [
        make_filing(None, "2025-01", "SAND", 1),
        *[make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", -1)] * 2,
    ]
    assert ingest.ingest_filings(spark, land(filings=filings)).isEmpty()
    assert (
        "3 read; lost to rule uwi: 1, product: 0, activity: 0, volume: 2" in caplog.text
    )


def test_well_register_logs_rejected_and_removed_counts(spark, land, caplog):
    valid_line = make_register_line("00/06-06-001-01W4/0")
    out_of_bounds_line = make_register_line("00/06-06-001-01W2/0")
    lines = ["", "junk", "more junk", *[out_of_bounds_line] * 3, *[valid_line] * 5]
    ingest.ingest_well_register(spark, land(well_register=list(enumerate(lines))))
    assert (
        "11 read; 1 rejected for their layout and 2 for their location; "
        "3 removed as invalid and 4 as superseded; 1 wells kept"
    ) in caplog.text


def test_well_register_rejects_and_logs_unexpected_layout(spark, land, caplog):
    assert ingest.ingest_well_register(
        spark, land(well_register=[(1, "\t" * 30), (2, "a,b")])
    ).isEmpty()
    assert "2 read; 1 rejected for their layout and 1 for their location" in caplog.text


def test_costs_warn_on_out_of_range_rows_and_log_preview(spark, land, caplog):
    ingest.build_costs(spark, land(well_rates=[(NORTH_WELL_UWI, "OIL", 100.0, None)]))
    assert "1 cost rows lie outside 2 to 60" in caplog.text
    assert caplog.text.count("devise='CAD'") == 5


def test_refresh_reruns_on_same_size_file_change_or_new_run_date(
    spark, land, output_dir
):
    landing = Landing(spark, land(filings=[]))
    warehouse = Warehouse(spark, output_dir)
    (filings_path,) = Path(landing.path(tables.RAW_FILINGS)).iterdir()

    def write_filing(volume):
        record = dict(
            zip(
                tables.RAW_FILINGS.columns,
                make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", volume),
            )
        )
        pq.write_table(pa.Table.from_pylist([record]), filings_path, compression="none")
        return filings_path.stat().st_size

    def run_first_stage(**options):
        return refresh(landing, warehouse, stop_after="ingest_filings", **options)

    file_size = write_filing(10)
    assert run_first_stage() and not run_first_stage()
    assert write_filing(99) == file_size and run_first_stage()
    assert collect_sorted_rows(warehouse.read(tables.CLEAN_FILINGS), "volume_brut") == [
        (99,)
    ]
    assert run_first_stage(run_date=date(2030, 1, 1))


@pytest.mark.parametrize(
    ("extra_line", "months"),
    [
        (make_filing(SOUTH_WELL_UWI, "2024-11", "WATER", 0, "SHUTIN"), 6),
        (make_filing(SOUTH_WELL_UWI, "2024-11", "OIL", "***"), 4),
        (make_filing(None, "2030-01", "OIL", 1), 4),
    ],
)
def test_only_valid_filings_extend_date_dimension(spark, land, extra_line, months):
    landing_dir = basins.write(land(), {"filings": [extra_line]})
    assert marts.build_date_dim(spark, landing_dir).count() == months
