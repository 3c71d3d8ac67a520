"""Tests that streaming jobs match batch results regardless of input order, batching and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import basins
from tests.basins import NORTH_WELL_UWI, SOUTH_WELL_UWI, make_filing, make_register_line
from tests.comparison import (
    approx_rows,
    assert_same_rows,
    run_reference_sql,
    collect_sorted_rows,
)
from wellstar.jobs import JOBS
from wellstar.storage.revisions import Revision
from wellstar.storage.warehouse import Warehouse
from wellstar.streaming.jobs import stream_emission_allocation, stream_filing_quality
from wellstar.streaming.sinks import COMPACTION_INTERVAL
from wellstar.streaming.tables import QUARANTINE, VOLUMES, WELL_EMISSIONS

STREAMED_INPUTS = {
    "stream_monthly_volumes": "filings",
    "stream_region_revenue": "filings",
    "stream_emission_allocation": "filings",
    "stream_filing_quality": "filings",
    "stream_well_register": "well_register",
}


def crash_after_writing(monkeypatch, run_stream, committed=True):
    """Fail the stream after a micro-batch writes its output but before it is checkpointed as done."""
    original_commit = Revision.commit

    def fail_on_commit(revision):
        if committed:
            original_commit(revision)
        raise ConnectionError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(Revision, "commit", fail_on_commit)
        run_stream()


@pytest.mark.parametrize(("job", "streamed"), STREAMED_INPUTS.items())
def test_stream_matches_batch_after_out_of_order_input_and_crashes(
    spark, tmp_path, output_dir, monkeypatch, job, streamed
):
    inputs = basins.generate_dirty_inputs()
    rows = random.Random(4).sample(inputs[streamed], len(inputs[streamed]))
    landing_dir = basins.write(tmp_path / "landing", inputs | {streamed: rows[::3]})

    def run_stream():
        return JOBS[job](spark, landing_dir, output_dir, files_per_batch=1)

    run_stream()
    for batch_rows in (rows[1::3], [], rows[2::3]):
        basins.write(landing_dir, {streamed: batch_rows})
    crash_after_writing(monkeypatch, run_stream, committed=False)
    crash_after_writing(monkeypatch, run_stream)
    assert_same_rows(run_stream(), run_reference_sql(landing_dir, job))


@pytest.mark.parametrize(
    "job",
    ["stream_monthly_volumes", "stream_emission_allocation", "stream_well_register"],
)
def test_stored_rows_read_per_batch_stay_bounded(spark, land, monkeypatch, job):
    def make_batch_inputs(batch_no):
        filings = [
            make_filing(f"{n:016}", "2025-01", "OIL", batch_no) for n in range(30)
        ]
        wells = [
            (100 * batch_no + n, make_register_line(f"00/01-{n + 1:02}-010-01W4/0"))
            for n in range(30)
        ]
        fuel_filing = make_filing("0000001", "2025-01", "GAS", 10, "FUEL")
        return {"filings": [*filings, fuel_filing], "well_register": wells}

    landing_dir = land(**make_batch_inputs(1))
    for batch_no in range(2, 21):
        basins.write(landing_dir, make_batch_inputs(batch_no))

    rows_read, original_read = [0] * 20, Revision.read

    def spy_read(revision, table, keys):
        if revision.number <= len(rows_read):
            rows_read[revision.number - 1] += sum(map(revision.sizes(table).get, keys))
        return original_read(revision, table, keys)

    monkeypatch.setattr(Revision, "read", spy_read)
    assert_same_rows(
        JOBS[job](spark, landing_dir, files_per_batch=1),
        run_reference_sql(landing_dir, job),
    )
    assert 0 < max(rows_read[5:]) <= max(rows_read[:5])
    assert rows_read[1 + COMPACTION_INTERVAL :] == rows_read[1:-COMPACTION_INTERVAL]


@pytest.mark.parametrize(
    ("job", "upserted"),
    [
        ("stream_monthly_volumes", VOLUMES),
        ("stream_emission_allocation", WELL_EMISSIONS),
    ],
)
def test_late_record_is_upserted_without_rewriting_month_partition(
    spark, land, output_dir, job, upserted
):
    landing_dir = land(
        filings=[
            make_filing(f"{n:016}", "2025-01", "OIL", n, operator=f"{n:04}")
            for n in range(50)
        ]
    )
    basins.write(
        landing_dir,
        {
            "filings": [
                make_filing("0000001", "2025-01", "GAS", 1, "FUEL", operator="0000")
            ]
        },
    )
    JOBS[job](spark, landing_dir, output_dir)
    basins.write(
        landing_dir,
        {
            "filings": [
                make_filing(
                    f"{0:016}", "2025-01", "OIL", 5, operator="0000", filed="2026-01"
                )
            ]
        },
    )

    assert_same_rows(
        JOBS[job](spark, landing_dir, output_dir), run_reference_sql(landing_dir, job)
    )
    snapshot_row_count, delta_row_count = (
        Warehouse(spark, output_dir)
        .revise(upserted.table)
        .sizes(upserted.table)
        .values()
    )
    assert snapshot_row_count >= 50 and delta_row_count <= 2


def test_delta_compaction_runs_at_fixed_interval_and_is_idempotent_after_crash(
    spark, land, output_dir, monkeypatch
):
    job = "stream_monthly_volumes"
    landing_dir = land()

    def run_and_list_partitions():
        assert_same_rows(
            JOBS[job](spark, landing_dir, output_dir, 1),
            run_reference_sql(landing_dir, job),
        )
        return sorted(
            Warehouse(spark, output_dir).revise(VOLUMES.table).sizes(VOLUMES.table)
        )

    run_and_list_partitions()
    for volume in range(1, COMPACTION_INTERVAL):
        basins.write(
            landing_dir,
            {"filings": [make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", volume)]},
        )
    assert run_and_list_partitions() == [
        *(f"202501_{index}" for index in range(COMPACTION_INTERVAL)),
        "202504_0",
    ]
    basins.write(
        landing_dir, {"filings": [make_filing(SOUTH_WELL_UWI, "2025-02", "OIL", 9)]}
    )
    crash_after_writing(monkeypatch, run_and_list_partitions, committed=False)
    assert run_and_list_partitions() == ["202501_0", "202502_0", "202504_0"]


def test_stream_supports_single_file_source(spark, sample_dir):
    job = "stream_monthly_volumes"
    assert_same_rows(JOBS[job](spark, sample_dir), run_reference_sql(sample_dir, job))


def test_facility_emissions_are_reallocated_as_well_production_arrives(
    spark, tmp_path, output_dir
):
    def process_filing(filing):
        landing_dir = basins.write(tmp_path / "landing", {"filings": [filing]})
        return collect_sorted_rows(
            stream_emission_allocation(spark, landing_dir, output_dir),
            "uwi",
            "co2_tonnes",
        )

    assert process_filing(
        make_filing("0000001", "2025-01", "GAS", 10, "FUEL")
    ) == approx_rows([("0000001", 19.16)])
    assert process_filing(
        make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", 1)
    ) == approx_rows([(SOUTH_WELL_UWI, 19.16)])
    assert process_filing(
        make_filing(NORTH_WELL_UWI, "2025-01", "OIL", 3, filed="2026-06")
    ) == approx_rows([(NORTH_WELL_UWI, 14.37), (SOUTH_WELL_UWI, 4.79)])


def test_rejected_records_are_quarantined_once_under_first_failed_rule(
    spark, land, output_dir, monkeypatch
):
    landing_dir = land(
        filings=[
            make_filing(None, "2025-01", "SAND", "***", "INJ"),
            make_filing(SOUTH_WELL_UWI, "2025-01", "SAND", "***", "INJ"),
            make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", "***", "INJ"),
            make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", "-1"),
            make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", "1"),
        ]
    )
    crash_after_writing(
        monkeypatch, lambda: stream_filing_quality(spark, landing_dir, output_dir)
    )
    stream_filing_quality(spark, landing_dir, output_dir)
    assert collect_sorted_rows(
        Warehouse(spark, output_dir).read_partitions(QUARANTINE), "rule", "volume"
    ) == [
        ("bad_activity", "***"),
        ("bad_product", "***"),
        ("bad_volume", "-1"),
        ("no_id", "***"),
    ]
