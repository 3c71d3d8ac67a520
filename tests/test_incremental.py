"""Tests that incremental loads match a full rebuild, rewrite only changed data and are idempotent."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import basins
from tests.basins import SOUTH_WELL_UWI, make_filing
from tests.comparison import collect_sorted_rows
from wellstar.etl.whole_files import AMENDED_FILINGS, FILING_CHANGES, apply_amendments
from wellstar.sources.landing import Landing
from wellstar.storage.revisions import Revision
from wellstar.storage.warehouse import Warehouse
from wellstar.tables import CLEAN_FILINGS, RAW_FILINGS


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


@pytest.fixture
def deliver(tmp_path):
    """Return a factory that creates a landing directory whose only filings are the given files."""
    delivery_ids = count()

    def write_delivery(*files):
        landing_dir = basins.write(
            tmp_path / f"delivery-{next(delivery_ids)}",
            basins.make_example_inputs() | {"filings": []},
        )
        for filings in files:
            basins.write(landing_dir, {"filings": filings})
        return landing_dir

    return write_delivery


def make_oil_filings(month, *volumes):
    return [make_filing(SOUTH_WELL_UWI, month, "OIL", volume) for volume in volumes]


def list_table_files(warehouse, table, partition):
    files = set(Path(warehouse.path(table)).glob(f"part={partition}@*/*"))
    assert files
    return files


def crash_before_commit(monkeypatch, action):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Revision, "commit", lambda *_: 1 / 0)
        action()


def overwrite_filings(target_dir, source_dir):
    """Overwrite the single filings data file in `target_dir` with the one in `source_dir`."""
    relative_path = "filings.parquet/part-1.parquet"
    pq.write_table(
        pq.read_table(Path(source_dir, relative_path)), Path(target_dir, relative_path)
    )


def test_amendments_replace_stored_files_and_update_change_log(
    spark, deliver, warehouse, monkeypatch
):
    def apply_delivery(*files):
        return apply_amendments(
            warehouse, Landing(spark, deliver(*files)).read(RAW_FILINGS)
        )

    assert (
        apply_delivery(
            make_oil_filings("2025-01", 10, 10, 20),
            make_oil_filings("2025-02", 1, "***"),
            make_oil_filings("2025-03", 3),
            make_oil_filings("2025-04", 4),
        )[0]
        == 1
    )
    second_delivery = [
        make_oil_filings("2025-01", 10, 99, 99),
        make_oil_filings("2025-02", "1.0"),
        make_oil_filings("2025-03", -3),
        make_oil_filings("2025-05", 5),
    ]
    crash_before_commit(monkeypatch, lambda: apply_delivery(*second_delivery))
    expected_statuses = {
        "2025-01": "amended",
        "2025-02": "unchanged",
        "2025-03": "amended",
        "2025-05": "new",
    }
    assert apply_delivery(*second_delivery) == (2, expected_statuses)
    assert apply_delivery(sum(second_delivery, [])[::-1]) == (
        3,
        dict.fromkeys(expected_statuses, "unchanged"),
    )

    assert collect_sorted_rows(
        warehouse.read_partitions(AMENDED_FILINGS), "volume_brut"
    ) == [(1,), (4,), (5,), (10,), (99,), (99,)]
    changes_df = warehouse.read_partitions(FILING_CHANGES).filter("delivery > 1")
    assert collect_sorted_rows(changes_df, "volume_brut", "change") == [
        (3, -1),
        (5, 1),
        (10, -1),
        (20, -1),
        (99, 2),
    ]
