"""Tests for monthly archive ingestion. All archives are synthetic, and any corruption is deliberate."""

import csv
import io
import logging
import random
import tracemalloc
import zipfile
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import basins
from tests.basins import SOUTH_WELL_UWI, make_filing_archive, make_zip
from tests.comparison import assert_same_rows, run_reference_sql, collect_sorted_rows
from wellstar.operators import skew
from wellstar.periods import DEFAULT_RUN_DATE, MonthSpan
from wellstar.plans.ingest import archive_manifest, ingest_filing_archives
from wellstar.sources import unzip
from wellstar.sources.archives import MAX_CELL_SETTING
from wellstar.sources.landing import Landing
from wellstar.storage.warehouse import Warehouse
from wellstar.streaming.jobs import stream_ingest_archives
from wellstar.streaming.tables import BAD_ARCHIVES
from wellstar.tables import RAW_FILINGS, REJECTED_ARCHIVES, WELL_REGISTER

HEADER = "ProductionMonth,OperatorBAID,ActivityID,ProductID,FromToIDIdentifier,Volume,Remark\n"
LINE = f"2025-01,0012,PROD,OIL,{SOUTH_WELL_UWI},10"

VALID_ARCHIVES = {
    1: (
        make_filing_archive(
            f'{HEADER}{LINE},"a, ""b""\r\nc"\r\n\r\n{LINE}\n2025-01,,PROD\n'
        ),
        3,
    ),
    2: (
        make_filing_archive(
            "Volume,ProductID,FromToIDIdentifier,ActivityID,ProductionMonth\r2,GAS,é\x85,FUEL,"
        ),
        1,
    ),
    3: (make_filing_archive(HEADER.strip()), 0),
    4: (make_filing_archive(f'{HEADER}{LINE},"{"x" * 200_000}"'), 1),
}
CLEAN_LINES = [
    (1, "0012", SOUTH_WELL_UWI, 202501, 10),
    (1, "0012", SOUTH_WELL_UWI, 202501, 10),
    (2, None, "é\x85", None, 2),
    (4, "0012", SOUTH_WELL_UWI, 202501, 10),
]
CORRUPT_ARCHIVES = {
    11: None,
    12: b"",
    13: b"<html>Not found</html>",
    14: make_filing_archive(HEADER + LINE)[:-40],
    15: make_zip((HEADER + LINE).encode()),
    16: make_zip(make_zip()),
    17: make_filing_archive(""),
    18: make_filing_archive(HEADER.replace("Volume", "Amount") + LINE),
    19: make_filing_archive(f"{HEADER}{LINE}\n{LINE},one,too many\n"),
    20: make_filing_archive(f'{HEADER}{LINE},"never closed\n{LINE}\n'),
}
ARCHIVES = [
    (archive_id, "2025-01", f"{archive_id}.zip", content)
    for archive_id, content in (
        {n: content for n, (content, _) in VALID_ARCHIVES.items()} | CORRUPT_ARCHIVES
    ).items()
]
LINE_COLUMNS = ["archive_id", "operator_id", "uwi", "date_key", "volume_brut"]


def test_loads_valid_archives_and_rejects_corrupt_archives(spark, land, output_dir):
    outside_window = [
        (30, "2026-07", "late.zip", VALID_ARCHIVES[1][0]),
        (31, "2025-1", "odd.zip", None),
    ]
    filings_df = ingest_filing_archives(
        spark, land(filing_archives=ARCHIVES + outside_window), output_dir
    )

    assert collect_sorted_rows(filings_df, *LINE_COLUMNS) == CLEAN_LINES
    rejected_df = Warehouse(spark, output_dir).read(REJECTED_ARCHIVES)
    assert collect_sorted_rows(rejected_df, "archive_id", "reason <> ''") == [
        (archive_id, True) for archive_id in CORRUPT_ARCHIVES
    ]


def test_manifest_lists_all_archives_and_missing_months(spark, land):
    manifest_df = archive_manifest(
        spark, land(filing_archives=ARCHIVES), run_date=date(2025, 3, 1)
    )

    absent = [
        (month, None, "absent", None, False)
        for month in MonthSpan.between(202302, 202412).labels()
    ]
    loaded = [
        ("2025-01", archive_id, "ok", count, False)
        for archive_id, (_, count) in VALID_ARCHIVES.items()
    ]
    failed = [
        ("2025-01", archive_id, "failed", None, True) for archive_id in CORRUPT_ARCHIVES
    ]
    columns = ["file_month", "archive_id", "status", "line_count", "reason IS NOT NULL"]
    assert collect_sorted_rows(manifest_df, *columns) == absent + loaded + failed


def test_nothing_is_written_if_no_archive_loads(spark, land, output_dir, caplog):
    corrupt_landing_dir = land(
        filing_archives=[
            archive for archive in ARCHIVES if archive[0] in CORRUPT_ARCHIVES
        ]
    )
    with caplog.at_level(logging.WARNING):
        assert ingest_filing_archives(spark, corrupt_landing_dir, output_dir).isEmpty()
    assert not Path(output_dir).exists()
    assert "No archive" in caplog.text
    assert all(
        f"Skipped archive {archive_id} of 2025-01" in caplog.text
        for archive_id in CORRUPT_ARCHIVES
    )


def test_text_after_closing_quote_is_appended_to_field(spark, land):
    padded_archive = make_filing_archive(
        f'{HEADER}2025-01,"0012" ,PROD,OIL,{SOUTH_WELL_UWI},10,"a remark" '
    )
    filings_df = ingest_filing_archives(
        spark, land(filing_archives=[(1, "2025-01", "padded.zip", padded_archive)])
    )
    assert collect_sorted_rows(filings_df, "operator_id", "volume_brut") == [
        ("0012 ", 10)
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_multi_chunk_archive_loads_atomically(
    spark, land, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    line_count = 10 * unzip.CHUNK_LINES + 7
    text = HEADER + f"{LINE}\n" * line_count
    archives = [
        (1, "2025-01", "whole.zip", make_filing_archive(text)),
        (2, "2025-01", "bad-end.zip", make_filing_archive(f"{text}{LINE},a,b\n")),
    ]
    filings_df = ingest_filing_archives(spark, land(filing_archives=archives))
    assert collect_sorted_rows(filings_df.groupBy("archive_id").count()) == [
        (1, line_count)
    ]


@pytest.fixture
def small_cells(spark):
    """Return a Spark session whose cell and binaryFile size limits equal the size of archive 2."""
    session = spark.newSession()
    for config_key in (MAX_CELL_SETTING, "spark.sql.sources.binaryFile.maxLength"):
        session.conf.set(config_key, len(VALID_ARCHIVES[2][0]))
    return session


def write_archives(landing_dir, archives):
    month_dir = landing_dir / "monthly_files" / "100% é 2025-01"
    month_dir.mkdir(parents=True, exist_ok=True)
    for _, _, name, content in archives:
        (month_dir / name).write_bytes(content or b"")
    return str(landing_dir)


def test_files_over_cell_size_limit_are_read_directly_by_tasks(small_cells, tmp_path):
    landing = Landing(small_cells, write_archives(tmp_path, ARCHIVES))
    register_lines = [f"well {n**3}" for n in range(300)]
    (tmp_path / "well_register.zip").write_bytes(
        make_zip("\n".join(register_lines).encode())
    )

    filings_df = ingest_filing_archives(small_cells, landing.root)
    assert Counter(collect_sorted_rows(filings_df, *LINE_COLUMNS[1:])) == Counter(
        line[1:] for line in CLEAN_LINES
    )
    assert landing.read(RAW_FILINGS).count() == 5
    assert collect_sorted_rows(landing.read(WELL_REGISTER)) == list(
        enumerate(register_lines, 1)
    )


def test_stream_ingests_downloaded_archives_of_any_size(
    small_cells, tmp_path, output_dir
):
    for batch in (ARCHIVES[1::2], ARCHIVES[::2]):
        filings_df = stream_ingest_archives(
            small_cells, write_archives(tmp_path, batch), output_dir
        )
    assert Counter(collect_sorted_rows(filings_df, *LINE_COLUMNS[1:])) == Counter(
        line[1:] for line in CLEAN_LINES
    )
    rejected_df = Warehouse(small_cells, output_dir).read_partitions(BAD_ARCHIVES)
    assert rejected_df.count() == sum(map(bool, CORRUPT_ARCHIVES.values()))


def receipt_of(content=None, location=None):
    archive = {
        "archive_id": 1,
        "file_month": "2025-01",
        "content": content,
        "location": location,
    }
    for batch in unzip.unpack_filings(
        [pa.RecordBatch.from_pylist([archive])], with_lines=True
    ):
        (last_row,) = batch[-1:].to_pylist()
    return last_row["status"], last_row["line_count"]


def make_incompressible_csv(line_count):
    rng = random.Random(0)
    return HEADER + "".join(
        f"{LINE},{rng.randbytes(500).hex()}\n" for _ in range(line_count)
    )


def test_archive_is_decompressed_once(monkeypatch):
    text = make_incompressible_csv(3000)
    read_sizes = []
    original_read = zipfile.ZipExtFile.read

    def spy_read(member, size=-1):
        read_sizes.append(len(data := original_read(member, size)))
        return data

    inner_zip = make_zip(text.encode())
    monkeypatch.setattr(zipfile.ZipExtFile, "read", spy_read)
    assert receipt_of(make_zip(inner_zip)) == ("ok", 3000)
    assert sum(read_sizes) == len(inner_zip) + len(text)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_peak_memory_is_bounded_for_archive_on_disk(tmp_path, monkeypatch, method):
    monkeypatch.setattr(unzip, "BLOCK_BYTES", 2**15)
    monkeypatch.setattr(unzip, "HELD_ZIP_BYTES", 2**15)
    monkeypatch.setattr(zipfile.ZipExtFile, "MAX_SEEK_READ", 2**15)
    with zipfile.ZipFile(path := tmp_path / "large.zip", "w", method) as outer_zip:
        outer_zip.writestr(
            "inner.zip", make_zip(make_incompressible_csv(10_000).encode(), b"a note")
        )
    tracemalloc.start()
    result, (_, peak_bytes) = (
        receipt_of(location=path.as_uri()),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert result == ("ok", 10_000) and peak_bytes < path.stat().st_size / 5


def test_unreadable_file_raises_storage_error_instead_of_rejecting_archive(tmp_path):
    with pytest.raises(unzip.StorageError, match="gone.zip"):
        receipt_of(location=(tmp_path / "gone.zip").as_uri())


def test_single_byte_corruption_always_yields_status_row():
    content, line_count = VALID_ARCHIVES[1]
    corrupted = (
        content[:offset] + bytes([byte ^ 0x55]) + content[offset + 1 :]
        for offset, byte in enumerate(content)
    )
    assert set(map(receipt_of, corrupted)) == {("ok", line_count), ("failed", None)}


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*'aé ,,"\r\n\0', '""', '"x,\ny"', "\r\n", "\n", "long" * 9]),
        max_size=25,
    ),
    st.integers(1, 80),
)
def test_records_match_stdlib_csv_reader_for_any_block_size(fragments, block_bytes):
    text = '\nVolume,"Product\nNote",ProductionMonth\n' + "".join(fragments)
    # Append a blank line as a sentinel: it parses as a separate empty record unless a quote is unclosed.
    _, _, *records, sentinel = csv.reader([*io.StringIO(text, newline=""), "\n"])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(unzip, "BLOCK_BYTES", block_bytes)
        batches = unzip.read_filing_csv(io.BytesIO(text.encode("iso-8859-1")))
        if sentinel or any(len(record) > 3 for record in records):
            pytest.raises(ValueError, list, batches)
        else:
            lines = [line for batch in batches for line in batch.to_pylist()]
            rows = ((line["volume"], line["production_month"]) for line in lines)
            padded_records = ([*record, "", ""] for record in records if record)
            assert Counter(rows) == Counter(
                (fields[0] or None, fields[2] or None) for fields in padded_records
            )


def test_streamed_archives_load_exactly_once_across_restarts(
    spark, tmp_path, output_dir
):
    for batch in (ARCHIVES[1::2], ARCHIVES[::2], []):
        landing_dir = basins.write(tmp_path / "landing", {"filing_archives": batch})
        filings_df = stream_ingest_archives(spark, landing_dir, output_dir)

    assert collect_sorted_rows(filings_df, *LINE_COLUMNS) == CLEAN_LINES
    rejected_df = Warehouse(spark, output_dir).read_partitions(BAD_ARCHIVES)
    assert collect_sorted_rows(rejected_df, "archive_id") == [
        (archive_id,) for archive_id in CORRUPT_ARCHIVES
    ]


def read_archive_reference(content):
    """Extract raw filing rows from an archive using a minimal reference implementation."""
    try:
        for _ in range(2):
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(archive.namelist()[0])
    except zipfile.BadZipFile:
        return []
    records = list(
        csv.DictReader(io.StringIO(content.decode("iso-8859-1"), newline=""))
    )
    if any(
        None in record or not {"Volume", "ProductionMonth"} <= set(record)
        for record in records
    ):
        return []
    return [
        (*(record.get(name) or None for name in unzip.CSV_COLUMNS), "")
        for record in records
    ]


@pytest.mark.parametrize("job", [ingest_filing_archives, stream_ingest_archives])
def test_sample_archive_ingestion_matches_reference_implementation(
    spark, sample_dir, tmp_path, job
):
    window_months = MonthSpan.window(DEFAULT_RUN_DATE).labels()
    rows = [
        row
        for archive in pq.read_table(
            f"{sample_dir}/filing_archives.parquet"
        ).to_pylist()
        if job is stream_ingest_archives or archive["file_month"] in window_months
        for row in read_archive_reference(archive["content"])
    ]
    expected = run_reference_sql(
        basins.write(tmp_path, {"filings": rows}), "ingest_filings"
    )
    assert expected.num_rows > 0
    assert_same_rows(job(spark, sample_dir).drop("archive_id"), expected)
