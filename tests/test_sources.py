"""Tests for reading raw source files and writing tables."""

import csv
import json
import io
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import basins
from tests.basins import make_filing, make_gas_payload, make_oil_payload
from tests.comparison import assert_same_rows, run_reference_sql, collect_sorted_rows
from wellstar.errors import MissingInputError
from wellstar.jobs import JOBS
from wellstar.plans.ingest import ingest_filings, read_price_feeds
from wellstar.sources.unzip import CSV_COLUMNS
from wellstar.storage.scratch import materialize, new_folder
from wellstar.storage.warehouse import Warehouse
from wellstar.tables import CLEAN_FILINGS, Table


def make_csv_text(header, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue()


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    """Write the example inputs in their published source formats and return the directory."""
    download_dir = tmp_path_factory.mktemp("downloads")
    tables = basins.make_example_inputs()
    register_text = "\r\n".join(line for _, line in tables.pop("well_register"))
    operators = [
        ("A001", "Renamed Since"),
        *(row[1:] for row in tables.pop("operator_codes")),
    ]
    fields = [row[1:] for row in tables.pop("field_codes")]
    volumes_csv = make_csv_text(
        CSV_COLUMNS, [row[:-1] for row in tables.pop("filings")]
    )
    files = {
        "monthly_files/2025-04/volumes.zip": basins.make_filing_archive(volumes_csv),
        "well_register.zip": basins.make_zip(
            f"Côté\r\n{register_text}".encode("iso-8859-1")
        ),
        "operator_codes.csv": make_csv_text(["BACode", "BAName"], operators).encode(),
        "field_codes.csv": make_csv_text(["FieldCode", "FieldName"], fields).encode(),
    }
    for response_no, feed, body in tables.pop("price_feeds"):
        files[f"price_feeds/{feed}/{response_no}.json"] = body.encode()
    for relative_path, content in files.items():
        (download_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (download_dir / relative_path).write_bytes(content)
    return basins.write(download_dir, tables)


@pytest.mark.parametrize(
    "job", ["ingest_filings", "ingest_well_register", "ingest_prices"]
)
def test_raw_downloads_match_parquet_inputs(spark, downloads, example_dir, job):
    assert_same_rows(JOBS[job](spark, downloads), run_reference_sql(example_dir, job))


def test_archive_month_is_parsed_from_path(spark, downloads):
    present_df = JOBS["archive_manifest"](spark, downloads).filter("status <> 'absent'")
    assert collect_sorted_rows(present_df, "file_month", "status", "line_count") == [
        ("2025-04", "ok", 10)
    ]


def test_malformed_price_responses_are_dropped(spark, land):
    valid_body = make_oil_payload(("2025-01", " wcs\xa0", "61.5"))
    malformed = [
        f"{valid_body} and more",
        valid_body[:-1],
        valid_body[1:-1],
        valid_body.replace('"', "'"),
        "",
        "null",
    ]
    malformed += [
        f"{valid_body},{valid_body}",
        f"{valid_body}] <html>502",
        json.dumps([valid_body[1:-1]]),
        json.dumps(valid_body),
    ]
    responses = [
        (response_no, "oil", body)
        for response_no, body in enumerate([valid_body, *malformed])
    ]
    fx_body = basins.make_fx_payload(("2025-01-02", "1.4"))
    responses += [(50, "fx", f"{fx_body},{fx_body}"), (51, "fx", f"[{fx_body}]")]
    observations_df = read_price_feeds(spark, land(price_feeds=responses))
    assert collect_sorted_rows(
        observations_df, "response_no", "series", "obs_value"
    ) == [(0, "WCS", 61.5)]


def test_non_object_json_entries_are_skipped_without_renumbering(spark, land):
    entry = {"Date": "2025-01-01", "Type": 'heavy "sour"', "Value": 50}
    body = json.dumps([json.dumps(entry), [entry], None, 7, entry])
    observations_df = read_price_feeds(
        spark, land(price_feeds=[(1, "oil", f" {body}\n")])
    )
    assert collect_sorted_rows(observations_df, "entry_no", "series") == [
        (4, 'HEAVY "SOUR"')
    ]


@pytest.mark.parametrize("job", ["read_price_feeds", "ingest_prices", "profile_prices"])
def test_unexpected_gas_price_unit_fails_job(spark, land, job):
    responses = basins.make_example_inputs()["price_feeds"]
    responses.append((9, "gas", make_gas_payload(("2015-01", 3.0), unit="$/Mcf")))
    with pytest.raises(Exception, match=r"Response 9 prices gas in \$/Mcf"):
        JOBS[job](spark, land(price_feeds=responses)).collect()


def test_csv_export_preserves_whitespace_quotes_and_accents(spark, land, output_dir):
    special_char_uwi = ' "é", x '
    ingest_filings(
        spark,
        land(filings=[make_filing(special_char_uwi, "2025-01", "OIL", 1)]),
        output_dir,
    )

    (csv_file,) = Path(Warehouse(spark, output_dir).csv_path(CLEAN_FILINGS)).glob(
        "*.csv"
    )
    (record,) = csv.DictReader(csv_file.read_text(encoding="utf-8").splitlines())
    assert list(record) == CLEAN_FILINGS.columns
    assert (record["uwi"], record["date"], record["volume_boe"]) == (
        special_char_uwi,
        "2025-01-01",
        "6.29",
    )


def test_table_is_unreadable_after_failed_write(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    table = Table("numbers", "id bigint")
    warehouse.write(table, spark.range(3))
    with pytest.raises(Exception, match="lost"):
        warehouse.write(
            table,
            spark.range(3).selectExpr("IF(id < 2, id, raise_error('lost')) AS id"),
        )
    with pytest.raises(MissingInputError):
        warehouse.read(table)


def test_full_write_removes_stale_partitions_despite_dynamic_overwrite_mode(
    spark, output_dir, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse = Warehouse(spark, output_dir)
    table = Table("numbers", "id bigint, part bigint", "part")
    warehouse.write(table, spark.range(3).selectExpr("id", "id AS part"))
    assert collect_sorted_rows(
        warehouse.write(table, spark.range(1).selectExpr("id", "id AS part"))
    ) == [(0, 0)]


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "numbers")
