"""Batch and streaming access to the landing zone.

Each input is a Parquet file or directory named `<table>.parquet`. Downloaded sources may instead
be stored in their original format, under the names in `DOWNLOADS`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wellstar import tables
from wellstar.errors import MissingInputError
from wellstar.operators.rows import content_digest
from wellstar.sources import archives, feeds, register
from wellstar.storage import files
from wellstar.tables import Table

# Cap the micro-batch size so that an interruption during a backlog loses at most one batch of work.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": 2**40}

SOURCE_FILE = "source_file"


class Download(NamedTuple):
    file_name: str
    scan: Callable[[SparkSession, str], DataFrame]


def _downloaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    return archives.raw_lines(archives.scan_archive_files(spark, folder))


def _scan_filing_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.RAW_FILINGS.project(_downloaded_lines(spark, folder))


DOWNLOADS = {
    tables.RAW_FILINGS: Download("monthly_files", _scan_filing_files),
    tables.FILING_ARCHIVES: Download("monthly_files", archives.scan_archive_files),
    tables.WELL_REGISTER: Download("well_register.zip", archives.scan_zipped_register),
    tables.OPERATOR_CODES: Download(
        "operator_codes.csv",
        partial(register.scan_code_file, code="BACode", name="BAName"),
    ),
    tables.FIELD_CODES: Download(
        "field_codes.csv",
        partial(register.scan_code_file, code="FieldCode", name="FieldName"),
    ),
    tables.PRICE_FEEDS: Download("price_feeds", feeds.scan_response_files),
}


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the input path for `table`. Raises `MissingInputError` if it does not exist."""
        names = [f"{table.name}.parquet"]
        if table in DOWNLOADS:
            names.append(DOWNLOADS[table].file_name)
        for name in names:
            if files.exists(self.spark, f"{self.root}/{name}"):
                return f"{self.root}/{name}"
        raise MissingInputError(f"{self.root} holds no {' or '.join(names)}.")

    def read(self, table: Table) -> DataFrame:
        path = self.path(table)
        if path.endswith(".parquet"):
            return self.spark.read.schema(table.ddl).parquet(path)
        raw_df = DOWNLOADS[table].scan(self.spark, path)
        return raw_df.toDF(*table.columns, *raw_df.columns[len(table.columns) :])

    def read_if_landed(self, table: Table) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the input is missing."""
        try:
            return self.read(table)
        except MissingInputError:
            return table.empty(self.spark)

    def filings_by_file(self) -> DataFrame:
        """Read the raw filings with a `SOURCE_FILE` column identifying each row's input file."""
        path = self.path(tables.RAW_FILINGS)
        if path.endswith(".parquet"):
            filings_df = self.read(tables.RAW_FILINGS)
            source_expr = "_metadata.file_path"
        else:
            filings_df = _downloaded_lines(self.spark, path)
            source_expr = "string(archive_id)"
        return filings_df.selectExpr(
            *tables.RAW_FILINGS.columns, f"{source_expr} AS {SOURCE_FILE}"
        )

    def fingerprint(self, *inputs: Table) -> str:
        """Return a digest of the path, length and modification time of every file in `inputs`."""
        files_df = self.spark.read.load(
            list(map(self.path, inputs)), "binaryFile", recursiveFileLookup=True
        )
        return str(
            files_df.selectExpr(
                content_digest(["path", "length", "modificationTime"])
            ).first()[0]
        )

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over an input's Parquet files or the downloaded archives."""
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else DEFAULT_BATCH_LIMIT
        )
        # By default Spark ignores files a week older than the newest. Raise maxFileAge to keep late arrivals.
        reader = self.spark.readStream.options(maxFileAge="36500d", **limit)
        path = self.path(table)
        if path.endswith(".parquet"):
            # Use a glob so the path can be either a single file or a directory.
            return reader.schema(table.ddl).parquet(
                f"{self.root}/{{{table.name}.parquet}}"
            )
        if table == tables.FILING_ARCHIVES:
            return archives.archive_files(reader, path)
        raise MissingInputError(f"A stream needs {table.name}.parquet in {self.root}.")
