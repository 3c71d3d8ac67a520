"""Readers for the monthly filing archives and the zipped well register.

Zip files are not splittable, so each is decompressed by a single task. Spark normally passes the content
as a binary column value. Larger files are opened directly by the task, so there is no file size limit.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from wellstar.functions.sql import literals, aliased_columns, is_in
from wellstar.model.filings import convert_to_boe, normalize_filings, with_failed_rule
from wellstar.operators.rows import append
from wellstar.operators.skew import size_aware_join
from wellstar.periods import MonthSpan
from wellstar.sources import unzip
from wellstar.storage.scratch import materialize
from wellstar.tables import ARCHIVED_FILINGS, WELL_REGISTER

# Pickle by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(unzip)

# Session setting for the maximum file size loaded into a binary column. If Arrow cannot access the
# filesystem, increase it up to Spark's 2 GB limit.
MAX_CELL_SETTING = "spark.wellstar.zip.maxCellBytes"
MAX_CELL_BYTES = 128 * 2**20

_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def _read_zip_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Return each zip's `path` and `content`. Oversized files are not read and get a `location` instead."""
    files_df = reader.load(
        path, "binaryFile", _FILE_DDL, pathGlobFilter="*.zip", recursiveFileLookup=True
    )
    within_limit = col("length") <= int(
        files_df.sparkSession.conf.get(MAX_CELL_SETTING, str(MAX_CELL_BYTES))
    )
    oversized_df = files_df.where(~within_limit).selectExpr(
        "path", "_metadata.file_path AS location"
    )
    return append(
        [files_df.where(within_limit).select("path", "content"), oversized_df]
    )


def archive_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read downloaded zip files as archive rows. `file_month` is the last YYYY-MM in the file path.

    Spark skips zero-byte files, so an empty download is treated as missing.
    """
    month_expr = "regexp_extract(path, '.*([0-9]{4}-[0-9]{2})')"
    key_columns = aliased_columns(
        archive_id="xxhash64(path)", file_month=month_expr, file_name="path"
    )
    return _read_zip_files(reader, folder).select(*key_columns, "content", "location")


def scan_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return archive_files(spark.read, folder)


def scan_zipped_register(spark: SparkSession, path: str) -> DataFrame:
    """Read a zipped Latin-1 text file as numbered lines, rebalanced across partitions before parsing."""
    zip_df = _read_zip_files(spark.read, path).select("content", "location")
    return zip_df.mapInArrow(unzip.unpack_text, WELL_REGISTER.ddl).hint("rebalance")


def select_month_window(df: DataFrame, window: MonthSpan) -> DataFrame:
    """Keep archives or records whose `file_month` is in `window`. The filter is pushed down to the scan."""
    return df.where(is_in("file_month", window.labels()))


def unpack_archives(archives_df: DataFrame, with_lines: bool = True) -> DataFrame:
    """Unzip and parse all archives in a single pass. An invalid archive does not fail the others.

    Pass the result to `archive_statuses`, or materialize it and pass it to `archive_lines`.
    """
    location_expr = (
        "location" if "location" in archives_df.columns else "string(NULL) AS location"
    )
    archives_df = archives_df.selectExpr(
        "archive_id", "file_month", "content", location_expr
    )
    parallelism = archives_df.sparkSession.sparkContext.defaultParallelism
    if archives_df.rdd.getNumPartitions() < parallelism:
        # Input splits are sized by compressed bytes, which underestimates the cost of unpacking.
        archives_df = archives_df.repartition(parallelism)
    unpack = partial(unzip.unpack_filings, with_lines=with_lines)
    return archives_df.mapInArrow(unpack, from_arrow_schema(unzip.UNPACKED_SCHEMA))


def archive_statuses(unpacked_df: DataFrame) -> DataFrame:
    """Return one status row per archive: 'ok' with a record count, or 'failed' with a reason."""
    return unpacked_df.where("status IS NOT NULL").selectExpr(
        "file_month", "archive_id", "status", "line_count", "reason"
    )


def rejected_archives(statuses_df: DataFrame) -> DataFrame:
    """Return the status rows of failed archives, rebalanced to avoid writing one small file per task."""
    return statuses_df.where("status = 'failed'").hint("rebalance")


def archive_lines(materialized_df: DataFrame) -> DataFrame:
    """Return records from fully loaded archives, discarding partial output from failed ones."""
    failed_df = materialized_df.where("status = 'failed'").select("archive_id")
    records_df = materialized_df.where("status IS NULL").drop(
        "status", "line_count", "reason"
    )
    return size_aware_join(records_df, failed_df, ["archive_id"], "left_anti")


def raw_lines(archives_df: DataFrame) -> DataFrame:
    """Unpack archives once into the shared checkpoint directory and return their raw filing records."""
    return archive_lines(materialize(unpack_archives(archives_df), "unpacked"))


def load_archives(archives_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unpack archives once into the shared checkpoint directory and return cleaned records and statuses."""
    validated_df = with_failed_rule(normalize_filings(unpack_archives(archives_df)))
    cleaned_df = convert_to_boe(
        validated_df.where("failed_rule IS NULL OR status IS NOT NULL")
    )
    materialized_df = materialize(
        cleaned_df.select(
            *ARCHIVED_FILINGS.columns, "file_month", "status", "line_count", "reason"
        ),
        "archives",
    )
    return ARCHIVED_FILINGS.project(archive_lines(materialized_df)), archive_statuses(
        materialized_df
    )


def manifest(archives_df: DataFrame, window: MonthSpan) -> DataFrame:
    """Return the status of each archive in `window`, plus an 'absent' row per month with no archive."""
    in_window_df = select_month_window(archives_df, window)
    months_df = archives_df.sparkSession.sql(
        f"SELECT explode(array({literals(window.labels())})) AS file_month, 'absent' AS status"
    )
    absent_df = months_df.join(
        in_window_df.select("file_month").distinct(), "file_month", "left_anti"
    )
    statuses_df = archive_statuses(unpack_archives(in_window_df, with_lines=False))
    return statuses_df.unionByName(absent_df, allowMissingColumns=True)
