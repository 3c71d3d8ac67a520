"""Read and write Parquet bucketed by well ID, so joins and aggregations can avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so each directory is temporarily registered as an
external table for the read or write. Other readers see plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wellstar.functions.sql import literal
from wellstar.storage import files


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    table_name = f"wellstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    spark: SparkSession, writer: DataFrameWriter, path: str, num_buckets: int
) -> None:
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, "uwi").saveAsTable(
            table_name, "parquet", path=files.qualify_path(spark, path)
        )


def scan_bucketed(
    spark: SparkSession, ddl: str, path: str, num_buckets: int
) -> DataFrame:
    """Read a directory as a bucketed table. Every file scanned must have been written with `num_buckets`."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({ddl}) USING parquet CLUSTERED BY (uwi) INTO {num_buckets:d} BUCKETS
            LOCATION {literal(files.qualify_path(spark, path))}"""
        )
        return spark.table(table_name)
