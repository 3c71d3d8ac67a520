"""The output warehouse: one Parquet table per subdirectory, with optional CSV copies."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wellstar.errors import MissingInputError
from wellstar.functions.sql import literal
from wellstar.storage import files
from wellstar.storage.buckets import scan_bucketed, write_bucketed
from wellstar.storage.revisions import Revision
from wellstar.storage.scratch import new_folder
from wellstar.tables import PARQUET_CODEC, Table

log = logging.getLogger(__name__)

# Set explicitly because `Warehouse` relies on these options regardless of cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Standard CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new one in the shared checkpoint directory."""
        if not root:
            root = new_folder(spark, "warehouse")
            log.info("No output folder was given; writing to %s.", root)
        return cls(spark, root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def csv_path(self, table: Table) -> str:
        return f"{self.root}/csv/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether `write` completed. Spark only creates the `_SUCCESS` marker on commit."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: Table, by_well: bool = False) -> DataFrame:
        """Read a table saved by `write`, raising `MissingInputError` if it is missing or incomplete.

        With `by_well`, use a bucketed scan if the table is bucketed.
        """
        if not self.has(table):
            raise MissingInputError(
                f"Table {table.name} is missing or unfinished in {self.root}."
            )
        if by_well and (
            buckets := files.read_json(self.spark, self._layout_file(table)).get(
                "buckets"
            )
        ):
            return table.project(
                scan_bucketed(self.spark, table.ddl, self.path(table), buckets)
            )
        return self._scan(table)

    def read_partitions(self, table: Table) -> DataFrame:
        """Read a table written incrementally in batches or revisions. It is empty until the first write."""
        if table.log:
            return self.revise(table).read(table)
        if files.exists(self.spark, self.path(table)):
            return self._scan(table)
        return table.empty(self.spark)

    def revise(self, table: Table) -> Revision:
        """Start a revision from the last commit of `table` and the tables that share its commit log."""
        return Revision(self.spark, self.root, table.log)

    def write(
        self,
        table: Table,
        rows: DataFrame,
        csv_copy: bool = False,
        csv_compression: str = "none",
        buckets: int | None = None,
    ) -> DataFrame:
        """Overwrite the entire table and return a DataFrame over the written files.

        Set `buckets` to write rows already partitioned by well ID with that bucket count, without a shuffle.
        """
        if buckets:
            write_bucketed(
                self.spark,
                self._writer(table, rows, rebalance=False),
                self.path(table),
                buckets,
            )
            files.write_json(self.spark, self._layout_file(table), {"buckets": buckets})
        else:
            self._writer(table, rows).parquet(self.path(table))
        stored_df = self._scan(table)
        if csv_copy:
            csv_writer = stored_df.write.mode("overwrite").options(
                **CSV_DIALECT, compression=csv_compression
            )
            csv_writer.csv(self.csv_path(table))
        return stored_df

    def write_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: writing the same `batch_id` again overwrites that batch."""
        self._writer(table, rows).parquet(f"{self.path(table)}/batch_id={batch_id}")

    def declare(self, table: Table, name: str) -> None:
        """Register `table` in the catalog as the external table `name`. Dropping it leaves the files intact."""
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        location = literal(files.qualify_path(self.spark, self.path(table)))
        self.spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({table.ddl})
            USING parquet {partition_clause} LOCATION {location}""")

    def _layout_file(self, table: Table) -> str:
        """Return the bucketing metadata path. It is inside the table directory, so an overwrite deletes it."""
        return f"{self.path(table)}/_layout.json"

    def _scan(self, table: Table) -> DataFrame:
        return table.project(
            self.spark.read.schema(table.ddl).parquet(self.path(table))
        )

    @staticmethod
    def _writer(
        table: Table, rows: DataFrame, rebalance: bool = True
    ) -> DataFrameWriter:
        rows = table.project(rows)
        if table.partition_by is None:
            writer = rows.write
        else:
            # Rebalancing produces few files per partition while splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", table.partition_by) if rebalance else rows
            writer = rows.write.partitionBy(table.partition_by)
        return writer.mode("overwrite").options(
            **WRITE_OPTIONS, compression=PARQUET_CODEC
        )
