"""Versioned Parquet tables with atomic partition overwrites.

Each physical partition (`part`) alternates between two directories. A revision overwrites the inactive
one, then records it as current in a small commit log. This lets a job read the old rows while writing
the new ones, commit several tables together, and fail without exposing partial writes to readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from wellstar.storage import files
from wellstar.storage.buckets import scan_bucketed, write_bucketed
from wellstar.tables import PARQUET_CODEC, Table


class Revision:
    """A pending revision of the tables in `root` that share a commit `log`, based on the last commit.

    `notes` holds job metadata that must be committed with the data, such as the inputs already processed.
    """

    def __init__(self, spark: SparkSession, root: str, log: str) -> None:
        self._spark, self._root = spark, root
        # The log also alternates between two files, so a torn write leaves the previous commit intact.
        self._log_files = [f"{root}/_logs/{log}-{slot}.json" for slot in (0, 1)]
        log_entries = (files.read_json(spark, path) for path in self._log_files)
        last_commit = max(log_entries, key=lambda entry: entry.get("number", 0))
        self.number: int = last_commit.get("number", 0) + 1
        self.notes: dict[str, Any] = last_commit.get("notes", {})
        self._parts: dict[str, dict[str, dict[str, Any]]] = last_commit.get(
            "tables", {}
        )
        self._written: set[str] = set()

    def sizes(self, table: Table) -> dict[str, int]:
        """Return the row count of each partition. Partitions are never empty."""
        return {
            key: part["rows"] for key, part in self._parts.get(table.name, {}).items()
        }

    def size(self, table: Table, keys: Iterable[object] | None = None) -> int:
        """Return the total row count of the partitions in `keys`, or of the whole table by default."""
        row_counts = self.sizes(table)
        return sum(
            row_counts.get(str(key), 0)
            for key in (row_counts if keys is None else keys)
        )

    def read(
        self, table: Table, keys: Iterable[object] | None = None, by_well: bool = False
    ) -> DataFrame:
        """Read the table as of this revision, optionally pruned to the existing partitions in `keys`.

        With `by_well`, use a bucketed scan if all selected partitions have the same bucket count.
        """
        parts = self._parts.get(table.name, {})
        selected_parts = [
            parts[key]
            for key in map(str, parts if keys is None else keys)
            if key in parts
        ]
        if not selected_parts:
            return table.empty(self._spark)
        buckets, *other_bucket_counts = {part.get("buckets") for part in selected_parts}
        df = self._scan(table, buckets if by_well and not other_bucket_counts else None)
        return table.project(
            df.filter(col("part").isin([part["folder"] for part in selected_parts]))
        )

    def write(
        self,
        table: Table,
        rows: DataFrame,
        key: Column,
        keys_to_replace: Iterable[object] = (),
        rebalance: bool = True,
        buckets: int | None = None,
    ) -> None:
        """Partition `rows` by `key`, overwrite those partitions, and drop any others in `keys_to_replace`.

        Rebalancing produces few files per partition while splitting large partitions across tasks. That
        shuffle is unnecessary if the rows are already evenly distributed. It is skipped when `buckets`
        is set, in which case rows already partitioned by well ID are written with that bucket count.
        """
        if table.name in self._written:
            raise RuntimeError(f"A revision can write {table.name} only once.")
        self._written.add(table.name)
        parts = self._parts.setdefault(table.name, {})
        attempt_id = uuid.uuid4().hex
        key = key.cast("string")
        slot_zero_keys = [
            part_key
            for part_key, part in parts.items()
            if part["folder"].endswith("@0")
        ]
        target_folder = concat(
            key, when(key.isin(slot_zero_keys), "@1").otherwise("@0")
        )
        rows = rows.select(*table.columns, target_folder.alias("part"))
        writer = (
            (rows.hint("rebalance", "part") if rebalance and not buckets else rows)
            .withColumn("attempt", lit(attempt_id))
            .write.partitionBy("part")
            .options(partitionOverwriteMode="dynamic", compression=PARQUET_CODEC)
            .mode("overwrite")
        )
        if buckets:
            write_bucketed(self._spark, writer, self._path(table), buckets)
        else:
            writer.parquet(self._path(table))
        self.drop(table, keys_to_replace)
        for folder, row_count in (
            self._scan(table)
            .filter(col("attempt") == attempt_id)
            .groupBy("part")
            .count()
            .collect()
        ):
            parts[folder.rpartition("@")[0]] = {
                "folder": folder,
                "rows": row_count,
                "buckets": buckets,
            }

    def drop(self, table: Table, keys: Iterable[object]) -> None:
        """Drop partitions, leaving their files to the storage retention policy. Any `write` must come first."""
        self._written.add(table.name)
        for key in list(keys):
            self._parts.get(table.name, {}).pop(str(key), None)

    def commit(self) -> None:
        entry = {"number": self.number, "notes": self.notes, "tables": self._parts}
        files.write_json(self._spark, self._log_files[self.number % 2], entry)

    def _path(self, table: Table) -> str:
        return f"{self._root}/{table.name}"

    def _scan(self, table: Table, buckets: int | None = None) -> DataFrame:
        schema = f"{table.ddl}, attempt string, part string"
        if buckets:
            return scan_bucketed(self._spark, schema, self._path(table), buckets)
        return self._spark.read.schema(schema).parquet(self._path(table))
