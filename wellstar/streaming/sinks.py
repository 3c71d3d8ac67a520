"""Exactly-once upserts from a stream into Parquet tables.

Late data must never be dropped, so a watermark could never evict a key and a state store would grow
into a second copy of the table. The table itself therefore holds the state: a snapshot plus one
Parquet delta per subsequent batch, merged by key on read. Every `COMPACTION_INTERVAL` batches, the
deltas are compacted into the snapshots of the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wellstar.storage.revisions import Revision
from wellstar.storage.scratch import materialize, short_lived
from wellstar.storage.warehouse import Warehouse
from wellstar.tables import Table

COMPACTION_INTERVAL = 4

# Sequence number of the snapshot in part names (`<partition>_<number>`). Deltas are numbered after it.
_SNAPSHOT = 0


def process_available(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all input for `table` that has arrived since the last run.

    The checkpoint is stored in the warehouse, so the next call resumes from it. Micro-batches are read
    without column pruning, so `stream_df` should contain only the columns that `handle_batch` uses.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            handle_batch(batch_df, batch_id)

    (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{table.name}")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def process_available_in_revisions(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    apply_batch: Callable[[Revision, DataFrame], None],
) -> None:
    """Commit one revision of `table` per micro-batch, skipping a replay of the last committed batch."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = warehouse.revise(table)
        last_batch_id = revision.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{table.name} holds batch {last_batch_id}, but its checkpoint is at {batch_id}."
            )
        if batch_id > last_batch_id:
            revision.notes["batch_id"] = batch_id
            apply_batch(revision, batch_df)
            revision.commit()

    process_available(stream_df, warehouse, table, commit_batch)


@dataclass(frozen=True)
class Upsert:
    """A merge-on-read table that supports upserts by key."""

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    """Merges existing rows and changes into one row per key. Must be associative."""
    partition: str = "'all'"
    """Low-cardinality partition expression over the key columns."""
    listed: str = "true"
    """SQL predicate applied on read. Filtered rows are retained only for merging with later changes."""

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Read the table as of its last committed batch."""
        return self.read(warehouse.revise(self.table))

    def read(
        self, revision: Revision, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) as of `revision`. Only those with deltas are shuffled."""
        parts = self._parts(revision)
        selected_partitions = (
            {part.partition for part in parts}
            if partitions is None
            else set(partitions)
        )
        delta_partitions = selected_partitions & {
            part.partition for part in parts if part.number != _SNAPSHOT
        }
        compacted_df = revision.read(
            self.table, _part_names(parts, selected_partitions - delta_partitions)
        )
        merged_df = self.combine(
            revision.read(self.table, _part_names(parts, delta_partitions))
        )
        return compacted_df.unionByName(merged_df).filter(self.listed)

    def apply(self, revision: Revision, changes: DataFrame) -> DataFrame:
        """Upsert `changes`, which must have the table's columns, and return them merged by key and materialized."""
        changes = self.combine(self.table.project(changes))
        parts = self._parts(revision)
        sequence_number = max((part.number + 1 for part in parts), default=_SNAPSHOT)
        if sequence_number < COMPACTION_INTERVAL:
            revision.write(self.table, changes, self._part_name(sequence_number))
            written_parts = [
                part.name
                for part in self._parts(revision)
                if part.number == sequence_number
            ]
            return revision.read(self.table, written_parts)

        changes = materialize(changes, "changes")
        changed_partitions = changes.selectExpr(
            f"collect_set(string({self.partition}))"
        ).first()[0]
        parts_to_compact = _part_names(
            parts,
            {
                *changed_partitions,
                *(part.partition for part in parts if part.number != _SNAPSHOT),
            },
        )
        snapshot = self.combine(
            changes.unionByName(revision.read(self.table, parts_to_compact))
        )
        revision.write(
            self.table, snapshot, self._part_name(_SNAPSHOT), parts_to_compact
        )
        return changes

    def _part_name(self, sequence_number: int) -> Column:
        return expr(f"concat(string({self.partition}), '_{sequence_number}')")

    def _parts(self, revision: Revision) -> list[_Part]:
        parsed_names = {
            name: name.rpartition("_") for name in revision.sizes(self.table)
        }
        return [
            _Part(name, partition, int(number))
            for name, (partition, _, number) in parsed_names.items()
        ]


class _Part(NamedTuple):
    name: str
    partition: str
    number: int


def _part_names(parts: list[_Part], partitions: Collection[str]) -> list[str]:
    return [part.name for part in parts if part.partition in partitions]
