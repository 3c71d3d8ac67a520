"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018): keys are
assigned one at a time, each to the first shard clockwise that has spare capacity.

The algorithm is sequential but allows any insertion order. Keys are hashed into batches (waves) and
ordered by ring position within each. Keys with the same wave and ring arc form a cell. They are
consecutive and share a probe sequence, so their count alone determines how many go to each shard.
Spark counts the rows per cell, the ring is traversed once per cell, and each row's shard and slot are
derived from its rank within its cell. The counts and the broadcast assignment plan have at most
`shards * (virtual_nodes * WAVES + 1) + WAVES` rows for any input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from wellstar.functions.sql import column_map, lookup
from wellstar.llm.frames import (
    filter_by_row_keys,
    stash_columns,
    get_stashed_name,
    restore_columns,
)
from wellstar.operators.ranking import number_rows
from wellstar.storage.scratch import materialize

VIRTUAL_NODES = 256
WAVES = 8

# Limits the broadcast plan to about a million rows. Large shard counts need fewer virtual nodes.
MAX_RING_NODES = 2**17

# A cell is hot if it exceeds both thresholds, so there are always fewer than a thousand hot cells.
HOT_CELL_ROWS = 10_000
HOT_CELL_SHARE = 0.001

_PLAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["cell", "first_rank", "rows", "shard", "first_slot", "hops"], pa.int64()
    )
)


def build_hash_ring(
    shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted virtual node positions and their shards. Adding a shard never moves existing nodes."""
    names = (
        f"shard {shard} node {node}"
        for shard in range(shards)
        for node in range(virtual_nodes)
    )
    positions = np.array(
        [xxhash.xxh64_intdigest(name.encode()) for name in names], np.uint64
    ).view(np.int64)
    order = np.argsort(positions, kind="stable")
    return positions[order], order // virtual_nodes


def assign_shards(
    docs: DataFrame,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `shard`, a contiguous zero-based `slot` within it, and `hops`, the number of full nodes skipped.

    Each shard is capped at `1 + slack` times the mean row count, rounded up; with no slack, shard sizes
    differ by at most one. More slack means fewer hops, and fewer reassignments when shards are added.

    The shard key is `doc_id`, or the text if the id is null, plus any `further_keys` such as an epoch.
    Rows with the same key are assigned consecutively, ordered by text hash, and overflow like any other
    rows. Load is measured in rows, whether the text is null, empty or long. Empty input returns no rows.
    The added columns overwrite existing columns of the same name.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "A ring needs a shard, a node per shard and a slack that is not negative."
        )
    if shards * virtual_nodes > MAX_RING_NODES:
        raise ValueError(
            f"A ring holds at most {MAX_RING_NODES} nodes; use fewer virtual nodes."
        )
    positions, node_shards = build_hash_ring(shards, virtual_nodes)
    # Keys past the last node wrap around to the first, but are assigned at the end of the wave.
    n_arcs = len(positions) + 1

    @arrow_udf("bigint")
    def find_arc_udf(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(positions, keys.to_numpy()))

    def with_cell(rows: DataFrame, hash_expr: str) -> DataFrame:
        cell = expr(f"pmod(position, {WAVES})") * n_arcs + find_arc_udf("position")
        # `cell` is never null, but without the coalesce Spark recomputes it for the join key's null filter.
        return rows.withColumns(column_map(position=hash_expr)).withColumn(
            "cell", coalesce(cell, lit(0))
        )

    rows = stash_columns(docs, "doc_id", "text", *further_keys).withColumns(
        column_map(text_hash="xxhash64(text)")
    )
    hash_by_id, hash_by_text = (
        f"xxhash64({', '.join([key, *further_keys])})"
        for key in ("bigint(doc_id)", "text")
    )
    # Count rows with and without an id separately, so the count only reads `text` where the id is null.
    row_cells = with_cell(rows.filter("doc_id IS NOT NULL"), hash_by_id).unionByName(
        with_cell(rows.filter("doc_id IS NULL"), hash_by_text)
    )
    counts = dict(
        zip(
            *row_cells.groupBy("cell")
            .count()
            .toArrow()
            .sort_by("cell")
            .to_pydict()
            .values()
        )
    )
    allocations = _assign_cells_to_shards(
        counts,
        node_shards.tolist(),
        _shard_capacities(sum(counts.values()), shards, slack),
    )
    plan = pa.Table.from_pylist(
        [dict(zip(_PLAN_SCHEMA.names, allocation)) for allocation in allocations],
        _PLAN_SCHEMA,
    )

    assigned = (
        _with_rank(
            with_cell(rows, f"IF(doc_id IS NULL, {hash_by_text}, {hash_by_id})"), counts
        )
        .join(broadcast(docs.sparkSession.createDataFrame(plan)), "cell")
        .filter("rank >= first_rank AND rank < first_rank + rows")
        .withColumns(
            column_map(
                shard="int(shard)",
                slot="first_slot + rank - first_rank",
                hops="int(hops)",
            )
        )
    )
    return restore_columns(assigned, docs, "shard", "slot", "hops")


def number_duplicates(docs: DataFrame) -> DataFrame:
    """Add `epoch`, a zero-based row number within each key, ordered by descending text length.

    Pass `epoch` in `further_keys` to spread the copies of a mixed document around the ring. The key is
    the same as in `assign_shards`. Keys with more than `HOT_CELL_ROWS` rows skip the window to avoid
    skew: all their rows get epoch 0, and `assign_shards` distributes them across tasks like any hot key.
    """
    key_expr = "struct(bigint(doc_id) AS doc_id, IF(doc_id IS NULL, xxhash64(text), 0) AS text_hash)"
    keyed = stash_columns(docs, "doc_id", "text").withColumns(
        column_map(row_key=key_expr)
    )
    hot_keys = materialize(
        keyed.groupBy("row_key").count().filter(f"count > {HOT_CELL_ROWS}"), "hot_keys"
    )
    # Partitioning by the id lets filters on it, such as `doc_id IS NULL`, be pushed below the window.
    partition_clause = f"PARTITION BY {get_stashed_name(docs, 'doc_id')}, row_key"
    epoch_expr = f"row_number() OVER ({partition_clause} ORDER BY octet_length(text) DESC, xxhash64(text)) - 1"
    numbered = filter_by_row_keys(keyed, hot_keys, "left_anti").withColumns(
        column_map(epoch=epoch_expr)
    )
    return restore_columns(
        numbered.union(
            filter_by_row_keys(keyed, hot_keys).withColumns(column_map(epoch="0"))
        ),
        docs,
        "epoch",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Within a shard, file name order matches slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _with_rank(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each cell. Hot cells are range-partitioned and sorted across tasks."""
    sort_keys = ["position", "doc_id", "text_hash"]
    hot_threshold = max(HOT_CELL_ROWS, HOT_CELL_SHARE * sum(counts.values()))
    hot_cells = [cell for cell, n_rows in counts.items() if n_rows > hot_threshold]
    is_hot = col("cell").isin(hot_cells)
    rank_expr = (
        f"row_number() OVER (PARTITION BY cell ORDER BY {', '.join(sort_keys)}) - 1L"
    )
    ranked = df.filter(~is_hot).withColumns(column_map(rank=rank_expr))
    if not hot_cells:
        return ranked
    # Materialise first so that the tie-breaker ids are stable across task retries.
    hot_rows = materialize(
        df.filter(is_hot).withColumn("tie", monotonically_increasing_id()), "hot_cells"
    )
    cell_offsets = dict(
        zip(hot_cells, accumulate(map(counts.get, hot_cells), initial=1))
    )
    numbered = number_rows(hot_rows, ["cell", *sort_keys, "tie"], "rank").drop("tie")
    return ranked.unionByName(
        numbered.withColumns(column_map(rank=f"rank - {lookup('cell', cell_offsets)}"))
    )


def _shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def _assign_cells_to_shards(
    counts: Mapping[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple[int, ...]]:
    """Yield plan rows that allocate each cell's rows to the next shards clockwise with spare capacity."""
    loads = [0] * len(capacities)
    for cell, n_rows in counts.items():
        start_node = cell % (len(node_shards) + 1)
        n_assigned = hops = 0
        while n_assigned < n_rows:
            shard = node_shards[(start_node + hops) % len(node_shards)]
            if n_to_assign := min(
                n_rows - n_assigned, capacities[shard] - loads[shard]
            ):
                yield cell, n_assigned, n_to_assign, shard, loads[shard], hops
                n_assigned += n_to_assign
                loads[shard] += n_to_assign
            hops += 1
