"""Range-partition counts with sorted 64-bit keys into compressed cells, and aggregate them by key."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wellstar.llm.tasks.packing import pack, unpack

CELL_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.int64(),
        "cell": pa.binary(),
    }
)


def partition_counts(
    sender_id: int, keys: np.ndarray, counts: np.ndarray, num_buckets: int
) -> pa.Table:
    """Partition sorted unsigned `keys` into equal-width key ranges. `counts` has one column per key."""
    bucket_ids = ((keys >> 32) * num_buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    rows = np.vstack([deltas.view(np.int64), counts])
    cells = [pack(rows[:, start:end]) for start, end in pairwise([*starts, len(keys)])]
    sizes = np.diff(starts, append=len(keys))
    return pa.table(
        [[sender_id] * len(cells), bucket_ids[starts], sizes, cells], CELL_SCHEMA
    )


def _unpack_cells(table: pa.Table) -> list[np.ndarray]:
    sizes = table["keys"].to_pylist()
    return [
        unpack(cell.as_py()).reshape(-1, size)
        for cell, size in zip(table["cell"], sizes)
    ]


def gather_totals(totals_table: pa.Table) -> np.ndarray:
    """Concatenate the aggregated totals returned to one sender, in key order."""
    return np.hstack(_unpack_cells(totals_table.sort_by("bucket")))


def _sum_by_key(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, and each input key's index into the distinct keys."""
    cells = _unpack_cells(group)
    input_keys = np.concatenate([np.cumsum(cell[0]) for cell in cells]).view(np.uint64)
    keys, inverse = np.unique(input_keys, return_inverse=True)
    totals = [np.bincount(inverse, counts) for counts in np.hstack(cells)[1:]]
    return keys, np.array(totals, np.int64), inverse


def combine_and_repartition(group: pa.Table, num_buckets: int) -> pa.Table:
    """Sum a group's cells by key and repartition into finer ranges, using its `team` ID as the sender."""
    keys, totals, _ = _sum_by_key(group)
    return partition_counts(group["team"][0].as_py(), keys, totals, num_buckets)


def resolve_totals(group: pa.Table, global_totals: pa.Table | None) -> pa.Table:
    """Replace each cell with its keys' totals, from `global_totals` if given, else summed within the group."""
    _, totals, inverse = _sum_by_key(group)
    resolved = (totals if global_totals is None else gather_totals(global_totals)).take(
        inverse, axis=1
    )
    cells = [pack(part) for part in np.hsplit(resolved, np.cumsum(group["keys"])[:-1])]
    return pa.table(
        [group["sender"], group["bucket"], group["keys"], cells], CELL_SCHEMA
    )
