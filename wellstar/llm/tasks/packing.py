"""Pack numeric arrays into compressed binary cells, which are far cheaper to shuffle than one row per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

SLICE_CELLS = 2**12


def pack(values: np.ndarray) -> bytes:
    """Compress 8-byte values, grouping their bytes by significance because most high bytes are equal."""
    byte_planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def _pack_slices(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if slices:
        yield pa.record_batch(
            {"start": list(slices), "cells": [pack(s) for s in slices.values()]}
        )


def vector_slices(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split the vector into one packed row per slice, skipping all-zero slices."""
    slices = {
        start: vector[start : start + SLICE_CELLS]
        for start in range(0, len(vector), SLICE_CELLS)
    }
    return _pack_slices(
        {start: values for start, values in slices.items() if values.any()}
    )


def add_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, packed in zip(batch["start"].to_pylist(), batch["cells"]):
            totals[start] = totals.get(start, 0.0) + unpack(packed.as_py(), np.float64)
    return _pack_slices(totals)
