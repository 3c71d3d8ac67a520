"""Fixed-size aggregates over inputs of any size: sketches, sufficient statistics and bit sets."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellstar.functions.sql import aliased_columns
from wellstar.llm.tasks import packing

# Maximum number of upstream tasks that send the same slice to one task in the first aggregation stage.
FAN_IN = 512

_SLICE_SCHEMA = "start bigint, cells binary"


def sum_over_partitions(
    df: DataFrame,
    compute_vector: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum `compute_vector` over all partitions. Only the `size` totals are collected to the driver."""
    slices = df.mapInArrow(
        lambda batches: packing.vector_slices(compute_vector(batches)), _SLICE_SCHEMA
    )
    totals = (
        slices.withColumn("team", expr(f"spark_partition_id() DIV {FAN_IN}"))
        .repartition("start", "team")
        .mapInArrow(packing.add_slices, _SLICE_SCHEMA)
        .repartition("start")
        .mapInArrow(packing.add_slices, _SLICE_SCHEMA)
    )
    vector = np.zeros(size)
    for start, packed_values in totals.collect():
        vector[start : start + packing.SLICE_CELLS] = packing.unpack(
            packed_values, np.float64
        )
    return vector


def build_bit_set(df: DataFrame, hash_column: str, num_bits: int) -> np.ndarray:
    """Set one bit for each value of a 64-bit hash column. `num_bits` must be a power of two, at least 64."""
    bit_masks = (
        df.selectExpr(f"int({hash_column} & {num_bits - 1}) AS bit")
        .groupBy(*aliased_columns(cell="shiftright(bit, 6)"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bit_set = np.zeros(num_bits // 64, np.int64)
    bit_set[bit_masks["cell"].to_numpy()] = bit_masks["bits"].to_numpy()
    return bit_set
