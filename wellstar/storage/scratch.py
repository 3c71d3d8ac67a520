"""Materialize intermediate tables in the cluster's shared checkpoint directory.

These tables survive executor loss. Lazy results may still read them after a job function returns,
so they are retained until the application exits, unless created inside a `short_lived` block.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wellstar.storage import files

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("open_block", default=None)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellstar-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this Spark application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_checkpoint_root(spark)}/wellstar-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    This truncates the lineage, allows column pruning for each reader, and gives the planner accurate
    size statistics, so the table is only broadcast when it is below the broadcast threshold.
    """
    spark = df.sparkSession
    path = new_folder(spark, prefix)
    df.write.mode("errorifexists").parquet(path)
    files.remove_at_exit(spark, path)
    if stack := _cleanup_stack.get():
        stack.callback(files.remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize_result(compute: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    outer_stack = _cleanup_stack.get()
    with short_lived():
        df = compute()
        _cleanup_stack.set(outer_stack)
        return materialize(df, prefix)
