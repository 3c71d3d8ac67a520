"""Collect metrics for a job's log while its output is written, avoiding a second pass."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation

from wellstar.functions.sql import aliased_columns


class MetricsCollector:
    """Collects named aggregate metrics at any number of points in a query plan."""

    def __init__(self) -> None:
        self._points: list[tuple[Observation, DataFrame, list[Column]]] = []

    def watch(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Attach an observation that computes `aggregates` over `rows` without changing the data."""
        observation = Observation()
        columns = aliased_columns(**aggregates)
        self._points.append((observation, rows, columns))
        return rows.observe(observation, *columns)

    def result(self) -> dict[str, Any]:
        """Return the metrics in registration order. An action must have executed the plan first."""
        metrics = {}
        for observation, rows, columns in self._points:
            try:
                metrics |= observation.get
            except Py4JJavaError:
                # Spark discards observed metrics from a stage that outputs no rows, so recompute them.
                metrics |= rows.agg(*columns).first().asDict()
        return metrics
