"""Star schema interface for reports and checks, backed by published tables or raw inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wellstar.sources.landing import Landing
from wellstar.star.base import SourcedStar, Star
from wellstar.star.live import LiveStar
from wellstar.star.published import PublishedStar
from wellstar.storage import files
from wellstar.storage.warehouse import Warehouse
from wellstar.tables import PRODUCTION_FACT

__all__ = ["LiveStar", "PublishedStar", "SourcedStar", "Star", "open_star"]


def open_star(spark: SparkSession, folder: str) -> SourcedStar:
    """Open the star schema published in `folder`, or derive it from the raw inputs there if none exists."""
    warehouse = Warehouse(spark, folder)
    if files.exists(spark, warehouse.path(PRODUCTION_FACT)):
        return PublishedStar(warehouse)
    return LiveStar(Landing(spark, folder))
