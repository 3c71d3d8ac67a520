"""Jobs that profile the raw inputs and source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellstar.model.filings import normalize_filings
from wellstar.operators.rows import preview
from wellstar.quality import profiles, reconciliation
from wellstar.sources.landing import Landing
from wellstar.star import open_star
from wellstar.tables import RAW_FILINGS


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filing lines remaining and dropped after each cleaning rule."""
    return profiles.filter_funnel(
        normalize_filings(Landing(spark, data_dir).read(RAW_FILINGS))
    )


def profile_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, negative and clean lines, plus distinct months, IDs and operators in the clean lines."""
    return profiles.filings_profile(
        normalize_filings(Landing(spark, data_dir).read(RAW_FILINGS))
    )


def product_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four products by total boe in the cleaned filings, across all activities."""
    return profiles.product_recap(open_star(spark, data_dir).filings)


def top_operators(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` operators by reported production."""
    return profiles.top_operators(open_star(spark, data_dir).filings, k)


def profile_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registered well counts and attribute completeness by region."""
    return profiles.wells_profile(open_star(spark, data_dir).register)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of filed IDs in the register. Low coverage indicates malformed join keys."""
    star = open_star(spark, data_dir)
    return reconciliation.key_coverage(star.filings, star.register)


def profile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crude differential and gas price ranges, and the months with an imputed gas price."""
    return profiles.prices_profile(open_star(spark, data_dir).prices)


def unit_cost_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of operating cost per boe, with exact percentiles, by product and overall."""
    return profiles.unit_cost_distribution(open_star(spark, data_dir).costed_volumes)


def emissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and unallocated emissions, and whether allocation preserved the declared total."""
    star = open_star(spark, data_dir)
    return profiles.emissions_summary(star.pools, star.emissions)


def preview_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "costs",
    order_by: Sequence[str] = (),
    rows: int = 5,
    descending: bool = False,
) -> DataFrame:
    """Return the first rows of a source table or mart, for inspection before or after publishing.

    `order_by` defaults to `date_key` if present, otherwise the first column. `descending` reverses the order.
    """
    df = open_star(spark, data_dir).table(table)
    default_order = ["date_key"] if "date_key" in df.columns else df.columns[:1]
    return preview(df, order_by or default_order, rows, descending)
