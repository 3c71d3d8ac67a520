"""Filing lines: type casting, cleaning, unit conversion and the canonical definition of marketed production."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import ACTIVITIES, BOE_PER_UNIT, MARKETED_PRODUCTS, PRODUCTS
from wellstar.functions.months import month_start, parse_month
from wellstar.functions.sql import (
    column_map,
    lookup,
    aliased_columns,
    is_in,
    sum_columns,
)
from wellstar.functions.text import parse_decimal, well_key
from wellstar.operators.rows import prevent_filter_pushdown

WELL_MONTH_KEYS = ["uwi", "date_key"]
WELL_MONTH_PRODUCT_KEYS = [*WELL_MONTH_KEYS, "product_type"]
LINE_MEASURES = ["line_count", "volume_brut", "volume_boe"]

# Validation rules that a line must pass, in the order in which rejections are reported.
CLEANING_RULES = {
    "uwi": "uwi IS NOT NULL",
    "product": is_in("product_type", PRODUCTS),
    "activity": is_in("activity_type", ACTIVITIES),
    "volume": "volume_brut >= 0",
}

# The predicate shared by revenue, costs and emission allocation.
IS_MARKETED = f"""(activity_type = 'PROD' AND {is_in("product_type", MARKETED_PRODUCTS)}
    AND date_key IS NOT NULL)"""


def normalize_filings(raw_filings: DataFrame) -> DataFrame:
    """Add the typed columns to raw lines. A month or volume that doesn't parse becomes null."""
    typed_filings = raw_filings.withColumns(
        column_map(
            operator_id="operator_baid",
            uwi="from_to_id",
            product_type="product_id",
            activity_type="activity_id",
            date_key=parse_month("production_month"),
            volume_brut=parse_decimal("volume"),
        )
    )
    return prevent_filter_pushdown(typed_filings, "date_key", "volume_brut")


def with_failed_rule(typed_filings: DataFrame) -> DataFrame:
    """Add `failed_rule`, the first cleaning rule that a line fails; null for a clean line."""
    cases = " ".join(
        f"WHEN ({predicate}) IS NOT TRUE THEN '{rule}'"
        for rule, predicate in CLEANING_RULES.items()
    )
    return typed_filings.withColumns(column_map(failed_rule=f"CASE {cases} END"))


def filter_filings(typed_filings: DataFrame) -> DataFrame:
    """Keep the lines that pass every rule. Negative corrections are dropped, not netted."""
    return typed_filings.filter(" AND ".join(CLEANING_RULES.values()))


def convert_to_boe(valid_filings: DataFrame) -> DataFrame:
    """Add `volume_boe` and the month's `date`. This is the only place where units are converted."""
    return valid_filings.withColumns(
        column_map(
            volume_boe=f"volume_brut * {lookup('product_type', BOE_PER_UNIT)}",
            date=month_start("date_key"),
        )
    )


def clean_filings(raw_filings: DataFrame) -> DataFrame:
    """Parse, validate and convert raw lines to boe. Duplicates, undated lines and raw columns are kept."""
    return convert_to_boe(filter_filings(normalize_filings(raw_filings)))


def filter_marketed_lines(filings: DataFrame) -> DataFrame:
    """Return the clean lines of marketed production, each with a `line_count` of 1."""
    return filings.filter(IS_MARKETED).withColumns(column_map(line_count="1L"))


def monthly_volumes(marketed_lines: DataFrame, by_product: bool = True) -> DataFrame:
    """Sum boe by well, month and optionally product, keeping only positive totals."""
    group_keys = WELL_MONTH_PRODUCT_KEYS if by_product else WELL_MONTH_KEYS
    return (
        marketed_lines.groupBy(*group_keys)
        .agg(*sum_columns("volume_boe"))
        .filter("volume_boe > 0")
    )


def monthly_well_series(marketed_lines: DataFrame) -> DataFrame:
    """Sum boe across products by normalised UWI (`well_key`) and month. Months without lines are omitted."""
    return marketed_lines.groupBy(
        *aliased_columns(well_key=well_key("uwi")), "date_key"
    ).agg(*sum_columns("volume_boe"))
