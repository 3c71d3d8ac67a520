"""Parsers for the tab-separated well register and its two code lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar.functions.text import strip, zero_fill
from wellstar.operators.rows import prevent_filter_pushdown, latest_per_key

# Register columns, in file order.
REGISTER_LAYOUT = (
    "uwi_display",
    "uwi_id",
    "update_flag",
    "well_name",
    "field_code",
    "pool_code",
    "os_area_code",
    "os_dep_code",
    "license_no",
    "licence_status",
    "license_issue_date",
    "licensee_code",
    "agent_code",
    "operator_code",
    "fin_drl_date",
    "well_total_depth",
    "well_stat_code",
    "well_stat_date",
    "fluid_short_desc",
    "mode_short_desc",
    "type_short_desc",
    "structure_short_desc",
    "scheme_type",
    "scheme_sub_type",
)


def parse_register(lines_df: DataFrame) -> DataFrame:
    """Split lines into trimmed fields, padding missing fields with '' and dropping lines with extra ones.

    Spark's CSV reader has no mode that does both, and it would read empty fields as null.
    """
    num_columns = len(REGISTER_LAYOUT)
    split_df = lines_df.filter("ltrim(raw_line) <> ''").selectExpr(
        "line_no", f"split(raw_line, '\\t', {num_columns + 1}) AS cells"
    )
    column_exprs = [
        f"coalesce({strip(f'get(cells, {position})')}, '') AS {name}"
        for position, name in enumerate(REGISTER_LAYOUT)
    ]
    valid_df = prevent_filter_pushdown(split_df, "cells").filter(
        f"size(cells) <= {num_columns}"
    )
    return valid_df.selectExpr("line_no", *column_exprs)


def scan_code_file(spark: SparkSession, path: str, code: str, name: str) -> DataFrame:
    """Return row position, code and name from a CSV file with a header, reading all fields as strings."""
    # Spark never splits a file in multiLine mode, so the generated IDs preserve line order.
    codes_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', inferSchema=False
    )
    return codes_df.selectExpr("monotonically_increasing_id()", code, name)


def code_lookup(
    codes_df: DataFrame, code: str, name: str, pad_to: int = 0
) -> DataFrame:
    """Build a (code, name) lookup, deduplicated on the trimmed, zero-padded code. Keeps the last row."""
    normalized_df = codes_df.filter(f"{code} IS NOT NULL").selectExpr(
        "line_no", f"{zero_fill(strip(code), pad_to)} AS code", f"{strip(name)} AS name"
    )
    return latest_per_key(normalized_df, ["code"], "line_no").drop("line_no")
