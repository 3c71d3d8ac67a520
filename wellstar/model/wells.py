"""Build one record per well from register lines, with its location, names and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import (
    EARLIEST_SPUD_DATE,
    LATITUDE_BAND,
    LONGITUDE_BAND,
    NOT_AVAILABLE,
    STATUS_BY_MODE,
    UNREGISTERED_REGION,
    WELL_ID_LENGTH,
)
from wellstar.functions import land_grid
from wellstar.functions.sql import (
    column_map,
    literal,
    lookup,
    aliased_columns,
    sum_columns,
    within,
)
from wellstar.functions.text import full_match, parse_compact_day, well_key, zero_fill
from wellstar.operators.rows import prevent_filter_pushdown, latest_per_key
from wellstar.operators.skew import lookup_join
from wellstar.sources.register import code_lookup, parse_register
from wellstar.tables import REGISTERED_WELLS, WELL_DIM

# exception/subdivision-section-township-range and meridian/event, e.g. 00/15-03-020-20W4/0
DISPLAY_ID_PATTERN = "[0-9]{2}/[0-9]{2}-[0-9]{2}-[0-9]{3}-[0-9]{2}[WE][0-9]/[0-9]+"

# Operator codes are the first four characters of the raw value; field codes have four digits.
CODE_LENGTH = 4

# Defaults the region of unmatched rows after an outer join to the wells.
REGION_OR_UNREGISTERED = f"coalesce(region, {literal(UNREGISTERED_REGION)})"


def with_location(register: DataFrame, correct_mirror: bool = False) -> DataFrame:
    """Add the well ID in filing format, coordinates, region and area. Drop lines with no location."""
    parsed = register.filter(full_match("uwi_display", DISPLAY_ID_PATTERN)).withColumns(
        column_map(
            subdivision="try_cast(substr(uwi_display, 4, 2) AS INT)",
            section="try_cast(substr(uwi_display, 7, 2) AS INT)",
            township="try_cast(substr(uwi_display, 10, 3) AS INT)",
            grid_range="try_cast(substr(uwi_display, 14, 2) AS INT)",
            meridian="substr(uwi_display, 16, 2)",
            event="substr(uwi_display, 19)",
        )
    )
    geocoded = parsed.withColumns(
        column_map(
            uwi=f"concat('1', translate(left(uwi_display, 17), '/-', ''), {zero_fill('event', 2)})",
            latitude=land_grid.latitude("township", "section", "subdivision"),
            longitude=land_grid.longitude(
                "meridian",
                "grid_range",
                "section",
                "subdivision",
                "latitude",
                correct_mirror,
            ),
            region=land_grid.region("meridian", "township"),
            area=land_grid.area("meridian"),
        )
    )
    return prevent_filter_pushdown(geocoded, "uwi", "latitude", "longitude")


def filter_valid_wells(geocoded: DataFrame) -> DataFrame:
    """Keep lines whose well ID has the expected length and whose coordinates are inside the basin."""
    return geocoded.filter(
        f"length(uwi) = {WELL_ID_LENGTH} AND {within('latitude', LATITUDE_BAND)}"
        f" AND {within('longitude', LONGITUDE_BAND)}"
    )


def classify_wells(register: DataFrame) -> DataFrame:
    """Add `status`, `well_type` and `spud_date`. Unmapped operating modes pass through as the status."""
    with_drill_date = register.withColumns(
        column_map(drilled=parse_compact_day("fin_drl_date"))
    )
    return with_drill_date.withColumns(
        column_map(
            status=lookup("mode_short_desc", STATUS_BY_MODE, default="mode_short_desc"),
            well_type=f"nullif(type_short_desc, {literal(NOT_AVAILABLE)})",
            spud_date=f"IF(drilled >= DATE '{EARLIEST_SPUD_DATE}', drilled, NULL)",
        )
    )


def resolve_names(
    register: DataFrame, operator_codes: DataFrame, field_codes: DataFrame
) -> DataFrame:
    """Look up the `field` name and `operator_name`, which falls back to the licensee name."""
    operators = code_lookup(operator_codes, "ba_code", "ba_name")
    fields = code_lookup(field_codes, "field_code", "field_name", pad_to=CODE_LENGTH)
    df = register.withColumns(
        column_map(
            operator_key=f"""IF(length(operator_code) >= {CODE_LENGTH},
                left(operator_code, {CODE_LENGTH}), NULL)""",
            licensee_key=f"left(licensee_code, {CODE_LENGTH})",
            field_key=zero_fill("field_code", CODE_LENGTH),
        )
    )
    for role, name_lookup in {
        "operator": operators,
        "licensee": operators,
        "field": fields,
    }.items():
        df = lookup_join(df, name_lookup.toDF(f"{role}_key", role), [f"{role}_key"])
    return df.withColumns(column_map(operator_name="coalesce(operator, licensee)"))


def build_well_records(
    valid_lines: DataFrame, operator_codes: DataFrame, field_codes: DataFrame
) -> DataFrame:
    """Build one record per well from its last valid register line, keeping that line's `line_no`."""
    latest_lines = latest_per_key(valid_lines, ["uwi"], "line_no")
    wells = resolve_names(classify_wells(latest_lines), operator_codes, field_codes)
    return wells.selectExpr(*REGISTERED_WELLS.columns, "line_no")


def build_registered_wells(
    raw_lines: DataFrame, operator_codes: DataFrame, field_codes: DataFrame
) -> DataFrame:
    """Parse, geocode and validate raw register lines, then apply `build_well_records`."""
    valid_lines = filter_valid_wells(with_location(parse_register(raw_lines)))
    return build_well_records(valid_lines, operator_codes, field_codes)


def with_well_key(df: DataFrame) -> DataFrame:
    return df.withColumns(column_map(well_key=well_key("uwi")))


def with_region(df: DataFrame, wells: DataFrame, *attributes: str) -> DataFrame:
    """Add the region and other well `attributes`, joining on the exact `uwi`.

    `df` should be at well-month grain or coarser to avoid skew on the join key.
    """
    joined = df.join(wells.selectExpr("uwi", "region", *attributes), "uwi", "left")
    return joined.withColumns(column_map(region=REGION_OR_UNREGISTERED))


def _distinct_producer_ids(marketed_lines: DataFrame) -> DataFrame:
    """Return the distinct well IDs that have marketed lines.

    Unlike `distinct`, a sum is not merged into the downstream sort-based aggregate, and its shuffle
    can be reused by any report that also totals boe per well ID.
    """
    return (
        marketed_lines.groupBy("uwi")
        .agg(*sum_columns("volume_boe"))
        .filter("volume_boe IS NOT NULL")
        .select("uwi")
    )


def well_dimension(register: DataFrame, marketed_lines: DataFrame) -> DataFrame:
    """Return the registered wells plus each unregistered producer, identified by its minimum raw `uwi`."""
    producers = (
        _distinct_producer_ids(marketed_lines)
        .groupBy(*aliased_columns(uwi=well_key("uwi")))
        .agg(*aliased_columns(spelling="min(uwi)"))
    )
    # Registered IDs contain only digits and uppercase letters, so they are already normalised.
    wells = register.join(producers, "uwi", "full").withColumns(
        column_map(
            uwi="IF(region IS NULL, spelling, uwi)", region=REGION_OR_UNREGISTERED
        )
    )
    return WELL_DIM.project(wells)


def region_dimension(wells: DataFrame, marketed_lines: DataFrame) -> DataFrame:
    """Return the distinct regions that contain a well or that the marts assign to a marketed line."""
    joined = wells.selectExpr("uwi", "region").join(
        _distinct_producer_ids(marketed_lines), "uwi", "full"
    )
    return joined.select(*aliased_columns(region=REGION_OR_UNREGISTERED)).distinct()
