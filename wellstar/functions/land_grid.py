"""Derive coordinates and regions from a position on the township grid.

A township has 6 x 6 sections and a section has 4 x 4 subdivisions. Both are numbered row by row from
the south, changing direction on every row. A well is placed at the centre of its subdivision.
"""

from wellstar.constants import (
    CENTRAL_FIRST_TOWNSHIP,
    GRID_BASE_LATITUDE,
    MERIDIAN_AREA,
    MERIDIAN_LONGITUDE,
    MILES_PER_DEGREE_LATITUDE,
    MILES_PER_DEGREE_LONGITUDE_AT_EQUATOR,
    NORTH_FIRST_TOWNSHIP,
    PEACE_RIVER_FIRST_TOWNSHIP,
    TOWNSHIP_MILES,
    UNKNOWN_AREA,
)
from wellstar.functions.sql import literal, lookup


def _grid_row(cell_number: str, grid_size: int) -> str:
    return f"floor(({cell_number} - 1) / {grid_size})"


def _grid_column(cell_number: str, grid_size: int) -> str:
    offset = f"pmod({cell_number} - 1, {grid_size})"
    return f"IF(pmod({_grid_row(cell_number, grid_size)}, 2) = 0, {grid_size - 1} - {offset}, {offset})"


def _township_fraction(section_offset: str, subdivision_offset: str) -> str:
    return f"({section_offset} + ({subdivision_offset} + 0.5D) / 4) / 6"


def latitude(township: str, section: str, subdivision: str) -> str:
    north_fraction = _township_fraction(
        _grid_row(section, 6), _grid_row(subdivision, 4)
    )
    miles = f"({township} - 1 + {north_fraction}) * {TOWNSHIP_MILES}"
    return f"({GRID_BASE_LATITUDE} + {miles} / {MILES_PER_DEGREE_LATITUDE})"


def longitude(
    meridian: str,
    grid_range: str,
    section: str,
    subdivision: str,
    at_latitude: str,
    correct_mirror: bool = False,
) -> str:
    """Return the longitude in degrees east, or null for a meridian outside the basin.

    Published coordinates put section 1 at the west edge of its township, whereas it actually lies
    at the east edge. Set `correct_mirror` to get the true position.
    """
    column_fraction = _township_fraction(
        _grid_column(section, 6), _grid_column(subdivision, 4)
    )
    west_fraction = f"(1 - {column_fraction})" if correct_mirror else column_fraction
    miles = f"({grid_range} - 1 + {west_fraction}) * {TOWNSHIP_MILES}"
    miles_per_degree = (
        f"({MILES_PER_DEGREE_LONGITUDE_AT_EQUATOR} * cos(radians({at_latitude})))"
    )
    return f"({lookup(meridian, MERIDIAN_LONGITUDE)} - {miles} / {miles_per_degree})"


def region(meridian: str, township: str) -> str:
    return f"""CASE
        WHEN {meridian} = 'W6' THEN 'Peace River'
        WHEN {meridian} = 'W5' AND {township} >= {PEACE_RIVER_FIRST_TOWNSHIP} THEN 'Peace River'
        WHEN {township} >= {NORTH_FIRST_TOWNSHIP} THEN 'Nord'
        WHEN {township} >= {CENTRAL_FIRST_TOWNSHIP} THEN 'Central'
        ELSE 'Sud' END"""


def area(meridian: str) -> str:
    return lookup(meridian, MERIDIAN_AREA, default=literal(UNKNOWN_AREA))
