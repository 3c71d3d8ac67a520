"""Month expressions: YYYYMM keys for tables, and consecutive indexes for arithmetic and window frames."""

from wellstar.constants import WINTER_MONTHS
from wellstar.functions.sql import is_in
from wellstar.functions.text import full_match


def parse_month(text: str) -> str:
    """Parse a strict YYYY-MM string into a YYYYMM key, or null if it is invalid."""
    is_valid = full_match(text, "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])")
    return f"IF({is_valid}, try_cast(replace({text}, '-') AS INT), NULL)"


def date_to_month_key(date_expr: str) -> str:
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def index_to_month_key(index: str) -> str:
    return f"int(({index}) div 12 * 100 + ({index}) % 12 + 1)"


def year_of(date_key: str) -> str:
    return f"int({date_key} div 100)"


def month_of(date_key: str) -> str:
    return f"({date_key} % 100)"


def month_index(date_key: str) -> str:
    return f"({year_of(date_key)} * 12 + {month_of(date_key)} - 1)"


def month_start(date_key: str) -> str:
    return f"make_date({year_of(date_key)}, {month_of(date_key)}, 1)"


def month_label(date_key: str) -> str:
    """Format a month key as YYYY-MM."""
    return f"date_format({month_start(date_key)}, 'yyyy-MM')"


def is_winter(date_key: str) -> str:
    return is_in(month_of(date_key), WINTER_MONTHS)
