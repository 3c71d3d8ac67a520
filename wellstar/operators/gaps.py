"""Complete monthly series.

A series has one row per key and known `date_key`, so a key's rows are bounded by the calendar. Each
known row generates the months up to the next one: one shuffle, and no join with a calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wellstar.functions.months import index_to_month_key, month_index
from wellstar.functions.sql import column_map, aliased_columns

# A month index, known beforehand or computed by a subquery.
Month = Column | int


def month_bounds(series: DataFrame, value: str) -> tuple[Column, Column]:
    """Indexes of the first and last month with a value in any series, as scalar subqueries."""
    # Reading the value keeps this plan equal to the caller's, so both use the same shuffle.
    month = f"IF({value} IS NOT NULL, {month_index('date_key')}, NULL)"
    bounds = series.agg(
        expr(f"struct(min({month}) AS first, max({month}) AS last)")
    ).scalar()
    return bounds["first"], bounds["last"]


def _month_window(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date_key)"


def _expand_over_gaps(
    series: DataFrame, keys: Sequence[str], first: Month | None, last: Month
) -> DataFrame:
    """Repeat each row until the month before the next; a key's first row also reaches back."""
    month = month_index("date_key")
    known = series.withColumns(
        column_map(
            known_month=month,
            previous_month=f"lag({month}) {_month_window(keys)}",
            next_month=f"lead({month}) {_month_window(keys)}",
        )
    ).withColumns({"first_month": lit(first), "last_month": lit(last)})
    start = "coalesce(IF(previous_month IS NULL, first_month, NULL), known_month)"
    stop = "coalesce(next_month - 1, last_month)"
    return known.selectExpr(
        "*", f"explode(sequence({start}, {stop})) AS month"
    ).withColumns(column_map(date_key=index_to_month_key("month")))


def pad_months(
    series: DataFrame, keys: Sequence[str], first: Month | None, last: Month
) -> DataFrame:
    """Give each key every month from `first` to `last`, with nulls in the added rows.

    Without `first`, each key starts in its own first month.
    """
    values = [column for column in series.columns if column not in (*keys, "date_key")]
    observed = {column: f"IF(month = known_month, {column}, NULL)" for column in values}
    return _expand_over_gaps(series, keys, first, last).select(
        *keys, "date_key", *aliased_columns(**observed)
    )


def fill_gaps(
    series: DataFrame, keys: Sequence[str], value: str, first: Month, last: Month
) -> DataFrame:
    """Give each key every month from `first` to `last`, filled in two ways.

    `observed` is the known value. `carried` falls back on the latest earlier value, else the next.
    `interpolated` runs linearly between known months and takes the nearest value at both ends.
    The input must lie within these months and hold no null value.
    """
    paired = series.withColumns(
        column_map(next_value=f"lead({value}) {_month_window(keys)}")
    )
    rise = (
        f"(next_value - {value}) * (month - known_month) / (next_month - known_month)"
    )
    return _expand_over_gaps(paired, keys, first, last).select(
        *keys,
        "date_key",
        *aliased_columns(
            observed=f"IF(month = known_month, {value}, NULL)",
            carried=value,
            interpolated=f"{value} + IF(month > known_month, coalesce({rise}, 0), 0)",
        ),
    )
