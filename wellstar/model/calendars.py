"""Derive the date range of the filings and build calendar dimensions from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellstar.functions.months import (
    is_winter,
    index_to_month_key,
    month_of,
    month_start,
    parse_month,
    year_of,
)
from wellstar.functions.sql import column_map, literal, aliased_columns, is_in
from wellstar.model.filings import clean_filings
from wellstar.periods import DEFAULT_RUN_DATE, MonthSpan

# Month attributes are derived from `date_key`, so fact tables can compute them without a join.
MONTH_ATTRIBUTES = {
    "date": month_start("date_key"),
    "annee": year_of("date_key"),
    "trimestre": f"int(({month_of('date_key')} + 2) div 3)",
    "mois": month_of("date_key"),
    "mois_nom": f"date_format({month_start('date_key')}, 'MMMM')",
    "is_hiver": is_winter("date_key"),
}


def _get_month_span(df: DataFrame) -> MonthSpan | None:
    first_month, last_month = df.selectExpr("min(date_key)", "max(date_key)").first()
    return None if first_month is None else MonthSpan.between(first_month, last_month)


def get_filing_span(filings: DataFrame, run_date: date = DEFAULT_RUN_DATE) -> MonthSpan:
    """Return the range of filed months, or the run date's reporting window if there are none."""
    return _get_month_span(filings) or MonthSpan.window(run_date)


def get_raw_filing_span(
    raw_filings: DataFrame, run_date: date = DEFAULT_RUN_DATE
) -> MonthSpan:
    """Return `get_filing_span` of the cleaned filings, usually without cleaning every raw line.

    The candidate span comes from `production_month` alone. It is used if its first and last months
    each have a clean line; otherwise all lines are cleaned.
    """
    months = raw_filings.select("production_month").distinct()
    if candidate_span := _get_month_span(
        months.select(*aliased_columns(date_key=parse_month("production_month")))
    ):
        labels = candidate_span.labels()
        boundary_lines = raw_filings.filter(
            is_in("production_month", [labels[0], labels[-1]])
        )
        if _get_month_span(clean_filings(boundary_lines)) == candidate_span:
            return candidate_span
    return get_filing_span(clean_filings(raw_filings), run_date)


def month_spine(spark: SparkSession, span: MonthSpan) -> DataFrame:
    """Return one `date_key` row for each month in the span."""
    months = spark.range(span.first, span.last + 1, numPartitions=1)
    return months.selectExpr(f"{index_to_month_key('id')} AS date_key")


def date_dimension(spark: SparkSession, span: MonthSpan) -> DataFrame:
    return month_spine(spark, span).withColumns(column_map(**MONTH_ATTRIBUTES))


def daily_calendar(df: DataFrame, date_column: str, name: str) -> DataFrame:
    """Build a daily calendar with drill-down levels, covering the full years that `date_column` spans."""
    years = df.agg(
        *aliased_columns(
            first=f"year(min({date_column}))", last=f"year(max({date_column}))"
        )
    ).selectExpr("explode(sequence(first, last)) AS annee")
    days = years.selectExpr(
        "annee",
        "explode(sequence(make_date(annee, 1, 1), make_date(annee, 12, 31))) AS date",
    )
    return days.selectExpr(
        f"{literal(name)} AS calendar_name",
        "date",
        "annee",
        "quarter(date) AS no_trimestre",
        "concat('Trim ', quarter(date)) AS trimestre",
        "month(date) AS no_mois",
        "day(date) AS jour",
    )
