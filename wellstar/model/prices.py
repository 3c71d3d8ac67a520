"""Build gap-filled monthly prices and estimate production revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wellstar.constants import GJ_PER_BOE
from wellstar.functions.months import date_to_month_key, month_index, month_start
from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.model.calendars import month_spine
from wellstar.operators.gaps import fill_gaps
from wellstar.operators.rows import append
from wellstar.periods import MonthSpan
from wellstar.tables import PRICES

# Predicates that select the observations for each price series.
SERIES_FILTERS = {
    "WTI": "feed = 'oil' AND series = 'WTI'",
    "WCS": "feed = 'oil' AND series = 'WCS'",
    "GAS": "feed = 'gas'",
    "USDCAD": "feed = 'fx'",
}


def monthly_quotes(observations: DataFrame) -> DataFrame:
    """Return one `quote` per series and month: the last price received, or the mean exchange rate."""
    series_observations = observations.filter(" OR ".join(SERIES_FILTERS.values()))
    latest_value = "max_by(obs_value, struct(response_no, entry_no))"
    return series_observations.groupBy(
        "series", *aliased_columns(date_key=date_to_month_key("obs_day"))
    ).agg(
        *aliased_columns(quote=f"IF(series = 'USDCAD', avg(obs_value), {latest_value})")
    )


def monthly_prices(observations: DataFrame, span: MonthSpan) -> DataFrame:
    """Return one row per month in the span, interpolating crude and carrying over gas and FX quotes.

    Quotes outside the span are never used to fill gaps, and a series with no quotes in the span stays null.
    """
    quotes = monthly_quotes(observations).filter(
        f"{month_index('date_key')} BETWEEN {span.first} AND {span.last}"
    )
    filled_quotes = fill_gaps(quotes, ["series"], "quote", span.first, span.last)

    def pivot_series(series: str, value_column: str) -> str:
        return f"max(IF(series = '{series}', {value_column}, NULL))"

    prices = (
        append([filled_quotes, month_spine(observations.sparkSession, span)])
        .groupBy("date_key")
        .agg(
            *aliased_columns(
                wti_usd=pivot_series("WTI", "interpolated"),
                wcs_usd=pivot_series("WCS", "interpolated"),
                taux_usdcad=pivot_series("USDCAD", "carried"),
                gaz_cad_gj=pivot_series("GAS", "carried"),
                gaz_prix_reporte=f"{pivot_series('GAS', 'observed')} IS NULL",
            )
        )
    )
    return PRICES.project(
        prices.withColumns(
            column_map(date=month_start("date_key"), wcs_cad="wcs_usd * taux_usdcad")
        )
    )


def price_per_boe(
    product: str = "product_type",
    crude_price: str = "wcs_cad",
    gas_price: str = "gaz_cad_gj",
) -> str:
    """Return SQL for a product's price per boe from CAD per barrel or per GJ; null if the price is missing."""
    return f"IF({product} = 'GAS', {literal(GJ_PER_BOE)} * {gas_price}, {crude_price})"


def with_prices(df: DataFrame, prices: DataFrame) -> DataFrame:
    # Safe to broadcast: prices have one row per calendar month, regardless of the size of the filings.
    return df.join(broadcast(prices.drop("date")), "date_key", "left")


def with_revenue(marketed_df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add monthly prices and `revenu_estime_cad` to marketed lines or well-month-product rows."""
    revenue_expr = f"volume_boe * {price_per_boe()}"
    return with_prices(marketed_df, prices).withColumns(
        column_map(revenu_estime_cad=revenue_expr)
    )
