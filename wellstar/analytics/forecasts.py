"""Production forecasts and decline curves."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.constants import TOTAL_LABEL
from wellstar.functions.months import month_index
from wellstar.functions.sql import column_map, aliased_columns
from wellstar.operators.forecasting import forecast_series
from wellstar.reporting import EVERYTHING, Selection, evaluate
from wellstar.star import Star

MIN_DECLINE_MONTHS = 6
DECLINE_OUTLOOK_MONTHS = 6

_BOE_FORECAST_COLUMNS = [
    "forecast AS forecast_boe",
    "lower AS lower_boe",
    "upper AS upper_boe",
]


def build_regional_series(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return monthly boe per `region`, plus the overall total as region 'ALL'."""
    grains = {"region": ["region", "date_key"], "basin": ["date_key"]}
    series = evaluate(star, ["production_boe"], grains, selection).fillna(
        TOTAL_LABEL, "region"
    )
    return series.withColumnRenamed("production_boe", "volume_boe")


def build_operator_series(star: Star, selection: Selection = EVERYTHING) -> DataFrame:
    """Return monthly boe per registered `operator_name`. Wells with no operator form a single series."""
    series = evaluate(
        star, ["production_boe"], ["operator_name", "date_key"], selection
    )
    return series.withColumnRenamed("production_boe", "volume_boe")


def forecast(
    series: DataFrame, key: str, horizon: int, confidence: float, ignore_last: int
) -> DataFrame:
    """Forecast each series' boe for the next `horizon` months, with an interval at the given `confidence`."""
    forecasts = forecast_series(
        series, key, "volume_boe", horizon, confidence, ignore_last
    )
    return forecasts.selectExpr(
        key,
        "horizon",
        "date_key",
        "history_months",
        "last_value AS last_boe",
        *_BOE_FORECAST_COLUMNS,
    )


def backtest(
    series: DataFrame, key: str, holdout_months: int, confidence: float
) -> DataFrame:
    """Forecast the last `holdout_months` months from earlier data and return the forecasts with actuals."""
    forecasts = forecast_series(
        series,
        key,
        "volume_boe",
        holdout_months,
        confidence,
        ignore_last=holdout_months,
    )
    return forecasts.selectExpr(
        key,
        "horizon",
        "date_key",
        "actual AS actual_boe",
        "last_value AS naive_boe",
        *_BOE_FORECAST_COLUMNS,
    )


def fit_decline_curve(series: DataFrame, key: str) -> DataFrame:
    """Fit ln(boe) = a + b × months to each series' months with positive volume, and extrapolate it."""
    points = series.filter("volume_boe > 0").withColumns(
        column_map(t=month_index("date_key"), y="ln(volume_boe)")
    )
    regressions = points.groupBy(key).agg(
        *aliased_columns(
            months="int(count(*))",
            first_key="min(date_key)",
            first_t="min(t)",
            last_t="max(t)",
            mean_t="avg(t)",
            mean_y="avg(y)",
            slope="regr_slope(y, t)",
        )
    )

    def predict_boe(t: str) -> str:
        return f"exp(mean_y + slope * ({t} - mean_t))"

    outlook = " + ".join(
        predict_boe(f"last_t + {n + 1}") for n in range(DECLINE_OUTLOOK_MONTHS)
    )
    return regressions.filter(f"months >= {MIN_DECLINE_MONTHS}").select(
        key,
        "months",
        "first_key",
        *aliased_columns(
            initial_boe=predict_boe("first_t"),
            monthly_factor="exp(slope)",
            next_6m_boe=outlook,
        ),
    )
