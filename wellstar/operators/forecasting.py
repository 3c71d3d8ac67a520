"""Forecast many monthly time series at once, using only window functions and aggregates.

The method is exponential smoothing with a damped multiplicative trend (see Hyndman, Koehler, Ord and
Snyder, "Forecasting with Exponential Smoothing", 2008). With fixed weights each component is a
discounted sum over the history, so no recursion or Python UDF is needed:

- The level is a weighted mean of recent months, clipped around the median of the last three, so it
  is robust to a single outage or duplicate filing. Two consecutive empty months make it zero.
- The trend is the log-linear slope over the positive months, shrunk towards zero on short histories.
- The prediction interval comes from relative month-over-month changes and widens with the horizon.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame

from wellstar.functions.months import index_to_month_key, month_index
from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.operators.gaps import month_bounds, pad_months

MIN_HISTORY_MONTHS = 4

# Weight of the latest month in the level, and the factor by which a month may deviate from the median.
SMOOTHING = 0.5
CLIP_FACTOR = 1.5

# Monthly decay of observation weights, used for the trend and the prediction interval.
FORGETTING_FACTOR = 0.95

# The trend's ridge penalty in squared months, its monthly bounds, and its damping per forecast step.
TREND_PENALTY = 20.0
TREND_LIMITS = (-0.08, 0.02)
TREND_DAMPING = 0.95


def _clip(value: str, low: str, high: str) -> str:
    return f"least(greatest({value}, {low}), {high})"


def _build_history(
    series: DataFrame, key: str, value: str, ignore_last: int
) -> DataFrame:
    """Zero-fill gaps and add `age`, in months before the forecast origin. `seen` is null in the holdout."""
    _, last_month = month_bounds(series, value)
    padded = pad_months(series, [key], None, last_month).withColumn(
        "origin", last_month - ignore_last
    )
    with_age = padded.withColumns(
        column_map(
            age=f"origin - {month_index('date_key')}",
            actual=f"coalesce({value}, 0)",
            seen="IF(age >= 0, actual, NULL)",
        )
    )
    ordered_window = f"PARTITION BY {key} ORDER BY date_key"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    recent_values = {
        f"back_{age}": f"max(IF(age = {age}, seen, NULL)) OVER ({unbounded_window})"
        for age in range(3)
    }
    return with_age.withColumns(
        column_map(previous=f"lag(seen) OVER ({ordered_window})", **recent_values)
    )


def _fit_model(history: DataFrame, key: str, held_out: int) -> DataFrame:
    """Return one row per series with its fitted level, trend and variance, and its held-out `actuals`."""
    terms = history.withColumns(
        column_map(
            median=_clip("back_0", "least(back_1, back_2)", "greatest(back_1, back_2)"),
            clipped=_clip(
                "seen",
                f"median / {CLIP_FACTOR}",
                f"greatest(median, back_0) * {CLIP_FACTOR}",
            ),
            level_weight=f"IF(age >= 0, power({1 - SMOOTHING}, age), NULL)",
            trend_weight=f"IF(seen > 0, power({FORGETTING_FACTOR}, age), NULL)",
            log_ratio="ln(seen / IF(median > 0, median, 1))",
            change="coalesce(try_divide(2 * (seen - previous), seen + previous), 0)",
            change_weight=f"IF(age >= 0 AND previous IS NOT NULL, power({FORGETTING_FACTOR}, age), NULL)",
        )
    )

    def weighted_mean(term: str, weight: str) -> str:
        return f"try_divide(sum({weight} * ({term})), sum({weight}))"

    def centred_product_with_age(term: str) -> str:
        mean_age = weighted_mean("age", "trend_weight")
        return f"(sum(trend_weight * age * {term}) - {mean_age} * sum(trend_weight * {term}))"

    slope = f"""coalesce({centred_product_with_age("log_ratio")}
        / -({centred_product_with_age("age")} + {TREND_PENALTY}), 0)"""
    actuals = [
        f"max(IF(age = -{step}, actual, NULL))" for step in range(1, held_out + 1)
    ]
    return terms.groupBy(key).agg(
        *aliased_columns(
            origin="max(origin)",
            history_months="int(count(seen))",
            last_value="max(back_0)",
            level=f"greatest(max(median) + {weighted_mean('clipped - median', 'level_weight')}, 0)",
            level_age=weighted_mean("age", "level_weight"),
            trend=_clip(slope, *map(literal, TREND_LIMITS)),
            variance=f"{weighted_mean('change * change', 'change_weight')} / {1 + (1 - SMOOTHING) ** 2}",
            actuals=f"CAST(array({', '.join(actuals)}) AS ARRAY<DOUBLE>)",
        )
    )


def forecast_series(
    series: DataFrame,
    key: str,
    value: str,
    horizon: int = 6,
    level: float = 0.95,
    ignore_last: int = 0,
) -> DataFrame:
    """Forecast a non-negative `value` `horizon` months ahead, from one row per `key` and `date_key`.

    Each history runs from the key's first month to the last month of any key, minus `ignore_last`,
    with missing months as 0. Returns one row per step for each key with enough history, with
    `horizon`, `date_key`, `history_months`, `last_value`, `forecast`, the prediction interval from
    `lower` to `upper` at confidence `level`, and the `actual` value for held-out months.
    """
    if horizon < 1 or ignore_last < 0 or not 0 < level < 1:
        raise ValueError(
            "Need horizon >= 1, ignore_last >= 0 and a level between 0 and 1."
        )
    history = _build_history(
        series.select(key, "date_key", value), key, value, ignore_last
    )
    models = _fit_model(history, key, held_out=min(ignore_last, horizon))
    steps = models.filter(f"history_months >= {MIN_HISTORY_MONTHS}").selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS horizon"
    )
    damping = literal(TREND_DAMPING)
    damped_steps = f"{damping} * (1 - power({damping}, horizon)) / (1 - {damping})"
    z_score = literal(NormalDist().inv_cdf((1 + level) / 2))
    margin = f"{z_score} * level * sqrt(variance * (1 + (horizon - 1) * {literal(SMOOTHING**2)}))"
    return steps.selectExpr(
        key,
        "horizon",
        f"{index_to_month_key('origin + horizon')} AS date_key",
        "history_months",
        "last_value",
        f"level * exp(trend * (level_age + {damped_steps})) AS forecast",
        f"greatest(forecast - {margin}, 0) AS lower",
        f"forecast + {margin} AS upper",
        "try_element_at(actuals, horizon) AS actual",
    )
