"""Tests for the invariants and error bounds of forecasts and approximate aggregations."""

import math

import pytest

from tests.comparison import approx_rows, run_reference_sql, collect_sorted_rows
from wellstar.operators.forecasting import forecast_series
from wellstar.plans import analyses

MONTHS = [year * 100 + month for year in (2024, 2025) for month in range(1, 13)]


def run_forecasts(spark, histories, **options):
    """Forecast histories aligned to the end of `MONTHS`. None marks a month with no row."""
    rows = [
        (name, month, float(value))
        for name, values in histories.items()
        for month, value in zip(MONTHS[-len(values) :], values)
        if value is not None
    ]
    series_df = spark.createDataFrame(rows, "name string, date_key int, value double")
    return forecast_series(series_df, "name", "value", **options)


def test_constant_history_produces_constant_forecast(spark):
    forecast_df = run_forecasts(
        spark, {None: [7.3] * 9, "zero": [0] * 4, "too short": [5] * 3}, horizon=2
    )
    assert collect_sorted_rows(
        forecast_df, "name", "date_key", "history_months", "lower", "forecast", "upper"
    ) == [
        (None, 202601, 9, 7.3, 7.3, 7.3),
        (None, 202602, 9, 7.3, 7.3, 7.3),
        ("zero", 202601, 4, 0, 0, 0),
        ("zero", 202602, 4, 0, 0, 0),
    ]


def test_forecast_tracks_declines_and_shutdowns_but_is_robust_to_outliers(spark):
    histories = {
        "declining": [100 * 0.97 ** (n - 24) for n in range(24)],
        "doubled filing": [100] * 22 + [200, 100],
        "stopped": [100] * 20 + [None] * 4,
    }
    forecast_df = run_forecasts(spark, histories, horizon=1)
    assert collect_sorted_rows(forecast_df, "name", "forecast") == [
        ("declining", pytest.approx(100, rel=0.01)),
        ("doubled filing", pytest.approx(100, rel=0.15)),
        ("stopped", 0),
    ]


def test_prediction_intervals_are_finite_and_ordered_for_extreme_histories(spark):
    histories = {
        "spike": [0.1, None, None, 1e12],
        "crash": [1e12, 1e-9, 1e-9, 1e-9],
        "on and off": [5, None, 5, 0, 5, None],
        "exploding": [10**n for n in range(20)],
    }
    for lower, forecast, upper in collect_sorted_rows(
        run_forecasts(spark, histories), "lower", "forecast", "upper"
    ):
        assert 0 <= lower <= forecast <= upper < math.inf


def test_prediction_intervals_widen_with_horizon_and_confidence_level(spark):
    noisy_histories = {"well": [100, 104, 97, 101, 95, 103, 99, 100]}
    widths_80, widths_95 = (
        [
            width
            for _, width in collect_sorted_rows(
                run_forecasts(spark, noisy_histories, level=level),
                "horizon",
                "upper - lower",
            )
        ]
        for level in (0.8, 0.95)
    )
    assert widths_95 == sorted(set(widths_95))
    assert [w95 / w80 for w95, w80 in zip(widths_95, widths_80)] == pytest.approx(
        [1.959964 / 1.281552] * 6
    )


def test_ignored_months_do_not_affect_forecast(spark):
    history = [90, 100, None, 80, 85, 70]
    forecast_df = run_forecasts(
        spark,
        {"a": history + [1, None], "b": history + [9e9, 5]},
        horizon=3,
        ignore_last=2,
    )
    model_cols = [
        "horizon",
        "history_months",
        "last_value",
        "lower",
        "forecast",
        "upper",
    ]
    assert collect_sorted_rows(
        forecast_df.where("name = 'a'"), *model_cols
    ) == collect_sorted_rows(forecast_df.where("name = 'b'"), *model_cols)
    assert collect_sorted_rows(
        forecast_df.where("name = 'a'"), "date_key", "actual"
    ) == [
        (202511, 1),
        (202512, 0),
        (202601, None),
    ]


@pytest.mark.parametrize(
    "options", [{"horizon": 0}, {"level": 95}, {"ignore_last": -1}]
)
def test_forecast_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        run_forecasts(spark, {}, **options)


@pytest.mark.parametrize(
    "last_month", ["9999-12", "2025-12"], ids=["latest origin", "earlier origin"]
)
def test_well_forecast_outperforms_naive_baseline(
    spark, larger_sample_dir, tmp_path, last_month
):
    filings_df = spark.read.parquet(f"{larger_sample_dir}/filings.parquet")
    filings_df.where(f"production_month <= '{last_month}'").write.parquet(
        f"{tmp_path}/filings.parquet"
    )
    backtest_pdf = analyses.forecast_backtest(spark, str(tmp_path)).toPandas()
    naive_error = (backtest_pdf.actual_boe - backtest_pdf.naive_boe).abs().sum()
    assert (
        backtest_pdf.actual_boe - backtest_pdf.forecast_boe
    ).abs().sum() < naive_error
    assert (
        backtest_pdf.actual_boe.between(
            backtest_pdf.lower_boe, backtest_pdf.upper_boe
        ).mean()
        >= 0.9
    )
    assert (backtest_pdf.upper_boe - backtest_pdf.lower_boe).sum() <= 10 * naive_error


def test_well_histories_and_holdout_months_match_brute_force(spark, messy_dir):
    well_months_pdf = run_reference_sql(messy_dir, "fill_well_gaps").to_pandas()
    expected_forecast, expected_backtest = [], []
    for well_key, well_pdf in well_months_pdf.sort_values("date_key").groupby(
        "well_key"
    ):
        history = (
            well_pdf[well_pdf.observed_boe.notna().cummax()]
            .observed_boe.fillna(0)
            .tolist()
        )
        if len(history) >= 4:
            expected_forecast += [
                (well_key, step, len(history), history[-1]) for step in range(1, 7)
            ]
        if len(history) >= 10:
            expected_backtest += [
                (well_key, step, history[step - 7], history[-7]) for step in range(1, 7)
            ]

    forecast_df = analyses.forecast_well_production(spark, messy_dir)
    backtest_df = analyses.forecast_backtest(spark, messy_dir)
    assert collect_sorted_rows(
        forecast_df, "well_key", "horizon", "history_months", "last_boe"
    ) == approx_rows(expected_forecast)
    assert collect_sorted_rows(
        backtest_df, "well_key", "horizon", "actual_boe", "naive_boe"
    ) == approx_rows(expected_backtest)


def test_region_and_operator_forecasts_reconcile_to_last_month_total(spark, sample_dir):
    monthly_boe = (
        run_reference_sql(sample_dir, "production_trend")
        .sort_by("date_key")["production_boe"]
        .to_pylist()
    )
    region_pdf = analyses.forecast_production(spark, sample_dir).toPandas()
    operator_pdf = analyses.forecast_operator_production(
        spark, sample_dir, horizon=1
    ).toPandas()

    basin_pdf = region_pdf[region_pdf.region == "ALL"]
    assert sorted(basin_pdf.date_key) == list(range(202607, 202613))
    assert basin_pdf.forecast_boe.between(
        min(monthly_boe[-12:]) / 2, 1.5 * max(monthly_boe)
    ).all()
    assert region_pdf[region_pdf.horizon == 1].last_boe.sum() == pytest.approx(
        2 * monthly_boe[-1]
    )
    assert operator_pdf.last_boe.sum() == pytest.approx(monthly_boe[-1])


@pytest.mark.parametrize("folder", ["messy_dir", "larger_sample_dir"])
def test_approx_distinct_well_counts_are_within_tolerance(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_group = {}
    for row in run_reference_sql(data_dir, "marketed_production").to_pylist():
        operator = row["operator_id"]
        year = row["date_key"] // 100
        for group_key in [
            ("operator_year", operator, year),
            ("operator", operator, None),
            ("year", None, year),
            ("total", None, None),
        ]:
            rows_by_group.setdefault(group_key, []).append(row)

    estimates = analyses.approx_producing_wells(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_group)
    for *group_key, boe, well_count in estimates:
        rows = rows_by_group[tuple(group_key)]
        assert boe == pytest.approx(sum(row["volume_boe"] for row in rows))
        assert well_count == pytest.approx(
            len({row["well_key"] for row in rows}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("folder", ["messy_dir", "larger_sample_dir"])
def test_unit_cost_quantiles_are_within_one_percent_rank_error(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    costs_pdf, volumes_pdf = (
        run_reference_sql(data_dir, job).to_pandas()
        for job in ("build_costs", "monthly_volumes")
    )
    unit_costs_pdf = costs_pdf.merge(volumes_pdf).eval(
        "unit_cost = (opex_forage + opex_maintenance) / volume_boe"
    )
    costs_by_group = (
        unit_costs_pdf.groupby(["date_key", "product_type"])
        .unit_cost.agg(sorted)
        .to_dict()
    )

    estimates = analyses.approx_unit_cost_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(costs_by_group)
    for month, product, count, *quantiles in estimates:
        values = costs_by_group[month, product]
        assert count == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            lower_bound = values[max(math.floor((probability - 0.01) * count), 1) - 1]
            upper_bound = values[
                min(math.ceil((probability + 0.01) * count), count - 1)
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
