"""Tests that each data quality check passes on valid data and fails on the defect it targets."""

import pytest
from pyspark.sql.functions import expr

from tests import basins
from tests.basins import SOUTH_WELL_UWI, make_filing
from tests.comparison import collect_sorted_rows
from wellstar.constants import UNREGISTERED_REGION
from wellstar.plans import checks
from wellstar.quality import plausibility
from wellstar.quality.rules import (
    AcceptedValues,
    NotNull,
    References,
    Unique,
    count_failures,
)


def replace_column(df, column, sql_expr):
    return df.withColumn(column, expr(sql_expr))


def get_failed_checks(results_df):
    return [row[0] for row in collect_sorted_rows(results_df.filter("failed"))]


def test_missing_input_files_are_reported(spark, tmp_path):
    def get_missing_inputs():
        return collect_sorted_rows(
            checks.check_required_inputs(spark, str(tmp_path)).filter(
                "status = 'error'"
            ),
            "input_name",
        )

    assert get_missing_inputs() == [("EMITTING",), ("GAS_PRICE",), ("WCS",), ("WTI",)]
    basins.write(tmp_path, {"filings": basins.make_example_inputs()["filings"]})
    assert get_missing_inputs() == [("GAS_PRICE",), ("WCS",), ("WTI",)]


@pytest.mark.parametrize(
    ("factor", "failed"), [(1, False), (1.5, False), (0.99, True), (2, True)]
)
def test_co2e_ratio_check_fails_when_out_of_range(spark, factor, failed):
    fact_df = spark.createDataFrame(
        [(4.0, 4.0 * factor)], "co2_tonnes double, co2eq_tonnes double"
    )
    assert plausibility.co2e_ratio(fact_df).first().failed is failed


def test_unregistered_region_is_checked_only_on_emission_share(spark):
    def get_failed_regions(unregistered_co2):
        regions = [("Nord", 1000.0, 80.0), ("Sud", 1000.0, 4.0), ("Central", 0.0, 6.0)]
        rows = [*regions, (UNREGISTERED_REGION, 1.0, unregistered_co2)]
        kpis_df = spark.createDataFrame(
            rows, "region string, production_boe double, co2_tonnes double"
        )
        return get_failed_checks(plausibility.carbon_intensity(kpis_df))

    assert get_failed_regions(10.0) == ["Sud"]
    assert get_failed_regions(11.0) == [UNREGISTERED_REGION, "Sud"]


def test_positive_only_excludes_zero_volume_well_months(spark, land):
    landing_dir = land(filings=[make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", 0)])
    assert checks.check_shared_universe(spark, landing_dir).count() == 1
    assert checks.check_shared_universe(
        spark, landing_dir, positive_only=True
    ).isEmpty()


def test_unit_cost_bounds_are_inclusive(spark, land):
    rates = {"zero": 0.0, "least": 2.0, "most": 60.0, "over": 60.001}
    landing_dir = land(
        filings=[make_filing(well, "2025-06", "OIL", 0.7) for well in rates],
        well_rates=[
            (well, "OIL", rate * 0.3, rate * 0.7) for well, rate in rates.items()
        ],
    )
    assert collect_sorted_rows(checks.check_unit_cost(spark, landing_dir), "uwi") == [
        ("over",),
        ("zero",),
    ]


def test_empty_inputs_are_reported_without_raising(spark, land):
    assert collect_sorted_rows(
        checks.check_required_inputs(spark, land(filings=[], price_feeds=[]))
    ) == [
        ("EMITTING", 0, "error"),
        ("FLARE", 0, "info"),
        ("GAS_PRICE", 0, "error"),
        ("WCS", 0, "error"),
        ("WTI", 0, "error"),
    ]


def test_structural_rules_count_failing_rows_or_distinct_values(spark):
    tables = {
        "child": spark.createDataFrame(
            [(key,) for key in [*"aabbbc", None, None, None]], "k string"
        ),
        "parent": spark.createDataFrame([("a",), ("a",), (None,)], "k string"),
    }
    rules = [
        NotNull("child", "k"),
        Unique("child", "k"),
        AcceptedValues("child", "k", ["a", "c"]),
        AcceptedValues("parent", "k", ["a"]),
        References("child", "k", "parent", "k"),
    ]
    assert collect_sorted_rows(
        count_failures(tables, rules), "rule", "table_name", "failures"
    ) == [
        ("accepted_values", "child", 1),
        ("accepted_values", "parent", 0),
        ("not_null", "child", 3),
        ("relationships", "child", 4),
        ("unique", "child", 2),
    ]
