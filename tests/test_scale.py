"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests import basins
from tests.basins import SOUTH_WELL_UWI, make_filing
from tests.comparison import assert_same_rows, run_reference_sql
from wellstar.jobs import JOBS
from wellstar.operators import components, skew
from wellstar.reporting import evaluate
from wellstar.star import open_star
from wellstar.storage.scratch import materialize


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


def get_scan_columns(plan):
    """Return the columns read by each file scan."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.sub(r"#\d+L?", "", columns).split(",")) for columns in scans]


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large inputs by disabling size-based broadcasts and lowering the skew thresholds."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, example_dir):
    plan = get_final_plan(JOBS["monthly_volumes"](spark, example_dir))
    assert get_scan_columns(plan) == [
        {"from_to_id", "production_month", "product_id", "activity_id", "volume"}
    ]
    assert "EqualTo(activity_id,PROD)" in plan
    assert plan.count("RLIKE(volume") == 1


@pytest.mark.parametrize(
    "job", ["executive_summary", "esg_summary", "check_carbon_intensity"]
)
def test_report_scans_filings_once_after_summary_pass(spark, example_dir, job):
    assert (
        sum(
            "volume" in scan
            for scan in get_scan_columns(get_final_plan(JOBS[job](spark, example_dir)))
        )
        == 1
    )


def test_production_fact_scans_raw_filings_once_with_parse_once(
    spark, example_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    JOBS["build_production_fact"](spark, example_dir, parse_once=True)
    assert [
        sum("volume" in scan for scan in get_scan_columns(plan)) for plan in plans
    ] == [1, 0, 0]


def test_unused_inputs_are_not_scanned(spark, messy_dir):
    columns = set().union(
        *get_scan_columns(
            get_final_plan(JOBS["check_carbon_intensity"](spark, messy_dir))
        )
    )
    assert columns.isdisjoint({"body", "forage", "amount", "ba_name", "field_name"})


def test_month_bounds_reuses_series_shuffle(spark, example_dir):
    assert "ReusedExchange" in get_final_plan(
        JOBS["fill_well_gaps"](spark, example_dir)
    )


def test_well_dimension_reuses_per_well_report_shuffle(spark, example_dir):
    report_df = evaluate(open_star(spark, example_dir), ["production_boe"], ["uwi"])
    assert (
        sum("volume" in scan for scan in get_scan_columns(get_final_plan(report_df)))
        == 1
    )


def test_edge_contraction_uses_skew_join_for_hub_node(spark, as_if_large):
    edges_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hub', string(-id)) AS a", "string(id) AS b"
    )
    labels_df = materialize(
        edges_df.selectExpr("a AS node", "a AS component").distinct(), "labels"
    )
    assert "SortMergeJoin(skew=true) [a#" in get_final_plan(
        components._contract_edges(edges_df, labels_df)
    )


def test_production_fact_uses_skew_joins_for_hot_well_and_operator_keys(
    spark, land, as_if_large
):
    landing_dir = land()
    for file_index in range(8):
        hot_well_rows = [
            make_filing(SOUTH_WELL_UWI, "2025-01", "OIL", n * 8 + file_index)
            for n in range(2000)
        ]
        hot_operator_rows = [
            make_filing(f"{file_index}{n:015}", "2025-01", "OIL", n)
            for n in range(1000)
        ]
        uniform_rows = [
            make_filing(f"{n:016}", "2025-01", "GAS", file_index, operator=f"{n:04}")
            for n in range(500)
        ]
        basins.write(
            landing_dir, {"filings": hot_well_rows + hot_operator_rows + uniform_rows}
        )

    fact_df = open_star(spark, landing_dir).fact
    skew_join_keys = re.findall(
        r"SortMergeJoin\(skew=true\) \[(\w+)#", get_final_plan(fact_df)
    )
    assert sorted(skew_join_keys) == ["operator_id", "uwi"]
    assert_same_rows(fact_df, run_reference_sql(landing_dir, "build_production_fact"))


def test_only_monthly_prices_are_broadcast_regardless_of_size(
    spark, messy_dir, as_if_large
):
    kpis_df = open_star(spark, messy_dir).kpis
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", get_final_plan(kpis_df)) == [
        "date_key"
    ]
    assert_same_rows(kpis_df, run_reference_sql(messy_dir, "build_monthly_kpis"))
