"""Tests comparing the generic operators with brute-force results across many partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc_nulls_last

from tests.comparison import approx_rows, collect_sorted_rows
from wellstar.operators.components import connected_components
from wellstar.operators.gaps import fill_gaps, month_bounds, pad_months
from wellstar.operators.ranking import (
    dense_rank,
    dense_ranks,
    exact_percentiles,
    number_rows,
)
from wellstar.operators.rows import latest_per_key, preview, align_by_key
from wellstar.periods import to_month_index

pytestmark = pytest.mark.usefixtures("many_partitions")

MONTHS = [202410, 202411, 202412, 202501, 202502, 202503, 202504]


@pytest.fixture
def scores():
    """Return rows where about a third share one value, so the tie spans several sorted blocks."""
    rng = random.Random(1)
    values = [*map(float, range(-20, 140)), *[5.0] * 90, *[None] * 20]
    return [
        (n, rng.choice(["a", "a", "b", None]), rng.choice(values)) for n in range(600)
    ]


def test_fill_gaps_matches_pandas(spark):
    rng = random.Random(2)
    observations = {
        key: {month: float(rng.randrange(4)) for month in rng.sample(MONTHS, size)}
        for key, size in [(None, 2), ("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 7)]
    }
    rows = [
        (key, *point)
        for key, points in observations.items()
        for point in points.items()
    ]
    series_df = spark.createDataFrame(rows, "key string, date_key int, value double")

    expected = []
    for key, points in observations.items():
        series_with_gaps = pd.Series(points).reindex(MONTHS)
        filled = zip(
            MONTHS,
            series_with_gaps.ffill().bfill(),
            series_with_gaps.interpolate(limit_direction="both"),
        )
        expected += [
            (key, month, points.get(month), *values) for month, *values in filled
        ]
    filled = fill_gaps(series_df, ["key"], "value", *month_bounds(series_df, "value"))
    assert collect_sorted_rows(filled) == approx_rows(expected)


def test_pad_months_supports_per_key_start_month(spark):
    series_df = spark.createDataFrame(
        [("a", 202412, 1), ("b", 202502, 2)], "key string, date_key int, n int"
    )
    assert collect_sorted_rows(
        pad_months(series_df, ["key"], None, to_month_index(202502))
    ) == [
        ("a", 202412, 1),
        ("a", 202501, None),
        ("a", 202502, None),
        ("b", 202502, 2),
    ]


def test_number_rows_matches_python_sort(spark, scores):
    df = spark.createDataFrame(scores, "id int, team string, value double")
    sorted_rows = sorted(
        scores, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    numbered_df = number_rows(df, [desc_nulls_last("value"), "id"], "place")
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate((row[0] for row in sorted_rows), 1)
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_dense_rank_matches_window_function(spark, scores, within):
    df = spark.createDataFrame(scores, "id int, team string, value double")
    window = f"{'PARTITION BY team' if within else ''} ORDER BY value DESC NULLS LAST"
    ranked_df = dense_rank(df, "value", within, "id", "place")
    assert collect_sorted_rows(ranked_df, "id", "place") == collect_sorted_rows(
        df, "id", f"dense_rank() OVER ({window})"
    )


def test_multiple_dense_ranks_match_window_functions(spark, scores, many_partitions):
    df = spark.createDataFrame(scores, "id int, team string, value double")
    ranked_df = dense_ranks(df, "value", "id", {"overall": [], "in_team": ["team"]})
    format_rank_sql = "dense_rank() OVER ({} ORDER BY value DESC NULLS LAST)".format
    expected = collect_sorted_rows(
        df, "id", format_rank_sql(""), format_rank_sql("PARTITION BY team")
    )
    assert collect_sorted_rows(ranked_df, "id", "overall", "in_team") == expected


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(3)
    histogram = [("wide", rng.random(), rng.randrange(1, 4)) for _ in range(500)]
    histogram += [("wide", 0.5, 400), ("one", 3.0, 1), ("two", 1.0, 1), ("two", 2.0, 1)]
    histogram += [("even", float(n), 1) for n in range(41)]
    probabilities = {"least": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "most": 1.0}

    expected = []
    for group in ("even", "one", "two", "wide"):
        values = [
            value
            for name, value, frequency in histogram
            if name == group
            for _ in range(frequency)
        ]
        expected.append(
            (group, len(values), *np.quantile(values, list(probabilities.values())))
        )
    df = spark.createDataFrame(histogram, "name string, value double, n bigint")
    assert collect_sorted_rows(
        exact_percentiles(df, "name", "value", "n", probabilities)
    ) == approx_rows(expected, 1e-12)


@pytest.mark.parametrize("tasks", [1, 16])
def test_connected_components_handles_chains_hubs_and_cycles(spark, tasks):
    chain = [f"c{n:04}" for n in range(700)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [*zip(chain, chain[1:]), *(("hub", spoke) for spoke in spokes)]
    edges += [
        ("x", "y"),
        ("y", "é"),
        ("é", "x"),
        ("y", "x"),
        ("", ""),
        ("self", "self"),
    ]
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(tasks)

    nodes_by_component = {}
    for row in connected_components(edges_df).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    expected = [chain, ["hub", *spokes], ["x", "y", "é"], [""], ["self"]]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_operators_accept_empty_dataframes(spark):
    empty_df = spark.createDataFrame([], "a string, b string, value double, n bigint")
    assert connected_components(empty_df.select("a", "b")).isEmpty()
    assert number_rows(empty_df, ["a"], "place").isEmpty()
    assert dense_rank(empty_df, "value", ["a"], "b", "place").isEmpty()
    assert exact_percentiles(
        empty_df.drop("b"), "a", "value", "n", {"p50": 0.5}
    ).isEmpty()


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    versions = [("a", 9, None), ("a", 1, "old"), ("b", 2, "x")]
    df = spark.createDataFrame(versions, "k string, n int, v string")
    assert collect_sorted_rows(latest_per_key(df, ["k"], "n")) == [
        ("a", 9, None),
        ("b", 2, "x"),
    ]


def test_align_by_key_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "k string, y int")
    assert collect_sorted_rows(align_by_key([left_df, right_df], ["k"])) == [
        (None, 1, 3),
        ("a", 2, None),
        ("b", None, 4),
    ]


def test_preview_returns_first_rows_in_sort_order(spark):
    assert [row.id for row in preview(spark.range(99, 0, -1), ["id"]).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_preview_breaks_ties_on_remaining_columns_and_sorts_nulls_last(
    spark, partitions
):
    rows = [("z", None), (None, 1), ("b", 2), ("b", 1), ("a", 1), ("a", 1), ("a", 2)]
    df = spark.createDataFrame(rows, "name string, month int").repartition(partitions)
    assert collect_sorted_rows(preview(df, ["month"], 3)) == [
        (1, "a", 1),
        (2, "a", 1),
        (3, "b", 1),
    ]
    assert collect_sorted_rows(preview(df, ["month"], 3, descending=True)) == [
        (1, "a", 2),
        (2, "b", 2),
        (3, "a", 1),
    ]
    assert collect_sorted_rows(preview(df, ["month"], 99))[3::3] == [
        (4, None, 1),
        (7, "z", None),
    ]
    assert preview(df, ["month"], 0).isEmpty()
    with pytest.raises(ValueError, match="year"):
        preview(df, ["year"])
