"""Tests that jobs on large tables minimise shuffles, bound task size and preserve rows."""

import gzip
import re

import pyarrow.parquet as pq
import pytest
from tests.comparison import collect_sorted_rows
from wellstar import tables
from wellstar.quality.reconciliation import find_unmatched_well_months

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_columns(df):
    """Return the input columns of each shuffle in the physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        explain(df._jdf.queryExecution(), "formatted"),
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def record_shuffles(monkeypatch, store_cls):
    """Patch `store_cls.write` to record the shuffle columns of each table's latest write."""
    shuffles_by_table = {}
    original_write = store_cls.write

    def spy_write(self, table, df, *args, **kwargs):
        shuffles_by_table[table] = get_shuffle_columns(table.project(df))
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(store_cls, "write", spy_write)
    return shuffles_by_table


def test_well_month_reconciliation_is_null_safe(spark):
    shared_keys = [
        (None, 202501),
        ("a", None),
        (None, None),
        ("a", 202501),
        ("a", 202501),
    ]
    fact_df, costs_df = (
        spark.createDataFrame([*shared_keys, unmatched_key], "uwi string, date_key int")
        for unmatched_key in [(None, 1), ("b", None)]
    )
    assert collect_sorted_rows(find_unmatched_well_months(fact_df, costs_df)) == [
        (None, 1, "production sans cout"),
        ("b", None, "cout sans production"),
    ]
