import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from wellstar.llm import sharding
from wellstar.llm.jobs import shard_manifest
from wellstar.llm.sharding import WAVES, assign_shards, build_hash_ring, write_shards


def make_sequential_docs_df(spark, count):
    return spark.range(count).selectExpr("id AS doc_id", "string(id) AS text")


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert {counts[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        len(rows) // num_shards + 1,
    }
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


def test_shard_assignment_matches_sequential_reference(spark, many_partitions):
    rows = (
        assign_shards(make_sequential_docs_df(spark, 1003), 5, virtual_nodes=3)
        .selectExpr("*", "xxhash64(doc_id) AS key")
        .collect()
    )
    positions, owners = (values.tolist() for values in build_hash_ring(5, 3))
    loads = [0] * 5
    capacities = [201, 201, 201, 200, 200]
    for row in sorted(rows, key=lambda row: (row.key % WAVES, row.key)):
        start_index = bisect_left(positions, row.key)
        probe_sequence = enumerate(owners[start_index:] + owners[:start_index])
        hops, shard = next(
            (hops, shard)
            for hops, shard in probe_sequence
            if loads[shard] < capacities[shard]
        )
        assert (row.shard, row.slot, row.hops) == (shard, loads[shard], hops)
        loads[shard] += 1
    assert loads == capacities


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.11), (0.25, 0.07)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    docs_df = make_sequential_docs_df(spark, 20_000)
    before, after = (
        dict(assign_shards(docs_df, n, slack).select("doc_id", "shard").collect())
        for n in (16, 17)
    )
    assert max(Counter(before.values()).values()) <= (1 + slack) * 1250
    assert sum(before[key] != after[key] for key in before) <= most_moved * len(before)


@pytest.mark.parametrize("hot_cell_rows", [20, sharding.HOT_CELL_ROWS])
def test_shards_stay_balanced_with_hot_keys_and_edge_cases(
    spark, many_partitions, monkeypatch, hot_cell_rows
):
    monkeypatch.setattr(sharding, "HOT_CELL_ROWS", hot_cell_rows)
    rows = (
        [(7, "same")] * 100
        + [(None, None)] * 30
        + [(n, "other") for n in range(200)]
        + EDGE_CASE_DOCUMENTS
    )
    sharded_df = assign_shards(
        corpora.with_clashing_columns(
            make_documents_df(spark, rows), "shard", "cell", "rank"
        ),
        16,
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 16)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == corpora.sort_rows(rows)
    corpora.assert_clashing_columns_preserved(sharded_df)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(make_sequential_docs_df(spark, count), 16).collect()
    assert len(rows) == count
    assert_balanced_and_contiguous(rows, 16)


@pytest.mark.parametrize(
    "options", [{"shards": 0}, {"shards": 4, "slack": -1}, {"shards": 10_000}]
)
def test_rejects_invalid_or_oversized_hash_ring(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_sequential_docs_df(spark, 1), **options)


def test_written_shards_read_back_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(make_sequential_docs_df(spark, 300), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_manifest_lists_sizes_and_checksums(spark, sample_dir):
    text_by_id = dict(
        zip(
            *run_sql(sample_dir, "SELECT doc_id, encode(text) FROM documents")
            .to_pydict()
            .values()
        )
    )
    rows = shard_manifest(spark, sample_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in text_by_id.items()
    )


def test_duplicates_are_numbered_except_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(sharding, "HOT_CELL_ROWS", 3)
    rows = [
        (1, "cut"),
        (1, "whole"),
        (1, "whole"),
        (None, "a"),
        (None, "a"),
        (None, None),
        *[(2, "hot")] * 4,
    ]
    expected_epochs = [2, 0, 1, 0, 1, 0, 0, 0, 0, 0]
    numbered_df = sharding.number_duplicates(make_documents_df(spark, rows))
    assert collect_sorted_rows(numbered_df) == corpora.sort_rows(
        (*row, epoch) for row, epoch in zip(rows, expected_epochs)
    )


def test_null_id_filter_is_pushed_down_through_number_duplicates(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    numbered_df = sharding.number_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    plan = corpora.get_executed_plan(numbered_df.filter("doc_id IS NULL"))
    scans = [line for line in plan.splitlines() if "documents.parquet" in line]
    assert scans and all("IsNull(doc_id)" in scan for scan in scans)


def test_ring_lookup_udf_is_evaluated_once(spark, sample_dir):
    assert (
        corpora.get_executed_plan(shard_manifest(spark, sample_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )
