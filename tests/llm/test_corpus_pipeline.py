from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tests.comparison import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_near_duplicate, generate_text
from wellstar.llm.jobs import BENCHMARK, DOCUMENTS
from wellstar.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(500, 30)


def add_metadata(rows):
    return [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]


@pytest.fixture
def corpus_dir(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 200)) for n in range(30)]
    # Synthetic bad rows: spam, an exact duplicate, a near-duplicate and a leaked benchmark item.
    bad_rows = [
        (100, "buy " * 50),
        (101, clean_rows[1][1]),
        (102, make_near_duplicate(clean_rows[2][1], 1, 2)),
        (103, f"{generate_text(103, 80)} {BENCHMARK_ITEM}"),
    ]
    corpora.make_df(
        spark, add_metadata(clean_rows + bad_rows), DOCUMENTS.ddl
    ).write.parquet(f"{tmp_path}/documents.parquet")
    corpora.make_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.ddl).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_filter_removes_only_its_bad_rows(spark, corpus_dir):
    docs, remaining_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        remaining_ids.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert remaining_ids == [
        [*range(30), 101, 102, 103],
        [*range(30), 103],
        [*range(30)],
    ]


def test_shards_contain_clean_documents_in_target_source_mix(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(corpora.split_words(row.text))
        assert row.doc_id < 30 and row.n_chars == len(row.text)
    assert word_counts == {"a": 1000, "b": 2000, None: 3000}
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert set(Counter(row.shard for row in rows).values()) == {1, 2}


def test_document_epochs_are_distributed_across_shards(spark, corpus_dir):
    full_rows = [(n, f"all of text {n}") for n in range(400)]
    docs = corpora.make_df(
        spark,
        add_metadata(full_rows * 2 + [(n, "all of") for n in range(400)]),
        DOCUMENTS.ddl,
    )
    rows = collect_sorted_rows(
        corpus_pipeline.shard(spark, docs, corpus_dir),
        "doc_id",
        "epoch",
        "text",
        "shard",
        "slot",
    )
    assert [row[:3] for row in rows[:3]] == [
        (0, 0, full_rows[0][1]),
        (0, 1, full_rows[0][1]),
        (0, 2, "all of"),
    ]
    slot_gaps = [
        abs(a[4] - b[4]) for a, b in pairwise(rows) if (a[0], a[3]) == (b[0], b[3])
    ]
    assert len(slot_gaps) < 2 * 800 / 16 and slot_gaps.count(1) < 8


def test_returns_no_shards_when_first_stage_drops_all_rows(spark, tmp_path):
    corpora.make_df(
        spark, add_metadata([(1, None), (2, "too short")]), DOCUMENTS.ddl
    ).write.parquet(f"{tmp_path}/documents.parquet")
    corpora.make_df(spark, [(1, BENCHMARK_ITEM)], BENCHMARK.ddl).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 905, 905, 905, 908]),
        ("near_duplicates", [None, None, 900, 901, 902, 903, 904, 905, 905, 908]),
        ("decontamination", [None, None, 900, 901, 902, 903, 904, 905, 905, 905, 908]),
        ("source_mixing", [None, 903, 904, 905, 905, 905, 908]),
        ("sharding", [None, None, 900, 901, 902, 903, 904, 905, 905, 905, 908]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = corpora.make_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS], DOCUMENTS.ddl
    )
    docs = corpora.with_clashing_columns(
        docs, "kept", "size", "shard", "truncated", "epoch"
    )
    result = stage(spark, docs, corpus_dir)
    assert result.columns == DOCUMENTS.columns + ["epoch", "shard", "slot", "hops"] * (
        name == "sharding"
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == ids
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
