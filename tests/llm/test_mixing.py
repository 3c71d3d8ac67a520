import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.comparison import approx_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from wellstar.llm.jobs import source_mix
from wellstar.llm.mixing import (
    MIX_COLUMNS,
    cyclic_weights,
    mix_manifest,
    mix_sources,
    plan_mix,
)
from wellstar.operators import skew

SOURCES = ["hot", "hot", "b", "hot", None, "c"]
CORPUS = [(n, generate_text(n, n * 7 % 53), SOURCES[n % 6]) for n in range(240)] + [
    (240, generate_text(1, 9), "tiny")
]


def make_corpus_df(spark, rows, num_partitions=3):
    return corpora.make_df(
        spark, rows, "doc_id bigint, text string, source string", num_partitions
    )


def make_weights_df(spark, weights):
    return corpora.make_df(spark, weights, "source string, weight double")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus_df(
        spark, [(1, "", source) for source in ["b", None, "é", "B", "a10", "a9", "b"]]
    )
    assert dict(cyclic_weights(docs_df).collect()) == {
        "B": 1,
        "a10": 2,
        "a9": 3,
        "b": 1,
        "é": 2,
        None: 3,
    }


def test_redistributes_unused_budget_from_exhausted_sources(spark):
    # Of 1,000 words, "a" is capped at 30, pushing "b" to its cap of 270; "c" and "d" split the other 700 in a 1:2 ratio.
    sizes = {"a": 10, "b": 90, "c": 500, "d": 300, "unweighted": 100, "wordless": 0}
    weights = [
        ("a", 3),
        ("b", 1),
        ("b", 1),
        ("c", 1),
        ("d", 2),
        ("wordless", 5),
        ("absent", 9),
    ]
    docs_df = make_corpus_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    assert collect_sorted_rows(
        plan_mix(docs_df, make_weights_df(spark, weights)), "source", "target", "taken"
    ) == approx_rows(
        [
            ("a", 30, 30),
            ("b", 270, 270),
            ("c", 700 / 3, 233),
            ("d", 1400 / 3, 467),
            ("unweighted", 0, 0),
            ("wordless", 0, 0),
        ]
    )


@pytest.mark.parametrize(("copies", "broadcast_bytes"), [(1, 2**20), (3, 0)])
def test_cutoff_matches_sequential_scan_of_each_source_in_hash_order(
    spark, many_partitions, monkeypatch, copies, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_corpus_df(
        spark, CORPUS * copies + [(241, None, "wordless")] * copies
    )
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df), seed=5)
    rows = plan_df.orderBy(
        expr("shiftrightunsigned(xxhash64(5L, doc_id, text), 1)")
    ).collect()
    remaining = {row.source: int(row.target + 0.5) for row in rows}
    allocated = Counter()
    for index, row in [*enumerate(rows)] * 3:
        word_count = min(remaining[row.source], len(corpora.split_words(row.text)))
        allocated[index] += word_count
        remaining[row.source] -= word_count
    assert len(rows) == docs_df.count() and not any(remaining.values())
    expected = sorted((row.doc_id, allocated[index]) for index, row in enumerate(rows))
    assert sorted((row.doc_id, row.taken) for row in rows) == expected


def test_cutoff_is_exact_within_duplicate_rows(spark, many_partitions):
    docs_df = spark.range(30_000, numPartitions=6).selectExpr(
        "bigint(NULL) AS doc_id",
        "'one two three four' AS text",
        "'hot' AS source",
        "NULL AS untyped",
    )
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, [("hot", 1)]), 4 * 30_000 + 4 * 12_345 + 3
    )
    assert collect_sorted_rows(plan_df.groupBy("taken").count()) == [
        (4, 17_654),
        (7, 1),
        (8, 12_345),
    ]


def test_plan_depends_on_seed_but_not_partitioning(spark, configure):
    def collect_plan(num_partitions, seed):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        plan_df = plan_mix(
            make_corpus_df(spark, CORPUS, num_partitions),
            make_weights_df(spark, [("hot", 1)]),
            900,
            seed=seed,
        )
        return collect_sorted_rows(plan_df, "doc_id", "taken")

    assert (
        collect_plan(1, seed=0) == collect_plan(13, seed=0) != collect_plan(13, seed=1)
    )


def test_mix_contains_exact_planned_word_counts(spark):
    rows = CORPUS + [(*row, "odd") for row in EDGE_CASE_DOCUMENTS]
    docs_df = corpora.with_clashing_columns(
        make_corpus_df(spark, rows), "size", "epoch", "key"
    )
    mixed_df = mix_sources(
        docs_df,
        make_weights_df(spark, [("tiny", 1), (None, 1), ("odd", 1), ("hot", -1)]),
        4027,
    )
    word_counts = Counter()
    originals = {(doc_id, text) for doc_id, text, _ in rows}
    for row in (mixed_rows := mixed_df.collect()):
        word_counts[row.source] += len(corpora.split_words(row.text))
        assert any(
            row.doc_id == doc_id and (text or "").startswith(row.text)
            for doc_id, text in originals
        )
        assert row.truncated != ((row.doc_id, row.text) in originals)
    assert word_counts == {"tiny": 27, None: 2000, "odd": 2000}
    assert sorted(row.epoch for row in mixed_rows if row.source == "tiny") == [0, 1, 2]
    assert max(Counter(row.source for row in mixed_rows if row.truncated).values()) == 1
    corpora.assert_clashing_columns_preserved(mixed_df)


def test_manifest_and_mix_match_plan_for_edge_case_and_duplicate_rows(spark):
    rows = 2 * (
        CORPUS
        + [(*row, "odd") for row in EDGE_CASE_DOCUMENTS]
        + [(241, " ", "wordless")]
    )
    docs_df = corpora.with_clashing_columns(
        make_corpus_df(spark, rows), "size", "key", "cut"
    )
    weights_df = make_weights_df(
        spark, [("hot", 2), (None, 1), ("odd", 3), ("wordless", 1)]
    )
    plan_rows = collect_sorted_rows(
        plan_mix(docs_df, weights_df, 150_001), "doc_id", *MIX_COLUMNS
    )
    assert collect_sorted_rows(mix_manifest(docs_df, weights_df, 150_001)) == plan_rows

    remaining = Counter()
    for doc_id, *_, allocated in plan_rows:
        remaining[doc_id] += allocated
    for row in mix_sources(docs_df, weights_df, 150_001).collect():
        assert (words := corpora.split_words(row.text))
        remaining[row.doc_id] -= len(words)
    assert not any(remaining.values())


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = make_corpus_df(spark, [(*row, None) for row in EDGE_CASE_DOCUMENTS])
    expected = corpora.sort_rows(
        (doc_id, 2 * len(corpora.split_words(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        collect_sorted_rows(
            plan_mix(
                docs_df, make_weights_df(spark, [(None, 1)]), 10**12, max_epochs=2
            ),
            "doc_id",
            "taken",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    weights_df = cyclic_weights(docs_df)
    assert (
        mix_sources(docs_df, weights_df).isEmpty()
        and mix_manifest(docs_df, weights_df).isEmpty()
    )


def test_job_allocates_full_budget_without_python_udfs_or_text_shuffle(
    spark, sample_dir
):
    plan_df = source_mix(spark, sample_dir)
    assert not re.search(
        rf"\bExchange|{corpora.PYTHON_OPERATOR_PATTERN}",
        corpora.get_executed_plan(plan_df),
    )
    total_words, allocated_words, within_epoch_limit = plan_df.selectExpr(
        "sum(size)", "sum(taken)", "every(taken <= 3 * size)"
    ).first()
    assert abs(total_words - allocated_words) <= 10 and within_epoch_limit
