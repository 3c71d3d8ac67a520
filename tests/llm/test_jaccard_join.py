import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
)
from wellstar.llm import jaccard_join as module
from wellstar.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from wellstar.llm.jaccard_join import drop_near_duplicates, jaccard_join
from wellstar.llm.jobs import near_duplicate_components

SMALL_SKETCH_CELLS = 2**12


def jaccard_join_reference(rows, width, threshold):
    def get_shingles(text):
        words = corpora.split_words(corpora.ascii_lower(text))
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{row} for row in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(str(threshold)):
            link_counts[a] += 1
            link_counts[b] += 1
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in members} - {None}, default=None)
        for members in components
    ]
    return corpora.sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def generate_near_duplicate_corpus():
    """Generate near-duplicates of varying similarity, plus truncated, extended and small-vocabulary texts."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([8, 30, 100, 300]):
        original = generate_text(seed, length)
        texts += [
            original,
            original.upper(),
            *(make_near_duplicate(original, n, n % 7) for n in range(14)),
        ]
        texts += [" ".join(original.split()[n:]) for n in range(0, 8)]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(1, 40))) for _ in range(80)]
    texts += [f"{generate_text(50, 90)} {generate_text(60 + n, n)}" for n in range(20)]
    return list(zip(rng.sample(range(-100, 800), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "cells"),
    [(3, 0.9, SMALL_SKETCH_CELLS), (5, 0.8, 1), (2, 1.0, 7)],
)
def test_links_match_all_pairs_reference(spark, width, threshold, cells):
    rows = generate_near_duplicate_corpus() + EDGE_CASE_DOCUMENTS
    docs_df = corpora.with_clashing_columns(make_documents_df(spark, rows), "size")
    joined_df = jaccard_join(docs_df, width, threshold, cells, count_links=True)
    assert collect_sorted_rows(joined_df) == jaccard_join_reference(
        rows, width, threshold
    )


def test_large_cluster_split_across_tiles_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_SETS", 16)
    original = generate_text(1, 150)
    rows = list(
        enumerate(
            [original] * 30
            + [make_near_duplicate(original, n, 1 + n % 3) for n in range(150)]
        )
    )
    joined_df = jaccard_join(
        make_documents_df(spark, rows), 3, 0.9, SMALL_SKETCH_CELLS, count_links=True
    )
    assert collect_sorted_rows(joined_df) == jaccard_join_reference(rows, 3, 0.9)


def test_clustering_via_representatives_preserves_connected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "TILE_SETS", 8)
    original = generate_text(1, 150)
    texts = [make_near_duplicate(original, n, 1 + n % 4) for n in range(120)]
    for step in range(30):
        texts.append(make_near_duplicate(texts[-1], 200 + step, 1))
    texts += [make_near_duplicate(texts[3], 300 + n, 1) for n in range(40)]
    rows = generate_near_duplicate_corpus() + list(enumerate(texts, 1000))
    joined_df = jaccard_join(make_documents_df(spark, rows), 3, 0.9, SMALL_SKETCH_CELLS)
    assert collect_sorted_rows(joined_df) == [
        row[:3] for row in jaccard_join_reference(rows, 3, 0.9)
    ]


def test_shuffled_text_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_SETS", 32)
    original_verify = module._verify
    original = generate_text(1, 200)
    shuffle_counts = Counter()

    def verify_spy(*args):
        shuffle_counts[size] += args[-1].count()
        return original_verify(*args)

    monkeypatch.setattr(module, "_verify", verify_spy)
    for size in (1000, 2000):
        cluster_df = make_documents_df(
            spark,
            [(n, make_near_duplicate(original, n, 1 + n % 2)) for n in range(size)],
        )
        assert collect_sorted_rows(
            drop_near_duplicates(cluster_df, sketch_cells=2**18), "doc_id"
        ) == [(0,)]
    assert (
        shuffle_counts[2000] < 2.3 * shuffle_counts[1000]
        and shuffle_counts[2000] < 4 * 2000
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [(5, words[:9]), (3, words[:10]), (4, words[:11]), (1, words[:13])]
    docs_df = make_documents_df(spark, [(n, " ".join(text)) for n, text in rows])
    joined_df = jaccard_join(docs_df, 1, 0.9, SMALL_SKETCH_CELLS, count_links=True)
    assert collect_sorted_rows(joined_df) == [
        (1, 13, 1, 0),
        (3, 10, 3, 2),
        (4, 11, 3, 1),
        (5, 9, 3, 1),
    ]


def test_deduplication_keeps_one_row_per_component(spark, either_join):
    original = generate_text(1, 200)
    duplicates = [
        (7, original),
        (None, original),
        (3, make_near_duplicate(original, 1, 1)),
        (3, make_near_duplicate(original, 1, 1)),
    ]
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, duplicates + EDGE_CASE_DOCUMENTS), "leads"
    )
    deduplicated_df = drop_near_duplicates(docs_df, sketch_cells=SMALL_SKETCH_CELLS)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == corpora.sort_rows(
        {duplicates[2], *EDGE_CASE_DOCUMENTS}
    )
    corpora.assert_clashing_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(
        make_documents_df(spark, []), sketch_cells=SMALL_SKETCH_CELLS
    ).isEmpty()


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, width, threshold):
    with pytest.raises(ValueError):
        jaccard_join(make_documents_df(spark, []), width, threshold)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, NEAR_DUPLICATE_COMPONENTS_SQL)
    assert any(expected["n_links"].to_pylist())
    assert_same_rows(
        near_duplicate_components(spark, sample_dir, count_links=True), expected
    )
