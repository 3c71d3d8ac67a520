import random
import re
import time

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from wellstar.llm import decontamination
from wellstar.llm.decontamination import drop_contaminated, find_contamination
from wellstar.llm.definitions import BENCHMARK_OVERLAP_SQL
from wellstar.llm.jobs import benchmark_overlap
from wellstar.llm.tasks.winnowing import winnow

QUESTION = "Which of the seven rivers flows past the old mill at Élan first?"


def make_benchmark_df(spark, items):
    return corpora.make_df(spark, items, "item_id bigint, text string")


def find_contamination_reference(rows, items, window):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.ascii_lower(text))

    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_window.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return corpora.sort_rows(results)


@pytest.mark.parametrize(
    ("window", "gram", "filter_bits"), [(10, 6, 2**20), (10, 1, 64), (7, 7, 2**20)]
)
def test_contamination_matches_brute_force_reference(
    spark, monkeypatch, window, gram, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = random.Random(window + gram)

    def make_random_text(word_limit):
        return " ".join(
            rng.choices(["a", "B", "é"], [5, 3, 1], k=rng.randrange(word_limit))
        )

    items = [(n, f"{make_random_text(30)} é b é a é") for n in range(12)]
    items += [
        (12, "one"),
        (13, None),
        (14, "?!"),
        (None, generate_text(907, 15)),
        (2, generate_text(908, 500)),
        items[0],
    ]
    rows = (
        [(n, make_random_text(120)) for n in range(150)]
        + [(150, "a " * 500)]
        + EDGE_CASE_DOCUMENTS
    )
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, rows), "n_words", "marks"
    )
    contamination_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), window, gram
    )
    assert collect_sorted_rows(
        contamination_df.drop("passages")
    ) == find_contamination_reference(rows, items, window)


def test_locates_passages_ignoring_case_and_punctuation(spark):
    quoted = "WHICH of the seven rivers -- flows past the old mill,\nat Élan first"
    nine_words = "of the seven rivers flows past the old mill"
    text = f"𝔘n début. {quoted}! Then {nine_words}. Again: {nine_words} at noon."
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [(4, QUESTION)])
    ).collect()
    assert [(text[p.start : p.end], p.n_words) for p in row.passages] == [
        (quoted, 13),
        (f"{nine_words} at", 10),
    ]


def test_windows_do_not_cross_document_or_item_boundaries(spark):
    halves = [(1, " ".join(QUESTION.split()[:6])), (2, " ".join(QUESTION.split()[6:]))]
    items = [
        (1, f"{generate_text(1, 10)} {halves[0][1]}"),
        (2, f"{halves[1][1]} {generate_text(2, 10)}"),
    ]
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, halves, 1),
            make_benchmark_df(spark, [(1, QUESTION)]),
        ),
        "n_hit",
    ) == [(0,), (0,)]
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, [(1, QUESTION)]),
            make_benchmark_df(spark, items).coalesce(1),
        ),
        "n_hit",
    ) == [(0,)]


def test_winnowing_covers_every_window_and_selects_about_a_third_of_ngrams():
    hashes = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    positions = winnow(hashes, np.zeros(len(hashes)), span=10, gram=6)[:, 0]
    assert np.diff(positions).max() == 5
    assert len(positions) == pytest.approx(10_000, rel=0.03)


def test_shared_template_does_not_cause_all_pairs_comparison(spark):
    template = "which of the following is the best answer to"
    count = 10_000
    items = [(n, f"{template} riddle{n} today") for n in range(count)]
    rows = [
        (n, f"ask{n} {template} {'question' if n % 100 else 'riddle'}{n}")
        for n in range(count)
    ]
    start_time = time.monotonic()
    actual = collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).drop("passages")
    )
    # Comparing each document with each item would take many minutes.
    assert time.monotonic() - start_time < 120
    assert actual == find_contamination_reference(rows, items, 10)


def test_drops_only_contaminated_rows(spark, either_join):
    contaminated_rows = [
        (905, f"{generate_text(1, 30)} {QUESTION}"),
        (None, QUESTION),
        (None, QUESTION),
    ]
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_DOCUMENTS)
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, QUESTION)]))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == corpora.sort_rows(
        EDGE_CASE_DOCUMENTS
    )
    corpora.assert_clashing_columns_preserved(clean_df)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()
    contamination_df = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(contamination_df) == [(1, 13, 0, [], [])]


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)
