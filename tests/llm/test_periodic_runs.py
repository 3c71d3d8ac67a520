import hashlib
import random
import time
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from wellstar.llm.jobs import looping_passages
from wellstar.llm.periodic_runs import find_periodic_runs, summarise_runs
from wellstar.llm.tasks import diagonals
from wellstar.llm.tasks.diagonals import RunThresholds, find_runs


def find_runs_reference(text, min_words=6, min_repeats=4):
    """Return the periodic runs and collapsed text. Periods are tried in ascending order, so each run gets its smallest period."""
    words = corpora.split_words(text)
    word_to_id = {word: index for index, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return runs, " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def summarise_runs_reference(doc_id, text):
    runs, collapsed = find_runs_reference(text)
    longest = max(runs, key=lambda run: run[1], default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    longest_run_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    )
    digests = [
        hashlib.sha256(part.encode()).hexdigest() for part in (runs_csv, collapsed)
    ]
    return (doc_id, len(runs), *longest_run_stats, *digests)


def scan(texts, min_words=6, min_repeats=4):
    results = find_runs(
        pa.array(texts, pa.string()), RunThresholds(min_words, min_repeats)
    ).to_pylist()
    return [
        ([tuple(run.values()) for run in row["runs"]], row["text"]) for row in results
    ]


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


# Short strings, recursively concatenated or repeated. The last repetition may be partial.
NESTED_LOOPS = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda parts: st.lists(parts, min_size=2, max_size=3).map("".join)
    | st.tuples(parts, st.floats(2, 6)).map(
        lambda pair: (pair[0] * 6)[: int(len(pair[0]) * pair[1])][:600]
    ),
    max_leaves=8,
).map(" ".join)


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(NESTED_LOOPS, min_size=1, max_size=3),
    st.sampled_from([(6, 4), (1, 3), (20, 3), (4, 5)]),
)
def test_runs_match_brute_force_reference(texts, limits):
    assert scan(texts, *limits) == [
        find_runs_reference(text, *limits) for text in texts
    ]


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (13, 3)])
def test_finds_minimum_length_run_at_every_offset(limits):
    for period in range(1, 35):
        length = RunThresholds(*limits).shortest(period)
        run_words = [f"w{index % period}" for index in range(length)]
        prefixes = [[f"lead{index}" for index in range(offset)] for offset in range(66)]
        results = scan(
            [
                " ".join(prefix + run_words[:end])
                for end in (length, length - 1)
                for prefix in prefixes
            ],
            *limits,
        )
        assert [runs for runs, _ in results] == [
            [(offset, length, period)] for offset in range(66)
        ] + [[]] * 66


def test_highly_repetitive_texts_match_reference():
    rng = random.Random(0)
    texts = [
        fibonacci_word(1500),
        " ".join(rng.choices("ab", [5, 1], k=1500)),
        ("a " * 70 + "b ") * 9,
    ]
    for limits in [(6, 4), (3, 3)]:
        assert scan(texts, *limits) == [
            find_runs_reference(text, *limits) for text in texts
        ]


def test_scans_highly_repetitive_texts_in_near_linear_time():
    start_time = time.process_time()
    rng = random.Random(0)
    assert scan(["a " * 300_000]) == [([(0, 300_000, 1)], "a")]
    assert scan([("a " * 999 + "b ") * 100])[0][1] == "a b"
    assert scan([fibonacci_word(100_000)])[0][0] == []
    random_words = rng.choices("ab", k=100_000)
    expected_run_count = sum(len(list(run)) >= 6 for _, run in groupby(random_words))
    assert (
        sum(period == 1 for _, _, period in scan([" ".join(random_words)])[0][0])
        == expected_run_count
    )
    assert time.process_time() - start_time < 30


def make_sparse_table_text(num_cells):
    return " ".join(random.Random(0).choices("01", [49, 1], k=num_cells))


@pytest.mark.parametrize("vocabulary", [0, 255, 65_535])
def test_sparse_table_runs_are_independent_of_batch_vocabulary_size(vocabulary):
    other_words = " ".join(["0", *(f"w{index}" for index in range(vocabulary))])
    table = make_sparse_table_text(300)
    periodic_text = f"{table} {f'{table[:139]} 1 ' * 5} {table}"
    assert scan([other_words, periodic_text])[1] == find_runs_reference(periodic_text)


def test_sparse_table_scan_checks_fewer_lags_than_words(monkeypatch):
    checked_lags = []
    original_matched = diagonals._ScanState._matched

    def matched_spy(state, position, lag):
        checked_lags.append(lag)
        return original_matched(state, position, lag)

    monkeypatch.setattr(diagonals._ScanState, "_matched", matched_spy)
    scan([make_sparse_table_text(100_000)])
    assert len(checked_lags) < 100_000


def test_nested_runs_collapse_and_matching_is_case_sensitive(spark):
    rows = [
        (1, "Go:\n" + "ha ha ha ha ha ha !\t" * 4 + " end"),
        (2, "no No no NO no No"),
        (3, "x " * 5),
    ]
    assert collect_sorted_rows(
        find_periodic_runs(make_documents_df(spark, rows)),
        "doc_id",
        "runs",
        "collapsed_text",
    ) == [
        (1, [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)], "Go: ha ! end"),
        (2, [], "no No no NO no No"),
        (3, [], "x x x x x"),
    ]


def test_handles_edge_case_rows_and_longest_run_ties(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a " * 8 + "b c " * 4),
        *[(2, "a a a")] * 2,
        (3, f"{generate_text(3, 700)} " * 5),
    ]
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, rows, 1), "Runs", "found", "longest"
    )
    runs_df = find_periodic_runs(docs_df)
    corpora.assert_clashing_columns_preserved(runs_df)
    long_text_row = runs_df.filter("doc_id = 908").first()
    assert (long_text_row.n_words, long_text_row.runs) == (60_000, [])
    assert collect_sorted_rows(
        summarise_runs(runs_df.filter("doc_id IS DISTINCT FROM 908"))
    ) == corpora.sort_rows(
        summarise_runs_reference(*row) for row in rows if row[0] != 908
    )
    assert find_periodic_runs(make_documents_df(spark, [])).isEmpty()


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError):
        find_periodic_runs(make_documents_df(spark, []), min_repeats=2)


def test_job_reports_all_documents_without_shuffle(spark, sample_dir):
    rows = zip(
        *run_sql(sample_dir, "SELECT doc_id, text FROM documents").to_pydict().values()
    )
    report_df = looping_passages(spark, sample_dir)
    assert "Exchange" not in corpora.get_executed_plan(report_df)
    assert collect_sorted_rows(report_df) == corpora.sort_rows(
        summarise_runs_reference(*row) for row in rows
    )
