import math
import random
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from wellstar.llm import totals
from wellstar.llm.cross_entropy import (
    NGRAM_ORDER,
    PRIOR_WEIGHT,
    cross_entropy_difference,
)
from wellstar.llm.jobs import DOCUMENTS, LABELS, cross_entropy_scores
from wellstar.llm.tasks import cells
from wellstar.sources.landing import Landing


def cross_entropy_reference(rows, target_ids, order, prior_weight):
    texts = [corpora.split_words(corpora.ascii_lower(text)) for _, text in rows]
    target_counts = Counter(
        word
        for row, words in zip(rows, texts)
        if row[0] in target_ids
        for word in words
    )
    vocab_size = sum(count > 1 for count in target_counts.values()) + 2
    texts = [
        [" start"] * (order - 1) * bool(words)
        + [w if target_counts[w] > 1 else " rare" for w in words]
        for words in texts
    ]
    ngram_counts = [
        Counter(
            tuple(t[end - n : end])
            for n in range(order + 1)
            for end in range(max(n, 1), len(t) + 1)
        )
        for t in texts
    ]
    training_masks = [[doc_id in target_ids for doc_id, _ in rows], [True] * len(rows)]
    model_counts = [Counter(), Counter()]
    for total, mask in zip(model_counts, training_masks):
        for counts in compress(ngram_counts, mask):
            total.update(counts)

    def compute_loss(row, model):
        def get_scaled_count(ngram):
            return (
                (
                    model_counts[model][ngram]
                    - training_masks[model][row] * ngram_counts[row][ngram]
                )
                * model_counts[0][()]
                / model_counts[model][()]
            )

        token_losses, tokens = [], texts[row]
        for end in range(order, len(tokens) + 1):
            probability = 1 / vocab_size
            for n in range(1, order + 1):
                ngram, weight = tuple(tokens[end - n : end]), (
                    vocab_size if n == 1 else prior_weight
                )
                probability = (get_scaled_count(ngram) + weight * probability) / (
                    get_scaled_count(ngram[:-1]) + weight
                )
            token_losses.append(-math.log2(probability))
        return sum(token_losses) / len(token_losses) if token_losses else None

    return corpora.sort_rows(
        (rows[n][0], max(len(t) - order + 1, 0), compute_loss(n, 0), compute_loss(n, 1))
        for n, t in enumerate(texts)
    )


def make_ids_df(spark, doc_ids):
    return corpora.make_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


@pytest.mark.parametrize(
    ("order", "broadcast_words"), [(1, 5000), (2, 5000), (3, 5), (2, 0)]
)
def test_losses_match_reference(spark, order, broadcast_words):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices(["the", "Of", "of", "x", f"rare{n}"], k=n % 17)))
        for n in range(60)
    ]
    rows += EDGE_CASE_DOCUMENTS
    target_ids = {*range(0, 60, 3), 901, 905, 5000}
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, rows, 5), "block", "score"
    )
    actual = collect_sorted_rows(
        cross_entropy_difference(
            docs_df,
            make_ids_df(spark, [*target_ids, 3, None]),
            order,
            7.0,
            broadcast_words,
        )
    )
    expected = cross_entropy_reference(rows, target_ids, order, 7.0)
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(
        score == pytest.approx(a - b) if n else score is None
        for _, n, a, b, score in actual
    )


def test_three_level_aggregation_without_broadcast_matches_reference(
    spark, monkeypatch, nothing_fits_a_broadcast
):
    monkeypatch.setattr(totals, "FAN", 3)
    rows = [(n, corpora.generate_text(n % 25, 5 * n)) for n in range(40)] + [
        (40, None)
    ] * 20
    target_ids = set(range(0, 40, 2))
    actual = collect_sorted_rows(
        cross_entropy_difference(
            make_documents_df(spark, rows, 20), make_ids_df(spark, target_ids), 2, 7.0
        )
    )
    assert [row[:4] for row in actual] == [
        pytest.approx(row) for row in cross_entropy_reference(rows, target_ids, 2, 7.0)
    ]


def test_partition_counts_returns_fixed_number_of_balanced_buckets():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64))
    buckets = cells.partition_counts(
        7, keys, np.ones((2, len(keys)), np.int64), totals.FAN
    )
    assert (
        len(buckets) == totals.FAN
        and max(buckets["keys"].to_pylist()) < 1.2 * len(keys) / totals.FAN
    )
    assert buckets["cell"].nbytes < 7 * len(keys)


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark):
    scored_df = cross_entropy_difference(
        make_documents_df(spark, [(1, "a b a"), (2, None)]), make_ids_df(spark, [])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "score") == [(1, 0.0), (2, None)]
    assert cross_entropy_difference(
        make_documents_df(spark, []), make_ids_df(spark, [1])
    ).isEmpty()


@pytest.mark.parametrize("order", [2, 7])
def test_rare_target_words_outside_broadcast_vocabulary_are_counted_separately(
    spark, order
):
    rare_text, junk_text = (
        " ".join(f"{prefix}{n}" for n in range(3000)) for prefix in ("rare", "junk")
    )
    rows = [
        (1, f"the the {rare_text}"),
        (2, f"the the {rare_text} once"),
        (3, rare_text),
        (4, junk_text),
        (5, junk_text),
        (6, None),
    ]
    actual = collect_sorted_rows(
        cross_entropy_difference(
            make_documents_df(spark, rows, 6), make_ids_df(spark, [1, 2]), order, 7.0, 1
        )
    )
    expected = cross_entropy_reference(rows, {1, 2}, order, 7.0)
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert actual[2][4] < 0 < actual[3][4]


@pytest.mark.parametrize(("order", "prior_weight"), [(0, 1.0), (2, 0.0)])
def test_rejects_zero_order_or_prior_weight(spark, order, prior_weight):
    with pytest.raises(ValueError):
        cross_entropy_difference(
            make_documents_df(spark, []), make_ids_df(spark, []), order, prior_weight
        )


def test_held_out_high_quality_documents_rank_before_low_quality(
    spark, larger_sample_dir
):
    landing = Landing(spark, larger_sample_dir)
    labels_df = landing.read(LABELS).filter("toxic = 0")
    target_filter = "quality = 1 AND doc_id % 4 > 0"
    scored_df = cross_entropy_difference(
        landing.read(DOCUMENTS), labels_df.filter(target_filter)
    )
    held_out_rows = scored_df.join(
        labels_df.filter(f"NOT ({target_filter})"), "doc_id"
    ).collect()
    bad_scores, good_scores = (
        [row.score for row in held_out_rows if row.quality == quality]
        for quality in (0, 1)
    )
    assert (
        sum(a < b for a in good_scores for b in bad_scores)
        >= 0.9 * len(good_scores) * len(bad_scores)
        > 0
    )


def test_job_uses_high_quality_non_toxic_documents_as_target(spark, sample_dir):
    rows = list(
        zip(
            *run_sql(sample_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
    target_ids = run_sql(
        sample_dir, "SELECT doc_id FROM labels WHERE quality = 1 AND toxic = 0"
    )["doc_id"].to_pylist()
    expected = cross_entropy_reference(rows, set(target_ids), NGRAM_ORDER, PRIOR_WEIGHT)
    assert collect_sorted_rows(
        cross_entropy_scores(spark, sample_dir).drop("score")
    ) == [pytest.approx(row) for row in expected]
