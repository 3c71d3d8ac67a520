import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.comparison import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from wellstar.llm import cotraining
from wellstar.llm.cotraining import score_quality
from wellstar.llm.jobs import DOCUMENTS, LABELS, quality_scores
from wellstar.sources.landing import Landing

PAGES_DDL = "doc_id bigint, text string, source string, lang string"
LABELS_DDL = "doc_id bigint, quality int"


def build_dense_features(texts, page_buckets):
    """Build dense matrices of hashed word, character and page metadata features, with one row per text."""
    word_buckets, char_features = [], []
    for text in texts:
        word_counts = Counter(corpora.split_words(corpora.ascii_lower(text)))
        word_buckets.append(
            Counter(
                xxhash.xxh3_64_intdigest(word.encode()) % 2**18 for word in word_counts
            )
        )
        data, num_words = f"{text or ''} ".encode(), max(word_counts.total(), 1)
        diversity = [
            len(word_counts) / num_words,
            sum(n * (n - 1) for n in word_counts.values()) / num_words**2,
        ]
        ratios = [
            *np.bincount([min(byte, 128) for byte in data], minlength=129) / len(data),
            *diversity,
        ]
        char_features.append([*np.rint(255 * np.sqrt(ratios)) / 255, 1])
    active_buckets = sorted(set().union(*word_buckets))
    page_features = [
        [bucket in row for bucket in range(256)] + [1] for row in page_buckets
    ]
    return (
        np.array([[row[bucket] for bucket in active_buckets] for row in word_buckets]),
        np.array(char_features),
        np.array(page_features),
    )


def cotrain_reference(
    word_features, char_features, page_features, labels, holdout_mask, exchanges
):
    """Return each row's content, metadata and combined probabilities, and the exchanged pseudo-label count."""

    def calibrate(scores, prior):
        inputs = np.column_stack([*scores, np.ones(len(labels))])
        coefs = prior_coefs = np.array([prior] * len(scores) + [0.0])
        for _ in range(200):
            holdout = inputs[holdout_mask]
            probs = 1 / (1 + np.exp(-holdout @ coefs))
            gradient = holdout.T @ ((labels[holdout_mask] > 0) - probs) - (
                coefs - prior_coefs
            )
            hessian = holdout.T * probs * (1 - probs) @ holdout + np.eye(len(coefs))
            coefs = coefs + 0.2 * np.linalg.solve(hessian, gradient)
        return inputs @ coefs

    def fit_predict_ridge(features, targets, penalty):
        weighted = features.T * weights * (targets != 0)
        gram = weighted @ features + penalty * np.eye(len(weighted))
        return features @ np.linalg.solve(gram, weighted @ targets)

    weights = (
        np.where(
            labels, 1.0, min(0.1, 0.25 * np.sum(labels != 0) / np.sum(labels == 0))
        )
        * ~holdout_mask
    )
    logits = np.zeros((2, len(labels)))
    num_pseudo_labels = 0
    for _ in range(exchanges + 1):
        page_targets, content_targets = np.where(
            labels, labels, np.sign(logits) * (np.abs(logits) >= np.log(19))
        )
        num_pseudo_labels += min(
            np.sum(page_targets != labels), np.sum(content_targets != labels)
        )
        pos_counts, neg_counts = (
            weights * (content_targets == sign) @ word_features for sign in (1, -1)
        )
        smoothing = 1 / min(pos_counts.sum(), neg_counts.sum())
        log_ratios = np.log(pos_counts / pos_counts.sum() + smoothing) - np.log(
            neg_counts / neg_counts.sum() + smoothing
        )
        content_scores = [
            word_features @ log_ratios / np.maximum(word_features.sum(axis=1), 1),
            fit_predict_ridge(char_features, content_targets, 0.1),
        ]
        logits = np.array(
            [
                calibrate(content_scores, 2.0),
                calibrate([fit_predict_ridge(page_features, page_targets, 1.0)], 2.0),
            ]
        )
    return (
        1 / (1 + np.exp(-np.column_stack([*logits, calibrate(logits, 0.5)]))),
        num_pseudo_labels,
    )


def test_cotraining_matches_dense_reference_including_edge_cases(spark, either_join):
    rng = random.Random(1)
    rows = []
    labels_by_id = {905: 1, 903: 0}
    for doc_id in range(500):
        is_good = doc_id % 3 > 0
        spam_words = rng.choices(
            ["BUY", "now", "$$$", f"x{doc_id}"], k=rng.randrange(9 if is_good else 60)
        )
        source = rng.choices(
            ["library", "casino", None], [9, 1, 1] if is_good else [1, 9, 1]
        )[0]
        prose = corpora.generate_text(doc_id, rng.randrange(60 if is_good else 9))
        rows.append((doc_id, " ".join([prose, *spam_words]), source, "en"))
        if doc_id < 130:
            labels_by_id[doc_id] = int(is_good)
    docs = corpora.make_df(
        spark, rows + [(*row, None, None) for row in EDGE_CASE_DOCUMENTS], PAGES_DDL
    )
    hash_exprs = [
        cotraining._hash_page_features(docs, ["source", "lang"]),
        "pmod(xxhash64(text), 5) = 0",
    ]
    ids, texts, page_buckets, in_holdout = zip(
        *collect_sorted_rows(docs, "doc_id", "text", *hash_exprs)
    )
    labels = np.array([2 * labels_by_id.get(doc_id, 0.5) - 1 for doc_id in ids])
    expected, num_pseudo_labels = cotrain_reference(
        *build_dense_features(texts, page_buckets),
        labels,
        (labels != 0) & in_holdout,
        2,
    )

    scored = score_quality(
        docs, corpora.make_df(spark, labels_by_id.items(), LABELS_DDL), exchanges=2
    )
    expected = corpora.sort_rows(
        (doc_id, *row) for doc_id, row in zip(ids, expected.tolist())
    )
    assert num_pseudo_labels > 100 and collect_sorted_rows(scored.drop("kept")) == [
        pytest.approx(row) for row in expected
    ]


def test_holdout_predictions_are_accurate_and_calibrated(spark, larger_sample_dir):
    landing = Landing(spark, larger_sample_dir)
    labels = landing.read(LABELS)
    scored = score_quality(landing.read(DOCUMENTS), labels.filter("doc_id % 3 > 0"))
    holdout = scored.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    accuracy, brier = holdout.selectExpr(
        "avg(int(int(kept) = quality))", "avg(pow(probability - quality, 2))"
    ).first()
    assert accuracy >= 0.97 and brier <= 0.025


def test_pseudo_labels_generalize_each_view_to_unlabeled_features(spark):
    rng = random.Random(0)

    def make_pages(start_id, vocab, source):
        texts = (" ".join(rng.choices(vocab.split(), k=30)) for _ in range(400))
        return [(start_id + n, text, source, "en") for n, text in enumerate(texts)]

    good = "aab aba abb baa"
    bad = "xxy xyx xyy yxx"
    new_good = "ccd cdc cdd dcc"
    new_bad = "vvw vwv vww wvv"
    rows = make_pages(0, good, "library") + make_pages(1000, bad, "casino")
    rows += make_pages(2000, new_good, "library") + make_pages(3000, new_bad, "casino")
    rows += make_pages(4000, good, "archive") + make_pages(5000, bad, "pills")
    docs = corpora.make_df(spark, rows, PAGES_DDL)
    labels = corpora.make_df(
        spark, [(row[0], int(row[0] < 1000)) for row in rows[:800]], LABELS_DDL
    )

    def compute_class_separation(exchanges):
        scored = score_quality(docs, labels, exchanges=exchanges).selectExpr(
            "*", "doc_id DIV 1000 AS kind"
        )
        mean = "avg({}_probability) FILTER (WHERE kind = {})".format
        return scored.selectExpr(
            f"{mean('content', 2)} - {mean('content', 3)}",
            f"{mean('metadata', 4)} - {mean('metadata', 5)}",
        ).first()

    assert max(map(abs, compute_class_separation(0))) < 0.3
    assert min(compute_class_separation(1)) > 0.9


def test_scores_all_edge_case_rows_and_ignores_unusable_labels(spark):
    docs = corpora.make_df(
        spark, [(*row, None, None) for row in EDGE_CASE_DOCUMENTS], PAGES_DDL
    )
    labels = corpora.make_df(
        spark,
        [(905, 1), (905, 0), (903, None), (None, 1), (901, 7), (1, 0)],
        LABELS_DDL,
    )
    docs = corpora.with_clashing_columns(docs, "sign", "metadata", "content")
    scored = score_quality(docs, labels, ["source", "doc_id", "metadata"], exchanges=1)
    assert collect_sorted_rows(scored) == corpora.sort_rows(
        (doc_id, 0.5, 0.5, 0.5, True) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )


def test_handles_single_class_labels_and_empty_input(spark):
    docs = corpora.make_df(
        spark,
        [(n, corpora.generate_text(n, 30), "web", "en") for n in range(40)],
        PAGES_DDL,
    )
    labels = corpora.make_df(spark, [(n, 0) for n in range(30)], LABELS_DDL)
    assert set(
        collect_sorted_rows(
            score_quality(docs, labels, [], exchanges=0, max_calibration_rows=2), "kept"
        )
    ) == {(False,)}
    assert score_quality(docs.limit(0), labels, exchanges=0).isEmpty()


def test_rejects_chance_level_confidence_threshold(spark):
    with pytest.raises(ValueError):
        score_quality(
            corpora.make_df(spark, [], PAGES_DDL),
            corpora.make_df(spark, [], LABELS_DDL),
            confidence=0.5,
        )


def test_job_scores_every_document(spark, sample_dir):
    scored = quality_scores(spark, sample_dir).filter("probability BETWEEN 0 AND 1")
    assert collect_sorted_rows(scored, "doc_id") == collect_sorted_rows(
        Landing(spark, sample_dir).read(DOCUMENTS), "doc_id"
    )
