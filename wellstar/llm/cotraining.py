"""A document quality classifier, co-trained on text content and page metadata.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998). One
classifier uses word and character features, the other page source and layout features. In each
co-training round (an exchange), both are refitted on the labels plus the other's high-confidence
pseudo-labels over all unlabelled documents. A fifth of the labels is held out to calibrate the
classifiers (Platt, 1999) and to fit their weights in the final score.

Word weights come from naive Bayes over 262,144 hash buckets, and character and page weights from ridge
regression. Each fit is therefore a single pass that aggregates fixed-size counts and matrices.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.llm.frames import let
from wellstar.llm.tasks import views
from wellstar.llm.vectors import sum_over_partitions
from wellstar.operators.skew import size_aware_join
from wellstar.storage.scratch import materialize

log = logging.getLogger(__name__)

EXCHANGES = 3
CONFIDENCE = 0.95
MAX_CALIBRATION_ROWS = 100_000

# Caps on the weight of one pseudo-label relative to a true label, and of all pseudo-labels relative to
# all true labels. Without the second, the weaker view's errors would outweigh the labels in a large corpus.
PSEUDO_LABEL_WEIGHT = 0.1
PSEUDO_LABELS_SHARE = 0.25

# Ridge penalties for the character and page models.
PENALTIES = (0.1, 1.0)

_SCORE_COLUMNS = ["words", "characters", "page"]


def score_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    exchanges: int = EXCHANGES,
    confidence: float = CONFIDENCE,
    max_calibration_rows: int = MAX_CALIBRATION_ROWS,
) -> DataFrame:
    """Train on `labels_df` (doc_id, quality: 1 good, 0 bad) and score every document in `docs_df`.

    The page view uses the `metadata` columns, with numbers binned on a log scale, and line layout
    features. Null metadata is its own category. Null and conflicting labels are ignored.
    The classifiers are fitted without sampling; only calibration uses a sample, of at most
    `max_calibration_rows` held-out labels. Duplicate texts are held out together.

    Returns, per input row, `doc_id`, the `content_probability` and `metadata_probability` of being
    good, their combined `probability`, and `kept`, which is true if that is at least 0.5. Without
    labels, all probabilities are 0.5. Null text is treated as empty, a null ID as unlabelled, and
    duplicate rows are each counted. Text is never truncated, empty input gives no rows, and other
    columns are ignored.
    """
    if not 0.5 < confidence < 1 or exchanges < 0:
        raise ValueError(
            "Confidence lies between a half and 1, and exchanges cannot be negative."
        )
    features_df = materialize(_extract_features(docs_df, labels_df, metadata), "views")
    is_holdout = "sign <> 0 AND pmod(text_hash, 5) = 0"
    training_df = features_df.filter(f"NOT ({is_holdout})")
    calibration_df = _sample(features_df.filter(is_holdout), max_calibration_rows)
    n_labelled, n_unlabelled = features_df.selectExpr(
        "count_if(sign <> 0)", "count_if(sign = 0)"
    ).first()
    pseudo_label_weight = min(
        PSEUDO_LABEL_WEIGHT, PSEUDO_LABELS_SHARE * n_labelled / max(n_unlabelled, 1)
    )

    classifiers = None
    for iteration in range(exchanges + 1):
        classifiers = _fit(training_df, classifiers, confidence, pseudo_label_weight)
        classifiers, log_odds, is_positive = _calibrate(
            classifiers, calibration_df, max_calibration_rows
        )
        errors = ((log_odds >= 0) != is_positive[:, None]).sum(axis=0)
        log.info(
            "After %d exchanges the views miss %s of %d held-back labels.",
            iteration,
            errors,
            len(is_positive),
        )

    content_logit, page_logit = (
        _linear_combination(_SCORE_COLUMNS, weights)
        for weights in classifiers.calibration.T
    )
    combined_logit = _linear_combination(
        ["content", "metadata"], _fit_logistic(log_odds, is_positive, prior=0.5)
    )
    calibrated_df = _score(features_df, classifiers).withColumns(
        column_map(content=content_logit, metadata=page_logit)
    )
    return calibrated_df.selectExpr(
        "doc_id",
        "1 / (1 + exp(-content)) AS content_probability",
        "1 / (1 + exp(-metadata)) AS metadata_probability",
        f"1 / (1 + exp(-({combined_logit}))) AS probability",
        f"{combined_logit} >= 0 AS kept",
    )


def _linear_combination(columns: Sequence[str], weights: np.ndarray) -> str:
    """Build a SQL expression for the weighted sum of the columns plus an intercept."""
    return " + ".join(
        f"{literal(weight)} * {name}"
        for weight, name in zip(weights.tolist(), [*columns, 1])
    )


def _hash_page_features(docs_df: DataFrame, metadata: Sequence[str]) -> str:
    """Build a SQL expression that maps each metadata and layout feature to a hash bucket."""

    def log_bin(value: str) -> str:
        return f"round(2 * log2(1D + abs(double({value}))))"

    def bin_line_fraction(condition: str) -> str:
        return f"round(5 * size(filter(lines, line -> {condition})) / size(lines))"

    numeric_columns = {
        field.name
        for field in docs_df.select(*metadata).schema
        if isinstance(field.dataType, NumericType)
    }
    metadata_features = [
        log_bin(f"`{name}`") if name in numeric_columns else f"string(`{name}`)"
        for name in metadata
    ]
    layout_features = [
        log_bin("size(lines)"),
        log_bin("octet_length(text) / size(lines)"),
        log_bin("array_max(transform(lines, line -> octet_length(line)))"),
        bin_line_fraction("endswith(line, '.')"),
        bin_line_fraction("octet_length(line) < 30"),
    ]
    layout_features = let(
        "lines",
        "split(coalesce(text, ''), '\\n')",
        f"CAST(array({', '.join(layout_features)}) AS ARRAY<STRING>)",
    )
    values = f"concat(array({', '.join(f'string({feature})' for feature in metadata_features)}), {layout_features})"
    return f"transform({values}, (value, i) -> pmod(xxhash64(i, value), {views.METADATA_BUCKETS}))"


def _extract_features(
    docs_df: DataFrame, labels_df: DataFrame, metadata: Sequence[str]
) -> DataFrame:
    """Extract both feature views for each document, with its label as `sign`: 1, -1, or 0 if unlabelled."""
    signed_labels_df = (
        labels_df.filter("int(quality) IN (0, 1)")
        .groupBy(*aliased_columns(doc_id="bigint(doc_id)"))
        .agg(*aliased_columns(sign="min(int(quality)) + max(int(quality)) - 1"))
    )
    columns = aliased_columns(
        doc_id="bigint(doc_id)",
        text_hash="xxhash64(text)",
        metadata=_hash_page_features(docs_df, metadata),
    )
    features_df = docs_df.select(*columns, "text").mapInArrow(
        views.describe_content,
        "doc_id bigint, text_hash bigint, metadata array<bigint>, words binary, characters binary",
    )
    labelled_df = size_aware_join(
        features_df, materialize(signed_labels_df, "labels"), ["doc_id"]
    )
    return labelled_df.withColumns(column_map(sign="coalesce(sign, 0)"))


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Deterministically sample about `size` rows by hashing `doc_id`."""
    return df.filter(f"pmod(xxhash64(doc_id), {max(df.count(), 1)}) < {size}")


def _fit(
    training_df: DataFrame,
    previous: views.Classifiers | None,
    confidence: float,
    pseudo_label_weight: float,
) -> views.Classifiers:
    statistics = sum_over_partitions(
        training_df,
        lambda batches: views.compute_training_statistics(
            batches, previous, confidence, pseudo_label_weight
        ),
        sum(views.STATISTIC_SIZES),
    )
    *normal_equations, positive_counts, negative_counts = np.split(
        statistics, np.cumsum(views.STATISTIC_SIZES)[:-1]
    )
    ridge_weights = []
    for flat_matrix, n_features, penalty in zip(
        normal_equations, views.FEATURE_SIZES, PENALTIES
    ):
        matrix = flat_matrix.reshape(n_features, n_features + 1)
        ridge_weights.append(
            np.linalg.solve(
                matrix[:, :-1] + penalty * np.eye(n_features), matrix[:, -1]
            )
        )
    # Smooth both rates by the frequency of one word in the smaller class, so unseen words get zero weight.
    positive_total = max(positive_counts.sum(), 1)
    negative_total = max(negative_counts.sum(), 1)
    smoothing = 1 / min(positive_total, negative_total)
    word_weights = np.log(
        (positive_counts / positive_total + smoothing)
        / (negative_counts / negative_total + smoothing)
    )
    return views.Classifiers(word_weights, *ridge_weights, calibration=np.zeros((4, 2)))


def _score(features_df: DataFrame, classifiers: views.Classifiers) -> DataFrame:
    return features_df.mapInArrow(
        lambda batches: views.score(batches, classifiers),
        "doc_id bigint, sign int, words double, characters double, page double",
    )


def _calibrate(
    classifiers: views.Classifiers, calibration_df: DataFrame, max_rows: int
) -> tuple[views.Classifiers, np.ndarray, np.ndarray]:
    """Return the calibrated classifiers, both views' log-odds per row, and a mask of positive labels."""
    scored = (
        _score(calibration_df, classifiers)
        .orderBy("doc_id", "characters")
        .limit(max_rows)
        .toArrow()
    )
    is_positive = scored["sign"].to_numpy() > 0
    scores = np.column_stack(
        [
            *(scored[name].to_numpy() for name in _SCORE_COLUMNS),
            np.ones(len(is_positive)),
        ]
    )
    calibration = np.zeros((4, 2))
    calibration[[0, 1, 3], 0] = _fit_logistic(scores[:, :2], is_positive, prior=2.0)
    calibration[[2, 3], 1] = _fit_logistic(scores[:, 2:3], is_positive, prior=2.0)
    return (
        classifiers._replace(calibration=calibration),
        scores @ calibration,
        is_positive,
    )


def _fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Fit a logistic regression by Newton's method and return its coefficients and intercept.

    L2 regularisation shrinks the coefficients towards `prior`, which dominates when there are few rows.
    """
    design = np.column_stack([features, np.ones(len(is_positive))])
    prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_positive, 1, -1) * (design @ weights)
        return np.logaddexp(0, -margins).sum() + ((weights - prior_mean) ** 2).sum() / 2

    weights, step = prior_mean, np.ones_like(prior_mean)
    while np.abs(step).max() > 1e-7:
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (is_positive - probabilities) - (weights - prior_mean)
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights
