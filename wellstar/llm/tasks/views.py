"""Feature extraction and linear classifiers for the two co-training views: content and page metadata."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellstar.llm.tasks.words import (
    NON_SPACE,
    TokenisedTexts,
    chunks,
    concat_text_bytes,
)

WORD_BUCKETS = 2**18
METADATA_BUCKETS = 256

# One bucket for each ASCII character and one for all others.
_CHARACTER_BUCKETS = 129

# Number of dense features in each view, including the intercept.
FEATURE_SIZES = (_CHARACTER_BUCKETS + 3, METADATA_BUCKETS + 1)

# Length of each section of the vector returned by `compute_training_statistics`.
STATISTIC_SIZES = (
    *(size * (size + 1) for size in FEATURE_SIZES),
    WORD_BUCKETS,
    WORD_BUCKETS,
)


class Classifiers(NamedTuple):
    """Weights of three linear models: `words` and `characters` for the content view, `page` for metadata.

    Column `v` of `calibration` holds the three slopes and the intercept that map scores to view `v`'s log-odds.
    """

    words: np.ndarray
    characters: np.ndarray
    page: np.ndarray
    calibration: np.ndarray


def _pack_word_buckets(
    text_indices: np.ndarray, bucket_ids: np.ndarray, num_texts: int
) -> pa.Array:
    """Pack each text's word bucket IDs into a binary value, using three bytes per ID."""
    offsets = 3 * np.searchsorted(text_indices, np.arange(num_texts + 1)).astype(
        np.int32
    )
    data = bucket_ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    return pa.Array.from_buffers(
        pa.binary(), num_texts, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def describe_content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `words` and `characters` feature columns.

    `words` holds the hash buckets of the distinct words. `characters` holds the relative character
    frequencies and two lexical diversity measures, each square-rooted and quantised to one byte.
    """
    for chunk in chunks(batches):
        num_texts = len(chunk)
        words = TokenisedTexts(chunk["text"], NON_SPACE)
        data, offsets = concat_text_bytes(chunk["text"])
        flat_indices = _CHARACTER_BUCKETS * np.arange(num_texts).repeat(
            np.diff(offsets)
        ) + np.minimum(data, 128)
        char_counts = np.bincount(
            flat_indices, minlength=num_texts * _CHARACTER_BUCKETS
        ).reshape(num_texts, -1)
        text_word_pairs, term_counts = np.unique(
            words.text_numbers() << 32 | words.codes, return_counts=True
        )
        text_indices = text_word_pairs >> 32
        lengths = np.maximum(words.counts, 1)
        ratios = np.column_stack(
            [
                char_counts / np.diff(offsets)[:, None],
                np.bincount(text_indices, minlength=num_texts) / lengths,
                np.bincount(text_indices, term_counts * (term_counts - 1), num_texts)
                / lengths**2,
            ]
        )
        buckets = (words.vocabulary_hashes() % WORD_BUCKETS)[
            text_word_pairs.astype(np.int32)
        ]
        packed = pa.array(
            [row.tobytes() for row in np.rint(255 * np.sqrt(ratios)).astype(np.uint8)]
        )
        result = chunk.drop_columns("text").append_column(
            "words", _pack_word_buckets(text_indices, buckets, num_texts)
        )
        yield result.append_column("characters", packed)


class _Features:
    """The `dense` features of both views, plus each word's hash bucket (`cells`) and row index (`row_of`)."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        num_rows = len(batch)
        words = batch["words"].to_pylist()
        characters = (
            np.frombuffer(b"".join(batch["characters"].to_pylist()), np.uint8) / 255
        )
        page = np.zeros((num_rows, METADATA_BUCKETS))
        np.put_along_axis(
            page,
            batch["metadata"].flatten().to_numpy().reshape(num_rows, -1),
            1.0,
            axis=1,
        )
        self.dense = [
            np.column_stack([view, np.ones(num_rows)])
            for view in (characters.reshape(num_rows, -1), page)
        ]
        low, middle, high = (
            np.frombuffer(b"".join(words), np.uint8).reshape(-1, 3).T.astype(np.int32)
        )
        self.cells = high << 16 | middle << 8 | low
        self.distinct_words = np.fromiter(map(len, words), np.int64, num_rows) // 3
        self.row_of = np.arange(num_rows).repeat(self.distinct_words)

    def scores(self, models: Classifiers) -> np.ndarray:
        """Return each row's mean word weight, its two dense scores and a constant for the intercept."""
        num_rows = len(self.distinct_words)
        word_scores = np.bincount(
            self.row_of, models.words[self.cells], num_rows
        ) / np.maximum(self.distinct_words, 1)
        characters, page = self.dense
        return np.column_stack(
            [
                word_scores,
                characters @ models.characters,
                page @ models.page,
                np.ones(num_rows),
            ]
        )


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chunks(batches, column="words")


def compute_training_statistics(
    batches: Iterable[pa.RecordBatch],
    prev_models: Classifiers | None,
    min_confidence: float,
    pseudo_weight: float,
) -> np.ndarray:
    """Concatenate each view's [X'WX | X'Wy] matrix for +1/-1 labels and the positive and negative word counts.

    An unlabelled row is pseudo-labelled by the other view's classifier in `prev_models`, provided
    the prediction reaches `min_confidence`.
    """
    matrices = [np.zeros((size, size + 1)) for size in FEATURE_SIZES]
    word_counts = np.zeros((2, WORD_BUCKETS))
    for batch in _chunk_batches(batches):
        features = _Features(batch)
        labels = batch["sign"].to_numpy()[:, None]
        log_odds = (
            features.scores(prev_models) @ prev_models.calibration
            if prev_models
            else np.zeros((len(batch), 2))
        )
        pseudo_labels = np.sign(log_odds) * (
            np.abs(log_odds) >= np.log(min_confidence / (1 - min_confidence))
        )
        train_labels = np.where(labels, labels, pseudo_labels[:, ::-1]).T
        weights = np.where(labels, 1.0, pseudo_weight)
        for matrix, dense, view_labels in zip(matrices, features.dense, train_labels):
            weighted_rows = (np.column_stack([dense, view_labels]) * np.sqrt(weights))[
                view_labels != 0
            ]
            matrix += (weighted_rows.T @ weighted_rows)[:-1]
        for counts, label in zip(word_counts, (1, -1)):
            np.add.at(
                counts,
                features.cells,
                (weights[:, 0] * (train_labels[0] == label))[features.row_of],
            )
    return np.concatenate([part.ravel() for part in (*matrices, word_counts)])


def score(
    batches: Iterable[pa.RecordBatch], models: Classifiers
) -> Iterator[pa.RecordBatch]:
    for batch in _chunk_batches(batches):
        scores = dict(
            zip(("words", "characters", "page"), _Features(batch).scores(models).T)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "sign": batch["sign"], **scores}
        )
