"""Compute shingle sets and their frequencies, prefixes and intersections for the Jaccard similarity join."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wellstar.llm.tasks.words import (
    NON_SPACE,
    TokenisedTexts,
    chunks,
    ngram_hashes,
    to_list_array,
)

# Shingles per block of the matrix product that counts intersections.
_PRODUCT_COLUMNS = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes, sorted. A text under `width` words is a single shingle."""
    words = TokenisedTexts(texts, NON_SPACE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, width)
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(ngram_hashes(hashes[start:end], end - start))
        else:
            text_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(
                text_shingles[np.append(True, text_shingles[1:] != text_shingles[:-1])]
            )
    return sets


def build_frequency_sketch(
    batches: Iterable[pa.RecordBatch], width: int, num_buckets: int
) -> np.ndarray:
    """Sum the document frequencies of the shingles in each hash bucket."""
    counts = np.zeros(num_buckets)
    for chunk in chunks(batches):
        shingles = np.concatenate(shingle_sets(chunk["text"], width))
        np.add.at(counts, (shingles % num_buckets).view(np.int64), 1.0)
    return counts


def compute_signatures(
    batches: Iterable[pa.RecordBatch],
    width: int,
    threshold: Fraction,
    overlap: int,
    freq_levels: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the size, digest and prefix of each document's shingle set.

    A prefix token is the shingle's frequency level followed by its hash, so tokens sort rarest first.
    """
    for chunk in chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        prefixes = []
        for shingles in sets:
            tokens = freq_levels[shingles % len(freq_levels)].astype(np.int64) << 55 | (
                shingles >> 9
            ).view(np.int64)
            prefixes.append(
                np.sort(tokens)[
                    : len(shingles) - math.ceil(threshold * len(shingles)) + overlap
                ]
            )
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "size": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_hexdigest(shingles.tobytes()) for shingles in sets
                ],
                "prefix": to_list_array(
                    np.array([len(p) for p in prefixes]), np.concatenate(prefixes)
                ),
            }
        )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of every (`left`, `right`) pair of sets. Not valid for self-pairs."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    block_starts = np.flatnonzero(np.diff(columns // _PRODUCT_COLUMNS, prepend=-1))
    for start, end in pairwise([*block_starts, len(columns)]):
        block_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sets), block_columns[-1] + 1), np.float32)
        incidence[set_indices[start:end], block_columns] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts


def verify_tile(
    tile: pa.Table, width: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs of row indices whose Jaccard similarity is at least `threshold`.

    Rows with `side` -1 are compared with rows with `side` 1; rows with `side` 0 are compared with each other.
    """
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array([len(shingles) for shingles in sets])
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    intersection = _intersection_sizes(sets, left, right)
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    left, right = left[rows], right[columns]
    keep_mask = (side[left] != 0) | (left < right)
    return left[keep_mask], right[keep_mask]
