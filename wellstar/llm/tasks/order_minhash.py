"""Compute the Order MinHash signature of a text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellstar.llm.tasks.words import ngram_hashes, splitmix64

# Number of hex digits per signature component.
COMPONENT_DIGITS = 8

# Sentinel that pads both ends of a text. It is outside the Unicode code point range.
_PADDING = 0x110000

# Maximum number of ranks held in memory, unless a single permutation of a long text needs more.
_RANK_CELLS = 2**17

# K-mers hashed per batch, which limits memory for a long text to about 16 bytes per character.
_SLAB_KMERS = 2**16


class MinHashConfig(NamedTuple):
    """A signature has `components` hashes, each covering `tuple_kmers` k-mers of `kmer_chars` code points."""

    kmer_chars: int
    tuple_kmers: int
    components: int


def _sorted_kmers(text: str, config: MinHashConfig) -> np.ndarray:
    """Return `hash << 32 | position` for each k-mer, sorted so that equal k-mers are adjacent."""
    pad_width = config.kmer_chars - 1
    num_kmers = max(len(text) + pad_width, config.tuple_kmers)
    code_points = np.full(num_kmers + pad_width, _PADDING, np.uint32)
    code_points[pad_width : pad_width + len(text)] = np.frombuffer(
        text.encode("utf-32-le"), "<u4"
    )
    packed_kmers = np.arange(num_kmers, dtype=np.uint64)
    for start in range(0, num_kmers, _SLAB_KMERS):
        batch = code_points[start : start + _SLAB_KMERS + pad_width].astype(np.uint64)
        packed_kmers[start : start + _SLAB_KMERS] |= (
            splitmix64(ngram_hashes(batch, config.kmer_chars)) << 32
        )
    packed_kmers.sort()
    return packed_kmers


def _numbered_kmers(text: str, config: MinHashConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return an odd 32-bit hash of each (k-mer, occurrence index) pair, and each k-mer's position."""
    packed_kmers = _sorted_kmers(text, config)
    hashes = np.empty(len(packed_kmers), np.uint32)
    for start in range(0, len(packed_kmers), _SLAB_KMERS):
        kmers = packed_kmers[start : start + _SLAB_KMERS] >> 32
        indices = np.arange(start, start + len(kmers), dtype=np.uint64)
        group_starts = indices * np.append(True, kmers[1:] != kmers[:-1])
        group_starts[0] = packed_kmers.searchsorted(kmers[0] << np.uint64(32))
        occurrence_indices = indices - np.maximum.accumulate(group_starts)
        hashes[start : start + _SLAB_KMERS] = (
            splitmix64(occurrence_indices << 32 | kmers) | 1
        )
    return hashes, packed_kmers.astype(np.uint32)


def permutation_multipliers(count: int) -> np.ndarray:
    """Return `count` odd multipliers, each defining a permutation of the odd 32-bit integers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def _lowest_ranked_kmers(
    kmers: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the `count` lowest-ranked k-mers under each permutation."""
    selected = np.empty((len(multipliers), count), np.intp)
    batch_size = max(_RANK_CELLS // len(kmers), 1)
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size, None] * kmers
        for i in range(count):
            selected[start : start + batch_size, i] = min_indices = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_indices] = 2**32 - 1
    return selected


def _compute_signature(
    text: str, config: MinHashConfig, multipliers: np.ndarray
) -> str:
    kmers, positions = _numbered_kmers(text, config)
    selected = _lowest_ranked_kmers(kmers, multipliers, config.tuple_kmers)
    in_text_order = np.sort(
        positions[selected].astype(np.uint64) << 32 | kmers[selected]
    ).astype(np.uint32)
    hashes = multipliers.astype(np.uint64)
    for column in in_text_order.T:
        hashes = splitmix64(hashes << 32 | column)
    return hashes.astype(">u4").tobytes().hex()


def compute_signatures(texts: pa.Array, config: MinHashConfig) -> pa.Array:
    multipliers = permutation_multipliers(config.components)
    decoded = (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )
    return pa.array(
        [_compute_signature(text, config, multipliers) for text in decoded], pa.string()
    )
