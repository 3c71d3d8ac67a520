"""Tokenise and hash batches of texts directly on Arrow's UTF-8 buffers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's working memory is proportional to its chunk size, or to its longest text. Counting steps
# use larger chunks so that more duplicates are pre-aggregated before the shuffle.
CHUNK_BYTES = 2**20
COUNTING_CHUNK_BYTES = 4 * 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` bytes in `column`."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one byte array, each followed by a space, along with their offsets."""
    strings = texts.cast(pa.string()).fill_null("")
    padded = pc.binary_join_element_wise(strings, "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class TokenisedTexts:
    """Flattened, dictionary-encoded words of one or more texts, ASCII-lowercased unless `keep_case` is set.

    Word `i` is `vocabulary[codes[i]]`, and text `t` has the words from `bounds[t]` to `bounds[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: np.ndarray, keep_case: bool = False
    ) -> None:
        self._data, self._offsets = concat_text_bytes(
            texts if keep_case else pc.ascii_lower(texts)
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte[self._data], prepend=False))
        boundaries = np.append(self._edges, len(self._data))
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges), pa.py_buffer(boundaries), pa.py_buffer(self._data)
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(self._edges, self._offsets) // 2
        self.counts = np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        terms = self.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def piece_numbers(self, is_separator: np.ndarray) -> np.ndarray:
        """Return each word's segment ID, which increments at every new text and separator byte."""
        separator_positions = np.flatnonzero(is_separator[self._data])
        segment_starts = np.append(
            np.searchsorted(self._edges[::2], separator_positions), self.bounds
        )
        return np.cumsum(np.bincount(segment_starts))[:-1]

    def character_spans(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        continuation_positions = np.flatnonzero(self._data >> 6 == 2)
        text_starts = self._offsets[
            np.searchsorted(self.bounds, word_indices, "right") - 1
        ]
        byte_offsets = np.stack(
            [
                text_starts,
                self._edges[2 * word_indices],
                self._edges[2 * word_indices + 1],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_positions, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine every sequence of `ngram_size` consecutive word hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    gram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        gram_hashes *= _ODD_MULTIPLIER
        gram_hashes += hashes[offset : offset + num_ngrams]
    return gram_hashes


def splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def might_contain(bit_set: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test hashes against a `vectors.build_bit_set` result. May give false positives, never false negatives."""
    bit_indices = hashes.view(np.int64) & (64 * len(bit_set) - 1)
    return bit_set[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )
