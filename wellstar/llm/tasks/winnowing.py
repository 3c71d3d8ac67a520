"""Select text fingerprints by winnowing and attach the surrounding words as context."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from wellstar.llm.tasks.words import (
    ALPHANUMERIC,
    TokenisedTexts,
    chunks,
    ngram_hashes,
    might_contain,
    to_list_array,
)

# `words` starts at word index `first` of the text and has `lead` words before the fingerprinted n-gram.
FINGERPRINTS_TYPE = (
    "array<struct<fingerprint: bigint, span: bigint, first: bigint, lead: bigint, "
    "words: array<string>, starts: array<bigint>, ends: array<bigint>>>"
)


def winnow(
    hashes: np.ndarray, text_indices: np.ndarray, span: int, gram: int
) -> np.ndarray:
    """Return (position, fingerprint, span, gram) rows for the minimum n-gram hash in each window.

    A window is `span` consecutive words of one text. Ties resolve to the rightmost n-gram, so
    identical windows select the same n-gram regardless of their position.
    """
    gram_hashes = ngram_hashes(hashes, gram).view(np.int64)
    num_windows = max(len(hashes) - span + 1, 0)
    min_hashes = gram_hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, span - gram + 1):
        candidates = gram_hashes[offset : offset + num_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[
        (np.arange(num_windows) + min_offsets)[
            text_indices[:num_windows] == text_indices[span - 1 :]
        ]
    ] = True
    positions = np.flatnonzero(is_selected)
    return np.column_stack(
        np.broadcast_arrays(positions, gram_hashes[positions], span, gram)
    )


def _build_fingerprints(
    tokens: TokenisedTexts, text_indices: np.ndarray, selected: np.ndarray
) -> pa.ListArray:
    """Build each text's fingerprint list, including the words of every window containing each n-gram."""
    position, fingerprint, span, gram = selected[
        np.argsort(selected[:, 0], kind="stable")
    ].T
    text_index = text_indices[position]
    context_start = np.maximum(position + gram - span, tokens.bounds[text_index])
    lengths = np.minimum(position + span, tokens.bounds[text_index + 1]) - context_start
    context_indices = np.arange(lengths.sum()) + np.repeat(
        context_start - np.cumsum(lengths) + lengths, lengths
    )
    starts, ends = tokens.character_spans(context_indices)
    fields = {
        "fingerprint": fingerprint,
        "span": span,
        "first": context_start - tokens.bounds[text_index],
        "lead": position - context_start,
        "words": to_list_array(
            lengths,
            tokens.vocabulary.take(tokens.codes[context_indices]).cast(pa.string()),
        ),
        "starts": to_list_array(lengths, starts),
        "ends": to_list_array(lengths, ends),
    }
    return to_list_array(
        np.bincount(text_index, minlength=len(tokens.counts)),
        pa.record_batch(fields).to_struct_array(),
    )


def fingerprint_items(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint test items. An item shorter than the window is treated as a single n-gram."""
    for chunk in chunks(batches):
        tokens = TokenisedTexts(chunk["text"], ALPHANUMERIC)
        hashes = tokens.hashes()
        text_indices = tokens.text_numbers()
        selected = [winnow(hashes, text_indices, window, gram)]
        for length in range(1, window):
            candidates = winnow(hashes, text_indices, length, length)
            selected.append(
                candidates[tokens.counts[text_indices[candidates[:, 0]]] == length]
            )
        fingerprints = _build_fingerprints(
            tokens, text_indices, np.concatenate(selected)
        )
        yield pa.record_batch({"item_id": chunk["item_id"], "marks": fingerprints})


def fingerprint_documents(
    batches: Iterable[pa.RecordBatch],
    window: int,
    gram: int,
    short_item_lengths: Sequence[int],
    wanted: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Fingerprint documents at the window size and at each length in `short_item_lengths`.

    Fingerprints absent from the `wanted` bit set cannot match any test item and are dropped.
    """
    for chunk in chunks(batches):
        tokens = TokenisedTexts(chunk["text"], ALPHANUMERIC)
        hashes = tokens.hashes()
        text_indices = tokens.text_numbers()
        selected = []
        for span, ngram_size in [
            (window, gram),
            *zip(short_item_lengths, short_item_lengths),
        ]:
            candidates = winnow(hashes, text_indices, span, ngram_size)
            selected.append(candidates[might_contain(wanted, candidates[:, 1])])
        fingerprints = _build_fingerprints(
            tokens, text_indices, np.concatenate(selected)
        )
        yield pa.record_batch(
            {
                "row_key": chunk["row_key"],
                "n_words": tokens.counts,
                "marks": fingerprints,
            }
        )
