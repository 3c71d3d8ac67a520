"""Encode blocks of documents as token IDs, count their n-grams, and score them using corpus counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wellstar.llm.tasks.cells import partition_counts, gather_totals
from wellstar.llm.tasks.packing import pack, unpack
from wellstar.llm.tasks.words import (
    COUNTING_CHUNK_BYTES,
    NON_SPACE,
    TokenisedTexts,
    chunks,
    to_list_array,
    splitmix64,
)

START, UNKNOWN, FIRST_WORD = 1, 2, 3


class ModelConfig(NamedTuple):
    """Settings shared by the target and background models.

    `symbols` is the vocabulary size. Token IDs from `first_tail` onwards need a tail vocabulary lookup.
    """

    order: int
    symbols: int
    first_tail: int
    prior_weight: float
    target_tokens: int
    background_tokens: int


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, COUNTING_CHUNK_BYTES):
        words = TokenisedTexts(chunk["text"], NON_SPACE)
        yield pa.record_batch(
            {
                "word": words.vocabulary_hashes().view(np.int64),
                "n": np.bincount(words.codes),
            }
        )


def encode_blocks(
    batches: Iterable[pa.RecordBatch],
    order: int,
    vocab_hashes: np.ndarray,
    vocab_ids: np.ndarray,
    has_tail: bool,
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk as one row, mapping the sorted `vocab_hashes` to the token IDs in `vocab_ids`.

    Each text with at least one word is left-padded with `order - 1` start tokens. If `has_tail` is set,
    all other words get placeholder IDs after the known ones, and their hashes are stored in `pending`.
    """
    first_tail = len(vocab_hashes) + FIRST_WORD
    vocab_hashes = np.append(vocab_hashes, 0)
    vocab_ids = np.append(vocab_ids, UNKNOWN)
    for chunk in chunks(batches, COUNTING_CHUNK_BYTES):
        words = TokenisedTexts(chunk["text"], NON_SPACE)
        hashes = words.vocabulary_hashes().view(np.int64)
        positions = np.searchsorted(vocab_hashes[:-1], hashes)
        tokens = np.where(
            vocab_hashes[positions] == hashes, vocab_ids[positions], UNKNOWN
        )
        pending = np.flatnonzero((tokens == UNKNOWN) & has_tail)
        tokens[pending] = first_tail + np.arange(len(pending))
        tokens = tokens[words.codes]
        tokens = np.insert(
            tokens, np.repeat(words.bounds[:-1][words.counts > 0], order - 1), START
        )
        yield pa.record_batch(
            {
                "doc_ids": to_list_array([len(chunk)], chunk["doc_id"]),
                "lengths": to_list_array(
                    [len(chunk)], words.counts + (words.counts > 0) * (order - 1)
                ),
                "tokens": [pack(tokens)],
                "pending": to_list_array([len(pending)], hashes[pending]),
            }
        )


def _resolve_tokens(row: pa.RecordBatch | pa.Table, config: ModelConfig) -> np.ndarray:
    """Return a block's tokens with each placeholder replaced by its tail vocabulary ID, or `UNKNOWN`."""
    tokens = unpack(row["tokens"][0].as_py())
    pending = np.flatnonzero(tokens >= config.first_tail)
    if len(pending):
        tail_ids = np.full(len(pending), UNKNOWN)
        if (tail_matches := row["tail"][0]).is_valid:
            tail_ids[tail_matches.values.field("place").to_numpy()] = (
                tail_matches.values.field("number").to_numpy()
            )
        tokens[pending] = tail_ids[tokens[pending] - config.first_tail]
    return tokens


class _NgramBlock:
    """A block's distinct n-gram hashes, sorted. `index[k]` locates the (k + 1)-gram ending at each token."""

    def __init__(self, row: pa.RecordBatch | pa.Table, config: ModelConfig) -> None:
        self.lengths = row["lengths"][0].values.to_numpy()
        self.text_of = np.repeat(np.arange(len(self.lengths)), self.lengths)
        in_target = np.isin(
            np.arange(len(self.lengths)), row["targets"][0].as_py() or []
        )
        self.in_target = in_target[self.text_of]

        self.tokens = _resolve_tokens(row, config).view(np.uint64)
        hashes_by_order = [splitmix64(self.tokens)]
        while len(hashes_by_order) < config.order:
            hashes_by_order.append(
                splitmix64(np.roll(hashes_by_order[-1], 1) + self.tokens)
            )
        keys, inverse = np.unique(np.concatenate(hashes_by_order), return_inverse=True)
        self.keys = keys
        self.index = inverse.reshape(config.order, -1)


def count_ngrams(
    batches: Iterable[pa.RecordBatch], config: ModelConfig, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count each block's n-grams for both models and range-partition the counts into cells."""
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            block = _NgramBlock(batch.slice(i, 1), config)
            target_counts = np.bincount(
                block.index[:, block.in_target].ravel(), minlength=len(block.keys)
            )
            counts = np.stack([target_counts, np.bincount(block.index.ravel())])
            yield from partition_counts(
                block_id, block.keys, counts, num_buckets
            ).to_batches()


def score_block(row: pa.Table, totals_table: pa.Table, config: ModelConfig) -> pa.Table:
    """Compute each document's total log loss in bits under both models, excluding its own counts."""
    block = _NgramBlock(row, config)
    totals = gather_totals(totals_table) if len(totals_table) else np.zeros((2, 0))

    training_mask = np.stack([block.in_target, np.ones_like(block.in_target)])
    corpus_sizes = np.array([[config.target_tokens], [config.background_tokens]])
    scale = config.target_tokens / np.maximum(corpus_sizes, 1)
    context_counts = (
        corpus_sizes - training_mask * block.lengths[block.text_of]
    ) * scale
    probability = 1 / config.symbols
    prior_weight = config.symbols
    for index in block.index:
        _, inverse, in_doc_counts = np.unique(
            block.text_of * len(block.keys) + index,
            return_inverse=True,
            return_counts=True,
        )
        counts = (
            totals.take(index, axis=1) - training_mask * in_doc_counts[inverse]
        ) * scale
        probability = (counts + prior_weight * probability) / (
            context_counts + prior_weight
        )
        context_counts = np.roll(counts, 1, axis=1)
        prior_weight = config.prior_weight

    losses = -np.log2(probability) * (block.tokens != START)
    target_bits, background_bits = np.array(
        [np.bincount(block.text_of, x, len(block.lengths)) for x in losses], float
    )
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "n_tokens": np.maximum(block.lengths - (config.order - 1), 0),
            "target_bits": target_bits,
            "background_bits": background_bits,
        }
    )
