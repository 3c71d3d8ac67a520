"""Count the prefixes of depth-limited word suffixes and build array-backed suffix subtrees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from wellstar.llm.tasks.words import (
    COUNTING_CHUNK_BYTES,
    TokenisedTexts,
    byte_class,
    chunks,
    might_contain,
    to_list_array,
    splitmix64,
)

_SEGMENT_DELIMITERS = byte_class(rb"[.,;:!?\x0A-\x0D]")
_WORD_BYTES = byte_class(rb"[^\x20\x09]") & ~_SEGMENT_DELIMITERS

# Each row holds one chunk's distinct suffixes under one prefix, whose first `trunk` words form a split prefix.
# Appending a line of `tails` to `prefix` gives a suffix, and `counts` holds each suffix's occurrence count.
BRANCH_SCHEMA = (
    "key bigint, lang string, prefix string, trunk int, tails string, counts array<int>"
)
NODE_SCHEMA = "lang string, phrase string, occurrences bigint"


class PrefixPartitioning(NamedTuple):
    """Bit sets of prefix hashes: one for `frequent` words, and one per prefix length for `split` prefixes."""

    frequent: np.ndarray
    split: Sequence[np.ndarray]


class _Suffixes:
    """The suffix starting at each word of a chunk, truncated at a segment end, at `depth`, or before a rare word.

    `lengths` holds each suffix's word count and `trunk` the length of its longest split prefix.
    `keys` holds the hash of that prefix extended by the next word, if there is one.
    """

    def __init__(
        self, chunk: pa.RecordBatch, depth: int, partitioning: PrefixPartitioning
    ) -> None:
        self.words = TokenisedTexts(chunk["text"], _WORD_BYTES)
        self.text_of = self.words.text_numbers()
        hashes = self.words.hashes()
        segment_ids = self.words.piece_numbers(_SEGMENT_DELIMITERS)
        self.keys = chunk["lang_hash"].to_numpy().view(np.uint64)[self.text_of]
        is_frequent = might_contain(
            partitioning.frequent, splitmix64(self.keys + hashes)
        )
        can_extend = np.append(
            is_frequent[1:] & (segment_ids[1:] == segment_ids[:-1]), False
        )

        self.lengths, self.trunk = np.zeros((2, len(hashes)), np.int32)
        starts = np.flatnonzero(is_frequent)
        for level in range(depth):
            self.lengths[starts] += 1
            trunk_starts = starts[self.trunk[starts] == level]
            self.keys[trunk_starts] = splitmix64(
                self.keys[trunk_starts] + hashes[trunk_starts + level]
            )
            if level < len(partitioning.split):
                self.trunk[trunk_starts] += might_contain(
                    partitioning.split[level], self.keys[trunk_starts]
                )
            starts = starts[can_extend[starts + level]]

    def distinct(self, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a start position and count per distinct suffix. Suffixes sharing a prefix are adjacent."""
        ranks = (
            langs.dictionary_encode().indices.to_numpy().astype(np.int64)[self.text_of]
        )
        for level in range(max(self.lengths.max(), 1)):
            codes = (np.roll(self.words.codes, -level) + 1) * (level < self.lengths)
            _, ranks = np.unique(
                ranks * (len(self.words.vocabulary) + 1) + codes, return_inverse=True
            )
        counts = np.bincount(ranks)
        starts = np.empty_like(counts)
        starts[ranks] = np.arange(len(ranks))
        return starts, counts

    def spelt(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        positions = np.arange(lengths.sum()) + np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        )
        phrase_words = self.words.vocabulary.cast(pa.string()).take(
            self.words.codes[positions]
        )
        return pc.binary_join(to_list_array(lengths, phrase_words), " ")


def count_prefixes(
    batches: Iterable[pa.RecordBatch], partitioning: PrefixPartitioning
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's suffixes by prefix, for one-word extensions of the most recently split prefixes."""
    length = len(partitioning.split) + 1
    for chunk in chunks(batches, COUNTING_CHUNK_BYTES):
        suffixes = _Suffixes(chunk, length, partitioning)
        extends_split = (suffixes.lengths == length) & (suffixes.trunk == length - 1)
        keys, counts = np.unique(suffixes.keys[extends_split], return_counts=True)
        yield pa.record_batch({"key": keys.view(np.int64), "suffixes": counts})


def build_branches(
    batches: Iterable[pa.RecordBatch], depth: int, partitioning: PrefixPartitioning
) -> Iterator[pa.RecordBatch]:
    """Yield `BRANCH_SCHEMA` rows. Keys of suffixes ending on a split prefix are salted with the partition ID."""
    salt = np.uint64(TaskContext.get().partitionId())
    for chunk in chunks(batches, COUNTING_CHUNK_BYTES):
        suffixes = _Suffixes(chunk, depth, partitioning)
        if not len(suffixes.keys):
            continue
        starts, counts = suffixes.distinct(chunk["lang"])
        lengths = suffixes.lengths[starts]
        trunk_lengths = suffixes.trunk[starts]
        prefix_lengths = np.minimum(trunk_lengths + 1, lengths)
        langs = chunk["lang"].take(suffixes.text_of[starts])
        prefixes = suffixes.spelt(starts, prefix_lengths)
        is_new_branch = pc.or_(
            pc.not_equal(prefixes[1:], prefixes[:-1]),
            pc.not_equal(langs[1:], langs[:-1]),
        )
        branch_starts = np.flatnonzero(np.append(True, is_new_branch))
        leaf_counts = np.diff(branch_starts, append=len(starts))
        tails = suffixes.spelt(starts + prefix_lengths, lengths - prefix_lengths)
        yield pa.record_batch(
            {
                "key": (suffixes.keys[starts] + salt * (trunk_lengths == lengths))[
                    branch_starts
                ].view(np.int64),
                "lang": langs.take(branch_starts),
                "prefix": prefixes.take(branch_starts),
                "trunk": trunk_lengths[branch_starts],
                "tails": pc.binary_join(to_list_array(leaf_counts, tails), "\n"),
                "counts": to_list_array(leaf_counts, counts.astype(np.int32)),
            }
        )


def group_by_prefix(
    batches: Iterable[pa.RecordBatch], quota: int
) -> Iterator[pa.RecordBatch]:
    """Batch branches, already sorted by key, into groups without splitting any prefix.

    A group includes every prefix that starts within its `quota` of leaves. Since no prefix exceeds
    `quota` leaves, every group has fewer than `2 * quota`.
    """

    def assign_group_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        leaf_offset, last_group_id, last_key = 0, 0, 0
        for batch in filter(len, batches):
            keys = batch["key"].to_numpy()
            leaf_counts = pc.list_value_length(batch["counts"]).to_numpy()
            end_offsets = leaf_offset + np.cumsum(leaf_counts)
            is_new_key = keys != np.append(last_key, keys[:-1])
            group_ids = np.maximum.accumulate(
                np.where(
                    is_new_key, (end_offsets - leaf_counts) // quota, last_group_id
                )
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(group_ids, prepend=-1)), len(batch)]
            ):
                yield group_ids[start], batch.slice(start, end - start)
            leaf_offset = end_offsets[-1]
            last_group_id = group_ids[-1]
            last_key = keys[-1]

    for _, slices in groupby(assign_group_ids(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in slices])


class _TreeLevel(NamedTuple):
    """The nodes at one depth: parent indices into the previous level, word codes and suffix totals."""

    parents: np.ndarray
    codes: np.ndarray
    on_trunk: np.ndarray
    totals: np.ndarray


def _build_subtrees(
    group: pa.RecordBatch,
) -> tuple[pa.Array, pa.Array, list[_TreeLevel]]:
    """Return the languages, vocabulary and tree levels. Each node counts only the suffixes that end at it."""
    tails = pc.split_pattern(group["tails"], "\n")
    branch_indices = pc.list_parent_indices(tails).to_numpy()
    suffixes = pc.binary_join_element_wise(
        group["prefix"].take(branch_indices), tails.flatten(), " "
    )
    words = TokenisedTexts(suffixes, _WORD_BYTES, keep_case=True)
    counts = group["counts"].flatten().to_numpy()
    trunk_lengths = group["trunk"].to_numpy()[branch_indices]
    langs = group["lang"].dictionary_encode()

    levels = []
    leaves = np.arange(len(suffixes))
    base = len(words.vocabulary) + 1
    edges = langs.indices.to_numpy().astype(np.int64)[branch_indices] * base
    while len(leaves):
        depth = len(levels)
        nodes, node_indices = np.unique(edges, return_inverse=True)
        is_terminal = words.counts[leaves] == depth
        totals = np.zeros(len(nodes), np.int64)
        np.add.at(
            totals,
            node_indices[is_terminal],
            counts[leaves[is_terminal]].astype(np.int64),
        )
        on_trunk = (
            np.bincount(
                node_indices[trunk_lengths[leaves] >= depth], minlength=len(nodes)
            )
            > 0
        )
        levels.append(_TreeLevel(*np.divmod(nodes, base), on_trunk, totals))
        leaves = leaves[~is_terminal]
        edges = (
            node_indices[~is_terminal] * base
            + words.codes[words.bounds[leaves] + depth]
        )
    return langs.dictionary, words.vocabulary.cast(pa.string()), levels


def find_frequent_nodes(
    batches: Iterable[pa.RecordBatch], quota: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield `NODE_SCHEMA` rows for nodes with at least `min_count` suffixes in their subtree.

    Trunk nodes (split prefixes) can span groups, so each group always emits its partial counts for them.
    """
    for group in group_by_prefix(batches, quota):
        langs, vocabulary, levels = _build_subtrees(group)
        for level, parent_level in pairwise(reversed(levels)):
            np.add.at(parent_level.totals, level.parents, level.totals)
        for depth, level in enumerate(levels):
            selected = nodes = np.flatnonzero(
                level.on_trunk | (level.totals >= min_count)
            )
            paths = np.empty((len(nodes), depth + 1), np.int64)
            for i in range(depth, -1, -1):
                paths[:, i], nodes = levels[i].codes[nodes], levels[i].parents[nodes]
            phrase_words = to_list_array(
                np.full(len(nodes), depth), vocabulary.take(paths[:, 1:].ravel())
            )
            yield pa.record_batch(
                {
                    "lang": langs.take(nodes),
                    "phrase": pc.binary_join(phrase_words, " "),
                    "occurrences": level.totals[selected],
                }
            )
