"""Detect periodic runs (tandem repeats) by scanning the diagonals of a text's word self-similarity matrix."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellstar.llm.tasks.words import (
    NON_SPACE,
    TokenisedTexts,
    chunks,
    ngram_hashes,
    to_list_array,
    splitmix64,
)

RUNS_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


class RunThresholds(NamedTuple):
    """A run must span at least `min_words` words and `min_repeats` periods."""

    min_words: int
    min_repeats: int

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def context(self) -> int:
        """Return the context width: the match length every run reaches with a full period remaining."""
        return min(
            self.shortest(period) - 2 * period + 1
            for period in range(1, self.min_words + 1)
        )


class _ScanState:
    """Scan state for one text: the positions of each context and the match length of each active lag."""

    def __init__(self, codes: np.ndarray, thresholds: RunThresholds) -> None:
        self._words = codes.tolist()
        self._backwards = codes[::-1].tobytes()
        self._width = codes.itemsize
        self._limits = thresholds
        self._context = thresholds.context()
        self._seen: dict[int, list[int]] = defaultdict(list)
        self._active: dict[int, int] = {}

    def runs(
        self, positions: list[int], context_hashes: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, period) as each run ends. Assumes no lag can match outside `positions`."""
        words = self._words
        active = self._active
        last_pos = -1
        max_period = len(words) // self._limits.min_repeats
        for pos, context_hash in zip(positions, context_hashes):
            for lag in list(active):
                if pos == last_pos + 1 and words[pos - lag] == words[pos]:
                    active[lag] += 1
                else:
                    yield from self._close(lag, last_pos)
            occurrences = self._seen[context_hash]
            # Among any `lag` consecutive positions, at least one has `max_lag >= lag`.
            max_lag = min(pos ^ (pos - 1), max_period)
            if occurrences and pos - occurrences[-1] <= max_lag:
                self._open(pos, occurrences, max_lag)
            occurrences.append(pos)
            last_pos = pos
        for lag in list(active):
            yield from self._close(lag, last_pos)

    def _open(self, pos: int, occurrences: list[int], max_lag: int) -> None:
        """Activate the lags to earlier occurrences that have matched a full period, smallest first."""
        index = len(occurrences)
        while index and (lag := pos - occurrences[index - 1]) <= max_lag:
            if match_length := self._active.get(lag) or self._matched(pos, lag):
                self._active[lag] = match_length
                # By Fine and Wilf's theorem, any longer lag up to `match_length` only repeats this period.
                next_lag = match_length + 1
            else:
                next_lag = self._next_recurrence(pos, lag + 1, max_lag)
            index = bisect_right(occurrences, pos - next_lag, hi=index)

    def _matched(self, pos: int, lag: int) -> int:
        """Return the match length at `lag` ending at `pos`, or 0 if shorter than the period or the context."""
        start = pos + 1 - max(lag, self._context)
        if start < lag or not self._backwards.startswith(
            self._back(pos, start), self._offset(pos - lag)
        ):
            return 0
        while start > lag and self._words[start - 1] == self._words[start - 1 - lag]:
            start -= 1
        return pos + 1 - start

    def _next_recurrence(self, pos: int, lag: int, max_lag: int) -> int:
        """Return the smallest lag >= `lag` at which the last `lag` words may recur, or `max_lag + 1` if none."""
        pattern = self._back(pos, pos + 1 - lag)
        match_offset = self._backwards.find(
            pattern, self._offset(pos - lag), self._offset(pos - max_lag - lag)
        )
        return (
            max_lag + 1
            if match_offset < 0
            else (match_offset - self._offset(pos)) // self._width
        )

    def _offset(self, pos: int) -> int:
        """Return a word's byte offset in the text, reversed because only forward byte search is linear-time."""
        return len(self._backwards) - (pos + 1) * self._width

    def _back(self, pos: int, start: int) -> memoryview:
        return memoryview(self._backwards)[self._offset(pos) : self._offset(start - 1)]

    def _close(self, lag: int, last_pos: int) -> Iterator[tuple[int, int, int]]:
        length = self._active.pop(lag) + lag
        if length >= self._limits.shortest(lag):
            yield last_pos + 1 - length, length, lag


def _find_recurring_contexts(
    words: TokenisedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of the `width`-word n-grams that may recur within their text."""
    text_indices = words.text_numbers()
    hashes = ngram_hashes(
        splitmix64((text_indices << 32 | words.codes).view(np.uint64)), width
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    return starts + width - 1, hashes[starts]


def _find_runs_in_chunk(texts: pa.Array, thresholds: RunThresholds) -> pa.StructArray:
    words = TokenisedTexts(texts, NON_SPACE, keep_case=True)
    positions, context_hashes = _find_recurring_contexts(words, thresholds.context())
    context_bounds = np.searchsorted(positions, words.bounds)
    runs = []
    run_counts = np.zeros(len(texts), np.int64)
    keep_mask = np.ones(len(words.codes), bool)
    for i in np.flatnonzero(np.diff(context_bounds)):
        (text_start, text_end), text_slice = words.bounds[i : i + 2], slice(
            *context_bounds[i : i + 2]
        )
        scan = _ScanState(words.codes[text_start:text_end], thresholds)
        text_runs = list(
            scan.runs(
                (positions[text_slice] - text_start).tolist(),
                context_hashes[text_slice].tolist(),
            )
        )
        for start, length, period in text_runs:
            keep_mask[text_start + start + period : text_start + start + length] = False
        runs += sorted(text_runs, key=lambda run: (run[0], run[2]))
        run_counts[i] = len(text_runs)

    fields = list(np.array(runs, np.int64).reshape(-1, 3).T)
    retained_counts = np.diff(np.append(0, np.cumsum(keep_mask))[words.bounds])
    retained_words = to_list_array(
        retained_counts, words.vocabulary.cast(pa.string()).take(words.codes[keep_mask])
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "runs": to_list_array(
                run_counts,
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            ),
            "text": pc.binary_join(retained_words, " "),
        }
    ).to_struct_array()


def find_runs(texts: pa.Array, thresholds: RunThresholds) -> pa.StructArray:
    """Return one `RUNS_SCHEMA` row per text, with every run in `text` collapsed to a single period."""
    batch = pa.record_batch({"text": texts})
    return pa.concat_arrays(
        [_find_runs_in_chunk(chunk["text"], thresholds) for chunk in chunks([batch])]
    )
