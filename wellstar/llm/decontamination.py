"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(2003). In each sliding window of words, the n-gram with the minimum hash is selected as a fingerprint,
so two texts that share a full window also share a fingerprint within it. Documents and benchmark items
are joined on fingerprint, then each candidate is expanded to the few windows containing its n-gram and
verified against the benchmark's window text. This rules out both false negatives and false positives.
Items that share a window are aggregated into one row, so a phrase that is common on both sides does not
cause a document-by-item join explosion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from wellstar.functions.sql import column_map, aliased_columns
from wellstar.llm.frames import (
    ROW_KEY,
    filter_by_row_keys,
    stash_columns,
    restore_columns,
)
from wellstar.llm.tasks import winnowing
from wellstar.llm.vectors import build_bit_set
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6

# A fixed-size bit set (8 MB) filters out most fingerprints before the join. A benchmark that
# saturates it makes the filter less selective but does not change the result.
FILTER_BITS = 2**26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find every occurrence of `window_words` consecutive words from a `benchmark` (item_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than the window must match in full. Items and documents that are null or have no words never
    match. Items with the same id count once; an item with a null id produces matches but is not listed.

    Returns one row per input row with `doc_id`, `n_words`, `n_hit` (words covered by a match), `item_ids`
    (as sorted strings) and `passages`: the matched spans in order, each with `start` and exclusive
    `end` offsets in code points and its `n_words`. Duplicate rows get the same result regardless of
    id. Texts are never truncated and other columns are ignored. An empty input returns no rows, and
    an empty benchmark produces no matches.
    """
    windows = _index_benchmark_windows(benchmark, window_words, gram_words)
    fingerprinted, matches = _find_matching_windows(
        docs, windows, window_words, gram_words
    )
    matches = materialize(matches.distinct(), "hits")
    contamination = _merge_overlapping_matches(matches).join(
        _collect_matched_items(matches, windows), "row_key"
    )
    return lookup_join(fingerprinted, contamination, ["row_key"]).selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(passages, array()) AS passages",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches = _find_matching_windows(
        docs,
        _index_benchmark_windows(benchmark, window_words, gram_words),
        window_words,
        gram_words,
    )
    contaminated_keys = materialize(
        matches.select("row_key").distinct(), "contaminated"
    )
    keyed_docs = stash_columns(docs, "doc_id", "text").withColumn(
        "row_key", expr(ROW_KEY)
    )
    return restore_columns(
        filter_by_row_keys(keyed_docs, contaminated_keys, "left_anti"), docs
    )


def _expand_to_windows(marks: DataFrame) -> DataFrame:
    """Explode each fingerprint into every full `window` containing its n-gram, at word offset `shift`."""
    with_offsets = marks.withColumns(
        column_map(shift="explode(sequence(0, size(words) - span))")
    )
    return with_offsets.withColumns(
        column_map(window="array_join(slice(words, shift + 1, span), ' ')")
    )


def _index_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each distinct (fingerprint, window) pair with its `item_ids` and their digest, `item_set`."""
    if not 1 <= gram <= window:
        raise ValueError(
            "A gram needs at least one word, and at most as many as the window."
        )
    fingerprinted = benchmark.selectExpr(
        "string(item_id) AS item_id", "text"
    ).mapInArrow(
        lambda batches: winnowing.fingerprint_items(batches, window, gram),
        f"item_id string, marks {winnowing.FINGERPRINTS_TYPE}",
    )
    windows = (
        _expand_to_windows(fingerprinted.selectExpr("item_id", "inline(marks)"))
        .groupBy("fingerprint", "span", "window")
        .agg(*aliased_columns(item_ids="sort_array(collect_set(item_id))"))
    )
    return materialize(
        windows.withColumns(column_map(item_set="md5(to_json(item_ids))")),
        "item_windows",
    )


def _find_matching_windows(
    docs: DataFrame, windows: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their word counts, and the document windows that match a benchmark item."""
    short_item_lengths = (
        windows.filter(f"span < {window}").agg(collect_set("span")).first()[0]
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        build_bit_set(windows, "fingerprint", FILTER_BITS)
    )
    fingerprinted = docs.selectExpr(f"{ROW_KEY} AS row_key", "text").mapInArrow(
        lambda batches: winnowing.fingerprint_documents(
            batches, window, gram, short_item_lengths, broadcast_filter.value
        ),
        f"row_key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, marks {winnowing.FINGERPRINTS_TYPE}",
    )
    fingerprinted = materialize(fingerprinted, "fingerprints")
    doc_fingerprints = fingerprinted.selectExpr("row_key", "inline(marks)")
    candidates = lookup_join(
        doc_fingerprints,
        windows.select("fingerprint").distinct(),
        ["fingerprint"],
        "left_semi",
    )
    matches = _expand_to_windows(candidates).join(
        windows.drop("span"), ["fingerprint", "window"]
    )
    return fingerprinted, matches.selectExpr(
        "row_key",
        "item_set",
        "first + shift AS first_word",
        "first + shift + span AS end_word",
        "starts[shift] AS start",
        "ends[shift + span - 1] AS end",
    )


def _collect_matched_items(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect each document's matched item ids, joining each item set once per document, not per window."""
    item_sets = windows.select("item_set", "item_ids").dropDuplicates(["item_set"])
    return (
        lookup_join(
            matches.select("row_key", "item_set").distinct(), item_sets, ["item_set"]
        )
        .groupBy("row_key")
        .agg(
            *aliased_columns(
                item_ids="sort_array(array_distinct(flatten(collect_list(item_ids))))"
            )
        )
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into passages."""
    window_spec = "PARTITION BY row_key ORDER BY first_word, end_word"
    prev_max_end = f"max(end_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.withColumns(
            column_map(opens=f"coalesce(first_word > {prev_max_end}, true)")
        )
        .withColumns(column_map(passage=f"count_if(opens) OVER ({window_spec})"))
        .groupBy("row_key", "passage")
        .agg(
            *aliased_columns(
                start="min(start)",
                end="max(end)",
                n_words="max(end_word) - min(first_word)",
            )
        )
        .groupBy("row_key")
        .agg(
            *aliased_columns(
                n_hit="sum(n_words)",
                passages="sort_array(collect_list(struct(start, end, n_words)))",
            )
        )
    )
