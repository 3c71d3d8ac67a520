"""Weighted source mixing with exact word budgets, using only built-in functions.

Each document gets a pseudorandom hash key. Each source is sorted by that key and read for as many
epochs as its budget requires. The keys are uniform, so fixed key ranges partition a source evenly
without sampling: each range is sorted independently, and its running sum is offset by the totals of
the preceding ranges. No source is collected into one task, and results do not depend on partitioning.

Only keys and sizes are sorted, and duplicate rows are aggregated first. The prefix sums give one cutoff
per source, which each document's key is compared against, so the sort never shuffles the text. Counting
words is the expensive step; it takes one pass in `mix_manifest` and `mix_sources`, and two in `plan_mix`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    expr,
    monotonically_increasing_id,
)

from wellstar.functions.sql import column_map, literal, aliased_columns, total
from wellstar.llm.frames import (
    NON_SPACE,
    SPACE,
    get_shuffle_partitions,
    stash_columns,
    restore_columns,
    tokenize,
)
from wellstar.operators.ranking import dense_rank, number_rows
from wellstar.operators.skew import is_broadcastable, lookup_join
from wellstar.storage.scratch import materialize

MAX_EPOCHS = 3

RANGES_PER_PARTITION = 4

MIX_COLUMNS = ("size", "source_size", "target", "taken")

_RANGE_KEYS = ["source", "key_range"]

_WORD_COUNT = f"bigint(size({tokenize('text')}))"

# A row's sort position within its source. Tied rows have the same size, so their order does not matter.
_SORT_POSITION = "struct(key, size)"


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Return default weights that cycle through 1, 2, 3 over the sources in code point order, nulls last."""
    numbered = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return numbered.selectExpr("source", "(place - 1) % 3 + 1 AS weight")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    `total_words`, which defaults to the corpus size, is allocated to sources in proportion to `weights`
    (source, weight). Each source is capped at `max_epochs` times its size, and any shortfall is
    redistributed to the others by weight. Multiple weights for one source are summed, and a source
    without a positive weight contributes nothing. Null and empty texts have size 0. Duplicate rows are
    counted separately; if the cutoff falls between rows with the same id and text, either may be sampled.

    Adds `size` (words delimited by ASCII whitespace), `source_size`, the source's `target`, and `taken`,
    the words sampled across all epochs. Per source, `taken` sums to the rounded target, and at most one
    document is partially sampled. Null sources and ids are treated as ordinary values, texts of any
    length are counted in full, and empty input returns no rows. The added columns overwrite existing
    columns of the same name.
    """
    sized = _with_sampling_key(docs, seed).withColumns(column_map(size=_WORD_COUNT))
    cutoffs, ranges = _plan_cutoffs(sized, weights, total_words, max_epochs)
    return restore_columns(
        _with_words_taken(_join_cutoffs(sized, cutoffs, ranges), cutoffs),
        docs,
        *MIX_COLUMNS,
    )


def mix_manifest(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the `plan_mix` rows with only `doc_id` and the added columns, reading the texts once."""
    sized = _with_sampling_key(docs, seed).selectExpr(
        "doc_id", *_RANGE_KEYS, "key", f"{_WORD_COUNT} AS size"
    )
    sized = materialize(sized, "sizes")
    cutoffs, ranges = _plan_cutoffs(sized, weights, total_words, max_epochs)
    return _with_words_taken(_join_cutoffs(sized, cutoffs, ranges), cutoffs).select(
        "doc_id", *MIX_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row for each time a document is sampled.

    Adds a zero-based `epoch` and `truncated`, which is true where `text` was shortened to fit the
    source's budget. Documents without words are never sampled.
    """
    word_end = literal(f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = f"array_join(slice(split(text, {word_end}), 1, taken % size), '')"
    keyed = _with_sampling_key(docs, seed)
    cutoffs, ranges = _plan_cutoffs(
        keyed.withColumns(column_map(size=_WORD_COUNT)),
        weights,
        total_words,
        max_epochs,
    )
    # Only texts at the cutoff need an exact word count. The rest are all-or-nothing, so a size of 1 suffices.
    size_expr = (
        f"IF(key = cut.key, {_WORD_COUNT}, IF(text RLIKE {literal(NON_SPACE)}, 1L, 0L))"
    )
    sampled = (
        _with_words_taken(
            _join_cutoffs(keyed, cutoffs, ranges).withColumns(
                column_map(size=size_expr)
            ),
            cutoffs,
        )
        .filter("taken > 0")
        .withColumns(
            column_map(
                epoch="explode(sequence(0, int((taken - 1) DIV greatest(size, 1))))"
            )
        )
        .withColumns(column_map(truncated="taken < (epoch + 1) * size"))
        .withColumns(column_map(text=f"IF(truncated, {truncated_text}, text)"))
    )
    return restore_columns(sampled, docs, "text", "epoch", "truncated")


def _with_sampling_key(docs: DataFrame, seed: int) -> DataFrame:
    range_width = 2**63 // (RANGES_PER_PARTITION * get_shuffle_partitions(docs))
    return (
        stash_columns(docs, "doc_id", "text", "source")
        # Wrap the join key in a struct to make joins null-safe.
        .withColumns(column_map(source="struct(source)"))
        .withColumns(
            column_map(
                key=f"shiftrightunsigned(xxhash64({seed}L, bigint(doc_id), text), 1)"
            )
        )
        .withColumns(column_map(key_range=f"key DIV {range_width}"))
    )


def _plan_cutoffs(
    sized: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised result of `_compute_cutoffs` and the sizes of each source's key ranges."""
    if max_epochs < 1 or (total_words or 0) < 0:
        raise ValueError(
            "A mix needs at least one epoch and a size that is not negative."
        )
    keys = materialize(
        sized.groupBy(*_RANGE_KEYS, "key", "size").agg(
            *aliased_columns(copies="count(*)")
        ),
        "keys",
    )
    ranges = materialize(
        keys.groupBy(*_RANGE_KEYS).agg(*aliased_columns(size="sum(size * copies)")),
        "key_ranges",
    )
    targets = _compute_source_targets(ranges, weights, total_words, max_epochs)
    return materialize(_compute_cutoffs(keys, ranges, targets), "cuts"), ranges


def _with_words_taken(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `taken`, the words sampled from each row across the full epochs and the final partial epoch."""
    last_epoch_words = f"""CASE WHEN {_SORT_POSITION} < cut THEN size
        WHEN {_SORT_POSITION} = cut THEN least(greatest(rest - (turn - 1) * size, 0), size) ELSE 0 END"""
    words_taken = f"(budget DIV greatest(source_size, 1)) * size + {last_epoch_words}"
    return _number_cutoff_duplicates(df, cutoffs).withColumns(
        column_map(taken=words_taken)
    )


def _compute_cutoffs(
    keys: DataFrame, ranges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add `cut`, the sort position where each source's final epoch ends, or null if it has no words.

    `copies` is the number of rows at that position, and `rest` is the remaining budget they share.
    """
    offsets = ranges.selectExpr(
        *_RANGE_KEYS,
        "sum(size) OVER (PARTITION BY source ORDER BY key_range) - size AS offset",
    ).join(targets, "source")
    running_total = "offset + sum(size * copies) OVER (PARTITION BY source, key_range ORDER BY key, size)"
    cutoffs = (
        keys.join(offsets, _RANGE_KEYS)
        .withColumns(
            column_map(
                rest=f"budget % greatest(source_size, 1) - ({running_total} - size * copies)"
            )
        )
        .filter("rest >= 0 AND rest < size * copies")
        .selectExpr("source", f"{_SORT_POSITION} AS cut", "copies", "rest")
    )
    return targets.join(cutoffs, "source", "left")


def _join_cutoffs(keyed: DataFrame, cutoffs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each row to its source's cutoff, salting by key range if the cutoffs are too large to broadcast."""
    if is_broadcastable(cutoffs.withColumns(column_map(source="string(source)"))):
        return keyed.join(broadcast(cutoffs), "source")
    return lookup_join(
        keyed, ranges.select(*_RANGE_KEYS).join(cutoffs, "source"), _RANGE_KEYS
    )


def _number_cutoff_duplicates(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `turn`, a one-based distributed rank of the duplicate rows at a cutoff. All other rows get 1."""
    with_default_rank = df.withColumns(column_map(turn="1L"))
    if cutoffs.filter("copies > 1").isEmpty():
        return with_default_rank
    is_tied = expr(f"{_SORT_POSITION} <=> cut AND copies > 1")
    # Materialise first so that the tie-breaker ids are stable across task retries.
    tied = materialize(
        df.filter(is_tied).withColumn("tie", monotonically_increasing_id()), "tied_rows"
    )
    return with_default_rank.filter(~is_tied).unionByName(
        dense_rank(tied, "tie", ["source"], "tie", "turn").drop("tie")
    )


def _compute_source_targets(
    ranges: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    source_weights = weights.groupBy(*aliased_columns(source="struct(source)")).agg(
        *aliased_columns(weight="sum(double(weight))")
    )
    sources = (
        ranges.groupBy("source")
        .agg(
            *aliased_columns(source_size="sum(size)", most=f"{max_epochs} * sum(size)")
        )
        .join(source_weights, "source", "left")
        .withColumns(column_map(weight="greatest(nanvl(weight, 0D), 0D)"))
    )
    sources = materialize(sources, "sources")
    total_budget = total("source_size") if total_words is None else f"{total_words}L"

    def compute_next_level(level: float) -> float:
        is_capped = f"most <= weight * {literal(level)}"
        remaining_words = f"{total_budget} - {total('most', is_capped)}"
        uncapped_weight = total("weight", f"NOT {is_capped}")
        return (
            sources.selectExpr(
                f"try_divide({remaining_words}, {uncapped_weight})"
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources.withColumns(
        column_map(target=f"least(double(most), weight * {literal(level)})")
    ).selectExpr("source", "source_size", "target", "bigint(round(target)) AS budget")
