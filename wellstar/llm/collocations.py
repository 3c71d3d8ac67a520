"""Mine collocations using a distributed, depth-limited suffix tree of words.

Based on Mansour, Allam, Skiadopoulos and Kalnis, "ERA: efficient serial and parallel suffix tree
construction for very long strings" (2011).

1. Vertical partitioning counts the suffixes for each first word. A prefix that exceeds half the
   memory budget is split by its next word, iteratively, until every subtree fits.
2. The distinct suffixes of each text chunk are shuffled by prefix, together with their counts.
3. Each task packs its prefixes into groups within the budget and builds the subtrees group by group.
4. A phrase's count is the sum over the leaves below its node. Split prefixes are ancestors of the
   subtrees, so their counts are aggregated from the groups' partial counts.

Hashes are used only to partition suffixes and prune words that are definitely rare; the trees store
the actual words. Only fixed-size bit sets are broadcast. False positives in these sets split more
prefixes and prune fewer rare words, but do not change the counts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wellstar.functions.sql import (
    column_map,
    literal,
    aliased_columns,
    sum_columns,
    total,
)
from wellstar.llm.frames import get_shuffle_partitions
from wellstar.llm.tasks import suffix_trees
from wellstar.llm.tasks.suffix_trees import (
    BRANCH_SCHEMA,
    NODE_SCHEMA,
    PrefixPartitioning,
)
from wellstar.llm.vectors import build_bit_set
from wellstar.operators.ranking import number_rows
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize, short_lived

MAX_WORDS = 3
MIN_COUNT = 10
NESTED_PERCENT = 50
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

# Maximum number of leaves a task holds in memory, at about 200 bytes each.
LEAF_BUDGET = 2**20

# Each bit set takes 4 MB.
FILTER_BITS = 2**25


def count_phrases(
    docs_df: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    leaf_budget: int = LEAF_BUDGET,
) -> DataFrame:
    """Count, per `lang`, the phrases of up to `max_words` words that occur at least `min_count` times.

    Text is ASCII-lowercased and split into segments at line breaks and any of `.,;:!?`. Words are
    delimited by spaces and tabs. Phrases never span segments, and overlapping occurrences all count.

    Returns `lang`, `phrase` (joined by spaces) and `occurrences`. The empty phrase holds the total word
    count of its language. A null language becomes "und", null or empty text contributes nothing, and
    duplicate rows are each counted. Text is never truncated, empty input gives no rows, and other
    columns are ignored. `leaf_budget` does not affect the result.
    """
    if max_words < 1 or min_count < 1 or leaf_budget < 2:
        raise ValueError(
            "A phrase needs a word and an occurrence, and the budget two leaves."
        )
    texts_df = docs_df.selectExpr(
        f"coalesce(string(lang), {literal(UNKNOWN_LANGUAGE)}) AS lang", "text"
    )
    texts_df = texts_df.withColumns(column_map(lang_hash="xxhash64(lang)"))
    quota = leaf_budget // 2
    with short_lived():
        partitioning_bc = docs_df.sparkSession.sparkContext.broadcast(
            _partition_by_prefix(texts_df, max_words, min_count, quota)
        )
    nodes_df = (
        texts_df.mapInArrow(
            lambda batches: suffix_trees.build_branches(
                batches, max_words, partitioning_bc.value
            ),
            BRANCH_SCHEMA,
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: suffix_trees.find_frequent_nodes(batches, quota, min_count),
            NODE_SCHEMA,
        )
    )
    counts_df = nodes_df.groupBy("lang", "phrase").agg(*sum_columns("occurrences"))
    return materialize(counts_df.filter(f"occurrences >= {min_count}"), "phrase_counts")


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
    leaf_budget: int = LEAF_BUDGET,
) -> DataFrame:
    """Score and rank all phrases of two or more words that `count_phrases` finds.

    Each two-way split of a phrase is scored as the squared phrase count divided by the product of the
    parts' counts, in millionths, using exact floor division. The phrase takes its lowest-scoring split,
    with ties going to the first. A phrase is dropped if a longer phrase containing it accounts for at
    least `nested_percent` percent of its occurrences.

    Returns `lang`, `rank`, `phrase`, `occurrences`, `cut` (the number of words before the split),
    `left_occurrences`, `right_occurrences`, `lang_words` and `score`. Ranks start at 1 in each language,
    ordered by descending score, then descending occurrences, then phrase in byte order. Edge cases are
    handled as in `count_phrases`.
    """
    counts_df = count_phrases(docs_df, max_words, min_count, leaf_budget)
    phrases_df = counts_df.filter("contains(phrase, ' ')").withColumns(
        column_map(words="split(phrase, ' ')")
    )
    scored_df = materialize(
        _find_min_score_splits(
            _drop_nested_phrases(phrases_df, nested_percent), counts_df
        ),
        "collocations",
    )
    ranked_df = number_rows(
        scored_df, ["lang", desc("score"), desc("occurrences"), "phrase"], "place"
    )
    lang_stats_df = (
        ranked_df.groupBy("lang")
        .agg(*aliased_columns(first_place="min(place)"))
        .join(
            counts_df.filter("phrase = ''").selectExpr(
                "lang", "occurrences AS lang_words"
            ),
            "lang",
        )
    )
    return lookup_join(ranked_df, lang_stats_df, ["lang"]).selectExpr(
        "lang",
        "place - first_place + 1 AS rank",
        "phrase",
        "occurrences",
        "cut",
        "left_occurrences",
        "right_occurrences",
        "lang_words",
        "score",
    )


def _partition_by_prefix(
    texts_df: DataFrame, depth: int, min_count: int, quota: int
) -> PrefixPartitioning:
    """Split prefixes, up to `depth`, until no suffix count exceeds `quota` or half the per-task average."""

    def compute_prefix_sizes(current_partitioning: PrefixPartitioning) -> DataFrame:
        partitioning_bc = texts_df.sparkSession.sparkContext.broadcast(
            current_partitioning
        )
        partial_counts_df = texts_df.mapInArrow(
            lambda batches: suffix_trees.count_prefixes(batches, partitioning_bc.value),
            "key bigint, suffixes bigint",
        )
        sizes_df = partial_counts_df.groupBy("key").agg(*sum_columns("suffixes"))
        return materialize(sizes_df.filter(f"suffixes >= {min_count}"), "prefix_sizes")

    sizes_df = compute_prefix_sizes(
        PrefixPartitioning(frequent=np.array([-1]), split=())
    )
    partitioning = PrefixPartitioning(
        build_bit_set(sizes_df, "key", FILTER_BITS), split=()
    )
    suffixes_per_task = sizes_df.selectExpr(total("suffixes")).first()[
        0
    ] // get_shuffle_partitions(texts_df)
    is_oversized = f"suffixes > {min(quota, suffixes_per_task // 2)}"
    while (
        split_bits := build_bit_set(sizes_df.filter(is_oversized), "key", FILTER_BITS)
    ).any():
        partitioning = partitioning._replace(split=(*partitioning.split, split_bits))
        if len(partitioning.split) == depth:
            break
        sizes_df = compute_prefix_sizes(partitioning)
    return partitioning


def _drop_nested_phrases(phrases_df: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases with at least `nested_percent` percent of their occurrences inside one longer phrase.

    A phrase never occurs more often than its subphrases, so only phrases one word longer are checked.
    """
    subphrases_expr = "explode(transform(array(1, 2), first -> array_join(slice(words, first, size(words) - 1), ' ')))"
    nested_counts_df = (
        phrases_df.filter("size(words) > 2")
        .selectExpr("lang", f"{subphrases_expr} AS phrase", "occurrences")
        .groupBy("lang", "phrase")
        .agg(*aliased_columns(nested="max(occurrences)"))
    )
    return phrases_df.join(nested_counts_df, ["lang", "phrase"], "left").filter(
        f"nested IS NULL OR 100 * nested < {nested_percent} * occurrences"
    )


def _find_min_score_splits(phrases_df: DataFrame, counts: DataFrame) -> DataFrame:
    splits_df = phrases_df.withColumns(
        column_map(cut="explode(sequence(1, size(words) - 1))")
    ).selectExpr(
        "lang",
        "occurrences",
        "cut",
        "substring_index(phrase, ' ', cut) AS left_part",
        "substring_index(phrase, ' ', cut - size(words)) AS right_part",
    )
    for side in ("left", "right"):
        part_counts_df = counts.toDF("lang", f"{side}_part", f"{side}_occurrences")
        splits_df = lookup_join(splits_df, part_counts_df, ["lang", f"{side}_part"])
    score_expr = (
        f"(CAST(occurrences AS DECIMAL(38)) * occurrences * {SCORE_SCALE}) "
        "DIV (CAST(left_occurrences AS DECIMAL(38)) * right_occurrences)"
    )
    return (
        splits_df.groupBy(
            "lang",
            *aliased_columns(phrase="concat(left_part, ' ', right_part)"),
            "occurrences",
        )
        .agg(
            *aliased_columns(
                weakest=f"min(struct({score_expr} AS score, cut, left_occurrences, right_occurrences))"
            )
        )
        .select("lang", "phrase", "occurrences", "weakest.*")
    )
