"""Score documents by the cross-entropy difference between a target and a background n-gram model.

Based on Moore and Lewis, "Intelligent selection of language model training data" (2010). Both models
use the target's vocabulary, the same order and the same smoothing (a Dirichlet prior on the next lower
order, following MacKay and Peto, 1995). The background counts are scaled to the target's size rather
than sampled. Scoring is leave-one-out: a document's own n-gram counts are excluded from both models.

The n-gram counts are unpruned and stay distributed. Documents are packed into blocks, and each block
receives the corpus-wide counts of its own n-grams (see `totals`). N-grams are always identified by a
64-bit hash; among a trillion distinct n-grams, each has a collision probability of 1 in 18 million.

The vocabulary has no size limit either. Its most frequent words (the head) are broadcast, and each
block looks up its remaining words in the tail by joining on their hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wellstar.functions.sql import column_map, aliased_columns, total
from wellstar.llm import totals
from wellstar.llm.tasks import ngrams
from wellstar.operators.skew import is_broadcastable
from wellstar.storage.scratch import materialize

NGRAM_ORDER = 2
PRIOR_WEIGHT = 500.0

# The head of the vocabulary is broadcast, at 16 bytes per word.
MAX_BROADCAST_WORDS = 2_000_000

# Tail token IDs are assigned within hash buckets of about this many words.
_WORDS_PER_BUCKET = 1024


def cross_entropy_difference(
    docs_df: DataFrame,
    target_df: DataFrame,
    order: int = NGRAM_ORDER,
    prior_weight: float = PRIOR_WEIGHT,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score `docs_df` against the documents listed in `target_df` (doc_id), with all documents as background.

    Text is ASCII-lowercased and tokenised on ASCII whitespace. The vocabulary contains the words that
    occur at least twice in the target; all others map to one unknown token. At most `broadcast_words`
    words are broadcast, which does not affect the scores. A null ID is never in the target. Duplicate
    rows and texts are each counted, and a model trained on a duplicate of a document memorises it, so
    it is best to deduplicate first.

    Returns, per input row, `doc_id`, `n_tokens`, `target_loss` and `background_loss` in bits per
    token, and their difference as `score`, where lower means closer to the target. The losses and
    score are null for text without words. With an empty target every score is 0. Text is never
    truncated, empty input gives no rows, and other columns are ignored.
    """
    if order < 1 or prior_weight <= 0:
        raise ValueError("The prior needs weight, and an n-gram one token or more.")
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text")
    target_df = materialize(
        target_df.selectExpr("bigint(doc_id) AS doc_id").distinct(), "target"
    )
    target_ids_df = broadcast(target_df) if is_broadcastable(target_df) else target_df
    vocabulary_df = _build_vocabulary(
        texts_df.join(target_ids_df, "doc_id", "left_semi")
    )
    head_hashes, head_token_ids, tail_df = _split_vocabulary(
        vocabulary_df, broadcast_words
    )
    n_tail_words = tail_df.count()
    head_bc = docs_df.sparkSession.sparkContext.broadcast((head_hashes, head_token_ids))
    encoded_df = texts_df.mapInArrow(
        lambda batches: ngrams.encode_blocks(
            batches, order, *head_bc.value, has_tail=n_tail_words > 0
        ),
        "doc_ids array<bigint>, lengths array<bigint>, tokens binary, pending array<bigint>",
    )
    encoded_df = materialize(
        encoded_df.withColumns(column_map(block="monotonically_increasing_id()")),
        "token_blocks",
    )
    block_targets_df = materialize(
        _locate_target_documents(encoded_df, target_df), "target_members"
    )
    n_blocks, *token_counts = block_targets_df.selectExpr(
        "count(*)", total("target_tokens"), total("all_tokens")
    ).first()

    blocks_df = encoded_df.drop("pending").join(
        block_targets_df.select("block", "targets"), "block"
    )
    first_tail_id = len(head_hashes) + ngrams.FIRST_WORD
    if n_tail_words:
        tail_df = materialize(
            _assign_token_ids(tail_df, n_tail_words, first_tail_id), "tail_words"
        )
        blocks_df = blocks_df.join(
            materialize(_lookup_tail_token_ids(encoded_df, tail_df), "tail_numbers"),
            "block",
            "left",
        )

    config = ngrams.ModelConfig(
        order,
        first_tail_id - ngrams.START + n_tail_words,
        first_tail_id,
        prior_weight,
        *token_counts,
    )
    n_buckets = totals.FAN
    partial_counts_df = blocks_df.mapInArrow(
        lambda batches: ngrams.count_ngrams(batches, config, n_buckets), totals.CELLS
    )
    global_counts_df = totals.compute_global_totals(
        partial_counts_df, n_blocks, n_buckets
    )
    cogrouped = blocks_df.groupBy("block").cogroup(global_counts_df.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, global_counts: ngrams.score_block(block, global_counts, config),
        "doc_id bigint, n_tokens bigint, target_bits double, background_bits double",
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "try_divide(target_bits, n_tokens) AS target_loss",
        "try_divide(background_bits, n_tokens) AS background_loss",
        "try_divide(target_bits - background_bits, n_tokens) AS score",
    )


def _build_vocabulary(texts_df: DataFrame) -> DataFrame:
    """Return the hash and count of every word that occurs at least twice."""
    counts_df = texts_df.select("text").mapInArrow(
        ngrams.count_words, "word bigint, n bigint"
    )
    return materialize(
        counts_df.groupBy("word").agg(*aliased_columns(n="sum(n)")).filter("n > 1"),
        "word_counts",
    )


def _split_vocabulary(
    counts_df: DataFrame, max_head_words: int
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Split the vocabulary into a head of at most `max_head_words` frequent words and a tail.

    Returns the head's sorted hashes, their token IDs (lower for more frequent words), and the tail.
    """
    # N tokens have fewer than sqrt(2 N) distinct word counts, so this unpartitioned window stays small.
    head_frequencies_df = (
        counts_df.groupBy("n")
        .count()
        .selectExpr("n", "sum(count) OVER (ORDER BY n DESC) AS words")
        .filter(f"words <= {max_head_words}")
    )
    min_head_count = head_frequencies_df.selectExpr("min(n)").scalar()
    head_words = (
        counts_df.filter(counts_df["n"] >= min_head_count).toArrow().sort_by("word")
    )
    ranks = np.argsort(np.argsort(-head_words["n"].to_numpy(), kind="stable"))
    tail_df = (
        counts_df.filter(f"n < {head_words['n'].to_numpy().min()}")
        if len(head_words)
        else counts_df
    )
    return head_words["word"].to_numpy(), ranks + ngrams.FIRST_WORD, tail_df


def _assign_token_ids(tail_df: DataFrame, n_words: int, first_id: int) -> DataFrame:
    """Assign unique token IDs from `first_id` upwards, interleaving hash buckets to leave few gaps."""
    n_buckets = n_words // _WORDS_PER_BUCKET + 1
    bucket = f"pmod(word, {n_buckets})"
    index_in_bucket = (
        f"bigint(row_number() OVER (PARTITION BY {bucket} ORDER BY n DESC, word) - 1)"
    )
    return tail_df.selectExpr(
        "word", f"{first_id} + {index_in_bucket} * {n_buckets} + {bucket} AS number"
    )


def _lookup_tail_token_ids(blocks_df: DataFrame, tail_df: DataFrame) -> DataFrame:
    """Return, per block, the positions and token IDs of the pending words found in the tail."""
    return (
        blocks_df.selectExpr("block", "posexplode(pending) AS (place, word)")
        .join(tail_df, "word")
        .groupBy("block")
        .agg(*aliased_columns(tail="collect_list(struct(place, number))"))
    )


def _locate_target_documents(blocks_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return, per block, the positions of its target documents and its target and total token counts."""
    return (
        blocks_df.selectExpr(
            "block", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, member)"
        )
        .selectExpr(
            "block", "place", "member.doc_ids AS doc_id", "member.lengths AS length"
        )
        .join(target_df.withColumns(column_map(wanted="true")), "doc_id", "left")
        .groupBy("block")
        .agg(
            *aliased_columns(targets="collect_list(place) FILTER (WHERE wanted)"),
            *aliased_columns(
                target_tokens=total("length", "wanted"), all_tokens=total("length")
            ),
        )
    )
