import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from wellstar.llm import collocations
from wellstar.llm.collocations import count_phrases, mine_collocations
from wellstar.llm.definitions import TOP_COLLOCATIONS_SQL
from wellstar.llm.jobs import top_collocations
from wellstar.llm.tasks.suffix_trees import (
    BRANCH_SCHEMA,
    NODE_SCHEMA,
    build_branches,
    group_by_prefix,
)


def make_texts_df(spark, rows, num_partitions=3):
    return corpora.make_df(spark, rows, "lang string, text string", num_partitions)


def count_phrases_reference(rows, max_words, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", corpora.ascii_lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def rank_collocations_reference(rows, max_words, min_count, percent):
    counts = count_phrases_reference(rows, max_words, min_count)
    subsumed = set()
    by_language = defaultdict(list)
    for (lang, words), count in counts.items():
        subphrases = {
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        } - {words}
        subsumed |= {
            (lang, phrase)
            for phrase in subphrases
            if 100 * count >= percent * counts[lang, phrase]
        }
    for (lang, words), count in counts.items():
        if len(words) > 1 and (lang, words) not in subsumed:
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, *split = min(
                (10**6 * count**2 // (left * right), k, left, right)
                for k, left, right in splits
            )
            by_language[lang].append(
                (" ".join(words), count, *split, counts[lang, ()], score)
            )
    return sorted(
        (lang, rank, *row)
        for lang, phrases in by_language.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda row: (-row[-1], -row[1], row[0].encode())), 1
        )
    )


def generate_skewed_corpus():
    """Generate synthetic texts with one dominant word, fixed phrases, rare words and every separator type."""
    rng = random.Random(3)
    vocab = ["the"] * 12 + [
        "The",
        "É",
        "é",
        "𝔘",
        "￮",
        "a-b",
        "new york city",
        "ad hoc",
        "\xa0",
        "x\0y",
    ]
    separators = [" "] * 30 + list("\t.,;:!?\n\x0b\x0c\r") + ["  ", " . "]

    def sample_text():
        words = rng.choices([*vocab, f"rare{rng.randrange(300)}"], k=rng.randrange(60))
        return "".join(word + rng.choice(separators) for word in words)

    rows = [
        (rng.choice(["en", "en", "EN", "", "und", None]), sample_text())
        for _ in range(300)
    ]
    return (
        rows
        + rows[:1] * 100
        + [("fr", "la " * 500)]
        + [("xx", text) for _, text in EDGE_CASE_DOCUMENTS]
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "budget", "bits"),
    [
        (3, 10, 2**20, 2**20),
        (4, 3, 40, 2**20),
        (2, 1, 5000, 2**20),
        (3, 5, 300, 64),
        (1, 2, 100, 2**10),
    ],
)
def test_counts_are_exact_for_any_budget_and_filter_size(
    spark, monkeypatch, max_words, min_count, budget, bits
):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    expected = count_phrases_reference(generate_skewed_corpus(), max_words, min_count)
    docs = corpora.with_clashing_columns(
        make_texts_df(spark, generate_skewed_corpus()), "phrase", "key", "lang_hash"
    )
    assert collect_sorted_rows(
        count_phrases(docs, max_words, min_count, budget)
    ) == sorted(
        (lang, " ".join(words), count) for (lang, words), count in expected.items()
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "percent"), [(3, 10, 50), (5, 4, 30)]
)
def test_scores_and_ranks_match_reference(
    spark, many_partitions, max_words, min_count, percent
):
    ranked = mine_collocations(
        make_texts_df(spark, generate_skewed_corpus()),
        max_words,
        min_count,
        percent,
        leaf_budget=2000,
    )
    assert collect_sorted_rows(ranked) == rank_collocations_reference(
        generate_skewed_corpus(), max_words, min_count, percent
    )


def test_drops_phrase_when_longer_phrase_covers_half_its_occurrences(spark):
    rows = [("en", "a b c. a b. x y z. x y.")] * 10 + [("en", "x y")]
    assert collect_sorted_rows(
        mine_collocations(make_texts_df(spark, rows)), "rank", "phrase", "cut", "score"
    ) == [
        (1, "x y", 1, 1_000_000),
        (2, "a b c", 1, 500_000),
        (3, "x y z", 1, 476_190),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    rows = [("en", "a b", 10**15 - 1), ("en", "a", 10**15 - 1), ("en", "b", 10**15)]
    counts = corpora.make_df(spark, rows, NODE_SCHEMA)
    phrases = counts.filter("phrase = 'a b'").selectExpr(
        "*", "split(phrase, ' ') AS words"
    )
    assert collect_sorted_rows(
        collocations._find_min_score_splits(phrases, counts), "score"
    ) == [(999_999,)]


def test_prefixes_stay_within_quota_on_skewed_input(spark):
    rows = [
        ("en", " ".join(f"the w{n % 97} v{n % 89}" for n in range(k, 5000, 50)))
        for k in range(50)
    ]
    docs = make_texts_df(spark, rows).selectExpr("*", "xxhash64(lang) AS lang_hash")
    partitioning = collocations._partition_by_prefix(
        docs, depth=3, min_count=2, quota=100
    )
    branches = docs.mapInArrow(
        lambda batches: build_branches(batches, 3, partitioning), BRANCH_SCHEMA
    )
    leaf_counts, num_suffixes = Counter(), 0
    for row in branches.collect():
        leaf_counts[row.key] += len(row.counts)
        num_suffixes += sum(row.counts)
    assert max(leaf_counts.values()) <= 100 and num_suffixes == 15_000


def test_groups_respect_budget_without_splitting_prefixes():
    rng = random.Random(0)
    keys = [key for key in range(-50, 200) for _ in range(key % 5)]
    rows = [{"key": key, "counts": [1] * rng.randint(1, 5)} for key in keys]
    groups = list(group_by_prefix(pa.Table.from_pylist(rows).to_batches(7), quota=20))
    assert [row for group in groups for row in group.to_pylist()] == rows
    assert sum(len(group["key"].unique()) for group in groups) == 200 > 2 * len(groups)
    assert max(len(group["counts"].flatten()) for group in groups) < 40


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "?!")], [("en", "once only")]]
)
def test_returns_no_rows_when_no_phrase_is_frequent(spark, rows):
    assert mine_collocations(make_texts_df(spark, rows)).isEmpty()


@pytest.mark.parametrize("option", ["max_words", "min_count", "leaf_budget"])
def test_rejects_invalid_parameters(spark, option):
    with pytest.raises(ValueError):
        count_phrases(make_texts_df(spark, []), **{option: 0})


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, TOP_COLLOCATIONS_SQL)
    assert expected.num_rows > 100
    assert_same_rows(top_collocations(spark, larger_sample_dir), expected)
