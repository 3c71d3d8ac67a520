"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions.

The signals follow Rae et al., "Scaling language models" (2021), appendix A. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wellstar.functions.sql import literal, literals, is_in
from wellstar.llm.frames import (
    NON_SPACE,
    let,
    named_struct,
    stash_columns,
    restore_columns,
    tokenize,
)

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
BULLET_LINE = r"^\s*+[-*•‣◦]\s"
ELLIPSIS_LINE_END = r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)"

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be by this from have",
    "fr": "de la le et les des en un du une que est pour qui dans par au pas sur avec",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
}

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio signals that thresholds can use in addition to the counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """A named rule that fails when `signal` is out of bounds in a text of at least `from_words` words."""

    name: str
    signal: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.signal not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"Unknown signal {self.signal}; choose from {[*COUNTS, *RATIOS]}."
            )


DEFAULT_THRESHOLDS = (
    Threshold("too_short", "n_words", least=20),
    Threshold("odd_word_length", "mean_word_length", least=2.5, most=12.0),
    Threshold("symbols", "symbols_per_word", most=0.1),
    Threshold("shouting", "capital_share", most=0.4),
    Threshold("digits", "digit_share", most=0.5),
    Threshold("no_stop_words", "stop_word_share", least=0.02, from_words=50),
    Threshold("repeated_words", "repeat_word_share", most=0.3),
    Threshold("stuttering", "echo_word_share", most=0.4),
    Threshold("repeated_lines", "duplicate_line_share", most=0.5),
    Threshold("bullets", "bullet_line_share", most=0.9),
    Threshold("ellipses", "ellipsis_line_share", most=0.3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = DEFAULT_THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns, `failed_rules` in the order of `thresholds`, and `kept`.

    Words are delimited by ASCII whitespace, and blank lines are not counted. Bounds are inclusive.
    A null or empty text has zero counts and null ratios, and a null signal never fails a rule.
    Stop words from all languages are counted in every text; the stop word ratio is null where a
    `lang` column holds a language missing from `stop_words`.

    Rows are evaluated independently on their full text, so duplicates are preserved and empty input
    returns no rows. The added columns overwrite existing columns of the same name.
    """
    has_language = "lang" in map(str.lower, docs.columns)
    stashed = (
        stash_columns(docs, "text", "lang")
        if has_language
        else stash_columns(docs, "text")
    )
    counts = _counts_expr(stop_words, "lang" if has_language else "NULL")
    signals = {name: f"counts.{name}" for name in COUNTS}
    signals |= {
        name: f"try_divide(counts.{num}, counts.{denom})"
        for name, (num, denom) in RATIOS.items()
    }
    result_struct = named_struct(
        **signals, failed_rules="failed", kept="size(failed) = 0"
    )
    result_expr = let(
        "counts",
        counts,
        let("failed", _failed_rules_expr(thresholds, signals), result_struct),
    )
    # `inline` blocks predicate pushdown, so downstream filters do not recompute the signals.
    return restore_columns(
        stashed.selectExpr("*", f"inline(array({result_expr}))"),
        docs,
        *signals,
        "failed_rules",
        "kept",
    )


def _failed_rules_expr(
    thresholds: Sequence[Threshold], signals: Mapping[str, str]
) -> str:
    def name_if_failed(rule: Threshold) -> str:
        value = signals[rule.signal]
        out_of_bounds = (
            f"{value} < {literal(rule.least)} OR {value} > {literal(rule.most)}"
        )
        return f"IF(counts.n_words >= {rule.from_words} AND ({out_of_bounds}), {literal(rule.name)}, NULL)"

    return f"array_compact(CAST(array({', '.join(map(name_if_failed, thresholds))}) AS ARRAY<STRING>))"


def _counts_expr(stop_words: Mapping[str, str], language_expr: str) -> str:
    def match_count_expr(pattern: str) -> str:
        return f"regexp_count(coalesce(text, ''), {literal(pattern)})"

    def stop_word_count_expr() -> str:
        is_stop_word = is_in(
            "lower(rtrim('.,;:!?', word))",
            sorted(set(" ".join(stop_words.values()).split())),
        )
        return f"IF({language_expr} NOT IN ({literals(stop_words)}), NULL, size(filter(words, word -> {is_stop_word})))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": match_count_expr(SYMBOLS),
        "n_capitals": match_count_expr(r"\p{Lu}"),
        "n_digits": match_count_expr("[0-9]"),
        "n_stop_words": stop_word_count_expr() if stop_words else "NULL",
        "n_repeat_words": _repeated_word_count_expr(),
        "n_echo_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {literal(BULLET_LINE)}))",
        "n_ellipsis_lines": match_count_expr(ELLIPSIS_LINE_END),
    }
    lines = f"filter(split(coalesce(text, ''), '\\n'), line -> line RLIKE {literal(NON_SPACE)})"
    counts_struct = named_struct(
        **{name: f"bigint({count})" for name, count in counts.items()}
    )
    return let("words", tokenize("text"), let("lines", lines, counts_struct))


def _window_hashes_expr() -> str:
    """Build SQL that hashes each sliding window of words, combining hashes to double the width each step."""
    hashes = "transform(words, word -> xxhash64(word))"
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        slices = f"slice(h, 1, size(h) - {step}), slice(h, {step + 1}, size(h))"
        hashes = let(
            "h", hashes, f"zip_with({slices}, (a, b) -> shiftleft(a, {step}) ^ b)"
        )
        width += step
    return hashes


def _repeated_word_count_expr() -> str:
    """Build SQL that counts the words covered by duplicate n-grams of `REPEAT_WINDOW` words.

    Sorting makes duplicates adjacent. The sort is skipped when all hashes are distinct, as in most texts.
    """
    last_start = f"size(words) - {REPEAT_WINDOW}"
    ngram = f"concat_ws(' ', {', '.join(f'words[i + {offset}]' for offset in range(REPEAT_WINDOW))})"
    sorted_ngrams = f"sort_array(transform(sequence(0, {last_start}), i -> {named_struct(words=ngram, start='i')}))"
    duplicates = "filter(sorted, (w, i) -> w.words IN (get(sorted, i - 1).words, get(sorted, i + 1).words))"
    starts = let("sorted", sorted_ngrams, f"sort_array({duplicates}.start)")
    newly_covered = (
        f"transform(starts, (s, i) -> least(s - get(starts, i - 1), {REPEAT_WINDOW}))"
    )
    covered_count = let(
        "starts",
        starts,
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
    )
    all_distinct = f"size(array_distinct({_window_hashes_expr()})) > {last_start}"
    return f"CASE WHEN {last_start} < 1 THEN 0 WHEN {all_distinct} THEN 0 ELSE {covered_count} END"
