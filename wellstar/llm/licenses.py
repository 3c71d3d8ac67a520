"""Sentence-based licence detection, using only built-in functions and no shuffle.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files" (2010). Each text is split into sentences, licensing sentences are normalised and
mapped to identifiers, and the sequence of identifiers is matched against ordered rules.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wellstar.functions.sql import literal, literals, is_in
from wellstar.llm import license_rules as known
from wellstar.llm.frames import let, named_struct, stash_columns, restore_columns
from wellstar.llm.license_rules import RULES, SENTENCE_PATTERNS, LicenseRule

UNKNOWN = "unknown"
OTHER = "other"

# Whitespace after sentence-ending punctuation (excluding abbreviations), or a line of comment markers.
_SENTENCE_BOUNDARY = r"[.!?](?<!\b(?i:v|inc|ltd|corp)\.)\s|\n[ \t\r*#/;-]*+\n"

SCAN_COLUMNS = ("sentence_ids", "licenses", "license", "category")


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licences in `text` and add the results. Ambiguous texts are never classified as free to use.

    - `sentence_ids`: the identifiers of the licensing sentences in order, with "unknown" for those that
      match no pattern. Consecutive non-licensing sentences between them collapse into one "other".
      Both values interrupt a rule match, as they may add a condition.
    - `licenses`: the distinct licences whose rules matched, in the order of `rules`. A grant sentence
      applies to every licence it names, and a restriction anywhere in the text is a separate licence.
    - `license` and `category`: taken from the first matching rule, which is the most restrictive. Both
      are null if there are no licensing sentences, as in a null text. They are "unknown" if no rule
      matched or a free licence is ambiguous: a grant is denied, qualified, partial or not in force, a
      standard notice is modified, or an unknown licensing sentence follows the match.

    Matching ignores case, punctuation, comment markers and line wrapping. Rows are scanned
    independently and without truncation, so duplicates are preserved and empty input returns no rows.
    The added columns overwrite existing columns of the same name.
    """

    def rule_field_expr(field: str, index_expr: str) -> str:
        return f"get(array({literals(getattr(rule, field) for rule in rules)}), {index_expr})"

    ambiguity_pattern = (
        f"<#[0-9]+><{UNKNOWN}>|<(?:{'|'.join(known.AMBIGUOUS_SENTENCE_IDS)})>"
    )
    is_free = is_in(
        rule_field_expr("category", "array_min(matched)"), known.FREE_CATEGORIES
    )

    def primary_field_expr(field: str) -> str:
        return f"""CASE WHEN size(ids) = 0 THEN NULL
            WHEN size(matched) = 0 OR {is_free} AND reduced RLIKE {literal(ambiguity_pattern)} THEN '{UNKNOWN}'
            ELSE {rule_field_expr(field, "array_min(matched)")} END"""

    result_struct = named_struct(
        sentence_ids="ids",
        licenses=f"array_distinct(transform(sort_array(matched), rule -> {rule_field_expr('license', 'rule')}))",
        license=primary_field_expr("license"),
        category=primary_field_expr("category"),
    )
    matched_rules = "CAST(array_distinct(regexp_extract_all(reduced, '<#([0-9]+)>', 1)) AS ARRAY<INT>)"
    result_expr = let(
        "reduced",
        _apply_rules(rules, sentence_patterns),
        let("matched", matched_rules, result_struct),
    )
    scan_expr = let("ids", _sentence_ids_expr(sentence_patterns), result_expr)
    return restore_columns(
        stash_columns(docs, "text").selectExpr("*", f"inline(array({scan_expr}))"),
        docs,
        *SCAN_COLUMNS,
    )


def _normalise_sentence(sentence: str) -> str:
    expanded = f"regexp_replace(replace({sentence}, '©', ' copyright '), '(?<=[0-9])[+]', ' or later ')"
    normalised = f"regexp_replace(lower({expanded}), '[^a-z0-9]+', ' ')"
    for pattern, replacement in known.NORMALISATION_RULES.items():
        normalised = (
            f"regexp_replace({normalised}, {literal(pattern)}, {literal(replacement)})"
        )
    return normalised


def _known_ids_expr(sentence_patterns: Mapping[str, str]) -> str:
    """Build SQL for the identifiers in `sentence`. Unpunctuated headings and list items can yield several."""
    marked = "normal"
    for index, (identifier, pattern) in enumerate(sentence_patterns.items()):
        marker = f"'ID{index}END'"
        if identifier.startswith(known.GRANT_PREFIX):
            marker = f"IF(granting, 'ID{index}{known.NAME_PLACEHOLDER}', '$0')"
        marked = f"regexp_replace({marked}, {literal(rf'\b(?:{pattern})\b')}, {marker})"
    indices = f"regexp_extract_all({marked}, 'ID([0-9]+)', 1)"
    identifiers = f"transform({indices}, number -> array({literals(sentence_patterns)})[int(number)])"
    is_grant = f"normal RLIKE {literal(known.GRANT_PATTERN)}"
    return let(
        "normal",
        _normalise_sentence("sentence"),
        let("granting", is_grant, identifiers),
    )


def _sentence_ids_expr(sentence_patterns: Mapping[str, str]) -> str:
    def rlike_expr(column: str, pattern: str) -> str:
        return f"{column} RLIKE {literal(f'(?is){pattern}')}"

    # The stem prefilter only covers the built-in patterns, so it is disabled for custom ones.
    text_filter = "text IS NOT NULL"
    sentence_filter = "true"
    if set(sentence_patterns.values()) <= set(SENTENCE_PATTERNS.values()):
        text_filter = rlike_expr("text", known.LEGAL_STEMS)
        sentence_filter = rlike_expr(
            "sentence", f"{known.LEGAL_STEMS}|{known.RESTRICTION_STEMS}"
        )
    fallback_ids = f"array(IF({rlike_expr('sentence', known.LEGAL_STEMS)}, '{UNKNOWN}', '{OTHER}'))"
    sentence_ids = let(
        "found",
        _known_ids_expr(sentence_patterns),
        f"IF(size(found) > 0, found, {fallback_ids})",
    )
    # Drop fragments without two consecutive letters, as they are just clause numbers.
    sentences = f"filter(split(text, {literal(_SENTENCE_BOUNDARY)}), piece -> {rlike_expr('piece', r'\p{L}{2}')})"
    ids = f"flatten(transform({sentences}, sentence -> IF({sentence_filter}, {sentence_ids}, array('{OTHER}'))))"
    for neighbour in ("i - 1", "i + 1"):
        ids = let(
            "every",
            ids,
            f"filter(every, (id, i) -> id <> '{OTHER}' OR get(every, {neighbour}) <> id)",
        )
    return f"IF({text_filter}, {ids}, array())"


def _apply_rules(
    rules: Sequence[LicenseRule], sentence_patterns: Mapping[str, str]
) -> str:
    """Build SQL that concatenates `ids` and replaces each rule's matches with its index, in rule order."""
    sequence = "concat('<', array_join(ids, '><'), '>')"
    for index, rule in enumerate(rules):
        tokens = [token.partition("?") for token in rule.sentences.split()]
        if unknown_ids := [
            name for name, _, _ in tokens if name not in sentence_patterns
        ]:
            raise ValueError(
                f"The rule for {rule.license} names the unknown sentences {unknown_ids}."
            )
        pattern = "".join(
            f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in tokens
        )
        sequence = f"regexp_replace({sequence}, {literal(pattern)}, '<#{index}>')"
    return sequence
