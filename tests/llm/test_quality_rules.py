import random
import re
from collections import Counter

from tests.comparison import collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from wellstar.llm.jobs import quality_verdicts
from wellstar.llm.quality_rules import COUNTS, Threshold, apply_quality_rules


def quality_counts_reference(text):
    words = corpora.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpora.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b# ", "b# ", "\r\n", "<é>\t"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(200)]
    rows += (
        [(200 + n, "x " * n) for n in (7, 8, 9)]
        + [(300, f"{generate_text(1, 30_000)} {generate_text(1, 9)}")]
        + EDGE_CASE_DOCUMENTS
    )
    expected = corpora.sort_rows(
        (doc_id, *quality_counts_reference(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            apply_quality_rules(make_documents_df(spark, rows)), "doc_id", *COUNTS
        )
        == expected
    )


def test_each_rule_flags_only_its_target_defect(spark):
    clean_text = generate_text(1, 100)
    # Synthetic texts, each deliberately degraded to fail one rule.
    bad_text_by_rule = {
        "too_short": generate_text(1, 19),
        "odd_word_length": clean_text.replace("a", "a" * 40),
        "symbols": clean_text.replace("the", "the ###"),
        "shouting": clean_text.upper(),
        "digits": " ".join([clean_text, *map(str, range(10**9, 10**9 + 70))]),
        "no_stop_words": re.sub(r"\b(the|of|and)\b", "zug", clean_text),
        "repeated_words": f"{clean_text} {' '.join(clean_text.split())}",
        "stuttering": " ".join(f"{word} {word} {word}" for word in clean_text.split()),
        "repeated_lines": "\nMenu\n".join(
            f"{word}\nHome\nTop" for word in clean_text.split()
        ),
        "bullets": "\n".join(f"- {line}" for line in clean_text.splitlines()),
        "ellipses": clean_text.replace(".", "..."),
    }
    result_df = apply_quality_rules(
        corpora.make_df(
            spark,
            [("", clean_text), *bad_text_by_rule.items()],
            "rule string, text string",
        )
    )
    assert collect_sorted_rows(result_df, "rule", "failed_rules", "kept") == [
        ("", [], True)
    ] + [(rule, [rule], False) for rule in sorted(bad_text_by_rule)]


def test_custom_thresholds_have_inclusive_bounds(spark):
    thresholds = [
        Threshold("length", "n_words", least=2, most=3),
        Threshold("noisy", "symbols_per_word", most=0.5),
    ]
    rows = enumerate([None, "a", "a #", "a # #", "a b c d"])
    assert collect_sorted_rows(
        apply_quality_rules(make_documents_df(spark, rows), thresholds),
        "doc_id",
        "failed_rules",
    ) == [
        (0, ["length"]),
        (1, ["length"]),
        (2, []),
        (3, ["noisy"]),
        (4, ["length"]),
    ]
    assert (
        apply_quality_rules(make_documents_df(spark, [(1, None)]), [], {}).first().kept
    )


def test_stop_word_rule_skips_languages_without_stop_word_list(spark):
    rows = [
        (language, " ".join(f"sana{chr(97 + n % 26)}{n // 26}" for n in range(60)))
        for language in (None, "en", "fi")
    ]
    result_df = apply_quality_rules(
        corpora.make_df(spark, rows, "lang string, text string")
    )
    assert collect_sorted_rows(result_df, "lang", "kept") == [
        (None, False),
        ("en", False),
        ("fi", True),
    ]


def test_handles_clashing_columns_and_empty_input(spark):
    result_df = apply_quality_rules(
        corpora.with_clashing_columns(
            make_documents_df(spark, [(1, generate_text(1, 20))]), "Kept", "words"
        )
    )
    assert collect_sorted_rows(result_df, "kept", "words") == [(True, "mine")]
    corpora.assert_clashing_columns_preserved(result_df)
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()


def test_filter_plan_tokenises_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = corpora.get_executed_plan(quality_verdicts(spark, sample_dir).filter("kept"))
    assert not re.search(f"Exchange|{corpora.PYTHON_OPERATOR_PATTERN}", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1


def test_job_output_matches_labels(spark, larger_sample_dir):
    labelled_docs = run_sql(
        larger_sample_dir,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
    )
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, larger_sample_dir).collect()
    }
    assert len(verdicts) == len(labelled_docs)
    for doc_id, text, quality in zip(*labelled_docs.to_pydict().values()):
        counts = quality_counts_reference(text)
        verdict = verdicts[doc_id]
        assert verdict[1:6] == counts
        assert verdict.base_failed == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert quality is None or verdict.kept == (
            quality == 1 and not verdict.base_failed
        )
