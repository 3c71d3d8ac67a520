"""All addresses, numbers, names and diagnoses in these tests are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import approx_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_documents_df
from wellstar.llm import sanitisation
from wellstar.llm.jobs import personal_data_spans
from wellstar.llm.sanitisation import SanitisationConfig, revealing_terms, sanitise
from wellstar.llm.tasks.identifiers import find_direct_identifiers

CARD_NUMBER = "4111 1111 1111 1111"
BACKGROUND_DOCUMENTS = [
    (100 + n, f"write to or ask the office about a drug for an illness, page {n}")
    for n in range(60)
]


def find_pii_reference(text):
    def extract_digits(candidate):
        return [int(character) for character in candidate if character in "0123456789"]

    def is_valid_card_number(candidate):
        reversed_digits = extract_digits(candidate)[::-1]
        return (
            16 <= len(reversed_digits) <= 19
            and (
                sum(reversed_digits[::2])
                + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
            )
            % 10
            == 0
        )  # Luhn checksum

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in detectors
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.._-+ (é٣a01",
                "a.b",
                "@c.d",
                "255.",
                "256",
                "0001.",
                "+1 555 ",
                "1.2.3",
                CARD_NUMBER,
            ]
        ),
        max_size=25,
    )
)
def test_direct_identifiers_match_reference_regexes(fragments):
    assert find_direct_identifiers("".join(fragments)) == find_pii_reference(
        "".join(fragments)
    )


def test_identifier_detection_avoids_catastrophic_backtracking():
    start_time = time.process_time()
    for text in [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "@" * 10**6,
        " @a.b" * 10**5,
        "+1" + "(" * 10**6,
    ]:
        assert find_direct_identifiers(text) == []
    assert time.process_time() - start_time < 10


def test_disclosure_is_mutual_information_over_information_content(spark):
    rows = [
        (1, "write to ann@example.com about the Lighthouse harbour"),
        (2, "lighthouse harbour: ask ANN@example.com"),
        (2, "lighthouse harbour: ask ANN@example.com"),
        (3, f"ann@example.com once {'or ' * 30} lighthouse"),
        *[(4, "harbour")] * 6,
    ]
    terms_df = revealing_terms(
        make_documents_df(spark, rows + BACKGROUND_DOCUMENTS),
        SanitisationConfig(max_disclosure=0.5),
    )
    information_content = math.log(70 / 4)
    assert collect_sorted_rows(terms_df.drop("entity")) == approx_rows(
        [
            ("harbour", 3, 4, 9, math.log(70 * 3 / (4 * 9)) / information_content),
            ("lighthouse", 4, 4, 4, 1.0),
        ]
    )


def test_redacts_revealing_term_far_from_its_identifier(spark):
    rows = [
        (n, f"Quillfeather {'the office ' * 100 * n}ann@example.com") for n in (1, 2)
    ]
    sanitised_df = sanitise(
        make_documents_df(spark, rows + BACKGROUND_DOCUMENTS)
    ).filter("size(spans) > 0")
    assert collect_sorted_rows(sanitised_df, "doc_id", "sanitised_text") == [
        (n, f"[REDACTED] {'the office ' * 100 * n}[EMAIL]") for n in (1, 2)
    ]


def test_pair_count_is_linear_for_duplicated_address_list(spark, monkeypatch):
    original_pairs = sanitisation._pairs
    pair_counts = []

    def spy_pairs(*dfs):
        pair_counts.append(original_pairs(*dfs).count())
        return original_pairs(*dfs)

    monkeypatch.setattr(sanitisation, "_pairs", spy_pairs)
    address_list = " ".join(f"name{n} p{n}@example.com" for n in range(20_000))
    sanitised_df = sanitise(
        make_documents_df(
            spark,
            [(1, address_list), (2, f"{address_list} office"), *BACKGROUND_DOCUMENTS],
        )
    )
    assert (
        collect_sorted_rows(sanitised_df.filter("size(spans) > 0"), "size(spans)")
        == [(40_000,)] * 2
    )
    assert pair_counts == [40_001]


@pytest.mark.parametrize(
    ("limit", "min_texts", "per_part"), [(0.9, 2, 2**18), (0.45, 1, 16), (0.7, 3, 50)]
)
def test_revealing_terms_match_brute_force_pair_counts(
    spark, monkeypatch, limit, min_texts, per_part
):
    monkeypatch.setattr(sanitisation, "PAIRS_PER_PART", per_part)
    rng = random.Random(min_texts)

    def generate_document():
        person_ids = rng.sample(range(40), rng.randrange(3))
        names = [f"name{n}" for n in person_ids if rng.random() < 0.9]
        body = [f"word{rng.randrange(900)}" for _ in range(40)]
        return (
            *names,
            *body,
            *(f"p{n}@example.com" for n in person_ids if rng.random() < 0.8),
        )

    texts = [generate_document() for _ in range(150)]
    texts += texts[:20] * 2
    doc_freq = Counter(word for text in texts for word in set(text))
    texts_by_pair = defaultdict(list)
    for text in texts:
        for term, entity in product(set(text), repeat=2):
            if "@" in entity and "@" not in term:
                texts_by_pair[term, entity].append(text)
    expected = []
    for (term, entity), pair_texts in texts_by_pair.items():
        disclosure = 1 + math.log(
            len(pair_texts) / doc_freq[term], len(texts) / doc_freq[entity]
        )
        if disclosure >= limit and len(set(pair_texts)) >= min_texts:
            expected.append((term, len(pair_texts), doc_freq[entity], doc_freq[term]))

    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    terms_df = revealing_terms(
        docs_df, SanitisationConfig(max_disclosure=limit, min_texts=min_texts)
    )
    assert expected and collect_sorted_rows(
        terms_df, "term", "n_both", "n_entity", "n_term"
    ) == sorted(expected)


def test_redacts_only_identifiers_and_revealing_terms(spark, either_join):
    expected_by_text = {
        "𝔘 write to ann@example.com about the Lighthouse": "𝔘 write to [EMAIL] about the [REDACTED]",
        "lighthouse: ask ann@example.com or +1 (555) 010-9999": "[REDACTED]: ask [EMAIL] or [PHONE]",
        f"unique {CARD_NUMBER} and 10.0.0.1, not 10.0.0.256": "unique [CARD] and [IP], not 10.0.0.256",
        "overlap +1 192.168.100.200 ends": "overlap [PHONE] ends",
    }
    clean_rows = BACKGROUND_DOCUMENTS + EDGE_CASE_DOCUMENTS
    docs_df = corpora.with_clashing_columns(
        make_documents_df(
            spark, [(None, text) for text in expected_by_text] + clean_rows
        ),
        "spans",
        "terms",
    )
    sanitised_df = sanitise(docs_df)
    assert collect_sorted_rows(
        sanitised_df, "text", "sanitised_text"
    ) == corpora.sort_rows(
        [*expected_by_text.items(), *((t, t) for _, t in clean_rows)]
    )
    assert sanitised_df.filter("startswith(text, '𝔘 write')").first().spans == [
        ("email", 11, 26),
        ("removed", 37, 47),
    ]
    corpora.assert_clashing_columns_preserved(sanitised_df)


def test_terms_are_generalised_only_as_far_as_needed(spark):
    taxonomy = {
        "Glimmerpox": "illness",
        "zorvex": "antiglimmer",
        "quellix": "antiglimmer",
        "antiglimmer": "drug",
    }
    rows = [(1, "Zorvex for Glimmerpox"), (2, "ask about glimmerpox or quellix")]
    sanitised_df = sanitise(
        make_documents_df(spark, rows + BACKGROUND_DOCUMENTS),
        SanitisationConfig(["glimmerpox"], taxonomy),
    )
    assert collect_sorted_rows(
        sanitised_df.filter("size(spans) > 0"), "sanitised_text", "spans.kind"
    ) == [
        ("ask about illness or drug", ["generalised"] * 2),
        ("drug for illness", ["generalised"] * 2),
    ]


def test_rejects_cyclic_taxonomy():
    with pytest.raises(ValueError, match="cycle"):
        SanitisationConfig(taxonomy={"a": "b", "b": "a"}).policy()


@pytest.mark.parametrize(
    "rows", [[], [(1, "near a@b.example one"), (2, "near a@b.example two")]]
)
def test_no_revealing_terms_for_empty_input_or_entity_in_every_document(spark, rows):
    assert collect_sorted_rows(
        sanitise(make_documents_df(spark, rows)), "size(spans)"
    ) == [(1,)] * len(rows)


def test_job_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, larger_sample_dir
):
    text_by_id = dict(
        zip(
            *run_sql(larger_sample_dir, "SELECT doc_id, text FROM documents")
            .to_pydict()
            .values()
        )
    )
    rows = personal_data_spans(spark, larger_sample_dir).collect()
    assert len(rows) == len(text_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pii_reference(text_by_id[row.doc_id])
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            serialised_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)


def test_job_appends_revealing_term_spans(spark, tmp_path):
    rows = [
        (1, "Quillfeather: ann@example.com"),
        (2, "ask ann@example.com about quillfeather"),
    ]
    make_documents_df(spark, rows + BACKGROUND_DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        personal_data_spans(spark, str(tmp_path)).filter("spans <> ''"),
        "doc_id",
        "spans",
    ) == [
        (1, "email:14:29,removed:0:12"),
        (2, "email:4:19,removed:26:38"),
    ]
