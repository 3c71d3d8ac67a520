"""Detect and redact direct identifiers and sensitive terms in a text. All scans take linear time."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import xxhash

from wellstar.llm.tasks.words import COUNTING_CHUNK_BYTES, chunks

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM = re.compile(r"\w+")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SANITISED_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "text": pa.string()})

# A document that mentions a protected entity: its identifiers (as "kind:start:end"), terms and entity hashes.
_MENTION_TYPE = pa.struct(
    {
        "row_key": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "identifiers": pa.string(),
        "terms": pa.list_(pa.string()),
        "entities": pa.list_(pa.int64()),
    }
)

# Each row holds either a term or a mention, with its document count.
SCAN_SCHEMA = pa.schema(
    {"term": pa.string(), "mention": _MENTION_TYPE, "documents": pa.int64()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class RedactionPolicy(NamedTuple):
    """The `protected` terms, and each term's generalisations from most to least specific."""

    protected: frozenset[str]
    broader: Mapping[str, tuple[str, ...]]

    def implied(self, words: Iterable[str]) -> set[str]:
        """Return the lowercased words and all their generalisations."""
        terms = set(map(str.lower, words))
        return terms.union(
            *(self.broader[term] for term in self.broader.keys() & terms)
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each domain, since matching from the local part takes quadratic time."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in found.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_values = (
        int(digit) << (pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(value // 10 + value for value in luhn_values) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_ADDRESS, _is_ip_address),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def find_direct_identifiers(text: str) -> list[Span]:
    """Find emails, IP addresses, card numbers and phone numbers, in that order. Different kinds may overlap."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _replace(text: str, replacements: Iterable[tuple[Span, str]]) -> str:
    """Apply the replacements. Overlapping spans are merged and use the first span's replacement."""
    pieces, cursor = [], 0
    for span, replacement in sorted(
        replacements, key=lambda pair: (pair[0].start, -pair[0].end)
    ):
        if span.start >= cursor:
            pieces += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*pieces, text[cursor:]])


def _mask_identifiers(text: str, spans: Collection[Span]) -> str:
    """Mask identifiers with spaces so that their parts are not tokenised as terms."""
    if not spans:
        return text
    characters = list(text)
    for span in spans:
        characters[span.start : span.end] = " " * (span.end - span.start)
    return "".join(characters)


def _hash_entity(text: str, span: Span) -> int:
    """Hash the entity's normalised value, so that variants match and no raw identifier is stored."""
    raw_value = text[span.start : span.end]
    value = (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone")
        else raw_value.lower()
    )
    return xxhash.xxh3_64_intdigest(f"{span.kind} {value}".encode()) >> 1


def _decode_texts(column: pa.Array) -> Iterator[str]:
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in column.cast(pa.binary())
    )


def _build_mention(
    text: str,
    spans: list[Span],
    masked_text: str,
    terms: set[str],
    policy: RedactionPolicy,
) -> dict:
    matches = _TERM.finditer(masked_text) if policy.protected else ()
    protected_spans = [
        Span("term", *match.span())
        for match in matches
        if match[0].lower() in policy.protected
    ]
    return {
        "identifiers": " ".join(f"{kind}:{start}:{end}" for kind, start, end in spans),
        "terms": sorted(terms),
        "entities": sorted(
            {_hash_entity(text, span) for span in spans + protected_spans}
        ),
    }


def scan(
    batches: Iterable[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield term counts and mentions as `SCAN_SCHEMA` rows. This is the only identifier detection pass."""
    for chunk in chunks(batches, COUNTING_CHUNK_BYTES):
        counts, mentions = Counter(), []
        for row_key, text in zip(chunk["row_key"], _decode_texts(chunk["text"])):
            spans = find_direct_identifiers(text)
            masked_text = _mask_identifiers(text, spans)
            terms = policy.implied(_TERM.findall(masked_text))
            counts.update(terms)
            if spans or policy.protected & terms:
                mentions.append(
                    {
                        "row_key": row_key.as_py(),
                        **_build_mention(text, spans, masked_text, terms, policy),
                    }
                )
        if counts:
            yield pa.record_batch(
                [list(counts), [None] * len(counts), list(counts.values())], SCAN_SCHEMA
            )
        if mentions:
            yield pa.record_batch(
                [[None] * len(mentions), mentions, [1] * len(mentions)], SCAN_SCHEMA
            )


def _sanitise_text(
    text: str, encoded_spans: str, risky_terms: str, policy: RedactionPolicy
) -> tuple[list[Span], str | None]:
    fields = (span.split(":") for span in encoded_spans.split())
    identifiers = [Span(kind, int(start), int(end)) for kind, start, end in fields]
    replacements = [(span, f"[{span.kind.upper()}]") for span in identifiers]
    if text and (unsafe_terms := policy.protected.union(risky_terms.split())):
        for match in _TERM.finditer(_mask_identifiers(text, identifiers)):
            term = match[0].lower()
            hierarchy = (term, *policy.broader.get(term, ()))
            # A term implies all its generalisations, so the replacement must be broader than every unsafe one.
            if safe_level := max(
                (i + 1 for i, name in enumerate(hierarchy) if name in unsafe_terms),
                default=0,
            ):
                kind = "generalised" if safe_level < len(hierarchy) else "removed"
                replacements.append(
                    (
                        Span(kind, *match.span()),
                        (*hierarchy, REDACTION_PLACEHOLDER)[safe_level],
                    )
                )
    return [span for span, _ in replacements], (
        _replace(text, replacements) if replacements else None
    )


def sanitise_texts(
    texts: pa.Array,
    identifiers: pa.Array,
    risky_terms: pa.Array,
    policy: RedactionPolicy,
) -> pa.StructArray:
    """Return each text's spans and sanitised text (null if unchanged). `risky_terms` are space-separated."""
    rows = zip(*map(_decode_texts, (texts, identifiers, risky_terms)))
    return pa.array([_sanitise_text(*row, policy) for row in rows], _SANITISED_TYPE)
