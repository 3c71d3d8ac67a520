"""Redaction of personal data and the terms from which it could be inferred.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
An entity mentioned in n of N documents has an information content of log(N / n) bits. The amount a term
discloses is its pointwise mutual information with the entity, estimated from the corpus. Terms that
disclose too large a fraction are generalised to a safe broader term, or removed if there is none.

Entities that occur in exactly the same texts are revealed by the same terms, so only one representative
of each equivalence class is paired with terms. An address list therefore costs no more than a single
address. For texts that still have many classes, pair generation is split across tasks.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_schema

from wellstar.functions.sql import column_map, literal, aliased_columns, sum_columns
from wellstar.llm.frames import (
    ROW_KEY,
    get_shuffle_partitions,
    stash_columns,
    restore_columns,
)
from wellstar.llm.tasks import identifiers
from wellstar.operators.skew import lookup_join, size_aware_join
from wellstar.storage.scratch import materialize

DIRECT_IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Texts with more (term, entity class) pairs than this are split across tasks.
PAIRS_PER_PART = 2**18


@dataclass(frozen=True)
class SanitisationConfig:
    """Protected terms and disclosure thresholds. Terms are single words and are case-insensitive.

    - `protected_terms`: entities to protect in addition to direct identifiers, such as names or diagnoses.
    - `taxonomy`: maps each term to its parent. Both it and `protected_terms` are serialised with the tasks.
    - `max_disclosure`: exclusive limit on the fraction of an entity's information a term may disclose.
    - `min_texts`: the minimum number of distinct texts in which a term and an entity must co-occur,
      since a single co-occurrence makes any rare word look revealing.

    Co-occurrence is measured per document, regardless of the distance between the term and the entity.
    """

    protected_terms: Collection[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    min_texts: int = 2

    def policy(self) -> identifiers.RedactionPolicy:
        parents = {
            term.lower(): parent.lower() for term, parent in self.taxonomy.items()
        }

        def get_ancestors(term: str) -> tuple[str, ...]:
            chain = [term]
            while chain[-1] in parents:
                if parents[chain[-1]] in chain:
                    raise ValueError(f"The taxonomy has a cycle above {term}.")
                chain.append(parents[chain[-1]])
            return tuple(chain[1:])

        protected = frozenset(map(str.lower, self.protected_terms))
        return identifiers.RedactionPolicy(
            protected, {term: get_ancestors(term) for term in parents}
        )


def revealing_terms(
    docs: DataFrame, config: SanitisationConfig = SanitisationConfig()
) -> DataFrame:
    """Return the pairs of `term` and hashed `entity` whose `disclosure` reaches the threshold, for review.

    `n_both`, `n_entity` and `n_term` are the row counts used in the estimate, including duplicates.
    An entity mentioned in every document has zero information content, so it is never reported.
    """
    revealing, entities = _find_revealing_terms(
        *_scan(docs, config), docs.count(), config
    )
    pairs = revealing.join(entities.drop("n_entity"), "entity_class")
    return pairs.select("term", "entity", "n_both", "n_entity", "n_term", "disclosure")


def sanitise(
    docs: DataFrame, config: SanitisationConfig = SanitisationConfig()
) -> DataFrame:
    """Add `sanitised_text` and the redacted `spans` (kind, start, end) of `text`.

    Emails, IP addresses, card numbers and phone numbers are replaced with the name of their kind. In
    documents containing one of these or a protected term, protected terms and `revealing_terms` are
    also "generalised" or "removed". All other documents are unchanged, and a null text stays null.

    Span offsets are in code points and end-exclusive. Identifiers come first, sorted by kind and then
    start. Duplicate rows get the same result regardless of id. Texts are never truncated, and empty
    input returns no rows. The added columns overwrite existing columns of the same name.
    """
    mentions, terms = _scan(docs, config)
    revealing = (
        _find_revealing_terms(mentions, terms, docs.count(), config)[0]
        .select("term")
        .distinct()
    )
    unsafe_by_row = (
        mentions.selectExpr("row_key", "explode(terms) AS term")
        .join(materialize(revealing, "revealing_terms"), "term")
        .groupBy("row_key")
        .agg(*aliased_columns(terms="array_join(collect_set(term), ' ')"))
    )
    findings = materialize(
        mentions.select("row_key", "identifiers").join(
            unsafe_by_row, "row_key", "left"
        ),
        "found",
    )
    keyed = stash_columns(docs, "doc_id", "text").withColumn("row_key", expr(ROW_KEY))
    joined = size_aware_join(keyed, findings, ["row_key"])
    policy = config.policy()

    @arrow_udf(
        "spans array<struct<kind: string, start: bigint, end: bigint>>, text string"
    )
    def sanitise_udf(
        texts: pa.Array, spans: pa.Array, unsafe_terms: pa.Array
    ) -> pa.Array:
        return identifiers.sanitise_texts(texts, spans, unsafe_terms, policy)

    sensitive_text = expr("IF(identifiers IS NULL, NULL, text)")
    sanitised = joined.withColumn(
        "rewritten", sanitise_udf(sensitive_text, "identifiers", "terms")
    ).withColumns(
        column_map(
            sanitised_text="coalesce(rewritten.text, text)", spans="rewritten.spans"
        )
    )
    return restore_columns(sanitised, docs, "sanitised_text", "spans")


def _scan(docs: DataFrame, config: SanitisationConfig) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows that mention an entity and the terms in at least `min_texts` rows, in one pass."""
    policy = config.policy()
    scanned = docs.selectExpr(f"{ROW_KEY} AS row_key", "text").mapInArrow(
        lambda batches: identifiers.scan(batches, policy),
        from_arrow_schema(identifiers.SCAN_SCHEMA),
    )
    counts = scanned.groupBy("term", "mention").agg(*sum_columns("documents"))
    counts = materialize(
        counts.where(f"term IS NULL OR documents >= {config.min_texts}"), "scanned"
    )
    mentions = counts.where("term IS NULL").selectExpr(
        "mention.*", "documents AS copies"
    )
    return mentions, counts.where("term IS NOT NULL").selectExpr(
        "term", "documents AS n_term"
    )


def _find_recurring_entities(
    occurrences: DataFrame, min_texts: int, documents: str
) -> DataFrame:
    """Return the entities a term could reveal. `entity_class` is a 128-bit hash of the texts containing each."""
    class_hash = (
        "struct(bit_xor(text_hash) AS low, bit_xor(xxhash64(text_hash)) AS high)"
    )
    recurring = (
        occurrences.groupBy("entity")
        .agg(
            *aliased_columns(
                n_entity="sum(copies)", n_texts="count(*)", entity_class=class_hash
            )
        )
        .where(f"n_texts >= {min_texts} AND n_entity < {documents}")
    )
    return materialize(recurring.drop("n_texts"), "recurring_entities")


def _join_entity_classes(occurrences: DataFrame, entities: DataFrame) -> DataFrame:
    representatives = entities.groupBy("entity_class", "n_entity").agg(
        *aliased_columns(entity="min(entity)")
    )
    return materialize(
        lookup_join(occurrences, representatives, ["entity"], "inner").drop("entity"),
        "entity_classes",
    )


def _pairs(mentions: DataFrame, terms: DataFrame, classes: DataFrame) -> DataFrame:
    """Return every (term, entity class) pair within each distinct text, using a salted join."""
    part_counts = classes.groupBy("text_hash").agg(
        *aliased_columns(parts=f"sum(n_terms) DIV {PAIRS_PER_PART} + 1")
    )
    salted_terms = (
        lookup_join(
            mentions.select("row_key.text_hash", "terms"),
            part_counts,
            ["text_hash"],
            "inner",
        )
        .selectExpr("text_hash", "parts", "explode(terms) AS term")
        .selectExpr("text_hash", "term", "pmod(xxhash64(term), parts) AS part")
        .distinct()
    )
    replicated_classes = classes.join(part_counts, "text_hash").selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    # The join output is much larger than its inputs, so fix the partition count to stop AQE coalescing.
    left, right = (
        side.repartition(get_shuffle_partitions(mentions), "text_hash", "part")
        for side in (
            lookup_join(salted_terms, terms, ["term"], "inner"),
            replicated_classes,
        )
    )
    return left.join(right.hint("merge"), ["text_hash", "part"])


def _find_revealing_terms(
    mentions: DataFrame, terms: DataFrame, rows: int, config: SanitisationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the (`term`, `entity_class`) pairs that reach the thresholds, and the entities in each class."""
    documents = literal(float(rows))
    occurrences = (
        mentions.selectExpr(
            "row_key.text_hash", "size(terms) AS n_terms", "copies", "entities"
        )
        .withColumns(column_map(entity="explode(entities)"))
        .groupBy("text_hash", "n_terms", "entity")
        .agg(*sum_columns("copies"))
    )
    entities = _find_recurring_entities(occurrences, config.min_texts, documents)
    # More frequent terms cannot reach the threshold even if n_both = n_entity. The + 1 allows for rounding.
    max_term_count = f"n_entity * pow({documents} / n_entity, {literal(1.0 - config.max_disclosure)}) + 1"
    mutual_information = f"log2({documents} / n_entity * (n_both / n_term))"
    revealing = (
        _pairs(mentions, terms, _join_entity_classes(occurrences, entities))
        .where(f"n_term <= {max_term_count}")
        .groupBy("entity_class", "term", "n_entity", "n_term")
        .agg(*aliased_columns(n_both="sum(copies)", n_texts="count(*)"))
        .where(f"n_texts >= {config.min_texts}")
        .withColumns(
            column_map(
                disclosure=f"try_divide({mutual_information}, log2({documents} / n_entity))"
            )
        )
        .where(f"disclosure >= {literal(config.max_disclosure)}")
    )
    return revealing, entities
