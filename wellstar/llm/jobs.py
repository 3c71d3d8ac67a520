"""Jobs that run the corpus operators on a directory containing the tables declared below.

Each job runs one operator over all documents and returns a compact report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellstar.functions.sql import column_map, aliased_columns, is_in
from wellstar.llm import (
    collocations,
    cotraining,
    cross_entropy,
    decontamination,
    fingerprints,
    jaccard_join,
    licenses,
    mixing,
    periodic_runs,
    quality_rules,
    sanitisation,
    sharding,
    url_filter,
)
from wellstar.sources.landing import Landing
from wellstar.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CAPTURES = Table("captures", "page_id bigint, url string, fetched_at timestamp_ntz")
URL_LIST_CHANGES = Table(
    "url_list_changes",
    "list_name string, kind string, entry string, action string, effective_on date",
)

SHARDS = 16


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture against the URL list entries that were active at fetch time."""
    landing = Landing(spark, data_dir)
    return url_filter.filter_urls(
        landing.read(CAPTURES), landing.read(URL_LIST_CHANGES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document. `base_failed` flags short or repetitive documents."""
    evaluated = quality_rules.apply_quality_rules(
        Landing(spark, data_dir).read(DOCUMENTS)
    )
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    return evaluated.selectExpr(
        "doc_id",
        *quality_rules.COUNTS,
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, exchanges: int = cotraining.EXCHANGES
) -> DataFrame:
    """Co-train a quality classifier on the labelled documents and score the whole corpus."""
    landing = Landing(spark, data_dir)
    metadata_columns = ("source", "lang", "n_chars")
    return cotraining.score_quality(
        landing.read(DOCUMENTS), landing.read(LABELS), metadata_columns, exchanges
    )


def cross_entropy_scores(
    spark: SparkSession, data_dir: str, order: int = cross_entropy.NGRAM_ORDER
) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower means more similar."""
    landing = Landing(spark, data_dir)
    target = landing.read(LABELS).filter("quality = 1 AND toxic = 0")
    return cross_entropy.cross_entropy_difference(
        landing.read(DOCUMENTS), target, order
    )


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = 3,
    threshold: float = 0.9,
    count_links: bool = False,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = Landing(spark, data_dir).read(DOCUMENTS)
    return jaccard_join.jaccard_join(
        docs, shingle_words, threshold, count_links=count_links
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and hash the matched item ids."""
    landing = Landing(spark, data_dir)
    gram_words = min(decontamination.GRAM_WORDS, window_words)
    contamination = decontamination.find_contamination(
        landing.read(DOCUMENTS), landing.read(BENCHMARK), window_words, gram_words
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct identifiers in each document, and the terms that could reveal them."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    direct_spans = f"filter(spans, span -> {is_in('span.kind', sanitisation.DIRECT_IDENTIFIER_KINDS)})"
    return sanitisation.sanitise(Landing(spark, data_dir).read(DOCUMENTS)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in sanitisation.DIRECT_IDENTIFIER_KINDS
        ),
        f"sha2({format_spans(direct_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence declared in each document, with the ids of the matching sentences."""
    return licenses.scan_licenses(Landing(spark, data_dir).read(DOCUMENTS)).selectExpr(
        "doc_id",
        "license",
        "category",
        "array_join(licenses, ',') AS licenses",
        "array_join(sentence_ids, ',') AS sentence_ids",
    )


def source_mix(
    spark: SparkSession, data_dir: str, max_epochs: int = mixing.MAX_EPOCHS
) -> DataFrame:
    """Plan a data mix the same size as the corpus, with source weights cycling through 1, 2 and 3."""
    docs = Landing(spark, data_dir).read(DOCUMENTS)
    return mixing.mix_manifest(docs, mixing.cyclic_weights(docs), max_epochs=max_epochs)


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, and report its size and checksum.

    The balance guarantee (`law`) is "rows": shard row counts differ by at most one. Assignment also depends
    on shard load, so `grown_shard` cannot be derived from the key alone and is null. Documents are sharded
    by id, so identical texts are not co-located: a large group of them would violate the guarantee.
    """
    docs_with_stats = (
        Landing(spark, data_dir)
        .read(DOCUMENTS)
        .withColumns(
            column_map(
                size="coalesce(octet_length(text), 0) + 1L",
                text_crc32="crc32(coalesce(text, ''))",
            )
        )
    )
    return sharding.assign_shards(docs_with_stats, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    per_language: int = 2000,
    max_words: int = collocations.MAX_WORDS,
    min_count: int = collocations.MIN_COUNT,
) -> DataFrame:
    """List the top-scoring collocations for each language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its weakest split,
    and `n` is the language's total word count.
    """
    ranked = collocations.mine_collocations(
        Landing(spark, data_dir).read(DOCUMENTS), max_words, min_count
    )
    count_columns = aliased_columns(
        a="occurrences", l="left_occurrences", r="right_occurrences", n="lang_words"
    )
    return ranked.filter(f"rank <= {per_language}").select(
        "lang", "rank", "phrase", *count_columns, "score"
    )


def looping_passages(
    spark: SparkSession,
    data_dir: str,
    min_words: int = periodic_runs.MIN_WORDS,
    min_repeats: int = periodic_runs.MIN_REPEATS,
) -> DataFrame:
    """Count the periodic runs in each document and report the longest."""
    docs = Landing(spark, data_dir).read(DOCUMENTS)
    return periodic_runs.summarise_runs(
        periodic_runs.find_periodic_runs(docs, min_words, min_repeats)
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, components: int = fingerprints.COMPONENTS
) -> DataFrame:
    """Compute a fingerprint for each document that can be used to identify later revisions."""
    docs = Landing(spark, data_dir).read(DOCUMENTS)
    return fingerprints.fingerprint_documents(docs, components=components).select(
        "doc_id", "fingerprint"
    )
