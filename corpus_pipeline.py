"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the full output of the previous one and returns the `documents` columns; the last
stage appends its own. Any other input columns are dropped regardless of name, and empty input gives
empty output. A null id, language or source is treated as a regular value. Every stage processes the
full text regardless of length, and only source mixing can truncate it.

No stage checks for personal data or licences, so any present in the documents carry over to the
shards. Apply `sanitisation.sanitise` and `licenses.scan_licenses` first where that matters.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellstar.functions.sql import column_map
from wellstar.llm.decontamination import drop_contaminated
from wellstar.llm.jaccard_join import drop_near_duplicates
from wellstar.llm.jobs import BENCHMARK, DOCUMENTS, SHARDS
from wellstar.llm.mixing import cyclic_weights, mix_sources
from wellstar.llm.quality_rules import apply_quality_rules
from wellstar.llm.sharding import assign_shards, number_duplicates
from wellstar.sources.landing import Landing
from wellstar.storage.scratch import materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicates get the same result."""
    return DOCUMENTS.project(apply_quality_rules(docs).filter("kept"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates that share 80% of their five-word shingles.

    The document with the lowest id is kept, with ties broken by the lowest text hash. Duplicate rows
    are reduced to one, but texts with no words are always kept.
    """
    return drop_near_duplicates(DOCUMENTS.project(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Texts with no words are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(
        DOCUMENTS.project(docs), Landing(spark, sf_dir).read(BENCHMARK)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words.

    Upsampled copies keep their id. Each source is ordered by a hash of id and text, and identical rows
    are sampled consecutively. At most one row per source is truncated to meet the word budget exactly.
    Texts with no words are dropped.
    """
    mixed = mix_sources(DOCUMENTS.project(docs), cyclic_weights(docs))
    return DOCUMENTS.project(
        mixed.withColumns(column_map(n_chars="IF(truncated, length(text), n_chars)"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within it, so that shard sizes differ by at most one row.

    Copies of a document are numbered in `epoch` and placed independently, so that they do not end up
    in the same training batch. Shards are balanced by row count, regardless of text length.
    """
    return assign_shards(
        number_duplicates(DOCUMENTS.project(docs)), SHARDS, further_keys=["epoch"]
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in the shared checkpoint directory."""
    docs = Landing(spark, sf_dir).read(DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir), name)
    return docs
