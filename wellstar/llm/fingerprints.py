"""Order MinHash document fingerprints, a locality-sensitive hash for edit distance.

Based on Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance" (2019).
Each k-mer of a text is tagged with its occurrence index to distinguish repeats. Each of several
permutations selects the few lowest-ranked tagged k-mers, which are sorted by text position and hashed as one
tuple. Two texts match on a component only if they contain those k-mers in the same order.
Unlike a MinHash of shingle sets, a fingerprint therefore changes when passages are moved or repeated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    least,
    length,
    lit,
    sequence,
    when,
)

from wellstar.llm.frames import stash_columns, restore_columns, with_text_udf
from wellstar.llm.tasks import order_minhash
from wellstar.llm.tasks.order_minhash import COMPONENT_DIGITS

KMER_CHARS = 8
TUPLE_KMERS = 2
COMPONENTS = 64


def fingerprint_documents(
    docs: DataFrame,
    kmer_chars: int = KMER_CHARS,
    tuple_kmers: int = TUPLE_KMERS,
    components: int = COMPONENTS,
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, with eight lowercase hex digits per component.

    The fingerprint depends only on the text's code points and the three parameters, so it is deterministic
    across tables and runs. Texts are padded at both ends so that even the shortest has k-mers, and null is
    treated as an empty string. Texts are never truncated and no shuffle is needed. Duplicate rows are
    preserved, an empty input returns no rows, and an existing `fingerprint` column is replaced.
    """
    config = order_minhash.MinHashConfig(kmer_chars, tuple_kmers, components)
    if min(config) < 1:
        raise ValueError(
            "A fingerprint needs a component, a tuple a k-mer, and a k-mer a character."
        )

    @arrow_udf("string")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return order_minhash.compute_signatures(texts, config)

    return restore_columns(
        with_text_udf(docs, "fingerprint", compute_signatures), docs, "fingerprint"
    )


def fingerprint_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching components in two fingerprint columns, or null if either is null or empty.

    Identical texts score 1. For texts whose shared k-mers are in the same order, the score estimates their
    weighted Jaccard similarity raised to the power of `tuple_kmers`; any reordering lowers it.

    Both fingerprints must use the same `kmer_chars` and `tuple_kmers`. Increasing `components` only appends
    to a fingerprint, so fingerprints of different lengths are compared up to the length of the shorter one.
    """
    left = col(left_col).cast("binary")
    right = col(right_col).cast("binary")
    width = lit(COMPONENT_DIGITS)
    starts = sequence(lit(1), least(length(left), length(right)), width)
    matching = F.filter(
        starts, lambda start: left.substr(start, width) == right.substr(start, width)
    )
    is_comparable = (length(left) > 0) & (length(right) > 0)
    return when(is_comparable, array_size(matching) / array_size(starts))


def compare_revisions(docs: DataFrame, **minhash_params: int) -> DataFrame:
    """Compare each document's `text` with the stored `fingerprint` of its previous version.

    Adds `revised_fingerprint` and `likeness`, its similarity to the previous fingerprint (null if there is none).
    `minhash_params` are passed to `fingerprint_documents`, whose edge-case handling also applies here.
    """
    previous = stash_columns(docs, "text", "fingerprint").withColumnRenamed(
        "fingerprint", "earlier"
    )
    revised = fingerprint_documents(previous, **minhash_params).withColumnRenamed(
        "fingerprint", "revised_fingerprint"
    )
    compared = revised.withColumn(
        "likeness", fingerprint_similarity("earlier", "revised_fingerprint")
    )
    return restore_columns(compared, docs, "revised_fingerprint", "likeness")
