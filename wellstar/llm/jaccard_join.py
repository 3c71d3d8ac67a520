"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Based on Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012), with the extended prefixes of
Wang, Li and Feng, "Can we beat the prefix filtering?" (2012).

1. Order shingles by corpus frequency, estimated with a fixed-size sketch. The ordering affects only
   the number of candidates, not the result.
2. Group documents with the same set size and prefix.
3. Filter pairs of groups by size, by position and by the number of shared prefix tokens.
4. Expand the remaining groups into their distinct shingle sets and verify them in tiles.
5. Compute connected components over the verified links.

Large clusters of near duplicates are never expanded into a list of pairs. Groups with the same most
frequent token form a block; step 3 tests a group against the earliest token positions for each block and
size, and each tile returns only a spanning forest. Sets paired with a block that spans multiple tiles are
first verified against that block's representatives. Sets connected in this pass are not compared again,
so a cluster derived from a common original takes linear work, and only sets that remain disconnected
are compared with all the others. Exact duplicates add no extra cost.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wellstar.functions.sql import column_map, aliased_columns
from wellstar.llm.frames import (
    ROW_KEY,
    filter_by_row_keys,
    named_struct,
    stash_columns,
    restore_columns,
)
from wellstar.llm.tasks import shingles
from wellstar.llm.vectors import sum_over_partitions
from wellstar.operators.block_roots import min_connected_nodes
from wellstar.operators.components import connected_components
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# The broadcast frequency sketch takes one byte per cell.
SKETCH_CELLS = 2**22

# Prefixes are long enough that similar sets share this many tokens, which unrelated sets rarely do.
PREFIX_OVERLAP = 3

# Approximate capacity of one side of a tile, in sets or total shingles, whichever is reached first.
TILE_SETS = 512
TILE_SHINGLES = 2**18

# Fraction of one side of a tile used by the representatives of a skewed block.
REPRESENTATIVE_SHARE = 1 / 32

_BLOCK_PAIR_COLUMNS = ["block", "other_block"]
_SET_COLUMNS = ["row_key", "digest", "copies"]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sketch_cells: int = SKETCH_CELLS,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than `shingle_words` words forms a single shingle. A text that is null or
    has no words has no shingles and is never linked. Duplicate rows are linked to each other.

    Returns one row per input row with `doc_id`, `n_shingles` and `component_id`: the smallest non-null id
    in its connected component, including its own. `count_links` adds `n_links`, the number of other rows
    directly linked to it. This requires verifying every pair in a cluster, which is quadratic work in bounded
    tiles. Texts are never truncated, an empty input returns no rows, and other columns are ignored.
    """
    build_clusters = partial(
        _cluster_rows, docs, shingle_words, threshold, sketch_cells, count_links
    )
    return materialize_result(build_clusters, "components").selectExpr(
        "row_key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        *(["links_seen AS n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sketch_cells: int = SKETCH_CELLS,
) -> DataFrame:
    """Keep the row with the smallest id in each `jaccard_join` component, preserving all columns.

    Null ids sort last. Ties are broken by text hash, then arbitrarily. Rows without words are
    never linked, so they are all kept.
    """
    clustered = _cluster_rows(
        docs, shingle_words, threshold, sketch_cells, count_links=False
    )
    linked = clustered.filter("links_seen > 0").selectExpr(
        "row_key", "row_key = leader AS leads"
    )
    linked = materialize(linked, "linked")
    keyed_docs = stash_columns(docs, "doc_id", "text").withColumn(
        "row_key", expr(ROW_KEY)
    )
    leaders = filter_by_row_keys(keyed_docs, linked.filter("leads")).dropDuplicates(
        ["row_key"]
    )
    return restore_columns(
        filter_by_row_keys(keyed_docs, linked, "left_anti").unionByName(leaders), docs
    )


def _cluster_rows(
    docs: DataFrame, width: int, threshold: float, cells: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", "text")
    signatures = _compute_signatures(texts, width, min_similarity, cells)
    sets = _deduplicate_sets(signatures)
    candidates = _filter_group_pairs(_find_shared_tokens(signatures), min_similarity)
    members = _expand_candidates(candidates, sets)
    verify = partial(_verify, texts, width, min_similarity)
    if count_links or (skewed_members := _select_skewed_members(members)).isEmpty():
        verified = verify(_assign_tiles(members))
    else:
        verified = verify(_assign_representative_tiles(skewed_members))
        verified = verified.union(
            verify(_assign_tiles(_label_large_components(members, verified)))
        )
    return lookup_join(
        signatures, _resolve_component_leaders(sets, verified), ["digest"]
    ).selectExpr(
        "row_key",
        "size",
        "coalesce(leader, row_key) AS leader",
        "coalesce(links_seen, 0) AS links_seen",
    )


def _compute_signatures(
    texts: DataFrame, width: int, threshold: Fraction, cells: int
) -> DataFrame:
    counts = sum_over_partitions(
        texts.select("text"),
        lambda batches: shingles.build_frequency_sketch(batches, width, cells),
        cells,
    )
    # Many rare shingles collide in every cell, so only counts above that noise floor are informative.
    frequency_levels = np.minimum(8 * np.log2(1 + counts - counts.min()), 255).astype(
        np.uint8
    )
    broadcast_sketch = texts.sparkSession.sparkContext.broadcast(frequency_levels)
    signatures = texts.mapInArrow(
        lambda batches: shingles.compute_signatures(
            batches, width, threshold, PREFIX_OVERLAP, broadcast_sketch.value
        ),
        "row_key struct<doc_id: bigint, text_hash: bigint>, size bigint, digest string, "
        "prefix array<bigint>",
    )
    return materialize(
        signatures.withColumns(column_map(group_id="xxhash64(size, prefix)")),
        "signatures",
    )


def _min_row_key(row_key: str) -> str:
    """Build a SQL aggregate for the minimum row key, with null ids sorted last."""
    return f"min(struct({row_key}.doc_id IS NULL, {row_key} AS first)).first"


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    sets = signatures.filter("size > 0").groupBy("digest", "group_id", "size")
    return materialize(
        sets.agg(*aliased_columns(row_key=_min_row_key("row_key"), copies="count(*)")),
        "sets",
    )


def _find_shared_tokens(signatures: DataFrame) -> DataFrame:
    """Return each group's prefix tokens that also occur in another set's prefix.

    `block` is the group's most frequent token, used as its blocking key, and `depth` is that token's position.
    """
    groups = (
        signatures.groupBy("group_id", "size", "prefix")
        # Downstream steps only need to know whether a group has one distinct set or several.
        .agg(
            *aliased_columns(
                sets="IF(min(xxhash64(digest)) = max(xxhash64(digest)), 1, 2)"
            )
        )
    )
    tokens = groups.selectExpr(
        "group_id", "size", "sets", "posexplode(prefix) AS (position, token)"
    )
    token_counts = (
        tokens.groupBy("token")
        .agg(*aliased_columns(crowd="sum(sets)"))
        .filter("crowd > 1")
    )
    max_by_frequency = (
        "max_by({}, struct(crowd, -token)) OVER (PARTITION BY group_id)".format
    )
    shared_tokens = lookup_join(tokens, token_counts, ["token"], "inner").withColumns(
        column_map(block=max_by_frequency("token"), depth=max_by_frequency("position"))
    )
    return materialize(shared_tokens.drop("crowd"), "shared_tokens")


def _filter_group_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each group's candidate blocks by applying the size, position and prefix overlap filters."""
    numerator, denominator = threshold.as_integer_ratio()
    token_index = (
        tokens.withColumnsRenamed({"block": "other_block", "size": "other_size"})
        .groupBy("token", "other_block", "other_size")
        .agg(
            *aliased_columns(
                other_position="min(position)",
                other_sets="sum(sets)",
                other_id="min(group_id)",
            )
        )
    )
    min_overlap = f"(({numerator} * (size + other_size) + {numerator + denominator - 1}) DIV {numerator + denominator})"
    return (
        lookup_join(tokens, token_index, ["token"], "inner")
        .filter("other_id <> group_id OR other_sets > 1")
        .filter(
            f"{denominator} * least(size, other_size) >= {numerator} * greatest(size, other_size)"
        )
        .filter(
            f"least(size - position, other_size - other_position) > {min_overlap} - {PREFIX_OVERLAP}"
        )
        .groupBy("group_id", "size", "depth", *_BLOCK_PAIR_COLUMNS)
        .agg(*aliased_columns(common="count(DISTINCT position)"))
        .filter(
            f"common >= {PREFIX_OVERLAP} OR {denominator} * common >= {numerator} * size"
        )
        .drop("common")
    )


def _expand_candidates(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets on each side of a block pair, with `weight` as the fraction of a tile side each uses."""
    weight = f"least(greatest(size / {TILE_SHINGLES}, 1 / {TILE_SETS}), 1)"
    members = lookup_join(sets, candidates, ["group_id", "size"], "inner")
    return materialize(
        members.withColumns(column_map(weight=weight, clan="''")), "members"
    )


def _split_into_parts(members: DataFrame) -> DataFrame:
    """Hash-partition each side's components (`clan`) into parts of bounded weight.

    Each is paired with every component on the opposite side, except where both have the same non-empty label.
    """
    sides = members.groupBy(*_BLOCK_PAIR_COLUMNS, "clan").agg(
        *aliased_columns(parts="ceil(sum(weight))")
    )
    sides = materialize(sides, "sides")
    side_pairs = sides.join(
        sides.toDF("other_block", "block", "other_clan", "other_parts"),
        _BLOCK_PAIR_COLUMNS,
    )
    unconnected_pairs = side_pairs.filter("clan = '' OR clan <> other_clan")
    paired_members = lookup_join(
        members, unconnected_pairs, [*_BLOCK_PAIR_COLUMNS, "clan"], "inner"
    )
    return paired_members.withColumns(column_map(part="pmod(xxhash64(digest), parts)"))


def _select_skewed_members(members: DataFrame) -> DataFrame:
    return materialize(_split_into_parts(members).filter("other_parts > 1"), "crowded")


def _assign_representative_tiles(skewed_members: DataFrame) -> DataFrame:
    """Assign each set to one tile, along with the representatives of its block and its largest candidate block.

    Representatives have the fewest rare shingles before the blocking token, so they are the most central sets.
    """
    bucket = f"pmod(xxhash64(digest), ceil({REPRESENTATIVE_SHARE} / weight))"
    representatives = skewed_members.groupBy(
        *aliased_columns(represented="block", lane=bucket)
    ).agg(*aliased_columns(best=f"min(struct(depth, size, {', '.join(_SET_COLUMNS)}))"))
    tile = "max(struct(other_block <> block AS across, other_parts, block, other_block, part))"
    member_tiles = skewed_members.groupBy(*_SET_COLUMNS).agg(
        *aliased_columns(tile=tile)
    )
    representative_tiles = (
        member_tiles.select("tile")
        .distinct()
        .selectExpr(
            "tile",
            "explode(array_distinct(array(tile.block, tile.other_block))) AS represented",
        )
        .join(representatives, "represented")
        .select(*(f"best.{column}" for column in _SET_COLUMNS), "tile")
    )
    return member_tiles.union(representative_tiles).withColumns(column_map(side="0"))


def _label_large_components(members: DataFrame, verified: DataFrame) -> DataFrame:
    """Set `clan` for the components found so far that fill at least half a tile side; leave it empty otherwise."""
    labels = _label_components(verified).withColumnRenamed("component", "clan")
    labelled = materialize(
        members.drop("clan").join(labels, "digest", "left"), "labelled"
    )
    weights = labelled.groupBy(*_BLOCK_PAIR_COLUMNS, "clan").agg(
        *aliased_columns(weight="sum(weight)")
    )
    large_components = (
        weights.filter("weight >= 0.5")
        .selectExpr("clan", "true AS is_large")
        .distinct()
    )
    return lookup_join(labelled, large_components, ["clan"]).withColumns(
        column_map(clan="IF(is_large, clan, '')")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set into one tile for every opposite-side part that it must be compared with."""
    part_key = named_struct(block="block", clan="clan", part="part")
    other_part_key = named_struct(
        block="other_block", clan="other_clan", part="other_part"
    )
    return (
        _split_into_parts(members)
        .withColumns(column_map(other_part="explode(sequence(0L, other_parts - 1))"))
        .selectExpr(
            *_SET_COLUMNS,
            f"array(least({part_key}, {other_part_key}), greatest({part_key}, {other_part_key})) AS tile",
            f"int({part_key} > {other_part_key}) - int({part_key} < {other_part_key}) AS side",
        )
    )


def _verify(
    texts: DataFrame, width: int, threshold: Fraction, placed: DataFrame
) -> DataFrame:
    """Verify candidates per tile, returning each linked set's linked row count and spanning tree root."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        left, right = shingles.verify_tile(tile, width, threshold)
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(
            np.append(left, right), copies[np.append(right, left)], len(tile)
        )
        roots = tile["digest"].take(min_connected_nodes(len(tile), left, right))
        forest = pa.table(
            {
                "digest": tile["digest"],
                "root": roots,
                "links": link_counts.astype(np.int64),
            }
        )
        return forest.filter(link_counts > 0)

    placed = materialize(placed, "tile_members")
    # Duplicate rows have the same text. Deduplicating on the join key lets the join reuse that shuffle.
    tiles = placed.join(
        filter_by_row_keys(texts, placed).dropDuplicates(["row_key"]), "row_key"
    )
    forests = tiles.groupBy("tile").applyInArrow(
        build_spanning_forest, "digest string, root string, links bigint"
    )
    return materialize(forests, "verified")


def _label_components(verified: DataFrame) -> DataFrame:
    edges = verified.filter("digest <> root").selectExpr("digest AS a", "root AS b")
    return connected_components(edges).withColumnRenamed("node", "digest")


def _resolve_component_leaders(sets: DataFrame, verified: DataFrame) -> DataFrame:
    """Return the `leader` row key and observed link count for each set with a link or an exact duplicate."""
    linked = (
        sets.join(
            verified.groupBy("digest").agg(*aliased_columns(links="sum(links)")),
            "digest",
            "left",
        )
        .join(_label_components(verified), "digest", "left")
        .selectExpr(
            "digest",
            "row_key",
            "coalesce(component, digest) AS component",
            "copies - 1 + coalesce(links, 0) AS links_seen",
        )
    )
    linked = materialize(linked.filter("links_seen > 0"), "linked_sets")
    leaders = linked.groupBy("component").agg(
        *aliased_columns(leader=_min_row_key("row_key"))
    )
    return lookup_join(linked, leaders, ["component"]).select(
        "digest", "leader", "links_seen"
    )
