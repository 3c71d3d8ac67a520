"""Filter captures against the URL lists in effect at fetch time, using only built-in functions.

The dated additions and removals of each list entry become validity intervals. Captures are deduplicated
into (host, path, day) lookup keys, each key is expanded into candidate domain suffixes and path prefixes,
and a point-in-time join matches these to the intervals. An entry changes at most once a day, so the
number of days bounds its window partition and its side of the join, however many duplicates it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellstar.functions.sql import column_map, literal, aliased_columns
from wellstar.llm.frames import named_struct, stash_columns, restore_columns
from wellstar.operators.skew import lookup_join
from wellstar.storage.scratch import materialize

# An optional scheme and user, then the host (group 1) with an optional port, then the path (group 2).
_URL = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)(?::\d*+)?"
    r"(/[^?#\s]*+)?"
)
_IP_ADDRESS = r"^(?:\[.*\]|[0-9.]+)$"

VERDICT_COLUMNS = ("list_name", "entry", "valid_from", "valid_to")


def _host_labels(url: str) -> str:
    """Return SQL that splits the host into lowercase labels. An IP address is a single label."""
    host = f"lower(regexp_extract({url}, {literal(_URL)}, 1))"
    return f"IF({host} RLIKE {literal(_IP_ADDRESS)}, array({host}), array_remove(split({host}, '[.]'), ''))"


def _path_segments(url: str) -> str:
    """Return SQL that splits the path into segments, decoding percent escapes if they are well formed."""
    path = f"regexp_extract({url}, {literal(_URL)}, 2)"
    return f"array_remove(split(coalesce(try_url_decode(replace({path}, '+', '%2B')), {path}), '/'), '')"


def _format_entry(host_labels: str, path_segments: str) -> str:
    return f"concat_ws('/', array_join({host_labels}, '.'), {path_segments})"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert list changes (list_name, kind, entry, action, effective_on) into validity intervals.

    `kind` is "block" or "allow", and `action` is "add" or "remove". An entry is a domain with an
    optional path, and covers all subdomains and subpaths. Adding a listed entry or removing an unlisted
    one is a no-op; a removal takes precedence over an addition on the same day. Changes without a
    host, a date, a known kind or a known action are ignored.

    Returns `list_name`, `kind`, the normalised `entry`, its `labels` and `folders` counts,
    `valid_from`, and the exclusive `valid_to`, which is null while the entry is still listed.
    """
    entry_keys = ["list_name", "kind", "entry", "labels", "folders"]
    window = f"OVER (PARTITION BY {', '.join(entry_keys)} ORDER BY valid_from)"
    return (
        changes.selectExpr(
            "list_name",
            "kind",
            "action",
            "try_cast(effective_on AS DATE) AS valid_from",
            f"{_host_labels('entry')} AS labels",
            f"{_path_segments('entry')} AS folders",
        )
        .filter("kind IN ('block', 'allow') AND action IN ('add', 'remove')")
        .filter("size(labels) > 0 AND valid_from IS NOT NULL")
        .withColumns(
            column_map(
                entry=_format_entry("labels", "folders"),
                labels="size(labels)",
                folders="size(folders)",
            )
        )
        .groupBy(*entry_keys, "valid_from")
        .agg(*aliased_columns(listed="bool_and(action = 'add')"))
        .withColumns(column_map(changed=f"listed <> lag(listed, 1, false) {window}"))
        .filter("changed")
        .withColumns(column_map(valid_to=f"lead(valid_from) {window}"))
        .filter("listed")
        .select(*entry_keys, "valid_from", "valid_to")
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Flag each capture (url, fetched_at) using the `build_validity_intervals` entries active that day.

    The most specific active entry takes precedence: longest domain, then longest path, then "allow"
    before "block", then the first list by name. Dates use the session time zone. A capture without a
    timestamp is checked against the latest state of the lists; one without a host matches nothing.

    Adds `blocked` and the matched `list_name`, `entry`, `valid_from` and `valid_to`, if any, overwriting
    columns of the same name. All captures are kept, including duplicates, and empty lists block nothing.
    """
    intervals = materialize(build_validity_intervals(changes), "validity_intervals")
    # No entry lies outside these depth bounds, so a bare "com" or the tail of a long URL can be pruned.
    depth_bounds = [
        "coalesce(min(labels), 1)",
        "coalesce(max(labels), 1)",
        "coalesce(max(folders), 0)",
    ]
    min_labels, max_labels, max_path_depth = intervals.selectExpr(*depth_bounds).first()
    lookup_key = named_struct(
        labels=f"reverse(slice(reverse({_host_labels('url')}), 1, {max_labels}))",
        folders=f"slice({_path_segments('url')}, 1, {max_path_depth})",
        day="coalesce(try_cast(fetched_at AS DATE), DATE'9999-12-31')",
    )
    keyed_captures = stash_columns(captures, "url", "fetched_at").withColumns(
        column_map(lookup=lookup_key)
    )

    domain_suffix = f"slice(lookup.labels, skipped + 1, {max_labels})"
    candidates = (
        keyed_captures.select("lookup")
        .distinct()
        .selectExpr("lookup", "posexplode(lookup.labels) AS (skipped, label)")
        .filter(f"size(lookup.labels) - skipped >= {min_labels}")
        .selectExpr(
            "lookup", "skipped", "explode(sequence(0, size(lookup.folders))) AS depth"
        )
        .withColumns(
            column_map(
                entry=_format_entry(domain_suffix, "slice(lookup.folders, 1, depth)")
            )
        )
    )
    verdict_expr = f"struct(kind, {', '.join(VERDICT_COLUMNS)})"
    verdicts = (
        candidates.join(intervals, "entry")
        .filter(
            "valid_from <= lookup.day AND (valid_to IS NULL OR lookup.day < valid_to)"
        )
        .groupBy("lookup")
        .agg(
            *aliased_columns(
                verdict=f"min_by({verdict_expr}, struct(-labels, -folders, kind, list_name))"
            )
        )
    )
    flagged_captures = lookup_join(keyed_captures, verdicts, ["lookup"]).selectExpr(
        "*", "verdict.*", "verdict.kind <=> 'block' AS blocked"
    )
    return restore_columns(flagged_captures, captures, "blocked", *VERDICT_COLUMNS)
