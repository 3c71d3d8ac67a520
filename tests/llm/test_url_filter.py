"""Tests for URL filtering. All hosts and list entries are synthetic."""

import random
import re
from datetime import date, datetime, timedelta

from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm import corpora
from wellstar.llm import jobs
from wellstar.llm.definitions import URL_VERDICTS_SQL
from wellstar.llm.url_filter import filter_urls, build_validity_intervals

CHANGES_DDL = (
    "list_name string, kind string, entry string, action string, effective_on date"
)
CAPTURES_DDL = "number bigint, url string, fetched_at timestamp_ntz"


def date_from_offset(days):
    return date(2024, 1, 1) + timedelta(days)


def run_url_filter(spark, captures, changes):
    indexed_captures = [(n, *capture) for n, capture in enumerate(captures)]
    return filter_urls(
        corpora.make_df(spark, indexed_captures, CAPTURES_DDL),
        corpora.make_df(spark, changes, CHANGES_DDL),
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 4),
        ("add", 6),
        ("remove", 6),
        ("add", 8),
    ]
    changes = [
        ("spam", "block", "HTTP://Bad.Example/", action, date_from_offset(n))
        for action, n in history
    ]
    changes += [
        ("spam", "block", None, "add", date_from_offset(0)),
        ("spam", "block", "x.example", "add", None),
    ]
    changes += [
        ("spam", None, "x.example", "add", date_from_offset(0)),
        ("spam", "block", "x.example", None, date_from_offset(0)),
    ]
    intervals_df = build_validity_intervals(
        corpora.make_df(spark, changes, CHANGES_DDL)
    )
    assert collect_sorted_rows(intervals_df, "entry", "valid_from", "valid_to") == [
        ("bad.example", date_from_offset(1), date_from_offset(4)),
        ("bad.example", date_from_offset(8), None),
    ]


def test_captures_match_entries_valid_at_fetch_time(spark):
    changes = [
        (None, "block", "bad.example", action, date_from_offset(n))
        for action, n in [("add", 1), ("remove", 3), ("add", 9)]
    ]
    blocked_by_fetch_time = {
        datetime(2024, 1, 1, 23, 59, 59): False,
        datetime(2024, 1, 2): True,
        datetime(2024, 1, 3, 23, 59, 59): True,
        datetime(2024, 1, 4): False,
        datetime(2030, 1, 1): True,
        None: True,
    }
    verdicts_df = run_url_filter(
        spark,
        [("http://bad.example", fetched_at) for fetched_at in blocked_by_fetch_time],
        changes,
    )
    assert collect_sorted_rows(verdicts_df, "number", "blocked") == list(
        enumerate(blocked_by_fetch_time.values())
    )
    assert not re.search(
        f"NestedLoop|Cartesian|{corpora.PYTHON_OPERATOR_PATTERN}",
        corpora.get_executed_plan(verdicts_df),
    )


def test_entries_match_whole_host_labels_and_path_segments_after_normalization(spark):
    entries = ["bad.example", "shop.example/pills", "10.0.0.1", "0.2", "[::1]"]
    expected_entry_by_url = {
        "HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z": "bad.example",
        " bad.example:80": "bad.example",
        f"http://{'a.' * 5000}bad.example/{'b/' * 5000}": "bad.example",
        "http://notbad.example/": None,
        "http://bad.example.org/": None,
        "http://bad.example@good.example/?to=bad.example": None,
        "http://m.shop.example//%70ills/cheap": "shop.example/pills",
        "http://shop.example/pills/100%": "shop.example/pills",
        "http://shop.example/pillsbury": None,
        "http://10.0.0.1/": "10.0.0.1",
        "http://10.0.0.2/": None,
        "http://[::1]:80/": "[::1]",
        "": None,
        None: None,
    }
    verdicts_df = run_url_filter(
        spark,
        [(url, None) for url in expected_entry_by_url],
        [("spam", "block", entry, "add", date_from_offset(0)) for entry in entries],
    )
    assert collect_sorted_rows(verdicts_df, "number", "entry", "blocked") == [
        (n, e, e is not None) for n, e in enumerate(expected_entry_by_url.values())
    ]


def test_verdicts_match_change_log_replay_for_each_capture(spark, many_partitions):
    rng = random.Random(3)
    hosts = ["a.test", "w.a.test", "x.w.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/r"]
    url_lists = [("ads", "block"), ("spam", "block"), ("appeals", "allow")]
    changes = [
        (
            *rng.choice(url_lists),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(["add", "remove"]),
            date_from_offset(rng.randrange(20)),
        )
        for _ in range(200)
    ]
    captures = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            datetime(2024, 1, rng.randrange(1, 25), 12),
        )
        for _ in range(400)
    ]

    def compute_expected_verdict(host, path, fetched_at):
        entry_states = {}
        for list_name, kind, entry, action, effective_on in sorted(
            changes, key=lambda change: (change[4], change[3])
        ):
            domain, slash, path_prefix = entry.partition("/")
            matches_url = f".{host}".endswith(f".{domain}") and path.startswith(
                slash + path_prefix
            )
            if matches_url and effective_on <= fetched_at.date():
                entry_states[
                    -len(domain), -len(path_prefix), kind, list_name, entry
                ] = (action == "add")
        *_, kind, list_name, entry = min(
            (key for key, active in entry_states.items() if active), default=[None] * 3
        )
        return kind == "block", list_name, entry

    verdicts_df = run_url_filter(
        spark,
        [(f"http://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        changes,
    )
    assert collect_sorted_rows(
        verdicts_df, "number", "blocked", "list_name", "entry"
    ) == [
        (n, *compute_expected_verdict(*capture)) for n, capture in enumerate(captures)
    ]


def test_handles_duplicate_rows_clashing_columns_and_empty_inputs(spark):
    captures_df = corpora.make_df(
        spark, [(None, "http://bad.example", None)] * 2, CAPTURES_DDL
    )
    changes_df = corpora.make_df(
        spark,
        [("spam", "block", "bad.example", "add", date_from_offset(0))],
        CHANGES_DDL,
    )
    clashing_dfs = [
        corpora.with_clashing_columns(df, "blocked", "lookup", "labels")
        for df in (captures_df, changes_df)
    ]
    assert (
        collect_sorted_rows(
            verdicts_df := filter_urls(*clashing_dfs), "blocked", "lookup"
        )
        == [(True, "mine")] * 2
    )
    corpora.assert_clashing_columns_preserved(verdicts_df)
    assert (
        collect_sorted_rows(filter_urls(captures_df, changes_df.limit(0)), "blocked")
        == [(False,)] * 2
    )
    assert filter_urls(captures_df.limit(0), changes_df).isEmpty()


def test_url_verdicts_job_matches_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    hosts = ["a.example", "www.a.example", "b.example", "c.test"]
    paths = ["", "/news", "/news/today", "/shop"]
    actions = ["add", "remove"]

    def sample_host_and_path():
        return rng.choice(hosts) + rng.choice(paths)

    def sample_timestamp():
        return start + timedelta(hours=rng.randrange(24 * 30))

    url_lists = [("hosts", "block"), ("takedowns", "block"), ("appeals", "allow")]
    changes = [
        (
            *rng.choice(url_lists),
            sample_host_and_path(),
            rng.choice(actions),
            sample_timestamp().date(),
        )
        for _ in range(90)
    ]
    captures = [
        (n, f"https://{sample_host_and_path()}?page={n}", sample_timestamp())
        for n in range(300)
    ]
    for table, rows in [(jobs.CAPTURES, captures), (jobs.URL_LIST_CHANGES, changes)]:
        corpora.make_df(spark, rows, table.ddl).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    expected = run_sql(str(tmp_path), URL_VERDICTS_SQL)
    assert set(expected["list_name"].to_pylist()) == {
        "hosts",
        "takedowns",
        "appeals",
        None,
    }
    assert_same_rows(jobs.url_verdicts(spark, str(tmp_path)), expected)
