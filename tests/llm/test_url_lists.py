"""Tests for the point-in-time URL list join against a per-capture changelog replay. All URLs are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from meterflow.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from tests.llm.corpora import sort_rows, collect_sorted_rows, with_clashing_columns

ENTRIES_SCHEMA = "pattern string, action string, listed_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2020, 1, 1) + timedelta(days=offset)


def reference_url_decision(entries, host, path, fetched_at):
    latest_rules = {}
    for pattern, action, listed_at in sorted(
        entries, key=lambda entry: (entry[2], ACTIONS.index(entry[1]))
    ):
        domain, slash, prefix = pattern.partition("/")
        if (
            listed_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{slash}{prefix}/")
        ):
            latest_rules[len(domain), len(prefix)] = pattern, action
    active_rules = [
        entry for _, entry in sorted(latest_rules.items()) if entry[1] != "remove"
    ]
    pattern, action = active_rules[-1] if active_rules else (None, None)
    return action != "block", pattern


@pytest.mark.usefixtures("as_if_large")
def test_evaluates_captures_against_list_as_of_fetch_time(spark):
    rng = random.Random(6)
    hosts = [
        "example",
        "a.example",
        "www.a.example",
        "ba.example",
        "x.y.b.example",
        "b.example",
    ]
    paths = ["", "/ads", "/ads/top", "/adsense", "/news"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day(30 * rng.randrange(30)),
        )
        for _ in range(90)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(15 * rng.randrange(-5, 90)))
        for _ in range(1500)
    ]
    captures = spark.createDataFrame(
        [(f"https://{host}{path}?q=/ads", ts) for host, path, ts in fetches],
        CAPTURES_SCHEMA,
    )
    decisions_df = evaluate_captures(
        captures, spark.createDataFrame(entries, ENTRIES_SCHEMA)
    )
    expected = [
        (
            f"https://{host}{path}?q=/ads",
            ts,
            *reference_url_decision(entries, host, path, ts),
        )
        for host, path, ts in fetches
    ]
    assert collect_sorted_rows(
        decisions_df, "capture.*", "keep", "pattern"
    ) == sort_rows(expected)


def test_builds_half_open_intervals_from_changelog(spark):
    changelog = [
        ("A.example.", "block", day(0)),
        ("*.a.example/", " BLOCK ", day(1)),
        ("a.example", "remove", day(2)),
        ("a.example", "allow", day(3)),
        ("a.example", "block", day(3)),
        ("a.example", "ponder", day(4)),
        ("a.example", None, day(5)),
        ("a.example", "remove", None),
        (None, "block", day(0)),
        ("", "block", day(0)),
    ]
    intervals = sorted(
        build_validity_intervals(
            spark.createDataFrame(changelog, ENTRIES_SCHEMA)
        ).collect()
    )
    assert intervals == [
        ("a.example", "", "block", day(0), day(2)),
        ("a.example", "", "block", day(3), None),
    ]


def test_handles_edge_case_urls(spark):
    changelog = [("bad.example", "block", day(0)), ("[::1]/admin", "block", day(0))]
    long_url = f"http://{'x.' * 20_000}bad.example/{'p/' * 20_000}"
    blocked_urls = [
        "HTTP://user:pw@BAD.example.:8080/x",
        " bad.example",
        "//bad.example#top",
        "http://[::1]:80/admin",
        long_url,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://bad.example@good.example/",
        "http://good.example/?to=bad.example",
    ]
    allowed_rows = [
        *((url, day(1)) for url in allowed_urls * 2),
        ("http://bad.example", None),
        (None, None),
    ]
    captures = with_clashing_columns(
        spark.createDataFrame(
            [*allowed_rows, *((url, day(1)) for url in blocked_urls)], CAPTURES_SCHEMA
        )
    )
    filtered_df = drop_blocked(
        captures,
        with_clashing_columns(spark.createDataFrame(changelog, ENTRIES_SCHEMA)),
    )
    assert filtered_df.columns == captures.columns and collect_sorted_rows(
        filtered_df, "url", "fetched_at"
    ) == sort_rows(allowed_rows)


def test_handles_empty_tables(spark):
    captures = spark.createDataFrame([("a.example", day(0))], CAPTURES_SCHEMA)
    entries = spark.createDataFrame([], ENTRIES_SCHEMA)
    assert (
        drop_blocked(captures, entries).count() == 1
        and drop_blocked(captures.limit(0), entries).isEmpty()
    )
